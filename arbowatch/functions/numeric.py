"""Rounding, rates and formatting (SQL expression builders).

Published surveillance figures round half-to-even, judged on the binary
value of the double.  Spark's ``round``
rounds half up and ``bround`` decides ties on a decimal view of the value, so
0.15 (stored as 0.1499999...) would come out differently.  The expression
compares the distances to the two neighbouring candidates directly.
"""

from __future__ import annotations


def round_half_even(x: str, digits: int) -> str:
    """``x`` rounded to ``digits`` decimals, ties to even, on the binary value.

    With ``p = 10**digits``: ``lo = floor(x*p)/p`` and ``hi = ceil(x*p)/p``;
    the nearer one wins and an exact tie goes to the even scaled integer.
    Null stays null.
    """
    p = f"{float(10**digits)!r}D"
    v = f"CAST(({x}) AS DOUBLE)"
    i = f"floor({v} * {p})"
    lo = f"(CAST({i} AS DOUBLE) / {p})"
    hi = f"(CAST(ceil({v} * {p}) AS DOUBLE) / {p})"
    return (
        f"(CASE WHEN {v} IS NULL THEN CAST(NULL AS DOUBLE) "
        f"WHEN ({v} - {lo}) < ({hi} - {v}) OR (({v} - {lo}) = ({hi} - {v}) AND pmod({i}, 2) = 0) "
        f"THEN {lo} ELSE {hi} END)"
    )


def rate_per(cases: str, population: str, per: int = 100_000) -> str:
    """``cases / population * per`` in double; null on a null or zero divisor."""
    return f"(try_divide(CAST(({cases}) AS DOUBLE), CAST(({population}) AS DOUBLE)) * {float(per)!r}D)"


def share_percent(part: str, whole: str) -> str:
    """``100 * part / whole`` in double; null when ``whole`` is zero or null."""
    return f"try_divide(CAST(({part}) AS DOUBLE) * 100.0D, CAST(({whole}) AS DOUBLE))"


def clamp_low(x: str, floor_value: float = 0.0) -> str:
    """``x`` floored at ``floor_value``; null stays null (unlike ``greatest``)."""
    return f"(CASE WHEN ({x}) < {float(floor_value)!r}D THEN {float(floor_value)!r}D ELSE ({x}) END)"


def percent_text(percent: str, digits: int = 1) -> str:
    """A percentage as text such as ``62.5%``, rounded half-to-even first."""
    return f"format_string('%.{digits}f%%', {round_half_even(percent, digits)})"


def number_text(x: str) -> str:
    """A number as text, whole values without a fraction (``3766528``)."""
    d = f"CAST(({x}) AS DOUBLE)"
    return (
        f"(CASE WHEN {d} IS NULL THEN CAST(NULL AS STRING) "
        f"WHEN {d} = floor({d}) AND abs({d}) < 9.0E15D THEN CAST(CAST({d} AS BIGINT) AS STRING) "
        f"ELSE CAST({d} AS STRING) END)"
    )
