"""Decoding of the four-character age code (SQL expression builders).

The code is a unit digit (1 hours, 2 days, 3 months, 4 years) followed by
three digits of value.
"""

from __future__ import annotations

from arbowatch.functions import literal

# Divisor turning the value into years, per unit digit: hours, days,
# months, years.
AGE_UNIT_DIVISORS = (("1", 24.0 * 365.0), ("2", 365.0), ("3", 12.0), ("4", 1.0))

# Age bands: inclusive upper bound in years and label; the last band is open.
AGE_BAND_UPPER = (1, 4, 9, 14, 19, 29, 39, 49, 59, 69, 79)
AGE_BAND_LABELS = (
    "<1 ano", "1 a 4 anos", "5 a 9 anos", "10 a 14 anos", "15 a 19 anos",
    "20 a 29 anos", "30 a 39 anos", "40 a 49 anos", "50 a 59 anos",
    "60 a 69 anos", "70 a 79 anos", "80 anos e mais",
)


def age_unit(code: str) -> str:
    """First character of the age code."""
    return f"substring({code}, 1, 1)"


def age_value(code: str) -> str:
    """Characters 2-4 as a number; surrounding blanks ignored, null if malformed.

    Only digits, a sign and a decimal point make a number: a plain cast would
    also read type suffixes such as ``12F``, exponents and ``NaN``.
    """
    digits = f"trim(substring({code}, 2, 3))"
    return f"(CASE WHEN {digits} RLIKE '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$' THEN try_cast({digits} AS DOUBLE) END)"


def age_years(code: str, divisors=AGE_UNIT_DIVISORS) -> str:
    """Age in fractional years; null for an unknown unit or malformed value."""
    entries = ", ".join(f"{literal(u)}, {div!r}D" for u, div in divisors)
    return f"({age_value(code)} / map({entries})[{age_unit(code)}])"


def age_whole_years(code: str) -> str:
    """The value when the unit is years, else null."""
    return f"(CASE WHEN {age_unit(code)} = '4' THEN {age_value(code)} ELSE CAST(NULL AS DOUBLE) END)"


def bin_upper_closed(x: str, uppers, labels) -> str:
    """Label of the right-closed interval holding ``x``; null or NaN gives null.

    ``uppers`` are the inclusive upper bounds, whole numbers in ascending
    order; ``labels`` has one more entry, for values above the last bound.
    The label is looked up by ``x`` rounded up, which needs far less
    generated code than one comparison per bound.
    """
    if len(labels) != len(uppers) + 1:
        raise ValueError("labels must have one entry more than bounds")
    if any(b != int(b) for b in uppers):
        raise ValueError("bounds must be whole numbers")
    low, high = int(uppers[0]), int(uppers[-1])
    by_number = [labels[sum(b < n for b in uppers)] for n in range(low, high + 2)]
    place = f"CAST(least(greatest(ceil({x}), {low}), {high + 1}) - {low} AS INT)"
    return f"(CASE WHEN {x} IS NOT NULL AND NOT isnan({x}) THEN get(array({', '.join(map(literal, by_number))}), {place}) END)"


def age_band(years: str, uppers=AGE_BAND_UPPER, labels=AGE_BAND_LABELS) -> str:
    """Standard age band of an age in years (first band up to and including 1)."""
    return bin_upper_closed(years, uppers, labels)


def age_band_whole(years: str, labels=AGE_BAND_LABELS) -> str:
    """Age band of the whole-year variant, whose first bound is 0."""
    return bin_upper_closed(years, (0,) + AGE_BAND_UPPER[1:], labels)
