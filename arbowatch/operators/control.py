"""Control limits of weekly counts against a historical baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbowatch.functions import quote
from arbowatch.functions.numeric import clamp_low


def _limits(k: float) -> tuple[str, str]:
    """Upper and lower limit, ``k`` sd from the mean, the lower floored at 0."""
    return f"mean + {float(k)!r}D * sd AS upper", f"{clamp_low(f'mean - {float(k)!r}D * sd', 0.0)} AS lower"


def baseline_limits(counts: DataFrame, keys: list[str], value: str = "cases", k: float = 2.0) -> DataFrame:
    """Mean, sample sd and the limits mean +/- k sd (lower floored at 0) per key.

    Only the rows present count: a week without a row is not a zero.  The sd
    of a single value is null and so are its limits.
    """
    v = f"CAST({quote(value)} AS DOUBLE)"
    stats = counts.groupBy(*keys).agg(F.expr(f"avg({v}) AS mean"), F.expr(f"stddev_samp({v}) AS sd"))
    return stats.selectExpr("*", *_limits(k))


def control_chart(
    counts: DataFrame,
    keys: list[str],
    year_col: str,
    baseline_years: tuple[int, int],
    current_year: int,
    value: str = "cases",
    k: float = 2.0,
) -> DataFrame:
    """Baseline limits per key beside the current year's count.

    Rows are the keys seen in the baseline years; ``current`` is the count
    of ``current_year`` for that key, null when there is none.  One pass over
    ``counts`` gives both; a null key (an unknown area) is a group too.
    """
    first, last = baseline_years
    y, v = quote(year_col), quote(value)
    past, now = f"{y} BETWEEN {int(first)} AND {int(last)}", f"{y} = {int(current_year)}"
    stats = counts.groupBy(*keys).agg(
        F.expr(f"count_if({past}) AS __seen"),
        F.expr(f"avg(CASE WHEN {past} THEN CAST({v} AS DOUBLE) END) AS mean"),
        F.expr(f"stddev_samp(CASE WHEN {past} THEN CAST({v} AS DOUBLE) END) AS sd"),
        F.expr(f"sum(CASE WHEN {now} THEN CAST({v} AS BIGINT) END) AS current"),
    ).where("__seen > 0")
    return stats.selectExpr(*[quote(c) for c in keys], "mean", "sd", *_limits(k), "current")
