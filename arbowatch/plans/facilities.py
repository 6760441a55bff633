"""How many different facilities notified in a period, without reading the cases again.

A facility that notified in several months counts once, so monthly numbers do
not add up. Each month keeps a sketch of its facilities instead, a few
kilobytes however many cases there were, and sketches of months merge into
that of any period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbowatch.functions.dates import in_years, parse_date
from arbowatch.plans.trends import STUDY_YEARS

# Sketches of 2^12 registers are off by 1.6 % on average.
SKETCH_BITS = 12


def monthly_sketches(state_rows: DataFrame, years=STUDY_YEARS) -> DataFrame:
    """``month`` (its first day) and ``facilities``, the mergeable sketch of the codes that notified in it."""
    notified = state_rows.where("id_unidade IS NOT NULL").selectExpr("id_unidade", f"{parse_date('dt_notific')} AS notified")
    months = notified.where(in_years("year(notified)", years)).selectExpr("id_unidade", "CAST(trunc(notified, 'month') AS DATE) AS month")
    return months.groupBy("month").agg(F.hll_sketch_agg("id_unidade", SKETCH_BITS).alias("facilities"))


def distinct_by_period(sketches: DataFrame, years=STUDY_YEARS) -> DataFrame:
    """Estimated distinct facilities of every period: ``first_month``, ``last_month``, ``facilities``.

    A period runs from the first day of its first month to the end of its
    last; one without notifications has 0.
    """
    first, last = f"make_date({min(years)}, 1, 1)", f"make_date({max(years)}, 12, 1)"
    months = sketches.sparkSession.range(1).selectExpr(f"explode(sequence({first}, {last}, INTERVAL 1 MONTH)) AS first_month")
    periods = months.selectExpr("first_month", f"explode(sequence(first_month, {last}, INTERVAL 1 MONTH)) AS last_month")
    # Periods meet the months inside them: some hundred thousand rows, whatever the number of cases.
    inside = periods.selectExpr("*", "explode(sequence(first_month, last_month, INTERVAL 1 MONTH)) AS month")
    merged = inside.join(sketches, "month").groupBy("first_month", "last_month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("facilities")).alias("facilities"))
    return periods.join(merged, ["first_month", "last_month"], "left").selectExpr(
        "first_month", "last_month", "CAST(coalesce(facilities, 0) AS DOUBLE) AS facilities")
