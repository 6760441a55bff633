"""Weekly alerts per municipality: counts beyond trend and season, and lasting shifts to a higher level.

Cases are counted per code and week first. A code's weeks then fit one short
array, however many cases there are, and codes are spread over tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbowatch.functions.dates import week_wednesday
from arbowatch.plans.outbreaks import FIRST_SUNDAY, STUDY_WEEKS

# Weeks 0 to 416 (2016-2023) teach the model; it is applied from then on.
FITTED_WEEKS = 417
SEASON_WEEKS = 52.18
# A code needs cases in this many fitted weeks.
LEAST_WEEKS = 20
# Deviation, in standard units, from which a count is an alert.
ALERT = 2.0

SHIFT_FACTOR = 2.0
SHIFT_EVIDENCE = 5.0
BASELINE_YEARS = (2016, 2023)

_ALERTS = "code string, week_start date, cases bigint, expected double, upper double, alert boolean"


def filled_weeks(counts: DataFrame, codes: DataFrame, weeks: int = STUDY_WEEKS) -> DataFrame:
    """One row for each distinct code with ``cases`` of all weeks in order, zeros included."""
    known = counts.groupBy("code").agg(F.expr("map_from_entries(collect_list(struct(week, cases))) AS seen"))
    return codes.where("code IS NOT NULL").distinct().join(known, "code", "left").selectExpr(
        "code", f"transform(sequence(0, {weeks - 1}), w -> coalesce(seen[w], 0L)) AS cases")


def season_terms(weeks: int) -> np.ndarray:
    """Constant, trend (in units of the fitted period), and the sine and cosine of the year, per week."""
    t = np.arange(weeks)
    angle = 2 * np.pi * t / SEASON_WEEKS
    return np.stack([np.ones(weeks), t / FITTED_WEEKS, np.sin(angle), np.cos(angle)], axis=1)


def fit_season(cases: np.ndarray, weights: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Coefficients that make weighted Poisson counts most likely, by Newton steps that never lose likelihood."""
    def likelihood(beta):
        with np.errstate(over="ignore"):
            return float(weights @ (cases * (terms @ beta) - np.exp(terms @ beta)))

    beta = np.array([np.log(weights @ cases / weights.sum()), 0, 0, 0])
    now = likelihood(beta)
    for _ in range(200):
        mean = np.exp(terms @ beta)
        slope = terms.T @ (weights * (cases - mean))
        step = np.linalg.solve((terms * (weights * mean)[:, None]).T @ terms, slope)
        after = likelihood(beta + step)
        while not after >= now - 1e-12 * abs(now) and np.abs(step).max() > 1e-14:
            step = step / 2
            after = likelihood(beta + step)
        beta, now = beta + step, after
        if np.abs(step).max() < 1e-11:
            break
    return beta


def _spread(cases: np.ndarray, mean: np.ndarray, weights: np.ndarray) -> float:
    """Variance over mean, at least 1."""
    return max(1.0, float((weights * (cases - mean) ** 2 / mean).sum() / (weights.sum() - 4)))


def expected_and_upper(cases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected count and alert threshold of every week after the fitted ones.

    Weeks far above the first fit count less in the second, so that past
    outbreaks do not raise the threshold.
    """
    terms, past = season_terms(len(cases)), cases[:FITTED_WEEKS].astype(float)
    weights = np.ones(len(past))
    for again in (True, False):
        mean = np.exp(terms @ fit_season(past, weights, terms[: len(past)]))
        spread = _spread(past, mean[: len(past)], weights)
        if again:
            near = mean[: len(past)]
            deviation = 1.5 * (past ** (2 / 3) - near ** (2 / 3)) / (near ** (1 / 6) * np.sqrt(spread))
            weights = np.where(deviation > 1, 1 / np.maximum(deviation, 1) ** 2, 1.0)
    mean = mean[len(past) :]
    return mean, (mean ** (2 / 3) + ALERT / 1.5 * mean ** (1 / 6) * np.sqrt(spread)) ** 1.5


def seasonal_alerts(counts: DataFrame, codes: DataFrame, first: dt.date = FIRST_SUNDAY) -> DataFrame:
    """Per code and week of 2024: cases, the count expected from trend and season, the threshold, and whether it is passed.

    ``counts`` are weekly area counts.  Codes with cases in under 20 of the
    fitted weeks have no threshold.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for code, listed in zip(batch.column("code").to_pylist(), batch.column("cases").to_pylist(), strict=True):
                cases = np.array(listed)
                now = cases[FITTED_WEEKS:]
                expected = upper = alert = [None] * len(now)
                if (cases[:FITTED_WEEKS] > 0).sum() >= LEAST_WEEKS:
                    expected, upper = expected_and_upper(cases)
                    alert = now > upper
                starts = [first + dt.timedelta(weeks=FITTED_WEEKS + k) for k in range(len(now))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([code] * len(now)), pa.array(starts), pa.array(now), pa.array(expected, pa.float64()),
                     pa.array(upper, pa.float64()), pa.array(alert, pa.bool_())],
                    names=["code", "week_start", "cases", "expected", "upper", "alert"])

    return filled_weeks(counts, codes).mapInArrow(judge, _ALERTS)


def level_shifts(
    counts: DataFrame, codes: DataFrame, first: dt.date = FIRST_SUNDAY, factor: float = SHIFT_FACTOR,
    evidence: float = SHIFT_EVIDENCE,
) -> DataFrame:
    """Unbroken runs of weeks whose evidence for a level ``factor`` times the usual one reaches ``evidence``.

    The evidence is a sum over weeks that never falls below 0: how far the
    running total lies above its lowest point so far.  The usual level is the
    code's mean count in weeks of the same number in 2016-2023.
    """
    sunday = f"date_add(DATE'{first}', CAST(week * 7 AS INT))"
    wednesday = week_wednesday(sunday)
    weeks = filled_weeks(counts, codes).selectExpr("code", "posexplode(cases) AS (week, cases)").selectExpr(
        "code", "week", "cases", f"{sunday} AS sunday", f"year({wednesday}) AS year",
        f"(dayofyear({wednesday}) - 1) div 7 + 1 AS number")
    past = f"year BETWEEN {BASELINE_YEARS[0]} AND {BASELINE_YEARS[1]}"
    ordered = "(PARTITION BY code ORDER BY week ROWS UNBOUNDED PRECEDING)"
    summed = weeks.selectExpr(
        "*", f"avg(CASE WHEN {past} THEN cases END) OVER (PARTITION BY code, number) AS usual",
    ).selectExpr("*", f"sum(cases * ln({float(factor)}D) - usual) OVER {ordered} AS total")
    risen = summed.selectExpr("*", f"total - least(0D, min(total) OVER {ordered}) AS c")
    # Weeks without evidence part the runs.
    runs = risen.selectExpr("*", f"count_if(c <= 0) OVER {ordered} AS run").where("c > 0")
    peaked = runs.selectExpr("*", "first(week) OVER (PARTITION BY code, run ORDER BY c DESC, week) AS peak")
    return peaked.groupBy("code", "run").agg(
        F.expr("min(sunday) AS shift_week"),
        F.expr(f"min(CASE WHEN c >= {float(evidence)}D THEN sunday END) AS alarm_week"),
        F.expr("min(CASE WHEN week = peak THEN sunday END) AS peak_week"),
        F.expr("max(c) AS evidence"),
        F.expr("sum(CASE WHEN week <= peak THEN cases END) AS cases"),
        F.expr("sum(CASE WHEN week <= peak THEN usual END) AS expected"),
    ).where("alarm_week IS NOT NULL").drop("run")
