"""Time: annual series and incidence, weekly counts and control charts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from arbowatch.config import shared_dir
from pyspark.sql import functions as F

from arbowatch.functions.dates import epi_week, in_years
from arbowatch.functions.codebooks import DEATH_BY_DISEASE
from arbowatch.functions.numeric import rate_per, round_half_even, share_percent
from arbowatch.operators.control import baseline_limits, control_chart
from arbowatch.operators.crosstab import count_by, pivot_counts
from arbowatch.operators.distribution import grouped_stats
from arbowatch.operators.rowstats import AMODAL, row_statistics
from arbowatch.plans.cases import CASES_SQL, duck_round

FIRST_YEAR = 2016
LAST_YEAR = 2024
CURRENT_YEAR = 2024
STUDY_YEARS = tuple(range(FIRST_YEAR, LAST_YEAR + 1))
YEAR_COLUMNS = tuple(f"y{y}" for y in STUDY_YEARS)

# State population used as the denominator: (first year, last year, residents).
STATE_POPULATION = ((2016, 2021, 3766528), (2022, 2024, 3974687))
# Annual indicators in report order.
INDICATORS = ("cases", "population", "incidence")


def period_population(year: str, periods=STATE_POPULATION) -> str:
    """Population of the period holding ``year``; null outside every period."""
    branches = " ".join(f"WHEN {year} BETWEEN {a} AND {b} THEN {int(p)}" for a, b, p in periods)
    return f"CAST(CASE {branches} END AS BIGINT)"


def annual_series(cases: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Cases per onset year from ``first_year`` on, keyed by 1 January."""
    return count_by(cases.where(f"onset_year >= {int(first_year)}"), "trunc(onset_date, 'year') AS year_start")


def annual_incidence(cases: DataFrame, years=STUDY_YEARS, periods=STATE_POPULATION) -> DataFrame:
    """Cases, population and incidence per 100,000 (1 decimal) per onset year."""
    counts = count_by(cases.where(in_years("onset_year", years)), "onset_year")
    pop = period_population("onset_year", periods)
    return counts.selectExpr(
        "onset_year", "cases", f"{pop} AS population",
        f"{round_half_even(rate_per('cases', pop), 1)} AS incidence",
    )


def confirmed_incidence_by_year(cases: DataFrame, years=STUDY_YEARS, periods=STATE_POPULATION) -> DataFrame:
    """Confirmed cases, state population and incidence per 100,000 per onset year.

    Beside the probable-case incidence: only cases whose final
    classification is confirmed count.  Every year of ``years`` has a row,
    0 when no confirmed case began in it.
    """
    kept = cases.where(f"classification_label = 'Confirmado' AND {in_years('onset_year', years)}")
    counts = count_by(kept, "onset_year", count_name="confirmed_cases")
    grid = cases.sparkSession.range(int(min(years)), int(max(years)) + 1).selectExpr("CAST(id AS INT) AS onset_year")
    pop = period_population("onset_year", periods)
    filled = grid.join(counts, "onset_year", "left").selectExpr(
        "onset_year", "CAST(coalesce(confirmed_cases, 0) AS BIGINT) AS confirmed_cases", f"{pop} AS population")
    return filled.selectExpr(
        "onset_year", "confirmed_cases", "population",
        f"{round_half_even(rate_per('confirmed_cases', 'population'), 1)} AS incidence",
    )


def case_fatality_by_year(cases: DataFrame, years=STUDY_YEARS) -> DataFrame:
    """Confirmed cases, deaths from the disease among them, and lethality per onset year.

    Lethality is deaths per 100 confirmed cases, rounded half-to-even to 2
    decimals; null in a year without confirmed cases.  Every year of
    ``years`` has a row.
    """
    kept = cases.where(f"classification_label = 'Confirmado' AND {in_years('onset_year', years)}")
    counts = kept.groupBy("onset_year").agg(
        F.expr("count(1) AS confirmed_cases"),
        F.expr(f"count_if(outcome_label = '{DEATH_BY_DISEASE}') AS deaths"),
    )
    grid = cases.sparkSession.range(int(min(years)), int(max(years)) + 1).selectExpr("CAST(id AS INT) AS onset_year")
    filled = grid.join(counts, "onset_year", "left").selectExpr(
        "onset_year", "CAST(coalesce(confirmed_cases, 0) AS BIGINT) AS confirmed_cases",
        "CAST(coalesce(deaths, 0) AS BIGINT) AS deaths")
    return filled.selectExpr(
        "onset_year", "confirmed_cases", "deaths",
        f"{round_half_even(share_percent('deaths', 'confirmed_cases'), 2)} AS lethality_percent",
    )


def indicator_statistics(annual: DataFrame, years=STUDY_YEARS) -> DataFrame:
    """Annual indicators as rows with year columns plus summary statistics.

    ``annual`` holds one row per year; it is checkpointed so the several
    small aggregations over it read it once instead of each recomputing it
    from the case table.
    """
    shared_dir(annual.sparkSession)
    annual = annual.checkpoint()
    stack = ", ".join(f"'{name}', CAST({name} AS DOUBLE)" for name in INDICATORS)
    long = annual.selectExpr("onset_year", f"stack({len(INDICATORS)}, {stack}) AS (indicator, value)")
    stats = row_statistics(long, "indicator", "onset_year", "value", list(years), list(YEAR_COLUMNS))
    # Indicators keep their row even when no year has a value.
    order = ", ".join(f"'{name}'" for name in INDICATORS)
    indicators = annual.sparkSession.range(1).selectExpr(f"explode(array({order})) AS indicator")
    return indicators.join(stats, "indicator", "left").selectExpr(
        "indicator", *YEAR_COLUMNS, "mean", "median", f"coalesce(mode, '{AMODAL}') AS mode", "sd", "cv",
        f"array_position(array({order}), indicator) AS __pos",
    ).orderBy("__pos").drop("__pos")


def weekly_counts(cases: DataFrame, years=STUDY_YEARS) -> DataFrame:
    """Cases per (onset year, onset week) within ``years``; empty weeks absent."""
    return count_by(cases.where(in_years("onset_year", years)), "onset_year", "onset_week")


def week_by_year(cases: DataFrame, years=STUDY_YEARS) -> DataFrame:
    """Weekly counts with one zero-filled column per year, sorted by week."""
    counts = weekly_counts(cases, years)
    return pivot_counts(counts, "onset_week", "onset_year", list(years), [f"y{y}" for y in years]).orderBy(
        F.asc_nulls_last("onset_week")
    )


def weekly_baseline(cases: DataFrame, first_year: int = FIRST_YEAR, last_year: int = CURRENT_YEAR - 1) -> DataFrame:
    """Per week: mean, sample sd and the +/- 2 sd limits over the baseline years."""
    counts = weekly_counts(cases, range(first_year, last_year + 1))
    return baseline_limits(counts, ["onset_week"]).select("onset_week", "mean", "sd", "upper", "lower")


def control_chart_weekly(cases: DataFrame, first_year: int = FIRST_YEAR, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Baseline weeks of the years before ``current_year`` beside its counts."""
    counts = weekly_counts(cases, range(first_year, current_year + 1))
    return control_chart(counts, ["onset_week"], "onset_year", (first_year, current_year - 1), current_year)


def calendar_weeks(spark, first_year: int, last_year: int) -> DataFrame:
    """Every (calendar year, epidemiological week) pair some day of the year falls in."""
    days = spark.range(first_year, last_year + 1).selectExpr(
        "CAST(id AS INT) AS onset_year",
        "explode(sequence(make_date(CAST(id AS INT), 1, 1), make_date(CAST(id AS INT), 12, 31))) AS day",
    )
    return days.selectExpr("onset_year", f"{epi_week('day')} AS onset_week").distinct()


def control_chart_filled(cases: DataFrame, first_year: int = FIRST_YEAR, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Control chart counting weeks without cases as zeros.

    Counts are completed against the calendar of (year, week) pairs that
    exist, so a week absent from a year's data counts 0 in the baseline and
    in the current year, while a week a year does not have stays out.
    """
    counts = weekly_counts(cases, range(first_year, current_year + 1))
    calendar = calendar_weeks(cases.sparkSession, first_year, current_year)
    filled = calendar.join(counts, ["onset_year", "onset_week"], "left").selectExpr(
        "onset_year", "onset_week", "CAST(coalesce(cases, 0) AS BIGINT) AS cases"
    )
    return control_chart(filled, ["onset_week"], "onset_year", (first_year, current_year - 1), current_year)


def weekly_counts_epi_year(cases: DataFrame, years=STUDY_YEARS) -> DataFrame:
    """Cases per (epidemiological year, week), the year being the week's own."""
    return count_by(cases.where(in_years("onset_epi_year", years)), "onset_epi_year AS epi_year", "onset_week")


def monthly_onset_counts(cases: DataFrame) -> DataFrame:
    """Cases per (onset year, month) with the month's name; null onsets left out."""
    kept = cases.where("onset_date IS NOT NULL")
    return count_by(kept, "onset_year", "CAST(month(onset_date) AS INT) AS month", "onset_month AS month_name")


def notification_delay_stats(cases: DataFrame) -> DataFrame:
    """Days from onset to notification per notification year: n, mean, sd, median."""
    return delay_stats(cases, ["notified_year"])


def notification_delay_by_area(cases: DataFrame) -> DataFrame:
    """Onset-to-notification days per notifying municipality, to find slow reporting sites.

    One row per notifying municipality code and name: n, mean, sample
    deviation and exact median of the delay, over cases with both dates.
    """
    return delay_stats(cases, ["id_municip", "notifying_area"])


# Notification within this many days of symptom onset is timely.
TIMELY_NOTIFICATION_DAYS = 7


def facility_timeliness(cases: DataFrame, limit_days: int = TIMELY_NOTIFICATION_DAYS) -> DataFrame:
    """Per notifying facility and notification year: cases notified within ``limit_days`` of onset.

    Over cases with both dates: ``cases``, ``timely`` (0 to ``limit_days``
    days from onset to notification; a negative delay is a date error, not
    timely) and ``timely_percent`` rounded half-to-even to 2 decimals.  The
    null facility is a group of its own.
    """
    kept = cases.where("onset_date IS NOT NULL AND notified_date IS NOT NULL")
    counts = kept.groupBy("id_unidade", "facility_name", "notified_year").agg(
        F.expr("count(1) AS cases"),
        F.expr(f"count_if(datediff(notified_date, onset_date) BETWEEN 0 AND {int(limit_days)}) AS timely"),
    )
    return counts.selectExpr("*", f"{round_half_even(share_percent('timely', 'cases'), 2)} AS timely_percent")


def delay_stats(cases: DataFrame, keys: list[str]) -> DataFrame:
    """Onset-to-notification days per ``keys``: n, mean, sd and exact median.

    Cases lacking either date are left out.  Delays are whole days, so the
    statistics come from per-day counts (see ``grouped_stats``) and no group
    is ever held whole in one task.
    """
    kept = cases.where("onset_date IS NOT NULL AND notified_date IS NOT NULL").selectExpr(
        *keys, "datediff(notified_date, onset_date) AS delay"
    )
    return grouped_stats(kept, keys, "delay", prefix="").withColumnsRenamed(
        {"mean": "mean_days", "sd": "sd_days", "median": "median_days"})


# --- reference SQL (DuckDB, over the raw input tables) ----------------------

_POP_SQL = "CASE WHEN onset_year BETWEEN 2016 AND 2021 THEN 3766528 WHEN onset_year BETWEEN 2022 AND 2024 THEN 3974687 END"
_WEEKLY_SQL = CASES_SQL + """, weekly AS (
  SELECT onset_year, onset_week, count(*) AS cases FROM cases WHERE onset_year BETWEEN 2016 AND 2024 GROUP BY ALL),
base AS (
  SELECT onset_week, avg(cases) AS mean, stddev_samp(cases) AS sd FROM weekly WHERE onset_year BETWEEN 2016 AND 2023
  GROUP BY 1)
"""

ANNUAL_SERIES_SQL = CASES_SQL + (
    "SELECT CAST(date_trunc('year', onset_date) AS DATE) AS year_start, count(*) AS cases FROM cases "
    "WHERE onset_year >= 2016 GROUP BY 1")
ANNUAL_INCIDENCE_SQL = CASES_SQL + f""", counts AS (
  SELECT onset_year, count(*) AS cases FROM cases WHERE onset_year BETWEEN 2016 AND 2024 GROUP BY 1)
SELECT onset_year, cases, CAST({_POP_SQL} AS BIGINT) AS population,
  {duck_round(f'cases / CAST({_POP_SQL} AS DOUBLE) * 100000.0', 1)} AS incidence FROM counts"""
WEEKLY_COUNTS_SQL = _WEEKLY_SQL + "SELECT * FROM weekly"
WEEK_BY_YEAR_SQL = _WEEKLY_SQL + "SELECT onset_week, " + ", ".join(
    f"CAST(coalesce(sum(cases) FILTER (WHERE onset_year = {y}), 0) AS BIGINT) AS y{y}" for y in STUDY_YEARS
) + " FROM weekly GROUP BY 1"
WEEKLY_BASELINE_SQL = _WEEKLY_SQL + """SELECT onset_week, mean, sd, mean + 2 * sd AS upper,
  CASE WHEN mean - 2 * sd < 0 THEN 0.0 ELSE mean - 2 * sd END AS lower FROM base"""
CONTROL_CHART_SQL = _WEEKLY_SQL + """SELECT b.onset_week, mean, sd, mean + 2 * sd AS upper,
  CASE WHEN mean - 2 * sd < 0 THEN 0.0 ELSE mean - 2 * sd END AS lower, w.cases AS current
FROM base b LEFT JOIN weekly w ON w.onset_week = b.onset_week AND w.onset_year = 2024"""
CONTROL_CHART_FILLED_SQL = CASES_SQL + """, weekly AS (
  SELECT onset_year, onset_week, count(*) AS cases FROM cases WHERE onset_year BETWEEN 2016 AND 2024 GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series(DATE '2016-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS d),
cal AS (SELECT DISTINCT CAST(year(d) AS INTEGER) AS onset_year,
  CAST((dayofyear(d + CAST(3 - dayofweek(d) AS INTEGER)) - 1) // 7 + 1 AS INTEGER) AS onset_week FROM days),
filled AS (SELECT c.onset_year, c.onset_week, coalesce(w.cases, 0) AS cases FROM cal c
  LEFT JOIN weekly w USING (onset_year, onset_week)),
base AS (SELECT onset_week, avg(cases) AS mean, stddev_samp(cases) AS sd FROM filled
  WHERE onset_year BETWEEN 2016 AND 2023 GROUP BY 1)
SELECT b.onset_week, mean, sd, mean + 2 * sd AS upper,
  CASE WHEN mean - 2 * sd < 0 THEN 0.0 ELSE mean - 2 * sd END AS lower, CAST(f.cases AS BIGINT) AS current
FROM base b LEFT JOIN filled f ON f.onset_week = b.onset_week AND f.onset_year = 2024"""
WEEKLY_COUNTS_EPI_YEAR_SQL = CASES_SQL + (
    "SELECT onset_epi_year AS epi_year, onset_week, count(*) AS cases FROM cases "
    "WHERE onset_epi_year BETWEEN 2016 AND 2024 GROUP BY ALL")
MONTHLY_ONSET_COUNTS_SQL = CASES_SQL + (
    "SELECT onset_year, CAST(month(onset_date) AS INTEGER) AS month, onset_month AS month_name, count(*) AS cases "
    "FROM cases WHERE onset_date IS NOT NULL GROUP BY ALL")
NOTIFICATION_DELAY_STATS_SQL = CASES_SQL + """SELECT notified_year, count(*) AS n,
  avg(notified_date - onset_date) AS mean_days, stddev_samp(notified_date - onset_date) AS sd_days,
  CAST(median(notified_date - onset_date) AS DOUBLE) AS median_days
FROM cases WHERE onset_date IS NOT NULL AND notified_date IS NOT NULL GROUP BY 1"""
NOTIFICATION_DELAY_BY_AREA_SQL = CASES_SQL + """SELECT id_municip, notifying_area, count(*) AS n,
  avg(notified_date - onset_date) AS mean_days, stddev_samp(notified_date - onset_date) AS sd_days,
  CAST(median(notified_date - onset_date) AS DOUBLE) AS median_days
FROM cases WHERE onset_date IS NOT NULL AND notified_date IS NOT NULL GROUP BY 1, 2"""
FACILITY_TIMELINESS_SQL = CASES_SQL + f""", counts AS (
  SELECT id_unidade, facility_name, notified_year, count(*) AS cases,
    count(*) FILTER (WHERE notified_date - onset_date BETWEEN 0 AND 7) AS timely
  FROM cases WHERE onset_date IS NOT NULL AND notified_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, {duck_round('timely * 100.0 / cases', 2)} AS timely_percent FROM counts"""
CONFIRMED_INCIDENCE_BY_YEAR_SQL = CASES_SQL + f""", counts AS (
  SELECT onset_year, count(*) AS confirmed_cases FROM cases
  WHERE classification_label = 'Confirmado' AND onset_year BETWEEN 2016 AND 2024 GROUP BY 1),
years AS (SELECT CAST(unnest(range(2016, 2025)) AS INTEGER) AS onset_year),
filled AS (SELECT y.onset_year, CAST(coalesce(c.confirmed_cases, 0) AS BIGINT) AS confirmed_cases
  FROM years y LEFT JOIN counts c USING (onset_year))
SELECT onset_year, confirmed_cases, CAST({_POP_SQL} AS BIGINT) AS population,
  {duck_round(f'confirmed_cases / CAST({_POP_SQL} AS DOUBLE) * 100000.0', 1)} AS incidence FROM filled"""
CASE_FATALITY_BY_YEAR_SQL = CASES_SQL + f""", counts AS (
  SELECT onset_year, count(*) AS confirmed_cases,
    count(*) FILTER (WHERE outcome_label = 'Óbito pelo agravo notificado') AS deaths
  FROM cases WHERE classification_label = 'Confirmado' AND onset_year BETWEEN 2016 AND 2024 GROUP BY 1),
years AS (SELECT CAST(unnest(range(2016, 2025)) AS INTEGER) AS onset_year),
filled AS (SELECT y.onset_year, CAST(coalesce(c.confirmed_cases, 0) AS BIGINT) AS confirmed_cases,
  CAST(coalesce(c.deaths, 0) AS BIGINT) AS deaths FROM years y LEFT JOIN counts c USING (onset_year))
SELECT onset_year, confirmed_cases, deaths,
  {duck_round('deaths * 100.0 / nullif(confirmed_cases, 0)', 2)} AS lethality_percent FROM filled"""
_MEAN = duck_round("avg(value)", 1)
_SD = duck_round("stddev_samp(value)", 1)
INDICATOR_STATISTICS_SQL = CASES_SQL + f""", annual AS (
  SELECT onset_year, count(*) AS cases FROM cases WHERE onset_year BETWEEN 2016 AND 2024 GROUP BY 1),
inc AS (SELECT onset_year, CAST(cases AS DOUBLE) AS cases, CAST({_POP_SQL} AS DOUBLE) AS population,
  {duck_round(f'cases / CAST({_POP_SQL} AS DOUBLE) * 100000.0', 1)} AS incidence FROM annual),
long AS (UNPIVOT inc ON cases, population, incidence INTO NAME indicator VALUE value),
freq AS (SELECT indicator, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL),
top AS (SELECT indicator, max(n) AS top FROM freq GROUP BY 1),
modes AS (SELECT f.indicator, count(*) AS winners, max(t.top) AS top, min(f.value) AS v
  FROM freq f JOIN top t ON f.indicator = t.indicator AND f.n = t.top GROUP BY 1),
stats AS (SELECT indicator, {_MEAN} AS mean, CAST(median(value) AS DOUBLE) AS median, {_SD} AS sd FROM long GROUP BY 1),
ind AS (SELECT unnest(['cases', 'population', 'incidence']) AS indicator)
SELECT ind.indicator, """ + ", ".join(
    f"max(CASE WHEN l.onset_year = {y} THEN l.value END) AS y{y}" for y in STUDY_YEARS
) + f""", max(s.mean) AS mean, max(s.median) AS median,
  coalesce(max(CASE WHEN m.winners = 1 AND m.top > 1 THEN
    CASE WHEN m.v = floor(m.v) THEN CAST(CAST(m.v AS BIGINT) AS VARCHAR) ELSE CAST(m.v AS VARCHAR) END END), 'Amodal') AS mode,
  max(s.sd) AS sd, max({duck_round('s.sd / nullif(s.mean, 0) * 100.0', 1)}) AS cv
FROM ind LEFT JOIN long l ON l.indicator = ind.indicator LEFT JOIN stats s ON s.indicator = ind.indicator
LEFT JOIN modes m ON m.indicator = ind.indicator GROUP BY ind.indicator"""
