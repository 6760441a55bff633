"""How notifications arrive: places that fall silent, and weeks still incomplete.

Weeks run Sunday to Saturday and are numbered without a break across years,
so every window here runs over calendar weeks, however many cases they hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arbowatch.config import shared_dir
from arbowatch.functions.dates import in_years
from arbowatch.plans.cases import CASES_SQL
from arbowatch.plans.trends import STUDY_YEARS

# The Sunday on which week 0 begins.
WEEK_ZERO = "DATE'1970-01-04'"


def week_number(d: str) -> str:
    """Running number of the week that contains ``d``."""
    return f"CAST(floor(datediff({d}, {WEEK_ZERO}) / 7) AS INT)"


def week_start(number: str) -> str:
    """The Sunday on which a week begins."""
    return f"date_add({WEEK_ZERO}, CAST({number} * 7 AS INT))"


def silent_areas(cases: DataFrame, municipalities: DataFrame, years=STUDY_YEARS) -> DataFrame:
    """Per municipality: weeks with and without notifications, the longest silence and the current one.

    ``municipalities`` is the loaded lookup; a municipality that never
    notified has a row too.  The period runs from the first to the last week
    with a notification anywhere.  Of equally long silences the earliest is
    reported.
    """
    kept = cases.where(in_years("notified_year", years))
    reported = kept.selectExpr("id_municip AS code", f"{week_number('notified_date')} AS week").distinct()
    period = reported.selectExpr("struct(min(week) AS first, max(week) AS last) AS period").scalar()
    codes = municipalities.where("code IS NOT NULL").select("code").distinct()
    # A silence lies between two marks: weeks with notifications, and the weeks just outside the period.
    edges = codes.select("code", period.alias("period")).selectExpr(
        "code", "explode(array(period.first - 1, period.last + 1)) AS week", "FALSE AS reporting", "period.last AS last")
    marks = edges.unionByName(
        reported.join(codes, "code", "left_semi").selectExpr("code", "week", "TRUE AS reporting", "NULL AS last"))
    gaps = marks.selectExpr(
        "code", "week", "reporting", "last",
        "coalesce(week - lag(week) OVER (PARTITION BY code ORDER BY week) - 1, 0) AS silence")
    return gaps.groupBy("code").agg(
        F.expr("CAST(count_if(reporting) AS INT) AS reporting_weeks"),
        F.expr("CAST(sum(silence) AS INT) AS silent_weeks"),
        F.expr("max(silence) AS longest_silence"),
        F.expr("max(CASE WHEN silence > 0 THEN struct(silence, silence - week AS start) END).start AS start"),
        F.expr("coalesce(max(CASE WHEN week = last + 1 THEN silence END), 0) AS current_silence"),
    ).selectExpr("code", "reporting_weeks", "silent_weeks", "longest_silence", f"{week_start('-start')} AS silence_start",
                 "current_silence")


def weekly_nowcast(cases: DataFrame, years=STUDY_YEARS) -> DataFrame:
    """Cases per onset week so far, and how many there will be once late notifications arrive.

    For each delay of k weeks, older onset weeks tell by what factor counts
    grow from k - 1 to k weeks after onset; a week's count is multiplied by
    the factors it has yet to see.  Cases notified before their onset are
    left out.  Beyond the first count, all rows are pairs of calendar weeks.
    That count is checkpointed before its rows are chosen, so cases are read
    once and their dates parsed once.
    """
    shared_dir(cases.sparkSession)
    counts = cases.selectExpr(
        "onset_year", "notified_year", f"{week_number('onset_date')} AS onset", f"{week_number('notified_date')} AS notified"
    ).groupBy("onset_year", "notified_year", "onset", "notified").agg(F.expr("count(1) AS n")).checkpoint()
    pairs = counts.where(
        f"{in_years('onset_year', years)} AND {in_years('notified_year', years)} AND notified >= onset"
    ).select("onset", "notified", "n")
    latest = pairs.selectExpr("max(notified) AS latest").scalar()
    aged = pairs.select("onset", "n", F.expr("notified - onset").alias("delay"), (latest - F.col("onset")).alias("age"))

    # Weeks aged k or more had, after k - 1 weeks, all cases of a shorter delay but those of younger weeks.
    steps = aged.selectExpr("n", "stack(2, delay, n, age, 0L) AS (step, late)").groupBy("step").agg(
        F.expr("sum(late) AS late"), F.expr("sum(n - late) AS young"))
    before = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    beyond = Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    growth = steps.select("step", "late", F.sum(F.expr("late - young")).over(before).alias("base")).selectExpr(
        "step", "CASE WHEN step > 0 AND base > 0 THEN (base + late) / base ELSE 1D END AS growth")
    ahead = growth.select("step", F.coalesce(F.product("growth").over(beyond), F.lit(1.0)).alias("factor"))
    weeks = aged.groupBy("onset", "age").agg(F.expr("sum(n) AS cases"))
    return weeks.join(ahead, weeks["age"] == ahead["step"]).selectExpr(
        f"{week_start('onset')} AS week_start", "cases", "cases * factor AS estimate")


# --- reference SQL (DuckDB, over the raw input tables) ----------------------

_SUNDAY = "CAST({0} - CAST(dayofweek({0}) AS INTEGER) AS DATE)"

SILENT_AREAS_SQL = CASES_SQL + f""", told AS (
  SELECT DISTINCT id_municip AS code, {_SUNDAY.format('notified_date')} AS week FROM cases WHERE notified_year BETWEEN 2016 AND 2024),
weeks AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM told),
codes AS (SELECT DISTINCT CAST(id_mn_resi AS VARCHAR) AS code FROM municipalities),
grid AS (SELECT c.code, w.week, t.code IS NULL AS silent, (SELECT max(week) FROM weeks) AS last
  FROM codes c CROSS JOIN weeks w LEFT JOIN told t ON t.code = c.code AND t.week = w.week),
numbered AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY week)
  - row_number() OVER (PARTITION BY code, silent ORDER BY week) AS run FROM grid),
runs AS (SELECT code, run, count(*) AS n, min(week) AS start, max(week) = any_value(last) AS open FROM numbered WHERE silent GROUP BY ALL),
best AS (SELECT code, sum(n) AS silent_weeks, max(n) AS n, arg_min(start, (-n, start)) AS start, max(n) FILTER (WHERE open) AS open
  FROM runs GROUP BY 1)
SELECT c.code, CAST((SELECT count(*) FROM weeks) - coalesce(b.silent_weeks, 0) AS INTEGER) AS reporting_weeks,
  CAST(coalesce(b.silent_weeks, 0) AS INTEGER) AS silent_weeks, CAST(coalesce(b.n, 0) AS INTEGER) AS longest_silence,
  b.start AS silence_start, CAST(coalesce(b.open, 0) AS INTEGER) AS current_silence
FROM codes c LEFT JOIN best b ON b.code = c.code"""

WEEKLY_NOWCAST_SQL = CASES_SQL + f""", told AS (
  SELECT {_SUNDAY.format('onset_date')} AS w, {_SUNDAY.format('notified_date')} AS t FROM cases
  WHERE onset_year BETWEEN 2016 AND 2024 AND notified_year BETWEEN 2016 AND 2024),
delays AS (SELECT w, (t - w) // 7 AS d, ((SELECT max(t) FROM told WHERE t >= w) - w) // 7 AS age FROM told WHERE t >= w),
steps AS (SELECT unnest(range(1, (SELECT max(d) + 1 FROM delays))) AS k),
growth AS (SELECT k, coalesce(count(*) FILTER (WHERE d <= k) / nullif(count(*) FILTER (WHERE d <= k - 1), 0), 1.0) AS g
  FROM steps LEFT JOIN delays ON age >= k GROUP BY k),
weeks AS (SELECT w, age, count(*) AS cases FROM delays GROUP BY ALL)
SELECT w AS week_start, cases, cases * coalesce((SELECT product(g) FROM growth WHERE k > age), 1.0) AS estimate FROM weeks"""
