"""Data quality: completeness, consistency, date audits and closure timeliness.

Each scorecard is one aggregation over the case table (one pass, partial
aggregates), unpivoted afterwards; the denominator is always every case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbowatch.functions import literal, quote
from arbowatch.functions.bands import (
    COMPLETENESS_FLOOR_GRADE,
    COMPLETENESS_GRADES,
    CONSISTENCY_FLOOR_GRADE,
    CONSISTENCY_GRADES,
    grade,
)
from arbowatch.functions.codebooks import DEATH_LABELS, PREGNANT_LABELS, in_labels
from arbowatch.functions.numeric import percent_text, round_half_even, share_percent
from arbowatch.operators.crosstab import count_by
from arbowatch.plans.cases import CASES_SQL, duck_round

# Value that marks a field as unknown for completeness.
UNKNOWN_SENTINELS = ("Ignorado",)
# Completeness fields: output name, case column, and whether it is text.
COMPLETENESS_FIELDS = (
    ("comp_CS_SEXO", "cs_sexo", True),
    ("comp_CS_RACA", "race_label", True),
    ("comp_CS_GESTANT", "gestation_label", True),
    ("comp_EVOLUCAO", "outcome_label", True),
    ("comp_CRITERIO", "criterion_label", True),
    ("comp_Idade_Anos", "age_years", False),
    ("comp_DT_NOTIFIC", "notified_date", False),
)
# Consistency rules in report order: rule name and flag column.
CONSISTENCY_RULES = (
    ("consistencia_gestante", "flag_pregnant_male"),
    ("consistencia_obito", "flag_death_no_date"),
    ("consistencia_data_sintomas", "flag_late_notification"),
)
LATE_NOTIFICATION_DAYS = 60
EARLIEST_PLAUSIBLE_ONSET_YEAR = 2015
OUT_OF_PERIOD_YEARS = (1930, 2015)


def is_complete(c: str, text: bool, sentinels=UNKNOWN_SENTINELS) -> str:
    """Filled in: not null and, for text, neither empty nor a sentinel."""
    if not text:
        return f"{c} IS NOT NULL"
    listed = ", ".join(literal(s) for s in sentinels)
    return f"({c} IS NOT NULL AND {c} <> '' AND NOT {c} IN ({listed}))"


def basic_completeness(cases: DataFrame) -> DataFrame:
    """Unrounded percentage of cases with age, sex and pregnancy filled in."""
    return cases.agg(
        F.expr(f"{share_percent('count(age_years)', 'count(1)')} AS comp_idade"),
        F.expr(f"{share_percent('count(cs_sexo)', 'count(1)')} AS comp_sexo"),
        F.expr(f"{share_percent('count(gestation_label)', 'count(1)')} AS comp_gestante"),
    )


def completeness_scorecard(cases: DataFrame, fields=COMPLETENESS_FIELDS, group: list[str] | None = None) -> DataFrame:
    """Completeness (1 decimal, then graded) per field, optionally per group."""
    group = group or []
    aggs = [F.expr(f"{share_percent(f'count_if({is_complete(c, text)})', 'count(1)')} AS {name}")
            for name, c, text in fields]
    agg = cases.groupBy(*group).agg(*aggs) if group else cases.agg(*aggs)
    stack = ", ".join(f"'{name}', {name}" for name, _, _ in fields)
    rounded = round_half_even("raw", 1)
    return agg.selectExpr(*group, f"stack({len(fields)}, {stack}) AS (variable, raw)").selectExpr(
        *group, "variable", f"{rounded} AS completeness",
        f"{grade(rounded, COMPLETENESS_GRADES, COMPLETENESS_FLOOR_GRADE, null_is_floor=True)} AS grade",
    )


def completeness_by_year(cases: DataFrame) -> DataFrame:
    """The completeness scorecard per notification year (null its own group)."""
    return completeness_scorecard(cases, group=["notified_year"])


def late_notification(onset: str = "onset_date", notified: str = "notified_date",
                      limit: int = LATE_NOTIFICATION_DAYS) -> str:
    """1 when both dates exist and notification came more than ``limit`` days after onset."""
    return (f"CASE WHEN {onset} IS NOT NULL AND {notified} IS NOT NULL "
            f"AND datediff({notified}, {onset}) > {int(limit)} THEN 1 ELSE 0 END")


def flags_as_written() -> dict[str, str]:
    """The three consistency rules exactly as the published scorecard states them.

    The first two compare labels with codes (``Masculino`` and ``1``; ``2``
    and ``3``) after decoding has replaced the codes, so they never fire;
    the first is null when both of its inputs are null.
    """
    return {
        "flag_pregnant_male": "CAST(cs_sexo = 'Masculino' AND gestation_label = '1' AS INT)",
        "flag_death_no_date": (
            "CASE WHEN coalesce(outcome_label IN ('2', '3'), FALSE) "
            "AND (dt_obito IS NULL OR coalesce(dt_obito = '', FALSE)) THEN 1 ELSE 0 END"
        ),
        "flag_late_notification": late_notification(),
    }


def flags_intended() -> dict[str, str]:
    """The three consistency rules as meant: codes read through their labels."""
    return {
        "flag_pregnant_male": (
            "CASE WHEN cs_sexo IS NULL OR gestation_label IS NULL THEN CAST(NULL AS INT) "
            f"WHEN cs_sexo = 'M' AND {in_labels('gestation_label', PREGNANT_LABELS)} THEN 1 ELSE 0 END"
        ),
        "flag_death_no_date": (
            f"CASE WHEN {in_labels('outcome_label', DEATH_LABELS)} "
            "AND (dt_obito IS NULL OR dt_obito = '') THEN 1 ELSE 0 END"
        ),
        "flag_late_notification": late_notification(),
    }


def consistency_flags(cases: DataFrame, intended: bool = False) -> DataFrame:
    """Three 0/1 flags per case."""
    flags = flags_intended() if intended else flags_as_written()
    return cases.selectExpr("nu_notific", "id_mn_resi", *[f"CAST({sql} AS INT) AS {k}" for k, sql in flags.items()])


def consistency_scorecard(cases: DataFrame, intended: bool = False) -> DataFrame:
    """Per rule 100 x (1 - flagged / cases), 1 decimal, then graded; a null flag counts 0."""
    flags = flags_intended() if intended else flags_as_written()
    agg = cases.agg(*[
        F.expr(f"100.0D * (1.0D - try_divide(CAST(coalesce(sum({flags[col]}), 0) AS DOUBLE), "
               f"CAST(count(1) AS DOUBLE))) AS {rule}")
        for rule, col in CONSISTENCY_RULES
    ])
    stack = ", ".join(f"'{rule}', {rule}" for rule, _ in CONSISTENCY_RULES)
    rounded = round_half_even("raw", 1)
    return agg.selectExpr(f"stack({len(CONSISTENCY_RULES)}, {stack}) AS (rule, raw)").selectExpr(
        "rule", f"{rounded} AS consistency",
        f"{grade(rounded, CONSISTENCY_GRADES, CONSISTENCY_FLOOR_GRADE)} AS grade",
    )


def implausible_count(cases: DataFrame, intended: bool = False) -> DataFrame:
    """Cases with a negative age or a pregnant male; counted only when surely true.

    As written, any pregnancy label on a male counts (even ``Não se aplica``);
    the intended rule counts only the pregnant labels.
    """
    if intended:
        pregnant = in_labels("gestation_label", PREGNANT_LABELS)
    else:
        pregnant = "gestation_label <> 'NA'"
    rule = f"(age_years < 0.0D) OR (cs_sexo = 'M' AND {pregnant})"
    return cases.agg(F.expr(f"count_if(coalesce({rule}, FALSE)) AS cases"))


def out_of_period(cases: DataFrame, years=OUT_OF_PERIOD_YEARS) -> DataFrame:
    """Cases per onset year before the study period, and their total."""
    kept = cases.where(f"onset_year BETWEEN {int(years[0])} AND {int(years[1])}")
    per_year = count_by(kept, "onset_year").selectExpr("onset_year", "FALSE AS is_total", "cases")
    total = per_year.agg(F.expr("CAST(coalesce(sum(cases), 0) AS BIGINT) AS cases")).selectExpr(
        "CAST(NULL AS INT) AS onset_year", "TRUE AS is_total", "cases"
    )
    return per_year.unionByName(total)


def date_anomaly_rule(min_year: int = EARLIEST_PLAUSIBLE_ONSET_YEAR) -> str:
    """Onset before ``min_year``, onset after notification, or either date missing."""
    return (f"(onset_date IS NULL OR notified_date IS NULL OR onset_year < {int(min_year)} "
            "OR onset_date > notified_date)")


def date_anomalies(cases: DataFrame) -> DataFrame:
    """Cases with an onset before 2015, an onset after notification, or a missing date."""
    return cases.where(date_anomaly_rule()).select(
        "nu_notific", "id_mn_resi", "dt_sin_pri", "dt_notific", "onset_date", "notified_date"
    )


def date_anomaly_rate(cases: DataFrame) -> DataFrame:
    """Number of date anomalies and their percentage of all cases (2 decimals)."""
    agg = cases.agg(F.expr(f"count_if({date_anomaly_rule()}) AS anomalies"), F.expr("count(1) AS n"))
    return agg.selectExpr("anomalies", f"{round_half_even(share_percent('anomalies', 'n'), 2)} AS percent")


def closure_class(cases: DataFrame) -> DataFrame:
    """Days from notification to closure, and whether closure was timely."""
    return cases.select("nu_notific", "id_mn_resi", "notified_date", "closure_date", "closure_days", "closure_class")


def closure_table(cases: DataFrame) -> DataFrame:
    """Count and formatted percentage per closure class, with a ``Total`` row."""
    counts = count_by(cases, "closure_class", count_name="n")
    total = counts.agg(F.expr("CAST(coalesce(sum(n), 0) AS BIGINT)")).scalar()
    per_class = counts.withColumn("__total", total).selectExpr(
        "closure_class", "n", f"{percent_text(share_percent('n', '__total'))} AS percent"
    )
    total_row = counts.agg(F.expr("CAST(coalesce(sum(n), 0) AS BIGINT) AS n")).selectExpr(
        "'Total' AS closure_class", "n", "'100.0%' AS percent"
    )
    return per_class.unionByName(total_row)


def closure_by_year(cases: DataFrame) -> DataFrame:
    """Closure classes per notification year with their unrounded share."""
    counts = count_by(cases, "notified_year", "closure_class", count_name="n")
    return counts.selectExpr(
        "notified_year", "closure_class", "n",
        f"{share_percent('n', 'sum(n) OVER (PARTITION BY notified_year)')} AS share",
    )


# --- reference SQL (DuckDB, over the raw input tables) ----------------------

def _duck_grade(x: str, thresholds, floor_grade: str, null_grade: str | None) -> str:
    whens = " ".join(f"WHEN {x} >= {m} THEN '{g}'" for m, g in thresholds)
    on_null = f"'{null_grade}'" if null_grade else "NULL"
    return f"CASE WHEN {x} IS NULL THEN {on_null} {whens} ELSE '{floor_grade}' END"


def _complete(c: str, text: bool) -> str:
    return f"({c} IS NOT NULL AND {c} <> '' AND {c} <> 'Ignorado')" if text else f"({c} IS NOT NULL)"


def _completeness_sql(group: list[str]) -> str:
    keys = ", ".join(group)
    sel = (keys + ", ") if group else ""
    shares = ", ".join(f"100.0 * count_if({_complete(c, t)}) / count(*) AS {n}" for n, c, t in COMPLETENESS_FIELDS)
    names = ", ".join(n for n, _, _ in COMPLETENESS_FIELDS)
    r = duck_round("raw", 1)
    return CASES_SQL + f""", agg AS (SELECT {sel}{shares} FROM cases {'GROUP BY ' + keys if group else ''}),
long AS (UNPIVOT agg ON {names} INTO NAME variable VALUE raw)
SELECT {sel}variable, {r} AS completeness,
  {_duck_grade(r, COMPLETENESS_GRADES, COMPLETENESS_FLOOR_GRADE, COMPLETENESS_FLOOR_GRADE)} AS grade FROM long"""


_LATE = "CASE WHEN onset_date IS NOT NULL AND notified_date IS NOT NULL AND notified_date - onset_date > 60 THEN 1 ELSE 0 END"
_FLAGS_WRITTEN = {
    "flag_pregnant_male": "CAST(cs_sexo = 'Masculino' AND gestation_label = '1' AS INTEGER)",
    "flag_death_no_date": "CASE WHEN coalesce(outcome_label IN ('2', '3'), FALSE) AND (dt_obito IS NULL OR dt_obito = '') THEN 1 ELSE 0 END",
    "flag_late_notification": _LATE,
}
_PREG = ", ".join(f"'{v}'" for v in PREGNANT_LABELS)
_DEATH = ", ".join(f"'{v}'" for v in DEATH_LABELS)
_FLAGS_INTENDED = {
    "flag_pregnant_male": f"CASE WHEN cs_sexo IS NULL OR gestation_label IS NULL THEN NULL WHEN cs_sexo = 'M' AND gestation_label IN ({_PREG}) THEN 1 ELSE 0 END",
    "flag_death_no_date": f"CASE WHEN coalesce(outcome_label IN ({_DEATH}), FALSE) AND (dt_obito IS NULL OR dt_obito = '') THEN 1 ELSE 0 END",
    "flag_late_notification": _LATE,
}


def _flags_sql(flags: dict) -> str:
    return CASES_SQL + "SELECT nu_notific, id_mn_resi, " + ", ".join(
        f"CAST({sql} AS INTEGER) AS {k}" for k, sql in flags.items()) + " FROM cases"


def _scorecard_sql(flags: dict) -> str:
    aggs = ", ".join(
        f"100.0 * (1.0 - CAST(coalesce(sum({flags[col]}), 0) AS DOUBLE) / nullif(count(*), 0)) AS {rule}"
        for rule, col in CONSISTENCY_RULES)
    names = ", ".join(rule for rule, _ in CONSISTENCY_RULES)
    r = duck_round("raw", 1)
    return CASES_SQL + f""", agg AS (SELECT {aggs} FROM cases),
long AS (UNPIVOT agg ON {names} INTO NAME rule VALUE raw)
SELECT rule, {r} AS consistency, {_duck_grade(r, CONSISTENCY_GRADES, CONSISTENCY_FLOOR_GRADE, None)} AS grade FROM long"""


BASIC_COMPLETENESS_SQL = CASES_SQL + """SELECT 100.0 * count(age_years) / count(*) AS comp_idade,
  100.0 * count(cs_sexo) / count(*) AS comp_sexo, 100.0 * count(gestation_label) / count(*) AS comp_gestante FROM cases"""
COMPLETENESS_SCORECARD_SQL = _completeness_sql([])
COMPLETENESS_BY_YEAR_SQL = _completeness_sql(["notified_year"])
CONSISTENCY_FLAGS_SQL = _flags_sql(_FLAGS_WRITTEN)
CONSISTENCY_FLAGS_INTENDED_SQL = _flags_sql(_FLAGS_INTENDED)
CONSISTENCY_SCORECARD_SQL = _scorecard_sql(_FLAGS_WRITTEN)
CONSISTENCY_SCORECARD_INTENDED_SQL = _scorecard_sql(_FLAGS_INTENDED)
IMPLAUSIBLE_COUNT_SQL = CASES_SQL + (
    "SELECT count(*) AS cases FROM cases WHERE age_years < 0 OR (cs_sexo = 'M' AND gestation_label <> 'NA')")
IMPLAUSIBLE_COUNT_INTENDED_SQL = CASES_SQL + (
    f"SELECT count(*) AS cases FROM cases WHERE age_years < 0 OR (cs_sexo = 'M' AND gestation_label IN ({_PREG}))")
OUT_OF_PERIOD_SQL = CASES_SQL + """, per AS (SELECT onset_year, count(*) AS cases FROM cases
  WHERE onset_year BETWEEN 1930 AND 2015 GROUP BY 1)
SELECT onset_year, FALSE AS is_total, cases FROM per
UNION ALL SELECT NULL, TRUE, CAST(coalesce(sum(cases), 0) AS BIGINT) FROM per"""
_ANOMALY = "(onset_date IS NULL OR notified_date IS NULL OR onset_year < 2015 OR onset_date > notified_date)"
DATE_ANOMALIES_SQL = CASES_SQL + (
    f"SELECT nu_notific, id_mn_resi, dt_sin_pri, dt_notific, onset_date, notified_date FROM cases WHERE {_ANOMALY}")
DATE_ANOMALY_RATE_SQL = CASES_SQL + f"""SELECT count_if({_ANOMALY}) AS anomalies,
  {duck_round(f'100.0 * count_if({_ANOMALY}) / nullif(count(*), 0)', 2)} AS percent FROM cases"""
CLOSURE_CLASS_SQL = CASES_SQL + (
    "SELECT nu_notific, id_mn_resi, notified_date, closure_date, closure_days, closure_class FROM cases")
CLOSURE_TABLE_SQL = CASES_SQL + f""", counts AS (SELECT closure_class, count(*) AS n FROM cases GROUP BY 1),
tot AS (SELECT coalesce(sum(n), 0)::BIGINT AS total FROM counts)
SELECT closure_class, n, printf('%.1f%%', {duck_round('100.0 * n / total', 1)}) AS percent FROM counts, tot
UNION ALL SELECT 'Total', total, '100.0%' FROM tot"""
CLOSURE_BY_YEAR_SQL = CASES_SQL + """, counts AS (SELECT notified_year, closure_class, count(*) AS n FROM cases GROUP BY ALL)
SELECT notified_year, closure_class, n, 100.0 * n / sum(n) OVER (PARTITION BY notified_year) AS share FROM counts"""
