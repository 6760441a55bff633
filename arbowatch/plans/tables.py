"""Counts and cross-tables of the case table.

Every cross-table is returned in long form with flagged margins (see
``operators.crosstab``); pivoting to a report layout is the last, cheap
step over at most a few hundred aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbowatch.functions.codebooks import PREGNANT_LABELS, in_labels
from arbowatch.functions.dates import in_years
from arbowatch.operators.crosstab import count_by, crosstab_long
from arbowatch.operators.frequency import frequency_table
from arbowatch.plans.cases import CASES_SQL, duck_round
from arbowatch.plans.geography import probable
from arbowatch.plans.trends import STUDY_YEARS


def total_notifications(cases: DataFrame) -> DataFrame:
    """One row: the number of cases."""
    return cases.agg(F.expr("count(1) AS cases"))


def age_sex_pyramid(cases: DataFrame) -> DataFrame:
    """Cases per onset year, age band and sex code, with the cell's share of its year.

    A population-pyramid table: ``share`` is the percentage (unrounded) of
    the onset year's cases that fall in the band and sex; null years, bands
    and sexes are groups of their own.  The shares are taken over the
    aggregated cells, a few hundred rows per year.
    """
    counts = count_by(cases, "onset_year", "age_band", "cs_sexo")
    return counts.selectExpr(
        "onset_year", "age_band", "cs_sexo", "cases",
        "cases * 100.0D / sum(cases) OVER (PARTITION BY onset_year) AS share",
    )


def pregnant_probable_by_year(cases: DataFrame, years=STUDY_YEARS) -> DataFrame:
    """Probable cases in pregnant women per onset year and gestational period.

    The population at risk of congenital infection: women whose pregnancy
    label is a trimester or an unknown gestational age, in cases that were
    not discarded, for onset years in ``years``.  Observed groups only.
    """
    kept = probable(cases).where(
        f"cs_sexo = 'F' AND {in_labels('gestation_label', PREGNANT_LABELS)}"
        f" AND {in_years('onset_year', years)}")
    return count_by(kept, "onset_year", "gestation_label")


def pregnancy_by_sex(cases: DataFrame) -> DataFrame:
    """Pregnancy label (rows) by sex code (columns), with both margins."""
    return crosstab_long(cases, "gestation_label", "cs_sexo")


def age_band_by_sex(cases: DataFrame) -> DataFrame:
    """Age band (rows) by sex code (columns), with both margins."""
    return crosstab_long(cases, "age_band", "cs_sexo")


def type_by_race(cases: DataFrame) -> DataFrame:
    """Notification type (rows) by race label (columns), with both margins."""
    return crosstab_long(cases, "tp_not", "race_label")


def type_by_autochthony(cases: DataFrame) -> DataFrame:
    """Notification type (rows) by local-acquisition label (columns), with margins."""
    return crosstab_long(cases, "tp_not", "autochthony_label")


def criterion_by_classification(cases: DataFrame) -> DataFrame:
    """Confirmation criterion (rows) by final classification (columns), with margins."""
    return crosstab_long(cases, "criterion_label", "classification_label")


def type_by_outcome(cases: DataFrame) -> DataFrame:
    """Notification type (rows) by outcome label (columns), with margins."""
    return crosstab_long(cases, "tp_not", "outcome_label")


def week_by_year_all(cases: DataFrame) -> DataFrame:
    """Cases per (onset week, onset year) over all years, nulls included."""
    return count_by(cases, "onset_week", "onset_year")


def year_agreement(cases: DataFrame) -> DataFrame:
    """Cases per (notification year, onset year), to audit disagreeing dates."""
    return count_by(cases, "notified_year", "onset_year")


def outcome_frequency(cases: DataFrame, column: str = "outcome_label") -> DataFrame:
    """Count and share of cases per value of ``column``, with a total row."""
    return frequency_table(cases, column)


def age_band_by_year(cases: DataFrame) -> DataFrame:
    """Cases per (onset year, age band); no year filter."""
    return count_by(cases, "onset_year", "age_band")


def classification_by_year(cases: DataFrame) -> DataFrame:
    """Cases per (onset year, classification label); no year filter."""
    return count_by(cases, "onset_year", "classification_label")


def facility_counts(cases: DataFrame) -> DataFrame:
    """Cases per notifying facility, its name and onset year."""
    return count_by(cases, "id_unidade", "facility_name", "onset_year")


def facility_type_counts(cases: DataFrame) -> DataFrame:
    """Cases per type and municipality of the notifying facility."""
    return count_by(cases, "facility_type", "facility_municipality")


def notifying_area_ranking(cases: DataFrame) -> DataFrame:
    """Cases per notifying municipality with its name, largest first."""
    return count_by(cases, "id_municip", "notifying_area").orderBy(
        F.desc("cases"), F.asc_nulls_last("id_municip"), F.asc_nulls_last("notifying_area")
    )


def residence_notifying_flow(cases: DataFrame) -> DataFrame:
    """Cases per (residence code, notifying code), flagging care at home."""
    return count_by(cases, "id_mn_resi", "id_municip").selectExpr(
        "id_mn_resi", "id_municip", "id_mn_resi = id_municip AS same_place", "cases"
    )


def residents_elsewhere(cases: DataFrame) -> DataFrame:
    """Cases whose residence matched no municipality, by residence state and code."""
    return count_by(cases.where("residence IS NULL"), "sg_uf", "id_mn_resi")


# --- reference SQL (DuckDB, over the raw input tables) ----------------------


def _crosstab_sql(row: str, col: str) -> str:
    return CASES_SQL + f""", pairs AS (
  SELECT CAST({row} AS VARCHAR) AS row_value, CAST({col} AS VARCHAR) AS col_value, count(*) AS cases
  FROM cases GROUP BY ALL)
SELECT row_value, col_value, FALSE AS row_total, FALSE AS col_total, cases FROM pairs
UNION ALL SELECT row_value, NULL, FALSE, TRUE, sum(cases)::BIGINT FROM pairs GROUP BY row_value
UNION ALL SELECT NULL, col_value, TRUE, FALSE, sum(cases)::BIGINT FROM pairs GROUP BY col_value
UNION ALL SELECT NULL, NULL, TRUE, TRUE, coalesce(sum(cases), 0)::BIGINT FROM pairs"""


def _count_sql(*keys: str, where: str = "TRUE") -> str:
    return CASES_SQL + f"SELECT {', '.join(keys)}, count(*) AS cases FROM cases WHERE {where} GROUP BY ALL"


TOTAL_NOTIFICATIONS_SQL = CASES_SQL + "SELECT count(*) AS cases FROM cases"
PREGNANCY_BY_SEX_SQL = _crosstab_sql("gestation_label", "cs_sexo")
AGE_BAND_BY_SEX_SQL = _crosstab_sql("age_band", "cs_sexo")
TYPE_BY_RACE_SQL = _crosstab_sql("tp_not", "race_label")
TYPE_BY_AUTOCHTHONY_SQL = _crosstab_sql("tp_not", "autochthony_label")
CRITERION_BY_CLASSIFICATION_SQL = _crosstab_sql("criterion_label", "classification_label")
TYPE_BY_OUTCOME_SQL = _crosstab_sql("tp_not", "outcome_label")
WEEK_BY_YEAR_ALL_SQL = _count_sql("onset_week", "onset_year")
YEAR_AGREEMENT_SQL = _count_sql("notified_year", "onset_year")
AGE_SEX_PYRAMID_SQL = CASES_SQL + """SELECT onset_year, age_band, cs_sexo, count(*) AS cases,
  count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY onset_year) AS share FROM cases GROUP BY 1, 2, 3"""
PREGNANT_PROBABLE_BY_YEAR_SQL = CASES_SQL + """SELECT onset_year, gestation_label, count(*) AS cases FROM cases
WHERE NOT coalesce(upper(classification_label) IN ('DESCARTADO', '2'), FALSE) AND cs_sexo = 'F'
  AND gestation_label IN ('1ºTrimestre', '2ºTrimestre', '3ºTrimestre', 'Idade gestacional Ignorada')
  AND onset_year BETWEEN 2016 AND 2024 GROUP BY 1, 2"""
AGE_BAND_BY_YEAR_SQL = _count_sql("onset_year", "age_band")
CLASSIFICATION_BY_YEAR_SQL = _count_sql("onset_year", "classification_label")
FACILITY_COUNTS_SQL = _count_sql("id_unidade", "facility_name", "onset_year")
_AT_WIDTH = "CASE WHEN regexp_full_match({0}, '[0-9]{{1,6}}') THEN lpad({0}, 7, '0') ELSE {0} END"
FACILITY_TYPE_COUNTS_SQL = CASES_SQL + f""", types AS (
  SELECT CAST(id_unidade AS VARCHAR) AS code, tp_unidade, CAST(id_municip AS VARCHAR) AS place FROM facilities),
plain AS (SELECT u.id_unidade FROM unified u
  LEFT JOIN municipalities a ON CAST(a.id_mn_resi AS VARCHAR) = u.id_mn_resi
  LEFT JOIN municipalities b ON CAST(b.id_mn_resi AS VARCHAR) = u.id_municip WHERE u.sg_uf_not = '25')
SELECT t.tp_unidade AS facility_type, t.place AS facility_municipality, count(*) AS cases
FROM plain p LEFT JOIN types t ON {_AT_WIDTH.format('t.code')} = {_AT_WIDTH.format('p.id_unidade')} GROUP BY ALL"""
NOTIFYING_AREA_RANKING_SQL = _count_sql("id_municip", "notifying_area")
RESIDENCE_NOTIFYING_FLOW_SQL = CASES_SQL + (
    "SELECT id_mn_resi, id_municip, id_mn_resi = id_municip AS same_place, count(*) AS cases FROM cases GROUP BY ALL")
RESIDENTS_ELSEWHERE_SQL = _count_sql("sg_uf", "id_mn_resi", where="residence IS NULL")
FREQUENCY_TABLE_SQL = CASES_SQL + f""", counts AS (SELECT outcome_label AS value, count(*) AS cases FROM cases GROUP BY 1),
tot AS (SELECT coalesce(sum(cases), 0)::BIGINT AS n FROM counts),
rows_ AS (
  SELECT value, FALSE AS is_total, cases, 100.0 * cases / n AS percent FROM counts, tot
  UNION ALL SELECT NULL, TRUE, n, 100.0 FROM tot)
SELECT value, is_total, cases, percent, printf('%.1f%%', {duck_round('percent', 1)}) AS percent_text FROM rows_"""
