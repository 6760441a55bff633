"""Entry points: one function per analysis, taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as Parquet
(``notif_legacy``, ``notif_recent``, ``municipalities``, ``facilities``,
``populations``, ``boundaries``).  Each function builds its plan from those
tables and returns a lazy DataFrame; the jobs that maintain stores write
them under the session's shared folder (see ``arbowatch.config``) before
returning what they wrote.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbowatch.config import shared_dir, store_dir
from arbowatch.plans import (
    alerts, arrival, audit, cases as case_plans, clusters, facilities, geography, outbreaks, outlines, persons, pregnancies,
    quality, tables, trends,
)
from arbowatch.sources import lookups, store
from arbowatch.sources.extracts import SOURCE_FILE, SOURCE_ROW, land_delimited, land_typed, with_source_position
from arbowatch.sources.tables import Inputs
from arbowatch.streaming.revisions import run_revised_counts_stream
from arbowatch.streaming.weekly import run_weekly_counts_stream


# Digits of a health facility's code.
FACILITY_CODE_WIDTH = 7


def _cases(spark: SparkSession, data_dir: str, with_position: bool = False) -> DataFrame:
    """The case table's plan, built anew so that it lists the files there are now."""
    inp = Inputs(spark, data_dir)
    return case_plans.prepare_cases(inp.legacy, inp.recent, inp.municipalities, inp.facilities,
                                    with_position=with_position)


def _unified(spark: SparkSession, data_dir: str, with_position: bool = False) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return case_plans.landed_extracts(inp.legacy, inp.recent, with_position)


def _areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.distinct_areas(lookups.load_boundaries(Inputs(spark, data_dir).boundaries))


def _populations(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.load_populations(Inputs(spark, data_dir).populations)


def _boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.load_boundaries(Inputs(spark, data_dir).boundaries)


def _store(spark: SparkSession, data_dir: str, name: str) -> str:
    """Store folder for ``name``, kept apart per input folder."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return store_dir(spark, f"inputs-{tag}/{name}")


# --- lookups ----------------------------------------------------------------

def load_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality lookup as text codes with names, every line kept."""
    return lookups.load_municipalities(Inputs(spark, data_dir).municipalities)


def load_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility lookup as text codes with name, type and municipality."""
    return lookups.load_facilities(Inputs(spark, data_dir).facilities)


def load_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population per upper-cased municipality name."""
    return _populations(spark, data_dir)


def load_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality outlines with the upper-cased name as area key."""
    return _boundaries(spark, data_dir)


# --- case table -------------------------------------------------------------

def build_case_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared case table, numbered, with every derived field."""
    inp = Inputs(spark, data_dir)
    return case_plans.derive_fields(case_plans.joined_cases(
        inp.legacy, inp.recent, inp.municipalities, inp.facilities, numbered=True))


def case_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """State cases numbered 1..N with residence, notifying area and facility names."""
    inp = Inputs(spark, data_dir)
    return case_plans.case_lookups(case_plans.joined_cases(
        inp.legacy, inp.recent, inp.municipalities, inp.facilities, numbered=True))


def case_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per case: age code decoded into years and bands."""
    return case_plans.case_ages(_cases(spark, data_dir))


def case_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per case: parsed dates, month name, epidemiological weeks and years."""
    return case_plans.case_calendar(_cases(spark, data_dir))


def case_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per case: the six coded fields with their labels."""
    return case_plans.case_labels(_cases(spark, data_dir))


# --- counts and cross-tables ------------------------------------------------

def total_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of cases notified in the state."""
    return tables.total_notifications(_cases(spark, data_dir))


def pregnancy_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pregnancy by sex with margins, in long form."""
    return tables.pregnancy_by_sex(_cases(spark, data_dir))


def age_band_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age band by sex with margins, in long form."""
    return tables.age_band_by_sex(_cases(spark, data_dir))


def type_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notification type by race with margins, in long form."""
    return tables.type_by_race(_cases(spark, data_dir))


def type_by_autochthony(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notification type by local acquisition with margins, in long form."""
    return tables.type_by_autochthony(_cases(spark, data_dir))


def criterion_by_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmation criterion by classification with margins, in long form."""
    return tables.criterion_by_classification(_cases(spark, data_dir))


def type_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notification type by outcome with margins, in long form."""
    return tables.type_by_outcome(_cases(spark, data_dir))


def week_by_year_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per onset week and onset year, all years and nulls included."""
    return tables.week_by_year_all(_cases(spark, data_dir))


def year_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per notification year and onset year."""
    return tables.year_agreement(_cases(spark, data_dir))


def frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of cases per outcome label, with a total row."""
    return tables.outcome_frequency(_cases(spark, data_dir))


def age_band_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per onset year and age band."""
    return tables.age_band_by_year(_cases(spark, data_dir))


def classification_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per onset year and classification label."""
    return tables.classification_by_year(_cases(spark, data_dir))


def age_sex_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per onset year, age band and sex, with shares of the year."""
    return tables.age_sex_pyramid(_cases(spark, data_dir))


def pregnant_probable_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probable cases in pregnant women per onset year and gestational period."""
    return tables.pregnant_probable_by_year(_cases(spark, data_dir))


def pregnancy_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies at birth by the period of pregnancy at infection; every infected pregnancy is saved with its births."""
    path, births = _store(spark, data_dir, "followed_pregnancies"), Inputs(spark, data_dir).births
    found = pregnancies.infected_pregnancies(case_plans.state_cases(_unified(spark, data_dir)))
    pregnancies.followed_pregnancies(found, births).write.mode("overwrite").parquet(path)
    return pregnancies.pregnancy_outcomes(spark.read.parquet(path), births)


def facility_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per notifying facility and onset year."""
    return tables.facility_counts(_cases(spark, data_dir))


def linked_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """One number per patient over notifications that probably describe the same one."""
    return persons.linked_notifications(Inputs(spark, data_dir).patients)


def facility_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per type and municipality of the notifying facility, codes matched at their full width."""
    inp = Inputs(spark, data_dir)
    return tables.facility_type_counts(case_plans.joined_cases(
        inp.legacy, inp.recent, inp.municipalities, inp.facilities, facility_width=FACILITY_CODE_WIDTH))


def notifying_area_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per notifying municipality, largest first."""
    return tables.notifying_area_ranking(_cases(spark, data_dir))


def residence_notifying_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per residence and notifying municipality."""
    return tables.residence_notifying_flow(_cases(spark, data_dir))


def residents_elsewhere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases whose residence matches no municipality, by residence state and code."""
    return tables.residents_elsewhere(_cases(spark, data_dir))


# --- time -------------------------------------------------------------------

def annual_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per onset year from 2016, keyed by 1 January."""
    return trends.annual_series(_cases(spark, data_dir))


def annual_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases, population and incidence per onset year 2016-2024."""
    return trends.annual_incidence(_cases(spark, data_dir))


def confirmed_incidence_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed cases, population and incidence per onset year."""
    return trends.confirmed_incidence_by_year(_cases(spark, data_dir))


def case_fatality_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed cases, deaths from the disease and lethality per onset year."""
    return trends.case_fatality_by_year(_cases(spark, data_dir))


def indicator_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual indicators by year with mean, median, mode, sd and cv."""
    return trends.indicator_statistics(trends.annual_incidence(_cases(spark, data_dir)))


def week_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly counts with one zero-filled column per year 2016-2024."""
    return trends.week_by_year(_cases(spark, data_dir))


def weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per onset year and week, 2016-2024."""
    return trends.weekly_counts(_cases(spark, data_dir))


def weekly_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean, sd and limits over 2016-2023."""
    return trends.weekly_baseline(_cases(spark, data_dir))


def control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly control chart: 2016-2023 baseline beside the 2024 counts."""
    return trends.control_chart_weekly(_cases(spark, data_dir))


def control_chart_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control chart with weeks without cases counted as zeros."""
    return trends.control_chart_filled(_cases(spark, data_dir))


def weekly_counts_epi_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per epidemiological year and week, 2016-2024."""
    return trends.weekly_counts_epi_year(_cases(spark, data_dir))


def monthly_onset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per onset year and month."""
    return trends.monthly_onset_counts(_cases(spark, data_dir))


def notification_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onset-to-notification delay statistics per notification year."""
    return trends.notification_delay_stats(_cases(spark, data_dir))


def notification_delay_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onset-to-notification delay statistics per notifying municipality."""
    return trends.notification_delay_by_area(_cases(spark, data_dir))


def facilities_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct notifying facilities in every period of months, from one stored summary per month."""
    path = _store(spark, data_dir, "facility_sketches")
    facilities.monthly_sketches(case_plans.state_cases(_unified(spark, data_dir))).write.mode("overwrite").parquet(path)
    return facilities.distinct_by_period(spark.read.parquet(path))


def facility_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cases each facility notified within 7 days of onset, per notification year."""
    return trends.facility_timeliness(_cases(spark, data_dir))


def silent_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks with and without notifications per municipality, with its longest and current silence."""
    return arrival.silent_areas(_cases(spark, data_dir), load_municipalities(spark, data_dir))


def weekly_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per onset week, and an estimate that allows for notifications still to come."""
    return arrival.weekly_nowcast(_cases(spark, data_dir))


# --- geography --------------------------------------------------------------

def area_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per residence area, largest first."""
    return geography.area_ranking(_cases(spark, data_dir))


def distinct_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct upper-cased municipality names of the boundary table."""
    return _areas(spark, data_dir)


def area_count_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boundaries with case counts, count bands and colours."""
    return geography.area_count_bands(_cases(spark, data_dir), _boundaries(spark, data_dir))


def area_by_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mapped area by classification, zero-filled."""
    return geography.area_by_classification(_cases(spark, data_dir), _areas(spark, data_dir))


def probable_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probable cases per residence area."""
    return geography.probable_by_area(_cases(spark, data_dir))


def area_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probable cases, population and incidence per mapped area."""
    return geography.area_incidence(_cases(spark, data_dir), _areas(spark, data_dir), _populations(spark, data_dir))


def area_incidence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boundaries with incidence, incidence band and colour."""
    inc = geography.area_incidence(_cases(spark, data_dir), _areas(spark, data_dir), _populations(spark, data_dir))
    return geography.area_incidence_bands(inc, _boundaries(spark, data_dir))


def incidence_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring municipalities with high or low incidence, and outliers among them."""
    return clusters.incidence_clusters(area_incidence(spark, data_dir), _boundaries(spark, data_dir))


def space_time_outbreaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Around every municipality, the areas and weeks whose cases most exceed what population predicts."""
    counts = outbreaks.weekly_area_counts(case_plans.state_cases(_unified(spark, data_dir)))
    residents = Inputs(spark, data_dir).tracts.groupBy(F.expr("CAST(id_municip AS STRING)").alias("code")).agg(
        F.sum("residents").alias("residents"))
    return outbreaks.space_time_outbreaks(counts, residents, outbreaks.area_middles(_boundaries(spark, data_dir)))


def region_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlines of the health regions, merged from those of their census tracts."""
    return outlines.region_outlines(Inputs(spark, data_dir).tracts, "health_region")


def light_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census tract outlines with fewer points and no gaps between neighbours."""
    shared_dir(spark)
    return outlines.light_outlines(Inputs(spark, data_dir).tracts, "tract_code")


def area_incidence_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probable cases and incidence per mapped area and onset year 2016-2024."""
    return geography.area_incidence_by_year(_cases(spark, data_dir), _areas(spark, data_dir),
                                            _populations(spark, data_dir))


def area_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly control chart per residence area."""
    return geography.area_control_chart(_cases(spark, data_dir))


def _weekly_codes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Cases per code of residence and onset week, and the codes of all municipalities."""
    counts = outbreaks.weekly_area_counts(case_plans.state_cases(_unified(spark, data_dir)))
    return counts, load_municipalities(spark, data_dir).select("code")


def seasonal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks of 2024 per municipality beside the count that trend and season let expect."""
    return alerts.seasonal_alerts(*_weekly_codes(spark, data_dir))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of weeks in which a municipality's cases stayed at about twice their usual level."""
    return alerts.level_shifts(*_weekly_codes(spark, data_dir))


def smoothed_area_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidence per municipality, small ones drawn towards their neighbours."""
    return clusters.smoothed_rates(area_incidence(spark, data_dir), _boundaries(spark, data_dir))


def area_weekly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-weeks of 2024 above their area's upper control limit."""
    return geography.area_weekly_alerts(_cases(spark, data_dir))


# --- data quality -------------------------------------------------------------

def out_of_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases with onset in 1930-2015, per year and in total."""
    return quality.out_of_period(_cases(spark, data_dir))


def date_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases with an implausible or missing onset or notification date."""
    return quality.date_anomalies(_cases(spark, data_dir))


def date_anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and percentage of date anomalies."""
    return quality.date_anomaly_rate(_cases(spark, data_dir))


def basic_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded completeness of age, sex and pregnancy."""
    return quality.basic_completeness(_cases(spark, data_dir))


def completeness_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness and grade for seven fields."""
    return quality.completeness_scorecard(_cases(spark, data_dir))


def completeness_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness scorecard per notification year."""
    return quality.completeness_by_year(_cases(spark, data_dir))


def implausible_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative ages or males with any pregnancy label (rule as written)."""
    return quality.implausible_count(_cases(spark, data_dir))


def implausible_count_intended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative ages or males recorded as pregnant (corrected rule)."""
    return quality.implausible_count(_cases(spark, data_dir), intended=True)


def consistency_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three consistency flags per case, rules as written."""
    return quality.consistency_flags(_cases(spark, data_dir))


def consistency_flags_intended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three consistency flags per case, rules as intended."""
    return quality.consistency_flags(_cases(spark, data_dir), intended=True)


def consistency_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consistency and grade per rule, rules as written."""
    return quality.consistency_scorecard(_cases(spark, data_dir))


def consistency_scorecard_intended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consistency and grade per rule, rules as intended."""
    return quality.consistency_scorecard(_cases(spark, data_dir), intended=True)


def closure_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days to closure and timeliness class per case."""
    return quality.closure_class(_cases(spark, data_dir))


def closure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage per closure class with a total row."""
    return quality.closure_table(_cases(spark, data_dir))


def closure_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closure classes per notification year."""
    return quality.closure_by_year(_cases(spark, data_dir))


# --- audits -----------------------------------------------------------------

def unmatched_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case codes that match no lookup row, per role."""
    return audit.unmatched_lookup_keys(_cases(spark, data_dir))


def duplicate_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup codes listed more than once."""
    inp = Inputs(spark, data_dir)
    return audit.duplicate_lookup_keys(lookups.load_municipalities(inp.municipalities),
                                       lookups.load_facilities(inp.facilities))


def repeated_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """State notifications whose content occurs more than once."""
    return audit.repeated_notifications(case_plans.state_cases(_unified(spark, data_dir)))


def latest_notification_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per notification key, upserted into its store."""
    merged = audit.latest_notification_version(case_plans.state_cases(_unified(spark, data_dir)))
    return store.upsert(spark, merged, _store(spark, data_dir, "notification_versions"),
                        list(audit.NOTIFICATION_KEY))


def notification_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each notification with its period of validity."""
    return audit.notification_history(case_plans.state_cases(_unified(spark, data_dir)))


# --- ingestion and stores ---------------------------------------------------

def unify_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All extracts stacked into one all-text table."""
    return _unified(spark, data_dir)


def land_legacy_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the typed extracts as text, partitioned by extract year; returns the landed rows."""
    raw = Inputs(spark, data_dir).legacy
    path = _store(spark, data_dir, "landed_legacy")
    store.write_partitioned(land_typed(raw), path, ["extract_year"], replace_all=True)
    return store.read_partitioned(spark, path, raw.columns, {"extract_year": "string"})


def land_recent_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the delimited extracts trimmed and null-normalised, with a stable row number."""
    raw = Inputs(spark, data_dir).recent
    landed = land_delimited(with_source_position(raw), keep=(SOURCE_FILE, SOURCE_ROW))
    path = _store(spark, data_dir, "landed_recent")
    store.write_partitioned(landed, path, ["extract_year"], replace_all=True)
    return store.read_partitioned(spark, path, raw.columns, {"extract_year": "string"})


def refresh_extract_year(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Replace one extract year of the case store; returns rows per extract year.

    A missing or half-filled store is first filled with every year.  Only the
    partition of ``year`` is then rewritten, also when the extract no longer
    has rows for it, so a repeated or resumed run leaves the same store.
    """
    path = _store(spark, data_dir, "case_store")
    unified = _unified(spark, data_dir)
    if not store.exists(spark, path):
        store.write_partitioned(unified, path, ["extract_year"], replace_all=True)
    store.replace_partition(unified.where(f"extract_year = '{int(year)}'"), path, "extract_year", int(year))
    landed = store.read_partitioned(spark, path, unified.columns, {"extract_year": "string"})
    return landed.groupBy("extract_year").agg(F.expr("count(1) AS rows"))


def validate_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid values per extract year and field; rows carrying any are quarantined."""
    unified = _unified(spark, data_dir)
    path = _store(spark, data_dir, "quarantine")
    store.write_partitioned(unified.where(audit.any_invalid()), path, ["extract_year"], replace_all=True)
    # The set-aside rows, read back with the unified schema (an empty store has no files to infer it from).
    flagged = spark.read.schema(unified.schema).parquet(path).select(*unified.columns)
    return audit.validation_counts(unified, flagged=flagged)


def publish_case_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the numbered case table partitioned by onset year; returns it as stored."""
    numbered = build_case_table(spark, data_dir)
    path = _store(spark, data_dir, "case_table")
    # Numbering has gathered the rows by source, so most tasks hold few onset years; only the rare years need gathering.
    store.write_partitioned(numbered, path, ["onset_year"], replace_all=True, gather=False)
    store.gather_small_partitions(spark, path, "onset_year")
    return store.read_partitioned(spark, path, numbered.columns, {"onset_year": "int"})


def weekly_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly counts maintained by a restartable stream over the extract files."""
    return run_weekly_counts_stream(spark, data_dir, _store(spark, data_dir, "weekly_counts_stream"))


def revised_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly counts per municipality and classification, each notification counted as last revised."""
    return run_revised_counts_stream(spark, data_dir, _store(spark, data_dir, "revised_counts_stream"))


# Reports written at the same time by ``publish_reports``.
PUBLISH_PARALLELISM = 4


# Reports saved by ``publish_reports``: output name and the plan building it
# from the published case table (and, for maps, the area inputs).
def _report_plans(cases: DataFrame, areas: DataFrame, populations: DataFrame, boundaries: DataFrame) -> dict:
    incidence = geography.area_incidence(cases, areas, populations)
    return {
        "pregnancy_by_sex": tables.pregnancy_by_sex(cases),
        "age_band_by_sex": tables.age_band_by_sex(cases),
        "type_by_race": tables.type_by_race(cases),
        "type_by_autochthony": tables.type_by_autochthony(cases),
        "criterion_by_classification": tables.criterion_by_classification(cases),
        "type_by_outcome": tables.type_by_outcome(cases),
        "week_by_year_all": tables.week_by_year_all(cases),
        "year_agreement": tables.year_agreement(cases),
        "frequency_table": tables.outcome_frequency(cases),
        "age_band_by_year": tables.age_band_by_year(cases),
        "classification_by_year": tables.classification_by_year(cases),
        "age_sex_pyramid": tables.age_sex_pyramid(cases),
        "pregnant_probable_by_year": tables.pregnant_probable_by_year(cases),
        "facility_counts": tables.facility_counts(cases),
        "notifying_area_ranking": tables.notifying_area_ranking(cases),
        "residence_notifying_flow": tables.residence_notifying_flow(cases),
        "residents_elsewhere": tables.residents_elsewhere(cases),
        "confirmed_incidence_by_year": trends.confirmed_incidence_by_year(cases),
        "case_fatality_by_year": trends.case_fatality_by_year(cases),
        "weekly_counts": trends.weekly_counts(cases),
        "weekly_baseline": trends.weekly_baseline(cases),
        "control_chart_filled": trends.control_chart_filled(cases),
        "monthly_onset_counts": trends.monthly_onset_counts(cases),
        "notification_delay_stats": trends.notification_delay_stats(cases),
        "notification_delay_by_area": trends.notification_delay_by_area(cases),
        "facility_timeliness": trends.facility_timeliness(cases),
        "area_control_chart": geography.area_control_chart(cases),
        "area_weekly_alerts": geography.area_weekly_alerts(cases),
        "basic_completeness": quality.basic_completeness(cases),
        "completeness_by_year": quality.completeness_by_year(cases),
        "closure_by_year": quality.closure_by_year(cases),
        "annual_series": trends.annual_series(cases),
        "annual_incidence": trends.annual_incidence(cases),
        "indicator_statistics": trends.indicator_statistics(trends.annual_incidence(cases)),
        "week_by_year": trends.week_by_year(cases),
        "control_chart": trends.control_chart_weekly(cases),
        "area_ranking": geography.area_ranking(cases),
        "area_count_bands": geography.area_count_bands(cases, boundaries),
        "area_by_classification": geography.area_by_classification(cases, areas),
        "probable_by_area": geography.probable_by_area(cases),
        "area_incidence": incidence,
        "area_incidence_bands": geography.area_incidence_bands(incidence, boundaries),
        "completeness_scorecard": quality.completeness_scorecard(cases),
        "consistency_scorecard": quality.consistency_scorecard(cases),
        "closure_table": quality.closure_table(cases),
        "out_of_period": quality.out_of_period(cases),
        "date_anomaly_rate": quality.date_anomaly_rate(cases),
    }


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the case table, then save every report from it; returns (report, rows, path).

    Reports read the published table, so each is a narrow scan of the
    columns it needs rather than a rebuild from the extracts.  Each output
    is replaced as a whole on every run.
    """
    published = publish_case_table(spark, data_dir)
    reports = _report_plans(published, _areas(spark, data_dir), _populations(spark, data_dir),
                            _boundaries(spark, data_dir))
    def save(item):
        name, df = item
        path = _store(spark, data_dir, f"reports/{name}")
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path).agg(F.expr("count(1) AS rows")).selectExpr(
            f"'{name}' AS report", "rows", f"'{path}' AS path")

    # Reports are small jobs over one table; running a few at a time keeps
    # the cluster busy while each one is planned.
    with ThreadPoolExecutor(max_workers=PUBLISH_PARALLELISM) as pool:
        saved = list(pool.map(save, reports.items()))
    summaries = [published.agg(F.expr("count(1) AS rows")).selectExpr(
        "'case_table' AS report", "rows", f"'{_store(spark, data_dir, 'case_table')}' AS path")] + saved
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out
