"""Physical plans: lookups broadcast, filters pushed to the scan, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import re
import tempfile

from arbowatch import jobs
from arbowatch.plans import cases as case_plans
from arbowatch.plans.arrival import weekly_nowcast
from tests.conftest import LEGACY_SCHEMA, RECENT_SCHEMA, legacy_row, recent_row


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_case_table_plan(spark, sf001):
    plan = plan_text(jobs.total_notifications(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "PushedFilters: [IsNotNull(sg_uf_not), EqualTo(sg_uf_not,25)]" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_reports_prune_columns(spark, sf001):
    plan = plan_text(jobs.weekly_counts(spark, sf001))
    legacy_scan = [line for line in plan.splitlines() if "notif_legacy" in line][0]
    assert "ds_obs" not in plan and "cs_raca" not in legacy_scan


def test_crosstab_expands_aggregated_pairs_only(spark, sf001):
    plan = plan_text(jobs.age_band_by_sex(spark, sf001))
    # The grouping-set expansion sits above the first aggregation of pairs.
    expand_at = plan.index("Expand")
    assert "HashAggregate" in plan[expand_at:]


def test_numbering_never_uses_a_single_partition(spark, sf001):
    plan = plan_text(jobs.case_lookups(spark, sf001))
    assert "SinglePartition" not in plan.split("Window")[0] or "__block" in plan
    assert "hashpartitioning(__block" in plan


def test_names_are_attached_after_cases_are_numbered(spark, sf001):
    plan = plan_text(jobs.case_lookups(spark, sf001))
    # Plans are listed from the last step down.
    assert 0 < plan.index("__place") < plan.index("row_number()")
    assert "__offset" in re.search(r"row_number\(\) windowspecdefinition\((\w+)", plan)[1]


def test_cases_have_the_same_numbers_whether_names_are_attached_before_or_after(spark):
    codes = ["250010", "250020", "250030", None]
    # Of three rows with one number, two are the same.
    legacy = [legacy_row(rec_no=k, id_mn_resi=code, id_municip=codes[k % 3], id_unidade=str(k % 4))
              for k in range(12) for code in (codes[k % 4], codes[k % 4], "250010")]
    recent = [recent_row(id_mn_resi=codes[k % 3], id_municip=codes[k % 4], id_unidade=str(k % 3)) for k in range(12)]
    # Codes with several names, the same name twice, and none.
    municipalities = [(250010, "B"), (250010, "A"), (250010, "A"), (250020, None), (250020, "C")]
    facilities = [(1, "X", "t", 250010), (1, "X", None, 250010), (1, "X", None, 250010), (2, None, None, None), (2, "W", "t", None)]
    folder = tempfile.mkdtemp(prefix="arbowatch-numbers-")
    spark.createDataFrame(recent, RECENT_SCHEMA).coalesce(1).write.parquet(f"{folder}/recent")
    tables = (
        spark.createDataFrame(legacy, LEGACY_SCHEMA), spark.read.parquet(f"{folder}/recent"),
        spark.createDataFrame(municipalities, "id_mn_resi bigint, municipio string"),
        spark.createDataFrame(facilities, "id_unidade bigint, no_unidade string, tp_unidade string, id_municip bigint"))
    for width in (None, 7):
        after = case_plans.joined_cases(*tables, numbered=True, facility_width=width)
        before = case_plans.joined_cases(*tables, numbered=True, facility_width=width, max_broadcast_rows=0)
        assert after.schema.simpleString() == before.schema.simpleString()
        rows = sorted(after.collect(), key=lambda r: r.case_id)
        assert rows == sorted(before.collect(), key=lambda r: r.case_id)
        assert [r.case_id for r in rows] == list(range(1, len(rows) + 1)) and len(rows) > 48


def test_lookups_past_the_broadcast_bound_join_by_shuffle_with_the_same_rows(spark, sf001):
    from arbowatch.plans import cases as case_plans
    from arbowatch.sources.lookups import load_facilities, load_municipalities
    from arbowatch.sources.tables import Inputs

    inp = Inputs(spark, sf001)
    state = case_plans.state_cases(case_plans.landed_extracts(inp.legacy, inp.recent))
    muni, fac = load_municipalities(inp.municipalities), load_facilities(inp.facilities)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = case_plans.attach_lookups(state, muni, fac, max_broadcast_rows=10)
        plan = plan_text(shuffled)
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
        broadcast = case_plans.attach_lookups(state, muni, fac)
        columns = ["nu_notific", "id_municip", "residence", "notifying_area", "facility_name"]
        assert sorted(map(tuple, shuffled.select(columns).collect()), key=repr) == \
            sorted(map(tuple, broadcast.select(columns).collect()), key=repr)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_filters_and_pruning_reach_the_scan(spark, sf001):
    plan = plan_text(jobs.age_band_by_sex(spark, sf001))
    assert "RoundRobinPartitioning" not in plan
    legacy_scan = [line for line in plan.splitlines() if "notif_legacy" in line][0]
    assert "EqualTo(sg_uf_not,25)" in legacy_scan and "dt_digita" not in legacy_scan


def test_charts_parse_each_date_twice_at_most(spark, sf001):
    for job in (jobs.control_chart, jobs.area_control_chart, jobs.annual_incidence):
        optimized = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        # Once to filter each extract by year, once for the stacked rows.
        assert optimized.count("yyyyMMdd") <= 3


def test_control_charts_scan_each_extract_table_once(spark, sf001):
    for job in (jobs.control_chart, jobs.area_control_chart):
        plan = plan_text(job(spark, sf001))
        scans = [line for line in plan.splitlines() if "FileScan parquet" in line or "BatchScan" in line]
        assert sum("notif_legacy" in line for line in scans) == 1


def test_the_nowcast_counts_cases_once_and_reads_only_that_count(spark, sf001):
    plan = jobs.weekly_nowcast(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "parquet" not in plan and "yyyyMMdd" not in plan


def test_nowcast_of_missing_early_repeated_and_year_crossing_dates(spark):
    dates = [
        ("2023-12-31", "2024-01-01"), ("2024-01-01", "2024-01-02"),  # one week, two onset years
        ("2024-01-07", "2024-01-08"), ("2024-01-07", "2024-01-08"), ("2024-01-09", "2024-01-15"),
        ("2024-01-14", "2024-01-14"), ("2024-01-15", "2024-01-16"), ("2024-01-20", "2024-01-20"),
        ("2024-01-20", "2024-01-10"), (None, "2024-01-28"), ("2024-01-21", None), (None, None),
        ("2015-12-31", "2016-01-20"), ("2024-12-31", "2025-01-01"),
    ]
    cases = spark.createDataFrame(dates, "onset string, notified string").selectExpr(
        "CAST(onset AS DATE) AS onset_date", "CAST(notified AS DATE) AS notified_date", "year(onset) AS onset_year",
        "year(notified) AS notified_year")
    # After a week, the first two weeks' four cases had grown to five.
    assert sorted((str(r.week_start), r.cases, r.estimate) for r in weekly_nowcast(cases).collect()) == [
        ("2023-12-31", 2, 2.0), ("2024-01-07", 3, 3.0), ("2024-01-14", 3, 3.75)]
    assert weekly_nowcast(cases.limit(0)).collect() == []


def test_code_of_the_case_table_is_small_enough_to_be_compiled(spark, raw_tables, write_inputs):
    legacy, recent, municipalities, facilities = raw_tables([legacy_row()], [recent_row()])
    folder = write_inputs({"notif_legacy": legacy, "notif_recent": recent, "municipalities": municipalities,
                           "facilities": facilities})
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan has no code before it runs
    try:
        shown = io.StringIO()
        with contextlib.redirect_stdout(shown):
            jobs.build_case_table(spark, folder).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", shown.getvalue())]
    # The JVM never compiles longer methods.
    assert sizes and max(sizes) <= 8000
