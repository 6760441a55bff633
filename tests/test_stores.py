"""Landed stores and the stream: round trips, reruns and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from arbowatch import jobs
from arbowatch.plans import trends
from arbowatch.sources import store
from arbowatch.streaming.weekly import run_weekly_counts_stream, save_counts
from tests.conftest import legacy_row, recent_row


def _inputs(spark, raw_tables, write_inputs, legacy, recent):
    leg, rec, mun, fac = raw_tables(legacy, recent)
    return write_inputs({"notif_legacy": leg, "notif_recent": rec, "municipalities": mun, "facilities": fac})


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_landing_round_trip(spark, raw_tables, write_inputs):
    legacy = [legacy_row(rec_no=1, extract_year=2016, dt_obito=dt.date(2016, 5, 1)),
              legacy_row(rec_no=2, extract_year=2017, nu_idade_n="4033  ")]
    # Made-up free-text note with a line break, quotes and separators.
    recent = [recent_row(ds_obs=' "retorno"; ver\nexame, ok '), recent_row(cs_sexo="NA", dt_sin_pri="0000-00-00")]
    folder = _inputs(spark, raw_tables, write_inputs, legacy, recent)
    landed = jobs.land_legacy_extracts(spark, folder)
    assert landed.columns[:3] == ["rec_no", "extract_year", "nu_notific"]
    rows = {r.rec_no: r for r in landed.collect()}
    assert rows["1"].dt_obito == "2016-05-01" and rows["2"].nu_idade_n == "4033  " and rows["1"].extract_year == "2016"
    recent_landed = {r.cs_sexo: r for r in jobs.land_recent_extracts(spark, folder).collect()}
    assert recent_landed["M"].ds_obs == '"retorno"; ver\nexame, ok'
    assert recent_landed[None].dt_sin_pri == "0000-00-00"


def test_refresh_extract_year_is_idempotent(spark, raw_tables, write_inputs):
    legacy = [legacy_row(rec_no=i, extract_year=2016 + i % 3) for i in range(9)]
    recent = [recent_row(extract_year=2024), recent_row(extract_year=2024), recent_row(extract_year=2023)]
    folder = _inputs(spark, raw_tables, write_inputs, legacy, recent)
    first = _multiset(jobs.refresh_extract_year(spark, folder, 2024))
    again = _multiset(jobs.refresh_extract_year(spark, folder, 2024))
    other = _multiset(jobs.refresh_extract_year(spark, folder, 2016))
    assert first == again == other == [("2016", 3), ("2017", 3), ("2018", 3), ("2023", 1), ("2024", 2)]


def test_upsert_replaces_only_matching_keys(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="arbowatch-upsert-"), "table")
    first = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    store.upsert(spark, first, path, ["k"], buckets=4)
    second = spark.createDataFrame([("b", 20), (None, 30), ("c", 4)], "k string, v int")
    merged = _multiset(store.upsert(spark, second, path, ["k"], buckets=4))
    assert merged == sorted([("a", 1), ("b", 20), (None, 30), ("c", 4)], key=repr)
    again = store.upsert(spark, second, path, ["k"], buckets=4)
    assert _multiset(again) == merged


def test_validate_quarantines_invalid_rows(spark, raw_tables, write_inputs):
    legacy = [legacy_row(rec_no=1, cs_raca="0"), legacy_row(rec_no=2)]
    recent = [recent_row(dt_sin_pri="2023-02-30"), recent_row(nu_idade_n="40A1", cs_gestant="NA")]
    folder = _inputs(spark, raw_tables, write_inputs, legacy, recent)
    counts = {(r.extract_year, r.field): (r.checked, r.invalid) for r in jobs.validate_extracts(spark, folder).collect()}
    assert counts[("2020", "cs_raca")] == (2, 1)
    assert counts[("2024", "dt_sin_pri")] == (2, 1)
    assert counts[("2024", "nu_idade_n")] == (2, 1)
    assert counts[("2024", "cs_gestant")] == (1, 0)
    quarantine = spark.read.parquet(jobs._store(spark, folder, "quarantine"))
    assert quarantine.count() == 3


def test_stream_restart_counts_each_row_once(spark, raw_tables, write_inputs):
    days = [dt.date(2016, 1, 3) + dt.timedelta(days=9 * i) for i in range(40)]
    legacy = [legacy_row(rec_no=i, dt_sin_pri=d, dt_notific=d) for i, d in enumerate(days)]
    leg, rec, mun, fac = raw_tables(legacy, [recent_row(dt_sin_pri="2024-02-01")])
    folder = tempfile.mkdtemp(prefix="arbowatch-stream-inputs-")
    mun.write.parquet(os.path.join(folder, "municipalities.parquet"))
    fac.write.parquet(os.path.join(folder, "facilities.parquet"))
    rec.write.parquet(os.path.join(folder, "notif_recent.parquet"))
    legacy_dir = os.path.join(folder, "notif_legacy.parquet")
    leg.where("rec_no < 25").write.parquet(legacy_dir)
    out = tempfile.mkdtemp(prefix="arbowatch-stream-out-")
    run_weekly_counts_stream(spark, folder, out)
    # More rows arrive, including late ones for weeks already counted.
    leg.where("rec_no >= 25").write.mode("append").parquet(legacy_dir)
    run_weekly_counts_stream(spark, folder, out)
    final = run_weekly_counts_stream(spark, folder, out)
    batch = trends.weekly_counts(jobs._cases(spark, folder))
    assert _multiset(final) == _multiset(batch)
    assert final.agg(F.sum("cases")).first()[0] == 41


def test_published_case_table_equals_the_built_one_and_reruns_alike(spark, test_data_root):
    import collections
    import glob

    odd = os.path.join(test_data_root, "odd")
    columns = ["case_id", "nu_notific", "id_municip", "residence", "onset_year", "age_band", "classification_label"]
    built = collections.Counter(map(tuple, jobs.build_case_table(spark, odd).select(columns).collect()))
    first = jobs.publish_case_table(spark, odd)
    assert collections.Counter(map(tuple, first.select(columns).collect())) == built
    folder = jobs._store(spark, odd, "case_table")
    assert glob.glob(os.path.join(folder, "onset_year=2016")) and glob.glob(os.path.join(folder, "onset_year=__HIVE_DEFAULT_PARTITION__"))
    again = jobs.publish_case_table(spark, odd)
    assert collections.Counter(map(tuple, again.select(columns).collect())) == built


def test_published_reports_hold_what_the_reports_compute(spark, test_data_root):
    import collections

    odd = os.path.join(test_data_root, "odd")
    summary = {r.report: (r.rows, r.path) for r in jobs.publish_reports(spark, odd).collect()}
    assert "case_table" in summary and len(summary) == 48
    for name in ("control_chart", "area_incidence", "completeness_scorecard", "age_band_by_sex"):
        rows, path = summary[name]
        direct = getattr(jobs, name)(spark, odd)
        saved = spark.read.parquet(path).select(*direct.columns)
        assert rows == direct.count()

        def bag(df):
            # Doubles to 6 decimals: sums of the same values in another order differ in the last bits.
            return collections.Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r)
                                       for r in df.collect())

        assert bag(saved) == bag(direct)


def test_validate_with_nothing_invalid_counts_zero_failures(spark, raw_tables, write_inputs):
    folder = _inputs(spark, raw_tables, write_inputs, [legacy_row(rec_no=1), legacy_row(rec_no=2)], [recent_row()])
    rows = jobs.validate_extracts(spark, folder).collect()
    assert rows and all(r.invalid == 0 for r in rows)
    assert {(r.extract_year, r.field): r.checked for r in rows}[("2020", "cs_raca")] == 2


def test_stream_of_delimited_recent_extracts_counts_each_row_once(spark, raw_tables, write_inputs):
    from arbowatch.sources.files import write_delimited

    days = [f"2024-{m:02d}-{d:02d}" for m in (1, 2, 3) for d in (3, 12, 21)]
    # Made-up notes for the test, with quotes and a line break.
    recent = [recent_row(nu_notific=f"{i:07d}", dt_sin_pri=day, ds_obs='febre "alta"\nmanchas' if i % 2 else None)
              for i, day in enumerate(days)]
    leg, rec, mun, fac = raw_tables([legacy_row(rec_no=1)], recent)
    folder = write_inputs({"notif_legacy": leg, "notif_recent": rec.limit(0), "municipalities": mun,
                           "facilities": fac})
    incoming = os.path.join(tempfile.mkdtemp(prefix="arbowatch-stream-csv-"), "recent")
    year_dir = os.path.join(incoming, "extract_year=2024")
    first = rec.where("nu_notific < '0000005'").drop("extract_year")
    write_delimited(first, year_dir)
    out = tempfile.mkdtemp(prefix="arbowatch-stream-out-")
    run_weekly_counts_stream(spark, folder, out, recent_delimited_dir=incoming)
    write_delimited(rec.where("nu_notific >= '0000005'").drop("extract_year"), year_dir, mode="append")
    final = run_weekly_counts_stream(spark, folder, out, recent_delimited_dir=incoming)
    batch_folder = write_inputs({"notif_legacy": leg, "notif_recent": rec, "municipalities": mun, "facilities": fac})
    assert _multiset(final) == _multiset(trends.weekly_counts(jobs._cases(spark, batch_folder)))
    assert final.where("onset_year = 2024").agg(F.sum("cases")).first()[0] == len(days)


def test_new_extracts_are_counted_by_the_next_report(spark, raw_tables, write_inputs):
    folder = _inputs(spark, raw_tables, write_inputs, [legacy_row(rec_no=1)], [recent_row()])
    assert jobs.total_notifications(spark, folder).first()[0] == 2
    raw_tables([legacy_row(rec_no=2)], [])[0].write.mode("append").parquet(f"{folder}/notif_legacy.parquet")
    assert jobs.total_notifications(spark, folder).first()[0] == 3


def test_refresh_refills_a_store_whose_first_fill_was_stopped(spark, raw_tables, write_inputs):
    legacy = [legacy_row(rec_no=i, extract_year=2016 + i % 3) for i in range(9)]
    folder = _inputs(spark, raw_tables, write_inputs, legacy, [recent_row(extract_year=2024)])
    path = jobs._store(spark, folder, "case_store")
    # What a stopped first fill leaves: one year's files and no success marker.
    raw_tables(legacy[:1], [])[0].write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{path}/extract_year=2016")
    assert not store.exists(spark, path)
    assert _multiset(jobs.refresh_extract_year(spark, folder, 2024)) == [("2016", 3), ("2017", 3), ("2018", 3), ("2024", 1)]


def test_refresh_empties_a_year_that_has_no_rows_left_and_keeps_the_others(spark, raw_tables, write_inputs):
    folder = _inputs(spark, raw_tables, write_inputs, [legacy_row(extract_year=2016)], [recent_row(extract_year=2024)])
    jobs.refresh_extract_year(spark, folder, 2024)
    raw_tables([], [recent_row(extract_year=2023)])[1].write.mode("overwrite").parquet(f"{folder}/notif_recent.parquet")
    assert _multiset(jobs.refresh_extract_year(spark, folder, 2024)) == [("2016", 1)]


def test_upsert_keeps_its_number_of_buckets_and_writes_few_files(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="arbowatch-upsert-"), "table")
    rows = spark.range(0, 1000, numPartitions=8).selectExpr("cast(id AS string) AS k", "cast(id AS int) AS v")
    store.upsert(spark, rows, path, ["k"], buckets=4)
    assert len(spark.read.parquet(path).inputFiles()) <= 8
    assert store.upsert(spark, rows, path, ["k"], buckets=7).count() == 1000


def test_stream_counts_old_files_and_only_its_own(spark, raw_tables, write_inputs):
    legacy = [legacy_row(rec_no=i) for i in range(3)]
    folder = _inputs(spark, raw_tables, write_inputs, legacy, [recent_row()])
    raw_tables(legacy, [])[0].write.parquet(f"{folder}/notif_legacy.parquet.bak")
    out = tempfile.mkdtemp(prefix="arbowatch-stream-")
    run_weekly_counts_stream(spark, folder, out)
    raw_tables([legacy_row(rec_no=9)], [])[0].write.mode("append").parquet(f"{folder}/notif_legacy.parquet")
    newest = max((os.path.join(f"{folder}/notif_legacy.parquet", f) for f in os.listdir(f"{folder}/notif_legacy.parquet")
                  if f.endswith(".parquet")), key=os.path.getmtime)
    os.utime(newest, (1_000_000_000, 1_000_000_000))
    assert run_weekly_counts_stream(spark, folder, out).agg(F.sum("cases")).first()[0] == 5


def test_stream_counts_are_summed_in_many_tasks_and_saved_in_one_file(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="arbowatch-counts-"), "counts")
    save_counts(spark.range(0, 8, 1, 4).selectExpr("id", "spark_partition_id() AS task"), path)
    saved = spark.read.parquet(path)
    assert len(saved.inputFiles()) == 1
    assert {r.task for r in saved.collect()} == {0, 1, 2, 3}


def test_small_partitions_get_one_file_and_keep_their_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="arbowatch-small-"), "table")
    rows = spark.range(0, 90, 1, 3).selectExpr("id", "CASE WHEN id % 10 = 1 THEN 1999 WHEN id % 10 > 1 THEN 2016 END AS year")
    store.write_partitioned(rows, path, ["year"], replace_all=True, gather=False)
    assert len(spark.read.parquet(path).inputFiles()) == 9
    store.gather_small_partitions(spark, path, "year", max_rows=20)
    saved = spark.read.parquet(path)
    folders = [f.split("/")[-2] for f in saved.inputFiles()]
    assert sorted(folders) == ["year=1999", *["year=2016"] * 3, "year=__HIVE_DEFAULT_PARTITION__"]
    assert _multiset(saved.select("id", "year")) == _multiset(rows)
