"""Reading yearly extract files: delimited text and mixed layouts, as exact round trips."""

from __future__ import annotations

import collections
import os
import tempfile

from arbowatch.sources.extracts import land_delimited, land_typed, unify
from arbowatch.sources.files import read_delimited, read_extract_years, write_delimited
from tests.conftest import RECENT_SCHEMA, recent_row


def _bag(df, columns):
    return collections.Counter(tuple(r) for r in df.select(*columns).collect())


def _write_years(df, template, layout):
    years = sorted(r[0] for r in df.select("extract_year").distinct().collect())
    for year in years:
        rows = df.where(f"extract_year = {year}")
        if layout == "csv":
            write_delimited(rows.drop("extract_year"), template.format(year=year))
        else:
            rows.write.parquet(template.format(year=year))
    return years


def test_delimited_text_keeps_quotes_separators_and_line_breaks(spark):
    # Made-up free-text notes for the test, with the characters that break naive parsing.
    notes = ['disse "febre", dor; manchas', "linha um\nlinha dois", "  com brancos  ", "NA", "", None,
             'aspas ""duplas""', "fim com virgula,"]
    rows = [recent_row(nu_notific=f"{i:07d}", ds_obs=n, cs_sexo=" F ") for i, n in enumerate(notes)]
    df = spark.createDataFrame(rows, RECENT_SCHEMA).drop("extract_year")
    folder = tempfile.mkdtemp(prefix="arbowatch-csv-")
    write_delimited(df, folder)
    back = land_delimited(read_delimited(spark, folder))
    assert back.count() == len(notes)
    assert _bag(back, df.columns) == _bag(land_delimited(df), df.columns)


def test_delimited_years_round_trip_the_recent_extracts(spark, test_data_root):
    recent = spark.read.parquet(os.path.join(test_data_root, "odd", "notif_recent.parquet"))
    template = os.path.join(tempfile.mkdtemp(prefix="arbowatch-years-"), "recent_{year}")
    years = _write_years(recent, template, "csv")
    got = read_extract_years(spark, template, {y: "csv" for y in years})
    expected = land_delimited(recent)
    assert sorted(got.columns) == sorted(expected.columns)
    assert _bag(got, expected.columns) == _bag(expected, expected.columns)


def test_mixed_layouts_stack_like_the_unified_table(spark, test_data_root):
    odd = os.path.join(test_data_root, "odd")
    legacy = spark.read.parquet(os.path.join(odd, "notif_legacy.parquet"))
    recent = spark.read.parquet(os.path.join(odd, "notif_recent.parquet"))
    root = tempfile.mkdtemp(prefix="arbowatch-mixed-")
    template = os.path.join(root, "extract_{year}")
    layouts = {y: "parquet" for y in _write_years(legacy, template, "parquet")}
    layouts.update({y: "csv" for y in _write_years(recent, template, "csv")})
    got = read_extract_years(spark, template, layouts)
    expected = unify(land_typed(legacy), land_delimited(recent))
    assert sorted(got.columns) == sorted(expected.columns)
    assert _bag(got, expected.columns) == _bag(expected, expected.columns)
