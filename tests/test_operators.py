"""DataFrame operators: cross-tables, pivots, frequency, row statistics, control limits, ids, lookups, union."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arbowatch.operators.control import control_chart
from arbowatch.operators.crosstab import crosstab_long, pivot_counts
from arbowatch.operators.ids import sequential_ids
from arbowatch.operators.joins import lookup
from arbowatch.sources.extracts import unify


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_crosstab_margins_keep_nulls_apart(spark):
    df = spark.createDataFrame([("Não", "F"), ("Não", "F"), ("Não", None), (None, "M")], "g string, s string")
    got = rows(crosstab_long(df, "g", "s"), "row_value", "col_value", "row_total", "col_total", "cases")
    assert got == sorted([
        ("Não", "F", False, False, 2), ("Não", None, False, False, 1), (None, "M", False, False, 1),
        ("Não", None, False, True, 3), (None, None, False, True, 1),
        (None, "F", True, False, 2), (None, "M", True, False, 1), (None, None, True, False, 1),
        (None, None, True, True, 4),
    ], key=repr)


def test_crosstab_of_no_cases_has_zero_grand_total(spark):
    df = spark.createDataFrame([], "g string, s string")
    assert rows(crosstab_long(df, "g", "s"), "row_total", "col_total", "cases") == [(True, True, 0)]


def test_pivot_fixed_columns_and_fill(spark):
    counts = spark.createDataFrame([(1, 2016, 3), (1, 2018, 2), (2, None, 5)], "w int, y int, cases bigint")
    got = pivot_counts(counts, "w", "y", [2016, 2017, 2018, None], ["a", "b", "c", "NA"])
    assert rows(got, "w", "a", "b", "c", "NA") == [(1, 3, 0, 2, 0), (2, 0, 0, 0, 5)]
    got = pivot_counts(counts, "w", "y", [2016], ["a"], fill=None)
    assert rows(got, "w", "a") == [(1, 3), (2, None)]


def test_control_chart_example(spark):
    counts = spark.createDataFrame(
        [(2016, 1, 1), (2017, 1, 5), (2018, 1, 9), (2024, 1, 2), (2016, 2, 10), (2017, 2, 11), (2018, 2, 12),
         (2016, 53, 3), (2024, 30, 7)], "y int, w int, cases bigint")
    got = rows(control_chart(counts, ["w"], "y", (2016, 2023), 2024), "w", "mean", "sd", "upper", "lower", "current")
    assert got == sorted([(1, 5.0, 4.0, 13.0, 0.0, 2), (2, 11.0, 1.0, 13.0, 9.0, None),
                          (53, 3.0, None, None, None, None)], key=repr)


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_sequential_ids_are_gap_free(spark, partitions):
    df = spark.range(0, 5000).selectExpr("'src' AS tag", "id AS pos", "CAST(id % 3 AS STRING) AS name")
    dup = df.unionByName(df.where("pos % 10 = 0")).repartition(partitions)
    out = sequential_ids(dup, ["tag"], "pos", ["name"], block_rows=700)
    ids = sorted(r.case_id for r in out.select("case_id").collect())
    assert ids == list(range(1, 5501))
    assert out.columns[0] == "case_id"


def test_sequential_ids_shuffle_their_source_once_and_number_rows_without_one(spark):
    rows = spark.range(0, 40, 1, 3).selectExpr("IF(id % 4 = 0, NULL, concat('f', id % 4)) AS file", "IF(id = 9, NULL, id) AS pos")
    out = sequential_ids(rows, ["file"], "pos", block_rows=10)
    assert "named_struct" not in out._jdf.queryExecution().executedPlan().toString()
    numbered = [(r.file, r.pos) for r in sorted(out.collect(), key=lambda r: r.case_id)]
    first = [(None, i) for i in range(0, 40, 4)]
    # A row without position comes before the others of its file.
    assert numbered == first + [("f1", None), *[("f1", i) for i in range(1, 40, 4) if i != 9]] + [
        (f"f{k}", i) for k in (2, 3) for i in range(k, 40, 4)]
    assert {r.case_id for r in out.collect()} == set(range(1, 41))


def test_lookup_absent_and_repeated_keys(spark):
    facts = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    dim = spark.createDataFrame([("a", "A1"), ("a", "A2"), ("c", "C")], "code string, name string")
    got = rows(lookup(facts, dim, "k", "code"), "k", "name")
    assert got == sorted([("a", "A1"), ("a", "A2"), ("b", None), (None, None)], key=repr)


def test_unify_by_name_with_missing_columns(spark):
    a = spark.createDataFrame([("1", "2")], "A string, B string")
    b = spark.createDataFrame([("x", "3")], "C string, A string")
    out = unify(a, b)
    assert out.columns == ["A", "B", "C"]
    assert rows(out, "A", "B", "C") == [("1", "2", None), ("3", None, "x")]
