"""Each analysis against its DuckDB reference SQL.

Two data folders are used: the sf0.01 tables and ``odd``, a copy of the same
tables with extra nulls, repeated rows and repeated lookup keys.

Results are compared as multisets of rows, with doubles to 6 decimals.
"""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from arbowatch import jobs
from arbowatch.plans import cases, quality, tables

INPUTS = ("notif_legacy", "notif_recent", "municipalities", "facilities", "populations", "boundaries")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.date()
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, test_data_root):
    return os.path.join(test_data_root, request.param)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for name in INPUTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}.parquet')")
    return con


def test_case_lookups_numbering(spark, data_dir, duck):
    df = jobs.case_lookups(spark, data_dir)
    rows = df.collect()
    assert sorted(r.case_id for r in rows) == list(range(1, len(rows) + 1))
    got = collections.Counter(tuple(r)[1:] for r in rows)
    expected = collections.Counter(duck.sql(cases.CASES_SQL + (
        "SELECT rec_no, extract_year, nu_notific, id_mn_resi, residence, id_municip, notifying_area, id_unidade, "
        "facility_name FROM cases")).fetchall())
    assert got == expected
