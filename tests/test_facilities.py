"""Distinct facilities per period from sketches, against exact counts."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

from arbowatch import jobs
from arbowatch.plans.cases import landed_extracts, state_cases
from arbowatch.plans.facilities import distinct_by_period, monthly_sketches
from arbowatch.sources.tables import Inputs
from tests.conftest import RECENT_SCHEMA, recent_row


def test_a_facility_counts_once_in_a_period(spark):
    rows = [recent_row(id_unidade=f, dt_notific=d) for f, d in [
        ("1", "2023-01-05"), ("1", "2023-03-01"), ("2", "2023-03-31"), ("01", "2023-03-31"), (None, "2023-02-01"),
        ("3", "2025-01-01"), ("4", None)]]
    sketches = monthly_sketches(spark.createDataFrame(rows, RECENT_SCHEMA), range(2023, 2025))
    found = {(r.first_month, r.last_month): r.facilities for r in distinct_by_period(sketches, range(2023, 2025)).collect()}
    assert len(found) == 24 * 25 // 2
    january, february, march = (dt.date(2023, m, 1) for m in (1, 2, 3))
    assert [found[january, january], found[february, february], found[march, march], found[january, march]] == [1, 0, 3, 3]


def test_estimates_stay_within_their_error(spark, test_data_root):
    folder = os.path.join(test_data_root, "sf0.01")
    inp = Inputs(spark, folder)
    rows = state_cases(landed_extracts(inp.legacy, inp.recent)).selectExpr(
        "id_unidade", "coalesce(try_to_date(dt_notific, 'yyyy-M-d'), try_to_date(dt_notific, 'yyyyMMdd')) AS d")
    seen = defaultdict(set)
    for facility, month in rows.where("id_unidade IS NOT NULL AND year(d) BETWEEN 2016 AND 2024").selectExpr(
            "id_unidade", "CAST(trunc(d, 'month') AS DATE)").distinct().collect():
        seen[month].add(facility)
    found = jobs.facilities_by_period(spark, folder).collect()
    assert len(found) == 5886
    for r in found:
        exact = len(set().union(*(f for month, f in seen.items() if r.first_month <= month <= r.last_month)))
        assert abs(r.facilities - exact) <= 0.07 * exact
