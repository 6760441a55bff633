"""The space-time scan against a version that scores every zone by itself, on made-up maps."""

from __future__ import annotations

import datetime as dt
import math
import struct

import numpy as np
import pytest

from arbowatch.plans.outbreaks import (
    Scan, area_middles, best_zone, highest_score, likelihood_ratio, space_time_outbreaks, weekly_area_counts)
from tests.conftest import RECENT_SCHEMA, recent_row


def _distance(scan, a, b):
    """Great-circle distance by the angle between the places' unit vectors."""
    def vector(i):
        lon, lat = math.radians(scan.lon[i]), math.radians(scan.lat[i])
        return np.array([math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)])

    return math.acos(min(1.0, float(vector(a) @ vector(b))))


def plain_zones(scan, centre):
    """(score, areas, weeks, first, cases, expected) of every zone around a centre."""
    near = sorted(range(len(scan.codes)), key=lambda i: (i != centre, round(_distance(scan, centre, i), 12), i))
    everyone, total = scan.residents.sum(), int(scan.cases.sum())
    for k in range(1, len(near) + 1):
        inside = near[:k]
        if k > 1 and scan.residents[inside].sum() > everyone / 2:
            break
        for weeks in range(1, 9):
            for first in range(scan.cases.shape[1] - weeks + 1):
                c = int(scan.cases[inside, first : first + weeks].sum())
                e = scan.cases[:, first : first + weeks].sum() * scan.residents[inside].sum() / everyone
                score = 0.0
                if c > e:
                    score = c * math.log(c / e) + ((total - c) * math.log((total - c) / (total - e)) if c < total else 0)
                yield score, k, weeks, first, c, e


@pytest.fixture(scope="module")
def scan():
    rng = np.random.default_rng(5)
    cases = rng.poisson(2.0, (11, 14))
    cases[3:5, 6:9] += 9
    return Scan([f"c{i:02}" for i in range(11)], cases, rng.integers(100, 900, 11).astype(float),
                rng.uniform(-40, -30, 11), rng.uniform(-9, -5, 11))


def test_best_zones_match_scoring_each(scan):
    for centre in range(11):
        zones = list(plain_zones(scan, centre))
        top = max(z[0] for z in zones)
        want = min((z for z in zones if z[0] > top - 1e-9), key=lambda z: z[1:4])
        areas, first, weeks, cases, expected, score = best_zone(scan, centre)
        assert (areas, weeks, first, cases) == want[1:5]
        assert (expected, score) == pytest.approx((want[5], want[0]))
    tops = [max(z[0] for z in plain_zones(scan, centre)) for centre in range(11)]
    assert highest_score(scan, range(11)) == pytest.approx(max(tops))
    assert highest_score(scan, range(2)) == pytest.approx(max(tops[:2]))
    redrawn = scan.redrawn(7)
    assert (redrawn.cases.sum(axis=0) == scan.cases.sum(axis=0)).all() and (redrawn.cases != scan.cases).any()


def test_a_planted_outbreak_stands_out_and_chance_does_not(spark, scan):
    def run(cases):
        counts = spark.createDataFrame(
            [(code, week, int(n)) for code, row in zip(scan.codes, cases, strict=True) for week, n in enumerate(row) if n]
            + [("elsewhere", 1, 50)], "code string, week int, cases bigint")
        places = [(c, int(r), float(x), float(y)) for c, r, x, y in zip(scan.codes, scan.residents, scan.lon, scan.lat, strict=True)]
        table = spark.createDataFrame(places, "code string, residents bigint, lon double, lat double")
        return {r.centre: r for r in space_time_outbreaks(
            counts, table.select("code", "residents"), table.select("code", "lon", "lat"), weeks=cases.shape[1]).collect()}

    found = run(scan.cases)
    assert len(found) == 11 and found["c03"].p_value == 0.01
    start = (found["c03"].first_week - dt.date(2016, 1, 3)).days // 7
    assert start <= 6 and start + found["c03"].weeks >= 9
    calm = run(scan.redrawn(1000).cases)
    assert min(r.p_value for r in calm.values()) > 0.02
    nothing = run(np.zeros((11, 3), dtype=int))
    assert {(r.areas, r.weeks, r.cases, r.score, r.p_value) for r in nothing.values()} == {(1, 1, 0, 0.0, 1.0)}


def test_a_zone_with_all_cases_has_a_finite_score():
    assert likelihood_ratio(np.array([5, 1]), np.array([1.0, 1.0]), 5) == pytest.approx([5 * math.log(5), 0])


def test_counts_and_middles(spark):
    rows = [recent_row(dt_sin_pri=d, id_mn_resi=c) for d, c in [
        ("2016-01-02", "1"), ("2016-01-03", "1"), ("20160109", "1"), ("2016-01-10", "1"), ("2024-12-28", "2"),
        ("2024-12-29", "2"), (None, "2"), ("2016-01-05", None)]]
    counts = weekly_area_counts(spark.createDataFrame(rows, RECENT_SCHEMA))
    assert {tuple(r) for r in counts.collect()} == {("1", 0, 2), ("1", 1, 1), ("2", 468, 1)}
    square = struct.pack("<BIII10d", 1, 3, 1, 5, 0, 0, 4, 0, 4, 2, 0, 2, 0, 0)
    outlines = spark.createDataFrame([("2500106", square), ("2500205", None)], "cd_mun string, geometry binary")
    assert [tuple(r) for r in area_middles(outlines).collect()] == [("250010", 2.0, 1.0)]
