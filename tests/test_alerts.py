"""Seasonal thresholds, level shifts and smoothed rates against plain versions of their definitions."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from arbowatch.plans.alerts import expected_and_upper, fit_season, level_shifts, season_terms, seasonal_alerts

SUNDAY = dt.date(2016, 1, 3)


@pytest.fixture(scope="module")
def series():
    """Made-up weekly counts: a season with a past outbreak, few cases, none, and a rise at the end."""
    rng = np.random.default_rng(2)
    t = np.arange(469)
    usual = np.exp(1.2 + 0.001 * t + np.sin(2 * np.pi * t / 52.18))
    outbreak = rng.poisson(usual)
    outbreak[100:115] *= 12
    rising = rng.poisson(2.0, 469)
    rising[440:] += 30
    rare = np.where(t % 30 == 0, 3, 0)
    return {"a": outbreak, "b": rising, "c": rare, "d": np.zeros(469, dtype=int)}


@pytest.fixture(scope="module")
def tables(spark, series):
    rows = [(code, week, int(n)) for code, weeks in series.items() for week, n in enumerate(weeks) if n] + [("x", 3, 9)]
    return (spark.createDataFrame(rows, "code string, week int, cases bigint"),
            spark.createDataFrame([(c,) for c in [*series, "a", None]], "code string"))


def test_the_fit_is_the_most_likely_one(series):
    terms, past = season_terms(469)[:417], series["a"][:417].astype(float)
    weights = np.linspace(0.2, 1, 417)
    beta = fit_season(past, weights, terms)
    mean = np.exp(terms @ beta)
    # The likelihood is concave, so the point without slope is its only top.
    assert np.abs(terms.T @ (weights * (past - mean))).max() < 1e-6 * past.sum()


def test_alerts_follow_their_definition(spark, series, tables):
    found = {(r.code, r.week_start): r for r in seasonal_alerts(*tables).collect()}
    assert len(found) == 4 * 52
    expected, upper = expected_and_upper(series["b"])
    for k in range(52):
        row = found["b", SUNDAY + dt.timedelta(weeks=417 + k)]
        assert (row.cases, row.alert) == (series["b"][417 + k], series["b"][417 + k] > row.upper)
        assert (row.expected, row.upper) == pytest.approx((expected[k], upper[k]))
        assert found["c", row.week_start].upper is None and found["d", row.week_start].alert is None
        assert found["b", row.week_start].alert or k < 23
    # The threshold lies two standard units above the mean, and the outbreak of the past hardly raises it.
    t = np.arange(417, 469)
    usual = np.exp(1.2 + 0.001 * t + np.sin(2 * np.pi * t / 52.18))
    assert np.abs(np.log(expected_and_upper(series["a"])[0] / usual)).max() < 0.5


def test_shifts_match_a_loop_over_weeks(spark, series, tables):
    want = set()
    for code, cases in series.items():
        middle = [SUNDAY + dt.timedelta(weeks=t, days=3) for t in range(469)]
        number = [(d.timetuple().tm_yday - 1) // 7 + 1 for d in middle]
        usual = [np.mean([cases[s] for s in range(469) if number[s] == number[t] and middle[s].year <= 2023]) for t in range(469)]
        c, run = 0.0, []
        for t in range(470):
            c = max(0.0, c + cases[t] * math.log(2) - usual[t]) if t < 469 else 0.0
            if c > 1e-9:
                run.append((t, c))
                continue
            if run and max(e for _, e in run) >= 5:
                peak = max(run, key=lambda r: (r[1], -r[0]))
                alarm = next(t for t, e in run if e >= 5)
                span = range(run[0][0], peak[0] + 1)
                want.add((code, *(SUNDAY + dt.timedelta(weeks=t) for t in (run[0][0], alarm, peak[0])), round(peak[1], 6),
                          int(sum(cases[t] for t in span)), round(float(sum(usual[t] for t in span)), 6)))
            run = []
    found = {(r.code, r.shift_week, r.alarm_week, r.peak_week, round(r.evidence, 6), r.cases, round(r.expected, 6))
             for r in level_shifts(*tables).collect()}
    assert found == want and {r[0] for r in found} >= {"a", "b"}
