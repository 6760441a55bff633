"""Outbreaks in space and time: the circles of areas and runs of weeks with more cases than population predicts.

Cases are counted once per area and week. From every area a circle grows over
its nearest neighbours, and running sums give the cases of each circle in each
run of weeks. Random replicates, which share cases out by population alone,
tell how high such a search scores by chance; each is a task of its own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbowatch.functions.dates import parse_date
from arbowatch.plans.clusters import polygon_rings

# The Sunday that begins week 0 of the weekly area counts, and how many weeks there are (to the end of 2024).
FIRST_SUNDAY = dt.date(2016, 1, 3)
STUDY_WEEKS = 469

LONGEST_RUN = 8
REPLICATES = 99
# A circle grows until it holds this share of all residents.
LARGEST_SHARE = 0.5
# Centres searched by one task.
CENTRES = 256

_ZONES = ("centre string, areas int, first_week date, weeks int, cases bigint, expected double, score double,"
          " p_value double")


def weekly_area_counts(state_rows: DataFrame, first: dt.date = FIRST_SUNDAY, weeks: int = STUDY_WEEKS) -> DataFrame:
    """Cases per code of residence and onset week: ``code``, ``week`` (from 0), ``cases``; weeks without cases are absent."""
    onset = state_rows.selectExpr("id_mn_resi AS code", f"{parse_date('dt_sin_pri')} AS onset")
    numbered = onset.selectExpr("code", f"CAST(floor(datediff(onset, DATE'{first}') / 7) AS INT) AS week")
    return numbered.where(f"code IS NOT NULL AND week BETWEEN 0 AND {weeks - 1}").groupBy("code", "week").agg(
        F.expr("count(1) AS cases"))


def _middles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for code, wkb in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            rings = polygon_rings(wkb or b"")
            if rings:
                points = np.vstack(rings)
                middle = (points.min(axis=0) + points.max(axis=0)) / 2
                yield pa.RecordBatch.from_pydict({"code": [code], "lon": [float(middle[0])], "lat": [float(middle[1])]})


def area_middles(boundaries: DataFrame) -> DataFrame:
    """Six-digit code and the middle of the coordinate ranges of every outline."""
    return boundaries.selectExpr("left(cd_mun, length(cd_mun) - 1) AS code", "geometry").mapInArrow(
        _middles, "code string, lon double, lat double")


@dataclass(frozen=True)
class Scan:
    """Weekly cases, residents and places of all areas, ordered by code."""

    codes: list[str]
    cases: np.ndarray
    residents: np.ndarray
    lon: np.ndarray
    lat: np.ndarray

    def redrawn(self, seed: int) -> Scan:
        """The same cases of every week, each in an area drawn by residents."""
        shares = self.residents / self.residents.sum()
        drawn = np.random.default_rng(seed).multinomial(self.cases.sum(axis=0), shares).T
        return Scan(self.codes, drawn, self.residents, self.lon, self.lat)

    def circle(self, centre: int) -> tuple[np.ndarray, np.ndarray]:
        """The areas of the largest circle, nearest first, and the share of residents of each circle."""
        lon, lat = np.radians(self.lon), np.radians(self.lat)
        half = np.sin((lat - lat[centre]) / 2) ** 2 + np.cos(lat) * np.cos(lat[centre]) * np.sin((lon - lon[centre]) / 2) ** 2
        half[centre] = -1
        order = np.argsort(half, kind="stable")
        shares = np.cumsum(self.residents[order]) / self.residents.sum()
        size = max(1, int((shares <= LARGEST_SHARE).sum()))
        return order[:size], shares[:size]

    def zones(self, centre: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For every length of run: its weeks, and observed and expected cases by circle and first week."""
        order, shares = self.circle(centre)
        sums = np.pad(np.cumsum(np.cumsum(self.cases[order], axis=0), axis=1), ((0, 0), (1, 0)))
        total = np.append(0, np.cumsum(self.cases.sum(axis=0)))
        for weeks in range(1, min(LONGEST_RUN, self.cases.shape[1]) + 1):
            yield weeks, sums[:, weeks:] - sums[:, :-weeks], np.outer(shares, total[weeks:] - total[:-weeks])


def likelihood_ratio(cases: np.ndarray, expected: np.ndarray, total: int) -> np.ndarray:
    """How much better a raised rate inside explains the cases than one rate everywhere; 0 unless more than expected."""
    with np.errstate(divide="ignore", invalid="ignore"):
        outside = total - cases
        score = cases * np.log(cases / expected) + np.where(outside > 0, outside * np.log(outside / (total - expected)), 0)
    return np.where(cases > expected, score, 0.0)


def highest_score(scan: Scan, centres: range) -> float:
    """The highest score of all zones around these centres."""
    total, best = int(scan.cases.sum()), 0.0
    for centre in centres:
        for _, cases, expected in scan.zones(centre):
            more = cases - expected
            # No score is above more^2 (1 / 2e + 1 / (N - e)), so logarithms are taken of few zones.
            open_zones = (more > 0) & (more * more * (total + expected) >= 2 * best * expected * (total - expected))
            if open_zones.any():
                best = max(best, float(likelihood_ratio(cases[open_zones], expected[open_zones], total).max()))
    return best


def best_zone(scan: Scan, centre: int) -> tuple[int, int, int, int, float, float]:
    """Areas, first week, weeks, cases, expected and score of the highest zone around a centre.

    On a tie the zone with fewest areas counts, then fewest weeks, then the earliest.
    """
    total, found = int(scan.cases.sum()), []
    for weeks, cases, expected in scan.zones(centre):
        scores = likelihood_ratio(cases, expected, total)
        size, first = np.unravel_index(int(scores.argmax()), scores.shape)
        found.append((-float(scores[size, first]), int(size) + 1, weeks, int(first),
                      int(cases[size, first]), float(expected[size, first])))
    score, areas, weeks, first, cases, expected = min(found)
    return areas, first, weeks, cases, expected, -score


def space_time_outbreaks(
    counts: DataFrame, residents: DataFrame, middles: DataFrame, first: dt.date = FIRST_SUNDAY,
    weeks: int = STUDY_WEEKS, replicates: int = REPLICATES,
) -> DataFrame:
    """The most unusual circle and run of weeks around every area, with a p-value.

    ``counts`` are weekly area counts, ``residents`` has ``code`` and
    ``residents``, ``middles`` has ``code``, ``lon`` and ``lat``; areas in both
    of the latter take part.  A circle holds at most half of all residents
    and a run at most 8 weeks.  ``p_value`` is the share of searches, the
    real one among them, in which chance scores as high anywhere.
    """
    spark = counts.sparkSession
    # One row for each area, and one number for each area and week, however many cases there are.
    places = residents.join(middles, "code").orderBy("code").toPandas()
    codes = places["code"].tolist()
    row = {code: i for i, code in enumerate(codes)}
    cases = np.zeros((len(codes), weeks), dtype=np.int64)
    known = counts.join(F.broadcast(spark.createDataFrame([(c,) for c in codes], "code string")), "code")
    for code, week, n in known.select("code", "week", "cases").toPandas().itertuples(index=False):
        cases[row[code], week] = n
    scan = Scan(codes, cases, *(places[c].to_numpy(dtype=float) for c in ("residents", "lon", "lat")))
    blocks = [range(at, min(at + CENTRES, len(codes))) for at in range(0, len(codes), CENTRES)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task in batch.column("id").to_pylist():
                replicate, block = divmod(task, len(blocks))
                score = highest_score(scan.redrawn(replicate), blocks[block])
                yield pa.RecordBatch.from_pydict({"replicate": [replicate], "score": [score]})

    tasks = replicates * len(blocks)
    chance = spark.range(0, tasks, 1, max(1, tasks)).mapInArrow(search, "replicate bigint, score double")
    highest = np.array([r.score for r in chance.groupBy("replicate").agg(F.max("score").alias("score")).collect()])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for centre in batch.column("id").to_pylist():
                areas, start, length, found, expected, score = best_zone(scan, centre)
                yield pa.RecordBatch.from_pydict({
                    "centre": [codes[centre]], "areas": pa.array([areas], pa.int32()),
                    "first_week": [first + dt.timedelta(weeks=start)], "weeks": pa.array([length], pa.int32()),
                    "cases": [found], "expected": [expected], "score": [score],
                    "p_value": [(1 + int((highest >= score).sum())) / (replicates + 1)],
                })

    return spark.range(0, len(codes), 1, max(1, len(codes) // 16)).mapInArrow(report, _ZONES)
