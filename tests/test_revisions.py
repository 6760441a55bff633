"""Counts that follow revisions, against a recount of all rows that have arrived."""

from __future__ import annotations

import collections
import datetime as dt
import os
import random
import tempfile
from arbowatch.streaming.revisions import apply_batch, run_revised_counts_stream
from tests.conftest import LEGACY_SCHEMA, RECENT_COLUMNS, RECENT_SCHEMA, legacy_row, recent_row


def recount(rows):
    """Notifications per municipality, onset week and classification of their latest version."""
    versions = collections.defaultdict(lambda: collections.defaultdict(list))
    for row in rows:
        r = dict(zip(RECENT_COLUMNS, row, strict=True))
        typed = dt.date.fromisoformat(r["dt_digita"]) if r["dt_digita"] != "unreadable" else dt.date.min
        onset = r["dt_sin_pri"] and dt.date.fromisoformat(r["dt_sin_pri"])
        week = onset and onset - dt.timedelta(days=onset.isoweekday() % 7)
        versions[r["nu_notific"], r["id_municip"], r["dt_notific"]][typed].append((r["id_mn_resi"], week, r["classi_fin"]))
    counts = collections.Counter()
    for by_date in versions.values():
        latest = by_date[max(by_date)]
        counts[tuple(v[0] if len(set(v)) == 1 else None for v in zip(*latest, strict=True))] += 1
    return dict(counts)


def _rows():
    """Made-up versions of 60 notifications: repeated, contradictory, undated and out of order."""
    rng = random.Random(9)
    rows = [recent_row(
        nu_notific=str(rng.randrange(60)), id_municip=rng.choice(["250010", None]), dt_notific=rng.choice(["2024-03-10", None]),
        id_mn_resi=rng.choice(["250010", "250020", None]), dt_sin_pri=rng.choice(["2024-03-02", "2024-03-03", "2024-03-09", None]),
        classi_fin=rng.choice(["1", "2", None]), dt_digita=rng.choice(["2024-04-01", "2024-04-02", "2024-05-01", "unreadable"]),
    ) for _ in range(500)]
    return rows + rows[:40]


def found(df):
    return {tuple(r)[:3]: r.notifications for r in df.collect()}


def test_batches_in_any_order_and_repeated_give_the_recount(spark):
    rows, folder = _rows(), tempfile.mkdtemp(prefix="arbowatch-revisions-")
    parts = [rows[k::3] for k in range(3)]
    for number, part in enumerate(parts):
        batch = spark.createDataFrame(part, RECENT_SCHEMA)
        apply_batch(batch, number, folder)
        apply_batch(batch, number, folder)  # as after a stop
        counts = spark.read.parquet(f"{folder}/counts").where("notifications != 0").select(
            "id_mn_resi", "week_start", "classi_fin", "notifications")
        assert found(counts) == recount([r for p in parts[: number + 1] for r in p])


def test_the_stream_takes_in_new_files_once(spark):
    rows, root = _rows(), tempfile.mkdtemp(prefix="arbowatch-revisions-")
    legacy = [legacy_row(nu_notific="9", dt_sin_pri=dt.date(2020, 3, 5)), legacy_row(nu_notific="9", sg_uf_not="26")]
    spark.createDataFrame(legacy, LEGACY_SCHEMA).write.parquet(os.path.join(root, "notif_legacy.parquet"))
    recent = os.path.join(root, "notif_recent.parquet")
    out = tempfile.mkdtemp(prefix="arbowatch-revisions-out-")
    old = {("250010", dt.date(2020, 3, 1), "1"): 1}
    for arriving, upto in ((rows[:300], 300), (rows[300:], len(rows)), ([], len(rows))):
        if arriving:
            spark.createDataFrame(arriving, RECENT_SCHEMA).coalesce(2).write.mode("append").parquet(recent)
        assert found(run_revised_counts_stream(spark, root, out, max_files_per_trigger=1)) == recount(rows[:upto]) | old
