"""Weekly counts per municipality and classification that follow revisions of notifications.

Each notification counts once, as last revised. For every notification a
small summary of its latest version is stored. A batch of new rows is merged
into the summaries it touches, and where a notification thereby moves from one
count to another, the difference is applied to those two stored counts alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbowatch.config import shared_dir
from arbowatch.functions.dates import parse_date
from arbowatch.plans.audit import NOTIFICATION_KEY
from arbowatch.plans.cases import landed_extracts, state_cases
from arbowatch.sources import store
from arbowatch.sources.tables import LEGACY_EXTRACTS, RECENT_EXTRACTS
from arbowatch.streaming.weekly import stream_table

GROUP = ("id_mn_resi", "week_start", "classi_fin")
# Stands for an unreadable typing date, before all others.
_UNDATED = -(1 << 31)


def summarise(state_rows: DataFrame) -> DataFrame:
    """The latest version of each notification that these rows belong to; a value holds only if all rows of the version agree on it."""
    onset = parse_date("dt_sin_pri")
    rows = state_rows.selectExpr(
        *NOTIFICATION_KEY, f"coalesce(unix_date({parse_date('dt_digita')}), {_UNDATED}) AS version", "id_mn_resi",
        f"{onset} AS onset", "classi_fin",
    ).selectExpr("*", "date_sub(onset, dayofweek(onset) - 1) AS week_start")
    versions = rows.groupBy(*NOTIFICATION_KEY, "version").agg(
        *(F.expr(f"CASE WHEN min({c}) = max({c}) AND NOT bool_or({c} IS NULL) THEN min({c}) END AS {c}") for c in GROUP))
    newest = versions.groupBy(*NOTIFICATION_KEY).agg(F.expr(f"max(struct(version, {', '.join(GROUP)})) AS newest"))
    return newest.select(*NOTIFICATION_KEY, "newest.*")


def merge_summaries(arrived: DataFrame, stored: DataFrame) -> DataFrame:
    """The summaries in ``arrived`` merged with those stored before, which stand beside them as ``old_`` columns.

    A value that a version's rows disagree on is null and stays so, whatever arrives later for that version.
    """
    old = stored.selectExpr(*(f"{c} AS old_{c}" for c in arrived.columns))
    both = arrived.join(old, F.expr(" AND ".join(f"{k} <=> old_{k}" for k in NOTIFICATION_KEY)), "left")
    return both.selectExpr(
        *NOTIFICATION_KEY, "greatest(version, old_version) AS version",
        *(f"CASE WHEN old_version > version THEN old_{c} WHEN old_version = version THEN IF(old_{c} = {c}, {c}, NULL) ELSE {c} END AS {c}"
          for c in GROUP),
        "old_version", *(f"old_{c}" for c in GROUP))


def _known_summaries(spark: SparkSession, folder: str) -> str:
    """Where the latest versions are stored; a store that still has bounds of each value is first turned into one with values."""
    known, bounds = f"{folder}/latest", f"{folder}/notifications"
    if store.exists(spark, bounds) and not store.exists(spark, known):
        values = spark.read.parquet(bounds).selectExpr(*NOTIFICATION_KEY, "version", *(
            f"CASE WHEN low_{c} = high_{c} AND NOT no_{c} THEN low_{c} END AS {c}" for c in GROUP))
        store.upsert(spark, values, known, list(NOTIFICATION_KEY))
    return known


def apply_batch(state_rows: DataFrame, number: int, folder: str) -> None:
    """Bring the stores in ``folder`` up to date with one batch; a batch that is repeated after a stop changes nothing more."""
    spark = state_rows.sparkSession
    shared_dir(spark)
    known, counts, changes = _known_summaries(spark, folder), f"{folder}/counts", f"{folder}/changes/batch={number}"
    latest = summarise(state_rows)
    columns, revising = latest.columns, store.exists(spark, known)
    if revising:
        latest = merge_summaries(latest, spark.read.parquet(known))
    latest = latest.checkpoint()
    # Summaries are stored after the changes, so changes already there were made from the earlier summaries.
    if not store.exists(spark, changes):
        moved = latest.selectExpr(*GROUP, "1L AS change")
        if revising:
            moved = moved.unionByName(latest.where("old_version IS NOT NULL").selectExpr(
                *(f"old_{c} AS {c}" for c in GROUP), "-1L AS change"))
        moved.groupBy(*GROUP).agg(F.sum("change").alias("change")).where("change != 0").write.mode("overwrite").parquet(changes)
    store.upsert(spark, latest.select(*columns), known, list(NOTIFICATION_KEY))
    changed = spark.read.parquet(changes).selectExpr(*GROUP, "change AS notifications", f"{number}L AS batch")
    if store.exists(spark, counts):
        old = spark.read.parquet(counts).selectExpr(*(f"{c} AS old_{c}" for c in GROUP), "notifications AS held", "batch AS applied")
        # Each count tells the last batch that it holds.
        changed = changed.join(old, F.expr(" AND ".join(f"{c} <=> old_{c}" for c in GROUP)), "left").where(
            f"applied IS NULL OR applied < {number}"
        ).selectExpr(*GROUP, "notifications + coalesce(held, 0L) AS notifications", "batch")
    store.upsert(spark, changed, counts, list(GROUP), buckets=16)


def run_revised_counts_stream(
    spark: SparkSession, data_dir: str, output_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take in every extract row that has arrived, then return the current counts.

    One row per observed municipality of residence, onset week (its Sunday)
    and classification, with the number of notifications.  ``output_dir``
    holds the checkpoint and the stores; running again takes in new files
    only.  Rows may arrive in any order, repeatedly, or after later revisions.
    """
    folder = output_dir.rstrip("/")
    rows = state_cases(landed_extracts(
        *(stream_table(spark, data_dir, name, max_files_per_trigger) for name in (LEGACY_EXTRACTS, RECENT_EXTRACTS))))
    query = (
        rows.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(lambda batch, number: apply_batch(batch, number, folder))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(f"{folder}/counts").where("notifications > 0").select(*GROUP, "notifications")
