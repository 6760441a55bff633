"""Landed stores: partitioned Parquet tables that jobs write and re-read.

Writes replace whole partitions with dynamic partition overwrite, so a job
that is stopped and run again, or run twice, leaves the same table: each
partition it touches ends as exactly the rows it computed, and partitions it
does not touch are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbowatch.config import shared_dir
from arbowatch.functions import literal, quote
from arbowatch.functions.text import as_text

# Rows per output file; keeps files bounded when one partition (a year of
# an outbreak) holds a large share of all rows.
MAX_RECORDS_PER_FILE = 5_000_000
# Partitions of up to this many rows are worth rewriting into few files.
SMALL_PARTITION_ROWS = 100_000


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], replace_all: bool = False,
                      gather: bool = True) -> None:
    """Write ``df`` partitioned by ``partition_cols``.

    By default only the partitions present in ``df`` are replaced; with
    ``replace_all`` the whole table is.  Rows are first gathered by partition,
    large ones over several tasks, so a partition gets few files.  Without
    ``gather`` they are written where they are, which spares a shuffle but
    gives each partition a file from every task that has rows of it.
    """
    mode = "static" if replace_all else "dynamic"
    (
        (df.hint("rebalance", *partition_cols) if gather else df)
        .sortWithinPartitions(*partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def gather_small_partitions(spark: SparkSession, path: str, column: str, max_rows: int = SMALL_PARTITION_ROWS) -> None:
    """Rewrite the partitions of up to ``max_rows`` rows in the table at ``path``, so that each has few files."""
    table = spark.read.parquet(path)
    # One row per partition.
    small = [r[0] for r in table.groupBy(column).count().where(f"`count` <= {int(max_rows)}").collect()]
    rows = table.where(F.col(column).isin([v for v in small if v is not None]) | (F.col(column).isNull() & F.lit(None in small)))
    shared_dir(spark)
    # The write replaces the files that these rows are read from.
    write_partitioned(rows.checkpoint(), path, [column])


def read_partitioned(spark: SparkSession, path: str, columns: list[str], partition_types: dict[str, str]) -> DataFrame:
    """Read a partitioned store back with the column order and types it was written with.

    Partition discovery infers types from folder names; a text partition
    column such as the extract year is turned back into its text form.
    """
    df = spark.read.parquet(path)
    out = []
    for c in columns:
        if c in partition_types:
            out.append(f"CAST({as_text(quote(c), df.schema[c].dataType)} AS {partition_types[c]}) AS {quote(c)}")
        else:
            out.append(quote(c))
    return df.selectExpr(*out)


def replace_partition(df: DataFrame, path: str, column: str, value: int) -> None:
    """Replace the rows of one partition by ``df``, also when ``df`` has none."""
    df.drop(column).write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(
        f"{path.rstrip('/')}/{column}={value}")


def exists(spark: SparkSession, path: str) -> bool:
    """True when a first write to ``path`` has finished.

    A write that was stopped leaves files but no success marker.  Errors of
    the file system are raised, never taken for a missing store.
    """
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def upsert(spark: SparkSession, changes: DataFrame, path: str, key: list[str], buckets: int = 64) -> DataFrame:
    """Merge ``changes`` into the table at ``path`` on ``key``; returns the merged table.

    Rows whose key appears in ``changes`` are replaced by the change rows;
    other rows stay.  The table is partitioned by a hash bucket of the key,
    so only buckets that receive changes are rewritten.  ``buckets`` counts for
    the first write; the store keeps that number for all later ones.  When the table exists, the changes are
    computed once and checkpointed, and so are the stored rows that stay, so
    the write never reads the files it replaces; a first write needs no
    checkpoint.
    """
    known = exists(spark, path)
    if known:
        stored = spark.read.parquet(path).select("buckets").first()
        buckets = stored.buckets if stored else buckets
    parts = ", ".join(f"coalesce(CAST({quote(k)} AS STRING), {literal(chr(0))})" for k in key)
    incoming = changes.selectExpr("*", f"CAST(pmod(xxhash64({parts}), {int(buckets)}) AS INT) AS bucket")
    columns = changes.columns
    if known:
        shared_dir(spark)
        # Three steps below read the changes, each other columns of them, so their shuffles would not be shared.
        incoming = incoming.checkpoint()
        current = spark.read.parquet(path).selectExpr(*[quote(c) for c in columns], "CAST(bucket AS INT) AS bucket")
        touched = incoming.select("bucket").distinct()
        cond = None
        for k in key:
            part = current[k].eqNullSafe(incoming[k])
            cond = part if cond is None else cond & part
        kept = current.join(touched, "bucket", "left_semi").join(incoming, cond & (current["bucket"] == incoming["bucket"]), "left_anti")
        # These rows are read from files that the write replaces: materialise them first.
        merged = kept.checkpoint().unionByName(incoming)
    else:
        merged = incoming
    write_partitioned(merged.selectExpr("*", f"{int(buckets)} AS buckets"), path,
                      ["buckets", "bucket"], replace_all=not known)
    return spark.read.parquet(path).select(*columns)
