"""Shards of near equal size through a fixed number of virtual slots.

Every record hashes into one of a few thousand slots, whatever the number of
shards. A small map says which shard holds which slot. When data or the number
of shards change, the map is edited and stored as a new version: most slots
stay where they are, and only the records of moved slots travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbowatch.functions import quote
from arbowatch.llm.frames import checkpointed
from arbowatch.sources.store import exists

SLOTS = 4096
#: Records of a slot are numbered in this many parts, each by one task.
PARTS = 16


def _hash(id_column: str, text_column: str) -> str:
    """Hash that picks a record's slot: of its id, or of its text if it has none."""
    key, text = quote(id_column), quote(text_column)
    return f"xxhash64({key}, CASE WHEN {key} IS NULL THEN {text} END)"


def sized_records(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id, ``size``, ``text_crc32``, ``slot`` and ``part`` of every row of ``docs``, without its text.

    The size is the text's UTF-8 bytes and one more. A null text is empty.
    Rows without an id are told apart by their text. Other columns are ignored.
    """
    text = f"coalesce({quote(text_column)}, '')"
    return docs.selectExpr(
        f"{quote(id_column)} AS {quote(id_column)}",
        f"octet_length({text}) + 1L AS size",
        f"crc32({text}) AS text_crc32",
        f"cast(pmod({_hash(id_column, text_column)}, {SLOTS}) AS int) AS slot",
        f"cast(pmod(shiftright({_hash(id_column, text_column)}, 32), {PARTS}) AS int) AS part",
    )


def edit_map(sizes: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """A shard for every slot: ``slot``, ``shard``.

    ``sizes`` has ``slot`` and ``size``, with no slot twice; slots it lacks are
    empty. Slots of the ``previous`` map stay in their shard as long as they fit
    into a fair share, largest first. The others, and those of shards that are
    gone, are dealt by falling size, each to the shard that holds least.
    """
    slots = sizes.sparkSession.range(SLOTS).selectExpr("cast(id AS int) AS slot")
    known = slots.join(sizes.select("slot", "size"), "slot", "left")
    if previous is None:
        known = known.selectExpr("slot", "coalesce(size, 0L) AS size", "cast(null AS int) AS shard")
    else:
        known = known.join(previous.select("slot", "shard"), "slot", "left").selectExpr(
            "slot", "coalesce(size, 0L) AS size", f"CASE WHEN shard < {int(shards)} THEN shard END AS shard"
        )
    stays = known.selectExpr(
        "*",
        "shard IS NOT NULL AND sum(size) OVER (PARTITION BY shard ORDER BY size DESC, slot ROWS UNBOUNDED PRECEDING)"
        f" <= (sum(size) OVER ()) / {int(shards)} AS stays",
    )
    # Never more rows than slots, so they fit one array.
    lists = stays.selectExpr(
        "coalesce(collect_list(struct(shard, slot, size)) FILTER (WHERE stays), array()) AS kept",
        "array_sort(collect_list(struct(-size AS falling, slot)) FILTER (WHERE NOT stays)) AS open",
    )
    loads = (
        f"transform(sequence(0, {int(shards) - 1}),"
        " k -> aggregate(filter(kept, s -> s.shard = k), 0L, (sum, s) -> sum + s.size))"
    )
    least = "array_position(done.loads, array_min(done.loads)) - 1"
    dealt = f"""aggregate(
        open,
        struct({loads} AS loads, cast(array() AS array<struct<slot:int,shard:int>>) AS dealt),
        (done, s) -> struct(
            transform(done.loads, (load, k) -> CASE WHEN k = {least} THEN load - s.falling ELSE load END) AS loads,
            concat(done.dealt, array(struct(s.slot AS slot, cast({least} AS int) AS shard))) AS dealt),
        done -> done.dealt)"""
    return lists.selectExpr(
        f"inline(concat(transform(kept, s -> struct(s.slot AS slot, s.shard AS shard)), {dealt}))"
    )


def latest_version(spark: SparkSession, folder: str) -> int:
    """Number of the newest whole map in ``folder``; 0 if there is none."""
    version = 0
    while exists(spark, f"{folder}/version={version + 1}"):
        version += 1
    return version


def read_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """The slot-to-shard map of one version, by default the newest."""
    return spark.read.schema("slot int, shard int").parquet(
        f"{folder}/version={version or latest_version(spark, folder)}"
    )


def rebalance(sizes: DataFrame, folder: str, shards: int) -> DataFrame:
    """Edit the newest map in ``folder`` for these slot sizes, store it as the next version and return it.

    A stopped run leaves no whole version, so the next run writes it anew.
    """
    spark = sizes.sparkSession
    version = latest_version(spark, folder)
    edited = edit_map(sizes, shards, read_map(spark, folder, version) if version else None)
    edited.coalesce(1).write.mode("overwrite").parquet(f"{folder}/version={version + 1}")
    return read_map(spark, folder, version + 1)


def shard_records(docs: DataFrame, folder: str, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rebalance the map in ``folder`` for ``docs`` and number the records of every shard.

    Returns what ``sized_records`` does, with ``shard`` and ``place``, which
    counts from 0 without gaps in each shard. Shards differ by little more than
    the smallest slots, unless one record alone is over a fair share. Exact
    repeats with one id, or without an id, share a slot. No rows give an empty
    result and a map of empty slots.
    """
    records = checkpointed(sized_records(docs, id_column, text_column))
    parts = records.groupBy("slot", "part").agg(F.count(F.lit(1)).alias("records"), F.sum("size").alias("size"))
    slot_map = rebalance(parts.groupBy("slot").agg(F.sum("size").alias("size")), folder, shards)
    # At most SLOTS * PARTS rows, whatever the number of records.
    starts = parts.join(F.broadcast(slot_map), "slot").selectExpr(
        "slot", "part", "shard",
        "sum(records) OVER (PARTITION BY shard ORDER BY slot, part ROWS UNBOUNDED PRECEDING) - records AS before",
    )
    order = f"{quote(id_column)}, text_crc32, size"
    return (
        records.selectExpr("*", f"row_number() OVER (PARTITION BY slot, part ORDER BY {order}) - 1 AS nth")
        .join(F.broadcast(starts), ["slot", "part"])
        .selectExpr(quote(id_column), "size", "text_crc32", "slot", "part", "shard", "before + nth AS place")
    )


def write_shards(docs: DataFrame, slot_map: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write all columns of ``docs`` to one folder for each shard, without moving rows between tasks.

    A column of ``docs`` that is called ``shard`` gives way to the shard's number.
    """
    held = F.broadcast(slot_map.selectExpr("slot AS __slot", "shard AS __shard"))
    (
        docs.selectExpr("*", f"cast(pmod({_hash(id_column, text_column)}, {SLOTS}) AS int) AS __slot")
        .join(held, "__slot")
        .withColumn("shard", F.col("__shard"))
        .drop("__slot", "__shard")
        .write.partitionBy("shard")
        .parquet(path)
    )
