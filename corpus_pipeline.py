"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. All but
the last keep the columns of ``documents``. A null text counts as empty, and
rows that repeat an id are told apart by their text. ``run`` writes each stage's result
as Parquet under the session's shared folder and reads it back for the next,
so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbowatch.config import store_dir
from arbowatch.llm.decontamination import find_benchmark_items
from arbowatch.llm.line_dedup import drop_repeated_lines
from arbowatch.llm.near_dedup import near_duplicates
from arbowatch.llm.packing import pack_documents
from arbowatch.llm.quality import quality_scores, train_quality_model
from arbowatch.sources.tables import read_table

#: Benchmark items of fewer words are ordinary wording if a word of them differs.
TELLING_WORDS = 8
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the co-trained quality classifier accepts. Repeated rows are judged alike and stay repeated."""
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return docs.select(*COLUMNS, quality_scores(model).alias("quality")).where("quality.score >= 0.5").select(*COLUMNS)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of lines that occurred before; those with nothing left are dropped.

    Documents that were empty from the start stay as they are.
    """
    kept = drop_repeated_lines(docs, carry=["lang", "source"])
    return kept.where("n_removed = 0 OR trim(kept_text) != ''").selectExpr(
        "doc_id", "kept_text AS text", "lang", "source", "cast(length(kept_text) AS long) AS n_chars"
    )


def keep_one_of_alike(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and all that have none. Of repeated rows one stays, also of empty ones."""
    kept = near_duplicates(docs).where("kept").selectExpr("doc_id AS kept_id", "row_hash").distinct()
    hashed = docs.select(*COLUMNS, F.xxhash64(F.coalesce("text", F.lit(""))).alias("row_hash"))
    return (
        hashed.join(kept, (hashed.row_hash == kept.row_hash) & hashed.doc_id.eqNullSafe(kept.kept_id), "left_semi")
        .dropDuplicates(["doc_id", "row_hash"])
        .select(*COLUMNS)
    )


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item. Empty documents hold none, and repeated rows stay repeated.

    An item of under eight words counts only where it stands unchanged, and one
    of one or two words, which any text may hold, does not count.
    """
    # Told apart by id and text, so that rows without an id are judged too.
    marked = docs.select(*COLUMNS, F.xxhash64("doc_id", "text").alias("row_key"))
    leaks = find_benchmark_items(marked, read_table(spark, data_dir, "benchmark"), id_column="row_key")
    leaks = leaks.where(f"item_words >= {TELLING_WORDS} OR item_words > 2 AND edits = 0")
    return marked.join(leaks.select("row_key").distinct(), "row_key", "left_anti").select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenized pieces of documents and their places in training sequences; an empty document is its end token alone."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_alike),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each run writes to a new folder."""
    folder = store_dir(spark, f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
