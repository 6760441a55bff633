"""Jobs of this package, each a function of ``(spark, data_dir)``.

A job reads its table from ``data_dir``, applies one operator with production
parameters to all rows and returns digests of what the operator made.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbowatch.config import store_dir
from arbowatch.llm.decontamination import find_benchmark_items
from arbowatch.llm.importance import importance_sample
from arbowatch.llm.licenses import find_licenses
from arbowatch.llm.line_dedup import drop_repeated_lines
from arbowatch.llm.passage_dedup import drop_repeated_passages
from arbowatch.llm.near_dedup import near_duplicates
from arbowatch.llm.packing import pack_documents
from arbowatch.llm.personal_data import KINDS, find_personal_data
from arbowatch.llm.quality import quality_scores, train_quality_model
from arbowatch.llm.sharding import shard_records
from arbowatch.llm.vector_search import largest_products
from arbowatch.sources.tables import read_table


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the three-line passages that occurred before."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents")).drop("row_hash")


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 50-word passages of earlier ones."""
    kept = drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: plain spans, and all spans with disguised ones."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    plain = "filter(spans, s -> s.plain)"
    return found.selectExpr(
        "doc_id",
        *(f"cast(size(filter(spans, s -> s.plain AND s.kind = '{kind}')) AS long) AS n_{kind}" for kind in KINDS),
        f"sha2({joined.format(plain)}, 256) AS base_sha256",
        f"{joined.format('spans')} AS spans",
        "cast(size(filter(spans, s -> NOT s.plain)) AS long) AS n_disguised",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of tokenized documents and their places in training sequences."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices per document, with a score of how sure they are.

    A whole notice scores 1, a phrase alone 0.5.
    """
    found = find_licenses(read_table(spark, data_dir, "documents"))
    labels = "array_join(array_sort(array_distinct({})), ',')"
    return found.selectExpr(
        "doc_id",
        "n_words",
        "cast(size(phrases) AS long) AS n_base",
        "array_min(phrases.start) AS first_word",
        "array_max(phrases.start) AS last_word",
        f"{labels.format('phrases.label')} AS base_labels",
        f"{labels.format('concat(phrases.label, notices.label)')} AS labels",
        "CASE WHEN size(notices) > 0 THEN 1D WHEN size(phrases) > 0 THEN 0.5D ELSE 0D END AS score",
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of documents and the one kept of each."""
    return near_duplicates(read_table(spark, data_dir, "documents")).drop("row_hash")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, with at most a quarter of their words edited."""
    return find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by the co-trained classifier, and which it keeps."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", quality_scores(model).alias("q"))
    return scored.selectExpr(
        "doc_id", "q.text AS text_score", "q.metadata AS metadata_score", "q.score AS score", "q.score >= 0.5 AS kept"
    )


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products with all other embeddings, for every twentieth id.

    Components are scaled to whole numbers, so products are exact.
    """
    table = read_table(spark, data_dir, "embeddings")
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    scaled = table.where(f"embedding IS NOT NULL AND {finite}").selectExpr(
        "vec_id", "transform(embedding, x -> floor(64 * cast(x AS double))) AS vector"
    )
    return largest_products(scaled, F.col("vec_id") % 20 == 0, k=20)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of near equal bytes, and every document's place in its shard."""
    docs = read_table(spark, data_dir, "documents")
    placed = shard_records(docs, store_dir(spark, f"shards-{uuid.uuid4().hex}"), shards=8)
    return placed.selectExpr(
        "doc_id", "size", "text_crc32", "'bytes' AS law", "shard", "place AS slot",
        "cast(null AS int) AS grown_shard", "slot AS virtual_slot",
    )


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents weighed by their likeness to the benchmark texts, and a draw of one in twenty."""
    docs, target = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return importance_sample(docs, target).select(
        "doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"), "n_words"
    )
