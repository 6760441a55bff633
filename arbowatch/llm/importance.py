"""Draw documents that resemble a target collection, by hashed n-gram importance weights.

A 256-byte table lower-cases and blanks separators, so that splitting the bytes
gives the words. The checksum of one word seeds that of the two- and three-word
runs it starts, and runs are counted in a fixed number of buckets. A document
weighs what its buckets say about target against source; random noise from its
id then makes the highest scores a draw in proportion to the weights.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbowatch.functions import quote
from arbowatch.llm.frames import checkpointed

BUCKETS = 10_000
PERCENT = 5
LEAST_WORDS = 20
SEED = 42
#: Bytes of a text that are split at a time; its last words carry over.
_STRETCH = 1 << 20

_IS_WORD = [chr(b).isalnum() or b > 127 for b in range(256)]
WORDS_ONLY = bytes(range(256)).lower().translate(bytes(b if _IS_WORD[b] else 32 for b in range(256)))

_SCORED = "row_id long, n_words long, n_features long, weight long"


def features(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words and the buckets of all runs of one to three words, stretch by stretch."""
    data, at, one, two = text.translate(WORDS_ONLY), 0, [], []
    while at < len(data):
        end = data.find(b" ", at + _STRETCH)
        end = len(data) if end < 0 else end
        words = data[at:end].split()
        at = end
        if not words:
            continue
        following = [b" " + word for word in words]
        singles = list(map(crc32, words))
        seeds = one + singles[:-1]
        pairs = list(map(crc32, following[len(words) - len(seeds) :], seeds))
        seeds = two + pairs[:-1]
        triples = list(map(crc32, following[len(words) - len(seeds) :], seeds))
        one, two = singles[-1:], pairs[-1:]
        yield len(words), np.array(singles + pairs + triples, dtype=np.uint32) % BUCKETS


def _texts(column: pa.Array) -> Iterator[bytes]:
    for text in column.cast(pa.large_binary()):
        yield text.as_py() or b""


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in batches:
        for text in _texts(batch.column("text")):
            for _, found in features(text):
                counts.update(found.tolist())
    if counts:
        yield pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.int32()), pa.array(counts.values(), pa.int64())], names=["bucket", "n"]
        )


def bucket_counts(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket. Null texts have none."""
    counted = docs.select(docs[text_column].alias("text")).mapInArrow(_count, "bucket int, n long")
    totals = np.zeros(BUCKETS)
    # One row for each bucket, whatever the number of documents.
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and source."""
    ratio = (target + 1) * (source.sum() + BUCKETS) / ((source + 1) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weigh(gains: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in _texts(batch.column("text")):
                parts = [(n, len(found), int(gains[found].sum())) for n, found in features(text)]
                rows.append([sum(part) for part in zip(*parts, strict=True)] or [0, 0, 0])
            sums = np.array(rows, dtype=np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id"), *(pa.array(sums[:, k]) for k in range(3))],
                names=["row_id", "n_words", "n_features", "weight"],
            )

    return weigh


def importance_sample(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Weigh all ``docs`` by their likeness to ``target`` and draw ``percent`` of those with 20 words or more.

    Both tables have texts in ``text_column``. Returns for every row of
    ``docs``: the id, ``n_words``, ``n_features``, ``weight``, ``score`` and
    ``rank``, which is 1 for the highest score and null for rows not drawn.
    Equal scores rank by id. The draw is the same on every run.

    A null or empty text has no features and is not drawn. Repeated rows are
    scored and ranked each; rows without an id share one noise. An empty
    target weighs all words alike but for their frequency. Other columns are
    ignored.
    """
    gains = bucket_gains(bucket_counts(docs, text_column), bucket_counts(target, text_column))
    noise = f"conv(left(sha2(concat('{SEED}:', coalesce(cast(row_id AS string), '')), 256), 8), 16, 10)"
    # Stored, since finding the borders of the ranges below would weigh all texts once more.
    scored = checkpointed(
        docs.select(docs[id_column].cast("long").alias("row_id"), docs[text_column].alias("text"))
        .mapInArrow(_weigh(gains), _SCORED)
        .selectExpr(
            "*",
            f"weight + floor(-1000 * ln(-ln((cast({noise} AS double) + 0.5) / 4294967296))) AS score",
            f"n_words < {LEAST_WORDS} AS short",
        )
    )
    order = [F.col("short"), F.col("score").desc(), F.col("row_id")]
    # The id made here holds the number of the range above bit 33 and the place in it below.
    ranged = checkpointed(
        scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    )
    ranges = ranged.groupBy(F.expr("shiftright(at, 33)").alias("range")).agg(F.count_if(~F.col("short")).alias("n"))
    # One row for each partition.
    before = ranges.selectExpr(
        "range", "sum(n) OVER (ORDER BY range ROWS UNBOUNDED PRECEDING) - n AS before",
        f"floor({int(percent)} * sum(n) OVER () / 100) AS drawn",
    )
    place = f"before + (at & {(1 << 33) - 1}) + 1"
    return ranged.join(F.broadcast(before), F.expr("shiftright(at, 33) = range")).selectExpr(
        f"row_id AS {quote(id_column)}", "n_words", "n_features", "weight", "score",
        f"CASE WHEN NOT short AND {place} <= drawn THEN {place} END AS rank",
    )
