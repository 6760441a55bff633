"""Removal of word passages that also occur in an earlier document.

Every window of ``length`` consecutive words gets a rolling hash. Shuffling
one row for each window would move many times the text, so neighbouring
windows travel together: the smallest hash of the short runs of words inside
a window is its anchor, equal windows have equal anchors, and consecutive
windows of a document that share an anchor form one span. A span that occurs
whole in an earlier document is settled by its own hash. Only the windows of
spans whose anchor occurs in several documents with different surroundings
(the borders of a repeated passage) are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbowatch.llm.frames import KEY, checkpointed, keyed, original_id
from arbowatch.llm.tokens import Words, runs_of, span_hashes, words_of

WINDOW_WORDS = 50
ANCHOR_WORDS = 10

_SPANS = "row_id long, row_hash long, anchor long, span long, start int, windows int"
_WINDOWS = "row_id long, row_hash long, anchor long, hash long, start int"
_KEPT = "row_id long, row_hash long, n_words long, n_removed long, kept_text string"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    have, out = 1, values
    while have * 2 <= width:
        out = np.minimum(out[:-have], out[have:])
        have *= 2
    rest = width - have
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def _anchors(words: Words, sums: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every window of the slice, and whether it lies in one text."""
    owner = words.owner()
    inside = owner[: len(owner) - length + 1] == owner[length - 1 :]
    return _smallest(runs_of(sums, ANCHOR_WORDS), length - ANCHOR_WORDS + 1), inside


def _spans(length: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = (batch.column(k).to_numpy() for k in KEY)
            for words in words_of(batch.column("text")):
                if len(words.hashes) < length:
                    continue
                sums, owner = words.sums(), words.owner()
                anchor, inside = _anchors(words, sums, length)
                border = np.ones(len(anchor) + 1, dtype=bool)
                border[1:-1] = (anchor[1:] != anchor[:-1]) | (owner[1 : len(anchor)] != owner[: len(anchor) - 1])
                border[:-1] |= ~inside
                at = np.flatnonzero(border)
                start, end = at[:-1], at[1:]
                start, end = start[inside[start]], end[inside[start]]
                row = owner[start]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[words.row + row]),
                        pa.array(keys[words.row + row]),
                        pa.array(anchor[start].view(np.int64)),
                        pa.array(span_hashes(sums, start, end - 1 + length).view(np.int64)),
                        pa.array((start - words.first[row]).astype(np.int32)),
                        pa.array((end - start).astype(np.int32)),
                    ],
                    names=["row_id", "row_hash", "anchor", "span", "start", "windows"],
                )

    return make


def _ranges(column: pa.Array, row: int) -> np.ndarray:
    """The (start, windows) pairs of one row's list of structs."""
    cell = column[row]
    if not cell.is_valid:
        return np.zeros((0, 2), dtype=np.int64)
    fields = cell.values
    return np.stack([fields.field(0).to_numpy(), fields.field(1).to_numpy()], axis=1).astype(np.int64)


def _covered(ranges: np.ndarray, n: int, reach: int = 1) -> np.ndarray:
    """Which of ``n`` positions lie in a range, each range ``reach - 1`` longer than it says."""
    depth = np.zeros(n + 1, dtype=np.int32)
    np.add.at(depth, ranges[:, 0], 1)
    np.add.at(depth, np.minimum(ranges.sum(axis=1) + reach - 1, n), -1)
    return np.cumsum(depth[:-1]) > 0


def _windows(length: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = (batch.column(k).to_numpy() for k in KEY)
            for words in words_of(batch.column("text")):
                sums = words.sums()
                if len(words.hashes) < length:
                    continue
                anchor, _ = _anchors(words, sums, length)
                hashes, owner = runs_of(sums, length), words.owner()
                wanted = np.zeros(len(owner), dtype=bool)
                for i in range(words.rows):
                    a, b = words.first[i], words.first[i + 1]
                    wanted[a:b] = _covered(_ranges(batch.column("ranges"), words.row + i), b - a)
                at = np.flatnonzero(wanted)
                row = owner[at]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[words.row + row]),
                        pa.array(keys[words.row + row]),
                        pa.array(anchor[at].view(np.int64)),
                        pa.array(hashes[at].view(np.int64)),
                        pa.array((at - words.first[row]).astype(np.int32)),
                    ],
                    names=["row_id", "row_hash", "anchor", "hash", "start"],
                )

    return make


def _cut(length: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                total, removed, kept = [], [], []
                for i, text in enumerate(batch.column("text")):
                    words = text.as_py().encode().split()
                    ranges = _ranges(batch.column("ranges"), i)
                    total.append(len(words))
                    if len(ranges):
                        gone = _covered(ranges, len(words), length)
                        words = [words[k] for k in np.flatnonzero(~gone)]
                    removed.append(total[-1] - len(words))
                    kept.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k) for k in KEY), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.string())],
                    names=["row_id", "row_hash", "n_words", "n_removed", "kept_text"],
                )

    return make


def drop_repeated_passages(
    docs: DataFrame, length: int = WINDOW_WORDS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Remove each word covered by a window that also starts in a document with a smaller id.

    Words are what ASCII white space separates. Returns for every row of
    ``docs``: the id, ``n_words``, ``n_removed`` and ``kept_text``, the kept
    words joined by one space. Windows are judged on the input; overlapping
    ones merge into maximal intervals before words are cut. ``length`` must
    be over 10, the words of an anchor.

    A null text has no words. Texts under ``length`` words are kept whole.
    Rows that share an id do not remove each other's words. Rows without an
    id come after all others. Other columns of ``docs`` are ignored.
    """
    if length <= ANCHOR_WORDS:
        raise ValueError(f"length must be over {ANCHOR_WORDS}")
    rows = keyed(docs, id_column, text_column)
    spans = rows.mapInArrow(_spans(length), _SPANS)
    variants = spans.groupBy("anchor", "span").agg(F.min("row_id").alias("first_id"), F.max("row_id").alias("last_id"))
    anchors = (
        variants.groupBy("anchor")
        .agg(F.min("first_id").alias("low"), F.max("last_id").alias("high"), F.count(F.lit(1)).alias("n"))
        .where("low < high")
    )
    shared = variants.join(anchors, "anchor").selectExpr("anchor", "span", "first_id", "n > 1 AS mixed")
    found = checkpointed(
        spans.join(shared, ["anchor", "span"])
        .where("row_id > first_id OR mixed")
        .selectExpr(*KEY, "start", "windows", "row_id > first_id AS repeated")
    )
    # A window's first document holds it in a span that no earlier document has, so settled spans can stay out.
    open_spans = found.where("NOT repeated").groupBy(*KEY).agg(F.collect_set(F.struct("start", "windows")).alias("ranges"))
    # Read twice below: hashing again is cheaper than storing the windows, and the shuffled texts are reused.
    windows = rows.join(open_spans, KEY).mapInArrow(_windows(length), _WINDOWS)
    first = (
        windows.groupBy("anchor", "hash")
        .agg(F.min("row_id").alias("low"), F.max("row_id").alias("high"))
        .where("low < high")
    )
    later = windows.join(first, ["anchor", "hash"]).where("row_id > low").selectExpr(*KEY, "start", "1 AS windows")
    removed = (
        found.where("repeated").select(*KEY, "start", "windows").unionByName(later)
        .groupBy(*KEY).agg(F.collect_set(F.struct("start", "windows")).alias("ranges"))
    )
    return (
        rows.join(removed, KEY, "left")
        .mapInArrow(_cut(length), _KEPT)
        .select(original_id(id_column), "n_words", "n_removed", "kept_text")
    )
