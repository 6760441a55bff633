"""Benchmark items that occur in documents, also with a few words changed.

An item within e word edits of a passage leaves one of its e + 1 unbroken
parts intact, so every such passage shares runs of up to three words with it. Where
a document shares enough of an item's runs, each of them places a window of
the item's length. Windows and items are embedded by random walks (CGK: a step
repeats or passes a word, as a shared random function of step and word says),
which turns a small edit distance into a small Hamming distance; samples of
embedded positions that agree in any repetition make a candidate. Candidates
are confirmed by their exact edit distance. Embeddings of long passages agree
too rarely to rule any out, so windows of long items are all candidates.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbowatch.llm.tokens import NOT_ALPHANUMERIC, Words, mix, runs_of, words_of

#: Words of the runs that place windows; short items with edits have shorter runs.
SEED_WORDS = 3
EDIT_SHARE = 0.25
RECALL = 0.999
SAMPLES = 2
#: Share of embedded positions on which a passage at the edit limit still agrees with its item.
AGREEMENT = 0.3
#: Longest items for which that share holds; windows of longer ones are compared without embedding them.
EMBEDDED_WORDS = 55
#: Words of all windows that are compared at a time.
WINDOW_WORDS = 4096 * EMBEDDED_WORDS
#: Items, and bytes of their texts, that one scan of the documents looks for; more take more scans.
ITEMS_AT_ONCE = 20_000
ITEM_BYTES = 16 << 20

_HITS = "doc_id long, item_id long, start_word long, item_words long, edits long"


def seed_words(words: int, edits: int) -> int:
    """How many words in a row, up to three, surely stay intact in an item of ``words`` words with ``edits`` edits."""
    return min(SEED_WORDS, math.ceil((words - edits) / (edits + 1)))


def embed(windows: np.ndarray, repetitions: int) -> np.ndarray:
    """Sampled positions of each window's random-walk embeddings: one hash for each repetition."""
    count, length = windows.shape
    padded = np.concatenate([windows, np.zeros((count, 1), dtype=np.uint64)], axis=1)
    rng = np.random.default_rng(length)
    walks = rng.integers(0, 1 << 63, (2 * length, repetitions)).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    sampled = rng.random((2 * length, repetitions)).argsort(axis=0) < SAMPLES
    rows = np.arange(count)[:, None]
    at, found = np.zeros((count, repetitions), dtype=np.int64), np.zeros((count, repetitions), dtype=np.uint64)
    for walk, taken in zip(walks, sampled, strict=True):
        word = padded[rows, at]
        if taken.any():
            found[:, taken] = mix(found[:, taken] * np.uint64(31) + word[:, taken])
        at = np.minimum(at + ((word * walk) >> np.uint64(63)).astype(np.int64), length)
    return found


def least_edits(passages: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word edits from each item to the nearest part of its passage, and where that part ends."""
    count, width = passages.shape
    ramp = np.arange(width + 1)
    row = np.zeros((count, width + 1), dtype=np.int64)
    for i in range(items.shape[1]):
        new = np.empty_like(row)
        new[:, 0] = i + 1
        new[:, 1:] = np.minimum(row[:, :-1] + (passages != items[:, i : i + 1]), row[:, 1:] + 1)
        row = np.minimum.accumulate(new - ramp, axis=1) + ramp
    return row.min(axis=1), row.argmin(axis=1)


class Items:
    """Benchmark items by length, with their runs of words and embeddings."""

    def __init__(self, items: list[tuple[int, str]], share: float) -> None:
        self.repetitions = math.ceil(math.log(1 - RECALL) / math.log(1 - AGREEMENT**SAMPLES))
        self.ids, self.words, self.edits, self.seeds = [], [], [], []
        #: For each length of runs, the items and offsets of every run.
        self.places: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            for words in words_of(pa.array([text]), NOT_ALPHANUMERIC, lower=True):
                length = len(words.hashes)
                if not length:
                    continue
                edits = int(length * share)
                seed = seed_words(length, edits)
                for offset, run in enumerate(runs_of(words.sums(), seed).tolist()):
                    self.places[seed][run].append((len(self.ids), offset))
                self.ids.append(item_id)
                self.words.append(words.hashes)
                self.edits.append(edits)
                self.seeds.append(seed)
        self.embedded = [embed(w[None, :], self.repetitions)[0] if len(w) <= EMBEDDED_WORDS else None for w in self.words]
        # Flags that rule out nearly all runs of a document by one look-up.
        self.flags = {seed: np.zeros(1 << 22, dtype=bool) for seed in self.places}
        for seed, places in self.places.items():
            self.flags[seed][np.array(list(places), dtype=np.uint64) & np.uint64((1 << 22) - 1)] = True

    def search(self, words: Words) -> list[tuple]:
        """(row, item number, start, edits) of the best place of each item in each text."""
        sums, hashes, first, owner = words.sums(), words.hashes, words.first, words.owner()
        shared: dict[tuple[int, int], set[tuple[int, int]]] = defaultdict(set)
        for seed, places in self.places.items():
            runs, flags = runs_of(sums, seed), self.flags[seed]
            for at in np.flatnonzero(flags[runs & np.uint64(flags.size - 1)]).tolist():
                row = int(owner[at])
                if at + seed <= first[row + 1]:
                    for item, offset in places.get(int(runs[at]), ()):
                        shared[row, item].add((offset, at - offset))
        by_length: dict[int, set[tuple[int, int, int]]] = defaultdict(set)
        for (row, item), found in shared.items():
            # An edit breaks as many runs as a run has words at most, so a passage within the limit keeps more than this.
            length = len(self.words[item])
            if len({offset for offset, _ in found}) > length - self.seeds[item] * (self.edits[item] + 1):
                by_length[length].update((row, item, start) for _, start in found)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for length, found in by_length.items():
            row, item, start = np.array(sorted(found)).T
            for part in np.array_split(np.arange(len(row)), math.ceil(len(row) * length / WINDOW_WORDS)):
                self._confirm(length, row[part], item[part], start[part], hashes, first, best)
        return [(row, item, start, edits) for (row, item), (edits, start) in best.items()]

    def _confirm(self, length, row, item, start, hashes, first, best) -> None:
        def cut(begin: np.ndarray, width: int) -> np.ndarray:
            place = begin[:, None] + np.arange(width)
            inside = (place >= first[row][:, None]) & (place < first[row + 1][:, None])
            return np.where(inside, hashes[np.clip(place, 0, len(hashes) - 1)], np.uint64(0))

        if length <= EMBEDDED_WORDS:
            embedded = np.stack([self.embedded[i] for i in item])
            alike = (embed(cut(start, length), self.repetitions) == embedded).any(axis=1)
            row, item, start = row[alike], item[alike], start[alike]
        if not len(row):
            return
        slack = self.edits[item[0]]
        edits, end = least_edits(cut(start - slack, length + 2 * slack), np.stack([self.words[i] for i in item]))
        for r, i, s, e, stop in zip(row, item, start - slack, edits, end, strict=True):
            if e <= slack:
                begin = max(0, int(s + stop - length - first[r]))
                key = (int(r), int(i))
                best[key] = min(best.get(key, (length, 0)), (int(e), begin))


def _scan(items: list[tuple[int, str]], share: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Items(items, share)
        for batch in batches:
            ids = batch.column(0)
            for words in words_of(batch.column(1), NOT_ALPHANUMERIC, lower=True):
                hits = known.search(words)
                if hits:
                    rows, numbers, starts, edits = zip(*sorted(hits), strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [
                            ids.take(pa.array([words.row + r for r in rows])),
                            pa.array([known.ids[i] for i in numbers], pa.int64()),
                            pa.array(starts, pa.int64()),
                            pa.array([len(known.words[i]) for i in numbers], pa.int64()),
                            pa.array(edits, pa.int64()),
                        ],
                        names=["doc_id", "item_id", "start_word", "item_words", "edits"],
                    )

    return scan


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_share: float = EDIT_SHARE,
    id_column: str = "doc_id",
    text_column: str = "text",
    items_at_once: int = ITEMS_AT_ONCE,
) -> DataFrame:
    """Benchmark items that whole texts hold with at most a quarter of their words edited.

    Returns a row for each document and item found in it: the document's id,
    ``item_id``, ``start_word`` of the best place, ``item_words`` and
    ``edits``. Words are runs of ASCII letters and digits in lower case and of
    characters beyond ASCII. ``benchmark`` has ``item_id`` and ``text``.

    Each scan takes a bounded number of items to all tasks; a larger benchmark
    is looked for in several scans. Null texts hold nothing, and items without
    words are in no text. Items under four words count where they stand
    unchanged, so one of a single common word is found in many documents;
    ``item_words`` tells such finds apart. Rows that repeat an id each give
    their own rows. Other columns are ignored.
    """
    texts = docs.select(docs[id_column].cast("long").alias("doc_id"), F.coalesce(docs[text_column], F.lit("")).alias("text"))
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct()
    number, size = items.selectExpr("count(1)", "coalesce(sum(octet_length(text)), 0L)").first()
    scans = max(1, math.ceil(number / items_at_once), math.ceil(size / ITEM_BYTES))
    found = None
    for scan in range(scans):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(scans)) == scan).collect()
        hits = texts.mapInArrow(_scan([tuple(x) for x in part], edit_share), _HITS)
        found = hits if found is None else found.unionByName(hits)
    return found.withColumnRenamed("doc_id", id_column)
