"""Harmonic packing of tokenized documents into sequences of one length."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache
from struct import Struct

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 2048
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
#: A piece may leave this share of its slot empty; a looser one is cut to fill a smaller slot.
SLACK = 1 / 64
_CACHED_WORDS = 1_000_000
_ROWS_OUT = 4096
_MARKS = set(".,;:!?")

_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

# A Python worker serves many tasks, so words it has met are not tokenized again.
_WORDS: dict[str, dict[str, bytes]] = {}


def cut(length: int, capacity: int = CAPACITY, slack: float = SLACK) -> list[int]:
    """Lengths of the pieces of a document, each nearly ``capacity / k`` for some whole k."""
    pieces = [capacity] * (length // capacity)
    length %= capacity
    while length:
        count = capacity // length
        slot = capacity // count
        piece = length if slot - length <= slack * slot else capacity // (count + 1)
        pieces.append(piece)
        length -= piece
    return pieces


class HarmonicBins:
    """Open bins, one for each class of lengths.

    A piece of over capacity / (k + 1) and at most capacity / k tokens belongs
    to class k, whose bins close at k pieces. Memory is bounded by one bin a
    class. ``rest`` fills the last bins of all classes together.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._open: dict[int, list] = {}

    def add(self, document: tuple, start: int, length: int) -> list | None:
        """Put a piece into its class; the bin's pieces if that closes it."""
        count = self._capacity // length
        pieces = self._open.setdefault(count, [])
        pieces.append((document, start, length))
        return self._open.pop(count) if len(pieces) == count else None

    def rest(self) -> Iterator[list]:
        """What is left in open bins, cut where a sequence is full."""
        room, pieces = self._capacity, []
        for document, start, length in (x for count in sorted(self._open) for x in self._open[count]):
            while length:
                now = min(length, room)
                pieces.append((document, start, now))
                start, length, room = start + now, length - now, room - now
                if not room:
                    yield pieces
                    room, pieces = self._capacity, []
        if pieces:
            yield pieces


def word_tokenizer(path: str) -> Callable[[list[str]], list[bytes]]:
    """Texts to little-endian unsigned 32-bit ids, by the tokenizer file at ``path``.

    For tokenizers that lower-case, drop white space, never join across it and
    split marks from letters. Each distinct word is tokenized once for as
    long as it stays in the cache, whatever mark follows it.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    known = _WORDS.setdefault(path, {"": b""})

    @cache
    def pack_ids(count: int) -> Callable[..., bytes]:
        return Struct(f"<{count}I").pack

    @cache
    def stands_apart(letter: str) -> bool:
        """Whether a mark after this letter is no part of its word; some letters normalise to one with a combining sign, which takes the mark in."""
        return (tokenizer.normalizer.normalize_str(letter) if tokenizer.normalizer else letter)[-1:].isalnum()

    def encode(texts: list[str]) -> list[bytes]:
        if len(known) > _CACHED_WORDS:
            known.clear()
            known[""] = b""
        # Only A-Z are lowered here: rules for other letters are the tokenizer's.
        split = [text.encode().lower().decode().replace("\n", " ").split(" ") for text in texts]
        missing = set().union(*split).difference(known)
        marked = {word for word in missing if word[-1] in _MARKS and stands_apart(word[-2:-1])}
        new = list((missing - marked | {word[:-1] for word in marked} | _MARKS).difference(known))
        for at in range(0, len(new), 10_000):
            part = new[at : at + 10_000]
            for word, found in zip(part, tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
                ids = found.ids
                known[word] = pack_ids(len(ids))(*ids)
        for word in marked:
            known[word] = known[word[:-1]] + known[word[-1]]
        return [b"".join(map(known.__getitem__, words)) for words in split]

    return encode


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize ``docs`` and pack them into sequences of at most ``capacity`` tokens.

    A document is its tokens and then ``end_id``. It is cut into pieces of
    about capacity / k tokens, and k pieces of class k fill a sequence, so
    each task packs what it reads on its own and nothing is shuffled. What a
    task's open bins still hold at its end fills sequences without regard to
    class; one sequence a task may stay short.

    Returns a row for each piece: ``doc_id``, ``start`` (tokens of its document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    ``tokenizer`` is a file that every worker can open; by default the word
    tokenizer in the folder that TOKENIZER_DIR names. A null text is empty and
    gives ``end_id`` alone. Repeated rows are packed each. Other columns are
    ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
        end = np.array([end_id], dtype="<u4").tobytes()
        bins, rows, sequence = HarmonicBins(capacity), [], TaskContext.get().partitionId() << 40

        def close(pieces: list) -> None:
            nonlocal sequence
            offset = 0
            for (doc_id, ids), start, length in pieces:
                rows.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4, sequence, offset))
                offset += length
            sequence += 1

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            rows.clear()
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                texts = batch.column(1).to_pylist()
                for doc_id, ids in zip(batch.column(0).to_pylist(), encode(texts), strict=True):
                    document, start = (doc_id, ids + end), 0
                    for length in cut(len(ids) // 4 + 1, capacity):
                        full = bins.add(document, start, length)
                        start += length
                        if full:
                            close(full)
                    if len(rows) >= _ROWS_OUT:
                        yield flush()
        for pieces in bins.rest():
            close(pieces)
        if rows:
            yield flush()

    return docs.select(
        docs[id_column].cast("long").alias("doc_id"), F.coalesce(docs[text_column], F.lit("")).alias("text")
    ).mapInArrow(pack, _PIECES)
