"""Large delimited files read by many tasks, although values may hold line breaks.

A line break ends a record only outside quotes, and whether a byte lies inside
quotes depends on all quotes before it. So byte ranges first count their
quotes; sums of the counts tell each range how it begins. Each range then reads
the records that begin in it, past its end if need be, and Spark's own parser
splits them into values.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbowatch.functions import quote
from arbowatch.sources.storage import open_binary

_QUOTE, _LINE_BREAK = b'"\n'
_STEP = 8 << 20


@dataclass(frozen=True)
class ByteRange:
    """Part of a file, whether it begins inside quotes, and whether the file's lines end in a carriage return too."""

    path: str
    start: int
    stop: int
    inside: bool = False
    returns: bool = False


def byte_ranges(sizes: dict[str, int], range_bytes: int) -> list[ByteRange]:
    """Files cut into ranges of at most ``range_bytes``."""
    return [
        ByteRange(path, start, min(start + range_bytes, size))
        for path, size in sorted(sizes.items())
        for start in range(0, size, range_bytes)
    ]


def _blocks(file: io.IOBase, stop: int | None = None) -> Iterator[bytes]:
    while stop is None or file.tell() < stop:
        block = file.read(_STEP if stop is None else min(_STEP, stop - file.tell()))
        if not block:
            return
        yield block


def count_quotes(part: ByteRange) -> int:
    with open_binary(part.path) as file:
        file.seek(part.start)
        return sum(block.count(b'"') for block in _blocks(file, part.stop))


def ends_in_returns(path: str) -> bool:
    """Whether the first line of the file ends in a carriage return and a line break."""
    with open_binary(path) as file:
        for block in _blocks(file):
            if b"\n" in block:
                return block.partition(b"\n")[0].endswith(b"\r")
    return False


def records(part: ByteRange) -> Iterator[list[bytes]]:
    """Records that follow a line break inside the range, and the file's first one, block by block."""
    with open_binary(part.path) as file:
        file.seek(part.start)
        begun, rest, inside, at = part.start == 0, [], int(part.inside), part.start
        for block in _blocks(file):
            data = np.frombuffer(block, dtype=np.uint8)
            depth = np.cumsum(data == _QUOTE) + inside
            ends = np.flatnonzero((data == _LINE_BREAK) & (depth % 2 == 0)).tolist()
            inside = int(depth[-1]) % 2
            found, last = [], 0
            for end in ends:
                if begun:
                    found.append(b"".join([*rest, block[last:end]]))
                rest, last, begun = [], end + 1, at + end < part.stop
                if not begun:
                    break
            if found:
                yield found
            if ends and not begun:
                return
            if begun:
                rest.append(block[last:])
            at += len(block)
            if not begun and at >= part.stop:
                return
        if any(rest):
            yield [b"".join(rest)]


def _run_ranges(spark: SparkSession, parts: list[ByteRange], make, schema: str) -> DataFrame:
    """``make`` applied to each range by a task of its own; yields Arrow batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column("id").to_pylist():
                yield from make(number, parts[number])

    return spark.range(0, len(parts), 1, len(parts)).mapInArrow(run, schema)


def _counted(number: int, part: ByteRange) -> Iterator[pa.RecordBatch]:
    returns = part.start == 0 and ends_in_returns(part.path)
    yield pa.RecordBatch.from_pydict({"number": [number], "quotes": [count_quotes(part)], "returns": [returns]})


def _read(number: int, part: ByteRange) -> Iterator[pa.RecordBatch]:
    header = part.start == 0
    for found in records(part):
        kept, header = found[header:], False
        if part.returns:
            kept = [record.removesuffix(b"\r").replace(b"\r\n", b"\n") for record in kept]
        # Blank lines are no records.
        yield pa.RecordBatch.from_arrays([pa.array([record for record in kept if record], pa.binary())], names=["record"])


def read_in_ranges(
    spark: SparkSession, sizes: dict[str, int], columns: list[str], options: dict[str, str], range_bytes: int
) -> DataFrame:
    """All records of the files in ``sizes``, as text ``columns``, the header of each file left out.

    ``options`` are those of Spark's delimited reader. Quotes may stand only
    around values and, doubled, inside quoted ones; a file whose quotes do not
    pair up is refused, as its records cannot be told apart.
    """
    parts = byte_ranges(sizes, range_bytes)
    # One row for each range.
    counted = {r.number: r for r in _run_ranges(spark, parts, _counted, "number long, quotes long, returns boolean").collect()}
    told = []
    for path, numbered in groupby(enumerate(parts), key=lambda pair: pair[1].path):
        numbers = [number for number, _ in numbered]
        *before, total = accumulate((counted[number].quotes for number in numbers), initial=0)
        if total % 2:
            raise ValueError(f"{path}: a quote is missing")
        returns = counted[numbers[0]].returns
        told += [
            replace(parts[number], inside=count % 2 == 1, returns=returns)
            for number, count in zip(numbers, before, strict=True)
        ]
    lines = _run_ranges(spark, told, _read, "record binary")
    schema = ", ".join(f"{quote(name)} STRING" for name in columns)
    parser = {name: value for name, value in options.items() if name not in ("header", "encoding", "inferSchema")}
    text = F.decode("record", options.get("encoding", "UTF-8"))
    return lines.select(F.from_csv(text, schema, parser).alias("row")).select("row.*")
