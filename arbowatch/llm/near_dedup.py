"""Near-duplicate documents: bands of minimum hashes find regions, full shingle sets decide.

Each document has a place in every band: a hash of ``depth`` minimum hashes of
its shingles that no other band uses. Documents at the same place in any band
are tied, and documents that ties connect form a region. Links are confirmed
on the full sets inside regions, so hashes decide only what is compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbowatch.llm.components import connected_components
from arbowatch.llm.frames import KEY, checkpointed, keyed, original_id
from arbowatch.llm.tokens import mix, runs_of, span_hashes, words_of

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
DEPTH = 4
#: A pair at the least similarity is never compared with at most this chance, however large its region.
MISS = 1e-5
#: Largest region, and half the documents of a task, that are compared as a whole.
CROWD = 500

_SETS = "row_id long, row_hash long, n_shingles long, set_a long, set_b long, places binary"


def shingle_sets(texts: pa.Array, shingle: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; all words as one shingle if they are too few."""
    for words in words_of(texts, lower=True):
        sums = words.sums()
        runs = runs_of(sums, shingle)
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            if b - a >= shingle:
                yield np.unique(runs[a : b - shingle + 1])
            else:
                yield span_hashes(sums, np.array([a]), np.array([b]))[: b - a]


def _bands(depth: int, similarity: float):
    """A function from sets of shingles to their places, one row for each set.

    Bands share no hashes, so each ties a pair by itself with a chance of
    ``similarity ** depth``. A pair in a large region must be tied at two
    depths, so either may miss half of what is allowed.
    """
    bands = math.ceil(math.log(MISS / 2) / math.log(1 - similarity**depth))
    rng = np.random.default_rng(20_240_131 + depth)
    factors = rng.integers(0, 1 << 32, bands * depth).astype(np.uint32) | np.uint32(1)
    shifts = rng.integers(0, 1 << 32, bands * depth).astype(np.uint32)
    # A few shingles at a time, so that the products stay in the processor's cache.
    step = max(1, 100_000 // len(factors))

    def places(sets: list[np.ndarray]) -> np.ndarray:
        minima = np.empty((len(sets), len(factors)), dtype=np.uint32)
        for row, found in zip(minima, sets, strict=True):
            short = (found >> np.uint64(32)).astype(np.uint32)
            lows = [(short[k : k + step, None] * factors + shifts).min(axis=0) for k in range(0, len(short), step)]
            np.minimum.reduce(lows, out=row)
        place = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(sets), 1))
        for column in range(depth):
            place = mix(place * np.uint64(31) + minima[:, column::depth])
        return place

    return places


def _described(places, shingle: int):
    """Size, checksums and places of every text's set of shingles."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                sets = list(shingle_sets(batch.column("text"), shingle))
                found = iter(places([s for s in sets if len(s)]))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k) for k in KEY), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                     pa.array([int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                     pa.array([next(found).tobytes() if len(s) else None for s in sets], pa.binary())],
                    names=["row_id", "row_hash", "n_shingles", "set_a", "set_b", "places"],
                )

    return describe


def _rows_of(places: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(places.ravel().view(np.int64)), pa.array(np.repeat(nodes, places.shape[1]))], names=["place", "node"]
    )


def _stored_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 4096):
            batch = whole.slice(at, 4096)
            places = np.frombuffer(b"".join(batch.column("places").to_pylist()), dtype=np.uint64)
            yield _rows_of(places.reshape(batch.num_rows, -1), batch.column("node").to_numpy())


def _text_places(places, shingle: int):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                yield _rows_of(places(list(shingle_sets(batch.column("text"), shingle))), batch.column("node").to_numpy())

    return place


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie each row of an ordered partition to the first row at its place.

    Places that may go on in another partition are also reported, with the
    node as both ends.
    """
    place, first, opening = None, None, True

    def made(places, a, b) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (places, a, b)], names=["place", "a", "b"])

    for batch in batches:
        places, nodes = batch.column("place").to_numpy(), batch.column("node").to_numpy()
        if not len(places):
            continue
        if opening:
            place, first, opening = places[0], nodes[0], False
            yield made([place], [first], [first])
        new = np.append(places[0] != place, places[1:] != places[:-1])
        lead = np.where(new, np.arange(len(places)), -1)
        lead = np.maximum.accumulate(lead)
        heads = np.where(lead < 0, first, nodes[lead])
        tied = np.flatnonzero(heads != nodes)
        yield made(places[tied], heads[tied], nodes[tied])
        place, first = places[-1], heads[-1]
    if not opening:
        yield made([place], [first], [first])


def _regions(places: DataFrame) -> DataFrame:
    """``node`` and ``region`` of all nodes that share a place with another."""
    places = checkpointed(places)
    parts = max(1, int(places.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ties = checkpointed(
        places.repartitionByRange(parts, "place", "node").sortWithinPartitions("place", "node")
        .mapInArrow(_neighbours, "place long, a long, b long")
    )
    borders = ties.where("a = b").select("place", "a")
    border = borders.groupBy("place").agg(F.min("a").alias("b"))
    return connected_components(
        ties.where("a != b").select("a", "b").union(borders.join(border, "place").select("a", "b"))
    ).withColumnRenamed("component", "region")


def _sized(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Every text of the tied nodes with its region and the number of texts there."""
    placed = nodes.select("node", "row_hash").join(regions, "node")
    return checkpointed(placed.join(placed.groupBy("region").agg(F.count(F.lit(1)).alias("size")), "region"))


def _links(percent: int, shingle: int):
    def compare(table: pa.Table) -> pa.Table:
        """Links of a group of documents that keep it connected as all its links would."""
        nodes = table.column("node").to_numpy()
        sets = list(shingle_sets(table.column("text"), shingle))
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = count[column] > 1
        owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(sets), len(sets)), dtype=np.float32)
        width = 2048
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            a, b = np.searchsorted(column, (at, at + width))
            has = np.zeros((len(sets), min(width, int(column[-1]) + 1 - at)), dtype=np.float32)
            has[owner[a:b], column[a:b] - at] = 1
            common += has @ has.T
        union = sizes[:, None] + sizes[None, :] - common
        linked = (100 * common >= percent * union) & (sizes[:, None] > 0) & (sizes[None, :] > 0)
        ends: list[tuple[int, int]] = []
        left = np.ones(len(sets), dtype=bool)
        while left.any():
            root = int(np.argmax(left))
            left[root], wave = False, [root]
            while wave:
                node = wave.pop()
                for other in np.flatnonzero(linked[node] & left):
                    left[other] = False
                    wave.append(int(other))
                    ends.append((int(nodes[node]), int(nodes[other])))
        return pa.table({"a": pa.array([e[0] for e in ends], pa.int64()), "b": pa.array([e[1] for e in ends], pa.int64())})

    return compare


def _with_hubs(sized: DataFrame) -> DataFrame:
    """Meetings of every region: one for a small region, one for each block of a large one.

    Some nodes of a large region, about as many as a block holds, are hubs
    and meet all its blocks. So copies of one text find each other in a number
    of comparisons that grows with their number, not with its square.
    """
    return sized.selectExpr("node", "row_hash", "region", f"cast(ceil(size / {CROWD}) AS int) AS n").selectExpr(
        "node", "row_hash", "region",
        "explode(if(pmod(xxhash64(node, row_hash, 1), n) = 0, sequence(0, n - 1), "
        "array(cast(pmod(xxhash64(node, row_hash), n) AS int)))) AS meeting",
    )


def _with_outsiders(sized: DataFrame, groups: DataFrame) -> DataFrame:
    """Meetings that let the nodes outside a region's largest group meet all its nodes.

    Members of the largest group are linked already and need not meet again.
    """
    known = checkpointed(sized.join(groups, "node", "left").selectExpr("node", "row_hash", "region", "coalesce(component, node) AS part"))
    parts = known.groupBy("region", "part").agg(F.count(F.lit(1)).alias("size"))
    largest = parts.groupBy("region").agg(
        F.max_by("part", F.struct("size", "part")).alias("main"),
        F.ceil(F.max("size") / CROWD).cast("int").alias("inner"),
        F.ceil((F.sum("size") - F.max("size")) / CROWD).cast("int").alias("outer"),
    ).where("outer > 0")
    # Blocks of outsiders come first; each meets every other block, and so itself.
    blocks = known.join(largest, "region").selectExpr(
        "node", "row_hash", "region", "inner + outer AS n", "outer",
        "cast(if(part = main, outer + pmod(xxhash64(node, row_hash), inner), pmod(xxhash64(node, row_hash), outer)) AS int) AS own",
    )
    return blocks.selectExpr(
        "node", "row_hash", "region",
        "explode(transform(filter(sequence(0, n - 1), o -> o != own AND least(o, own) < outer), "
        "o -> least(o, own) * cast(n AS long) + greatest(o, own))) AS meeting",
    )


def near_duplicates(
    docs: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    shingle: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Groups of documents whose sets of word shingles are alike.

    Two documents are linked if their common shingles are at least
    ``percent`` percent of all their shingles. Returns for every row: the id,
    ``row_hash`` (of the text), ``n_shingles``, ``component_id`` (the smallest
    id reachable over links) and ``kept``, true where that is the row's own.

    Words are what ASCII white space separates, with A-Z in lower case. A text
    of fewer words than a shingle is one shingle. A null text or one without
    words links with nothing. Rows that share an id count as one document.
    Rows without an id come after all others; if one stands for its group,
    ``component_id`` is null and it is kept. Other columns are ignored.

    Equal sets are compared once. Regions of over 500 documents are tied again
    at twice the depth. What still hangs together is compared in blocks, each
    with the same few hundred hubs; only documents that this leaves outside
    the region's largest group are then compared with all of it.
    """
    rows = keyed(docs, id_column, text_column)
    sets = checkpointed(rows.mapInArrow(_described(_bands(DEPTH, percent / 100), shingle), _SETS))
    full = sets.where("n_shingles > 0")
    alike = full.groupBy("set_a", "set_b", "n_shingles").agg(
        F.min(F.struct(*KEY)).alias("first"), F.min_by("places", F.struct(*KEY)).alias("places")
    )
    nodes = alike.selectExpr("first.row_id AS node", "first.row_hash AS row_hash", "places")

    shape, crowded = "place long, node long", f"size > {CROWD}"
    sized = _sized(nodes, _regions(nodes.select("node", "places").mapInArrow(_stored_places, shape)))

    # All texts are shuffled once, repeated rows as one; those of tied documents are kept for every comparison.
    tied = sized.selectExpr("node AS row_id", "row_hash", f"{crowded} AS crowded")
    texts = checkpointed(rows.dropDuplicates(KEY).join(tied, KEY).selectExpr("row_id AS node", "row_hash", "text", "crowded"))
    if sized.where(crowded).limit(1).count():
        inside = texts.where("crowded").select("node", "row_hash", "text")
        places = inside.select("node", "text").mapInArrow(_text_places(_bands(2 * DEPTH, percent / 100), shingle), shape)
        sized = sized.where(f"NOT {crowded}").unionByName(_sized(inside, _regions(places)))

    def confirm(places: DataFrame) -> DataFrame:
        """Links among the texts that share a region and a meeting."""
        met = texts.join(places, ["node", "row_hash"]).select("region", "meeting", "node", "text")
        return met.groupBy("region", "meeting").applyInArrow(_links(percent, shingle), "a long, b long")

    groups = connected_components(confirm(_with_hubs(sized)))
    if sized.where(crowded).limit(1).count():
        apart = confirm(_with_outsiders(sized.where(crowded), groups))
        groups = connected_components(groups.toDF("a", "b").union(apart))

    members = alike.selectExpr("set_a", "set_b", "n_shingles", "first.row_id AS node").join(groups, "node", "left")
    found = full.select(*KEY, "set_a", "set_b", "n_shingles").join(members, ["set_a", "set_b", "n_shingles"])
    component = F.coalesce("component", "node")
    result = found.select(*KEY, "n_shingles", component.alias("component")).unionByName(
        sets.where("n_shingles = 0").selectExpr(*KEY, "n_shingles", "row_id AS component")
    )
    return result.select(
        original_id(id_column),
        "row_hash",
        "n_shingles",
        original_id("component_id", "component"),
        F.expr("component = row_id").alias("kept"),
    )
