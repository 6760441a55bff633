"""Exact search for the largest inner products, by two cover trees at once.

The top of the tree is shared: a bounded sample gives its centres, and every
vector, query or not, hangs below the nearest one. Below that, tasks build a
cover tree over each block of vectors and over each block of queries, and
walk both together. A pair of nodes is left out when centres and covering
radii show that no product in it can reach the worst k-th score of the
queries below.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbowatch.llm.frames import checkpointed
from arbowatch.llm.tokens import mix

#: Vectors that the top of the tree and the first bounds are taken from.
SAMPLE = 4000
CENTRES = 64
#: Vectors of a block, and queries that meet it at once.
BLOCK = 8192
LEAF = 256
#: Doubles hold all whole numbers up to here.
EXACT = 1 << 53


@dataclass
class Node:
    """Some vectors, all within ``radius`` of ``centre``."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node]


def build(vectors: np.ndarray, rows: np.ndarray, radius: float | None = None) -> Node:
    """A cover tree: children lie apart and cover with half their parent's radius.

    A node whose vectors lie too far apart to be covered by few children is a
    leaf, and so is a small one.
    """
    own = vectors[rows]
    centre = own[0]
    far = np.sqrt(((own - centre) ** 2).sum(axis=1))
    node = Node(centre, float(far.max()), rows, [])
    reach = (node.radius if radius is None else min(radius, node.radius)) / 2
    if len(rows) <= LEAF or node.radius == 0:
        return node
    left, parts = np.arange(len(rows)), []
    while len(left) and len(parts) < len(rows) // (LEAF // 4):
        near = ((own[left] - own[left[0]]) ** 2).sum(axis=1) <= reach * reach
        parts.append(left[near])
        left = left[~near]
    if not len(left) and len(parts) > 1:
        node.children = [build(vectors, rows[part], reach) for part in parts]
    return node


def _bound(a: Node, b: Node) -> float:
    """No product of a vector of ``a`` and one of ``b`` is larger."""
    return float(a.centre @ b.centre + np.linalg.norm(a.centre) * b.radius + np.linalg.norm(b.centre) * a.radius + a.radius * b.radius) + 1e-6


def search(queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """(query row, id, score) of each query's ``k`` best vectors, among those that reach its ``floor``."""
    best_scores, best_ids = [np.zeros(0)] * len(queries), [np.zeros(0, dtype=np.int64)] * len(queries)
    floor = floor.copy()
    pairs = [(build(queries, np.arange(len(queries))), build(vectors, np.arange(len(vectors))))]
    while pairs:
        a, b = pairs.pop()
        if _bound(a, b) < floor[a.rows].min():
            continue
        if a.children and (not b.children or a.radius >= b.radius):
            pairs += [(child, b) for child in a.children]
        elif b.children:
            # The most promising child is popped first, so that floors rise early.
            pairs += [(a, child) for child in sorted(b.children, key=lambda c: float(a.centre @ c.centre))]
        else:
            scores = queries[a.rows] @ vectors[b.rows].T
            for row, found in zip(a.rows, scores, strict=True):
                hit = np.flatnonzero((found >= floor[row]) & (ids[b.rows] != query_ids[row]))
                if len(hit):
                    value, key = np.append(best_scores[row], found[hit]), np.append(best_ids[row], ids[b.rows][hit])
                    order = np.lexsort((key, -value))[:k]
                    best_scores[row], best_ids[row] = value[order], key[order]
                    if len(order) == k:
                        floor[row] = max(floor[row], value[order[-1]])
    for row in range(len(queries)):
        for key, score in zip(best_ids[row], best_scores[row], strict=True):
            yield row, int(key), int(score)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64)


def largest_products(vectors: DataFrame, is_query: Column, k: int = 20, block: int = BLOCK) -> DataFrame:
    """For every query, the ``k`` other vectors of the largest inner product.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers;
    ``is_query`` says which rows are queries.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id, and a query with fewer other rows gets all of them.

    Null vectors, vectors with null components and rows without an id take no
    part. Nor do vectors whose squares sum to over 2**53, since their products
    would not be exact, and those of another length than most (of two equally
    frequent lengths, the larger counts). Rows that repeat an id are candidates each, never of their own id;
    a repeated query id is searched for once. Other columns are ignored.
    """
    whole = "vec_id IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)"
    squares = "aggregate(vector, 0D, (sum, x) -> sum + cast(x AS double) * x)"
    rows = checkpointed(
        vectors.where(f"{whole} AND {squares} <= {EXACT}D")
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.expr("transform(vector, x -> try_cast(x AS int))").alias("vector"), is_query.alias("asks"))
    )
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).limit(1)
    rows = rows.join(F.broadcast(lengths), F.size("vector") == F.col("length"), "left_semi")
    result = "query_id long, rank int, vec_id long, score long"
    sample = rows.orderBy(F.xxhash64("vec_id", "vector")).limit(SAMPLE).select("vec_id", "vector").toArrow()
    if not sample.num_rows:
        return rows.sparkSession.createDataFrame([], result)
    known, known_ids = _matrix(sample.column("vector")), sample.column("vec_id").to_numpy()
    # Farthest-first centres cover the sample with the least radius, but for a factor of two.
    centres, far = [0], np.full(len(known), np.inf)
    while len(centres) < min(CENTRES, len(known)):
        far = np.minimum(far, ((known - known[centres[-1]]) ** 2).sum(axis=1))
        if far.max() == 0:
            break
        centres.append(int(far.argmax()))
    top = known[centres]

    def hang(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Put each vector below its nearest centre; bound each query's k-th score by the sample."""
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                own, ids = _matrix(batch.column(1)), batch.column(0).to_numpy()
                apart = ((own**2).sum(axis=1)[:, None] + (top**2).sum(axis=1) - 2 * own @ top.T).clip(0)
                cell = apart.argmin(axis=1)
                floor = np.full(len(own), -np.inf)
                asks = np.flatnonzero(batch.column(2).to_numpy(zero_copy_only=False).astype(bool))
                if len(asks) and len(known) > k:
                    scores = np.where(known_ids == ids[asks, None], -np.inf, own[asks] @ known.T)
                    floor[asks] = np.partition(scores, -k, axis=1)[:, -k]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(np.sqrt(apart.min(axis=1))), pa.array(floor)],
                    names=["vec_id", "vector", "asks", "cell", "apart", "floor"])

    hung = checkpointed(rows.select("vec_id", "vector", F.coalesce("asks", F.lit(False)).alias("asks")).mapInArrow(
        hang, "vec_id long, vector array<int>, asks boolean, cell int, apart double, floor double"))
    cells = {  # at most one row for each centre
        r.cell: (r.radius, r.vectors)
        for r in hung.groupBy("cell").agg(F.max("apart").alias("radius"), F.count(F.lit(1)).alias("vectors")).collect()
    }
    order = np.array(sorted(cells))
    radius = np.array([cells[c][0] for c in order])
    blocks = np.array([-(-cells[c][1] // block) for c in order])

    def reach(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Rows of queries, and the places in ``order`` of all cells that may hold one of their best."""
        own = _matrix(batch.column("vector"))
        bound = own @ top[order].T + np.sqrt((own**2).sum(axis=1))[:, None] * radius + 1e-6
        return np.nonzero(bound >= batch.column("floor").to_numpy()[:, None])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.zeros(len(order), dtype=np.int64)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                met += np.bincount(reach(whole.slice(at, 500))[1], minlength=len(order))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(order))), pa.array(met)], names=["place", "queries"])

    queries = checkpointed(hung.where("asks").dropDuplicates(["vec_id"]).select("vec_id", "vector", "floor"))
    met = {r.place: r.queries for r in queries.mapInArrow(count, "place long, queries long").groupBy("place").agg(
        F.sum("queries").alias("queries")).collect()}
    turns = np.array([max(1, -(-met.get(place, 0) // block)) for place in range(len(order))])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each query to the blocks of all cells that may hold one of its best."""
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                row, place = reach(batch)
                copies = blocks[place]
                row, place = np.repeat(row, copies), np.repeat(place, copies)
                part = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
                # Hashed, since ids of queries may follow a pattern.
                turn = mix(batch.column("vec_id").to_numpy().astype(np.uint64))[row] % turns[place].astype(np.uint64)
                chosen = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [chosen.column("vec_id"), chosen.column("vector"), chosen.column("floor"), pa.array(order[place].astype(np.int32)),
                     pa.array(part.astype(np.int32)), pa.array(turn.astype(np.int32))],
                    names=["vec_id", "vector", "floor", "cell", "part", "turn"])

    asked = queries.mapInArrow(
        meet, "vec_id long, vector array<int>, floor double, cell int, part int, turn int")

    def of_cell(values: np.ndarray) -> Column:
        return F.create_map(*[F.lit(int(x)) for pair in zip(order, values, strict=True) for x in pair])[F.col("cell")]

    held = hung.select(
        "vec_id", "vector", "cell",
        F.pmod(F.xxhash64("vec_id", "vector"), of_cell(blocks)).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), of_cell(turns) - 1)).alias("turn"))

    def walk(queries: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and others.num_rows:
            ids = queries.column("vec_id").to_numpy()
            found = [
                (int(ids[row]), key, score)
                for row, key, score in search(
                    _matrix(queries.column("vector")), ids, queries.column("floor").to_numpy(),
                    _matrix(others.column("vector")), others.column("vec_id").to_numpy(), k)
            ]
        return pa.table({n: pa.array([f[i] for f in found], pa.int64()) for i, n in enumerate(("query_id", "vec_id", "score"))})

    keys = ["cell", "part", "turn"]
    hits = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(walk, "query_id long, vec_id long, score long")
    return hits.selectExpr(
        "query_id", "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank", "vec_id", "score"
    ).where(F.col("rank") <= k)
