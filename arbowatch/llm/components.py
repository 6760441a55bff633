"""Connected components of a table of links."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbowatch.llm.frames import checkpointed

#: Links that one task contracts at a time, about 100 MB of its memory.
TASK_LINKS = 500_000


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a task's links by one from each node to the smallest node it reaches over them."""
    links = [(b.column("u").to_numpy(), b.column("v").to_numpy()) for b in batches]
    if not links:
        return
    nodes, place = np.unique(np.concatenate([x for pair in zip(*links, strict=True) for x in pair]), return_inverse=True)
    half = len(place) // 2
    above = list(range(len(nodes)))

    def top(i: int) -> int:
        while above[i] != i:
            above[i] = above[above[i]]
            i = above[i]
        return i

    for a, b in zip(place[:half].tolist(), place[half:].tolist(), strict=True):
        a, b = top(a), top(b)
        if a != b:
            above[max(a, b)] = min(a, b)
    roots = np.array([top(i) for i in range(len(nodes))], dtype=np.int64)
    linked = np.flatnonzero(roots != np.arange(len(nodes)))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[roots[linked]])], names=["u", "v"])


def _stars(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step: every link moves nearer to its component's smallest node."""
    both = edges.union(edges.select("v", "u"))
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.where("v < u").join(low, "u").selectExpr("u", "m AS v").union(
        both.where("v > u").join(low, "u").selectExpr("v AS u", "m AS v")
    ).where("u != v").distinct()
    low = large.groupBy("u").agg(F.min("v").alias("m"))
    return large.join(low, "u").where("v != m").selectExpr("v AS u", "m AS v").union(
        low.selectExpr("u", "m AS v")
    ).distinct()


def connected_components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, of every linked node.

    ``links`` has two columns of whole numbers; links of a node to itself
    count for nothing. Tasks of at most about ``task_links`` links contract
    their own first. If that leaves more than one task's worth, star steps
    join what the tasks hold apart until nothing changes; no node's
    neighbours are gathered in one place there.
    """
    a, b = links.columns
    edges = checkpointed(links.where(links[a] != links[b]).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")))
    count, before = edges.count(), None
    while True:
        tasks = max(1, math.ceil(count / task_links))
        edges = edges.coalesce(tasks).mapInArrow(_contract, "u long, v long")
        if tasks == 1:
            edges = checkpointed(edges)
            break
        edges = checkpointed(_stars(edges))
        count, total = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if (count, total) == before:
            break
        before = count, total
    return edges.selectExpr("u AS node", "v AS component").union(edges.selectExpr("v AS node", "v AS component").distinct())
