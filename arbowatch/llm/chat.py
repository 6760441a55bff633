"""Conversations from reply trees: paths found by joins, written in one chat template."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbowatch.llm.frames import LAST_ID, checkpointed

#: Each turn is START role TEXT text END.
START, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that this template or common others give a meaning to.
CONTROL = (START, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")

_plain = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROL))
_escaped = re.compile("|".join(rf"{re.escape(c[0])}\\+{re.escape(c[1:])}" for c in CONTROL))
_turn = re.compile(f"{re.escape(START)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.S)


def escape(text: str) -> str:
    """Break control strings by a backslash after their first character; ones so broken get one more."""
    return _plain.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _escaped.sub(lambda m: m[0][0] + m[0][2:], text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """One string for (role, text) turns, and the spans of it that the model should learn."""
    out, spans, size = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{TEXT}", escape(text)
        if role == "assistant":
            spans.append((size + len(head), size + len(head) + len(body)))
        out += [head, body, END]
        size += len(head) + len(body) + len(END)
    return "".join(out), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(m[1]), unescape(m[2])) for m in _turn.finditer(formatted)]


def reply_paths(nodes: DataFrame, branches: int | None = None) -> DataFrame:
    """The turns of the best root-to-leaf paths of each reply tree.

    ``nodes`` has ``tree``, ``node``, ``parent`` (null at a root) and
    ``score``. Paths rank by the mean score of their nodes, ties by leaf;
    ``branches`` of each tree are taken, or all. Returns ``tree``, ``leaf``,
    ``rank``, ``node`` and ``depth``, counted from the leaf.

    Self-joins double the distance that a link spans, so a thread of n
    replies takes log2(n) joins up and as many down.
    """
    links = nodes.select("tree", "node", F.col("parent").alias("up"), F.coalesce("score", F.lit(0.0)).alias("total"))
    links = checkpointed(links)
    parents = links.where("up IS NOT NULL").select("tree", F.col("up").alias("node")).distinct()
    # A node whose parent is missing is a root.
    ups = [checkpointed(links.where("up IS NOT NULL").join(
        nodes.select("tree", F.col("node").alias("up")), ["tree", "up"]).select("tree", "node", "up", "total"))]
    while not ups[-1].isEmpty():
        last = ups[-1]
        above = last.select("tree", F.col("node").alias("up"), F.col("up").alias("higher"), F.col("total").alias("more"))
        ups.append(checkpointed(
            last.join(above, ["tree", "up"]).selectExpr("tree", "node", "higher AS up", "total + more AS total")))
    ups.pop()

    leaves = links.join(parents, ["tree", "node"], "left_anti").selectExpr("tree", "node AS leaf", "node", "0L AS depth")
    paths = leaves
    for level in reversed(range(len(ups))):
        step = ups[level].select("tree", "node", "up")
        paths = checkpointed(paths.union(
            paths.join(step, ["tree", "node"]).selectExpr("tree", "leaf", "up AS node", f"depth + {1 << level}L AS depth")))
    scores = paths.join(links.select("tree", "node", "total"), ["tree", "node"]).groupBy("tree", "leaf").agg(F.avg("total").alias("mean"))
    ranked = scores.selectExpr("tree", "leaf", "row_number() OVER (PARTITION BY tree ORDER BY mean DESC, leaf) AS rank")
    if branches is not None:
        ranked = ranked.where(F.col("rank") <= branches)
    return paths.join(ranked, ["tree", "leaf"]).select("tree", "leaf", "rank", "node", "depth")


def format_reply_trees(nodes: DataFrame, branches: int | None = None) -> DataFrame:
    """Each chosen root-to-leaf path of reply trees as one formatted conversation.

    ``nodes`` has ``tree``, ``node`` (a whole number, unique in its tree),
    ``parent``, ``role``, ``text`` and ``score``. Returns ``tree``, ``leaf``,
    ``rank``, ``formatted`` and ``loss_spans``, the characters of assistant
    texts.

    Null roles and texts are empty, null scores 0. Nodes without a tree id
    form a tree of their own, whose id is null again in the result. A reply
    to a missing node starts a path. Nodes of a circle of replies are left
    out, as they have no leaf. Other columns are ignored.
    """
    nodes = checkpointed(nodes.select(
        F.coalesce(F.col("tree").cast("long"), F.lit(LAST_ID)).alias("tree"), "node", "parent",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), "score"))
    turns = (
        reply_paths(nodes.drop("role", "text"), branches)
        .join(nodes.select("tree", "node", "role", "text"), ["tree", "node"])
        .groupBy("tree", "leaf", "rank")
        .agg(F.sort_array(F.collect_list(F.struct("depth", "role", "text")), asc=False).alias("turns"))
        .select("tree", "leaf", "rank", "turns.role", "turns.text")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                made = [
                    format_turns(list(zip(roles, texts, strict=True)))
                    for roles, texts in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True)
                ]
                spans = [[{"start": a, "end": b} for a, b in m[1]] for m in made]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:3], pa.array([m[0] for m in made], pa.string()),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    names=["tree", "leaf", "rank", "formatted", "loss_spans"])

    return turns.mapInArrow(
        write, "tree long, leaf long, rank int, formatted string, loss_spans array<struct<start:long,end:long>>"
    ).withColumn("tree", F.expr(f"nullif(tree, {LAST_ID})"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say, read back from them: counts and digests of turns and learned text."""
    import hashlib

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for tree, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                turns = read_turns(text)
                learned = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                told = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append({
                    "conv_id": tree, "n_turns": len(turns), "turns_sha256": hashlib.sha256(told.encode()).hexdigest(),
                    "loss_chars": len(learned), "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
                    "formatted_chars": len(text)})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    return formatted.select("tree", "formatted", "loss_spans").mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
