"""Repair conversations whose turns were lost, repeated, emptied, cut short or given the wrong role.

A sound conversation is an optional system turn and then pairs of user and
assistant turns. The edits that lead there form a lattice: a node is how many
turns are read and what was written last, a step keeps, re-labels, deletes or
inserts a turn. Two searches, one from each end, meet at the cheapest edits.
Only one letter for each turn takes part in the search; texts stay in Spark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbowatch.llm.frames import checkpointed

RELABEL, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}

#: What may follow: nothing yet (0), a system turn (1), a user turn (2), an assistant turn (3).
_AFTER = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
_WHOLE = (0, 3)
_DELETED = "x"

Step = tuple[str, int, int, int]


@cache
def _steps(turn: str) -> list[Step]:
    """Edits of one turn as (letter, state before, state after, cost).

    ``turn`` is ``x`` for one that must go, else its role's first letter, in
    upper case if its text is cut short.
    """
    steps = [("D", state, state, DELETE) for state in _AFTER]
    if turn != _DELETED:
        extra = CUT_SHORT if turn.isupper() else 0
        for state, allowed in _AFTER.items():
            for role, after in allowed.items():
                if role == turn.lower():
                    steps.append(("K", state, after, extra))
                elif role in ROLES:
                    steps.append(("R", state, after, RELABEL + extra))
    return steps


_INSERTS: list[Step] = [
    ("I", state, after, INSERT) for state, allowed in _AFTER.items() for role, after in allowed.items() if role in ROLES
]


def _onward(turns: str, node: tuple[int, int]) -> Iterator[tuple[str, tuple[int, int], int]]:
    """Edits that leave a node: letter, next node, cost."""
    at, state = node
    yield from ((letter, (at, after), cost) for letter, before, after, cost in _INSERTS if before == state)
    if at < len(turns):
        yield from ((letter, (at + 1, after), cost) for letter, before, after, cost in _steps(turns[at]) if before == state)


def _back(turns: str, node: tuple[int, int]) -> Iterator[tuple[str, tuple[int, int], int]]:
    """Edits that lead to a node: letter, node before, cost."""
    at, state = node
    yield from ((letter, (at, before), cost) for letter, before, after, cost in _INSERTS if after == state)
    if at:
        yield from ((letter, (at - 1, before), cost) for letter, before, after, cost in _steps(turns[at - 1]) if after == state)


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that make ``turns`` sound.

    Of equally cheap ones, the letters that come first in the alphabet count.
    """
    ends = [(len(turns), state) for state in _WHOLE]
    heaps = [[(0, (0, 0))], [(0, end) for end in ends]]
    found: list[dict] = [{}, {}]
    least = float("inf")
    # Going on while the sum is no more than the least cost settles every node of every cheapest path.
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= least:
        side = int(len(found[1]) < len(found[0]))
        cost, node = heappop(heaps[side])
        mine, other = found[side], found[1 - side]
        if node in mine:
            continue
        mine[node] = cost
        least = min(least, cost + other.get(node, least))
        for _, near, more in (_back if side else _onward)(turns, node):
            if near not in mine:
                heappush(heaps[side], (cost + more, near))
            least = min(least, cost + more + other.get(near, least))
    begun, left = found
    # From where the searches meet, nodes of the first half learn what is left to pay.
    open_nodes = list(left)
    while open_nodes:
        node = open_nodes.pop()
        for _, before, cost in _back(turns, node):
            if before not in left and begun.get(before, least + 1) + cost + left[node] == least:
                left[before] = cost + left[node]
                open_nodes.append(before)
    node, letters = (0, 0), []
    while node[0] < len(turns) or left[node]:
        letter, node = min(
            (letter, near) for letter, near, cost in _onward(turns, node) if left.get(near, -1) + cost == left[node] and near in left
        )
        letters.append(letter)
    return int(least), "".join(letters)


def apply_edits(turns: str, audit: str) -> Iterator[tuple[int | None, str | None]]:
    """The turns of the repaired conversation: place of the old turn, null if inserted, and the new role, null if kept."""
    at, state = 0, 0
    for letter in audit:
        place = None if letter == "I" else at
        if letter != "I":
            at += 1
        if letter == "D":
            continue
        role = turns[place].lower() if letter == "K" else next(r for r in _AFTER[state] if r in ROLES)
        state = _AFTER[state][role]
        yield place, None if letter == "K" else ROLES[role]


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        costs, audits = [], []
        for turns in batch.column("turns").to_pylist():
            cost, audit = cheapest_edits(turns)
            costs.append(cost)
            audits.append(audit)
        columns = dict(zip(batch.schema.names, batch.columns, strict=True))
        columns |= {"cost": pa.array(costs, pa.int64()), "audit": pa.array(audits, pa.string())}
        yield pa.RecordBatch.from_pydict(columns)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for conversation, turns, audit in zip(*(batch.column(c) for c in ("conversation", "turns", "audit")), strict=True):
            steps = list(apply_edits(turns.as_py(), audit.as_py()))
            for start in range(0, len(steps), 10_000):
                part = steps[start : start + 10_000]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([conversation.as_py()] * len(part), batch.schema.field("conversation").type),
                        pa.array(range(start, start + len(part)), pa.int32()),
                        pa.array([place for place, _ in part], pa.int32()),
                        pa.array([role for _, role in part], pa.string()),
                    ],
                    names=["conversation", "step", "place", "new_role"],
                )


def _marked(turns: DataFrame) -> DataFrame:
    """Every turn with its place from 0, its letter for the search and its first fault."""
    ordered = "PARTITION BY conversation ORDER BY turn NULLS FIRST, role, text"
    white = r"\\x20\\x09-\\x0D"
    return (
        turns.selectExpr("conv_id AS conversation", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text")
        .selectExpr("*", "left(role, 1) AS initial", "sha2(text, 256) AS digest")
        .selectExpr(
            "*",
            f"cast(row_number() OVER ({ordered}) - 1 AS int) AS place",
            f"lag(initial) OVER ({ordered}) AS initial_before",
            f"lag(turn) OVER ({ordered}) AS turn_before",
        )
        .selectExpr(
            "*",
            f"""CASE WHEN NOT text RLIKE '[^{white}]' THEN 'blank'
                WHEN row_number() OVER (PARTITION BY conversation, role, digest ORDER BY place) > 1 THEN 'duplicate'
                WHEN NOT text RLIKE '[.!?][{white}]*\\\\z' THEN 'truncated' END AS fault""",
        )
        .selectExpr(
            "*",
            f"""CASE WHEN fault IN ('blank', 'duplicate') THEN '{_DELETED}'
                WHEN fault = 'truncated' THEN if(initial IN ('s', 'u', 'a'), upper(initial), 'O')
                ELSE if(initial IN ('s', 'u', 'a'), initial, 'o') END AS letter""",
        )
    )


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the faults of every conversation and mend them at the least cost.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A turn is blank,
    else a duplicate of an earlier one, else truncated if it does not end a
    sentence. Keeping costs nothing, another role 1, deleting 2 (blank and
    duplicate turns must go), inserting an empty turn 5, and so does leaving a
    truncated turn in.

    Returns two tables. The first has a row for each conversation: ``conv_id``,
    ``gaps`` in the turn numbers, ``blank``, ``duplicate``, ``truncated``,
    ``illegal`` neighbours, ``cost`` and ``audit``, a letter for each edit
    (Keep, Rerole, Delete, Insert). The second has the repaired turns:
    ``conv_id``, ``step``, ``role``, ``text`` and ``place``, the old position,
    null for inserted turns.

    Turns follow each other by number, those without one first, ties by role
    and text. A null text or role is empty. Rows without a conversation id form
    one. Other columns are ignored, and no rows give empty tables. One task
    searches a conversation, by one letter for each of its turns.
    """
    marked = checkpointed(_marked(turns))
    faults = [f"count_if(fault = '{fault}') AS {fault}" for fault in ("blank", "duplicate", "truncated")]
    grouped = marked.groupBy("conversation").agg(
        F.expr("coalesce(max(turn) - min(turn) + 1 - count_if(turn IS NOT NULL AND NOT turn <=> turn_before), 0L) AS gaps"),
        *map(F.expr, faults),
        F.expr("count_if(place > 0 AND concat(initial_before, initial) NOT IN ('su', 'ua', 'au')) AS illegal"),
        F.expr("array_join(transform(array_sort(collect_list(struct(place, letter))), t -> t.letter), '') AS turns"),
    )
    kind = marked.schema["conversation"].dataType.simpleString()
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in grouped.schema)
    plans = checkpointed(grouped.mapInArrow(_plan, f"{columns}, cost long, audit string"))
    steps = plans.select("conversation", "turns", "audit").mapInArrow(
        _repaired, f"conversation {kind}, step int, place int, new_role string"
    )
    old = marked.selectExpr("conversation AS old_conversation", "place AS old_place", "role", "text")
    repaired = steps.join(
        old, F.expr("conversation <=> old_conversation AND place = old_place"), "left"
    ).selectExpr("conversation AS conv_id", "step", "coalesce(new_role, role) AS role", "coalesce(text, '') AS text", "place")
    return plans.withColumnRenamed("conversation", "conv_id").drop("turns"), repaired


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, state = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([last], kind), pa.array([state.hexdigest()])], names=["conv_id", "sha256"])

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
            if state is None or conv_id != last:
                if state is not None:
                    yield row()
                last, state = conv_id, hashlib.sha256()
            else:
                state.update(b"\n")
            state.update(f"{role}:{text}".encode())
    if state is not None:
        yield row()


def conversation_hashes(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's turns, written as ``role:text`` lines; no conversation is held whole."""
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return (
        repaired.select("conv_id", "step", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "step")
        .mapInArrow(_digests, f"conv_id {kind}, sha256 string")
    )
