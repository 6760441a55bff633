"""Shards, conversation repair and importance sampling against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import tempfile
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from arbowatch.llm import importance
from arbowatch.llm.conversation_repair import apply_edits, cheapest_edits, conversation_hashes, repair_conversations
from arbowatch.llm.importance import importance_sample
from arbowatch.llm.sharding import edit_map, latest_version, read_map, shard_records, sized_records, write_shards

DOCS = "doc_id long, text string, shard string, slot string, size int, n_words string, row_id string, part int"


def make(spark, rows):
    """Documents with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", 1, "z", "r", 2) for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def odd_rows():
    """Made-up texts: copies, marks, other scripts, a very long text, nulls, blanks and repeated rows."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcDE9é", k=rng.randint(1, 5))) for _ in range(80)]
    rows = [(i, rng.choice([" ", "-", ", "]).join(rng.choices(words, k=rng.randint(1, 90)))) for i in range(200)]
    rows += [(i, rows[0][1]) for i in range(200, 300)] + [rows[5], rows[5], (300, None), (301, ""), (302, " .\n"),
             (303, " ".join(rng.choices(words, k=60_000))), (None, "no id here"), (None, None), (304, "a"), (305, "你好 Ａ b")]
    return rows


def test_shards_are_near_equal_and_numbered_without_gaps(spark, odd_rows):
    folder = tempfile.mkdtemp(prefix="arbowatch-shards-")
    found = shard_records(make(spark, odd_rows[:303]), folder, shards=4).collect()
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in found) == sorted(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in odd_rows[:303])
    places, bytes_held = defaultdict(list), Counter()
    for r in found:
        places[r.shard].append(r.place)
        bytes_held[r.shard] += r.size
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert len(bytes_held) == 4 and max(bytes_held.values()) < 1.001 * min(bytes_held.values())
    assert shard_records(make(spark, []), folder, shards=4).count() == 0


def test_editing_the_map_moves_little(spark, odd_rows):
    folder = tempfile.mkdtemp(prefix="arbowatch-shards-")
    many = spark.range(20_000).selectExpr("id AS doc_id", "repeat('x', cast(id % 97 AS int)) AS text")
    shard_records(many, folder, shards=5).count()
    shard_records(many, folder, shards=6).count()
    assert latest_version(spark, folder) == 2
    old, new = ({r.slot: r.shard for r in read_map(spark, folder, v).collect()} for v in (1, 2))
    moved = [slot for slot in old if old[slot] != new[slot]]
    # Nearly all go to the new shard; a few small ones fill what others are short of.
    assert len(old) == len(new) == 4096 and sum(new[slot] != 5 for slot in moved) < 0.05 * len(moved)
    sizes = sized_records(many).groupBy("slot").sum("size").withColumnRenamed("sum(size)", "size")
    loads = Counter()
    for r in sizes.collect():
        loads[new[r.slot]] += r.size
        loads["moved"] += r.size * (old[r.slot] != new[r.slot])
    assert loads.pop("moved") < 0.18 * sum(loads.values()) and max(loads.values()) < 1.001 * min(loads.values())
    fewer = {r.slot: r.shard for r in edit_map(sizes, 5, read_map(spark, folder)).collect()}
    assert set(fewer.values()) == set(range(5))
    assert sum(fewer[s] != new[s] for s in new if new[s] < 5) < 10


def test_written_shards_hold_all_rows(spark, odd_rows):
    folder = tempfile.mkdtemp(prefix="arbowatch-shards-")
    docs = make(spark, odd_rows)
    where = {(r.doc_id, r.text_crc32): r.shard for r in shard_records(docs, f"{folder}/map", shards=3).collect()}
    write_shards(docs, read_map(spark, f"{folder}/map"), f"{folder}/docs")
    back = spark.read.parquet(f"{folder}/docs").collect()
    assert Counter((r.doc_id, r.text, r.slot) for r in back) == Counter((i, t, "y") for i, t in odd_rows)
    assert all(where[r.doc_id, zlib.crc32((r.text or "").encode())] == r.shard for r in back)


SOUND = re.compile("(s?(ua)+)?")


@cache
def plain_edits(turns: str, written: str = "", inserted: int = 0) -> tuple[float, str]:
    """Cost and letters by trying every edit; ``written`` is the last role, with its number of turns up to 2."""
    if inserted > 2:
        return math.inf, ""
    ways = [(0, "")] if not turns and written in ("", "a") else []

    def allowed(role):
        return role in {"": "su", "s": "u", "u": "a", "a": "u"}[written]

    def add(cost, letter, rest):
        ways.append((cost + rest[0], letter + rest[1]))

    for role in "ua":
        if allowed(role):
            add(5, "I", plain_edits(turns, role, inserted + 1))
    if turns:
        first, rest = turns[0], turns[1:]
        add(2, "D", plain_edits(rest, written))
        if first != "x":
            short = 5 * first.isupper()
            if allowed(first.lower()):
                add(short, "K", plain_edits(rest, first.lower()))
            for role in "ua":
                if allowed(role):
                    add(short + 1, "R", plain_edits(rest, role))
    return min(ways, default=(math.inf, ""))


@given(st.text("suaoxSUAO", max_size=9))
def test_cheapest_edits_match_trying_all(turns):
    cost, audit = cheapest_edits(turns)
    assert (cost, audit) == plain_edits(turns)
    repaired = [role or turns[place].lower() for place, role in apply_edits(turns, audit)]
    assert SOUND.fullmatch("".join(role[0] for role in repaired))


def test_long_conversations_are_searched_whole():
    assert cheapest_edits("s" + "ua" * 50_000 + "x" + "ua" * 10) == (2, "K" * 100_001 + "D" + "K" * 20)


def test_repaired_conversations_match_a_plain_version(spark):
    # Made-up turns with lost numbers, repeats, blanks, unfinished sentences and unknown roles.
    rng = random.Random(3)
    texts = ["Yes.", "No!", "And then", "Why? ", " \n", "", None, "Done.\n", "He said \"no.\"", "é."]
    rows = [(c, rng.choice([None, *range(8)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
             rng.choice(texts)) for c in [*range(120), None] for _ in range(rng.randint(1, 9))]
    turns = spark.createDataFrame([(*r, "extra", 1) for r in rows], "conv_id long, turn int, role string, text string, fault string, place int")
    plans, repaired = repair_conversations(turns)
    hashes = {r.conv_id: r.sha256 for r in conversation_hashes(repaired).collect()}
    found = {r.conv_id: r for r in plans.collect()}
    groups = defaultdict(list)
    for c, turn, role, text in rows:
        groups[c].append((turn is not None, turn or 0, role or "", text or ""))
    assert set(found) == set(groups)
    for c, group in groups.items():
        group.sort()
        seen, letters, faults = set(), "", Counter()
        for _, _, role, text in group:
            initial = role[:1] if role[:1] in tuple("sua") else "o"
            if not text.strip(" \t\n\v\f\r"):
                fault = "blank"
            elif (role, text) in seen:
                fault = "duplicate"
            else:
                fault = "" if text.strip(" \t\n\v\f\r")[-1] in ".!?" else "truncated"
            seen.add((role, text))
            faults[fault] += 1
            letters += "x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
        numbers = [turn for known, turn, _, _ in group if known]
        initials = [role[:1] for _, _, role, _ in group]
        cost, audit = plain_edits(letters)
        row = found[c]
        assert (row.gaps, row.blank, row.duplicate, row.truncated) == (
            max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            faults["blank"], faults["duplicate"], faults["truncated"])
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        assert (row.cost, row.audit) == (cost, audit)
        lines, at, last = [], 0, ""
        for letter in audit:
            _, _, role, text = group[at] if letter != "I" else (0, 0, "", "")
            at += letter != "I"
            if letter in "RI":
                role = "assistant" if last == "u" else "user"
            if letter != "D":
                lines.append(f"{role}:{text}")
                last = role[0]
        if lines:
            assert hashes[c] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        else:
            assert c not in hashes
    plans, repaired = repair_conversations(turns.limit(0))
    assert plans.count() == repaired.count() == conversation_hashes(repaired).count() == 0


@pytest.mark.parametrize("stretch", [1 << 20, 7])
def test_importance_sample_matches_a_plain_version(spark, odd_rows, monkeypatch, stretch):
    monkeypatch.setattr(importance, "_STRETCH", stretch)
    target = [(1, rows[1]) for rows in odd_rows[10:20]] + [(2, None)]

    def runs(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    s, t = (Counter(b for _, text in table for b in runs(text)[1]) for table in (odd_rows, target))
    all_s, all_t = s.total(), t.total()
    want = []
    for i, text in odd_rows:
        n_words, found = runs(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in found)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append((i, n_words, len(found), weight, score))
    got = importance_sample(make(spark, odd_rows), spark.createDataFrame(target, "item_id long, text string")).collect()
    key = str
    assert sorted((tuple(r)[:5] for r in got), key=key) == sorted(want, key=key)
    long_enough = sorted((w for w in want if w[1] >= 20), key=lambda w: (-w[4], w[0]))
    drawn = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, 5 * len(long_enough) // 100 + 1))
    assert [(r.score, r.doc_id) for r in drawn] == [(w[4], w[0]) for w in long_enough[: len(drawn)]]


def test_importance_sample_of_no_rows(spark):
    empty = make(spark, [])
    assert importance_sample(empty, empty).count() == 0
    assert importance_sample(make(spark, [(1, "a b")]), empty).first()["rank"] is None
