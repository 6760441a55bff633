"""Identifiers, license phrases, repeated lines and quality scores against plain versions or held-out labels."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from arbowatch.llm import quality, queries
from arbowatch.llm.line_dedup import drop_repeated_lines
from arbowatch.llm.personal_data import KINDS, spans_of
from arbowatch.llm.quality import quality_scores, train_quality_model

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
DOCS = "doc_id long, text string, spans string, phrases int"


def passes(kind: str, found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
        return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    return [(kind, m.start(), m.end()) for kind in KINDS for m in re.finditer(PATTERNS[kind], text) if passes(kind, m[0])]


# Made-up numbers and addresses, whole and in pieces.
PIECES = ["4111 1111 1111 1111", "4111-1111-1111-1112", "5500000000000004", "+1 (555) 010-9999", "+44 20 7946 0958", "192.168.0.1",
          "256.1.1.1", "a@b.c", "jo.e+x@mail-1.org", "@", ".", "+", "-", " ", "(", ")", "0", "1", "99", "x", "é", "_", "\n", "1.2.3.4.5.6.7.8"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=12).map("".join))
def test_plain_identifiers_match_their_patterns(text):
    assert [(k, a, b) for k, a, b, plain in spans_of(text) if plain] == plain_spans(text)


@pytest.fixture
def folder(spark, tmp_path):
    """Made-up documents with identifiers and license phrases, odd rows among them."""
    rng = random.Random(5)
    phrases = ["GNU General Public License", "gnu general public", "Apache License", "CC-BY", "cc  by", "MIT\nlicense", "mit licence", "é", "the"]
    rows = [(i, rng.choice([" ", ", "]).join(rng.choices(PIECES + phrases, k=rng.randrange(30)))) for i in range(150)]
    rows += [(900, None), (901, ""), (902, "word " * 40_000 + "mit license a@b.c"), rows[3]]
    spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path), rows


def test_personal_data_digests(spark, folder):
    path, rows = folder
    want = []
    for i, text in rows:
        found = plain_spans(text or "")
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in found)
        want.append((i, *(sum(k == kind for k, _, _ in found) for kind in KINDS), hashlib.sha256(joined.encode()).hexdigest()))
    found = queries.personal_data(spark, path).collect()
    assert sorted(tuple(r)[:6] for r in found) == sorted(want)
    texts = dict(rows)
    for r in found:
        spans = [s.split(":") for s in r.spans.split(",") if s]
        order = [(KINDS.index(kind), int(a)) for kind, a, _ in spans]
        assert order == sorted(order) and {(k, int(a), int(b)) for k, a, b in spans} >= set(plain_spans(texts[r.doc_id] or ""))


def test_license_phrase_places(spark, folder):
    path, rows = folder
    known = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    want = []
    for i, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(at, label) for phrase, label in known.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        want.append((i, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))))
    found = queries.license_notices(spark, path).collect()
    assert sorted((tuple(r)[:6] for r in found), key=str) == sorted(want, key=str)
    assert all(set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} and 0 <= r.score <= 1 for r in found)


def test_repeated_lines_match_a_plain_version(spark):
    rng = random.Random(9)
    rows = [(i, "\n".join(rng.choices(["a", "b", "c", "", " "], k=rng.randrange(14)))) for i in range(120)]
    rows += [(200, "\n".join(rng.choices("abcdefgh", k=5000))), (201, None)]
    first, want = {}, []
    split = [(i, (text or "").split("\n")) for i, text in rows]
    for i, lines in split:
        gone = set()
        for at in range(len(lines) - 2):
            window = tuple(lines[at : at + 3])
            if "".join(window).strip():
                doc, place = first.setdefault(window, (i, at))
                if doc != i or at >= place + 3:
                    gone |= {at, at + 1, at + 2}
        want.append((i, len(lines), len(gone), "\n".join(line for at, line in enumerate(lines) if at not in gone)))
    found = drop_repeated_lines(spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS)).drop("row_hash")
    assert sorted(map(tuple, found.collect())) == sorted(want)


def held_out(spark):
    """Share of good and of bad held-out documents that text, metadata and both together judge rightly."""
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs, labels = spark.read.parquet(f"{data}/documents.parquet"), spark.read.parquet(f"{data}/labels.parquet")
    unseen = F.expr("pmod(xxhash64(doc_id, 3), 4) = 0")
    model = train_quality_model(docs, labels.where(~unseen))
    judged = docs.join(labels.where(unseen), "doc_id").select("quality", "toxic", quality_scores(model).alias("q")).select("quality", "toxic", "q.*").toPandas()
    good = (judged.quality == 1) & (judged.toxic == 0)
    return {view: ((judged[view] >= 0.5)[good].mean(), (judged[view] < 0.5)[~good].mean()) for view in ("text", "metadata", "score")}


def test_quality_on_held_out_labels(spark, monkeypatch):
    trained = held_out(spark)
    monkeypatch.setattr(quality, "ROUNDS", 1)
    assert np.mean(trained["score"]) > 0.93 and trained["score"][0] > 0.96
    # Views that learn from each other are no worse than views that learn from labels alone.
    assert np.mean(trained["score"]) > np.mean(held_out(spark)["score"]) - 0.01
