"""Each stage of the corpus pipeline on its own, on small made-up documents with odd rows among them."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n))


def make(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)


def kept(df):
    assert df.columns == pipeline.COLUMNS
    return Counter((r.doc_id, r.text) for r in df.collect())


@pytest.fixture
def folder(spark, tmp_path):
    """Labels that call short shouting bad and plain sentences good, and one benchmark item."""
    labels = [(i, int(i % 2 == 0), 0) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, words("item", 30)), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


ODD = [(900, None), (901, ""), (902, "one line"), (None, "without an id"), (902, "one line")]


def test_quality_keeps_good_documents_and_rejects_bad_ones(spark, folder):
    good, bad = (lambda i: f"The {words(i, 40)}. It was a calm day, and they went home.\n"), (lambda i: f"BUY!!! {i} $$$ CLICK >>> 99% " * 4)
    rows = [(i, good(i) if i % 2 == 0 else bad(i)) for i in range(300)]
    found = kept(pipeline.keep_good(spark, make(spark, [*rows, *ODD]), folder))
    unseen = [(i, t) for i, t in rows if i >= 200]
    assert sum((row in found) == (row[0] % 2 == 0) for row in unseen) >= 95
    assert not Counter(found) - Counter([*rows, *ODD])


def test_line_dedup_cuts_later_passages(spark, folder):
    passage, tail = "\n".join(words(k, 8) for k in range(4)), words("tail", 9)
    rows = [(1, passage), (2, f"{passage}\n{tail}"), (3, passage), *ODD]
    found = kept(pipeline.cut_repeated_lines(spark, make(spark, rows), folder))
    assert found[1, passage] == 1 and sum(n for (i, _), n in found.items() if i == 3) == 0
    assert [t.strip() for i, t in found if i == 2] == [tail]
    assert found[902, "one line"] == 2 and sum(n for (i, _), n in found.items() if i in (900, 901)) == 2


def test_near_dedup_keeps_one_of_each_group(spark, folder):
    text = words("copy", 100)
    rows = [(5, text), (3, f"{text} end"), (4, text.replace(text.split()[50], "other")), (6, words("else", 100)), *ODD]
    found = kept(pipeline.keep_one_of_alike(spark, make(spark, rows), folder))
    assert sorted(i for i, _ in found if i in (3, 4, 5, 6)) == [3, 6]
    assert found[902, "one line"] == 1 and found[None, "without an id"] == 1 and found[900, None] == 1


def test_decontamination_drops_only_documents_with_an_item(spark, folder):
    item = words("item", 30)
    changed = item.split()
    changed[7] = changed[20] = "changed"
    rows = [(1, f"{words(1, 50)} {item} {words(2, 50)}"), (2, " ".join(changed)), (3, " ".join(item.split()[:12])), (4, words(4, 80)), *ODD]
    found = kept(pipeline.drop_leaks(spark, make(spark, rows), folder))
    assert found == Counter(row for row in rows if row[0] not in (1, 2))


def test_packing_places_every_document_whole(spark, folder):
    rows = [(i, words(i, 30 * i)) for i in range(1, 60)] + ODD
    pieces = pipeline.pack(spark, make(spark, rows), folder).collect()
    lengths = Counter()
    for p in pieces:
        lengths[p.doc_id] += p.length
    want = Counter()
    for p in pieces:
        if p.start == 0:
            want[p.doc_id] += p.doc_tokens
    assert lengths == want and set(lengths) == {i for i, _ in rows} and lengths[900] == 1
