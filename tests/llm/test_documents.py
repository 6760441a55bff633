"""Document operators against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from arbowatch.llm import decontamination, near_dedup, packing, quality
from arbowatch.llm.components import connected_components
from arbowatch.llm.decontamination import find_benchmark_items
from arbowatch.llm.licenses import find_licenses
from arbowatch.llm.line_dedup import drop_repeated_lines
from arbowatch.llm.near_dedup import near_duplicates
from arbowatch.llm.packing import cut, pack_documents
from arbowatch.llm.passage_dedup import drop_repeated_passages
from arbowatch.llm.personal_data import find_personal_data, spans_of
from arbowatch.llm.quality import quality_scores, train_quality_model

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_id string, spans int"
LABELS = "doc_id long, quality int, toxic int"


def make(spark, rows):
    """Documents with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x", 1) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd_rows():
    """Made-up texts: copies, edited copies, a very long text, nulls, blanks and repeated rows."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(400)]
    base = [rng.choice(words) for _ in range(160)]
    rows = [(i, " ".join(rng.choice(words) for _ in range(120))) for i in range(10)]
    for i in range(10, 40):
        text = list(base)
        for _ in range(rng.randrange(14)):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((i, " ".join(text).replace(" ", "\n", 3)))
    rows += [(40, rows[0][1]), (3, rows[3][1]), (41, None), (42, ""), (43, " \n\t"), (44, "a b"), (45, "A b"),
             (46, " ".join(base * 300)), (47, "same " * 200), (48, "same " * 90)]
    return rows


def test_passages_match_brute_force(spark, odd_rows):
    first = {}
    for i, text in odd_rows:
        words = (text or "").split()
        for p in range(len(words) - 49):
            key = tuple(words[p : p + 50])
            first[key] = min(first.get(key, i), i)
    want = []
    for i, text in odd_rows:
        words = (text or "").split()
        gone = [False] * len(words)
        for p in range(len(words) - 49):
            if first[tuple(words[p : p + 50])] < i:
                gone[p : p + 50] = [True] * 50
        want.append((i, len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g)))
    assert sorted(map(tuple, drop_repeated_passages(make(spark, odd_rows)).collect())) == sorted(want)


@pytest.mark.parametrize("crowd", [500, 6])
def test_near_duplicates_match_brute_force(spark, odd_rows, monkeypatch, crowd):
    monkeypatch.setattr(near_dedup, "CROWD", crowd)
    sets, above = {}, {}
    for i, text in odd_rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        above[i] = i

    def top(i):
        while above[i] != i:
            i = above[i]
        return i

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                above[max(top(a), top(b))] = min(top(a), top(b))
    want = sorted((i, len(sets[i]), top(i), top(i) == i) for i, _ in odd_rows)
    found = near_duplicates(make(spark, odd_rows)).drop("row_hash")
    assert sorted(map(tuple, found.collect())) == want


def test_rows_without_an_id_come_last_and_stay_apart(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = make(spark, [(None, text), (7, text), (None, "other words here"), (None, "more other words")])
    assert {(r.doc_id, r.n_removed) for r in drop_repeated_passages(rows).collect()} == {(None, 60), (7, 0), (None, 0)}
    assert sorted((str(r.doc_id), r.kept) for r in near_duplicates(rows).collect()) == [
        ("7", True), ("None", False), ("None", True), ("None", True)]


def test_pairs_at_the_least_similarity_are_found_in_large_regions_too(spark, monkeypatch):
    # Every region counts as large. Pairs share 60 of 80 shingles.
    monkeypatch.setattr(near_dedup, "CROWD", 1)
    rng = random.Random(6)
    rows = []
    for pair in range(4000):
        common = [f"{pair}-{k}" for k in range(64)]
        rows += [(2 * pair + k, " ".join(common + [str(rng.random()) for _ in range(10)])) for k in (0, 1)]
    assert near_duplicates(make(spark, rows)).where("NOT kept AND component_id = doc_id - 1").count() == 4000


def test_repeated_rows_are_compared_once_and_shared_ids_in_blocks(spark, monkeypatch):
    links = near_dedup._links

    def small_only(percent, shingle):
        compare = links(percent, shingle)

        def checked(table):
            assert table.num_rows <= 40, f"{table.num_rows} texts compared at once"
            return compare(table)

        return checked

    monkeypatch.setattr(near_dedup, "_links", small_only)
    monkeypatch.setattr(near_dedup, "CROWD", 10)
    words = [f"w{i}" for i in range(100)]
    copies = [(None, " ".join(words))] * 60 + [(1, " ".join([*words, "end"]))]
    shared = [(5, " ".join([*words[::-1], f"end{i}"])) for i in range(100)] + [(6, " ".join(words[::-1]))]
    found = near_duplicates(make(spark, copies + shared)).groupBy("doc_id", "component_id").count().collect()
    assert {tuple(r) for r in found} == {(None, 1, 60), (1, 1, 1), (5, 5, 100), (6, 5, 1)}


def test_repeated_lines_go_and_the_first_place_stays(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\nd\ny"), (3, "q\nq\nq\nq\nq\nq\nq"), (4, None), (5, "\n\n\n\n"), (6, "\n\n\n\n"), (7, "b\nc")]
    found = {r.doc_id: (r.n_lines, r.n_removed, r.kept_text) for r in drop_repeated_lines(make(spark, rows)).collect()}
    assert found == {1: (4, 0, "a\nb\nc\nd"), 2: (6, 4, "x\ny"), 3: (7, 4, "q\nq\nq"), 4: (1, 0, ""),
                     5: (5, 0, "\n\n\n\n"), 6: (5, 0, "\n\n\n\n"), 7: (2, 0, "b\nc")}


def test_components_agree_however_few_links_a_task_holds(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 130)] + [(7, 7)], "a long, b long")
    want = {(i, 0) for i in range(51)} | {(i, 100) for i in range(100, 130)}
    for most in (1000, 9):
        assert {tuple(r) for r in connected_components(links.repartition(5), most).collect()} == want


def test_disguised_personal_data_maps_back_to_the_source():
    # Made-up people and numbers.
    for text, kind, span in (
        ("mail john dot doe at example dot com now", "email", "john dot doe at example dot com"),
        ("jane [at] mail [dot] org", "email", "jane [at] mail [dot] org"),
        ("écrire à bоb@exаmple.com !", "email", "bоb@exаmple.com"),
        ("call plus one four four four five five five one two three four", "phone", "plus one four four four five five five one two three four"),
    ):
        assert [(k, text[a:b], plain) for k, a, b, plain in spans_of(text)] == [(kind, span, False)]
    assert spans_of("we look at the dot one two three") == []
    assert [x[1:3] for x in spans_of("a@b.c_d@e.f")] == [(0, 5), (5, 11)]


def test_license_templates_need_their_fixed_words(spark):
    rows = [(1, "This work is licensed under the GNU General Public License, version 3."), (2, "licensed under the public license"),
            (3, None), (4, "All Rights reserved"), (5, "CC BY")]
    found = {r.doc_id: ([p.label for p in r.phrases], [n.label for n in r.notices]) for r in find_licenses(make(spark, rows)).collect()}
    assert found[1][0] == ["gpl"] and set(found[1][1]) == {"gpl"}
    assert found[2] == found[3] == ([], []) and found[4] == ([], ["all-rights-reserved"]) and found[5] == (["cc-by"], [])


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(2)
    items = [(i, " ".join(f"w{rng.randrange(3000)}" for _ in range(rng.randint(12, 50)))) for i in range(30)]
    docs = []
    for i, text in items:
        words = text.split()
        for _ in range(len(words) // 6):
            words[rng.randrange(len(words))] = "changed"
        docs.append((i, "before " * 9 + " ".join(words) + " after" * 9))
    docs += [(900, "none of these words"), (901, None)]
    benchmark = spark.createDataFrame([*items, (99, None), (98, "of")], "item_id long, text string")
    for at_once in (1000, 7):
        found = find_benchmark_items(make(spark, docs), benchmark, items_at_once=at_once).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(30)} | {(900, 98)}


def plain_edits_to_nearest_part(item, words):
    row = [0] * (len(words) + 1)
    for i, wanted in enumerate(item, 1):
        above, row = row, [i]
        for k, word in enumerate(words):
            row.append(min(above[k] + (word != wanted), above[k + 1] + 1, row[k] + 1))
    return min(row)


def test_items_of_every_length_are_found_up_to_a_quarter_of_edits(spark):
    # Few different words, so that unrelated texts come near short items too.
    rng = random.Random(12)
    items = [(i, [f"w{rng.randrange(60)}" for _ in range(1 + i % 16)]) for i in range(64)]
    docs = []
    for i, item in items:
        for edits in range(len(item) // 4 + 2):
            words = list(item)
            for at in sorted(rng.sample(range(len(words)), min(edits, len(words))), reverse=True):
                words[at : at + 1] = rng.choice((["changed"], [], [words[at], "added"]))
            docs.append((10 * i + edits, [*(f"w{rng.randrange(60)}" for _ in range(5)), *words, "end"]))
    want = {}
    for d, words in docs:
        for i, item in items:
            edits = plain_edits_to_nearest_part(item, words)
            if edits <= len(item) // 4:
                want[d, i] = edits
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items], "item_id long, text string")
    found = find_benchmark_items(make(spark, [(d, " ".join(words)) for d, words in docs]), benchmark).collect()
    assert {(r.doc_id, r.item_id): r.edits for r in found} == want


def test_long_benchmarks_take_more_scans_with_the_same_result(spark, monkeypatch):
    items = [(i, " ".join(f"w{i}x{k}" for k in range(20))) for i in range(12)]
    docs, benchmark = make(spark, [(i, f"before {t} after") for i, t in items]), spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(decontamination, "ITEM_BYTES", 300)
    found = find_benchmark_items(docs, benchmark)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") > 3
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(12)}


def test_long_benchmark_items_are_found_at_the_edit_limit(spark):
    rng = random.Random(8)
    items = [(i, [f"w{rng.randrange(3000)}" for _ in range(rng.choice((60, 200, 500)))]) for i in range(60)]
    docs = []
    for i, item in items:
        words = list(item)
        for at in sorted(rng.sample(range(len(words)), len(words) // 4), reverse=True):
            words[at : at + 1] = rng.choice((["changed"], [], [words[at], "added"]))
        docs.append((i, "before " * 9 + " ".join(words) + " after" * 9))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items], "item_id long, text string")
    found = find_benchmark_items(make(spark, docs), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(60)}


def test_packing_round_trip(spark, odd_rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = pack_documents(make(spark, odd_rows).coalesce(2)).collect()
    documents, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        documents[p.doc_id] = documents.get(p.doc_id, b"") + p.ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, text in odd_rows:
        if i != 3:
            ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
            assert documents[i] == np.array(ids, dtype="<u4").tobytes()
    for parts in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(parts)]).tolist()]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 2048
    assert all(sum(cut(n)) == n for n in range(5000))


def test_quality_on_held_out_documents(spark):
    rng = random.Random(3)
    words = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{i}" for i in range(200)]
    rows, labels = [], []
    for i in range(600):
        text, bad = " ".join(rng.choices(words, k=60)), i % 3 == 0
        # A made-up insult marks documents to reject.
        rows.append((i, text + (" blockhead" if bad else "")))
        if i < 400:
            labels.append((i, 1, int(bad)))
    docs = make(spark, [*rows, (9000, None), (9001, "")])
    model = train_quality_model(docs, spark.createDataFrame(labels, LABELS))
    found = {r.doc_id: r.q.score >= 0.5 for r in docs.select("doc_id", quality_scores(model).alias("q")).collect()}
    assert len(found) == 602 and np.mean([found[i] == (i % 3 != 0) for i in range(400, 600)]) > 0.95


def test_quality_sample_has_one_row_for_each_id(spark):
    docs = make(spark, [(i, f"text {i} {k}") for i in range(40) for k in range(30)])
    labels = spark.createDataFrame([(i, 1, 0) for i in range(10)], LABELS)
    ids = quality._sampled(docs, labels, "text", ["source"], "doc_id", 20).column("sample_id").to_pylist()
    assert len(ids) == len(set(ids)) == 30


def test_empty_tables_give_empty_results(spark):
    docs = make(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for made in (drop_repeated_lines(docs), drop_repeated_passages(docs), near_duplicates(docs), find_licenses(docs),
                 find_personal_data(docs), pack_documents(docs), find_benchmark_items(docs, benchmark)):
        assert made.count() == 0
    model = train_quality_model(docs, spark.createDataFrame([], LABELS))
    assert docs.select(quality_scores(model)).count() == 0


def test_marks_after_letters_that_normalisation_changes(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    letters = (c for c in map(chr, range(128, 0x30000)) if c.isalnum())
    changed = [c for c in letters if tokenizer.normalizer.normalize_str(c) != c]
    words = [f"{before}{c}{mark}" for c in changed for mark in ".,;:!?" for before in ("", "a")]
    assert len(changed) > 1000
    want = [np.array(e.ids, dtype="<u4").tobytes() for e in tokenizer.encode_batch(words, add_special_tokens=False)]
    found = packing.word_tokenizer(path)(words)
    assert [w for w, a, b in zip(words, found, want, strict=True) if a != b] == []
