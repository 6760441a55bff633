"""License notices: fixed phrases, and templates with optional and replaceable wording."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbowatch.llm.tokens import NOT_ALPHANUMERIC, prefix_sums, runs_of, words_of

#: Phrases that name a license, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices in template markup: [[...]] may be left out, {{n}} stands for up to n words of any kind.
TEMPLATES = {
    "gpl": (
        "[[this work is]] [[this program is]] licensed under the [[terms of the]] gnu general public license "
        "[[version {{2}} [[or any later version]]]]",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu "
        "general public license as published by the free software foundation [[either version {{1}} of the "
        "license or at your option any later version]]",
    ),
    "apache": (
        "licensed under the apache license version 2 0 [[the license you may not use this file except in "
        "compliance with the license]]",
    ),
    "mit": (
        "released under the mit license",
        "[[this software is]] [[this project is]] licensed under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files the software to deal in the software without restriction including "
        "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
        "copies of the software",
    ),
    "cc-by-nc": ("licensed under [[a]] cc by nc [[{{2}}]]",),
    "cc-by": ("[[this work is]] licensed under a creative commons attribution {{2}} [[international]] license",),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted provided "
        "that the following conditions are met",
    ),
    "isc": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "all-rights-reserved": ("all rights reserved [[worldwide]]",),
}

ANY = None
_FOUND = (
    "doc_id long, n_words long, phrases array<struct<label:string,start:long>>, "
    "notices array<struct<label:string,start:long,end:long>>"
)


_PHRASE_LIST = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))
_NOTICE_LIST = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def word_hashes(text: str) -> np.ndarray:
    """Hashes of a text's words, as the scan of the documents makes them."""
    return next(words_of(pa.array([text]), NOT_ALPHANUMERIC, lower=True)).hashes


@dataclass
class Automaton:
    """A template as states and edges over words.

    ``steps[s]`` lists (word hash or ANY, next state), with moves that take no
    word already followed.
    """

    steps: list[list[tuple[int | None, int]]]
    final: frozenset[int]

    def longest(self, words: np.ndarray, start: int) -> int | None:
        """Where the longest accepted run of words from ``start`` ends, if any is accepted."""
        states, end = {0}, None
        for at in range(start, len(words) + 1):
            if states & self.final:
                end = at
            if at == len(words) or not states:
                break
            word = int(words[at])
            states = {to for s in states for on, to in self.steps[s] if on is ANY or on == word}
        return end

    def openings(self) -> set[tuple[int | None, int | None]]:
        """All pairs of words that an accepted text can begin with."""
        return {(a, b) for a, s in self.steps[0] for b, _ in self.steps[s]}


def compile_template(template: str) -> Automaton:
    """Compile markup into an automaton: one state for each word, skips for optional parts."""
    words: list[tuple[int, int | None, int]] = []
    skips: list[tuple[int, int]] = []
    opened: list[int] = []
    state = 0
    for part in re.findall(r"\[\[|\]\]|\{\{\d+\}\}|[^\s\[\]{}]+", template):
        if part == "[[":
            opened.append(state)
        elif part == "]]":
            skips.append((opened.pop(), state))
        elif part[0] == "{":
            for _ in range(int(part[2:-2])):
                words.append((state, ANY, state + 1))
                skips.append((state, state + 1))
                state += 1
        else:
            for word in word_hashes(part):
                words.append((state, int(word), state + 1))
                state += 1
    reach = [{s} for s in range(state + 1)]
    for s in range(state, -1, -1):
        for a, b in skips:
            if a == s:
                reach[s] |= reach[b]
    steps = [[(on, to) for a, on, to in words if a in reach[s]] for s in range(state + 1)]
    return Automaton(steps, frozenset(s for s in range(state + 1) if state in reach[s]))


def _run(hashes: np.ndarray) -> np.uint64:
    """The rolling hash of a whole run of words."""
    return runs_of(prefix_sums(hashes), len(hashes))[0]


def _scan(phrases: dict[str, str], templates: dict[str, tuple[str, ...]]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [(word_hashes(phrase), label) for phrase, label in phrases.items()]
        automata = [(label, compile_template(t)) for label, group in templates.items() for t in group]
        openings: dict[int, list[int]] = {}
        for number, (_, automaton) in enumerate(automata):
            for pair in automaton.openings():
                if ANY in pair:
                    raise ValueError("a template must begin with two fixed words")
                openings.setdefault(int(_run(np.array(pair, dtype=np.uint64))), []).append(number)
        starts = np.array(sorted(openings), dtype=np.uint64)
        # A small table of flags, so that nearly all pairs of words are ruled out by one look-up.
        maybe = np.zeros(1 << 16, dtype=bool)
        maybe[starts & np.uint64(0xFFFF)] = True
        for batch in batches:
            for words in words_of(batch.column(1), NOT_ALPHANUMERIC, lower=True):
                sums, owner = words.sums(), words.owner()
                named: list[list] = [[] for _ in range(words.rows)]
                noticed: list[list] = [[] for _ in range(words.rows)]
                for hashes, label in known:
                    for at in np.flatnonzero(runs_of(sums, len(hashes)) == _run(hashes)):
                        if owner[at] == owner[at + len(hashes) - 1]:
                            named[owner[at]].append({"label": label, "start": int(at - words.first[owner[at]])})
                pairs = runs_of(sums, 2)
                for at in np.flatnonzero(maybe[pairs & np.uint64(0xFFFF)]):
                    row = owner[at]
                    base, own = words.first[row], words.hashes[words.first[row] : words.first[row + 1]]
                    for number in openings.get(int(pairs[at]), ()):
                        label, automaton = automata[number]
                        end = automaton.longest(own, int(at - base))
                        if end is not None:
                            noticed[row].append({"label": label, "start": int(at - base), "end": end})
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(words.row, words.rows),
                        pa.array(np.diff(words.first).astype(np.int64)),
                        pa.array(named, _PHRASE_LIST),
                        pa.array(noticed, _NOTICE_LIST),
                    ],
                    names=["doc_id", "n_words", "phrases", "notices"],
                )

    return scan


def find_licenses(
    docs: DataFrame,
    phrases: dict[str, str] | None = None,
    templates: dict[str, tuple[str, ...]] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find license phrases and notices in whole texts.

    Words are runs of ASCII letters and digits, in lower case, and of all
    other characters beyond ASCII. ``phrases`` maps a phrase to its label.
    ``templates`` maps a label to notices in markup: all wording outside
    optional and replaceable parts must be there, word for word.

    Returns for every row: the id, ``n_words``, ``phrases`` (label and first
    word of each place) and ``notices`` (label, first word and the word after
    the last). A null text has no words. Other columns are ignored.
    """
    scan = _scan(PHRASES if phrases is None else phrases, TEMPLATES if templates is None else templates)
    return (
        docs.select(docs[id_column].cast("long").alias("doc_id"), F.coalesce(docs[text_column], F.lit("")).alias("text"))
        .mapInArrow(scan, _FOUND)
        .withColumnRenamed("doc_id", id_column)
    )
