"""Personal data in texts, also where it is disguised, with spans of the source text."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANY_BASE = re.compile(r"[0-9@]")


def luhn(digits: str) -> bool:
    """True if the last digit is the check digit of the others."""
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: each @ with all address characters before it and a dotted name after it."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        name = len(before) - len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if name else None
        if domain:
            yield at - name, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of what is written plainly; ends are exclusive, in characters."""
    if not _ANY_BASE.search(text):
        return
    for start, end in find_emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m.groups()):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                yield "phone", *m.span()


#: Letters of other scripts that look like a Latin letter, and that letter.
HOMOGLYPHS = dict(zip(
    "АВЕКМНОРСТХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧονɡı",
    "ABEKMHOPCTXaeopcyxijsdqwABEZHIKMNOPTYXovgi", strict=True))
#: Full-width forms of ASCII, other signs for the same characters, and digits of other scripts.
HOMOGLYPHS |= {chr(0xFEE0 + c): chr(c) for c in range(0x21, 0x7F)}
HOMOGLYPHS |= {"﹫": "@", "․": ".", "。": ".", "‐": "-", "‑": "-", "–": "-", "−": "-"}
HOMOGLYPHS |= {chr(zero + d): str(d) for zero in (0x0660, 0x06F0, 0x0966, 0x1D7CE, 0x1D7F6) for d in range(10)}
#: Characters that take no room.
HOMOGLYPHS |= dict.fromkeys("­​‌‍⁠﻿", "")

#: Digits spelled in English, German, French and Spanish.
SPELLED = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7",
    "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7",
    "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7", "ocho": "8",
    "nueve": "9",
}
#: Signs spelled between digits.
SIGNS = {"plus": "+", "dot": ".", "point": ".", "punkt": ".", "punto": ".", "dash": "-", "hyphen": "-"}

_digit = "|".join(sorted(SPELLED, key=len, reverse=True))
_sign = "|".join(SIGNS)
_spoken = re.compile(
    rf"\b(?:(?:{_sign})[\s,-]+)?(?:{_digit}|[0-9]+)(?:[\s,-]+(?:(?:{_sign})[\s,-]+)?(?:{_digit}|[0-9]+)\b){{3,}}", re.I)
_part = re.compile(rf"{_digit}|{_sign}|[0-9]+", re.I)
_mark = {"@": r"at|@|arroba|ät", ".": r"dot|\.|point|punkt|punto"}
_bracketed = {
    sign: re.compile(rf"[ \t]*(?:\([ \t]*(?:{w})[ \t]*\)|\[[ \t]*(?:{w})[ \t]*\]|\{{[ \t]*(?:{w})[ \t]*\}}|<[ \t]*(?:{w})[ \t]*>)[ \t]*", re.I)
    for sign, w in _mark.items()
}
# Spelled without brackets, "at" counts only in "name at host dot domain", where host is no article or pronoun.
_spelled_address = re.compile(
    r"(?<![\w.%+-])[\w%+-]++(?:(?:\.|[ \t]+dot[ \t]+)[\w%+-]++)*?(?P<at>[ \t]+at[ \t]+|[ \t]*@[ \t]*)"
    r"(?!(?:the|a|an|this|that|each|every|my|your|his|her|its|our|their)\b)[\w-]++(?:(?:\.|[ \t]+dot[ \t]+)[\w-]++)+", re.I)
_dot = re.compile(r"[ \t]+dot[ \t]+", re.I)
_odd = re.compile("[" + "".join(map(re.escape, HOMOGLYPHS)) + "]")
_few = re.compile(rf"\b(?:{_digit})[\s,-]+(?:{_digit}|{_sign})\b", re.I)


class Rewritten:
    """A text after replacements, with the way back to the source.

    Only replaced parts are kept as breakpoints, so a long text with few
    disguises costs little.
    """

    def __init__(self, source: str) -> None:
        self.text = source
        self._layers: list[tuple[list[int], list[tuple[int, int, int, int]]]] = []

    def replace(self, edits: list[tuple[int, int, str]]) -> None:
        """Apply (start, end, new text) edits, in order and apart, as one pass of a transducer."""
        if not edits:
            return
        out, starts, parts, at, size = [], [], [], 0, 0
        for start, end, new in edits:
            out += [self.text[at:start], new]
            size += start - at
            starts.append(size)
            parts.append((size, size + len(new), start, end))
            size += len(new)
            at = end
        out.append(self.text[at:])
        self.text = "".join(out)
        self._layers.append((starts, parts))

    def source_span(self, start: int, end: int) -> tuple[int, int, bool]:
        """The source's characters behind ``start:end``, and whether any of them was replaced."""
        changed = False
        for starts, parts in reversed(self._layers):
            first, last = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
            changed |= last > first or (first >= 0 and start < parts[first][1])
            start, end = self._back(parts, first, start, False), self._back(parts, last, end - 1, True)
        return start, end, changed

    @staticmethod
    def _back(parts: list[tuple[int, int, int, int]], i: int, at: int, is_end: bool) -> int:
        if i < 0:
            return at + is_end
        _, new_end, old_start, old_end = parts[i]
        if at < new_end:
            return old_end if is_end else old_start
        return old_end + at - new_end + is_end


def _digits(spoken: re.Match) -> str | None:
    """A spoken run of digits and signs in figures; None if few of its digits are spelled."""
    parts = _part.findall(spoken[0].lower())
    if sum(p in SPELLED for p in parts) < 4:
        return None
    return "".join(SPELLED.get(p) or SIGNS.get(p) or p for p in parts)


def normalise(text: str) -> Rewritten | None:
    """Undo disguises pass by pass: odd characters, spelled digits, spelled @ and dots. None if there are none."""
    new = Rewritten(text)
    if not text.isascii():
        new.replace([(*m.span(), HOMOGLYPHS[m[0]]) for m in _odd.finditer(text)])
    if _few.search(new.text):
        new.replace([(*m.span(), found) for m in _spoken.finditer(new.text) if (found := _digits(m))])
    lower = new.text.lower()
    if "dot" in lower or "@" in lower or any(b + w in lower for b in "([{<" for w in ("at", " at", "arroba", "ät", ".")):
        for sign, pattern in _bracketed.items():
            new.replace([(*m.span(), sign) for m in pattern.finditer(new.text)])
        if " dot " in lower or " @" in lower or "@ " in lower:
            edits = []
            for m in _spelled_address.finditer(new.text):
                dots = [(*d.span(), ".") for d in _dot.finditer(new.text, *m.span())]
                if dots or "@" in m["at"]:
                    edits += sorted([*dots, (*m.span("at"), "@")])
            new.replace(edits)
    return new if new._layers else None


def spans_of(text: str) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, plain) by kind and start: plain identifiers, then disguised ones that overlap none of them."""
    found = [(*x, True) for x in identifiers(text)]
    rewritten = normalise(text)
    if rewritten:
        plain = {kind: sorted((s, e) for k, s, e, _ in found if k == kind) for kind in KINDS}
        for kind, start, end in identifiers(rewritten.text):
            start, end, changed = rewritten.source_span(start, end)
            near = bisect_right(plain[kind], (end - 1, len(text) + 1)) - 1
            if changed and not (near >= 0 and plain[kind][near][1] > start):
                found.append((kind, start, end, False))
    return sorted(found, key=lambda x: (KINDS.index(x[0]), x[1]))


_SPAN_LIST = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("kind", "start", "end", "plain")
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            batch = whole.slice(at, 1000)
            found = [[dict(zip(names, x, strict=True)) for x in spans_of(t)] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, _SPAN_LIST)], names=["doc_id", "spans"])


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """E-mail addresses, IPv4 addresses, card numbers and phone numbers of whole texts.

    Returns for every row the id and ``spans``: kind, start and end (in
    characters of the source text, end exclusive) and ``plain``, by kind and
    start. Spans that are not plain were found after look-alike characters,
    spelled digits and spelled or bracketed @ and dots had been normalised;
    they never overlap a plain span of their kind. A null text is empty.
    Other columns are ignored.
    """
    return (
        docs.select(docs[id_column].cast("long").alias("doc_id"), F.coalesce(docs[text_column], F.lit("")).alias("text"))
        .mapInArrow(_scan, "doc_id long, spans array<struct<kind:string,start:long,end:long,plain:boolean>>")
        .withColumnRenamed("doc_id", id_column)
    )
