"""Notifications that probably describe the same patient, although names are misspelt or missing.

Two notifications with one birth date are compared field by field. How often
one patient's fields agree, and how many pairs are of one patient, is learnt
from the counts of all comparison patterns. Neither counting nor linking lists
the pairs: rows are grouped by the values that a pattern agrees on.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbowatch.config import shared_dir
from arbowatch.functions import literal
from arbowatch.operators.components import smallest_reachable

NAMES = ("given_name", "surname", "mother_name")
FIELDS = (*NAMES, "cs_sexo", "id_municip")
# Pairs are linked from this probability on.
LINKED = 0.9

# Columns that are equal in rows which share the same values.
SHARED = ("hash", "second_hash", "subset")
_SUBSETS = range(1 << len(FIELDS))
# Latin letters with marks, and those marks written on their own.
_ACCENTED = "".join(c for c in map(chr, range(0xC0, 0x250)) if unicodedata.normalize("NFD", c)[0] < "\x80")
_PLAIN = "".join(unicodedata.normalize("NFD", c)[0] for c in _ACCENTED)
_MARKS = "".join(map(chr, range(0x300, 0x370)))


def plain_name(name: str) -> str:
    """A name upper-cased, without accents or white space; null if nothing is left."""
    bare = f"translate({name}, {literal(_ACCENTED + _MARKS)}, {literal(_PLAIN)})"
    return f"nullif(regexp_replace(upper({bare}), '\\\\s', ''), '')"


def _fields(subset: int) -> list[int]:
    return [k for k in range(len(FIELDS)) if subset >> k & 1]


def comparable(patients: DataFrame) -> DataFrame:
    """Rows with a birth date: ``patient_no``, ``birth_date``, the compared fields as f0, f1, ..., and bits of those filled."""
    values = [plain_name(c) if c in NAMES else c for c in FIELDS]
    rows = patients.where("birth_date IS NOT NULL").selectExpr(
        "patient_no", "birth_date", *(f"{v} AS f{k}" for k, v in enumerate(values)))
    filled = " | ".join(f"if(f{k} IS NULL, 0, {1 << k})" for k in range(len(FIELDS)))
    return rows.selectExpr("*", f"{filled} AS filled")


def _by_shared_values(rows: DataFrame, subsets: list[int]) -> DataFrame:
    """Rows that share the values of some filled fields with another row, once for each such ``subset`` of the fields.

    Two hashes in ``SHARED`` stand for the birth date and those values.
    Most rows share them with no other and are dropped after one shuffle.
    """
    listed = ", ".join(map(str, subsets))
    values = ", ".join(["birth_date", *(f"if(subset & {1 << k} != 0, f{k}, NULL)" for k in range(len(FIELDS)))])
    placed = rows.selectExpr("*", f"explode(filter(array({listed}), s -> filled & s = s)) AS subset").selectExpr(
        "patient_no", "filled", "subset", f"xxhash64({values}) AS hash", f"xxhash64(subset, {values}) AS second_hash")
    return placed.selectExpr("*", f"count(1) OVER (PARTITION BY {', '.join(SHARED)}) AS sharing").where("sharing > 1").drop("sharing")


def pattern_counts(rows: DataFrame) -> np.ndarray:
    """Number of pairs with one birth date by comparison pattern.

    The array has an axis for each field, with agree, differ and silent.
    Pairs that at least agree on some fields and have others filled are
    counted from the sizes of groups; differences of these counts give the
    exact patterns.
    """
    sizes = _by_shared_values(rows, list(_SUBSETS)).groupBy(*SHARED, "filled").count()
    blocks = sizes.groupBy(*SHARED).agg(
        *(F.expr(f"coalesce(sum(`count`) FILTER (WHERE filled & {t} = {t}), 0L) AS n{t}") for t in _SUBSETS))
    pairs = blocks.groupBy("subset").agg(*(F.expr(f"sum(CAST(n{t} AS DOUBLE) * (n{t} - 1) / 2) AS n{t}") for t in _SUBSETS))
    counts = np.zeros((3,) * len(FIELDS))
    for row in pairs.collect():
        for t in _SUBSETS:
            if t & row.subset == row.subset:
                # 0: agree, 1: filled in both, 2: anything.
                counts[tuple(0 if row.subset >> k & 1 else 1 if t >> k & 1 else 2 for k in range(len(FIELDS)))] = row[f"n{t}"]
    for axis in range(len(FIELDS)):
        agree, filled, anything = np.moveaxis(counts, axis, 0)
        counts = np.stack([agree, filled - agree, anything - filled], axis=axis)
    return counts


def chance_agreement(patients: DataFrame) -> np.ndarray:
    """Per field, the share of agreeing pairs among all pairs of rows that have it."""
    values = patients.selectExpr("explode(array({})) AS v".format(", ".join(
        f"named_struct('field', {k}, 'value', {plain_name(c) if c in NAMES else c})" for k, c in enumerate(FIELDS))))
    sizes = values.where("v.value IS NOT NULL").groupBy("v.field", "v.value").agg(F.expr("CAST(count(1) AS DOUBLE) AS n"))
    shares = np.full(len(FIELDS), 0.5)
    for row in sizes.groupBy("field").agg(F.expr("try_divide(sum(n * (n - 1)), sum(n) * (sum(n) - 1)) AS u")).collect():
        shares[row.field] = shares[row.field] if row.u is None else row.u
    return np.clip(shares, 1e-12, 1 - 1e-12)


@dataclass(frozen=True)
class MatchModel:
    """How likely a pair is of one patient, and how likely fields agree if it is (``m``) and if not (``u``)."""

    share: float
    m: np.ndarray
    u: np.ndarray

    def log_odds(self) -> np.ndarray:
        """For every pattern, the logarithm of the odds that the pair is of one patient."""
        odds = np.full((3,) * len(self.m), np.log(self.share) - np.log1p(-self.share))
        for axis, (m, u) in enumerate(zip(self.m, self.u, strict=True)):
            weights = np.array([np.log(m / u), np.log((1 - m) / (1 - u)), 0.0])
            odds = odds + weights.reshape([3 if k == axis else 1 for k in range(len(self.m))])
        return odds


def fit_matches(counts: np.ndarray, u: np.ndarray) -> MatchModel:
    """The model that makes the patterns most likely, by expectation and maximisation in turns.

    Agreement never speaks against a match: ``m`` is at least ``u``.
    """
    others = [tuple(k for k in range(counts.ndim) if k != axis) for axis in range(counts.ndim)]
    best, top = MatchModel(1e-12, np.maximum(u, 0.9), u), -np.inf
    for start in (0.01, 0.1, 0.5) if counts.sum() else ():
        model = MatchModel(start, np.maximum(u, 0.9), u)
        for _ in range(20_000):
            matched = counts / (1 + np.exp(-model.log_odds()))
            agree, differ = np.array([matched.sum(axis=rest)[:2] for rest in others]).T
            m = np.clip(np.divide(agree, agree + differ, out=model.m.copy(), where=agree + differ > 0), u, 1 - 1e-12)
            share = float(np.clip(matched.sum() / counts.sum(), 1e-12, 1 - 1e-12))
            moved = max(np.abs(m - model.m).max(), abs(share - model.share))
            model = MatchModel(share, m, u)
            if moved < 1e-13:
                break
        # Likelihood up to what does not depend on the model.
        likelihood = float((counts * (np.log1p(-model.share) + np.logaddexp(0, model.log_odds()))).sum())
        if likelihood > top:
            best, top = model, likelihood
    return best


def linking_groups(model: MatchModel, linked: float = LINKED) -> list[tuple[int, int, int]]:
    """Which rows that share values are linked without a look at their other fields.

    Each entry names the fields two rows agree on, and the filled fields of
    either; all other fields filled in both may differ.  Of nested sets of
    agreeing fields only the smallest is named, as agreement only helps.
    """
    certain = model.log_odds() >= np.log(linked / (1 - linked))
    found = []
    for one, other in product(_SUBSETS, _SUBSETS):
        if one > other:
            continue
        both = one & other
        enough = [
            agree for agree in _SUBSETS if agree & both == agree
            and certain[tuple(0 if agree >> k & 1 else 1 if both >> k & 1 else 2 for k in range(len(FIELDS)))]
        ]
        found += [(agree, one, other) for agree in enough if not any(a != agree and a & agree == a for a in enough)]
    return found


def linked_notifications(patients: DataFrame, linked: float = LINKED) -> DataFrame:
    """One row per notification with ``person``, the smallest number among all of the same patient, and their count.

    Pairs with one birth date that are of one patient with probability
    ``linked`` or more are linked, and links chain.  Case, accents and blanks
    in names do not matter.  Rows without a birth date stay alone.
    """
    spark = patients.sparkSession
    rows = comparable(patients)
    groups = linking_groups(fit_matches(pattern_counts(rows), chance_agreement(patients)), linked)
    alone = patients.selectExpr("patient_no")
    if not groups:
        return alone.selectExpr("patient_no", "patient_no AS person", "1L AS notifications")
    # At most a few hundred rules, whatever the number of patients.
    rules = F.broadcast(spark.createDataFrame(
        sorted({(s, a, b) for agree, one, other in groups for s, a, b in ((agree, one, other), (agree, other, one))}),
        "subset int, filled int, other int"))
    shared_dir(spark)
    placed = _by_shared_values(rows, sorted({agree for agree, _, _ in groups})).checkpoint()
    classes = placed.groupBy(*SHARED, "filled").agg(F.min("patient_no").alias("first"), F.count(F.lit(1)).alias("n"))
    # These tables grow with the patients, so they are joined by sorting and never broadcast.
    partners = classes.selectExpr(*SHARED, "filled AS other", "first AS other_first", "n AS other_n").hint("merge")
    # Rows of two linked classes are all linked with each other, so each only needs a link to its class's first.
    joined = classes.join(rules, ["subset", "filled"]).join(partners, [*SHARED, "other"]).where(
        "filled != other OR n > 1").select(*SHARED, "filled", "first", "other_first")
    between = joined.where("first > other_first").select("first", "other_first")
    linking = joined.select(*SHARED, "filled", "first").distinct().hint("merge")
    within = placed.join(linking, [*SHARED, "filled"])
    links = within.where("patient_no != first").select("patient_no", "first").union(between)
    found = alone.join(smallest_reachable(links).hint("merge"), F.expr("patient_no = node"), "left").selectExpr(
        "patient_no", "coalesce(root, patient_no) AS person")
    return found.join(found.groupBy("person").agg(F.count(F.lit(1)).alias("notifications")).hint("merge"), "person").select(
        "patient_no", "person", "notifications")
