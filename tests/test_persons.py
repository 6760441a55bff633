"""Patient linkage against a version that compares every pair, and connected components against a plain search."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import random
import re
import unicodedata

import numpy as np
import pytest
from arbowatch.plans.persons import (
    FIELDS, LINKED, _by_shared_values, chance_agreement, comparable, fit_matches, linked_notifications, pattern_counts)

SCHEMA = ("patient_no bigint, nu_notific string, id_municip string, given_name string, surname string,"
          " mother_name string, birth_date date, cs_sexo string")


def roots(nodes, links):
    above = {n: n for n in nodes}

    def top(n):
        while above[n] != n:
            n = above[n]
        return n

    for a, b in links:
        a, b = top(a), top(b)
        above[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


@pytest.fixture(scope="module")
def people():
    """Made-up patients on few birth dates, some notified again with a misspelt, unaccented or missing name."""
    rng = random.Random(11)
    given = ["João", "Maria", "José", "Ana", "Luís", "Rita", "Inês", "Davi"]
    family = ["Silva Souza", "Lima Reis", "Araújo Paz", "Melo Cruz", "Dias Braga", "Pinto Sá", "Nunes Vale", "Rocha Luz"]
    rows = []
    for _ in range(260):
        person = [f"25{rng.randrange(4)}", rng.choice(given), rng.choice(family), rng.choice(given),
                  dt.date(1990, 1, 1) + dt.timedelta(days=rng.randrange(25)), rng.choice("FM")]
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            seen = list(person)
            if rng.random() < 0.3:
                seen[1] = unicodedata.normalize("NFD", seen[1]).upper() + " "
            if rng.random() < 0.2:
                seen[2] = seen[2].replace("a", "", 1)
            for k in (1, 2, 3, 3, 4, 5):
                if rng.random() < 0.06:
                    seen[k] = None
            rows.append((len(rows) + 1, "1", *seen))
    return rows + [(len(rows) + 1, "1", "250", " ", "", None, dt.date(1990, 1, 1), None)]


def plain(name):
    bare = "".join(c for c in unicodedata.normalize("NFD", name or "") if not unicodedata.combining(c))
    return re.sub(r"\s", "", bare.upper()) or None


def test_links_match_comparing_every_pair(spark, people):
    table = spark.createDataFrame(people, SCHEMA)
    values = {r[0]: (plain(r[3]), plain(r[4]), plain(r[5]), r[7], r[2]) for r in people}
    born = {r[0]: r[6] for r in people}

    def pattern(a, b):
        return tuple(2 if x is None or y is None else int(x != y) for x, y in zip(values[a], values[b], strict=True))

    pairs = {(a, b): pattern(a, b) for a, b in itertools.combinations(values, 2) if born[a] and born[a] == born[b]}
    counts = np.zeros((3,) * len(FIELDS))
    for p in pairs.values():
        counts[p] += 1
    assert (pattern_counts(comparable(table)) == counts).all()
    every = collections.Counter((k, p[k]) for p in itertools.starmap(pattern, itertools.combinations(values, 2)) for k in range(5))
    u = np.array([every[k, 0] / (every[k, 0] + every[k, 1]) for k in range(5)])
    assert chance_agreement(table) == pytest.approx(u)

    # The same model, learnt pair by pair.
    patterns, share, m = np.array(list(pairs.values())), 0.1, np.full(5, 0.9)
    agree, differ = patterns == 0, patterns == 1
    for _ in range(3000):
        same = share * np.where(agree, m, np.where(differ, 1 - m, 1)).prod(axis=1)
        other = (1 - share) * np.where(agree, u, np.where(differ, 1 - u, 1)).prod(axis=1)
        matched = same / (same + other)
        share, m = matched.mean(), (matched @ agree) / (matched @ (agree | differ))
    model = fit_matches(counts, u)
    assert (model.share, *model.m) == pytest.approx((share, *m), abs=1e-6) and (m > u).all()
    assert np.abs(matched - LINKED).min() > 1e-4

    person = roots(values, [pair for pair, p in zip(pairs, matched, strict=True) if p >= LINKED])
    sizes = collections.Counter(person.values())
    found = {r.patient_no: (r.person, r.notifications) for r in linked_notifications(table).collect()}
    assert found == {n: (root, sizes[root]) for n, root in person.items()}
    assert 30 < len(values) - len(sizes) < 200


def test_rows_that_cannot_be_compared_stay_alone(spark, people):
    table = spark.createDataFrame([(1, "1", "250", "Ana", "Sá", None, None, "F"), (2, "1", "250", "Ana", "Sá", None, None, "F")], SCHEMA)
    assert sorted(map(tuple, linked_notifications(table).collect())) == [(1, 1, 1), (2, 2, 1)]
    assert linked_notifications(table.limit(0)).count() == 0


def test_tables_that_grow_with_the_patients_are_not_broadcast(spark, people):
    found = linked_notifications(spark.createDataFrame(people, SCHEMA))
    # Joins are only settled while the query runs.
    assert found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_only_rows_that_share_values_are_kept(spark):
    born = dt.date(1990, 1, 1)
    # Made-up patients: two share names, the third only the birth date.
    rows = [(1, "1", "250", "Ana", "Sá", None, born, "F"), (2, "2", "251", "ANA", "Sa", None, born, "M"),
            (3, "3", "252", "Rui", "Paz", None, born, None)]
    found = _by_shared_values(comparable(spark.createDataFrame(rows, SCHEMA)), [0, 1, 3, 8])
    assert sorted((r.subset, r.patient_no) for r in found.collect()) == [(0, 1), (0, 2), (0, 3), (1, 1), (1, 2), (3, 1), (3, 2)]
