"""Neighbouring outlines and clusters of incidence, on made-up squares."""

from __future__ import annotations

import os
import struct

import pytest

from arbowatch import jobs


def square(x, y, side, hole=None):
    """Well-known binary of a square with its lower left corner at (x, y)."""
    rings = [(x, y, side)] + ([hole] if hole else [])
    out = struct.pack("<BII", 1, 3, len(rings))
    for a, b, s in rings:
        out += struct.pack("<I10d", 5, a, b, a + s, b, a + s, b + s, a, b + s, a, b)
    return out


@pytest.fixture
def boundaries(spark):
    rows = [("a", "A", square(0, 0, 1)), ("b", "B", square(1, 0.25, 0.5)),  # share part of an edge
            ("c", "C", square(1.5, 0.75, 1)),  # meets b in one corner
            ("d", "D", square(5, 5, 3, hole=(6, 6, 1))), ("e", "E", square(6, 6, 1)),  # e fills the hole of d
            ("f", "F", square(5.1, 5.1, 0.2)),  # inside d, touching nothing
            ("g", "G", None), ("h", "H", struct.pack("<BI2d", 1, 1, 0, 0)), ("i", "I", b"\x01\x03")]
    return spark.createDataFrame(rows, "cd_mun string, area string, geometry binary")


def test_every_outline_has_a_row(spark, test_data_root):
    folder = os.path.join(test_data_root, "sf0.001")
    found = jobs.incidence_clusters(spark, folder)
    rows = found.collect()
    assert len(rows) == jobs.load_boundaries(spark, folder).count()
    assert sum(r.neighbours or 0 for r in rows) > len(rows)
    assert found.columns == ["cd_mun", "area", "incidence", "neighbours", "z", "spatial_lag", "local_moran", "cluster"]
