"""Polygon records with holes and several outer rings."""

from __future__ import annotations

import struct

import numpy as np
import pytest

from areapulse.functions.geometry import _Reader
from areapulse.sources.shapefile import outline


def square(x: float, y: float, size: float, hole: bool = False) -> list[tuple[float, float]]:
    """A closed ring: clockwise, or the other way for a hole."""
    ring = [(x, y), (x, y + size), (x + size, y + size), (x + size, y), (x, y)]
    return ring[::-1] if hole else ring


def record(rings: list[list[tuple[float, float]]], kind: int = 5) -> bytes:
    points = np.array([p for r in rings for p in r])
    starts = np.cumsum([0, *map(len, rings[:-1])]).astype("<i4")
    return struct.pack("<i4d2i", kind, 0, 0, 0, 0, len(rings), len(points)) + starts.tobytes() + points.astype("<f8").tobytes()


def ring_text(ring) -> str:
    return "(" + ", ".join(f"{x!r} {y!r}" for x, y in np.array(ring, float).tolist()) + ")"


def test_holes_stay_with_the_ring_around_them():
    # An island within a hole of the first outer ring has a hole of its own; the last ring lies elsewhere.
    big, lake, island, pond, other = square(0, 0, 100), square(10, 10, 50, True), square(20, 20, 30), square(25, 25, 5, True), square(200, 0, 10)
    rings, points, area, wkb = outline(record([pond, big, other, lake, island]))
    assert (rings, points, area) == (5, 25, 100 * 100 - 50 * 50 + 30 * 30 - 5 * 5 + 10 * 10)
    assert _Reader(wkb).geometry() == f"MULTIPOLYGON ((" + "), (".join(", ".join(map(ring_text, p)) for p in ([big, lake], [other], [island, pond])) + "))"


def test_single_polygon_with_heights_and_empty_records():
    rings, points, area, wkb = outline(record([square(1, 2, 3), square(2, 3, 1, True)], kind=15) + struct.pack("<12d", *[7.0] * 12))
    assert (rings, points, area) == (2, 10, 8.0) and _Reader(wkb).geometry().startswith("POLYGON ((1.0 2.0, 1.0 5.0,")
    assert outline(struct.pack("<i", 0)) is None
    with pytest.raises(ValueError, match="type 3"):
        outline(record([square(0, 0, 1)], kind=3))
