"""Crowded areas against a flood fill over exact decimals, and connected groups against plain search."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal
from math import floor

import pytest

from tessera.operators.components import smallest_members
from tessera.plans import trips
from tests.compare import data_dir


def flood(neighbours):
    """The smallest item reachable from each item."""
    found = {}
    for item in sorted(neighbours):
        stack = [item] if item not in found else []
        while stack:
            at = stack.pop()
            if at not in found:
                found[at] = item
                stack += neighbours[at]
    return found


def test_smallest_members_match_search(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(1000, 1400)] + [(5, 5), (7, 6)] + [(3000, i) for i in range(3001, 3200)]
    links += [(rng.randrange(600), rng.randrange(600)) for _ in range(350)]
    rng.shuffle(links)
    neighbours = defaultdict(set)
    for a, b in links:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    found = smallest_members(spark.createDataFrame(links, "a long, b long"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(neighbours) and dict(rows) == flood(neighbours)
    assert smallest_members(spark.createDataFrame([], "a long, b long")).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_hotspots_match_flood_fill(spark, scale):
    root = data_dir(scale)
    cells = defaultdict(list)
    for r in trips.trips_of(spark, root).where("lon is not null and lat is not null").collect():
        if abs(r.lon) <= 180 and abs(r.lat) <= 90 and (r.lon, r.lat) != (0, 0):
            cells[floor(Decimal(repr(r.lon)) * 1000), floor(Decimal(repr(r.lat)) * 1000)].append((r.lon, r.lat))
    total = sum(map(len, cells.values()))
    crowded = {c for c, at in cells.items() if len(at) * len(cells) >= 10 * total}
    around = {(x, y): [(x + i, y + j) for i in (-1, 0, 1) for j in (-1, 0, 1) if (x + i, y + j) in crowded] for x, y in crowded}
    groups = defaultdict(list)
    for cell, group in flood(around).items():
        groups[group].append(cell)
    expected = set()
    for members in groups.values():
        lons, lats = zip(*[p for c in members for p in cells[c]])
        peak = min(members, key=lambda c: (-len(cells[c]), c))
        expected.add((*peak, len(members), len(lons), min(lons), max(lons), min(lats), max(lats)))
    assert {tuple(r) for r in trips.dropoff_hotspots(spark, root).collect()} == expected
    assert expected
