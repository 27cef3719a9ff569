"""Objects that are one source on the sky, against a comparison of all pairs."""

from __future__ import annotations

import math
import random

import pytest

from starsieve.operators.components import linked_groups
from starsieve.operators.matching import same_sources

ARC = 1 / 3600


def _groups(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def _apart(p, q):
    (a1, d1), (a2, d2) = [[math.radians(x) for x in at] for at in (p, q)]
    h = math.sin((d1 - d2) / 2) ** 2 + math.cos(d1) * math.cos(d2) * math.sin((a1 - a2) / 2) ** 2
    return 2 * math.degrees(math.asin(math.sqrt(min(1, h)))) / ARC


def test_linked_groups(spark):
    rng = random.Random(3)
    chain = [(k + 1, k) for k in range(60)]
    some = [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(200)]
    links = chain + some + [(7, 7), (1000, 1), (999, 1000)]
    rows = linked_groups(spark.createDataFrame(links, "a long, b long")).collect()
    expected = _groups({n for a, b in links if a != b for n in (a, b)}, links)
    assert len(rows) == len(expected) and {r.node: r.root for r in rows} == expected


@pytest.mark.parametrize("radius", [3.0, 7.5])
def test_same_sources(spark, radius):
    rng = random.Random(5)
    rows = []
    for alpha, delta in ((180.0, 10.0), (0.0, -35.0), (77.0, 89.9999)):
        for _ in range(70):
            rows.append((len(rows) * 7 % 211, alpha + rng.uniform(-30, 30) * ARC / math.cos(math.radians(min(delta, 80))), delta + rng.uniform(-30, 30) * ARC))
    rows = [(k, a % 360 + 360 * (k % 5 == 0), min(d, 90.0)) for k, a, d in rows]
    rows += [(1, 200.0, 5.0), (2, 200.0, 5.0 + 2 * ARC), (2, 210.0, 5.0), (300, 210.0, 5.0)]  # through a second position of 2
    rows += [(400 + k, 30.0, 5.0 + 0.1 * k * ARC) for k in range(12)] + rows[:9]
    odd = [(500, None, 1.0), (501, math.nan, 1.0), (501, 3.0, None), (None, 30.0, 5.0)]
    found = same_sources(spark.createDataFrame(rows + odd, "id long, alpha double, delta double"), "id", radius).collect()
    links = [(p[0], q[0]) for i, p in enumerate(rows) for q in rows[:i] if _apart(p[1:], q[1:]) <= radius]
    expected = _groups({r[0] for r in rows} | {500, 501}, links)
    assert len(found) == len(expected) and {r.id: r.source_id for r in found} == expected
    sizes = list(expected.values())
    assert all(r.n_objects == sizes.count(r.source_id) for r in found)


def test_no_positions(spark):
    assert same_sources(spark.createDataFrame([], "id long, alpha double, delta double"), "id").collect() == []
