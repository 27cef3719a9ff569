"""Labelled image files split by galaxy."""

from __future__ import annotations

import math

from starsieve.operators.labels import split_by_galaxy


def test_galaxies_stay_whole_and_families_weigh_the_same(spark):
    files = [(f"{g}-{k}", g, "ESA"[(g % 7) // 3]) for g in range(103) for k in range(1 + g % 3)]
    table = lambda rows: spark.createDataFrame(rows, "path string, objid long, family string")
    rows = split_by_galaxy(table(files)).collect()
    assert sorted(r.path for r in rows) == sorted(f[0] for f in files)
    split = {r.objid: r.split for r in rows}
    assert {(r.objid, r.split) for r in rows} == set(split.items())
    train = [r for r in rows if r.split == "train"]
    for family in "ESA":
        galaxies = {r.objid for r in rows if r.family == family}
        assert sum(split[g] == "test" for g in galaxies) == math.ceil(len(galaxies) / 5)
        assert math.isclose(sum(r.weight for r in train if r.family == family), len(train) / 3)
    assert all(r.weight is None for r in rows if r.split == "test")
    # More files of a galaxy, in another order, change no split.
    again = split_by_galaxy(table(files[::-1] + [("more", 5, "S")]).repartition(5)).collect()
    assert {r.objid: r.split for r in again} == split
    assert split_by_galaxy(table([])).collect() == []
