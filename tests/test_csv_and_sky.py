"""Catalogue rows from CSV files as delivered, and matches by position."""

from __future__ import annotations

import csv
import math
from datetime import datetime

import duckdb
import pytest

from starsieve.operators.matching import nearest_on_sky
from starsieve.plans import jobs
from starsieve.sources.csv_files import CSV_FIELDS, MISSING, read_csv_files
from starsieve.sources.tables import IMAGE_FILES_SCHEMA

NAMES = [f.name for f in CSV_FIELDS]
GOOD = dict(zip(NAMES, "1 10.5 -3 -9999 20 19 18 17 1 301 1 5 18446744073709551615 QSO 0.5 7 55000 9".split()))


def line(names, **changes):
    return ",".join((GOOD | changes).get(n, "more") for n in names)


def test_rows_follow_each_file_s_header(spark):
    turned = [*reversed(NAMES), "note"]
    contents = {
        "a": "\r\n".join(["\ufeff" + ",".join(NAMES), line(NAMES), "", line(NAMES, **{"class": '" Q,""S"""', "u": '"NA"'}), ""]),
        # Made-up lines that don't fit: a field too many, a word for a number, the header again, a break inside quotes.
        "b": "\n".join([",".join(turned), line(turned), line(turned) + ",1", line(turned, u="high"), ",".join(turned), '1,"2']),
        "c": ",".join(NAMES[1:]) + "\n" + line(NAMES[1:]),
        "d": "",
    }
    rows = [(k, datetime(2026, 2, 1), len(v.encode()), v.encode()) for k, v in contents.items()]
    found = read_csv_files(spark.createDataFrame(rows, IMAGE_FILES_SCHEMA))
    got = {(r.path, r.line_no): r for r in found.rows.collect()}
    assert sorted(got) == [("a", 2), ("a", 4), ("b", 2)]
    assert got["a", 2][2:] == got["b", 2][2:] and got["a", 2].u == -9999.0 and int(got["a", 2].spec_obj_ID) == 2**64 - 1
    assert got["a", 4]["class"] == ' Q,"S"' and got["a", 4].u is None
    aside = {(r.path, r.line_no): r.reason for r in found.lines_aside.collect()}
    assert sorted(aside) == [("b", 3), ("b", 4), ("b", 5), ("b", 6)] and aside["b", 4] == "not a number: u"
    assert {r.path for r in found.files_aside.collect()} == {"c", "d"}


def plain_rows(folder):
    """The rows of the CSV files by Python's csv module."""
    for path, content in duckdb.sql(f"select path, content from '{folder}/catalog_csv_files.parquet'").fetchall():
        lines = content.decode("utf-8-sig").replace("\r\n", "\n").split("\n")
        header = next(csv.reader(lines[:1]), [])
        if set(NAMES) <= set(header):
            for k, text in enumerate(lines[1:], 2):
                fields = next(csv.reader([text]), [])
                row = {n: None if v in MISSING else v for n, v in zip(header, fields)}
                try:
                    numbers = {n: float(row[n]) for n in NAMES if n != "class" and len(fields) == len(header) and row[n] is not None}
                except ValueError:
                    continue
                if len(fields) == len(header):
                    yield path, k, {n: row[n] if n == "class" else numbers.get(n) for n in NAMES}


def test_sample_files_and_positions(spark, sf001):
    expected = {(p, k): row for p, k, row in plain_rows(sf001)}
    got = {(r.path, r.line_no): r for r in jobs.csv_catalog(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    for at, row in expected.items():
        assert {n: got[at][n] if n == "class" or got[at][n] is None else float(got[at][n]) for n in NAMES} == row

    def angle(a, d, b, e):
        a, d, b, e = map(math.radians, (a, d, b, e))
        h = math.sin((d - e) / 2) ** 2 + math.cos(d) * math.cos(e) * math.sin((a - b) / 2) ** 2
        return math.degrees(2 * math.asin(math.sqrt(h))) * 3600

    placed = [(r["alpha"], r["delta"], r["obj_ID"], *at) for at, r in expected.items() if None not in (r["alpha"], r["delta"])]
    nearest = {}
    for key, ra, dec in duckdb.sql(f"select distinct dr7objid, ra, dec from '{sf001}/morphology_labels.parquet'").fetchall():
        best = min((angle(ra, dec, a, d), obj, p, k) for a, d, obj, p, k in placed)
        if best[0] <= 3:
            nearest[key] = best
    matched = {r.dr7objid: r for r in jobs.galaxy_redshifts(spark, sf001).collect()}
    assert matched.keys() == nearest.keys() and matched
    assert all(float(matched[k].obj_ID) == v[1] and matched[k].separation_arcsec == pytest.approx(v[0], abs=1e-6) for k, v in nearest.items())


def test_matches_across_the_seam_and_at_the_pole(spark):
    objects = spark.createDataFrame([(1, 0.0001, 0.0), (2, 10.0, 90.0), (3, 50.0, 5.0), (4, None, 1.0)], "id long, ra double, dec double")
    rows = [(7, 359.9999, 0.0), (6, 359.9999, 0.0), (8, 190.0, 89.9999), (9, 50.0, 5.1), (5, None, 1.0)]
    catalog = spark.createDataFrame(rows, "obj long, alpha double, delta double")
    assert {r.id: r.obj for r in nearest_on_sky(objects, catalog, "id", ["obj"]).collect()} == {1: 6, 2: 8}
    assert {r.id: r.obj for r in nearest_on_sky(objects, catalog, "id", ["obj"], 400).collect()} == {1: 6, 2: 8, 3: 9}
