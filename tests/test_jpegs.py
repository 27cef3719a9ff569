"""Labelled crops from a folder of JPEG files."""

from __future__ import annotations

import os

import duckdb

from starsieve.plans import jobs
from starsieve.sources.tables import ASSET_MAP_SCHEMA, LABELS_SCHEMA


def test_files_left_out_are_counted(spark, sf0001, tmp_path):
    listed = duckdb.sql(f"select content from '{sf0001}/jpeg_files.parquet' order by path").fetchall()
    good = next(c for c, in listed if c[:2] == b"\xff\xd8" and c[-2:] == b"\xff\xd9")
    # Made-up broken files: an error page, one cut short, and one whose middle is missing.
    contents = {
        "a b+c%20d/5.jpg": good, "6.jpg": good, "old/7.jpg": good, "new/7.jpg": good, "x8.jpg": good,
        "9.jpg": b"<html>", "10.jpg": good[:200], "11.jpg": b"", "12.jpg": b"\xff\xd8\xff\xd9",
    }
    for k, (name, content) in enumerate(contents.items()):
        path = tmp_path / "files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (k, k))
    mapping = spark.createDataFrame([(100 + k, "original", k) for k in (5, 7, 9, 12)] * 2, ASSET_MAP_SCHEMA)
    labels = spark.createDataFrame([(100 + k, 0.0, 0.0, "", "", "original", "Ec", 1, 1, 1.0, 0.0, 0.0) for k in (5, 7)], LABELS_SCHEMA)
    out = f"{tmp_path}/out"
    rows = jobs.labelled_crops(spark, f"{tmp_path}/files", mapping, labels, out).collect()
    assert sorted((r.asset_id, r.objid, r.family) for r in rows) == [(5, 105, "E"), (7, 107, "E")]
    assert {r.cause: r.n_files for r in spark.read.parquet(f"{out}/files_out").collect()} == {
        "superseded": 1, "unlabelled": 1, "misnamed": 1, "not_jpeg": 1, "truncated": 1, "empty": 1, "undecodable": 1,
    }
