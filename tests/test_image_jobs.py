"""Image jobs on small file listings built by the test, with odd files."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest

from starsieve.functions import png
from starsieve.operators import images
from starsieve.sources.tables import IMAGE_FILES_SCHEMA


def _object_image(h=12, w=12, box=(3, 8, 4, 9)):
    img = np.full((h, w, 3), 5, dtype=np.uint8)
    r0, r1, c0, c1 = box
    img[r0:r1, c0:c1] = (200, 120, 60)
    return img


@pytest.fixture(scope="module")
def files(spark):
    good = png.encode(_object_image())
    gray = png.encode(np.full((6, 8), 77, dtype=np.uint8))
    blank = png.encode(np.zeros((5, 5, 3), dtype=np.uint8))
    t0, t1 = datetime(2026, 2, 1), datetime(2026, 3, 1)
    rows = [
        ("file:/c/1.png", t0, good),
        ("file:/c/2.png", t0, gray),
        ("file:/c/3.png", t0, blank),
        ("file:/c/4.png", t0, b""),
        # Made-up error page and truncated file, for the test.
        ("file:/c/5.png", t0, b"<html>error</html>"),
        ("file:/c/6.png", t0, good[:30]),
        ("file:/c/1_copy.png", t0, good),
        ("file:/c/7.png", t0, good),
        ("file:/c/notes.txt", t0, b"made-up note"),
        ("file:/d/2.png", t1, good),
    ]
    return spark.createDataFrame([(p, t, len(c), c) for p, t, c in rows], IMAGE_FILES_SCHEMA)


def test_file_audit_statuses(files):
    got = {r.status: r.n_files for r in images.file_audit(files).collect()}
    assert got == {"ok": 3, "duplicate": 2, "empty": 1, "not_png": 2, "corrupt": 1, "misnamed": 1}


def test_decode_keeps_latest_file_per_asset(files):
    rows = {r.asset_id: r for r in images.decode_images(files).collect()}
    assert sorted(rows) == [1, 2, 3, 7]
    assert rows[2].path == "file:/d/2.png" and rows[2].n_channels == 3
    img = np.frombuffer(rows[1].data, dtype=np.uint8).reshape(rows[1].height, rows[1].width, 3)
    assert np.array_equal(img, _object_image())


def test_crop_and_blank_pass_through(files):
    rows = {r.asset_id: r for r in images.crop_to_object(files).collect()}
    assert rows[3].has_object is False and (rows[3].row_end, rows[3].col_end) == (5, 5)
    r = rows[1]
    assert r.has_object is True
    assert (r.row_start, r.row_end, r.col_start, r.col_end) == (2, 8, 3, 9)
    assert len(r.data) == (r.row_end - r.row_start) * (r.col_end - r.col_start) * 3


def test_regions_and_mask(files):
    analysis = images.analyse(files)
    regions = {r.asset_id: r for r in images.largest_region(analysis).collect()}
    assert regions[1].area == 25 and (regions[1].min_row, regions[1].max_row) == (3, 8)
    masked = {r.asset_id: r for r in images.mask_background(files).collect()}
    assert masked[1].kept_pixels == 25
    assert masked[3].kept_pixels == 0


def test_global_intensity_weights_pixels(files):
    row = images.global_intensity(files).first()
    assert row.n_images == 4 and row.n_pixels == 144 * 2 + 25 + 144
    assert row.std >= 0


def test_intensity_histogram_sums_to_pixels(files):
    hist = images.intensity_histogram(files)
    sums = {r.asset_id: r.total for r in hist.groupBy("asset_id").agg({"n": "sum"}).withColumnRenamed("sum(n)", "total").collect()}
    assert sums[1] == 144 and sums[3] == 25
    assert hist.where("asset_id = 1").count() == 256


def test_image_bytes_stay_out_of_shuffles(spark, files):
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = images.decode_images(files)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert "Exchange hashpartitioning" not in plan
