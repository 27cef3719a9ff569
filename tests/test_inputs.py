"""Odd input files, and positions over many values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starsieve.functions import png
from starsieve.functions.columns import asset_id_from_path
from starsieve.functions.ranking import with_global_position
from starsieve.plans import catalog
from starsieve.sources.catalog import CATALOG_COLUMNS, SchemaMismatch, read_catalog


def test_positions_are_gapless(spark):
    rows = spark.range(60_000).select(F.xxhash64("id").alias("x"))
    found = with_global_position(rows, ["x"]).orderBy("x").toPandas()
    assert found["position"].tolist() == list(range(1, 60_001))


def test_every_file_is_checked(spark, sf0001, tmp_path):
    rows = catalog.catalog_as_stored(spark, sf0001).limit(50)
    rows.coalesce(1).write.parquet(str(tmp_path / "all"))
    assert read_catalog(spark, str(tmp_path / "all")).count() == 50
    rows.drop("redshift").coalesce(1).write.mode("append").parquet(str(tmp_path / "all"))
    with pytest.raises(SchemaMismatch, match="redshift"):
        read_catalog(spark, str(tmp_path / "all"))


def test_csv_columns_follow_the_header(spark, sf0001, tmp_path):
    rows = catalog.catalog_as_stored(spark, sf0001).where("u > 0 and class = 'STAR'").limit(20)
    order = ["g", "u", *[c for c in CATALOG_COLUMNS if c not in ("u", "g", "loaded_at")]]
    rows.select(order).coalesce(1).write.option("header", True).csv(str(tmp_path / "csv"))
    found = read_catalog(spark, str(tmp_path / "csv"), "csv")
    assert found.columns == CATALOG_COLUMNS
    assert sorted(r["u"] for r in found.collect()) == sorted(r["u"] for r in rows.collect())


def test_long_file_numbers_have_no_asset(spark):
    paths = spark.createDataFrame([("file:/x/12.png",), ("file:/x/12345678901234567890.png",)], "path string")
    assert [r[0] for r in paths.select(asset_id_from_path("path")).collect()] == [12, None]


def test_palette_of_a_wrong_size_is_corrupt():
    import struct
    import zlib

    chunk = lambda kind, body: struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
    head = struct.pack(">IIBBBBB", 1, 1, 8, 3, 0, 0, 0)
    data = png.SIGNATURE + chunk(b"IHDR", head) + chunk(b"PLTE", b"ab") + chunk(b"IDAT", zlib.compress(b"\0\0")) + chunk(b"IEND", b"")
    assert png.probe(data)[0] == png.CORRUPT
