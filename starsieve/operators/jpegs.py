"""Labelled object crops out of a folder of JPEG files, decoded by Spark's image source."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsieve.functions import pixels
from starsieve.operators.images import CROP_SCHEMA, join_listed, map_files
from starsieve.operators.labels import tagged_assets
from starsieve.sources.tables import read_image_folder

MEANS = ["mean_red", "mean_green", "mean_blue"]
CROPS = T.StructType(
    [T.StructField("place", T.StringType()), CROP_SCHEMA["asset_id"], T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in MEANS]
    + CROP_SCHEMA.fields[1:]
)


def _place(origin: Column) -> Column:
    """The image source's address of a file, written as the binaryFile source writes it."""
    return F.regexp_replace(F.url_decode(F.replace(origin, F.lit("+"), F.lit("%2B"))), "^file:/+", "file:/")


def list_jpegs(spark: SparkSession, folder: str) -> DataFrame:
    """(place, modificationTime, asset_id, status) of every file; the bytes are only looked at in place.

    status: not_jpeg, truncated (no end mark), misnamed (not digits and '.jpg') or whole. Spark lists no
    empty files.
    """
    files = read_image_folder(spark, folder)
    digits = F.regexp_extract("path", r"(?:^|/)([0-9]+)\.jpg$", 1)
    status = (
        F.when(F.substring("content", 1, 2) != F.lit(b"\xff\xd8"), "not_jpeg")
        .when(F.expr("substring(content, -2, 2)") != F.lit(b"\xff\xd9"), "truncated")
        .when(digits.try_cast("bigint").isNull(), "misnamed")
        .otherwise("whole")
    )
    return files.select(F.col("path").alias("place"), "modificationTime", digits.try_cast("bigint").alias("asset_id"), status.alias("status"))


def count_empty(spark: SparkSession, folder: str, listed: int) -> int:
    """Files of the folder that Spark's sources pass over: those without a byte, and hidden ones."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getFileCount() - listed


def _crop(row: dict) -> list[dict]:
    shape = row["height"], row["width"], row["nChannels"]
    img = np.frombuffer(row["data"], dtype=np.uint8).reshape(shape)
    if shape[2] > 1:
        img = img[:, :, 2::-1]  # the image source stores blue first
    seg, rgb = pixels.segment(img), pixels.as_rgb(img).astype(np.uint8)
    r0, r1, c0, c1 = seg["window"]
    means = dict(zip(MEANS, rgb.reshape(-1, 3).mean(axis=0).tolist()))
    window = {"row_start": r0, "row_end": r1, "col_start": c0, "col_end": c1, "data": rgb[r0:r1, c0:c1].tobytes()}
    return [{"height": shape[0], "width": shape[1], "has_object": seg["largest"] is not None} | means | window]


def crop_files(spark: SparkSession, folder: str, wanted: DataFrame) -> DataFrame:
    """The object crop of every wanted file (a stored table of place and asset_id) that decodes."""
    images = spark.read.format("image").option("dropInvalid", True).option("recursiveFileLookup", "true").load(folder)
    found = images.select(_place(F.col("image.origin")).alias("place"), "image.height", "image.width", "image.nChannels", "image.data")
    return map_files(join_listed(found, wanted.select("place", "asset_id"), "place", "inner"), _crop, CROPS, ("place", "asset_id"))


def labelled(listing: DataFrame, mapping: DataFrame, labels: DataFrame) -> DataFrame:
    """Whole files with objid and family; both are null for a file without a non-empty tag."""
    return listing.where("status = 'whole'").join(tagged_assets(mapping, labels), "asset_id", "left")
