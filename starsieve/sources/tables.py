"""Readers for the image file listing, the file-name mapping and the morphology labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starsieve.sources.catalog import read_with_schema

# File-listing layout of the cutout folder (the layout of Spark's binaryFile source).
IMAGE_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

ASSET_MAP_SCHEMA = T.StructType(
    [T.StructField("objid", T.LongType()), T.StructField("sample", T.StringType()), T.StructField("asset_id", T.LongType())]
)

LABELS_SCHEMA = T.StructType(
    [
        T.StructField("dr7objid", T.LongType()),
        T.StructField("ra", T.DoubleType()),
        T.StructField("dec", T.DoubleType()),
        T.StructField("rastring", T.StringType()),
        T.StructField("decstring", T.StringType()),
        T.StructField("sample", T.StringType()),
        T.StructField("gz2_class", T.StringType()),
        T.StructField("total_classifications", T.IntegerType()),
        T.StructField("total_votes", T.IntegerType()),
        T.StructField("smooth_frac", T.DoubleType()),
        T.StructField("features_frac", T.DoubleType()),
        T.StructField("artifact_frac", T.DoubleType()),
    ]
)


def read_image_files(spark: SparkSession, path: str) -> DataFrame:
    """A stored file listing (path, modificationTime, length, content)."""
    return read_with_schema(spark, path, IMAGE_FILES_SCHEMA)


def read_image_folder(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """List a folder of image files with Spark's binaryFile source, in the same layout."""
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(folder)


def read_asset_map(spark: SparkSession, path: str) -> DataFrame:
    return read_with_schema(spark, path, ASSET_MAP_SCHEMA)


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    return read_with_schema(spark, path, LABELS_SCHEMA)
