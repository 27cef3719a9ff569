"""Streaming jobs over the stored tables: each takes a session and the data folder.

The stored Parquet table is read as a file stream; the result is stated once every file has been
processed. Checkpoints and outputs go to a fresh folder under the shared work folder unless one
is given, so a rerun with the same folder resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsieve.operators import labels
from starsieve.plans.images import asset_map, morphology_labels
from starsieve.session import fresh_dir, table_path
from starsieve.streaming import ingest, morphology, scoring


def catalog_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return ingest.catalog_ingest(spark, table_path(root, "photo_catalog"), out or fresh_dir(spark, "catalog_ingest"))


def hourly_load_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return ingest.hourly_counts(spark, table_path(root, "photo_catalog"), out or fresh_dir(spark, "hourly_counts"))


def image_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return ingest.image_index(spark, table_path(root, "image_files"), out or fresh_dir(spark, "image_index"))


def intensity_totals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return ingest.intensity_totals(spark, table_path(root, "image_files"), out or fresh_dir(spark, "intensity_totals"))


def photo_z_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Redshift predictions for objects first delivered in the later half, by a model of the earlier half."""
    return scoring.train_and_score(spark, table_path(root, "photo_catalog"), out or fresh_dir(spark, "photo_z_scores"))


def morphology_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Families of galaxy images first delivered in the later half, by a classifier of the earlier half."""
    families = labels.tagged_assets(asset_map(spark, root), morphology_labels(spark, root))
    return morphology.train_and_score(spark, table_path(root, "image_files"), families, out or fresh_dir(spark, "morphology_scores"))
