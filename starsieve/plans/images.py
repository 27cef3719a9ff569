"""Image and label jobs: each takes a session and the folder holding the Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.functions.quantiles import exact_quantiles
from starsieve.operators import images, labels
from starsieve.plans.catalog import store
from starsieve.session import table_path
from starsieve.sources.tables import read_asset_map, read_image_files, read_labels


def image_files(spark: SparkSession, root: str) -> DataFrame:
    return read_image_files(spark, table_path(root, "image_files"))


def asset_map(spark: SparkSession, root: str) -> DataFrame:
    return read_asset_map(spark, table_path(root, "asset_map"))


def morphology_labels(spark: SparkSession, root: str) -> DataFrame:
    return read_labels(spark, table_path(root, "morphology_labels"))


# --- file audits and decoding -----------------------------------------------------------------


def file_audit(spark: SparkSession, root: str) -> DataFrame:
    return images.file_audit(image_files(spark, root))


def decoded(spark: SparkSession, root: str) -> DataFrame:
    """The pixels of every used image; stores how many files are left out, by cause."""
    store(skipped(spark, root), "files_left_out")
    return images.decode_images(image_files(spark, root))


def skipped(spark: SparkSession, root: str) -> DataFrame:
    return images.skipped_files(image_files(spark, root))


def shape_audit(spark: SparkSession, root: str) -> DataFrame:
    return images.shape_audit(image_files(spark, root))


def gray_planes(spark: SparkSession, root: str) -> DataFrame:
    return images.grayscale(image_files(spark, root))


def intensity_histograms(spark: SparkSession, root: str) -> DataFrame:
    return images.intensity_histogram(image_files(spark, root))


def intensity_stats(spark: SparkSession, root: str, formula: str = "swapped") -> DataFrame:
    return images.global_intensity(image_files(spark, root), formula)


def gallery(spark: SparkSession, root: str, offset: int = 0, n: int = 15) -> DataFrame:
    return images.preview(image_files(spark, root), offset, n)


# --- segmentation -------------------------------------------------------------------------------


def analysis(spark: SparkSession, root: str) -> DataFrame:
    return images.analyse(image_files(spark, root))


def thresholds(spark: SparkSession, root: str) -> DataFrame:
    return images.otsu(analysis(spark, root))


def bright_regions(spark: SparkSession, root: str) -> DataFrame:
    return images.regions(analysis(spark, root))


def main_objects(spark: SparkSession, root: str) -> DataFrame:
    return images.largest_region(analysis(spark, root))


def object_summaries(spark: SparkSession, root: str) -> DataFrame:
    return images.object_summary(analysis(spark, root))


def masked_images(spark: SparkSession, root: str) -> DataFrame:
    return images.mask_background(image_files(spark, root))


def cropped_images(spark: SparkSession, root: str) -> DataFrame:
    return images.crop_to_object(image_files(spark, root))


# --- labels -------------------------------------------------------------------------------------


def tags(spark: SparkSession, root: str) -> DataFrame:
    return labels.distinct_labels(morphology_labels(spark, root))


def tag_families(spark: SparkSession, root: str) -> DataFrame:
    return labels.label_families(morphology_labels(spark, root))


def join_audit(spark: SparkSession, root: str) -> DataFrame:
    return labels.join_audit(image_files(spark, root), asset_map(spark, root), morphology_labels(spark, root))


def mapping_audit(spark: SparkSession, root: str) -> DataFrame:
    return labels.asset_map_audit(asset_map(spark, root))


def family_balance(spark: SparkSession, root: str) -> DataFrame:
    return labels.family_balance(image_files(spark, root), asset_map(spark, root), morphology_labels(spark, root))


def vote_profile(spark: SparkSession, root: str) -> DataFrame:
    return labels.vote_profile(morphology_labels(spark, root))


def labelled_index(spark: SparkSession, root: str) -> DataFrame:
    return labels.attach_labels(image_files(spark, root), asset_map(spark, root), morphology_labels(spark, root))


def labelled_families(spark: SparkSession, root: str) -> DataFrame:
    """(asset_id, family) of labelled images with a non-empty tag."""
    idx = labelled_index(spark, root)
    return idx.where(F.col("family").isNotNull()).select("asset_id", "family").distinct()


def family_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Pooled gray intensity per morphology family over labelled images."""
    files = image_files(spark, root)
    moments = images.intensity_moments(files, "swapped").join(labelled_families(spark, root), "asset_id")
    return images.pooled_moments(moments, ["family"]).select("family", "n_images", "n_pixels", "mean", "std", "mean_image_mean")


def family_object_size(spark: SparkSession, root: str) -> DataFrame:
    """Largest-region area per morphology family over labelled images."""
    a = analysis(spark, root).join(labelled_families(spark, root), "asset_id")
    area = F.col("largest.area")
    counts = a.groupBy("family").agg(
        F.count(F.lit(1)).alias("n_images"),
        F.count_if(F.col("largest").isNull()).alias("n_without_object"),
        F.avg(area).alias("mean_area"),
    )
    # Stored, as quantiles read their values more than once.
    areas = store(a.where(F.col("largest").isNotNull()).select("family", area.cast("double").alias("value")), "object_areas")
    med = exact_quantiles(areas, ["family"], [0.5]).select("family", F.col("q")[0].alias("median_area"))
    return counts.join(med, "family", "left")
