"""Morphology labels and the image-to-label mapping: tag lists, families, joins and audits.

A morphology family is the first character of the volunteer tag as stored (E smooth, S features
or disk, A star or artifact); case and spaces are kept, so dirty tags show up as their own family.
Images reach labels through two equi-joins: file stem = asset_id, then objid = dr7objid.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starsieve.functions.columns import asset_id_from_path, first_char
from starsieve.functions.ranking import with_global_position
from starsieve.operators.features import with_split
from starsieve.session import work_dir

# Morphology families a classifier learns: smooth, features or disk, star or artifact.
FAMILIES = ("E", "S", "A")


def distinct_labels(labels: DataFrame, column: str = "gz2_class", key: str = "dr7objid") -> DataFrame:
    """Distinct tags with their first object, first-seen position, row count and the tag count."""
    per = labels.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("label")).agg(
        F.min(key).alias("first_objid"), F.count(F.lit(1)).alias("n_rows")
    )
    ranked = with_global_position(per, ["first_objid", "label"], "order_pos")
    total = per.agg(F.count(F.lit(1)).alias("n_labels"))
    # total holds exactly one row.
    return ranked.crossJoin(F.broadcast(total)).select(
        "label", "first_objid", F.col("order_pos").cast("int"), F.col("n_rows").cast("bigint"), F.col("n_labels").cast("bigint")
    )


def label_families(labels: DataFrame, column: str = "gz2_class") -> DataFrame:
    """Per family: number and sorted list of distinct tags, and rows carrying them."""
    per_tag = labels.where(F.length(column) > 0).groupBy(F.col(column).alias("tag")).agg(F.count(F.lit(1)).alias("_rows"))
    return per_tag.groupBy(first_char("tag").alias("family")).agg(
        F.count(F.lit(1)).alias("n_labels"),
        F.sort_array(F.collect_list("tag")).alias("labels"),
        F.sum("_rows").cast("bigint").alias("n_rows"),
    )


def unique_labels(labels: DataFrame) -> DataFrame:
    """One row per labelled object (rows equal in dr7objid are copies)."""
    return labels.dropDuplicates(["dr7objid"])


def unique_mapping(mapping: DataFrame) -> DataFrame:
    """One row per mapping line (rows equal in asset_id are copies)."""
    return mapping.dropDuplicates(["asset_id"])


def counted_files(files: DataFrame) -> DataFrame:
    """Well-named cutout files: (path, asset_id)."""
    return files.select("path", asset_id_from_path("path").alias("asset_id")).where(F.col("asset_id").isNotNull())


def attach_labels(files: DataFrame, mapping: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled image index: asset_id, path, objid, sample, gz2_class, family (inner joins)."""
    m = unique_mapping(mapping).select("asset_id", "objid", "sample")
    lab = unique_labels(labels).select(F.col("dr7objid").alias("objid"), "gz2_class")
    return (
        counted_files(files)
        .join(m, "asset_id")
        .join(lab, "objid")
        .select("asset_id", "path", "objid", "sample", "gz2_class", first_char("gz2_class").alias("family"))
    )


def tagged_assets(mapping: DataFrame, labels: DataFrame) -> DataFrame:
    """(asset_id, objid, family) of the assets whose object has a non-empty tag."""
    tags = unique_labels(labels).where(F.length("gz2_class") > 0).select(F.col("dr7objid").alias("objid"), first_char("gz2_class").alias("family"))
    return unique_mapping(mapping).select("asset_id", "objid").join(tags, "objid").select("asset_id", "objid", "family")


def split_by_galaxy(files: DataFrame, share: float = 0.2, seed: int = 42) -> DataFrame:
    """Add split and weight to labelled files (objid, family, ...), a stored table.

    Of each family's galaxies, exactly the share, rounded up, is test, with all of their files; which ones
    depends only on the galaxies and the seed. Training files have a weight that gives every family the same
    sum and a mean of 1; test files have none. Each family takes one pass: they should be few.
    """
    work_dir(files.sparkSession)
    galaxies = files.select("objid", "family").distinct().checkpoint()
    families = [r.family for r in galaxies.select("family").distinct().orderBy("family").collect()]
    parts = [with_split(galaxies.where(F.col("family") == name), share, seed, "objid").select("objid", "split") for name in families]
    split = files.join(reduce(DataFrame.unionAll, parts), "objid") if parts else files.withColumn("split", F.lit(None).cast("string"))
    sizes = split.where("split = 'train'").groupBy("family").agg(F.count(F.lit(1)).alias("_n"))
    every = Window.partitionBy(F.lit(1))
    weights = sizes.select("family", F.lit("train").alias("split"), (F.sum("_n").over(every) / F.count("_n").over(every) / F.col("_n")).alias("weight"))
    # One row per family.
    return split.join(F.broadcast(weights), ["family", "split"], "left")


def join_audit(files: DataFrame, mapping: DataFrame, labels: DataFrame) -> DataFrame:
    """What the image-to-label join drops, in one row of counts."""
    f = counted_files(files)
    m = unique_mapping(mapping).select("asset_id", "objid")
    lab = unique_labels(labels).select(F.col("dr7objid").alias("objid"), F.lit(True).alias("_labelled"))
    fm = f.join(m, "asset_id", "left").join(lab, "objid", "left")
    image_counts = fm.agg(
        F.count(F.lit(1)).alias("n_image_files"),
        F.count_if(F.col("_labelled").isNotNull()).alias("n_matched"),
        F.count_if(F.col("objid").isNull()).alias("n_images_unmapped"),
        F.count_if(F.col("objid").isNotNull() & F.col("_labelled").isNull()).alias("n_mapped_unlabelled"),
    )
    map_without = m.join(f.select("asset_id"), "asset_id", "left_anti").agg(F.count(F.lit(1)).alias("n_map_rows_without_image"))
    reached = fm.where(F.col("_labelled").isNotNull()).select("objid").distinct()
    labels_without = lab.join(reached, "objid", "left_anti").agg(F.count(F.lit(1)).alias("n_labels_without_image"))
    # Each side is a single-row aggregate.
    return image_counts.crossJoin(map_without).crossJoin(labels_without).select(
        *[F.col(c).cast("bigint") for c in [
            "n_image_files", "n_matched", "n_images_unmapped", "n_mapped_unlabelled", "n_map_rows_without_image", "n_labels_without_image"
        ]]
    )


def asset_map_audit(mapping: DataFrame) -> DataFrame:
    """Per sample: rows, repeats, assets, objects, and objects owning several assets overall."""
    per_sample = mapping.groupBy("sample").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("asset_id").alias("n_assets"),
        F.count_distinct("objid").alias("n_objects"),
    )
    distinct_rows = mapping.distinct().groupBy("sample").agg(F.count(F.lit(1)).alias("_distinct"))
    multi = mapping.select("objid", "asset_id").distinct().groupBy("objid").agg(F.count(F.lit(1)).alias("_assets")).where(F.col("_assets") > 1)
    multi_per_sample = (
        mapping.select("sample", "objid").distinct().join(multi.select("objid"), "objid").groupBy("sample").agg(F.count(F.lit(1)).alias("_multi"))
    )
    return (
        per_sample.join(distinct_rows, "sample")
        .join(multi_per_sample, "sample", "left")
        .select(
            "sample",
            F.col("n_rows").cast("bigint"),
            (F.col("n_rows") - F.col("_distinct")).cast("bigint").alias("n_repeats"),
            F.col("n_assets").cast("bigint"),
            F.col("n_objects").cast("bigint"),
            F.coalesce("_multi", F.lit(0)).cast("bigint").alias("n_multi_asset_objects"),
        )
    )


def family_balance(files: DataFrame, mapping: DataFrame, labels: DataFrame) -> DataFrame:
    """Per family: distinct tags, labelled objects and their share, and labelled image files."""
    lab = unique_labels(labels).where(F.length("gz2_class") > 0).select("dr7objid", "gz2_class", first_char("gz2_class").alias("family"))
    per_family = lab.groupBy("family").agg(F.count_distinct("gz2_class").alias("n_labels"), F.count(F.lit(1)).alias("n_objects"))
    total = lab.agg(F.count(F.lit(1)).alias("_total"))
    images = (
        counted_files(files)
        .join(unique_mapping(mapping).select("asset_id", "objid"), "asset_id")
        .join(lab.select(F.col("dr7objid").alias("objid"), "family"), "objid")
        .groupBy("family")
        .agg(F.count(F.lit(1)).alias("n_images"))
    )
    # total holds exactly one row.
    return (
        per_family.crossJoin(F.broadcast(total))
        .join(images, "family", "left")
        .select(
            "family",
            F.col("n_labels").cast("bigint"),
            F.col("n_objects").cast("bigint"),
            (F.col("n_objects") / F.col("_total")).alias("object_share"),
            F.coalesce("n_images", F.lit(0)).cast("bigint").alias("n_images"),
        )
    )


def vote_profile(labels: DataFrame) -> DataFrame:
    """Per family: objects, mean vote shares, mean classifications and votes per classification."""
    lab = unique_labels(labels).where(F.length("gz2_class") > 0)
    return lab.groupBy(first_char("gz2_class").alias("family")).agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.avg("smooth_frac").alias("mean_smooth"),
        F.avg("features_frac").alias("mean_features"),
        F.avg("artifact_frac").alias("mean_artifact"),
        F.avg("total_classifications").alias("mean_classifications"),
        (F.sum("total_votes") / F.sum("total_classifications")).alias("votes_per_classification"),
    )
