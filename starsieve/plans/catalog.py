"""Catalogue jobs: each takes a session and the folder holding the Parquet tables.

These bind the operators to the stored catalogue (``photo_catalog.parquet``) and return DataFrames.
Reports that belong to a job are stored in a folder of their own under the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.functions.columns import MAGNITUDES, SENTINEL, any_null, any_sentinel, encode_class, is_known_class
from starsieve.operators import cleaning, features, profiling
from starsieve.session import fresh_dir, table_path
from starsieve.sources.catalog import TECHNICAL_COLUMNS, read_catalog, read_catalog_raw

# Columns the correlation and target studies use after cleaning, in display order.
CLEAN_COLUMNS = ["alpha", "delta", "u", "g", "r", "i", "z", "class_code", "redshift"]


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a table into a new folder under the shared work folder and read it back."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_catalog(spark, table_path(root, "photo_catalog"))


def catalog_as_stored(spark: SparkSession, root: str) -> DataFrame:
    return read_catalog_raw(spark, table_path(root, "photo_catalog"))


def cleaned_encoded(spark: SparkSession, root: str) -> DataFrame:
    """All delivered rows without sentinel rows, with the class encoded."""
    return features.encode_classes(cleaning.drop_sentinel_rows(catalog(spark, root)))


# --- scans, projections, filters -------------------------------------------------------------


def typed_read(spark: SparkSession, root: str) -> DataFrame:
    """Every catalogue row, declared schema, NaN as null."""
    return catalog(spark, root)


def filtered_rows(spark: SparkSession, root: str, conditions=cleaning.DEFAULT_CONDITIONS) -> DataFrame:
    """Rows passing every condition (default: u, g and z above -100), as delivered.

    The plain comparisons are repeated on the stored columns, where Parquet can skip row groups by
    their statistics; a stored NaN passes them, as it compares above every number.
    """
    raw = catalog_as_stored(spark, root)
    plain = {">": lambda c, v: c > v, "<": lambda c, v: c < v, "==": lambda c, v: c == v}
    for column, op, value in conditions:
        if op in plain:
            raw = raw.where(plain[op](F.col(column), F.lit(value)))
    return cleaning.filter_rows(raw, conditions)


def sentinel_free_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows without the -9999 sentinel in u, g or z, as delivered; stores the numbers removed and left."""
    store(sentinel_removal_report(spark, root), "sentinel_report")
    return cleaning.drop_sentinel_rows(catalog_as_stored(spark, root))


def sentinel_removal_report(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.sentinel_report(catalog_as_stored(spark, root))


def without_technical_columns(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue without its nine ID and technical columns; stores which were dropped and which are left."""
    raw = catalog_as_stored(spark, root)
    store(spark.createDataFrame([cleaning.drop_columns_report(raw)], "dropped array<string>, left array<string>"), "column_report")
    return cleaning.drop_columns(raw)


def numeric_projection(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.select_numeric(catalog(spark, root))


def preview(spark: SparkSession, root: str, offset: int = 0, n: int = 5) -> DataFrame:
    """Rows offset+1 .. offset+n in (loaded_at, obj_ID) order."""
    return cleaning.preview_rows(catalog_as_stored(spark, root), ["loaded_at", "obj_ID"], offset, n)


# --- profiles ----------------------------------------------------------------------------------


def overview(spark: SparkSession, root: str) -> DataFrame:
    return profiling.table_overview(catalog_as_stored(spark, root))


def overview_before_after(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column for the raw table and after sentinel and column cleaning."""
    raw = catalog_as_stored(spark, root)
    clean = cleaning.drop_columns(cleaning.drop_sentinel_rows(raw), TECHNICAL_COLUMNS)
    return profiling.missing_profile(raw, "raw").unionByName(profiling.missing_profile(clean, "clean"))


def missing_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.null_counts(catalog_as_stored(spark, root))


def exact_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.distinct_counts(catalog_as_stored(spark, root))


def approx_distinct_counts(spark: SparkSession, root: str, rsd: float = 0.05) -> DataFrame:
    return profiling.distinct_counts_approx(catalog_as_stored(spark, root), rsd)


def numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    return profiling.describe_numeric(catalog(spark, root))


def skewness(spark: SparkSession, root: str) -> DataFrame:
    return profiling.column_skewness(catalog(spark, root))


def sentinels(spark: SparkSession, root: str, cols=("u", "g", "z"), sentinel: float = SENTINEL) -> DataFrame:
    return profiling.sentinel_counts(catalog(spark, root), cols, sentinel)


def ranges_and_modes(spark: SparkSession, root: str) -> DataFrame:
    return profiling.range_and_mode(catalog(spark, root))


def redshift_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.target_profile(catalog(spark, root), "redshift")


def star_sign_profile(spark: SparkSession, root: str, class_value: str = "STAR") -> DataFrame:
    return profiling.subgroup_sign_profile(catalog(spark, root), class_value)


def sign_profile_by_class(spark: SparkSession, root: str) -> DataFrame:
    return profiling.sign_profile(catalog(spark, root), "class", "redshift")


def class_frequencies(spark: SparkSession, root: str, column: str = "class") -> DataFrame:
    return profiling.value_counts(catalog(spark, root), column)


def numeric_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return profiling.value_counts_all_columns(catalog(spark, root))


def zero_redshift_class_mix(spark: SparkSession, root: str) -> DataFrame:
    cat = catalog(spark, root)
    return profiling.conditional_value_counts(cat, F.col("redshift") == 0, "class")


def histograms(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    return profiling.histogram(catalog(spark, root), None, bins)


def magnitude_histograms(spark: SparkSession, root: str, bins: int = 50, floor: float = -100.0) -> DataFrame:
    return profiling.histogram(catalog(spark, root), list(MAGNITUDES), bins, floor)


def box_summary(spark: SparkSession, root: str) -> DataFrame:
    return profiling.box_stats(catalog(spark, root))


def known_class_redshift(spark: SparkSession, root: str) -> DataFrame:
    """(class_name, value): redshift of sentinel-free rows of the three known classes."""
    clean = cleaning.drop_sentinel_rows(catalog(spark, root))
    return clean.where(is_known_class("class") & F.col("redshift").isNotNull()).select(
        F.col("class").alias("class_name"), F.col("redshift").alias("value")
    )


def box_summary_by_class(spark: SparkSession, root: str) -> DataFrame:
    return profiling.box_stats_long(known_class_redshift(spark, root), "class_name")


def redshift_density_by_class(spark: SparkSession, root: str, points: int = 100) -> DataFrame:
    return profiling.kernel_density(known_class_redshift(spark, root), "class_name", points)


def correlations(spark: SparkSession, root: str) -> DataFrame:
    return profiling.correlation_matrix(cleaned_encoded(spark, root), CLEAN_COLUMNS)


def redshift_correlations(spark: SparkSession, root: str) -> DataFrame:
    return profiling.target_correlations(cleaned_encoded(spark, root), CLEAN_COLUMNS, "redshift")


def magnitude_redshift_density(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    clean = cleaning.drop_sentinel_rows(catalog(spark, root))
    return profiling.joint_bins(clean, list(MAGNITUDES), "redshift", bins)


def quartiles_approx(spark: SparkSession, root: str, rank_error: float = 0.001) -> DataFrame:
    return profiling.approx_quantiles(catalog(spark, root), None, profiling.QUARTILES, rank_error)


def median_redshift_by_class_approx(spark: SparkSession, root: str, rank_error: float = 0.001) -> DataFrame:
    return profiling.approx_median_by_group(catalog(spark, root), "class", "redshift", rank_error)


def quantiles_exact(spark: SparkSession, root: str) -> DataFrame:
    """Seven exact quantiles of every numeric column, however many distinct values it has."""
    return profiling.quantiles(catalog(spark, root))


# --- encoding, features, split, scaling -----------------------------------------------------------


def encoded_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class codes of every row; stores the mapping and the counts of each text and code."""
    cat = catalog_as_stored(spark, root)
    store(features.mapping_table(spark), "class_mapping")
    store(features.encoding_report(cat), "encoding_report")
    return cat.select("obj_ID", "loaded_at", F.col("class").alias("class_text"), encode_class("class").alias("class_code"))


def decoded_classes(spark: SparkSession, root: str) -> DataFrame:
    enc = encoded_classes(spark, root)
    return features.decode_classes(enc).select("obj_ID", "loaded_at", "class_code", "class_name")


def feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Features and target of every kept object; stores the features' names in their order."""
    store(spark.createDataFrame(list(enumerate(features.FEATURES)), "position int, feature string"), "feature_names")
    return features.features_and_target(features.stored_objects(catalog(spark, root)))


def splits(spark: SparkSession, root: str, share: float = 0.2, seed: int = 42) -> DataFrame:
    """The split of every kept object; stores the size and share of each part."""
    found = store(features.train_test_split(features.stored_objects(catalog(spark, root)), share, seed), "splits")
    store(features.split_report(found), "split_report")
    return found


def fitted_scaler(spark: SparkSession, root: str) -> DataFrame:
    """Mean and spread of each feature on the training rows, stored for later use."""
    return store(features.prepare(catalog(spark, root)).scaler.table, "scaler")


def scaled_rows(spark: SparkSession, root: str) -> DataFrame:
    return features.prepare(catalog(spark, root)).scaled


def scaling_summary(spark: SparkSession, root: str) -> DataFrame:
    p = features.prepare(catalog(spark, root))
    train_raw = p.labelled.where(F.col("split") == "train")
    train_scaled = p.scaled.where(F.col("split") == "train")
    return features.scaling_report(train_raw, train_scaled)


# --- deliveries and quality -----------------------------------------------------------------------


def redshift_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Objects whose redshift or class differs between their first and latest delivery."""
    cat = catalog(spark, root)
    row = F.struct("redshift", "class")
    per = cat.groupBy("obj_ID").agg(
        F.count_distinct("loaded_at").alias("n_versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("latest_loaded_at"),
        F.min_by(row, F.col("loaded_at")).alias("_first"),
        F.max_by(row, F.col("loaded_at")).alias("_latest"),
    )
    changed = ~F.col("_first.redshift").eqNullSafe(F.col("_latest.redshift")) | ~F.col("_first.class").eqNullSafe(F.col("_latest.class"))
    return per.where((F.col("n_versions") >= 2) & changed).select(
        "obj_ID",
        F.col("n_versions").cast("bigint"),
        "first_loaded_at",
        "latest_loaded_at",
        F.col("_first.redshift").alias("first_redshift"),
        F.col("_latest.redshift").alias("latest_redshift"),
        F.col("_first.class").alias("first_class"),
        F.col("_latest.class").alias("latest_class"),
    )


def redshift_by_class(spark: SparkSession, root: str) -> DataFrame:
    cur = cleaning.current_rows(catalog(spark, root)).where(is_known_class("class"))
    prof = profiling.grouped_profile(cur, "class", "redshift")
    return prof.select(
        F.col("_g").alias("class_name"), F.col("n").cast("bigint"), "min", "max", "mean", "median", "std", "mode",
        F.col("n_zero").cast("bigint"), F.col("n_negative").cast("bigint"), F.col("n_positive").cast("bigint"),
    )


def magnitudes_by_class(spark: SparkSession, root: str) -> DataFrame:
    cur = cleaning.drop_sentinel_rows(cleaning.current_rows(catalog(spark, root))).where(is_known_class("class"))
    long = cur.select(F.col("class").alias("class_name"), *MAGNITUDES).unpivot(["class_name"], list(MAGNITUDES), "column_name", "value")
    long = long.where(F.col("value").isNotNull())
    v = F.col("value")
    moments = long.groupBy("class_name", "column_name").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max")
    )
    q = profiling.exact_quantiles(long, ["class_name", "column_name"], profiling.QUARTILES)
    return moments.join(q, ["class_name", "column_name"]).select(
        "class_name", "column_name", F.col("n").cast("bigint"), "mean", "std", "min",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max",
    )


def run_quality(spark: SparkSession, root: str) -> DataFrame:
    cat = catalog(spark, root)
    r_ok = F.when(F.col("r").isNotNull() & (F.col("r") != F.lit(SENTINEL)), F.col("r"))
    per = cat.groupBy("run_ID").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("obj_ID").alias("n_objects"),
        F.count_if(any_sentinel(["u", "g", "z"])).alias("n_sentinel"),
        F.count_if(any_null(list(MAGNITUDES))).alias("n_missing_magnitude"),
        F.avg(r_ok).alias("mean_r"),
    )
    total = cat.agg(F.count(F.lit(1)).alias("_total"))
    # total holds exactly one row.
    return per.crossJoin(F.broadcast(total)).select(
        "run_ID", "n_rows", (F.col("n_rows") / F.col("_total")).alias("row_share"),
        F.col("n_objects").cast("bigint"), "n_sentinel", "n_missing_magnitude", "mean_r",
    )


def quarantined_rows(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.quarantine(catalog(spark, root))


def batch_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per load batch: rows, repeats, re-deliveries, sentinels, missing magnitudes, bad classes."""
    cat = catalog(spark, root)
    per = cat.groupBy("loaded_at").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("obj_ID").alias("n_objects"),
        F.count_if(any_sentinel(["u", "g", "z"])).alias("n_sentinel"),
        F.count_if(any_null(list(MAGNITUDES))).alias("n_missing_magnitude"),
        F.count_if(~is_known_class("class")).alias("n_bad_class"),
    )
    first = cat.groupBy("obj_ID").agg(F.min("loaded_at").alias("_first"))
    redelivered = (
        cat.select("obj_ID", "loaded_at").distinct()
        .join(first, "obj_ID")
        .where(F.col("loaded_at") > F.col("_first"))
        .groupBy("loaded_at")
        .agg(F.count(F.lit(1)).alias("n_redelivered"))
    )
    return per.join(redelivered, "loaded_at", "left").select(
        "loaded_at", "n_rows", F.col("n_objects").cast("bigint"), (F.col("n_rows") - F.col("n_objects")).alias("n_repeats"),
        F.coalesce("n_redelivered", F.lit(0)).cast("bigint").alias("n_redelivered"),
        "n_sentinel", "n_missing_magnitude", "n_bad_class",
    )
