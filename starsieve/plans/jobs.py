"""End-to-end jobs that write their outputs: prepared splits, current catalogue, image outputs.

Each job writes into an output folder (a fresh one under the shared work folder unless given)
and returns its main table read back from storage, so downstream work starts from written data
rather than from a long lineage. Reruns overwrite with identical output: every step is a pure
function of the inputs and the seed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starsieve.functions.columns import CLASS_MAPPING
from starsieve.operators import cleaning, features, images, jpegs, labels, matching, profiling
from starsieve.operators.labels import FAMILIES
from starsieve.plans.catalog import CLEAN_COLUMNS, catalog, catalog_as_stored
from starsieve.plans.images import asset_map, image_files, morphology_labels
from starsieve.session import finished_versions, fresh_dir, table_path
from starsieve.sources.catalog import CATALOG_COLUMNS, TECHNICAL_COLUMNS
from starsieve.sources.csv_files import read_csv_files
from starsieve.sources.tables import read_image_files


def write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a table (overwriting) and return it read back."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


# --- catalogue ----------------------------------------------------------------------------------


def prepare_splits(spark: SparkSession, root: str, out: str | None = None, share: float = 0.2, seed: int = 42) -> DataFrame:
    """Clean, encode, split 80/20 and standardise the catalogue; write every artefact.

    Written tables: sentinel_report, kept (raw kept rows with split), class_mapping, scaler
    (fitted on train only), split_report, scaled (partitioned by split).
    """
    out = out or fresh_dir(spark, "prepared")
    # Stored once: the report, the split, the scaler and the outputs all start from the latest rows.
    current = write(features.encode_classes(cleaning.current_rows(catalog(spark, root))).drop("loaded_at"), f"{out}/latest_objects")
    write(cleaning.sentinel_report(current), f"{out}/sentinel_report")
    kept = cleaning.drop_sentinel_rows(current)
    labelled = write(features.with_split(kept, share, seed).drop(*[c for c in TECHNICAL_COLUMNS if c != "obj_ID"]), f"{out}/kept", ["split"])
    write(features.mapping_table(spark), f"{out}/class_mapping")
    scaler = features.scaler_fit(labelled.where(F.col("split") == "train"))
    stored = write(scaler.table, f"{out}/scaler")
    scaler = features.scaler_stats_from_table(stored)
    write(features.split_report(labelled.select("split")), f"{out}/split_report")
    scaled = features.scaler_transform(labelled, scaler, ["obj_ID", "split", features.TARGET])
    back = write(scaled, f"{out}/scaled", ["split"])
    return back.select("obj_ID", "split", *features.FEATURES, features.TARGET)


# --- current catalogue by upsert ------------------------------------------------------------------

_STATE_COLUMNS = CATALOG_COLUMNS + ["n_deliveries", "first_loaded_at"]


def upsert_batches(spark: SparkSession, table: str, batches: DataFrame) -> DataFrame:
    """Merge whole catalogue load batches into the current table stored in a folder; returns the table.

    Every merge stores a new version: the list of all batches merged so far, and then one row per
    object. Batches of the last finished version are left out, so that merging one again changes
    nothing, and a run that broke off is repeated from there. Batches may come in any order and grouping.
    """
    done = finished_versions(spark, f"{table}/current")
    new = batches
    if done:
        merged = spark.read.parquet(f"{table}/batches/version={done[-1]}")
        # One short row per load batch.
        new = batches.join(F.broadcast(merged), "loaded_at", "left_anti").select(*batches.columns)
    arrived = new.select("loaded_at").distinct()
    if done and arrived.isEmpty():
        return spark.read.parquet(f"{table}/current/version={done[-1]}").select(*_STATE_COLUMNS)
    version = done[-1] + 1 if done else 0
    write(merged.unionAll(arrived) if done else arrived, f"{table}/batches/version={version}")
    found = cleaning.current_from_summaries(cleaning.delivery_summaries(new)).select(*_STATE_COLUMNS)
    if done:
        found = cleaning.newer_of(spark.read.parquet(f"{table}/current/version={done[-1]}").select(*_STATE_COLUMNS), found)
    return write(found, f"{table}/current/version={version}").select(*_STATE_COLUMNS)


def current_catalog(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Upsert every delivered batch into a current table (values as delivered, NaN kept)."""
    return upsert_batches(spark, table or fresh_dir(spark, "current_catalog"), catalog_as_stored(spark, root))


def scaler_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Standardisation statistics of the current cleaned catalogue after every load batch."""
    return features.update_scaler_history(catalog(spark, root), table or fresh_dir(spark, "scaler_history"))


# --- delivered CSV files --------------------------------------------------------------------------


def csv_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load delivered CSV files into one typed table; write it, and what was set aside with reasons."""
    out = out or fresh_dir(spark, "csv_catalog")
    found = read_csv_files(read_image_files(spark, table_path(root, "catalog_csv_files")))
    write(found.lines_aside, f"{out}/lines_aside")
    write(found.files_aside, f"{out}/files_aside")
    return write(found.rows, f"{out}/rows")


def _report(rows: DataFrame, report: str, item: Column, metrics: list[str]) -> DataFrame:
    """(report, item, metric, value) from a table with one row per item."""
    cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return rows.select(F.lit(report).alias("report"), item.alias("item"), F.inline(cells))


def raw_reports(rows: DataFrame) -> DataFrame:
    """Profile of catalogue rows as they came: every column, sentinels, the redshift, and that of stars."""
    name = F.col("column_name")
    target, stars = profiling.target_profile(rows), profiling.subgroup_sign_profile(rows)
    parts = [
        _report(profiling.null_counts(rows), "raw", name, ["n_missing"]),
        _report(profiling.distinct_counts(rows), "raw", name, ["n_distinct"]),
        _report(profiling.describe_numeric(rows), "raw", name, ["mean", "std", "min", "q25", "q50", "q75", "max"]),
        _report(profiling.column_skewness(rows), "raw", name, ["skewness"]),
        _report(profiling.sentinel_counts(rows), "invalid", name, ["n_sentinel"]),
        _report(target, "target", F.lit("redshift"), target.columns),
        _report(stars, "stars", F.lit("redshift"), [c for c in stars.columns if c != "class_value"]),
    ]
    return reduce(DataFrame.unionAll, parts)


def prepare_csv(spark: SparkSession, root: str, out: str | None = None, profile: bool = True, share: float = 0.2, seed: int = 42) -> DataFrame:
    """Prepare delivered CSV files for training in one run, and return its reports.

    Rows that are equal in every column count once, rows with a sentinel are removed, the class is encoded,
    and the rest is split and standardised by its training rows. Written tables: what ``csv_catalog`` writes
    (loaded), raw and scaled rows by split, scaler, class_mapping and reports. Without ``profile`` the
    reports on the raw rows and the correlations are left out.
    """
    out = out or fresh_dir(spark, "prepared_csv")
    rows = csv_catalog(spark, root, f"{out}/loaded").drop("path", "line_no")
    once = write(features.encode_classes(rows.distinct()), f"{out}/distinct_rows")
    removed = cleaning.sentinel_report(once).select(F.col("rows_removed").alias("n_removed"), F.col("rows_left").alias("n_left"))
    # Rows have no key of their own: a digest of all their values decides on the split.
    keyed = cleaning.drop_sentinel_rows(once).withColumn("row_key", F.sha2(F.to_json(F.struct(*rows.columns)), 256))
    raw = write(features.with_split(keyed, share, seed, "row_key"), f"{out}/raw", ["split"])
    write(features.mapping_table(spark), f"{out}/class_mapping")
    write(features.scaler_fit(raw.where("split = 'train'")).table, f"{out}/scaler")
    scaler = features.scaler_stats_from_table(spark.read.parquet(f"{out}/scaler"))
    write(features.scaler_transform(raw, scaler, ["row_key", "obj_ID", "split", features.TARGET]), f"{out}/scaled", ["split"])
    counts = lambda column, names: raw.agg(F.inline(F.array(*[F.struct(F.lit(x).alias("item"), F.count_if(F.col(column) == x).alias("n")) for x in names])))
    parts = [
        _report(removed, "clean", F.lit("rows"), ["n_removed", "n_left"]),
        _report(counts("class", CLASS_MAPPING), "class", F.col("item"), ["n"]),
        _report(counts("split", ("train", "test")), "split", F.col("item"), ["n"]),
    ]
    if profile:
        pairs = profiling.correlation_matrix(raw, CLEAN_COLUMNS)
        parts += [raw_reports(rows), pairs.select(F.lit("correlation").alias("report"), F.col("col_a").alias("item"), F.col("col_b").alias("metric"), F.col("corr").alias("value"))]
    return write(reduce(DataFrame.unionAll, parts), f"{out}/reports")


def galaxy_redshifts(spark: SparkSession, root: str, radius_arcsec: float = 3.0) -> DataFrame:
    """The redshift of labelled galaxies, from the nearest delivered catalogue row on the sky."""
    galaxies = labels.unique_labels(morphology_labels(spark, root)).select("dr7objid", "gz2_class", "ra", "dec")
    rows = csv_catalog(spark, root).select("obj_ID", "path", "line_no", "alpha", "delta", F.col("class").alias("class_text"), "redshift")
    found = matching.nearest_on_sky(galaxies, rows, "dr7objid", ["obj_ID", "path", "line_no"], radius_arcsec)
    return found.select("dr7objid", "gz2_class", "obj_ID", "separation_arcsec", "class_text", "redshift")


def catalog_sources(spark: SparkSession, root: str, radius_arcsec: float = 3.0, out: str | None = None) -> DataFrame:
    """Which objects of both deliveries, stored and CSV, are the same source on the sky under several IDs.

    A split by source_id instead of obj_ID keeps every source out of either training or test data.
    """
    positions = [d.select("obj_ID", "alpha", "delta") for d in (catalog(spark, root), csv_catalog(spark, root))]
    found = matching.same_sources(positions[0].unionAll(positions[1]), "obj_ID", radius_arcsec)
    return write(found, out or fresh_dir(spark, "catalog_sources"))


# --- images ---------------------------------------------------------------------------------------


def mask_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decode, mask the background of every used image, write it keyed by asset_id."""
    out = out or fresh_dir(spark, "masked")
    files = image_files(spark, root)
    write(images.skipped_files(files), f"{out}/skipped")
    return write(images.mask_background(files), f"{out}/masked")


def crop_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Crop every used image to its main object (or pass it through flagged); write the crops."""
    out = out or fresh_dir(spark, "cropped")
    files = image_files(spark, root)
    write(images.skipped_files(files), f"{out}/skipped")
    return write(images.crop_to_object(files), f"{out}/cropped")


def labelled_images_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the labelled image index and the counts of what the joins dropped."""
    out = out or fresh_dir(spark, "labelled")
    files, mapping, labs = image_files(spark, root), asset_map(spark, root), morphology_labels(spark, root)
    write(labels.join_audit(files, mapping, labs), f"{out}/dropped")
    return write(labels.attach_labels(files, mapping, labs), f"{out}/index")


def labelled_crops(spark: SparkSession, folder: str, mapping: DataFrame, labs: DataFrame, out: str | None = None) -> DataFrame:
    """Object crops with their morphology family from a folder of JPEG files: a classifier's training set.

    Every file is decoded, also those without a label, so that ``files_out`` counts by cause what was left
    out: empty, not_jpeg, truncated, misnamed, undecodable, superseded or unlabelled. Of the decodable
    files of one asset ID, the latest (modificationTime, path) is taken.
    """
    out = out or fresh_dir(spark, "labelled_crops")
    listing = write(jpegs.list_jpegs(spark, folder), f"{out}/listing")
    crops = write(jpegs.crop_files(spark, folder, listing.where("status = 'whole'")), f"{out}/all_crops")
    decoded = jpegs.labelled(listing, mapping, labs).join(crops.select("place", F.lit(True).alias("decoded")), "place", "left")
    latest = F.max(F.when(F.col("decoded"), F.struct("modificationTime", "place"))).over(Window.partitionBy("asset_id"))
    cause = (
        F.when(F.col("decoded").isNull(), "undecodable")
        .when(F.struct("modificationTime", "place") != latest, "superseded")
        .when(F.col("family").isNull(), "unlabelled")
    )
    judged = write(decoded.select("place", "objid", "family", cause.alias("status")), f"{out}/judged")
    left_out = listing.where("status <> 'whole'").select("status").unionAll(judged.where("status is not null").select("status"))
    empty = spark.createDataFrame([("empty", jpegs.count_empty(spark, folder, listing.count()))], "cause string, n_files long")
    causes = left_out.groupBy(F.col("status").alias("cause")).agg(F.count(F.lit(1)).alias("n_files"))
    write(causes.unionAll(empty.where("n_files > 0")), f"{out}/files_out")
    kept = images.join_listed(crops, judged.where("status is null").select("place", "objid", "family"), "place", "inner")
    columns = ["asset_id", "objid", "family", "height", "width", *jpegs.MEANS, "has_object", "row_start", "row_end", "col_start", "col_end", "data"]
    return write(kept.select(*columns), f"{out}/crops")


def morphology_sets(spark: SparkSession, files: DataFrame, jpeg_folder: str, mapping: DataFrame, labs: DataFrame, out: str | None = None) -> DataFrame:
    """Training and test sets of labelled galaxies from PNG cutouts and a folder of JPEG files.

    Returns path, asset_id, objid, family, split and weight per file. Written tables: index (the same), sets
    (with each file's object crop, by split), report (files and galaxies per family and split) and files_out
    (files left out, by folder and cause).
    """
    out = out or fresh_dir(spark, "morphology_sets")
    labelled_crops(spark, jpeg_folder, mapping, labs, f"{out}/jpeg")
    stored = lambda name: spark.read.parquet(f"{out}/{name}")
    window = ["has_object", "row_start", "row_end", "col_start", "col_end", "data"]
    write(images.crop_to_object(files, with_path=True), f"{out}/png/crops")
    tagged = stored("png/crops").select("path", "asset_id").join(labels.tagged_assets(mapping, labs), "asset_id", "left")
    write(tagged.select("path", "asset_id", "objid", "family"), f"{out}/png/tagged")
    places = stored("jpeg/all_crops").select("place", "asset_id").join(stored("jpeg/judged").where("status is null"), "place")
    found = stored("png/tagged").where("family is not null").unionAll(places.select("place", "asset_id", "objid", "family"))
    labelled = write(found, f"{out}/labelled")
    known = F.col("family").isin(*FAMILIES)
    index = write(labels.split_by_galaxy(labelled.where(known)).select("path", "asset_id", "objid", "family", "split", "weight"), f"{out}/index")
    crops = stored("png/crops").select("path", *window).unionAll(stored("jpeg/all_crops").select("place", *window))
    write(images.join_listed(crops, index, "path", "inner"), f"{out}/sets", ["split"])
    write(index.groupBy("family", "split").agg(F.count(F.lit(1)).alias("n_files"), F.count_distinct("objid").alias("n_galaxies")), f"{out}/report")
    left_out = [
        images.skipped_files(files).select(F.lit("png").alias("folder"), "cause", "n_files"),
        stored("png/tagged").where("family is null").agg(F.lit("png"), F.lit("unlabelled"), F.count(F.lit(1))),
        stored("jpeg/files_out").select(F.lit("jpeg"), "cause", "n_files"),
        labelled.where(~known).agg(F.lit("both"), F.lit("other family"), F.count(F.lit(1))),
    ]
    write(reduce(DataFrame.unionAll, left_out).where("n_files > 0"), f"{out}/files_out")
    return index
