"""Structured Streaming ingests of catalogue rows and image files.

Each stream reads its source with a declared schema, keeps its progress in a checkpoint folder and
writes every micro-batch into a folder named after the batch ID (overwrite mode). A batch that is
replayed after a failure therefore rewrites the same folder, and the checkpoint never commits a
batch twice: stopping and restarting at any point gives the same final tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsieve.functions.columns import any_sentinel, asset_id_from_path, is_known_class
from starsieve.functions import png
from starsieve.operators import cleaning, images
from starsieve.sources.catalog import CATALOG_FLOATS, CATALOG_SCHEMA
from starsieve.sources.tables import IMAGE_FILES_SCHEMA


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema over a folder, or over one stored file."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        # A file stream watches a folder: watch the file's folder for this one name.
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def run_to_completion(stream_writer) -> None:
    """Process everything available now, then stop (a restartable batch-style run)."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_writer(out: str, split):
    """foreachBatch function writing each output of a batch into <out>/<name>/batch=<id>."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        for name, df in split(batch).items():
            df.write.mode("overwrite").parquet(f"{out}/{name}/batch={batch_id}")

    return handle


def exists(spark: SparkSession, path: str) -> bool:
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(fs_path)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    from starsieve.operators.cleaning import present

    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.option("basePath", path).parquet(path)
    return df.select(*present(df, [f.name for f in schema.fields]))


# --- catalogue ----------------------------------------------------------------------------------


def catalog_ingest(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Validate streamed catalogue rows: bad rows (with reasons) to ``quarantine``, good rows to
    ``good``; then the clean table holds the latest good row per object."""
    stream = read_stream(spark, source, CATALOG_SCHEMA, max_files)
    stream = stream.select(*[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) if c in CATALOG_FLOATS else F.col(c) for c in stream.columns])

    def split(batch: DataFrame) -> dict[str, DataFrame]:
        tagged = cleaning.with_reasons(batch)
        return {
            "good": tagged.where(F.size("reasons") == 0).drop("reasons"),
            "quarantine": tagged.where(F.size("reasons") > 0),
        }

    run_to_completion(stream.writeStream.foreachBatch(batch_writer(out, split)).option("checkpointLocation", f"{out}/_checkpoint"))
    good = read_batches(spark, f"{out}/good", CATALOG_SCHEMA)
    clean = cleaning.latest_per_key(good, "obj_ID", "loaded_at")
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/clean").select(*[f.name for f in CATALOG_SCHEMA.fields])


HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("class_name", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_sentinel", T.LongType()),
    ]
)


def hourly_counts(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Streaming count of rows per UTC load hour and class (OTHER for unknown class text).

    No watermark is set, so a row stored out of order still lands in its own hour; the state holds
    one small row per (hour, class) cell. Each trigger rewrites the changed cells (update mode),
    and the final table keeps the last value of each cell.
    """
    stream = read_stream(spark, source, CATALOG_SCHEMA, max_files)
    class_name = F.when(is_known_class("class"), F.col("class")).otherwise(F.lit("OTHER"))
    counts = stream.groupBy(F.window("loaded_at", "1 hour").alias("w"), class_name.alias("class_name")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(any_sentinel(["u", "g", "z"])).alias("n_sentinel")
    )
    counts = counts.select(F.col("w.start").alias("window_start"), "class_name", "n_rows", "n_sentinel")

    def split(batch: DataFrame) -> dict[str, DataFrame]:
        return {"updates": batch}

    run_to_completion(
        counts.writeStream.outputMode("update").foreachBatch(batch_writer(out, split)).option("checkpointLocation", f"{out}/_checkpoint")
    )
    updates = read_batches(spark, f"{out}/updates", T.StructType(HOURLY_SCHEMA.fields + [T.StructField("batch", T.IntegerType())]))
    latest = updates.groupBy("window_start", "class_name").agg(F.max_by(F.struct("n_rows", "n_sentinel"), F.col("batch")).alias("_v"))
    return latest.select("window_start", "class_name", F.col("_v.n_rows").cast("bigint").alias("n_rows"), F.col("_v.n_sentinel").cast("bigint").alias("n_sentinel"))


# --- images -------------------------------------------------------------------------------------


def image_index(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Classify each arriving file (empty, not_png, corrupt, ok), record its shape, keep an index."""
    stream = read_stream(spark, source, IMAGE_FILES_SCHEMA, max_files)
    probed = images.probe_files(stream)

    def split(batch: DataFrame) -> dict[str, DataFrame]:
        return {"index": batch}

    run_to_completion(probed.writeStream.foreachBatch(batch_writer(out, split)).option("checkpointLocation", f"{out}/_checkpoint"))
    idx = spark.read.parquet(f"{out}/index").dropDuplicates(["path"])
    ok = F.col("status") == png.OK
    return idx.select(
        "path",
        asset_id_from_path("path").alias("asset_id"),
        "status",
        "length",
        F.when(ok, F.col("height")).alias("height"),
        F.when(ok, F.col("width")).alias("width"),
        F.when(ok, F.col("n_channels")).alias("n_channels"),
    )


def intensity_totals(spark: SparkSession, source: str, out: str, formula: str = "swapped", max_files: int | None = None) -> DataFrame:
    """Collection-wide gray mean and population std as image files arrive.

    Each file gives exact integer moments (pixels, sum, sum of squares). A streaming aggregation keeps
    those of the latest decodable file of every asset ID, by time and then path, in its checkpointed
    state, and each trigger writes the ones that changed.
    """
    stream = read_stream(spark, source, IMAGE_FILES_SCHEMA, max_files)
    used = stream.withColumn("asset_id", asset_id_from_path("path")).where(F.col("asset_id").isNotNull())
    moments = images.intensity_moments_of(used, formula, ("modificationTime", "path"))
    kept = F.struct("modificationTime", "path", "n_pixels", "sum", "sum_sq")
    latest = moments.groupBy("asset_id").agg(F.max(kept).alias("kept"))

    def split(batch: DataFrame) -> dict[str, DataFrame]:
        return {"latest": batch.select("asset_id", "kept.*")}

    run_to_completion(
        latest.writeStream.outputMode("update").foreachBatch(batch_writer(out, split)).option("checkpointLocation", f"{out}/_checkpoint")
    )
    history = spark.read.parquet(f"{out}/latest")
    now = history.groupBy("asset_id").agg(F.max_by(F.struct("n_pixels", "sum", "sum_sq"), F.col("batch")).alias("m")).select("m.*")
    return images.pooled_moments(now).select("n_images", "n_pixels", "mean", "std")
