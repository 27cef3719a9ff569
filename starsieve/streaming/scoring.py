"""Score newly delivered objects with a redshift model of the catalogue delivered before them."""

from __future__ import annotations

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from starsieve.functions.columns import encode_class, with_nan_as_null
from starsieve.operators import cleaning, features, models
from starsieve.sources.catalog import CATALOG_FLOATS, CATALOG_SCHEMA, read_catalog
from starsieve.streaming import ingest

SCORES = T.StructType([CATALOG_SCHEMA[c] for c in ("obj_ID", "loaded_at", "redshift", "u", "g", "z")] + [T.StructField("predicted", T.DoubleType())])


def half_delivered(catalog: DataFrame) -> DataFrame:
    """One row, cut: the smallest load time by which at least half of all rows had come."""
    # One row per load batch: their number grows with time, not with the rows.
    batches = catalog.groupBy("loaded_at").agg(F.count(F.lit(1)).alias("n"))
    so_far = F.sum("n").over(Window.orderBy("loaded_at"))
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    return batches.select("loaded_at", (2 * so_far >= total).alias("_half")).where("_half").agg(F.min("loaded_at").alias("cut"))


def train(catalog: DataFrame, out: str) -> None:
    """Fit scaler and forest on what was delivered up to the cut; save them, the known objects and the cut."""
    spark = catalog.sparkSession
    half_delivered(catalog).write.mode("overwrite").parquet(f"{out}/training_cut")
    cut = spark.read.parquet(f"{out}/training_cut")
    # cut holds exactly one row.
    before = catalog.join(F.broadcast(cut), F.col("loaded_at") <= F.col("cut")).drop("cut")
    before.select("obj_ID").distinct().write.mode("overwrite").parquet(f"{out}/known_objects")
    features.kept_objects(before).write.mode("overwrite").parquet(f"{out}/training_rows")
    kept = spark.read.parquet(f"{out}/training_rows")
    features.scaler_fit(kept).table.write.mode("overwrite").parquet(f"{out}/scaler")
    scaler = features.scaler_stats_from_table(spark.read.parquet(f"{out}/scaler"))
    models.fit_forest(features.scaler_transform(kept, scaler, ["obj_ID", features.TARGET])).write().overwrite().save(f"{out}/model")
    # Written last: its presence says that all of the above is complete.
    cut.write.mode("overwrite").parquet(f"{out}/cut")


def train_and_score(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """(obj_ID, loaded_at, redshift, predicted) per new object whose latest row has no sentinel.

    The model is trained once for each ``out``; a later call resumes the stream where the last one
    stopped and scores with the saved scaler and model. An object is new if no row of it came by the
    cut. The error and that of predicting the mean training redshift go to ``report``.
    """
    if not ingest.exists(spark, f"{out}/cut/_SUCCESS"):
        train(read_catalog(spark, source), out)
    model = RandomForestRegressionModel.load(f"{out}/model")

    def score(batch: DataFrame) -> dict[str, DataFrame]:
        stored = lambda name: batch.sparkSession.read.parquet(f"{out}/{name}")
        late = batch.join(F.broadcast(stored("cut")), F.col("loaded_at") > F.col("cut")).drop("cut")
        new = late.join(stored("known_objects"), "obj_ID", "left_anti")
        rows = cleaning.current_rows(with_nan_as_null(new, CATALOG_FLOATS)).withColumn("class_code", encode_class("class"))
        raw = [F.col(c).alias(f"raw_{c}") for c in ("u", "g", "z")]
        scaler = features.scaler_stats_from_table(stored("scaler"))
        scaled = features.scaler_transform(rows.select("*", *raw), scaler, ["obj_ID", "loaded_at", "redshift", "raw_u", "raw_g", "raw_z"])
        scored = model.transform(scaled.withColumn("features_vec", models.feature_vector()))
        return {"scores": scored.select("obj_ID", "loaded_at", "redshift", *[F.col(f"raw_{c}").alias(c) for c in ("u", "g", "z")], "predicted")}

    stream = ingest.read_stream(spark, source, CATALOG_SCHEMA, max_files)
    ingest.run_to_completion(stream.writeStream.foreachBatch(ingest.batch_writer(out, score)).option("checkpointLocation", f"{out}/_checkpoint"))
    latest = cleaning.current_rows(ingest.read_batches(spark, f"{out}/scores", SCORES))
    final = cleaning.drop_sentinel_rows(latest).select("obj_ID", "loaded_at", "redshift", "predicted")
    final.write.mode("overwrite").parquet(f"{out}/latest_scores")
    final = spark.read.parquet(f"{out}/latest_scores")
    models.regression_report(final, spark.read.parquet(f"{out}/training_rows")).write.mode("overwrite").parquet(f"{out}/report")
    return final
