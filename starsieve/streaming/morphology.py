"""Give newly delivered galaxy images a morphology family, by a classifier of the images delivered before them."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import OneVsRestModel
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsieve.functions import png
from starsieve.functions.ranking import with_global_position
from starsieve.operators import images, models
from starsieve.operators.labels import FAMILIES
from starsieve.sources.tables import IMAGE_FILES_SCHEMA, read_image_files
from starsieve.streaming import ingest

SCORED = (
    T.StructType().add("path", "string").add("modificationTime", "timestamp").add("asset_id", "long").add("status", "string").add("predicted", "string")
)


def half_delivered(files: DataFrame) -> DataFrame:
    """One row, cut: the smallest file time by which at least half of all files had come."""
    half = files.count() / 2
    return with_global_position(files.select("modificationTime"), ["modificationTime"]).where(F.col("position") >= half).agg(F.min("modificationTime").alias("cut"))


def latest_of_assets(examined: DataFrame) -> DataFrame:
    """The last usable file of every asset ID, by time and then path."""
    usable = examined.where((F.col("status") == png.OK) & F.col("asset_id").isNotNull())
    rest = F.struct("modificationTime", "path", *[c for c in usable.columns if c not in ("asset_id", "modificationTime", "path")])
    return usable.groupBy("asset_id").agg(F.max_by(rest, F.struct("modificationTime", "path")).alias("_last")).select("asset_id", "_last.*")


def train(files: DataFrame, families: DataFrame, out: str) -> None:
    """Fit a classifier on the labelled images delivered up to the cut; save it, the known assets and the cut.

    Without two different families there is no classifier, and every image gets the only one, or the first of FAMILIES.
    """
    stored = files.sparkSession.read
    half_delivered(files).write.mode("overwrite").parquet(f"{out}/training_cut")
    cut = stored.parquet(f"{out}/training_cut")
    # cut holds exactly one row.
    before = files.join(F.broadcast(cut), F.col("modificationTime") <= F.col("cut")).drop("cut")
    models.examined_patches(before).write.mode("overwrite").parquet(f"{out}/examined")
    latest = latest_of_assets(stored.parquet(f"{out}/examined"))
    latest.select("asset_id").write.mode("overwrite").parquet(f"{out}/known_assets")
    # Without the hint, pixels may be broadcast: the planner counts an array as one number.
    latest.join(families.hint("merge"), "asset_id").select("asset_id", "family", "pixels").write.mode("overwrite").parquet(f"{out}/training_images")
    training = stored.parquet(f"{out}/training_images")
    sizes = training.groupBy("family").count().orderBy(F.desc("count"), "family")
    sizes.write.mode("overwrite").parquet(f"{out}/training_families")
    if sizes.count() > 1:
        projection, classifier, _ = models.svm_on_pca(training.withColumn("split", F.lit("train")))
        projection.write().overwrite().save(f"{out}/projection")
        classifier.write().overwrite().save(f"{out}/classifier")
    # Written last: its presence says that all of the above is complete.
    cut.write.mode("overwrite").parquet(f"{out}/cut")


def with_family(examined: DataFrame, out: str) -> DataFrame:
    """Add predicted to examined images, by the classifier saved in ``out``; null for files without pixels."""
    families = [r["family"] for r in examined.sparkSession.read.parquet(f"{out}/training_families").collect()]  # at most three
    if len(families) < 2:
        return examined.withColumn("predicted", F.when(F.col("status") == png.OK, F.lit([*families, FAMILIES[0]][0])))
    projection = PipelineModel.load(f"{out}/projection")
    blank = F.array_repeat(F.lit(0.0), 3 * models.PATCH**2)
    rows = examined.withColumn("_v", array_to_vector(F.coalesce("pixels", blank)))
    # The first stage numbers the families, which new images don't have.
    rows = OneVsRestModel.load(f"{out}/classifier").transform(PipelineModel(projection.stages[1:]).transform(rows))
    named = IndexToString(inputCol="_pred", outputCol="_family", labels=projection.stages[0].labels).transform(rows)
    return named.withColumn("predicted", F.when(F.col("status") == png.OK, F.col("_family")))


def train_and_score(spark: SparkSession, source: str, families: DataFrame, out: str, max_files: int | None = None) -> DataFrame:
    """(asset_id, modificationTime, family, predicted) per asset whose usable files all came after the cut.

    ``families`` holds (asset_id, family), one row per labelled asset. The classifier is trained once for
    each ``out``; a later call resumes the stream where the last one stopped. Files that can't be used go to
    ``set_aside`` with their cause, the accuracy and each family's recall to ``report``.
    """
    families = families.where(F.col("family").isin(*FAMILIES)).select("asset_id", "family")
    if not ingest.exists(spark, f"{out}/cut/_SUCCESS"):
        train(read_image_files(spark, source), families, out)

    def score(batch: DataFrame) -> dict[str, DataFrame]:
        cut = batch.sparkSession.read.parquet(f"{out}/cut")
        late = batch.join(F.broadcast(cut), F.col("modificationTime") > F.col("cut")).drop("cut")
        return {"scored": with_family(models.examined_patches(late), out).select(*SCORED.names)}

    stream = ingest.read_stream(spark, source, IMAGE_FILES_SCHEMA, max_files)
    ingest.run_to_completion(stream.writeStream.foreachBatch(ingest.batch_writer(out, score)).option("checkpointLocation", f"{out}/_checkpoint"))

    scored = ingest.read_batches(spark, f"{out}/scored", SCORED)
    cause = F.when(F.col("status") != png.OK, F.col("status")).when(F.col("asset_id").isNull(), "misnamed")
    seen = scored.drop("predicted").unionByName(spark.read.parquet(f"{out}/examined").drop("pixels"))
    seen.select("path", "modificationTime", cause.alias("cause")).where("cause is not null").write.mode("overwrite").parquet(f"{out}/set_aside")
    new = latest_of_assets(scored).join(spark.read.parquet(f"{out}/known_assets"), "asset_id", "left_anti")
    result = new.join(families, "asset_id", "left").select("asset_id", "modificationTime", "family", "predicted")
    result.write.mode("overwrite").parquet(f"{out}/latest_scores")
    result = spark.read.parquet(f"{out}/latest_scores")
    models.classification_report(result.where("family is not null")).write.mode("overwrite").parquet(f"{out}/report")
    return result
