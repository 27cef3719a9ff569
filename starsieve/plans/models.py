"""Model jobs: per-filter photo-z lines, a random-forest photo-z, and morphology from pixels."""

from __future__ import annotations

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.operators import features, images, models
from starsieve.operators.labels import FAMILIES
from starsieve.plans.catalog import catalog
from starsieve.plans.images import image_files, labelled_index
from starsieve.session import fresh_dir


def photo_z_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-filter least-squares redshift lines fitted on train rows and scored on test rows."""
    p = features.prepare(catalog(spark, root))
    out = out or fresh_dir(spark, "photo_z_lines")
    models.linear_per_filter(p.labelled).write.mode("overwrite").parquet(f"{out}/coefficients")
    return spark.read.parquet(f"{out}/coefficients")


def photo_z_forest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Random-forest redshift predictions for the test objects; saves the model and its errors."""
    out = out or fresh_dir(spark, "photo_z_forest")
    p = features.prepare(catalog(spark, root))
    scaled = p.scaled
    scaled.write.mode("overwrite").parquet(f"{out}/scaled")
    scaled = spark.read.parquet(f"{out}/scaled")
    model, pred = models.forest_regression(scaled)
    model.write().overwrite().save(f"{out}/model")
    pred.write.mode("overwrite").parquet(f"{out}/predictions")
    pred = spark.read.parquet(f"{out}/predictions")
    models.regression_report(pred, scaled.where(F.col("split") == "train")).write.mode("overwrite").parquet(f"{out}/report")
    return pred


def photo_z_impact(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How much each feature contributes to the redshift forest's accuracy on the test objects."""
    out = out or fresh_dir(spark, "photo_z_impact")
    photo_z_forest(spark, root, out)
    model = RandomForestRegressionModel.load(f"{out}/model")
    test = spark.read.parquet(f"{out}/scaled").where("split = 'test'")
    models.feature_impact(model, test).write.mode("overwrite").parquet(f"{out}/impact")
    return spark.read.parquet(f"{out}/impact")


def labelled_family_split(spark: SparkSession, root: str, share: float = 0.2, seed: int = 42) -> DataFrame:
    """(asset_id, family, split) for labelled images of the E, S and A families."""
    idx = labelled_index(spark, root).where(F.col("family").isin(*FAMILIES)).select("asset_id", "family").distinct()
    return features.with_split(idx, share, seed, key="asset_id")


def morphology_svm(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Linear SVM on principal components of object crops; test-image predictions."""
    out = out or fresh_dir(spark, "morphology_svm")
    labelled_family_split(spark, root).write.mode("overwrite").parquet(f"{out}/labels")
    lab = spark.read.parquet(f"{out}/labels")
    usable = images.usable_files(images.of_assets(image_files(spark, root), lab))
    # Without the hint, pixels may be broadcast: the planner counts an array as one number.
    patches = models.crop_patches(usable).join(lab.hint("merge"), "asset_id")
    patches.write.mode("overwrite").parquet(f"{out}/patches")
    prep, svm, pred = models.svm_on_pca(spark.read.parquet(f"{out}/patches"))
    # Images that can't be decoded get the most common training family.
    train, test = lab.where("split = 'train'"), lab.where("split = 'test'").select("asset_id", "family")
    common = train.groupBy("family").count().orderBy(F.desc("count"), "family").first()["family"]
    pred = test.join(pred.select("asset_id", "predicted"), "asset_id", "left").fillna(common, ["predicted"])
    prep.write().overwrite().save(f"{out}/projection")
    svm.write().overwrite().save(f"{out}/classifier")
    pred.write.mode("overwrite").parquet(f"{out}/predictions")
    pred = spark.read.parquet(f"{out}/predictions")
    models.classification_report(pred).write.mode("overwrite").parquet(f"{out}/report")
    return pred


def morphology_components(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Principal components of every used image's object crop (asset_id, components)."""
    patches = models.crop_patches(images.usable_files(image_files(spark, root)))
    _, transformed = models.pca_features(patches, None, k)
    return models.components_table(transformed)
