"""Models the project prepares data for: photometric redshift and galaxy morphology.

All fitting is distributed: per-filter least squares is one aggregation, the random forest and
the linear SVM are MLlib estimators, and image features come from the per-image crop kernel.
Every statistic is fitted on training rows only.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LinearSVC, OneVsRest
from pyspark.ml.feature import PCA, StandardScaler, StringIndexer, IndexToString
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window
from pyspark import StorageLevel

from starsieve.functions import pixels
from starsieve.functions import png
from starsieve.functions.columns import MAGNITUDES
from starsieve.functions.ranking import with_global_position
from starsieve.operators.features import FEATURES, TARGET
from starsieve.operators.images import map_files, named

# --- photometric redshift -----------------------------------------------------------------------


def linear_per_filter(labelled: DataFrame, filters=MAGNITUDES, target: str = TARGET) -> DataFrame:
    """Least-squares line of the target on each filter over train rows, scored on test rows."""
    train = labelled.where(F.col("split") == "train")
    test = labelled.where(F.col("split") == "test")
    y = F.col(target)
    fits = []
    for f in filters:
        x = F.col(f)
        fits += [
            F.regr_count(y, x).alias(f"n_{f}"),
            F.regr_slope(y, x).alias(f"slope_{f}"),
            F.regr_intercept(y, x).alias(f"icpt_{f}"),
            F.regr_r2(y, x).alias(f"r2_{f}"),
        ]
    coef = train.agg(*fits)
    # coef holds exactly one row.
    scored = test.crossJoin(F.broadcast(coef))
    errs = []
    for f in filters:
        both = F.col(f).isNotNull() & y.isNotNull()
        pred = F.col(f"icpt_{f}") + F.col(f"slope_{f}") * F.col(f)
        errs += [
            F.count_if(both).alias(f"nt_{f}"),
            F.sqrt(F.avg(F.when(both, F.pow(pred - y, 2)))).alias(f"rmse_{f}"),
        ]
    test_stats = scored.agg(*errs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("filter"),
                F.col(f"n_{f}").cast("bigint").alias("n_train"),
                F.col(f"slope_{f}").alias("slope"),
                F.col(f"icpt_{f}").alias("intercept"),
                F.col(f"r2_{f}").alias("r2_train"),
                F.col(f"nt_{f}").cast("bigint").alias("n_test"),
                F.col(f"rmse_{f}").alias("rmse_test"),
            )
            for f in filters
        ]
    )
    # Both sides are single-row aggregates.
    return coef.crossJoin(test_stats).select(F.inline(rows))


def feature_vector(features=FEATURES) -> Column:
    """Scaled features as a vector; a missing one is 0, the training mean."""
    return array_to_vector(F.array(*[F.coalesce(F.col(c), F.lit(0.0)) for c in features]))


def forest_parts(rows: int) -> int:
    """Partitions to grow trees on: few, as each one sums up and shuffles statistics of every open node, however few its rows."""
    return max(8, rows // 500_000)


def fit_forest(train: DataFrame, features=FEATURES, target: str = TARGET, seed: int = 42, num_trees: int = 40, max_depth: int = 12):
    """Random forest on scaled rows with a known target; the same rows give the same trees."""
    train = train.where(F.col(target).isNotNull()).withColumn("features_vec", feature_vector(features))
    # Trees draw their rows by partition and position, so both follow from the data alone.
    train = train.repartition(forest_parts(train.count()), "obj_ID").sortWithinPartitions("obj_ID")
    return RandomForestRegressor(
        featuresCol="features_vec", labelCol=target, predictionCol="predicted", numTrees=num_trees, maxDepth=max_depth,
        seed=seed, subsamplingRate=1.0, featureSubsetStrategy="onethird",
        # Each row's place in every tree is kept from level to level, instead of walking down from the root
        # again. At most max_depth steps follow one another, so they need no checkpoint.
        cacheNodeIds=True, checkpointInterval=-1,
    ).fit(train)


def forest_regression(scaled: DataFrame, features=FEATURES, target: str = TARGET, seed: int = 42, num_trees: int = 40, max_depth: int = 12):
    """Random-forest regression of the target on the scaled features; returns (model, predictions).

    Missing scaled features are set to 0, the training mean. Training uses train rows with a
    known target; predictions cover every test row.
    """
    model = fit_forest(scaled.where("split = 'train'"), features, target, seed, num_trees, max_depth)
    test = scaled.where("split = 'test'").withColumn("features_vec", feature_vector(features))
    return model, model.transform(test).select("obj_ID", target, "predicted")


def regression_report(pred: DataFrame, train: DataFrame, target: str = TARGET) -> DataFrame:
    """Test RMSE of the model and of predicting the mean training target."""
    mean = train.where(F.col(target).isNotNull()).agg(F.avg(target).alias("_mean"))
    known = pred.where(F.col(target).isNotNull()).crossJoin(F.broadcast(mean))
    return known.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.pow(F.col("predicted") - F.col(target), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("_mean") - F.col(target), 2))).alias("rmse_baseline"),
    )


def feature_impact(model, scaled: DataFrame, features=FEATURES, target: str = TARGET, seed: int = 42) -> DataFrame:
    """How much a fitted model's error grows when the values of one feature are shuffled among the rows.

    ``scaled`` has obj_ID (unique), the features and the target; rows without a target are left out. The
    rows are put in a random order, and each takes the feature's value from the one before it, so that one
    join serves every feature. Per feature: n_test, rmse, rmse_shuffled, increase and rank.
    """
    known = scaled.where(F.col(target).isNotNull()).select("obj_ID", target, *features)
    placed = with_global_position(known, [F.xxhash64(F.lit(seed), "obj_ID"), F.col("obj_ID")], "place")
    n = placed.count()
    givers = placed.select((F.col("place") % max(n, 1) + 1).alias("place"), F.struct(*features).alias("other"))
    rows = placed.join(givers, "place")
    error = lambda c: F.pow(F.col(c) - F.col(target), 2)
    for k, shuffled in enumerate([None, *features]):
        values = [F.coalesce(F.col(f"other.{c}" if c == shuffled else c), F.lit(0.0)) for c in features]
        rows = rows.withColumn(f"vec{k}", array_to_vector(F.array(*values)))
        rows = model.copy().setFeaturesCol(f"vec{k}").setPredictionCol(f"p{k}").transform(rows)
    # Differences row by row are exactly 0 where nothing changes.
    grown = [F.avg(error(f"p{k}") - error("p0")).alias(f"more{k}") for k in range(1, len(features) + 1)]
    total = rows.agg(F.count(F.lit(1)).alias("n_test"), F.avg(error("p0")).alias("mse"), *grown)
    each = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"more{k}").alias("more")) for k, c in enumerate(features, 1)])
    found = total.select("n_test", "mse", F.inline(each)).select(
        "feature", "n_test", F.sqrt("mse").alias("rmse"), F.sqrt(F.greatest(F.col("mse") + F.col("more"), F.lit(0.0))).alias("rmse_shuffled")
    ).withColumn("increase", F.col("rmse_shuffled") - F.col("rmse"))
    # One row per feature.
    return found.withColumn("rank", F.row_number().over(Window.orderBy(F.desc_nulls_last("increase"), "feature")))


# --- morphology ------------------------------------------------------------------------------------

# Cropped objects are resampled to this square size before projection.
PATCH = 16

PATCH_SCHEMA = T.StructType([T.StructField("asset_id", T.LongType()), T.StructField("pixels", T.ArrayType(T.DoubleType()))])


def _resample(window: np.ndarray, size: int) -> np.ndarray:
    """Area-average an (h, w, 3) window onto a size x size grid (nearest cells for tiny windows)."""
    h, w, _ = window.shape
    rows = np.minimum((np.arange(h) * size) // max(h, 1), size - 1)
    cols = np.minimum((np.arange(w) * size) // max(w, 1), size - 1)
    out = np.zeros((size, size, 3))
    cnt = np.zeros((size, size, 1))
    np.add.at(out, (rows[:, None], cols[None, :]), window.astype(np.float64))
    np.add.at(cnt, (rows[:, None], cols[None, :]), 1.0)
    filled = cnt[:, :, 0] > 0
    out[filled] /= cnt[filled]
    if not filled.all():
        ri = np.minimum((np.arange(size) * h) // size, h - 1)
        ci = np.minimum((np.arange(size) * w) // size, w - 1)
        nearest = window[ri[:, None], ci[None, :]].astype(np.float64)
        out[~filled] = nearest[~filled]
    return out


def _examine(row):
    status, img = png.decode(row["content"])
    if status != png.OK:
        return [{"status": status, "pixels": None}]
    seg = pixels.segment(img)
    r0, r1, c0, c1 = seg["window"]
    rgb = pixels.as_rgb(img)
    window = rgb[r0:r1, c0:c1, :] if (r1 > r0 and c1 > c0) else rgb
    return [{"status": status, "pixels": (_resample(window, PATCH) / 255.0).ravel()}]


def _patch(row):
    return [{"pixels": r["pixels"]} for r in _examine(row) if r["status"] == png.OK]


def crop_patches(usable: DataFrame) -> DataFrame:
    """(asset_id, pixels): each image's object crop resampled to PATCH x PATCH RGB in 0..1."""
    return map_files(usable.select("asset_id", "path", "content"), _patch, PATCH_SCHEMA, ("asset_id",))


def examined_patches(files: DataFrame) -> DataFrame:
    """(path, modificationTime, asset_id, status, pixels) of every file; only decodable ones have pixels."""
    schema = T.StructType().add("path", "string").add("modificationTime", "timestamp").add("status", "string").add(PATCH_SCHEMA["pixels"])
    return named(map_files(files.select("path", "modificationTime", "content"), _examine, schema, ("path", "modificationTime")))


def pca_features(patches: DataFrame, fit_on: DataFrame | None = None, k: int = 20):
    """Principal components of the patches (fitted on ``fit_on`` rows, all rows by default)."""
    vec = patches.withColumn("_v", array_to_vector("pixels"))
    fit_rows = vec if fit_on is None else vec.join(fit_on.select("asset_id"), "asset_id", "left_semi")
    model = Pipeline(stages=[StandardScaler(inputCol="_v", outputCol="_s", withMean=True, withStd=False), PCA(k=k, inputCol="_s", outputCol="_pc")]).fit(fit_rows)
    return model, model.transform(vec)


def svm_on_pca(data: DataFrame, k: int = 20, reg: float = 0.01, max_iter: int = 30):
    """One-vs-rest linear SVM on standardised principal components, fitted on train images.

    ``data`` holds (asset_id, family, split, pixels), best stored, as it is read several times.
    The projection is fitted first; the projected training rows (k numbers per image) are persisted
    while the three binary machines train in parallel. Returns (feature model, classifier model, predictions of test images).
    """
    data = data.withColumn("_v", array_to_vector("pixels"))
    train = data.where(F.col("split") == "train")
    prep = Pipeline(
        stages=[
            StringIndexer(inputCol="family", outputCol="_label", stringOrderType="alphabetAsc"),
            StandardScaler(inputCol="_v", outputCol="_c", withMean=True, withStd=False),
            PCA(k=k, inputCol="_c", outputCol="_pc"),
            StandardScaler(inputCol="_pc", outputCol="_f", withMean=True, withStd=True),
        ]
    ).fit(train)
    projected = prep.transform(train).select("_f", "_label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        svm = OneVsRest(
            classifier=LinearSVC(featuresCol="_f", regParam=reg, maxIter=max_iter), featuresCol="_f", labelCol="_label",
            predictionCol="_pred", parallelism=3,
        ).fit(projected)
    finally:
        projected.unpersist()
    labels = prep.stages[0].labels
    out = svm.transform(prep.transform(data.where(F.col("split") == "test")))
    out = IndexToString(inputCol="_pred", outputCol="predicted", labels=labels).transform(out)
    return prep, svm, out.select("asset_id", "family", "predicted")


def classification_report(pred: DataFrame) -> DataFrame:
    """Accuracy overall and recall per true family."""
    per = pred.groupBy("family").agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("predicted") == F.col("family")).cast("double")).alias("recall"))
    overall = pred.agg(F.lit("all").alias("family"), F.count(F.lit(1)).alias("n"), F.avg((F.col("predicted") == F.col("family")).cast("double")).alias("recall"))
    return overall.unionByName(per)


def components_table(pca_model_transformed: DataFrame) -> DataFrame:
    return pca_model_transformed.select("asset_id", vector_to_array("_pc").alias("components"))
