"""Scores of newly delivered objects."""

from __future__ import annotations

import random

import duckdb
from pyspark.ml.regression import RandomForestRegressor

from starsieve.operators import models
from starsieve.plans import streams
from starsieve.session import fresh_dir, table_path
from starsieve.streaming import scoring


def test_new_objects_are_scored_once_and_restarts_change_nothing(spark, sf001):
    out = fresh_dir(spark, "scores")
    got = {r.obj_ID: tuple(r) for r in streams.photo_z_scores(spark, sf001, out).collect()}
    expected = duckdb.sql(f"""
        with c as (from '{sf001}/photo_catalog.parquet'),
        cut as (select min(loaded_at) t from (select loaded_at, sum(count(*)) over (order by loaded_at) s from c group by 1) where 2 * s >= (select count(*) from c)),
        latest as (select obj_ID, max(loaded_at) loaded_at, any_value({{u: u, g: g, z: z}} order by loaded_at desc) m, min(loaded_at) first from c group by 1)
        select obj_ID from latest, cut where first > t and coalesce(m.u, 0) <> -9999 and coalesce(m.g, 0) <> -9999 and coalesce(m.z, 0) <> -9999
    """).fetchall()
    assert got.keys() == {k for k, in expected} and got
    assert all(r[3] is not None for r in got.values())
    report = spark.read.parquet(f"{out}/report").first()
    assert report.n_test > 1000 and report.rmse <= 0.7 * report.rmse_baseline
    again = {r.obj_ID: tuple(r) for r in scoring.train_and_score(spark, table_path(sf001, "photo_catalog"), out).collect()}
    assert again == got


def test_feature_impact(spark):
    """The feature that the target follows matters, and a constant one doesn't at all."""
    rng = random.Random(1)
    rows = [(k, "test" if k % 4 == 0 else "train", rng.random() if k % 50 else None, rng.random(), 0.5) for k in range(1200)]
    rows = [(*r, None if r[0] % 100 == 8 else 3 * (r[2] or 0.0)) for r in rows]
    table = spark.createDataFrame(rows, "obj_ID long, split string, a double, b double, c double, redshift double")
    model, predictions = models.forest_regression(table, ["a", "b", "c"], num_trees=20, max_depth=10)
    test = table.where("split = 'test'")
    found = {r.feature: r for r in models.feature_impact(model, test, ["a", "b", "c"]).collect()}
    assert {r.n_test for r in found.values()} == {sum(r[1] == "test" and r[5] is not None for r in rows)}
    error = models.regression_report(predictions, table.where("split = 'train'")).first().rmse
    assert all(abs(r.rmse - error) < 1e-9 for r in found.values())
    assert found["a"]["rank"] == 1 and found["a"].increase > max(0.25, 5 * abs(found["b"].increase))
    assert found["c"].increase == 0
    assert {r.n_test for r in models.feature_impact(model, test.limit(0), ["a", "b", "c"]).collect()} == {0}


def test_forests_keep_the_place_of_each_row(spark):
    """Growing a level doesn't walk down every tree from its root, and gives the trees that walking gives."""
    rng = random.Random(2)
    rows = [(k, rng.random(), rng.random()) for k in range(600)]
    train = spark.createDataFrame([(*r, r[1] + r[2] ** 2) for r in rows], "obj_ID long, a double, b double, redshift double")
    model = models.fit_forest(train, ["a", "b"], num_trees=3, max_depth=6)
    assert model.getCacheNodeIds()
    placed = train.withColumn("features_vec", models.feature_vector(["a", "b"])).repartition(models.forest_parts(600), "obj_ID").sortWithinPartitions("obj_ID")
    walked = RandomForestRegressor(
        featuresCol="features_vec", labelCol="redshift", numTrees=3, maxDepth=6, seed=42, subsamplingRate=1.0, featureSubsetStrategy="onethird"
    ).fit(placed)
    assert [t.toDebugString.split("\n")[1:] for t in model.trees] == [t.toDebugString.split("\n")[1:] for t in walked.trees]
