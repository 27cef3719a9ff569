"""Morphology families of newly delivered images."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from starsieve.functions import png
from starsieve.operators import images, models
from starsieve.plans import streams
from starsieve.plans.images import image_files
from starsieve.session import fresh_dir


def test_new_images_get_a_family_once_and_restarts_change_nothing(spark, sf001):
    out = fresh_dir(spark, "families")
    got = {r.asset_id: tuple(r) for r in streams.morphology_scores(spark, sf001, out).collect()}
    probed = images.probe_files(image_files(spark, sf001)).collect()
    times = sorted(r.modificationTime for r in probed)
    cut = times[(len(times) + 1) // 2 - 1]
    used = [r for r in probed if r.status == png.OK and r.asset_id is not None]
    old = {r.asset_id for r in used if r.modificationTime <= cut}
    latest = {}
    for r in used:
        if r.asset_id not in old:
            latest[r.asset_id] = max(latest.get(r.asset_id, r.modificationTime), r.modificationTime)
    assert got and {k: r[1] for k, r in got.items()} == latest
    assert {r[3] for r in got.values()} <= {"E", "S", "A"}
    aside = {r.path for r in spark.read.parquet(f"{out}/set_aside").collect()}
    assert aside == {r.path for r in probed} - {r.path for r in used}
    known = [r for r in got.values() if r[2]]
    wrong = sum(r[2] != r[3] for r in known)
    if len(known) >= 40:
        assert 2 * wrong <= len(known) - Counter(r[2] for r in known).most_common(1)[0][1]
    report = {r.family: r for r in spark.read.parquet(f"{out}/report").collect()}
    assert report["all"].n == len(known)
    assert {r.asset_id: tuple(r) for r in streams.morphology_scores(spark, sf001, out).collect()} == got


def test_without_labels_every_image_gets_the_same_family(spark, sf0001, tmp_path):
    from starsieve.streaming import morphology

    none = spark.createDataFrame([], "asset_id long, family string")
    source = str(tmp_path / "image_files.parquet")
    image_files(spark, sf0001).write.parquet(source)
    found = morphology.train_and_score(spark, source, none, fresh_dir(spark, "families"))
    assert found.where(F.col("family").isNotNull() | (F.col("predicted") != "E")).count() == 0 and found.count()


def test_the_classifier_is_fitted_without_broadcasting_pixels(spark):
    # Made-up pixels of 30 images.
    rows = [(i, "ES"[i % 2], "test" if i > 20 else "train", [float(i * k % 7) for k in range(12)]) for i in range(30)]
    data = spark.createDataFrame(rows, "asset_id long, family string, split string, pixels array<double>")
    _, _, predicted = models.svm_on_pca(data, k=2, max_iter=2)
    assert "Broadcast" not in predicted._jdf.queryExecution().executedPlan().toString()
    assert predicted.count() == 9


def test_forests_grow_on_few_partitions():
    assert [models.forest_parts(n) for n in (10, 900_000, 5_000_000)] == [8, 8, 10]
