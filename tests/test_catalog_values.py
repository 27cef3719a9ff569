"""Values of catalogue jobs on small tables whose results are worked out here."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starsieve.operators import cleaning, features, profiling
from starsieve.plans import catalog, jobs
from starsieve.sources import csv_files
from starsieve.sources.tables import read_image_files


def test_quantiles_with_infinite_values_and_skewed_groups(spark, monkeypatch):
    from starsieve.functions import quantiles

    rng = np.random.default_rng(1)
    groups = {"a": rng.standard_normal(9000), "b": np.append(np.zeros(6000), rng.exponential(size=3000)), "c": np.array([3.5]), None: np.append(rng.standard_normal(99), [np.inf, -np.inf])}
    rows = [(k, float(v)) for k, values in groups.items() for v in values]
    data = spark.createDataFrame(rows, "g string, value double").repartition(5)
    probs = [0, 0.1, 0.5, 0.75, 1]
    for limit in (quantiles.LIMIT, 80):  # with and without a sketch of the brackets
        monkeypatch.setattr(quantiles, "LIMIT", limit)
        found = {r["g"]: r["q"] for r in quantiles.exact_quantiles(data, ["g"], probs).collect()}
        for k, values in groups.items():
            assert found[k][1:-1] == pytest.approx(np.quantile(values, probs[1:-1]).tolist())
            assert (found[k][0], found[k][-1]) == (values.min(), values.max())


def test_density_equals_the_direct_sum(spark):
    rng = np.random.default_rng(2)
    groups = {"a": rng.standard_normal(4000), "b": np.append(rng.exponential(size=500), 90.0), "c": np.full(5, 2.0)}
    data = spark.createDataFrame([(k, float(v)) for k, values in groups.items() for v in values], "class_name string, value double")
    found = profiling.kernel_density(data, "class_name", 50).toPandas().sort_values(["class_name", "point"])
    for k in "ab":
        x, own = groups[k], found[found.class_name == k]
        h = x.std(ddof=1) * len(x) ** -0.2
        direct = np.exp(-(((own.t.to_numpy()[:, None] - x) / h) ** 2) / 2).sum(axis=1) / (len(x) * h * np.sqrt(2 * np.pi))
        assert own.density.to_numpy() == pytest.approx(direct, rel=1e-9, abs=1e-15)
        assert own["median"].iloc[0] == pytest.approx(np.median(x))
    assert found[found.class_name == "c"].density.isna().all()


def test_correlation_of_a_few_pairs_far_from_the_mean(spark):
    rows = [(1e6 + i, 2e6 + 2 * i, None) for i in range(200)] + [(i % 7 * 1e-9, None, 1.0) for i in range(5000)]
    found = {(r["col_a"], r["col_b"]): (r["corr"], r["n_pairs"]) for r in profiling.correlation_matrix(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"]).collect()}
    assert found["a", "b"] == (pytest.approx(1), 200) == found["b", "a"]
    assert found["a", "c"] == (None, 5000) and found["b", "c"] == (None, 0)


def test_correlations_match_pandas(spark, sf0001):
    data = catalog.cleaned_encoded(spark, sf0001).select(*catalog.CLEAN_COLUMNS)
    expected = data.toPandas().astype(float).corr()
    for r in profiling.correlation_matrix(data, catalog.CLEAN_COLUMNS).collect():
        assert r["corr"] == pytest.approx(expected.loc[r["col_a"], r["col_b"]], abs=1e-9)


def test_distinct_times_when_clocks_are_set_back(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.createDataFrame([(1793511000,), (1793514600,)], "s long").select(F.timestamp_seconds("s").alias("t"))
        assert profiling.distinct_counts(times).first()["n_distinct"] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_filtered_rows_keep_nan(spark):
    rows = spark.createDataFrame([(1.0, float("nan")), (float("nan"), 1.0), (None, 2.0)], "u double, r double")
    kept = cleaning.filter_rows(rows, [("u", ">", 0)]).collect()
    assert len(kept) == 1 and np.isnan(kept[0]["r"])
    assert cleaning.filter_rows(rows, [("u", "!=", 1.0)]).count() == 2


def test_upsert_takes_each_batch_once(spark, sf0001, tmp_path):
    raw, table = catalog.catalog_as_stored(spark, sf0001), str(tmp_path / "current")
    cut = raw.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    early = raw.where(F.col("loaded_at") <= cut)
    jobs.upsert_batches(spark, table, early)
    jobs.upsert_batches(spark, table, early)
    assert os.listdir(f"{table}/current") == ["version=0"]
    totals = lambda df: tuple(df.agg(F.sum("n_deliveries"), F.count("*")).first())
    expected = raw.count(), raw.select("obj_ID").distinct().count()
    assert totals(jobs.upsert_batches(spark, table, raw)) == expected
    # A merge that broke off before its table was written is done again.
    os.rename(f"{table}/current/version=1/_SUCCESS", f"{table}/lost")
    assert totals(jobs.upsert_batches(spark, table, raw)) == expected


def history_rows(rows: pd.DataFrame) -> list[tuple]:
    """The statistics after every batch, each from the whole catalogue as it was then."""
    out = []
    for at in sorted(rows.loaded_at.unique()):
        now = rows[rows.loaded_at <= at].sort_values("loaded_at").drop_duplicates("obj_ID", keep="last")
        now = now[~(now[["u", "g", "z"]] == -9999).any(axis=1)]
        now = now.assign(class_code=now["class"].map({"GALAXY": 0, "STAR": 1, "QSO": 2}))
        for f in features.FEATURES:
            x = now[f].dropna()
            std = x.std(ddof=0) if x.nunique() > 1 else 0.0
            out.append((at, f, len(now), len(x), *((x.mean(), std, std or 1.0) if len(x) else (None, None, None))))
    return out


def test_scaler_history(spark, tmp_path):
    rng, start = np.random.default_rng(4), datetime(2026, 2, 1)
    rows = []
    for k in range(300):
        # Some objects come again, with another class, without a value, or with a sentinel.
        u = rng.choice([None, -9999.0, 18.5, 19.25], p=[0.1, 0.1, 0.4, 0.4])
        rows.append((int(rng.integers(0, 120)), start + timedelta(hours=k // 30), None if u is None else float(u), str(rng.choice(["GALAXY", "STAR", "dirty"])), float(rng.normal(20, 2))))
    rows = list({(r[0], r[1]): r for r in rows}.values())
    data = spark.createDataFrame(rows, "obj_ID long, loaded_at timestamp, u double, class string, g double")
    data = data.select("*", *[F.col("g").alias(c) for c in ("alpha", "delta", "r", "i")], F.lit(7.5).alias("z"))
    table = str(tmp_path / "history")
    for hours in (2, 2, 5, 20):
        found = features.update_scaler_history(data.where(F.col("loaded_at") <= F.lit(start + timedelta(hours=hours))), table)
    found = {(r["loaded_at"], r["feature"]): tuple(r)[2:] for r in found.collect()}
    expected = history_rows(data.toPandas())
    assert len(found) == len(expected)
    for at, feature, *values in expected:
        assert found[at.to_pydatetime(), feature] == pytest.approx(tuple(values), abs=1e-9)


def test_large_csv_files_are_read_in_splits(spark, sf0001, tmp_path):
    files = read_image_files(spark, os.path.join(sf0001, "catalog_csv_files.parquet")).where("length > 0")
    for r in files.select("path", "content").collect():
        (tmp_path / os.path.basename(r["path"])).write_bytes(r["content"])
    (tmp_path / "odd.csv").write_bytes(b"obj_ID,alpha\n1,\xff\n")  # made up: not UTF-8
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3k")
    spark.conf.set("spark.sql.files.openCostInBytes", "1k")
    try:
        whole, split = csv_files.read_csv_files(files), csv_files.read_csv_folder(spark, str(tmp_path))
        name = F.element_at(F.split("path", "/"), -1)
        for part in ("rows", "lines_aside", "files_aside"):
            a, b = (sorted(map(str, getattr(x, part).withColumn("path", name).where("path <> 'odd.csv'").collect())) for x in (whole, split))
            assert a == b
        assert split.rows.count() > 100 and split.files_aside.where("path like '%odd.csv'").count() == 1
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
