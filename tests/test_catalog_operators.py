"""Catalogue operators on small hand-built tables with odd rows, and on the sample tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from starsieve.functions.columns import encode_class
from starsieve.operators import cleaning, features, labels, profiling
from starsieve.plans import catalog

VALUES = [1.0, 1.0, 2.0, 2.0, 4.0, 20.0]


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame([(float(v),) for v in VALUES], "x double")


def test_moments_and_quartiles(small):
    row = profiling.describe_numeric(small).first()
    assert (row.q25, row.q50, row.q75) == (1.25, 2.0, 3.5)
    assert row.std == pytest.approx(7.429670, abs=1e-6)
    assert profiling.column_skewness(small).first().skewness == pytest.approx(2.335, abs=1e-9)
    mode = profiling.range_and_mode(small).first()
    assert (mode["mode"], mode.mode_count) == (1.0, 2)


def test_box_statistics(small):
    long = small.select(F.lit("x").alias("column_name"), F.col("x").alias("value"))
    row = profiling.box_stats_long(long, "column_name").first()
    assert (row.lower_fence, row.upper_fence) == (-2.125, 6.875)
    assert (row.lower_whisker, row.upper_whisker, row.n_outliers) == (1.0, 4.0, 1)


def test_constant_column(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "a double, b double")
    assert profiling.column_skewness(df, ["a"]).first().skewness == 0.0
    corr = {(r.col_a, r.col_b): r.corr for r in profiling.correlation_matrix(df, ["a", "b"]).collect()}
    assert corr[("a", "b")] is None and corr[("b", "b")] == 1.0


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (10.0,)], "x double")
    counts = [r.n for r in profiling.histogram(df, ["x"], 5).orderBy("bin").collect()]
    assert counts == [1, 0, 0, 0, 1]


def test_sentinel_rule_keeps_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (-9999.0,), (None,), (float("nan"),)], "u double")
    kept = cleaning.drop_sentinel_rows(df, ["u", "g"]).collect()
    assert len(kept) == 3
    report = cleaning.sentinel_report(df, ["u"]).first()
    assert (report.rows_removed, report.rows_left) == (1, 3)


def test_filter_rows_null_semantics(spark):
    df = spark.createDataFrame([(1.0,), (None,), (5.0,)], "u double")
    assert cleaning.filter_rows(df, [("u", "!=", 1.0)]).count() == 2
    assert cleaning.filter_rows(df, [("u", ">", 0.0)]).count() == 2
    assert cleaning.filter_rows(df, [("u", "==", 5.0), ("u", ">", 0.0)]).count() == 1


def test_class_encoding_is_exact(spark):
    # Made-up class text with case, space and accent variants, for the test.
    df = spark.createDataFrame([("GALAXY",), ("galaxy",), (" QSO",), ("QSO",), ("ÉTOILE",), (None,), ("STAR",)], "class string")
    codes = [r[0] for r in df.select(encode_class("class")).collect()]
    assert codes == [0, None, None, 2, None, None, 1]


def test_label_families(spark):
    df = spark.createDataFrame([(1, "Sb"), (2, "Sb"), (3, "Sc"), (4, "Er"), (5, None), (6, "")], "dr7objid long, gz2_class string")
    fam = {r.family: (r.n_labels, r.labels, r.n_rows) for r in labels.label_families(df).collect()}
    assert fam == {"S": (2, ["Sb", "Sc"], 3), "E": (1, ["Er"], 1)}
    tags = {r.label: (r.order_pos, r.n_rows, r.n_labels) for r in labels.distinct_labels(df).collect()}
    assert tags["Sb"] == (1, 2, 4) and tags[""] == (4, 1, 4)


def test_split_is_exact_and_independent_of_partitioning(spark):
    keys = spark.range(0, 1001).withColumnRenamed("id", "obj_ID")
    a = features.train_test_split(keys, 0.2, 42)
    b = features.train_test_split(keys.repartition(7), 0.2, 42)
    test_a = {r.obj_ID for r in a.where("split = 'test'").collect()}
    test_b = {r.obj_ID for r in b.where("split = 'test'").collect()}
    assert len(test_a) == math.ceil(0.2 * 1001) and test_a == test_b
    assert a.count() == 1001
    small = features.train_test_split(spark.range(0, 11).withColumnRenamed("id", "obj_ID"), 0.2, 42)
    assert small.where("split = 'test'").count() == 3
    assert features.train_test_split(spark.range(0, 0).withColumnRenamed("id", "obj_ID")).count() == 0


def test_scaler_ignores_test_rows(spark, sf001):
    p = features.prepare(catalog.catalog(spark, sf001))
    stats = {r.feature: r for r in p.scaler.table.collect()}
    train = p.scaled.where("split = 'train'")
    for c in features.FEATURES:
        row = train.agg(F.avg(c).alias("m"), F.stddev_pop(c).alias("s")).first()
        assert abs(row.m) < 1e-9
        assert row.s == pytest.approx(1.0 if stats[c].std > 0 else 0.0, abs=1e-9)
    # Changing test rows leaves the fitted statistics unchanged.
    tweaked = p.labelled.withColumn("u", F.when(F.col("split") == "test", F.lit(99.0)).otherwise(F.col("u")))
    again = features.scaler_fit(tweaked.where("split = 'train'")).table
    assert {r.feature: r.mean for r in again.collect()} == {k: v.mean for k, v in stats.items()}


def test_current_rows_keep_latest(spark):
    from datetime import datetime

    rows = [(1, datetime(2026, 2, 1), 0.1), (1, datetime(2026, 2, 3), 0.3), (1, datetime(2026, 2, 2), 0.2), (2, datetime(2026, 2, 1), 0.5)]
    df = spark.createDataFrame(rows, "obj_ID long, loaded_at timestamp, redshift double")
    got = {r.obj_ID: r.redshift for r in cleaning.current_rows(df).collect()}
    assert got == {1: 0.3, 2: 0.5}


def test_value_counts_ranks(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("c",), (None,)], "class string")
    got = {r.value: (r.n, r.rank_by_count, r.rank_by_value) for r in profiling.value_counts(df).collect()}
    assert got == {"b": (2, 1, 2), "a": (1, 2, 1), "c": (1, 3, 3)}


def test_odd_tables_run_through_profiles(spark, data_dir):
    odd = f"{data_dir}/odd"
    for fn in (catalog.overview, catalog.numeric_summary, catalog.skewness, catalog.correlations, catalog.histograms, catalog.splits):
        assert fn(spark, odd).count() > 0
