"""Upserts and streams: batch grouping, replays and restarts give the same tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from starsieve.operators import cleaning
from starsieve.plans import catalog, jobs
from starsieve.streaming import ingest
from tests.compare import assert_same_rows


def _rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_upsert_grouping_and_replay(spark, sf0001):
    raw = catalog.catalog_as_stored(spark, sf0001)
    cut = raw.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    once = jobs.upsert_batches(spark, tempfile.mkdtemp(prefix="upsert-a-"), raw)
    table = tempfile.mkdtemp(prefix="upsert-b-")
    jobs.upsert_batches(spark, table, raw.where(F.col("loaded_at") <= cut))
    jobs.upsert_batches(spark, table, raw.where(F.col("loaded_at") > cut))
    # Replaying an already merged batch changes nothing.
    twice = jobs.upsert_batches(spark, table, raw.where(F.col("loaded_at") <= cut))
    cols = once.columns
    assert_same_rows(_rows(twice.select(*cols), ["obj_ID"]), _rows(once, ["obj_ID"]), cols, ["obj_ID"])
    assert once.count() == raw.select("obj_ID").distinct().count()
    assert once.agg(F.sum("n_deliveries")).first()[0] == raw.count()


def test_upsert_in_any_order(spark, sf0001):
    raw = catalog.catalog_as_stored(spark, sf0001)
    once = jobs.upsert_batches(spark, tempfile.mkdtemp(prefix="upsert-c-"), raw)
    table = tempfile.mkdtemp(prefix="upsert-d-")
    odd = F.pmod(F.xxhash64("loaded_at"), F.lit(2)) == 1
    jobs.upsert_batches(spark, table, raw.where(odd))
    mixed = jobs.upsert_batches(spark, table, raw.where(~odd))
    assert_same_rows(_rows(mixed, ["obj_ID"]), _rows(once, ["obj_ID"]), once.columns, ["obj_ID"])


def test_catalog_stream_restart(spark, sf0001):
    src = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    raw = catalog.catalog_as_stored(spark, sf0001)
    cut = raw.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    raw.where(F.col("loaded_at") <= cut).coalesce(1).write.mode("append").parquet(src)
    ingest.catalog_ingest(spark, src, out, max_files=1)
    # More files arrive; the restarted stream resumes from its checkpoint.
    raw.where(F.col("loaded_at") > cut).coalesce(2).write.mode("append").parquet(src)
    clean = ingest.catalog_ingest(spark, src, out, max_files=1)
    expected = cleaning.latest_per_key(cleaning.good_rows(catalog.catalog(spark, sf0001)), "obj_ID", "loaded_at")
    cols = clean.columns
    assert_same_rows(_rows(clean, ["obj_ID"]), _rows(expected.select(*cols), ["obj_ID"]), cols, ["obj_ID"])
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    good = spark.read.parquet(f"{out}/good").count()
    assert quarantined + good == raw.count()


def test_hourly_counts_cover_every_row(spark, sf0001):
    from starsieve.session import table_path

    out = tempfile.mkdtemp(prefix="hourly-")
    counts = ingest.hourly_counts(spark, table_path(sf0001, "photo_catalog"), out)
    assert counts.agg(F.sum("n_rows")).first()[0] == catalog.catalog_as_stored(spark, sf0001).count()
