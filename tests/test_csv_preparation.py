"""One run from delivered CSV files to training tables, against plain counts."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starsieve.plans import jobs
from starsieve.session import fresh_dir


def test_reports_and_tables(spark, sf0001):
    out = fresh_dir(spark, "csv-preparation-test")
    found = {(r.report, r.item, r.metric): r.value for r in jobs.prepare_csv(spark, sf0001, out).collect()}
    rows = [tuple(r)[2:] for r in spark.read.parquet(f"{out}/loaded/rows").select("path", "line_no", "u", "g", "z", "class", "*").collect()]
    clean = {r for r in set(rows) if -9999.0 not in r[:3]}
    assert found["target", "redshift", "n_rows"] == len(rows)
    assert found["raw", "u", "n_missing"] == sum(r[0] is None for r in rows)
    assert found["invalid", "u", "n_sentinel"] == sum(r[0] == -9999 for r in rows)
    assert found["correlation", "u", "u"] == 1
    train = spark.read.parquet(f"{out}/scaled").where("split = 'train'")
    mean, spread = train.agg(F.avg("r"), F.stddev_pop("r")).first()
    assert abs(mean) < 1e-9 and abs(spread - 1) < 1e-9
    # Each line has its own place, so equal lines are told by their values alone.
    values = {r[6:] for r in clean}
    assert found["clean", "rows", "n_left"] == len(values) == found["split", "train", "n"] + found["split", "test", "n"]
    assert found["split", "test", "n"] == math.ceil(len(values) / 5)
    assert found["class", "QSO", "n"] == len({r[6:] for r in clean if r[3] == "QSO"})
    short = jobs.prepare_csv(spark, sf0001, profile=False).collect()
    assert {r.report for r in short} == {"clean", "class", "split"} and all(found[r.report, r.item, r.metric] == r.value for r in short)
