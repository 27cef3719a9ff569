"""Feature preparation: class encoding, feature/target separation, exact seeded split, scaling.

The split is exact (ceil(share * n) test rows) and a pure function of the key, the seed and the
kept set, without a global sort: rows are ordered by a seeded 64-bit hash of the key, hash buckets
are counted (one small table), and only the bucket holding the cut is ranked to find the last test
row. Scaling statistics are fitted on training rows only and applied through a one-row broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starsieve.functions.columns import CLASS_MAPPING, decode_class, encode_class
from starsieve.operators.cleaning import current_rows, drop_sentinel_rows, sentinel_mask
from starsieve.session import finished_versions, fresh_dir

# Predictors of redshift, in model order.
FEATURES = ["alpha", "delta", "u", "g", "r", "i", "z", "class_code"]
TARGET = "redshift"
# Top bits of the split hash used to bucket rows; the bucket table has at most 2^20 rows.
SPLIT_BUCKET_BITS = 20


def mapping_table(spark) -> DataFrame:
    """The fixed class mapping as a table (class_name, class_code)."""
    return spark.createDataFrame(list(CLASS_MAPPING.items()), "class_name string, class_code int")


def encode_classes(df: DataFrame, source: str = "class", target: str = "class_code") -> DataFrame:
    return df.withColumn(target, encode_class(source))


def encoding_report(df: DataFrame, source: str = "class") -> DataFrame:
    """Value counts before (class text) and after (class code) encoding, side by side."""
    return (
        df.groupBy(F.col(source).alias("class_text"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("class_code", encode_class("class_text"))
    )


def decode_classes(df: DataFrame, source: str = "class_code", target: str = "class_name") -> DataFrame:
    return df.withColumn(target, decode_class(source))


def kept_objects(catalog: DataFrame) -> DataFrame:
    """The modelling set: latest delivery per object, sentinel rows dropped, class encoded."""
    return encode_classes(drop_sentinel_rows(current_rows(catalog)))


def stored_objects(catalog: DataFrame) -> DataFrame:
    """Key, features and target of the modelling set, written once: split, scaler and models start from there.

    The class is encoded first, because rows without text need no sort to find the latest of each object.
    """
    rows = encode_classes(catalog).select("obj_ID", "loaded_at", *FEATURES, TARGET)
    path = fresh_dir(catalog.sparkSession, "kept_objects")
    drop_sentinel_rows(current_rows(rows)).drop("loaded_at").write.parquet(path)
    return catalog.sparkSession.read.parquet(path)


def features_and_target(kept: DataFrame, features=FEATURES, target: str = TARGET) -> DataFrame:
    """(obj_ID, features array<double> in model order, target)."""
    return kept.select(
        "obj_ID",
        F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
        F.col(target).alias("target"),
    )


def split_hash(key: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed).cast("int"), key)


def test_size(share: float, n: int) -> int:
    return int(math.ceil(share * n))


def with_split(kept: DataFrame, share: float = 0.2, seed: int = 42, key: str = "obj_ID") -> DataFrame:
    """Add split, with exactly ceil(share * n) 'test' rows; the key must be unique.

    Test rows are the ceil(share * n) smallest (hash(seed, key), key) pairs, so membership
    depends only on the keys and the seed, never on partitioning or file order.
    """
    shift = 64 - SPLIT_BUCKET_BITS
    hashed = kept.select(F.col(key).alias("_k")).withColumn("_h", split_hash(F.col("_k"), seed))
    hashed = hashed.withColumn("_b", F.shiftright("_h", shift))
    counts = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    # The bucket table holds at most 2^SPLIT_BUCKET_BITS rows, so one ordered window is bounded.
    w = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_cum", F.sum("_c").over(w)).withColumn("_n", F.sum("_c").over(Window.partitionBy(F.lit(1))))
    cum = cum.withColumn("_k", F.ceil(F.lit(float(share)) * F.col("_n").cast("double")).cast("bigint"))
    cut = (
        cum.where((F.col("_k") > 0) & (F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k")))
        .select(F.col("_b").alias("_cut_b"), (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_need"))
    )
    # cut holds at most one row: the bucket where the running count first reaches the test size.
    boundary = hashed.join(F.broadcast(cut), F.col("_b") == F.col("_cut_b"))
    rw = Window.partitionBy("_b").orderBy("_h", "_k")
    threshold = (
        boundary.withColumn("_rn", F.row_number().over(rw))
        .where(F.col("_rn") == F.col("_need"))
        .select(F.col("_h").alias("_th"), F.col("_k").alias("_tk"))
    )
    # threshold holds at most one row, so every row is split where it is.
    h = split_hash(F.col(key), seed)
    is_test = (h < F.col("_th")) | ((h == F.col("_th")) & (F.col(key) <= F.col("_tk")))
    split = F.when(F.coalesce(is_test, F.lit(False)), "test").otherwise("train")
    return kept.join(F.broadcast(threshold), how="left").withColumn("split", split).drop("_th", "_tk")


def train_test_split(kept: DataFrame, share: float = 0.2, seed: int = 42, key: str = "obj_ID") -> DataFrame:
    """(key, split) of :func:`with_split`."""
    return with_split(kept.select(key), share, seed, key)


def split_report(splits: DataFrame) -> DataFrame:
    """Rows and share of each split."""
    counts = splits.groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy(F.lit(1))))


@dataclass
class ScalerStats:
    """Standardisation fitted on training rows: one row per feature (feature, n, mean, std, scale)."""

    table: DataFrame
    wide: DataFrame
    features: list[str]


def scaler_fit(train: DataFrame, features=FEATURES) -> ScalerStats:
    """Mean and population std of each feature over training rows; scale = std, or 1 if std is 0."""
    exprs = []
    for i, c in enumerate(features):
        x = F.col(c).cast("double")
        exprs += [F.count(x).alias(f"n_{i}"), F.avg(x).alias(f"mean_{i}"), F.stddev_pop(x).alias(f"std_{i}")]
    wide = train.agg(*exprs)
    for i in range(len(features)):
        wide = wide.withColumn(f"scale_{i}", F.when(F.col(f"std_{i}") == 0, F.lit(1.0)).otherwise(F.col(f"std_{i}")))
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"n_{i}").cast("bigint").alias("n"),
                F.col(f"mean_{i}").alias("mean"),
                F.col(f"std_{i}").alias("std"),
                F.col(f"scale_{i}").alias("scale"),
            )
            for i, c in enumerate(features)
        ]
    )
    return ScalerStats(wide.select(F.inline(rows)), wide, list(features))


def scaler_stats_from_table(table: DataFrame) -> ScalerStats:
    """Rebuild fitted statistics from their stored (feature, n, mean, std, scale) table."""
    features = [r["feature"] for r in table.select("feature").collect()]
    aggs = []
    for i, c in enumerate(features):
        pick = F.col("feature") == c
        aggs += [
            F.max(F.when(pick, F.col("n"))).alias(f"n_{i}"),
            F.max(F.when(pick, F.col("mean"))).alias(f"mean_{i}"),
            F.max(F.when(pick, F.col("std"))).alias(f"std_{i}"),
            F.max(F.when(pick, F.col("scale"))).alias(f"scale_{i}"),
        ]
    return ScalerStats(table, table.agg(*aggs), features)


def scaler_transform(df: DataFrame, stats: ScalerStats, keep: list[str] | None = None) -> DataFrame:
    """(x - mean) / scale for each fitted feature (null stays null); other kept columns unchanged."""
    keep = keep or []
    # stats.wide holds exactly one row.
    joined = df.crossJoin(F.broadcast(stats.wide))
    scaled = [((F.col(c).cast("double") - F.col(f"mean_{i}")) / F.col(f"scale_{i}")).alias(c) for i, c in enumerate(stats.features)]
    return joined.select(*[F.col(k) for k in keep if k not in stats.features], *scaled)


def mean_std_report(df: DataFrame, features, stage: str, digits: int) -> DataFrame:
    """Mean and sample std of each feature, rounded half to even."""
    exprs = []
    for i, c in enumerate(features):
        exprs += [F.avg(F.col(c).cast("double")).alias(f"m_{i}"), F.stddev_samp(F.col(c).cast("double")).alias(f"s_{i}")]
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.lit(stage).alias("stage"),
                F.bround(F.col(f"m_{i}"), digits).alias("mean"),
                F.bround(F.col(f"s_{i}"), digits).alias("std"),
            )
            for i, c in enumerate(features)
        ]
    )
    return df.agg(*exprs).select(F.inline(rows))


def scaling_report(train_raw: DataFrame, train_scaled: DataFrame, features=FEATURES) -> DataFrame:
    """Training mean and sample std before (2 decimals) and after (4 decimals) scaling."""
    return mean_std_report(train_raw, features, "before", 2).unionByName(mean_std_report(train_scaled, features, "after", 4))


@dataclass
class PreparedSplits:
    """Everything a model needs: the kept rows with their split, fitted scaler and scaled rows."""

    kept: DataFrame
    labelled: DataFrame
    scaler: ScalerStats
    scaled: DataFrame


def prepare(catalog: DataFrame, share: float = 0.2, seed: int = 42) -> PreparedSplits:
    """Kept objects (stored), split, scaler fitted on train only, and scaled rows."""
    kept = stored_objects(catalog)
    labelled = with_split(kept, share, seed)
    scaler = scaler_fit(labelled.where(F.col("split") == "train"))
    scaled = scaler_transform(labelled, scaler, ["obj_ID", "split", TARGET]).select("obj_ID", "split", *FEATURES, TARGET)
    return PreparedSplits(kept, labelled, scaler, scaled)


# --- standardisation kept up to date ---------------------------------------------------------------

# Sums that add up and can be taken back, per feature: values, their distance from a fixed origin and its
# square, and a short number drawn from each value with its square, which tell whether all values are equal.
SUMS = ("n", "s", "ss", "t", "tt")
ORIGINS = {"alpha": 180.0, "delta": 20.0, "u": 20.0, "g": 20.0, "r": 20.0, "i": 20.0, "z": 20.0}


def _sums(sign: Column, features: list[str]) -> list[Column]:
    out = [F.sum(sign).alias("n_objects")]
    for i, c in enumerate(features):
        x = F.col(c).cast("double") + F.lit(0.0)
        away = x - F.lit(ORIGINS.get(c, 0.0))
        tag = F.pmod(F.xxhash64(x), F.lit(1 << 20)).cast("decimal(38,0)")
        known = F.when(x.isNotNull(), sign)
        out += [F.coalesce(F.sum(known * v), F.lit(0)).alias(f"{k}{i}") for k, v in zip(SUMS, (F.lit(1), away, away * away, tag, tag * tag), strict=True)]
    return out


def update_scaler_history(catalog: DataFrame, table: str, features: list[str] = FEATURES) -> DataFrame:
    """Mean and spread of each feature over the current cleaned catalogue, after every load batch.

    The folder ``table`` keeps one version per run: the latest row of every object, and the statistics
    of all batches so far with their sums. A run takes in the batches that are later than the last one
    it holds: a new delivery adds its object's values and takes back those of the row that it replaces,
    so earlier deliveries aren't read again. Batches must come in the order of their load times; one that
    was taken in is skipped. NaN must be null already.
    """
    spark = catalog.sparkSession
    done = finished_versions(spark, f"{table}/history")
    rows = encode_classes(catalog).select("obj_ID", "loaded_at", (~sentinel_mask(catalog)).alias("clean"), *features)
    rows = rows.dropDuplicates(["obj_ID", "loaded_at"]).withColumn("new", F.lit(True))
    history = spark.read.parquet(f"{table}/history/version={done[-1]}") if done else None
    if done:
        last = history.agg(F.max("loaded_at")).first()[0]
        rows = rows.where(F.col("loaded_at") > F.lit(last))
        if rows.isEmpty():
            return _scaler_rows(history, features)
        touched = spark.read.parquet(f"{table}/objects/version={done[-1]}")
        rows = rows.unionByName(touched.withColumn("new", F.lit(False)))
    by_time = Window.partitionBy("obj_ID").orderBy("loaded_at")
    # A row counts from its own batch on, until the object's next one takes it back.
    steps = rows.withColumn("until", F.lead("loaded_at").over(by_time))
    version = done[-1] + 1 if done else 0
    steps.where("until is null").drop("until", "new").write.mode("overwrite").parquet(f"{table}/objects/version={version}")
    change = F.explode(
        F.filter(
            F.array(
                F.when(F.col("new"), F.struct(F.col("loaded_at").alias("at"), F.lit(1).alias("sign"))),
                F.when(F.col("until").isNotNull(), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign"))),
            ),
            lambda c: c.isNotNull(),
        )
    ).alias("c")
    counted = steps.select("clean", *features, change).withColumn("sign", F.when(F.col("clean"), F.col("c.sign")).otherwise(0))
    changes = counted.groupBy(F.col("c.at").alias("loaded_at")).agg(*_sums(F.col("sign"), features))
    if done:
        changes = changes.unionByName(history.where(F.col("loaded_at") == F.lit(last)))
    # One row per load batch: a table that one task can add up.
    so_far = Window.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = [c for c in changes.columns if c != "loaded_at"]
    totals = changes.select("loaded_at", *[F.sum(c).over(so_far).cast(changes.schema[c].dataType).alias(c) for c in sums])
    if done:
        totals = totals.where(F.col("loaded_at") > F.lit(last)).unionByName(history)
    totals.write.mode("overwrite").parquet(f"{table}/history/version={version}")
    return _scaler_rows(spark.read.parquet(f"{table}/history/version={version}"), features)


def _scaler_rows(history: DataFrame, features: list[str]) -> DataFrame:
    each = F.array(*[F.struct(F.lit(c).alias("feature"), F.lit(ORIGINS.get(c, 0.0)).alias("origin"), *[F.col(f"{k}{i}").alias(k) for k in SUMS]) for i, c in enumerate(features)])
    rows = history.select("loaded_at", F.col("n_objects").cast("bigint").alias("n_objects"), F.inline(each)).withColumn("n", F.col("n").cast("bigint"))
    spread = F.sqrt(F.greatest(F.col("ss") / F.col("n") - F.pow(F.col("s") / F.col("n"), 2), F.lit(0.0)))
    equal = F.col("n") * F.col("tt") == F.col("t") * F.col("t")
    some = F.col("n") > 0
    std = F.when(some & equal, 0.0).when(some, spread)
    return rows.select(
        "loaded_at", "feature", "n_objects", "n", F.when(some, F.col("origin") + F.col("s") / F.col("n")).alias("mean"), std.alias("std"),
        F.when(some & equal, 1.0).when(some, spread).alias("scale"),
    )
