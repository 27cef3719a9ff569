"""Exact linear-interpolation quantiles from mergeable sketches and one exact count.

Spark's exact ``percentile`` keeps every distinct value of a group in one buffer, which does not
survive a high-cardinality column at scale. Here a first scan builds a KLL sketch per group, which
brackets each wanted rank between two values. A second scan counts the rows below the brackets and
the different values inside them, combined before the shuffle, and so finds the ranks exactly. Where
a bracket of a very large group would still hold too many values, a scan in between sketches the
bracket itself. No scan keeps a copy of the values, and infinite values are values like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsieve.session import fresh_dir

SKETCH = 4096
STEPS = 1024  # ranks at which a sketch is read
# How far a rank may be off by the sketch, in steps: three times its error of 0.1 % (at 99 % confidence).
SLACK = 3.1
BRACKET = (2 * SLACK + 2) / STEPS
LIMIT = 4_000_000  # values in a bracket that are counted one by one
FEW = 100_000  # brackets that are sent to every task


def _stored(df: DataFrame) -> DataFrame:
    path = fresh_dir(df.sparkSession, "quantile-brackets")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _bracket(first: Column, last: Column, n: Column) -> list[Column]:
    """Values of the sketch ``_s`` of n values that enclose the ranks first to last (from 0)."""
    grid = F.kll_sketch_get_quantile_double("_s", F.array(*[F.lit(k / STEPS) for k in range(STEPS + 1)]))
    low = F.greatest(F.lit(0), F.floor(first * STEPS / n - SLACK))
    high = F.least(F.lit(STEPS), F.ceil((last + 1) * STEPS / n + SLACK))
    return [F.get(grid, low.cast("int")).alias("_lo"), F.get(grid, high.cast("int")).alias("_hi")]


def _beside(data: DataFrame, brackets: DataFrame, keys: list[str]) -> DataFrame:
    """Each value with the brackets of its group that it doesn't exceed."""
    right = brackets.withColumnsRenamed({k: f"_{k}" for k in keys})
    if brackets.count() <= FEW:
        right = F.broadcast(right)
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return data.join(right, same & (F.col("_v") <= F.col("_hi"))).drop(*[f"_{k}" for k in keys])


def exact_quantiles(long: DataFrame, keys: list[str], probs, value: str = "value") -> DataFrame:
    """(keys..., q) where q is an array of the linear-interpolation quantiles at ``probs``.

    ``long`` holds one row per value; null and NaN are left out. Quantile p sits at position (n - 1)p of
    the ascending values; groups without values are absent. ``long`` is read two or three times.
    """
    probs = [float(p) for p in probs]
    data = long.select(*keys, (F.col(value).cast("double") + F.lit(0.0)).alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    sketches = data.groupBy(*keys).agg(F.count("*").alias("_n"), F.kll_sketch_agg_double("_v", SKETCH).alias("_s")).where("_n > 0")
    wanted = F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("_t", "_p")
    ranks = sketches.select("*", wanted).withColumn("_at", (F.col("_n") - 1) * F.col("_p"))
    ranks = ranks.withColumn("_first", F.floor("_at")).withColumn("_last", F.ceil("_at"))
    here = [*keys, "_t", "_first", "_last", (F.col("_at") - F.col("_first")).alias("_share")]
    brackets = _stored(ranks.select(*here, (F.col("_n") * BRACKET).alias("_size"), *_bracket(F.col("_first"), F.col("_last"), F.col("_n"))))
    while (brackets.where("_lo < _hi").agg(F.max("_size")).first()[0] or 0) > LIMIT:
        inside = F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))
        names = [*keys, "_t", "_first", "_last", "_share"]
        found = _beside(data, brackets, keys).groupBy(*names).agg(
            F.count("*").alias("_all"), F.count(inside).alias("_n"), F.kll_sketch_agg_double(inside, SKETCH).alias("_s")
        )
        below = F.col("_all") - F.col("_n")
        brackets = _stored(found.select(*names, (F.col("_n") * BRACKET).alias("_size"), *_bracket(F.col("_first") - below, F.col("_last") - below, F.col("_n"))))

    group = [*keys, "_t", "_first", "_last", "_share"]
    # Everything below a bracket counts as one value, null, which comes first.
    counts = _beside(data, brackets, keys).groupBy(*group, F.when(F.col("_v") >= F.col("_lo"), F.col("_v")).alias("_w")).agg(F.count("*").alias("_c"))
    up_to = F.sum("_c").over(Window.partitionBy(*group).orderBy("_w"))
    placed = counts.withColumn("_up_to", up_to)
    found = placed.groupBy(*group).agg(F.min_by("_w", F.when(F.col("_up_to") > F.col("_first"), F.col("_up_to"))).alias("_a"), F.min_by("_w", F.when(F.col("_up_to") > F.col("_last"), F.col("_up_to"))).alias("_b"))
    missed = F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double")
    a, b = (F.coalesce(F.col(c), missed) for c in ("_a", "_b"))
    between = F.when((a == b) | (F.col("_share") == 0), a).otherwise(a + (b - a) * F.col("_share"))
    rows = found.select(*keys, F.struct("_t", between.alias("_q")).alias("_r"))
    return rows.groupBy(*keys).agg(F.transform(F.array_sort(F.collect_list("_r")), lambda r: r["_q"]).alias("q"))
