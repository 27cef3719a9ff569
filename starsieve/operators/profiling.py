"""Table profiling: shape, missing values, cardinality, moments, quantiles, modes, frequencies.

Design: per-column statistics are computed in one wide aggregation (map-side partial aggregation,
one tiny row per partition crosses the network) and then turned into one row per column by
exploding an array of structs built from that single result row. Statistics that need the value
distribution itself (modes, distinct counts, frequencies) use one long-form ``(column, value)``
hash aggregation, which partially aggregates before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from starsieve.functions.columns import (
    SENTINEL,
    SENTINEL_FILTERS,
    is_missing,
    nan_to_null,
    normalize_zero,
    numeric_columns,
)
from starsieve.functions.quantiles import exact_quantiles
from starsieve.functions.ranking import with_global_position
from starsieve.operators.cleaning import present

QUARTILES = (0.25, 0.5, 0.75)


def per_column(df: DataFrame, cols: list[str], stats: dict[str, Callable[[Column], Column]], name: str = "column_name") -> DataFrame:
    """One row per column with the named statistics, from a single wide aggregation."""
    exprs = [fn(F.col(c)).alias(f"{s}__{i}") for i, c in enumerate(cols) for s, fn in stats.items()]
    wide = df.agg(*exprs)
    rows = F.array(
        *[F.struct(F.lit(c).alias(name), *[F.col(f"{s}__{i}").alias(s) for s in stats]) for i, c in enumerate(cols)]
    )
    return wide.select(F.inline(rows))


def as_double(df: DataFrame, cols: list[str]) -> DataFrame:
    """The listed columns as double with NaN as null and -0.0 as 0.0."""
    return df.select(*[normalize_zero(nan_to_null(F.col(c).cast("double"))).alias(c) for c in cols])


def long_values(df: DataFrame, cols: list[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """Unpivot the listed (same-typed) columns to (column_name, value), non-missing values only."""
    return df.unpivot([], cols, name, value).where(F.col(value).isNotNull())


# --- shape and missing values -------------------------------------------------------------


def table_overview(df: DataFrame) -> DataFrame:
    """Per column: position, name, Spark type, total rows, column count, non-missing count."""
    fields = df.schema.fields
    stats = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(~is_missing(f.name, f.dataType)).alias(f"nn__{i}") for i, f in enumerate(fields)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("n_rows").alias("n_rows"),
                F.lit(len(fields)).alias("n_columns"),
                F.col(f"nn__{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return stats.select(F.inline(rows))


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: rows where the value is null or a float NaN."""
    exprs = [F.count_if(is_missing(f.name, f.dataType)).alias(f"m__{i}") for i, f in enumerate(df.schema.fields)]
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"m__{i}").alias("n_missing")) for i, f in enumerate(df.schema.fields)])
    return df.agg(*exprs).select(F.inline(rows))


def missing_profile(df: DataFrame, stage: str) -> DataFrame:
    """Per column of one stage: n_rows, n_columns, n_missing."""
    fields = df.schema.fields
    stats = df.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count_if(is_missing(f.name, f.dataType)).alias(f"m__{i}") for i, f in enumerate(fields)])
    rows = F.array(
        *[
            F.struct(
                F.lit(stage).alias("stage"),
                F.lit(f.name).alias("column_name"),
                F.col("n_rows"),
                F.lit(len(fields)).alias("n_columns"),
                F.col(f"m__{i}").alias("n_missing"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return stats.select(F.inline(rows))


# --- cardinality --------------------------------------------------------------------------


def _comparable_text(f: T.StructField) -> Column:
    """A text form of a value that is equal exactly when the values are equal (-0.0 = 0.0)."""
    c = F.col(f.name)
    if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
        c = normalize_zero(nan_to_null(c))
    if isinstance(f.dataType, T.TimestampType):
        c = F.unix_micros(c)  # local times repeat when clocks are set back
    return c.cast("string")


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct non-missing values per column, with a constant-column flag.

    Values are unpivoted to (column, text) and de-duplicated by one hash aggregation that removes
    repeats map-side before the shuffle; each column's count is then a small second aggregation.
    """
    fields = df.schema.fields
    names = [f.name for f in fields]
    long = df.select(*[_comparable_text(f).alias(f.name) for f in fields]).unpivot([], names, "column_name", "value")
    counts = long.where(F.col("value").isNotNull()).distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    order = df.sparkSession.createDataFrame([(n,) for n in names], "column_name string")
    return (
        order.join(counts, "column_name", "left")
        .select("column_name", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"))
        .withColumn("is_constant", F.col("n_distinct") == 1)
    )


def distinct_counts_approx(df: DataFrame, rsd: float = 0.05) -> DataFrame:
    """HyperLogLog++ distinct counts per column in one aggregation with fixed-size buffers."""
    fields = df.schema.fields
    exprs = [F.approx_count_distinct(_comparable_text(f), rsd).alias(f"d__{i}") for i, f in enumerate(fields)]
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"d__{i}").cast("bigint").alias("n_distinct_approx")) for i, f in enumerate(fields)])
    return df.agg(*exprs).select(F.inline(rows))


# --- moments and quantiles -----------------------------------------------------------------


def describe_numeric(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each numeric column, as double.

    Moments come from one wide aggregation; the quartiles from exact range refinement over the
    long form, which needs bounded memory per task whatever the column cardinality.
    """
    cols = cols or numeric_columns(df)
    d = as_double(df, cols)
    stats = per_column(d, cols, {"n": lambda c: F.count(c), "mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max})
    q = exact_quantiles(long_values(d, cols), ["column_name"], QUARTILES)
    return stats.join(q, "column_name", "left").select(
        "column_name",
        F.col("n").cast("bigint").alias("n"),
        "mean",
        "std",
        "min",
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"),
        "max",
    )


def quantiles(df: DataFrame, probs=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99), cols: list[str] | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation: column_name, p, n, value; columns without values are absent."""
    cols = cols or numeric_columns(df)
    values = long_values(as_double(df, cols), cols)
    sizes = values.where("value is not null").groupBy("column_name").agg(F.count("*").alias("n"))
    found = exact_quantiles(values, ["column_name"], probs)
    rows = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.col("q")[k].alias("value")) for k, p in enumerate(probs)])
    return sizes.join(found, "column_name").select("column_name", "n", F.inline(rows)).select("column_name", "p", "n", "value")


def skew_band(s: Column) -> Column:
    a = F.abs(s)
    return F.when(a < 0.5, "symmetric").when(a <= 1, "moderate").when(a > 1, "high")


def column_skewness(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Sample-adjusted skewness sqrt(n(n-1))/(n-2) * m3/m2^1.5, rounded to 3 decimals, ranked."""
    cols = cols or numeric_columns(df)
    d = as_double(df, cols)
    stats = per_column(d, cols, {"n": F.count, "g1": F.skewness, "lo": F.min, "hi": F.max})
    n = F.col("n").cast("double")
    adjusted = (
        F.when(F.col("n") < 3, F.lit(None).cast("double"))
        .when(F.col("lo") == F.col("hi"), F.lit(0.0))
        .otherwise(F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2))
    )
    out = stats.select("column_name", F.round(adjusted, 3).alias("skewness"))
    # One row per column: this window orders a result bounded by the schema width.
    w = Window.orderBy(F.col("skewness").desc_nulls_last(), F.col("column_name"))
    return out.select("column_name", "skewness", skew_band(F.col("skewness")).alias("band"), F.row_number().over(w).alias("rank"))


def sentinel_counts(df: DataFrame, cols=SENTINEL_FILTERS, sentinel: float = SENTINEL) -> DataFrame:
    """Rows equal to the sentinel in each listed column that exists."""
    cols = present(df, cols)
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, n_sentinel bigint")
    return per_column(df, cols, {"n_sentinel": lambda c: F.count_if(F.coalesce(c == F.lit(sentinel), F.lit(False)))})


def value_frequencies(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value, n) over the listed columns as double; null, NaN dropped, -0.0 = 0.0."""
    return long_values(as_double(df, cols), cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def modes(freq: DataFrame, keys: list[str]) -> DataFrame:
    """Most frequent value per key group from a frequency table; ties go to the smallest value."""
    best = F.max_by(F.struct(F.col("value"), F.col("n")), F.struct(F.col("n"), -F.col("value")))
    return freq.groupBy(*keys).agg(best.alias("_m")).select(*keys, F.col("_m.value").alias("mode"), F.col("_m.n").alias("mode_count"))


def range_and_mode(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Min, max, most frequent value (smallest on ties) and its count per numeric column."""
    cols = cols or numeric_columns(df)
    d = as_double(df, cols)
    ranges = per_column(d, cols, {"min": F.min, "max": F.max})
    m = modes(value_frequencies(df, cols), ["column_name"])
    return ranges.join(m, "column_name", "left").select("column_name", "min", "max", "mode", F.col("mode_count").cast("bigint"))


def value_counts_all_columns(df: DataFrame, cols: list[str] | None = None, sentinel: float = SENTINEL) -> DataFrame:
    """Frequency of every value of every numeric column, leaving out the sentinel."""
    cols = cols or numeric_columns(df)
    freq = value_frequencies(df, cols)
    return freq.where(F.col("value") != F.lit(sentinel)).select("column_name", "value", F.col("n").cast("bigint"))


def value_counts(df: DataFrame, column: str = "class") -> DataFrame:
    """Frequency of each non-missing value of one column, ranked by count and by value.

    Both ranks are global positions computed with range partitioning, not a one-task window,
    because a key-like column has as many values as rows.
    """
    f = df.schema[column]
    c = nan_to_null(F.col(column)) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(column)
    if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
        c = normalize_zero(c)
    typed = df.select(c.alias("_v")).where(F.col("_v").isNotNull())
    counts = typed.groupBy("_v").agg(F.count(F.lit(1)).alias("n"))
    by_count = with_global_position(counts, [F.col("n").desc(), F.col("_v").asc()], "rank_by_count")
    by_value = with_global_position(by_count, [F.col("_v").asc()], "rank_by_value")
    return by_value.select(
        F.col("_v").cast("string").alias("value"),
        F.col("n").cast("bigint"),
        F.col("rank_by_count").cast("int"),
        F.col("rank_by_value").cast("int"),
    )


def conditional_value_counts(df: DataFrame, predicate: Column, column: str = "class") -> DataFrame:
    """Value mix of one column among the rows satisfying a predicate (null is its own value)."""
    kept = df.where(F.coalesce(predicate, F.lit(False)))
    counts = kept.groupBy(F.col(column).alias("class_value")).agg(F.count(F.lit(1)).alias("n"))
    total = kept.agg(F.count(F.lit(1)).alias("_total"))
    # total holds exactly one row.
    return counts.crossJoin(F.broadcast(total)).select("class_value", "n", (F.col("n") / F.col("_total")).alias("share"))


# --- target profiles ---------------------------------------------------------------------


def _sign_counts(x: Column) -> list[Column]:
    return [
        F.count_if(x == 0).alias("n_zero"),
        F.count_if(x < 0).alias("n_negative"),
        F.count_if(x > 0).alias("n_positive"),
    ]


def target_profile(df: DataFrame, column: str = "redshift") -> DataFrame:
    """Range, centre, spread, mode, distinct count and sign counts/shares of one column."""
    x = normalize_zero(nan_to_null(F.col(column)))
    base = df.select(x.alias("x"))
    stats = base.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.count_distinct("x").alias("n_distinct"),
        *_sign_counts(F.col("x")),
    )
    freq = base.where(F.col("x").isNotNull()).groupBy(F.col("x").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    mode = freq.agg(F.max_by(F.col("value"), F.struct(F.col("n"), -F.col("value"))).alias("mode"))
    median = exact_quantiles(base.where(F.col("x").isNotNull()).select(F.col("x").alias("value")), [], [0.5])
    mode = mode.crossJoin(median.select(F.col("q")[0].alias("median")))
    n_rows = F.col("n_rows").cast("double")

    def pct(c: str) -> Column:
        return F.when(F.col("n_rows") > 0, 100.0 * F.col(c) / n_rows)

    # Both sides hold at most one row.
    return stats.join(mode, how="left").select(
        "n_rows", "min", "max", "mean", "median", "std", "mode",
        F.col("n_distinct").cast("bigint"), "n_zero", "n_negative", "n_positive",
        pct("n_zero").alias("pct_zero"), pct("n_negative").alias("pct_negative"), pct("n_positive").alias("pct_positive"),
    )


def _positive_medians(df: DataFrame, group: str | None, column: str) -> DataFrame:
    x = nan_to_null(F.col(column))
    keys = [F.col(group).alias("class_value")] if group else []
    pos = df.select(*keys, x.alias("value")).where(F.col("value") > 0)
    return exact_quantiles(pos, ["class_value"] if group else [], [0.5]).select(
        *(["class_value"] if group else []), F.col("q")[0].alias("median_above")
    )


def sign_profile(df: DataFrame, group: str = "class", column: str = "redshift") -> DataFrame:
    """Per group value: total rows, counts above/at/below zero, share above, stats of positives."""
    x = nan_to_null(F.col(column))
    pos = F.when(x > 0, x)
    stats = df.groupBy(F.col(group).alias("class_value")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(x > 0).alias("above_zero"),
        F.count_if(x == 0).alias("at_zero"),
        F.count_if(x < 0).alias("below_zero"),
        (100.0 * F.count_if(x > 0) / F.count(F.lit(1))).alias("pct_above"),
        F.min(pos).alias("min_above"),
        F.max(pos).alias("max_above"),
        F.avg(pos).alias("mean_above"),
    )
    med = _positive_medians(df, group, column).withColumnRenamed("class_value", "_cv")
    # One row per group value on each side; the group value may be null.
    return stats.join(med, stats["class_value"].eqNullSafe(med["_cv"]), "left").drop("_cv")


def subgroup_sign_profile(df: DataFrame, class_value: str = "STAR", group: str = "class", column: str = "redshift") -> DataFrame:
    """The sign profile of one group value; a value absent from the data gives total 0."""
    x = nan_to_null(F.col(column))
    pos = F.when(x > 0, x)
    sub = df.where(F.col(group) == F.lit(class_value))
    stats = sub.agg(
        F.lit(class_value).alias("class_value"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(x > 0).alias("above_zero"),
        F.count_if(x == 0).alias("at_zero"),
        F.count_if(x < 0).alias("below_zero"),
        F.when(F.count(F.lit(1)) > 0, 100.0 * F.count_if(x > 0) / F.count(F.lit(1))).alias("pct_above"),
        F.min(pos).alias("min_above"),
        F.max(pos).alias("max_above"),
        F.avg(pos).alias("mean_above"),
    )
    # Both sides hold at most one row.
    return stats.join(_positive_medians(sub, None, column), how="left")


def grouped_profile(df: DataFrame, group: str, column: str = "redshift") -> DataFrame:
    """Target profile per group over non-missing values, with the group's mode."""
    x = normalize_zero(nan_to_null(F.col(column)))
    base = df.select(F.col(group).alias("_g"), x.alias("x")).where(F.col("x").isNotNull())
    stats = base.groupBy("_g").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        *_sign_counts(F.col("x")),
    )
    freq = base.groupBy("_g", F.col("x").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    m = modes(freq, ["_g"])
    med = exact_quantiles(base.select("_g", F.col("x").alias("value")), ["_g"], [0.5]).select("_g", F.col("q")[0].alias("median"))
    return stats.join(m, "_g", "left").join(med, "_g", "left")


# --- distributions -----------------------------------------------------------------------


def bin_index(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Equal-width bin 1..bins over [lo, hi], last bin closed; computed in double."""
    return F.least(F.lit(bins).cast("bigint"), F.floor(F.lit(float(bins)) * (x - lo) / (hi - lo)) + 1).cast("int")


def widened(lo: Column, hi: Column) -> tuple[Column, Column]:
    """A constant range [v, v] becomes [v - 0.5, v + 0.5]."""
    return F.when(lo == hi, lo - 0.5).otherwise(lo), F.when(lo == hi, hi + 0.5).otherwise(hi)


def histogram_long(long: DataFrame, bins: int = 50, key: str = "column_name") -> DataFrame:
    """Equal-width bin counts per key from (key, value) rows; empty bins are included.

    The per-key range is a small aggregate (one row per key) joined back with a broadcast; the
    bin grid is generated from that same small table.
    """
    ranges = long.groupBy(key).agg(F.min("value").alias("_lo0"), F.max("value").alias("_hi0"))
    lo, hi = widened(F.col("_lo0"), F.col("_hi0"))
    ranges = ranges.select(key, lo.alias("_lo"), hi.alias("_hi"))
    counts = (
        long.join(F.broadcast(ranges), key)
        .groupBy(key, bin_index(F.col("value"), F.col("_lo"), F.col("_hi"), bins).alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = ranges.select(key, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    w = F.col("_hi") - F.col("_lo")
    return grid.join(counts, [key, "bin"], "left").select(
        key,
        F.col("bin").cast("int"),
        (F.col("_lo") + (F.col("bin") - 1) * w / bins).alias("lower"),
        (F.col("_lo") + F.col("bin") * w / bins).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def histogram(df: DataFrame, cols: list[str] | None = None, bins: int = 50, floor: float | None = None) -> DataFrame:
    """Equal-width histograms of numeric columns; optionally only values above ``floor``."""
    cols = cols or numeric_columns(df)
    long = long_values(as_double(df, cols), cols)
    if floor is not None:
        long = long.where(F.col("value") > F.lit(floor))
    return histogram_long(long, bins)


def box_stats_long(long: DataFrame, key: str) -> DataFrame:
    """Quartiles, 1.5 IQR fences, whiskers and outlier counts per key of (key, value) rows."""
    q = exact_quantiles(long, [key], QUARTILES)
    q = q.select(key, F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    q = q.withColumn("lower_fence", F.col("q1") - 1.5 * F.col("iqr")).withColumn("upper_fence", F.col("q3") + 1.5 * F.col("iqr"))
    v = F.col("value")
    # q holds one row per key (a column or a class), so it is broadcast to the scan.
    tails = (
        long.join(F.broadcast(q.select(key, "lower_fence", "upper_fence")), key)
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(F.when(v >= F.col("lower_fence"), v)).alias("lower_whisker"),
            F.max(F.when(v <= F.col("upper_fence"), v)).alias("upper_whisker"),
            F.count_if((v < F.col("lower_fence")) | (v > F.col("upper_fence"))).alias("n_outliers"),
        )
    )
    return q.join(tails, key).select(
        key, F.col("n").cast("bigint"), "q1", "median", "q3", "iqr", "lower_fence", "upper_fence",
        "lower_whisker", "upper_whisker", F.col("n_outliers").cast("bigint"),
    )


def box_stats(df: DataFrame, cols=("u", "g", "r", "i", "z", "redshift")) -> DataFrame:
    cols = list(cols)
    return box_stats_long(long_values(as_double(df, cols), cols), "column_name")


CELLS = 8  # cells in a bandwidth
POWERS = 13  # power sums kept of each cell


def kernel_density(values: DataFrame, key: str, points: int = 100) -> DataFrame:
    """Gaussian KDE per key at ``points`` evenly spaced points from min to max.

    Bandwidth h = sample std * n^(-1/5). Values are summed up in cells of an eighth of h: with u a value's
    distance from its cell's middle and t that of a point, both in h, exp(-(t - u)^2 / 2) is exp(-t^2 / 2)
    times a power series in u. So a few power sums stand for all values of a cell, and the number of
    exponentials doesn't grow with the rows. The outcome equals the sum over all values to 1e-10.
    """
    stats = values.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.stddev_samp("value").alias("_sd"),
    )
    med = exact_quantiles(values, [key], [0.5]).select(key, F.col("q")[0].alias("median"))
    stats = stats.join(med, key).withColumn("_h", F.col("_sd") * F.pow(F.col("n").cast("double"), -0.2))
    placed = values.join(stats.select(key, "min", "_h").where("_h > 0"), key).withColumn("_x", (F.col("value") - F.col("min")) / F.col("_h"))
    placed = placed.withColumn("_cell", F.floor(F.col("_x") * CELLS)).withColumn("_u", F.col("_x") - (F.col("_cell") + 0.5) / CELLS)
    cells = placed.groupBy(key, "_cell").agg(*[F.sum(F.pow("_u", F.lit(k))).alias(f"_m{k}") for k in range(POWERS)])
    # The series' factor of t^m collects the power sums m, m + 2, ... (Hermite polynomials, by powers of t).
    factor = lambda m: sum(
        ((-1) ** j / (math.factorial(j) * math.factorial(m) * 2**j) * F.col(f"_m{m + 2 * j}") for j in range((POWERS - m + 1) // 2)), F.lit(0.0)
    )
    cells = cells.select(key, "_cell", F.array(*[factor(m) for m in reversed(range(POWERS))]).alias("_factors"))
    step = (F.col("max") - F.col("min")) / (points - 1)
    grid = stats.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    t = F.col("point") * step / F.col("_h") - (F.col("_cell") + 0.5) / CELLS
    near = cells.join(stats.select(key, "min", "max", "_h"), key).withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    near = near.withColumn("_t", t).where("abs(_t) < 39")  # beyond, the exponential is 0
    series = F.aggregate("_factors", F.lit(0.0), lambda total, x: total * F.col("_t") + x)
    found = near.groupBy(key, "point").agg(F.sum(F.exp(-F.col("_t") * F.col("_t") / 2) * series).alias("_sum"))
    norm = F.col("n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    density = F.when(F.col("_h") > 0, F.greatest(F.coalesce("_sum", F.lit(0.0)), F.lit(0.0)) / norm)
    return grid.join(found, [key, "point"], "left").select(
        key, "point", (F.col("min") + F.col("point") * step).alias("t"), density.alias("density"), "mean", "median", "min", "max"
    )


# --- relationships -----------------------------------------------------------------------


def _pair_corr(a: str, b: str) -> list[Column]:
    ca, cb = F.col(a), F.col(b)
    n = F.regr_count(cb, ca)
    sxx, syy, sxy = F.regr_sxx(cb, ca), F.regr_syy(cb, ca), F.regr_sxy(cb, ca)
    corr = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
    return [corr, n]


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pairwise-complete Pearson correlation for every ordered pair.

    Rows are grouped by which of their columns are null. A group is complete in all columns that it
    has, so its products, taken around its own means, serve every pair of them; groups are then merged
    pair by pair. A pair with fewer than two complete rows or with a constant side gives null.
    """
    known = range(len(cols))
    data = df.select(*[normalize_zero(nan_to_null(F.col(c).cast("double"))).alias(f"x{i}") for i, c in enumerate(cols)])
    data = data.withColumn("pattern", F.concat(*[F.when(F.col(f"x{i}").isNull(), "0").otherwise("1") for i in known]))
    own = data.groupBy("pattern").agg(
        F.count(F.lit(1)).alias("n"),
        *[f(f"x{i}").alias(f"{name}{i}") for i in known for name, f in (("mean", F.avg), ("min", F.min), ("max", F.max))],
    )
    means = own.select("pattern", *[f"mean{i}" for i in known])
    # At most 2^columns groups; a long list of columns leaves the way of joining to Spark.
    near = data.join(F.broadcast(means) if len(cols) <= 12 else means, "pattern")
    near = near.select("pattern", *[F.coalesce(F.col(f"x{i}") - F.col(f"mean{i}"), F.lit(0.0)).alias(f"x{i}") for i in known])
    pairs = [(i, j) for i in known for j in known if i <= j]
    products = near.groupBy("pattern").agg(*[F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{i}_{j}") for i, j in pairs])
    part = lambda i, j: F.when(
        F.col(f"mean{i}").isNotNull() & F.col(f"mean{j}").isNotNull(),
        F.struct(
            F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b"), "n",
            *[F.col(f"{name}{k}").alias(f"{name}_{side}") for side, k in (("a", i), ("b", j)) for name in ("mean", "min", "max")],
            F.col(f"p{i}_{i}").alias("aa"), F.col(f"p{j}_{j}").alias("bb"), F.col(f"p{min(i, j)}_{max(i, j)}").alias("ab"),
        ),
    )
    every = [(i, j) for i in known for j in known]
    groups = own.join(products, "pattern").select(F.inline(F.filter(F.array(*[part(i, j) for i, j in every]), lambda x: x.isNotNull())))
    of_pair = Window.partitionBy("col_a", "col_b")
    apart = lambda side: F.col(f"mean_{side}") - F.sum(F.col("n") * F.col(f"mean_{side}")).over(of_pair) / F.sum("n").over(of_pair)
    groups = groups.withColumns({"da": apart("a"), "db": apart("b")})
    total = groups.groupBy("col_a", "col_b").agg(
        F.sum("n").alias("n"),
        *[F.sum(F.col(x + y) + F.col("n") * F.col(f"d{x}") * F.col(f"d{y}")).alias(x + y) for x, y in ("aa", "bb", "ab")],
        *[(F.min(f"min_{side}") < F.max(f"max_{side}")).alias(f"varies_{side}") for side in "ab"],
    )
    corr = F.when(F.col("col_a") == F.col("col_b"), 1.0).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("ab") / (F.sqrt("aa") * F.sqrt("bb")))))
    names = df.sparkSession.createDataFrame([(cols[i], cols[j]) for i, j in every], "col_a string, col_b string")
    return names.join(total, ["col_a", "col_b"], "left").select(
        "col_a", "col_b", F.when((F.col("n") >= 2) & F.col("varies_a") & F.col("varies_b"), corr).alias("corr"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n_pairs")
    )


def target_correlations(df: DataFrame, cols: list[str], target: str = "redshift") -> DataFrame:
    """Signed Pearson correlation of each column with the target, ranked descending."""
    exprs = [_pair_corr(c, target)[0].alias(f"c_{i}") for i, c in enumerate(cols)]
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c_{i}").alias("corr")) for i, c in enumerate(cols)])
    out = df.select(*[F.col(c).cast("double") for c in cols]).agg(*exprs).select(F.inline(rows))
    # One row per column: the window orders a result bounded by the schema width.
    w = Window.orderBy(F.col("corr").desc_nulls_last(), F.col("column_name"))
    return out.select("column_name", "corr", F.row_number().over(w).alias("rank"))


def joint_bins(df: DataFrame, features: list[str], target: str = "redshift", bins: int = 50) -> DataFrame:
    """2-D equal-width bin counts of each feature against the target over complete pairs."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])).alias("_p"),
        F.col(target).cast("double").alias("y"),
    ).select("_p.feature", "_p.x", "y")
    long = long.where(F.col("x").isNotNull() & ~F.isnan("x") & F.col("y").isNotNull() & ~F.isnan("y"))
    r = long.groupBy("feature").agg(F.min("x").alias("xl"), F.max("x").alias("xh"), F.min("y").alias("yl"), F.max("y").alias("yh"))
    xl, xh = widened(F.col("xl"), F.col("xh"))
    yl, yh = widened(F.col("yl"), F.col("yh"))
    r = r.select("feature", xl.alias("_xl"), xh.alias("_xh"), yl.alias("_yl"), yh.alias("_yh"))
    return (
        long.join(F.broadcast(r), "feature")
        .groupBy(
            "feature",
            bin_index(F.col("x"), F.col("_xl"), F.col("_xh"), bins).alias("x_bin"),
            bin_index(F.col("y"), F.col("_yl"), F.col("_yh"), bins).alias("y_bin"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )


# --- approximate summaries -----------------------------------------------------------------


def approx_quantiles(df: DataFrame, cols: list[str] | None = None, probs=QUARTILES, rank_error: float = 0.001) -> DataFrame:
    """Greenwald-Khanna quantiles in fixed memory per column; rank error at most rank_error * n."""
    cols = cols or numeric_columns(df)
    accuracy = int(round(10.0 / rank_error))  # finer than asked: Spark's own bound is not kept to the row
    d = as_double(df, cols)
    stats = per_column(d, cols, {"n": F.count, "q": lambda c: F.percentile_approx(c, list(probs), accuracy)})
    rows = F.array(*[F.struct(F.lit(p).alias("p"), F.col("q")[k].alias("value")) for k, p in enumerate(probs)])
    return stats.where(F.col("n") > 0).select("column_name", F.inline(rows), F.col("n").cast("bigint").alias("n")).select(
        "column_name", "p", "n", "value"
    )


def approx_median_by_group(df: DataFrame, group: str = "class", column: str = "redshift", rank_error: float = 0.001) -> DataFrame:
    """Approximate median per group value in fixed memory per group."""
    accuracy = int(round(10.0 / rank_error))  # finer than asked: Spark's own bound is not kept to the row
    x = nan_to_null(F.col(column))
    return (
        df.select(F.col(group).alias("class_value"), x.alias("x"))
        .where(F.col("x").isNotNull())
        .groupBy("class_value")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("x", 0.5, accuracy).alias("median_approx"))
    )
