"""Row and column cleaning: predicates, sentinel rows, technical columns, deduplication.

All operators are narrow projections/filters except :func:`latest_per_key`, which is one hash
aggregation with map-side partial aggregation, so a key delivered many times (or a hot key holding
a large share of the rows) is reduced before it is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from starsieve.functions.columns import (
    MAGNITUDES,
    SENTINEL,
    SENTINEL_FILTERS,
    any_null,
    any_sentinel,
    float_columns,
    is_known_class,
    nan_to_null,
    numeric_columns,
)
from starsieve.sources.catalog import TECHNICAL_COLUMNS

# Comparison operators understood by filter_rows.
OPERATORS = ("==", "!=", ">", "<")
# The notebook's range rule: magnitudes above -100, which removes the sentinel.
DEFAULT_CONDITIONS = (("u", ">", -100), ("g", ">", -100), ("z", ">", -100))


def condition(c: Column, op: str, value) -> Column:
    """One comparison with missing-value semantics of a dataframe mask.

    A null value fails '==', '>' and '<' and passes '!='.
    """
    v = F.lit(value)
    if op == "==":
        return F.coalesce(c == v, F.lit(False))
    if op == "!=":
        return ~F.coalesce(c == v, F.lit(False))
    if op == ">":
        return F.coalesce(c > v, F.lit(False))
    if op == "<":
        return F.coalesce(c < v, F.lit(False))
    raise ValueError(f"unsupported operator {op!r}; use one of {OPERATORS}")


def filter_rows(df: DataFrame, conditions=DEFAULT_CONDITIONS) -> DataFrame:
    """Keep rows satisfying every (column, operator, value) condition, as they are. NaN counts as null."""
    floats = float_columns(df)
    preds = [condition(nan_to_null(c) if c in floats else F.col(c), op, v) for c, op, v in conditions]
    return df.where(reduce(lambda a, b: a & b, preds)) if preds else df


def present(df: DataFrame, cols) -> list[str]:
    names = set(df.columns)
    return [c for c in cols if c in names]


def sentinel_mask(df: DataFrame, cols=SENTINEL_FILTERS, sentinel: float = SENTINEL) -> Column:
    """True for rows holding the sentinel in any listed column that exists."""
    return any_sentinel(present(df, cols), sentinel)


def drop_sentinel_rows(df: DataFrame, cols=SENTINEL_FILTERS, sentinel: float = SENTINEL) -> DataFrame:
    """Remove rows whose listed columns hold the sentinel exactly; null and NaN rows stay."""
    return df.where(~sentinel_mask(df, cols, sentinel))


def sentinel_report(df: DataFrame, cols=SENTINEL_FILTERS, sentinel: float = SENTINEL) -> DataFrame:
    """One row: rows_in, rows_removed, rows_left of :func:`drop_sentinel_rows`."""
    hit = sentinel_mask(df, cols, sentinel)
    return df.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(hit).alias("rows_removed"),
        F.count_if(~hit).alias("rows_left"),
    )


def drop_columns(df: DataFrame, cols=TECHNICAL_COLUMNS) -> DataFrame:
    """Drop the listed columns that are present; absent ones are skipped."""
    return df.drop(*present(df, cols))


def drop_columns_report(df: DataFrame, cols=TECHNICAL_COLUMNS) -> tuple[list[str], list[str]]:
    """(dropped, left) column names, from the schema alone."""
    dropped = present(df, cols)
    return dropped, [c for c in df.columns if c not in set(dropped)]


def select_numeric(df: DataFrame) -> DataFrame:
    """Project onto the numeric columns in schema order."""
    return df.select(*numeric_columns(df))


def preview_rows(df: DataFrame, order: list[str], offset: int = 0, n: int = 5) -> DataFrame:
    """Rows at positions offset+1 .. offset+n of a stable order, with their position.

    Spark plans this as a top-k (TakeOrderedAndProject): each partition keeps offset+n rows, so
    no global sort of the input is needed.
    """
    if n <= 0:
        return df.limit(0).withColumn("position", F.lit(None).cast("bigint")).select("position", *df.columns)
    top = df.orderBy(*order).limit(offset + n)
    # The ranked frame holds at most offset + n rows (a bounded, small result).
    w = Window.orderBy(*order)
    return (
        top.withColumn("position", F.row_number().over(w).cast("bigint"))
        .where(F.col("position") > offset)
        .select("position", *df.columns)
    )


def latest_per_key(df: DataFrame, key: str = "obj_ID", ts: str = "loaded_at") -> DataFrame:
    """One row per key: the row with the greatest timestamp (rows equal in key and ts are copies).

    Each column has its own aggregate, so that columns nobody reads are pruned from the scan.
    """
    latest = [F.max(ts).alias(ts) if c == ts else F.max_by(c, ts).alias(c) for c in df.columns if c != key]
    return df.groupBy(key).agg(*latest).select(*df.columns)


# Validation rules of an ingest, each tested on its own.
REASONS = ("bad_class", "missing_magnitude", "missing_position", "missing_redshift", "sentinel")


def validation_reasons(df: DataFrame) -> Column:
    """Sorted array of the reasons a catalogue row fails validation (empty for a good row)."""
    checks = {
        "bad_class": ~is_known_class("class"),
        "missing_magnitude": any_null(list(MAGNITUDES)),
        "missing_position": F.col("alpha").isNull() | F.isnan("alpha") | F.col("delta").isNull() | F.isnan("delta"),
        "missing_redshift": F.col("redshift").isNull() | F.isnan("redshift"),
        "sentinel": any_sentinel(present(df, SENTINEL_FILTERS)),
    }
    arr = F.array(*[F.when(checks[r], F.lit(r)) for r in REASONS])
    return F.filter(arr, lambda x: x.isNotNull())


def with_reasons(df: DataFrame) -> DataFrame:
    return df.withColumn("reasons", validation_reasons(df))


def quarantine(df: DataFrame) -> DataFrame:
    """Distinct bad rows keyed by (obj_ID, loaded_at) with their reasons and the class text."""
    bad = with_reasons(df).where(F.size("reasons") > 0)
    return bad.select("obj_ID", "loaded_at", "reasons", F.col("class").alias("class_text")).dropDuplicates(["obj_ID", "loaded_at"])


def good_rows(df: DataFrame) -> DataFrame:
    return df.where(F.size(validation_reasons(df)) == 0)


def current_rows(df: DataFrame) -> DataFrame:
    """The current catalogue: latest delivery of each object."""
    return latest_per_key(df, "obj_ID", "loaded_at")


def delivery_summaries(df: DataFrame) -> DataFrame:
    """One row per object and load batch: the delivered row (repeats in a batch are copies) and n_rows."""
    others = [c for c in df.columns if c not in ("obj_ID", "loaded_at")]
    per = df.groupBy("obj_ID", "loaded_at").agg(*[F.any_value(c).alias(c) for c in others], F.count(F.lit(1)).alias("n_rows"))
    return per.select(*df.columns, "n_rows")


def current_from_summaries(summaries: DataFrame) -> DataFrame:
    """The latest delivery of each object with n_deliveries and first_loaded_at.

    A batch that was summarised more than once counts once, and the order of batches is irrelevant.
    """
    others = [c for c in summaries.columns if c not in ("obj_ID", "loaded_at", "n_rows")]
    once = summaries.groupBy("obj_ID", "loaded_at").agg(*[F.any_value(c).alias(c) for c in others], F.max("n_rows").alias("n_rows"))
    return once.groupBy("obj_ID").agg(
        *[F.max_by(c, "loaded_at").alias(c) for c in others],
        F.max("loaded_at").alias("loaded_at"),
        F.sum("n_rows").alias("n_deliveries"),
        F.min("loaded_at").alias("first_loaded_at"),
    )


def newer_of(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two current tables that were made from different load batches."""
    others = [c for c in left.columns if c not in ("obj_ID", "loaded_at", "n_deliveries", "first_loaded_at")]
    return left.unionByName(right).groupBy("obj_ID").agg(
        *[F.max_by(c, "loaded_at").alias(c) for c in others],
        F.max("loaded_at").alias("loaded_at"),
        F.sum("n_deliveries").alias("n_deliveries"),
        F.min("first_loaded_at").alias("first_loaded_at"),
    ).select(*left.columns)
