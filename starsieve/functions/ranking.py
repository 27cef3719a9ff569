"""Distributed global ranking without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task. For results whose
size grows with the data (value counts of a key-like column, tag lists) we instead range-partition
and sort the rows, number them inside each partition, and add each partition's offset, which comes
from a table with one row per partition (a size bounded by the partition count, so broadcasting it
is safe).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starsieve.session import work_dir


def with_global_position(df: DataFrame, order: list[Column | str], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add a 1-based position over a total order of the rows.

    ``order`` must be a total order up to identical rows (ties among identical rows are harmless).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    sorted_df = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    # Range borders are drawn from a sample, anew each time; stored rows are counted and numbered alike.
    work_dir(spark)
    tagged = sorted_df.withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    tagged = tagged.withColumn("_pid", F.shiftright("_mid", 33)).withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    # One row per partition: its row count; the running total gives each partition's offset.
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_offset")
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
        .drop("_mid", "_pid", "_local", "_offset")
    )
