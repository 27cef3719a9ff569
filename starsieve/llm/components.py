"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a long, b long); a component's name is its smallest node.

    Each round ties all larger neighbours of a node, then all smaller ones, to the smallest node in
    reach, until nothing changes. Rounds grow with the logarithm of the longest path. Minima are
    combined before the shuffle, so that a node may have any number of links. Links with a null are
    left out; a link of a node to itself gives it a component of its own.
    """
    links = links.select("a", "b").where("a is not null and b is not null")
    loops = links.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    now = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = now.unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Each node's own smaller minimum goes along, so that no link is lost.
        larger = larger.unionAll(low.where("m < a").select("a", F.col("m").alias("b"))).where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        now = larger.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l")).select("l.*").where("a <> b").distinct().checkpoint()
        new = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots).unionAll(loops).groupBy("node").agg(F.min("component").alias("component"))
