"""Groups of keys that are tied together by links, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.session import work_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, root) for every node of links (a long, b long), root being the smallest node in reach.

    Every node points to the smallest node known to it. In each round it hears of the pointers of its
    neighbours, and pointers are followed one step further, so that long chains shrink by half. Minima are
    combined before the shuffle: a node may have any number of links.
    """
    work_dir(links.sparkSession)
    pairs = links.select("a", "b").where("a <> b")
    edges = pairs.unionAll(pairs.select("b", "a")).distinct().checkpoint()
    roots = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).select("node", F.least("node", "root").alias("root")).checkpoint()
    while True:
        told = edges.join(roots, edges["b"] == roots["node"]).select(F.col("a").alias("node"), "root")
        # What a node hears also holds for the node that it points to.
        passed = told.join(roots.withColumnRenamed("root", "old"), "node").select(F.col("old").alias("node"), "root")
        heard = told.unionAll(passed).unionAll(roots).groupBy("node").agg(F.min("root").alias("root"))
        ahead = heard.select(F.col("node").alias("root"), F.col("root").alias("next"))
        new = heard.join(ahead, "root").select("node", F.col("next").alias("root")).checkpoint()
        if new.join(roots.withColumnRenamed("root", "old"), "node").where("root <> old").isEmpty():
            return new
        roots = new
