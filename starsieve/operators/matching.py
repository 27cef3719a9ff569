"""Matches by position on the sky: nearest neighbours between tables, and keys that are one source."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.operators.components import linked_groups
from starsieve.session import fresh_dir

ARCSEC = math.pi / 180 / 3600


def _axes(ra: Column, dec: Column) -> list[Column]:
    """The position as a point of the unit sphere, where right ascension has no seam and poles are no exception."""
    a, d = F.radians(ra), F.radians(dec)
    return [F.cos(d) * F.cos(a), F.cos(d) * F.sin(a), F.sin(d)]


def separation_arcsec(ra1: Column, dec1: Column, ra2: Column, dec2: Column) -> Column:
    """Great-circle angle by the haversine formula, which stays exact for small angles."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    h = half(dec1, dec2) + F.cos(F.radians(dec1)) * F.cos(F.radians(dec2)) * half(ra1, ra2)
    return 2 * F.asin(F.sqrt(F.least(h, F.lit(1.0)))) / ARCSEC


def nearest_on_sky(objects: DataFrame, catalog: DataFrame, key: str, ties: list[str], radius_arcsec: float = 3.0) -> DataFrame:
    """The catalogue row nearest to each object within the radius, with separation_arcsec.

    ``objects`` has (key, ra, dec, ...) with a unique key, ``catalog`` (alpha, delta, ...), all in
    degrees. Equal separations go to the smallest ``ties``. Objects without a match are dropped, and
    rows without a position match nothing.

    Space is cut into cubes twice as wide as the radius. A catalogue row lies in one cube and an
    object reaches at most eight, so that the search is an equality join on cubes.
    """
    reach = 2 * math.sin(min(radius_arcsec * ARCSEC, math.pi) / 2) * (1 + 1e-6) + 1e-12
    cube = lambda x: F.floor(x / (2 * reach))
    cells = ["_x", "_y", "_z"]
    probes = objects.where(F.col("ra").isNotNull() & F.col("dec").isNotNull())
    for name, x in zip(cells, _axes(F.col("ra"), F.col("dec"))):
        probes = probes.withColumn(name, F.explode(F.sequence(cube(x - reach), cube(x + reach))))
    placed = catalog.where(F.col("alpha").isNotNull() & F.col("delta").isNotNull())
    placed = placed.select("*", *[cube(x).alias(name) for name, x in zip(cells, _axes(F.col("alpha"), F.col("delta")))])
    near = probes.join(placed, cells).withColumn(
        "separation_arcsec", separation_arcsec(F.col("ra"), F.col("dec"), F.col("alpha"), F.col("delta"))
    )
    near = near.where(F.col("separation_arcsec") <= radius_arcsec)
    order = F.struct("separation_arcsec", *[c for t in ties for c in (F.col(t).isNull().alias(f"_no_{t}"), F.col(t))])
    kept = [c for c in near.columns if c not in (key, *cells)]
    return near.groupBy(key).agg(F.min_by(F.struct(*kept), order).alias("_row")).select(key, "_row.*")


def same_sources(positions: DataFrame, key: str, radius_arcsec: float = 3.0) -> DataFrame:
    """(key, source_id, n_objects) per key (long): keys with positions within the radius are one source.

    ``positions`` has (key, alpha, delta) in degrees and any number of rows per key; keys are tied
    together directly or through others, and source_id is the smallest of them. A key without a position
    or a neighbour is a source of its own; rows without a key are left out.

    Space is cut into cells so small that everything in one cell belongs together. Neighbouring cells are
    tied by one position of each where these are close enough. Only where two neighbours are still apart
    then are their positions compared one by one, so that crowded places don't give all their pairs.
    """
    if not 0 < radius_arcsec <= 180 * 3600:
        raise ValueError("the radius must be above 0 and at most 180 degrees")
    spark = positions.sparkSession
    side = 2 * math.sin(radius_arcsec * ARCSEC / 2) / math.sqrt(3) * (1 - 1e-6)
    axes = _axes(F.col("alpha"), F.col("delta"))
    cell = F.struct(*[F.floor(x / side).alias(n) for n, x in zip("xyz", axes)])
    known = positions.where(f"`{key}` is not null and alpha is not null and delta is not null and not isnan(alpha) and not isnan(delta)")
    spots = known.select(F.col(key).alias("node"), F.pmod("alpha", F.lit(360.0)).alias("alpha"), "delta").distinct().withColumn("cell", cell)
    path = fresh_dir(spark, "sky-positions")
    spots.write.parquet(f"{path}/spots")
    spots = spark.read.parquet(f"{path}/spots")
    one = F.min(F.struct("node", "alpha", "delta"))
    spots.groupBy("cell").agg(one.alias("one")).write.parquet(f"{path}/cells")
    cells = spark.read.parquet(f"{path}/cells")

    # A cell reaches two cells further on each axis. Blocks of 16 cells a side bring neighbours together.
    block = lambda reach: [F.floor((F.col(f"cell.{n}") + reach) / 16) for n in "xyz"]
    home = cells.select(F.col("cell").alias("cell_b"), F.col("one").alias("one_b"), *[b.alias(f"_{n}") for n, b in zip("xyz", block(0))])
    near = cells.select(F.col("cell").alias("cell_a"), F.col("one").alias("one_a"), F.col("cell"))
    for n, low, high in zip("xyz", block(-2), block(2)):
        near = near.withColumn(f"_{n}", F.explode(F.sequence(low, high)))
    reached = F.lit(True)
    for n in "xyz":
        reached &= F.abs(F.col(f"cell_a.{n}") - F.col(f"cell_b.{n}")) <= 2
    pairs = near.drop("cell").join(home, ["_x", "_y", "_z"]).where((F.col("cell_a") < F.col("cell_b")) & reached)
    apart = lambda a, b: separation_arcsec(F.col(f"{a}alpha"), F.col(f"{a}delta"), F.col(f"{b}alpha"), F.col(f"{b}delta"))
    pairs.select("cell_a", "cell_b", F.col("one_a.node").alias("a"), F.col("one_b.node").alias("b"), (apart("one_a.", "one_b.") <= radius_arcsec).alias("close")).write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")

    within = spots.join(cells, "cell").select(F.col("node").alias("a"), F.col("one.node").alias("b"))
    tied = linked_groups(within.unionAll(pairs.where("close").select("a", "b")))
    root = lambda side: tied.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}"))
    still = pairs.where("not close").join(root("a"), "a", "left").join(root("b"), "b", "left")
    still = still.select("cell_a", "cell_b", F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b")).where("a <> b")
    at = lambda side: spots.select(F.col("cell").alias(f"cell_{side}"), F.struct("alpha", "delta").alias(f"at_{side}"))
    late = still.join(at("a"), "cell_a").join(at("b"), "cell_b").where(apart("at_a.", "at_b.") <= radius_arcsec).select("a", "b").distinct()
    merged = linked_groups(late).select(F.col("node").alias("root"), F.col("root").alias("last"))

    found = tied.join(merged, "root", "left").select("node", F.coalesce("last", "root").alias("source_id"))
    # A group that was alone before the last step has no row in the first table.
    found = found.unionAll(merged.join(tied, merged["root"] == tied["node"], "left_anti").select(F.col("root").alias("node"), F.col("last").alias("source_id")))
    keys = positions.where(F.col(key).isNotNull()).select(F.col(key).alias("node")).distinct()
    sources = keys.join(found, "node", "left").select(F.col("node").alias(key), F.coalesce("source_id", "node").alias("source_id"))
    return sources.join(sources.groupBy("source_id").agg(F.count(F.lit(1)).alias("n_objects")), "source_id").select(key, "source_id", "n_objects")
