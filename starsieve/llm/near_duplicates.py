"""Groups of near-duplicate texts: HyperMinHash sketches, banding, and a check on the full shingle sets.

A text's set holds its runs of five words. A sketch has one register per bucket of the hash range,
which stores the leading zeros and some mantissa bits of the lowest hash in the bucket. Texts with
few shingles fill their buckets by hashing them anew. Texts that agree in all registers of a band
are candidates. Equal sets are first reduced to one representative.

Within a band's bucket, members are compared with a centre: the one with the smallest share of
shingles that no other candidate has. Copies of one text with separate edits meet in the text they
come from, so that this finds nearly all links. What then still lies in different components of one
bucket is compared pair by pair, unless the shingles that nobody shares rule out a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.llm.batches import mix, pieces
from starsieve.llm.components import components
from starsieve.session import ship_package

SHINGLE = 5
BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
MANTISSA = 10
THROWS = 1600
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, at least n of each."""
    if len(_POWERS[0]) < n:
        for k, x in enumerate((_ODD, _BACK)):
            _POWERS[k] = np.append(np.uint64(1), np.cumprod(np.full(max(n, 1 << 22), x, np.uint64)))
    return _POWERS


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes. A-Z are lower-cased; words end at ASCII white space."""
    raw = [(t or "").encode().lower() for t in texts]
    data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    power, back = _powers(len(data) + 1)
    inside = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, stops = edges[::2], edges[1::2]
    sums = np.append(np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)]))
    words = mix((sums[stops] - sums[starts]) * back[starts])
    count = np.searchsorted(starts, np.cumsum([len(r) + 1 for r in raw]))
    runs = np.zeros(max(len(words) - SHINGLE + 1, 0), np.uint64)
    for k in range(SHINGLE):
        runs = runs * _ODD + words[k : k + len(runs)]
    runs = mix(runs)
    out, begin = [], 0
    for end in count.tolist():
        if end - begin >= SHINGLE:
            own = np.sort(runs[begin : end - SHINGLE + 1])
            out.append(own[np.append(True, own[1:] != own[:-1])])
        elif end > begin:
            # Fewer words than a shingle has: the whole sequence, told apart by its length.
            value = np.uint64(end - begin)
            for w in words[begin:end]:
                value = mix(np.array([value]) * _ODD + w)[0]
            out.append(np.array([value], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
        begin = end
    return out


def registers(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a set that isn't empty: one 16-bit register per bucket."""
    out, empty, first = np.zeros(REGISTERS, np.uint16), np.ones(REGISTERS, bool), 0
    low, size = np.uint64(0xFFFFFFFF), np.uint64(REGISTERS)
    while empty.any():
        rounds = np.arange(first, first + 1 + THROWS // len(hashes), dtype=np.uint64)[:, None]
        scaled = (mix(hashes + rounds * _ODD) >> np.uint64(32)) * size
        # Bucket, round, and place within the bucket, from the highest bits down.
        keys = np.sort((((scaled >> np.uint64(32)) << np.uint64(52)) | (rounds << np.uint64(32)) | (scaled & low)).ravel())
        bucket = (keys >> np.uint64(52)).astype(np.int64)
        at = np.flatnonzero(np.diff(bucket, prepend=-1))
        at = at[empty[bucket[at]]]
        place, turn = keys[at] & low, (keys[at] >> np.uint64(32)) & np.uint64(0xFFFFF)
        length = np.frexp(place.astype(np.float64))[1]
        zeros = np.where(turn == 0, np.minimum(32 - length, 31), 32 + turn.astype(np.int64) % 32)
        shift = np.maximum(length - 1 - MANTISSA, 0).astype(np.uint64)
        bits = np.where(turn == 0, place >> shift, place >> np.uint64(32 - MANTISSA)).astype(np.int64) & ((1 << MANTISSA) - 1)
        out[bucket[at]] = zeros << MANTISSA | bits
        empty[bucket[at]] = False
        first = int(rounds[-1, 0]) + 1
    return out


def estimate(a: np.ndarray, b: np.ndarray, n: int, m: int) -> float:
    """Jaccard similarity from two sketches, less the registers that agree by accident."""
    accident = 0.72 * 2.0**-MANTISSA * n * m / (n + m) ** 2
    return (np.count_nonzero(a == b) / REGISTERS - accident) / (1 - accident)


def _sketches(docs: DataFrame) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.cumprod(np.full(ROWS, _ODD, np.uint64))
        for batch in pieces(batches, "text"):
            sets = shingle_sets(batch.column("text").to_pylist())
            rows = np.array([registers(s) if len(s) else np.zeros(REGISTERS, np.uint16) for s in sets])
            bands = mix((rows.reshape(-1, BANDS, ROWS) * weights).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            columns = {
                "id": batch.column("id"),
                "n": pa.array([len(s) for s in sets], pa.int64()),
                "digest": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                "sketch": pa.array([r.tobytes() for r in rows], pa.binary()),
                "bands": pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * BANDS, pa.int32()), pa.array(bands.ravel())),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(sketch, "id long, n long, digest binary, sketch binary, bands array<long>")


def _unshared(texts: DataFrame) -> DataFrame:
    """(id, u): how many of its shingles no other of the texts has."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 19):
            sets = shingle_sets(batch.column("text").to_pylist())
            ids = np.repeat(batch.column("id").to_numpy(), [len(s) for s in sets])
            yield pa.RecordBatch.from_pydict({"id": ids, "shingle": np.concatenate(sets).view(np.int64)})

    held = texts.select("id", "text").mapInArrow(shingles, "id long, shingle long")
    return held.groupBy("shingle").agg(F.count("*").alias("c"), F.min("id").alias("id")).where("c = 1").groupBy("id").agg(F.count("*").alias("u"))


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margin = 5.5 * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5
        for batch in pieces(batches, "text_a", 1 << 20):
            sketch = [[np.frombuffer(x, np.uint16) for x in batch.column(c).to_pylist()] for c in ("sketch_a", "sketch_b")]
            size = [batch.column(c).to_pylist() for c in ("n_a", "n_b")]
            likely = [k for k, (a, b, n, m) in enumerate(zip(*sketch, *size, strict=True)) if estimate(a, b, n, m) >= percent / 100 - margin]
            some = batch.take(pa.array(likely, pa.int64()))
            left, right = some.column("text_a").to_pylist(), some.column("text_b").to_pylist()
            different = list(dict.fromkeys(left + right))
            sets = dict(zip(different, shingle_sets(different), strict=True))
            good = []
            for a, b in zip(left, right, strict=True):
                both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                good.append(100 * both >= percent * (len(sets[a]) + len(sets[b]) - both))
            yield pa.RecordBatch.from_pydict({c: some.column(c).filter(pa.array(good, pa.bool_())) for c in ("a", "b")})

    side = lambda s: texts.select(F.col("id").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in ("n", "sketch", "text")])
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(check, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """Per row with a key: doc_id, n_shingles, component_id (smallest doc_id reachable by links) and kept.

    Texts are linked if their sets' intersection is at least ``percent`` hundredths of their union.
    Texts without a word are linked with nothing. Keys are integers and should be unique. Two texts
    just similar enough share no band in less than one of a hundred million cases at 85, and three of a
    million at 80.
    """
    ship_package(docs.sparkSession)
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = _sketches(rows).checkpoint()
    filled = sketches.where("n > 0")
    # Equal sets: the smallest key stands for all.
    equal = filled.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies")).checkpoint()
    first = filled.join(equal.select(F.col("first").alias("id")), "id", "left_semi").select("id", "n", "sketch", "bands")
    bands = first.select("id", "n", F.posexplode("bands").alias("at", "band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("c")).where("c > 1").select("band")
    bands = bands.join(shared, "band").checkpoint()
    candidates = first.select("id", "n", "sketch").join(bands.select("id").distinct(), "id", "left_semi").join(rows, "id").checkpoint()
    unshared = _unshared(candidates)
    # At best all that others share lies in a partner; then the union is no smaller than the set.
    bands = bands.join(unshared, "id", "left").fillna(0, ["u"]).where(f"100 * (n - u) >= {percent} * n").checkpoint()

    centre = bands.groupBy("band").agg(F.min(F.struct((F.col("u") / F.col("n")).alias("share"), "id", "n")).alias("c")).select("band", F.col("c.id").alias("centre"), F.col("c.n").alias("m"))
    spokes = bands.join(centre, "band").where(f"id <> centre and 100 * least(n, m) >= {percent} * greatest(n, m)")
    pairs = spokes.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()
    links = _confirmed(pairs, candidates, percent).checkpoint()
    found = components(links)

    labelled = bands.join(found.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = labelled.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("band")
    rest = labelled.join(mixed, "band").join(first.select("id", "bands"), "id").checkpoint()
    most = "least(l.n - l.u, r.n - r.u)"
    near = f"l.band = r.band and l.id < r.id and l.component <> r.component and 100 * {most} >= {percent} * (l.n + r.n - {most})"
    # A pair counts in the first band that it shares.
    once = "not arrays_overlap(slice(l.bands, 1, l.at), slice(r.bands, 1, r.at))"
    left = rest.alias("l").join(rest.alias("r"), F.expr(f"{near} and {once}")).select(F.col("l.id").alias("a"), F.col("r.id").alias("b"))
    more = _confirmed(left.join(pairs, ["a", "b"], "left_anti"), candidates, percent).checkpoint()
    if more.take(1):
        found = components(links.unionAll(more))

    members = sketches.select("id", "n", "digest").join(equal.where("copies > 1").select("digest", "first"), "digest", "left")
    members = members.select("id", "n", F.when(F.col("n") > 0, F.coalesce("first", "id")).otherwise(F.col("id")).alias("first"))
    return members.join(found.withColumnRenamed("node", "first"), "first", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"), (F.col("id") == F.coalesce("component", "first")).alias("kept")
    )
