"""Approximate nearest neighbours by cosine with a forest of hash prefixes.

Each tree writes every vector as a string of bits, one per random hyperplane, and keeps the strings
sorted. A query goes down each tree to the strings that share its longest prefix. Then all trees go
up together, one bit at a time, until they hold enough different vectors; these are compared exactly.

Vectors and queries are cut into blocks, and each block of queries meets each block of vectors in a
task of its own, which builds the forest over its block. So neither memory nor recall depends on the
number of vectors. Equal vectors in a block share one leaf, which keeps the smallest ids.

Vectors that are null, zero, of another length than most of their block, or hold a null or
non-finite component take no part. A vector is never its own neighbour.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsieve.session import ship_package

BITS = 32


def _strings(vectors: np.ndarray, trees: int) -> np.ndarray:
    """The bit string of each vector in each tree, as 32-bit integers (trees, vectors)."""
    planes = np.random.default_rng(20).standard_normal((vectors.shape[1], trees * BITS)).astype(np.float32)
    weights = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
    out = np.empty((trees, len(vectors)), np.int64)
    for start in range(0, len(vectors), 4096):
        bits = (vectors[start : start + 4096].astype(np.float32) @ planes > 0).reshape(-1, trees, BITS)
        out[:, start : start + 4096] = (bits @ weights).T
    return out


class PrefixForest:
    """The sorted bit strings of unit vectors in each tree."""

    def __init__(self, vectors: np.ndarray, trees: int):
        self.vectors, self.trees = vectors, trees
        strings = _strings(vectors, trees)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.strings = np.take_along_axis(strings, self.order, axis=1)

    def candidates(self, queries: np.ndarray, least: int) -> list[np.ndarray]:
        """Per query, at least ``least`` vectors (all, if fewer): those with the longest common prefixes."""
        strings = _strings(queries, self.trees)
        depth = np.full(len(queries), -1)
        ranges = {}
        for length in range(BITS, -1, -1):
            low = strings >> (BITS - length) << (BITS - length)
            high = low + (1 << (BITS - length))
            ends = np.stack([[np.searchsorted(s, lo), np.searchsorted(s, hi)] for s, lo, hi in zip(self.strings, low, high, strict=True)])
            # Vectors may be found in several trees; the number of different ones is what counts.
            share = (ends[:, 1] - ends[:, 0]) / max(len(self.vectors), 1)
            different = (1 - np.prod(1 - share, axis=0)) * len(self.vectors)
            now = (depth < 0) & ((different >= least) | (length == 0))
            depth[now] = length
            ranges.update((q, ends[:, :, q]) for q in np.flatnonzero(now))
            if (depth >= 0).all():
                break
        out = []
        for q in range(len(queries)):
            found = np.zeros(len(self.vectors), bool)
            for order, (start, stop) in zip(self.order, ranges[q], strict=True):
                found[order[start:stop]] = True
            out.append(np.flatnonzero(found))
        return out


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors (double precision) of the usable rows."""
    ids, rows = table.column("id").to_pylist(), table.column("vector").to_pylist()
    good = [(i, r) for i, r in zip(ids, rows, strict=True) if i is not None and r and None not in r]
    if not good:
        return np.zeros(0, np.int64), np.zeros((0, 0))
    lengths = [len(r) for _, r in good]
    usual = max(set(lengths), key=lambda n: (lengths.count(n), n))
    vectors = np.array([r for _, r in good if len(r) == usual], np.float64)
    own = np.array([i for i, r in good if len(r) == usual], np.int64)
    fine = np.isfinite(vectors).all(axis=1) & (vectors != 0).any(axis=1)
    return own[fine], vectors[fine]


def search(queries: DataFrame, rows: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 5, trees: int = 32, share: float = 0.5, block: int = 16_384, query_block: int = 4_096) -> DataFrame:
    """The k nearest other vectors of each query: query_id, rank from 1, vec_id, score (the cosine).

    ``share`` is how much of a block the forest offers for exact comparison. Embeddings without close
    neighbours need a large share; with tight clusters a few hundredths are enough. Ties go to the
    smaller id. A query with fewer than k candidates has fewer rows.
    """
    ship_package(rows.sparkSession)
    blocks = lambda df, size: max(1, -(-df.count() // size))
    plain = lambda df: df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    n, m = blocks(rows, block), blocks(queries, query_block)
    spread = lambda parts, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = plain(queries).withColumn("q", spread(m, "q")).withColumn("v", every(n))
    right = plain(rows).withColumn("v", spread(n, "v")).withColumn("q", every(m))

    def nearest(some: pa.Table, there: pa.Table) -> pa.Table:
        (query_ids, wanted), (ids, vectors) = _matrix(some), _matrix(there)
        found: list[tuple[int, int, float]] = []
        if len(wanted) and len(ids) and wanted.shape[1] == vectors.shape[1]:
            by = np.argsort(ids, kind="stable")
            ids, vectors = ids[by], vectors[by]
            _, first, leaf = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
            # The k + 1 smallest ids of each leaf: one of them may be the query.
            order = np.argsort(leaf.ravel(), kind="stable")
            starts = np.searchsorted(leaf.ravel()[order], np.arange(len(first) + 1))
            vectors = vectors[first]
            norms = np.sqrt((vectors * vectors).sum(axis=1))
            forest = PrefixForest(vectors / norms[:, None], trees)
            for query, own, near in zip(query_ids.tolist(), wanted, forest.candidates(wanted, max(2 * k, int(share * len(first)))), strict=True):
                scores = (vectors[near] * own).sum(axis=1) / (norms[near] * np.sqrt((own * own).sum()))
                least = np.partition(scores, -min(k + 1, len(scores)))[-min(k + 1, len(scores))]
                best = [(-s, i) for s, x in zip(scores[scores >= least].tolist(), near[scores >= least].tolist(), strict=True) for i in ids[order[starts[x] : starts[x + 1]][: k + 1]].tolist() if i != query]
                found.extend((query, i, -s) for s, i in sorted(best)[:k])
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.table({c: pa.array(x, t) for c, x, t in zip(("query_id", "vec_id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)})

    near = left.groupBy("q", "v").cogroup(right.groupBy("q", "v")).applyInArrow(nearest, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
