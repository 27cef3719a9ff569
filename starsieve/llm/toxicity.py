"""Toxicity severity by cumulative-link ordinal regression on sparse word features.

One weight per feature is shared by all grades; the grades differ in their ordered thresholds only:
P(grade <= k) = logistic(threshold_k - weights . features). The result is the expected grade, from
0 (clean) to the highest grade learned.

A text's features are its words and their first letters, for inflected forms, as far as the labelled
sample ties them to toxic texts, each with the logarithm of its count. A null or empty text has none.
Extra columns pass through; columns of the result replace equal names.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.llm.batches import extended, pieces
from starsieve.session import ship_package

WORD = re.compile(r"[^\W\d_]+")
STEM = 5


def word_features(token: str) -> set[str]:
    """The words in a white-space separated token, and the stems of the longer ones, marked by a final dash."""
    words = WORD.findall(token.lower())
    return {*words, *(w[:STEM] + "-" for w in words if len(w) >= STEM)}


class Hits(dict):
    """The learned features of a token; remembers a bounded number of tokens."""

    def __init__(self, index: dict[str, int]):
        self.index = index

    def __missing__(self, token: str) -> tuple[int, ...]:
        self[token] = found = tuple(self.index[f] for f in word_features(token) if f in self.index)
        return found

    def count(self, text: str) -> Counter[int]:
        if len(self) > 500_000:
            self.clear()
        return Counter(k for found in map(self.__getitem__, text.split()) if found for k in found)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class Severity:
    features: list[str]
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, score: np.ndarray) -> np.ndarray:
        """P(grade > k) for each threshold k."""
        return 1 - _logistic(self.thresholds - np.asarray(score)[:, None])


def fit_ordinal(row: np.ndarray, column: np.ndarray, value: np.ndarray, grade: np.ndarray, width: int, steps: int = 600, penalty: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds with the highest penalised likelihood, by Adam.

    The sparse features are given as (row, column, value). Thresholds stay in order because each is
    the one before plus the exponential of a free number.
    """
    n, cuts = len(grade), int(grade.max())
    at = np.zeros(width + cuts)
    at[width] = 1.0
    mean, square = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, steps + 1):
        weights, free = at[:width], at[width:]
        gaps = np.exp(free[1:])
        thresholds = free[0] + np.append(0, np.cumsum(gaps))
        score = np.bincount(row, value * weights[column], n)
        below = np.hstack([np.zeros((n, 1)), _logistic(thresholds - score[:, None]), np.ones((n, 1))])
        slope = below * (1 - below)
        lower, upper = np.arange(n), grade
        chance = np.maximum(below[lower, upper + 1] - below[lower, upper], 1e-9)
        up, down = slope[lower, upper + 1] / chance, slope[lower, upper] / chance
        by_score = (up - down) / n
        by_cut = np.array([down[grade == k + 1].sum() - up[grade == k].sum() for k in range(cuts)]) / n
        later = np.cumsum(by_cut[::-1])[::-1]
        slopes = np.concatenate([np.bincount(column, value * by_score[row], width) + penalty * weights, [later[0]], later[1:] * gaps])
        mean = 0.9 * mean + 0.1 * slopes
        square = 0.99 * square + 0.01 * slopes**2
        at -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    free = at[width:]
    return at[:width], free[0] + np.append(0, np.cumsum(np.exp(free[1:])))


def fit(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> Severity:
    """Learn from about ``sample`` labelled texts: docs (doc_id, text) and labels (doc_id, toxic).

    ``toxic`` is a grade of severity from 0, not toxic. All grades share their weights and have a
    threshold each; where labels only say 0 or 1, there is one threshold.
    """
    ship_package(docs.sparkSession)
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    total = known.count()
    spot = F.pmod(F.xxhash64("doc_id", F.lit("toxicity sample")), F.lit(1_000_000)) / 1_000_000
    picked = known.where(spot < min(1.0, sample / max(total, 1)))
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic").checkpoint()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, Counter[str]] = {0: Counter(), 1: Counter()}
        for batch in pieces(batches, "text"):
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                found[min(max(toxic, 0), 1)].update({f for token in set(text.split()) for f in word_features(token)})
        names = list(found[0].keys() | found[1].keys())
        yield pa.RecordBatch.from_pydict({"feature": pa.array(names, pa.string()), "clean": pa.array([found[0][f] for f in names], pa.int64()), "toxic": pa.array([found[1][f] for f in names], pa.int64())})

    sizes = {int(r["any"]): r["n"] for r in rows.groupBy((F.col("toxic") > 0).alias("any")).agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return Severity([], np.zeros(0), np.array([40.0 if 1 not in sizes else -40.0]))
    odds = lambda hits, n: F.log((F.col(hits) + 0.5) / (F.lit(n + 0.5) - F.col(hits)))
    error = F.sqrt(1 / (F.col("clean") + 0.5) + 1 / (F.col("toxic") + 0.5))
    tied = (
        rows.mapInArrow(count, "feature string, clean long, toxic long")
        .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where("toxic >= 3")
        .withColumn("odds", odds("toxic", sizes[1]) - odds("clean", sizes[0]))
        .withColumn("sure", F.col("odds") / error)
        .where("odds > 1.5 and sure > 2.5")
        .orderBy("feature")
        .collect()
    )
    features = [r["feature"] for r in tied]
    index = {f: k for k, f in enumerate(features)}

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = Hits(index)
        for batch in pieces(batches, "text"):
            counts = [hits.count(t) for t in batch.column("text").to_pylist()]
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic"), "column": pa.array([list(c) for c in counts], kind), "count": pa.array([list(c.values()) for c in counts], kind)})

    kept = rows.mapInArrow(sparse, "toxic int, column array<long>, count array<long>").toPandas()
    lengths = kept["column"].map(len).to_numpy()
    row = np.repeat(np.arange(len(kept)), lengths)
    flat = lambda name: np.concatenate([np.asarray(x, np.int64) for x in kept[name]]) if len(kept) else np.zeros(0, np.int64)
    column, times = flat("column"), flat("count")
    # Grades that no text has need no threshold of their own.
    grade = np.unique(np.maximum(kept["toxic"].to_numpy(), 0), return_inverse=True)[1]
    weights, thresholds = fit_ordinal(row, column, np.log1p(times), grade, len(features))
    return Severity(features, weights, thresholds)


def grade(docs: DataFrame, model: Severity, text: str = "text", limit: float = 0.3) -> DataFrame:
    """Add severity (the expected grade), toxic_probability (of any grade above 0) and toxic_pred (it exceeds ``limit``)."""
    ship_package(docs.sparkSession)
    docs, schema = extended(docs, "severity double, toxic_probability double, toxic_pred boolean")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = Hits({f: k for k, f in enumerate(model.features)})
        for batch in pieces(batches, text):
            counts = [hits.count(t or "") for t in batch.column(text).to_pylist()]
            above = model.at_least(np.array([sum(model.weights[k] * np.log1p(n) for k, n in c.items()) for c in counts]))
            columns = [pa.array(above.sum(axis=1)), pa.array(above[:, 0]), pa.array(above[:, 0] > limit)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], schema.names)

    return docs.mapInArrow(score, schema)
