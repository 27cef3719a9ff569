"""Language identification with interpolated Kneser-Ney character models.

Texts are lower-cased, every run of characters that are no letters counts as one word boundary, and
each character is predicted from the three before it. A text gets the language whose model has the
lowest cross-entropy per character. Texts that even this model predicts far worse than it predicts
ordinary texts of its language are rejected.

Null texts and texts without a letter are ``und``, with score 0, and are rejected. Ties go to the
language that sorts first. Extra columns pass through; columns of the result replace equal names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.llm.batches import extended, pieces
from starsieve.session import ship_package

ORDER = 4
BITS = np.uint64(16)
_LETTERS: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """For each code point, the 16 bits that stand for it in an n-gram; 0 if it is no letter."""
    if not _LETTERS:
        alpha = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
        code = np.arange(0x110000, dtype=np.uint64) & np.uint64(0xFFFF)
        _LETTERS.append(np.where(alpha, np.maximum(code, 2), 0).astype(np.uint16))
    return _LETTERS[0]


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The 4-grams of each text as 64-bit integers, the count per text, and the letters per text."""
    lowered = [t.lower() for t in texts]
    lengths = np.fromiter(map(len, lowered), np.int64, len(lowered))
    codes = _letters()[np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)]
    # Each text gets start marks before it and a boundary after it.
    pad = ORDER - 1
    line = np.zeros(len(codes) + (pad + 1) * len(lowered), np.uint16)
    starts = np.cumsum(lengths + pad + 1) - lengths - 1
    line[np.arange(len(codes)) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)] = codes
    for k in range(1, pad + 1):
        line[starts - k] = 1
    keep = line != 0
    keep[1:] |= line[:-1] > 1
    line = line[keep]
    ends = np.cumsum(keep)[starts + lengths]
    counts = np.diff(ends, prepend=0) - pad
    grams = np.zeros(len(line), np.uint64)
    for k in range(ORDER):
        grams[k:] |= line[: len(line) - k].astype(np.uint64) << (BITS * np.uint64(k))
    letters = np.add.reduceat(np.append(line > 1, False).astype(np.int64), np.append(0, ends[:-1])) if len(ends) else ends
    return grams[line != 1], counts, letters


def _mask(order: int) -> np.uint64:
    return np.uint64((1 << (16 * order)) - 1)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class KneserNey:
    """One language's model: per order, sorted n-gram keys with discounted shares, and sorted contexts."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.shares, self.contexts = {}, {}
        by = np.argsort(grams)
        grams, counts = grams[by], counts[by].astype(float)
        for order in range(ORDER, 0, -1):
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            context, at = np.unique(grams >> BITS if order > 1 else np.zeros_like(grams), return_inverse=True)
            total = np.bincount(at, counts)
            self.shares[order] = grams, np.maximum(counts - discount, 0) / total[at]
            self.contexts[order] = context, discount * np.bincount(at) / total
            # Lower orders count in how many different contexts an n-gram occurs.
            grams, counts = np.unique(grams & _mask(order - 1), return_counts=True)
            counts = counts.astype(float)
        self.uniform = 1 / (len(self.shares[1][0]) + 1)

    def probability(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        if not order:
            return np.full(len(grams), self.uniform)
        lower = self.probability(grams & _mask(order - 1), order - 1)
        at, seen = _find(self.shares[order][0], grams)
        context, known = _find(self.contexts[order][0], grams >> BITS if order > 1 else np.zeros_like(grams))
        rest = np.where(known, self.contexts[order][1][context], 1.0)
        return np.where(seen, self.shares[order][1][at], 0.0) + rest * lower


@dataclass
class LanguageModel:
    """All languages' models, with the log-probabilities of every learned 4-gram in one sorted table."""

    names: list[str]
    models: list[KneserNey]
    keys: np.ndarray
    logs: np.ndarray
    usual: np.ndarray | None = None  # per language: mean, spread between texts, spread between characters

    @staticmethod
    def of(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModel:
        names = sorted(counts)
        models = [KneserNey(*counts[n]) for n in names]
        keys = np.unique(np.concatenate([counts[n][0] for n in names]))
        logs = np.stack([np.log(m.probability(keys)) for m in models], axis=1).astype(np.float32)
        return LanguageModel(names, models, keys, logs)

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cross-entropy of each text under each language, characters scored, and letters per text."""
        grams, counts, letters = ngrams(texts)
        at, seen = _find(self.keys, grams)
        logs = self.logs[at]
        if not seen.all():
            new, back = np.unique(grams[~seen], return_inverse=True)
            logs[~seen] = np.stack([np.log(m.probability(new)) for m in self.models], axis=1).astype(np.float32)[back]
        sums = np.add.reduceat(np.vstack([logs, np.zeros((1, len(self.names)), np.float32)]), np.cumsum(counts) - counts, axis=0, dtype=np.float64)
        return -sums / np.maximum(counts, 1)[:, None], counts, letters


def fit(labelled: DataFrame, text: str = "text", label: str = "lang", texts_per_language: int = 1500) -> LanguageModel:
    """Learn from about ``texts_per_language`` texts of each language, picked by a hash of the text.

    The sample bounds what the driver gathers: the distinct 4-grams of these texts. A fifth of them
    is left out of the models and shows how well they predict ordinary texts. Without a labelled text
    the model knows no language, and takes every text for ``und``.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(F.col(label).alias("lang"), F.col(text).alias("text"))
    totals = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    nothing = LanguageModel([], [], np.zeros(0, np.uint64), np.zeros((0, 0), np.float32))
    if not totals:
        return nothing
    share = F.create_map(*[x for k, n in totals.items() for x in (F.lit(k), F.lit(min(1.0, texts_per_language / n)))])
    spot = F.pmod(F.xxhash64("text", F.lit("language sample")), F.lit(1_000_000)) / 1_000_000
    sample = rows.withColumn("spot", spot / share[F.col("lang")]).where("spot < 1")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            texts = batch.column("text").to_pylist()
            for lang in sorted(set(langs)):
                grams, n = np.unique(ngrams([t for t, x in zip(texts, langs, strict=True) if x == lang])[0], return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams.view(np.int64), "n": n})

    kept = sample.where("spot < 0.8")
    counted = kept.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    counts = {k: (g["gram"].to_numpy().view(np.uint64), g["n"].to_numpy()) for k, g in counted.groupby("lang") if len(g)}
    if not counts:
        return nothing
    model = LanguageModel.of(counts)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            entropy, n, letters = model.entropies(batch.column("text").to_pylist())
            best = entropy.argmin(axis=1)
            has = letters > 0
            yield pa.RecordBatch.from_pydict({"best": best[has], "h": entropy.min(axis=1)[has], "n": n[has].astype(np.int64)})

    left = sample.where("spot >= 0.8").select("text").mapInArrow(judge, "best long, h double, n long").toPandas()
    usual = []
    for k in range(len(model.names)):
        own = left[(left["best"] == k) & (left["n"] >= 20)]
        own = own if len(own) >= 10 else left[left["n"] >= 20]
        mean = own["h"].median() if len(own) else 3.0
        spread = 1.4826 * (own["h"] - mean).abs().median() if len(own) else 0.5
        usual.append((mean, max(float(spread), 0.05), 2.0))
    model.usual = np.array(usual)
    return model


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", tolerance: float = 8.0) -> DataFrame:
    """Add lang_pred, score (the winner's share of the likelihood of 20 characters), cross_entropy and accepted.

    A text is accepted if its cross-entropy is at most ``tolerance`` spreads above what is usual for
    its language; the spread is wider for short texts.
    """
    ship_package(docs.sparkSession)
    docs, schema = extended(docs, "lang_pred string, score double, cross_entropy double, accepted boolean")
    if not model.names:
        unknown = {"lang_pred": F.lit("und"), "score": F.lit(0.0), "cross_entropy": F.lit(None).cast("double"), "accepted": F.lit(False)}
        return docs.withColumns(unknown)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in pieces(batches, text):
            entropy, n, letters = model.entropies([t or "" for t in batch.column(text).to_pylist()])
            best = entropy.argmin(axis=1)
            lowest = entropy.min(axis=1)
            has = letters > 0
            share = 1 / np.exp(20 * (lowest[:, None] - entropy)).sum(axis=1)
            mean, spread, single = model.usual[best].T
            good = has & (lowest <= mean + tolerance * np.sqrt(spread**2 + single**2 / np.maximum(n, 1)))
            names = [model.names[k] if x else "und" for k, x in zip(best, has, strict=True)]
            columns = [pa.array(names, pa.string()), pa.array(np.where(has, share, 0.0)), pa.array(lowest, mask=~has), pa.array(good)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], schema.names)

    return docs.mapInArrow(score, schema)
