"""Score texts with an interpolated modified Kneser-Ney bigram model of a whole corpus.

The model lies in a shared folder as sorted arrays, which the workers map into memory: the hashes of
all words with their statistics, where a word's place is its number, and all pairs of neighbouring
words with their counts, dealt over many files. Spark counts both in two passes over the corpus.

The logarithm of an interpolated probability is a sum: what the two words add by themselves, and what
their pair adds if the corpus has it. So scoring looks words up at once and deals the pairs to the
model's files; each file is read where its pairs are, and what they add comes back by text.

A-Z are lower-cased, words end at ASCII white space, and an end mark follows each text and stands
before its first word. Null and empty texts hold only the end mark. Repeated rows count each. A model
of an empty table gives every word the probability 1.

The shared folder must be one that both Spark and pyarrow can write to; files elsewhere than on a
mounted disk are copied to the worker first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.llm.arrays import mapped, save
from starsieve.llm.batches import blocks
from starsieve.llm.lines import BYTES, run_hashes
from starsieve.session import fresh_dir, ship_package

END = np.uint64(0)
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
RUN = 1 << 16  # words hashed at a time
STATISTICS = ("once", "twice", "more", "before")


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every token, text after text, and how many tokens each text has."""
    raw = [(t or "").encode().lower() for t in texts]
    data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(~SPACE[data], prepend=False, append=False))
    starts, stops = edges[::2], edges[1::2]
    text = np.searchsorted(np.cumsum([len(r) + 1 for r in raw]), starts, side="right")
    counts = np.bincount(text, minlength=len(raw)) + 1
    out = np.full(len(starts) + len(raw), END)
    place = np.arange(len(starts)) + text
    for k in range(0, len(starts), RUN):
        low, high = starts[k], stops[k : k + RUN][-1]
        hashes = run_hashes(BYTES[data[low:high]], starts[k : k + RUN] - low, stops[k : k + RUN] - low)
        out[place[k : k + RUN]] = np.maximum(hashes, np.uint64(1))
    return out, counts


def planes(values: np.ndarray) -> bytes:
    """Integers with their first bytes together, then their second ones, and so on, which compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def restored(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def gaps(keys: np.ndarray) -> np.ndarray:
    return np.diff(keys, prepend=keys.dtype.type(0))


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and the sum of the values (rows) of each."""
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(values, first, axis=0) if len(first) else values


def discounts(n: np.ndarray) -> np.ndarray:
    """What is taken from counts of 0, 1, 2, and 3 or more, by how many counts are 1, 2, 3 and 4."""
    out = np.array([0, 0.5, 0.75, 0.9])
    share = n[0] / max(n[0] + 2 * n[1], 1)
    for k in (1, 2, 3):
        if n[k - 1] and n[k]:
            out[k] = np.clip(k - (k + 1) * share * n[k] / n[k - 1], 0.1, k - 0.1)
    return out


@dataclass
class BigramModel:
    """Where the arrays lie, and the totals that belong to them."""

    folder: str
    starts: np.ndarray  # the first word number of each file of words
    pair_files: int
    tokens: int
    discounts: np.ndarray | None = None
    word_discounts: np.ndarray | None = None
    pairs: int = 0
    spare: float = 0.0  # what the discounts on single words leave for all words alike

    @property
    def words(self) -> int:
        return int(self.starts[-1])

    @cached_property
    def files(self) -> list[dict[str, np.ndarray]]:
        return [mapped(self.folder, f"words-{k}") for k in range(len(self.starts) - 1)]

    @cached_property
    def statistics(self) -> list[dict[str, np.ndarray]]:
        return [mapped(self.folder, f"statistics-{k}") for k in range(len(self.starts) - 1)]

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("files", "statistics", "kept")}

    def numbers(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word, or -1, and how often the corpus has it; hashes ascend."""
        number, count = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64)
        file = file_of(hashes, len(self.files))
        for k in np.unique(file).tolist():
            low, high = np.searchsorted(file, [k, k + 1])
            keys = self.files[k]["key"]
            if len(keys):
                at = np.minimum(np.searchsorted(keys, hashes[low:high]), len(keys) - 1)
                found = keys[at] == hashes[low:high]
                number[low:high] = np.where(found, at + self.starts[k], -1)
                count[low:high] = np.where(found, self.files[k]["count"][at], 0)
        return number, count

    def parts(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per word number: the discounts that its pairs leave, and its probability by itself."""
        order = np.argsort(numbers)
        left, alone = np.zeros(len(numbers)), np.zeros(len(numbers))
        ends = np.searchsorted(numbers[order], self.starts)
        for k in np.flatnonzero(np.diff(ends)).tolist():
            here = order[ends[k] : ends[k + 1]]
            own = {c: v[numbers[here] - self.starts[k]].astype(np.float64) for c, v in self.statistics[k].items()}
            left[here] = own["once"] * self.discounts[1] + own["twice"] * self.discounts[2] + own["more"] * self.discounts[3]
            alone[here] = own["before"] - self.word_discounts[np.minimum(own["before"], 3).astype(int)]
        return left, (alone + self.spare) / self.pairs

    def added(self, file: int) -> tuple[np.ndarray, np.ndarray]:
        """The pairs in a file, and what each adds to the logarithm of its words' own probability."""
        kept = self.__dict__.setdefault("kept", {})
        if file not in kept:
            if len(kept) >= 8:
                kept.clear()
            own = mapped(self.folder, f"pairs-{file}")
            first, second = np.divmod(own["key"] * np.uint64(self.pair_files) + np.uint64(file), np.uint64(self.words))
            left, alone = self.parts(first.astype(np.int64))[0], self.parts(second.astype(np.int64))[1]
            count = own["count"].astype(np.int64)
            kept[file] = own["key"], np.log10(1 + (count - self.discounts[np.minimum(count, 3)]) / (left * alone))
        return kept[file]

    @property
    def unknown(self) -> float:
        """The probability of a word that the corpus lacks."""
        return self.spare / self.pairs if self.pairs else 1.0


def file_of(hashes: np.ndarray, files: int) -> np.ndarray:
    """Ascending hashes lie in ascending files."""
    return ((hashes >> np.uint64(32)) * np.uint64(files) >> np.uint64(32)).astype(np.int64)


def _dealt(part: np.ndarray, columns: list[np.ndarray]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The rows of each part, in the order in which they are."""
    order = np.argsort(part, kind="stable")
    ends = np.cumsum(np.bincount(part))
    for k in np.flatnonzero(np.diff(ends, prepend=0)).tolist():
        here = order[ends[k - 1] if k else 0 : ends[k]]
        yield k, [c[here] for c in columns]


def _merged(dealt: DataFrame, width: int, keep: Callable[[int, np.ndarray, np.ndarray], list[dict]], schema: str) -> DataFrame:
    """Add up the values of equal keys in each part, and hand the sorted arrays to ``keep``."""

    def merge(group: pa.Table) -> pa.Table:
        keys = np.concatenate([restored(x, np.uint64).cumsum(dtype=np.uint64) for x in group.column("keys").to_pylist()])
        values = np.concatenate([restored(x, np.uint32).reshape(-1, width) for x in group.column("counts").to_pylist()])
        return pa.Table.from_pylist(keep(group.column("part")[0].as_py(), *summed(keys, values.astype(np.int64))))

    return dealt.groupBy("part").applyInArrow(merge, schema)


def fit(docs: DataFrame, text: str = "text", file_bytes: int = 1 << 24, block: int = 1 << 23) -> BigramModel:
    """Count the words and pairs of all texts. ``file_bytes`` of text give one more file of pairs."""
    spark = docs.sparkSession
    ship_package(spark)
    folder = fresh_dir(spark, "bigrams")
    docs = docs.select(F.col(text).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    pair_files = size // file_bytes + 1
    word_files = pair_files // 2 + 1
    dealt = "part long, keys binary, counts binary"

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", block):
            keys, n = np.unique(tokens(batch.column("text").to_pylist())[0], return_counts=True)
            yield pa.RecordBatch.from_pylist([{"part": k, "keys": planes(gaps(h)), "counts": planes(c)} for k, (h, c) in _dealt(file_of(keys, word_files), [keys, n.astype(np.uint32)])])

    def keep_words(part: int, keys: np.ndarray, counts: np.ndarray) -> list[dict]:
        save(folder, f"words-{part}", {"key": keys, "count": counts[:, 0]})
        return [{"part": part, "words": len(keys), "tokens": int(counts.sum())}]

    found = _merged(docs.mapInArrow(count_words, dealt), 1, keep_words, "part long, words long, tokens long").collect()
    sizes = np.zeros(word_files, np.int64)
    for r in found:
        sizes[r["part"]] = r["words"]
    for k in np.flatnonzero(sizes == 0).tolist():
        save(folder, f"words-{k}", {"key": np.zeros(0, np.uint64), "count": np.zeros(0, np.uint64)})
    model = BigramModel(folder, np.append(0, np.cumsum(sizes)), pair_files, sum(r["tokens"] for r in found))
    if model.words >= 1 << 32:
        raise ValueError("more than four billion different words")

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", block):
            different, at = np.unique(tokens(batch.column("text").to_pylist())[0], return_inverse=True)
            word = model.numbers(different)[0][at].astype(np.uint64)
            # The end mark of each text stands before the first word of the next, and the last one before the first.
            keys, n = np.unique(np.roll(word, 1) * np.uint64(model.words) + word, return_counts=True)
            files = np.uint64(pair_files)
            yield pa.RecordBatch.from_pylist([{"part": k, "keys": planes(gaps(p)), "counts": planes(c)} for k, (p, c) in _dealt((keys % files).astype(np.int64), [keys // files, n.astype(np.uint32)])])

    def keep_pairs(part: int, keys: np.ndarray, counts: np.ndarray) -> list[dict]:
        counts = counts[:, 0]
        save(folder, f"pairs-{part}", {"key": keys, "count": counts})
        first, second = np.divmod(keys * np.uint64(pair_files) + np.uint64(part), np.uint64(model.words))
        values = np.zeros((2 * len(keys), len(STATISTICS)), np.int64)
        values[np.arange(len(keys)), np.minimum(counts, 3) - 1] = 1
        values[len(keys) :, 3] = 1
        words, values = summed(np.concatenate([first, second]), values)
        file = np.searchsorted(model.starts, words.astype(np.int64), side="right") - 1
        rows = [{"part": k, "keys": planes(gaps(w)), "counts": planes(v.astype(np.uint32).ravel())} for k, (w, v) in _dealt(file, [words, values])]
        return [*rows, {"part": -1, "keys": str(part).encode(), "counts": np.bincount(np.minimum(counts, 5), minlength=6)[1:5].astype("<i8").tobytes()}]

    path = fresh_dir(spark, "bigram-statistics")
    _merged(docs.mapInArrow(count_pairs, dealt), 1, keep_pairs, dealt).write.parquet(path)
    statistics = spark.read.parquet(path)
    found = statistics.where("part = -1").select("keys", "counts").collect()
    for k in set(range(pair_files)) - {int(r["keys"]) for r in found}:
        save(folder, f"pairs-{k}", {"key": np.zeros(0, np.uint64), "count": np.zeros(0, np.uint64)})
    model.discounts = discounts(np.sum([np.zeros(4, np.int64), *[np.frombuffer(r["counts"], "<i8") for r in found]], axis=0))

    def keep_statistics(part: int, words: np.ndarray, values: np.ndarray) -> list[dict]:
        save(folder, f"statistics-{part}", {c: values[:, k] for k, c in enumerate(STATISTICS)})
        before = values[:, 3]
        return [{"pairs": int(before.sum()), "rare": np.bincount(np.minimum(before, 5), minlength=6)[1:5].tolist(), "more": int((before > 2).sum())}]

    found = _merged(statistics.where("part >= 0"), len(STATISTICS), keep_statistics, "pairs long, rare array<long>, more long").collect()
    for k in np.flatnonzero(sizes == 0).tolist():
        save(folder, f"statistics-{k}", {c: np.zeros(0, np.uint64) for c in STATISTICS})
    rare = np.sum([np.zeros(4, np.int64), *[r["rare"] for r in found]], axis=0)
    model.word_discounts = discounts(rare)
    model.pairs = sum(r["pairs"] for r in found)
    model.spare = float(model.word_discounts[1:] @ [rare[0], rare[1], sum(r["more"] for r in found)]) / (model.words + 1)
    return model


ASKED = "part long, block long, keys binary, texts binary"
TEXTS = "doc_id array<long>, n_tokens array<long>, n_known array<long>, base_score array<double>, alone array<double>"
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double, perplexity double"


def score(docs: DataFrame, model: BigramModel, block: int = 1 << 23) -> DataFrame:
    """Per row of docs (doc_id, text): the log10 probability of its text, and its perplexity.

    ``n_known`` tokens occur in the corpus. ``base_score`` is the log10 probability by single words,
    with half a count added to each. The rows of docs must come in the same order whenever they are
    read, as those of a stored table do.
    """
    spark = docs.sparkSession
    ship_package(spark)
    files = np.uint64(model.pair_files)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for k, batch in enumerate(blocks(batches, "text", block)):
            hashes, lengths = tokens(batch.column("text").to_pylist())
            different, at = np.unique(hashes, return_inverse=True)
            number, count = model.numbers(different)
            known = number >= 0
            left, alone = np.ones(len(different)), np.full(len(different), model.unknown)
            left[known], alone[known] = model.parts(number[known])
            left[known] /= count[known]
            single = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.words + 1)))
            starts = np.cumsum(lengths) - lengths
            # Every token is one word to predict and, but for the end mark, the one before another; that mark comes before the first.
            sums = [np.add.reduceat(x[at], starts) for x in (known.astype(np.int64), single, np.log10(alone) + np.log10(left))]
            name = (task << 32) + k
            texts = dict(zip(("doc_id", "n_tokens", "n_known", "base_score", "alone"), (batch.column("doc_id").to_pylist(), lengths, *sums), strict=True))
            before = np.roll(at, 1)
            before[starts] = at[-1]
            both = np.flatnonzero(known[before] & known[at])
            pairs = number[before[both]].astype(np.uint64) * np.uint64(model.words) + number[at[both]].astype(np.uint64)
            order = np.argsort(pairs)
            pairs, text = pairs[order], np.repeat(np.arange(len(lengths), dtype=np.uint32), lengths)[both[order]]
            rows = [{"part": p, "block": name, "keys": planes(gaps(x)), "texts": planes(t)} for p, (x, t) in _dealt((pairs % files).astype(np.int64), [pairs // files, text])]
            rows.append({"part": k % model.pair_files, "block": name, "info": texts})
            yield pa.RecordBatch.from_pylist(rows, schema)

    info = pa.struct([(n, pa.list_(pa.float64() if n in ("base_score", "alone") else pa.int64())) for n in ("doc_id", "n_tokens", "n_known", "base_score", "alone")])
    schema = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("keys", pa.binary()), ("texts", pa.binary()), ("info", info)])
    back = pa.schema([("block", pa.int64()), ("texts", pa.binary()), ("info", info)])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["info"]:
                    yield pa.RecordBatch.from_pylist([{"block": row["block"], "info": row["info"]}], back)
                    continue
                pairs, texts = restored(row["keys"], np.uint64).cumsum(dtype=np.uint64), restored(row["texts"], np.uint32)
                keys, value = model.added(row["part"])
                if not len(keys):
                    continue
                at = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
                sums = np.bincount(texts, np.where(keys[at] == pairs, value[at], 0.0))
                yield pa.RecordBatch.from_pylist([{"block": row["block"], "texts": sums.tobytes()}], back)

    def total(group: pa.Table) -> pa.Table:
        texts = next(x for x in group.column("info").to_pylist() if x)
        score = np.array(texts.pop("alone"))
        for part in group.column("texts").to_pylist():
            if part:
                own = np.frombuffer(part)
                score[: len(own)] += own
        n = np.array(texts["n_tokens"])
        return pa.table({"doc_id": pa.array(texts.pop("doc_id"), pa.int64()), **texts, "score": score, "perplexity": 10 ** (-score / n)})

    asked = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(ask, f"{ASKED}, info struct<{TEXTS.replace(' array', ': array')}>")
    answers = asked.hint("rebalance", "part").mapInArrow(answer, f"block long, texts binary, info struct<{TEXTS.replace(' array', ': array')}>")
    return answers.groupBy("block").applyInArrow(total, SCORES)
