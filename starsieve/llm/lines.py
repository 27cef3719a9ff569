"""Remove long passages that repeat across or within documents, by winnowing over word hashes.

A word is what stands between white space. A window of ``least_words`` words is deleted if the same
words stand earlier in the corpus (lower key, then position) without overlapping it; line and sentence
borders play no part.

Each window is known by the lowest hash among its runs of ``gram_words`` words, its mark. Neighbouring
windows mostly share one, so a text has far fewer marks than words. Equal windows have equal marks, so
only places of the same mark are compared: first all their windows at once, by one hash of the words
that they cover. Where these differ between places, as at the ends of a repeated passage, each window
is compared by its own hash.

Null and empty texts stay as they are. Rows without a key are never changed. Documents with equal
keys are told apart by nothing, so keys should be unique. An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.llm.batches import extended, mix, pieces, unused
from starsieve.session import fresh_dir, ship_package

BASE = 0x9E3779B97F4A7C15
BACK = pow(BASE, -1, 1 << 64)
BYTES = mix(np.arange(1, 257, dtype=np.uint64))
BLOCK = 1 << 17  # words hashed at a time
HOT = 1000  # a value that more than one in HOT places have is joined by broadcast


def run_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The hash of each values[start:stop], whatever stands before: sums of powers, modulo 2**64."""
    powers = lambda x: np.append(np.uint64(1), np.cumprod(np.full(len(values), x, np.uint64)))
    sums = np.append(np.uint64(0), np.cumsum(values * powers(BASE)[:-1]))
    return mix((sums[stops] - sums[starts]) * powers(BACK)[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and where each text starts, with the end of the last."""
    column = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_borders(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of all texts start and stop, and the number of words before each text."""
    letter = data > 32
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts, stops = letter.copy(), letter.copy()
    starts[1:] &= ~letter[:-1] | border[1:-1]
    stops[:-1] &= ~letter[1:] | border[1:-1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words of all texts, and the number of words before each text."""
    data, offsets = text_bytes(texts)
    starts, stops, before = word_borders(data, offsets)
    hashes = np.zeros(len(starts), np.uint64)
    for k in range(0, len(starts), BLOCK):
        first, last = starts[k : k + BLOCK], stops[k : k + BLOCK]
        hashes[k : k + BLOCK] = run_hashes(BYTES[data[first[0] : last[-1]]], first - first[0], last - first[0])
    return hashes, before


def marked(hashes: np.ndarray, before: np.ndarray, gram_words: int, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with the same mark: first window, number of windows, mark, and hash of all their words."""
    ends = np.repeat(before[1:], np.diff(before))
    windows = np.flatnonzero(ends - np.arange(len(hashes)) >= least_words)
    if not len(windows):
        return windows, windows, windows, windows
    start = np.arange(len(hashes) - gram_words + 1)
    grams = run_hashes(hashes, start, start + gram_words)
    # lowest holds the leftmost minimum of ``width`` grams from each word on; two of them cover a wider range.
    lowest, width, count = start, 1, least_words - gram_words + 1
    while width < count:
        step = min(width, count - width)
        left, right = lowest[:-step], lowest[step:]
        lowest, width = np.where(grams[right] < grams[left], right, left), width + step
    chosen = lowest[windows]
    heads = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
    first, number = windows[heads], np.diff(np.append(heads, len(windows)))
    return first, number, grams[chosen[heads]].view(np.int64), run_hashes(hashes, first, first + number - 1 + least_words).view(np.int64)


def without(texts: pa.Array, runs: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts less their runs of words (start, stop), each with the white space after it, and the number of words deleted."""
    data, offsets = text_bytes(texts)
    starts, _, before = word_borders(data, offsets)
    of, runs = pc.list_parent_indices(runs).to_numpy(), pc.list_flatten(runs)
    first, last = (runs.field(k).to_numpy() + before[of] for k in (0, 1))
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, last, -1)
    gone = np.cumsum(change)[:-1] > 0
    # Each byte belongs to the last word that starts before it; white space before a text's first word to none.
    lengths = np.minimum(np.append(starts[1:], len(data)), np.repeat(offsets[1:], np.diff(before))) - starts
    change = np.zeros(len(data) + 1, np.int8)
    np.add.at(change, starts[gone], 1)
    np.add.at(change, (starts + lengths)[gone], -1)
    kept = np.cumsum(change[:-1], dtype=np.int8) == 0
    places = np.append(0, np.cumsum(kept))[offsets]
    left = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(data[kept])])
    deleted = np.diff(np.append(0, np.cumsum(gone))[before])
    return pc.if_else(pc.is_null(texts), None, left.cast(pa.large_string()).cast(pa.string())), deleted


def drop_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", gram_words: int = 25, least_words: int = 50) -> DataFrame:
    """docs with the later copies of repeated passages cut out of the text, plus deleted_words.

    Every passage of at least ``least_words`` words that stands earlier in the corpus is deleted, and
    nothing else. ``gram_words`` only sets how many places are compared.
    """
    ship_package(docs.sparkSession)
    docs, schema = extended(docs, "deleted_words int")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            hashes, before = hashed_words(batch.column("text"))
            first, number, marks, covered = marked(hashes, before, gram_words, least_words)
            row = np.searchsorted(before, first, side="right") - 1
            columns = {"mark": marks, "covered": covered, "k": batch.column("k").to_numpy()[row], "start": (first - before[row]).astype(np.int32), "n": number.astype(np.int32)}
            yield pa.RecordBatch.from_pydict({name: pa.array(x) for name, x in columns.items()})

    def stored(rows: DataFrame) -> DataFrame:
        path = fresh_dir(docs.sparkSession, "places")
        rows.write.parquet(path)
        return docs.sparkSession.read.parquet(path)

    def with_values(places: DataFrame, values: DataFrame, same: str) -> DataFrame:
        """places joined with values, one row per value and its number of places, without a task for each hot value.

        At most HOT values can have more than one in HOT of all places. They are broadcast; the others are shuffled.
        """
        least = places.count() / HOT
        hot = F.broadcast(values.where(F.col("places") > least))
        others = places.join(hot.select(same), same, "left_anti").join(values.where(F.col("places") <= least), same)
        return places.join(hot, same).unionByName(others)

    def compared(places: DataFrame, same: str) -> DataFrame:
        """places with again: whether there is an earlier one with the same value, which it doesn't overlap."""
        first = places.groupBy(same).agg(F.count("*").alias("places"), F.min(F.struct("k", "start")).alias("first"))
        later = (F.col("k") > F.col("first.k")) | (F.col("start") >= F.col("first.start") + least_words)
        return with_values(places, first, same).withColumn("again", later)

    whole = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(F.col(key).cast("long").alias("k"), F.col(text).alias("text"))
    places = stored(whole.mapInArrow(scan, "mark long, covered long, k long, start int, n int"))
    marks = places.groupBy("mark").agg(F.count("*").alias("places"), (F.min("covered") != F.max("covered")).alias("differ")).where("places > 1")
    shared = stored(with_values(places, marks, "mark").select("covered", "k", "start", "n", "differ"))
    places = stored(compared(shared, "covered").where("again or differ").select("k", "start", "n", "again"))

    # Both joins below take all columns of the same shuffled rows, so that the texts are shuffled once.
    own, listed, other = (unused(docs, name) for name in ("_key", "_runs", "_k"))
    spread = docs.withColumn(own, F.col(key).cast("long")).repartition(own)

    def with_runs(runs: DataFrame) -> DataFrame:
        by_key = runs.groupBy(F.col("k").alias(other)).agg(F.collect_list(F.struct("start", "stop")).alias(listed))
        return spread.join(by_key, F.col(own) == F.col(other), "left").drop(other)

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            batch = batch.filter(pc.is_valid(batch.column(listed)))
            hashes, before = hashed_words(batch.column(text))
            of, runs = pc.list_parent_indices(batch.column(listed)).to_numpy(), pc.list_flatten(batch.column(listed))
            first, last = (runs.field(k).to_numpy().astype(np.int64) for k in (0, 1))
            number = last - first - least_words + 1
            row = np.repeat(of, number)
            start = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number - first, number)
            window = start + before[row]
            columns = {"hash": run_hashes(hashes, window, window + least_words).view(np.int64), "k": batch.column(own).to_numpy(zero_copy_only=False)[row], "start": start.astype(np.int32)}
            yield pa.RecordBatch.from_pydict({name: pa.array(x) for name, x in columns.items()})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            texts, deleted = without(batch.column(text), batch.column(listed))
            new = {text: texts, "deleted_words": pa.array(deleted, pa.int32())}
            yield pa.RecordBatch.from_pydict({n: new[n] if n in new else batch.column(n) for n in schema.names})

    stop = F.col("start") + F.col("n") - 1 + least_words
    runs = places.select("k", "start", stop.alias("stop"), "again")
    windows = stored(with_runs(runs.where("not again")).mapInArrow(single, "hash long, k long, start int"))
    windows = compared(windows, "hash").where("again").select("k", "start", (F.col("start") + least_words).alias("stop"))
    return with_runs(runs.where("again").select("k", "start", "stop").union(windows)).mapInArrow(cut, schema)
