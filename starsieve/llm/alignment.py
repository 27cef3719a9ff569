"""Align the tokens of a byte-level BPE and of a piece model with byte fallback, text by text.

Both tokenizers read a space and then the text. Neither has a token that reaches over the border
between a character that is no white space and a space behind it. So a text is cut there into words,
and each different word is tokenised once for a whole block of texts.

The first tokenizer gives each token's characters and the second each piece's span; these are the
coarse cuts. A token that ends inside a character, as parts of rare characters and byte pieces do, is
placed by the bytes that it decodes to. Where tokens of both end at one byte, a group ends. All pairs
of a group's tokens are linked.

A text that is null or empty, or that one tokenizer doesn't give back byte by byte, has no tokens.
Repeated rows are texts of their own; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.llm.arrays import mapped, save
from starsieve.llm.batches import blocks
from starsieve.session import fresh_dir, ship_package

WORDS = re.compile(r"(?<=\S)(?= )")
RUN = 1 << 18  # words whose texts are stored as one row
FILE_BITS = 10  # counts of pairs are stored by the first id, so many powers of two in a file
TOTALS = ("n_a", "n_b", "n_groups", "n_links")


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


class Words:
    """What the tokens of different words are: totals, groups as text (each with a semicolon behind it), and linked pairs of ids."""

    def __init__(self, words: int):
        self.totals = np.zeros((len(TOTALS), words), np.int64)
        self.groups = [""] * words
        self.good = np.zeros(words, bool)
        self.pairs: list[np.ndarray] = []  # of many words at a time, in their order


class Aligner:
    """Two tokenizers, given as the paths of their vocabulary files."""

    CHARACTERS = 1 << 16  # tokenised at a time

    def __init__(self, byte_level: str, piece_model: str):
        import sentencepiece
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(byte_level)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        # Bytes as printable characters: visible Latin-1 characters stand for themselves, the others follow from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
        self.bytes_a = [bytes(byte.get(c, 0) for c in self.first.id_to_token(i) or "") for i in range(self.first.get_vocab_size())]
        plain = lambda i: bytes([int(self.second.id_to_piece(i)[1:-1], 16)]) if self.second.is_byte(i) else self.second.id_to_piece(i).replace("▁", " ").encode()
        self.bytes_b = [plain(i) for i in range(self.second.get_piece_size())]
        self.size_a, self.size_b = (np.array(list(map(len, x)), np.int64) for x in (self.bytes_a, self.bytes_b))
        # Ids as text: with a comma, and in a second row with the mark behind the last one of a group.
        self.names_a, self.names_b = (np.array([[f"{i}{c}" for i in range(len(x))] for c in marks], object) for x, marks in ((self.bytes_a, ",|"), (self.bytes_b, ",;")))

    def _cuts_a(self, text: str, raw: bytes) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids and the byte where each token ends."""
        found = self.first.encode(text, add_special_tokens=False)
        ids = np.array(found.ids, np.int64)
        if b"".join([self.bytes_a[i] for i in found.ids]) != raw:
            return None
        starts, stops = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(ids)).reshape(-1, 2).T
        begins = np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)
        ends = np.append(begins, len(raw))[stops]
        inside = np.append(starts[1:] < stops[:-1], False)
        ends[inside] = np.cumsum(self.size_a[ids])[inside]
        return ids, ends

    def _cuts_b(self, text: str, raw: bytes) -> tuple[np.ndarray, np.ndarray] | None:
        pieces = list(self.second.encode(text[1:], return_type="proto").pieces)
        found = [p.id for p in pieces]
        if b"".join([self.bytes_b[i] for i in found]) != raw:
            return None
        ids, ends = np.array(found, np.int64), np.array([p.end for p in pieces], np.int64)
        # The model puts the first space there itself, so that its spans start behind it.
        ends = ends + 1
        inside = np.append(ends[1:] == ends[:-1], False) | (self.size_b[ids] == 1)
        ends[inside] = np.cumsum(self.size_b[ids])[inside]
        return ids, ends

    def _align(self, words: list[str], out: Words, first: int) -> None:
        """Fill in words number ``first`` and on; words that can't be given back stay empty."""
        text = "".join(words)
        raw = text.encode("utf-8", "replace")
        cuts = (a, b) if (a := self._cuts_a(text, raw)) and (b := self._cuts_b(text, raw)) else None
        if not cuts:
            if len(words) > 1:
                half = len(words) // 2
                self._align(words[:half], out, first)
                self._align(words[half:], out, first + half)
            return
        (a, ends_a), (b, ends_b) = cuts
        shared = np.zeros((2, len(raw) + 1), bool)
        shared[0, ends_a] = shared[1, ends_b] = True
        both = np.flatnonzero(shared.all(axis=0))
        of_a, of_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
        size_a, size_b = (np.bincount(x, minlength=len(both)) for x in (of_a, of_b))
        stop_a, stop_b = np.cumsum(size_a), np.cumsum(size_b)
        pairs = np.repeat(a, size_b[of_a]) << 32 | b[ranges((stop_b - size_b)[of_a], size_b[of_a])]
        # Each group's tokens of the first kind, then those of the second.
        names = np.empty(len(a) + len(b), object)
        number_a, number_b = np.arange(len(a)), np.arange(len(b))
        names[number_a + (stop_b - size_b)[of_a]] = self.names_a[(number_a + 1 == stop_a[of_a]).astype(int), a]
        names[number_b + stop_a[of_b]] = self.names_b[(number_b + 1 == stop_b[of_b]).astype(int), b]
        names = names.tolist()
        stops = np.searchsorted(both, np.cumsum([len(w.encode("utf-8", "replace")) for w in words]), side="right")
        each = np.stack([size_a, size_b, np.ones_like(size_a), size_a * size_b])
        sums = np.hstack([np.zeros((len(TOTALS), 1), np.int64), np.cumsum(each, axis=1)])
        at = np.append(0, stops)
        here = slice(first, first + len(words))
        out.totals[:, here] = np.diff(sums[:, at], axis=1)
        out.good[here] = True
        tokens = (sums[0] + sums[1])[at].tolist()
        out.groups[here] = ["".join(names[i:j]) for i, j in zip(tokens, tokens[1:])]
        out.pairs.append(pairs)

    def align(self, words: list[str]) -> Words:
        """The tokens of different words, each starting with a space."""
        out, start, size = Words(len(words)), 0, 0
        for k, word in enumerate(words):
            size += len(word)
            # White space at a word's end would join the next one's space.
            if size >= self.CHARACTERS or word[-1].isspace() or k + 1 == len(words):
                self._align(words[start : k + 1], out, start)
                start, size = k + 1, 0
        return out


TEXTS = "doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, digest array<string>"
# Readers hold a row group at a time, and a row has megabytes.
STORED = {"compression": "zstd", "parquet.block.row.count.limit": 8}
WORD_LISTS = "n_words array<int>, words array<int>, n_pairs array<int>, pairs array<int>, pair array<long>, documents array<int>"


def _listed(values: np.ndarray | list, kind: pa.DataType) -> pa.Array:
    """One row that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))


def align_tokens(docs: DataFrame, byte_level: str, piece_model: str, block: int = 1 << 23) -> DataFrame:
    """Per row of docs (doc_id, text): its tokens, groups and links, and how usual its links are in all texts.

    A pair's count is the number of texts that hold it linked. ``n_best`` counts the links whose pair
    is the most frequent one of its first id, ``count_sum`` adds up the counts of all links, and
    ``groups_sha256`` is the digest of the groups as text. ``block`` is the bytes of text whose words
    are tokenised together.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level, piece_model)
        for batch in blocks(batches, "text", block):
            known: dict[str, int] = defaultdict(count().__next__)
            words = [np.fromiter(map(known.__getitem__, WORDS.split(" " + t)), np.int64) if t else np.zeros(0, np.int64) for t in batch.column("text").to_pylist()]
            found = aligner.align(list(known))
            words = [w if found.good[w].all() else w[:0] for w in words]
            lengths, every = np.fromiter(map(len, words), np.int64, len(words)), np.concatenate(words)
            ends, n_pairs = np.cumsum(lengths), found.totals[3]
            start_pairs, linked = np.cumsum(n_pairs) - n_pairs, np.concatenate([*found.pairs, np.zeros(0, np.int64)])
            # A text is never cut: a run starts with the text that holds its first word.
            firsts = np.unique(np.append(0, np.searchsorted(ends, np.arange(RUN, len(every), RUN), side="right")))
            for low, high in zip(firsts.tolist(), [*firsts[1:].tolist(), len(words)], strict=True):
                size, stop = lengths[low:high], ends[low:high] - (ends[low] - lengths[low])
                here, run = np.unique(every[ends[low] - lengths[low] : ends[high - 1]], return_inverse=True)
                sums = np.hstack([np.zeros((len(TOTALS), 1), np.int64), np.cumsum(found.totals[:, here][:, run], axis=1)])
                totals = sums[:, stop] - sums[:, stop - size]
                digests = [hashlib.sha256("".join([found.groups[i] for i in w.tolist()])[:-1].encode()).hexdigest() if len(w) else "" for w in words[low:high]]
                n = n_pairs[here]
                pair, own = np.unique(linked[ranges(start_pairs[here], n)], return_inverse=True)
                # In how many texts of the run each pair is linked.
                keys = np.sort(np.repeat(np.repeat(np.arange(high - low), size), n[run]) * max(len(pair), 1) + own[ranges((np.cumsum(n) - n)[run], n[run])])
                once = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
                held = np.bincount(once % max(len(pair), 1), minlength=len(pair))
                long, short = pa.int64(), pa.int32()
                columns = [_listed(batch.column("doc_id")[low:high], long), *[_listed(x, long) for x in totals], _listed(digests, pa.string())]
                columns += [_listed(x, short) for x in (size, run, n, own)] + [_listed(pair, long), _listed(held, short)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *TOTALS, "digest", "n_words", "words", "n_pairs", "pairs", "pair", "documents"])

    path = fresh_dir(spark, "aligned")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, f"{TEXTS}, {WORD_LISTS}").write.options(**STORED).parquet(path)
    stored = spark.read.parquet(path)

    counts = stored.select(F.inline(F.arrays_zip("pair", "documents"))).groupBy("pair").agg(F.sum("documents").alias("n"))

    def keep(group: pa.Table) -> pa.Table:
        group = group.sort_by("pair")
        pair, n = group.column("pair").to_numpy(), group.column("n").to_numpy()
        firsts, at = np.unique(pair >> 32, return_inverse=True)
        highest = np.zeros(len(firsts), np.int64)
        np.maximum.at(highest, at, n)
        save(f"{path}-counts", str(group.column("file")[0]), {"key": pair, "n": n, "best": (n == highest[at]).astype(np.int64)})
        return group.select(["file"]).slice(0, 1)

    counts.withColumn("file", F.shiftright("pair", 32 + FILE_BITS)).groupBy("file").applyInArrow(keep, "file long").count()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch.column(c).slice(k, 1).flatten() for c in batch.schema.names}
                pair = row["pair"].to_numpy()
                file = pair >> 32 + FILE_BITS
                values = np.zeros((2, len(pair)), np.int64)
                for f in np.unique(file).tolist():
                    low, high = np.searchsorted(file, [f, f + 1])
                    own = mapped(f"{path}-counts", str(f))
                    at = np.searchsorted(own["key"], pair[low:high])
                    values[:, low:high] = own["best"][at], own["n"][at]
                of_word = np.append(0, np.cumsum(row["n_pairs"].to_numpy()))
                of_text = np.append(0, np.cumsum(row["n_words"].to_numpy()))
                words, own = row["words"].to_numpy(), row["pairs"].to_numpy()
                out = {}
                for name, value in zip(("n_best", "count_sum"), values, strict=True):
                    value = np.append(0, np.cumsum(value[own]))
                    each = np.append(0, np.cumsum((value[of_word[1:]] - value[of_word[:-1]])[words]))
                    out[name] = each[of_text[1:]] - each[of_text[:-1]]
                yield pa.RecordBatch.from_pydict({"doc_id": row["doc_id"], **{c: row[c] for c in TOTALS}, **out, "groups_sha256": row["digest"]})

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return stored.drop("documents").mapInArrow(judge, schema)
