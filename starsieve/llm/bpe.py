"""Byte-level BPE encoding and decoding with segment trees over byte positions.

A text is split by a pattern, and each match is encoded on its own. Over the bytes of a match stands
a segment tree whose leaves hold the rank of the pair that starts there; each node keeps the lowest
rank below it and, among equals, the leftmost. The root names the next merge, which changes three
leaves and their ancestors. Matches of similar length share one array of trees, so that one NumPy
step merges a pair in each of them. In long matches one step merges all pairs of the lowest rank, which
the tree finds from the root down.

A null or empty text has no ids.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from starsieve.llm.batches import pieces
from starsieve.session import ship_package

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int64(1) << 62


def read_ranks(lines: list[bytes]) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of base64 text and a number."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, filter(None, lines))}


class BytePairs:
    """Encodes and decodes by a rank file's vocabulary; remembers a bounded number of words."""

    LIMIT = 500_000
    CELLS = 1 << 20
    LONG = 256  # bytes from which on a match merges all pairs of the lowest rank at once

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.pattern = regex.compile(pattern)
        # Where each space stands before a character that is no white space, it starts a match.
        self.word, self.other = re.compile(r" ?[^ ]+"), re.compile(r" (?!\S)")
        self.spaced = pattern == PATTERN
        self.tokens = {i: t for t, i in ranks.items()}
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.base = max(self.tokens) + 1
        pairs = {ranks[t[:k]] * self.base + ranks[t[k:]]: i for t, i in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        self.seen: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that two tokens make up, or NONE."""
        pair = left * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((right >= 0) & (self.pairs[at] == pair), self.ranks[at], NONE)

    def _merge(self, words: list[bytes], width: int) -> list[bytes]:
        """Ids of words of at most ``width`` bytes, a power of two, as little-endian unsigned 32-bit integers."""
        n, lengths = len(words), np.fromiter(map(len, words), np.int64, len(words))
        column = np.arange(width)
        alive = column < lengths[:, None]
        # One column more than there are bytes: the end, which pairs with nothing.
        token = np.full((n, width + 1), -1, np.int64)
        token[:, :width][alive] = self.single[np.frombuffer(b"".join(words), np.uint8)]
        after = np.tile(np.minimum(column + 1, width), (n, 1))
        before = np.tile(np.append(column, width) - 1, (n, 1))
        key = lambda rank, at: np.where(rank == NONE, NONE, rank * width + at)
        tree = np.full((n, 2 * width), NONE, np.int64)
        tree[:, width:] = key(self._rank(token[:, :width], token[:, 1:]), column)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = tree[:, level : 2 * level].reshape(n, -1, 2).min(axis=2)
            level //= 2

        def update(row: np.ndarray, leaf: np.ndarray, value: np.ndarray | np.int64) -> None:
            node = leaf + width
            tree[row, node] = value
            for _ in range(width.bit_length() - 1):
                node = node >> 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

        def lowest(row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """All pairs of each row's lowest rank that merging from the left would take one after the other."""
            rank, node = tree[row, 1] // width, np.ones(len(row), np.int64)
            for _ in range(width.bit_length() - 1):
                row, rank, node = np.repeat(row, 2), np.repeat(rank, 2), np.stack([2 * node, 2 * node + 1], axis=1).ravel()
                held = tree[row, node] // width == rank
                row, rank, node = row[held], rank[held], node[held]
            at, place = node - width, np.arange(len(row))
            # Of pairs that overlap, every second one is left when its turn comes.
            chained = np.append(False, (row[1:] == row[:-1]) & (after[row[:-1], at[:-1]] == at[1:]))
            free = (place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 0
            row, rank, at = row[free], rank[free], at[free]
            # A merge that makes a pair of a lower rank is the last for now: that pair comes first.
            following = after[row, after[row, at]]
            joined = np.append(False, (row[1:] == row[:-1]) & (following[:-1] == at[1:]))
            previous = before[row, at]
            left = np.where(joined, rank, token[row, previous])
            made = np.minimum(self._rank(rank, token[row, following]), np.where(previous >= 0, self._rank(left, rank), NONE))
            lower = np.cumsum(made < rank) - (made < rank)
            head = np.append(True, row[1:] != row[:-1])
            kept = lower == lower[np.maximum.accumulate(np.where(head, np.arange(len(row)), 0))]
            return row[kept], rank[kept], at[kept]

        active = np.flatnonzero(tree[:, 1] < NONE)
        while len(active):
            row, (rank, at) = active, np.divmod(tree[active, 1], width)
            if width > self.LONG:
                row, rank, at = lowest(active)
            gone = after[row, at]
            following = after[row, gone]
            token[row, at], alive[row, gone] = rank, False
            after[row, at], before[row, following] = following, at
            update(row, gone, NONE)
            update(row, at, key(self._rank(rank, token[row, following]), at))
            previous = before[row, at]
            has = previous >= 0
            update(row[has], previous[has], key(self._rank(token[row[has], previous[has]], rank[has]), previous[has]))
            active = active[tree[active, 1] < NONE]
        ids = token[:, :width][alive].astype("<u4").tobytes()
        ends = 4 * np.cumsum(alive.sum(axis=1))
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def encode_matches(self, matches: list[str]) -> dict[str, bytes]:
        """Ids of different matches of the split pattern."""
        raw = [m.encode() for m in matches]
        groups: dict[int, list[int]] = {}
        for k, word in enumerate(raw):
            groups.setdefault(1 << max(1, (len(word) - 1).bit_length()), []).append(k)
        out = {}
        for width, members in groups.items():
            step = max(1, self.CELLS // width)
            for start in range(0, len(members), step):
                some = members[start : start + step]
                out.update(zip([matches[k] for k in some], self._merge([raw[k] for k in some], width), strict=True))
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.seen) > self.LIMIT:
            self.seen.clear()
        words = [self.word.findall(t) if self.spaced and not self.other.search(t) else self.pattern.findall(t) for t in texts]
        new = {w for text in words for w in text if w not in self.seen}
        parts = {w: self.pattern.findall(w) for w in new}
        ids = self.encode_matches(list({m for x in parts.values() for m in x}))
        self.seen.update((w, b"".join([ids[m] for m in x])) for w, x in parts.items())
        return [b"".join([self.seen[w] for w in text]) for text in words]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, vocabulary: str, keep_ids: bool = False) -> DataFrame:
    """Per row of docs (doc_id, text): n_tokens, digests of its ids and of the bytes they decode to.

    With ``keep_ids`` also the ids themselves. ``vocabulary`` is the path of a rank file.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(read_ranks([r["value"].encode() for r in spark.read.text(vocabulary).collect()]))
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * keep_ids

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairs(ranks.value)
        for batch in pieces(batches, "text"):
            ids = coder.encode([t or "" for t in batch.column("text").to_pylist()])
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids],
                "decoded_sha256": [hashlib.sha256(coder.decode(x)).hexdigest() for x in ids],
            }
            yield pa.RecordBatch.from_pydict(columns | ({"ids": pa.array(ids, pa.binary())} if keep_ids else {}))

    return docs.select("doc_id", "text").mapInArrow(encode, schema)
