"""Pack tokenised documents into training sequences of a fixed length with next to no padding.

Each partition keeps a fixed number of open windows. A document's full-length stretches are
sequences of their own; what is left goes into the open window that it fills best. When it fits
none, the fullest window is topped up with the head of the document and leaves, and the rest of the
document is placed anew. The windows still open at the end of the partitions are merged in groups:
their pieces are poured into full sequences, and the very last tokens into sequences whose lengths
are powers of two, which need no padding.

A null or empty text is a document that holds only the end mark. Repeated rows are packed each.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starsieve.llm.batches import pieces
from starsieve.session import ship_package

COLUMNS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
ITEM = 4  # bytes of a token id


class WordTokens(dict):
    """Token ids of white-space separated words, as bytes; remembers a bounded number of words.

    The tokenizer splits at white space and drops it, so a text's ids are those of its words. Before that
    it takes out the strings of its added tokens, such as end marks, as they stand in the text.
    """

    SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
    SPACE = regex.compile(r"\s+")
    LIMIT = 400_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.ids = [k.to_bytes(ITEM, "little") for k in range(self.tokenizer.get_vocab_size())]
        self.added = {token.content: self.ids[k] for k, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")
        # Bytes as printable characters: visible Latin-1 characters stand for themselves, the others follow from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.letter = {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}

    def _part(self, letters: str) -> bytes:
        """Ids of one match of the split pattern."""
        shown = letters if letters.isascii() and letters.isalpha() else "".join(map(self.letter.__getitem__, letters.encode()))
        return b"".join([self.ids[t.id] for t in self.model.tokenize(shown)])

    def __missing__(self, word: str) -> bytes:
        whole = unicodedata.is_normalized("NFC", word)
        low = (word if whole else unicodedata.normalize("NFC", word)).replace("Σ", "σ").lower()
        if whole and low != word:
            ids = self[low]
        elif low.isalpha():
            ids = self._part(low)
        elif whole and low[:-1].isalpha():  # letters and a last other character are matches of their own
            ids = self[low[:-1]] + self[low[-1]]
        else:
            ids = b"".join(map(self._part, self.SPLIT.findall(low)))
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > self.LIMIT:
            self.clear()
        if any(mark in text for mark in self.added):
            parts = self.marks.split(text)
            return b"".join([self.added[part] if k % 2 else self._words(part) for k, part in enumerate(parts)])
        return self._words(text)

    def _words(self, text: str) -> bytes:
        # str.split also splits at four control characters that the tokenizer keeps.
        odd = any(c in text for c in "\x1c\x1d\x1e\x1f")
        return b"".join(map(self.__getitem__, filter(None, self.SPACE.split(text)) if odd else text.split()))


class Packer:
    """Bounded-space best fit. A piece is (doc_id, start, ids, doc_tokens)."""

    def __init__(self, emit: Callable[[list], None], length: int, windows: int, slack: int):
        self.emit, self.length, self.windows, self.slack = emit, length, windows, slack
        self.open: list[tuple[int, list]] = []  # tokens in it, pieces

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, start = len(ids) // ITEM, 0
        while start < total:
            left = total - start
            if left >= self.length:
                take, pieces = self.length, []
            else:
                fits = [k for k, (used, _) in enumerate(self.open) if used + left <= self.length]
                if fits:
                    used, pieces = self.open.pop(max(fits, key=lambda k: self.open[k][0]))
                    take = left
                elif len(self.open) < self.windows:
                    used, pieces, take = 0, [], left
                else:
                    used, pieces = self.open.pop(max(range(len(self.open)), key=lambda k: self.open[k][0]))
                    take = self.length - used if self.length - used > self.slack else 0
                if take:
                    pieces.append((doc_id, start, ids[start * ITEM : (start + take) * ITEM], total))
                start += take
                if used + take < self.length and take:
                    self.open.append((used + take, pieces))
                else:
                    self.emit(pieces)
                continue
            self.emit([(doc_id, start, ids[start * ITEM : (start + take) * ITEM], total)])
            start += take


def _rows(pieces: list, sequence: int | None, keep_ids: bool = False) -> list[tuple]:
    out, offset = [], 0
    for doc_id, start, ids, total in pieces:
        n = len(ids) // ITEM
        out.append((doc_id, start, n, zlib.crc32(ids), total, sequence, offset, ids if keep_ids else None))
        offset += n
    return out


def pour(pieces: list[tuple], length: int) -> Iterator[list[tuple]]:
    """Cut a run of pieces into sequences: full ones, then powers of two."""
    left = sum(len(p[2]) for p in pieces) // ITEM
    now, room = [], 0
    for doc_id, start, ids, total in pieces:
        while ids:
            room = room or (length if left >= length else 1 << (left.bit_length() - 1))
            take = min(room, len(ids) // ITEM)
            now.append((doc_id, start, ids[: take * ITEM], total))
            ids, start, room, left = ids[take * ITEM :], start + take, room - take, left - take
            if not room:
                yield now
                now = []


SCHEMA = pa.schema([(n, pa.int64()) for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), SCHEMA.types, strict=True)], schema=SCHEMA)


def pack(docs: DataFrame, vocabulary: str, length: int = 4096, end_id: int = 2, windows: int = 32, slack: int = 16, merged: int = 64) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in which sequence.

    docs needs doc_id and text. ``merged`` partitions share one last merge, so that it reads at most
    merged * windows windows.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(vocabulary)
        end = end_id.to_bytes(ITEM, "little")
        part, done, count = TaskContext.get().partitionId(), [], [0]

        def emit(pieces: list) -> None:
            done.extend(_rows(pieces, (part << 32) + count[0]))
            count[0] += 1

        packer = Packer(emit, length, windows, slack)
        for batch in pieces(batches, "text"):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                packer.add(doc_id, words.encode(text or "") + end)
            if done:
                yield _batch(done)
                done.clear()
        for _, left in packer.open:
            done.extend(_rows(left, -1 - part // merged, keep_ids=True))
        if done:
            yield _batch(done)

    # Written once: both the finished sequences and the open windows are read from it.
    placed = docs.select("doc_id", "text").mapInArrow(place, COLUMNS + ", ids binary").checkpoint()

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        group = -1 - table.column("sequence_id")[0].as_py()
        left = list(zip(*(table.column(c).to_pylist() for c in ("doc_id", "start", "ids", "doc_tokens")), strict=True))
        rows = [r for k, s in enumerate(pour(left, length)) for r in _rows(s, (1 << 62) + (group << 32) + k)]
        return pa.Table.from_batches([_batch(rows)]).drop_columns(["ids"])

    rest = placed.where("sequence_id < 0").groupBy("sequence_id").applyInArrow(merge, COLUMNS)
    return placed.where("sequence_id >= 0").drop("ids").unionAll(rest)

