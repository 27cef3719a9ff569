"""Shared helpers for operators that work through Arrow batches of texts on the executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds about ``limit`` bytes of text, or one longer row.

    It bounds the memory of whatever a task builds from one piece, whatever the batch size is.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(size)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def blocks(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about ``limit`` bytes of text each: small ones are joined, large ones cut."""
    held, size = [], 0
    for piece in pieces(batches, column, limit):
        held.append(piece)
        size += piece.column(column).nbytes
        if size >= limit:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def extended(docs: DataFrame, added: str) -> tuple[DataFrame, StructType]:
    """docs without the columns that an operator adds, and the schema with them at the end."""
    new = StructType.fromDDL(added)
    names = {name.lower() for name in new.names}
    docs = docs.drop(*[c for c in docs.columns if c.lower() in names])
    return docs, StructType(docs.schema.fields + new.fields)


def unused(docs: DataFrame, name: str) -> str:
    """A column name that docs doesn't have yet, whatever its case: name, after as many underscores as it takes."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
