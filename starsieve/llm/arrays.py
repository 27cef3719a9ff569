"""Sorted arrays in files of a shared folder, which workers map into memory.

The folder must be one that both Spark and pyarrow can write to.
"""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs


def save(folder: str, name: str, columns: dict[str, np.ndarray]) -> None:
    """Write arrays into a file of their own; a repeated task replaces its file. Columns but ``key`` get the smallest type that holds them."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    table = pa.table({c: v.astype(np.min_scalar_type(int(v.max()))) if c != "key" and len(v) else v for c, v in columns.items()})
    new = f"{path}/{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(new) as out, pa.ipc.new_file(out, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    system.move(new, f"{path}/{name}")


def mapped(folder: str, name: str) -> dict[str, np.ndarray]:
    """The arrays of a file, read from the disk where they are used. A file elsewhere than on a mounted disk is copied first."""
    system, path = fs.FileSystem.from_uri(folder)
    path = f"{path}/{name}"
    if isinstance(system, fs.LocalFileSystem):
        table = pa.ipc.open_file(pa.memory_map(path)).read_all()
    else:
        with tempfile.NamedTemporaryFile() as copy, system.open_input_stream(path) as source:
            while data := source.read(1 << 24):
                copy.write(data)
            copy.flush()
            table = pa.ipc.open_file(pa.memory_map(copy.name)).read_all()
    return {c: table.column(c).chunk(0).to_numpy() if table.num_rows else np.zeros(0, np.uint64) for c in table.column_names}
