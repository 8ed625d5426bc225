"""Flat arrays stored as files in the shared folder, which tasks write once and then memory-map."""

from collections.abc import Sequence
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa

from shortlens.llm.kernels import arrays
from shortlens.sources.files import open_file, write_file


def write_arrays(path: str, np_arrays: Sequence[np.ndarray]) -> None:
    """Write arrays to a single-row Arrow IPC file, with one list column per array."""
    table = pa.table(
        {
            str(i): arrays.to_list_array(array, np.array([0, len(array)]))
            for i, array in enumerate(np_arrays)
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write(table)
    write_file(path, [sink.getvalue()])


def memory_map_arrays(path: str) -> list[np.ndarray]:
    """Memory-map the arrays in a file. If the storage is not mounted locally, read the shard into memory instead."""
    if urlsplit(path).scheme == "file":
        source = pa.memory_map(path.removeprefix("file:"))
    else:
        with open_file(path) as file:
            source = pa.py_buffer(file.read())
    return [
        column.values.to_numpy()
        for column in pa.ipc.open_file(source).get_batch(0).columns
    ]
