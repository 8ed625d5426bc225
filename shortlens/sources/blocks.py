"""Split large uncompressed files into blocks that can be read in parallel, avoiding straggler tasks."""

from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    zeroifnull,
)

from shortlens.session import shuffle_partitions

BLOCK_BYTES = 16 << 20

_SEARCH_BYTES = 4096


def compute_split_threshold(files_df: DataFrame, block_bytes: int) -> int | None:
    """Return the size above which a file is split: the larger of the block size and the average bytes per task.

    Returns None if no file exceeds the threshold or the listing has no ``size`` column.
    """
    if "size" not in files_df.columns:
        return None
    total_size, max_size = files_df.agg(
        zeroifnull(F.sum("size")), zeroifnull(F.max("size"))
    ).first()
    threshold = max(
        block_bytes, total_size // shuffle_partitions(files_df.sparkSession)
    )
    return threshold if max_size > threshold else None


def split_oversized_files(files_df: DataFrame, block_bytes: int) -> DataFrame | None:
    """Return ``file_name, path, start, end`` for each block of the files above :func:`compute_split_threshold`.

    Returns None if no file needs splitting.
    """
    threshold = compute_split_threshold(files_df, block_bytes)
    if threshold is None:
        return None
    size, start = col("size"), col("start")
    return (
        files_df.filter(size > threshold)
        .withColumn("start", explode(sequence(lit(0), size - 1, lit(block_bytes))))
        .select(
            "file_name", "path", start, least(start + block_bytes, size).alias("end")
        )
    )


def join_file_splits(files_df: DataFrame, splits_df: DataFrame | None) -> DataFrame:
    """Left-join a file listing to its splits (the ``piece`` column), returning one row per split or unsplit file."""
    parts_df = files_df.select(
        *(name for name in ("file_name", "path", "size") if name in files_df.columns)
    )
    if splits_df is None:
        return parts_df
    size = coalesce(col("piece.end") - col("piece.start"), "size")
    return parts_df.join(splits_df, "file_name", "left").withColumn("size", size)


def find_bytes(data: bytes, target_bytes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets where any of ``target_bytes`` occurs, and the byte value at each offset."""
    lookup_table = bytearray(256)
    for byte in target_bytes:
        lookup_table[byte] = True
    offsets = np.flatnonzero(np.frombuffer(data.translate(lookup_table), bool))
    return offsets, np.frombuffer(data, np.uint8)[offsets]


def slice_strings(
    data: bytes | np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.StringArray:
    """Extract ascending byte ranges of a block as strings. Raises ``ArrowInvalid`` if any is not valid UTF-8."""
    offsets = np.append(np.column_stack([starts, ends]), len(data))
    slices_with_gaps = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    return slices_with_gaps.take(np.arange(0, len(slices_with_gaps), 2)).cast(
        pa.string()
    )


def read_block(stream: BinaryIO, start: int, end: int, delimiter: bytes) -> bytes:
    """Read a block, aligning each nonzero boundary to just past the next delimiter.

    The stream is left positioned at the aligned end.
    """
    aligned_start, aligned_end = (
        _find_offset_after_delimiter(stream, offset, delimiter) if offset else 0
        for offset in (start, end)
    )
    stream.seek(aligned_start)
    return stream.read(aligned_end - aligned_start)


def _find_offset_after_delimiter(
    stream: BinaryIO, offset: int, delimiter: bytes
) -> int:
    stream.seek(offset)
    while chunk := stream.read(_SEARCH_BYTES):
        if delimiter in chunk:
            return offset + chunk.index(delimiter) + 1
        offset += len(chunk)
    return offset
