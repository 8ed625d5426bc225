"""Split an oversized feed document at record boundaries, without any task reading the whole file.

Quotes and brackets are counted per block. Running sums then give each block's initial state (nesting depth and whether
it starts inside a string), which is used to find the commas between records. A split runs from one block's first such
comma to the next block's. Each split is read as a standalone document, and the file is valid if all of its splits are.
"""

import io
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, lead, struct, when, zeroifnull

from shortlens.sources.blocks import read_block
from shortlens.sources.documents import Outline, split_records
from shortlens.sources.files import open_file, read_parts


def compute_document_splits(blocks: DataFrame) -> DataFrame:
    """Compute each document's splits from its blocks, returning ``file_name, piece, position`` per split.

    ``piece`` holds the arguments for :func:`read_records_in_split`, and ``position`` is the number of preceding records.
    """
    file_window = Window.partitionBy("file_name")
    ordered_window = file_window.orderBy("start")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    range_ddl = "file_name string, path string, start long, end long"

    depth_delta = when(col("in_string"), col("nesting_if_in_string")).otherwise(
        col("nesting")
    )
    block_states = (
        read_parts(
            blocks,
            _scan_block_state,
            f"{range_ddl}, quotes long, nesting long, nesting_if_in_string long",
        )
        .withColumn(
            "in_string", zeroifnull(F.sum("quotes").over(preceding_window)) % 2 == 1
        )
        .select(
            *blocks.columns,
            "in_string",
            zeroifnull(F.sum(depth_delta).over(preceding_window)).alias("depth"),
        )
    )
    in_results = last("in_results", ignorenulls=True).over(ordered_window)
    next_start = lead("start").over(ordered_window)
    return (
        read_parts(
            block_states,
            _find_split_points,
            f"{range_ddl}, block long, commas long, in_results boolean",
        )
        .withColumns({"end": F.max("end").over(file_window), "in_results": in_results})
        .filter("start = 0 OR (in_results AND commas > 0)")
        .withColumn("position", zeroifnull(F.sum("commas").over(preceding_window) + 1))
        .filter("start = 0 OR block > 0")
        .select(
            "file_name",
            struct(
                "start",
                coalesce(next_start, "end").alias("end"),
                next_start.isNull().alias("is_last"),
            ),
            "position",
        )
        .toDF("file_name", "piece", "position")
    )


def read_records_in_split(
    stream: BinaryIO, start: int, end: int, is_last: bool
) -> pa.StringArray:
    """Return a split's records as raw JSON strings. Placeholder records replace the content before and after it."""
    prefix = b'{"results":[0,' if start else b""
    suffix = b"" if is_last else b"0]}"
    stream.seek(start)
    blocks = split_records(io.BytesIO(prefix + stream.read(end - start) + suffix))
    records = pa.chunked_array(blocks, pa.string()).combine_chunks()
    return records[bool(prefix) : len(records) - bool(suffix)]


def _scan_block_state(
    file_name: str, path: str, start: int, end: int
) -> Iterator[tuple]:
    with open_file(path) as stream:
        text = read_block(stream, start, end, b",") + b","
    from_outside = Outline.of(text)
    from_inside = Outline.of(text, in_string=True)
    yield file_name, path, start, end, int(
        from_outside.in_string[-1]
    ), from_outside.depths[-1], from_inside.depths[-1]


def _find_split_points(
    file_name: str, path: str, start: int, end: int, in_string: bool, depth: int
) -> Iterator[tuple]:
    """Yield a candidate split point for each value of the top-level object that overlaps the block: the offset after
    its first comma in the block, its comma count there and, if it starts in the block, whether it is the results array.
    """
    with open_file(path) as stream:
        outline = Outline.of(read_block(stream, start, end, b","), in_string, depth)
        token_ends = stream.tell() - len(outline.text) + outline.places + 1
    open_brackets = outline.at_record_depth(b"[{")
    commas = outline.at_record_depth(b",")
    carryover_commas, *commas_by_value = np.split(
        commas, commas.searchsorted(open_brackets)
    )
    if not start:
        yield file_name, path, 0, end, start, 0, False
    if len(carryover_commas):
        yield file_name, path, token_ends[carryover_commas[0]], end, start, len(
            carryover_commas
        ), None
    for open_bracket, value_commas in zip(open_brackets, commas_by_value):
        split_offset = token_ends[
            value_commas[0] if len(value_commas) else open_bracket
        ]
        yield file_name, path, split_offset, end, start, len(
            value_commas
        ), outline.opens_results(open_bracket)
    yield file_name, path, end, end, start, 0, None
