"""Read staging CSV files from any source.

Column order comes from each file's own header, which Spark's positional CSV source does not support. That source also
cannot split a file with quoted line breaks across tasks. Here files are partitioned by size and tokenized one block at
a time with vectorized operations. Oversized files are split at line boundaries, and a first pass determines which
blocks start inside a quoted field.
"""

import codecs
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    last,
    lead,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from shortlens.sources.blocks import (
    BLOCK_BYTES,
    find_bytes,
    split_oversized_files,
    read_block,
    slice_strings,
    join_file_splits,
)
from shortlens.sources.files import open_file, read_parts, read_parts_in_batches

# Columns that identify a staged row's source. Sorting by them gives load order.
LOAD_ORDER = ("file_name", "block_start", "position")

_HEADER_BYTES, _READ_BYTES = 1 << 12, 4 << 20
_QUOTE, _LINE_FEED, _RETURN = b'"\n\r'


def read_staged_csv(
    files: DataFrame, schema: StructType, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read the listed CSV files, returning the ``LOAD_ORDER`` columns followed by the schema's columns.

    Records end with LF or CRLF. Missing and empty fields are null, extra fields are ignored, and empty lines are skipped.
    """
    column_names = schema.names

    def read_part(
        file_name: str, path: str, split: dict | None = None
    ) -> Iterator[dict]:
        start, end = (split["start"], split["end"]) if split else (0, None)
        with open_file(path) as stream:
            header, data_start = _read_header(stream)
            column_indices = {
                name: header.index(name) for name in column_names if name in header
            }
            for offset, records in _iter_record_blocks(
                stream, max(start, data_start), end, _READ_BYTES
            ):
                lineage = {
                    "position": offset + records.ends,
                    "file_name": file_name,
                    "block_start": start,
                }
                yield lineage | {
                    name: records.column(index)
                    for name, index in column_indices.items()
                }

    blocks = split_oversized_files(files, block_bytes)
    parts = join_file_splits(files, None if blocks is None else _split_files(blocks))
    column_defs = [
        "file_name string",
        "block_start long",
        "position long",
        *(f"{name} string" for name in column_names),
    ]
    raw_records = read_parts_in_batches(parts, read_part, ", ".join(column_defs))
    return raw_records.select(
        *LOAD_ORDER, *(col(field.name).try_cast(field.dataType) for field in schema)
    )


class _Layout(NamedTuple):
    """Structural index of CSV text: the commas, line feeds and quotes that are syntax rather than field content."""

    separators: np.ndarray
    ends_record: np.ndarray
    quotes: np.ndarray
    ends_in_quotes: bool

    @classmethod
    def of(cls, text: bytes) -> "_Layout":
        """Index text that starts at a record boundary.

        Only an odd-length run of quotes can change the quote state. After a separator, it toggles the state. Elsewhere
        it either closes a quoted field or is literal text, so what follows is always outside quotes.
        """
        offsets, tokens = find_bytes(text, b'",\n')
        quote_offsets = offsets[tokens == _QUOTE]
        run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
        run_lengths = np.diff(run_starts, append=len(quote_offsets))
        starts_field = np.isin(
            np.frombuffer(b"\n" + text, np.uint8)[quote_offsets[run_starts]],
            list(b",\n"),
        )
        is_odd = run_lengths % 2 == 1
        toggle_counts = np.cumsum(is_odd & starts_field)
        in_quotes = np.append(
            False,
            (
                toggle_counts
                - np.maximum.accumulate(toggle_counts * (is_odd & ~starts_field))
            )
            % 2
            == 1,
        )

        literal_counts = np.where(
            in_quotes[:-1],
            run_lengths // 2,
            np.where(starts_field, (run_lengths - 1) // 2, run_lengths),
        )
        is_syntax = np.arange(len(quote_offsets)) >= np.repeat(
            run_starts + literal_counts, run_lengths
        )
        is_separator = (tokens != _QUOTE) & ~in_quotes[
            quote_offsets[run_starts].searchsorted(offsets)
        ]
        return cls(
            offsets[is_separator],
            tokens[is_separator] == _LINE_FEED,
            quote_offsets[is_syntax],
            bool(in_quotes[-1]),
        )


class _Records(NamedTuple):
    """A block's parsed fields, with each record's first field index, field count and exclusive end offset."""

    fields: pa.StringArray
    is_empty: np.ndarray
    firsts: np.ndarray
    widths: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, text: bytes, layout: _Layout) -> "_Records":
        """Parse the complete records in ``text``, skipping empty lines."""
        data = np.frombuffer(text, np.uint8)
        separators = layout.separators
        is_line_feed = layout.ends_record & (separators < len(data))
        is_crlf = is_line_feed & (data[np.maximum(separators - 1, 0)] == _RETURN)
        starts, ends = np.append(0, separators + 1)[:-1], separators - is_crlf
        last_fields = np.flatnonzero(layout.ends_record)
        field_counts = np.diff(last_fields, prepend=-1)
        is_non_empty = (field_counts > 1) | (ends > starts)[last_fields]
        last_fields = last_fields[is_non_empty]
        field_counts = field_counts[is_non_empty]
        starts, ends = (
            offsets - layout.quotes.searchsorted(offsets) for offsets in (starts, ends)
        )
        fields = slice_strings(np.delete(data, layout.quotes), starts, ends)
        return cls(
            fields,
            starts == ends,
            last_fields - field_counts + 1,
            field_counts,
            separators[last_fields] + 1,
        )

    def column(self, index: int) -> pa.StringArray:
        """Return each record's field at ``index``, or null if it is missing or empty."""
        field_indices = self.firsts + np.minimum(index, self.widths - 1)
        return self.fields.take(
            pa.array(
                field_indices,
                mask=(index >= self.widths) | self.is_empty[field_indices],
            )
        )


def _iter_record_blocks(
    stream: BinaryIO, start: int, end: int | None, block_bytes: int
) -> Iterator[tuple[int, _Records]]:
    """Yield ``(offset, records)`` for each block from ``start`` to ``end``, or to EOF if ``end`` is None."""
    end = stream.seek(0, 2) if end is None else end
    buffer = b""
    stream.seek(min(start, end))
    while (remaining := end - stream.tell()) > 0:
        buffer += stream.read(min(max(block_bytes, len(buffer)), remaining))
        layout = _Layout.of(buffer)
        if stream.tell() == end:
            with_terminator = np.append(layout.separators, len(buffer)), np.append(
                layout.ends_record, True
            )
            layout = _Layout(*with_terminator, layout.quotes, False)
        yield start, _Records.of(buffer, layout)
        consumed = int(layout.separators[layout.ends_record].max(initial=-1)) + 1
        start = start + consumed
        buffer = buffer[consumed:]


def _read_header(stream: BinaryIO) -> tuple[list[str], int]:
    """Return a file's column names and the offset where its data starts."""
    start = len(codecs.BOM_UTF8) * (
        stream.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8
    )
    for offset, records in _iter_record_blocks(stream, start, None, _HEADER_BYTES):
        if len(records.ends):
            return records.fields.slice(
                records.firsts[0], records.widths[0]
            ).to_pylist(), offset + int(records.ends[0])
    return [], stream.tell()


def _split_files(blocks: DataFrame) -> DataFrame:
    """Return ``file_name, piece`` per split. A split runs from one block's first record boundary to the next block's.

    A block either preserves its initial quote state, toggles it, or resets it to a fixed value. Each block's initial
    state is therefore the value set by the last reset, with any later toggles applied.
    """
    schema_ddl = "file_name string, block long, end long, cuts array<long>, from_outside int, from_inside int"
    ordered_window = Window.partitionBy("file_name").orderBy("block")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    toggle_count = col("flips")
    base_state = last(
        when(from_outside == from_inside, from_outside - toggle_count), ignorenulls=True
    ).over(preceding_window)
    start = col("cuts")[((zeroifnull(base_state) + toggle_count) % 2).cast("int")]
    end = coalesce(lead("start").over(ordered_window), "end").alias("end")
    return (
        read_parts(blocks, _scan_block_quote_states, schema_ddl)
        .withColumn(
            "flips", count_if(from_outside > from_inside).over(preceding_window)
        )
        .withColumns(
            {"start": start, "end": F.max("end").over(Window.partitionBy("file_name"))}
        )
        .filter(col("start").isNotNull())
        .select("file_name", struct("start", end).alias("piece"))
    )


def _scan_block_quote_states(
    file_name: str, path: str, start: int, end: int
) -> Iterator[tuple]:
    """Yield a block's first record offset and final quote state for both initial states: outside and inside quotes."""
    with open_file(path) as stream:
        text = read_block(stream, start, end, b"\n").removeprefix(
            b"" if start else codecs.BOM_UTF8
        )
        offset = stream.tell() - len(text)
    from_outside = _Layout.of(text)
    from_inside = _Layout.of(b'"' + text)
    split_offsets = [
        offset,
        next(
            iter((offset + from_inside.separators[from_inside.ends_record]).tolist()),
            None,
        ),
    ]
    yield file_name, start, end, split_offsets, int(from_outside.ends_in_quotes), int(
        from_inside.ends_in_quotes
    )
