"""Remove byte ranges from texts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shortlens.llm.blocks import Columns, with_computed_columns, sanitized_text
from shortlens.llm.kernels.arrays import (
    to_binary_array,
    from_binary_array,
    merge_spans,
    lengths_to_offsets,
)


def remove_spans(docs: DataFrame, spans: str) -> DataFrame:
    """Add ``kept_bytes`` and ``kept_text``: ``text`` with the half-open byte ranges in the ``spans`` column removed.

    ``kept_bytes`` contains exactly the remaining bytes. ``kept_text`` also drops any partially removed character, so it
    is valid UTF-8. Ranges must lie within the text and may overlap. Null is treated as no ranges.
    """
    return with_computed_columns(
        docs,
        _remove_block_spans,
        "kept_bytes binary, kept_text string",
        sanitized_text(),
        col(spans),
    )


def _remove_block_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    data, bounds = from_binary_array(texts)
    text_idx = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        spans.flatten().field(name).to_numpy() + bounds[text_idx]
        for name in ("start", "end")
    )
    kept_bytes = _remove_byte_ranges(data, bounds, *merge_spans(text_idx, starts, ends))
    is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
    for _ in range(3):
        starts = starts - is_continuation_byte[starts]
        ends = ends + is_continuation_byte[ends]
    return kept_bytes, _remove_byte_ranges(
        data, bounds, *merge_spans(text_idx, starts, ends)
    )


def _remove_byte_ranges(
    data: np.ndarray,
    bounds: np.ndarray,
    text_idx: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    removed_before = lengths_to_offsets(ends - starts)[
        text_idx.searchsorted(np.arange(len(bounds)))
    ]
    return to_binary_array(data[keep_mask], bounds - removed_before)
