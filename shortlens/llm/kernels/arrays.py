"""Utilities for ragged arrays, stored as one flat array in which ``offsets[i]:offsets[i + 1]`` is segment ``i``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_ids_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the segment ID at each of the given positions."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each segment, or zero for an empty segment."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return totals


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row in each run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def places(offsets: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def flag_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated keys, and one representative occurrence per distinct key."""
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    is_duplicate = np.empty_like(is_run_start)
    is_representative = np.empty_like(is_run_start)
    is_duplicate[order] = ~(is_run_start & np.roll(is_run_start, -1))
    is_representative[order] = is_run_start
    return is_duplicate, is_representative


def key_totals(
    keys: np.ndarray, values: np.ndarray, reducer: np.ufunc = np.add
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate values by key, returning each element's group total and a mask of one representative per key."""
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    totals = np.empty_like(values)
    is_representative = np.zeros(len(keys), bool)
    totals[order] = np.repeat(
        reducer.reduceat(values[order], offsets[:-1]), np.diff(offsets)
    )
    is_representative[order[offsets[:-1]]] = True
    return totals, is_representative


def sum_by_key(keys: np.ndarray, *weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys and the per-key sum of each weight column."""
    order = np.argsort(keys)
    keys = keys[order]
    offsets = run_offsets(keys)
    return keys[offsets[:-1]], *(
        segment_sums(column[order], offsets) for column in weights
    )


def argsort_groups(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort integer rows, negatives last, and the offsets of the equal-row groups in that order.

    ``sort`` is several times faster than ``argsort``, so each row's index is packed into the low bits of its sort key.
    Rows too wide for the remaining bits are radix sorted.
    """
    index_bits = len(columns[0]).bit_length()
    digits, order = _radix_digits(columns, 64 - index_bits), None
    for digit in digits:
        keys = (digit if order is None else digit[order]) << index_bits
        keys |= np.arange(len(keys), dtype=np.uint64)
        keys.sort()
        permutation = keys.view(np.int64) & (1 << index_bits) - 1
        order = permutation if order is None else order[permutation]
    return order, run_offsets(
        keys >> index_bits, *(digit[order] for digit in digits[:-1])
    )


def _radix_digits(columns: tuple[np.ndarray, ...], digit_bits: int) -> list[np.ndarray]:
    """Pack each row into one wide integer and split it into digits of ``digit_bits`` bits, least significant first."""
    digits = [np.zeros(len(columns[0]), np.uint64)]
    used_bits = 0
    for column in reversed(columns):
        column = column.astype(np.int64, copy=False).view(np.uint64)
        width = int(column.max(initial=0)).bit_length()
        while width > (free_bits := digit_bits - used_bits):
            digits[-1] |= (column & (1 << free_bits) - 1) << used_bits
            digits.append(np.zeros_like(column))
            column = column >> free_bits
            width = width - free_bits
            used_bits = 0
        digits[-1] |= column << used_bits
        used_bits += width
    return digits


def append_terminators(
    values: np.ndarray, offsets: np.ndarray, terminator: int = 0, times: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``times`` terminators to each segment and return the new values and offsets."""
    return np.insert(
        values, np.repeat(offsets[1:], times), terminator
    ), offsets + times * np.arange(len(offsets))


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans within each group. The result is sorted by group ID and start."""
    stride = int(ends.max(initial=0)) + 1
    starts = np.sort(group_ids * stride + starts)
    ends = np.sort(group_ids * stride + ends)
    is_new_span = starts > np.roll(ends, 1)
    is_new_span[:1] = True
    return (
        starts[is_new_span] // stride,
        starts[is_new_span] % stride,
        ends[np.roll(is_new_span, -1)] % stride,
    )


def chunk_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive segments totalling at most ``max_size`` elements. A longer segment gets its own."""
    start = 0
    while start < len(offsets) - 1:
        end = max(int(segment_ids_at(offsets, offsets[start] + max_size)), start + 1)
        yield slice(start, end)
        start = end


def from_binary_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, without copying the bytes."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`from_binary_array`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return ``data[start:end]`` for each span as an Arrow array. Spans may overlap."""
    return to_binary_array(
        data[concat_ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
    )


def from_list_array(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list array. Null lists are treated as empty."""
    return list_array.flatten().to_numpy(), lengths_to_offsets(
        list_array.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of :func:`from_list_array`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_span_lists(
    group_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    num_groups: int,
    **extra_fields: pa.Array,
) -> pa.Array:
    """Return one list of spans per group, as structs of ``start``, ``end`` and any extra fields."""
    spans = pa.StructArray.from_arrays(
        [starts, ends, *extra_fields.values()], ["start", "end", *extra_fields]
    )
    return to_list_array(spans, np.searchsorted(group_ids, np.arange(num_groups + 1)))
