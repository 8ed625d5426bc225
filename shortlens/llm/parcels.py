"""Shuffle one record per word of a corpus without the overhead of one Spark row per word.

A block's records for one bucket are packed into a single row, a *parcel*, as compressed columns of 64-bit integers.
Spark shuffles parcels as ordinary rows, with one task per bucket. The bucket count grows with the corpus while the
block size is fixed, so a very large corpus is shuffled in stages, first to bucket ranges and then within each range,
to avoid tiny parcels.
"""

import itertools
import math
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shortlens.llm.blocks import Columns, iter_block_slices, map_batches
from shortlens.llm.corpus import Corpus
from shortlens.llm.kernels.arrays import key_totals, run_offsets, sum_by_key
from shortlens.llm.kernels.hashing import assign_buckets

PARCELS = "bucket int, records int, columns array<binary>"

# Number of records that one task can comfortably sort. Jobs derive their bucket count from it.
BUCKET_RECORDS = 1_500_000

# Maximum number of destination tasks per task. Beyond this, parcels get so small that packing overhead dominates.
MAX_FAN_OUT = 4096

# Key counts are capped at this value, so records of hot keys need not be buffered until the final count is known.
COMMON_COUNT = 1 << 18

_GOLDEN_RATIO = (5**0.5 - 1) / 2

# Header of a compressed sequence: first value, number of byte planes, and whether the planes hold XOR deltas.
_HEADER = "<qB?"

Records = tuple[np.ndarray, ...]
Sender = Callable[[Iterator[pa.RecordBatch]], Iterable[Records]]


def pack_by_bucket(buckets: np.ndarray, *columns: np.ndarray) -> Columns:
    """Pack records into one parcel per bucket, preserving their order. Sorted columns compress best."""
    sort_keys = np.sort(buckets << 32 | np.arange(len(buckets)))
    offsets = run_offsets(sort_keys >> 32)
    indices = sort_keys & 0xFFFFFFFF
    parcels = list(zip(*(compress(column[indices], offsets) for column in columns)))
    return (
        sort_keys[offsets[:-1]] >> 32,
        np.diff(offsets),
        pa.array(parcels, pa.list_(pa.binary())),
    )


def parcel(*columns: np.ndarray) -> Columns:
    """Pack one or more records into a single parcel, intended for storage rather than shuffling."""
    offsets = np.array([0, len(columns[0])])
    return (
        offsets[:1],
        offsets[1:],
        pa.array([[compress(column, offsets)[0] for column in columns]]),
    )


def compress(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Compress non-empty integer sequences as byte planes: all lowest bytes, then all second bytes, and so on.

    The planes hold the raw values, or the XOR deltas of consecutive values if those have more zero bytes.
    High-order planes that are all zero are omitted.
    """
    values = np.ascontiguousarray(values, np.int64)
    deltas = np.empty_like(values)
    np.bitwise_xor(values[1:], values[:-1], out=deltas[1:])
    deltas[offsets[:-1]] = 0
    use_deltas = np.count_nonzero(deltas.view(np.uint8)) < np.count_nonzero(
        values.view(np.uint8)
    )
    encoded = deltas if use_deltas else values
    width = (int(encoded.view(np.uint64).max(initial=1)).bit_length() + 7) // 8
    planes = encoded[:, None].view(np.uint8).T[:width].copy()
    codec = pa.Codec("zstd", 1)
    return [
        struct.pack(_HEADER, values[start], width, use_deltas)
        + codec.compress(planes[:, start:end].ravel(), asbytes=True)
        for start, end in itertools.pairwise(offsets.tolist())
    ]


def decompress(content: pa.Buffer, count: int) -> np.ndarray:
    """Decompress one sequence of ``count`` integers produced by :func:`compress`."""
    first_value, width, use_deltas = struct.unpack_from(_HEADER, content)
    planes = np.frombuffer(
        pa.decompress(content.slice(struct.calcsize(_HEADER)), width * count, "zstd"),
        np.uint8,
    )
    interleaved = np.zeros(8 * count, np.uint8)
    for i, plane in enumerate(planes.reshape(width, count)):
        interleaved[i::8] = plane
    values = interleaved.view(np.int64)
    values[0] = first_value
    return np.bitwise_xor.accumulate(values) if use_deltas else values


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
    for batch in batches:
        for num_records, columns in zip(batch["records"].to_pylist(), batch["columns"]):
            yield tuple(
                decompress(column.as_buffer(), num_records) for column in columns
            )


def unpack(
    batches: Iterable[pa.RecordBatch], at_a_time: float = float("inf")
) -> Iterator[Records]:
    """Unpack parcels into signed integer columns, all at once or in chunks of about ``at_a_time`` records."""
    buffer, num_buffered = [], 0

    def flush() -> Records:
        chunk = tuple(map(np.concatenate, zip(*buffer)))
        buffer.clear()
        return chunk

    for records in _unpack(batches):
        buffer.append(records)
        num_buffered += len(records[0])
        if num_buffered >= at_a_time:
            num_buffered = 0
            yield flush()
    if buffer:
        yield flush()


def unpack_and_sum(
    batches: Iterable[pa.RecordBatch], num_value_columns: int = 1
) -> Records:
    """Incrementally sum the value columns by key, so that memory use depends only on the number of distinct keys."""
    totals = tuple(np.zeros((1 + num_value_columns, 0), np.int64))
    for records in unpack(batches, BUCKET_RECORDS):
        totals = sum_by_key(*map(np.concatenate, zip(totals, records)))
    return totals


def shuffle_to_buckets(parcels_df: DataFrame, buckets: int) -> DataFrame:
    """Shuffle parcels so that partition ``i`` holds bucket ``i``."""
    return parcels_df.repartitionById(buckets, "bucket")


def route(rows: DataFrame, map_fn: Sender, buckets: int) -> DataFrame:
    """Apply ``map_fn`` to each task's batches and shuffle the resulting records by their first column, the bucket id.

    This takes one shuffle per factor of ``MAX_FAN_OUT`` in the bucket count. A record's route depends only on its
    bucket and its source partition, so routing is deterministic across task retries.
    """
    num_shuffles = next(
        count for count in itertools.count(1) if MAX_FAN_OUT**count >= buckets
    )
    fan_out = math.ceil(buckets ** (1 / num_shuffles))
    for remaining in reversed(range(num_shuffles)):
        rows = _shuffle_to_bucket_ranges(rows, map_fn, buckets, fan_out**remaining)
        map_fn = partial(unpack, at_a_time=BUCKET_RECORDS)
    return rows


def _shuffle_to_bucket_ranges(
    rows: DataFrame, map_fn: Sender, buckets: int, width: int
) -> DataFrame:
    """Shuffle each record to a partition in the range of ``width`` buckets that contains its target bucket."""

    def pack_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for bucket_ids, *columns in map_fn(batches):
            if width == 1:
                yield pack_by_bucket(bucket_ids, *columns)
            else:
                range_starts = bucket_ids - bucket_ids % width
                partition_ids = (
                    range_starts
                    + TaskContext.get().partitionId()
                    % np.minimum(width, buckets - range_starts)
                )
                yield pack_by_bucket(partition_ids, bucket_ids, *columns)

    return shuffle_to_buckets(map_batches(rows, pack_records, PARCELS), buckets)


def map_and_shuffle(
    corpus: Corpus, map_fn: Callable[[np.ndarray, pa.Array], Records], buckets: int
) -> DataFrame:
    """Apply ``map_fn`` to each block's row ids and texts, and shuffle its records by bucket id (the first column)."""

    def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        for batch in batches:
            for block in iter_block_slices(batch["text"]):
                yield map_fn(batch["row"][block].to_numpy(), batch["text"][block])

    return route(corpus.texts(), map_blocks, buckets)


def with_key_totals(chunks: Iterable[Records], common_count: int) -> Iterator[Records]:
    """Append the key's total count, capped at ``common_count``, to each (row, key, payload, count) record.

    Once a key reaches the cap, its records are emitted as they arrive. Only rarer keys are buffered until the end.
    """
    pending, hot_keys = (), np.zeros(0, np.int64)
    for records in chunks:
        rows, keys, payloads, counts = (
            map(np.concatenate, zip(pending[:-1], records)) if pending else records
        )
        totals, _ = key_totals(keys, counts)
        is_hot = (totals >= common_count) | np.isin(keys, hot_keys)
        totals[is_hot] = common_count
        pending = rows, keys, payloads, counts, totals
        if is_hot.any():
            hot_keys = np.union1d(hot_keys, keys[is_hot])
            yield tuple(column[is_hot] for column in pending)
            pending = tuple(column[~is_hot] for column in pending)
    if pending:
        yield pending


def repeated_keys(
    corpus: Corpus,
    extract_keys: Callable[[pa.Array], Records],
    aggregate: Callable[..., Columns],
    columns: str,
    text_bytes_per_key: int,
) -> DataFrame:
    """Find keys, such as shingles or phrases, that occur more than once in a corpus, and aggregate them by document.

    ``extract_keys(texts)`` returns the text index, key and a caller-defined integer payload for each occurrence.
    ``aggregate(rows, offsets, keys, payloads, totals)`` receives the occurrences of repeated keys, grouped by document,
    with each key's corpus-wide count capped at ``COMMON_COUNT``, and returns the output ``columns``.

    Keys are pre-aggregated per block: one representative occurrence is sent to the key's bucket with the block-level
    count, and the rest go to the block's own bucket, where the representative rejoins them with the total. Even a hot
    key therefore costs its bucket only one record per block, and those records are streamed rather than buffered.
    """
    num_buckets = corpus.tasks(BUCKET_RECORDS * text_bytes_per_key)
    blocks_processed = 0

    def partition_occurrences(rows: np.ndarray, texts: pa.Array) -> Records:
        nonlocal blocks_processed
        blocks_processed += 1
        # A task's blocks use consecutive buckets; the golden ratio spreads the tasks' starting buckets evenly.
        block_bucket = (
            int(TaskContext.get().partitionId() * _GOLDEN_RATIO * num_buckets)
            + blocks_processed
        ) % num_buckets
        text_idx, keys, payloads = extract_keys(texts)
        counts, is_representative = key_totals(keys, np.ones(len(keys), np.int64))
        bucket_ids = np.where(
            is_representative, assign_buckets(keys, num_buckets), block_bucket
        )
        return (
            bucket_ids,
            rows[text_idx],
            keys,
            block_bucket << 32 | payloads,
            counts * is_representative,
        )

    def filter_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        for rows, keys, bucket_and_payload, counts, totals in with_key_totals(
            unpack(batches, 2 * BUCKET_RECORDS), COMMON_COUNT
        ):
            repeated_idx = np.flatnonzero((totals > 1) | (counts == 0))
            yield bucket_and_payload[repeated_idx] >> 32, rows[repeated_idx], keys[
                repeated_idx
            ], bucket_and_payload[repeated_idx] & 0xFFFFFFFF, totals[repeated_idx]

    def aggregate_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows, keys, payloads, totals in unpack(batches):
            totals, _ = key_totals(keys, totals, np.maximum)
            order = np.argsort(rows)
            offsets = run_offsets(rows[order])
            yield aggregate(
                rows[order[offsets[:-1]]],
                offsets,
                keys[order],
                payloads[order],
                totals[order],
            )

    return map_batches(
        route(
            map_and_shuffle(corpus, partition_occurrences, num_buckets),
            filter_repeated,
            num_buckets,
        ),
        aggregate_by_document,
        columns,
    )
