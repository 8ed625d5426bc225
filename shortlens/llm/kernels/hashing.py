"""Non-cryptographic 64-bit hashes that are deterministic across machines and runs."""

import numpy as np

from shortlens.llm.kernels.arrays import lengths_to_offsets, places, segment_sums

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += _GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the hash of each ordered pair."""
    return mix64(
        first.astype(np.uint64, copy=False) * _GOLDEN_GAMMA
        + second.astype(np.uint64, copy=False)
    )


def assign_buckets(keys: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Hash keys uniformly into ``num_buckets`` buckets."""
    return (mix64(keys) >> 33).view(np.int64) * num_buckets >> 31


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset, including ``len(data)``. The end is zero-padded."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def keep_prefix_bytes(windows: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
    """Mask each value from :func:`uint64_windows` to its first ``num_bytes`` bytes."""
    return windows & _PREFIX_BYTE_MASKS[np.minimum(num_bytes, 8)]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the hash of each byte span."""
    lengths = ends - starts
    chunk_counts = (lengths + 7) >> 3
    offsets = lengths_to_offsets(chunk_counts)
    remaining_bytes = np.repeat(lengths, chunk_counts) - 8 * places(offsets)
    chunks = keep_prefix_bytes(
        uint64_windows(data)[np.repeat(ends, chunk_counts) - remaining_bytes],
        remaining_bytes,
    )
    return mix64(
        segment_sums(combine_hashes(remaining_bytes, chunks), offsets, np.uint64)
    )


def window_hashes(hashes: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """Hash every full sliding window of ``width`` elements, given hashes of windows of ``covered`` elements."""
    while covered < width:
        step = min(covered, width - covered)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered += step
    return hashes
