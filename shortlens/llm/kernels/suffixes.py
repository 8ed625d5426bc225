"""Suffix sorting by prefix doubling (Manber and Myers, 1993). Each pass sorts only the suffixes still tied."""

import numpy as np

from shortlens.llm.kernels.arrays import run_offsets


def suffix_ranks(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the rank of each suffix in a batch of sequences, i.e. the number of smaller suffixes.

    Every sequence must consist of positive symbols followed by a zero terminator. Suffixes end at the terminator, so
    equal suffixes of different sequences have equal ranks.
    """
    ends = np.repeat(offsets[1:] - 1, np.diff(offsets))
    tied = np.arange(len(text))
    symbol_bits = int(text.max(initial=1)).bit_length()
    prefix_length = min(63 // symbol_bits, 8)
    keys = np.zeros(len(text), np.int64)
    for step in range(prefix_length):
        keys <<= symbol_bits
        keys |= text[np.minimum(tied + step, ends)]

    ranks = np.empty(len(text), np.int64)
    sorted_positions = tied
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        group_offsets = run_offsets(keys[order])
        group_sizes = np.diff(group_offsets)
        ranks[tied] = np.repeat(sorted_positions[group_offsets[:-1]], group_sizes)
        unresolved = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        unresolved = unresolved[
            tied[unresolved] + prefix_length <= ends[tied[unresolved]]
        ]
        tied = tied[unresolved]
        sorted_positions = sorted_positions[unresolved]
        keys = ranks[tied] * len(text) + ranks[tied + prefix_length]
        prefix_length *= 2
    return ranks


def suffix_array(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order, breaking ties by sequence order."""
    return (
        np.sort(suffix_ranks(text, offsets) << 32 | np.arange(len(text))) & 0xFFFFFFFF
    )
