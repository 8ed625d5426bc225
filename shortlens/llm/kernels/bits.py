"""Bit vectors with vectorized rank and select queries."""

from typing import NamedTuple

import numpy as np

from shortlens.llm.kernels.arrays import lengths_to_offsets, segment_ids_at

_ONE = np.uint64(1)

# Select lookup table: the bit positions of each byte value, with the set bits listed first.
_SET_BITS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
)


class BitVector(NamedTuple):
    """Bits packed into 64-bit words, with the cumulative popcount before each word. Padded with at least one zero."""

    words: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitVector":
        """Build a bit vector from fewer than 2**32 booleans."""
        packed = np.packbits(bits, bitorder="little")
        words = np.zeros(len(bits) // 64 + 1, "<u8")
        words.view(np.uint8)[: len(packed)] = packed
        return cls(
            words, lengths_to_offsets(np.bitwise_count(words))[:-1].astype(np.uint32)
        )

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint8) & _ONE == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        low_mask = (_ONE << (positions & 63).astype(np.uint8)) - _ONE
        return self.ones_before[word_idx].astype(np.int64) + np.bitwise_count(
            self.words[word_idx] & low_mask
        )

    def select_one(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit with each zero-based rank."""
        word_idx = segment_ids_at(self.ones_before, ranks)
        return word_idx * 64 + _select_in_words(
            self.words[word_idx], ranks - self.ones_before[word_idx]
        )

    def select_zero(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the unset bit with each zero-based rank."""
        zeros_before = 64 * np.arange(len(self.words)) - self.ones_before
        word_idx = segment_ids_at(zeros_before, ranks)
        return word_idx * 64 + _select_in_words(
            ~self.words[word_idx], ranks - zeros_before[word_idx]
        )


def _select_in_words(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Binary search each word for the byte containing the target bit, then look up its position in that byte."""
    ranks = ranks.astype(np.uint8)
    bit_offset = np.zeros(len(words), np.uint8)
    for half_dtype in (np.uint32, np.uint16, np.uint8):
        low_popcount = np.bitwise_count(words.astype(half_dtype))
        in_high_half = ranks >= low_popcount
        shift = in_high_half * np.uint8(np.iinfo(half_dtype).bits)
        ranks -= low_popcount * in_high_half
        bit_offset += shift
        words = (words >> shift).astype(half_dtype)
    return bit_offset + _SET_BITS[words, ranks]
