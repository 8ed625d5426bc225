"""An FM-index (Ferragina and Manzini, 2000) over sequences of word IDs."""

import numpy as np

from shortlens.llm.kernels.arrays import segment_ids_at, places, append_terminators
from shortlens.llm.kernels.bits import BitVector
from shortlens.llm.kernels.suffixes import suffix_array


class WaveletTree:
    """A wavelet matrix: one bit vector per level, with the nodes of each level concatenated.

    Branching starts at the least significant bit, so the leaves are sorted by symbol. A descent therefore ends at the
    count of smaller symbols plus the symbol's own rank, which is the LF mapping of an FM-index.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels: list[tuple[BitVector, int]] = []
        for level in range(int(symbols.max(initial=0)).bit_length()):
            is_right = symbols & (1 << level) != 0
            left = np.compress(~is_right, symbols)
            self._levels.append((BitVector.of(is_right), len(left)))
            symbols = np.concatenate([left, np.compress(is_right, symbols)])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions to the leaves of ``symbols``, which default to the symbols stored at those positions."""
        for level, (bits, left_size) in enumerate(self._levels):
            is_right = bits.get(positions) if symbols is None else symbols >> level & 1
            ranks = bits.rank(positions)
            positions = np.where(is_right, left_size + ranks, positions - ranks)
        return positions


class FmIndex:
    """A phrase search index over sequences of positive symbols. Matches never cross sequence boundaries."""

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, sample_rate: int = 16
    ) -> None:
        text, self._offsets = append_terminators(symbols, offsets)
        suffixes = suffix_array(text, self._offsets)
        self._preceding = WaveletTree(text[suffixes - 1])
        # Sample the start of every sequence so that locate() never has to cross a terminator.
        is_sampled = (places(self._offsets) % sample_rate == 0)[suffixes]
        self._is_sampled = BitVector.of(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first suffix array row and the occurrence count of each phrase ``symbols[start:end]``.

        Phrases must not be empty. Zero represents an out-of-vocabulary symbol.
        """
        rows = np.tile([[0], [self._offsets[-1]]], len(starts))
        active = np.arange(len(starts))
        positions = ends - 1
        while len(active):
            next_rows = self._preceding.descend(rows[:, active], symbols[positions]) * (
                symbols[positions] != 0
            )
            rows[:, active] = next_rows
            is_active = (next_rows[0] < next_rows[1]) & (positions > starts[active])
            active = active[is_active]
            positions = positions[is_active] - 1
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence ID and offset of each row's suffix by stepping back to a sampled position."""
        positions = np.zeros(len(rows), np.int64)
        active = np.arange(len(rows))
        while len(active):
            is_sampled = self._is_sampled.get(rows)
            positions[active[is_sampled]] += self._samples[
                self._is_sampled.rank(rows[is_sampled])
            ]
            active = active[~is_sampled]
            rows = self._preceding.descend(rows[~is_sampled])
            positions[active] += 1
        sequence_ids = segment_ids_at(self._offsets, positions)
        return sequence_ids, positions - self._offsets[sequence_ids]
