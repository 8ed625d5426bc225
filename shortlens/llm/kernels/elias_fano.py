"""Elias-Fano sequences and an n-gram trie built on them (Pibiri and Venturini, 2017).

Both use only flat arrays, so they can be searched directly in a memory-mapped file. If a query batch would access
most of a sequence anyway, the sequence is decoded in a single pass instead.
"""

import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from shortlens.llm.kernels.arrays import lengths_to_offsets, run_offsets
from shortlens.llm.kernels.bits import BitVector

# Weights are stored as -log2(weight), quantised in steps of 1/8.
_STEPS_PER_HALVING = 8
_OUTLIER = 255

# One search in the encoded sequence costs about as much as decoding this many values sequentially.
_VALUES_PER_SEARCH = 16


class DecodedSequence(NamedTuple):
    """A decoded :class:`EliasFano` sequence with the same query interface."""

    values: np.ndarray

    def get(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        return self.values[indices]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        indices = self.values.searchsorted(targets)
        return indices, self.values.take(indices, mode="clip") == targets


class EliasFano(NamedTuple):
    """A sorted integer sequence stored as bit-packed low bits and unary-coded high bits."""

    shape: np.ndarray
    """The number of low bits, and the last value."""
    low: np.ndarray
    high_words: np.ndarray
    high_ranks: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, sorted array of non-negative integers."""
        width = min(max(int(values[-1] // len(values)).bit_length() - 1, 0), 32)
        low = np.unpackbits(
            values.astype("<u4")[:, None].view(np.uint8),
            axis=1,
            count=width,
            bitorder="little",
        )
        high = np.zeros((values[-1] >> width) + len(values) + 2, bool)
        high[(values >> width) + np.arange(1, len(values) + 1)] = True
        packed = np.concatenate(
            [np.packbits(low, bitorder="little"), np.zeros(8, np.uint8)]
        )
        return cls(np.array([width, values[-1]]), packed, *BitVector.of(high))

    def get(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        high = (
            BitVector(self.high_words, self.high_ranks).select_one(indices)
            - indices
            - 1
        )
        return high << self.shape[0] | self._low_bits(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        width, max_value = self.shape
        targets = np.minimum(targets, max_value + 1)
        high = targets >> width
        low = targets & (1 << width) - 1
        unary = BitVector(self.high_words, self.high_ranks)
        starts = unary.select_zero(high) - high
        ends = unary.select_zero(high + 1) - high - 1
        is_equal = np.zeros(len(targets), bool)
        active = np.flatnonzero(starts < ends)
        while len(active):
            mid = (starts[active] + ends[active]) >> 1
            diff = self._low_bits(mid) - low[active]
            is_equal[active] |= diff == 0
            starts[active] = np.where(diff < 0, mid + 1, starts[active])
            ends[active] = np.where(diff < 0, ends[active], mid)
            active = active[starts[active] < ends[active]]
        return starts, is_equal

    def for_queries(self, num_queries: int) -> "EliasFano | Decoded":
        """Return the encoded or decoded sequence, whichever is faster for ``num_queries`` queries."""
        if num_queries * _VALUES_PER_SEARCH <= int(self.high_ranks[-1]):
            return self
        set_bits = np.flatnonzero(
            np.unpackbits(self.high_words.view(np.uint8), bitorder="little").view(bool)[
                1:
            ]
        )
        indices = np.arange(len(set_bits))
        return DecodedSequence(
            set_bits - indices << self.shape[0] | self._low_bits(indices)
        )

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        width = self.shape[0]
        bit_offsets = indices * width
        windows = np.ndarray(len(self.low) - 7, "<i8", self.low, strides=1)
        return windows[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << width) - 1


class Level(NamedTuple):
    """The nodes at one depth of a trie, ordered by parent and symbol."""

    pointers: EliasFano | DecodedSequence
    """The index of each parent's first child."""
    labels: EliasFano | DecodedSequence
    """A leading zero, then each node's symbol offset past the previous parent's last label to keep labels sorted."""

    @classmethod
    def of(cls, symbols: np.ndarray, pointers: np.ndarray) -> "Level":
        """Encode a trie level. Every parent must have at least one child."""
        bases = lengths_to_offsets(symbols[pointers[1:] - 1] + 1)[:-1]
        labels = np.append(0, np.repeat(bases, np.diff(pointers)) + symbols + 1)
        return cls(EliasFano.of(pointers), EliasFano.of(labels))

    def children(self, parents: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each parent's child for the given symbol, or -1. Fastest when queries are grouped by parent."""
        nodes = np.full(len(parents), -1)
        valid = np.flatnonzero(parents >= 0)
        group_offsets = run_offsets(parents[valid])
        group_parents = parents[valid[group_offsets[:-1]]]
        group_sizes = np.diff(group_offsets)
        bases = self.labels.get(self.pointers.get(group_parents))
        indices, is_equal = self.labels.successor(
            np.repeat(bases, group_sizes) + symbols[valid] + 1
        )
        is_child = is_equal & (
            indices <= np.repeat(self.pointers.get(group_parents + 1), group_sizes)
        )
        nodes[valid] = np.where(is_child, indices - 1, -1)
        return nodes


class Weights(NamedTuple):
    """The node weights of one level, quantised to one byte each. Codes that do not fit are stored separately."""

    codes: np.ndarray
    outlier_nodes: np.ndarray
    outlier_codes: np.ndarray

    @classmethod
    def of(cls, weights: np.ndarray) -> "Weights":
        """Encode the weights of fewer than 2**32 nodes."""
        codes = quantise(weights).astype(np.int16)
        is_outlier = (codes < 0) | (codes >= _OUTLIER)
        byte_codes = np.where(is_outlier, _OUTLIER, codes).astype(np.uint8)
        return cls(
            byte_codes, np.flatnonzero(is_outlier).astype(np.uint32), codes[is_outlier]
        )

    def get(self, nodes: np.ndarray, default: float) -> np.ndarray:
        """Return each node's weight, or ``default`` for a missing node (-1)."""
        codes = self.codes[nodes]
        weights = np.where(
            nodes >= 0, dequantise(np.arange(_OUTLIER + 1)).take(codes), default
        )
        outliers = np.flatnonzero((codes == _OUTLIER) & (nodes >= 0))
        weights[outliers] = dequantise(
            self.outlier_codes[self.outlier_nodes.searchsorted(nodes[outliers])]
        )
        return weights


class Trie(NamedTuple):
    """An n-gram trie of fixed-length contexts with back-off weights, and their next symbols with probabilities.

    The contexts are the n-grams of the next lower order, so that order shares the levels and stores only its weights.
    """

    levels: tuple[Level, ...]
    weights: tuple[Weights, ...]
    """Alternating probabilities and back-off weights, highest order first."""

    @classmethod
    def of(cls, ngrams: Sequence[np.ndarray], *weights: np.ndarray) -> "Trie":
        """Encode distinct, sorted n-grams given as one column per symbol. For each order, ``weights`` holds an array
        of n-gram probabilities followed by an array of context back-off weights."""
        levels, columns = [], list(ngrams)
        while columns:
            symbols = columns.pop()
            pointers = run_offsets(*columns) if columns else np.array([0, len(symbols)])
            levels.insert(0, Level.of(symbols, pointers))
            columns = [column[pointers[:-1]] for column in columns]
        return cls(tuple(levels), tuple(map(Weights.of, weights)))

    def arrays(self) -> list[np.ndarray]:
        """Return all arrays needed to serialise the trie."""
        sequences = (sequence for level in self.levels for sequence in level)
        return [
            array for component in (*sequences, *self.weights) for array in component
        ]

    @classmethod
    def from_arrays(cls, arrays: Iterator[np.ndarray], depth: int = 3) -> "Trie":
        """Rebuild a trie from the output of :meth:`arrays`."""

        def read_sequence() -> EliasFano:
            return EliasFano(*[next(arrays) for _ in EliasFano._fields])

        levels = tuple(Level(read_sequence(), read_sequence()) for _ in range(depth))
        return cls(
            levels,
            tuple(map(Weights._make, itertools.batched(arrays, len(Weights._fields)))),
        )

    def for_queries(self, num_queries: int) -> "Trie":
        """Return the trie optimised for a batch of lookups. Memory use is proportional to ``num_queries``."""
        levels = (
            Level(*(sequence.for_queries(num_queries) for sequence in level))
            for level in self.levels
        )
        return self._replace(levels=tuple(levels))

    def look_up(self, ngrams: Sequence[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Return the n-gram probabilities (0 if missing) and context back-off weights (1 if missing) for each order.
        Sorted n-grams share the lookups of their common prefixes."""
        path = [np.zeros(len(ngrams[0]), np.int64)]
        for level, symbols in zip(self.levels, ngrams, strict=True):
            group_offsets = run_offsets(path[-1], symbols)
            children = level.children(
                path[-1][group_offsets[:-1]], symbols[group_offsets[:-1]]
            )
            path.append(np.repeat(children, np.diff(group_offsets)))
        results = ()
        for probabilities, backoffs in itertools.batched(self.weights, 2):
            nodes = path.pop()
            results += probabilities.get(nodes, 0.0), backoffs.get(path[-1], 1.0)
        return results


def quantise(weights: np.ndarray) -> np.ndarray:
    """Convert weights to log-scale codes. Subtracting codes divides their weights with no extra rounding error."""
    return np.rint(
        -np.log2(np.maximum(weights, 2.0**-256)) * _STEPS_PER_HALVING
    ).astype(np.int64)


def dequantise(codes: np.ndarray) -> np.ndarray:
    """Convert log-scale codes back to weights."""
    return np.exp2(codes / -float(_STEPS_PER_HALVING))
