"""Prefix-free parsing (Boucher et al., 2019): split texts into phrases and use them to sort suffixes.

A trigger is a window whose rolling hash is below a threshold. A phrase spans from one trigger to the end of the next,
so identical text is split identically at any position, and the dictionary of repetitive text is far smaller than the
text itself.
"""

from typing import NamedTuple

import numpy as np

from shortlens.llm.kernels.arrays import (
    from_binary_array,
    segment_ids,
    segment_ids_at,
    substrings,
    append_terminators,
)
from shortlens.llm.kernels.suffixes import suffix_ranks

TRIGGER_BYTES = 8
TRIGGER_SPACING = 24

_HASH_BASE = 0x9E3779B1


class PrefixFreeParse(NamedTuple):
    """The phrases of a batch of texts, as byte spans. Text boundaries are also phrase boundaries."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    """Each text's offset into the phrase arrays."""


def _rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Return the Karp-Rabin hash of every window, modulo 2**32."""
    hashes = (data + np.uint32(1)) * np.uint32(_HASH_BASE)
    width = 1
    while width < TRIGGER_BYTES:
        hashes = (
            hashes[:-width] * np.uint32(pow(_HASH_BASE, width, 1 << 32))
            + hashes[width:]
        )
        width *= 2
    return hashes


def parse_phrases(data: np.ndarray, bounds: np.ndarray) -> PrefixFreeParse:
    """Split texts into phrases. Empty texts produce no phrases."""
    is_split = np.zeros(len(data) + 1, bool)
    hashes = _rolling_hashes(data)
    is_split[: len(hashes)] = hashes < (1 << 32) // TRIGGER_SPACING
    for shift in range(1, TRIGGER_BYTES):
        is_split[np.maximum(bounds - shift, 0)] = False
    is_split[bounds] = True
    split_points = np.flatnonzero(is_split)
    offsets = np.searchsorted(split_points, bounds)
    overlaps = np.full(len(split_points), TRIGGER_BYTES)
    overlaps[offsets] = 0
    return PrefixFreeParse(split_points[:-1], (split_points + overlaps)[1:], offsets)


def sort_by_suffix(
    data: np.ndarray, bounds: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Sort positions by the text suffix that starts at each one.

    A phrase suffix longer than its closing trigger is never a proper prefix of another. Positions can therefore be
    sorted by suffix rank in the dictionary, with ties between equal phrase suffixes broken by suffix rank in the
    parse.
    """
    phrases = parse_phrases(data, bounds)
    encoded = substrings(data, phrases.starts, phrases.ends).dictionary_encode()
    dictionary, entry_offsets = from_binary_array(encoded.dictionary)
    dictionary, entry_offsets = append_terminators(
        dictionary + np.int16(1), entry_offsets
    )
    dictionary_ranks = suffix_ranks(dictionary, entry_offsets)
    phrase_entry_offsets = entry_offsets[encoded.indices.to_numpy()]
    parse_ranks = suffix_ranks(
        *append_terminators(dictionary_ranks[phrase_entry_offsets] + 1, phrases.offsets)
    )

    phrase_ids = segment_ids_at(phrases.starts, positions)
    phrase_suffix_ranks = dictionary_ranks[
        phrase_entry_offsets[phrase_ids] + positions - phrases.starts[phrase_ids]
    ]
    tiebreak_ranks = parse_ranks[
        phrase_ids + segment_ids(phrases.offsets)[phrase_ids] + 1
    ]
    return positions[
        np.argsort(phrase_suffix_ranks * len(parse_ranks) + tiebreak_ranks)
    ]
