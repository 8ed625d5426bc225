"""Vectorised word tokenisation for a block of texts, without creating a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shortlens.llm.kernels.arrays import to_binary_array, from_binary_array
from shortlens.llm.kernels.hashing import span_hashes


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table that marks the bytes matching a regex character class."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


def in_byte_class(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a mask of the bytes that belong to a :func:`byte_class`."""
    return np.frombuffer(data.tobytes().translate(table), bool)


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")

# Both classes treat every non-ASCII character as a letter.
LETTERS = byte_class(rb"[A-Za-z\x80-\xFF]")
LETTERS_AND_DIGITS = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, as UTF-8 byte spans."""

    data: np.ndarray
    bounds: np.ndarray
    """Each text's byte offset into ``data``."""
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    """Each text's offset into the word arrays."""

    @classmethod
    def of(
        cls, texts: pa.Array, alphabet: bytes = NOT_SPACE, lower: bool = False
    ) -> "Words":
        """Split texts into maximal runs of ``alphabet`` bytes. ``lower`` lowercases ASCII A-Z only."""
        data, bounds = from_binary_array(texts)
        if lower:
            data = np.frombuffer(data.tobytes().lower(), np.uint8)
        is_word_byte = in_byte_class(data, alphabet)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, bounds, starts, ends, np.searchsorted(starts, bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's vocabulary ID and the vocabulary."""
        split_points = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words_and_gaps = to_binary_array(self.data, split_points)
        encoded = words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary.cast(pa.large_string())
