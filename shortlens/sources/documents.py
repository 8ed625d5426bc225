"""Split a feed document, ``{"results": [record, ...]}``, into records without parsing them.

Only quotes, brackets and commas are scanned, one block at a time. A document is valid if its envelope and all of its
records are valid. The envelope is validated here, and Spark validates the records when it parses them.
"""

import json
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa

from shortlens.sources.archives import CorruptFileError
from shortlens.sources.blocks import find_bytes, slice_strings

INVALID_JSON = "invalid JSON"

# Records are nested inside the top-level object and its results array.
RECORD_DEPTH = 2

_DEPTH_DELTAS = np.zeros(256, np.int8)
_DEPTH_DELTAS[list(b"{[")], _DEPTH_DELTAS[list(b"]}")] = 1, -1


class Outline(NamedTuple):
    """Structural index of JSON text: its quote, bracket and comma tokens, and the parser state after each."""

    text: bytes
    places: np.ndarray
    marks: np.ndarray
    in_string: np.ndarray
    depths: np.ndarray

    @classmethod
    def of(cls, text: bytes, in_string: bool = False, depth: int = 0) -> "Outline":
        """Index ``text`` from the given initial state. The text must not start inside an escape sequence."""
        offsets, tokens = find_bytes(
            text.replace(b"\\\\", b"__").replace(b'\\"', b"__"), b'"[]{},'
        )
        is_quoted = np.logical_xor.accumulate(tokens == ord('"')) ^ in_string
        return cls(
            text,
            offsets,
            tokens,
            is_quoted,
            depth + np.cumsum(_DEPTH_DELTAS[tokens] * ~is_quoted),
        )

    def at_record_depth(self, tokens: bytes) -> np.ndarray:
        """Return the indices at which the given tokens occur at ``RECORD_DEPTH``, outside strings."""
        indices = np.flatnonzero((self.depths == RECORD_DEPTH) & ~self.in_string)
        return indices[np.isin(self.marks[indices], list(tokens))]

    def opens_results(self, index: int) -> bool:
        """Return whether the token at ``index`` opens an array whose key is ``results``."""
        if index < 2 or self.marks[index - 2 : index + 1].tobytes() != b'""[':
            return False
        try:
            return (
                json.loads(
                    self.text[self.places[index - 2] : self.places[index - 1] + 1]
                )
                == "results"
            )
        except ValueError:
            return False


def split_records(
    stream: BinaryIO, block_bytes: int = 4 << 20
) -> Iterator[pa.StringArray]:
    """Yield the elements of the top-level ``results`` array as raw JSON strings, one block at a time.

    Raises :class:`CorruptFileError`, possibly after yielding some records, unless the envelope is a single valid JSON
    object with exactly one such array.
    """
    prefix, buffer, is_first = b"", b"", True
    while chunk := stream.read(max(block_bytes, len(buffer))):
        buffer += chunk
        outline = Outline.of(buffer, depth=RECORD_DEPTH - 1 if prefix else 0)
        array_start = (
            0
            if prefix
            else next(
                filter(outline.opens_results, outline.at_record_depth(b"[")), None
            )
        )
        if array_start is None:
            continue
        array_end = (
            array_start
            + np.flatnonzero(outline.depths[array_start:] < RECORD_DEPTH)[:1]
        )
        commas = outline.at_record_depth(b",")
        commas = commas[
            (commas > array_start)
            & (commas < array_end.min(initial=len(outline.marks)))
        ]
        boundaries = outline.places[np.concatenate([[array_start], commas, array_end])]
        prefix = prefix or buffer[: boundaries[0]]
        if (
            not is_first
            or len(commas)
            or buffer[boundaries[0] + 1 : boundaries[-1]].strip(b" \t\r\n")
        ):
            is_first = False
            try:
                yield slice_strings(buffer, boundaries[:-1] + 1, boundaries[1:])
            except pa.ArrowInvalid as error:
                raise CorruptFileError(INVALID_JSON) from error
        if len(array_end):
            buffer = b"[" + buffer[boundaries[-1] :] + stream.read()
            break
        buffer = b"[" + buffer[boundaries[-1] + 1 :]
    _check_envelope(prefix + buffer)


def _check_envelope(text: bytes) -> None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        entries = json.loads(
            text.decode("utf-8-sig"),
            object_pairs_hook=tuple,
            parse_constant=reject_constant,
            parse_int=str,
        )
    except (ValueError, RecursionError) as error:
        raise CorruptFileError(INVALID_JSON) from error
    if not isinstance(entries, tuple) or [
        value for key, value in entries if key == "results"
    ] != [[]]:
        raise CorruptFileError("no single top-level results array")
