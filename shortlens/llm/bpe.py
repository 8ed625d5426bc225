"""Byte-level BPE encoding and decoding with a pretrained vocabulary of ranked byte strings.

Words are encoded in bulk. Each task collects the distinct words in a large shard of the corpus and applies the
vocabulary's merges to all of them at once, in rank order. An inverted index maps each mergeable pair to its positions,
and only the two adjacent pairs are re-evaluated after a merge. No text is shuffled.
"""

import base64
import heapq
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from shortlens.llm.blocks import Columns, with_computed_columns, iter_block_slices
from shortlens.llm.kernels.arrays import (
    to_binary_array,
    from_binary_array,
    to_list_array,
    lengths_to_offsets,
    segment_ids_at,
    places,
    run_offsets,
    append_terminators,
)

# GPT-2-style pre-tokenization pattern, which splits text into words that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Regex engines disagree on whether recently added Unicode characters are letters. The rare texts that contain one
# fall back to a slower engine that uses the same Unicode version as tiktoken.
_UNASSIGNED_CHAR_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\pC]"

# Sentinel for an empty token slot (between words or after a merge) and for the rank of an unmergeable pair.
_NO_MERGE = np.iinfo(np.int32).max

SHARD_BYTES = 8 << 20

# Number of bytes to pre-tokenize, or ids to decode, at a time within a shard.
_BLOCK_SIZE = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """Ranked byte strings. A token's rank is its id, and two tokens can merge if their concatenation is a token."""

    tokens: pa.Array
    byte_ranks: np.ndarray
    pairs: np.ndarray
    """Mergeable pairs in ascending order, each packed into a single integer."""
    pair_ranks: np.ndarray
    pattern: str

    @classmethod
    def of(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Build a vocabulary from a token-to-rank mapping, which must include all 256 single-byte tokens."""
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        merges = sorted(
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        pairs, pair_ranks = np.array(
            [*merges, (_NO_MERGE << 32 | _NO_MERGE, _NO_MERGE)]
        ).T.copy()
        tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.large_binary(),
        )
        byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(tokens, byte_ranks, pairs, pair_ranks, pattern)

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a ``.tiktoken`` file, which has a base64-encoded token and its rank on each line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)},
            pattern,
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair's merged token, or ``_NO_MERGE`` if the pair cannot merge."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.pair_ranks[indices], _NO_MERGE
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add ``token_ids``, matching tiktoken's encoding of ``text`` without special tokens.

    Null or empty text yields no ids. ``shard_bytes`` of text are encoded together; this only affects speed and memory.
    """
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return with_computed_columns(
        docs,
        lambda texts: [_encode(texts, vocab_broadcast.value)],
        "token_ids array<int>",
        block_size=shard_bytes,
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` decode to; null if the array is null or has a null or unknown id."""
    vocab_broadcast = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)
    return with_computed_columns(
        encoded_df,
        lambda ids: [_decode(ids, vocab_broadcast.value)],
        "decoded binary",
        col("token_ids"),
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode`, using one Python worker per task instead of two."""
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_and_decode(texts: pa.Array) -> Columns:
        token_ids = _encode(texts, vocab_broadcast.value)
        return token_ids, _decode(token_ids, vocab_broadcast.value)

    return with_computed_columns(
        docs,
        encode_and_decode,
        "token_ids array<int>, decoded binary",
        block_size=SHARD_BYTES,
    )


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    words, offsets = _pretokenize(texts, vocabulary.pattern)
    encoded_words = _encode_words(words.dictionary, vocabulary).take(words.indices)
    return to_list_array(
        encoded_words.values, encoded_words.offsets.to_numpy()[offsets]
    )


def _decode(token_ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    def decode_block(sequences: pa.ListArray) -> pa.Array:
        ids = sequences.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
        tokens = vocabulary.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
        )
        data, token_offsets = from_binary_array(tokens)
        is_decodable = sequences.is_valid().to_numpy(zero_copy_only=False)
        is_decodable[segment_ids_at(offsets, np.flatnonzero(tokens.is_null()))] = False
        return pc.if_else(
            is_decodable, to_binary_array(data, token_offsets[offsets]), None
        )

    return pa.concat_arrays(
        [
            decode_block(token_ids[block])
            for block in iter_block_slices(token_ids, _BLOCK_SIZE)
        ]
    )


def _pretokenize(
    texts: pa.Array, pattern: str
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into words, returning the dictionary-encoded words and each text's offset into them."""
    find_words = regex.compile(pattern).findall
    find_words_fallback = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str

    def split_words(text: str, needs_fallback: bool) -> list[str]:
        return (
            [word for word, _ in find_words_fallback(text)]
            if needs_fallback
            else find_words(text)
        )

    needs_fallback = pc.match_substring_regex(
        texts, _UNASSIGNED_CHAR_PATTERN
    ).to_pylist()
    word_lists = pa.chunked_array(
        pa.array(
            map(split_words, texts[block].to_pylist(), needs_fallback[block]),
            pa.list_(pa.large_string()),
        )
        for block in iter_block_slices(texts, _BLOCK_SIZE)
    )
    words = (
        pc.list_flatten(word_lists)
        .cast(pa.large_binary())
        .dictionary_encode()
        .combine_chunks()
    )
    return words, lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())


def _encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return each word's token ids. A word in the vocabulary maps to its own id, even if no merges would produce it."""
    exact_ids = pc.index_in(words, value_set=vocabulary.tokens)
    merged_ids = _MergeState(
        pc.if_else(exact_ids.is_valid(), b"", words), vocabulary
    ).run()
    return pc.if_else(
        exact_ids.is_valid(),
        to_list_array(exact_ids, np.arange(len(words) + 1)),
        merged_ids,
    )


class _MergeState:
    """Words stored as linked lists of tokens in one array. A pair is identified by the position of its left token."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary) -> None:
        data, offsets = from_binary_array(words)
        self.vocabulary = vocabulary
        self.tokens, self.offsets = append_terminators(
            vocabulary.byte_ranks[data], offsets, _NO_MERGE
        )
        positions = np.arange(len(self.tokens), dtype=np.int32)
        self.next = np.roll(positions, -1)
        self.previous = np.roll(positions, 1)
        self.rank_at = np.full(len(positions), _NO_MERGE, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.queue: list[int] = []
        for start in range(0, len(positions), _BLOCK_SIZE):
            self._file(positions[start : start + _BLOCK_SIZE])

    def run(self) -> pa.ListArray:
        """Apply all merges, lowest rank first, and return each word's tokens."""
        while self.queue:
            rank = heapq.heappop(self.queue)
            candidates = np.concatenate(self.index.pop(rank))
            positions = np.sort(candidates[self.rank_at[candidates] == rank])
            if len(positions):
                self._merge(positions[run_offsets(positions)[:-1]], rank)
        token_positions = np.flatnonzero(self.tokens != _NO_MERGE)
        return to_list_array(
            self.tokens[token_positions], token_positions.searchsorted(self.offsets)
        )

    def _file(self, positions: np.ndarray) -> None:
        """Add the pairs at ``positions`` to the inverted index. Stale entries are left in place and skipped later."""
        ranks = self.vocabulary.merged(
            self.tokens[positions], self.tokens[self.next[positions]]
        )
        self.rank_at[positions] = ranks
        entries = np.sort((ranks << 32 | positions)[ranks != _NO_MERGE])
        rank_offsets = run_offsets(entries >> 32).tolist()
        positions = entries.astype(np.int32)
        for rank, start, end in zip(
            (entries[rank_offsets[:-1]] >> 32).tolist(), rank_offsets, rank_offsets[1:]
        ):
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.queue, rank)
            self.index[rank].append(positions[start:end])

    def _merge(self, candidates: np.ndarray, rank: int) -> None:
        positions = self._mergeable_now(candidates, rank)
        right_positions = self.next[positions]
        self.tokens[positions], self.tokens[right_positions] = rank, _NO_MERGE
        self.rank_at[right_positions] = _NO_MERGE
        self.next[positions] = self.next[right_positions]
        self.previous[self.next[positions]] = positions
        self._file(np.concatenate([self.previous[positions], candidates]))

    def _mergeable_now(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Return the positions that sequential left-to-right BPE would merge before moving to another rank.

        Where pairs overlap, as in ``aaaa``, every other one is merged. Once a merge creates a pair of lower rank, the
        remaining merges in that word are deferred.
        """
        word_ids = segment_ids_at(self.offsets, positions)
        if (word_ids[1:] != word_ids[:-1]).all():
            return positions
        run_ids = np.cumsum(positions != np.roll(self.next[positions], 1))
        is_non_overlapping = places(run_offsets(run_ids)) % 2 == 0
        positions = positions[is_non_overlapping]
        word_ids = word_ids[is_non_overlapping]
        merged_tokens = np.full(len(positions), rank)
        next_positions = self.next[self.next[positions]]
        left_tokens = np.where(
            positions == np.roll(next_positions, 1),
            rank,
            self.tokens[self.previous[positions]],
        )
        min_new_ranks = np.minimum(
            self.vocabulary.merged(left_tokens, merged_tokens),
            self.vocabulary.merged(merged_tokens, self.tokens[next_positions]),
        )
        lower_rank_counts = lengths_to_offsets(min_new_ranks < rank)
        return positions[
            lower_rank_counts[:-1] == lower_rank_counts[word_ids.searchsorted(word_ids)]
        ]
