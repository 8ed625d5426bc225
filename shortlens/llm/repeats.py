"""Exact substring deduplication: find every long byte substring that occurs more than once in a corpus.

1. Prefix-free parsing splits all texts into phrases, and a shuffle finds the repeated phrases. A substring that
   contains a complete unique phrase cannot repeat, which prunes nearly all non-duplicated text.
2. The remaining text is highly repetitive. It is split into overlapping pieces, each covering consecutive substrings
   with the same anchor (minimizer): the minimum hash over the windows in the substring. Equal substrings have equal
   anchors, so grouping pieces by anchor partitions the corpus's suffix order into independent shards. Identical pieces
   are deduplicated and counted.
3. Within each shard, the suffix arrays of the phrase dictionary and of the parse are combined to sort all substrings.
   Equal substrings end up adjacent, and adjacent substrings are compared byte for byte.

Phrase and window hashes only select candidates for comparison, so their collisions cannot change the result.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count_distinct, md5, unhex

from shortlens.llm.blocks import (
    SPANS_TYPE,
    Columns,
    iter_block_slices,
    map_batches,
    rebatch_by_key,
)
from shortlens.llm.corpus import Corpus, run_with_cleanup, shuffle_hash_join
from shortlens.llm.kernels import arrays, prefix_free
from shortlens.llm.kernels.hashing import (
    keep_prefix_bytes,
    mix64,
    uint64_windows,
    span_hashes,
    window_hashes,
)
from shortlens.llm.parcels import Records, repeated_keys
from shortlens.operators.joins import lookup_join
from shortlens.scratch import materialize

_PIECES = "row long, start long, anchor long, piece binary"

_FIRST_ANCHOR_BYTES = 32

# The anchor never changes in periodic text, so cap the number of substrings per piece.
_STRINGS_PER_PIECE = 256

_CUT_BYTES = 1 << 19
_SPANS_AT_A_TIME = 1 << 18


def find_repeats(
    docs: DataFrame, length: int = 200, shard_pieces: int = 4096
) -> DataFrame:
    """Add ``repeat_spans``: the byte ranges of ``text`` covered by repeated substrings of ``length`` bytes.

    Spans are sorted, maximal, half-open ranges of UTF-8 bytes. Occurrences may be in the same text and may overlap,
    but a substring never crosses a text boundary. Every occurrence is marked, including the first, so all copies of a
    duplicate row are marked. Texts that are null, empty or shorter than ``length`` have no spans.

    ``shard_pieces`` limits how many distinct pieces are sorted at once. It only affects speed and memory usage.
    """
    corpus = Corpus.of(docs)

    def compute_spans() -> DataFrame:
        pieces = _rebalance_pieces(
            _build_initial_pieces(corpus, length), length, shard_pieces
        )
        piece_spans = _repeats_in_pieces(pieces, length, shard_pieces)
        locations = pieces.select("digest", "row", "start")
        spans = lookup_join(
            locations,
            materialize(piece_spans, "repeats"),
            "digest",
            ["row", "start"],
            "inner",
        )
        return _merge_document_spans(
            spans.selectExpr("row", "start + first AS start", "start + end AS end")
        )

    with_spans = corpus.attach(
        run_with_cleanup(corpus.spark, "repeat-spans", compute_spans)
    )
    return with_spans.withColumn("repeat_spans", coalesce("repeat_spans", array()))


def _phrase_keys(texts: pa.Array) -> Records:
    data, bounds = arrays.from_binary_array(texts)
    starts, ends, offsets = prefix_free.parse_phrases(data, bounds)
    return (
        arrays.segment_ids(offsets),
        span_hashes(data, starts, ends),
        arrays.places(offsets),
    )


def _phrase_numbers(
    rows: np.ndarray, offsets: np.ndarray, *occurrences: np.ndarray
) -> Columns:
    _keys, phrase_indices, _totals = occurrences
    return rows, arrays.to_list_array(phrase_indices, offsets)


def _build_initial_pieces(corpus: Corpus, length: int) -> DataFrame:
    """Build pieces from all substrings that contain no unique phrase. Each such substring is in exactly one piece."""

    def split_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for block in iter_block_slices(batch["text"]):
                rows, texts, repeated_phrases = batch[block].columns
                text_idx, starts, spans = _find_candidate_spans(
                    texts, repeated_phrases, length
                )
                yield from _split_by_anchor(
                    rows.to_numpy()[text_idx],
                    starts,
                    spans,
                    length,
                    min(_FIRST_ANCHOR_BYTES, length),
                )

    schema = "row long, repeated array<int>"
    phrases = repeated_keys(
        corpus, _phrase_keys, _phrase_numbers, schema, prefix_free.TRIGGER_SPACING
    )
    texts = shuffle_hash_join(
        corpus.texts(), materialize(phrases, "phrases"), "row", "left"
    )
    return map_batches(texts, split_candidates, _PIECES)


def _find_candidate_spans(
    texts: pa.Array, repeated_phrases: pa.Array, length: int
) -> Columns:
    """Return the text index, start offset and bytes of each run of consecutive substrings with no unique phrase."""
    data, bounds = arrays.from_binary_array(texts)
    starts, ends, offsets = prefix_free.parse_phrases(data, bounds)
    text_idx = arrays.segment_ids(offsets)
    repeated_idx, repeated_offsets = arrays.from_list_array(repeated_phrases)
    # A text's first and last phrases lack a trigger boundary, so cannot rule out repeats. Its end still ends a span.
    is_break = starts > bounds[text_idx]
    is_break[offsets[arrays.segment_ids(repeated_offsets)] + repeated_idx] = False
    last = arrays.run_offsets(text_idx)[1:] - 1
    is_break[last], starts[last], ends[last] = True, ends[last] - 1, ends[last] + 1
    text_idx = text_idx[is_break]
    starts = starts[is_break]
    ends = ends[is_break]

    span_starts = np.append(0, starts + 1)[:-1]
    span_ends = np.minimum(starts + length, ends - 1)
    is_long_enough = span_ends - span_starts >= length
    text_idx = text_idx[is_long_enough]
    span_starts = span_starts[is_long_enough]
    span_ends = span_ends[is_long_enough]
    return (
        text_idx,
        span_starts - bounds[text_idx],
        arrays.substrings(data, span_starts, span_ends),
    )


def _split_by_anchor(
    rows: np.ndarray, starts: np.ndarray, spans: pa.Array, length: int, width: int
) -> Iterator[Columns]:
    """Split spans into pieces wherever the anchor, computed over windows of ``width`` bytes, changes."""
    for block in iter_block_slices(
        spans, max(_CUT_BYTES * (length - width + 1) // length, 1)
    ):
        data, bounds = arrays.from_binary_array(spans[block])
        anchors = window_hashes(
            mix64(keep_prefix_bytes(uint64_windows(data), width)),
            width,
            covered=min(width, 8),
        )
        covered = 1
        while step := min(covered, length - width + 1 - covered):
            anchors = np.minimum(anchors[:-step], anchors[step:])
            covered = covered + step

        counts = np.diff(bounds) - length + 1
        positions = arrays.concat_ranges(bounds[:-1], counts)
        span_idx = arrays.segment_ids(arrays.lengths_to_offsets(counts))
        anchors = anchors[positions].view(np.int64)
        split_idx = np.flatnonzero(
            arrays.places(arrays.run_offsets(span_idx, anchors)) % _STRINGS_PER_PIECE
            == 0
        )
        piece_starts = positions[split_idx]
        span_idx = span_idx[split_idx]
        anchors = anchors[split_idx]
        sizes = np.diff(split_idx, append=len(positions)) + length - 1
        row_ids = rows[block][span_idx]
        doc_positions = starts[block][span_idx] + piece_starts - bounds[span_idx]
        for chunk in arrays.chunk_slices(
            arrays.lengths_to_offsets(sizes), 4 * _CUT_BYTES
        ):
            yield row_ids[chunk], doc_positions[chunk], anchors[
                chunk
            ], arrays.substrings(
                data, piece_starts[chunk], (piece_starts + sizes)[chunk]
            )


def _rebalance_pieces(pieces: DataFrame, length: int, shard_pieces: int) -> DataFrame:
    """Materialize the pieces with a ``digest``, rebalanced to at most ``shard_pieces`` distinct pieces per anchor.

    The boundary of a passage shared by many documents causes skew: many distinct pieces have the same anchor. These
    are split again with wider windows that extend into the differing text. At the maximum width, an anchor represents
    a single substring.
    """
    balanced_dfs = []
    width = min(_FIRST_ANCHOR_BYTES, length)
    while True:
        pieces = materialize(pieces.withColumn("digest", unhex(md5("piece"))), "pieces")
        counts = pieces.groupBy("anchor").agg(count_distinct("digest").alias("crowd"))
        skewed = materialize(
            counts.filter(col("crowd") > shard_pieces)
            .select("anchor")
            .hint("rebalance"),
            "crowded",
        )
        if width == length or skewed.isEmpty():
            return reduce(DataFrame.unionByName, balanced_dfs, pieces)
        balanced_dfs.append(
            lookup_join(pieces, skewed, "anchor", ["row", "start"], "left_anti")
        )
        width = length - (length - width) // 8
        pieces = _resplit_pieces(
            lookup_join(pieces, skewed, "anchor", ["row", "start"], "left_semi"),
            length,
            width,
        )


def _resplit_pieces(pieces: DataFrame, length: int, width: int) -> DataFrame:
    def split_skewed_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from _split_by_anchor(
                batch["row"].to_numpy(),
                batch["start"].to_numpy(),
                batch["piece"],
                length,
                width,
            )

    return map_batches(
        pieces.select("row", "start", "piece"), split_skewed_pieces, _PIECES
    )


def _repeats_in_pieces(pieces: DataFrame, length: int, shard_pieces: int) -> DataFrame:
    """Return the byte ranges covered by repeated substrings in each distinct piece."""

    def find_shard_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in rebatch_by_key(batches, "anchor", shard_pieces):
            sizes = np.diff(arrays.from_binary_array(shard["piece"])[1])
            is_unique = shard["count"].to_numpy() == 1
            offsets = arrays.run_offsets(shard["anchor"].to_numpy())
            candidate_idx = np.flatnonzero(
                np.repeat(arrays.segment_sums(is_unique, offsets), np.diff(offsets))
            )
            piece_idx, starts = _find_repeated_strings(
                shard["piece"].take(candidate_idx), length
            )
            duplicate_idx = np.flatnonzero(~is_unique)
            piece_idx, starts, ends = arrays.merge_spans(
                np.append(candidate_idx[piece_idx], duplicate_idx),
                np.append(starts, np.zeros_like(duplicate_idx)),
                np.append(starts + length, sizes[duplicate_idx]),
            )
            yield shard["digest"].take(piece_idx), starts, ends

    piece_counts = pieces.groupBy("anchor", "digest", "piece").count()
    by_anchor = piece_counts.repartition("anchor").sortWithinPartitions("anchor")
    return map_batches(
        by_anchor, find_shard_repeats, "digest binary, first int, end int"
    )


def _find_repeated_strings(
    pieces: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the piece index and start offset of each substring that equals an adjacent one in suffix order."""
    data, bounds = arrays.from_binary_array(pieces)
    order = prefix_free.sort_by_suffix(
        data, bounds, arrays.concat_ranges(bounds[:-1], np.diff(bounds) - length + 1)
    )
    left = order[:-1]
    right = order[1:]
    windows = uint64_windows(data)
    # Adjacent suffixes share a prefix, so comparing from the end finds mismatches soonest.
    for offset in reversed(range(0, length, 8)):
        is_match = (
            keep_prefix_bytes(
                windows[offset:][left] ^ windows[offset:][right], length - offset
            )
            == 0
        )
        left, right = left[is_match], right[is_match]
    is_repeated = np.zeros(len(data), bool)
    is_repeated[left] = is_repeated[right] = True
    starts = np.flatnonzero(is_repeated)
    piece_idx = arrays.segment_ids_at(bounds, starts)
    return piece_idx, starts - bounds[piece_idx]


def _merge_document_spans(spans: DataFrame) -> DataFrame:
    def merge_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in rebatch_by_key(batches, "row", _SPANS_AT_A_TIME):
            rows, starts, ends = (column.to_numpy() for column in block.columns)
            offsets = arrays.run_offsets(rows)
            merged = arrays.merge_spans(arrays.segment_ids(offsets), starts, ends)
            yield rows[offsets[:-1]], arrays.to_span_lists(*merged, len(offsets) - 1)

    by_row = spans.repartition("row").sortWithinPartitions("row")
    return map_batches(
        by_row, merge_by_document, f"row long, repeat_spans {SPANS_TYPE}"
    )
