"""Detect benchmark contamination in training documents.

Each task builds a word-level FM-index for every corpus shard it reads. All n-grams of all benchmark items are looked up
by backward search, and their occurrences are located and merged into spans to remove. The corpus is not shuffled. The
benchmark is neither collected nor broadcast: tasks stream it from shared storage in blocks, so it may be of any size.
"""

from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shortlens.llm.blocks import (
    SPANS_TYPE,
    Columns,
    with_computed_columns,
    iter_block_slices,
    sanitized_text,
)
from shortlens.llm.kernels.arrays import (
    to_list_array,
    merge_spans,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    run_start_mask,
    to_span_lists,
)
from shortlens.llm.kernels.fm_index import FmIndex
from shortlens.llm.kernels.words import LETTERS_AND_DIGITS, Words
from shortlens.scratch import materialize
from shortlens.sources.files import open_file

_OCCURRENCES_PER_BATCH = 1 << 19


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Flag the words in each document that are part of a match of ``window`` consecutive words of a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. An item shorter than ``window``
    is a single n-gram, and an item with no words or a null text matches nothing. Adds these columns:

    * ``n_words`` and ``n_hit``: total and flagged word counts; both are 0 for a null or empty text;
    * ``item_ids``: sorted, distinct IDs of the matched items, as strings. An item with a null ID only flags words;
    * ``hit_spans``: half-open byte range of each run of flagged words, for :func:`shortlens.llm.spans.remove_spans`.
    """
    items = benchmark.select(
        col("item_id").cast("string"), sanitized_text().alias("text")
    ).distinct()
    paths = sorted(map(unquote, materialize(items, "benchmark").inputFiles()))

    def search_shard(texts: pa.Array) -> Columns:
        return _search(
            Words.of(texts, LETTERS_AND_DIGITS, lower=True),
            _read_benchmark_items(paths),
            window,
        )

    schema = f"n_words long, n_hit long, item_ids array<string>, hit_spans {SPANS_TYPE}"
    return with_computed_columns(docs, search_shard, schema, block_size=shard_bytes)


def _read_benchmark_items(paths: Sequence[str]) -> Iterator[pa.RecordBatch]:
    for path in paths:
        with open_file(path) as file:
            for batch in pq.ParquetFile(file).iter_batches(use_threads=False):
                yield from (batch[block] for block in iter_block_slices(batch["text"]))


def _search(words: Words, benchmark: Iterable[pa.RecordBatch], window: int) -> Columns:
    word_ids, vocabulary = words.numbered()
    index = FmIndex(word_ids + 1, words.offsets)
    doc = start = end = np.zeros(0, np.int64)
    matches = pa.table({"doc": doc, "item_id": pa.array([], pa.string())})
    for items in benchmark:
        for item_idx, *spans in _find_occurrences(
            index, vocabulary, items["text"], window
        ):
            doc, start, end = merge_spans(
                *map(np.concatenate, zip((doc, start, end), spans))
            )
            new_matches = pa.table(
                {"doc": spans[0], "item_id": items["item_id"].take(item_idx)}
            ).drop_null()
            matches = (
                pa.concat_tables([matches, new_matches])
                .group_by(new_matches.column_names, use_threads=False)
                .aggregate([])
            )

    num_docs = len(words.counts)
    matches = matches.sort_by([("doc", "ascending"), ("item_id", "ascending")])
    item_offsets = np.searchsorted(matches["doc"].to_numpy(), np.arange(num_docs + 1))
    start_byte = words.starts[words.offsets[doc] + start] - words.bounds[doc]
    end_byte = words.ends[words.offsets[doc] + end - 1] - words.bounds[doc]
    return (
        words.counts,
        np.bincount(doc, end - start, num_docs),
        to_list_array(matches["item_id"].combine_chunks(), item_offsets),
        to_span_lists(doc, start_byte, end_byte, num_docs),
    )


def _find_occurrences(
    index: FmIndex, vocabulary: pa.Array, items: pa.Array, window: int
) -> Iterator[Columns]:
    """Yield the item index, document index and start and end word offsets of each n-gram match, in bounded batches."""
    words = Words.of(items, LETTERS_AND_DIGITS, lower=True)
    word_ids, item_vocabulary = words.numbered()
    symbols = (
        pc.index_in(item_vocabulary, value_set=vocabulary).fill_null(-1).to_numpy() + 1
    )[word_ids]
    widths = np.minimum(words.counts, window)
    ngram_counts = (words.counts - widths + 1) * (widths > 0)
    item_idx = np.repeat(np.arange(len(items)), ngram_counts)
    starts = concat_ranges(words.offsets[:-1], ngram_counts)
    rows, counts = index.search(symbols, starts, starts + widths[item_idx])

    # Deduplicate repeated n-grams within an item so that each is located only once.
    matched = np.flatnonzero(counts)
    matched = matched[np.lexsort((rows[matched], item_idx[matched]))]
    matched = matched[run_start_mask(rows[matched], item_idx[matched])]
    for chunk in chunk_slices(
        lengths_to_offsets(counts[matched]), _OCCURRENCES_PER_BATCH
    ):
        ngram_idx = matched[chunk]
        doc, start = index.locate(concat_ranges(rows[ngram_idx], counts[ngram_idx]))
        matched_items = np.repeat(item_idx[ngram_idx], counts[ngram_idx])
        yield matched_items, doc, start, start + widths[matched_items]
