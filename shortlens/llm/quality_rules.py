"""Rule-based quality filtering, with a sequence model that classifies lines as content or boilerplate.

Features are extracted from every non-blank line: length, case, symbols, repetition, and first and last words. A
linear-chain conditional random field (CRF) scores these features and the label transitions between lines, and Viterbi
decoding finds each document's best label sequence. A document is kept if it passes two base rules and has a high enough
share of content. Filtering runs in a single pass, without a shuffle.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shortlens.llm.blocks import SPANS_TYPE, Columns, with_computed_columns
from shortlens.llm.kernels import arrays
from shortlens.llm.kernels.crf import UNLABELLED, SequenceBatch, Crf
from shortlens.llm.kernels.hashing import assign_buckets, combine_hashes, window_hashes
from shortlens.llm.kernels.words import Words, byte_class, in_byte_class
from shortlens.llm.sampling import sample_texts

CONTENT, BOILERPLATE = 0, 1

_REPEAT_WORDS = 5
_FEATURE_SLOTS = 1 << 18

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_SYMBOLS = byte_class(_SYMBOL_PATTERN.encode())
_CAPITALS = byte_class(rb"[A-Z]")
_DIGITS = byte_class(rb"[0-9]")
_PUNCTUATION = byte_class(rb"[!-/:-@\[-`{-~]")
_UTF8_CONTINUATION = byte_class(rb"[\x80-\xBF]")

# Bin edges for discretising ratios into categorical features.
_RATIO_BIN_EDGES = np.array([1e-9, 0.02, 0.05, 0.1, 0.2, 0.4, 0.7])

# Phrases typical of website boilerplate rather than page content.
_BOILERPLATE_PATTERN = re.compile(
    r"copyright|©|all rights reserved|licen[sc]ed under|spdx-license|privacy policy|terms of (use|service)"
    r"|cookies|subscribe|sign (in|up)|log in|click here|read more|share this",
    re.IGNORECASE,
)
_SENTENCE_END_PATTERN = re.compile(r"[.!?。…][\"'”»)]?\s*$")

_OUTPUT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    f"content_share double, boilerplate_spans {SPANS_TYPE}"
)


def seed_labels(lines: Sequence[str]) -> Iterator[int]:
    """Heuristically label a document's unambiguous lines, leaving the rest unlabelled for the model to classify."""
    seen = set()
    for line in lines:
        words = line.split()
        num_symbols = len(re.findall(_SYMBOL_PATTERN, line))
        is_notice = len(words) <= 20 and _BOILERPLATE_PATTERN.search(line)
        is_noise = 4 * num_symbols > len(words) or not any(map(str.isalpha, line))
        is_filler = len(words) >= 3 and (
            line.isupper() or line in seen or 3 * len(set(words)) <= len(words) < 500
        )
        if is_notice or is_noise or is_filler:
            yield BOILERPLATE
        elif not num_symbols and (
            len(words) >= 12 or _SENTENCE_END_PATTERN.search(line)
        ):
            yield CONTENT
        else:
            yield UNLABELLED
        seen.add(line)


class _LineStats:
    """Counts and features for each non-blank line in a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        lines_by_text = pc.split_pattern(texts, "\n")
        lines = lines_by_text.flatten()
        all_line_offsets = arrays.lengths_to_offsets(
            lines_by_text.value_lengths().to_numpy()
        )
        words = Words.of(lines)
        nonblank_idx = np.flatnonzero(words.counts)
        self.strings = lines.take(nonblank_idx)
        self.offsets = nonblank_idx.searchsorted(all_line_offsets)
        self.text = arrays.segment_ids(self.offsets)
        first_line = all_line_offsets[self.text]
        self.starts = (
            words.bounds[nonblank_idx]
            - words.bounds[first_line]
            + nonblank_idx
            - first_line
        )
        self.ends = self.starts + np.diff(words.bounds)[nonblank_idx]

        def count_bytes(class_table: bytes) -> np.ndarray:
            return np.diff(
                np.flatnonzero(in_byte_class(words.data, class_table)).searchsorted(
                    words.bounds
                )
            )[nonblank_idx]

        hashes = words.hashes()
        self.words = words.counts[nonblank_idx]
        self.chars = arrays.segment_sums(words.ends - words.starts, words.offsets)[
            nonblank_idx
        ] - count_bytes(_UTF8_CONTINUATION)
        self.symbols = count_bytes(_SYMBOLS)
        self.repeated_words = arrays.segment_sums(
            _in_repeated_window(hashes, words.offsets[all_line_offsets]), words.offsets
        )[nonblank_idx]
        line_keys = (
            self.text << 32 | self.strings.dictionary_encode().indices.to_numpy()
        )
        self.is_duplicate = np.ones(len(nonblank_idx), bool)
        self.is_duplicate[np.unique(line_keys, return_index=True)[1]] = False

        first_word = words.offsets[nonblank_idx]
        last_word = words.offsets[nonblank_idx + 1] - 1
        ratios = [
            counts / self.chars
            for counts in (
                self.symbols,
                *map(count_bytes, (_CAPITALS, _DIGITS, _PUNCTUATION)),
            )
        ]
        log_length = np.log2(self.words).astype(np.int64)
        self._traits = [
            np.zeros_like(log_length),
            *(
                2 * _RATIO_BIN_EDGES.searchsorted(ratio) + (log_length > 1)
                for ratio in ratios
            ),
            _RATIO_BIN_EDGES.searchsorted(self.repeated_words / self.words),
            2 * np.minimum(log_length, 6) + self.is_duplicate,
            np.minimum(self.chars // self.words, 15),
            words.data[words.ends[last_word] - 1],
            hashes[first_word],
            hashes[last_word],
        ]

    def chains(self) -> SequenceBatch:
        line_idx = np.arange(len(self.text))
        feature_hashes = np.concatenate(
            [
                combine_hashes(feature, np.array(i))
                for i, feature in enumerate(self._traits)
            ]
        )
        return SequenceBatch(
            self.offsets,
            line_idx,
            np.tile(line_idx, len(self._traits)),
            assign_buckets(feature_hashes, _FEATURE_SLOTS),
        )


def _in_repeated_window(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram window that occurs more than once in the same text."""
    window_counts = np.maximum(np.diff(offsets) - _REPEAT_WORDS + 1, 0)
    starts = arrays.concat_ranges(offsets[:-1], window_counts)
    window_keys = combine_hashes(
        arrays.segment_ids(arrays.lengths_to_offsets(window_counts)),
        window_hashes(hashes, _REPEAT_WORDS)[starts],
    )
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[
        starts[arrays.flag_duplicates(window_keys)[0], None] + np.arange(_REPEAT_WORDS)
    ] = True
    return is_repeated


@dataclass(frozen=True)
class LineLabeller:
    """Classifies lines as content or boilerplate."""

    field: Crf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        label_lines: Callable[[Sequence[str]], Iterable[int]] = seed_labels,
        max_texts: int = 2000,
        max_bytes: int = 4 << 20,
        passes: int = 40,
    ) -> "LineLabeller":
        """Train on a bounded sample of ``docs``. With no documents, the model labels every line as content.

        ``label_lines`` takes one document's lines and returns ``CONTENT``, ``BOILERPLATE`` or ``UNLABELLED`` for each.
        """
        stats = _LineStats(
            pa.array(
                sample_texts(docs, lit(""), max_texts, max_bytes).get("", []),
                pa.large_string(),
            )
        )
        lines_by_text = arrays.to_list_array(stats.strings, stats.offsets).to_pylist()
        labels = np.array(
            [label for lines in lines_by_text for label in label_lines(lines)], np.int64
        )
        return cls(Crf.fit(stats.chains(), labels, 2, _FEATURE_SLOTS, passes))

    def judge(
        self,
        docs: DataFrame,
        min_words: int = 10,
        max_repeat_percent: int = 20,
        min_content_share: float = 0.5,
    ) -> DataFrame:
        """Add quality metrics and filter flags for each ``text``.

        Words are split on ASCII whitespace and lines on line feeds. The added columns are:

        * ``n_words``, ``word_chars`` and ``n_symbols``: counts of words, their characters, and ``#*$%&|<>`` characters;
        * ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
        * ``n_repeat_words``: the number of words in 5-grams that occur more than once in the text;
        * ``content_share``: the fraction of ``word_chars`` on content lines;
        * ``boilerplate_spans``: the half-open byte ranges of the boilerplate lines;
        * ``base_failed``: true if there are too few words or too many repeated words;
        * ``kept``: true if the base rules pass and the content share is at least ``min_content_share``.

        All metrics are 0 for a null or empty text, so it is not kept.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        metrics_df = with_computed_columns(
            docs, lambda texts: broadcast_model.value._measure(texts), _OUTPUT_SCHEMA
        )
        num_words = col("n_words")
        base_failed = (num_words < min_words) | (
            100 * col("n_repeat_words") > max_repeat_percent * num_words
        )
        has_enough_content = col("content_share") >= min_content_share
        return metrics_df.withColumns(
            {"base_failed": base_failed, "kept": ~base_failed & has_enough_content}
        )

    def _measure(self, texts: pa.Array) -> Columns:
        stats = _LineStats(texts)
        is_content = self.field.viterbi(stats.chains()) == CONTENT
        line_metrics = (
            stats.words,
            stats.chars,
            stats.symbols,
            stats.is_duplicate,
            stats.repeated_words,
        )
        totals = [arrays.segment_sums(counts, stats.offsets) for counts in line_metrics]
        content_share = arrays.segment_sums(
            stats.chars * is_content, stats.offsets
        ) / np.maximum(totals[1], 1)
        boilerplate_spans = (
            column[~is_content] for column in (stats.text, stats.starts, stats.ends)
        )
        return (
            *totals,
            content_share,
            arrays.to_span_lists(*boilerplate_spans, len(texts)),
        )
