"""Word-level language identification for text that may switch between languages.

A linear-chain conditional random field (CRF) labels each word using its affixes, byte trigrams and lexicon entry, plus
learned transitions between adjacent labels. Forward-backward gives per-word marginal probabilities, whose mean is each
language's share of the document. The model has a fixed size per language and is broadcast; no text is shuffled.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shortlens.llm.blocks import Columns, with_computed_columns
from shortlens.llm.kernels import arrays
from shortlens.llm.kernels.crf import SequenceBatch, Crf
from shortlens.llm.kernels.hashing import (
    keep_prefix_bytes,
    mix64,
    uint64_windows,
    span_hashes,
)
from shortlens.llm.kernels.words import LETTERS, Words
from shortlens.llm.sampling import sample_texts

UNDETERMINED = "und"

_FEATURE_BITS = 17
_AFFIX_BYTES = (1, 2, 3, 4)
_NGRAM_BYTES = 3
_PREFIX, _SUFFIX, _NGRAM, _ENTRY = range(4)

# Exclude rarer words from the lexicon so the model learns to handle the out-of-vocabulary words in unseen text.
_LEXICON_MIN_COUNT = 3

# Names and rare words do not imply another language. Allow one novel word per text plus this multiple of the baseline.
_NOVELTY_TOLERANCE = 2

# Training texts are split into chunks of this mean length and randomly reordered to simulate code-switching.
_WORDS_PER_PIECE = 25
_WORDS_PER_SEQUENCE = 100

# Memory scales with words times languages, so the block size shrinks as the number of languages grows.
_BLOCK_BYTES_TIMES_LANGUAGES = 16 << 20

_OUTPUT_SCHEMA = (
    "lang_pred string, lang_score double, lang_certainty double, lang_novelty double, "
    "lang_spans array<struct<start: long, end: long, lang: string>>"
)


@dataclass(frozen=True)
class _LetterWords:
    """The words in a batch of texts that contain at least one letter, with their lowercased vocabulary."""

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray
    spellings: np.ndarray
    spelling_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_LetterWords":
        words = Words.of(texts, LETTERS)
        vocab_ids, vocab = words.numbered()
        valid = np.flatnonzero(
            pc.match_substring_regex(vocab, r"\p{L}").to_numpy(zero_copy_only=False)[
                vocab_ids
            ]
        )
        text_starts = np.repeat(words.bounds[:-1], words.counts)
        spans = (words.starts - text_starts)[valid], (words.ends - text_starts)[valid]
        return cls(
            valid.searchsorted(words.offsets),
            *spans,
            vocab_ids[valid],
            *arrays.from_binary_array(pc.utf8_lower(vocab)),
        )

    def spelling_hashes(self) -> np.ndarray:
        return span_hashes(
            self.spellings, self.spelling_offsets[:-1], self.spelling_offsets[1:]
        )

    @cached_property
    def spelling_features(self) -> tuple[np.ndarray, np.ndarray]:
        """Parallel arrays of vocabulary IDs and their trigram or affix features, encoded as collision-free integers."""
        windows = uint64_windows(self.spellings)
        starts = self.spelling_offsets[:-1]
        ends = self.spelling_offsets[1:]
        counts = np.maximum(ends - starts - _NGRAM_BYTES + 1, 0)
        vocab_ids = np.repeat(np.arange(len(starts)), counts)
        groups = [
            (
                _NGRAM,
                vocab_ids,
                keep_prefix_bytes(
                    windows[arrays.concat_ranges(starts, counts)], _NGRAM_BYTES
                ),
            )
        ]
        for size in _AFFIX_BYTES:
            eligible_ids = np.flatnonzero(ends - starts >= size)
            groups.append(
                (
                    _PREFIX,
                    eligible_ids,
                    keep_prefix_bytes(windows[starts[eligible_ids]], size),
                )
            )
            groups.append(
                (
                    _SUFFIX,
                    eligible_ids,
                    keep_prefix_bytes(windows[ends[eligible_ids] - size], size),
                )
            )
        features = np.concatenate(
            [values << 2 | feature_type for feature_type, _, values in groups]
        )
        return np.concatenate([ids for _, ids, _ in groups]), features


@dataclass(frozen=True)
class _Lexicon:
    """Common words keyed by hash. An entry encodes the word's dominant language and whether it is exclusive to it."""

    words: np.ndarray
    entries: np.ndarray
    seen: np.ndarray
    """The trigrams and affixes of all training words, including rare ones. A word with an unseen feature is *novel*."""
    usual_novelty: np.ndarray
    """Baseline novelty per language: the fraction of training words that are novel when their own text is held out."""

    @classmethod
    def of(cls, words: _LetterWords, labels: np.ndarray, num_labels: int) -> "_Lexicon":
        hashes, word_ids = np.unique(
            words.spelling_hashes()[words.kinds], return_inverse=True
        )
        counts = np.bincount(
            word_ids * num_labels + labels, minlength=len(hashes) * num_labels
        ).reshape(-1, num_labels)
        entries = (
            1 + 2 * counts.argmax(axis=1) + (counts.max(axis=1) == counts.sum(axis=1))
        )
        is_common = counts.sum(axis=1) >= _LEXICON_MIN_COUNT
        vocab_ids, features = words.spelling_features
        seen, feature_ids = np.unique(features, return_inverse=True)
        text_ids = arrays.segment_ids(words.offsets)
        vocab_size = len(words.spelling_offsets) - 1
        first_text = -_max_by_group(
            feature_ids,
            _max_by_group(words.kinds, -text_ids, vocab_size)[vocab_ids],
            len(seen),
        )
        last_text = _max_by_group(
            feature_ids,
            _max_by_group(words.kinds, text_ids, vocab_size)[vocab_ids],
            len(seen),
        )
        is_novel = (np.bincount(vocab_ids, (first_text == last_text)[feature_ids]) > 0)[
            words.kinds
        ]
        baseline_novelty = np.bincount(labels, is_novel, num_labels) / np.maximum(
            counts.sum(axis=0), 1
        )
        return cls(
            np.pad(hashes[is_common], (0, 1)),
            np.pad(entries[is_common], (0, 1)),
            seen,
            baseline_novelty,
        )

    def features(self, words: _LetterWords) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of vocabulary IDs and their hashed feature indices."""
        hashes, (vocab_ids, features) = words.spelling_hashes(), words.spelling_features
        indices = self.words[:-1].searchsorted(hashes)
        entries = self.entries[indices] * (self.words[indices] == hashes)
        hashed_features = (
            np.append(mix64(entries << 2 | _ENTRY), mix64(features))
            >> 64 - _FEATURE_BITS
        )
        return np.append(np.arange(len(hashes)), vocab_ids), hashed_features.view(
            np.int64
        )

    def is_new(self, words: _LetterWords) -> np.ndarray:
        """Return a mask of the words that have a trigram or affix not seen in training."""
        vocab_ids, features = words.spelling_features
        is_seen = pc.is_in(features, pa.array(self.seen)).to_numpy(zero_copy_only=False)
        return (np.bincount(vocab_ids, ~is_seen) > 0)[words.kinds]


def _max_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    max_values = np.full(num_groups, -np.inf)
    np.maximum.at(max_values, group_ids, values.astype(float))
    return max_values


@dataclass(frozen=True)
class LanguageIdentifier:
    """A CRF model that identifies the languages present in its training data."""

    languages: list[str]
    lexicon: _Lexicon
    field: Crf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        texts_per_language: int = 500,
        bytes_per_language: int = 400_000,
        passes: int = 25,
    ) -> "LanguageIdentifier":
        """Train on a bounded sample of the ``text`` and ``lang`` columns, skipping rows where either is null."""
        sample = sample_texts(docs, col("lang"), texts_per_language, bytes_per_language)
        words = _LetterWords.of(
            pa.array(
                [text for texts in sample.values() for text in texts], pa.large_string()
            )
        )
        text_labels = np.repeat(
            np.arange(len(sample)), [len(texts) for texts in sample.values()]
        )
        labels = np.repeat(text_labels, np.diff(words.offsets))
        num_labels = max(len(sample), 1)
        lexicon = _Lexicon.of(words, labels, num_labels)

        rng = np.random.default_rng(0)
        chunk_ids = np.cumsum(rng.random(len(labels)) < 1 / _WORDS_PER_PIECE)
        permutation = np.argsort(mix64(chunk_ids), kind="stable")
        offsets = np.append(np.arange(0, len(labels), _WORDS_PER_SEQUENCE), len(labels))
        batch = SequenceBatch(
            offsets, words.kinds[permutation], *lexicon.features(words)
        )
        return cls(
            list(sample),
            lexicon,
            Crf.fit(batch, labels[permutation], num_labels, 1 << _FEATURE_BITS, passes),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the language with the largest share of ``text``, and that share as ``lang_score``.

        ``lang_certainty`` is the mean probability of each word's most likely language, so unlike the score it stays
        high for text that switches between known languages. It only compares known languages; use ``lang_novelty`` to
        detect unknown ones. Novelty is the fraction of words with an affix or trigram not seen in training, in excess
        of what is expected for their predicted language.
        ``lang_spans`` holds the half-open byte range of each run of words in the same language. Null texts and texts
        without letters get ``und``, zero for all metrics and no spans, as does every text if the model has no
        languages.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(self)
        block_size = _BLOCK_BYTES_TIMES_LANGUAGES // max(len(self.languages), 4)
        return with_computed_columns(
            docs,
            lambda texts: model_bc.value._label(texts),
            _OUTPUT_SCHEMA,
            block_size=block_size,
        )

    def _label(self, texts: pa.Array) -> Columns:
        words = _LetterWords.of(texts if self.languages else pa.repeat("", len(texts)))
        marginals = self.field.marginals(
            SequenceBatch(words.offsets, words.kinds, *self.lexicon.features(words))
        )
        counts = np.diff(words.offsets)
        shares = (
            arrays.segment_sums(marginals, words.offsets, np.float64)
            / np.maximum(counts, 1)[:, None]
        )
        certainty = arrays.segment_sums(
            marginals.max(axis=1), words.offsets, np.float64
        ) / np.maximum(counts, 1)
        tolerance = _NOVELTY_TOLERANCE * shares @ self.lexicon.usual_novelty
        novelty = (
            arrays.segment_sums(self.lexicon.is_new(words), words.offsets) - 1
        ) / np.maximum(counts, 1) - tolerance
        lang_codes = pa.array([*self.languages, UNDETERMINED])

        text_ids = arrays.segment_ids(words.offsets)
        labels = marginals.argmax(axis=1)
        span_offsets = arrays.run_offsets(text_ids, labels)
        first = span_offsets[:-1]
        last = span_offsets[1:] - 1
        return (
            lang_codes.take(
                np.where(counts > 0, shares.argmax(axis=1), len(self.languages))
            ),
            shares.max(axis=1).round(5),
            certainty.round(5),
            np.maximum(novelty, 0).round(5),
            arrays.to_span_lists(
                text_ids[first],
                words.starts[first],
                words.ends[last],
                len(texts),
                lang=lang_codes.take(labels[first]),
            ),
        )
