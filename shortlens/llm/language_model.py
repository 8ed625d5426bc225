"""Train a trigram language model on a full corpus, store it as Elias-Fano tries, and score texts with it.

The model has two parts, both split into shards of bounded size and neither pruned:

* exact token counts, which give the unigram (*base*) probability ``(count + 0.1) / (tokens + 0.1 * (types + 1))``;
* all bigrams and trigrams, with interpolated Kneser-Ney smoothing. Each token has a unique id regardless of vocabulary
  size; see :mod:`shortlens.llm.vocabulary`.

The model is never broadcast. Scoring shuffles each n-gram to the task that has memory-mapped its shard. N-grams are
sharded by their middle word, so one shard serves all n-gram orders. A hot middle word would skew its shard, so its
n-grams are salted: by the previous word during trigram smoothing, and by the next word in the tries. Salting only
affects placement; a word's statistics are aggregated over all of its salt groups.

A context's backoff weight is a factor of every probability conditioned on it. It is stored with the context's own
bigram and applied to a text's score one token early, so that each token needs a lookup in only one shard.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, least, lit

from shortlens import storage
from shortlens.llm.array_files import memory_map_arrays, write_arrays
from shortlens.llm.blocks import Columns, map_batches
from shortlens.llm.corpus import (
    Corpus,
    run_with_cleanup,
    freeing_shuffles,
    shuffle_hash_join,
)
from shortlens.llm.kernels import arrays
from shortlens.llm.kernels.elias_fano import Trie, dequantise, quantise
from shortlens.llm.kernels.hashing import assign_buckets, combine_hashes
from shortlens.llm.parcels import BUCKET_RECORDS, Records, route, unpack, unpack_and_sum
from shortlens.llm.vocabulary import START_TOKEN, Vocabulary
from shortlens.scratch import materialize, scratch_scope

_BASE_PSEUDO_COUNT = 0.1
_GROUP_TOKENS = 1 << 16
_TEXT_BYTES_PER_SHARD = 7 * BUCKET_RECORDS
_QUERIES_PER_BATCH = 1 << 19
_FILE_FORMAT_VERSION = 2

# Log probabilities are summed in fixed point with this unit, so that scores do not depend on summation order.
_LOG_UNIT = 2.0**-32


@dataclass(frozen=True)
class LanguageModel:
    """A sharded trigram model stored in a folder on shared storage."""

    folder: str
    shards: int
    tokens: int
    types: int
    texts: int
    discount: float
    prior: float

    @classmethod
    def train(
        cls, docs: DataFrame, folder: str, discount: float = 0.9, prior: float = 10.0
    ) -> "LanguageModel":
        """Train on all ``docs`` and save the model to a new ``folder``. With no documents, all probabilities are 1.

        ``discount`` is subtracted from each n-gram count and redistributed to the next lower order, which also gets
        a pseudo-count of ``prior``.
        """
        corpus = Corpus.of(docs)
        spark = corpus.spark
        folder = storage.qualify_path(corpus.spark, folder)
        if storage.exists(spark, folder):
            raise FileExistsError(folder)
        num_shards = corpus.tasks(_TEXT_BYTES_PER_SHARD)
        num_texts = corpus.docs.count()
        with freeing_shuffles(spark), scratch_scope(spark):
            vocabulary = Vocabulary.build(corpus, folder, num_shards, num_texts)
            model = cls(
                folder,
                num_shards,
                vocabulary.tokens,
                vocabulary.types,
                num_texts,
                discount,
                prior,
            )
            model._build_tries(vocabulary, vocabulary.encode(corpus, num_shards))
        storage.create_text_atomic(
            spark,
            f"{folder}/model.json",
            json.dumps(asdict(model) | {"format": _FILE_FORMAT_VERSION}),
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a model saved by a completed call to :meth:`train`."""
        metadata = json.loads(storage.read_text(spark, f"{folder}/model.json"))
        if metadata.pop("format", None) != _FILE_FORMAT_VERSION:
            raise ValueError(
                f"The model in {folder} has another file format; train it again"
            )
        return cls(**metadata | {"folder": storage.qualify_path(spark, folder)})

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``n_known`` (tokens seen in training), and the text's log10 probability under the unigram
        model (``base_score``) and the full model (``score``). A null or empty text is scored as a single end token.
        """
        corpus = Corpus.of(docs)

        def compute_scores() -> DataFrame:
            vocabulary = Vocabulary.load(
                corpus.spark, self.folder, self.shards, self.texts
            )
            num_tasks = corpus.tasks(_TEXT_BYTES_PER_SHARD)
            encoded_df = vocabulary.encode(corpus, num_tasks)
            gains_df = self._context_gains(vocabulary, encoded_df, num_tasks)
            return shuffle_hash_join(
                self._base_scores(vocabulary, encoded_df), gains_df, "row"
            ).select(
                "row",
                "n_tokens",
                "n_known",
                (col("base") * _LOG_UNIT).alias("base_score"),
                (least(col("base") + col("gain"), lit(0)) * _LOG_UNIT).alias("score"),
            )

        return corpus.attach(run_with_cleanup(corpus.spark, "scores", compute_scores))

    @property
    def _base_total(self) -> float:
        return self.tokens + _BASE_PSEUDO_COUNT * (self.types + 1)

    def _backoffs(self, follower_counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        return (self.prior + self.discount * follower_counts) / (totals + self.prior)

    def _build_tries(self, vocabulary: Vocabulary, encoded_df: DataFrame) -> None:
        """Write each shard's trie and token count, and the aggregated statistics of the hot words."""

        def partition_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
            for _, ids, offsets in vocabulary.decode(batches):
                first, middle = _trigram_contexts(ids, offsets)
                middle, first, last, counts = _sum_by_ngram(
                    middle, first, ids, np.ones_like(ids)
                )
                yield self._trie_shards(
                    vocabulary, middle, first
                ), middle, first, last, counts

        def smooth_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
            aggregated = tuple(np.zeros((4, 0), np.int64))
            for records in unpack(batches, BUCKET_RECORDS):
                aggregated = _sum_by_ngram(
                    *map(np.concatenate, zip(aggregated, records))
                )
            middle, first, last, counts = aggregated
            context_offsets = arrays.run_offsets(middle, first)
            follower_counts = np.diff(context_offsets)
            totals = arrays.segment_sums(counts, context_offsets)
            backoffs = quantise(self._backoffs(follower_counts, totals))
            codes = quantise(
                (counts - self.discount)
                / np.repeat(totals + self.prior, follower_counts)
            )
            codes -= np.repeat(backoffs, follower_counts)
            yield self._trie_shards(
                vocabulary, middle, last
            ), middle, last, first, codes, counts
            # Send each context's backoff weight to the shard of its own bigram, as a record with count 0.
            first = first[context_offsets[:-1]]
            middle = middle[context_offsets[:-1]]
            zeros = np.zeros_like(backoffs)
            yield self._trie_shards(
                vocabulary, first, middle
            ), first, middle, zeros, backoffs, zeros

        def write_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for middle, last, first, codes, counts in unpack(batches):
                if not counts.any():
                    continue
                order, _ = arrays.argsort_groups(middle, last, first)
                order = order[last[order] != START_TOKEN]
                bigram_offsets = arrays.run_offsets(middle[order], last[order])
                is_trigram = counts[order] > 0
                trigram_idx = order[is_trigram]
                bigram_idx = order[bigram_offsets[:-1]]
                weights = dequantise(codes[trigram_idx]), dequantise(
                    arrays.segment_sums(codes[order] * ~is_trigram, bigram_offsets)
                )
                ngrams = middle[trigram_idx], last[trigram_idx], first[trigram_idx]

                # Kneser-Ney continuation count: the number of distinct words that precede a bigram.
                continuation_counts = arrays.segment_sums(is_trigram, bigram_offsets)
                middle = middle[bigram_idx]
                last = last[bigram_idx]
                context_offsets = arrays.run_offsets(middle)
                words, follower_counts = middle[context_offsets[:-1]], np.diff(
                    context_offsets
                )
                totals, is_hot = arrays.segment_sums(
                    continuation_counts, context_offsets
                ), _is_hot_token(vocabulary, words)
                # A hot word's total is only known once all shards are built, so normalisation is deferred to scoring.
                divisors = np.repeat(
                    np.where(is_hot, 1, totals + self.prior), follower_counts
                )
                weights += (
                    continuation_counts - self.discount
                ) / divisors, self._backoffs(follower_counts, totals)

                shard = self._trie_shards(vocabulary, middle[:1], last[:1])
                write_arrays(
                    f"{self.folder}/tries/{shard[0]}",
                    Trie.of(ngrams, *weights).arrays(),
                )
                hot_word_stats = (
                    pa.array([column[is_hot]])
                    for column in (words, follower_counts, totals)
                )
                yield shard, counts.sum(keepdims=True), *hot_word_stats

        smoothed_df = route(
            route(encoded_df, partition_trigrams, self.shards),
            smooth_trigrams,
            self.shards,
        )
        schema = "shard int, tokens long, word array<long>, followers array<long>, total array<long>"
        shard_stats_df = materialize(
            map_batches(smoothed_df, write_tries, schema), "shards"
        )
        shard_stats_df.select("shard", "tokens").write.parquet(f"{self.folder}/loads")
        by_word = shard_stats_df.select(
            inline(arrays_zip("word", "followers", "total"))
        ).groupBy("word")
        sum_exprs = (F.sum(name).alias(name) for name in ("followers", "total"))
        by_word.agg(*sum_exprs).write.parquet(f"{self.folder}/divided")

    def _trie_shards(
        self, vocabulary: Vocabulary, middle: np.ndarray, neighbour: np.ndarray
    ) -> np.ndarray:
        """Return each n-gram's shard by hashing its middle word, salted by ``neighbour`` for frequent words."""
        num_salts = vocabulary.counts(middle) // _GROUP_TOKENS + 1
        return assign_buckets(
            combine_hashes(middle, assign_buckets(neighbour, num_salts)), self.shards
        )

    def _base_scores(self, vocabulary: Vocabulary, encoded_df: DataFrame) -> DataFrame:
        def score_unigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for row_ids, ids, offsets in vocabulary.decode(batches):
                counts = vocabulary.counts(ids)
                log_probs = _to_log_units(
                    (counts + _BASE_PSEUDO_COUNT) / self._base_total
                )
                yield row_ids, np.diff(offsets), arrays.segment_sums(
                    counts > 0, offsets
                ), arrays.segment_sums(log_probs, offsets)

        return map_batches(
            encoded_df,
            score_unigrams,
            "row long, n_tokens long, n_known long, base long",
        )

    def _context_gains(
        self, vocabulary: Vocabulary, encoded_df: DataFrame, num_tasks: int
    ) -> DataFrame:
        """Return the log-probability gain of the full model over the unigram model for each document."""
        spark = encoded_df.sparkSession
        table = spark.read.parquet(f"{self.folder}/loads").toArrow()
        tokens_per_shard = np.bincount(
            table["shard"].to_numpy(), table["tokens"].to_numpy(), self.shards
        )
        table = spark.read.parquet(f"{self.folder}/divided").toArrow().sort_by("word")
        broadcast_hot_stats = spark.sparkContext.broadcast(tuple(map(np.array, table)))

        def open_trie(shard: int, num_queries: int) -> Trie | None:
            if not tokens_per_shard[shard]:
                return None
            return Trie.from_arrays(
                iter(memory_map_arrays(f"{self.folder}/tries/{shard}"))
            ).for_queries(num_queries)

        def compute_gains(
            trie: Trie | None, middle: np.ndarray, last: np.ndarray, first: np.ndarray
        ) -> np.ndarray:
            if not self.tokens:
                return np.zeros_like(last)
            if trie:
                trigram, next_backoff, bigram, backoff = trie.look_up(
                    (middle, last, first)
                )
            else:
                (trigram, bigram), (next_backoff, backoff) = np.zeros(
                    (2, len(last))
                ), np.ones((2, len(last)))
            (hot_words, follower_counts, totals), is_hot = (
                broadcast_hot_stats.value,
                _is_hot_token(vocabulary, middle),
            )
            hot_idx = hot_words.searchsorted(middle[is_hot])
            bigram[is_hot] /= totals[hot_idx] + self.prior
            backoff[is_hot] = self._backoffs(follower_counts[hot_idx], totals[hot_idx])
            # A text's first token has no predecessor, so it also applies the backoff weight of its own context.
            next_backoff[middle == START_TOKEN] *= self._backoffs(
                follower_counts[hot_words == START_TOKEN], self.texts
            )
            unigram = (vocabulary.counts(last) + _BASE_PSEUDO_COUNT) / self._base_total
            return _to_log_units(
                (trigram + bigram + backoff * unigram) * next_backoff / unigram
            )

        return _query_shards(
            vocabulary,
            encoded_df,
            num_tasks,
            tokens_per_shard,
            partial(self._trie_shards, vocabulary),
            open_trie,
            compute_gains,
        )


def _trigram_contexts(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the two tokens preceding each token: the first and middle words of its trigram."""
    middle = np.roll(ids, 1)
    middle[offsets[:-1]] = START_TOKEN
    first = np.roll(middle, 1)
    first[offsets[:-1]] = START_TOKEN
    return first, middle


def _sum_by_ngram(*columns: np.ndarray) -> Records:
    """Return the sorted distinct n-grams and the sum of the last column for each."""
    *key_columns, counts = columns
    order, offsets = arrays.argsort_groups(*key_columns)
    distinct_idx = order[offsets[:-1]]
    return *(column[distinct_idx] for column in key_columns), arrays.segment_sums(
        counts[order], offsets
    )


def _is_hot_token(vocabulary: Vocabulary, middle: np.ndarray) -> np.ndarray:
    return (middle == START_TOKEN) | (vocabulary.counts(middle) >= _GROUP_TOKENS)


def _to_log_units(ratios: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(ratios) / _LOG_UNIT).astype(np.int64)


def _query_shards(
    vocabulary: Vocabulary,
    encoded_df: DataFrame,
    num_tasks: int,
    tokens_per_shard: np.ndarray,
    assign_shards: Callable[[np.ndarray, np.ndarray], np.ndarray],
    open_trie: Callable[[int, int], Trie | None],
    compute_gains: Callable[..., np.ndarray],
) -> DataFrame:
    """Shuffle one trigram per token to its shard, and sum the ``gain`` per document.

    Each task calls ``open_trie(shard, num_queries)`` once. ``compute_gains(trie, middle, last, first)`` returns integer
    gains for sorted trigrams. To handle skew, a shard with a disproportionate share of the training tokens gets
    several reader tasks.
    """
    readers_per_shard = np.maximum(
        np.rint(tokens_per_shard / max(tokens_per_shard.sum(), 1) * num_tasks), 1
    ).astype(np.int64)
    reader_offsets = arrays.lengths_to_offsets(readers_per_shard)

    def partition_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        for row_ids, ids, offsets in vocabulary.decode(batches):
            first, middle = _trigram_contexts(ids, offsets)
            order, _ = arrays.argsort_groups(middle, ids, first)
            row_ids = np.repeat(row_ids, np.diff(offsets))[order]
            middle = middle[order]
            last = ids[order]
            shards = assign_shards(middle, last)
            yield reader_offsets[shards] + assign_buckets(
                row_ids, readers_per_shard[shards]
            ), row_ids, middle, last, first[order]

    def look_up_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        trie, partial_sums = None, tuple(np.zeros((2, 0), np.int64))
        for row_ids, *trigrams in unpack(batches, _QUERIES_PER_BATCH):
            order, offsets = arrays.argsort_groups(*trigrams)
            middle, last, first = (column[order[offsets[:-1]]] for column in trigrams)
            trie = trie or open_trie(assign_shards(middle[:1], last[:1])[0], len(last))
            gains = np.repeat(
                compute_gains(trie, middle, last, first), np.diff(offsets)
            )
            partial_sums = _sum_by_ngram(
                *map(np.concatenate, zip(partial_sums, (row_ids[order], gains)))
            )
            if len(partial_sums[0]) > BUCKET_RECORDS:
                yield assign_buckets(partial_sums[0], num_tasks), *partial_sums
                partial_sums = tuple(column[:0] for column in partial_sums)
        yield assign_buckets(partial_sums[0], num_tasks), *partial_sums

    def merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        yield unpack_and_sum(batches)

    partial_sums_df = route(
        route(encoded_df, partition_queries, int(reader_offsets[-1])),
        look_up_gains,
        num_tasks,
    )
    return map_batches(partial_sums_df, merge_partial_sums, "row long, gain long")
