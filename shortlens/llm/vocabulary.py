"""Build an exact corpus vocabulary, with an id and a count for every token, and encode texts as token ids.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Ids start at 1 in descending
frequency order, and the id after the last is reserved for out-of-vocabulary tokens. The vocabulary is sharded and never
broadcast: the distinct tokens in each block of texts are shuffled to their shards for id lookup.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shortlens.llm.array_files import memory_map_arrays, write_arrays
from shortlens.llm.blocks import Columns, iter_block_slices, map_batches, rebatch_by_key
from shortlens.llm.corpus import Corpus
from shortlens.llm.kernels import arrays
from shortlens.llm.kernels.hashing import assign_buckets, span_hashes
from shortlens.llm.kernels.words import Words
from shortlens.llm.parcels import (
    PARCELS,
    Records,
    compress,
    decompress,
    parcel,
    map_and_shuffle,
    unpack,
    unpack_and_sum,
)
from shortlens.scratch import materialize

START_TOKEN = 0

_END_TOKEN = 1
_IDS_PER_BLOCK = 1 << 19

# Size of the count lookup table for the most frequent tokens. Other tokens fall back to binary search.
_LOOKUP_TABLE_IDS = 1 << 16


@dataclass(frozen=True)
class Vocabulary:
    """A sharded vocabulary stored in a shared directory."""

    folder: str
    shards: int
    first_ids: np.ndarray
    """The first id in each run of ids with equal counts. N tokens have at most about sqrt(2 * N) distinct counts."""
    run_counts: np.ndarray

    @classmethod
    def build(
        cls, corpus: Corpus, folder: str, num_shards: int, num_texts: int
    ) -> "Vocabulary":
        """Count all tokens in a corpus of ``num_texts`` texts and assign their ids."""
        _count_tokens(corpus, folder, num_shards).write.parquet(f"{folder}/frequencies")
        vocabulary = cls.load(corpus.spark, folder, num_shards, num_texts)
        vocabulary._number_tokens(corpus.spark).write.format("noop").mode(
            "append"
        ).save()
        return vocabulary

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, num_shards: int, num_texts: int
    ) -> "Vocabulary":
        """Load a stored vocabulary. ``START_TOKEN`` precedes every text, so its count is ``num_texts``."""
        runs = (
            spark.read.parquet(f"{folder}/frequencies")
            .groupBy("count")
            .agg(F.sum("types"))
            .toArrow()
        )
        counts, num_types = map(np.array, runs.sort_by([("count", "descending")]))
        return cls(
            folder,
            num_shards,
            arrays.lengths_to_offsets(np.append(1, num_types)),
            np.concatenate([[num_texts], counts, [0]]),
        )

    @property
    def types(self) -> int:
        """The number of distinct tokens."""
        return int(self.first_ids[-1]) - 1

    @property
    def tokens(self) -> int:
        """The total number of token occurrences."""
        return int(np.diff(self.first_ids)[1:] @ self.run_counts[1:-1])

    def counts(self, ids: np.ndarray) -> np.ndarray:
        """Return the corpus frequency of each token id."""
        table = np.repeat(
            self.run_counts[:-1], np.diff(np.minimum(self.first_ids, _LOOKUP_TABLE_IDS))
        )
        counts = table.take(ids, mode="clip")
        rare_idx = np.flatnonzero(ids >= len(table))
        counts[rare_idx] = self.run_counts[
            arrays.segment_ids_at(self.first_ids, ids[rare_idx])
        ]
        return counts

    def encode(self, corpus: Corpus, num_tasks: int) -> DataFrame:
        """Encode the corpus as a scratch table of (row, token id) pairs, one parcel per block, for :meth:`decode`."""
        tasks_per_shard = max(round(num_tasks / self.shards), 1)

        def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for block in iter_block_slices(batch["text"]):
                    rows, (tokens, token_idx, offsets) = batch["row"][
                        block
                    ].to_numpy(), _hash_tokens(batch["text"][block])
                    shards = assign_buckets(tokens, self.shards)
                    order, shard_offsets = arrays.argsort_groups(shards)
                    shards = shards[order[shard_offsets[:-1]]]
                    positions = np.argsort(order)[token_idx]
                    # Attach the block's token order to just one of its shard requests.
                    has_layout = np.arange(len(shards)) == assign_buckets(
                        rows[:1], len(shards)
                    )
                    layout_idx = pa.array(
                        np.zeros(len(shards), np.int64), mask=~has_layout
                    )
                    layout = rows, offsets, *compress(positions, offsets[[0, -1]])
                    yield (
                        shards * tasks_per_shard
                        + assign_buckets(rows[:1], tasks_per_shard),
                        np.full(len(shards), rows[0]),
                        arrays.to_list_array(tokens[order], shard_offsets),
                        *(pa.array([column]).take(layout_idx) for column in layout),
                    )

        def look_up_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            shard_tokens = ids = None
            for batch in filter(len, batches):
                if shard_tokens is None:
                    shard_tokens, ids = self._shard(
                        batch["task"][0].as_py() // tasks_per_shard
                    )
                tokens, offsets = arrays.from_list_array(batch["tokens"])
                idx = shard_tokens[:-1].searchsorted(tokens)
                token_ids = arrays.to_list_array(
                    np.where(shard_tokens[idx] == tokens, ids[idx], self.types + 1),
                    offsets,
                )
                yield batch["task"], batch["block"], token_ids, *batch.columns[3:]

        def reassemble_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for block in rebatch_by_key(batches, "block", 1):
                ids = arrays.from_list_array(block["tokens"])[0]
                offsets = arrays.from_list_array(block["offsets"])[0]
                positions = decompress(
                    block["places"].drop_null()[0].as_buffer(), int(offsets[-1])
                )
                rows = np.repeat(
                    arrays.from_list_array(block["rows"])[0], np.diff(offsets)
                )
                yield parcel(rows, ids[positions])

        schema = "task int, block long, tokens array<long>, rows array<long>, offsets array<long>, places binary"
        requests = map_batches(corpus.texts(), build_requests, schema).repartitionById(
            self.shards * tasks_per_shard, "task"
        )
        responses = map_batches(requests, look_up_ids, schema).repartition(
            num_tasks, "block"
        )
        encoded = map_batches(
            responses.sortWithinPartitions("block", "task"), reassemble_blocks, PARCELS
        )
        return materialize(encoded, "token-ids")

    def decode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        """Yield the row ids, flattened token ids and per-document offsets for each block of encoded documents."""
        for rows, ids in unpack(batches, _IDS_PER_BLOCK):
            offsets = arrays.run_offsets(rows)
            yield rows[offsets[:-1]], ids, offsets

    def _shard(self, shard: int) -> Records:
        """Load a shard's sorted token hashes and their ids. An empty shard has one entry, the out-of-vocabulary id."""
        tokens, _ = memory_map_arrays(f"{self.folder}/counts/{shard}")
        if not len(tokens):
            return np.zeros(1, np.int64), np.array([self.types + 1])
        return tokens, memory_map_arrays(f"{self.folder}/ids/{shard}")[0].astype(
            np.int64
        )

    def _number_tokens(self, spark: SparkSession) -> DataFrame:
        """Assign and write each shard's token ids. Tokens with equal counts are ordered by shard, then by hash."""

        def write_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for runs in rebatch_by_key(batches, "shard", 1):
                shard, run_counts, num_types, id_offsets = (
                    column.to_numpy() for column in runs.columns
                )
                start_ids = (
                    self.first_ids[
                        1 + np.searchsorted(-self.run_counts[1:], -run_counts)
                    ]
                    + id_offsets
                )
                _, counts = memory_map_arrays(f"{self.folder}/counts/{shard[0]}")
                ids = np.empty(len(counts), np.int64)
                ids[np.argsort(counts, kind="stable")] = arrays.concat_ranges(
                    start_ids, num_types
                )
                write_arrays(f"{self.folder}/ids/{shard[0]}", [_downcast(ids)])
                yield (shard[:1],)

        id_offset = F.sum("types").over(
            Window.partitionBy("count").orderBy("shard")
        ) - col("types")
        runs = spark.read.parquet(f"{self.folder}/frequencies").withColumn(
            "earlier", id_offset
        )
        by_shard = runs.repartitionById(self.shards, "shard").sortWithinPartitions(
            "shard", "count"
        )
        return map_batches(by_shard, write_ids, "shard int")


def _hash_tokens(texts: pa.Array) -> Records:
    """Return the distinct token hashes, each token's index into them, and each text's token offset."""
    words = Words.of(texts, lower=True)
    token_idx, distinct_words = words.numbered()
    data, bounds = arrays.from_binary_array(distinct_words)
    tokens = np.append(
        span_hashes(data, bounds[:-1], bounds[1:]).view(np.int64), _END_TOKEN
    )
    return tokens, *arrays.append_terminators(
        token_idx, words.offsets, len(distinct_words)
    )


def _count_tokens(corpus: Corpus, folder: str, num_shards: int) -> DataFrame:
    """Write each token's count, and return the number of distinct tokens (``types``) per ``shard`` and ``count``."""

    def count_and_partition(_rows: np.ndarray, texts: pa.Array) -> Records:
        tokens, token_idx, _ = _hash_tokens(texts)
        tokens, counts = arrays.sum_by_key(tokens, np.bincount(token_idx))
        return assign_buckets(tokens, num_shards), tokens, counts

    def write_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard, (tokens, counts) = TaskContext.get().partitionId(), unpack_and_sum(
            batches
        )
        write_arrays(f"{folder}/counts/{shard}", [tokens, _downcast(counts)])
        counts, num_types = np.unique(counts, return_counts=True)
        yield np.full(len(counts), shard), counts, num_types

    return map_batches(
        map_and_shuffle(corpus, count_and_partition, num_shards),
        write_counts,
        "shard int, count long, types long",
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
