"""Quality classifier: random-indexing word vectors, pooled per document and fed to a small calibrated neural network.

Random indexing (Kanerva et al., 2000) assigns each word a sparse random *index vector*. The word's *context vector* is
the sum of its neighbours' index vectors across the corpus, so it can be computed in one pass over any number of
documents. Words are hashed to a fixed number of slots, which bounds the size of the broadcast table. Each word has two
views: its spelling and its shape (``Word,`` becomes ``Aaaa,``), which is informative even for rare words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from shortlens.llm.blocks import (
    Columns,
    with_computed_columns,
    iter_block_slices,
    map_batches,
    sanitized_text,
)
from shortlens.llm.kernels import arrays
from shortlens.llm.kernels.descent import optimize_adam
from shortlens.llm.kernels.hashing import assign_buckets, mix64, span_hashes
from shortlens.llm.kernels.words import Words
from shortlens.llm.parcels import (
    PARCELS,
    shuffle_to_buckets,
    pack_by_bucket,
    unpack,
    unpack_and_sum,
)
from shortlens.session import shuffle_partitions

_SPELLING_SLOTS, _SHAPE_SLOTS = 1 << 14, 1 << 12
_NUM_SLOTS = _SPELLING_SLOTS + _SHAPE_SLOTS
_DIMENSIONS = 48
_NON_ZEROS = 4

# Per view: the mean vector, its norm and the rate of consecutive repeats. Plus one feature for the word count.
_NUM_FEATURES = 2 * (_DIMENSIONS + 2) + 1

_SHAPE_TABLE = np.arange(256, dtype=np.uint8)
_SHAPE_TABLE[ord("a") : ord("z") + 1] = _SHAPE_TABLE[0x80:] = ord("a")
_SHAPE_TABLE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE_TABLE[ord("0") : ord("9") + 1] = ord("0")

_HIDDEN_UNITS = 32
_BATCH_SIZE = 256
_CALIBRATION_FRACTION = 0.2
_PENALTIES = (1, 8, 40)
_TEMPERATURES = np.geomspace(0.25, 8, 61)


def _hash_word_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the spelling and shape slots of each word, and the word offsets of each text."""
    words = Words.of(texts)
    word_ids, vocabulary = words.numbered()
    data, offsets = arrays.from_binary_array(vocabulary)
    spelling_hashes = span_hashes(
        np.frombuffer(data.tobytes().lower(), np.uint8), offsets[:-1], offsets[1:]
    )
    # Truncate runs of the same shape character to length three.
    shape_idx = np.flatnonzero(
        arrays.places(
            arrays.run_offsets(arrays.segment_ids(offsets), _SHAPE_TABLE[data])
        )
        < 3
    )
    offsets = shape_idx.searchsorted(offsets)
    shape_hashes = span_hashes(_SHAPE_TABLE[data[shape_idx]], offsets[:-1], offsets[1:])
    slots = np.stack(
        [
            assign_buckets(spelling_hashes, _SPELLING_SLOTS),
            _SPELLING_SLOTS + assign_buckets(shape_hashes, _SHAPE_SLOTS),
        ]
    )
    return slots.take(word_ids, axis=1), words.offsets


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and signs of the non-zero entries in each slot's index vector."""
    seeds = np.arange(_NON_ZEROS * _NUM_SLOTS).reshape(_NON_ZEROS, _NUM_SLOTS)
    return assign_buckets(seeds, _DIMENSIONS), 2 * assign_buckets(mix64(seeds), 2) - 1


def build_word_vectors(docs: DataFrame) -> np.ndarray:
    """Return one column per slot: its index vector plus its context vector over all ``docs``, each L2-normalised."""
    num_buckets = min(shuffle_partitions(docs.sparkSession), _NUM_SLOTS)

    def sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        context_vectors = np.zeros(_NUM_SLOTS * _DIMENSIONS, np.int64)
        index_entries = list(zip(*_index_vectors()))
        for texts in (
            batch["text"][block]
            for batch in batches
            for block in iter_block_slices(batch["text"])
        ):
            views, offsets = _hash_word_slots(texts)
            right_idx = np.flatnonzero(arrays.places(offsets))
            for left, right in zip(views[:, right_idx - 1], views[:, right_idx]):
                for dimensions, signs in index_entries:
                    np.add.at(
                        context_vectors,
                        left * _DIMENSIONS + dimensions[right],
                        signs[right],
                    )
                    np.add.at(
                        context_vectors,
                        right * _DIMENSIONS + dimensions[left],
                        signs[left],
                    )
        flat_idx = np.flatnonzero(context_vectors)
        yield pack_by_bucket(
            flat_idx * num_buckets // len(context_vectors),
            flat_idx,
            context_vectors[flat_idx],
        )

    def merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        flat_idx, totals = unpack_and_sum(batches)
        yield pack_by_bucket(np.zeros_like(flat_idx), flat_idx, totals)

    partial_sums_df = map_batches(
        docs.select(sanitized_text().alias("text")), sum_context_vectors, PARCELS
    )
    context_vectors, index_vectors = np.zeros((2, _NUM_SLOTS, _DIMENSIONS))
    for flat_idx, totals in unpack(
        map_batches(
            shuffle_to_buckets(partial_sums_df, num_buckets),
            merge_partial_sums,
            PARCELS,
        )
        .toArrow()
        .to_batches()
    ):
        context_vectors.flat[flat_idx] = totals
    dimensions, signs = _index_vectors()
    np.add.at(index_vectors, (np.arange(_NUM_SLOTS), dimensions), signs)
    unit_vectors = (
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
        for vectors in (index_vectors, context_vectors)
    )
    return np.ascontiguousarray(sum(unit_vectors).T, np.float32)


def _pool_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return one feature row per text. A large mean-vector norm or repeat rate indicates low lexical diversity."""
    views, offsets = _hash_word_slots(texts)
    word_counts = np.diff(offsets)
    has_previous = arrays.places(offsets) > 0
    weights = 1 / np.maximum(word_counts, 1)
    means, summary_stats = [], [np.log1p(word_counts)]
    for slots in views:
        mean = [
            arrays.segment_sums(component.take(slots), offsets, np.float32) * weights
            for component in vectors
        ]
        repeat_rate = (
            arrays.segment_sums((slots == np.roll(slots, 1)) & has_previous, offsets)
            * weights
        )
        means += mean
        summary_stats += [np.linalg.norm(mean, axis=0), repeat_rate]
    return np.stack(means + summary_stats, axis=1, dtype=np.float32)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class _Network(NamedTuple):
    """A multilayer perceptron with one ReLU hidden layer and a single output."""

    hidden_weights: np.ndarray
    hidden_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_biases, 0)
        return hidden, hidden @ self.output_weights + self.output_bias

    @classmethod
    def fit(
        cls, inputs: np.ndarray, targets: np.ndarray, steps: int, penalty: float
    ) -> "_Network":
        """Train a network by minimising the total cross-entropy with an L2 penalty."""
        rng = np.random.default_rng(0)
        initial_weights = rng.normal(
            0, _NUM_FEATURES**-0.5, (_NUM_FEATURES, _HIDDEN_UNITS)
        )
        network = cls(
            initial_weights,
            np.zeros(_HIDDEN_UNITS),
            np.zeros(_HIDDEN_UNITS),
            np.zeros(1),
        )

        def compute_gradients() -> Columns:
            batch_idx = rng.integers(len(inputs), size=_BATCH_SIZE)
            hidden, logits = network.forward(inputs[batch_idx])
            errors = (_sigmoid(logits) - targets[batch_idx]) / _BATCH_SIZE
            hidden_errors = np.outer(errors, network.output_weights) * (hidden > 0)
            return (
                inputs[batch_idx].T @ hidden_errors
                + penalty * network.hidden_weights / len(inputs),
                hidden_errors.sum(axis=0),
                errors @ hidden + penalty * network.output_weights / len(inputs),
                errors.sum(keepdims=True),
            )

        optimize_adam(
            network, compute_gradients, steps if len(inputs) else 0, rate=0.01
        )
        return network


@dataclass(frozen=True)
class QualityClassifier:
    """Predicts the probability that a text would be labelled as high quality."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    network: _Network
    temperature: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        steps: int = 1500,
    ) -> "QualityClassifier":
        """Learn word vectors from all ``docs``, and train the network on at most ``max_examples`` labelled documents.

        ``labels`` has the columns ``doc_id`` and ``quality`` (1 for good, 0 for bad). Rows with other values are
        ignored, and multiple labels for a document are averaged. 20% of the examples are held out to select the L2
        penalty and the temperature that calibrates the probabilities. With no examples, all scores are 0.5.
        """
        vectors = build_word_vectors(docs)
        inputs, targets = _collect_examples(docs, labels, vectors, max_examples)
        mean = inputs.sum(axis=0) / max(len(inputs), 1)
        variance = ((inputs - mean) ** 2).sum(axis=0) / max(len(inputs), 1)
        # Use one scale for all mean-vector components to avoid amplifying those that are only noise.
        variance[: 2 * _DIMENSIONS] = variance[: 2 * _DIMENSIONS].max()
        scale = np.sqrt(variance) + 1e-3
        inputs = (inputs - mean) / scale

        holdout_size = int(len(inputs) * _CALIBRATION_FRACTION)
        networks = [
            _Network.fit(inputs[holdout_size:], targets[holdout_size:], steps, penalty)
            for penalty in _PENALTIES
        ]
        logits = np.array(
            [
                network.forward(inputs[:holdout_size])[1] / _TEMPERATURES[:, None]
                for network in networks
            ]
        )
        losses = (np.logaddexp(0, logits) - logits * targets[:holdout_size]).sum(
            axis=2
        ) + np.log(_TEMPERATURES) ** 2
        network_idx, temperature_idx = np.unravel_index(losses.argmin(), losses.shape)
        return cls(
            vectors,
            mean,
            scale,
            networks[network_idx],
            float(_TEMPERATURES[temperature_idx]),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``quality_score`` in [0, 1], based only on ``text``. Null or empty text is scored as having no words."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return with_computed_columns(
            docs,
            lambda texts: [broadcast_model.value._probabilities(texts)],
            "quality_score double",
        )

    def _probabilities(self, texts: pa.Array) -> np.ndarray:
        _, logits = self.network.forward(
            (_pool_features(texts, self.vectors) - self.centre) / self.scale
        )
        return _sigmoid(logits / self.temperature).round(9)


def _collect_examples(
    docs: DataFrame, labels: DataFrame, vectors: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the features and labels of at most ``limit`` documents, ordered by the hash of ``doc_id``."""
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)

    def extract_features(texts: pa.Array) -> Columns:
        return [
            arrays.to_list_array(
                _pool_features(texts, broadcast_vectors.value).ravel(),
                np.arange(len(texts) + 1) * _NUM_FEATURES,
            )
        ]

    sampled_labels_df = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
    )
    labelled_df = docs.select("doc_id", "text").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    features_df = with_computed_columns(
        labelled_df, extract_features, "features array<float>"
    ).drop("text")
    examples = (
        features_df.orderBy(xxhash64("doc_id"), "features").limit(limit).toArrow()
    )
    inputs = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    return inputs.astype(float), examples["quality"].to_numpy()
