"""Tests for compact, lossless storage of language models and their intermediate data. All texts are synthetic."""

import json
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shortlens.llm import parcels
from shortlens.llm.kernels import arrays
from shortlens.llm.kernels.elias_fano import (
    DecodedSequence,
    EliasFano,
    Trie,
    dequantise,
)
from shortlens.llm.language_model import LanguageModel
from shortlens.llm.vocabulary import Vocabulary
from tests.llm.corpora import make_documents_df


def test_saved_model_uses_under_six_bytes_per_token(spark, tmp_path):
    docs = np.random.default_rng(0).integers(1000, size=(300, 1000))
    texts = [" ".join(f"w{word_id}" for word_id in doc) for doc in docs]
    model = LanguageModel.train(make_documents_df(spark, texts), f"{tmp_path}/model")
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*") if path.is_file())
        < 6 * model.tokens
    )


def test_load_rejects_incompatible_model_format(spark, tmp_path):
    metadata = {
        "folder": "",
        "shards": 1,
        "tokens": 1,
        "types": 1,
        "texts": 1,
        "discount": 0.9,
        "prior": 10.0,
    }
    (tmp_path / "model.json").write_text(json.dumps(metadata))
    with pytest.raises(ValueError, match="train it again"):
        LanguageModel.load(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("queries", "form"), [(1, EliasFano), (10_000, DecodedSequence)]
)
def test_encoded_and_decoded_tries_return_exact_bigram_and_trigram_weights(
    queries, form
):
    rng = np.random.default_rng(0)
    trigrams = np.unique(rng.integers(60, size=(3000, 3)) ** 5, axis=0)
    lookups = np.concatenate([trigrams, rng.integers(70, size=(3000, 3)) ** 5])
    prefixes = [np.unique(trigrams[:, :length], axis=0) for length in (3, 2, 2, 1)]
    weights = [dequantise(rng.integers(-40, 300, len(keys))) for keys in prefixes]
    trie = Trie.from_arrays(iter(Trie.of(trigrams.T, *weights).arrays())).for_queries(
        queries
    )
    assert isinstance(trie.levels[-1].labels, form)
    for actual, keys, values, default in zip(
        trie.look_up(lookups.T), prefixes, weights, (0, 1, 0, 1), strict=True
    ):
        expected = dict(zip(map(tuple, keys), values))
        assert actual.tolist() == [
            expected.get(tuple(key), default) for key in lookups[:, : keys.shape[1]]
        ]


@pytest.mark.parametrize("bits", [0, 1, 8, 9, 33, 64])
@pytest.mark.parametrize("repeats", [1, 50])
def test_compression_round_trips_integers_of_any_bit_width(bits, repeats):
    values = (
        np.random.default_rng(bits)
        .integers(1 << bits, size=200, dtype=np.uint64)
        .view(np.int64)
        .repeat(repeats)
    )
    offsets = np.array([0, 1, 70, len(values)])
    sequences = map(
        parcels.decompress,
        map(pa.py_buffer, parcels.compress(values, offsets)),
        np.diff(offsets).tolist(),
    )
    assert np.concatenate([*sequences]).tolist() == values.tolist()


@pytest.mark.parametrize("count", [0, 1, 255, 256, 3000])
@pytest.mark.parametrize(
    "symbols", [[0], [0, 1, 2**26 - 1], [0, 7, 2**40, 2**63 - 1, -(2**63), -1]]
)
def test_sorts_and_groups_rows_of_any_bit_width(count, symbols):
    table = np.random.default_rng(0).choice(symbols, (count, 3))
    order, offsets = arrays.argsort_groups(*table.T)
    expected = sorted(map(tuple, table.view(np.uint64).tolist()))
    assert list(map(tuple, table.view(np.uint64)[order].tolist())) == expected
    assert np.diff(offsets).tolist() == list(Counter(expected).values())


def test_vocabulary_returns_counts_for_frequent_rare_and_unknown_tokens():
    num_types = np.array([1, 3, 65_532, 1, 200_000])
    counts = np.array([12, 900, 5, 4, 1, 0])
    vocabulary = Vocabulary("", 1, arrays.lengths_to_offsets(num_types), counts)
    np.testing.assert_array_equal(
        vocabulary.counts(np.arange(vocabulary.types + 2)),
        counts.repeat([*num_types, 1]),
    )
