"""Test the array kernels against plain Python references on many small generated inputs."""

import bisect
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shortlens.llm.capture_index import merge_by_loser_tree
from shortlens.llm.kernels import arrays, prefix_free
from shortlens.llm.kernels.crf import UNLABELLED, SequenceBatch, Crf
from shortlens.llm.kernels.elias_fano import EliasFano, Trie
from shortlens.llm.kernels.fm_index import FmIndex
from shortlens.llm.kernels.suffixes import suffix_array
from shortlens.llm.kernels.words import Words
from shortlens.llm.parcels import pack_by_bucket, unpack
from tests.llm import brute_force

DETERMINISTIC_SETTINGS = settings(
    deadline=None, derandomize=True, database=None, max_examples=150
)
SEQUENCES = st.lists(st.lists(st.integers(1, 3), max_size=40), min_size=1, max_size=5)
LONGS = st.integers(-(2**63), 2**63 - 1)


def make_ragged_array(sequences):
    return arrays.from_list_array(pa.array(sequences, pa.list_(pa.int64())))


@DETERMINISTIC_SETTINGS
@given(st.lists(st.text("aAbé漢 \t\n\x1c\x00", max_size=30), min_size=1, max_size=5))
def test_tokenization_matches_brute_force_and_equal_words_share_id_and_hash(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:], lower=True)
    word_ids, vocabulary = words.numbered()
    actual = arrays.to_list_array(vocabulary.take(word_ids), words.offsets).to_pylist()
    assert actual == [brute_force.words(brute_force.lower(text)) for text in texts]
    assert (
        len(set(zip(word_ids, words.hashes())))
        == len(set(words.hashes()))
        == len(vocabulary)
    )


@DETERMINISTIC_SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), LONGS, LONGS), max_size=30))
def test_pack_and_unpack_round_trip_records_by_bucket(records):
    packed = pack_by_bucket(*np.array(records, np.int64).reshape(-1, 3).T)
    unpacked = unpack(
        [pa.record_batch(list(packed), ["bucket", "records", "columns"])], at_a_time=1
    )
    actual = [
        (bucket, *record)
        for bucket, columns in zip(packed[0], unpacked)
        for record in zip(*columns)
    ]
    assert actual == sorted(records, key=lambda record: record[0])


@DETERMINISTIC_SETTINGS
@given(SEQUENCES)
def test_suffix_array_order_respects_sequence_boundaries(sequences):
    suffixes = [
        sequence[i:] for sequence in sequences for i in range(len(sequence) + 1)
    ]
    actual = suffix_array(*arrays.append_terminators(*make_ragged_array(sequences)))
    assert actual.tolist() == sorted(range(len(suffixes)), key=suffixes.__getitem__)


@DETERMINISTIC_SETTINGS
@given(
    SEQUENCES,
    st.lists(st.lists(st.integers(0, 3), min_size=1, max_size=4), max_size=9),
    st.integers(1, 9),
)
def test_fm_index_locates_every_occurrence(sequences, patterns, sample_rate):
    sequences = [*sequences, [3]]
    index, (symbols, offsets) = FmIndex(
        *make_ragged_array(sequences), sample_rate
    ), make_ragged_array(patterns)
    for pattern, row, count in zip(
        patterns, *index.search(symbols, offsets[:-1], offsets[1:]), strict=True
    ):
        positions = [
            (i, start)
            for i, sequence in enumerate(sequences)
            for start in range(len(sequence))
        ]
        expected = [
            (i, start)
            for i, start in positions
            if sequences[i][start : start + len(pattern)] == pattern
        ]
        assert sorted(zip(*index.locate(np.arange(row, row + count)))) == expected


@pytest.mark.parametrize("seed", range(20))
def test_prefix_free_parsing_sorts_all_suffixes(seed):
    rng = random.Random(seed)
    passages = [
        bytes(rng.choices(b"ab\x00\xff", k=rng.randrange(150))) for _ in range(3)
    ] + [b"a" * 70, b"ab" * 40]
    texts = [
        b"".join(rng.choices(passages, k=rng.randrange(6)))[rng.randrange(9) :]
        for _ in range(8)
    ]
    data, offsets = arrays.from_binary_array(pa.array(texts))
    suffixes = [text[i:] for text in texts for i in range(len(text))]
    assert [
        suffixes[i]
        for i in prefix_free.sort_by_suffix(data, offsets, np.arange(len(data)))
    ] == sorted(suffixes)


@DETERMINISTIC_SETTINGS
@given(
    st.lists(
        st.integers(0, 300) | st.integers(0, 2**36), min_size=1, max_size=200
    ).map(sorted)
)
def test_elias_fano_returns_values_and_successors(values):
    sequence = EliasFano.of(np.array(values))
    targets = [0, 2**40, *values, *(value + 1 for value in values)]
    indices, is_equal = sequence.successor(np.array(targets))
    assert sequence.get(np.arange(len(values))).tolist() == values
    assert indices.tolist() == [
        bisect.bisect_left(values, target) for target in targets
    ]
    assert is_equal.tolist() == [target in values for target in targets]


def test_trie_is_compact_and_matches_only_stored_trigrams():
    rng = np.random.default_rng(0)
    bits = 21

    def to_columns(trigrams):
        return [trigrams >> shift & (1 << bits) - 1 for shift in (2 * bits, bits, 0)]

    symbols = np.append(rng.integers((1 << bits) - 1, size=148), [0, (1 << bits) - 1])
    stored, lookups = np.sort(
        rng.choice(symbols, (2, 30_000, 3)) @ (1 << bits * np.arange(3))
    )
    stored, contexts = np.unique(stored), np.unique(stored >> bits)
    probabilities, backoffs = (
        dict(zip(keys, rng.uniform(1e-6, 1, len(keys)))) for keys in (stored, contexts)
    )
    trie = Trie.of(
        to_columns(stored),
        np.array([*probabilities.values()]),
        np.array([*backoffs.values()]),
    )
    lookups = np.append(lookups, stored)
    actual = Trie.from_arrays(iter(trie.arrays())).look_up(to_columns(lookups))
    np.testing.assert_allclose(
        actual[0], [probabilities.get(key, 0) for key in lookups], rtol=0.045
    )
    np.testing.assert_allclose(
        actual[1], [backoffs.get(key >> bits, 1) for key in lookups], rtol=0.045
    )
    assert sum(array.nbytes for array in trie.arrays()) < 6.5 * len(stored)


def test_supports_trigrams_wider_than_64_bits():
    symbols = [0, 1, 2**21, 2**21 + 1, 2**36]
    trigrams = np.array(list(itertools.product(symbols, repeat=3)))
    shuffled = np.random.default_rng(0).permutation(np.repeat(trigrams, 2, axis=0))
    order, offsets = arrays.argsort_groups(*shuffled.T)
    np.testing.assert_array_equal(shuffled[order[offsets[:-1]]], trigrams)
    trie = Trie.of(trigrams[::2].T, np.full(63, 0.5), np.full(25, 0.25))
    assert trie.look_up(trigrams.T)[0].tolist() == [0.5, 0] * 62 + [0.5]


def test_forward_backward_and_viterbi_match_brute_force():
    rng = np.random.default_rng(0)
    crf = Crf(rng.normal(size=(3, 4)), rng.normal(size=(3, 3)))
    offsets = arrays.lengths_to_offsets(np.array([2, 0, 5, 1, 4]))
    batch = SequenceBatch(offsets, rng.integers(4, size=12), np.arange(4), np.arange(4))
    marginals, best_labels = [], []
    for start, end in itertools.pairwise(offsets):
        paths = np.array(list(itertools.product(range(3), repeat=end - start)), int)
        scores = crf.weights[paths, batch.kinds[start:end]].sum(1)
        potentials = np.exp(
            scores + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        marginals += [
            np.bincount(labels, potentials) / potentials.sum() for labels in paths.T
        ]
        best_labels += paths[potentials.argmax()].tolist()
    np.testing.assert_allclose(crf.marginals(batch), marginals, atol=1e-5)
    assert crf.viterbi(batch).tolist() == best_labels


def test_crf_learns_to_propagate_labels_across_uninformative_tokens():
    token_types = np.array([[0, 2, 2, 2, 0], [1, 2, 2, 2, 1]] * 50)
    labels = np.array([[0, 0, UNLABELLED, 0, 0], [1, 1, UNLABELLED, 1, 1]] * 50)
    batch = SequenceBatch(
        np.arange(0, 501, 5), token_types.ravel(), np.arange(3), np.arange(3)
    )
    assert (
        Crf.fit(batch, labels.ravel(), 2, 3, passes=30).viterbi(batch)[:10].tolist()
        == [0] * 5 + [1] * 5
    )


@DETERMINISTIC_SETTINGS
@given(
    st.lists(st.lists(st.text("ab", max_size=3), max_size=6).map(sorted), max_size=12)
)
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_by_loser_tree([iter(run) for run in runs])) == sorted(
        itertools.chain(*runs)
    )
