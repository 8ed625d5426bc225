"""Test tokenization, language identification, quality scoring and language-model scoring on synthetic text."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from shortlens.llm import bpe
from shortlens.llm.kernels.words import Words
from shortlens.llm.language_id import LanguageIdentifier
from shortlens.llm.language_model import LanguageModel
from shortlens.llm.quality_classifier import QualityClassifier, build_word_vectors
from shortlens.llm.quality_rules import BOILERPLATE, CONTENT, LineLabeller
from shortlens.llm.queries import load_multilingual_vocabulary
from shortlens.llm.spans import remove_spans
from tests.helpers import get_physical_plan, rows
from tests.llm import brute_force
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    collect_ordered_rows,
    prose,
    collect_ordered_spans,
)
from tests.test_lost_tasks import shuffle_and_fail_once


@pytest.mark.parametrize("seed", range(3))
def test_bpe_merges_match_tiktoken_with_out_of_order_ranks(spark, seed):
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab ", [5, 2, 1], k=rng.randint(2, 6))) for _ in range(150)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *merged_tokens]
        )
    }
    texts = [
        "".join(rng.choices("ab ", [15, 5, 1], k=rng.randrange(200)))
        for _ in range(300)
    ] + ["a" * 999]
    reference = tiktoken.Encoding(
        "made-up", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded_df = bpe.encode(
        make_documents_df(spark, texts), bpe.Vocabulary.of(ranks), shard_bytes=2000
    )
    assert collect_ordered_rows(encoded_df, "token_ids") == [
        (reference.encode_ordinary(text),) for text in texts
    ]


def test_unicode_splitting_and_encoding_match_tiktoken(spark, tokenizer):
    code_points = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    texts = [
        "".join(f"{chr(code)}'s 1{chr(code)} " for code in batch)
        for batch in itertools.batched(code_points, 512)
    ]
    actual = collect_ordered_rows(
        bpe.encode(make_documents_df(spark, texts), load_multilingual_vocabulary()),
        "token_ids",
    )
    assert [
        hex(ord(text[0]))
        for text, (ids,) in zip(texts, actual)
        if ids != tokenizer.encode_ordinary(text)
    ] == []


def test_invalid_token_ids_decode_to_null(spark):
    vocabulary = bpe.Vocabulary.of(
        {bytes([byte]): byte for byte in range(256)} | {b"ab": 300}
    )
    token_id_lists = [[300, 99], [], None, [97, None], [-1], [299], [301]]
    encoded_df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "doc_id long, token_ids array<int>"
    )
    assert collect_ordered_rows(bpe.decode(encoded_df, vocabulary), "decoded") == [
        (b"abc",),
        (b"",),
        *[(None,)] * 5,
    ]


def test_detects_language_switches_without_a_shuffle(spark):
    langs = [*SYLLABLES] * 30
    identifier = LanguageIdentifier.fit(
        make_documents_df(spark, map(prose, range(90), [100] * 90, langs), lang=langs)
    )
    parts = [prose(100, 30, "de"), prose(101, 60), prose(102, 10, "ru")]
    predictions_df = identifier.identify(
        make_documents_df(
            spark, [" ".join(parts), prose(103, 4, "ru").upper(), "12 … €", None]
        )
    )
    assert "Exchange" not in get_physical_plan(predictions_df)
    expected = [
        ("en", pytest.approx(0.6, abs=0.03)),
        ("ru", pytest.approx(1, abs=0.03)),
        ("und", 0),
        ("und", 0),
    ]
    assert collect_ordered_rows(predictions_df, "lang_pred", "lang_score") == expected
    _, end_offsets, labels = zip(
        *collect_ordered_spans(predictions_df, "lang_spans")[0]
    )
    assert labels == ("de", "en", "ru")
    assert end_offsets == pytest.approx(
        np.cumsum([len(part.encode()) + 1 for part in parts]) - 1, abs=10
    )


def test_language_is_undetermined_without_labelled_training_text(spark):
    docs_df = make_documents_df(spark, ["some words", None], lang=[None, "en"])
    assert (
        collect_ordered_rows(
            LanguageIdentifier.fit(docs_df).identify(docs_df), "lang_pred", "lang_score"
        )
        == [("und", 0)] * 2
    )


def test_word_vectors_are_independent_of_partitioning_and_task_retries(spark):
    docs_df = make_documents_df(spark, [prose(seed, 50) for seed in range(40)])
    np.testing.assert_array_equal(
        build_word_vectors(docs_df.coalesce(1)),
        build_word_vectors(shuffle_and_fail_once(docs_df.repartition(5))),
    )


def test_quality_scores_are_calibrated_with_noisy_labels(spark):
    rng = random.Random(0)
    texts = [
        prose(seed, 40) if seed % 2 else prose(seed, 40).replace(" ", " | ")
        for seed in range(4000)
    ]
    labels = [
        (doc_id, int(rng.random() < (0.8 if doc_id % 2 else 0.1)))
        for doc_id in range(3000)
    ]
    docs_df = make_documents_df(spark, texts)
    classifier = QualityClassifier.fit(
        docs_df, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    scores = np.array(
        collect_ordered_rows(classifier.score(docs_df), "quality_score")[3000:]
    ).reshape(-1, 2)
    assert scores.mean(axis=0) == pytest.approx([0.1, 0.8], abs=0.07)


def test_line_labeller_learns_boilerplate_and_rejects_documents_by_boilerplate_ratio(
    spark,
):
    menu = "Home News Contact"

    def label_lines(lines):
        return [BOILERPLATE if line == menu else CONTENT for line in lines]

    labeller = LineLabeller.fit(
        make_documents_df(spark, [f"{menu}\n{prose(seed, 60)}" for seed in range(50)]),
        label_lines,
    )
    article = prose(99, 80, "de")
    classified_df = labeller.judge(
        make_documents_df(
            spark, [f"{menu}\n\n{article}\n{menu}", f"{menu}\nTh er.", None]
        ),
        min_words=1,
    )
    actual = collect_ordered_rows(
        remove_spans(classified_df, "boilerplate_spans"), "kept", "kept_text"
    )
    assert actual == [(True, f"\n\n{article}\n"), (False, "\nTh er."), (False, "")]


def markov_text(seed, num_words):
    """Generate text from a second-order Markov chain: each word depends on the previous two plus random noise."""
    rng, word_ids = random.Random(seed), [0, 0]
    for _ in range(num_words):
        word_ids.append((3 * word_ids[-1] + word_ids[-2] + rng.randrange(2)) % 23)
    return " ".join(f"w{word_id}" for word_id in word_ids)


def test_scores_match_reference_kneser_ney_and_beat_unigram_baseline_on_unseen_text(
    spark, tmp_path
):
    train_texts = [markov_text(seed, 300) for seed in range(40)] + [None]
    texts = [markov_text(seed, 300) for seed in range(100, 105)] + [
        "w1 unknown w2 w2 w9 " * 9,
        "",
    ]
    LanguageModel.train(
        shuffle_and_fail_once(make_documents_df(spark, train_texts)),
        f"{tmp_path}/a model",
        discount=0.75,
        prior=1,
    )
    model = LanguageModel.load(spark, f"{tmp_path}/a model")
    scores, unigram_scores = np.array(
        collect_ordered_rows(
            model.score(make_documents_df(spark, texts)), "score", "base_score"
        )
    ).T
    errors = scores - brute_force.kneser_ney_scores(train_texts, texts, 0.75, 1)
    assert all(
        abs(error) < 0.02 + 0.01 * len(text.split())
        for error, text in zip(errors, texts)
    )
    assert all(scores[:5] > 0.4 * unigram_scores[:5])
    with pytest.raises(FileExistsError):
        LanguageModel.train(make_documents_df(spark, []), model.folder)


def test_probabilities_sum_to_one_when_context_word_is_half_of_the_corpus(
    spark, tmp_path
):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(40)]
    train_texts = [
        " the ".join([boundary, *rng.choices(words, k=500), boundary]) + " the"
        for boundary in words * 8
    ]
    model = LanguageModel.train(
        make_documents_df(spark, train_texts), f"{tmp_path}/model"
    )
    assert (
        max(tokens for _, tokens in rows(spark.read.parquet(f"{model.folder}/loads")))
        < 0.45 * model.tokens
    )
    # "<word> the" almost always follows the prefix, so the extended texts' probabilities sum to about the prefix's.
    scores = collect_ordered_rows(
        model.score(
            make_documents_df(
                spark, ["w1 the", *(f"w1 the {word} the" for word in words)]
            )
        ),
        "score",
    )
    prefix_prob, *extended_probs = 10 ** np.ravel(scores)
    assert sum(extended_probs) == pytest.approx(prefix_prob, rel=0.1)


def test_frequent_word_bigrams_are_counted_across_all_preceding_words(spark, tmp_path):
    train_texts = [f"a{i} the b{i} " * 3500 for i in range(40)]
    texts = [
        f"a{i} the b{(i + offset) % 40}" for i in range(40) for offset in (0, 1, 7)
    ] + ["the new", ""]
    model = LanguageModel.train(
        make_documents_df(spark, train_texts),
        f"{tmp_path}/model",
        discount=0.25,
        prior=1,
    )
    scores = np.ravel(
        collect_ordered_rows(model.score(make_documents_df(spark, texts)), "score")
    )
    assert scores == pytest.approx(
        brute_force.kneser_ney_scores(train_texts, texts, 0.25, 1), abs=0.1
    )


def test_words_with_colliding_low_hash_bits_do_not_share_ngrams(spark, tmp_path):
    words = np.array([f"w{i}" for i in range(10_000)])
    low_bits = Words.of(pa.array(words)).hashes() % (1 << 21)
    values, counts = np.unique(low_bits, return_counts=True)
    (seen, unseen), (word_a, word_b) = (
        words[low_bits == value] for value in values[counts == 2][:2]
    )
    train_texts = [f"a b {seen} c", f"d e {word_a} f", f"g h {word_b} i"] * 50 + [
        " ".join(f"x{word}" for word in words)
    ]
    texts = [f"a b {seen} c", f"a b {unseen} c", f"d e {word_a} f", f"d e {word_b} f"]
    model = LanguageModel.train(
        make_documents_df(spark, train_texts), f"{tmp_path}/model"
    )
    scores = np.ravel(
        collect_ordered_rows(model.score(make_documents_df(spark, texts)), "score")
    )
    assert scores == pytest.approx(
        brute_force.kneser_ney_scores(train_texts, texts, 0.9, 10), abs=0.1
    )
