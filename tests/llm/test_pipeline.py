"""Test the five pipeline stages on a synthetic corpus with one case per stage, and on edge-case and empty tables."""

import pytest

import corpus_pipeline
from shortlens.llm.queries import read
from shortlens.scratch import materialize
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    replace_words,
    collect_ordered_rows,
    prose,
    write_corpus,
)


def test_each_stage_removes_its_target_case_and_keeps_clean_documents(
    spark, tmp_path, tokenizer
):
    clean_texts = {doc_id: prose(doc_id, 200) for doc_id in range(20)}
    duplicate_passage = prose(50, 70)
    benchmark_text = prose(51, 12)
    dirty_texts = {
        30: "1234 5678",
        31: clean_texts[1].upper(),
        32: replace_words(clean_texts[2], 0, 2),
        33: f"{prose(33, 40)}({duplicate_passage})",
        34: f"[{duplicate_passage}]{prose(34, 40)}",
        35: duplicate_passage,
        36: f"{prose(36, 40)} {benchmark_text}",
    }
    docs = [
        (doc_id, text, "en", "web", len(text))
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    expected_texts = clean_texts | {33: f"{prose(33, 40)}()", 34: f"[]{prose(34, 40)}"}
    encoded = [
        (doc_id, text, tokenizer.encode_ordinary(text))
        for doc_id, text in expected_texts.items()
    ]
    assert_rows_equal(
        corpus_pipeline.run(
            spark,
            write_corpus(tmp_path, documents=docs, benchmark=[(1, benchmark_text)]),
        ),
        [
            (doc_id, text, "en", "web", len(text), ids, len(ids), True)
            for doc_id, text, ids in encoded
        ],
    )


def test_language_filter_keeps_mix_of_known_languages_without_a_majority(spark):
    langs = [*SYLLABLES] * 15
    monolingual_texts = [prose(seed, 80, lang) for seed, lang in enumerate(langs)]
    mixed_text = " ".join(prose(100, 40, lang) for lang in SYLLABLES)
    unidentified = ["ξ", "1234", "", None]
    docs_df = make_documents_df(
        spark,
        [*monolingual_texts, mixed_text, *unidentified],
        lang=langs + [None] * (1 + len(unidentified)),
    )
    filtered_df = corpus_pipeline.keep_identified_languages(spark, docs_df, "")
    assert collect_ordered_rows(filtered_df, "text") == [
        (text,) for text in [*monolingual_texts, mixed_text]
    ]


@pytest.mark.parametrize("known", [["en"], ["en", "ru"], ["en", "de"]])
def test_language_filter_drops_long_unknown_texts_even_with_few_known_languages(
    spark, known
):
    langs = known * 15
    clean_texts = [prose(seed, 80, lang) for seed, lang in enumerate(langs + known)]
    # The gibberish string is synthetic test data.
    unknown_texts = [
        prose(100, 500, lang) for lang in SYLLABLES if lang not in known
    ] + ["qxzj wvkq jjxp zzqv " * 100]
    docs_df = make_documents_df(
        spark,
        clean_texts + unknown_texts,
        lang=langs + [None] * (len(known) + len(unknown_texts)),
    )
    assert collect_ordered_rows(
        corpus_pipeline.keep_identified_languages(spark, docs_df, ""), "text"
    ) == [(text,) for text in clean_texts]


@pytest.mark.parametrize("name", ["awkward", "empty"])
def test_stages_preserve_input_columns(spark, corpus_folders, name):
    docs_df = input_df = read(spark, corpus_folders[name], "documents")
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, corpus_folders[name]), "stage")
    output_rows = docs_df.collect()
    assert len(output_rows) >= 45 * (name == "awkward")
    assert all(
        row.is_lossless and row.n_words == row.component_id == row["a.b"] == "theirs"
        for row in output_rows
    )
