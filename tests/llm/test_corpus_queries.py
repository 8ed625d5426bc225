"""Test each corpus query against a brute-force reference on the sample, edge-case and empty corpora."""

import base64
import hashlib
import zlib
from collections import Counter, defaultdict

import pytest
import regex

from shortlens.llm import queries
from tests.helpers import assert_rows_equal, rows
from tests.llm import brute_force
from tests.llm.corpora import read_rows


def sha256(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def in_fold(doc_id: int | None, num_folds: int, fold: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == fold


@pytest.fixture
def docs(folder: str) -> list[tuple]:
    """Return (doc_id, text) pairs sorted by ID, nulls last."""
    return sorted(
        read_rows(folder, "documents", "doc_id", "text"),
        key=lambda doc: (doc[0] is None, doc[0] or 0),
    )


def test_token_ids_match_tiktoken_and_decode_to_original_text(
    spark, folder, docs, tokenizer
):
    encoded = [
        (doc_id, text or "", tokenizer.encode_ordinary(text or ""))
        for doc_id, text in docs
    ]
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, folder), expected)


def test_url_verdicts_use_rules_then_fall_back_to_score(spark, folder):
    actual = rows(queries.url_verdicts(spark, folder))
    pages = read_rows(folder, "pages", "page_id", "url")
    expected = [
        (page_id, *brute_force.match_url_rule(url, queries.URL_RULES))
        for page_id, url in pages
    ]
    assert_rows_equal([(*row[:4], row[3] and row[4]) for row in actual], expected)
    assert all(
        row[4] == ("block" if row[5] > 0.5 else "allow")
        for row in actual
        if row[3] is None
    )


def test_every_document_gets_a_quality_score(spark, folder, docs):
    actual = rows(queries.quality_scores(spark, folder))
    assert_rows_equal(
        [row[:2] for row in actual],
        [(doc_id, in_fold(doc_id, 5, 0)) for doc_id, _ in docs],
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in actual
    )


def test_near_duplicate_groups_match_brute_force(spark, folder, docs):
    clusters = brute_force.jaccard_clusters([text for _, text in docs])
    expected = [
        (doc_id, num_shingles, docs[root][0])
        for (doc_id, _), (num_shingles, root) in zip(docs, clusters)
    ]
    assert_rows_equal(queries.near_duplicate_groups(spark, folder), expected)


def test_repeated_passages_match_brute_force(spark, folder, docs):
    expected = []
    for (doc_id, text), spans in zip(
        docs, brute_force.repeat_spans([text for _, text in docs])
    ):
        num_bytes = len((text or "").encode())
        deduplicated = brute_force.remove_spans(text, spans)
        expected.append(
            (
                doc_id,
                num_bytes,
                num_bytes - len(deduplicated),
                len(spans),
                sha256(deduplicated),
            )
        )
    assert_rows_equal(queries.repeated_passages(spark, folder), expected)


def test_warc_round_trip_preserves_every_page(spark, folder):
    pages = [
        (page_id, (html or "").encode())
        for page_id, html in read_rows(folder, "pages", "page_id", "html")
    ]
    page_ids_by_payload = defaultdict(set)
    for page_id, payload in pages:
        page_ids_by_payload[payload].add(page_id)
    expected = []
    for page_id, payload in pages:
        max_page_id = max(page_ids_by_payload[payload] - {None}, default=None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        warc_fields = (
            ("response", None) if page_id == max_page_id else ("revisit", max_page_id)
        )
        expected.append((page_id, len(payload), digest, *warc_fields))
    actual = rows(queries.warc_round_trip(spark, folder).orderBy("position"))
    assert_rows_equal([row[:5] for row in actual], expected)
    assert [row[5:] for row in actual] == list(
        zip(sorted(row[5] for row in actual), range(1, len(pages) + 1))
    )


def test_predicts_known_language_for_every_text_with_letters(spark, folder, docs):
    actual = rows(queries.document_languages(spark, folder))
    known_langs = {lang for (lang,) in read_rows(folder, "documents", "lang")}
    expected = [
        (doc_id, in_fold(doc_id, 4, 2), not regex.search(r"\p{L}", text or ""))
        for doc_id, text in docs
    ]
    assert_rows_equal(
        [(doc_id, held_out, lang == "und") for doc_id, held_out, lang, _ in actual],
        expected,
    )
    assert all(
        lang in known_langs | {"und"} and 0 <= score <= 1
        for _, _, lang, score in actual
    )


def test_base_scores_use_training_set_unigram_counts(spark, folder, docs):
    train_texts = [text for doc_id, text in docs if not in_fold(doc_id, 10, 0)]
    num_train_tokens = sum(len(brute_force.tokens(text)) for text in train_texts)
    scores = brute_force.unigram_scores(train_texts, [text for _, text in docs])
    expected = [
        (doc_id, in_fold(doc_id, 10, 0), num_tokens, num_known, num_train_tokens, score)
        for (doc_id, _), (num_tokens, num_known, score) in zip(docs, scores)
    ]
    actual = rows(queries.language_model_scores(spark, folder))
    assert_rows_equal([row[:6] for row in actual], expected)
    assert all(row[6] < 0 for row in actual)


def test_contamination_matches_brute_force(spark, folder, docs):
    items = read_rows(folder, "benchmark", "item_id", "text")
    expected = [
        (doc_id, words, hits, len(ids), sha256(",".join(ids)), hits > 0)
        for (doc_id, _), (words, hits, ids) in zip(
            docs, brute_force.contamination([text for _, text in docs], items)
        )
    ]
    assert_rows_equal(queries.benchmark_contamination(spark, folder), expected)


def test_quality_metrics_match_brute_force_and_base_rule_failures_are_rejected(
    spark, folder, docs
):
    actual = rows(queries.quality_rule_verdicts(spark, folder))
    assert_rows_equal(
        [row[:7] for row in actual],
        [(doc_id, *brute_force.text_quality_metrics(text)) for doc_id, text in docs],
    )
    assert all(
        kept == (not base_failed and fraction >= 0.5)
        for *_, base_failed, kept, fraction in actual
    )


def test_models_are_accurate_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = dict(read_rows(folder, "labels", "doc_id", "quality"))
    languages = dict(read_rows(folder, "documents", "doc_id", "lang"))

    lang_predictions = rows(
        queries.document_languages(spark, folder).filter("held_out")
    )
    assert sum(
        lang == languages[doc_id] for doc_id, _, lang, _ in lang_predictions
    ) > 0.99 * len(lang_predictions)

    scored_docs = [
        row
        for row in rows(queries.quality_scores(spark, folder).filter("held_out"))
        if row[0] in labels
    ]
    assert sum(
        predicted == labels[doc_id] for doc_id, _, _, predicted in scored_docs
    ) > 0.98 * len(scored_docs)
    assert sum(
        (score - labels[doc_id]) ** 2 for doc_id, _, score, _ in scored_docs
    ) < 0.02 * len(scored_docs)

    verdicts = rows(
        queries.quality_rule_verdicts(spark, folder)
        .filter("NOT base_failed")
        .select("doc_id", "kept")
    )
    confusion_matrix = Counter(
        (labels[doc_id], kept) for doc_id, kept in verdicts if doc_id in labels
    )
    assert confusion_matrix[1, False] < 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]
