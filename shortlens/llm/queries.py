"""Queries that run each corpus operator on a full table and return a compact result that is easy to audit.

The data directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark`` (item_id,
text) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``. A query only requires the tables it reads.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from shortlens.llm import bpe, warc
from shortlens.llm.capture_index import build_capture_index
from shortlens.llm.decontamination import find_contamination
from shortlens.llm.jaccard import find_near_duplicates
from shortlens.llm.language_id import LanguageIdentifier
from shortlens.llm.language_model import LanguageModel
from shortlens.llm.quality_classifier import QualityClassifier
from shortlens.llm.quality_rules import LineLabeller
from shortlens.llm.repeats import find_repeats
from shortlens.llm.spans import remove_spans
from shortlens.llm.url_filter import ALLOW, BLOCK, UrlRule, UrlFilter, label_by_rules
from shortlens.scratch import scratch_folder
from shortlens.sources.tables import table_path

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

MIN_QUALITY_SCORE = 0.3


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual byte-level BPE vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.read(
        Path(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"
        )
    )


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether a document is in the holdout fold. Documents with a null id are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _digest(items: Column) -> Column:
    return sha2(array_join(items.cast("array<string>"), ","), 256)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    return bpe.round_trip(
        read(spark, data_dir, "documents"), load_multilingual_vocabulary()
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _digest(col("token_ids")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model trained on rule and blocked-term labels."""
    pages = read(spark, data_dir, "pages")
    classified = UrlFilter.fit(label_by_rules(pages, URL_RULES)).judge(pages, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a classifier trained with 20% of the labels held out."""
    docs = read(spark, data_dir, "documents")
    held_out = _is_held_out(5, 0)
    classifier = QualityClassifier.fit(
        docs, read(spark, data_dir, "labels").filter(~held_out)
    )
    score = col("quality_score")
    predicted = (score >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return classifier.score(docs).select(
        "doc_id", held_out, score.alias("score"), predicted
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and Jaccard similarity >= 0.8."""
    return find_near_duplicates(read(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings, returning per-document removal counts and a digest of the remainder."""
    num_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_spans(
        find_repeats(read(spark, data_dir, "documents")), "repeat_spans"
    ).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("repeat_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each record with its capture index position."""
    archives = warc.write_archives(
        read(spark, data_dir, "pages"), scratch_folder(spark, "warc")
    )
    index = build_capture_index(warc.read_archives(archives, payloads=False))
    return warc.resolve_revisits(index).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with 25% of the documents held out."""
    docs = read(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out, "lang_pred", col("lang_score").alias("score")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained on 90% of the corpus."""
    docs = read(spark, data_dir, "documents")
    held_out = _is_held_out(10, 0)
    model = LanguageModel.train(
        docs.filter(~held_out), scratch_folder(spark, "language-model")
    )
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by a 10-gram shared with the benchmark, and the matching items."""
    return find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _digest(col("item_ids")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word, symbol and repetition metrics per document, marking it as kept if most of its lines are content."""
    docs = read(spark, data_dir, "documents")
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return (
        LineLabeller.fit(docs)
        .judge(docs)
        .select("doc_id", *count_cols, "base_failed", "kept", "content_share")
    )
