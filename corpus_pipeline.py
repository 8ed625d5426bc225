"""Five-stage pipeline that turns raw documents into training tokens.

Each stage consumes the output of the previous one. All but the last preserve the input schema, so a stage can be
skipped, or rerun on its own from the previous stage's persisted output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from shortlens.llm import bpe
from shortlens.llm.corpus import run_with_cleanup
from shortlens.llm.decontamination import find_contamination
from shortlens.llm.jaccard import find_near_duplicates
from shortlens.llm.language_id import LanguageIdentifier
from shortlens.llm.queries import load_multilingual_vocabulary, read
from shortlens.llm.repeats import find_repeats
from shortlens.llm.spans import remove_spans

MIN_LANGUAGE_CONFIDENCE = 0.5
MAX_LANGUAGE_NOVELTY = 1 / 3


def _nest_document(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest the full row in ``document`` so operator output cannot overwrite its columns."""
    return docs.select("doc_id", "text", struct("*").alias("document"))


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents without letters, with over a third of their words in no known language, or likely mislabelled.

    Documents that mix known languages are kept, however small the share of each. The model is trained on the input's
    own ``lang`` labels. If no document is labelled, only documents without letters are dropped.
    """
    identifier = LanguageIdentifier.fit(docs)
    if not identifier.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    identified_df = identifier.identify(_nest_document(docs))
    is_known = col("lang_novelty") <= MAX_LANGUAGE_NOVELTY
    return identified_df.filter(
        is_known & (col("lang_certainty") >= MIN_LANGUAGE_CONFIDENCE)
    ).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Documents without words are always kept."""
    return (
        find_near_duplicates(_nest_document(docs))
        .filter("is_representative")
        .select("document.*")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated passage of 200 bytes or more, and drop documents that become blank as a result.

    ``n_chars`` is recomputed. Documents without such a passage, including null and empty ones, are left unchanged.
    """
    cleaned_df = remove_spans(find_repeats(_nest_document(docs)), "repeat_spans")
    is_unchanged = size("repeat_spans") == 0
    text = col("kept_text")
    updated_doc = col("document").withField("text", text)
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    filtered_df = cleaned_df.filter(is_unchanged | text.rlike(r"\S"))
    return filtered_df.select(
        when(is_unchanged, col("document")).otherwise(updated_doc).alias("document")
    ).select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, as the surrounding text may leak the answer."""
    contamination_df = find_contamination(
        _nest_document(docs), read(spark, sf_dir, "benchmark")
    )
    return contamination_df.filter("n_hit = 0").select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` (empty for null text), ``n_tokens`` and ``is_lossless`` (whether the text round-trips)."""
    decoded_df = bpe.round_trip(docs, load_multilingual_vocabulary())
    is_lossless = col("decoded") == coalesce("text", lit("")).cast("binary")
    n_tokens = size("token_ids").cast("long")
    return decoded_df.withColumns(
        {"n_tokens": n_tokens, "is_lossless": is_lossless}
    ).drop("decoded")


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = run_with_cleanup(spark, name, partial(stage, spark, docs, sf_dir))
    return docs
