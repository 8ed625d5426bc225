"""Match notices with malformed package codes or misspelled company names to the directory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    regexp_replace,
    replace,
    struct,
    trim,
    when,
    zeroifnull,
)

from shortlens.functions.text import normalize_name_key
from shortlens.operators.similarity import find_nearest_names
from shortlens.scratch import materialize

_NDC_PATTERN = r"\A[0-9]+-[0-9]+-[0-9]+\z"


def _strip_zero_padding(code: Column) -> Column:
    return regexp_replace(code, r"(?<![0-9])0+(?=[0-9])", "")


def recover_unmatched_codes(notices: DataFrame, packages: DataFrame) -> DataFrame:
    """Return each unmatched notice code, resolved to a package if there is exactly one candidate.

    Surrounding spaces are ignored. Hyphenated codes may differ in leading zeros, and digit-only codes are assumed to
    be missing their hyphens. Candidates are grouped under both forms, so the lookup is a join on unique keys.
    """
    code = trim("package_ndc")
    unmatched = (
        notices.filter(col("package_ndc").isNotNull())
        .groupBy("package_ndc")
        .agg(count("*").alias("notice_count"))
        .join(
            packages.select("package_ndc", lit(True).alias("is_listed")),
            "package_ndc",
            "left",
        )
        .filter(col("is_listed").isNull())
        .withColumn(
            "form",
            when(code.rlike(_NDC_PATTERN), _strip_zero_padding(code)).otherwise(code),
        )
    )
    candidates = (
        packages.filter(code.rlike(_NDC_PATTERN))
        .withColumn(
            "form", explode(array(_strip_zero_padding(code), replace(code, lit("-"))))
        )
        .groupBy("form")
        .agg(
            count("*").alias("candidates"),
            when(count("*") == 1, F.min(struct("package_ndc", "product_ndc"))).alias(
                "only"
            ),
        )
    )
    return unmatched.join(candidates, "form", "left").select(
        "package_ndc",
        "notice_count",
        zeroifnull("candidates").alias("candidate_count"),
        col("only.package_ndc").alias("recovered_package_ndc"),
        col("only.product_ndc").alias("recovered_product_ndc"),
    )


def match_companies_to_labelers(notices: DataFrame, products: DataFrame) -> DataFrame:
    """Match each reporting company to the nearest labeler name within edit distance 2. Exact matches skip the search."""
    is_labeler = col("is_labeler")
    reported_names = notices.select(
        normalize_name_key("company_name").alias("name"), lit(False).alias("is_labeler")
    )
    names = materialize(
        reported_names.union(
            products.select(normalize_name_key("labeler_name"), lit(True))
        )
        .groupBy("name")
        .agg(
            count_if(~is_labeler).alias("notice_count"),
            bool_or(is_labeler).alias("is_labeler"),
        ),
        "names",
    ).dropna(subset="name")
    companies = names.filter(col("notice_count") > 0)
    labelers = names.filter(is_labeler).select(col("name").alias("target"))
    nearest_matches = find_nearest_names(
        companies.filter(~is_labeler).select("name"), labelers
    )
    return companies.join(nearest_matches, "name", "left").select(
        col("name").alias("company_key"),
        "notice_count",
        when(is_labeler, col("name")).otherwise(col("target")).alias("labeler_key"),
        when(is_labeler, 0).otherwise(col("distance")).alias("edit_distance"),
    )
