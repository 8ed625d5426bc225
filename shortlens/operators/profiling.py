"""Data profiling: table size, missing values and value formats. Each profile takes a single pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    try_divide,
    when,
)

from shortlens.functions.dates import (
    COMPACT_FORMAT,
    ISO_FORMAT,
    US_FORMAT,
    matches_date_format,
    parse_date,
)
from shortlens.functions.text import is_non_empty

DATE_COLUMNS = ("initial_posting_date", "update_date")

_DATE_FORMATS_BY_NAME = {"compact": COMPACT_FORMAT, "iso": ISO_FORMAT, "us": US_FORMAT}


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``row_count`` and ``column_count``."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return the table's shape and each column's null count and fraction, sorted by null count descending."""
    null_counts = [count_if(col(name).isNull()).alias(name) for name in df.columns]
    return (
        df.agg(count("*").alias("_rows"), *null_counts)
        .unpivot("_rows", df.columns, "column_name", "null_count")
        .select(
            "column_name",
            col("_rows").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            "null_count",
            try_divide("null_count", "_rows").alias("null_fraction"),
        )
        .sortWithinPartitions(desc("null_count"), "column_name")
    )


def completeness_profile(df: DataFrame) -> DataFrame:
    """Return the row count and each column's number of non-null, non-empty values."""
    non_empty_counts = [
        count_if(is_non_empty(col(name).cast("string"))).alias(name)
        for name in df.columns
    ]
    return (
        df.agg(count("*").alias("_rows"), *non_empty_counts)
        .unpivot("_rows", df.columns, "column_name", "filled_count")
        .select("column_name", col("_rows").alias("row_count"), "filled_count")
    )


def packages_per_product(packages: DataFrame, limit: int = 5) -> DataFrame:
    """Return the products with the most package rows, including duplicate rows."""
    return (
        packages.filter(col("product_ndc").isNotNull())
        .groupBy("product_ndc")
        .agg(count("*").alias("package_count"))
        .orderBy(desc("package_count"), "product_ndc")
        .limit(limit)
    )


def date_format_profile(
    notices: DataFrame, columns: Sequence[str] = DATE_COLUMNS
) -> DataFrame:
    """Return the row count and parsed date range per date column and format. Each distinct value is parsed once."""
    value_counts = (
        notices.unpivot([], list(columns), "column_name", "text")
        .groupBy("column_name", "text")
        .count()
        .withColumn("day", parse_date("text"))
    )
    format_name = coalesce(
        *(
            when(matches_date_format("text", pattern), name)
            for name, pattern in _DATE_FORMATS_BY_NAME.items()
        )
    )
    date_class = (
        when(~is_non_empty("text"), "missing")
        .when(format_name.isNull(), "other")
        .when(col("day").isNull(), "impossible")
        .otherwise(format_name)
    )
    return value_counts.groupBy("column_name", date_class.alias("date_class")).agg(
        F.sum("count").alias("row_count"),
        F.min("day").alias("earliest"),
        F.max("day").alias("latest"),
    )
