"""The four analysis views over the enriched table.

Names are grouped case-insensitively, and each group is labeled with its lexicographically smallest spelling.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from shortlens.frames import alias_columns
from shortlens.functions.text import fold, is_current, smallest_spelling
from shortlens.operators.enrich import add_package_details, is_matched


def aggregate_by_name(df: DataFrame, name_col: str, **measures: Column) -> DataFrame:
    """Aggregate by the non-null values of the string column ``name_col``, ignoring case."""
    return (
        df.filter(col(name_col).isNotNull())
        .groupBy(fold(name_col))
        .agg(smallest_spelling(name_col).alias(name_col), *alias_columns(measures))
        .select(name_col, *measures)
    )


def current_package_shortages(
    notices: DataFrame, packages: DataFrame | None = None
) -> DataFrame:
    """Return the current package-level shortages, with duplicate notices removed.

    Accepts either enriched notices, or unenriched notices plus ``packages``, which is joined after deduplication.
    """
    name_cols = ("shortage_generic_name", "company_name", "therapeutic_category")
    detail_cols = ("product_ndc", "package_description") if packages is None else ()
    deduplicated = (
        notices.filter(is_current())
        .withColumnRenamed("generic_name", "shortage_generic_name")
        .groupBy(
            "package_ndc", "initial_posting_date", "update_date", *map(fold, name_cols)
        )
        .agg(
            *(F.min(name).alias(name) for name in (*name_cols, "status", *detail_cols))
        )
    )
    return (
        deduplicated
        if packages is None
        else add_package_details(deduplicated, packages)
    ).select(
        col("shortage_generic_name").alias("generic_name"),
        "company_name",
        "status",
        "product_ndc",
        "package_ndc",
        "package_description",
        "therapeutic_category",
        "initial_posting_date",
        "update_date",
    )


def multi_package_shortages(enriched: DataFrame) -> DataFrame:
    """Return products for which one company (``manufacturer``) has ever reported multiple packages of the same drug."""
    return (
        enriched.filter(is_matched())
        .select("product_ndc", "package_ndc", "shortage_generic_name", "company_name")
        .distinct()
        .groupBy("product_ndc", fold("shortage_generic_name"), fold("company_name"))
        .agg(
            F.min("shortage_generic_name").alias("generic_name"),
            F.min("company_name").alias("manufacturer"),
            count_distinct("package_ndc").alias("affected_packages"),
        )
        .filter(col("affected_packages") > 1)
        .select("product_ndc", "generic_name", "manufacturer", "affected_packages")
    )


def manufacturer_risk_analysis(enriched: DataFrame) -> DataFrame:
    """Count each company's all-time affected packages and products, and its packages currently in shortage."""
    return aggregate_by_name(
        enriched,
        "company_name",
        affected_packages=count_distinct("package_ndc"),
        affected_products=count_distinct("product_ndc"),
        current_shortage_packages=count_distinct(
            when(is_current(), col("package_ndc"))
        ),
    )


def current_manufacturer_risk(enriched: DataFrame) -> DataFrame:
    """Count each company's packages and products currently in shortage."""
    return aggregate_by_name(
        enriched.filter(is_current()),
        "company_name",
        current_affected_packages=count_distinct("package_ndc"),
        current_affected_products=count_distinct("product_ndc"),
    )


VIEWS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "current_package_shortages": current_package_shortages,
    "multi_package_shortages": multi_package_shortages,
    "manufacturer_risk_analysis": manufacturer_risk_analysis,
    "current_manufacturer_risk": current_manufacturer_risk,
}
