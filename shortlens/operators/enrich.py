"""Enrich shortage notices with package and product details.

A notice is *matched* if its package has a product code. In the enriched table ``manufacturer`` is the directory's
labeler, while ``company_name`` is the firm that reported the shortage.

A single package can account for a third of the notices. The three enrichment functions handle this skew differently:

* :func:`enrich_notice_counts` pre-aggregates the notices, reducing the hot key to a few rows before any shuffle.
  Views, reports and panels that do not need individual notices give the same result on the aggregated rows.
* :func:`enrich_shortages` keeps every notice and salts the hot keys.
* :func:`build_enriched_table` sorts and numbers every notice, and its range partitioning splits a hot key across slices.

Omit ``products`` when only package details are needed: Spark does not know that product codes are unique, so it
would run that join even if none of its columns were used.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from shortlens.functions.dates import COMPACT_FORMAT, days_active
from shortlens.functions.ratios import rounded_ratio
from shortlens.operators.joins import fits_broadcast, lookup_join, prefilter_details
from shortlens.operators.ordering import SLICE_COLUMN, Slices

# The number of notices that a pre-aggregated row represents.
NOTICE_COUNT_COLUMN = "notice_tally"

_AGE_AGGREGATES = {
    "dated": F.sum,
    "aged": F.sum,
    "total_age": F.sum,
    "greatest_age": F.max,
}

# Notice columns that collide with product columns, mapped to their names in the enriched table.
_NOTICE_COLUMN_RENAMES = {
    "generic_name": "shortage_generic_name",
    "dosage_form": "shortage_dosage_form",
}


def is_matched() -> Column:
    """Return whether an enriched notice has a product code."""
    return col("product_ndc").isNotNull()


def notice_weight(rows: DataFrame) -> Column:
    """Return the number of notices each row represents: ``NOTICE_COUNT_COLUMN`` if present, otherwise 1."""
    return col(NOTICE_COUNT_COLUMN) if NOTICE_COUNT_COLUMN in rows.columns else lit(1)


def count_notices(rows: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate that counts the notices represented by ``rows``, optionally filtered by ``condition``."""
    weight = notice_weight(rows)
    return zeroifnull(F.sum(weight if condition is None else when(condition, weight)))


def with_ages(
    rows: DataFrame, as_of: date | None, formats: Sequence[str] = (COMPACT_FORMAT,)
) -> DataFrame:
    """Add notice age columns that :func:`aggregate_notices` can roll up, unless they already exist.

    ``dated`` counts the notices with a posting date, and ``aged`` those whose date parses. ``total_age`` and
    ``greatest_age`` are the sum and maximum of their ages in days.
    """
    if _AGE_AGGREGATES.keys() <= set(rows.columns):
        return rows
    weight = notice_weight(rows)
    age = col("greatest_age")
    return rows.withColumn(
        "greatest_age", days_active("initial_posting_date", as_of, formats)
    ).withColumns(
        {
            "dated": when(col("initial_posting_date").isNotNull(), weight),
            "aged": when(age.isNotNull(), weight),
            "total_age": age * weight,
        }
    )


def mean_age(decimals: int = 0) -> Column:
    """Return an aggregate for the mean notice age, using the columns added by :func:`with_ages`."""
    return rounded_ratio(F.sum("total_age"), F.sum("aged"), decimals)


def aggregate_notices(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Group notices by package and ``by``, computing ``NOTICE_COUNT_COLUMN`` and rolling up any age columns."""
    age_aggs = (
        agg_fn(name).alias(name)
        for name, agg_fn in _AGE_AGGREGATES.items()
        if name in rows.columns
    )
    return rows.groupBy("package_ndc", *by).agg(
        count_notices(rows).alias(NOTICE_COUNT_COLUMN), *age_aggs
    )


def add_package_details(
    aggregated_notices: DataFrame, packages: DataFrame
) -> DataFrame:
    """Add package details to aggregated or deduplicated notices.

    If a package is still skewed, for example with one row per company, Spark's adaptive skew join splits its rows.
    """
    return aggregated_notices.withColumnsRenamed(_NOTICE_COLUMN_RENAMES).join(
        _package_details(packages), "package_ndc", "left"
    )


def enrich_notice_counts(
    notices: DataFrame,
    packages: DataFrame,
    products: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Pre-aggregate the notices with :func:`aggregate_notices` and join the directory details."""
    enriched = add_package_details(aggregate_notices(notices, by), packages)
    if products is None:
        return enriched
    group_cols = enriched.columns[: len(by) + 1]
    return lookup_join(
        enriched,
        _product_details(products),
        "product_ndc",
        group_cols,
        keys_from=packages,
    )


def enrich_shortages(
    notices: DataFrame,
    packages: DataFrame,
    products: DataFrame | None = None,
    row_id: str = "shortage_id",
) -> DataFrame:
    """Left join directory details to each notice, preserving its ``row_id``. Missing details are null."""
    notices = notices.withColumnsRenamed(_NOTICE_COLUMN_RENAMES)
    enriched = _add_details(
        lambda details: lookup_join(notices, details, "package_ndc", [row_id]),
        packages,
        products,
    )
    return _move_columns_first(enriched, notices.columns)


def build_enriched_table(
    notices: DataFrame, packages: DataFrame, products: DataFrame | None = None
) -> DataFrame:
    """Build the enriched table for storage, sorted and renumbered by package code and then load order.

    ID assignment and the join are both keyed on package code, so they share one shuffle and one sort. The detail
    columns are only added afterwards.
    """
    notices = notices.withColumnsRenamed(_NOTICE_COLUMN_RENAMES)
    slices = Slices.of(notices, ["package_ndc", "shortage_id"])
    numbered = slices.number(notices, "shortage_id")

    def join_details(details: DataFrame) -> DataFrame:
        if fits_broadcast(details):
            return numbered.join(details, "package_ndc", "left")
        return numbered.join(
            slices.deal_matches(details), [SLICE_COLUMN, "package_ndc"], "left"
        )

    return _move_columns_first(
        _add_details(join_details, packages, products).drop(SLICE_COLUMN),
        notices.columns,
    )


def add_product_details(notices: DataFrame, products: DataFrame) -> DataFrame:
    """Add product details to a small set of materialized, package-enriched notices without shuffling the products."""
    return lookup_join(
        notices,
        _product_details(prefilter_details(products, notices, "product_ndc")),
        "product_ndc",
        notices.columns,
    )


def _add_details(
    join_details: Callable[[DataFrame], DataFrame],
    packages: DataFrame,
    products: DataFrame | None,
) -> DataFrame:
    """Add directory details using ``join_details``, which joins the notices to a table with one row per package code."""
    packages = _package_details(packages)
    if products is None:
        return join_details(packages)
    products = _product_details(products)
    if fits_broadcast(products):
        return _move_columns_first(
            join_details(packages).join(products, "product_ndc", "left"),
            packages.columns,
        )
    # Join the two directory tables first so that the notices, the largest table, are shuffled only once.
    return join_details(lookup_join(packages, products, "product_ndc", ["package_ndc"]))


def _package_details(packages: DataFrame) -> DataFrame:
    return packages.select(
        "package_ndc",
        "product_ndc",
        col("description").alias("package_description"),
        col("marketing_start_date").alias("package_marketing_start_date"),
    )


def _product_details(products: DataFrame) -> DataFrame:
    return products.select(
        "product_ndc",
        col("generic_name").alias("ndc_generic_name"),
        col("labeler_name").alias("manufacturer"),
        "brand_name",
        "finished",
        "marketing_category",
        col("dosage_form").alias("ndc_dosage_form"),
        "route",
        "product_type",
        "application_number",
    )


def _move_columns_first(rows: DataFrame, leading_cols: Sequence[str]) -> DataFrame:
    return rows.select(
        *leading_cols, *(name for name in rows.columns if name not in leading_cols)
    )
