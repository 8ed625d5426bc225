"""Queries for the dashboard panels. Several are similar to a report but use different filters or labels."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    grouping,
    lit,
    zeroifnull,
)

from shortlens.functions.classes import drug_type, package_type
from shortlens.functions.dates import COMPACT_FORMAT, ISO_FORMAT
from shortlens.functions.ratios import exact_ratio
from shortlens.functions.text import fold, is_current, is_non_empty
from shortlens.operators import reports
from shortlens.operators.enrich import count_notices, mean_age, notice_weight, with_ages
from shortlens.operators.views import aggregate_by_name

DETAIL_LIMITS = range(10, 101)
DATE_FORMATS = (COMPACT_FORMAT, ISO_FORMAT)


def shortage_overview(enriched: DataFrame) -> DataFrame:
    """Return a single row of summary metrics across notices of all statuses."""
    return enriched.agg(
        count_notices(enriched).alias("total_shortages"),
        reports.count_distinct_companies().alias("affected_manufacturers"),
        count_distinct("product_ndc").alias("affected_products"),
        count_notices(enriched, is_current()).alias("current_shortages"),
    )


def manufacturer_leaderboard(enriched: DataFrame, limit: int = 15) -> DataFrame:
    """Return the companies with the most packages currently in shortage."""
    return reports.top_manufacturers(enriched, limit)


def brand_counts(enriched: DataFrame) -> DataFrame:
    """Count current branded and generic shortages, including those without a posting date."""
    return (
        enriched.filter(is_current())
        .groupBy(drug_type().alias("drug_type"))
        .agg(count_notices(enriched).alias("shortage_count"))
    )


def brand_share(enriched: DataFrame) -> DataFrame:
    """Compute the branded and generic percentages of current shortages, rounded half-even to one decimal place."""
    is_branded = is_non_empty("brand_name")
    counts = enriched.filter(is_current()).agg(
        count_notices(enriched, is_branded).alias("branded_count"),
        count_notices(enriched, ~is_branded).alias("generic_count"),
    )
    total = col("branded_count") + col("generic_count")
    shares = {
        kind: bround(exact_ratio(col(f"{kind}_count") * 100, total), 1)
        for kind in ("branded", "generic")
    }
    return counts.withColumns(
        {
            f"{kind}_pct": zeroifnull(share.cast("double"))
            for kind, share in shares.items()
        }
    )


def route_counts(enriched: DataFrame, limit: int = 10) -> DataFrame:
    """Count current shortages for the most affected route categories."""
    return reports.route_shortages(enriched).drop("products_affected").limit(limit)


def product_type_counts(enriched: DataFrame) -> DataFrame:
    """Count current shortages and companies per product type, including notices without a posting date."""
    return aggregate_by_name(
        enriched.filter(is_current()),
        "product_type",
        shortage_count=count_notices(enriched),
        manufacturers=reports.count_distinct_companies(),
    ).orderBy(desc("shortage_count"), "product_type")


def shortage_details(
    enriched: DataFrame, as_of: date | None = None, limit: int = 50
) -> DataFrame:
    """Return details of the longest-running current shortages, in descending order of duration."""
    if limit not in DETAIL_LIMITS:
        raise ValueError(
            f"The detail list holds {DETAIL_LIMITS[0]} to {DETAIL_LIMITS[-1]} rows, not {limit}"
        )
    return reports.longest_current_shortages(enriched, as_of, limit).select(
        "manufacturer",
        col("generic_name").alias("drug_name"),
        "brand_name",
        "dosage_form",
        "package_description",
        "product_type",
        "days_active",
    )


def brand_duration(
    enriched: DataFrame, as_of: date | None = None, only_current: bool = True
) -> DataFrame:
    """Compute the mean age of branded and generic shortages, parsing both compact and ISO dates.

    If ``only_current`` is false, ended notices are included and their age is also measured up to ``as_of``.
    """
    notices = enriched.filter(is_current()) if only_current else enriched
    return (
        with_ages(notices, as_of, DATE_FORMATS)
        .filter(col("dated").isNotNull())
        .groupBy(drug_type(label="Branded").alias("drug_type"))
        .agg(
            F.sum("dated").alias("shortage_count"),
            mean_age(decimals=1).alias("avg_days_active"),
        )
    )


def package_vulnerability(enriched: DataFrame, only_current: bool = True) -> DataFrame:
    """Count shortages per package type."""
    notices = enriched.filter(is_current()) if only_current else enriched
    return (
        notices.filter(col("package_description").isNotNull())
        .groupBy(package_type().alias("package_type"))
        .agg(count_notices(enriched).alias("shortage_count"))
        .orderBy(desc("shortage_count"), "package_type")
    )


def shortage_cube(enriched: DataFrame) -> DataFrame:
    """Build a cube of current shortages by drug type, package type and product type, labelling subtotals 'ALL'.

    Each package belongs to exactly one cell at the finest grain, so distinct package counts are additive across cells.
    Pre-aggregating lets the cube expand one row per cell and company into its eight grouping sets, not every notice.
    """
    dimensions = ["drug_type", "package_type", "product_type"]
    notices = enriched.filter(is_current()).select(
        drug_type().alias("drug_type"),
        package_type().alias("package_type"),
        coalesce(fold("product_type"), lit("unknown")).alias("product_type"),
        fold("company_name").alias("company"),
        "package_ndc",
        notice_weight(enriched).alias("weight"),
    )
    pre_aggregated = (
        notices.groupingSets(
            [[*dimensions, "company"], [*dimensions, "package_ndc"]],
            *dimensions,
            "company",
            "package_ndc",
        )
        .agg((F.sum("weight") * grouping("package_ndc")).alias("notices"))
        .groupBy(*dimensions, "company")
        .agg(F.sum("notices").alias("notices"), count("package_ndc").alias("packages"))
    )
    return (
        pre_aggregated.cube(*dimensions)
        .agg(
            F.sum("notices").alias("shortage_count"),
            count_distinct("company").alias("manufacturers"),
            F.sum("packages").alias("packages"),
        )
        .fillna("ALL", dimensions)
    )
