"""The ten analysis reports, computed from the enriched table or a pre-aggregated table with the required columns.

Ages are measured up to ``as_of``, which defaults to today. A notice whose posting date is not a valid yyyyMMdd is
counted but has a null age. Every ranking includes tiebreakers, so top-N results are deterministic.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    lit,
)

from shortlens.frames import alias_columns
from shortlens.functions.classes import administration_route, drug_type, package_type
from shortlens.functions.dates import days_active
from shortlens.functions.ratios import percent
from shortlens.functions.text import fold, is_current, smallest_spelling
from shortlens.operators.enrich import count_notices, is_matched, mean_age, with_ages
from shortlens.operators.joins import lookup_join
from shortlens.operators.views import (
    current_manufacturer_risk,
    multi_package_shortages,
    aggregate_by_name,
)
from shortlens.scratch import materialize


def count_distinct_companies() -> Column:
    """Return an aggregate expression that counts distinct reporting companies, ignoring case."""
    return count_distinct(fold("company_name"))


def filter_current_notices(enriched: DataFrame, *required_columns: str) -> DataFrame:
    """Return the current notices with no nulls in ``required_columns``."""
    current = enriched.filter(is_current())
    for name in required_columns:
        current = current.filter(col(name).isNotNull())
    return current


def _current_with_age(enriched: DataFrame, as_of: date | None) -> DataFrame:
    return filter_current_notices(with_ages(enriched, as_of), "dated")


def classify_notices(enriched: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return each notice's drug type, package type, route and age as used by the reports."""
    return enriched.select(
        "shortage_id",
        drug_type().alias("drug_type"),
        package_type().alias("package_type"),
        administration_route().alias("administration_route"),
        days_active("initial_posting_date", as_of).alias("days_active"),
    )


def top_manufacturers(enriched: DataFrame, limit: int = 10) -> DataFrame:
    """Return the companies with the most packages currently in shortage."""
    return (
        current_manufacturer_risk(enriched)
        .orderBy(desc("current_affected_packages"), "company_name")
        .limit(limit)
    )


def brand_vs_generic(enriched: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compare branded and generic drugs by current shortage count, company count and mean shortage age."""
    return (
        _current_with_age(enriched, as_of)
        .groupBy(drug_type().alias("drug_type"))
        .agg(
            F.sum("dated").alias("shortage_count"),
            count_distinct_companies().alias("manufacturers_affected"),
            mean_age().alias("avg_days_in_shortage"),
        )
        .orderBy(desc("shortage_count"), "drug_type")
    )


def top_multi_package_products(enriched: DataFrame, limit: int = 15) -> DataFrame:
    """Return the products with the most affected packages."""
    return (
        multi_package_shortages(enriched)
        .select("generic_name", "manufacturer", "affected_packages", "product_ndc")
        .orderBy(
            desc("affected_packages"), "generic_name", "manufacturer", "product_ndc"
        )
        .limit(limit)
    )


def product_type_duration(enriched: DataFrame, as_of: date | None = None) -> DataFrame:
    """Count current shortages per product type, with their mean and maximum age."""
    return aggregate_by_name(
        _current_with_age(enriched, as_of),
        "product_type",
        current_shortages=F.sum("dated"),
        manufacturers=count_distinct_companies(),
        avg_days_active=mean_age(),
        longest_active_days=F.max("greatest_age"),
    ).orderBy(desc("current_shortages"), "product_type")


def package_type_shortages(enriched: DataFrame) -> DataFrame:
    """Count current shortages and companies per package type."""
    return (
        filter_current_notices(enriched, "package_description")
        .groupBy(package_type().alias("package_type"))
        .agg(
            count_notices(enriched).alias("shortage_count"),
            count_distinct_companies().alias("manufacturers"),
        )
        .orderBy(desc("shortage_count"), "package_type")
    )


def route_shortages(enriched: DataFrame) -> DataFrame:
    """Count current shortages and products per administration route category."""
    return (
        filter_current_notices(enriched, "route")
        .groupBy(administration_route().alias("administration_route"))
        .agg(
            count_notices(enriched).alias("shortage_count"),
            count_distinct("product_ndc").alias("products_affected"),
        )
        .orderBy(desc("shortage_count"), "administration_route")
    )


def match_rate(enriched: DataFrame) -> DataFrame:
    """Count total, matched and unmatched notices in a single pass. Always returns three rows."""
    counts = {
        "Total Shortage Records": count_notices(enriched),
        "Matched with NDC Data": count_notices(enriched, is_matched()),
        "Unmatched (No NDC Found)": count_notices(enriched, ~is_matched()),
    }
    return (
        enriched.agg(count_notices(enriched).alias("total"), *alias_columns(counts))
        .unpivot("total", list(counts), "metric", "count")
        .select("metric", "count", percent("count", "total").alias("percentage"))
    )


def marketing_category_shortages(enriched: DataFrame) -> DataFrame:
    """Count current shortages, companies and products per marketing category (approval type)."""
    return aggregate_by_name(
        enriched.filter(is_current()),
        "marketing_category",
        shortage_count=count_notices(enriched),
        manufacturers=count_distinct_companies(),
        products=count_distinct("product_ndc"),
    ).orderBy(desc("shortage_count"), "marketing_category")


def get_oldest_current_notices(
    enriched: DataFrame, as_of: date | None = None, limit: int = 50
) -> DataFrame:
    """Return the oldest current, matched notices with ``days_active``. Product detail columns are not required."""
    return (
        filter_current_notices(enriched, "product_ndc")
        .withColumn("days_active", days_active("initial_posting_date", as_of))
        .orderBy(desc_nulls_last("days_active"), "shortage_id")
        .limit(limit)
    )


def longest_current_shortages(
    enriched: DataFrame, as_of: date | None = None, limit: int = 50
) -> DataFrame:
    """Return the oldest current, matched notices with their product details.

    In the output, ``manufacturer`` is the reporting company and ``ndc_labeler`` is the directory's labeler.
    """
    return get_oldest_current_notices(enriched, as_of, limit).select(
        col("company_name").alias("manufacturer"),
        col("shortage_generic_name").alias("generic_name"),
        "brand_name",
        col("manufacturer").alias("ndc_labeler"),
        col("shortage_dosage_form").alias("dosage_form"),
        col("route").alias("administration_route"),
        "package_description",
        "product_type",
        col("initial_posting_date").alias("posted_date"),
        "days_active",
    )


def portfolio_shortage_rate(
    enriched: DataFrame, products: DataFrame, min_portfolio: int = 5, limit: int = 20
) -> DataFrame:
    """Return each company's products in shortage as a percentage of their labelers' combined portfolios.

    A product has one labeler, so both sides can be pre-aggregated by labeler and then summed per company. This avoids
    joining each notice to its labeler's entire portfolio. Products without a labeler count only toward the numerator,
    so the rate can exceed 100.
    """
    shortage_counts = materialize(
        filter_current_notices(enriched, "company_name")
        .groupBy(
            fold("company_name").alias("company_key"),
            fold("manufacturer").alias("labeler_key"),
        )
        .agg(
            smallest_spelling("company_name").alias("company_name"),
            count_distinct("product_ndc").alias("short"),
        ),
        "affected-labelers",
    )
    portfolio_sizes = products.groupBy(fold("labeler_name").alias("labeler_key")).agg(
        count("*").alias("listed")
    )
    return (
        lookup_join(
            shortage_counts, portfolio_sizes, "labeler_key", spread_by=["company_key"]
        )
        .groupBy("company_key")
        .agg(
            F.min("company_name").alias("company_name"),
            F.sum("short").alias("products_with_shortages"),
            coalesce(F.sum("listed"), lit(0)).alias("total_ndc_portfolio"),
        )
        .filter(col("total_ndc_portfolio") >= min_portfolio)
        .withColumn(
            "shortage_rate_percent",
            percent("products_with_shortages", "total_ndc_portfolio"),
        )
        .drop("company_key")
        .orderBy(desc("products_with_shortages"), "company_name")
        .limit(limit)
    )


def build_all_reports(
    enriched: DataFrame, products: DataFrame, as_of: date | None = None
) -> dict[str, DataFrame]:
    """Build all ten reports, keyed by name."""
    return {
        "top_manufacturers": top_manufacturers(enriched),
        "brand_vs_generic": brand_vs_generic(enriched, as_of),
        "top_multi_package_products": top_multi_package_products(enriched),
        "product_type_duration": product_type_duration(enriched, as_of),
        "package_type_shortages": package_type_shortages(enriched),
        "route_shortages": route_shortages(enriched),
        "match_rate": match_rate(enriched),
        "marketing_category_shortages": marketing_category_shortages(enriched),
        "longest_current_shortages": longest_current_shortages(enriched, as_of),
        "portfolio_shortage_rate": portfolio_shortage_rate(enriched, products),
    }
