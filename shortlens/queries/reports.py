"""Queries for the ten analysis reports, individually and as a suite."""

from pyspark.sql import DataFrame, SparkSession

from shortlens.frames import union_with_label
from shortlens.operators import reports
from shortlens.operators.profiling import table_shape
from shortlens.plans.reporting import run_reports
from shortlens.queries import inputs, views
from shortlens.queries import shared_sql as sql
from shortlens.scratch import materialize


def classify_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each notice's brand class, package type, route class and age, for report drill-down."""
    return reports.classify_notices(inputs.load_enriched(spark, data_dir), inputs.AS_OF)


CLASSIFY_NOTICES_SQL = f"""
SELECT shortage_id, {sql.DRUG_TYPE} AS drug_type, {sql.PACKAGE_TYPE} AS package_type,
       {sql.ROUTE_CLASS} AS administration_route, {sql.AGE} AS days_active
FROM {sql.ENRICHED}
"""


def top_manufacturers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 companies with the most packages currently in shortage."""
    return reports.top_manufacturers(
        inputs.load_counts_with_packages(spark, data_dir, "company_name", "status")
    )


TOP_MANUFACTURERS_SQL = (
    f"FROM ({views.CURRENT_MANUFACTURER_RISK_SQL}) ORDER BY 2 DESC, 1 LIMIT 10"
)


def brand_vs_generic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare branded and generic drugs by current shortages, companies affected and average days in shortage."""
    return reports.brand_vs_generic(
        inputs.load_counts_with_ages(spark, data_dir, "company_name", "status")
    )


BRAND_VS_GENERIC_SQL = f"""
SELECT {sql.DRUG_TYPE} AS drug_type, count(*) AS shortage_count, {sql.COMPANY_COUNT} AS manufacturers_affected,
       {sql.rounded_ratio("sum(age)", "count(age)")} AS avg_days_in_shortage
FROM {sql.CURRENT_NOTICES} WHERE initial_posting_date IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1
"""


def top_multi_package_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 products with the most packages affected by shortages."""
    return reports.top_multi_package_products(
        inputs.load_counts_with_packages(
            spark, data_dir, "generic_name", "company_name"
        )
    )


TOP_MULTI_PACKAGE_PRODUCTS_SQL = f"""
SELECT * EXCLUDE (product_ndc), product_ndc FROM ({views.MULTI_PACKAGE_SHORTAGES_SQL})
ORDER BY 3 DESC, 1 NULLS FIRST, 2 NULLS FIRST, 4 LIMIT 15
"""


def product_type_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current shortage counts and durations by product type, such as prescription or OTC."""
    return reports.product_type_duration(
        inputs.load_counts_with_ages(spark, data_dir, "company_name", "status")
    )


PRODUCT_TYPE_DURATION_SQL = f"""
SELECT min(product_type) AS product_type, count(*) AS current_shortages, {sql.COMPANY_COUNT} AS manufacturers,
       {sql.rounded_ratio("sum(age)", "count(age)")} AS avg_days_active, max(age) AS longest_active_days
FROM {sql.CURRENT_NOTICES} WHERE product_type IS NOT NULL AND initial_posting_date IS NOT NULL
GROUP BY lower(product_type) ORDER BY 2 DESC, 1
"""


def package_type_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank package types by current shortage count."""
    return reports.package_type_shortages(
        inputs.load_counts_with_packages(spark, data_dir, "company_name", "status")
    )


PACKAGE_TYPE_SHORTAGES_SQL = f"""
SELECT {sql.PACKAGE_TYPE} AS package_type, count(*) AS shortage_count, {sql.COMPANY_COUNT} AS manufacturers
FROM {sql.CURRENT_NOTICES} WHERE package_description IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1
"""


def route_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes of administration by current shortage count."""
    return reports.route_shortages(
        inputs.load_counts_with_products(spark, data_dir, "status")
    )


ROUTE_SHORTAGES_SQL = f"""
SELECT {sql.ROUTE_CLASS} AS administration_route, count(route) AS shortage_count,
       count(DISTINCT product_ndc) AS products_affected
FROM {sql.CURRENT_NOTICES} WHERE route IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1
"""


def match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of notices with and without a match in the NDC directory."""
    return reports.match_rate(inputs.load_counts_with_packages(spark, data_dir))


MATCH_RATE_SQL = f"""
SELECT metric, part AS count, {sql.percent("part", "total")} AS percentage
FROM (SELECT unnest(['Total Shortage Records', 'Matched with NDC Data', 'Unmatched (No NDC Found)']) AS metric,
             unnest([count(*), count(product_ndc), count(*) - count(product_ndc)]) AS part, count(*) AS total
      FROM {sql.ENRICHED})
"""


def marketing_category_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank marketing categories (approval types) by current shortage count."""
    return reports.marketing_category_shortages(
        inputs.load_counts_with_products(spark, data_dir, "company_name", "status")
    )


MARKETING_CATEGORY_SHORTAGES_SQL = f"""
SELECT min(marketing_category) AS marketing_category, count(*) AS shortage_count, {sql.COMPANY_COUNT} AS manufacturers,
       count(DISTINCT product_ndc) AS products
FROM {sql.CURRENT_NOTICES} WHERE marketing_category IS NOT NULL
GROUP BY lower(marketing_category) ORDER BY 2 DESC, 1
"""


def longest_current_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 longest-running current shortages with their directory details."""
    return reports.longest_current_shortages(
        inputs.load_oldest_enriched(spark, data_dir), inputs.AS_OF
    )


LONGEST_CURRENT_SHORTAGES_SQL = f"""
FROM (SELECT company_name, shortage_generic_name, brand_name, manufacturer, shortage_dosage_form, route,
             package_description, product_type, initial_posting_date, age
      FROM {sql.CURRENT_NOTICES} WHERE product_ndc IS NOT NULL
      ORDER BY age DESC NULLS LAST, shortage_id LIMIT 50)
    AS oldest (manufacturer, generic_name, brand_name, ndc_labeler, dosage_form, administration_route,
               package_description, product_type, posted_date, days_active)
"""


def portfolio_shortage_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the 20 most affected companies, return products in shortage as a share of their labelers' total portfolio."""
    notice_counts = inputs.load_counts_with_products(
        spark, data_dir, "company_name", "status"
    )
    return reports.portfolio_shortage_rate(
        notice_counts, inputs.products(spark, data_dir)
    )


PORTFOLIO_SHORTAGE_RATE_SQL = f"""
WITH companies AS (
    SELECT min(company_name) AS company_name, count(DISTINCT product_ndc) AS short,
           list(DISTINCT lower(manufacturer)) AS labelers
    FROM {sql.CURRENT_NOTICES} WHERE company_name IS NOT NULL GROUP BY lower(company_name)
), sized AS (
    SELECT *, (SELECT count(*) FROM raw_ndc WHERE list_contains(labelers, lower(labeler_name))) AS listed FROM companies
)
SELECT company_name, short AS products_with_shortages, listed AS total_ndc_portfolio,
       {sql.percent("short", "listed")} AS shortage_rate_percent
FROM sized WHERE listed >= 5 ORDER BY 2 DESC, 1 LIMIT 20
"""


def analysis_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ten reports from one materialized enriched snapshot and return each output's row and column counts."""
    enriched = materialize(inputs.load_enriched(spark, data_dir), "enriched")
    snapshot = run_reports(
        enriched,
        inputs.products(spark, data_dir),
        inputs.create_empty_warehouse(spark),
        inputs.AS_OF,
    )
    return union_with_label(
        {name: table_shape(snapshot.table(name)) for name in sorted(snapshot.tables)},
        "report",
    )


ANALYSIS_REPORT_SUITE_SQL = " UNION ALL ".join(
    f"SELECT '{report}' AS report, count(*) AS row_count, {column_count} AS column_count FROM ({report_sql})"
    for report, column_count, report_sql in (
        ("top_manufacturers", 3, TOP_MANUFACTURERS_SQL),
        ("brand_vs_generic", 4, BRAND_VS_GENERIC_SQL),
        ("top_multi_package_products", 4, TOP_MULTI_PACKAGE_PRODUCTS_SQL),
        ("product_type_duration", 5, PRODUCT_TYPE_DURATION_SQL),
        ("package_type_shortages", 3, PACKAGE_TYPE_SHORTAGES_SQL),
        ("route_shortages", 3, ROUTE_SHORTAGES_SQL),
        ("match_rate", 3, MATCH_RATE_SQL),
        ("marketing_category_shortages", 4, MARKETING_CATEGORY_SHORTAGES_SQL),
        ("longest_current_shortages", 10, LONGEST_CURRENT_SHORTAGES_SQL),
        ("portfolio_shortage_rate", 4, PORTFOLIO_SHORTAGE_RATE_SQL),
    )
)
