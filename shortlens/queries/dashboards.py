"""Queries for individual dashboard panels and full dashboard refreshes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shortlens.frames import union_with_label
from shortlens.functions.dates import COMPACT_FORMAT, ISO_FORMAT
from shortlens.operators import dashboards
from shortlens.plans import reporting
from shortlens.queries import inputs, reports, views
from shortlens.queries import shared_sql as sql


def shortage_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs over all notices: total shortages, affected companies and products, and current shortages."""
    return dashboards.shortage_overview(
        inputs.load_counts_with_packages(spark, data_dir, "company_name", "status")
    )


SHORTAGE_OVERVIEW_SQL = f"""
SELECT count(*) AS total_shortages, {sql.COMPANY_COUNT} AS affected_manufacturers,
       count(DISTINCT product_ndc) AS affected_products, {sql.count_where(sql.CURRENT)} AS current_shortages
FROM {sql.ENRICHED}
"""


def manufacturer_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 companies by number of packages currently in shortage."""
    return dashboards.manufacturer_leaderboard(
        inputs.load_counts_with_packages(spark, data_dir, "company_name", "status")
    )


MANUFACTURER_LEADERBOARD_SQL = (
    f"FROM ({views.CURRENT_MANUFACTURER_RISK_SQL}) ORDER BY 2 DESC, 1 LIMIT 15"
)


def brand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current branded and generic shortages, without filtering on dates."""
    return dashboards.brand_counts(
        inputs.load_counts_with_products(spark, data_dir, "status")
    )


BRAND_COUNTS_SQL = f"""
SELECT {sql.DRUG_TYPE} AS drug_type, count(*) AS shortage_count FROM {sql.CURRENT_NOTICES} GROUP BY 1
"""


def brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the branded and generic shares of current shortages."""
    return dashboards.brand_share(
        inputs.load_counts_with_products(spark, data_dir, "status")
    )


BRAND_SHARE_SQL = f"""
SELECT count(nullif(brand_name, '')) AS branded_count, count(*) - branded_count AS generic_count,
       round_even(1000 * branded_count / greatest(count(*), 1), 0) / 10 AS branded_pct,
       round_even(1000 * generic_count / greatest(count(*), 1), 0) / 10 AS generic_pct
FROM {sql.CURRENT_NOTICES}
"""


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current shortages per administration route category."""
    return dashboards.route_counts(
        inputs.load_counts_with_products(spark, data_dir, "status")
    )


ROUTE_COUNTS_SQL = (
    f"SELECT * EXCLUDE (products_affected) FROM ({reports.ROUTE_SHORTAGES_SQL})"
)


def product_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current shortages and companies per product type, without filtering on dates."""
    return dashboards.product_type_counts(
        inputs.load_counts_with_products(spark, data_dir, "company_name", "status")
    )


PRODUCT_TYPE_COUNTS_SQL = f"""
SELECT min(product_type) AS product_type, count(*) AS shortage_count, {sql.COMPANY_COUNT} AS manufacturers
FROM {sql.CURRENT_NOTICES} WHERE product_type IS NOT NULL GROUP BY lower(product_type) ORDER BY 2 DESC, 1
"""


def shortage_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return details of the 50 longest-running current shortages."""
    return dashboards.shortage_details(
        inputs.load_oldest_enriched(spark, data_dir), inputs.AS_OF
    )


SHORTAGE_DETAILS_SQL = f"""
SELECT * EXCLUDE (ndc_labeler, administration_route, posted_date) RENAME (generic_name AS drug_name)
FROM ({reports.LONGEST_CURRENT_SHORTAGES_SQL})
"""


def shortage_details_export(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """Export the shortage details to a single CSV file and read it back. ``limit`` ranges from 10 to 100 rows."""
    output = inputs.create_empty_warehouse(spark)
    return reporting.export_details(
        inputs.load_oldest_enriched(spark, data_dir, limit), output, inputs.AS_OF, limit
    )


SHORTAGE_DETAILS_EXPORT_SQL = f"""
SELECT nullif(COLUMNS(* EXCLUDE (days_active)), ''), days_active FROM ({SHORTAGE_DETAILS_SQL})
"""


def brand_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean age of current branded and generic shortages, parsing both compact and ISO dates."""
    return dashboards.brand_duration(
        inputs.load_counts_with_ages(
            spark, data_dir, "status", formats=dashboards.DATE_FORMATS
        )
    )


def _brand_duration_sql(notices: str) -> str:
    return f"""
    SELECT if(brand_name <> '', 'Branded', 'Generic/Unbranded') AS drug_type, count(*) AS shortage_count,
           {sql.rounded_ratio("10 * sum(days)", "count(days)")} / 10 AS avg_days_active
    FROM (SELECT *, {sql.TODAY} - {sql.parse_date("initial_posting_date", [COMPACT_FORMAT, ISO_FORMAT])} AS days FROM {notices})
    WHERE initial_posting_date IS NOT NULL GROUP BY 1
    """


BRAND_DURATION_SQL = _brand_duration_sql(sql.CURRENT_NOTICES)


def package_vulnerability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shortages of any status per package type."""
    return dashboards.package_vulnerability(
        inputs.load_counts_with_packages(spark, data_dir), only_current=False
    )


PACKAGE_VULNERABILITY_SQL = f"""
SELECT {sql.PACKAGE_TYPE} AS package_type, count(*) AS shortage_count
FROM {sql.ENRICHED} WHERE package_description IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the main dashboard panels from one snapshot and return their metrics as ``panel, label, value``."""
    counts_df = inputs.load_counts_with_products(
        spark, data_dir, "company_name", "status"
    )
    snapshot = reporting.refresh_dashboard(
        counts_df, inputs.create_empty_warehouse(spark)
    )
    panels = {
        "overview": snapshot.table("overview").unpivot([], None, "label", "value")
    }
    for name in ("manufacturer", "brand", "product_type", "route"):
        panel_df = snapshot.table(name)
        panels[name] = panel_df.select(*panel_df.columns[:2]).toDF("label", "value")
    return union_with_label(panels, "panel")


DASHBOARD_REFRESH_SQL = f"""
SELECT 'overview' AS panel, * FROM (UNPIVOT ({SHORTAGE_OVERVIEW_SQL}) ON COLUMNS(*) INTO NAME label VALUE value)
UNION ALL SELECT 'manufacturer', company_name, current_affected_packages FROM ({MANUFACTURER_LEADERBOARD_SQL})
UNION ALL SELECT 'brand', * FROM ({BRAND_COUNTS_SQL})
UNION ALL SELECT 'product_type', product_type, shortage_count FROM ({PRODUCT_TYPE_COUNTS_SQL})
UNION ALL SELECT 'route', * FROM ({ROUTE_COUNTS_SQL})
"""


def headline_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the manufacturer risk, brand duration and package vulnerability panels, and return their union."""
    counts_df = inputs.load_counts_with_ages(
        spark, data_dir, "company_name", "status", formats=dashboards.DATE_FORMATS
    )
    snapshot = reporting.refresh_headlines(
        counts_df, inputs.create_empty_warehouse(spark)
    )
    null_age = lit(None).cast("double")
    panels = {
        "brand": snapshot.table("headline_brand"),
        "package": snapshot.table("headline_package").select("*", null_age),
        "manufacturer": snapshot.table("headline_manufacturer").select(
            lit(True), "company_name", "current_affected_packages", null_age
        ),
    }
    value_cols = ("label", "item_count", "avg_days_active")
    combined_df = union_with_label(
        {name: df.toDF("only_current", *value_cols) for name, df in panels.items()},
        "panel",
    )
    return combined_df.select("only_current", "panel", *value_cols)


HEADLINE_DASHBOARD_SQL = f"""
SELECT true AS only_current, 'brand' AS panel, * RENAME (drug_type AS label, shortage_count AS item_count)
FROM ({BRAND_DURATION_SQL})
UNION ALL SELECT false, 'brand', * FROM ({_brand_duration_sql(sql.ENRICHED)})
UNION ALL SELECT true, 'package', package_type, shortage_count, NULL FROM ({reports.PACKAGE_TYPE_SHORTAGES_SQL})
UNION ALL SELECT false, 'package', *, NULL FROM ({PACKAGE_VULNERABILITY_SQL})
UNION ALL SELECT true, 'manufacturer', company_name, current_affected_packages, NULL
          FROM ({MANUFACTURER_LEADERBOARD_SQL})
"""


def shortage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current shortages by drug type, package type and product type, with all subtotals."""
    return dashboards.shortage_cube(
        inputs.load_counts_with_products(spark, data_dir, "company_name", "status")
    )


SHORTAGE_CUBE_SQL = f"""
SELECT coalesce(drug, 'ALL') AS drug_type, coalesce(container, 'ALL') AS package_type,
       coalesce(kind, 'ALL') AS product_type, count(*) AS shortage_count, {sql.COMPANY_COUNT} AS manufacturers,
       count(DISTINCT package_ndc) AS packages
FROM (SELECT *, {sql.DRUG_TYPE} AS drug, {sql.PACKAGE_TYPE} AS container,
             coalesce(lower(product_type), 'unknown') AS kind
      FROM {sql.CURRENT_NOTICES})
GROUP BY CUBE (drug, container, kind) HAVING count(*) > 0
"""
