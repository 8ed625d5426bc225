"""Queries for the enriched shortages table and its views."""

from pyspark.sql import DataFrame, SparkSession

from shortlens import schemas
from shortlens.operators import views
from shortlens.plans.catalog import MANUFACTURER_SCORECARD
from shortlens.queries import inputs
from shortlens.queries import shared_sql as sql


def build_enriched_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all notices with their package and product details, register the views, and return the stored table."""
    return inputs.load_and_transform(
        inputs.create_empty_warehouse(spark), data_dir
    ).table(schemas.ENRICHED)


BUILD_ENRICHED_SHORTAGES_SQL = f"FROM {sql.RENUMBERED}"


def current_package_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current package-level shortages with duplicate notices removed."""
    return views.current_package_shortages(
        inputs.notices(spark, data_dir), inputs.packages(spark, data_dir)
    )


CURRENT_PACKAGE_SHORTAGES_SQL = f"""
SELECT min(shortage_generic_name) AS generic_name, min(company_name) AS company_name, min(status) AS status,
       min(product_ndc) AS product_ndc, package_ndc, min(package_description) AS package_description,
       min(therapeutic_category) AS therapeutic_category, initial_posting_date, update_date
FROM {sql.CURRENT_NOTICES}
GROUP BY package_ndc, lower(shortage_generic_name), lower(company_name), lower(therapeutic_category),
         initial_posting_date, update_date
"""


def multi_package_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose shortages affect more than one package."""
    return views.multi_package_shortages(
        inputs.load_counts_with_packages(
            spark, data_dir, "generic_name", "company_name"
        )
    )


MULTI_PACKAGE_SHORTAGES_SQL = f"""
SELECT product_ndc, min(shortage_generic_name) AS generic_name, min(company_name) AS manufacturer,
       count(DISTINCT package_ndc) AS affected_packages
FROM {sql.ENRICHED}
GROUP BY product_ndc, lower(shortage_generic_name), lower(company_name)
HAVING product_ndc IS NOT NULL AND affected_packages >= 2
"""


def manufacturer_risk_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each company's all-time affected packages and products, and its packages currently in shortage."""
    return views.manufacturer_risk_analysis(
        inputs.load_counts_with_packages(spark, data_dir, "company_name", "status")
    )


MANUFACTURER_RISK_ANALYSIS_SQL = f"""
SELECT min(spelling) AS company_name, count(package_ndc) AS affected_packages,
       count(DISTINCT product_ndc) AS affected_products,
       count(package_ndc) FILTER (is_short) AS current_shortage_packages
FROM (SELECT lower(company_name) AS company, package_ndc, product_ndc, min(company_name) AS spelling,
             bool_or({sql.CURRENT}) AS is_short
      FROM {sql.ENRICHED} GROUP BY ALL)
GROUP BY company HAVING company IS NOT NULL
"""


def current_manufacturer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each company's packages and products currently in shortage."""
    return views.current_manufacturer_risk(
        inputs.load_counts_with_packages(spark, data_dir, "company_name", "status")
    )


CURRENT_MANUFACTURER_RISK_SQL = f"""
SELECT min(spelling) AS company_name, count(package_ndc) AS current_affected_packages,
       count(DISTINCT product_ndc) AS current_affected_products
FROM (SELECT lower(company_name) AS company, package_ndc, product_ndc, min(company_name) AS spelling
      FROM {sql.CURRENT_NOTICES} GROUP BY ALL)
GROUP BY company HAVING company IS NOT NULL
"""


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the enriched table and its views, then build a manufacturer scorecard from them with Spark SQL."""
    inputs.load_and_transform(inputs.create_empty_warehouse(spark), data_dir)
    return spark.sql(MANUFACTURER_SCORECARD)


SQL_OVER_VIEWS_SQL = f"""
SELECT lower(present.company_name) AS company_key, affected_packages, current_affected_packages,
       current_affected_products,
       (SELECT count(*) FROM ({MULTI_PACKAGE_SHORTAGES_SQL}) WHERE lower(manufacturer) = lower(present.company_name))
           AS multi_package_groups,
       rank() OVER (ORDER BY current_affected_packages DESC) AS risk_rank
FROM ({CURRENT_MANUFACTURER_RISK_SQL}) AS present
JOIN ({MANUFACTURER_RISK_ANALYSIS_SQL}) AS ever ON lower(ever.company_name) = lower(present.company_name)
"""
