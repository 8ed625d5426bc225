"""Queries that flatten and profile the parsed feeds."""

from pyspark.sql import DataFrame, SparkSession

from shortlens import schemas
from shortlens.operators import flatten, profiling
from shortlens.queries import inputs
from shortlens.queries import shared_sql as sql


def flatten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the directory records into a product table, including the four extra columns for analysts."""
    return flatten.flatten_products_wide(
        inputs.load_directory_feed(spark, data_dir), flatten.RECORD_NO
    )


FLATTEN_PRODUCTS_SQL = f"""
SELECT * EXCLUDE (packaging) REPLACE ({sql.join_list("route")} AS route, {sql.join_list("pharm_class")} AS pharm_class)
FROM ndc_feed
"""


def unnest_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the directory records' packaging arrays into one row per package, linked to its product."""
    packages_df = flatten.explode_packaging(
        inputs.load_directory_feed(spark, data_dir), flatten.RECORD_NO
    )
    return packages_df.withColumnRenamed(flatten.PACKAGE_POSITION, "position")


UNNEST_PACKAGES_SQL = f"FROM {sql.FEED_PACKAGES}"


def flatten_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten shortage records into the base notice table with normalized nulls and consecutive IDs in source order."""
    feed_df = inputs.shortage_feed(spark, data_dir)
    notices_df = flatten.normalize_nulls(
        flatten.deduplicate_records(
            flatten.extract_shortages(feed_df, flatten.RECORD_NO)
        )
    )
    record_numbers_df = flatten.deduplicate_records(feed_df.select(*flatten.RECORD_NO))
    return flatten.conform_to_table(
        notices_df, schemas.NOTICES, flatten.RECORD_NO, keys_from=record_numbers_df
    )


FLATTEN_NOTICES_SQL = f"""
SELECT row_number() OVER (ORDER BY record_no) AS shortage_id,
       {", ".join(f"{sql.normalize_nulls(name)} AS {name}" for name in schemas.NOTICE.names)}
FROM (SELECT * REPLACE (presentation AS dosage_form), NULL::VARCHAR AS reason FROM {sql.FEED_NOTICES})
"""


def extract_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the shortage records' contact details into a separate table, with IDs assigned in source order."""
    contacts_df = flatten.deduplicate_records(
        flatten.contacts(inputs.shortage_feed(spark, data_dir), flatten.RECORD_NO)
    )
    return flatten.conform_to_table(contacts_df, schemas.CONTACTS, flatten.RECORD_NO)


EXTRACT_CONTACTS_SQL = f"""
SELECT row_number() OVER (ORDER BY record_no) AS contact_id, package_ndc, contact_info
FROM {sql.FEED_NOTICES} WHERE contact_info <> ''
"""


def distinct_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct contacts for each package."""
    return flatten.extract_distinct_contacts(inputs.shortage_feed(spark, data_dir))


DISTINCT_CONTACTS_SQL = """
SELECT DISTINCT package_ndc, contact_info FROM shortage_feed WHERE package_ndc IS NOT NULL AND contact_info IS NOT NULL
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directory release's row and column counts and the null fraction of each product column."""
    return profiling.null_profile(
        inputs.load_directory_feed(spark, data_dir).select(*schemas.WIDE_PRODUCT.names)
    )


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS row_count, 15 AS column_count,
               count(*) - count({name}) AS null_count, null_count / nullif(row_count, 0) AS null_fraction
        FROM ndc_feed""" for name in schemas.WIDE_PRODUCT.names
)


def packages_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products with the most package records in the directory release."""
    return profiling.packages_per_product(
        flatten.packages(inputs.load_directory_feed(spark, data_dir))
    )


PACKAGES_PER_PRODUCT_SQL = f"""
SELECT product_ndc, count(*) AS package_count FROM {sql.FEED_PACKAGES}
WHERE product_ndc IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5
"""
