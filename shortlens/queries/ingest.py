"""File-based ingestion queries. Source files are stored as table rows, so each query first restores them to a directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce

from shortlens import schemas
from shortlens.frames import union_with_label
from shortlens.operators.profiling import completeness_profile
from shortlens.plans import loading, staging
from shortlens.queries import inputs
from shortlens.queries import shared_sql as sql
from shortlens.scratch import materialize, scratch_folder
from shortlens.sources.feeds import LINEAGE_COLUMNS, read_feed, read_zipped_feed
from shortlens.sources.files import land_files, list_files
from shortlens.sources.tables import read_table

log = logging.getLogger(__name__)


def etl_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from ZIP archives and return the main columns of the persisted enriched table."""
    landing_dir = inputs.restore_files(spark, data_dir, "feed_archives", schemas.FEEDS)
    snapshot = loading.full_refresh(landing_dir, inputs.create_empty_warehouse(spark))
    return snapshot.table(schemas.ENRICHED).select(
        "shortage_id",
        "package_ndc",
        "company_name",
        "status",
        "initial_posting_date",
        "package_description",
        "product_ndc",
        "manufacturer",
        "brand_name",
    )


def extract_feed_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all downloaded ZIP archives, reporting each archive's contents or flagging it as corrupt."""
    landing_dir = scratch_folder(spark, "landing")
    materialize(
        land_files(
            read_table(spark, data_dir, "feed_archives"), landing_dir, "content"
        ),
        "receipts",
    )
    return staging.extract_downloads(
        landing_dir, inputs.create_empty_warehouse(spark)
    ).drop("path", "problem")


def read_zipped_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed shortage records directly from the ZIP archives, including lineage columns."""
    feed = schemas.SHORTAGE_FEED
    landing_dir = inputs.restore_files(spark, data_dir, "feed_archives", [feed])
    return staging.read_landed_feed(
        landing_dir, feed, read_zipped_feed, inputs.create_empty_warehouse(spark)
    ).select(
        *LINEAGE_COLUMNS,
        "package_ndc",
        "generic_name",
        "company_name",
        "status",
        "initial_posting_date",
        "update_date",
        "presentation",
        "therapeutic_category",
        "contact_info",
    )


def read_directory_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed product records from whole-file JSON documents with inconsistently typed or missing fields."""
    feed = schemas.DIRECTORY_FEED
    landing_dir = inputs.restore_files(spark, data_dir, "feed_documents", [feed])
    return staging.read_landed_feed(
        landing_dir, feed, read_feed, inputs.create_empty_warehouse(spark)
    ).select(
        "file_name",
        "position",
        "product_ndc",
        "generic_name",
        "labeler_name",
        "brand_name",
        "product_type",
        "marketing_start_date",
        "finished",
        "route",
        "pharm_class",
        coalesce(array_compact("packaging.package_ndc"), array()).alias(
            "package_codes"
        ),
    )


def _text_list_sql(field: str) -> str:
    return f"""CASE WHEN json_type(record, '$.{field}') = 'ARRAY' THEN json_extract_string(record, '$.{field}[*]')
                    WHEN json_type(record, '$.{field}') <> 'NULL' THEN [record ->> '{field}'] END"""


READ_DIRECTORY_DOCUMENTS_SQL = f"""
SELECT file_name, position, record ->> 'product_ndc' AS product_ndc, record ->> 'generic_name' AS generic_name,
       record ->> 'labeler_name' AS labeler_name, record ->> 'brand_name' AS brand_name,
       record ->> 'product_type' AS product_type, record ->> 'marketing_start_date' AS marketing_start_date,
       CASE WHEN json_type(record, '$.finished') = 'BOOLEAN' THEN (record ->> 'finished') = 'true' END AS finished,
       {_text_list_sql("route")} AS route, {_text_list_sql("pharm_class")} AS pharm_class,
       [p ->> 'package_ndc' FOR p IN coalesce(packaging, []) IF (p ->> 'package_ndc') IS NOT NULL] AS package_codes
FROM {sql.DOCUMENT_RECORDS} WHERE feed = 'ndc'
"""


def stage_feeds_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten both JSON feeds into the four staging CSV outputs and return row and populated-value counts per column."""
    landing_dir = inputs.restore_files(spark, data_dir, "feed_documents", schemas.FEEDS)
    staged = staging.stage_feeds(landing_dir, inputs.create_empty_warehouse(spark))
    return union_with_label(
        {
            name: completeness_profile(staged.table(name))
            for name in schemas.STAGING_OUTPUTS.values()
        },
        "output_name",
    )


STAGE_FEEDS_TO_CSV_SQL = f"WITH records AS MATERIALIZED {sql.DOCUMENT_RECORDS} " + " UNION ALL ".join(
    f"""SELECT '{schemas.STAGING_OUTPUTS[table]}' AS output_name, '{name}' AS column_name, count(*) AS row_count,
               count(nullif({derived_columns.get(name) or f"record ->> '{name}'"}, '')) AS filled_count
        FROM {source_sql}"""
    for table, source_sql, derived_columns in (
        (
            schemas.PRODUCTS,
            "records WHERE feed = 'ndc'",
            {"route": sql.join_list(_text_list_sql("route"))},
        ),
        (
            schemas.PACKAGES,
            "(SELECT record AS parent, unnest(packaging) AS record FROM records WHERE feed = 'ndc')",
            {"product_ndc": "parent ->> 'product_ndc'"},
        ),
        (
            schemas.NOTICES,
            "records WHERE feed = 'shortages'",
            {
                "therapeutic_category": sql.join_list(
                    _text_list_sql("therapeutic_category")
                ),
                "dosage_form": "record ->> 'presentation'",
                "reason": "NULL",
            },
        ),
        (
            schemas.CONTACTS,
            "records WHERE feed = 'shortages' AND (record ->> 'contact_info') <> ''",
            {},
        ),
    )
    for name in schemas.STAGED[table].names
)


def read_staged_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged notice CSV files with an explicit schema, normalizing nulls and numbering rows in load order."""
    table = schemas.NOTICES
    staging_dir = inputs.restore_files(spark, data_dir, "staged_files", [table])
    return loading.staged_table(list_files(spark, f"{staging_dir}/{table}"), table)


def load_staged_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically load the staging CSV files into an empty warehouse and return a per-table load summary."""
    staging_dir = inputs.restore_files(
        spark, data_dir, "staged_files", schemas.BASE_TABLES
    )
    try:
        return loading.load_staged(staging_dir, inputs.create_empty_warehouse(spark))
    except loading.LoadRefused as exc:
        log.warning("Load refused: %s", exc)
        return exc.summary
