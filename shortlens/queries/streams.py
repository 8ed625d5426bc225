"""Streaming queries. Each processes all available input in the data directory and returns the final stored table."""

from pyspark.sql import DataFrame, SparkSession

from shortlens import schemas
from shortlens.queries import inputs
from shortlens.queries import shared_sql as sql
from shortlens.sources.tables import stream_table
from shortlens.streaming import documents, notices


def _stream_shortage_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "shortage_feed")


def _latest_sql(key: str) -> str:
    newest_first = f"{sql.UPDATED_ON} DESC NULLS LAST, record_no DESC"
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {newest_first}) = 1"


def stream_ingest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landed JSON file exactly once and return the log of loaded and quarantined files."""
    warehouse = inputs.create_empty_warehouse(spark)
    documents.ingest_landing(
        inputs.restore_files(spark, data_dir, "feed_documents", schemas.FEEDS),
        warehouse,
    )
    return warehouse.table(documents.INGESTED_FILES)


STREAM_INGEST_DOCUMENTS_SQL = f"""
SELECT file_name, feed, if(records IS NULL, 'quarantined', 'loaded') AS status,
       coalesce(len(records), 0) AS record_count, coalesce(packages, 0)::BIGINT AS package_count
FROM {sql.DOCUMENTS}
LEFT JOIN (SELECT file_name, sum(len(packaging)) AS packages FROM {sql.DOCUMENT_RECORDS} WHERE feed = 'ndc' GROUP BY 1)
    USING (file_name)
WHERE feed IN ('ndc', 'shortages')
"""


def stream_enrich_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streaming shortage records with NDC directory details, deduplicating redelivered records."""
    warehouse = inputs.create_empty_warehouse(spark)
    directory_dfs = inputs.packages(spark, data_dir), inputs.products(spark, data_dir)
    notices.enrich_notices(
        _stream_shortage_feed(spark, data_dir), *directory_dfs, warehouse
    ).awaitTermination()
    return warehouse.table(notices.ENRICHED_RECORDS)


STREAM_ENRICH_NOTICES_SQL = f"""
SELECT record_no, package_ndc, company_name, status, update_date, product_ndc, description AS package_description,
       labeler_name AS manufacturer, brand_name, route, product_ndc IS NOT NULL AS is_matched
FROM {sql.FEED_NOTICES} LEFT JOIN raw_ndc_packaging USING (package_ndc) LEFT JOIN raw_ndc USING (product_ndc)
"""


def stream_package_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each package's latest reported status and availability from the shortage feed."""
    warehouse = inputs.create_empty_warehouse(spark)
    notices.track_package_status(
        _stream_shortage_feed(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.table(notices.PACKAGE_STATUS)


STREAM_PACKAGE_STATUS_SQL = f"""
SELECT package_ndc, record_no, company_name, status, availability, update_date,
       make_timestamp(min(epoch_us(landed_at)) OVER (PARTITION BY package_ndc)) AS first_landed_at
FROM shortage_feed WHERE package_ndc IS NOT NULL {_latest_sql("package_ndc")}
"""


def stream_manufacturer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each company's current shortage exposure as notices are posted, revised and resolved."""
    warehouse = inputs.create_empty_warehouse(spark)
    packages_df = inputs.packages(spark, data_dir)
    notices.track_manufacturer_risk(
        _stream_shortage_feed(spark, data_dir), packages_df, warehouse
    ).awaitTermination()
    return warehouse.table(notices.LIVE_RISK)


STREAM_MANUFACTURER_RISK_SQL = f"""
SELECT lower(company_name) AS company_key, count(*) AS current_notices,
       current_affected_packages: count(DISTINCT package_ndc), current_affected_products: count(DISTINCT product_ndc)
FROM (FROM shortage_feed WHERE package_ndc IS NOT NULL AND initial_posting_date IS NOT NULL
      {_latest_sql("package_ndc, initial_posting_date")})
LEFT JOIN raw_ndc_packaging USING (package_ndc)
WHERE {sql.CURRENT} AND company_key IS NOT NULL GROUP BY 1
"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track join coverage, missing keys and malformed dates in the stream, per landing day."""
    warehouse = inputs.create_empty_warehouse(spark)
    notices.monitor_quality(
        _stream_shortage_feed(spark, data_dir),
        inputs.packages(spark, data_dir),
        warehouse,
    ).awaitTermination()
    return warehouse.table(notices.DAILY_QUALITY)


STREAM_QUALITY_MONITOR_SQL = f"""
SELECT make_timestamp(epoch_us(landed_at))::DATE AS landing_day, count(*) AS total_rows,
       count(product_ndc) AS joined_rows, {sql.percent("joined_rows", "total_rows")} AS join_success_pct,
       {sql.count_blank("package_ndc")} AS missing_package_ndc,
       {sql.count_blank("company_name")} AS missing_company_name, {sql.count_blank("status")} AS missing_status,
       {sql.count_malformed("initial_posting_date")} AS invalid_initial_posting_date,
       {sql.count_malformed("update_date")} AS invalid_update_date
FROM {sql.FEED_NOTICES} LEFT JOIN raw_ndc_packaging USING (package_ndc) GROUP BY 1
"""
