"""Health, data-quality and constraint checks."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shortlens import schemas
from shortlens.frames import union_with_label
from shortlens.functions.dates import COMPACT_FORMAT, ISO_FORMAT, US_FORMAT
from shortlens.operators import constraints, flatten, profiling, quality
from shortlens.operators.views import VIEWS
from shortlens.plans import monitoring
from shortlens.plans.transform import rebuild_enriched
from shortlens.queries import inputs
from shortlens.queries import shared_sql as sql

log = logging.getLogger(__name__)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the four base tables."""
    return quality.table_row_counts(inputs.load_base_tables(spark, data_dir))


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in schemas.BASE_TABLES
)


def non_empty_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the enriched table is non-empty. Enrichment yields one row per notice, so only notices are read."""
    return quality.non_empty_check(inputs.notices(spark, data_dir))


NON_EMPTY_CHECK_SQL = f"""
SELECT 'shortages_with_ndc_status' AS check_name, if(count(*) = 0, 'FAIL', 'PASS') AS result, count(*) AS row_count
FROM {sql.ENRICHED}
"""


def latest_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum update date, compared lexicographically."""
    return quality.latest_update(inputs.notices(spark, data_dir))


LATEST_UPDATE_SQL = f"FROM {sql.ENRICHED} SELECT metric: 'latest_update_date', most_recent_update: max(update_date)"


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of notice-to-product join coverage."""
    return quality.join_coverage(inputs.load_counts_with_packages(spark, data_dir))


JOIN_COVERAGE_SQL = f"""
SELECT 'ndc_join_coverage' AS metric, count(*) AS total_rows, count(product_ndc) AS joined_rows,
       total_rows - joined_rows AS unjoined_rows, {sql.percent("joined_rows", "total_rows")} AS join_success_pct
FROM {sql.ENRICHED}
"""


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count notices with a missing package code, company name or status."""
    return quality.missing_values(inputs.notices(spark, data_dir))


MISSING_VALUES_SQL = " UNION ALL ".join(
    f"SELECT 'missing_{name}' AS metric, {sql.count_blank(name)} AS issue_count FROM raw_drug_shortages"
    for name in ("package_ndc", "company_name", "status")
)


def invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posting and update dates that are not eight digits."""
    return quality.invalid_dates(inputs.notices(spark, data_dir))


INVALID_DATES_SQL = " UNION ALL ".join(
    f"SELECT 'invalid_{name}' AS metric, {sql.count_malformed(name)} AS invalid_count FROM raw_drug_shortages"
    for name in ("initial_posting_date", "update_date")
)


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count notice IDs that occur more than once."""
    return quality.duplicate_ids(inputs.notices(spark, data_dir))


DUPLICATE_IDS_SQL = """
SELECT 'duplicate_shortage_ids' AS metric, count(DISTINCT shortage_id) AS duplicate_count
FROM (FROM raw_drug_shortages QUALIFY row_number() OVER (PARTITION BY shortage_id) = 2)
"""


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count notices by status, including null, to surface unexpected values."""
    return quality.status_summary(inputs.notices(spark, data_dir))


STATUS_SUMMARY_SQL = """
SELECT 'status_summary' AS metric, min(status) AS status, count(*) AS row_count
FROM raw_drug_shortages GROUP BY lower(status) ORDER BY 3 DESC, 2 NULLS FIRST
"""


def unmatched_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 highest-ID enriched notices with no matching product, for debugging join gaps."""
    return quality.get_unmatched_sample_from_base_tables(
        inputs.notices(spark, data_dir), inputs.packages(spark, data_dir)
    )


UNMATCHED_SAMPLE_SQL = f"""
SELECT shortage_id, package_ndc, shortage_generic_name, company_name, status
FROM {sql.RENUMBERED} WHERE product_ndc IS NULL ORDER BY 1 DESC LIMIT 15
"""


def monitoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the base tables, run all health and quality checks on the result and return the persisted report."""
    snapshot = inputs.load_and_transform(
        inputs.create_catalog_warehouse(spark), data_dir
    )
    try:
        report = monitoring.run_monitoring(
            snapshot, inputs.create_empty_warehouse(spark)
        )
    except monitoring.ChecksFailed as exc:
        log.warning("%s", exc)
        report = exc.report
    return report.select("check_name", "value", "text_value", "result")


MONITORING_REPORT_SQL = f"""
WITH figures (check_name, value) AS (
    SELECT 'tables_present', 5 UNION ALL SELECT 'views_present', 4
    UNION ALL SELECT 'rows_' || table_name, row_count FROM ({TABLE_ROW_COUNTS_SQL})
              WHERE table_name <> 'shortage_contacts'
    UNION ALL SELECT unnest(['rows_shortages_with_ndc', 'joined_rows', 'unjoined_rows', 'join_success_pct']),
                     unnest([total_rows, joined_rows, unjoined_rows, join_success_pct]) FROM ({JOIN_COVERAGE_SQL})
    UNION ALL {MISSING_VALUES_SQL} UNION ALL {INVALID_DATES_SQL} UNION ALL {DUPLICATE_IDS_SQL}
)
SELECT check_name, value::DOUBLE AS value, NULL::VARCHAR AS text_value,
       if(check_name = 'rows_shortages_with_ndc' AND value = 0, 'FAIL', 'PASS') AS result
FROM figures
UNION ALL SELECT metric, NULL, most_recent_update, 'PASS' FROM ({LATEST_UPDATE_SQL})
"""


def warehouse_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tables and views in a new warehouse after the load stage and after the transform stage."""
    warehouse = inputs.create_catalog_warehouse(spark)
    warehouse.publish(inputs.load_base_tables(spark, data_dir))
    health_after_load = monitoring.warehouse_health(warehouse.snapshot())
    rebuild_enriched(warehouse)
    health_after_transform = monitoring.warehouse_health(warehouse.snapshot())
    return union_with_label(
        {"loaded": health_after_load, "transformed": health_after_transform}, "stage"
    )


WAREHOUSE_HEALTH_SQL = f"""
SELECT stage, table_name AS relation_name, 'exists' AS status, row_count, if(row_count = 0, 'FAIL', 'PASS') AS result
FROM (SELECT unnest(['loaded', 'transformed']) AS stage, * FROM ({TABLE_ROW_COUNTS_SQL})
      UNION ALL SELECT 'transformed', 'shortages_with_ndc', count(*) FROM {sql.ENRICHED})
UNION ALL SELECT 'transformed', unnest({list(VIEWS)}), 'available', NULL, NULL
"""


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate product and package codes that would fail the directory release load."""
    feed = inputs.load_directory_feed(spark, data_dir)
    incoming_tables = {
        schemas.PRODUCTS: feed,
        schemas.PACKAGES: flatten.packages(feed, flatten.RECORD_NO),
    }
    return union_with_label(
        {
            table: constraints.primary_key_violations(incoming_tables[table], key)
            for table, key in schemas.PRIMARY_KEYS.items()
        }
    )


PRIMARY_KEY_VIOLATIONS_SQL = f"""
SELECT table_name, key_value, if(key_value IS NULL, 'null_key', 'repeated_key') AS violation, count(*) AS row_count,
       min(record_no) AS first_record_no
FROM (SELECT 'raw_ndc' AS table_name, product_ndc AS key_value, record_no FROM ndc_feed
      UNION ALL SELECT 'raw_ndc_packaging', package_ndc, record_no FROM {sql.FEED_PACKAGES})
GROUP BY 1, 2 HAVING key_value IS NULL OR row_count >= 2
"""


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan rows: packages without a product and contacts without a notice."""
    tables = inputs.load_base_tables(spark, data_dir)
    primary_keys = schemas.PRIMARY_KEYS | schemas.GENERATED_IDS
    orphans = {
        child: constraints.foreign_key_violations(
            tables[child], tables[parent], foreign_key, primary_keys[child]
        )
        for child, (parent, foreign_key) in schemas.FOREIGN_KEYS.items()
    }
    return union_with_label(orphans, "child_table")


FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT 'raw_ndc_packaging' AS child_table, package_ndc AS child_key, product_ndc AS missing_key
FROM raw_ndc_packaging ANTI JOIN raw_ndc USING (product_ndc) WHERE product_ndc IS NOT NULL
UNION ALL
SELECT 'shortage_contacts', contact_id::VARCHAR, package_ndc
FROM shortage_contacts ANTI JOIN raw_drug_shortages USING (package_ndc) WHERE package_ndc IS NOT NULL
"""


def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed values that exceed the warehouse's declared column lengths."""
    feeds = inputs.load_directory_feed(spark, data_dir), inputs.shortage_feed(
        spark, data_dir
    )
    incoming_tables = flatten.extract_base_rows(*feeds, flatten.RECORD_NO)
    for table in schemas.GENERATED_IDS:
        incoming_tables[table] = flatten.deduplicate_records(
            incoming_tables[table].select(
                *flatten.RECORD_NO, *schemas.MAX_WIDTHS[table]
            )
        )
    return union_with_label(
        {
            table: constraints.length_violations(incoming_tables[table], widths)
            for table, widths in schemas.MAX_WIDTHS.items()
        }
    )


LENGTH_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {width} AS max_width,
               {sql.count_where(f"length({name}) > {width}")} AS violation_count,
               max(length({name}))::INT AS longest_length
        FROM {source_sql}"""
    for table, source_sql in (
        (schemas.PRODUCTS, "ndc_feed"),
        (schemas.PACKAGES, sql.FEED_PACKAGES),
        (
            schemas.NOTICES,
            f"(SELECT * REPLACE (presentation AS dosage_form) FROM {sql.FEED_NOTICES})",
        ),
        (schemas.CONTACTS, f"{sql.FEED_NOTICES} WHERE contact_info <> ''"),
    )
    for name, width in schemas.MAX_WIDTHS[table].items()
)


def repeated_notice_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notices with the same package and posting date, distinguishing exact duplicates from conflicting rows."""
    return constraints.duplicate_notice_keys(inputs.notices(spark, data_dir))


REPEATED_NOTICE_KEYS_SQL = f"""
SELECT package_ndc, initial_posting_date, count(*) AS row_count,
       count(DISTINCT ({", ".join(schemas.NOTICE.names)})) AS variant_count,
       min(shortage_id) AS first_shortage_id, max(shortage_id) AS last_shortage_id
FROM raw_drug_shortages WHERE package_ndc IS NOT NULL AND initial_posting_date IS NOT NULL
GROUP BY 1, 2 HAVING row_count >= 2
"""


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the date formats used in notices, with the parsed date range for each format."""
    return profiling.date_format_profile(inputs.notices(spark, data_dir))


DATE_FORMAT_PROFILE_SQL = f"""
SELECT column_name,
       CASE WHEN coalesce(given, '') = '' THEN 'missing'
            WHEN {sql.parse_date("given", [COMPACT_FORMAT])} IS NOT NULL THEN 'compact'
            WHEN {sql.parse_date("given", [ISO_FORMAT])} IS NOT NULL THEN 'iso'
            WHEN {sql.parse_date("given", [US_FORMAT])} IS NOT NULL THEN 'us'
            WHEN regexp_replace(given, '[0-9]', '0', 'g') IN ('00000000', '0000-00-00', '00/00/0000') THEN 'impossible'
            ELSE 'other' END AS date_class,
       count(*) AS row_count, min({sql.parse_date("given")}) AS earliest, max({sql.parse_date("given")}) AS latest
FROM (SELECT unnest(['initial_posting_date', 'update_date']) AS column_name,
             unnest([initial_posting_date, update_date]) AS given
      FROM raw_drug_shortages)
GROUP BY 1, 2
"""
