"""Queries on the wide analytics model: shortage records joined directly to the new NDC directory release."""

from pyspark.sql import DataFrame, SparkSession

from shortlens.frames import union_with_label
from shortlens.operators import flatten, wide
from shortlens.operators.profiling import table_shape
from shortlens.plans.reporting import WIDE_JOIN, export_wide_model
from shortlens.queries import inputs
from shortlens.queries import shared_sql as sql


def _build_wide_model(spark: SparkSession, data_dir: str) -> wide.WideModel:
    return wide.WideModel.of(
        inputs.shortage_feed(spark, data_dir),
        inputs.load_directory_feed(spark, data_dir),
    )


def enrich_shortages_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide table: each shortage record left-joined to every directory listing of its package."""
    return _build_wide_model(spark, data_dir).rows()


ENRICH_SHORTAGES_WIDE_SQL = f"FROM {sql.WIDE_ROWS}"


def wide_model_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the wide model's five tables to CSV and return the wide table read back from the export."""
    feed_dfs = inputs.shortage_feed(spark, data_dir), inputs.load_directory_feed(
        spark, data_dir
    )
    return export_wide_model(*feed_dfs, inputs.create_empty_warehouse(spark)).table(
        WIDE_JOIN
    )


WIDE_MODEL_EXPORT_SQL = (
    f"SELECT record_no, nullif(COLUMNS(* EXCLUDE (record_no)), '') FROM {sql.WIDE_ROWS}"
)


def wide_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts of the wide model's product, notice and joined tables, to estimate export size."""
    model = _build_wide_model(spark, data_dir)
    return union_with_label(
        {
            "wide_products": table_shape(
                flatten.flatten_products_wide(
                    inputs.load_directory_feed(spark, data_dir)
                )
            ),
            "wide_notices": table_shape(
                flatten.deduplicate_records(model.notices).drop("record_no")
            ),
            WIDE_JOIN: wide.wide_shape(model),
        }
    )


WIDE_TABLE_SHAPES_SQL = f"""
SELECT 'wide_products' AS table_name, count(*) AS row_count, 15 AS column_count FROM ndc_feed
UNION ALL SELECT 'wide_notices', count(*), 15 FROM {sql.FEED_NOTICES}
UNION ALL SELECT 'wide_shortages', count(*), 20 FROM {sql.WIDE_ROWS}
"""


def unmatched_feed_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shortage records with no matching package in the directory release."""
    return wide.unmatched_shortages(_build_wide_model(spark, data_dir))


UNMATCHED_FEED_NOTICES_SQL = f"""
SELECT record_no, package_ndc, generic_name, company_name FROM {sql.WIDE_ROWS} WHERE product_ndc IS NULL
"""


def match_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched wide-table rows, showing the join fan-out caused by duplicate packages."""
    return wide.match_flag_counts(_build_wide_model(spark, data_dir))


MATCH_FLAG_COUNTS_SQL = f"""
SELECT product_ndc IS NULL AS is_unmatched, count(*) AS row_count, count(DISTINCT record_no) AS record_count
FROM {sql.WIDE_ROWS} GROUP BY 1
"""


def notice_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wide-table rows for each status and for the top ten therapeutic categories, dosage forms and companies."""
    return wide.value_counts(_build_wide_model(spark, data_dir))


NOTICE_VALUE_COUNTS_SQL = f"""
SELECT column_name, value, count(*) AS row_count
FROM (UNPIVOT {sql.WIDE_ROWS} ON status, therapeutic_category, dosage_form, company_name
      INTO NAME column_name VALUE value)
GROUP BY 1, 2
QUALIFY column_name = 'status' OR row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value) <= 10
"""


def status_by_top_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wide-table rows by status for the ten companies with the most rows, including zero counts."""
    return wide.status_by_top_manufacturer(_build_wide_model(spark, data_dir))


STATUS_BY_TOP_MANUFACTURER_SQL = f"""
WITH kept AS (
    FROM {sql.WIDE_ROWS}
    WHERE status IS NOT NULL AND company_name IN (
        SELECT company_name FROM {sql.WIDE_ROWS} WHERE company_name IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10)
), grid AS (
    SELECT company_name, unnest((SELECT list(DISTINCT status) FROM kept)) AS status FROM kept GROUP BY company_name
)
SELECT company_name, status, count(record_no) AS row_count
FROM grid LEFT JOIN kept USING (company_name, status) GROUP BY 1, 2
"""


def status_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot row counts by status for the ten companies with the most rows, grouping non-standard ones as ``other``."""
    return wide.status_crosstab(_build_wide_model(spark, data_dir))


STATUS_CROSSTAB_SQL = f"""
SELECT company_name, {", ".join(f"count(*) FILTER (status = '{status}') AS {status}" for status in wide.STANDARD_STATUSES)},
       count(*) FILTER (status IS NULL OR status NOT IN {wide.STANDARD_STATUSES}) AS other
FROM {sql.WIDE_ROWS} WHERE company_name IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10
"""


def shortage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wide-table row's parsed posting and update dates and the number of days between them."""
    return wide.shortage_durations(_build_wide_model(spark, data_dir))


SHORTAGE_DURATIONS_SQL = f"""
SELECT record_no, product_ndc, {sql.POSTED_ON} AS posted_on, {sql.UPDATED_ON} AS updated_on,
       updated_on - posted_on AS duration_days
FROM {sql.WIDE_ROWS}
"""


def duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of the shortage durations."""
    return wide.duration_summary(_build_wide_model(spark, data_dir))


DURATION_SUMMARY_SQL = f"""
SELECT count(d) AS duration_count, avg(d) AS mean_days, stddev_samp(d) AS std_days, min(d) AS min_days,
       quantile_cont(d, 0.25) AS p25_days, quantile_cont(d, 0.5) AS median_days, quantile_cont(d, 0.75) AS p75_days,
       max(d) AS max_days
FROM (SELECT duration_days AS d FROM ({SHORTAGE_DURATIONS_SQL}))
"""


def package_shortage_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide model's distinct package-level shortages with an ``is_current`` flag."""
    return wide.package_shortage_listing(_build_wide_model(spark, data_dir))


PACKAGE_SHORTAGE_LISTING_SQL = f"""
SELECT DISTINCT generic_name, company_name, status, description, product_ndc, package_ndc,
       status IS NOT DISTINCT FROM 'Current' AS is_current
FROM {sql.WIDE_ROWS}
"""


def product_package_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wide-model products with multiple affected packages, and the first company that reported each."""
    return wide.product_package_counts(_build_wide_model(spark, data_dir))


PRODUCT_PACKAGE_COUNTS_SQL = f"""
SELECT product_ndc, generic_name, count(DISTINCT package_ndc) AS affected_packages,
       first(company_name ORDER BY record_no) FILTER (company_name IS NOT NULL) AS manufacturer
FROM {sql.WIDE_ROWS} WHERE product_ndc IS NOT NULL AND generic_name IS NOT NULL
GROUP BY 1, 2 HAVING affected_packages >= 2
"""


def manufacturer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each company's affected packages and products in the wide model, overall and for current shortages."""
    return wide.manufacturer_exposure(_build_wide_model(spark, data_dir))


MANUFACTURER_EXPOSURE_SQL = f"""
SELECT company_name, count(DISTINCT package) AS affected_packages, count(DISTINCT product) AS affected_products,
       count(DISTINCT package) FILTER (status = 'Current') AS current_affected_packages,
       count(DISTINCT product) FILTER (status = 'Current') AS current_affected_products
FROM (SELECT *, package_ndc AS package, product_ndc AS product FROM {sql.WIDE_ROWS})
GROUP BY 1 HAVING company_name IS NOT NULL
"""
