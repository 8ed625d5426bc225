"""Queries that apply new feeds to an existing warehouse: diff, upsert and full refresh."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shortlens import schemas
from shortlens.frames import union_with_label
from shortlens.operators import releases
from shortlens.operators.joins import lookup_join
from shortlens.operators.quality import table_row_counts
from shortlens.plans import loading, merging
from shortlens.queries import inputs
from shortlens.queries import shared_sql as sql
from shortlens.queries.quality import TABLE_ROW_COUNTS_SQL
from shortlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = inputs.create_empty_warehouse(spark)
    inputs.link_base_tables(warehouse, data_dir).commit()
    return warehouse


def directory_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products added, removed or changed by the new directory release."""
    release_products = releases.get_release_products(
        inputs.load_directory_feed(spark, data_dir)
    )
    return releases.diff_directory(inputs.products(spark, data_dir), release_products)


_CHANGED_COLUMNS = ", ".join(
    f"if(loaded.{name} IS DISTINCT FROM released.{name}, '{name}', NULL)"
    for name in schemas.PRODUCT.names[1:]
)

DIRECTORY_RELEASE_DIFF_SQL = f"""
SELECT product_ndc,
       if(loaded.product_ndc IS NULL, 'added', if(released.product_ndc IS NULL, 'removed', 'changed')) AS change_type,
       if(change_type = 'changed', list_sort(list_distinct([{_CHANGED_COLUMNS}])), []) AS changed_columns
FROM raw_ndc AS loaded FULL JOIN {sql.RELEASE_PRODUCTS} AS released USING (product_ndc)
WHERE change_type <> 'changed' OR len(changed_columns) > 0
"""


def rematch_after_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existing notices that would gain, lose or change their product match under the new directory release."""
    release = releases.validate_release(inputs.load_directory_feed(spark, data_dir))
    return releases.find_match_changes(
        inputs.notices(spark, data_dir),
        inputs.packages(spark, data_dir),
        release.packages,
    )


REMATCH_AFTER_RELEASE_SQL = f"""
SELECT shortage_id, notice.package_ndc, notice.product_ndc AS old_product_ndc, released.product_ndc AS new_product_ndc,
       if(old_product_ndc IS NULL, 'gained', if(new_product_ndc IS NULL, 'lost', 'moved')) AS change_type
FROM {sql.ENRICHED} AS notice LEFT JOIN {sql.RELEASE_PACKAGES} AS released USING (package_ndc)
WHERE old_product_ndc IS DISTINCT FROM new_product_ndc
"""


def upsert_product_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new release into the existing directory and return every package with its merge action."""
    merged = merging.merge_directory(
        _loaded_warehouse(spark, data_dir), inputs.load_directory_feed(spark, data_dir)
    )
    packages = merged.table(merging.MERGE_LOGS[schemas.PACKAGES])
    products = merged.table(schemas.PRODUCTS).select(
        "product_ndc", "labeler_name", "brand_name"
    )
    return lookup_join(packages, products, "product_ndc", ["package_ndc"]).select(
        *schemas.PACKAGE.names, "labeler_name", "brand_name", "action"
    )


UPSERT_PRODUCT_DIRECTORY_SQL = f"""
WITH released AS {sql.RELEASE_PACKAGES},
packages AS (
    SELECT *, 'unchanged' AS action FROM (FROM released INTERSECT FROM raw_ndc_packaging)
    UNION ALL SELECT *, if(package_ndc IN (SELECT package_ndc FROM raw_ndc_packaging), 'updated', 'inserted')
              FROM (FROM released EXCEPT FROM raw_ndc_packaging)
    UNION ALL SELECT *, 'retained' FROM raw_ndc_packaging ANTI JOIN released USING (package_ndc)
), products AS (
    SELECT product_ndc, labeler_name, brand_name FROM {sql.RELEASE_PRODUCTS}
    UNION ALL SELECT product_ndc, labeler_name, brand_name
              FROM raw_ndc ANTI JOIN {sql.RELEASE_PRODUCTS} USING (product_ndc)
)
SELECT packages.* EXCLUDE (action), labeler_name, brand_name, action
FROM packages LEFT JOIN products USING (product_ndc)
"""


def upsert_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the existing notices, keeping the latest version per package and posting date."""
    merged = merging.merge_notices(
        _loaded_warehouse(spark, data_dir), inputs.shortage_feed(spark, data_dir)
    )
    return merged.table(merging.MERGE_LOGS[schemas.NOTICES]).select(
        "package_ndc",
        "initial_posting_date",
        "company_name",
        "status",
        "update_date",
        "action",
        "version_count",
    )


UPSERT_NOTICES_SQL = f"""
SELECT package_ndc, initial_posting_date, company_name, status, update_date,
       if(count(shortage_id) OVER notice = 0, 'inserted', if(record_no IS NULL, 'kept', 'updated')) AS action,
       count(*) OVER notice AS version_count
FROM (FROM raw_drug_shortages UNION ALL BY NAME FROM {sql.FEED_NOTICES})
WHERE package_ndc IS NOT NULL AND initial_posting_date IS NOT NULL
WINDOW notice AS (PARTITION BY package_ndc, initial_posting_date)
QUALIFY row_number() OVER (
    notice ORDER BY {sql.UPDATED_ON} DESC NULLS LAST, record_no DESC NULLS LAST, shortage_id DESC) = 1
"""


def notice_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist and return each notice's status history (SCD Type 2), which a full refresh does not preserve."""
    return merging.store_status_history(
        inputs.create_empty_warehouse(spark), inputs.shortage_feed(spark, data_dir)
    )


NOTICE_STATUS_HISTORY_SQL = f"""
WITH versions AS (
    SELECT package_ndc, initial_posting_date, lower(status) AS status, {sql.UPDATED_ON} AS updated_on, record_no
    FROM {sql.FEED_NOTICES}
), marked AS (
    SELECT *, row_number() OVER in_order AS place, status IS DISTINCT FROM lag(status) OVER in_order AS is_change
    FROM versions WHERE COLUMNS(*) IS NOT NULL
    WINDOW in_order AS (PARTITION BY package_ndc, initial_posting_date ORDER BY updated_on, record_no)
), numbered AS (
    SELECT *, {sql.count_where("is_change")} OVER (PARTITION BY package_ndc, initial_posting_date ORDER BY place)
           AS period_no
    FROM marked
)
SELECT package_ndc, initial_posting_date, period_no, status, min(updated_on) AS valid_from,
       lead(min(updated_on)) OVER (PARTITION BY package_ndc, initial_posting_date ORDER BY period_no) AS valid_to,
       count(*) AS record_count
FROM numbered GROUP BY 1, 2, 3, 4
"""


def refresh_with_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery on a copy of the base tables and return the row counts visible after each attempt.

    Attempt 1 loads the raw feeds and is rejected if they violate a key constraint. Attempt 2 loads the cleaned feeds
    but stops after writing the products, without committing. Attempt 3 retries that load.
    """
    warehouse = inputs.create_empty_warehouse(spark)
    directory_feed = inputs.load_directory_feed(spark, data_dir)
    incoming_tables = loading.tables_from_feeds(
        directory_feed, inputs.shortage_feed(spark, data_dir)
    )
    cleaned_tables = incoming_tables | loading.clean_directory(directory_feed)
    snapshots = [warehouse.publish(inputs.load_base_tables(spark, data_dir))]

    try:
        loading.refresh_tables(warehouse, incoming_tables, "as-delivered")
    except loading.LoadRefused as exc:
        log.info("Load refused: %s", exc)
    snapshots.append(warehouse.snapshot())

    warehouse.begin("cleaned").write(schemas.PRODUCTS, cleaned_tables[schemas.PRODUCTS])
    snapshots.append(warehouse.snapshot())

    loading.refresh_tables(warehouse, cleaned_tables, "cleaned")
    snapshots.append(warehouse.snapshot())

    def summarize_attempt(attempt: int) -> DataFrame:
        before = snapshots[attempt - 1]
        after = snapshots[attempt]
        committed = any(
            after.tables[table] != before.tables[table] for table in schemas.BASE_TABLES
        )
        counts = table_row_counts(
            {table: after.table(table) for table in schemas.BASE_TABLES}
        )
        return counts.select(
            "table_name", lit(committed).alias("committed"), "row_count"
        )

    return union_with_label(
        {attempt: summarize_attempt(attempt) for attempt in (1, 2, 3)}, "attempt"
    )


REFRESH_WITH_ROLLBACK_SQL = f"""
WITH replacements (table_name, offered, cleaned) AS (
    SELECT 'raw_ndc', count(*), count(DISTINCT product_ndc) FROM ndc_feed
    UNION ALL SELECT 'raw_ndc_packaging', count(*), (SELECT count(*) FROM {sql.RELEASE_PACKAGES})
              FROM {sql.FEED_PACKAGES}
    UNION ALL SELECT 'raw_drug_shortages', count(*), count(*) FROM {sql.FEED_NOTICES}
    UNION ALL SELECT 'shortage_contacts', count(*), count(*) FROM {sql.FEED_NOTICES} WHERE contact_info <> ''
), outcomes AS (
    SELECT *, bool_and(offered = cleaned) OVER () AS is_sound, if(is_sound, offered, row_count) AS after_first
    FROM replacements JOIN ({TABLE_ROW_COUNTS_SQL}) USING (table_name)
)
SELECT unnest([1, 2, 3]) AS attempt, table_name, unnest([is_sound, false, true]) AS committed,
       unnest([after_first, after_first, cleaned]) AS row_count
FROM outcomes
"""
