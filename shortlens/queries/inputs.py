"""Shared helpers for loading query inputs from a data directory."""

import uuid
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shortlens import schemas
from shortlens.frames import union_with_label
from shortlens.functions.dates import COMPACT_FORMAT
from shortlens.operators.enrich import (
    add_product_details,
    enrich_shortages,
    enrich_notice_counts,
    with_ages,
)
from shortlens.operators.reports import get_oldest_current_notices
from shortlens.plans.transform import commit_enriched
from shortlens.scratch import materialize, scratch_folder
from shortlens.sources.files import land_files
from shortlens.sources.tables import read_table, table_path
from shortlens.sources.warehouse import Load, Snapshot, Warehouse

# Fixed as-of date for computing the age of open shortages, so that query results are reproducible.
AS_OF = date(2026, 1, 1)


def notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shortage notices table."""
    return read_table(spark, data_dir, schemas.NOTICES)


def packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the packages table."""
    return read_table(spark, data_dir, schemas.PACKAGES)


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the products table."""
    return read_table(spark, data_dir, schemas.PRODUCTS)


def load_notices_and_directory(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the notices, packages and products tables."""
    return (
        notices(spark, data_dir),
        packages(spark, data_dir),
        products(spark, data_dir),
    )


def load_base_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four base tables, keyed by table name."""
    return {table: read_table(spark, data_dir, table) for table in schemas.BASE_TABLES}


def load_directory_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of the next NDC directory release."""
    return read_table(spark, data_dir, "ndc_feed")


def shortage_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shortage records received since the last load."""
    return read_table(spark, data_dir, "shortage_feed")


def load_notices_with_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return notices enriched with package details."""
    return enrich_shortages(notices(spark, data_dir), packages(spark, data_dir))


def load_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return notices enriched with package and product details."""
    return enrich_shortages(*load_notices_and_directory(spark, data_dir))


def load_oldest_enriched(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """Return enriched notices for the longest-running shortages. The limit is applied before the product join."""
    oldest_notices = materialize(
        get_oldest_current_notices(
            load_notices_with_packages(spark, data_dir), AS_OF, limit
        ),
        "oldest",
    )
    return add_product_details(oldest_notices, products(spark, data_dir))


def load_counts_with_packages(
    spark: SparkSession, data_dir: str, *group_by: str
) -> DataFrame:
    """Count notices by package and the ``group_by`` columns, then join package details."""
    return enrich_notice_counts(
        notices(spark, data_dir), packages(spark, data_dir), by=group_by
    )


def load_counts_with_products(
    spark: SparkSession, data_dir: str, *group_by: str
) -> DataFrame:
    """Count notices by package and the ``group_by`` columns, then join package and product details."""
    return enrich_notice_counts(
        *load_notices_and_directory(spark, data_dir), by=group_by
    )


def load_counts_with_ages(
    spark: SparkSession,
    data_dir: str,
    *group_by: str,
    formats: Sequence[str] = (COMPACT_FORMAT,),
) -> DataFrame:
    """Return the same counts as :func:`load_counts_with_products`, plus aggregated notice ages."""
    notices_with_ages = with_ages(notices(spark, data_dir), AS_OF, formats)
    return enrich_notice_counts(
        notices_with_ages,
        packages(spark, data_dir),
        products(spark, data_dir),
        group_by,
    )


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a scratch directory."""
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def create_catalog_warehouse(spark: SparkSession) -> Warehouse:
    """Create a scratch warehouse that publishes its tables and views to a new catalog namespace."""
    return Warehouse(
        spark, scratch_folder(spark, "warehouse"), f"shortlens_{uuid.uuid4().hex[:12]}"
    )


def link_base_tables(warehouse: Warehouse, data_dir: str) -> Load:
    """Return an uncommitted load that links the four base tables. The files are immutable, so no copy is needed."""
    load = warehouse.begin()
    for table in schemas.BASE_TABLES:
        load.link(table, table_path(data_dir, table), schemas.TABLES[table])
    return load


def load_and_transform(warehouse: Warehouse, data_dir: str) -> Snapshot:
    """Link the four base tables into the warehouse, write the enriched table and publish its views."""
    return commit_enriched(link_base_tables(warehouse, data_dir))


def restore_files(
    spark: SparkSession, data_dir: str, table: str, datasets: Iterable[str]
) -> str:
    """Write the files stored in ``table`` to a new scratch directory, one subdirectory per requested feed or target table."""
    files = read_table(spark, data_dir, table)
    _, dataset_col, content_col = files.columns
    landing_dir = scratch_folder(spark, "landing")
    write_results = {
        name: land_files(
            files.filter(col(dataset_col) == name), f"{landing_dir}/{name}", content_col
        )
        for name in datasets
    }
    union_with_label(write_results).write.format("noop").mode("append").save()
    return landing_dir
