"""Replace the four base tables atomically."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from shortlens import schemas
from shortlens.frames import create_summary_df, union_with_label
from shortlens.operators import flatten
from shortlens.operators.constraints import (
    find_invalid_codes,
    length_violations,
    find_violating_rows,
)
from shortlens.operators.releases import validate_release
from shortlens.plans.staging import (
    QUARANTINED_FILES,
    list_landing,
    quarantined_files,
    receive_feeds,
    resolve_staging_folders,
)
from shortlens.plans.transform import commit_base_tables, commit_enriched
from shortlens.scratch import materialize, scratch_scope
from shortlens.session import run_concurrently
from shortlens.sources.feeds import LINEAGE_COLUMNS, FeedBatch, read_zipped_feed
from shortlens.sources.files import list_files
from shortlens.sources.staged import LOAD_ORDER, read_staged_csv
from shortlens.sources.warehouse import Load, Snapshot, Warehouse

# Source files of the last full refresh.
LANDED_FILES = "landed_files"

# Rows removed by cleaning during a successful load.
REJECTED_ROWS = "rejected_rows"

# Rows that violated constraints in the most recent rejected load.
VIOLATING_ROWS = "violating_rows"

# Per-column count of values in the last load that exceed the declared maximum length. These values are still stored.
WIDTH_REPORT = "width_report"

_SUMMARY = "table_name string, staged_rows long, violating_rows long, committed boolean, row_count long"


class LoadRefused(Exception):
    """Raised when a load is rejected, leaving the base tables unchanged. ``summary`` holds the failure details."""

    def __init__(self, reasons: Sequence[str], summary: DataFrame) -> None:
        super().__init__("; ".join(reasons))
        self.summary = summary


def refresh_tables(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], load_id: str | None = None
) -> DataFrame:
    """Write the four base tables and any additional tables, validate the written keys, and publish them.

    Returns a summary of row counts read back from storage, or raises :class:`LoadRefused`. To resume an
    interrupted load, call this again with the same ``load_id``.
    """
    load = warehouse.begin(load_id)
    load.write_all(
        {
            name: df.to(schemas.TABLES.get(name, df.schema))
            for name, df in tables.items()
        }
    )
    return _validate_and_commit(warehouse, load)


def staged_table(files: DataFrame, table: str) -> DataFrame:
    """Read the listed staging CSV files as a base table, normalizing nulls and generating any IDs in load order."""
    df = flatten.normalize_nulls(
        read_staged_csv(files, schemas.STAGED[table]), skip=LOAD_ORDER
    )
    return _prepare_table(df, table, LOAD_ORDER)


def _prepare_table(rows: DataFrame, table: str, load_order: Sequence[str]) -> DataFrame:
    """Conform rows to the table schema. Rows needing IDs are materialized first, as ID generation rescans its input."""
    return flatten.conform_to_table(
        materialize(rows, table) if table in schemas.GENERATED_IDS else rows,
        table,
        load_order,
    )


def create_tables(warehouse: Warehouse) -> None:
    """Create any missing base tables as empty tables with their declared schemas."""
    existing = warehouse.snapshot().tables
    missing = [table for table in schemas.BASE_TABLES if table not in existing]
    if missing:
        warehouse.publish(
            {
                table: create_summary_df(
                    warehouse.spark, [], schemas.TABLES[table].toDDL()
                )
                for table in missing
            }
        )


def load_staged(staging_path: str, warehouse: Warehouse) -> DataFrame:
    """Load staging CSV files the way :func:`refresh_tables` loads DataFrames. Every table needs at least one file."""
    spark = warehouse.spark
    folders = resolve_staging_folders(spark, staging_path)
    with scratch_scope(spark):
        files = run_concurrently(
            spark,
            {
                table: partial(list_files, spark, folder)
                for table, folder in folders.items()
            },
        )
        errors = [
            f"{table} has no file"
            for table, listing in files.items()
            if listing.isEmpty()
        ]
        tables = run_concurrently(
            spark,
            {
                table: partial(staged_table, listing, table)
                for table, listing in files.items()
            },
        )
        create_tables(warehouse)
        load = warehouse.begin()
        load.write_all(tables)
    return _validate_and_commit(warehouse, load, errors)


def _validate_and_commit(
    warehouse: Warehouse, load: Load, errors: Sequence[str] = ()
) -> DataFrame:
    staged = {table: load.draft.table(table) for table in schemas.BASE_TABLES}
    violations_load = warehouse.begin()

    def count_violations() -> dict[str, int]:
        invalid_codes = materialize(find_invalid_codes(staged), "bad-codes")
        if invalid_codes.isEmpty() and not errors:
            return {}
        return _count_rows_per_table(
            violations_load.write(
                VIOLATING_ROWS, find_violating_rows(staged, invalid_codes)
            )
        )

    with scratch_scope(load.spark):
        checks = {
            "staged": partial(row_counts, load.draft),
            "violating": count_violations,
        }
        audit = run_concurrently(
            load.spark,
            checks
            | {
                "widths": partial(
                    load.write, WIDTH_REPORT, _build_length_violation_report(load)
                )
            },
        )
    reasons = [
        *errors,
        *(
            f"{count} rows of {table} break a key"
            for table, count in audit["violating"].items()
        ),
    ]
    published_counts = row_counts(
        violations_load.commit() if reasons else commit_base_tables(load)
    )
    summary = create_summary_df(
        warehouse.spark,
        [
            (
                table,
                audit["staged"][table],
                audit["violating"].get(table, 0),
                not reasons,
                published_counts[table],
            )
            for table in schemas.BASE_TABLES
        ],
        _SUMMARY,
    )
    if reasons:
        raise LoadRefused(reasons, summary)
    return summary


def _build_length_violation_report(load: Load) -> DataFrame:
    widths = schemas.MAX_WIDTHS
    return union_with_label(
        {
            table: length_violations(load.draft.table(table), widths[table])
            for table in widths
        }
    )


def row_counts(snapshot: Snapshot) -> dict[str, int]:
    """Return the row count of each base table, or 0 for a table that does not exist yet."""
    stored = {
        table: snapshot.table(table).select()
        for table in schemas.BASE_TABLES
        if table in snapshot.tables
    }
    return dict.fromkeys(schemas.BASE_TABLES, 0) | (
        _count_rows_per_table(union_with_label(stored)) if stored else {}
    )


def _count_rows_per_table(labeled_df: DataFrame) -> dict[str, int]:
    return dict(labeled_df.groupBy("table_name").count().collect())


def tables_from_feeds(
    directory_feed: DataFrame, shortage_feed: DataFrame
) -> dict[str, DataFrame]:
    """Build the base tables from decoded feed records as is, including rows with invalid keys."""
    extracted = flatten.extract_base_rows(
        directory_feed, shortage_feed, flatten.RECORD_NO
    )
    for table in schemas.GENERATED_IDS:
        extracted[table] = flatten.deduplicate_records(extracted[table])
    tasks = {
        table: partial(_prepare_table, df, table, flatten.RECORD_NO)
        for table, df in extracted.items()
    }
    return run_concurrently(directory_feed.sparkSession, tasks)


def clean_directory(directory_feed: DataFrame) -> dict[str, DataFrame]:
    """Return the products and packages that pass key validation, along with the rejected rows."""
    release = validate_release(directory_feed)
    return {
        schemas.PRODUCTS: release.products,
        schemas.PACKAGES: release.packages,
        REJECTED_ROWS: release.rejected,
    }


def full_refresh(
    landing: str, warehouse: Warehouse, load_id: str | None = None
) -> Snapshot:
    """Rebuild the base tables, the enriched table and its views from landed ZIP archives in one commit.

    Corrupt archives and rows with null or duplicate codes are quarantined. If that leaves no products or no notices to
    replace the stored ones, :class:`LoadRefused` is raised. Any other failure also aborts the run without
    publishing. A retry with the same ``load_id`` reads the same files and reuses the tables already written.
    """
    spark = warehouse.spark
    previous = warehouse.snapshot()
    load = warehouse.begin(load_id)
    with scratch_scope(spark):
        files = load.write(LANDED_FILES, list_landing(spark, landing))
        _write_base_tables(load, receive_feeds(files, read_zipped_feed))
    errors = [
        f"{table} would lose all its rows"
        for table in (schemas.PRODUCTS, schemas.NOTICES)
        if table in previous.tables
        and load.draft.table(table).isEmpty()
        and not previous.table(table).isEmpty()
    ]
    if errors:
        raise LoadRefused(errors, load.draft.table(QUARANTINED_FILES))
    return commit_enriched(load, {WIDTH_REPORT: _build_length_violation_report(load)})


def _write_base_tables(load: Load, batches: Mapping[str, FeedBatch]) -> None:
    clean = partial(flatten.normalize_nulls, skip=LINEAGE_COLUMNS)

    def write_directory() -> None:
        release = validate_release(
            batches[schemas.DIRECTORY_FEED].records, LINEAGE_COLUMNS, clean
        )
        load.write_all(
            {
                schemas.PRODUCTS: release.products,
                schemas.PACKAGES: release.packages,
                REJECTED_ROWS: release.rejected,
            }
        )

    def write_with_ids(table: str, df: DataFrame) -> None:
        load.write(table, flatten.conform_to_table(df, table, LINEAGE_COLUMNS))

    records = batches[schemas.SHORTAGE_FEED].records
    notices = clean(flatten.extract_shortages(records, LINEAGE_COLUMNS))
    contacts = clean(flatten.contacts(records, LINEAGE_COLUMNS)).dropna(
        subset="contact_info"
    )
    run_concurrently(
        load.spark,
        {
            "directory": write_directory,
            "notices": partial(write_with_ids, schemas.NOTICES, notices),
            "contacts": partial(write_with_ids, schemas.CONTACTS, contacts),
            "quarantine": partial(
                load.write, QUARANTINED_FILES, quarantined_files(batches)
            ),
        },
    )
