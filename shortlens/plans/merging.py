"""Incremental warehouse updates. Merges are idempotent: merging the same input again changes no stored row."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from shortlens import schemas
from shortlens.operators import releases
from shortlens.operators.timelines import notice_status_history
from shortlens.plans.loading import REJECTED_ROWS
from shortlens.plans.transform import commit_base_tables
from shortlens.scratch import scratch_scope
from shortlens.sources.warehouse import Load, Snapshot, Warehouse

# Base table -> its merge log, which holds the same rows plus each row's last merge action. Both share the same files.
MERGE_LOGS = {
    schemas.PRODUCTS: "product_merge",
    schemas.PACKAGES: "package_merge",
    schemas.NOTICES: "notice_merge",
}

KEYLESS_NOTICES = "keyless_notices"
STATUS_HISTORY = "notice_status_history"


def merge_directory(warehouse: Warehouse, directory_feed: DataFrame) -> Snapshot:
    """Upsert a release into products and packages. Delisted entries are retained so that old notices still match."""
    return _write_and_commit(warehouse, partial(_write_directory, directory_feed))


def merge_notices(warehouse: Warehouse, shortage_feed: DataFrame) -> Snapshot:
    """Upsert feed records into the notices table, keeping the latest version per package and posting date.

    Incoming or stored versions that are missing either key column move to an append-only quarantine table.
    """
    return _write_and_commit(warehouse, partial(_write_notices, shortage_feed))


def merge_feeds(
    warehouse: Warehouse, directory_feed: DataFrame, shortage_feed: DataFrame
) -> Snapshot:
    """Merge both feeds and write the status history in one commit, rebuilding the enriched table only once."""
    return _write_and_commit(
        warehouse,
        partial(_write_directory, directory_feed),
        partial(_write_notices, shortage_feed),
        lambda load: load.write(STATUS_HISTORY, notice_status_history(shortage_feed)),
    )


def store_status_history(warehouse: Warehouse, shortage_feed: DataFrame) -> DataFrame:
    """Overwrite the history table with the status periods of all feed versions and return the stored table."""
    with scratch_scope(warehouse.spark):
        return warehouse.publish(
            {STATUS_HISTORY: notice_status_history(shortage_feed)}
        ).table(STATUS_HISTORY)


def _write_and_commit(
    warehouse: Warehouse, *writers: Callable[[Load], object]
) -> Snapshot:
    load = warehouse.begin()
    with scratch_scope(warehouse.spark):
        for write in writers:
            write(load)
    return commit_base_tables(load)


def _write_directory(directory_feed: DataFrame, load: Load) -> None:
    release = releases.validate_release(directory_feed)
    incoming = {schemas.PRODUCTS: release.products, schemas.PACKAGES: release.packages}
    merged = {
        MERGE_LOGS[table]: releases.upsert(
            load.draft.table(table), df, schemas.PRIMARY_KEYS[table]
        )
        for table, df in incoming.items()
    }
    load.write_all({**merged, REJECTED_ROWS: release.rejected})
    for table in incoming:
        _link_table_to_merge_log(load, table)


def _write_notices(shortage_feed: DataFrame, load: Load) -> None:
    stored = load.draft.table(schemas.NOTICES)
    null_key_versions = releases.find_null_key_versions(
        releases.union_notice_versions(stored, shortage_feed)
    )
    if KEYLESS_NOTICES in load.draft.tables:
        null_key_versions = null_key_versions.union(
            load.draft.table(KEYLESS_NOTICES)
        ).distinct()
    merged = releases.merge_notices(stored, shortage_feed)
    load.write_all(
        {MERGE_LOGS[schemas.NOTICES]: merged, KEYLESS_NOTICES: null_key_versions}
    )
    _link_table_to_merge_log(load, schemas.NOTICES)


def _link_table_to_merge_log(load: Load, table: str) -> None:
    load.link(
        table, load.draft.tables[MERGE_LOGS[table]].folders[0], schemas.TABLES[table]
    )
