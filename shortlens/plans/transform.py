"""Rebuild the enriched table and publish its views."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from shortlens import schemas
from shortlens.operators.enrich import build_enriched_table
from shortlens.operators.quality import join_coverage
from shortlens.operators.views import VIEWS
from shortlens.plans.catalog import publish, register_views
from shortlens.sources.warehouse import Load, Snapshot, Warehouse

COVERAGE = "join_coverage"

log = logging.getLogger(__name__)


def rebuild_enriched(warehouse: Warehouse) -> Snapshot:
    """Rebuild the enriched table from the stored base tables, and publish the four views and join coverage metrics."""
    return commit_enriched(warehouse.begin())


def commit_enriched(
    load: Load, extra_tables: Mapping[str, DataFrame] | None = None
) -> Snapshot:
    """Build the enriched table from the load's base tables, write it with any ``extra_tables``, and commit them all."""
    notices_df, packages_df, products_df = map(
        load.draft.table, (schemas.NOTICES, schemas.PACKAGES, schemas.PRODUCTS)
    )
    tables = {
        schemas.ENRICHED: build_enriched_table(notices_df, packages_df, products_df),
        **(extra_tables or {}),
    }
    enriched_df = load.write_all(tables)[schemas.ENRICHED]
    coverage_df = load.write(COVERAGE, join_coverage(enriched_df))
    load.draft.views = list(VIEWS)
    snapshot = _commit(load)
    register_views(enriched_df)
    if log.isEnabledFor(logging.INFO):
        log.info("Rebuilt %s: %s", schemas.ENRICHED, coverage_df.first().asDict())
    return snapshot


def commit_base_tables(load: Load) -> Snapshot:
    """Commit changed base tables. An existing enriched table is rebuilt in the same commit so it is never stale."""
    return (
        commit_enriched(load)
        if schemas.ENRICHED in load.draft.tables
        else _commit(load)
    )


def _commit(load: Load) -> Snapshot:
    snapshot = load.commit()
    if snapshot.namespace:
        publish(snapshot, load.new_folder("catalog"))
    return snapshot
