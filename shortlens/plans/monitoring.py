"""Post-refresh warehouse checks. They must also run on a broken warehouse, so no table or view is assumed to exist."""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit

from shortlens import schemas, storage
from shortlens.frames import create_summary_df
from shortlens.operators import quality
from shortlens.operators.views import VIEWS
from shortlens.plans.catalog import catalog_name
from shortlens.session import run_concurrently
from shortlens.sources.warehouse import Snapshot, Warehouse

REPORT = "monitoring_report"

# Check name -> inclusive (min, max) limits. Other checks are informational unless the caller sets limits for them.
DEFAULT_LIMITS = {
    "tables_present": (len(schemas.WAREHOUSE_TABLES), math.inf),
    "views_present": (len(VIEWS), math.inf),
    f"rows_{schemas.ENRICHED}": (1, math.inf),
}

# Detail tables written with the report to help investigate its results.
_DETAIL_REPORTS = {
    "status_summary": quality.status_summary,
    "unmatched_sample": quality.unmatched_sample,
}

_MetricFn = Callable[[Sequence[str]], Sequence]


class ChecksFailed(Exception):
    """Raised when at least one check fails. ``report`` holds the persisted results of all checks."""

    def __init__(self, names: Sequence[str], report: DataFrame) -> None:
        super().__init__(f"Failed checks: {', '.join(names)}")
        self.report = report


class _CheckResult(NamedTuple):
    check_name: str
    value: float | None
    text_value: str | None
    result: str
    error: str | None


def tables_present(snapshot: Snapshot) -> list[str]:
    """Return the expected tables that are registered in the snapshot and exist in storage."""
    return [
        name
        for name in schemas.WAREHOUSE_TABLES
        if name in snapshot.tables
        and all(
            storage.exists(snapshot.spark, folder)
            for folder in snapshot.tables[name].folders
        )
    ]


def views_present(snapshot: Snapshot) -> list[str]:
    """Return the expected views that have been published and still resolve in the catalog."""

    def is_resolvable(name: str) -> bool:
        try:
            return bool(snapshot.spark.table(catalog_name(snapshot, name)).columns)
        except AnalysisException:
            return False

    resolvable = run_concurrently(
        snapshot.spark, {name: partial(is_resolvable, name) for name in snapshot.views}
    )
    return [name for name in VIEWS if resolvable.get(name)]


def warehouse_health(snapshot: Snapshot) -> DataFrame:
    """Return one row per expected table or view that exists, with a row count and non-empty check for tables."""
    view_health_df = create_summary_df(
        snapshot.spark,
        [(name, "available", None, None) for name in views_present(snapshot)],
        "relation_name string, status string, row_count long, result string",
    )
    tables = {name: snapshot.table(name) for name in tables_present(snapshot)}
    if not tables:
        return view_health_df
    counts_df = quality.table_row_counts(tables)
    table_health_df = counts_df.select(
        "table_name",
        lit("exists"),
        "row_count",
        quality.check_non_empty(col("row_count")),
    )
    return table_health_df.toDF(*view_health_df.columns).union(view_health_df)


def run_monitoring(
    snapshot: Snapshot,
    output: Warehouse,
    limits: Mapping[str, tuple[float, float]] | None = None,
) -> DataFrame:
    """Run all checks, write a timestamped report, and return the persisted report.

    A check fails if it raises or its value is outside its limits; the remaining checks still run. Failures raise
    :class:`ChecksFailed`, but only after the report is committed.
    """
    limits = {**DEFAULT_LIMITS, **(limits or {})}
    check_groups = _build_check_groups(snapshot)
    unknown_checks = set(limits).difference(*check_groups)
    if unknown_checks:
        raise ValueError(f"No such checks: {', '.join(sorted(unknown_checks))}")
    load = output.begin()

    def write_detail_report(name: str) -> list[_CheckResult]:
        try:
            load.write(name, _DETAIL_REPORTS[name](snapshot.table(schemas.ENRICHED)))
        except Exception as error:
            load.draft.tables.pop(name, None)
            return [_build_error_result(name, error)]
        return []

    tasks = {
        names[0]: partial(_run_check_group, names, measure, limits)
        for names, measure in check_groups.items()
    }
    results_by_task = run_concurrently(
        snapshot.spark,
        tasks | {name: partial(write_detail_report, name) for name in _DETAIL_REPORTS},
    )
    results = [
        check for task_results in results_by_task.values() for check in task_results
    ]
    schema = "check_name string, value double, text_value string, result string, error string"
    report_df = create_summary_df(snapshot.spark, results, schema).withColumn(
        "created_at", current_timestamp()
    )
    written_df = load.write(REPORT, report_df.coalesce(1))
    load.commit()
    failed_checks = [
        check.check_name for check in results if check.result == quality.FAIL
    ]
    if failed_checks:
        raise ChecksFailed(failed_checks, written_df)
    return written_df


def _build_check_groups(snapshot: Snapshot) -> dict[tuple[str, ...], _MetricFn]:
    """Map each group of check names to the function that computes their metrics in a single pass."""
    coverage_metrics = quality.coverage_metrics()
    agg_exprs = {
        f"rows_{schemas.ENRICHED}": coverage_metrics.pop("total_rows"),
        **coverage_metrics,
        **quality.missing_metrics(),
        **quality.invalid_date_metrics(),
        "latest_update_date": F.max("update_date"),
    }

    def make_row_count_metric(table: str) -> _MetricFn:
        return lambda _: [snapshot.table(table).count()]

    return {
        ("tables_present",): lambda _: [len(tables_present(snapshot))],
        ("views_present",): lambda _: [len(views_present(snapshot))],
        **{
            (f"rows_{table}",): make_row_count_metric(table)
            for table in (schemas.PRODUCTS, schemas.PACKAGES, schemas.NOTICES)
        },
        tuple(agg_exprs): lambda names: snapshot.table(schemas.ENRICHED)
        .agg(*(agg_exprs[name] for name in names))
        .first(),
        ("duplicate_shortage_ids",): lambda _: quality.duplicate_ids(
            snapshot.table(schemas.ENRICHED)
        ).first()[1:],
    }


def _run_check_group(
    names: Sequence[str], measure: _MetricFn, limits: Mapping[str, tuple[float, float]]
) -> list[_CheckResult]:
    """Run checks in a single pass. On error, retry each individually so a bad column fails only its own checks."""
    try:
        values = measure(names)
    except Exception as error:
        if len(names) == 1:
            return [_build_error_result(names[0], error)]
        return [
            result
            for name in names
            for result in _run_check_group([name], measure, limits)
        ]
    return [
        _evaluate_check(name, value, limits)
        for name, value in zip(names, values, strict=True)
    ]


def _evaluate_check(
    name: str, value: float | str | None, limits: Mapping[str, tuple[float, float]]
) -> _CheckResult:
    if isinstance(value, str):
        return _CheckResult(name, None, value, quality.PASS, None)
    passed = name not in limits or (
        value is not None and limits[name][0] <= value <= limits[name][1]
    )
    return _CheckResult(
        name, value, None, quality.PASS if passed else quality.FAIL, None
    )


def _build_error_result(name: str, error: Exception) -> _CheckResult:
    return _CheckResult(
        name, None, None, quality.FAIL, f"{type(error).__name__}: {error}"
    )
