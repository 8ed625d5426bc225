"""Run the drug-shortage jobs. Paths may be on any file system that Spark can access."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shortlens import schemas
from shortlens.frames import create_summary_df
from shortlens.operators.collation import with_accent_insensitive_collation
from shortlens.plans import (
    catalog,
    exchange,
    loading,
    merging,
    monitoring,
    reporting,
    staging,
)
from shortlens.plans.transform import commit_base_tables, rebuild_enriched
from shortlens.queries import inputs
from shortlens.queries.index import QUERIES
from shortlens.session import build_session
from shortlens.sources.database import SETTINGS_PREFIX, get_configured_database
from shortlens.sources.tables import stream_table
from shortlens.sources.warehouse import MissingTable, Snapshot, Warehouse
from shortlens.streaming import documents, notices

log = logging.getLogger(__name__)

# Live table -> (function that starts its streaming query, NDC directory tables it requires).
_LIVE_TABLES = {
    notices.ENRICHED_RECORDS: (
        notices.enrich_notices,
        [schemas.PACKAGES, schemas.PRODUCTS],
    ),
    notices.PACKAGE_STATUS: (notices.track_package_status, []),
    notices.LIVE_RISK: (notices.track_manufacturer_risk, [schemas.PACKAGES]),
    notices.DAILY_QUALITY: (notices.monitor_quality, [schemas.PACKAGES]),
}

# A command's parameters become positional CLI arguments; those with a default become options.
_ARGUMENTS = {
    "landing": {"help": "folder of downloads, with the subfolders ndc and shortages"},
    "staging_dir": {
        "help": "output of the stage command, or a folder with a subfolder of CSV files per table"
    },
    "warehouse": {"help": "folder of the warehouse"},
    "output": {"help": "folder to publish the results in"},
    "data_dir": {"help": "folder that holds each input table as <name>.parquet"},
    "statement": {"help": "Spark SQL over the warehouse's tables and views"},
    "name": {
        "help": "a query that the queries command lists",
        "choices": QUERIES,
        "metavar": "name",
    },
    "table": {"help": "name of a table in the warehouse"},
    "live_table": {"help": "the table to keep up to date", "choices": _LIVE_TABLES},
    "as_of": {
        "help": "day up to which open shortages age, as yyyy-mm-dd (default: today)",
        "type": date.fromisoformat,
    },
    "load_id": {
        "help": "name for this load; give it again to resume the load after a stop"
    },
    "namespace": {
        "help": "catalog namespace in which this and later loads publish the tables and views"
    },
    "limit": {"help": "rows of the detail list, from 10 to 100", "type": int},
    "ignore_accents": {
        "help": "group names without regard to accents as well as case",
        "action": "store_true",
    },
    "min_join_pct": {
        "help": "fail if fewer than this percentage of notices match a product",
        "type": float,
    },
    "every": {
        "help": "keep running at this interval, such as '1 minute' (default: work off what has arrived)"
    },
    "rows": {"help": "rows to show", "type": int},
}


def refresh(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    load_id: str | None = None,
    namespace: str | None = None,
) -> Snapshot:
    """Run a full refresh of the base tables, the enriched table and its views from landed ZIP archives."""
    return loading.full_refresh(
        landing, Warehouse(spark, warehouse, namespace), load_id
    )


def extract(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Extract landed ZIP archives and report the contents of each."""
    return staging.extract_downloads(landing, Warehouse(spark, output))


def stage(spark: SparkSession, landing: str, output: str) -> Snapshot:
    """Flatten landed JSON documents, or the output of the extract command, into the four staging CSV outputs."""
    return staging.stage_feeds(landing, Warehouse(spark, output))


def load(spark: SparkSession, staging_dir: str, warehouse: str) -> DataFrame:
    """Atomically replace the base tables with the staged CSV files."""
    return loading.load_staged(staging_dir, Warehouse(spark, warehouse))


def adopt(spark: SparkSession, data_dir: str, warehouse: str) -> Snapshot:
    """Register a data folder's base tables in place, without copying or validating them."""
    return commit_base_tables(
        inputs.link_base_tables(Warehouse(spark, warehouse), data_dir)
    )


def transform(
    spark: SparkSession, warehouse: str, namespace: str | None = None
) -> Snapshot:
    """Rebuild the enriched table and publish its views."""
    return rebuild_enriched(Warehouse(spark, warehouse, namespace))


def merge(spark: SparkSession, data_dir: str, warehouse: str) -> Snapshot:
    """Merge a data folder's directory release and shortage feed into the warehouse, and write the status history."""
    feeds = inputs.load_directory_feed(spark, data_dir), inputs.shortage_feed(
        spark, data_dir
    )
    return merging.merge_feeds(Warehouse(spark, warehouse), *feeds)


def reports(
    spark: SparkSession,
    warehouse: str,
    output: str,
    as_of: date | None = None,
    ignore_accents: bool = False,
) -> Snapshot:
    """Write the ten analysis reports."""
    enriched, products = map(
        Warehouse(spark, warehouse).snapshot().table,
        (schemas.ENRICHED, schemas.PRODUCTS),
    )
    if ignore_accents:
        enriched = with_accent_insensitive_collation(enriched)
        products = with_accent_insensitive_collation(products)
    return reporting.run_reports(enriched, products, Warehouse(spark, output), as_of)


def dashboards(
    spark: SparkSession,
    warehouse: str,
    output: str,
    as_of: date | None = None,
    limit: int = 50,
    ignore_accents: bool = False,
) -> Snapshot:
    """Write the panels of both dashboards and export the detail list as CSV."""
    enriched = Warehouse(spark, warehouse).table(schemas.ENRICHED)
    target = Warehouse(spark, output)
    if ignore_accents:
        enriched = with_accent_insensitive_collation(enriched)
    reporting.export_details(enriched, target, as_of, limit)
    reporting.refresh_dashboard(enriched, target)
    return reporting.refresh_headlines(enriched, target, as_of)


def monitor(
    spark: SparkSession, warehouse: str, output: str, min_join_pct: float | None = None
) -> DataFrame:
    """Run the health and data quality checks and write the report. Exits with status 1 if any check fails."""
    thresholds = (
        {} if min_join_pct is None else {"join_success_pct": (min_join_pct, 100)}
    )
    snapshot = Warehouse(spark, warehouse).snapshot()
    if not snapshot.namespace and schemas.ENRICHED in monitoring.tables_present(
        snapshot
    ):
        catalog.register_views(snapshot.table(schemas.ENRICHED))
    return monitoring.run_monitoring(snapshot, Warehouse(spark, output), thresholds)


def export_wide(spark: SparkSession, data_dir: str, output: str) -> Snapshot:
    """Build the analysts' wide model from a data folder's feeds and export it as CSV."""
    feeds = inputs.shortage_feed(spark, data_dir), inputs.load_directory_feed(
        spark, data_dir
    )
    return reporting.export_wide_model(*feeds, Warehouse(spark, output))


def export_database(spark: SparkSession, warehouse: str) -> DataFrame:
    """Publish the base tables and the enriched table to the SQL database set in the Spark configuration."""
    database = get_configured_database(spark)
    if database is None:
        raise SystemExit(f"Set {SETTINGS_PREFIX}url to the database's JDBC address")
    snapshot = Warehouse(spark, warehouse).snapshot()
    return exchange.publish_to_database(
        {table: snapshot.table(table) for table in schemas.WAREHOUSE_TABLES}, database
    )


def stream_documents(
    spark: SparkSession, landing: str, output: str, every: str | None = None
) -> Snapshot:
    """Ingest JSON documents as they land."""
    target = Warehouse(spark, output)
    documents.ingest_landing(landing, target, every)
    return target.snapshot()


def stream_notices(
    spark: SparkSession,
    live_table: str,
    data_dir: str,
    warehouse: str,
    output: str,
    every: str | None = None,
) -> Snapshot:
    """Incrementally update a live table as files arrive in a data folder's shortage feed."""
    start_stream, required_tables = _LIVE_TABLES[live_table]
    directory_dfs = map(Warehouse(spark, warehouse).snapshot().table, required_tables)
    target = Warehouse(spark, output)
    start_stream(
        stream_table(spark, data_dir, "shortage_feed"), *directory_dfs, target, every
    ).awaitTermination()
    return target.snapshot()


def compact(spark: SparkSession, warehouse: str, table: str) -> Snapshot:
    """Compact a streaming table's micro-batch outputs into a single folder. Stop the stream first."""
    transaction = Warehouse(spark, warehouse).begin()
    transaction.write(
        table,
        transaction.draft.table(table),
        transaction.draft.tables[table].file_format,
    )
    return transaction.commit()


def sql(spark: SparkSession, warehouse: str, statement: str) -> DataFrame:
    """Run a SQL statement against the tables and views of a warehouse or of any job's output folder."""
    catalog.attach(Warehouse(spark, warehouse).snapshot())
    return spark.sql(statement)


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query on a data folder, and write the result if an output folder is given."""
    result = QUERIES[name](spark, data_dir)
    return (
        Warehouse(spark, output).publish({name: result}).table(name)
        if output
        else result
    )


_COMMANDS = (
    refresh,
    extract,
    stage,
    load,
    adopt,
    transform,
    merge,
    reports,
    dashboards,
    monitor,
    export_wide,
    export_database,
    stream_documents,
    stream_notices,
    compact,
    sql,
    query,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shortlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in _COMMANDS:
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(name, **_ARGUMENTS[name])
            else:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    default=parameter.default,
                    **_ARGUMENTS[name],
                )
        subparser.add_argument("--rows", default=50, **_ARGUMENTS["rows"])
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser


def _show_result(result: DataFrame | Snapshot, rows: int) -> None:
    if isinstance(result, Snapshot):
        locations = [
            (name, table.file_format, "".join(table.folders[-1:]))
            for name, table in result.tables.items()
        ]
        result = create_summary_df(
            result.spark,
            sorted(locations),
            "table_name string, format string, newest_folder string",
        )
    result.show(rows, truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status: 1 for a rejected load, a failed check or a missing input."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    if command is None:
        print(
            "\n".join(
                f"{name}: {query_fn.__doc__.splitlines()[0]}"
                for name, query_fn in QUERIES.items()
            )
        )
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shortlens").setLevel(logging.INFO)
    rows = arguments.pop("rows")
    spark = build_session()
    try:
        _show_result(command(spark, **arguments), rows)
    except loading.LoadRefused as exc:
        _show_result(exc.summary, rows)
        log.error("Load refused: %s", exc)
        return 1
    except monitoring.ChecksFailed as exc:
        _show_result(exc.report, rows)
        log.error("%s", exc)
        return 1
    except (FileNotFoundError, MissingTable) as exc:
        log.error("%s", exc)
        return 1
    return 0
