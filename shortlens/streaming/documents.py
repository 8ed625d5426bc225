"""Streaming ingestion of JSON downloads as they land.

The stream carries only file metadata (*arrivals*): ``feed, file_name, path`` and, if known, ``size``. Tasks then read
the files directly. Arrivals can come from :func:`register_new_files` or from any other source of new-file
notifications, such as an object store's event queue.
"""

import time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from shortlens import schemas, storage
from shortlens.frames import union_with_label
from shortlens.operators import flatten
from shortlens.plans.staging import (
    QUARANTINED_FILES,
    list_landing,
    quarantined_files,
    receive_feeds,
)
from shortlens.scratch import scratch_scope
from shortlens.session import run_concurrently
from shortlens.sources.feeds import read_feed
from shortlens.sources.files import LISTING_SCHEMA
from shortlens.sources.warehouse import Load, Warehouse
from shortlens.streaming.sink import start_stream

INGESTED_FILES = "ingested_files"
INGESTED_PRODUCTS = "ingested_products"
INGESTED_PACKAGES = "ingested_packages"
INGESTED_NOTICES = "ingested_notices"


def ingest_landing(
    landing_dir: str, output: Warehouse, every: str | None = None
) -> None:
    """Ingest new files from the feed subfolders of ``landing_dir``.

    If ``every`` is set, such as '1 minute', poll indefinitely, sleeping for that interval between runs.
    """
    while True:
        ingest_documents(
            register_new_files(landing_dir, output), output
        ).awaitTermination()
        if every is None:
            return
        time.sleep(
            output.spark.range(1)
            .select(expr(f"INTERVAL {every}"))
            .first()[0]
            .total_seconds()
        )


def register_new_files(landing_dir: str, output: Warehouse) -> DataFrame:
    """Append the new files in ``landing_dir`` to the arrivals log in ``output``, and return that log as a stream.

    Spark's built-in file source would skip empty files, which must be reported.
    """
    spark = output.spark
    log_path = f"{output.root}/_streams/arrivals"
    schema_ddl = f"feed string, {LISTING_SCHEMA}"
    storage.make_dirs(spark, log_path)
    feeds = [
        feed for feed in schemas.FEEDS if storage.exists(spark, f"{landing_dir}/{feed}")
    ]
    with scratch_scope(spark):
        registered_df = spark.read.schema(schema_ddl).parquet(log_path)
        new_files_df = list_landing(spark, landing_dir, feeds).join(
            registered_df, ["feed", "file_name"], "left_anti"
        )
        new_files_df.write.parquet(log_path, "append")
    return spark.readStream.schema(schema_ddl).parquet(log_path)


def ingest_documents(
    arrivals: DataFrame, output: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each document's products, packages or notices, or quarantine it, and record the outcome in an audit table.

    Arrivals are deduplicated by feed and file name, so a repeated notification does not re-read the file.
    """
    deduplicated_df = arrivals.filter(col("feed").isin(*schemas.FEEDS)).dropDuplicates(
        ["feed", "file_name"]
    )
    return start_stream(deduplicated_df, output, INGESTED_FILES, _ingest_batch, every)


def _ingest_batch(arrivals: DataFrame, load: Load) -> None:
    deliveries = receive_feeds(arrivals, read_feed)
    file_key = ["feed", "file_name"]
    records = {
        feed: delivery.records.withColumn("feed", lit(feed))
        for feed, delivery in deliveries.items()
    }
    new_rows = {
        INGESTED_PRODUCTS: flatten.products(records[schemas.DIRECTORY_FEED], file_key),
        INGESTED_PACKAGES: flatten.packages(records[schemas.DIRECTORY_FEED], file_key),
        INGESTED_NOTICES: flatten.extract_shortages(
            records[schemas.SHORTAGE_FEED], file_key
        ),
        QUARANTINED_FILES: quarantined_files(deliveries),
    }
    appended = run_concurrently(
        load.spark,
        {name: partial(load.append, name, df) for name, df in new_rows.items()},
    )

    table_name = col("table_name")
    audit_df = (
        union_with_label(
            {
                name: df.select(*file_key)
                for name, df in {"arrivals": arrivals, **appended}.items()
            }
        )
        .groupBy("file_name", "feed")
        .agg(
            when(bool_or(table_name == QUARANTINED_FILES), "quarantined")
            .otherwise("loaded")
            .alias("status"),
            count_if(table_name.isin(INGESTED_PRODUCTS, INGESTED_NOTICES)).alias(
                "record_count"
            ),
            count_if(table_name == INGESTED_PACKAGES).alias("package_count"),
        )
    )
    load.append(INGESTED_FILES, audit_df)
