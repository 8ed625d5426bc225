"""Convert raw downloads to staging files. A landing folder has one subfolder per feed: ``ndc`` and ``shortages``."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, get, split
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from shortlens import schemas, storage
from shortlens.frames import union_with_label
from shortlens.operators import flatten
from shortlens.scratch import scratch_scope
from shortlens.session import run_concurrently
from shortlens.sources.archives import extract_archives
from shortlens.sources.feeds import FeedBatch, read_feed
from shortlens.sources.files import list_files
from shortlens.sources.warehouse import Snapshot, Warehouse

EXTRACTION_REPORT = "extraction_report"
QUARANTINED_FILES = "quarantined_files"

FeedReader = Callable[[DataFrame, StructType], FeedBatch]


def extract_downloads(download_dir: str, output: Warehouse) -> DataFrame:
    """Extract all ZIP archives under a folder and publish a report of each member's size, checksum and path.

    The output of extracting a landing folder can itself be passed to :func:`stage_feeds` as a landing folder.
    """
    load = output.begin()
    with scratch_scope(output.spark):
        load.write(
            EXTRACTION_REPORT,
            extract_archives(
                list_files(output.spark, download_dir), load.new_folder("members")
            ),
        )
    return load.commit().table(EXTRACTION_REPORT)


def list_landing(
    spark: SparkSession, landing_dir: str, feeds: Sequence[str] = schemas.FEEDS
) -> DataFrame:
    """List the files in the feed subfolders as ``feed, file_name, path, size``. Raise if a subfolder is missing.

    For the output of :func:`extract_downloads`, list the JSON members most recently extracted from those subfolders.
    """
    snapshot = Warehouse(spark, landing_dir).snapshot()
    if EXTRACTION_REPORT in snapshot.tables:
        members_df = snapshot.table(EXTRACTION_REPORT).filter(
            col("member_name").endswith(".json")
        )
        full_name = concat_ws("/", "file_name", "member_name")
        files = members_df.select(
            full_name.alias("file_name"), "path", col("size_bytes").alias("size")
        )
    else:
        for feed in feeds:
            storage.require_exists(spark, f"{landing_dir}/{feed}")
        files = list_files(spark, landing_dir)
    subfolder, name = (get(split("file_name", "/", 2), index) for index in (0, 1))
    return files.filter(subfolder.isin(*feeds)).select(
        subfolder.alias("feed"), name.alias("file_name"), "path", "size"
    )


def receive_feeds(files: DataFrame, reader: FeedReader) -> dict[str, FeedBatch]:
    """Read both feeds concurrently from a file listing with a ``feed`` column."""
    read_tasks = {
        feed: partial(reader, files.filter(col("feed") == feed), schema)
        for feed, schema in schemas.FEED_RECORDS.items()
    }
    return run_concurrently(files.sparkSession, read_tasks)


def quarantined_files(batches: Mapping[str, FeedBatch]) -> DataFrame:
    """Return the quarantined files from all feeds, each with its ``feed`` and rejection reason."""
    return union_with_label(
        {feed: batch.quarantine for feed, batch in batches.items()}, "feed"
    )


def read_landed_feed(
    landing_dir: str, feed: str, reader: FeedReader, output: Warehouse
) -> DataFrame:
    """Return one feed's typed records and publish its quarantined files, with rejection reasons, to ``output``."""
    batch = reader(
        list_landing(output.spark, landing_dir, [feed]), schemas.FEED_RECORDS[feed]
    )
    output.publish({QUARANTINED_FILES: quarantined_files({feed: batch})})
    return batch.records


def _read_for_staging(files: DataFrame, schema: StructType) -> FeedBatch:
    """Read a feed with boolean fields as raw strings. Staging files are text, so parsing is left to the loader."""
    fields = [
        (
            StructField(field.name, StringType())
            if field.dataType == BooleanType()
            else field
        )
        for field in schema
    ]
    return read_feed(files, StructType(fields))


def stage_feeds(landing_dir: str, staging: Warehouse) -> Snapshot:
    """Flatten landed JSON documents into the four staging CSV outputs, preserving duplicates and null sentinels."""
    with scratch_scope(staging.spark):
        batches = receive_feeds(
            list_landing(staging.spark, landing_dir), _read_for_staging
        )
        base_tables = flatten.extract_base_rows(
            batches[schemas.DIRECTORY_FEED].records,
            batches[schemas.SHORTAGE_FEED].records,
        )
        load = staging.begin()
        write_tasks = {
            name: partial(
                load.write,
                name,
                base_tables[table].select(*schemas.STAGED[table].names),
                "csv",
            )
            for table, name in schemas.STAGING_OUTPUTS.items()
        }
        write_tasks[QUARANTINED_FILES] = partial(
            load.write, QUARANTINED_FILES, quarantined_files(batches)
        )
        run_concurrently(staging.spark, write_tasks)
        return load.commit()


def resolve_staging_folders(spark: SparkSession, staging_dir: str) -> dict[str, str]:
    """Map each base table to its CSV folder: the latest :func:`stage_feeds` output, else ``<staging_dir>/<table>``."""
    staged_tables = Warehouse(spark, staging_dir).snapshot().tables
    return {
        table: (
            staged_tables[name].folders[0]
            if name in staged_tables
            else f"{staging_dir}/{table}"
        )
        for table, name in schemas.STAGING_OUTPUTS.items()
    }
