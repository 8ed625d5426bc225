"""List, open and write whole files inside Spark tasks.

Spark's file sources load a whole file into one value and skip empty files. Landed downloads can be larger than a
task's memory, and empty ones must be reported, so tasks here receive paths and stream the bytes themselves.
"""

import collections
import io
import itertools
import math
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shortlens import storage
from shortlens.scratch import materialize
from shortlens.session import shuffle_partitions

LISTING_SCHEMA = "file_name string, path string, size long"

BUFFER_BYTES = 1 << 20
_ROWS_PER_BATCH = 4096

# After this many entries, a listing task defers its remaining subfolders to other tasks. A folder counts as many entries.
_ENTRIES_PER_TASK = 10_000
_ENTRIES_PER_FOLDER = 200

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 1 << 13
_TASKS_PER_BUCKET = 64

# File systems limit name length. Longer names are written as nested folders, with this separator between segments.
MAX_NAME_LENGTH = 200
_NAME_SEGMENT_SEPARATOR = "%+/+"

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Call ``func`` with each row's values and stream the tuples it yields back in small Arrow batches."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = (
            output_row
            for batch in batches
            for row in batch.to_pylist()
            for output_row in func(*row.values())
        )
        for chunk in itertools.batched(output_rows, _ROWS_PER_BATCH):
            yield pa.record_batch(
                [list(values) for values in zip(*chunk)], schema=arrow_schema
            )

    return df.mapInArrow(map_partition, schema)


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system for a qualified path, and the path within that file system."""
    scheme, _, rest = path.partition(":")
    return pyarrow.fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


class _Reader(io.BufferedReader):
    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        """Raise ``OSError`` on a negative position, as regular files do. ``zipfile`` relies on this for tiny archives."""
        try:
            return super().seek(offset, whence)
        except pa.ArrowInvalid as error:
            raise io.UnsupportedOperation(str(error)) from error


def open_file(path: str) -> io.BufferedReader:
    """Open a qualified path for buffered, seekable reading."""
    file_system, fs_path = _resolve_filesystem(path)
    return _Reader(file_system.open_input_file(fs_path), BUFFER_BYTES)


def write_file(path: str, blocks: Iterable[bytes]) -> None:
    """Write a file atomically via a temporary file, so a failed or retried task leaves no partial file at ``path``."""
    file_system, fs_path = _resolve_filesystem(path)
    folder = posixpath.dirname(fs_path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        for block in blocks:
            stream.write(block)
    file_system.move(temp_path, fs_path)


def escape_name(name: str) -> str:
    """Percent-encode a name as a single non-hidden file name that is valid on any store and prevents path traversal."""
    escaped = quote(name, safe="")
    if escaped.startswith((".", "_")):
        return f"%{ord(escaped[0]):02X}{escaped[1:]}"
    return escaped or "%"


def unescape_name(stored: str) -> str:
    """Reverse :func:`escape_name`. Names it could not have produced are returned unchanged."""
    name = "" if stored == "%" else unquote(stored)
    return name if escape_name(name) == stored else stored


def _list_folder(prefix: str, folder: str) -> Iterator[tuple[str, str, int | None]]:
    """List files recursively until the per-task entry limit is reached. Unvisited folders are yielded with a null size."""
    queue = collections.deque([(prefix, folder)])
    entry_count = 0
    while queue and entry_count < _ENTRIES_PER_TASK:
        prefix, folder = queue.popleft()
        file_system, fs_path = _resolve_filesystem(folder)
        for entry in file_system.get_file_info(pyarrow.fs.FileSelector(fs_path)):
            entry_count += 1 if entry.is_file else _ENTRIES_PER_FOLDER
            relative_path = prefix + entry.base_name
            path = f"{folder}/{entry.base_name}"
            names = relative_path.replace(_NAME_SEGMENT_SEPARATOR, "").split("/")
            if names[-1].startswith((".", "_")):
                continue
            if entry.is_file:
                yield "/".join(map(unescape_name, names)), path, entry.size
            elif entry.type == pyarrow.fs.FileType.Directory:
                queue.append((f"{relative_path}/", path))
    yield from ((prefix, folder, None) for prefix, folder in queue)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list non-hidden files, including empty ones, with relative ``file_name``, full ``path`` and ``size``.

    The subfolders of a large tree are listed in parallel. The listing is materialized, so downstream steps and
    retried tasks all see the same files.
    """
    storage.require_exists(spark, folder)
    root = spark.range(1, numPartitions=1).select(
        lit(""), lit(storage.qualify_path(spark, folder))
    )
    entries = flat_map_rows(root.toDF("prefix", "folder"), _list_folder, LISTING_SCHEMA)
    listings, is_folder = [], col("size").isNull()
    while True:
        entries = materialize(entries, "listing")
        listings.append(entries.where(~is_folder))
        if entries.where(is_folder).isEmpty():
            return reduce(DataFrame.union, listings)
        entries = read_parts(
            entries.where(is_folder).drop("size"), _list_folder, LISTING_SCHEMA
        )


def repartition_by_size(parts: DataFrame) -> DataFrame:
    """Repartition files or file parts to balance the total ``size`` per partition, and drop that column.

    Parts are hashed into buckets, each covering a range of partitions. Within a bucket they are sorted largest first
    and assigned to partitions by cumulative size. Parts of unknown size are weighted equally.
    """
    num_partitions = shuffle_partitions(parts.sparkSession)
    columns = parts.drop("size").columns
    num_buckets = math.ceil(num_partitions / _TASKS_PER_BUCKET)
    bucket = pmod(xxhash64(*columns), lit(num_buckets))
    partitions_per_bucket = num_partitions // num_buckets
    cost = (
        zeroifnull("size") if "size" in parts.columns else lit(0)
    ) + _OPEN_COST_BYTES
    running_window = Window.partitionBy(bucket).orderBy(cost.desc(), *columns)
    bucket_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    midpoint_fraction = (F.sum(cost).over(running_window) - cost / 2) / F.sum(
        cost
    ).over(bucket_window)
    partition_id = (
        bucket * partitions_per_bucket
        + floor(midpoint_fraction * partitions_per_bucket)
    ).cast("int")
    return (
        parts.withColumn("_task", partition_id)
        .repartitionById(num_buckets * partitions_per_bucket, "_task")
        .select(*columns)
    )


def read_parts(
    parts: DataFrame, reader: Callable[..., Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Apply :func:`repartition_by_size`, then return the rows that ``reader`` yields for each part's values."""
    return flat_map_rows(repartition_by_size(parts), reader, schema_ddl)


def read_parts_in_batches(
    parts: DataFrame, reader: Callable[..., Iterable[dict]], schema_ddl: str
) -> DataFrame:
    """Like :func:`read_parts`, but for a reader that yields columnar batches as dicts keyed by column name.

    The first value must be an array. The others may be scalars, which are repeated for every row. Missing columns are null.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def to_arrow_array(
        values: object, data_type: pa.DataType, num_rows: int
    ) -> pa.Array:
        is_scalar = values is None or isinstance(values, str | int)
        return (
            pa.repeat(pa.scalar(values, data_type), num_rows)
            if is_scalar
            else pa.array(values, data_type)
        )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in (
            columns
            for batch in batches
            for part in batch.to_pylist()
            for columns in reader(*part.values())
        ):
            if num_rows := len(next(iter(columns.values()))):
                arrays = [
                    to_arrow_array(columns.get(field.name), field.type, num_rows)
                    for field in arrow_schema
                ]
                yield pa.record_batch(arrays, schema=arrow_schema)

    return repartition_by_size(parts).mapInArrow(map_partition, schema)


def land_files(deliveries: DataFrame, folder: str, content_column: str) -> DataFrame:
    """Write each row's text or bytes in ``content_column`` to a file in ``folder``, named after its ``file_name``.

    Writes are lazy: they run when the returned file listing is evaluated.
    """
    folder = storage.qualify_path(deliveries.sparkSession, folder)
    storage.make_dirs(deliveries.sparkSession, folder)

    def land_file(file_name: str, data: bytes) -> Iterator[tuple[str, str, int]]:
        segments = map(
            "".join, itertools.batched(escape_name(file_name), MAX_NAME_LENGTH)
        )
        path = f"{folder}/{_NAME_SEGMENT_SEPARATOR.join(segments)}"
        write_file(path, [data])
        yield file_name, path, len(data)

    files = deliveries.select("file_name", col(content_column).cast("binary"))
    return flat_map_rows(files, land_file, LISTING_SCHEMA)
