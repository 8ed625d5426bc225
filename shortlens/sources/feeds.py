"""Read typed feed records from landed JSON documents and ZIP archives.

Files are partitioned by size. Each task splits its files into raw records, and Spark parses them in the same stage.
Only inputs too large for one task are handled differently: a document is read by split and an archive by member. An
oversized member can only be decompressed sequentially, so its records are repartitioned before parsing.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, when
from pyspark.sql.types import StructType

from shortlens.operators.joins import lookup_join
from shortlens.scratch import materialize
from shortlens.sources.archives import (
    CorruptFileError,
    get_file_members,
    compute_size_and_checksum,
    open_archive,
)
from shortlens.sources.blocks import (
    BLOCK_BYTES,
    split_oversized_files,
    compute_split_threshold,
    join_file_splits,
)
from shortlens.sources.documents import INVALID_JSON, split_records
from shortlens.sources.files import open_file, read_parts, read_parts_in_batches
from shortlens.sources.pieces import compute_document_splits, read_records_in_split
from shortlens.sources.records import parse_records

# Columns that identify a record's source. Sorting by them gives source order.
LINEAGE_COLUMNS = ("file_name", "member_name", "position")

_RAW_RECORD_SCHEMA = "file_name string, path string, member_name string, position long, record string, problem string"

_RECORDS_PER_BUNDLE = 256

# Records are buffered up to this size, so a smaller truncated file emits none that must be filtered out later.
_MAX_BUFFERED_BYTES = 1 << 20


@dataclass(frozen=True)
class FeedBatch:
    """The result of reading a set of landed files. Each file is either accepted in full or quarantined."""

    records: DataFrame
    """The ``LINEAGE_COLUMNS`` and schema fields of every record in the valid files."""
    quarantine: DataFrame
    """``file_name, path, problem`` for each corrupt file."""


def read_feed(
    files: DataFrame, schema: StructType, block_bytes: int = BLOCK_BYTES
) -> FeedBatch:
    """Read the listed JSON documents, splitting oversized ones across tasks. Records have an empty ``member_name``."""
    blocks = split_oversized_files(files, block_bytes)
    parts = join_file_splits(
        files, None if blocks is None else compute_document_splits(blocks)
    )
    return _parse_feed_batch(_read_raw_records(parts, _read_document_records), schema)


def read_zipped_feed(
    files: DataFrame, schema: StructType, block_bytes: int = BLOCK_BYTES
) -> FeedBatch:
    """Read the ``.json`` members of the listed ZIP archives without extracting them to disk."""
    archives = join_file_splits(files, None)
    split_threshold = compute_split_threshold(files, block_bytes)
    if split_threshold is None:
        return _parse_feed_batch(
            _read_raw_records(archives, _read_archive_records), schema
        )
    is_oversized = col("size") > split_threshold
    members = read_parts(
        archives.filter(is_oversized),
        _list_archive_members,
        "file_name string, path string, member int, size long",
    )
    parts = archives.filter(~is_oversized).unionByName(
        materialize(members, "members"), allowMissingColumns=True
    )
    partition_keys = (
        "file_name",
        "member_name",
        floor(col("position") / _RECORDS_PER_BUNDLE),
    )
    repartitioned = _read_raw_records(
        parts.filter(is_oversized), _read_archive_records
    ).repartition(*partition_keys)
    return _parse_feed_batch(
        _read_raw_records(parts.filter(~is_oversized), _read_archive_records).union(
            repartitioned
        ),
        schema,
    )


def _add_record_positions(
    member_name: str, blocks: Iterable[pa.Array], position: int = 0
) -> Iterator[dict]:
    for records in blocks:
        yield {
            "record": records,
            "member_name": member_name,
            "position": position + np.arange(len(records)),
        }
        position += len(records)


def _read_document_records(
    path: str, piece: dict | None = None, position: int | None = None
) -> Iterator[dict]:
    with open_file(path) as stream:
        yield from _add_record_positions(
            "",
            (
                [read_records_in_split(stream, **piece)]
                if piece
                else split_records(stream)
            ),
            position or 0,
        )


def _list_archive_members(file_name: str, path: str) -> Iterator[tuple]:
    """List an archive's members by index. An archive that cannot be opened is left unsplit and reported when read."""
    try:
        with open_archive(path) as archive:
            sizes = {
                index: member.compress_size
                for index, member in enumerate(archive.infolist())
            }
    except CorruptFileError:
        sizes = {None: 0}
    return ((file_name, path, index, size) for index, size in sizes.items())


def _read_archive_records(path: str, only_member: int | None = None) -> Iterator[dict]:
    with open_archive(path) as archive:
        json_members = {
            member
            for name, member in get_file_members(archive).items()
            if name.endswith(".json")
        }
        for member in (
            archive.infolist()
            if only_member is None
            else [archive.infolist()[only_member]]
        ):
            if member in json_members:
                with archive.open(member) as stream:
                    yield from _add_record_positions(
                        member.filename, split_records(stream)
                    )
            else:
                compute_size_and_checksum(archive, member)


def _read_raw_records(
    parts: DataFrame, read_records: Callable[..., Iterator[dict]]
) -> DataFrame:
    """Return one row per record and one error row per corrupt part.

    An error row has a non-null ``position`` if records from its file may have been emitted.
    """

    def scan_part(file_name: str, path: str, *part_args: object) -> Iterator[dict]:
        source_columns = {"file_name": file_name, "path": path}
        buffer = []
        buffered_bytes = 0
        may_have_emitted = any(value is not None for value in part_args)
        try:
            for batch in read_records(path, *part_args):
                if buffered_bytes > _MAX_BUFFERED_BYTES:
                    yield from buffer
                    buffer, buffered_bytes, may_have_emitted = [], 0, True
                buffer.append(batch | source_columns)
                buffered_bytes += batch["record"].nbytes
            yield from buffer
        except CorruptFileError as error:
            yield {
                "problem": pa.array([str(error)]),
                "position": 0 if may_have_emitted else None,
            } | source_columns

    return read_parts_in_batches(parts, scan_part, _RAW_RECORD_SCHEMA)


def _parse_feed_batch(raw_records: DataFrame, schema: StructType) -> FeedBatch:
    problem = coalesce("problem", when(~col("is_valid"), INVALID_JSON))
    parsed = materialize(
        parse_records(raw_records, schema).withColumn("problem", problem),
        "feed-records",
    )

    errors = parsed.filter(col("problem").isNotNull())
    records = parsed.filter(col("problem").isNull()).select(
        *LINEAGE_COLUMNS, *schema.names
    )
    files_to_exclude = errors.filter(col("position").isNotNull()).select("file_name")
    if files_to_exclude.count():
        records = lookup_join(
            records,
            materialize(files_to_exclude.distinct(), "recalled-files"),
            "file_name",
            LINEAGE_COLUMNS,
            "left_anti",
        )
    return FeedBatch(
        records,
        errors.groupBy("file_name", "path").agg(F.min("problem").alias("problem")),
    )
