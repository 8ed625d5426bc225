"""Atomic multi-table publishing: write tables to new folders, validate them, then record them in one commit file.

    <root>/<table>/<load id>/<attempt>/   immutable Parquet or CSV files
    <root>/_commits/<version>.json        the folders that make up each table in that version

Readers use the latest commit, so they see all of a load or none of it, and a rerun replaces earlier output without
removing files that a running query needs. Nothing is deleted here: table folders not in :attr:`Snapshot.folders`
can be left to the storage retention policy.
"""

import bisect
import dataclasses
import itertools
import json
import posixpath
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from shortlens import storage
from shortlens.frames import create_summary_df
from shortlens.session import run_concurrently, shuffle_partitions
from shortlens.sources.csv_files import read_csv, write_csv
from shortlens.sources.files import escape_name

_BUCKET_COLUMN = "key_bucket"

# Compact this many appended folders of the same tier into one, so the folder count grows logarithmically with appends.
_FOLDERS_PER_MERGE = 16


class MissingTable(LookupError):
    """The requested table does not exist in the warehouse."""


class ConcurrentLoad(RuntimeError):
    """Another load was committed after this one began."""


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: file locations, schema, format and bucketing."""

    folders: list[str]
    columns: str
    file_format: str = "parquet"
    key: list[str] = field(default_factory=list)
    buckets: int = 0
    """Number of hash buckets on ``key``, with one bucket per folder. Zero if the table is not bucketed."""
    appends: int = 0

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as a DataFrame."""
        if not self.folders:
            return create_summary_df(spark, [], self.columns)
        if self.file_format == "csv":
            return read_csv(spark, self.folders, StructType.fromDDL(self.columns))
        return spark.read.schema(self.columns).parquet(*self.folders)

    def narrowed_to(self, keys_df: DataFrame) -> "StoredTable":
        """Prune the table to the buckets that the keys in ``keys_df`` hash to. An unbucketed table is returned as is."""
        if not self.buckets:
            return self
        bucket_rows = (
            keys_df.select(_bucket_id(self.key, self.buckets)).distinct().collect()
        )
        suffixes = tuple(f"/{_BUCKET_COLUMN}={bucket}" for (bucket,) in bucket_rows)
        return dataclasses.replace(
            self,
            folders=[folder for folder in self.folders if folder.endswith(suffixes)],
        )


def _bucket_id(key: Sequence[str], num_buckets: int) -> Column:
    return pmod(xxhash64(*key), lit(num_buckets)).cast("int")


@dataclass
class Snapshot:
    """One version of the warehouse. It stays readable and unchanged while later loads commit."""

    spark: SparkSession
    version: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    views: list[str] = field(default_factory=list)
    stream_batches: dict[str, int] = field(default_factory=dict)
    """The last committed batch ID of each stream."""
    namespace: str | None = None
    """The catalog namespace that the tables and views are published to, if any."""

    def table(self, name: str) -> DataFrame:
        """Read a table, or raise :class:`MissingTable`."""
        if name not in self.tables:
            raise MissingTable(f"The warehouse has no table {name}")
        return self.tables[name].read(self.spark)

    @property
    def folders(self) -> set[str]:
        """All data folders referenced by this version."""
        return {folder for table in self.tables.values() for folder in table.folders}


def _commit_path(root: str, version: int) -> str:
    return f"{root}/_commits/{version:012d}.json"


class Warehouse:
    """A folder of tables with atomic commits. Once a load sets a catalog ``namespace``, later loads inherit it."""

    def __init__(
        self, spark: SparkSession, root: str, namespace: str | None = None
    ) -> None:
        self.spark = spark
        self.namespace = namespace
        self.root = storage.qualify_path(spark, root)

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty one if there are no commits."""
        version = self._newest_version()
        if not version:
            return Snapshot(self.spark)
        commit = json.loads(
            storage.read_text(self.spark, _commit_path(self.root, version))
        )
        tables = {
            name: StoredTable(**metadata) for name, metadata in commit["tables"].items()
        }
        return Snapshot(
            self.spark,
            version,
            tables,
            commit["views"],
            commit["stream_batches"],
            commit.get("namespace"),
        )

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no file listing is needed."""

        def is_missing(version: int) -> bool:
            return not storage.exists(self.spark, _commit_path(self.root, version))

        upper_bound = next(
            filter(is_missing, (1 << power for power in itertools.count()))
        )
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def table(self, name: str) -> DataFrame:
        """Read the latest committed version of a table. Use :meth:`snapshot` for consistent reads across tables."""
        return self.snapshot().table(name)

    def begin(self, load_id: str | None = None) -> "Load":
        """Start a load based on the latest version.

        Pass the ``load_id`` of an interrupted load to resume it: tables that it finished are not rewritten. An ID must
        therefore always refer to the same input.
        """
        return Load(
            self,
            load_id or f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}",
        )

    def publish(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> Snapshot:
        """Atomically overwrite the given tables, leaving all others unchanged."""
        load = self.begin()
        load.write_all(tables, file_format)
        return load.commit()


class Load:
    """A transaction whose changes are invisible to readers until :meth:`commit`. To roll back, do not commit."""

    def __init__(self, warehouse: Warehouse, load_id: str) -> None:
        self.spark = warehouse.spark
        self.draft = warehouse.snapshot()
        self.draft.version += 1
        self.draft.namespace = warehouse.namespace or self.draft.namespace
        self._root = warehouse.root
        self._id = escape_name(load_id)

    def new_folder(self, name: str) -> str:
        """Return a unique output path for the table ``name`` in this load."""
        return f"{self._root}/{name}/{self._id}/{uuid.uuid4().hex[:8]}"

    def write(
        self, name: str, rows: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite a table and return its rows as stored. Call at most once per table per load."""
        self.link(name, self._store(name, rows, file_format), rows.schema, file_format)
        return self.draft.table(name)

    def write_all(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently."""
        writes = {
            name: partial(self.write, name, df, file_format)
            for name, df in tables.items()
        }
        return run_concurrently(self.spark, writes)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a Parquet table and return them as stored. Call at most once per table per load."""
        previous = self.draft.tables.get(name, StoredTable([], ""))
        appended_df = self.write(name, rows)
        table = self.draft.tables[name]
        folders = [*previous.folders, *table.folders]
        appends = previous.appends + 1
        merge_tiers = 0
        while appends % _FOLDERS_PER_MERGE ** (merge_tiers + 1) == 0:
            merge_tiers += 1
        if merge_tiers:
            tail = slice(-merge_tiers * (_FOLDERS_PER_MERGE - 1) - 1, None)
            merged = self.new_folder(f"{name}/merged")
            dataclasses.replace(table, folders=folders[tail]).read(
                self.spark
            ).write.parquet(merged)
            folders[tail] = [merged]
        self.draft.tables[name] = dataclasses.replace(
            table, folders=folders, appends=appends
        )
        return appended_df

    def matching(self, name: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Semi-join a table with ``rows`` on ``key``. If the table does not exist, return an empty copy of ``rows``."""
        if name not in self.draft.tables:
            return rows.limit(0)
        existing_df = self.draft.tables[name].narrowed_to(rows).read(self.spark)
        return existing_df.join(rows.select(*key), list(key), "left_semi")

    def upsert(
        self, name: str, rows: DataFrame, key: Sequence[str], keep: Column | None = None
    ) -> None:
        """Upsert rows on a non-null key. Rows that fail the ``keep`` condition are deleted instead.

        The table is bucketed by key, with the bucket count fixed to the session's shuffle partitions at first write.
        Only affected buckets are rewritten. ``rows`` is read more than once, so it should be materialized.
        """
        schema_ddl = rows.schema.toNullable().toDDL()
        table = self.draft.tables.get(name, StoredTable([], schema_ddl))
        affected = table.narrowed_to(rows)
        num_buckets = table.buckets or shuffle_partitions(self.spark)
        unchanged_df = affected.read(self.spark).join(
            rows.select(*key), list(key), "left_anti"
        )
        merged_df = (rows if keep is None else rows.filter(keep)).unionByName(
            unchanged_df
        )
        folder = self.new_folder(name)
        bucketed_df = merged_df.withColumn(_BUCKET_COLUMN, _bucket_id(key, num_buckets))
        bucketed_df.repartition(_BUCKET_COLUMN).write.partitionBy(
            _BUCKET_COLUMN
        ).parquet(folder)
        folders = sorted({*table.folders} - {*affected.folders}) + storage.glob_paths(
            self.spark, f"{folder}/{_BUCKET_COLUMN}=*"
        )
        self.draft.tables[name] = StoredTable(
            folders, schema_ddl, key=list(key), buckets=num_buckets
        )

    def link(
        self, name: str, path: str, schema: StructType, file_format: str = "parquet"
    ) -> None:
        """Register existing files as a table without copying them. For Parquet, ``schema`` may be a column subset."""
        self.draft.tables[name] = StoredTable(
            [path], schema.toNullable().toDDL(), file_format
        )

    def commit(self) -> Snapshot:
        """Publish all changes atomically, or raise :class:`ConcurrentLoad` and publish nothing."""
        commit = {
            "version": self.draft.version,
            "committed_at": datetime.now(UTC).isoformat(),
            "tables": {
                name: dataclasses.asdict(table)
                for name, table in sorted(self.draft.tables.items())
            },
            "views": self.draft.views,
            "stream_batches": self.draft.stream_batches,
            "namespace": self.draft.namespace,
        }
        path = _commit_path(self._root, self.draft.version)
        try:
            storage.create_text_atomic(self.spark, path, json.dumps(commit, indent=2))
        except FileExistsError as error:
            raise ConcurrentLoad(f"{path} was committed by another load") from error
        return self.draft

    def _store(self, name: str, rows: DataFrame, file_format: str) -> str:
        success_markers = storage.glob_paths(
            self.spark, f"{self._root}/{name}/{self._id}/*/_SUCCESS"
        )
        if success_markers:
            return posixpath.dirname(success_markers[-1])
        folder = self.new_folder(name)
        if file_format == "csv":
            write_csv(rows, folder)
        else:
            rows.write.parquet(folder)
        return folder
