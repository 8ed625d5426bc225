"""Helpers for building small test inputs and comparing results."""

import contextlib
import io
import math
import warnings
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shortlens import schemas

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "array<string>": "VARCHAR[]"}


@contextlib.contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def arrow_table(name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(schemas.TABLES[name]))


def table(spark: SparkSession, name: str, records: Iterable[Mapping] = ()) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, records), schemas.TABLES[name])


def records(columns: str, *values: Sequence) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def write_data_folder(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in schemas.TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_records(data_dir: str | Path, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_files(output_dir: Path, files: Mapping[str, bytes | str]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(output_dir)


def build_zip(
    *members: tuple[str, bytes | str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory ZIP archive. Duplicate member names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, data in members:
            archive.writestr(name, data)
    return buffer.getvalue()


def rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    columns = (column.to_pylist() for column in df.toArrow().columns)
    return [
        tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row)
        for row in zip(*columns)
    ]


def _sort_key(row: Sequence) -> str:
    return repr(
        [f"{value:.7g}" if isinstance(value, float) else value for value in row]
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, ignoring order."""
    actual_rows, expected_rows = (
        sorted(
            rows(data) if isinstance(data, DataFrame) else map(tuple, data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row} in place of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows in place of {len(expected_rows)}"


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in schemas.TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def sql_rows(data_dir: str | Path, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        actual_schema = [
            (name, _DUCKDB_TYPES.get(dtype, dtype.upper()))
            for name, dtype in actual_df.dtypes
        ]
        expected_schema = list(zip(expected.columns, map(str, expected.types)))
        assert (
            actual_schema == expected_schema
        ), f"found the columns {actual_schema} in place of {expected_schema}"
        assert_rows_equal(actual_df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextlib.contextmanager
def plans_written() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet or CSV write within the context, from any thread."""
    plans = []

    def capture_plan(write):
        def wrapper(writer, *args, **kwargs):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
            return write(writer, *args, **kwargs)

        return wrapper

    with mock.patch.multiple(
        DataFrameWriter,
        parquet=capture_plan(DataFrameWriter.parquet),
        csv=capture_plan(DataFrameWriter.csv),
    ):
        yield plans
