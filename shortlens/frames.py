"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression to its key, for use in ``select`` or ``agg``."""
    return [expression.alias(name) for name, expression in expressions.items()]


def union_with_label(
    dfs: Mapping[str | int, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union DataFrames with the same columns, tagging each row with its DataFrame's key in ``label_col``."""
    return reduce(
        DataFrame.unionByName,
        (df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()),
    )


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from a job's summary rows and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
