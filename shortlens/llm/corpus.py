"""Shared utilities for jobs that compare documents and therefore scan the corpus more than once."""

import contextlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from shortlens.llm.blocks import temp_column_name, sanitized_text, flatten_struct
from shortlens.scratch import materialize, scratch_folder, scratch_scope
from shortlens.session import shuffle_partitions

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Corpus:
    """Documents with unique row IDs and a read order that is deterministic across task retries."""

    docs: DataFrame
    row: str
    """Name of the row ID column. Row IDs increase with ``doc_id``, nulls last."""
    text_bytes: int
    rows_are_ids: bool = False

    @classmethod
    def of(cls, docs: DataFrame) -> "Corpus":
        """Assign row IDs and compute the total text size. A file scan with a unique, non-null integer ``doc_id`` is
        used directly; any other input is materialized once."""
        row_col = temp_column_name("row")
        text_bytes = coalesce(F.sum(octet_length("text")), lit(0))
        if isinstance(docs.schema["doc_id"].dataType, IntegralType) and _is_file_scan(
            docs
        ):
            has_unique_ids, total_bytes = docs.agg(
                count_distinct("doc_id") == count("*"), text_bytes
            ).first()
            if has_unique_ids:
                return cls(
                    docs.withColumn(row_col, col("doc_id").cast("long")),
                    row_col,
                    total_bytes,
                    rows_are_ids=True,
                )
        sorted_docs = docs.orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
        indexed_docs = materialize(
            sorted_docs.withColumn(row_col, monotonically_increasing_id()), "documents"
        )
        return cls(indexed_docs, row_col, indexed_docs.agg(text_bytes).first()[0])

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that owns the documents."""
        return self.docs.sparkSession

    def texts(self) -> DataFrame:
        """Return the ``row`` ID and sanitized ``text`` of each document."""
        return self.docs.select(
            col(self.row).alias("row"), sanitized_text().alias("text")
        )

    def tasks(self, bytes_per_task: int) -> int:
        """Return the task count for at most ``bytes_per_task`` of text each, at least one per shuffle partition."""
        return max(
            shuffle_partitions(self.spark), math.ceil(self.text_bytes / bytes_per_task)
        )

    def attach(self, results: DataFrame) -> DataFrame:
        """Left join ``results``, which must have at most one record per ``row``, onto the documents."""
        struct_col = temp_column_name("found")
        packed = results.select(
            col("row").alias(self.row),
            struct(*results.drop("row").columns).alias(struct_col),
        )
        return flatten_struct(
            shuffle_hash_join(self.docs, packed, self.row, "left").drop(self.row),
            struct_col,
        )


def shuffle_hash_join(
    large_df: DataFrame, small_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join wide rows, such as texts or sets, to narrow per-row metadata with a shuffle hash join.

    The small side grows with the corpus, so it is never broadcast. Hashing it avoids sorting the large side.
    """
    return large_df.join(small_df.hint("shuffle_hash"), join_key, how)


def _is_file_scan(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


@contextlib.contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block, limiting peak disk usage to that of the largest action."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def run_with_cleanup(
    spark: SparkSession, label: str, job: Callable[[], DataFrame]
) -> DataFrame:
    """Run a job, materialize its result as Parquet, and delete its shuffle files and scratch tables."""
    output_path = scratch_folder(spark, label)
    with freeing_shuffles(spark), scratch_scope(spark):
        result = job()
        result.write.parquet(output_path)
    return spark.read.schema(result.schema).parquet(output_path)
