"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shortlens.scratch import materialize
from shortlens.session import shuffle_partitions

# A key is hot if its row count exceeds this share of an average task's rows.
_HOT_TASK_SHARE = 0.25

# Salts are hash partitioned, so each task needs many small salt buckets for the load to be even.
_SALTS_PER_TASK = 32


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate for these rows is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def lookup_join(
    facts: DataFrame,
    details: DataFrame,
    join_key: str,
    spread_by: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run ``facts.join(details, join_key, how)`` with skew handling, for an inner, left, left semi or left anti join.

    If ``details`` is small enough, it is broadcast and ``facts`` is not shuffled. Otherwise this falls back to
    :func:`salted_join`.
    """
    if fits_broadcast(details):
        return facts.join(details, join_key, how)
    return salted_join(facts, details, join_key, spread_by, how, keys_from)


def salted_join(
    facts: DataFrame,
    details: DataFrame,
    join_key: str,
    spread_by: Sequence[str],
    how: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys by hashing ``spread_by``, the columns that distinguish a key's fact rows.

    Only the detail rows of hot keys are replicated, once per salt. The salt is deterministic for each row, so a
    retried task sends every row to the same partition.

    Detecting hot keys takes an extra scan of the key column. If ``facts`` is expensive to compute, pass a cheaper
    table with the same hot keys as ``keys_from``. This affects only the partitioning, never the result.
    """
    hot_keys = find_hot_keys(
        facts if keys_from is None else keys_from,
        join_key,
        shuffle_partitions(facts.sparkSession),
    )
    salted_facts = _assign_salts(facts, hot_keys, join_key, spread_by, "_salt")
    return salted_facts.join(
        _replicate_for_salts(details, hot_keys, join_key, "_salt"),
        [join_key, "_salt"],
        how,
    ).drop("_salt")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    left_spread_by: Sequence[str],
    right_spread_by: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run a left or inner join like :func:`lookup_join`, handling hot keys on either or both sides.

    Each side is salted on columns that distinguish its rows and replicated once per salt of the other side, which
    splits a key's cross product into a grid of small buckets.
    """
    if fits_broadcast(right):
        return left.join(right, join_key, how)
    tasks = shuffle_partitions(left.sparkSession)
    left_hot_keys = find_hot_keys(
        left if keys_from is None else keys_from, join_key, tasks
    )
    right_hot_keys = find_hot_keys(right, join_key, tasks)
    salted_left = _replicate_for_salts(
        _assign_salts(left, left_hot_keys, join_key, left_spread_by, "_row"),
        right_hot_keys,
        join_key,
        "_column",
    )
    salted_right = _replicate_for_salts(
        _assign_salts(right, right_hot_keys, join_key, right_spread_by, "_column"),
        left_hot_keys,
        join_key,
        "_row",
    )
    return (
        salted_left.join(
            salted_right.withColumn("_found", lit(True)),
            [join_key, "_row", "_column"],
            how,
        )
        .join(broadcast(right_hot_keys), join_key, "left")
        # A key that is hot on the right always has a match, so drop unmatched rows caused by empty salt buckets.
        .filter(col("_found") | col("_salts").isNull())
        .drop("_row", "_column", "_found", "_salts")
    )


def _assign_salts(
    df: DataFrame,
    hot_keys: DataFrame,
    join_key: str,
    spread_by: Sequence[str],
    salt_col: str,
) -> DataFrame:
    """Assign each row one of its key's salts. Null keys never match, so they can go to any partition."""
    row_hash = xxhash64(*spread_by)
    salt = when(col(join_key).isNull(), row_hash).otherwise(
        pmod(row_hash, coalesce("_salts", lit(1)))
    )
    return (
        df.join(broadcast(hot_keys), join_key, "left")
        .withColumn(salt_col, salt)
        .drop("_salts")
    )


def _replicate_for_salts(
    df: DataFrame, hot_keys: DataFrame, join_key: str, salt_col: str
) -> DataFrame:
    """Replicate each row once per salt of its key."""
    salts = sequence(lit(0), coalesce("_salts", lit(1)) - 1)
    return (
        df.join(broadcast(hot_keys), join_key, "left")
        .withColumn(salt_col, explode(salts))
        .drop("_salts")
    )


def find_hot_keys(df: DataFrame, join_key: str, tasks: int) -> DataFrame:
    """Return the hot keys, each with a salt count (``_salts``) proportional to its row count.

    Regardless of table size, fewer than four keys per task can qualify, so the result is safe to broadcast.
    """
    key_counts = df.filter(col(join_key).isNotNull()).groupBy(join_key).count()
    task_share = col("count") / df.agg(count(join_key)).scalar() * tasks
    num_salts = ceil(task_share * _SALTS_PER_TASK).alias("_salts")
    return key_counts.select(join_key, num_salts).filter(
        col("_salts") > _SALTS_PER_TASK * _HOT_TASK_SHARE
    )


def prefilter_details(details: DataFrame, facts: DataFrame, join_key: str) -> DataFrame:
    """Filter ``details`` to the keys in ``facts`` when ``facts`` can be broadcast and ``details`` cannot.

    A small batch then only needs to scan a large directory once instead of shuffling it.
    """
    if fits_broadcast(details) or not fits_broadcast(facts):
        return details
    fact_keys = facts.select(join_key).distinct()
    return materialize(
        details.join(broadcast(fact_keys), join_key, "left_semi"), "narrowed"
    )
