"""Exact nearest-name search within an edit distance of two, without a cross join.

Each name generates a bounded number of *signatures* (blocking keys) from its full text, such that names within two
edits always share one. An equi-join on the signature produces candidate pairs, and only those pairs are compared.

* For names of ordinary length, a signature is the text left after deleting up to two characters. Targets with the
  same signature and deletion positions are equivalent for any name that matches on that signature. Only the
  highest-priority one enters the join, so large groups of near-identical names do not cause join fan-out.
* Very long names would generate too many deletion signatures. They are split into a fixed number of chunks, of which
  two edits can affect at most two, and a signature is the text left after masking a pair of chunks. When many targets
  share such a signature, they differ only in the masked chunks, so the search recurses on just that text.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    floor,
    greatest,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from shortlens.operators.joins import lookup_join
from shortlens.scratch import materialize
from shortlens.session import shuffle_partitions

MAX_EDIT_DISTANCE = 2

_LONG_NAME_THRESHOLD = 64
_NUM_CHUNKS = 16

# Maximum number of targets a name is compared with per chunk signature. Larger buckets are searched recursively.
_MAX_BUCKET_SIZE = 4


def find_nearest_names(
    names: DataFrame,
    targets: DataFrame,
    prefer: Sequence[str] = (),
    eligible: Column | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Match each ``name`` to its nearest ``target`` within two edits, adding ``distance`` and dropping unmatched rows.

    Ties are broken by the ``prefer`` columns and then by ``target``, in ascending order. The ``prefer`` columns are
    included in the output. A name and its target must match on the ``within`` columns. ``eligible`` can filter pairs
    further using columns from both sides, but must never accept a target while rejecting a higher-priority one.
    Both inputs are scanned more than once, so they should be materialized.
    """
    priority_columns = [*prefer, "target"]
    candidates = generate_candidate_pairs(names, targets, prefer, within)
    return (
        (candidates if eligible is None else candidates.filter(eligible))
        .distinct()
        .withColumn("distance", levenshtein("name", "target", MAX_EDIT_DISTANCE))
        .groupBy(*names.columns)
        .agg(
            F.min(
                when(col("distance") >= 0, struct("distance", *priority_columns))
            ).alias("nearest")
        )
        .filter(col("nearest").isNotNull())
        .select(
            *names.columns,
            *(f"nearest.{name}" for name in (*priority_columns, "distance")),
        )
    )


def generate_candidate_pairs(
    names: DataFrame,
    targets: DataFrame,
    prefer: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Generate a bounded number of candidate pairs per name for :func:`find_nearest_names`, including duplicates."""
    priority_columns = [*prefer, "target"]
    blocking_key = xxhash64(lit(0), *within).alias("scope")
    probes = names.select("*", blocking_key, col("name").alias("text"))
    index = targets.select(*priority_columns, blocking_key, col("target").alias("text"))
    candidate_dfs = _join_candidates(probes, index, priority_columns)
    return reduce(
        DataFrame.union,
        (df.select(*names.columns, *priority_columns) for df in candidate_dfs),
    )


def _join_candidates(
    probes: DataFrame, index: DataFrame, priority_columns: Sequence[str]
) -> Iterator[DataFrame]:
    """Join probes to targets in the same ``scope`` whose ``text`` may be within two edits."""
    # A target's length determines its signature type. A probe generates every type its potential targets could use.
    length = F.length("text")
    # Force a sort-merge join: Spark's size estimate ignores the exploded signatures and could trigger a broadcast.
    probe_signatures = (
        _deletion_signatures(
            probes.filter(length <= _LONG_NAME_THRESHOLD + MAX_EDIT_DISTANCE)
        )
        .drop("cuts")
        .hint("merge")
    )
    yield probe_signatures.join(
        _deletion_signatures(index.filter(length <= _LONG_NAME_THRESHOLD))
        .join(probe_signatures, "signature", "left_semi")
        .groupBy("signature", "cuts")
        .agg(F.min(struct(*priority_columns)).alias("best"))
        .select("signature", "best.*"),
        "signature",
    )

    probes, index = probes.filter(
        length > _LONG_NAME_THRESHOLD - MAX_EDIT_DISTANCE
    ), index.filter(length > _LONG_NAME_THRESHOLD)
    if probes.isEmpty():
        return
    probes, index = _chunk_pair_signatures(probes, drift=1), _chunk_pair_signatures(
        index, drift=0
    )
    is_oversized = col("count") > _MAX_BUCKET_SIZE
    probed_buckets = (
        index.groupBy("scope")
        .count()
        .join(probes.select("scope").distinct().hint("merge"), "scope")
    )
    bucket_sizes = materialize(probed_buckets, "signatures")

    def filter_by_bucket(df: DataFrame, condition: Column) -> DataFrame:
        return lookup_join(
            df,
            bucket_sizes.filter(condition).select("scope"),
            "scope",
            ["text"],
            "left_semi",
        )

    yield lookup_join(
        probes,
        materialize(filter_by_bucket(index, ~is_oversized).drop("text"), "sparse"),
        "scope",
        ["text"],
        "inner",
    )
    if not bucket_sizes.filter(is_oversized).isEmpty():
        oversized_dfs = (
            materialize(filter_by_bucket(df, is_oversized), "crowded")
            for df in (probes, index)
        )
        yield from _join_candidates(*oversized_dfs, priority_columns)


def _repartition_names(df: DataFrame) -> DataFrame:
    """Repartition explicitly to preserve parallelism, since a small input explodes into many signatures."""
    return df.repartition(
        shuffle_partitions(df.sparkSession), xxhash64("scope", "text")
    )


def _explode_range(start: Column | int, end: Column | int) -> Column:
    return explode(sequence(lit(start), lit(end)))


def _deletion_signatures(df: DataFrame) -> DataFrame:
    def delete_char(text: Column, position: Column) -> Column:
        return when(position == 0, text).otherwise(overlay(text, lit(""), position, 1))

    # Positions are 1-based; position 0 means no deletion.
    right_pos = col("later")
    left_pos = col("earlier")
    return (
        _repartition_names(df)
        .withColumn("later", _explode_range(0, F.length("text")))
        .withColumn("rest", delete_char(col("text"), right_pos))
        .withColumn("earlier", _explode_range(0, greatest(right_pos - 1, lit(0))))
        .select(
            *df.drop("scope", "text").columns,
            xxhash64("scope", delete_char(col("rest"), left_pos)).alias("signature"),
            (right_pos * (_LONG_NAME_THRESHOLD + MAX_EDIT_DISTANCE) + left_pos).alias(
                "cuts"
            ),
        )
    )


def _chunk_pair_signatures(df: DataFrame, drift: int) -> DataFrame:
    """Generate a row per chunk pair, with the pair's content as ``text`` and the remainder hashed into ``scope``.

    Chunk boundaries are based on the target's length. For probes, the length of each masked chunk is varied by up to
    ``drift`` characters in either direction.
    """
    text = col("text")
    left_chunk = col("earlier")
    right_chunk = col("later")
    shift = col("earlier_growth")
    total_shift = col("earlier_growth") + col("later_growth")
    target_length = F.length(text) - total_shift
    boundaries = (
        (lit(0), 0),
        (left_chunk, 0),
        (left_chunk + 1, shift),
        (right_chunk, shift),
        (right_chunk + 1, total_shift),
    )
    offsets = [
        floor(target_length.cast("long") * chunk / _NUM_CHUNKS).cast("int") + delta
        for chunk, delta in boundaries
    ]
    segments = [
        substring(text, start + 1, end - start)
        for start, end in zip(offsets, [*offsets[1:], F.length(text)])
    ]
    blocking_key = xxhash64(
        "scope", target_length, left_chunk, right_chunk, *segments[::2]
    )
    return (
        _repartition_names(df)
        .withColumn("later", _explode_range(1, _NUM_CHUNKS - 1))
        .withColumn("earlier", _explode_range(0, right_chunk - 1))
        .withColumn("earlier_growth", _explode_range(-drift, drift))
        .withColumn("later_growth", _explode_range(-drift, drift))
        .withColumns({"scope": blocking_key, "text": concat(*segments[1::2])})
        .select(*df.columns)
    )
