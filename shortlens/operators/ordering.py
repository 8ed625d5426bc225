"""Assign sequential row numbers without moving the whole table, or a skewed group, to a single partition.

Rows are range partitioned into slices of about equal size. A window function numbers the rows within each slice,
offset by the total size of the preceding slices. The range boundaries are literals in the plan, so a task retried
after executor loss assigns every row the same slice and number.
"""

import itertools
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    get,
    lit,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from shortlens.session import shuffle_partitions

SLICE_COLUMN = "_slice"

# Approximate minimum slice size, so that a small table is not spread over many tasks.
MIN_SLICE_ROWS = 2_000

_SAMPLES_PER_SLICE = 100


@dataclass(frozen=True)
class Slices:
    """A range partitioning over an ascending, nulls-first sort order, with at most one slice per shuffle partition."""

    order_by: Sequence[str]
    first_keys: Sequence[str]
    """The lower bound of each slice, as a JSON-encoded sort key."""
    sizes: Sequence[int]

    @classmethod
    def of(cls, df: DataFrame, order_by: Sequence[str]) -> "Slices":
        """Compute boundaries from sample quantiles and count the rows per slice, without shuffling the sort keys."""
        sort_keys = df.select(*order_by)
        row_count = sort_keys.count()
        num_slices = min(
            shuffle_partitions(df.sparkSession), row_count // MIN_SLICE_ROWS
        )
        if num_slices <= 1:
            return cls(order_by, ["{}"], [row_count])

        sample_size = num_slices * _SAMPLES_PER_SLICE
        sample_df = (
            sort_keys.filter(xxhash64(*order_by) % (row_count // sample_size) == 0)
            .orderBy(*order_by)
            .limit(2 * sample_size)
        )
        sample = [
            key for (key,) in sample_df.select(to_json(struct(*order_by))).collect()
        ]
        boundaries = dict.fromkeys(
            sample[len(sample) * slice_id // num_slices]
            for slice_id in range(1, num_slices)
            if sample
        )
        slices = cls(order_by, ["{}", *boundaries], [0] * (len(boundaries) + 1))
        sizes = dict(slices.locate(sort_keys).groupBy(SLICE_COLUMN).count().collect())
        return replace(
            slices,
            sizes=[sizes.get(slice_id, 0) for slice_id in range(len(boundaries) + 1)],
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Add each row's slice ID as ``SLICE_COLUMN``."""
        return self._search(df, SLICE_COLUMN, self.order_by, operator.le)

    def deal(self, df: DataFrame) -> DataFrame:
        """Assign slice IDs with :meth:`locate` and repartition to one partition per slice."""
        return self._partition(self.locate(df))

    def number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Repartition with :meth:`deal` and add consecutive row numbers 1..N as ``output_col``."""
        offsets = from_json(
            lit(str([0, *itertools.accumulate(self.sizes)])), "array<long>"
        )
        row_number = F.row_number().over(
            Window.partitionBy(SLICE_COLUMN).orderBy(*self.order_by)
        )
        return self.deal(df).withColumn(
            output_col, get(offsets, col(SLICE_COLUMN)) + row_number
        )

    def deal_matches(self, details: DataFrame) -> DataFrame:
        """Replicate each row of ``details`` to every slice whose range can contain its value of the first sort column.

        Joining the result to the output of :meth:`deal` on ``SLICE_COLUMN`` and that column needs no further shuffle.
        Only values on a boundary are replicated, so unique values add at most one extra row per slice.
        """
        key_cols = self.order_by[:1]
        slice_ranges = self._search(
            self._search(details, "_from", key_cols, operator.lt),
            "_to",
            key_cols,
            operator.le,
        )
        return self._partition(
            slice_ranges.select(
                *details.columns, explode(sequence("_from", "_to")).alias(SLICE_COLUMN)
            )
        )

    def _search(
        self,
        df: DataFrame,
        output_col: str,
        key_cols: Sequence[str],
        precedes: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Binary search for the last slice whose lower bound ``precedes`` the row's key and add its ID, or 0 if none."""
        key_type = df.select(*key_cols).schema.toNullable()
        lower_bounds = from_json(
            lit(f"[{','.join(self.first_keys)}]"), ArrayType(key_type)
        )
        df = df.withColumn(output_col, lit(0))
        for bit in reversed(range(max(len(self.sizes) - 1, 1).bit_length())):
            probe = col(output_col) + (1 << bit)
            bound_precedes_key = precedes(get(lower_bounds, probe), struct(*key_cols))
            df = df.withColumn(
                output_col, when(bound_precedes_key, probe).otherwise(col(output_col))
            )
        return df

    def _partition(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(max(len(self.sizes), 1), SLICE_COLUMN)


def assign_ids(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Assign consecutive IDs 1..N in ascending order of ``order_by``, which must uniquely identify a row.

    This takes an extra pass over the sort keys. If ``df`` is expensive to compute, pass a cheaper table with exactly
    the same keys as ``keys_from``.
    """
    return (
        Slices.of(df if keys_from is None else keys_from, order_by)
        .number(df, output_col)
        .drop(SLICE_COLUMN)
    )


def rank_within(
    df: DataFrame, output_col: str, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Number the rows within each group from 1, handling groups of any size. Group keys must not be null.

    ``df`` is scanned several times, so it should be materialized.
    """
    slices = Slices.of(df, [*group_by, *order_by])
    preceding_slices = (
        Window.partitionBy(*group_by)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a slice's first group can start in an earlier slice, so this has at most one row per slice.
    group_offsets = (
        slices.locate(df)
        .groupBy(SLICE_COLUMN, *group_by)
        .count()
        .select(
            SLICE_COLUMN,
            *group_by,
            F.sum("count").over(preceding_slices).alias("_carried"),
        )
        .filter(col("_carried").isNotNull())
    )
    row_number = F.row_number().over(
        Window.partitionBy(SLICE_COLUMN, *group_by).orderBy(*order_by)
    )
    return (
        slices.deal(df)
        .withColumn(output_col, row_number.cast("long"))
        .join(broadcast(group_offsets), [SLICE_COLUMN, *group_by], "left")
        .select(
            *df.columns,
            (col(output_col) + coalesce("_carried", lit(0))).alias(output_col),
        )
    )
