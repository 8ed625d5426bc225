"""Fast approximate aggregations that shuffle fixed-size sketches instead of raw values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from shortlens.functions.dates import days_until_update
from shortlens.functions.text import fold
from shortlens.operators.enrich import count_notices
from shortlens.operators.reports import filter_current_notices

QUANTILES = {"p25_days": 0.25, "p50_days": 0.5, "p75_days": 0.75, "p95_days": 0.95}

# Per-task sketches are first merged into this many groups, so the final merge stays small at any cluster size.
_MERGE_GROUPS = 256


def approx_manufacturer_risk(
    enriched: DataFrame, precision_bits: int = 12
) -> DataFrame:
    """Estimate distinct packages and products in shortage per company using HyperLogLog.

    The row with a null ``company_key`` holds the overall totals. At the default precision the standard error is
    about 1.6%, and small counts are nearly exact.
    """

    def build_sketch(column: str) -> Column:
        # Hash the values first: the sketch ignores empty strings, which must count like any other NDC.
        return hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), precision_bits
        )

    company_sketches = (
        filter_current_notices(enriched, "company_name")
        .groupBy(fold("company_name").alias("company_key"))
        .agg(
            count_notices(enriched).alias("notices"),
            build_sketch("package_ndc").alias("packages"),
            build_sketch("product_ndc").alias("products"),
        )
    )
    overall_sketches = company_sketches.agg(
        lit(None),
        zeroifnull(F.sum("notices")),
        hll_union_agg("packages"),
        hll_union_agg("products"),
    )
    return company_sketches.union(overall_sketches).select(
        "company_key",
        col("notices").alias("notice_count"),
        hll_sketch_estimate("packages").alias("approx_packages"),
        hll_sketch_estimate("products").alias("approx_products"),
    )


def approx_duration_quartiles(enriched: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate shortage duration quantiles per product type, with a relative rank error of at most ``1 / accuracy``."""
    return (
        enriched.select(
            fold("product_type").alias("product_type"),
            days_until_update().alias("days"),
        )
        .groupBy("product_type")
        .agg(
            count("days").alias("duration_count"),
            percentile_approx("days", list(QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )
        .filter(col("duration_count") > 0)
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def approx_frequent_values(
    df: DataFrame,
    columns: Sequence[str] = ("package_ndc", "company_name"),
    min_share: float = 0.001,
) -> DataFrame:
    """Find values that occur in at least ``min_share`` of a column's non-null rows, using a frequent-items sketch.

    There are no false negatives. Counts are overestimated by at most ``min_share / 4`` of the rows, so values
    slightly below the threshold may also be returned.
    """
    max_items_tracked = round(11 / min_share)
    top_k = round(2 / min_share)
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .filter(col("value").isNotNull())
        .groupBy("column_name", spark_partition_id() % _MERGE_GROUPS)
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("rows"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        )
        .select(
            "column_name",
            "rows",
            inline(expr(f"approx_top_k_estimate(sketch, {top_k})")),
        )
        .filter(col("count") / col("rows") >= min_share)
        .select(
            "column_name",
            col("item").alias("value"),
            col("count").alias("approx_count"),
        )
    )
