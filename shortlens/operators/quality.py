"""Health and data-quality checks on the enriched table.

Count-based checks are also exposed as named aggregate expressions, so a monitor can compute them in a single pass.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from shortlens import schemas
from shortlens.frames import alias_columns, union_with_label
from shortlens.functions.dates import is_malformed_date
from shortlens.functions.ratios import percent
from shortlens.functions.text import fold, is_blank, smallest_spelling
from shortlens.operators.enrich import add_package_details, count_notices, is_matched
from shortlens.operators.profiling import DATE_COLUMNS
from shortlens.scratch import materialize

REQUIRED_COLUMNS = ("package_ndc", "company_name", "status")

PASS = "PASS"
FAIL = "FAIL"


def coverage_metrics(
    count_if: Callable[[Column], Column] = F.count_if,
) -> dict[str, Column]:
    """Return aggregate expressions that measure how many notices matched a product."""
    matched_count = count_if(is_matched())
    unmatched_count = count_if(~is_matched())
    return {
        "total_rows": matched_count + unmatched_count,
        "joined_rows": matched_count,
        "unjoined_rows": unmatched_count,
        "join_success_pct": percent(matched_count, matched_count + unmatched_count),
    }


def missing_metrics(columns: Sequence[str] = REQUIRED_COLUMNS) -> dict[str, Column]:
    """Return aggregate expressions that count null, empty or space-only values in each column."""
    return {f"missing_{name}": F.count_if(is_blank(name)) for name in columns}


def invalid_date_metrics(columns: Sequence[str] = DATE_COLUMNS) -> dict[str, Column]:
    """Return aggregate expressions that count dates that are present but not eight digits in each column."""
    return {f"invalid_{name}": F.count_if(is_malformed_date(name)) for name in columns}


def check_non_empty(row_count: Column) -> Column:
    """Return 'PASS' if the row count is positive, otherwise 'FAIL'."""
    return when(row_count > 0, PASS).otherwise(FAIL)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table."""
    return union_with_label(
        {name: df.agg(count("*").alias("row_count")) for name, df in tables.items()}
    )


def non_empty_check(enriched: DataFrame) -> DataFrame:
    """Check that the transformation produced at least one row."""
    return enriched.agg(
        lit(f"{schemas.ENRICHED}_status").alias("check_name"),
        check_non_empty(count_notices(enriched)).alias("result"),
        count_notices(enriched).alias("row_count"),
    )


def latest_update(enriched: DataFrame) -> DataFrame:
    """Return the maximum ``update_date``, compared as a string.

    This is only guaranteed to be the latest date if :func:`invalid_dates` reports no invalid values.
    """
    return enriched.agg(
        lit("latest_update_date").alias("metric"),
        F.max("update_date").alias("most_recent_update"),
    )


def join_coverage(enriched: DataFrame) -> DataFrame:
    """Return one row with the total, matched and unmatched notice counts and the match percentage."""
    metrics = coverage_metrics(partial(count_notices, enriched))
    return enriched.agg(
        lit("ndc_join_coverage").alias("metric"), *alias_columns(metrics)
    )


def missing_values(
    enriched: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return one row per required column with the number of notices missing a value."""
    return enriched.agg(*alias_columns(missing_metrics(columns))).unpivot(
        [], None, "metric", "issue_count"
    )


def invalid_dates(
    enriched: DataFrame, columns: Sequence[str] = DATE_COLUMNS
) -> DataFrame:
    """Return one row per date column with the number of malformed values, which the reports cannot parse."""
    return enriched.agg(*alias_columns(invalid_date_metrics(columns))).unpivot(
        [], None, "metric", "invalid_count"
    )


def duplicate_ids(enriched: DataFrame, key: str = "shortage_id") -> DataFrame:
    """Count the ``key`` values that occur more than once."""
    duplicates = enriched.groupBy(key).count().filter(col("count") > 1)
    return duplicates.agg(
        lit(f"duplicate_{key}s").alias("metric"), count("*").alias("duplicate_count")
    )


def status_summary(notices: DataFrame) -> DataFrame:
    """Count notices per status, ignoring case. Null, empty and blank statuses form separate groups."""
    return (
        notices.groupBy(fold("status"))
        .agg(smallest_spelling("status").alias("status"), count("*").alias("row_count"))
        .select(lit("status_summary").alias("metric"), "status", "row_count")
        .orderBy(desc("row_count"), "status")
    )


def unmatched_sample(enriched: DataFrame, limit: int = 15) -> DataFrame:
    """Return up to ``limit`` notices with no matching product, highest ``shortage_id`` first."""
    return _top_by_shortage_id(enriched.filter(~is_matched()), limit)


def get_unmatched_sample_from_base_tables(
    notices: DataFrame, packages: DataFrame, limit: int = 15
) -> DataFrame:
    """Compute :func:`unmatched_sample` without building the enriched table.

    The sample is drawn from the notices with the highest unmatched package NDCs. Row numbers are computed only for
    the sampled notices, by counting all notices that sort at or before each one.
    """
    unmatched_ndcs = add_package_details(
        notices.select("package_ndc").distinct(), packages
    ).filter(~is_matched())
    top_ndcs = (
        unmatched_ndcs.orderBy(desc("package_ndc"))
        .limit(limit)
        .select(col("package_ndc").alias("code"))
    )
    candidates = notices.join(
        broadcast(top_ndcs), col("package_ndc").eqNullSafe(col("code")), "left_semi"
    )
    sample = materialize(
        candidates.orderBy(desc("package_ndc"), desc("shortage_id")).limit(limit),
        "unmatched",
    )

    sort_key = struct("package_ndc", "shortage_id")
    sample_keys = sample.agg(sort_array(collect_list(sort_key))).scalar()
    row_numbers = notices.select(
        sort_key.alias("place"), sample_keys.alias("places")
    ).agg(
        array(
            *(
                F.count_if(col("place") <= get("places", index))
                for index in range(limit)
            )
        )
    )
    row_number = get(
        row_numbers.scalar(), (array_position(sample_keys, sort_key) - 1).cast("int")
    )
    numbered = sample.withColumn("shortage_id", row_number).withColumnRenamed(
        "generic_name", "shortage_generic_name"
    )
    return _top_by_shortage_id(numbered, limit)


def _top_by_shortage_id(unmatched: DataFrame, limit: int) -> DataFrame:
    projected = unmatched.select(
        "shortage_id", "package_ndc", "shortage_generic_name", "company_name", "status"
    )
    return projected.orderBy(desc("shortage_id")).limit(limit)
