"""Shortage time series: monthly trends, surges, continuous episodes and status history."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    explode,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    month,
    months_between,
    row_number,
    sequence,
    split,
    sqrt,
    struct,
    trunc,
    when,
    year,
    zeroifnull,
)

from shortlens.functions.dates import as_of_date, days_between, parse_date
from shortlens.functions.text import LIST_SEPARATOR, fold, is_current
from shortlens.operators import flatten
from shortlens.operators.constraints import NOTICE_KEY
from shortlens.operators.ordering import SLICE_COLUMN, Slices
from shortlens.scratch import materialize


def _count_notices_by_interval(notices: DataFrame, *keys: str) -> DataFrame:
    """Count notices by ``keys``, ``posted_on``, ``is_open`` and ``ended_on`` (null for open notices)."""
    is_open = is_current().eqNullSafe(True)
    return notices.groupBy(
        *keys,
        parse_date("initial_posting_date").alias("posted_on"),
        is_open.alias("is_open"),
        when(~is_open, parse_date("update_date")).alias("ended_on"),
    ).count()


def monthly_shortage_trend(notices: DataFrame) -> DataFrame:
    """Count shortages opened, closed and still open at the end of each month, including months with no activity.

    A non-current notice ends on its update date. It is excluded if that date is unparseable or before its posting date.
    """

    def build_event(date_col: str, opened: Column, closed: Column) -> Column:
        return struct(
            trunc(date_col, "month").alias("month"),
            opened.alias("opened"),
            closed.alias("closed"),
        )

    count = col("count")
    zero = lit(0).cast("long")
    monthly_counts = (
        _count_notices_by_interval(notices)
        .filter(col("is_open") | (col("posted_on") <= col("ended_on")))
        .select(
            inline(
                array(
                    build_event("posted_on", count, zero),
                    build_event("ended_on", zero, count),
                )
            )
        )
        .filter(col("month").isNotNull())
        .groupBy("month")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    # An unpartitioned window is safe here: there is one row per month, regardless of the number of notices.
    window = Window.orderBy("month")
    gap_months = zeroifnull(
        months_between(lead("month").over(window), "month").cast("int") - 1
    )
    has_activity = col("months_later") == 0
    return (
        monthly_counts.withColumns(
            {
                "quiet_months": gap_months,
                "open_at_end": F.sum(col("opened") - col("closed")).over(window),
            }
        )
        .withColumn("months_later", explode(sequence(lit(0), "quiet_months")))
        .select(
            add_months("month", "months_later").alias("month_start"),
            when(has_activity, col("opened")).otherwise(zero).alias("opened"),
            when(has_activity, col("closed")).otherwise(zero).alias("closed"),
            "open_at_end",
        )
    )


def shortage_surges(
    notices: DataFrame, baseline_months: int = 12, min_score: float = 3.0
) -> DataFrame:
    """Flag unusually high counts for each therapeutic category and month with new shortages.

    Notices are deduplicated by package and posting date. ``expected`` is the mean of the preceding ``baseline_months``,
    including empty months, and is null until the category has that much history. ``score`` is the excess in standard
    deviations of a square-root-transformed Poisson count, so a single notice does not flag a low-volume category.
    """
    categories = array_distinct(split(fold("therapeutic_category"), LIST_SEPARATOR))
    monthly_counts = (
        notices.select(
            "package_ndc",
            parse_date("initial_posting_date").alias("day"),
            categories.alias("categories"),
        )
        .withColumn("category", explode(array_remove("categories", "")))
        .select("category", "package_ndc", "day")
        .distinct()
        .groupBy("category", trunc("day", "month").alias("month_start"))
        .agg(F.count("day").alias("new_shortages"))
        .filter(col("new_shortages") > 0)
    )
    # Window partitions stay small because each category has at most one row per month.
    month_index = year("month_start") * 12 + month("month_start")
    window = Window.partitionBy("category").orderBy(month_index)
    baseline_total = zeroifnull(
        F.sum("new_shortages").over(window.rangeBetween(-baseline_months, -1))
    )
    has_history = month_index - F.min(month_index).over(window) >= baseline_months
    return (
        monthly_counts.withColumn(
            "expected", when(has_history, baseline_total / baseline_months)
        )
        .withColumn("score", 2 * (sqrt("new_shortages") - sqrt("expected")))
        .withColumn("is_surge", (col("score") >= min_score).eqNullSafe(True))
    )


def package_shortage_episodes(
    notices: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Merge each package's overlapping or adjacent shortage intervals. Current notices last through ``as_of``.

    Notices are pre-aggregated to one row per package and start date. This bounds each window partition by the number
    of dates, even under heavy skew, such as one package having a third of all notices.
    """
    intervals = (
        notices.filter(col("package_ndc").isNotNull())
        .select(
            "package_ndc",
            parse_date("initial_posting_date").alias("start"),
            when(is_current(), as_of_date(as_of))
            .otherwise(parse_date("update_date"))
            .alias("end"),
        )
        .groupBy("package_ndc", "start")
        .agg(
            F.max("end").alias("end"),
            count_if(col("start") <= col("end")).alias("notices"),
        )
        .filter(col("notices") > 0)
    )
    window = Window.partitionBy("package_ndc").orderBy("start")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("follows_gap", datediff("start", max_previous_end) > 1)
        .withColumn("episode", count_if("follows_gap").over(window))
        .groupBy("package_ndc", "episode")
        .agg(
            F.min("start").alias("start_date"),
            F.max("end").alias("end_date"),
            (days_between(F.min("start"), F.max("end")) + 1).alias("episode_days"),
            F.sum("notices").alias("notice_count"),
        )
        .drop("episode")
    )


def notice_status_history(feed: DataFrame) -> DataFrame:
    """Build each notice's periods of unchanged status (SCD Type 2) from its versions, ordered by update date.

    Versions are range-partitioned into slices so that no task has to hold all versions of a notice. Runs of equal
    status are found within each slice, then merged across slice boundaries using one summary row per notice and slice.
    """
    versions = feed.select(
        *NOTICE_KEY, parse_date("update_date").alias("day"), "record_no", fold("status")
    )
    versions = flatten.deduplicate_records(
        versions.toDF(*NOTICE_KEY, "day", "record_no", "status")
    )
    runs = materialize(
        _find_status_runs(materialize(versions, "versions").dropna()), "status-runs"
    )
    return (
        runs.join(
            broadcast(_resolve_slice_boundaries(runs)),
            [SLICE_COLUMN, *NOTICE_KEY],
            "left",
        )
        .filter((col("run") > 1) | ~col("continues").eqNullSafe(True))
        .select(
            *NOTICE_KEY,
            (col("run") + zeroifnull("period_offset")).alias("period_no"),
            "status",
            col("day").alias("valid_from"),
            coalesce("next_day", "later_day").alias("valid_to"),
            (
                coalesce("next_place", "later_place", col("versions") + 1)
                - col("place")
            ).alias("record_count"),
        )
    )


def _find_status_runs(versions: DataFrame) -> DataFrame:
    """Return the first version of each run of equal status, numbered within its notice and slice."""
    slice_window = Window.partitionBy(SLICE_COLUMN, *NOTICE_KEY)
    ordered_window = slice_window.orderBy("day", "record_no")
    return (
        Slices.of(versions, [*NOTICE_KEY, "day", "record_no"])
        .deal(versions)
        .withColumns(
            {
                "place": row_number().over(ordered_window),
                "versions": F.count("*").over(slice_window),
                "repeats_status": lag("status")
                .over(ordered_window)
                .eqNullSafe(col("status")),
            }
        )
        .filter(~col("repeats_status"))
        .withColumns(
            {
                "run": row_number().over(ordered_window).cast("long"),
                "next_day": lead("day").over(ordered_window),
                "next_place": lead("place").over(ordered_window),
            }
        )
    )


def _resolve_slice_boundaries(runs: DataFrame) -> DataFrame:
    """Compute the per-slice adjustments needed to merge the runs of notices that span multiple slices.

    ``continues`` is true if the first run extends an earlier period. ``later_day`` and ``later_place`` mark the
    exclusive end of the slice's last period. Only a slice's first and last notice can span other slices, so the
    result has at most two rows per slice.
    """
    slice_summaries = runs.groupBy(SLICE_COLUMN, *NOTICE_KEY).agg(
        F.max("versions").alias("versions"),
        F.count("*").alias("runs"),
        min_by("status", "run").alias("first_status"),
        max_by("status", "run").alias("last_status"),
        F.min(struct("place", "day")).alias("first_run"),
        F.min(when(col("run") > 1, struct("place", "day"))).alias("second_run"),
    )
    notice_window = Window.partitionBy(*NOTICE_KEY)
    ordered_window = notice_window.orderBy(SLICE_COLUMN)
    continues = lag("last_status").over(ordered_window).eqNullSafe(col("first_status"))
    offset = col("versions_before")
    first_period = when(col("continues"), col("second_run")).otherwise(col("first_run"))
    later_slices = notice_window.orderBy(desc(SLICE_COLUMN)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    end_position = coalesce(
        F.min(offset + first_period.place).over(later_slices),
        F.sum("versions").over(notice_window) + 1,
    )
    cumulative_periods = F.sum(col("runs") - col("continues").cast("long")).over(
        ordered_window
    )
    return (
        slice_summaries.withColumn("slices", F.count("*").over(notice_window))
        .filter(col("slices") > 1)
        .withColumns(
            {
                "continues": continues,
                "versions_before": F.sum("versions").over(ordered_window)
                - col("versions"),
            }
        )
        .select(
            SLICE_COLUMN,
            *NOTICE_KEY,
            "continues",
            (cumulative_periods - col("runs")).alias("period_offset"),
            F.min(first_period.day).over(later_slices).alias("later_day"),
            (end_position - offset).alias("later_place"),
        )
    )
