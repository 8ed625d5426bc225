"""Statistical tests and estimates for assessing the reliability of the main report comparisons."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    desc_nulls_last,
    log,
    nullifzero,
    product,
    sqrt,
    struct,
    try_divide,
    var_pop,
    var_samp,
    when,
)

from shortlens.functions.classes import drug_type
from shortlens.functions.dates import as_of_date, days_active, days_between, parse_date
from shortlens.functions.text import fold, is_current, is_non_empty
from shortlens.operators.supply import flag_products_in_shortage


def _has_variation(column: Column) -> Column:
    """Return whether the column has more than one distinct value.

    Variance is unreliable for this check: merging partial aggregates can leave floating-point error instead of zero.
    """
    return F.min(column) < F.max(column)


def brand_duration_test(enriched: DataFrame, as_of: date | None = None) -> DataFrame:
    """Run Welch's t-test on the ages of current branded versus generic shortages. Returns one row."""
    ages = enriched.filter(is_current()).select(
        is_non_empty("brand_name").alias("is_branded"),
        days_active("initial_posting_date", as_of).alias("age"),
    )

    def summarize_group(in_group: Column) -> Column:
        age = when(in_group, col("age"))
        variance = when(_has_variation(age), var_samp(age)).when(count(age) > 1, 0.0)
        return struct(
            count(age).alias("n"),
            avg(age).alias("mean"),
            try_divide(variance, count(age)).alias("noise"),
        )

    branded = col("branded")
    generic = col("generic")
    mean_diff_variance = nullifzero(branded.noise + generic.noise)
    dof_denominator = try_divide(branded.noise**2, branded.n - 1) + try_divide(
        generic.noise**2, generic.n - 1
    )
    is_branded = col("is_branded")
    return ages.agg(
        summarize_group(is_branded).alias("branded"),
        summarize_group(~is_branded).alias("generic"),
    ).select(
        branded.n.alias("branded_count"),
        generic.n.alias("generic_count"),
        branded.mean.alias("branded_mean"),
        generic.mean.alias("generic_mean"),
        ((branded.mean - generic.mean) / sqrt(mean_diff_variance)).alias("t_statistic"),
        try_divide(mean_diff_variance**2, dof_denominator).alias("degrees_of_freedom"),
    )


def shortage_survival_curve(
    enriched: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of branded and generic shortages still open at each duration.

    Current notices are right-censored at ``as_of``. The window functions run after aggregation, over one row per
    drug type and duration in days.
    """
    is_resolved = fold("status") == "resolved"
    end_date = when(is_resolved, parse_date("update_date")).otherwise(as_of_date(as_of))
    drug_type_window = Window.partitionBy("drug_type")
    conditional_survival = 1 - col("resolved_count") / col("at_risk")
    return (
        enriched.filter(is_resolved | is_current())
        .groupBy(
            drug_type().alias("drug_type"),
            days_between(parse_date("initial_posting_date"), end_date).alias(
                "duration_days"
            ),
        )
        .agg(count("*").alias("notices"), count_if(is_resolved).alias("resolved_count"))
        .withColumn(
            "at_risk",
            F.sum("notices").over(
                drug_type_window.orderBy(desc_nulls_last("duration_days"))
            ),
        )
        .filter((col("duration_days") >= 0) & (col("resolved_count") > 0))
        .select(
            "drug_type",
            "duration_days",
            "at_risk",
            "resolved_count",
            product(conditional_survival)
            .over(drug_type_window.orderBy("duration_days"))
            .alias("still_open_share"),
        )
    )


def portfolio_size_correlation(
    notices: DataFrame, packages: DataFrame, products: DataFrame, min_portfolio: int = 5
) -> DataFrame:
    """Compute the correlation and least-squares fit of labelers' product shortage rates against log portfolio size."""
    labeler_counts = (
        flag_products_in_shortage(
            notices, packages, products.filter(col("labeler_name").isNotNull())
        )
        .groupBy(fold("labeler_name"))
        .agg(count("*").alias("listed"), count_if("is_short").alias("short"))
        .filter(col("listed") >= min_portfolio)
    )
    log_size = log("listed")
    rate = col("short") / col("listed")
    covariance = when(
        _has_variation(log_size),
        when(_has_variation(rate), covar_pop(log_size, rate)).otherwise(0.0),
    )
    slope = try_divide(covariance, var_pop(log_size))
    return labeler_counts.agg(
        count("*").alias("labeler_count"),
        avg(rate).alias("mean_rate"),
        when(
            _has_variation(rate),
            try_divide(covariance, sqrt(var_pop(log_size) * var_pop(rate))),
        ).alias("correlation"),
        slope.alias("slope"),
        (avg(rate) - slope * avg(log_size)).alias("intercept"),
    )
