"""The analysts' wide model, which joins the two feeds directly, and the explorations made on it.

Unlike the warehouse, it enforces no keys and compares all text exactly. A package that the release lists twice gives
each of its notices two *wide rows*. Summaries never build those rows: they weigh a notice by its number of listings,
or reduce both sides to distinct values before joining them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    map_from_entries,
    min_by,
    percentile,
    row_number,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from shortlens import schemas
from shortlens.frames import alias_columns
from shortlens.functions.dates import (
    ALL_FORMATS,
    days_between,
    days_until_update,
    parse_date,
)
from shortlens.operators import flatten
from shortlens.operators.joins import many_to_many_join, lookup_join

# Column -> how many of its most frequent values are of interest; None for all of them.
PROFILED_COLUMNS = {
    "status": None,
    "therapeutic_category": 10,
    "dosage_form": 10,
    "company_name": 10,
}

STANDARD_STATUSES = ("Current", "Resolved", "Discontinued")

_NOTICE_VALUES = tuple(
    name for name in schemas.WIDE_NOTICE.names if name != "package_ndc"
)
_PACKAGE_VALUES = tuple(
    name for name in schemas.WIDE_PACKAGE.names if name != "package_ndc"
)


@dataclass(frozen=True)
class WideModel:
    """The two sides of the wide join, and the ways of bringing them together."""

    notices: DataFrame
    """``record_no`` and the wide notice columns, redeliveries included."""
    packages: DataFrame
    """``listed_in``, the number of the directory record, and the wide package columns."""

    @classmethod
    def of(cls, shortage_feed: DataFrame, directory_feed: DataFrame) -> "WideModel":
        """Build the model from the records of both feeds."""
        packages = flatten.flatten_packages_wide(
            directory_feed, flatten.RECORD_NO
        ).withColumnRenamed("record_no", "listed_in")
        return cls(
            flatten.flatten_shortages_wide(shortage_feed, flatten.RECORD_NO), packages
        )

    def records(self, *columns: Column | str) -> DataFrame:
        """``record_no``, ``package_ndc`` and the given notice columns, once per record."""
        return flatten.deduplicate_records(
            self.notices.select("record_no", "package_ndc", *columns)
        )

    def rows(
        self, notice_columns: Sequence[Column | str] = _NOTICE_VALUES
    ) -> DataFrame:
        """The wide rows themselves: :meth:`records` with each listing of their package, or with nulls."""
        records = self.records(*notice_columns)
        joined = many_to_many_join(
            records,
            self.packages,
            "package_ndc",
            ["record_no"],
            ["listed_in"],
            keys_from=self.notices,
        )
        return joined.select(*records.columns, *_PACKAGE_VALUES)

    def weighted(self, *columns: Column | str) -> DataFrame:
        """:meth:`records` with ``is_unmatched`` and ``weight``, the number of wide rows that each stands for."""
        listings = self.packages.groupBy("package_ndc").agg(count("*").alias("weight"))
        joined = lookup_join(
            self.records(*columns),
            listings,
            "package_ndc",
            flatten.RECORD_NO,
            keys_from=self.notices,
        )
        return joined.withColumns(
            {
                "is_unmatched": col("weight").isNull(),
                "weight": coalesce("weight", lit(1)),
            }
        )

    def with_listings(
        self, summary: DataFrame, *columns: str, how: str = "left"
    ) -> DataFrame:
        """Join a summary of notices, by package, to the distinct values of some package columns."""
        listings = self.packages.select("package_ndc", *columns).distinct()
        return many_to_many_join(
            summary,
            listings,
            "package_ndc",
            summary.columns,
            columns,
            how,
            keys_from=self.notices,
        )


def _is_current() -> Column:
    return col("status").eqNullSafe("Current")


def _top_n(
    rows: DataFrame, measure: str, limit: int | None, *tie_breakers: str
) -> DataFrame:
    return (
        rows
        if limit is None
        else rows.orderBy(desc(measure), *tie_breakers).limit(limit)
    )


def unmatched_shortages(model: WideModel) -> DataFrame:
    """The notices whose package the release does not list."""
    records = model.records("generic_name", "company_name")
    listed = model.packages.select("package_ndc").distinct()
    unlisted = lookup_join(
        records,
        listed,
        "package_ndc",
        flatten.RECORD_NO,
        "left_anti",
        keys_from=model.notices,
    )
    return unlisted.select(*records.columns)


def wide_shape(model: WideModel) -> DataFrame:
    """``row_count`` and ``column_count`` of the wide rows, without building them."""
    return model.weighted().agg(
        zeroifnull(F.sum("weight")).alias("row_count"),
        lit(len(model.rows().columns)).alias("column_count"),
    )


def match_flag_counts(model: WideModel) -> DataFrame:
    """Wide rows and records with and without a match. Their difference is what repeated packages add."""
    return (
        model.weighted()
        .groupBy("is_unmatched")
        .agg(F.sum("weight").alias("row_count"), count("*").alias("record_count"))
    )


def value_counts(
    model: WideModel, limits: Mapping[str, int | None] = PROFILED_COLUMNS
) -> DataFrame:
    """Wide rows per non-null value of each notice column in ``limits``."""
    counts = (
        model.weighted(*(name for name in limits if name != "package_ndc"))
        .unpivot("weight", list(limits), "column_name", "value")
        .filter(col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.sum("weight").alias("row_count"))
    )
    limit = coalesce(
        *(when(col("column_name") == name, most) for name, most in limits.items())
    ).cast("int")
    # In a column without a limit, each value competes only with itself.
    rivals = Window.partitionBy("column_name", when(limit.isNull(), col("value")))
    return (
        counts.withColumn(
            "rank", row_number().over(rivals.orderBy(desc("row_count"), "value"))
        )
        # With a constant bound on the rank, each task passes on only its own leaders.
        .filter(col("rank") <= max(most or 1 for most in limits.values()))
        .filter(limit.isNull() | (col("rank") <= limit))
        .drop("rank")
    )


def status_by_top_manufacturer(model: WideModel, top: int = 10) -> DataFrame:
    """Wide rows of the ``top`` companies by status, as a complete grid in which empty cells are 0."""
    cells = (
        model.weighted("company_name", "status")
        .filter(col("company_name").isNotNull())
        .groupBy("company_name", "status")
        .agg(F.sum("weight").alias("row_count"))
    )
    leaders = (
        cells.groupBy("company_name")
        .agg(F.sum("row_count").alias("row_count"), count("status").alias("statuses"))
        .orderBy(desc("row_count"), "company_name")
        .limit(top)
        .agg(collect_list(when(col("statuses") > 0, col("company_name"))))
        .scalar()
    )
    # Both the list of leaders and each status's map hold at most `top` entries.
    return (
        cells.filter(
            col("status").isNotNull() & array_contains(leaders, col("company_name"))
        )
        .groupBy("status")
        .agg(
            map_from_entries(collect_list(struct("company_name", "row_count"))).alias(
                "counts"
            )
        )
        .withColumn("leaders", leaders)
        .select(explode("leaders").alias("company_name"), "status", "counts")
        .select(
            "company_name",
            "status",
            zeroifnull(try_element_at("counts", "company_name")).alias("row_count"),
        )
    )


def status_crosstab(
    model: WideModel, top: int = 10, statuses: Sequence[str] = STANDARD_STATUSES
) -> DataFrame:
    """Wide rows of the ``top`` companies with a column for each of the ``statuses``, spelled exactly.

    The column ``other`` has every other spelling and the missing status, so each row adds up to the company's total.
    """
    status, weight = col("status"), col("weight")
    cells = {name: zeroifnull(F.sum(when(status == name, weight))) for name in statuses}
    counts = (
        model.weighted("company_name", "status")
        .filter(col("company_name").isNotNull())
        .groupBy("company_name")
        .agg(
            *alias_columns(cells),
            (F.sum(weight) - sum(cells.values())).alias("other"),
            F.sum(weight).alias("_total")
        )
    )
    return _top_n(counts, "_total", top, "company_name").drop("_total")


def shortage_durations(
    model: WideModel, formats: Sequence[str] = ALL_FORMATS
) -> DataFrame:
    """Each wide row's parsed posting and update dates, and the days from one to the other."""
    dates = {
        "posted_on": parse_date("initial_posting_date", formats),
        "updated_on": parse_date("update_date", formats),
    }
    duration = days_between("posted_on", "updated_on").alias("duration_days")
    return model.rows(alias_columns(dates)).select(
        "record_no", "product_ndc", *dates, duration
    )


def duration_summary(
    model: WideModel, formats: Sequence[str] = ALL_FORMATS
) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles of the wide rows' durations.

    All come from a histogram with one row per number of days, whose size the calendar bounds.
    """
    histogram = (
        model.weighted(days_until_update(formats).alias("days"))
        .groupBy("days")
        .agg(F.sum(when(col("days").isNotNull(), col("weight"))).alias("weight"))
    )
    days = col("days").cast("decimal(8,0)")
    moments = histogram.agg(
        zeroifnull(F.sum("weight")).alias("n"),
        F.sum(days * col("weight")).alias("total"),
        F.sum(days * days * col("weight")).alias("squares"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
        percentile("days", [0.25, 0.5, 0.75], col("weight")).alias("quartiles"),
    )
    n = col("n")
    total = col("total")
    quartiles = col("quartiles")
    scatter = (n * col("squares") - total * total).cast("double")
    return moments.select(
        n.alias("duration_count"),
        try_divide(total.cast("double"), n).alias("mean_days"),
        sqrt(try_divide(scatter, n * (n - 1.0))).alias("std_days"),
        "min_days",
        quartiles[0].alias("p25_days"),
        quartiles[1].alias("median_days"),
        quartiles[2].alias("p75_days"),
        "max_days",
    )


def package_shortage_listing(model: WideModel, only_current: bool = False) -> DataFrame:
    """The distinct package-level shortages, with the current ones marked."""
    notices = model.notices.filter(_is_current()) if only_current else model.notices
    shortages = notices.select(
        "generic_name", "company_name", "status", "package_ndc"
    ).distinct()
    return model.with_listings(shortages, "description", "product_ndc").select(
        "generic_name",
        "company_name",
        "status",
        "description",
        "product_ndc",
        "package_ndc",
        _is_current().alias("is_current"),
    )


def product_package_counts(
    model: WideModel, min_packages: int = 2, limit: int | None = None
) -> DataFrame:
    """Affected packages per product and drug name, with the first company in source order that reported one."""
    reported = (
        model.notices.filter(col("generic_name").isNotNull())
        .groupBy("package_ndc", "generic_name", "company_name")
        .agg(
            F.min(when(col("company_name").isNotNull(), col("record_no"))).alias(
                "first_record_no"
            )
        )
    )
    counts = (
        model.with_listings(reported, "product_ndc", how="inner")
        .groupBy("product_ndc", "generic_name")
        .agg(
            count_distinct("package_ndc").alias("affected_packages"),
            min_by("company_name", "first_record_no").alias("manufacturer"),
        )
        .filter(col("affected_packages") >= min_packages)
    )
    return _top_n(counts, "affected_packages", limit, "product_ndc", "generic_name")


def manufacturer_exposure(model: WideModel, limit: int | None = None) -> DataFrame:
    """Each company's affected packages and products, overall and for current shortages."""
    reported = (
        model.notices.filter(col("company_name").isNotNull())
        .groupBy("company_name", "package_ndc")
        .agg(bool_or(_is_current()).alias("is_current"))
    )
    exposure = (
        model.with_listings(reported, "product_ndc")
        .groupBy("company_name")
        .agg(
            count_distinct("package_ndc").alias("affected_packages"),
            count_distinct("product_ndc").alias("affected_products"),
            count_distinct(when(col("is_current"), col("package_ndc"))).alias(
                "current_affected_packages"
            ),
            count_distinct(when(col("is_current"), col("product_ndc"))).alias(
                "current_affected_products"
            ),
        )
    )
    return _top_n(exposure, "affected_packages", limit, "company_name")
