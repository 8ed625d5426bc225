"""Tables maintained incrementally from the stream of shortage records.

Records can be duplicated or weeks late, and late data must not be dropped, so no stream sets a watermark. State is kept
per record or per key, and rows are partially aggregated before the shuffle, so a hot package key does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from shortlens.frames import alias_columns, union_with_label
from shortlens.functions.dates import parse_date, to_utc_date
from shortlens.functions.ratios import percent
from shortlens.functions.text import fold, is_current
from shortlens.operators import quality
from shortlens.operators.constraints import NOTICE_KEY
from shortlens.operators.enrich import enrich_shortages, is_matched
from shortlens.operators.joins import lookup_join, prefilter_details
from shortlens.operators.profiling import DATE_COLUMNS
from shortlens.scratch import materialize
from shortlens.sources.warehouse import Load, Warehouse
from shortlens.streaming.sink import start_stream

ENRICHED_RECORDS = "enriched_records"
PACKAGE_STATUS = "package_status"
LATEST_NOTICES = "standing_notices"
SUPPORTING_NOTICES = "backing_notices"
LIVE_RISK = "live_manufacturer_risk"
DAILY_QUALITY = "daily_quality"


def _deduplicate_stream(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, emitting each record only in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a record to the same task, causing skew. An aggregation combines
    duplicates map-side first. A record is new if its earliest and latest batch timestamps are equal.
    """
    return (
        records.select("record_no", *columns, current_timestamp().alias("batch_time"))
        .groupBy("record_no", *columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def _version_struct(*columns: Column | str) -> Column:
    """Wrap ``columns`` in a struct ordered by update date, then record number, so ``max`` picks the latest version."""
    return struct(
        parse_date("update_date").alias("updated_on"), "record_no", *columns
    ).alias("version")


def enrich_notices(
    records: DataFrame,
    packages: DataFrame,
    products: DataFrame,
    output: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate records, enrich them with NDC directory details and append them."""

    def append_batch(batch_df: DataFrame, load: Load) -> None:
        lookup_df = prefilter_details(packages, batch_df, "package_ndc")
        enriched_df = enrich_shortages(
            batch_df,
            lookup_df,
            prefilter_details(products, lookup_df, "product_ndc"),
            row_id="record_no",
        )
        detail_cols = (
            "product_ndc",
            "package_description",
            "manufacturer",
            "brand_name",
            "route",
        )
        load.append(
            ENRICHED_RECORDS,
            enriched_df.select(
                *batch_df.columns, *detail_cols, is_matched().alias("is_matched")
            ),
        )

    deduplicated_df = _deduplicate_stream(
        records, ["package_ndc", "company_name", "status", "update_date"]
    )
    return start_stream(deduplicated_df, output, ENRICHED_RECORDS, append_batch, every)


def track_package_status(
    records: DataFrame, output: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each package's latest record and first landing time. Each batch upserts only its own packages."""
    value_cols = ("company_name", "status", "availability", "update_date")
    latest_df = (
        records.filter(col("package_ndc").isNotNull())
        .select("package_ndc", "landed_at", _version_struct(*value_cols))
        .groupBy("package_ndc")
        .agg(
            F.max("version").alias("latest"),
            F.min("landed_at").alias("first_landed_at"),
        )
        .select("package_ndc", "latest.*", "first_landed_at")
        .drop("updated_on")
    )

    def upsert_batch(batch_df: DataFrame, load: Load) -> None:
        load.upsert(PACKAGE_STATUS, batch_df, ["package_ndc"])

    return start_stream(latest_df, output, PACKAGE_STATUS, upsert_batch, every)


def track_manufacturer_risk(
    records: DataFrame, packages: DataFrame, output: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each company's shortage exposure, based on the latest version of every notice.

    A new version can withdraw a notice or move it to another company, so the current notices are stored along with
    reference counts for each company's packages and products. Each batch retracts its notices' previous contributions
    and adds the new ones, reading and writing only the buckets of the affected keys.
    """
    latest_df = (
        records.dropna(subset=NOTICE_KEY)
        .select(
            *NOTICE_KEY,
            _version_struct(
                when(is_current(), fold("company_name")).alias("company_key")
            )
        )
        .groupBy(*NOTICE_KEY)
        .agg(F.max("version")["company_key"].alias("company_key"))
    )

    def update_risk_counts(batch_df: DataFrame, load: Load) -> None:
        lookup_df = prefilter_details(packages, batch_df, "package_ndc").select(
            "package_ndc", "product_ndc"
        )
        batch_df = materialize(
            lookup_join(batch_df, lookup_df, "package_ndc", NOTICE_KEY),
            "changed-notices",
        )
        deltas_df = union_with_label(
            {1: batch_df, -1: load.matching(LATEST_NOTICES, batch_df, NOTICE_KEY)},
            "notices",
        )
        load.upsert(
            LATEST_NOTICES, batch_df, NOTICE_KEY, keep=col("company_key").isNotNull()
        )

        codes_df = deltas_df.unpivot(
            ["company_key", "notices"], ["package_ndc", "product_ndc"], "kind", "code"
        ).dropna()
        ref_counts_df = _apply_count_deltas(
            load,
            SUPPORTING_NOTICES,
            codes_df,
            ["company_key", "kind", "code"],
            "notices",
        )
        is_package = col("kind") == "package_ndc"
        distinct_delta = (col("notices") > 0).cast("long") - (col("before") > 0).cast(
            "long"
        )
        exposure_deltas_df = ref_counts_df.select(
            "company_key",
            when(is_package, col("notices") - col("before"))
            .otherwise(0)
            .alias("current_notices"),
            when(is_package, distinct_delta)
            .otherwise(0)
            .alias("current_affected_packages"),
            when(~is_package, distinct_delta)
            .otherwise(0)
            .alias("current_affected_products"),
        )
        _apply_count_deltas(
            load, LIVE_RISK, exposure_deltas_df, ["company_key"], "current_notices"
        )

    return start_stream(latest_df, output, LIVE_RISK, update_risk_counts, every)


def _apply_count_deltas(
    load: Load, table: str, deltas_df: DataFrame, key: Sequence[str], count_col: str
) -> DataFrame:
    """Add deltas to a table's per-key counts, deleting rows whose ``count_col`` drops to zero.

    Return the updated counts for the affected keys, with the previous value of ``count_col`` as ``before``.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in deltas_df.columns if name not in key
    ]
    deltas_df = materialize(deltas_df.groupBy(*key).agg(*sum_exprs), "changes")
    existing_df = load.matching(table, deltas_df, key).withColumn(
        "before", col(count_col)
    )
    combined_df = existing_df.unionByName(deltas_df.withColumn("before", lit(0)))
    totals_df = materialize(
        combined_df.groupBy(*key).agg(*sum_exprs, F.sum("before").alias("before")),
        "totals",
    )
    load.upsert(table, totals_df.drop("before"), key, keep=col(count_col) > 0)
    return totals_df


def monitor_quality(
    records: DataFrame, packages: DataFrame, output: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain data quality counts per UTC landing day, adding each batch's new records to the stored totals."""
    coverage_metrics = quality.coverage_metrics()
    issue_metrics = {**quality.missing_metrics(), **quality.invalid_date_metrics()}
    metrics = {
        "total_rows": coverage_metrics["total_rows"],
        "joined_rows": coverage_metrics["joined_rows"],
        **issue_metrics,
    }

    def update_daily_metrics(batch_df: DataFrame, load: Load) -> None:
        enriched_df = enrich_shortages(
            batch_df,
            prefilter_details(packages, batch_df, "package_ndc"),
            row_id="record_no",
        )
        daily_df = enriched_df.groupBy(
            to_utc_date("landed_at").alias("landing_day")
        ).agg(*alias_columns(metrics))
        if DAILY_QUALITY in load.draft.tables:
            combined_df = daily_df.union(
                load.draft.table(DAILY_QUALITY).select(*daily_df.columns)
            )
            daily_df = combined_df.groupBy("landing_day").agg(
                *(F.sum(name).alias(name) for name in metrics)
            )
        success_pct = percent("joined_rows", "total_rows").alias("join_success_pct")
        load.write(
            DAILY_QUALITY,
            daily_df.select(
                "landing_day", "total_rows", "joined_rows", success_pct, *issue_metrics
            ),
        )

    deduplicated_df = _deduplicate_stream(
        records, ["landed_at", *quality.REQUIRED_COLUMNS, *DATE_COLUMNS]
    )
    return start_stream(
        deduplicated_df, output, DAILY_QUALITY, update_daily_metrics, every
    )
