"""Jobs that publish reports, dashboard panels and exports.

``enriched_df`` may be scanned once per output, so it should be a materialized table, such as one from a warehouse
snapshot. A rerun atomically replaces all of a job's outputs.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from shortlens.frames import union_with_label
from shortlens.functions.classes import package_type
from shortlens.operators import dashboards, flatten, reports
from shortlens.operators.enrich import aggregate_notices, with_ages
from shortlens.operators.wide import WideModel
from shortlens.scratch import materialize, scratch_scope
from shortlens.sources.warehouse import Snapshot, Warehouse

DETAILS = "shortage_details"
WIDE_JOIN = "wide_shortages"

_PANELS = {
    "overview": dashboards.shortage_overview,
    "manufacturer": dashboards.manufacturer_leaderboard,
    "brand": dashboards.brand_counts,
    "brand_share": dashboards.brand_share,
    "product_type": dashboards.product_type_counts,
    "route": dashboards.route_counts,
}
_PANEL_COLUMNS = (
    "status",
    "company_name",
    "product_ndc",
    "brand_name",
    "product_type",
    "route",
)
_HEADLINE_COLUMNS = (
    "status",
    "company_name",
    "product_ndc",
    "brand_name",
    "package_description",
)


def run_reports(
    enriched_df: DataFrame,
    products_df: DataFrame,
    output: Warehouse,
    as_of: date | None = None,
) -> Snapshot:
    """Publish each of the ten reports as a table with the same name."""
    with scratch_scope(output.spark):
        return output.publish(
            reports.build_all_reports(enriched_df, products_df, as_of or date.today())
        )


def refresh_dashboard(enriched_df: DataFrame, output: Warehouse) -> Snapshot:
    """Publish the main dashboard panels. They share one pre-aggregation, so ``enriched_df`` is scanned only once."""
    with scratch_scope(output.spark):
        counts_df = materialize(
            aggregate_notices(enriched_df, _PANEL_COLUMNS), "panel-tally"
        )
        return output.publish(
            {name: build_panel(counts_df) for name, build_panel in _PANELS.items()}
        )


def refresh_headlines(
    enriched_df: DataFrame, output: Warehouse, as_of: date | None = None
) -> Snapshot:
    """Publish the three headline panels. The brand and package panels cover both values of ``only_current``.

    All share one pre-aggregation, in which the long package description is replaced by the package type.
    """
    package_type_col = when(col("package_description").isNotNull(), package_type())
    classified_df = with_ages(enriched_df, as_of, dashboards.DATE_FORMATS).withColumn(
        "package_description", package_type_col
    )
    with scratch_scope(output.spark):
        counts_df = materialize(
            aggregate_notices(classified_df, _HEADLINE_COLUMNS), "headline-tally"
        )
        brand_panels = {
            flag: dashboards.brand_duration(counts_df, only_current=flag)
            for flag in (True, False)
        }
        package_panels = {
            flag: dashboards.package_vulnerability(counts_df, flag)
            for flag in (True, False)
        }
        return output.publish(
            {
                "headline_manufacturer": dashboards.manufacturer_leaderboard(counts_df),
                "headline_brand": union_with_label(brand_panels, "only_current"),
                "headline_package": union_with_label(package_panels, "only_current"),
            }
        )


def export_details(
    enriched_df: DataFrame,
    output: Warehouse,
    as_of: date | None = None,
    limit: int = 50,
) -> DataFrame:
    """Export the shortage details to a single CSV file, longest shortage first, and read the file back."""
    return output.publish(
        {DETAILS: dashboards.shortage_details(enriched_df, as_of, limit)}, "csv"
    ).table(DETAILS)


def export_wide_model(
    shortage_feed_df: DataFrame, directory_feed_df: DataFrame, output: Warehouse
) -> Snapshot:
    """Export the wide model's four tables and their join as CSV."""
    model = WideModel.of(shortage_feed_df, directory_feed_df)
    return output.publish(
        {
            "wide_products": flatten.flatten_products_wide(directory_feed_df),
            "wide_packages": flatten.flatten_packages_wide(directory_feed_df),
            "wide_notices": flatten.deduplicate_records(model.notices).drop(
                "record_no"
            ),
            "wide_contacts": flatten.extract_distinct_contacts(shortage_feed_df),
            WIDE_JOIN: model.rows(),
        },
        "csv",
    )
