"""Tests for scans and shuffles in the main query plans when the NDC directory is too large to broadcast."""

import re

import pytest

from shortlens.operators.enrich import build_enriched_table
from shortlens.operators.similarity import find_nearest_names
from shortlens.queries import inputs
from shortlens.queries.index import QUERIES
from tests.helpers import NO_BROADCAST, get_physical_plan, plans_written, settings


@pytest.fixture(autouse=True)
def large_directory(spark):
    with settings(spark, {**NO_BROADCAST, "spark.sql.maxMetadataStringLength": "1000"}):
        yield


def columns_read(plan):
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("match_rate", "package_ndc product_ndc"),
        ("top_manufacturers", "package_ndc product_ndc company_name status"),
        ("route_shortages", "package_ndc product_ndc status route"),
        (
            "brand_vs_generic",
            "package_ndc product_ndc company_name status initial_posting_date brand_name",
        ),
        ("date_format_profile", "initial_posting_date update_date"),
    ],
)
def test_scans_prune_unused_columns(spark, data_folders, name, columns):
    assert columns_read(
        get_physical_plan(QUERIES[name](spark, data_folders["sample"]))
    ) == set(columns.split())


def test_notices_are_filtered_and_aggregated_before_first_shuffle(spark, data_folders):
    plan = get_physical_plan(
        QUERIES["top_manufacturers"](spark, data_folders["sample"])
    )
    assert plan.count("raw_drug_shortages") == 1
    map_side = plan.partition("raw_drug_shortages")[0].rpartition("Exchange")[2]
    assert "HashAggregate" in map_side and "= current" in map_side


@pytest.mark.parametrize(
    "name",
    [
        "current_package_shortages",
        "multi_package_shortages",
        "top_multi_package_products",
        "brand_vs_generic",
        "product_type_duration",
        "brand_duration",
        "headline_dashboard",
        "non_empty_check",
    ],
)
def test_notices_are_scanned_once_and_aggregated_before_shuffle(
    spark, data_folders, name
):
    with plans_written() as write_plans:
        plan = get_physical_plan(
            QUERIES[name](spark, data_folders["sample"])
        ) + "".join(write_plans)
    assert plan.count("raw_drug_shortages") == 1
    assert (
        "Aggregate" in plan.partition("raw_drug_shortages")[0].rpartition("Exchange")[2]
    )


def test_unmatched_sample_avoids_window_over_all_notices(spark, data_folders):
    with plans_written() as write_plans:
        assert "Window" not in get_physical_plan(
            QUERIES["unmatched_sample"](spark, data_folders["sample"])
        ) + "".join(write_plans)


@pytest.mark.parametrize(
    "name", ["top_manufacturers", "longest_current_shortages", "unmatched_sample"]
)
def test_top_n_queries_avoid_global_sort(spark, data_folders, name):
    plan = get_physical_plan(QUERIES[name](spark, data_folders["sample"]))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_value_counts_use_partial_window_group_limit(spark, data_folders):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(
            QUERIES["notice_value_counts"](spark, data_folders["sample"])
        ),
    )


def test_names_are_repartitioned_before_signature_generation(spark, data_folders):
    labelers = (
        inputs.products(spark, data_folders["sample"]).select("labeler_name").distinct()
    )
    plan = get_physical_plan(
        find_nearest_names(labelers.toDF("name"), labelers.toDF("target"))
    )
    assert plan.count("REPARTITION_BY_NUM") == plan.count("FileScan")


def test_enriched_table_shuffles_and_sorts_each_join_side_once(spark, data_folders):
    notices, packages, _ = inputs.load_notices_and_directory(
        spark, data_folders["sample"]
    )
    plan = get_physical_plan(build_enriched_table(notices, packages))
    assert plan.count("Exchange") == plan.count("Sort [") == 2
