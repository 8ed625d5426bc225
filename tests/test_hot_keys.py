"""Test correctness and partition balance of joins, ID assignment and windows when one key has a third of the rows."""

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, expr, row_number, spark_partition_id, xxhash64

from shortlens import schemas
from shortlens.operators.enrich import enrich_notice_counts, build_enriched_table
from shortlens.operators.joins import (
    fits_broadcast,
    find_hot_keys,
    many_to_many_join,
    lookup_join,
    prefilter_details,
    salted_join,
)
from shortlens.operators.ordering import Slices, assign_ids, rank_within
from shortlens.operators.wide import WideModel
from shortlens.queries import inputs, releases, views
from shortlens.scratch import materialize
from tests.helpers import (
    NO_BROADCAST,
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    rows,
    settings,
    table,
    write_data_folder,
)

ROW_COUNT = 24_000
FIXED_PARTITIONS = {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table where a third of the rows share one code and another third have a null code."""
    code = expr(
        "CASE id % 3 WHEN 0 THEN '500' WHEN 1 THEN concat(id % 997, if(id % 5 = 0, 'é\"\\\\', '')) END"
    )
    return materialize(
        spark.range(ROW_COUNT).select(code.alias("code"), xxhash64("id").alias("id")),
        "facts",
    )


@pytest.fixture(scope="module")
def details(spark):
    """Return a lookup table where some codes, including the hot key, appear twice."""
    code = expr("nullif(cast(id % 600 AS STRING), '7')")
    return materialize(
        spark.range(1150).select(code.alias("code"), col("id").alias("detail")),
        "details",
    )


def max_partition_fraction(df):
    return (
        max(count for _, count in df.groupBy(spark_partition_id()).count().collect())
        / df.count()
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, details, how):
    assert_rows_equal(
        salted_join(facts, details, "code", ["id"], how),
        facts.join(details, "code", how),
    )


def test_lookup_join_avoids_skew_from_hot_and_null_keys(spark, facts, details):
    with settings(spark, FIXED_PARTITIONS):
        assert max_partition_fraction(facts.join(details, "code", "left")) > 0.33
        assert max_partition_fraction(lookup_join(facts, details, "code", ["id"])) < 0.2


def test_lookup_join_broadcasts_details_only_within_threshold(spark, facts, details):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        lookup_join(facts, details, "code", ["id"])
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert not fits_broadcast(details)
        assert "SortMergeJoin" in get_physical_plan(
            lookup_join(facts, details, "code", ["id"])
        )


def test_salted_join_is_correct_with_misidentified_hot_keys(facts, details):
    joined = salted_join(
        facts, details, "code", ["id"], "left", keys_from=details.filter("detail < 3")
    )
    assert_rows_equal(joined, facts.join(details, "code", "left"))


def test_many_to_many_join_handles_right_side_skew(spark, facts, details):
    with settings(spark, FIXED_PARTITIONS):
        joined = many_to_many_join(details, facts, "code", ["detail"], ["id"])
        assert_rows_equal(joined, details.join(facts, "code", "left"))
        assert max_partition_fraction(joined) < 0.2


@pytest.mark.parametrize("how", ["left", "inner"])
def test_many_to_many_join_emits_each_pair_once_when_both_sides_are_skewed(
    spark, facts, how
):
    left = facts.filter("id % 100 = 0")
    right = facts.filter("id % 200 = 0").withColumnRenamed("id", "other")
    with settings(spark, NO_BROADCAST):
        assert_rows_equal(
            many_to_many_join(left, right, "code", ["id"], ["other"], how),
            left.join(right, "code", how),
        )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_with_listings_avoids_skew_from_hot_package_code(spark, how):
    code = expr("if(id % 3 = 0, 'N/A', string(id))").alias("package_ndc")
    listings = materialize(
        spark.range(ROW_COUNT).select(code, col("id").alias("product_ndc")), "listings"
    )
    notices = listings.select("package_ndc").distinct()
    with settings(spark, FIXED_PARTITIONS):
        joined = WideModel(notices, listings).with_listings(
            notices, "product_ndc", how=how
        )
        assert_rows_equal(joined, listings)
        assert max_partition_fraction(joined) < 0.2


def test_large_details_are_prefiltered_only_when_facts_fit_broadcast_threshold(
    spark, facts, details
):
    small_df = materialize(details.filter("detail BETWEEN 5 AND 9").coalesce(1), "few")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2000"}):
        assert_rows_equal(
            prefilter_details(facts, small_df, "code"),
            facts.filter("code IN ('5', '6', '8', '9')"),
        )
        assert prefilter_details(facts, details, "code") is facts


def test_aqe_skew_join_splits_package_that_stays_hot_after_aggregation(spark, facts):
    notices = facts.selectExpr("code AS package_ndc", "string(id) AS company_name")
    packages = table(
        spark,
        schemas.PACKAGES,
        [{"package_ndc": str(code), "product_ndc": "1"} for code in range(600)],
    )
    low_aqe_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with settings(spark, NO_BROADCAST | low_aqe_thresholds):
        enriched = enrich_notice_counts(notices, packages, by=["company_name"])
        assert len(enriched.collect()) == ROW_COUNT
        assert "skew=true" in get_physical_plan(enriched)


def test_find_hot_keys_returns_only_skewed_keys(facts):
    assert [code for code, _ in rows(find_hot_keys(facts, "code", tasks=8))] == ["500"]


@pytest.mark.parametrize("partitions", ["1", "5", "8", "64"])
def test_assign_ids_matches_global_row_number(spark, facts, partitions):
    expected = facts.withColumn(
        "number", row_number().over(Window.orderBy("code", "id"))
    )
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert_rows_equal(assign_ids(facts, "number", ["code", "id"]), expected)


def test_assign_ids_splits_hot_key_across_partitions(facts):
    with_ids = assign_ids(facts, "number", ["code", "id"])
    assert "SinglePartition" not in get_physical_plan(with_ids)
    assert get_physical_plan(with_ids).count("Exchange") == 1
    assert max_partition_fraction(with_ids) < 0.2


def test_range_partition_sizes_are_independent_of_input_partitioning(facts):
    slices = Slices.of(facts, ["code", "id"])
    partition_counts = (
        slices.deal(facts.repartition(3)).groupBy(spark_partition_id()).count()
    )
    assert [count for _, count in sorted(rows(partition_counts))] == slices.sizes


def test_range_partition_lookup_handles_thousands_of_boundaries(spark):
    slices = Slices(
        ["id"],
        [f'{{"id":{lower_bound}}}' for lower_bound in range(0, 9000, 3)],
        [3] * 3000,
    )
    partitioned = slices.deal(spark.range(9000)).coalesce(4)
    assert_rows_equal(partitioned, [(row_id, row_id // 3) for row_id in range(9000)])


def test_build_enriched_table_splits_hot_package_across_partitions(spark, tmp_path):
    rng = random.Random(0)
    codes = [None, "", *(f"{number}-é" for number in range(900))]
    notice_codes = [
        rng.choice([None, "500-é", rng.choice(codes)]) for _ in range(ROW_COUNT)
    ]
    data_dir = write_data_folder(
        tmp_path,
        raw_drug_shortages=[
            {"shortage_id": -i, "package_ndc": code}
            for i, code in enumerate(notice_codes)
        ],
        raw_ndc_packaging=[
            {"package_ndc": code, "product_ndc": code[:1] or None}
            for code in [*codes[1:800], "last"]
        ],
        raw_ndc=[
            {"product_ndc": digit, "labeler_name": f"Labeler {digit}"}
            for digit in "12345"
        ],
    )
    with settings(spark, NO_BROADCAST):
        enriched = build_enriched_table(
            *inputs.load_notices_and_directory(spark, data_dir)
        )
        assert_matches_sql(enriched, data_dir, views.BUILD_ENRICHED_SHORTAGES_SQL)
        assert max_partition_fraction(enriched) < 0.2


def test_rank_within_continues_across_partition_boundaries(facts):
    non_null_facts = facts.fillna("none")
    expected = non_null_facts.withColumn(
        "rank", row_number().over(Window.partitionBy("code").orderBy("id"))
    )
    assert_rows_equal(rank_within(non_null_facts, "rank", ["code"], ["id"]), expected)


@pytest.mark.parametrize("longest_run", [2, 9000])
def test_status_periods_are_merged_across_partition_boundaries(
    spark, tmp_path, longest_run
):
    rng = random.Random(longest_run)
    runs = (
        itertools.repeat(
            rng.choice(["Current", "resolved"]), rng.randint(1, longest_run)
        )
        for _ in range(ROW_COUNT)
    )
    feed = [
        {
            "record_no": record_no,
            "package_ndc": (
                "a"
                if record_no < 12_000
                else "b" if record_no < 21_000 else f"c{record_no // 7}"
            ),
            "initial_posting_date": "20200101",
            "update_date": f"{2020 + record_no // 900}0101",
            "status": status,
        }
        for record_no, status in zip(
            range(ROW_COUNT), itertools.chain.from_iterable(runs)
        )
    ]
    rng.shuffle(feed)
    data_dir = write_data_folder(tmp_path, shortage_feed=feed + feed[:500])
    assert_matches_sql(
        releases.notice_status_history(spark, data_dir),
        data_dir,
        releases.NOTICE_STATUS_HISTORY_SQL,
    )
