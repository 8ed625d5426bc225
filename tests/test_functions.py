from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_date,
    date_format,
    explode,
    lit,
    timestamp_seconds,
)

from shortlens.functions import classes, dates, ratios, text
from tests.helpers import get_physical_plan, rows, settings


def evaluate(spark, function, values, data_type="string"):
    df = spark.range(1).select(
        explode(array(*(lit(value).cast(data_type) for value in values))).alias("value")
    )
    return [result for (result,) in rows(df.select(function("value")))]


def assert_maps_to_expected(spark, function, cases):
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


def test_parse_date_accepts_only_strictly_valid_dates(spark):
    leap_day = date(2024, 2, 29)
    valid = {
        "20240229": leap_day,
        "2024-02-29": leap_day,
        "02/29/2024": leap_day,
        "00010101": date.min,
    }
    invalid = [
        None,
        "",
        "20230229",
        "20241345",
        "00000101",
        "2024022",
        " 20240229",
        "20240229\n",
        "20240229.0",
    ]
    invalid += ["2024-2-29", "29/02/2024", "2024-02-29T00", "٢٠٢٤٠٢٢٩"]
    assert_maps_to_expected(spark, dates.parse_date, valid | dict.fromkeys(invalid))


def test_date_functions_ignore_session_time_zone_and_parser_policy(spark):
    # Samoa skipped 30 December 2011.
    with settings(
        spark,
        {
            "spark.sql.session.timeZone": "Pacific/Apia",
            "spark.sql.legacy.timeParserPolicy": "LEGACY",
        },
    ):
        assert_maps_to_expected(
            spark, dates.parse_date, {"20111230": date(2011, 12, 30), "20110230": None}
        )
        utc_dates = evaluate(
            spark,
            lambda seconds: dates.to_utc_date(timestamp_seconds(seconds)),
            [-1, 0, 86_399],
            "long",
        )
        assert utc_dates == [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 1)]


def test_days_active_requires_compact_dates_and_can_be_negative(spark):
    cases = {"20240101": 60, "20240302": -1, "2024-01-01": None}
    assert_maps_to_expected(
        spark,
        lambda posting_date: dates.days_active(posting_date, date(2024, 3, 1)),
        cases,
    )


def test_days_active_defaults_to_current_date(spark):
    today = date_format(current_date(), "yyyyMMdd")
    assert rows(spark.range(1).select(dates.days_active(today))) == [(0,)]


def test_drug_type_is_branded_for_any_non_empty_brand_name(spark):
    assert_maps_to_expected(
        spark,
        classes.drug_type,
        {" ": "Branded Drug", "": "Generic/Unbranded", None: "Generic/Unbranded"},
    )


def test_package_type_uses_first_matching_rule(spark):
    cases = {
        "1 KIT in 1 Bottle": "Bottle",
        "CARTON of BLISTERS": "Blister Pack",
        "tube": "Other/Unknown",
    }
    assert_maps_to_expected(
        spark, classes.package_type, cases | {None: "Other/Unknown"}
    )


def test_administration_route_matches_substrings(spark):
    cases = {
        "SUBCONJUNCTIVAL": "Intravenous",
        "INTRATUMORAL": "Oral",
        "TOPICAL, ORAL": "Oral",
        None: "Other",
    }
    assert_maps_to_expected(spark, classes.administration_route, cases)


def test_administration_route_accepts_custom_rules(spark):
    rules = [("conjunctival", "Eye"), *classes.ROUTE_RULES]
    assert_maps_to_expected(
        spark,
        lambda route: classes.administration_route(route, rules),
        {"SUBCONJUNCTIVAL": "Eye"},
    )


def test_only_exact_placeholder_matches_become_null(spark):
    assert_maps_to_expected(
        spark,
        text.real_value,
        {"": None, "None": None, "none": "none", " N/A": " N/A", " ": " "},
    )


def test_is_blank_matches_spaces_but_not_other_whitespace(spark):
    assert_maps_to_expected(
        spark,
        text.is_blank,
        {None: True, "": True, "  ": True, "\t": False, "\u00a0": False},
    )


@pytest.mark.parametrize(
    ("part", "whole", "expected"), [(201, 20_000, 1.01), (7, 9, 77.78), (0, 0, None)]
)
def test_percent_rounds_half_up(spark, part, whole, expected):
    assert rows(spark.range(1).select(ratios.percent(lit(part), lit(whole)))) == [
        (expected,)
    ]


@pytest.mark.parametrize(
    ("values", "expected"), [([32, 33, None], 33), ([-32, -33], -33), ([None], None)]
)
def test_rounded_ratio_rounds_half_away_from_zero(spark, values, expected):
    mean = ratios.rounded_ratio(F.sum("value"), count("value"))
    assert evaluate(spark, lambda _: mean, values, "long") == [expected]


def test_smallest_spelling_uses_hash_aggregate_for_partial_aggregation(spark):
    assert evaluate(spark, text.smallest_spelling, ["acme", None, "ACME", "Acme"]) == [
        "ACME"
    ]
    names = spark.range(9).select(col("id").cast("string").alias("name"))
    aggregates = [
        line
        for line in get_physical_plan(
            names.agg(text.smallest_spelling("name"))
        ).splitlines()
        if "Aggregate" in line
    ]
    assert "HashAggregate" in aggregates[-1]
