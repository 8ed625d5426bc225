"""Tests for views, reports, dashboards and quality checks against hand-calculated results for nine notices."""

from datetime import date

import pytest
from pyspark.sql.functions import greatest, lit

from shortlens import schemas
from shortlens.operators import dashboards, quality, reports, views
from shortlens.operators.collation import with_accent_insensitive_collation
from shortlens.operators.enrich import enrich_notice_counts, build_enriched_table
from shortlens.scratch import materialize
from tests.helpers import assert_rows_equal, records, rows, table

AS_OF = date(2024, 3, 1)

PRODUCTS = records(
    "product_ndc labeler_name brand_name route product_type marketing_category",
    ("0001-001", "Acme Labs", "Alphex", "ORAL", "PRESCRIPTION", "NDA"),
    (
        "0001-002",
        "ACME LABS",
        None,
        "INTRAMUSCULAR, INTRAVENOUS",
        "PRESCRIPTION",
        "ANDA",
    ),
    ("0001-003", "Acme Labs", "", "SUBCONJUNCTIVAL", "OTC", "ANDA"),
    ("0001-004", "Acme Labs", None, None, None, None),
    ("0001-005", "Acme Labs", None, "TOPICAL", "OTC", "NDA"),
    ("0002-001", "Borea", "Betol", "INTRATUMORAL", "PRESCRIPTION", "BLA"),
)
PACKAGES = records(
    "package_ndc product_ndc description",
    ("0001-001-01", "0001-001", "1 BOTTLE in 1 CARTON"),
    ("0001-001-02", "0001-001", "10 BLISTER PACK in 1 CARTON"),
    ("0001-002-01", "0001-002", "1 VIAL in 1 KIT"),
    ("0001-003-01", "0001-003", "1 TUBE"),
    ("0002-001-01", "0002-001", None),
)
NOTICES = records(
    "shortage_id package_ndc generic_name company_name status initial_posting_date update_date",
    (1, "0001-001-01", "alpha", "Acme", "Current", "20240101", "20240201"),
    (2, "0001-001-01", "alpha", "Acme", "Current", "20240101", "20240201"),
    (3, "0001-001-02", "alpha", "ACME", "current", "20240224", "20240225"),
    (4, "0001-002-01", "beta", "Acme", "Current", "2024-02-10", "2024-12-31"),
    (5, "0001-003-01", "gamma", "Acme", "Current", None, "20241345"),
    (6, "0002-001-01", "delta", "Borea", "Current", "20240226", None),
    (7, "0002-001-01", "delta", "Borea", "Resolved", "20230101", "20230601"),
    (8, "9999-999-99", "omega", "Corvo", "Current", "01/15/2024", "01/20/2024"),
    (9, None, "psi", None, None, "", ""),
)

BRANDED = "Branded Drug"
GENERIC = "Generic/Unbranded"
EXPOSURE = [("ACME", 4, 3), ("Borea", 1, 1), ("Corvo", 1, 0)]

REPORT_CASES = [
    (views.multi_package_shortages, {}, [("0001-001", "alpha", "ACME", 2)]),
    (
        views.manufacturer_risk_analysis,
        {},
        [("ACME", 4, 3, 4), ("Borea", 1, 1, 1), ("Corvo", 1, 0, 1)],
    ),
    (views.current_manufacturer_risk, {}, EXPOSURE),
    (reports.top_manufacturers, {"limit": 2}, EXPOSURE[:2]),
    (
        reports.brand_vs_generic,
        {"as_of": AS_OF},
        [(BRANDED, 4, 2, 33), (GENERIC, 2, 2, None)],
    ),
    (reports.top_multi_package_products, {}, [("alpha", "ACME", 2, "0001-001")]),
    (reports.product_type_duration, {"as_of": AS_OF}, [("PRESCRIPTION", 5, 2, 33, 60)]),
    (
        reports.package_type_shortages,
        {},
        [
            ("Bottle", 2, 1),
            ("Blister Pack", 1, 1),
            ("Other/Unknown", 1, 1),
            ("Vial", 1, 1),
        ],
    ),
    (reports.route_shortages, {}, [("Oral", 4, 2), ("Intravenous", 2, 2)]),
    (
        reports.match_rate,
        {},
        [
            ("Total Shortage Records", 9, 100.0),
            ("Matched with NDC Data", 7, 77.78),
            ("Unmatched (No NDC Found)", 2, 22.22),
        ],
    ),
    (
        reports.marketing_category_shortages,
        {},
        [("NDA", 3, 1, 1), ("ANDA", 2, 1, 2), ("BLA", 1, 1, 1)],
    ),
    (dashboards.shortage_overview, {}, [(9, 3, 4, 7)]),
    (dashboards.manufacturer_leaderboard, {}, EXPOSURE),
    (dashboards.brand_counts, {}, [(BRANDED, 4), (GENERIC, 3)]),
    (dashboards.brand_share, {}, [(4, 3, 57.1, 42.9)]),
    (dashboards.route_counts, {"limit": 1}, [("Oral", 4)]),
    (dashboards.product_type_counts, {}, [("PRESCRIPTION", 5, 2), ("OTC", 1, 1)]),
    (
        dashboards.brand_duration,
        {"as_of": AS_OF},
        [("Branded", 4, 32.5), (GENERIC, 2, 20.0)],
    ),
    (
        dashboards.brand_duration,
        {"as_of": AS_OF, "only_current": False},
        [("Branded", 5, 111.0), (GENERIC, 3, 20.0)],
    ),
    (
        dashboards.package_vulnerability,
        {},
        [("Bottle", 2), ("Blister Pack", 1), ("Other/Unknown", 1), ("Vial", 1)],
    ),
    (quality.non_empty_check, {}, [("shortages_with_ndc_status", "PASS", 9)]),
    (quality.latest_update, {}, [("latest_update_date", "20241345")]),
    (quality.join_coverage, {}, [("ndc_join_coverage", 9, 7, 2, 77.78)]),
    (
        quality.missing_values,
        {},
        [
            ("missing_package_ndc", 1),
            ("missing_company_name", 1),
            ("missing_status", 1),
        ],
    ),
    (quality.duplicate_ids, {}, [("duplicate_shortage_ids", 0)]),
    (
        quality.invalid_dates,
        {},
        [("invalid_initial_posting_date", 2), ("invalid_update_date", 2)],
    ),
    (
        quality.status_summary,
        {},
        [
            ("status_summary", *row)
            for row in (("Current", 7), ("Resolved", 1), (None, 1))
        ],
    ),
    (
        quality.unmatched_sample,
        {},
        [(9, "9999-999-99", "omega", "Corvo", "Current"), (1, None, "psi", None, None)],
    ),
]

AGGREGATE_REPORT_CASES = [
    case for case in REPORT_CASES if case[0].__module__ != quality.__name__
]


@pytest.fixture(scope="module")
def products(spark):
    return table(spark, schemas.PRODUCTS, PRODUCTS)


@pytest.fixture(scope="module")
def enriched(spark, products):
    notices = table(spark, schemas.NOTICES, NOTICES)
    packages = table(spark, schemas.PACKAGES, PACKAGES)
    return materialize(build_enriched_table(notices, packages, products), "enriched")


@pytest.mark.parametrize(
    ("operator", "options", "expected"),
    REPORT_CASES,
    ids=[case[0].__name__ for case in REPORT_CASES],
)
def test_operator_returns_expected_rows(enriched, operator, options, expected):
    assert_rows_equal(operator(enriched, **options), expected)


@pytest.fixture(scope="module")
def tally(spark, products):
    notices = table(spark, schemas.NOTICES, NOTICES)
    packages = table(spark, schemas.PACKAGES, PACKAGES)
    group_columns = ["generic_name", "company_name", "status", "initial_posting_date"]
    return materialize(
        enrich_notice_counts(notices, packages, products, group_columns), "tally"
    )


@pytest.mark.parametrize(
    ("operator", "options", "expected"),
    AGGREGATE_REPORT_CASES,
    ids=[case[0].__name__ for case in AGGREGATE_REPORT_CASES],
)
def test_preaggregated_input_gives_same_result(tally, operator, options, expected):
    assert_rows_equal(operator(tally, **options), expected)


def test_matching_is_accent_sensitive_unless_collation_ignores_accents(
    enriched, products
):
    accented = enriched.replace("ACME", "ÁCME", "company_name").replace(
        "Acme Labs", "Acmé Labs", "manufacturer"
    )
    assert views.current_manufacturer_risk(accented).count() == 4
    ((company, *metrics),) = rows(
        reports.portfolio_shortage_rate(
            with_accent_insensitive_collation(accented),
            with_accent_insensitive_collation(products),
        )
    )
    assert company in ("Acme", "ÁCME") and metrics == [3, 5, 60.0]


def test_current_package_shortages_deduplicates_notices(enriched):
    assert views.current_package_shortages(enriched).count() == 6


def test_min_portfolio_threshold_is_inclusive(enriched, products):
    assert rows(reports.portfolio_shortage_rate(enriched, products)) == [
        ("ACME", 3, 5, 60.0)
    ]


def test_empty_portfolio_has_null_rate(enriched, products):
    assert rows(reports.portfolio_shortage_rate(enriched, products, min_portfolio=0))[
        -1
    ] == ("Corvo", 0, 0, None)


def test_longest_shortages_distinguish_company_from_labeler(enriched):
    longest = reports.longest_current_shortages(enriched, AS_OF).select(
        "manufacturer", "ndc_labeler", "days_active"
    )
    assert [days for *_, days in rows(longest)] == [60, 60, 6, 4, None, None]
    assert rows(longest)[0] == ("Acme", "Acme Labs", 60)


def test_id_occurring_three_times_counts_as_one_duplicate(enriched):
    duplicate_ids_df = enriched.withColumn(
        "shortage_id", greatest("shortage_id", lit(3))
    )
    assert rows(quality.duplicate_ids(duplicate_ids_df)) == [
        ("duplicate_shortage_ids", 1)
    ]


def test_brand_share_rounds_half_to_even(spark):
    shortages_df = spark.range(16).selectExpr(
        "'Current' AS status", "if(id = 0, 'Alphex', NULL) AS brand_name"
    )
    assert rows(dashboards.brand_share(shortages_df)) == [(1, 15, 6.2, 93.8)]


@pytest.mark.parametrize("limit", [9, 101])
def test_shortage_details_rejects_out_of_range_limit(enriched, limit):
    with pytest.raises(ValueError, match="10 to 100"):
        dashboards.shortage_details(enriched, AS_OF, limit)
