"""Test early-warning analytics and wide-model options on small inputs with hand-calculated expected results."""

from datetime import date

from shortlens import schemas
from shortlens.operators import supply, timelines, wide
from tests.helpers import assert_rows_equal, records, rows, table


def test_surges_are_measured_against_a_trailing_monthly_baseline(spark):
    postings = [("p", "Renal, Cardiac", "20200115")] + [
        ("p", "renal, RENAL", "2020-03-01")
    ] * 5
    postings += [(f"p{i}", "Renal", "04/30/2020") for i in range(9)]
    postings += [
        (None, "Cardiac", "20200701"),
        ("p", "", "20200701"),
        ("p", None, "20200701"),
        ("p", "Renal", "soon"),
    ]
    notices_df = table(
        spark,
        schemas.NOTICES,
        records("package_ndc therapeutic_category initial_posting_date", *postings),
    )
    assert_rows_equal(
        timelines.shortage_surges(notices_df, baseline_months=2),
        [
            ("renal", date(2020, 1, 1), 1, None, None, False),
            ("renal", date(2020, 3, 1), 1, 0.5, 2 - 2**0.5, False),
            ("renal", date(2020, 4, 1), 9, 0.5, 6 - 2**0.5, True),
            ("cardiac", date(2020, 1, 1), 1, None, None, False),
            ("cardiac", date(2020, 7, 1), 1, 0.0, 2.0, False),
        ],
    )


def alpha_beta_shortages(spark):
    """Build the notices, packages and products tables, with products a1 and b1 in shortage.

    Alpha has five products from three labelers; beta and gamma have one product each.
    """
    products = [
        ("a1", "Alpha", "X"),
        ("a2", "alpha", "x"),
        ("a3", "ALPHA", "Y"),
        ("a4", "alpha", "Z"),
    ]
    products += [
        ("a5", "alpha", None),
        ("b1", "beta", "X"),
        ("c1", "gamma", "X"),
        ("d1", None, "X"),
    ]
    statuses = [
        ("a1-1", "Current"),
        ("a1-1", "Current"),
        ("b1-1", "CURRENT"),
        ("c1-1", "Resolved"),
    ]
    return (
        table(spark, schemas.NOTICES, records("package_ndc status", *statuses)),
        table(
            spark,
            schemas.PACKAGES,
            [{"package_ndc": f"{ndc}-1", "product_ndc": ndc} for ndc, *_ in products],
        ),
        table(
            spark,
            schemas.PRODUCTS,
            records("product_ndc generic_name labeler_name", *products),
        ),
    )


def test_single_labeler_drug_in_shortage_has_no_alternative_supply(spark):
    concentration_df = supply.supplier_concentration(*alpha_beta_shortages(spark))
    assert_rows_equal(
        concentration_df, [(1, 2, 1, 1, 50.0, 50.0), (3, 1, 1, 0, 100.0, 0.0)]
    )


def test_delisting_watch_flags_drugs_whose_unaffected_products_are_delisted_or_expiring(
    spark,
):
    listings = [
        (1, "a3", "20260111"),
        (2, "a4", "20260112"),
        (3, "a5", None),
        (4, "a5", "20260101"),
        (5, None, ""),
    ]
    release_df = table(
        spark,
        "ndc_feed",
        records("record_no product_ndc marketing_end_date", *listings),
    )
    watchlist_df = supply.delisting_watch(
        *alpha_beta_shortages(spark), release_df, date(2026, 1, 1), horizon_days=10
    )
    assert rows(watchlist_df) == [
        ("alpha", None, None, 1, 4, 1, 1, date(2026, 1, 11), 2)
    ]


def duplicate_package_model(spark):
    """Build a wide model where package p belongs to two products, so each of its notices fans out to two rows."""
    notices = [
        (1, "p", "A", "Current"),
        (1, "p", "A", "Current"),
        (2, "q", "A", "CURRENT"),
        (3, "r", "B", "Current"),
    ]
    listings = [
        (1, "x", [{"package_ndc": "p"}, {"package_ndc": "q"}]),
        (2, "y", [{"package_ndc": "p"}]),
    ]
    return wide.WideModel.of(
        table(
            spark,
            "shortage_feed",
            records("record_no package_ndc company_name status", *notices),
        ),
        table(spark, "ndc_feed", records("record_no product_ndc packaging", *listings)),
    )


def test_status_crosstab_counts_nonstandard_spellings_as_other(spark):
    crosstab_df = wide.status_crosstab(duplicate_package_model(spark))
    assert crosstab_df.columns == [
        "company_name",
        "Current",
        "Resolved",
        "Discontinued",
        "other",
    ]
    assert_rows_equal(crosstab_df, [("A", 2, 0, 0, 1), ("B", 1, 0, 0, 0)])


def test_wide_listings_can_be_filtered_and_limited(spark):
    model = duplicate_package_model(spark)
    current_df = wide.package_shortage_listing(model, only_current=True).select(
        "package_ndc", "product_ndc"
    )
    assert_rows_equal(current_df, [("p", "x"), ("p", "y"), ("r", None)])
    assert rows(wide.manufacturer_exposure(model, limit=1)) == [("A", 2, 2, 1, 2)]
    counts_df = wide.value_counts(
        model, {"company_name": 1, "package_ndc": 2, "status": None}
    ).drop("column_name")
    assert_rows_equal(
        counts_df, [("A", 3), ("p", 2), ("q", 1), ("Current", 3), ("CURRENT", 1)]
    )
    assert wide.value_counts(model, {"status": None}).count() == 2
