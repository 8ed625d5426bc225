"""Tests for fuzzy name matching, connected components and firm resolution. All firm names are synthetic."""

import random

import pytest

from shortlens import schemas
from shortlens.frames import create_summary_df
from shortlens.operators import firms
from shortlens.operators.components import connected_components
from shortlens.operators.enrich import enrich_shortages
from shortlens.operators.similarity import generate_candidate_pairs, find_nearest_names
from shortlens.queries import matching
from tests import brute_force
from tests.helpers import assert_rows_equal, read_records, rows, table


def misspell(name, edits, alphabet, rng):
    for _ in range(edits):
        pos = rng.choice(
            [0, len(name), rng.randint(0, len(name)), rng.randint(0, len(name))]
        )
        name = (
            name[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + name[pos + rng.randint(0, 1) :]
        )
    return name


@pytest.mark.parametrize("lengths", [(0, 6), (10, 20), (61, 68), (90, 130)])
def test_nearest_names_match_brute_force(spark, lengths):
    rng = random.Random(lengths[0])
    alphabet = "ab é薬\U0001f600"
    stems = [
        "".join(rng.choices(alphabet, k=rng.randint(*lengths))) for _ in range(6)
    ] + ["a" * lengths[1]]
    targets = {misspell(stem, rng.randint(0, 1), alphabet, rng) for stem in stems * 3}
    names = {misspell(stem, rng.randint(0, 4), alphabet, rng) for stem in stems * 12}
    nearest = {
        name: min(
            (brute_force.edit_distance(name, target), target) for target in targets
        )
        for name in names
    }
    actual_df = find_nearest_names(
        create_summary_df(spark, zip(names), "name string"),
        create_summary_df(spark, zip(targets), "target string"),
    )
    assert_rows_equal(
        actual_df,
        [
            (name, target, distance)
            for name, (distance, target) in nearest.items()
            if distance <= 2
        ],
    )


def generate_similar_names(count, seed, stem_length=88):
    """Generate long names that differ only in one inserted letter and a short suffix."""
    rng = random.Random(seed)
    stem = ("international pharmaceutical manufacturing and distribution " * 20)[
        :stem_length
    ]
    return {
        stem[:9]
        + rng.choice("abc")
        + stem[9:]
        + "".join(rng.choices("abcdefghij", k=5))
        for _ in range(count)
    }


def make_search_inputs(spark, names, targets):
    return create_summary_df(spark, zip(names), "name string"), create_summary_df(
        spark, zip(targets), "target string"
    )


@pytest.mark.parametrize(("count", "stem_length"), [(200, 88), (12, 600)])
def test_nearest_names_match_cross_join_for_long_similar_names(
    spark, count, stem_length
):
    rng, targets = random.Random(0), generate_similar_names(count, 1, stem_length)
    names = {misspell(name, rng.randint(1, 3), "abc", rng) for name in sorted(targets)}
    names, targets = make_search_inputs(spark, names, targets)
    pairs = (
        names.crossJoin(targets)
        .selectExpr("*", "levenshtein(name, target, 2) AS distance")
        .filter("distance >= 0")
    )
    expected = {
        name: (target, distance)
        for name, target, distance in rows(pairs.orderBy("distance", "target"))[::-1]
    }
    assert_rows_equal(
        find_nearest_names(names, targets),
        [(name, *nearest) for name, nearest in expected.items()],
    )


def test_candidate_pairs_scale_roughly_linearly_for_long_similar_names(spark):
    def count_candidate_pairs(name_count):
        targets = generate_similar_names(name_count, 1)
        return generate_candidate_pairs(
            *make_search_inputs(spark, {name[:-1] + "z" for name in targets}, targets)
        ).count()

    assert count_candidate_pairs(600) < 2.5 * count_candidate_pairs(300)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    nodes = [f"n{number}" for number in rng.sample(range(900), 900)]
    edges = list(zip(nodes[:200], nodes[1:201])) + [
        (nodes[300], node) for node in nodes[300:600]
    ]
    edges += [tuple(rng.choices(nodes[600:], k=2)) for _ in range(170)]
    actual_df = connected_components(
        create_summary_df(spark, zip(nodes), "node string"),
        create_summary_df(spark, [*edges, (nodes[0], None)], "a string, b string"),
    )
    assert_rows_equal(actual_df, brute_force.components(nodes, edges).items())


def resolve(spark, cases):
    """Build the input tables and return the enriched notices and resolved firm identities.

    `cases` maps each product NDC to (loaded labeler, release labeler, reporting companies).
    The last digit of the NDC is used as the product's generic name.
    """
    products, release = (
        table(
            spark,
            name,
            [
                {
                    "product_ndc": ndc,
                    "generic_name": ndc[-1],
                    "labeler_name": cases[ndc][index],
                }
                for ndc in cases
            ],
        )
        for index, name in enumerate((schemas.PRODUCTS, "ndc_feed"))
    )
    packages = table(
        spark,
        schemas.PACKAGES,
        [{"package_ndc": f"{ndc}-1", "product_ndc": ndc} for ndc in cases],
    )
    reports = [
        {
            "package_ndc": f"{ndc}-1",
            "generic_name": ndc[-1],
            "company_name": name,
            "status": "Current",
        }
        for ndc, case in cases.items()
        for name in case[2]
    ]
    notices = table(
        spark,
        schemas.NOTICES,
        [report | {"shortage_id": index} for index, report in enumerate(reports)],
    )
    enriched = enrich_shortages(notices, packages)
    return enriched, firms.resolve_manufacturer_names(enriched, products, release)


@pytest.fixture(scope="module")
def resolved(spark):
    cases = {
        "0001-1": (
            "Acmeton Santé, Inc.",
            "Acmeton Santé, Inc.",
            ["ACMETON SANTE", "Acmton Santé, Inc.", "N/A"],
        ),
        "0001-2": (
            "Acmeton Santé, Inc.",
            "Acmeton Santé, Inc.",
            ["Amceton Santé Inc", "Borealis Labs", " ", None],
        ),
        "0001-3": ("Acmeton Santé, Inc.", "Newcomer & Co.", ["Borealis Lbas"]),
        "0002-1": ("Borealis Labs LLC", "Borealis Labs LLC", ["Borealis Labs 2"]),
        "0002-2": ("Borealis Labs LLC", "Borealiss Labs LLC", []),
        "0003-1": ("Corealis Labs LLC", "Corealis Labs LLC", []),
        "0004-1": ("Oldname Pharma GmbH", "Zenitha Health AG", ["Oldname Pharma"]),
        "0004-2": ("Oldname Pharma GmbH", "Zenitha Health AG", []),
        "0005-1": ("Soldoff Ltd.", "Corealis Labs LLC", ["Boraelis Labs"]),
    }
    return resolve(spark, cases)


def test_evidence_disambiguates_similar_firms_and_uncertain_names_stay_unmatched(spark):
    listings = {
        "0001-1": ("Harlen Pharma Inc", ["Harlen Pharma Inc", "Varlen Pharma"]),
        "0001-2": ("Harlen Pharma Inc", []),
        "0002-1": (
            "Marlen Pharma Inc",
            ["Narlen Pharma Inc", "Harlen Pharma Inc", "Varlen Pharma"],
        ),
        "0003-1": ("Apex Inc", []),
        "0004-1": ("Apex GmbH", ["Apex Ltd"]),
        "0005-1": (
            "Léčiva Škoda Łódź Inc",
            ["Leciva Skoda Lodz", "Le\u0301civa Skoda Lodz Co. Pvt. Ltd. & Co. AG"],
        ),
        "0006-7": ("Zyx Inc", []),
        "0007-1": ("Bystander", ["Apex", "Karlen Pharma", "Zyw"]),
        "0007-7": ("Bystander", ["Zyxx"]),
    }
    _, identities = resolve(
        spark,
        {ndc: (name, name, reporters) for ndc, (name, reporters) in listings.items()},
    )
    assert_rows_equal(
        identities.filter("spelling != firm_name").select("spelling", "firm_name"),
        [
            ("Narlen Pharma Inc", "Marlen Pharma Inc"),
            ("Apex Ltd", "Apex GmbH"),
            ("Zyxx", "Zyx Inc"),
            *(
                (spelling, "Léčiva Škoda Łódź Inc")
                for spelling in listings["0005-1"][1]
            ),
        ],
    )


def test_resolves_typos_legal_suffixes_and_renames_without_merging_distinct_firms(
    resolved,
):
    assert_rows_equal(
        resolved[1].select("spelling", "firm_name", "match_basis"),
        [
            ("Acmeton Santé, Inc.", "Acmeton Santé, Inc.", "preferred"),
            ("ACMETON SANTE", "Acmeton Santé, Inc.", "same_core"),
            ("Acmton Santé, Inc.", "Acmeton Santé, Inc.", "typo"),
            ("Amceton Santé Inc", "Acmeton Santé, Inc.", "typo"),
            ("Borealis Labs LLC", "Borealis Labs LLC", "preferred"),
            ("Borealis Labs", "Borealis Labs LLC", "same_core"),
            ("Borealiss Labs LLC", "Borealis Labs LLC", "typo"),
            # Both have edit distance 2, but only the first was reported under one of the firm's labeler codes.
            ("Borealis Lbas", "Borealis Labs LLC", "typo"),
            ("Boraelis Labs", "Boraelis Labs", "preferred"),
            ("Borealis Labs 2", "Borealis Labs 2", "preferred"),
            ("Corealis Labs LLC", "Corealis Labs LLC", "preferred"),
            ("Newcomer & Co.", "Newcomer & Co.", "preferred"),
            ("Soldoff Ltd.", "Soldoff Ltd.", "preferred"),
            ("Zenitha Health AG", "Zenitha Health AG", "preferred"),
            ("Oldname Pharma GmbH", "Zenitha Health AG", "renamed"),
            ("Oldname Pharma", "Zenitha Health AG", "renamed"),
        ],
    )


def test_firm_risk_aggregates_across_name_variants(resolved):
    risk = {
        name: metrics for _, name, *metrics in rows(firms.compute_firm_risk(*resolved))
    }
    assert risk["Acmeton Santé, Inc."] == [3, 3, 2, 2]
    assert risk["Zenitha Health AG"] == [1, 1, 1, 1]


def test_sample_companies_resolve_to_labelers_without_merging_distinct_labelers(
    spark, data_folders
):
    identities = matching.resolve_manufacturer_names(
        spark, data_folders["sample"]
    ).collect()
    firm_by_spelling = {row.spelling: row.firm_key for row in identities}
    listings = read_records(data_folders["sample"], schemas.PRODUCTS) + read_records(
        data_folders["sample"], "ndc_feed"
    )
    labelers = {product["labeler_name"] for product in listings} & {*firm_by_spelling}
    listed_firms = {firm_by_spelling[name] for name in labelers}
    assert len(firm_by_spelling) == len(identities)
    assert len(listed_firms) == len({name.lower().strip() for name in labelers})
    matched_count = sum(
        row.notice_count for row in identities if row.firm_key in listed_firms
    )
    assert matched_count >= 0.999 * sum(row.notice_count for row in identities)
