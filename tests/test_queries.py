"""Compare every query that has an exact result with its SQL or brute-force reference on three different datasets."""

import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from shortlens.queries.index import QUERIES, get_reference_sql
from tests import brute_force
from tests.helpers import (
    NO_BROADCAST,
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    plans_written,
    rows,
    settings,
    sql_rows,
)

# Used with the edge-case ("awkward") dataset to also cover large-table code paths and non-default session settings.
NON_DEFAULT_SESSION_CONF = {
    **NO_BROADCAST,
    "spark.sql.session.timeZone": "Pacific/Apia",
    "spark.sql.shuffle.partitions": "3",
}

# This query must run in isolation because it reads views by name and other queries replace those views.
ISOLATED_QUERY = "sql_over_views"


def check(spark, name, data_dir):
    result = QUERIES[name](spark, data_dir)
    assert not any(
        node in get_physical_plan(result)
        for node in ("Cartesian", "NestedLoop", "EvalPython", "MapInArrow")
    )
    if get_reference_sql(name):
        assert_matches_sql(result, data_dir, get_reference_sql(name))
    elif hasattr(brute_force, name):
        assert_rows_equal(result, getattr(brute_force, name)(data_dir))
    else:
        # Approximate queries and name resolution are tested separately, so only check that they run on this input.
        rows(result)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def outcomes(request, spark, data_folders) -> tuple[dict[str, Future], list[str]]:
    """Run all query checks on one dataset and return their futures and the plans of their writes.

    Checks run concurrently because small queries leave most cores idle.
    """
    data_dir = data_folders[request.param]
    conf_overrides = NON_DEFAULT_SESSION_CONF if request.param == "awkward" else {}
    with settings(
        spark, conf_overrides
    ), plans_written() as write_plans, ThreadPoolExecutor(5) as pool:
        futures = {ISOLATED_QUERY: pool.submit(check, spark, ISOLATED_QUERY, data_dir)}
        futures[ISOLATED_QUERY].exception()
        futures |= {
            name: pool.submit(check, spark, name, data_dir)
            for name in QUERIES
            if name != ISOLATED_QUERY
        }
    return futures, write_plans


@pytest.mark.parametrize("name", QUERIES)
def test_query(outcomes, name):
    outcomes[0][name].result()


def test_write_plans_avoid_cross_joins_and_use_python_only_for_files(outcomes):
    plan_lines = [line for plan in outcomes[1] for line in plan.splitlines()]
    assert len(outcomes[1]) > 100
    assert not [
        line
        for line in plan_lines
        if re.search("Cartesian|NestedLoop|EvalPython", line)
    ]
    assert not [
        line for line in plan_lines if "MapInArrow" in line and "file_name" not in line
    ]


@pytest.mark.parametrize(
    "name",
    [
        "top_manufacturers",
        "brand_vs_generic",
        "top_multi_package_products",
        "product_type_duration",
        "package_type_shortages",
        "route_shortages",
        "marketing_category_shortages",
        "longest_current_shortages",
        "portfolio_shortage_rate",
        "shortage_details_export",
        "status_summary",
    ],
)
def test_ranked_row_order_matches_reference_sql(spark, data_folders, name):
    assert rows(QUERIES[name](spark, data_folders["awkward"])) == sql_rows(
        data_folders["awkward"], get_reference_sql(name)
    )


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
