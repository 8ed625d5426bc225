"""End-to-end batch job tests: reruns, rejected loads, interruptions and corrupt data. Contact details are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from shortlens import schemas
from shortlens.frames import create_summary_df
from shortlens.operators import flatten
from shortlens.operators.views import VIEWS
from shortlens.plans import (
    catalog,
    loading,
    merging,
    monitoring,
    reporting,
    staging,
    transform,
)
from shortlens.queries import inputs
from shortlens.queries.index import get_reference_sql
from shortlens.sources.database import SETTINGS_PREFIX, session_database
from shortlens.sources.feeds import read_zipped_feed
from shortlens.sources.warehouse import Warehouse
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    rows,
    settings,
    table,
    write_files,
    build_zip,
)

STAGED_FILES = {
    "raw_ndc/a.csv": "product_ndc,finished\n1-1,True\n",
    "raw_ndc_packaging/a.csv": "product_ndc,package_ndc\n1-1,1-1-1\n,2-2-2\n",
    "raw_drug_shortages/b.csv": "package_ndc,status\n1-1-1,third\n",
    "raw_drug_shortages/a.csv": "status,package_ndc\nfirst,9\nsecond,1-1-1\n",
    "shortage_contacts/a.csv": "package_ndc,contact_info\n",
}


def collect_tables(snapshot):
    return {
        name: sorted(rows(snapshot.table(name)), key=repr) for name in snapshot.tables
    }


@pytest.fixture
def landing(tmp_path):
    product = {
        "product_ndc": "1-1",
        "labeler_name": "Acme",
        "packaging": [{"package_ndc": "1-1-1"}, {}],
    }
    notice = {
        "package_ndc": "1-1-1",
        "company_name": "Acme",
        "status": "Current",
        "contact_info": "555-0100",
    }
    files = {
        "ndc/a.zip": build_zip(("a.json", json.dumps({"results": [product, product]}))),
        "shortages/a.zip": build_zip(
            ("a.json", json.dumps({"results": [notice, {"contact_info": "N/A"}]}))
        ),
        "shortages/b.zip": b"",
    }
    return write_files(tmp_path / "landing", files)


@pytest.fixture
def output(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "output"))


@pytest.fixture
def loaded(warehouse, data_folders):
    inputs.link_base_tables(warehouse, data_folders["awkward"]).commit()
    return warehouse


def test_interrupted_refresh_publishes_nothing_and_reruns_are_idempotent(
    spark, landing, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(transform, "join_coverage", lambda _: 1 / 0)
        loading.full_refresh(landing, warehouse, "nightly")
    assert warehouse.snapshot().tables == {}

    tables = collect_tables(loading.full_refresh(landing, warehouse, "nightly"))
    assert [len(tables[name]) for name in (*schemas.BASE_TABLES, schemas.ENRICHED)] == [
        1,
        1,
        2,
        1,
        2,
    ]
    assert len(tables[schemas.ENRICHED][0]) == 22
    assert len(tables[loading.WIDTH_REPORT]) == sum(
        map(len, schemas.MAX_WIDTHS.values())
    )
    assert tables[schemas.CONTACTS] == [(1, "1-1-1", "555-0100")]
    assert tables[transform.COVERAGE] == [("ndc_join_coverage", 2, 1, 1, 50.0)]
    assert [row[:2] for row in tables[staging.QUARANTINED_FILES]] == [
        ("shortages", "b.zip")
    ]
    assert [row[:2] for row in tables[loading.REJECTED_ROWS]] == [
        (schemas.PRODUCTS, "repeated_key"),
        (schemas.PACKAGES, "null_key"),
    ]
    assert rows(spark.table("current_manufacturer_risk")) == [("Acme", 1, 1)]
    assert collect_tables(loading.full_refresh(landing, warehouse)) == tables


def test_resumed_refresh_reuses_original_file_listing(landing, warehouse, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(loading, "receive_feeds", lambda *_: 1 / 0)
        loading.full_refresh(landing, warehouse, "nightly")
    write_files(
        Path(landing),
        {"shortages/later.zip": build_zip(("a.json", '{"results": [{}]}'))},
    )
    assert (
        loading.full_refresh(landing, warehouse, "nightly")
        .table(schemas.NOTICES)
        .count()
        == 2
    )


def test_refresh_is_rejected_when_corrupt_download_would_empty_table(landing, loaded):
    before = loaded.snapshot()
    write_files(
        Path(landing), {"ndc/a.zip": "a made-up error page in place of the archive"}
    )
    with pytest.raises(
        loading.LoadRefused, match="^raw_ndc would lose all its rows$"
    ) as exc_info:
        loading.full_refresh(landing, loaded)
    assert_rows_equal(
        exc_info.value.summary.select("feed", "file_name"),
        [("ndc", "a.zip"), ("shortages", "b.zip")],
    )
    assert loaded.snapshot() == before


def test_read_landed_feed_publishes_quarantined_files(landing, output):
    assert (
        staging.read_landed_feed(landing, "shortages", read_zipped_feed, output).count()
        == 2
    )
    ((feed, file_name, _, problem),) = rows(output.table(staging.QUARANTINED_FILES))
    assert (feed, file_name) == ("shortages", "b.zip") and problem.startswith(
        "unreadable archive"
    )


def test_load_staged_is_idempotent(warehouse, tmp_path):
    folder = write_files(tmp_path / "staging", STAGED_FILES)
    loading.load_staged(folder, warehouse)
    summary = loading.load_staged(folder, warehouse)
    assert rows(summary) == [
        (name, count, 0, True, count)
        for name, count in zip(schemas.BASE_TABLES, (1, 2, 3, 0))
    ]
    notices = warehouse.table(schemas.NOTICES).select("shortage_id", "status")
    assert_rows_equal(notices, [(1, "first"), (2, "second"), (3, "third")])
    assert rows(warehouse.table(schemas.PRODUCTS).select("finished")) == [(True,)]
    assert all(
        warehouse.table(name).schema == schemas.TABLES[name]
        for name in schemas.BASE_TABLES
    )


def test_load_staged_reports_width_violations_without_dropping_rows(
    warehouse, tmp_path
):
    width_violation_files = {"raw_drug_shortages/c.csv": "status\n" + "x" * 51}
    loading.load_staged(
        write_files(tmp_path / "staging", STAGED_FILES | width_violation_files),
        warehouse,
    )
    violations = warehouse.table(loading.WIDTH_REPORT).filter("violation_count > 0")
    assert rows(violations) == [(schemas.NOTICES, "status", 50, 1, 51)]
    assert warehouse.table(schemas.NOTICES).count() == 4


def test_key_violation_leaves_base_tables_unchanged(loaded, tmp_path):
    before = loaded.snapshot().tables
    key_violation_files = {
        "raw_ndc_packaging/b.csv": "package_ndc,product_ndc\n2-2-2,7\n"
    }
    folder = write_files(tmp_path / "staging", STAGED_FILES | key_violation_files)
    with pytest.raises(loading.LoadRefused, match="2 rows of raw_ndc_packaging"):
        loading.load_staged(folder, loaded)
    assert all(
        loaded.snapshot().tables[name] == before[name] for name in schemas.BASE_TABLES
    )
    problems = loaded.table(loading.VIOLATING_ROWS).select("problem")
    assert_rows_equal(problems, [("repeated_key",), ("repeated_key, missing_parent",)])


def test_load_staged_requires_file_for_every_table(warehouse, tmp_path):
    folder = write_files(
        tmp_path / "staging",
        {name: body for name, body in STAGED_FILES.items() if "contacts" not in name},
    )
    with pytest.raises(FileNotFoundError):
        loading.load_staged(folder, warehouse)
    (tmp_path / "staging" / schemas.CONTACTS).mkdir()
    with pytest.raises(loading.LoadRefused, match="shortage_contacts has no file"):
        loading.load_staged(folder, warehouse)
    assert not any(loading.row_counts(warehouse.snapshot()).values())


def test_refreshing_base_tables_rebuilds_enriched_table(spark, loaded):
    transform.rebuild_enriched(loaded)
    tables = {name: table(spark, name) for name in schemas.BASE_TABLES}
    loading.refresh_tables(
        loaded,
        tables | {schemas.NOTICES: table(spark, schemas.NOTICES, [{"shortage_id": 7}])},
    )
    assert loaded.table(schemas.ENRICHED).count() == 1


def test_merging_feeds_is_idempotent(spark, loaded, data_folders):
    def merge_feeds():
        merging.merge_directory(
            loaded, inputs.load_directory_feed(spark, data_folders["awkward"])
        )
        tables = collect_tables(
            merging.merge_notices(
                loaded, inputs.shortage_feed(spark, data_folders["awkward"])
            )
        )
        return tables, {
            row[-1] for name in merging.MERGE_LOGS.values() for row in tables.pop(name)
        }

    (first, first_actions), (second, second_actions) = merge_feeds(), merge_feeds()
    assert first == second
    assert "inserted" in first_actions - second_actions
    assert first[merging.KEYLESS_NOTICES] and first[loading.REJECTED_ROWS]
    assert len({row[0] for row in first[schemas.NOTICES]}) == len(
        first[schemas.NOTICES]
    )


def test_monitoring_persists_report_timestamp_and_detail_tables(loaded, output):
    report = monitoring.run_monitoring(transform.rebuild_enriched(loaded), output)
    ((created_at,),) = rows(report.select("created_at").distinct())
    assert abs(datetime.now(UTC) - created_at.replace(tzinfo=UTC)) < timedelta(
        minutes=5
    )
    assert output.table("unmatched_sample").count() == 15
    assert (
        sum(row[-1] for row in rows(output.table("status_summary")))
        == loaded.table(schemas.NOTICES).count()
    )


def failed_checks(snapshot, output, thresholds=None):
    with pytest.raises(monitoring.ChecksFailed):
        monitoring.run_monitoring(snapshot, output, thresholds)
    return {
        row.check_name
        for row in output.table(monitoring.REPORT).filter("result = 'FAIL'").collect()
    }


def test_views_are_visible_across_sessions_and_checks_detect_dropped_view(
    spark, loaded, output
):
    transform.rebuild_enriched(Warehouse(spark, loaded.root, namespace="shortages"))
    snapshot = loaded.snapshot()
    other_session = spark.newSession()
    for name, view in VIEWS.items():
        expected = view(snapshot.table(schemas.ENRICHED))
        assert other_session.table(f"shortages.{name}").dtypes == expected.dtypes
        assert_rows_equal(other_session.table(f"shortages.{name}"), expected)

    other_session.sql("DROP VIEW shortages.multi_package_shortages")
    assert failed_checks(snapshot, output) == {"views_present"}
    existing_names = {row[0] for row in rows(monitoring.warehouse_health(snapshot))}
    assert existing_names == {*schemas.WAREHOUSE_TABLES, *VIEWS} - {
        "multi_package_shortages"
    }

    loading.refresh_tables(
        loaded, {name: table(spark, name) for name in schemas.BASE_TABLES}
    )
    assert all(
        other_session.table(f"shortages.{name}").isEmpty()
        for name in (*schemas.WAREHOUSE_TABLES, *VIEWS)
    )


def test_list_existing_views_excludes_dropped_temp_view(spark, loaded):
    snapshot = transform.rebuild_enriched(loaded)
    spark.catalog.dropTempView("multi_package_shortages")
    assert set(monitoring.views_present(snapshot)) == set(VIEWS) - {
        "multi_package_shortages"
    }


def test_missing_column_fails_only_dependent_checks(loaded, output):
    enriched = transform.rebuild_enriched(loaded).table(schemas.ENRICHED)
    snapshot = loaded.publish({schemas.ENRICHED: enriched.drop("update_date")})
    catalog.attach(snapshot)
    failed = failed_checks(
        snapshot, output, {"join_success_pct": (99.9, 100), "joined_rows": (1, 10**6)}
    )
    assert failed == {
        "invalid_update_date",
        "latest_update_date",
        "views_present",
        "join_success_pct",
    }


def test_monitoring_reports_empty_warehouse_as_failed_checks(warehouse, output):
    assert rows(monitoring.warehouse_health(warehouse.snapshot())) == []
    assert (
        len(failed_checks(warehouse.snapshot(), output))
        == output.table(monitoring.REPORT).count()
        == 18
    )
    with pytest.raises(ValueError, match="no_such_check"):
        monitoring.run_monitoring(
            warehouse.snapshot(), output, {"no_such_check": (0, 0)}
        )


def test_warehouse_health_excludes_tables_with_missing_files(loaded, tmp_path):
    transform.rebuild_enriched(loaded)
    transaction = loaded.begin()
    transaction.link(
        schemas.CONTACTS, str(tmp_path / "gone"), schemas.TABLES[schemas.CONTACTS]
    )
    existing_names = {
        row[0] for row in rows(monitoring.warehouse_health(transaction.commit()))
    }
    assert existing_names == {*schemas.WAREHOUSE_TABLES, *VIEWS} - {schemas.CONTACTS}


def test_published_reports_and_dashboard_panels_match_reference_sql(
    spark, output, data_folders
):
    enriched = inputs.load_enriched(spark, data_folders["awkward"])
    snapshot = reporting.run_reports(
        enriched, inputs.products(spark, data_folders["awkward"]), output, inputs.AS_OF
    )
    query_by_table = {name: name for name in snapshot.tables} | {
        "overview": "shortage_overview",
        "manufacturer": "manufacturer_leaderboard",
        "brand": "brand_counts",
        "brand_share": "brand_share",
        "product_type": "product_type_counts",
        "route": "route_counts",
    }
    snapshot = reporting.refresh_dashboard(enriched, output)
    assert len(snapshot.tables) == 16
    for name in snapshot.tables:
        assert_matches_sql(
            snapshot.table(name),
            data_folders["awkward"],
            get_reference_sql(query_by_table[name]),
        )


def csv_files(snapshot, table_name):
    return list(
        Path(snapshot.tables[table_name].folders[0].removeprefix("file:")).glob("*.csv")
    )


def test_export_details_writes_single_file_and_overwrites_on_rerun(
    spark, data_folders, output
):
    enriched = inputs.load_enriched(spark, data_folders["sample"])
    reporting.export_details(enriched, output, inputs.AS_OF, limit=100)
    days_active = [
        row[-1]
        for row in rows(
            reporting.export_details(enriched, output, inputs.AS_OF, limit=10)
        )
    ]
    assert len(days_active) == 10 and days_active == sorted(days_active, reverse=True)
    (file,) = csv_files(output.snapshot(), reporting.DETAILS)
    assert file.read_text().startswith("manufacturer,drug_name,")


def test_export_wide_model_writes_five_tables_with_headers(spark, output):
    snapshot = reporting.export_wide_model(
        table(spark, "shortage_feed"), table(spark, "ndc_feed"), output
    )
    column_counts = {
        name: csv_files(snapshot, name)[0].read_text().count(",") + 1
        for name in snapshot.tables
    }
    assert column_counts == {
        "wide_products": 15,
        "wide_packages": 5,
        "wide_notices": 15,
        "wide_contacts": 2,
        "wide_shortages": 20,
    }


def test_missing_feed_fields_become_null_columns(spark):
    directory, notices = (
        create_summary_df(spark, [("1",)], f"{column} string")
        for column in ("product_ndc", "package_ndc")
    )
    base_tables = flatten.extract_base_rows(directory, notices)
    assert [rows(df) for df in base_tables.values()] == [
        [("1", *[None] * 10)],
        [],
        [("1", *[None] * 8)],
        [],
    ]
    assert all(
        set(base_tables[name].dtypes) <= set(table(spark, name).dtypes)
        for name in base_tables
    )


def test_session_database_reads_connection_from_spark_config(spark):
    # The URL and user are dummy values; no connection is opened.
    jdbc_conf = {
        f"{SETTINGS_PREFIX}url": "jdbc:mysql://db.example/shortages",
        f"{SETTINGS_PREFIX}user": "loader",
    }
    with settings(spark, jdbc_conf), session_database(spark) as database:
        assert (database.url, database.options) == (
            "jdbc:mysql://db.example/shortages",
            {"user": "loader"},
        )
        assert "loader" not in repr(database)
