"""Test the CLI end to end, from landing archives to SQL query results. Company names are fictional."""

import json

import pytest

from shortlens import cli
from shortlens.sources.database import SETTINGS_PREFIX, embedded_database, read_jdbc
from shortlens.sources.warehouse import Warehouse
from tests.helpers import (
    assert_rows_equal,
    records,
    rows,
    settings,
    table,
    write_files,
    build_zip,
)

DOCUMENTS = {
    "ndc": json.dumps(
        {
            "results": [
                {
                    "product_ndc": "1-1",
                    "finished": True,
                    "packaging": [{"package_ndc": "1-1-1"}],
                }
            ]
        }
    ),
    "shortages": json.dumps(
        {
            "results": [
                {"package_ndc": ndc, "company_name": "Acme", "status": "Current"}
                for ndc in ("1-1-1", "9")
            ]
        }
    ),
}


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args, status=0):
        assert cli.main(list(map(str, args))) == status
        return capsys.readouterr().out

    return run_command


def test_pipeline_stages_run_as_separate_commands(spark, run, tmp_path):
    archives = {
        f"{feed}/part.zip": build_zip(("part.json", body), ("about.txt", ""))
        for feed, body in DOCUMENTS.items()
    }
    landing_dir = write_files(tmp_path / "landing", archives)
    warehouse_dir = tmp_path / "warehouse"
    output_dir = tmp_path / "output"

    assert "extracted" in run("extract", landing_dir, tmp_path / "unpacked")
    assert "ndc_core" in run("stage", tmp_path / "unpacked", tmp_path / "staging")
    run("load", tmp_path / "staging", warehouse_dir)
    assert "FAIL" in run("monitor", warehouse_dir, output_dir, status=1)
    run("transform", warehouse_dir)
    assert "FAIL" not in run("monitor", warehouse_dir, output_dir)
    run("monitor", warehouse_dir, output_dir, "--min-join-pct", 80, status=1)
    run("reports", warehouse_dir, output_dir, "--as-of", "2026-01-01")
    run("dashboards", warehouse_dir, output_dir)

    assert rows(Warehouse(spark, str(output_dir)).table("top_manufacturers")) == [
        ("Acme", 2, 1)
    ]
    assert "Acme" in run(
        "sql",
        warehouse_dir,
        "SELECT company_name FROM shortages_with_ndc WHERE finished",
    )


def test_documents_are_streamed_from_a_landing_folder(spark, run, tmp_path):
    for feed, body in DOCUMENTS.items():
        run(
            "stream-documents",
            write_files(tmp_path / "landing", {f"{feed}/part 1.json": body}),
            tmp_path / "output",
        )
    assert sorted(
        rows(Warehouse(spark, str(tmp_path / "output")).table("ingested_files"))
    ) == [
        ("part 1.json", "ndc", "loaded", 1, 1),
        ("part 1.json", "shortages", "loaded", 2, 0),
    ]


def test_adopted_warehouse_supports_merge_reporting_and_export(
    spark, run, data_folders, tmp_path
):
    data_dir = data_folders["awkward"]
    warehouse_dir = tmp_path / "warehouse"
    output_dir = tmp_path / "output"
    run("adopt", data_dir, warehouse_dir)
    run("transform", warehouse_dir)
    assert "notice_status_history" in run("merge", data_dir, warehouse_dir)
    run("reports", warehouse_dir, output_dir, "--ignore-accents")
    run("dashboards", warehouse_dir, output_dir, "--ignore-accents", "--limit", 10)

    output_warehouse = Warehouse(spark, str(output_dir))
    for table_name in ("top_manufacturers", "manufacturer", "headline_manufacturer"):
        assert (
            sum(
                row.company_name.lower() in ("acme", "ácme")
                for row in output_warehouse.table(table_name).collect()
            )
            == 1
        )
    assert len(output_warehouse.table("shortage_details").collect()) == 10

    with embedded_database(spark) as database, settings(
        spark, {f"{SETTINGS_PREFIX}url": database.url}
    ):
        run("export-database", warehouse_dir)
        exported_df = read_jdbc(spark, database, "SELECT * FROM shortages_with_ndc")
        assert_rows_equal(
            exported_df,
            Warehouse(spark, str(warehouse_dir)).table("shortages_with_ndc"),
        )


def test_stream_resumes_after_table_compaction(spark, run, tmp_path):
    output_warehouse = Warehouse(spark, str(tmp_path / "output"))

    def stream_updates(*updates):
        feed_df = table(
            spark, "shortage_feed", records("record_no package_ndc", *updates)
        )
        feed_df.write.mode("append").parquet(f"{tmp_path}/shortage_feed.parquet")
        run(
            "stream-notices",
            "package_status",
            tmp_path,
            tmp_path / "warehouse",
            output_warehouse.root,
        )

    stream_updates((1, "p"), (2, "q"))
    stream_updates((3, "p"))
    run("compact", output_warehouse.root, "package_status")
    assert len(output_warehouse.snapshot().folders) == 1
    stream_updates((4, "q"))
    assert_rows_equal(
        output_warehouse.table("package_status").select("package_ndc", "record_no"),
        [("p", 3), ("q", 4)],
    )


def test_missing_input_logs_a_single_line_error(run, tmp_path, caplog):
    run("refresh", tmp_path / "landing", tmp_path / "warehouse", status=1)
    run("reports", tmp_path / "warehouse", tmp_path / "output", status=1)
    expected = [
        f"There is nothing at {tmp_path}/landing/ndc",
        "The warehouse has no table shortages_with_ndc",
    ]
    assert caplog.messages == expected


def test_queries_are_listed_and_run_by_name(run, data_folders):
    assert "match_rate: How many notices" in run("queries")
    assert "Matched with NDC Data" in run(
        "query", "match_rate", data_folders["awkward"]
    )
