"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import itertools
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shortlens.frames import create_summary_df
from shortlens.plans.staging import QUARANTINED_FILES
from shortlens.queries import inputs, streams
from shortlens.sources.tables import stream_table
from shortlens.sources.warehouse import Load
from shortlens.streaming import documents, notices
from tests.helpers import (
    arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    read_records,
    records,
    rows,
    settings,
    table,
    write_files,
)

STREAMS = {
    notices.ENRICHED_RECORDS: (
        notices.enrich_notices,
        [inputs.packages, inputs.products],
        streams.STREAM_ENRICH_NOTICES_SQL,
    ),
    notices.PACKAGE_STATUS: (
        notices.track_package_status,
        [],
        streams.STREAM_PACKAGE_STATUS_SQL,
    ),
    notices.LIVE_RISK: (
        notices.track_manufacturer_risk,
        [inputs.packages],
        streams.STREAM_MANUFACTURER_RISK_SQL,
    ),
    notices.DAILY_QUALITY: (
        notices.monitor_quality,
        [inputs.packages],
        streams.STREAM_QUALITY_MONITOR_SQL,
    ),
}


def write_feed_batch(folder: Path, batch: list[dict]) -> None:
    feed_dir = folder / "shortage_feed.parquet"
    feed_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table("shortage_feed", batch),
        feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet",
    )


def simulate_crash(start_query, monkeypatch, after_commit: bool) -> None:
    """Fail a streaming query just before or after the micro-batch's table commit, but before its checkpoint commit."""
    original_commit = Load.commit

    def fail_commit(load):
        if after_commit:
            original_commit(load)
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(Load, "commit", fail_commit)
        start_query().awaitTermination()


@pytest.mark.parametrize("name", STREAMS)
def test_records_are_processed_exactly_once_across_restarts(
    spark, data_folders, warehouse, tmp_path, monkeypatch, name
):
    job, directory_readers, sql = STREAMS[name]
    data_dir = data_folders["awkward"]
    feed = read_records(data_dir, "shortage_feed")

    def start_query():
        stream = stream_table(spark, str(tmp_path), "shortage_feed")
        return job(
            stream, *(read(spark, data_dir) for read in directory_readers), warehouse
        )

    write_feed_batch(tmp_path, feed[:200])
    simulate_crash(start_query, monkeypatch, after_commit=True)
    write_feed_batch(tmp_path, feed[150:300])
    simulate_crash(start_query, monkeypatch, after_commit=False)
    write_feed_batch(tmp_path, feed[300:] + feed[:20])
    start_query().awaitTermination()
    assert warehouse.snapshot().stream_batches == {name: 2}
    assert_matches_sql(warehouse.table(name), data_dir, sql)


def test_newer_versions_reassign_or_retract_notices_and_stale_versions_are_ignored(
    spark, data_folders, warehouse, tmp_path
):
    def ingest_and_list_companies(*versions):
        columns = (
            "record_no package_ndc initial_posting_date update_date company_name status"
        )
        write_feed_batch(tmp_path, records(columns, *versions))
        stream = stream_table(spark, str(tmp_path), "shortage_feed")
        packages = inputs.packages(spark, data_folders["empty"])
        notices.track_manufacturer_risk(stream, packages, warehouse).awaitTermination()
        return sorted(
            company for company, *_ in rows(warehouse.table(notices.LIVE_RISK))
        )

    assert ingest_and_list_companies(
        (1, "p", "d", "20260102", "A", "Current"), (2, "q", "d", None, "Z", "Current")
    ) == ["a", "z"]
    assert ingest_and_list_companies((3, "p", "d", "20260103", "B", "Current")) == [
        "b",
        "z",
    ]
    assert ingest_and_list_companies((4, "p", "d", "20260101", "A", "Resolved")) == [
        "b",
        "z",
    ]
    assert ingest_and_list_companies((5, "p", "d", "01/03/2026", "B", "Resolved")) == [
        "z"
    ]


def test_processes_backlog_in_small_micro_batches(
    spark, data_folders, warehouse, tmp_path
):
    data_dir = data_folders["sample"]
    for batch in itertools.batched(read_records(data_dir, "shortage_feed"), 1400):
        write_feed_batch(tmp_path, list(batch))
    feed = stream_table(spark, str(tmp_path), "shortage_feed", bytes_per_batch=1)
    # Each micro-batch fits the broadcast threshold but the packages table does not, so it is filtered to the batch's keys.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "65k"}):
        notices.track_manufacturer_risk(
            feed, inputs.packages(spark, data_dir), warehouse
        ).awaitTermination()
    assert warehouse.snapshot().stream_batches == {notices.LIVE_RISK: 2}
    assert_matches_sql(
        warehouse.table(notices.LIVE_RISK),
        data_dir,
        streams.STREAM_MANUFACTURER_RISK_SQL,
    )


def test_records_are_deduplicated_before_shuffle(
    spark, data_folders, warehouse, tmp_path, capsys
):
    write_feed_batch(
        tmp_path, [{"record_no": max(number, 29_990)} for number in range(30_000)]
    )
    feed = stream_table(spark, str(tmp_path), "shortage_feed")
    packages = inputs.packages(spark, data_folders["empty"])
    query = notices.monitor_quality(feed, packages, warehouse)
    query.awaitTermination()
    assert rows(warehouse.table(notices.DAILY_QUALITY).select("total_rows")) == [(10,)]
    query.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan.rpartition("Exchange")[2] and "Arrow" not in plan


def test_stream_fails_to_restart_when_checkpoint_is_missing(
    spark, data_folders, warehouse
):
    load = warehouse.begin()
    load.draft.stream_batches[notices.PACKAGE_STATUS] = 3
    load.commit()
    with pytest.raises(FileNotFoundError, match="_streams/package_status"):
        notices.track_package_status(
            stream_table(spark, data_folders["awkward"], "shortage_feed"), warehouse
        )


def test_processing_time_trigger_picks_up_new_files(spark, warehouse, tmp_path):
    write_feed_batch(tmp_path, [{"record_no": 1, "package_ndc": "p"}])
    query = notices.track_package_status(
        stream_table(spark, str(tmp_path), "shortage_feed"), warehouse, "1 second"
    )
    try:
        query.processAllAvailable()
        next_batch_df = table(
            spark, "shortage_feed", [{"record_no": 2, "package_ndc": "p"}]
        )
        next_batch_df.write.mode("append").parquet(f"{tmp_path}/shortage_feed.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(
        warehouse.table(notices.PACKAGE_STATUS).select("package_ndc", "record_no")
    ) == [("p", 2)]


def test_uses_rocksdb_state_store_without_changing_session_conf(
    spark, data_folders, warehouse
):
    original_conf = spark.conf.getAll
    query = notices.track_package_status(
        stream_table(spark, data_folders["awkward"], "shortage_feed"), warehouse
    )
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.getAll == original_conf


def test_each_registered_document_is_ingested_once(
    spark, warehouse, tmp_path, monkeypatch
):
    # The truncated document is synthetic.
    body = json.dumps(
        {"results": [{"product_ndc": "1-1", "packaging": [{}, None, {}]}]}
    )
    landing = write_files(
        tmp_path / "landing",
        {"a.json": body, "b.json": body[:-1], "c.json": body, "d.json": ""},
    )
    schema = "feed string, file_name string, path string"

    def register_files(*files):
        arrivals = [(feed, name, f"file:{landing}/{name}") for feed, name in files]
        create_summary_df(spark, arrivals, schema).write.mode("append").parquet(
            f"{tmp_path}/arrivals"
        )

    def start_query():
        return documents.ingest_documents(
            spark.readStream.schema(schema).parquet(f"{tmp_path}/arrivals"), warehouse
        )

    register_files(("ndc", "a.json"), ("ndc", "b.json"))
    simulate_crash(start_query, monkeypatch, after_commit=True)
    register_files(
        ("ndc", "a.json"),
        ("shortages", "c.json"),
        ("shortages", "d.json"),
        ("recalls", "c.json"),
    )
    start_query().awaitTermination()
    assert_rows_equal(
        warehouse.table(documents.INGESTED_FILES),
        [
            ("a.json", "ndc", "loaded", 1, 2),
            ("b.json", "ndc", "quarantined", 0, 0),
            ("c.json", "shortages", "loaded", 1, 0),
            ("d.json", "shortages", "quarantined", 0, 0),
        ],
    )
    assert rows(
        warehouse.table(documents.INGESTED_PRODUCTS).select("file_name", "product_ndc")
    ) == [("a.json", "1-1")]
    assert (
        warehouse.table(QUARANTINED_FILES)
        .filter("problem LIKE 'invalid JSON%'")
        .count()
        == 2
    )


def test_empty_and_nested_files_arriving_between_restarts_are_recorded_once(
    warehouse, tmp_path, monkeypatch
):
    def start_query():
        return documents.ingest_documents(
            documents.register_new_files(landing, warehouse), warehouse
        )

    landing = write_files(tmp_path / "landing", {"ndc/a.json": '{"results": [{}]}'})
    simulate_crash(start_query, monkeypatch, after_commit=True)
    write_files(
        Path(landing),
        {
            "ndc/empty.json": "",
            "ndc/2026/deep.json": '{"results": [{}, {}]}',
            "x/b.json": "",
        },
    )
    simulate_crash(start_query, monkeypatch, after_commit=False)
    for _ in range(2):
        documents.ingest_landing(landing, warehouse)
    assert_rows_equal(
        warehouse.table(documents.INGESTED_FILES).select(
            "file_name", "status", "record_count"
        ),
        [
            ("a.json", "loaded", 1),
            ("empty.json", "quarantined", 0),
            ("2026/deep.json", "loaded", 2),
        ],
    )
