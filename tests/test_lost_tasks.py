"""Tests for retries of tasks that fail after processing their data, as when an executor is lost."""

import random
from pathlib import Path

from pyspark import TaskContext

from shortlens.operators.enrich import enrich_shortages, build_enriched_table
from shortlens.queries import inputs
from shortlens.queries import shared_sql as sql
from shortlens.sources.archives import extract_archives
from shortlens.sources.files import list_files
from tests.helpers import (
    NO_BROADCAST,
    assert_matches_sql,
    settings,
    write_files,
    build_zip,
)


def shuffle_and_fail_once(df):
    """Randomize row order on every attempt and fail each task's first attempt after its last batch."""

    def process_partition(batches):
        for batch in batches:
            yield batch.take(random.sample(range(len(batch)), len(batch)))
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost for the test")

    return df.mapInArrow(process_partition, df.schema)


def test_joins_and_ids_are_deterministic_across_task_retries(spark, data_folders):
    data_dir = data_folders["sample"]
    notices, *directory = inputs.load_notices_and_directory(spark, data_dir)
    with settings(spark, NO_BROADCAST):
        assert_matches_sql(
            enrich_shortages(shuffle_and_fail_once(notices), *directory),
            data_dir,
            f"FROM {sql.ENRICHED}",
        )
        assert_matches_sql(
            build_enriched_table(shuffle_and_fail_once(notices), *directory),
            data_dir,
            f"FROM {sql.RENUMBERED}",
        )


def test_archive_extraction_is_idempotent_across_task_retries(
    spark, warehouse, tmp_path
):
    landing = write_files(
        tmp_path / "landing",
        {f"{name}.zip": build_zip(("member", name)) for name in "abc"},
    )
    extraction = extract_archives(list_files(spark, landing), str(tmp_path / "members"))
    report = (
        warehouse.publish({"report": shuffle_and_fail_once(extraction)})
        .table("report")
        .collect()
    )
    extracted_paths = sorted(
        path for path in (tmp_path / "members").rglob("*") if path.is_file()
    )
    assert extracted_paths == sorted(
        Path(row.path.removeprefix("file:")) for row in report
    )
    assert [path.read_text() for path in extracted_paths] == ["a", "b", "c"]
