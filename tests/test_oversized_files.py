"""Tests that splitting a file across tasks gives the same result as reading it whole. Corrupt files are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col

from shortlens import schemas
from shortlens.sources.blocks import split_oversized_files
from shortlens.sources.feeds import read_feed, read_zipped_feed
from shortlens.sources.files import list_files
from shortlens.sources.pieces import compute_document_splits
from shortlens.sources.staged import LOAD_ORDER, read_staged_csv
from tests.helpers import assert_rows_equal, rows, write_files, build_zip

NOTICE_RECORD = schemas.FEED_RECORDS[schemas.SHORTAGE_FEED]


@pytest.fixture
def every_file_oversized(monkeypatch):
    monkeypatch.setattr("shortlens.sources.blocks.shuffle_partitions", lambda _: 10**9)


def generate_edge_case_records(rng, count):
    def generate_text():
        return "".join(rng.choices('"\\,[]{}: \né\U0001f600', k=rng.randrange(12)))

    return [
        rng.choice(
            [
                {
                    "status": generate_text(),
                    "therapeutic_category": [generate_text(), generate_text()],
                    "x": [{}, {"results": [1, 2]}],
                },
                7,
            ]
        )
        for _ in range(count)
    ]


def test_splits_only_files_exceeding_per_task_size(spark, tmp_path):
    uniform_files = {f"{index}.csv": "x" * 100 for index in range(20)}
    assert (
        split_oversized_files(
            list_files(spark, write_files(tmp_path, uniform_files)), block_bytes=10
        )
        is None
    )
    blocks = split_oversized_files(
        list_files(spark, write_files(tmp_path, {"big.csv": "x" * 1000})),
        block_bytes=400,
    )
    assert_rows_equal(
        blocks.drop("path"),
        [("big.csv", 0, 400), ("big.csv", 400, 800), ("big.csv", 800, 1000)],
    )


@pytest.mark.parametrize("block_bytes", [1, 7, 60])
def test_split_csv_matches_unsplit_rows(
    spark, tmp_path, every_file_oversized, block_bytes
):
    rng = random.Random(block_bytes)
    plain_header = "package_ndc,contact_info\n"
    headers = [
        plain_header,
        "\n\r\n" * 30 + plain_header,
        '\ufeff"contact_info","a\nb",package_ndc\r\n',
    ]
    tokens = ['"', '""', ",", ',"', '"\n', "\n", "\r\n", "\r", "\\", " ", "é", "a"]
    bodies = {
        f"{n}.csv": rng.choice(headers)
        + "".join(rng.choices(tokens, k=rng.randrange(120)))
        for n in range(60)
    }
    files = list_files(spark, write_files(tmp_path, bodies))
    unsplit_df = read_staged_csv(files, schemas.CONTACT)
    split_df = read_staged_csv(files, schemas.CONTACT, block_bytes)
    assert split_df.filter("block_start > 0").count() > 100
    ordered_rows = [
        rows(df.orderBy(*LOAD_ORDER).drop("block_start", "position"))
        for df in (unsplit_df, split_df)
    ]
    assert ordered_rows[0] == ordered_rows[1]


@pytest.mark.parametrize("block_bytes", [3, 40, 300])
def test_split_json_matches_unsplit_records_and_quarantine(
    spark, tmp_path, every_file_oversized, block_bytes
):
    rng = random.Random(block_bytes)
    bodies = {
        "no-first": '{"results":[  ,1,2]}',
        "twice": '{"results":[1,2,3],"results":[4,5,6]}',
        "open": '{"a":[1,',
    }
    for index in range(25):
        results = generate_edge_case_records(rng, rng.randrange(12))
        others = generate_edge_case_records(rng, 5)
        valid_json = json.dumps(
            {"meta": {"results": [1, 2]}, "results": results}, indent=index % 2 or None
        )
        pos = rng.randrange(len(valid_json))
        bodies |= {
            f"sound-{index}": valid_json,
            f"damaged-{index}": valid_json[:pos]
            + rng.choice(["", *',"[]{}\\'])
            + valid_json[pos + 1 :],
            f"list-after-{index}": json.dumps(
                {"results": results, "other": others}, ensure_ascii=False
            ),
            f"list-before-{index}": json.dumps({"other": others, "results": results}),
        }
    files = list_files(spark, write_files(tmp_path, bodies))
    unsplit_feed = read_feed(files, NOTICE_RECORD)
    split_feed = read_feed(files, NOTICE_RECORD, block_bytes)
    assert_rows_equal(split_feed.records, unsplit_feed.records)
    assert_rows_equal(split_feed.quarantine, unsplit_feed.quarantine)


def test_valid_document_yields_one_split_per_block(spark, tmp_path):
    body = json.dumps(
        {
            "meta": {"a": 1, "b": 2},
            "results": generate_edge_case_records(random.Random(0), 3000),
            "after": [1, 2],
        }
    )
    blocks = split_oversized_files(
        list_files(spark, write_files(tmp_path, {"big.json": body})),
        len(body) // 40 + 1,
    )
    lengths = compute_document_splits(blocks).select(
        col("piece.end") - col("piece.start")
    )
    assert [length for (length,) in rows(lengths)] == pytest.approx(
        [len(body) / 40] * 40, rel=0.1
    )


def test_long_prefix_before_results_does_not_prevent_splitting(spark, tmp_path):
    records = generate_edge_case_records(random.Random(0), 1000)
    body = json.dumps({"before": records, "results": records})
    blocks = split_oversized_files(
        list_files(spark, write_files(tmp_path, {"big.json": body})),
        len(body) // 40 + 1,
    )
    assert compute_document_splits(blocks).count() >= 20


def test_oversized_archive_is_split_by_member_and_loaded_atomically(spark, tmp_path):
    rng = random.Random(0)
    members = [
        (
            f"{n}.json",
            json.dumps(
                {"results": generate_edge_case_records(rng, 2000 if n == 3 else 20)}
            ),
        )
        for n in range(9)
    ]
    archives = {
        "sound.zip": build_zip(
            ("0.json", "replaced by the next member"), *members, ("about.txt", "")
        ),
        "broken.zip": build_zip(*members, ("last.json", '{"results": [NaN]}')),
        "cut.zip": build_zip(*members)[:-9],
        "small.zip": build_zip(members[0]),
    }
    files = list_files(spark, write_files(tmp_path, archives))
    unsplit_feed = read_zipped_feed(files, NOTICE_RECORD)
    split_feed = read_zipped_feed(files, NOTICE_RECORD, block_bytes=1000)
    assert split_feed.records.count() == 2180
    assert_rows_equal(split_feed.records, unsplit_feed.records)
    assert_rows_equal(split_feed.quarantine, unsplit_feed.quarantine)
