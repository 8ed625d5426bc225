"""Test URL filters, WARC archives and the capture index. All sites and file corruption are synthetic."""

import gzip
import random
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from shortlens.frames import create_summary_df
from shortlens.llm import urls, warc
from shortlens.llm.capture_index import build_capture_index
from shortlens.llm.url_filter import ALLOW, UrlRule, UrlFilter, entropy
from shortlens.scratch import materialize
from tests.helpers import NO_BROADCAST, get_physical_plan, plans_written, rows, settings
from tests.test_lost_tasks import shuffle_and_fail_once

PAGES_SCHEMA = "page_id long, url string, html string"


def test_url_filter_learns_blocked_urls_without_python_udfs_or_a_shuffle(spark):
    rng = random.Random(0)

    def make_url(is_blocked):
        name = "".join(
            rng.choices("abcdefgh" + "0123456789" * is_blocked, k=rng.randint(5, 12))
        )
        query = "&".join(
            f"p{n}={n}" for n in range(rng.randint(2 * is_blocked, 2 + 3 * is_blocked))
        )
        return f"https://{name}.{rng.choice(['test', 'invalid' if is_blocked else 'example'])}/a/b?{query}"

    examples = [(make_url(i % 2), i % 2 == 1) for i in range(1500)]
    train_df = create_summary_df(spark, examples[500:], "url string, blocked boolean")
    held_out_df = create_summary_df(
        spark, examples[:500], "url string, blocked boolean"
    )
    with plans_written() as plans:
        model = UrlFilter.fit(train_df, max_examples=800)
    classified_df = model.judge(materialize(held_out_df, "urls"))
    assert classified_df.where("blocked = (verdict = 'block')").count() >= 490
    assert not any(
        node in get_physical_plan(classified_df) + "".join(plans)
        for node in ("Python", "Arrow", "Pandas")
    )
    assert "hashpartitioning" not in get_physical_plan(classified_df)
    allowlisted_df = model.judge(
        held_out_df.where("url LIKE '%.invalid/%'"), [UrlRule(ALLOW, "invalid", "/a/")]
    )
    assert rows(allowlisted_df.select("rule", "verdict").distinct()) == [
        ("invalid/a/", "allow")
    ]


def test_entropy_and_surt_keys(spark):
    cases = {"aabb": 1.0, "abcd": 2.0, "": 0.0, "ééé": 0.0}
    assert rows(
        spark.range(1).select(*(entropy(lit(text)).alias(text) for text in cases))
    ) == [tuple(cases.values())]
    expected_keys = {
        "https://user@www.Example.org:443/A/?y=1&x=2#top": "org,example)/a?x=2&y=1",
        "http://blog.example.org": "org,example,blog)/",
        None: ")/",
    }
    assert (
        dict(
            rows(
                create_summary_df(spark, zip(expected_keys), "url string").select(
                    "url", urls.surt_key(col("url"))
                )
            )
        )
        == expected_keys
    )


def test_each_record_is_a_gzip_member_readable_from_its_offset(spark, tmp_path):
    pages = [
        (1, "http://a.test/", "<p>é</p>"),
        (2, "http://b.test/x y", "<p>é</p>"),
        (3, None, "\r\n\r\n" * 9999),
    ]
    archives_df = warc.write_archives(
        shuffle_and_fail_once(
            create_summary_df(spark, pages, PAGES_SCHEMA).coalesce(1)
        ),
        f"{tmp_path}/a b",
    )
    revisit, response, edge_case = (
        warc.read_archives(archives_df).orderBy("page_id").collect()
    )
    assert (revisit.payload, response.payload, edge_case.payload) == (
        b"",
        "<p>é</p>".encode(),
        b"\r\n\r\n" * 9999,
    )

    archive_data = Path(revisit.archive.removeprefix("file:")).read_bytes()
    lines = (
        gzip.decompress(archive_data[revisit.offset : revisit.offset + revisit.length])
        .decode()
        .split("\r\n")
    )
    assert lines[:2] == ["WARC/1.1", "WARC-Type: revisit"]
    assert {
        f"WARC-Refers-To: {response.record_id}",
        "WARC-Refers-To-Target-URI: http://b.test/x%20y",
    } < set(lines)


@pytest.mark.parametrize("damage", ["cut", "altered"])
def test_corrupt_archive_fails_the_job(spark, tmp_path, damage):
    archives_df = warc.write_archives(
        create_summary_df(spark, [(1, "http://a.test/", "body")], PAGES_SCHEMA),
        str(tmp_path),
    )
    archive_path = Path(archives_df.first().archive.removeprefix("file:"))
    altered_data = gzip.compress(
        gzip.decompress(archive_path.read_bytes()).replace(b"body", b"Body")
    )
    archive_path.write_bytes(
        altered_data if damage == "altered" else archive_path.read_bytes()[:-5]
    )
    with pytest.raises(PythonException, match="DamagedArchive"):
        warc.read_archives(archives_df).collect()


def test_capture_index_is_globally_sorted_with_a_skewed_url_key(spark, tmp_path):
    rng = random.Random(0)
    sites = [0 if i % 3 == 0 else rng.randrange(900) for i in range(9000)]
    dates = [f"{year}-01-01T00:00:00Z" for year in range(1990, 2026)]
    pages = [
        (page_id, f"http://s{site}.test/", str(site), rng.choice(dates))
        for page_id, site in enumerate(sites)
    ]
    with settings(
        spark, NO_BROADCAST | {"spark.sql.execution.arrow.maxRecordsPerBatch": "700"}
    ):
        captures_df = create_summary_df(
            spark, pages, f"{PAGES_SCHEMA}, captured_at string"
        )
        archives_df = warc.write_archives(
            captures_df, str(tmp_path), archive_bytes=200_000
        )
        index_df = build_capture_index(
            warc.read_archives(archives_df, payloads=False), page_lines=7
        )
    assert archives_df.count() > 8 and len(index_df.inputFiles()) > 2
    expected = sorted(
        (f"test,s{html})/", f"{date[:4]}0101000000") for _, _, html, date in pages
    )
    actual = rows(
        index_df.orderBy("position").select("position", "url_key", "timestamp")
    )
    assert actual == [
        (position, *capture) for position, capture in enumerate(expected, 1)
    ]
    assert index_df.where("record_type = 'response'").count() == len(set(sites))
