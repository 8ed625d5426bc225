"""Tests for reading and writing landed files. All corrupt files here are synthetic."""

import csv
import io
import json
import random
import zipfile
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import collect_list, spark_partition_id

from shortlens import schemas
from shortlens.frames import create_summary_df
from shortlens.plans.staging import extract_downloads
from shortlens.sources.archives import (
    CorruptFileError,
    compute_size_and_checksum,
    open_archive,
)
from shortlens.sources.csv_files import read_csv, write_csv
from shortlens.sources.documents import split_records
from shortlens.sources.feeds import read_feed, read_zipped_feed
from shortlens.sources.files import (
    escape_name,
    list_files,
    repartition_by_size,
    unescape_name,
)
from shortlens.sources.staged import read_staged_csv
from tests.helpers import assert_rows_equal, plans_written, rows, write_files, build_zip

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(max_size=60),
    lambda values: st.lists(values)
    | st.dictionaries(st.sampled_from(["results", "a", '"]}']), values),
    max_leaves=12,
)
DETERMINISTIC_SETTINGS = settings(
    deadline=None, derandomize=True, database=None, max_examples=300
)


def split(text, block_size):
    try:
        blocks = split_records(io.BytesIO(text.encode()), block_size)
        return [json.loads(record) for block in blocks for record in block.to_pylist()]
    except (CorruptFileError, ValueError):
        return None


@DETERMINISTIC_SETTINGS
@given(
    st.lists(JSON_VALUES, max_size=5),
    JSON_VALUES,
    st.sampled_from([None, 1]),
    st.booleans(),
    st.integers(1, 80),
)
def test_split_records_is_independent_of_block_boundaries(
    results, meta, indent, ensure_ascii, block_size
):
    text = json.dumps(
        {"meta": meta, "results": results, "total": 1.5e10},
        indent=indent,
        ensure_ascii=ensure_ascii,
    )
    assert split(text, block_size) == results


@DETERMINISTIC_SETTINGS
@given(
    st.lists(JSON_VALUES, max_size=3),
    st.integers(0),
    st.sampled_from(["", *',:"[]{}1 \\']),
    st.integers(1, 80),
)
def test_split_records_matches_stdlib_parser_on_corrupt_json(
    results, position, replacement, block_size
):
    text = json.dumps({"meta": {"results": []}, "results": results})
    position %= len(text)
    text = text[:position] + replacement + text[position + 1 :]
    try:
        expected = json.loads(text)["results"]
    except (ValueError, KeyError):
        expected = None
    assert split(text, block_size) == (expected if isinstance(expected, list) else None)


def test_split_records_reads_stream_lazily():
    stream = io.BytesIO(
        json.dumps({"results": [{"n": number} for number in range(100_000)]}).encode()
    )
    records = split_records(stream, block_bytes=1000)
    assert next(records)[0].as_py() == '{"n": 0}'
    assert stream.tell() < 20_000


@DETERMINISTIC_SETTINGS
@given(st.text())
def test_escape_name_returns_safe_reversible_file_name(name):
    escaped = escape_name(name)
    assert (
        escaped.isascii()
        and escaped[0] not in "._"
        and not set(escaped) & set("/\\:*?[{")
    )
    assert unescape_name(escaped) == name


@pytest.mark.parametrize(
    "compression",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
def test_archive_corruption_is_not_reported_as_storage_error(tmp_path, compression):
    rng = random.Random(compression)
    valid_zip = build_zip(
        ("a.json", "{}" * 40), ("é/b", "xyz"), compression=compression
    )
    corrupt_count = 0
    for _ in range(400):
        content = bytearray(valid_zip)
        content[rng.randrange(len(content))] = rng.randrange(256)
        (tmp_path / "a.zip").write_bytes(content)
        try:
            with open_archive(f"file:{tmp_path}/a.zip") as archive:
                for member in archive.infolist():
                    compute_size_and_checksum(archive, member)
        except CorruptFileError:
            corrupt_count += 1
    assert corrupt_count > 100


def test_storage_error_is_not_reported_as_corruption(tmp_path):
    with pytest.raises(FileNotFoundError), open_archive(f"file:{tmp_path}/gone.zip"):
        pass


def test_list_files_includes_empty_files_and_skips_hidden_files(spark, tmp_path):
    folder = write_files(
        tmp_path / "a b",
        {"x 100%.json": "", "sub/y.json": "1", "_SUCCESS": "", ".hidden/z": "1"},
    )
    assert sorted(name for name, *_ in rows(list_files(spark, folder))) == [
        "sub/y.json",
        "x 100%.json",
    ]
    with pytest.raises(FileNotFoundError):
        list_files(spark, f"{folder}/missing")


def test_truncated_file_yields_no_records_and_is_quarantined_with_reason(
    spark, tmp_path
):
    large_json = json.dumps({"results": [{"status": "Current"}] * 10_000})
    folder = write_files(
        tmp_path,
        {
            "sound.json": large_json,
            "cut.json": large_json[:-1],
            "other.json": '{"results": {}}',
        },
    )
    result = read_feed(
        list_files(spark, folder), schemas.FEED_RECORDS[schemas.SHORTAGE_FEED]
    )
    assert_rows_equal(
        result.records.select("file_name", "position"),
        [("sound.json", i) for i in range(10_000)],
    )
    problems = {
        name: problem.partition(":")[0] for name, _, problem in rows(result.quarantine)
    }
    assert problems == {
        "cut.json": "invalid JSON",
        "other.json": "no single top-level results array",
    }


def test_loosely_typed_fields_are_coerced_to_schema(spark, tmp_path):
    results = [
        {
            "route": "ORAL",
            "finished": "true",
            "packaging": "none",
            "marketing_start_date": 20240101,
        },
        {
            "route": ["ORAL", None],
            "finished": False,
            "packaging": [None, {"package_ndc": "1"}],
        },
        {"route": '["ORAL"]', "finished": None, "packaging": []},
        7,
    ]
    folder = write_files(
        tmp_path, {"a.zip": build_zip(("a.json", json.dumps({"results": results})))}
    )
    records = read_zipped_feed(
        list_files(spark, folder), schemas.FEED_RECORDS[schemas.DIRECTORY_FEED]
    ).records
    actual = records.orderBy("position").select(
        "route", "finished", "packaging.package_ndc", "marketing_start_date"
    )
    assert rows(actual) == [
        (["ORAL"], None, None, "20240101"),
        (["ORAL", None], False, [None, "1"], None),
        (['["ORAL"]'], None, [], None),
        (None, None, None, None),
    ]


def stage_product_files(spark, folder, file_format, documents):
    """Write each document as a plain file or its own ZIP archive, then read them as the directory feed."""
    files = {
        name: build_zip(("a.json", body)) if file_format == "zip" else body
        for name, body in documents.items()
    }
    reader = read_zipped_feed if file_format == "zip" else read_feed
    return reader(
        list_files(spark, write_files(folder, files)),
        schemas.FEED_RECORDS[schemas.DIRECTORY_FEED],
    )


@pytest.mark.parametrize("form", ["json", "zip"])
def test_parsing_tolerates_duplicate_keys_and_preserves_numeric_literals(
    spark, tmp_path, form
):
    body = r"""{"results": [
        {"packaging": [{"package_ndc": "4-1", "x": 1, "x": 2}, {"package_ndc": "4-2"}]},
        {"packaging": [{"package_ndc": "0", "package_ndc": "4-3"}, 7, null, "{", {"package_ndc": 4.40}], "route": 1.0},
        {"generic_name": 20240101.0, "brand_name": 1.50, "route": [1E3, -0], "packaging": [{"package_ndc": -2.50e-3}]},
        {"generic_name": "a: 1.50, \"b\": 2.0\\", "brand_name": {"dose": [1.50, 2]}, "route": ""},
        {"generic_name": "first", "generic_name": 123456789012345678901234567890}
    ]}"""
    result = stage_product_files(spark, tmp_path, form, {"a": body})
    actual = result.records.orderBy("position").select(
        "generic_name", "brand_name", "route", "packaging.package_ndc"
    )
    assert rows(actual) == [
        (None, None, None, ["4-1", "4-2"]),
        (None, None, ["1.0"], ["4-3", None, None, None, "4.40"]),
        ("20240101.0", "1.50", ["1E3", "-0"], ["-2.50e-3"]),
        ('a: 1.50, "b": 2.0\\', '{"dose":[1.50,2]}', [""], None),
        ("123456789012345678901234567890", None, None, None),
    ]


@pytest.mark.parametrize("form", ["json", "zip"])
def test_any_invalid_value_quarantines_entire_file(spark, tmp_path, form):
    invalid_values = [
        "NaN",
        "Infinity",
        "-Infinity",
        "'a'",
        "01.5",
        "1.",
        "{} {}",
        "{1.5: 2}",
        "[1,]",
    ]
    invalid_values += ['"\t"', r'"\q"', "tru", ""]
    templates = [
        '{"results": [{}, %s]}',
        '{"results": [{"x": {"y": %s}}, {}]}',
        '{"meta": %s, "results": [{}]}',
    ]
    templates += [
        '{"results": [{"%s": %%s}]}' % name
        for name in ("brand_name", "route", "finished")
    ]
    templates += ['{"results": [{"packaging": [{"package_ndc": %s}]}]}']
    documents = {
        f"{n}-{m}": template % value
        for n, value in enumerate(invalid_values)
        for m, template in enumerate(templates)
    }
    documents["bytes"] = b'{"results": [{"x": "\xff"}]}'
    result = stage_product_files(
        spark,
        tmp_path,
        form,
        documents | {"sound": '{"results": [{"brand_name": "NaN"}]}'},
    )
    assert_rows_equal(
        result.quarantine.drop("path"), [(name, "invalid JSON") for name in documents]
    )
    assert rows(result.records.select("file_name", "brand_name")) == [("sound", "NaN")]


@pytest.mark.parametrize("form", ["json", "zip"])
def test_normal_sized_files_are_parsed_without_shuffling_records(spark, tmp_path, form):
    with plans_written() as plans:
        stage_product_files(spark, tmp_path, form, {"a": '{"results": [{}]}'})
    (parse_plan,) = (plan for plan in plans if "from_json" in plan)
    assert "Exchange" not in parse_plan.partition("MapInArrow")[0]


def test_repartition_by_size_balances_partitions(spark):
    sizes = [8_000_000] * 4 + [100_000] * 300
    repartitioned = repartition_by_size(
        create_summary_df(spark, enumerate(sizes), "file int, size long")
    )
    partitions = rows(
        repartitioned.groupBy(spark_partition_id()).agg(collect_list("file"))
    )
    assert max(
        sum(sizes[file] for file in files) for _, files in partitions
    ) < 1.05 * max(sizes)


def test_wide_directory_tree_is_listed_in_parallel(spark, tmp_path):
    names = [f"{year}/{day}/a.json" for year in range(60) for day in range(2)] + [
        "top.json"
    ]
    listing = list_files(spark, write_files(tmp_path, dict.fromkeys(names, "")))
    assert_rows_equal(listing.select("file_name"), zip(names))
    assert len(listing.inputFiles()) > 4


def test_read_staged_csv_matches_stdlib_reader(spark, tmp_path):
    rng = random.Random(0)
    tokens = ['"', '""', ",", ',"', '"\n', "\n", "\r\n", "\\", " ", "é", "a"]
    files = {
        f"{n:03}": "b,x,a\n" + "".join(rng.choices(tokens, k=rng.randrange(40)))
        for n in range(400)
    }
    expected = [
        (name, record["a"] or None, record["b"] or None, None)
        for name, body in files.items()
        for record in csv.DictReader(io.StringIO(body, newline=""))
    ]
    schema = create_summary_df(spark, [], "a string, b string, c string").schema
    actual = read_staged_csv(list_files(spark, write_files(tmp_path, files)), schema)
    assert (
        rows(actual.orderBy("file_name", "position").select("file_name", *"abc"))
        == expected
    )


def test_read_staged_csv_preserves_bare_carriage_returns(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {"a.csv": "package_ndc,contact_info\r\n1\r2,a\rb\r\n\r,c\r", "empty.csv": ""},
    )
    actual = read_staged_csv(list_files(spark, folder), schemas.CONTACT).orderBy(
        "position"
    )
    assert rows(actual.select(*schemas.CONTACT.names)) == [
        ("1\r2", "a\rb"),
        ("\r", "c\r"),
    ]


def test_extraction_preserves_content_and_prevents_path_traversal(warehouse, tmp_path):
    members = {
        "../../up.txt": b"up",
        "/abs/x.gz": b"\x00\xff",
        "a": b"",
        "a/b": b"nested",
        "n" * 400: b"long",
    }
    uncompressed_zip = build_zip(
        ("first.txt", "fine"), ("second.txt", "checked"), compression=zipfile.ZIP_STORED
    )
    archives = {
        "good.zip": build_zip(*members.items()),
        "bad.zip": uncompressed_zip.replace(b"checked", b"Checked"),
    }
    landing = write_files(tmp_path / "landing", archives)
    extract_downloads(landing, warehouse)
    report = extract_downloads(landing, warehouse).collect()
    extracted = {
        row.member_name: Path(row.path.removeprefix("file:"))
        for row in report
        if row.path
    }
    assert {name: path.read_bytes() for name, path in extracted.items()} == members
    assert all(
        path.resolve().is_relative_to(tmp_path / "warehouse")
        for path in extracted.values()
    )
    assert [(row.file_name, row.status) for row in report if not row.path] == [
        ("bad.zip", "unreadable")
    ]
    assert len(report) == len(members) + 1
    assert not list(tmp_path.rglob("first.txt"))


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices('"\\,\r\n #\t0é\U0001f600', k=rng.randint(1, 6)))
        for _ in range(3000)
    ]
    values = [
        *zip(texts, reversed(texts)),
        ("007", "N/A"),
        ("a", "b"),
        (None, None),
        ("x" * 300_000, " "),
    ]
    df = create_summary_df(spark, values, "a string, b string")
    write_csv(df, f"{tmp_path}/out")
    assert_rows_equal(read_csv(spark, [f"{tmp_path}/out"], df.schema), values)
    assert_rows_equal(
        read_staged_csv(list_files(spark, f"{tmp_path}/out"), df.schema).select(
            "a", "b"
        ),
        values,
    )


def test_write_csv_writes_header_for_empty_dataframe(spark, tmp_path):
    write_csv(create_summary_df(spark, [], "a string, b string"), f"{tmp_path}/out")
    assert [path.read_text() for path in tmp_path.glob("out/*.csv")] == ["a,b\n"]
