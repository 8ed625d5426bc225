"""Pure-Python reference implementations of queries whose input SQL cannot read, and of the more complex operators."""

import csv
import hashlib
import io
import json
import zipfile
from collections import Counter
from collections.abc import Iterable, Iterator

from shortlens import schemas
from shortlens.functions.text import NULL_PLACEHOLDERS
from tests.helpers import read_records


def _read_sorted_files(data_dir: str, table: str) -> list[dict]:
    return sorted(read_records(data_dir, table), key=lambda file: file["file_name"])


def _read_zip_members(content: bytes) -> dict[str, bytes] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return {
                member.filename: archive.read(member)
                for member in archive.infolist()
                if not member.is_dir()
            }
    except zipfile.BadZipFile:
        return None


def _parse_results(body: bytes) -> list | None:
    try:
        document = json.loads(body, parse_constant=int)
    except ValueError:
        return None
    results = document.get("results") if isinstance(document, dict) else None
    return results if isinstance(results, list) else None


def _iter_zipped_records(
    data_dir: str, feed: str
) -> Iterator[tuple[str, str, int, dict]]:
    for file in _read_sorted_files(data_dir, "feed_archives"):
        members = _read_zip_members(file["content"]) or {}
        documents = {
            name: _parse_results(members[name])
            for name in sorted(members)
            if name.endswith(".json")
        }
        if file["feed"] == feed and None not in documents.values():
            for name, results in documents.items():
                for position, record in enumerate(results):
                    yield file["file_name"], name, position, (
                        record if isinstance(record, dict) else {}
                    )


def _value_or_null(record: object, name: str) -> str | None:
    value = record.get(name) if isinstance(record, dict) else None
    return None if value in NULL_PLACEHOLDERS else value


def extract_feed_archives(data_dir: str) -> Iterator[tuple]:
    for file in _read_sorted_files(data_dir, "feed_archives"):
        members = _read_zip_members(file["content"])
        if members is None:
            yield file["file_name"], None, "unreadable", None, None
        for name, data in (members or {}).items():
            yield file["file_name"], name, "extracted", len(data), hashlib.sha256(
                data
            ).hexdigest()


def read_zipped_notices(data_dir: str) -> Iterator[tuple]:
    text_fields = "package_ndc generic_name company_name status initial_posting_date update_date presentation".split()
    for *lineage, record in _iter_zipped_records(data_dir, "shortages"):
        category = record.get("therapeutic_category")
        contact = record.get("contact_info")
        yield (
            *lineage,
            *map(record.get, text_fields),
            [category] if isinstance(category, str) else category,
            (
                json.dumps(contact, separators=(",", ":"), ensure_ascii=False)
                if isinstance(contact, dict)
                else contact
            ),
        )


def etl_full_refresh(data_dir: str) -> Iterator[tuple]:
    products, package_lookup = {}, {}
    for *_, record in _iter_zipped_records(data_dir, "ndc"):
        products.setdefault(_value_or_null(record, "product_ndc"), record)
    products.pop(None, None)
    for code, product in products.items():
        for package in (
            product["packaging"] if isinstance(product.get("packaging"), list) else []
        ):
            details = (
                _value_or_null(package, "description"),
                code,
                _value_or_null(product, "labeler_name"),
                _value_or_null(product, "brand_name"),
            )
            package_lookup.setdefault(_value_or_null(package, "package_ndc"), details)
    package_lookup.pop(None, None)
    notices = [
        [
            _value_or_null(record, name)
            for name in (
                "package_ndc",
                "company_name",
                "status",
                "initial_posting_date",
            )
        ]
        for *_, record in _iter_zipped_records(data_dir, "shortages")
    ]
    for shortage_id, notice in enumerate(
        sorted(notices, key=lambda row: row[0] or ""), start=1
    ):
        yield shortage_id, *notice, *package_lookup.get(notice[0], [None] * 4)


def _read_staged_rows(data_dir: str, table: str) -> list[dict]:
    bodies = [
        file["body"]
        for file in _read_sorted_files(data_dir, "staged_files")
        if file["target_table"] == table
    ]
    return [
        {name: _value_or_null(record, name) for name in schemas.STAGED[table].names}
        for body in bodies
        for record in _parse_csv_records(body)
    ]


def _parse_csv_records(body: str) -> Iterable[dict]:
    csv.field_size_limit(len(body) + csv.field_size_limit())
    return csv.DictReader(io.StringIO(body, newline=""))


def read_staged_notices(data_dir: str) -> Iterator[tuple]:
    for row_number, row in enumerate(
        _read_staged_rows(data_dir, schemas.NOTICES), start=1
    ):
        yield row_number, *row.values()


def load_staged_tables(data_dir: str) -> Iterator[tuple]:
    products, packages, notices, contacts = staged = [
        _read_staged_rows(data_dir, table) for table in schemas.BASE_TABLES
    ]
    product_counts = Counter(
        row["product_ndc"] for row in products if row["product_ndc"]
    )
    package_counts = Counter(
        row["package_ndc"] for row in packages if row["package_ndc"]
    )
    notice_ndcs = {None, *(row["package_ndc"] for row in notices)}
    violation_counts = [
        sum(product_counts[row["product_ndc"]] != 1 for row in products),
        sum(
            package_counts[r["package_ndc"]] != 1
            or r["product_ndc"] not in {None, *product_counts}
            for r in packages
        ),
        0,
        sum(row["package_ndc"] not in notice_ndcs for row in contacts),
    ]
    target_tables = {
        file["target_table"] for file in _read_sorted_files(data_dir, "staged_files")
    }
    committed = target_tables.issuperset(schemas.BASE_TABLES) and not any(
        violation_counts
    )
    for table, table_rows, violation_count in zip(
        schemas.BASE_TABLES, staged, violation_counts
    ):
        yield table, len(table_rows), violation_count, committed, len(
            table_rows
        ) * committed


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, b in enumerate(right, start=1):
            costs.append(
                min(prev_costs[j] + 1, costs[-1] + 1, prev_costs[j - 1] + (a != b))
            )
    return costs[-1]


def components(
    nodes: Iterable[str], edges: Iterable[tuple[str, str]]
) -> dict[str, str]:
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in component_by_node.items()}
