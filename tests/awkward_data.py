"""Generate a small test dataset of the edge-case values that the table schemas allow.

All names, contacts and deliberately corrupted files here are synthetic test data.
"""

import json
import random
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path

from shortlens import schemas
from tests.helpers import records, write_data_folder, build_zip

PRODUCT_CODES = [
    f"{labeler:04}-{product:03}" for labeler in (1, 20, 300) for product in range(14)
] + ["", " ", "N/A"]
PACKAGE_CODES = [
    f"{code}-{size}" for code in PRODUCT_CODES[:30] for size in ("01", "2")
]
PACKAGE_CODES += ["", " ", "é-1", "1-0-1", " 7-07-7 ", "00010-00-01", "\U0001f600", "￮"]
UNMATCHED_CODES = [
    None,
    "01-00-001",
    "000100001",
    "00010012",
    " 0001-002-2",
    "7-7-7",
    "0001-003-01\n",
    "N/A",
    "1-1",
]
COMPANY_NAMES = [
    None,
    "",
    " ",
    "N/A",
    "Acme",
    "ACME",
    "acme ",
    "Acne",
    "Ácme",
    "ÁCME",
    "Borea Ltd.",
    "Borea Lt",
    "製薬",
    "製药",
]
DATES = [
    None,
    "",
    "unknown",
    "20241345",
    "20240101.0",
    "2024011",
    "20240101 ",
    "20240101\n",
    "00000101",
    "20230229",
]
DATES += [
    "２０２４０１０１",
    "2024-02-30",
    "2024-1-01",
    "13/01/2024",
    "02/29/2024",
    "2024-03-01",
    "20111230",
]
DATES += [
    "20240101",
    "20240102",
    "20240301",
    "20240302",
    "20250615",
    "20260101",
    "20260102",
    "20261231",
] * 3
STATUSES = [
    None,
    "",
    " ",
    "Current ",
    "CURRENT",
    "current",
    "resolved",
    "Discontinued",
] + ["Current", "Resolved"] * 4
FREE_TEXT = [
    None,
    "",
    " ",
    "N/A",
    "none",
    "alpha",
    "Alpha",
    'say "a,b"',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "é" * 101,
]
LISTS = [
    None,
    [],
    [None],
    [""],
    ["Oral"],
    ["ORAL", None, "oral"],
    ["N/A"],
    ["Renal", "x" * 99],
]

_VALUES_BY_COLUMN = {
    "product_ndc": [None, "9999-999", *PRODUCT_CODES],
    "package_ndc": PACKAGE_CODES + UNMATCHED_CODES + PACKAGE_CODES[:1] * 35,
    "labeler_name": [
        *COMPANY_NAMES[:8],
        "Acme",
        "Acme",
        "Borea Ltd.",
        "Borea Ltd.",
        "BOREA LTD.",
        "製薬",
    ],
    "company_name": COMPANY_NAMES,
    "status": STATUSES,
    "brand_name": [None, "", " ", "Brand®"],
    "finished": [None, True, False],
    "route": [
        None,
        "",
        "ORAL",
        "Topical, oral",
        "SUBCONJUNCTIVAL",
        "INTRATUMORAL",
        "injection",
        "(INHALATION)",
    ],
    "product_type": [None, "", "OTC", "otc", "ALL", "Unknown"],
    "description": [
        None,
        "",
        "1 KIT in 1 BOTTLE",
        "Vial",
        "blister CARTON",
        "carton",
        "kit",
        "tube",
    ],
    "initial_posting_date": DATES,
    "update_date": DATES,
}

_DIRECTORY_RECORDS = [
    {
        "product_ndc": "1-1",
        "labeler_name": "Acme",
        "brand_name": "N/A",
        "finished": True,
        "route": "ORAL",
    }
    | {
        "packaging": [
            {"package_ndc": "1-1-1", "description": 'a "b",\nc'},
            None,
            7,
            {"package_ndc": "nan"},
        ]
    },
    {
        "product_ndc": "1-1",
        "labeler_name": "Later",
        "packaging": [{"package_ndc": "1-1-2"}],
    },
    {"product_ndc": "None", "route": [], "packaging": [{"package_ndc": "0-0-1"}]},
    {
        "product_ndc": "2-2",
        "finished": "true",
        "route": ["A", None],
        "pharm_class": '["B"]',
        "packaging": "none",
    },
    {"product_ndc": " 3-3", "brand_name": "é\U0001f600", "route": None, "results": [1]}
    | {
        "packaging": [
            {"package_ndc": "1-1-1", "description": "second"},
            {"package_ndc": "3-3-3", "description": ""},
        ]
    },
    [{"product_ndc": "4-4"}],
    None,
    "text",
]
_SHORTAGE_RECORDS = [
    {
        "package_ndc": code,
        "company_name": company,
        "status": "Current",
        "contact_info": contact,
    }
    | {
        "therapeutic_category": category,
        "presentation": " 5 mg ",
        "dosage_form": "Tablet",
        "extra": {"status": "x"},
    }
    for code, company, contact, category in (
        ("1-1-1", "Acme", {"mail": "desk@acme.example"}, ["A", "B"]),
        ("1-1-1", "Acme", "", "Lone"),
        ("1-1-2", "N/A", "N/A", []),
        ("0-0-1", "", " ", None),
        ("3-3-3", "none", "555-0100", [None]),
        ("nan", None, None, ["A"]),
    )
] + [{}, 1.5]


def _build_json_document(results: object, **json_options: object) -> str:
    return json.dumps(
        {
            "meta": {"results": [{"product_ndc": "meta"}]},
            "results": results,
            "after": 1,
        },
        **json_options,
    )


def _build_document_bodies(results: list) -> dict[str, str]:
    full_json = _build_json_document(results)
    return {
        "a": full_json,
        "_b é:*%41": _build_json_document(results[::-1], indent=2, ensure_ascii=False),
        "no/records": _build_json_document([]),
        "薬" * 22 + "._" * 150: _build_json_document(results[:2]),
        "empty": "",
        "cut": full_json[:-20],
        "trailing": full_json + " {}",
        "withheld": _build_json_document("withheld"),
        "list": f"[{full_json}]",
        "quotes": "{'results': []}",
    }


def _build_archives(results: list) -> dict[str, bytes]:
    full_json = _build_json_document(results)
    subset_json = _build_json_document(results[1:3])
    uncompressed_zip = build_zip(
        ("a.json", full_json),
        ("notes.txt", "checksummed"),
        compression=zipfile.ZIP_STORED,
    )
    return {
        name: build_zip(("only.json", body))
        for name, body in _build_document_bodies(results).items()
    } | {
        "several": build_zip(
            ("z.json", subset_json),
            ("dir/", ""),
            ("../up.txt", "x"),
            ("dir/a.json", full_json),
            ("B.JSON", ""),
        ),
        "shadowed": build_zip(("a.json", "not json"), ("a.json", subset_json)),
        "half-good": build_zip(("a.json", full_json), ("b.json", "{")),
        "bad-checksum": uncompressed_zip.replace(b"checksummed", b"checksummeD"),
        "no-members": build_zip(),
        "zero-bytes": b"",
        "error-page": b"<html>503</html>",
        "cut-archive": uncompressed_zip[:-30],
    }


_STAGED_FILES = (
    (
        "p1.csv",
        "raw_ndc",
        "product_ndc,finished,brand_name\r\n1-1,True,A\r\n1-1,False,B\r\nNA,,C\r\n2-2,maybe\r\n",
    ),
    (
        "k1.csv",
        "raw_ndc_packaging",
        "package_ndc,product_ndc\n1-1-1,1-1\n,9-9\n2-2-1,2-2 \n3-3-3,None\n",
    ),
    (
        "n2.csv",
        "raw_drug_shortages",
        'status,package_ndc,other\r\n\r\n"a\r\nb",007,x,y\r\n \r\n"N/A",""\r\n,,\r\nc\\,1',
    ),
    (
        "n10.csv",
        "raw_drug_shortages",
        'package_ndc,Status,reason\n1-1-1,x," say ""hi"", twice "\n#N/A,y,none\n\n',
    ),
    (
        "É.csv",
        "raw_drug_shortages",
        f"generic_name,update_date\n{'é' * 140_000},20240101.0\n",
    ),
    (".header.csv", "raw_drug_shortages", "package_ndc,status"),
    ("nothing.csv", "raw_drug_shortages", ""),
    (
        "c1.csv",
        "shortage_contacts",
        "contact_info,package_ndc\n555-0100,007\n555-0101,7\n555-0102,null\n",
    ),
    ("x.csv", "RAW_NDC", "product_ndc\n5-5\n"),
)


def write_edge_case_data(folder: Path, seed: int = 0) -> str:
    """Write the nine input tables. The data is skewed: one package has about a third of the notices."""
    rng = random.Random(seed)

    def make_row(table: str, **overrides: object) -> dict:
        values = {
            column: rng.choice(_VALUES_BY_COLUMN.get(column, FREE_TEXT))
            for column in schemas.TABLES[table].names
        }
        if table.endswith("_feed"):
            values |= {column: rng.choice(LISTS) for column in schemas.LIST_FIELDS}
        return values | overrides

    def make_packaging() -> list | None:
        codes = [rng.choice([None, *PACKAGE_CODES]) for _ in range(rng.randrange(4))]
        packages = [
            make_row(schemas.PACKAGES, package_ndc=code) if rng.random() < 0.9 else None
            for code in codes
        ]
        return packages if rng.random() < 0.9 else None

    notices = [make_row(schemas.NOTICES) for _ in range(500)]
    notices += rng.choices(notices, k=100)
    midnight = datetime(2026, 1, 2, tzinfo=UTC)
    feed_rows = [
        make_row(
            "shortage_feed",
            record_no=record_no,
            landed_at=midnight + timedelta(seconds=rng.choice((-1, 0, 86_399, 2e5))),
        )
        for record_no in rng.sample(range(-50, 10**6), 400)
    ]
    feed_rows += rng.choices(feed_rows, k=60)
    rng.shuffle(feed_rows)
    records_by_feed = {
        "ndc": _DIRECTORY_RECORDS,
        "shortages": _SHORTAGE_RECORDS,
        "NDC": _DIRECTORY_RECORDS,
    }
    return write_data_folder(
        folder,
        raw_ndc=[
            make_row(schemas.PRODUCTS, product_ndc=code) for code in PRODUCT_CODES
        ],
        raw_ndc_packaging=[
            make_row(schemas.PACKAGES, package_ndc=code) for code in PACKAGE_CODES
        ],
        raw_drug_shortages=[
            notice | {"shortage_id": shortage_id}
            for notice, shortage_id in zip(
                notices, rng.sample(range(-100, 2000), len(notices))
            )
        ],
        shortage_contacts=[
            make_row(schemas.CONTACTS, contact_id=contact_id)
            for contact_id in range(-3, 200)
        ]
        + [{"contact_id": 2**40, "package_ndc": "no-notice"}],
        ndc_feed=[
            make_row("ndc_feed", record_no=record_no, packaging=make_packaging())
            for record_no in rng.sample(range(-9, 900), 70)
        ],
        shortage_feed=feed_rows,
        feed_documents=[
            {"file_name": f"{name}.{feed_name}.json", "feed": feed_name, "body": body}
            for feed_name, results in records_by_feed.items()
            for name, body in _build_document_bodies(results).items()
        ],
        feed_archives=[
            {
                "file_name": f"{name}.{feed_name}.zip",
                "feed": feed_name,
                "content": content,
            }
            for feed_name, results in records_by_feed.items()
            for name, content in _build_archives(results).items()
        ],
        staged_files=records("file_name target_table body", *_STAGED_FILES),
    )
