"""Shared DuckDB SQL fragments that define the expected query results."""

from collections.abc import Sequence

from shortlens.functions.dates import ALL_FORMATS, COMPACT_FORMAT, ISO_FORMAT, US_FORMAT
from shortlens.functions.text import NULL_PLACEHOLDERS
from shortlens.queries.inputs import AS_OF

_DATE_FORMAT_PATTERNS = {
    COMPACT_FORMAT: ("[0-9]{8}", "%Y%m%d"),
    ISO_FORMAT: ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
    US_FORMAT: ("[0-9]{2}/[0-9]{2}/[0-9]{4}", "%m/%d/%Y"),
}


def parse_date(column: str, formats: Sequence[str] = ALL_FORMATS) -> str:
    """Return SQL that parses a string column as a date, yielding null if no format matches."""
    cases = " ".join(
        f"WHEN regexp_full_match({column}, '{regex}') AND year(try_strptime({column}, '{date_format}')) >= 1 "
        f"THEN try_strptime({column}, '{date_format}')::DATE"
        for regex, date_format in map(_DATE_FORMAT_PATTERNS.get, formats)
    )
    return f"(CASE {cases} END)"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Return SQL that divides two integers, rounding half away from zero."""
    return f"(sign({numerator}) * ((2 * abs({numerator}) + {denominator}) // nullif(2 * {denominator}, 0)))::BIGINT"


def percent(part: str, total: str) -> str:
    """Return SQL for a percentage rounded to two decimal places."""
    return f"({rounded_ratio(f'10000 * {part}', total)} / 100)"


def count_where(condition: str) -> str:
    """Return SQL that counts the rows matching a condition."""
    return f"count(CASE WHEN {condition} THEN 1 END)"


def count_blank(column: str) -> str:
    """Return SQL that counts null, empty or blank values."""
    return count_where(f"coalesce(trim({column}, ' '), '') = ''")


def count_malformed(column: str) -> str:
    """Return SQL that counts non-empty date strings that are not exactly eight digits."""
    return count_where(
        f"{column} <> '' AND NOT regexp_full_match({column}, '[0-9]{{8}}')"
    )


def join_list(column: str) -> str:
    """Return SQL that joins a list's non-null elements with commas, yielding null if there are none."""
    return f"list_aggregate({column}, 'string_agg', ', ')"


def normalize_nulls(column: str) -> str:
    """Return SQL that replaces null placeholder strings with null."""
    return f"CASE WHEN {column} NOT IN {NULL_PLACEHOLDERS} THEN {column} END"


TODAY = f"DATE '{AS_OF}'"
CURRENT = "lower(status) = 'current'"
POSTED_ON = parse_date("initial_posting_date")
UPDATED_ON = parse_date("update_date")
AGE = f"({TODAY} - {parse_date('initial_posting_date', [COMPACT_FORMAT])})"
COMPANY_COUNT = "count(DISTINCT lower(company_name))"
DRUG_TYPE = (
    "CASE WHEN brand_name <> '' THEN 'Branded Drug' ELSE 'Generic/Unbranded' END"
)

PACKAGE_TYPE = """coalesce(
    if(contains(lower(package_description), 'bottle'), 'Bottle', NULL),
    if(contains(lower(package_description), 'vial'), 'Vial', NULL),
    if(contains(lower(package_description), 'blister'), 'Blister Pack', NULL),
    if(contains(lower(package_description), 'carton'), 'Carton', NULL),
    if(contains(lower(package_description), 'kit'), 'Kit', NULL),
    'Other/Unknown')"""

ROUTE_CLASS = """coalesce(
    if(regexp_matches(lower(route), 'oral'), 'Oral', NULL),
    if(regexp_matches(lower(route), 'intravenous|iv'), 'Intravenous', NULL),
    if(regexp_matches(lower(route), 'injection'), 'Injection', NULL),
    if(regexp_matches(lower(route), 'topical'), 'Topical', NULL),
    if(regexp_matches(lower(route), 'inhalation'), 'Inhalation', NULL),
    'Other')"""

ENRICHED = """(
    SELECT notice.* RENAME (generic_name AS shortage_generic_name, dosage_form AS shortage_dosage_form),
           package.* EXCLUDE (package_ndc)
               RENAME (description AS package_description, marketing_start_date AS package_marketing_start_date),
           product.* EXCLUDE (product_ndc, marketing_start_date)
               RENAME (generic_name AS ndc_generic_name, labeler_name AS manufacturer, dosage_form AS ndc_dosage_form)
    FROM raw_drug_shortages AS notice
    LEFT JOIN raw_ndc_packaging AS package ON package.package_ndc = notice.package_ndc
    LEFT JOIN raw_ndc AS product ON product.product_ndc = package.product_ndc)"""

RENUMBERED = f"""(
    SELECT * REPLACE (row_number() OVER (ORDER BY package_ndc NULLS FIRST, shortage_id) AS shortage_id)
    FROM {ENRICHED})"""

CURRENT_NOTICES = f"(SELECT *, {AGE} AS age FROM {ENRICHED} WHERE {CURRENT})"

FEED_NOTICES = f"""(
    SELECT DISTINCT * REPLACE (
        CASE WHEN therapeutic_category IS NOT NULL THEN coalesce({join_list("therapeutic_category")}, '') END
        AS therapeutic_category)
    FROM shortage_feed)"""

FEED_PACKAGES = """(
    SELECT record_no, (place - 1)::INT AS position, product_ndc, unnest(element)
    FROM (SELECT record_no, product_ndc, unnest(packaging) AS element, generate_subscripts(packaging, 1) AS place
          FROM ndc_feed)
    WHERE element IS NOT NULL)"""

WIDE_ROWS = f"""(
    SELECT notice.* EXCLUDE (landed_at, contact_info), package.* EXCLUDE (record_no, position, package_ndc)
    FROM {FEED_NOTICES} AS notice
    LEFT JOIN {FEED_PACKAGES} AS package
        ON package.package_ndc = notice.package_ndc AND package.product_ndc IS NOT NULL)"""

RELEASE_PRODUCTS = f"""(
    SELECT * REPLACE ({join_list("route")} AS route) FROM ndc_feed
    WHERE product_ndc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_ndc ORDER BY record_no) = 1)"""

RELEASE_PACKAGES = f"""(
    SELECT package_ndc, product_ndc, description, marketing_start_date FROM {FEED_PACKAGES}
    WHERE package_ndc IS NOT NULL AND record_no IN (SELECT record_no FROM {RELEASE_PRODUCTS})
    QUALIFY row_number() OVER (PARTITION BY package_ndc ORDER BY record_no, position) = 1)"""

# One row per document, with `results` extracted as a list of JSON values (null if the document is malformed).
DOCUMENTS = """(
    SELECT file_name, feed,
           if(json_type(document, '$.results') = 'ARRAY', json_extract(document, '$.results[*]'), NULL) AS records
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM feed_documents))"""

DOCUMENT_RECORDS = f"""(
    SELECT *, list_filter(json_extract(record, '$.packaging[*]'), lambda p: json_type(p) <> 'NULL') AS packaging
    FROM (SELECT file_name, feed, generate_subscripts(records, 1) - 1 AS position, unnest(records) AS record
          FROM {DOCUMENTS}))"""
