"""Explicit schemas for the two feeds and the warehouse tables. Schemas are never inferred from data."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRODUCTS = "raw_ndc"
PACKAGES = "raw_ndc_packaging"
NOTICES = "raw_drug_shortages"
CONTACTS = "shortage_contacts"
ENRICHED = "shortages_with_ndc"

# In foreign key dependency order: parent tables precede their child tables.
BASE_TABLES = (PRODUCTS, PACKAGES, NOTICES, CONTACTS)
WAREHOUSE_TABLES = (*BASE_TABLES, ENRICHED)

DIRECTORY_FEED = "ndc"
SHORTAGE_FEED = "shortages"
FEEDS = (DIRECTORY_FEED, SHORTAGE_FEED)

TEXT_LIST = ArrayType(StringType())


def _build_schema(*columns: str | tuple[str, DataType] | StructField) -> StructType:
    """Build a schema, defaulting to ``StringType`` for columns specified by name only."""
    schema = StructType()
    for column in columns:
        if isinstance(column, StructField):
            schema.add(column)
        elif isinstance(column, str):
            schema.add(column, StringType())
        else:
            schema.add(*column)
    return schema


PRODUCT = _build_schema(
    "product_ndc",
    "generic_name",
    "labeler_name",
    "brand_name",
    ("finished", BooleanType()),
    "marketing_category",
    "dosage_form",
    "route",
    "product_type",
    "marketing_start_date",
    "application_number",
)
PACKAGE = _build_schema(
    "package_ndc", "product_ndc", "description", "marketing_start_date"
)
NOTICE = _build_schema(
    "package_ndc",
    "generic_name",
    "company_name",
    "status",
    "therapeutic_category",
    "initial_posting_date",
    "update_date",
    "dosage_form",
    "reason",
)
CONTACT = _build_schema("package_ndc", "contact_info")

WIDE_PRODUCT = _build_schema(
    *PRODUCT,
    "listing_expiration_date",
    "marketing_end_date",
    "pharm_class",
    "dea_schedule"
)
WIDE_PACKAGE = _build_schema(
    "product_ndc",
    "package_ndc",
    "description",
    "marketing_start_date",
    "marketing_end_date",
)
WIDE_NOTICE = _build_schema(
    "package_ndc",
    "generic_name",
    "company_name",
    "status",
    "availability",
    "shortage_reason",
    "update_type",
    "initial_posting_date",
    "update_date",
    "discontinued_date",
    "change_date",
    "resolved_note",
    "therapeutic_category",
    "dosage_form",
    "presentation",
)

# Fields that are arrays in the feeds and delimited strings in the flattened tables.
LIST_FIELDS = ("route", "pharm_class", "therapeutic_category")


def _to_feed_fields(flat_schema: StructType) -> list[StructField]:
    return [
        StructField(field.name, TEXT_LIST) if field.name in LIST_FIELDS else field
        for field in flat_schema
    ]


PACKAGING = ArrayType(
    _build_schema(
        "package_ndc", "description", "marketing_start_date", "marketing_end_date"
    )
)

FEED_RECORDS = {
    DIRECTORY_FEED: _build_schema(
        *_to_feed_fields(WIDE_PRODUCT), ("packaging", PACKAGING)
    ),
    SHORTAGE_FEED: _build_schema(*_to_feed_fields(WIDE_NOTICE), "contact_info"),
}

# Staging file schema for each base table: the table's columns without the generated ID.
STAGED = {
    PRODUCTS: PRODUCT,
    PACKAGES: _build_schema(
        "product_ndc", "package_ndc", "description", "marketing_start_date"
    ),
    NOTICES: NOTICE,
    CONTACTS: CONTACT,
}
STAGING_OUTPUTS = {
    PRODUCTS: "ndc_core",
    PACKAGES: "ndc_packaging",
    NOTICES: "drug_shortages_core",
    CONTACTS: "shortage_contacts",
}

TABLES = {
    PRODUCTS: PRODUCT,
    PACKAGES: PACKAGE,
    NOTICES: _build_schema(("shortage_id", LongType()), *NOTICE),
    CONTACTS: _build_schema(("contact_id", LongType()), *CONTACT),
    "ndc_feed": _build_schema(("record_no", LongType()), *FEED_RECORDS[DIRECTORY_FEED]),
    "shortage_feed": _build_schema(
        ("record_no", LongType()),
        ("landed_at", TimestampType()),
        *FEED_RECORDS[SHORTAGE_FEED]
    ),
    "feed_documents": _build_schema("file_name", "feed", "body"),
    "feed_archives": _build_schema("file_name", "feed", ("content", BinaryType())),
    "staged_files": _build_schema("file_name", "target_table", "body"),
}

GENERATED_IDS = {NOTICES: "shortage_id", CONTACTS: "contact_id"}
PRIMARY_KEYS = {PRODUCTS: "product_ndc", PACKAGES: "package_ndc"}

# Child table -> (parent table, join key).
FOREIGN_KEYS = {PACKAGES: (PRODUCTS, "product_ndc"), CONTACTS: (NOTICES, "package_ndc")}

# Maximum column lengths in the SQL warehouse, in characters. Unlisted columns have no limit.
MAX_WIDTHS = {
    PRODUCTS: {
        "product_ndc": 20,
        "labeler_name": 255,
        "brand_name": 255,
        "marketing_category": 100,
        "dosage_form": 100,
        "product_type": 100,
        "marketing_start_date": 20,
        "application_number": 50,
    },
    PACKAGES: {"package_ndc": 30, "product_ndc": 20, "marketing_start_date": 20},
    NOTICES: {
        "package_ndc": 30,
        "company_name": 255,
        "status": 50,
        "therapeutic_category": 100,
        "initial_posting_date": 20,
        "update_date": 20,
        "dosage_form": 100,
    },
    CONTACTS: {"package_ndc": 30},
}
