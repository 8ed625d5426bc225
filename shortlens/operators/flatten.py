"""Flatten nested feed records into tables.

Each function passes through ``lineage_cols``, the columns that identify a record's source. Flattening does not trim,
parse or deduplicate, and a field missing from the feed becomes a null column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, posexplode
from pyspark.sql.types import StringType, StructType

from shortlens import schemas
from shortlens.functions.text import (
    NULL_PLACEHOLDERS,
    is_non_empty,
    join_list,
    join_list_or_null,
    real_value,
)
from shortlens.operators.ordering import assign_ids

RECORD_NO = ("record_no",)

# A package's index in its record's packaging array.
PACKAGE_POSITION = "package_position"


def _add_missing_columns(records: DataFrame, feed: str) -> DataFrame:
    missing_fields = [
        field
        for field in schemas.FEED_RECORDS[feed]
        if field.name not in records.columns
    ]
    return records.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )


def _project(
    records: DataFrame,
    lineage_cols: Sequence[str],
    schema: StructType,
    **derived_cols: Column
) -> DataFrame:
    return records.select(
        *lineage_cols,
        *(
            derived_cols[name].alias(name) if name in derived_cols else name
            for name in schema.names
        )
    )


def flatten_products_wide(
    records: DataFrame, lineage_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per directory record, with the fifteen columns that analysts use."""
    return _project(
        _add_missing_columns(records, schemas.DIRECTORY_FEED),
        lineage_cols,
        schemas.WIDE_PRODUCT,
        route=join_list_or_null("route"),
        pharm_class=join_list_or_null("pharm_class"),
    )


def products(records: DataFrame, lineage_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per directory record, with the eleven columns of the product table."""
    return flatten_products_wide(records, lineage_cols).select(
        *lineage_cols, *schemas.PRODUCT.names
    )


def explode_packaging(
    records: DataFrame, lineage_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per non-null packaging element, with its ``PACKAGE_POSITION``, product code and fields."""
    return (
        _add_missing_columns(records, schemas.DIRECTORY_FEED)
        .select(
            *lineage_cols,
            "product_ndc",
            posexplode("packaging").alias(PACKAGE_POSITION, "package")
        )
        .filter(col("package").isNotNull())
        .select(*lineage_cols, PACKAGE_POSITION, "product_ndc", "package.*")
    )


def packages(records: DataFrame, lineage_cols: Sequence[str] = ()) -> DataFrame:
    """Extract package table rows from directory records."""
    return explode_packaging(records, lineage_cols).select(
        *lineage_cols, *schemas.PACKAGE.names
    )


def flatten_packages_wide(
    records: DataFrame, lineage_cols: Sequence[str] = ()
) -> DataFrame:
    """Return packages with their marketing end date, excluding records without a product code."""
    return _project(
        explode_packaging(records, lineage_cols), lineage_cols, schemas.WIDE_PACKAGE
    ).filter(col("product_ndc").isNotNull())


def flatten_shortages_wide(
    records: DataFrame, lineage_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per shortage record, with the fifteen columns that analysts use."""
    return _project(
        _add_missing_columns(records, schemas.SHORTAGE_FEED),
        lineage_cols,
        schemas.WIDE_NOTICE,
        therapeutic_category=join_list("therapeutic_category"),
    )


def extract_shortages(
    records: DataFrame, lineage_cols: Sequence[str] = ()
) -> DataFrame:
    """Extract notice table rows, mapping ``presentation`` to ``dosage_form`` and leaving the unused ``reason`` null."""
    return _project(
        flatten_shortages_wide(records, lineage_cols),
        lineage_cols,
        schemas.NOTICE,
        dosage_form=col("presentation"),
        reason=lit(None).cast("string"),
    )


def contacts(records: DataFrame, lineage_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per shortage record with non-empty contact info."""
    return _project(
        _add_missing_columns(records, schemas.SHORTAGE_FEED),
        lineage_cols,
        schemas.CONTACT,
    ).filter(is_non_empty("contact_info"))


def extract_distinct_contacts(records: DataFrame) -> DataFrame:
    """Return the distinct (package, contact) pairs in which neither value is null."""
    return (
        _project(
            _add_missing_columns(records, schemas.SHORTAGE_FEED), (), schemas.CONTACT
        )
        .dropna()
        .distinct()
    )


def deduplicate_records(rows: DataFrame) -> DataFrame:
    """Drop redelivered feed rows. The input must still include ``record_no``.

    Redeliveries are exact duplicates, so deduplicating after column pruning is sufficient and much cheaper.
    """
    return rows.distinct()


def normalize_nulls(
    rows: DataFrame,
    skip: Sequence[str] = (),
    stand_ins: Sequence[str] = NULL_PLACEHOLDERS,
) -> DataFrame:
    """Replace empty strings and placeholders such as 'N/A' with null in every string column not in ``skip``."""
    string_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, StringType) and field.name not in skip
    ]
    return rows.withColumns({name: real_value(name, stand_ins) for name in string_cols})


def conform_to_table(
    rows: DataFrame,
    table: str,
    load_order: Sequence[str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Select exactly a base table's columns, assigning IDs in ``load_order`` if the table has a generated ID."""
    if table in schemas.GENERATED_IDS:
        rows = assign_ids(rows, schemas.GENERATED_IDS[table], load_order, keys_from)
    return rows.select(*schemas.TABLES[table].names)


def extract_base_rows(
    directory: DataFrame, notices: DataFrame, lineage_cols: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Extract each base table's raw rows from the two feeds, before any cleaning or ID assignment."""
    return {
        schemas.PRODUCTS: products(directory, lineage_cols),
        schemas.PACKAGES: packages(directory, lineage_cols),
        schemas.NOTICES: extract_shortages(notices, lineage_cols),
        schemas.CONTACTS: contacts(notices, lineage_cols),
    }
