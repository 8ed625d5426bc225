"""Accent-insensitive SQL collation for free-text columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collate

# Free-text columns of the enriched and product tables that views, reports and panels group, filter or join on.
_FREE_TEXT_COLUMNS = (
    "shortage_generic_name",
    "company_name",
    "status",
    "therapeutic_category",
    "package_description",
    "manufacturer",
    "labeler_name",
    "marketing_category",
    "route",
    "product_type",
)


def with_accent_insensitive_collation(df: DataFrame) -> DataFrame:
    """Apply a collation to the free-text columns so that views, reports and panels ignore both accents and case.

    Names that differ only in accents or case are treated as one company, displayed with any one of its spellings. Codes
    and dates still compare exactly. This is opt-in because grouping on collated columns is slower.
    """
    return df.withColumns(
        {
            name: collate(name, "UNICODE_CI_AI")
            for name in _FREE_TEXT_COLUMNS
            if name in df.columns
        }
    )
