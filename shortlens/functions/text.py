"""Text comparison and cleaning rules for the warehouse.

Codes and dates are compared exactly. Names, statuses and other free text are first normalized with :func:`fold`.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    expr,
    lit,
    lower,
    nullif,
    trim,
    when,
)

# Placeholders that upstream tools write instead of null. They must match the entire value.
NULL_PLACEHOLDERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

LIST_SEPARATOR = ", "


def as_column(column: Column | str) -> Column:
    """Return a Column, given either a Column or a column name."""
    return col(column) if isinstance(column, str) else column


def fold(text: Column | str) -> Column:
    """Lowercase free text for case-insensitive comparison. Spaces and accents remain significant."""
    return lower(text)


def normalize_name_key(name: Column | str) -> Column:
    """Lowercase and trim a company name, returning null if the result is empty."""
    return nullif(trim(fold(name)), lit(""))


def is_current(status: Column | str = "status") -> Column:
    """Check whether a shortage is active. Returns null for a null status."""
    return fold(status) == "current"


def is_non_empty(text: Column | str) -> Column:
    """Check whether the text is neither null nor empty. Spaces count as content."""
    return as_column(text).isNotNull() & (as_column(text) != "")


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return as_column(text).isNull() | (trim(text) == "")


def real_value(
    text: Column | str, stand_ins: Sequence[str] = NULL_PLACEHOLDERS
) -> Column:
    """Replace the placeholders in ``stand_ins`` with null, leaving other values unchanged."""
    return when(~as_column(text).isin(list(stand_ins)), as_column(text))


def join_list(values: Column | str) -> Column:
    """Join an array's non-null elements into a string, which is empty if there are none."""
    return array_join(values, LIST_SEPARATOR)


def join_list_or_null(values: Column | str) -> Column:
    """Join an array's non-null elements into a string, or return null if there are none."""
    return when(array_max(values).isNotNull(), join_list(values))


def smallest_spelling(name: str) -> Column:
    """Return an aggregate that labels a case-insensitive group with the minimum value of column ``name``.

    Equivalent to ``min``, but ``min`` on strings makes Spark sort every input row. A distinct aggregate first
    deduplicates the values with a hash aggregate, so only the few distinct spellings are sorted.
    """
    return expr(f"min_by(DISTINCT `{name}`, `{name}`)")
