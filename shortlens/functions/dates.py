"""Strict parsing of dates stored as strings."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    current_date,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    substring,
    unix_seconds,
    when,
)

from shortlens.functions.text import as_column, is_non_empty

COMPACT_FORMAT = "yyyyMMdd"
ISO_FORMAT = "yyyy-MM-dd"
US_FORMAT = "MM/dd/yyyy"
ALL_FORMATS = (COMPACT_FORMAT, ISO_FORMAT, US_FORMAT)

_SECONDS_PER_DAY = 86_400


def matches_date_format(text: Column | str, date_format: str) -> Column:
    """Check that the text exactly matches the format's separators and ASCII digits. The date need not be valid."""
    return as_column(text).rlike(r"\A" + re.sub("[yMd]", "[0-9]", date_format) + r"\z")


def parse_date(text: Column | str, formats: Sequence[str] = ALL_FORMATS) -> Column:
    """Parse the full, untrimmed text with the first format that yields a valid date, or return null.

    Fields are extracted by position, so the result is independent of the session time zone and parser policy.
    """
    return coalesce(
        *(_parse_with_format(as_column(text), date_format) for date_format in formats)
    )


def _parse_with_format(text: Column, date_format: str) -> Column:
    year, month, day = (
        substring(text, date_format.index(part) + 1, len(part))
        for part in ("yyyy", "MM", "dd")
    )
    return when(
        matches_date_format(text, date_format) & (year != "0000"),
        concat_ws("-", year, month, day).try_cast("date"),
    )


def as_of_date(as_of: date | None) -> Column:
    """Return the reference date for the age of open shortages: ``as_of``, defaulting to today."""
    return current_date() if as_of is None else lit(as_of.isoformat()).cast("date")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of days from ``start`` to ``end``."""
    return datediff(end, start).cast("long")


def days_active(
    posting_date: Column | str,
    as_of: date | None = None,
    formats: Sequence[str] = (COMPACT_FORMAT,),
) -> Column:
    """Return a notice's age in days: null if the posting date is unparseable, negative if it is after ``as_of``."""
    return days_between(parse_date(posting_date, formats), as_of_date(as_of))


def days_until_update(formats: Sequence[str] = ALL_FORMATS) -> Column:
    """Return the days from a notice's posting to its last update, which is the duration of an ended shortage."""
    return days_between(
        parse_date("initial_posting_date", formats), parse_date("update_date", formats)
    )


def is_malformed_date(text: Column | str) -> Column:
    """Check whether a date is non-empty but not eight digits. Only the format is validated, so 20241345 passes."""
    return is_non_empty(text) & ~matches_date_format(text, COMPACT_FORMAT)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
