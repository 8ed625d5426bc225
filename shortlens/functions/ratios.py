"""Rounded ratios of integers, computed with decimal arithmetic so that ties round predictably."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from shortlens.functions.text import as_column


def exact_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a decimal, or null if the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("decimal(19,0)"),
        as_column(denominator).cast("decimal(19,0)"),
    )


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up to two decimals, or null if ``total`` is zero."""
    return F.round(exact_ratio(as_column(part) * 100, total), 2).cast("double")


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, decimals: int = 0
) -> Column:
    """Return the quotient rounded half away from zero, as a long, or as a double if ``decimals`` is above zero."""
    return F.round(exact_ratio(numerator, denominator), decimals).cast(
        "double" if decimals else "long"
    )
