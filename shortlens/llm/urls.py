"""Column expressions for parsing URLs. They never fail on malformed input."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_sort,
    btrim,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    translate,
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def _extract_part(url: Column, group_idx: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group_idx), lit(""))


def host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first ``://`` up to ``/``, ``?`` or ``#``, else empty."""
    return translate(
        _extract_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def path(url: Column) -> Column:
    """Extract the path: the text after the host, up to ``?`` or ``#``."""
    return _extract_part(url, 2)


def query_string(url: Column) -> Column:
    """Extract the query string, excluding the leading ``?`` and any fragment."""
    return _extract_part(url, 3)


def surt_key(url: Column) -> Column:
    """What web archives sort URLs by: ``https://www.Example.org/a?y=1&x=2#top`` is ``org,example)/a?x=2&y=1``.

    The pages of a site, and the spellings of one page, end up side by side. A URL without a host gives ``)/``.
    """
    domain = regexp_replace(host(url), r"^(.*@)?(www\d*\.)?|:(80|443)$", "")
    sorted_query = array_join(
        array_sort(array_remove(split(query_string(url), "&"), "")), "&"
    )
    base = concat(
        array_join(reverse(split(domain, r"\.")), ","),
        lit(")/"),
        btrim(path(url), lit("/")),
    )
    return lower(concat_ws("?", base, nullif(sorted_query, lit(""))))
