"""Diff and merge a new directory release or shortage feed against the stored tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
    zeroifnull,
)

from shortlens import schemas
from shortlens.functions.dates import parse_date
from shortlens.operators import flatten
from shortlens.operators.constraints import (
    NOTICE_KEY,
    NULL_KEY,
    as_rejects,
    flag_invalid_keys,
)
from shortlens.operators.joins import lookup_join
from shortlens.scratch import materialize


@dataclass(frozen=True)
class ValidatedRelease:
    """A directory release that is ready to load: products and packages both have non-null, unique NDCs."""

    products: DataFrame
    packages: DataFrame
    rejected: DataFrame


def _filter_valid_rows(flagged: DataFrame) -> DataFrame:
    return flagged.filter(col("problem").isNull()).drop("problem")


def get_release_products(records: DataFrame) -> DataFrame:
    """Return the same products as :func:`validate_release`, skipping package validation."""
    return flatten.products(
        _filter_valid_rows(flag_invalid_keys(records, "product_ndc", flatten.RECORD_NO))
    )


def validate_release(
    records: DataFrame,
    source_order: Sequence[str] = flatten.RECORD_NO,
    clean: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> ValidatedRelease:
    """Validate and deduplicate a release by product and package NDC.

    Keeps the first record per product NDC and, among those records' packages, the first per package NDC.
    ``clean`` is applied to products and packages before their NDCs are compared.
    """
    with_packaging = clean(flatten.products(records, [*source_order, "packaging"]))
    products = flag_invalid_keys(with_packaging, "product_ndc", source_order)
    exploded_packages = clean(
        flatten.explode_packaging(_filter_valid_rows(products), source_order)
    )
    packages = flag_invalid_keys(
        exploded_packages, "package_ndc", [*source_order, flatten.PACKAGE_POSITION]
    )
    return ValidatedRelease(
        _filter_valid_rows(products).select(*schemas.PRODUCT.names),
        _filter_valid_rows(packages).select(*schemas.PACKAGE.names),
        as_rejects({schemas.PRODUCTS: products, schemas.PACKAGES: packages}),
    )


def _join_old_and_new(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Full outer join on ``key``, returning ``old`` and ``new`` structs that are null where that side is missing.

    ``key`` must be unique on both sides.
    """
    values = struct(*stored.drop(key).columns)
    return stored.select(key, values.alias("old")).join(
        incoming.select(key, values.alias("new")), key, "full"
    )


def diff_directory(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the products that a release adds, removes or changes, with the names of the changed columns."""
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_columns = [
        when(old.isNotNull() & new.isNotNull() & ~old[name].eqNullSafe(new[name]), name)
        for name in sorted(stored.drop("product_ndc").columns)
    ]
    return (
        _join_old_and_new(stored, incoming, "product_ndc")
        .filter(~old.eqNullSafe(new))
        .select(
            "product_ndc",
            change_type.alias("change_type"),
            array_compact(array(*changed_columns)).alias("changed_columns"),
        )
    )


def upsert(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Upsert whole rows by ``key``, retaining unmatched stored rows. ``action`` records each row's outcome."""
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "retained")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        _join_old_and_new(stored, incoming, key)
        .select(key, coalesce(new, old).alias("merged"), action.alias("action"))
        .select(key, "merged.*", "action")
    )


def find_match_changes(
    notices: DataFrame, stored_packages: DataFrame, incoming_packages: DataFrame
) -> DataFrame:
    """Return the notices that would gain, lose or change their product match under the incoming packages.

    The two directories are diffed first, so the notices are joined only once, against the changed packages.
    """
    old = col("old_product_ndc")
    new = col("new_product_ndc")
    before = stored_packages.select(
        "package_ndc", col("product_ndc").alias("old_product_ndc")
    )
    after = incoming_packages.select(
        "package_ndc", col("product_ndc").alias("new_product_ndc")
    )
    changed = materialize(
        before.join(after, "package_ndc", "full").filter(~old.eqNullSafe(new)),
        "changed-packages",
    )
    return lookup_join(
        notices, changed, "package_ndc", ["shortage_id"], "inner"
    ).select(
        "shortage_id",
        "package_ndc",
        old,
        new,
        when(old.isNull(), "gained")
        .when(new.isNull(), "lost")
        .otherwise("moved")
        .alias("change_type"),
    )


def union_notice_versions(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Union stored notices with feed records, flagging the latter with ``is_incoming``.

    ``version_no`` is the ``shortage_id`` of a stored notice or the ``record_no`` of a feed record.
    """
    incoming = flatten.deduplicate_records(
        flatten.extract_shortages(feed, flatten.RECORD_NO)
    )
    columns = schemas.NOTICE.names
    return stored.select(
        lit(False).alias("is_incoming"),
        col("shortage_id").alias("version_no"),
        *columns,
    ).union(incoming.select(lit(True), "record_no", *columns))


def find_null_key_versions(versions: DataFrame) -> DataFrame:
    """Return rejected rows for the versions that cannot be merged because a key column is null."""
    package_ndc, posting_date = map(col, NOTICE_KEY)
    flagged = versions.withColumn(
        "problem", when(package_ndc.isNull() | posting_date.isNull(), NULL_KEY)
    )
    return as_rejects({schemas.NOTICES: flagged})


def merge_notices(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge the feed into the stored notices, adding ``action`` and ``version_count``.

    Keeps the version with the latest update date for each package and posting date. Ties prefer the feed, then the
    higher ``version_no``. Existing notices keep their lowest ID. New notices get IDs above the stored maximum, in
    source order.
    """
    is_incoming = col("is_incoming")
    version_no = col("version_no")
    value_columns = [name for name in schemas.NOTICE.names if name not in NOTICE_KEY]
    version = struct(
        parse_date("update_date").alias("updated_on"),
        is_incoming,
        version_no,
        *value_columns,
    )
    merged = (
        union_notice_versions(stored, feed)
        .dropna(subset=NOTICE_KEY)
        .select(*NOTICE_KEY, is_incoming, version_no, version.alias("version"))
        .groupBy(*NOTICE_KEY)
        .agg(
            F.max("version").alias("winner"),
            F.min(when(~is_incoming, version_no)).alias("stored_id"),
            F.min(when(is_incoming, version_no)).alias("first_record_no"),
            count("*").alias("version_count"),
        )
        .select("*", "winner.*")
    )
    max_stored_id = stored.agg(zeroifnull(F.max("shortage_id"))).scalar()
    feed_position = col("first_record_no") - feed.agg(F.min("record_no")).scalar() + 1
    return merged.select(
        coalesce("stored_id", max_stored_id + feed_position).alias("shortage_id"),
        *schemas.NOTICE.names,
        when(col("stored_id").isNull(), "inserted")
        .when(is_incoming, "updated")
        .otherwise("kept")
        .alias("action"),
        "version_count",
    )
