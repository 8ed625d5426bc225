"""Key and column length constraints. Parquet enforces neither, so loads run these checks before publishing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    every,
    inline,
    length,
    lit,
    nullif,
    struct,
    to_json,
    when,
)

from shortlens import schemas
from shortlens.frames import union_with_label
from shortlens.operators.joins import lookup_join
from shortlens.scratch import materialize

NULL_KEY = "null_key"
DUPLICATE_KEY = "repeated_key"
MISSING_PARENT = "missing_parent"

# Natural key that identifies a notice across versions. Not enforced on the notice table.
NOTICE_KEY = ("package_ndc", "initial_posting_date")


def primary_key_violations(
    df: DataFrame, key: str, order_col: str = "record_no"
) -> DataFrame:
    """Return each duplicate or null key value with its row count and the position of its first occurrence."""
    is_null = col("key_value").isNull()
    return (
        df.groupBy(col(key).alias("key_value"))
        .agg(count("*").alias("row_count"), F.min(order_col).alias("first"))
        .filter(is_null | (col("row_count") > 1))
        .select(
            "key_value",
            when(is_null, NULL_KEY).otherwise(DUPLICATE_KEY).alias("violation"),
            "row_count",
            col("first").alias(f"first_{order_col}"),
        )
    )


def foreign_key_violations(
    child: DataFrame, parent: DataFrame, key: str, child_key: str
) -> DataFrame:
    """Return ``child_key, missing_key`` for child rows whose non-null ``key`` has no match in the parent table."""
    non_null_df = child.filter(col(key).isNotNull())
    orphans = lookup_join(
        non_null_df, parent.select(key).distinct(), key, [child_key], "left_anti"
    )
    return orphans.select(
        col(child_key).cast("string").alias("child_key"), col(key).alias("missing_key")
    )


def length_violations(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Return, per column, the number of values over its length limit and the longest length, in characters."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(max_length).alias("max_width"),
            count_if(length(name) > max_length).alias("violation_count"),
            F.max(length(name)).alias("longest_length"),
        )
        for name, max_length in max_lengths.items()
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def duplicate_notice_keys(notices: DataFrame) -> DataFrame:
    """Find notices with the same package and posting date. A ``variant_count`` of 1 indicates exact duplicates."""
    return (
        notices.dropna(subset=NOTICE_KEY)
        .groupBy(*schemas.NOTICE.names)
        .agg(
            count("*").alias("copies"),
            F.min("shortage_id").alias("first"),
            F.max("shortage_id").alias("last"),
        )
        .groupBy(*NOTICE_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("variant_count"),
            F.min("first").alias("first_shortage_id"),
            F.max("last").alias("last_shortage_id"),
        )
        .filter(col("row_count") > 1)
    )


def flag_invalid_keys(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """Add a ``problem`` column with the rejection reason, or null for the first row of each non-null key.

    Duplicate keys are found by an eager job that shuffles only the keys. There are usually few enough to broadcast, so
    the full rows are flagged without a shuffle.
    """
    position = struct(*order_cols)
    duplicate_keys = (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(when(count("*") > 1, F.min(position)).alias("_first"))
        .filter(col("_first").isNotNull())
    )
    violation = when(col(key).isNull(), NULL_KEY).when(
        position != col("_first"), DUPLICATE_KEY
    )
    flagged = lookup_join(
        df, materialize(duplicate_keys, "repeated-keys"), key, order_cols
    )
    return flagged.select(*df.columns, violation.alias("problem"))


def as_rejects(flagged_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the rows with a non-null ``problem`` from tables of any schema as ``table_name, problem, row`` (JSON)."""

    def select_rejects(df: DataFrame) -> DataFrame:
        row_json = to_json(struct(*df.drop("problem").columns))
        return df.filter(col("problem").isNotNull()).select(
            "problem", row_json.alias("row")
        )

    return union_with_label(
        {table: select_rejects(df) for table, df in flagged_tables.items()}
    )


def find_invalid_codes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name, code, problem`` for each code that violates a key constraint of the four base tables.

    The result is empty if all constraints hold. Only codes are shuffled, once per task after map-side aggregation.
    """
    pk_violations = {
        table: tables[table]
        .groupBy(col(key).alias("code"))
        .count()
        .filter(col("code").isNull() | (col("count") > 1))
        .select(
            "code",
            when(col("code").isNull(), NULL_KEY)
            .otherwise(DUPLICATE_KEY)
            .alias("problem"),
        )
        for table, key in schemas.PRIMARY_KEYS.items()
    }
    fk_violations = {
        child: union_with_label(
            {
                table: tables[table].select(col(key).alias("code")).dropna()
                for table in (child, parent)
            }
        )
        .groupBy("code")
        .agg(when(every(col("table_name") == child), MISSING_PARENT).alias("problem"))
        .dropna()
        for child, (parent, key) in schemas.FOREIGN_KEYS.items()
    }
    return union_with_label(pk_violations).unionByName(union_with_label(fk_violations))


def find_violating_rows(
    tables: Mapping[str, DataFrame], invalid_codes: DataFrame
) -> DataFrame:
    """Return each row matching the stored :func:`find_invalid_codes` result once, in :func:`as_rejects` format."""
    keyed_tables = [
        table
        for table in schemas.BASE_TABLES
        if table in schemas.PRIMARY_KEYS | schemas.FOREIGN_KEYS
    ]
    return as_rejects(
        {
            table: _flag_violations(table, tables[table], invalid_codes)
            for table in keyed_tables
        }
    )


def _flag_violations(table: str, df: DataFrame, invalid_codes: DataFrame) -> DataFrame:
    def add_flag(flagged: DataFrame, key: str, violation: str) -> DataFrame:
        codes = invalid_codes.filter(
            (col("table_name") == table) & (col("problem") == violation)
        )
        return lookup_join(
            flagged,
            codes.select("code", "problem").toDF(key, violation),
            key,
            df.columns,
            keys_from=df,
        )

    flagged, violations = df, []
    if table in schemas.PRIMARY_KEYS:
        key = schemas.PRIMARY_KEYS[table]
        flagged = add_flag(flagged, key, DUPLICATE_KEY)
        violations += [when(col(key).isNull(), NULL_KEY), col(DUPLICATE_KEY)]
    if table in schemas.FOREIGN_KEYS:
        _, key = schemas.FOREIGN_KEYS[table]
        flagged = add_flag(flagged, key, MISSING_PARENT)
        violations += [col(MISSING_PARENT)]
    return flagged.select(
        *df.columns, nullif(concat_ws(", ", *violations), lit("")).alias("problem")
    )
