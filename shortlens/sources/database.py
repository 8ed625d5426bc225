"""JDBC database access. Executors read and write rows directly over parallel connections."""

import contextlib
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, rand
from pyspark.sql.types import StructType

# Config prefix for the session's database: `url`, plus any other JDBC option such as `user` or `password`.
SETTINGS_PREFIX = "spark.shortlens.jdbc."

BATCH_ROWS = 2000

# Databases cannot compare unbounded text columns, so range partitioning uses a prefix of this length.
_RANGE_CHARACTERS = 30
_SAMPLES_PER_RANGE = 200

# The SQLSTATE that Derby raises after successfully dropping a database.
_DATABASE_DROPPED_SQLSTATE = "08006"


@dataclass(frozen=True)
class Database:
    """A JDBC URL, its connection options, and the maximum number of parallel connections per table."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the database set in the session config, or None if there is none."""
    options = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    return Database(options.pop("url"), options) if "url" in options else None


def session_database(
    spark: SparkSession, database: Database | None = None
) -> AbstractContextManager[Database]:
    """Return a context manager for the given database, falling back to the configured one.

    If neither is set, an empty embedded database is created for the duration of the ``with`` block.
    """
    database = database or get_configured_database(spark)
    return contextlib.nullcontext(database) if database else embedded_database(spark)


@contextlib.contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an in-memory Derby database (bundled with Spark). It opens no port, so it only works in local mode."""
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Executors cannot reach an embedded database; set {SETTINGS_PREFIX}url"
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    connect = spark._jvm.java.sql.DriverManager.getConnection
    url = f"jdbc:derby:memory:shortlens{uuid.uuid4().hex}"
    connect(f"{url};create=true").close()
    try:
        yield Database(url)
    finally:
        try:
            connect(f"{url};drop=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _DATABASE_DROPPED_SQLSTATE:
                raise


def quote_name(spark: SparkSession, database: Database, column: str) -> str:
    """Quote a column name using the database's JDBC dialect."""
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
        database.url
    ).quoteIdentifier(column)


def execute(spark: SparkSession, database: Database, statements: Sequence[str]) -> None:
    """Execute DDL or DML statements in a single transaction. The statements must not return rows."""
    properties = spark._jvm.java.util.Properties()
    for name, value in database.options.items():
        properties.setProperty(name, value)
    with contextlib.closing(
        spark._jvm.java.sql.DriverManager.getConnection(database.url, properties)
    ) as connection:
        connection.setAutoCommit(False)
        try:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
        except Py4JJavaError:
            connection.rollback()
            raise
        connection.commit()


def ensure_table(
    spark: SparkSession, database: Database, table: str, schema: StructType
) -> None:
    """Create an empty table with unbounded text columns if it does not already exist."""
    empty_df = spark.range(0).select(
        *(lit(None).cast(column.dataType).alias(column.name) for column in schema)
    )
    empty_df.write.jdbc(
        database.url, table, mode="ignore", properties=dict(database.options)
    )


def write_jdbc(
    df: DataFrame, database: Database, table: str, batch_size: int = BATCH_ROWS
) -> None:
    """Append a DataFrame to a table. Each task runs in one transaction, so a failed task leaves no partial writes."""
    options = {
        "batchsize": str(batch_size),
        "numPartitions": str(database.connections),
        **database.options,
    }
    df.write.jdbc(database.url, table, mode="append", properties=options)


def read_jdbc(
    spark: SparkSession,
    database: Database,
    query: str,
    partition_column: str | None = None,
) -> DataFrame:
    """Run a query in the database and read the result, in parallel if ``partition_column`` is set.

    Numeric columns are partitioned into equal-width ranges, and string columns into ranges with similar row counts.
    In both cases, each row belongs to exactly one partition regardless of its value.
    """
    subquery = f"({query}) fetched"
    options = {"fetchsize": str(BATCH_ROWS), **database.options}
    unpartitioned_df = spark.read.jdbc(database.url, subquery, properties=options)
    if partition_column is None:
        return unpartitioned_df
    quoted_column = quote_name(spark, database, partition_column)
    if dict(unpartitioned_df.dtypes)[partition_column] == "string":
        predicates = _build_text_range_predicates(
            spark, database, subquery, quoted_column
        )
        return (
            spark.read.jdbc(
                database.url, subquery, predicates=predicates, properties=options
            )
            if predicates
            else unpartitioned_df
        )
    lower_bound, upper_bound = read_jdbc(
        spark,
        database,
        f"SELECT MIN({quoted_column}) AS low, MAX({quoted_column}) AS high FROM {subquery}",
    ).first()
    if lower_bound is None:
        return unpartitioned_df
    return spark.read.jdbc(
        database.url,
        subquery,
        partition_column,
        lower_bound,
        upper_bound,
        database.connections,
        properties=options,
    )


def _build_text_range_predicates(
    spark: SparkSession, database: Database, subquery: str, quoted_column: str
) -> list[str]:
    """Build predicates that evenly range-partition a query on a string column, based on a sample of its values.

    Each range excludes all earlier ones, so no row is lost or duplicated however the database's collation orders the
    bounds. Only values that need no escaping are used as bounds, because quoting rules vary between dialects.
    """
    prefix_expr = f"CAST({quoted_column} AS CHAR({_RANGE_CHARACTERS}))"
    prefixes_df = read_jdbc(
        spark, database, f"SELECT {prefix_expr} AS head FROM {subquery}"
    )
    prefixes_df = prefixes_df.filter(col("head").rlike(r"\A[\w -]+\z"))
    sample = sorted(
        value
        for (value,) in prefixes_df.orderBy(rand(0)).take(
            _SAMPLES_PER_RANGE * database.connections
        )
    )
    bounds = {
        sample[len(sample) * i // database.connections]
        for i in range(1, database.connections)
        if sample
    }
    upper_bound_conditions = [f"{prefix_expr} < '{bound}'" for bound in sorted(bounds)]
    lower_bound_conditions = [
        f"NOT {condition}" for condition in upper_bound_conditions
    ]
    predicates = [
        " AND ".join([*lower_bound_conditions[:i], condition])
        for i, condition in enumerate(upper_bound_conditions)
    ]
    return (
        [
            *predicates,
            f"{quoted_column} IS NULL OR {' AND '.join(lower_bound_conditions)}",
        ]
        if predicates
        else []
    )
