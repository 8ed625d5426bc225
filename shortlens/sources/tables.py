"""Read input tables, each stored in the data folder as ``<name>.parquet`` (a single file or a folder of files)."""

from pyspark.sql import DataFrame, SparkSession

from shortlens import schemas


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream, processing its files as they arrive.

    A backlog is read in one micro-batch unless ``bytes_per_batch`` is set, since every batch must be joined to the directory.
    """
    options = {} if bytes_per_batch is None else {"maxBytesPerTrigger": bytes_per_batch}
    # The file stream source rejects a path to a single file, but accepts a glob that matches one.
    path_glob = table_path(data_dir, "{" + name + "}")
    return (
        spark.readStream.schema(schemas.TABLES[name])
        .options(**options)
        .parquet(path_glob)
    )
