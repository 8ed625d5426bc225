"""Read and write RFC 4180 CSV: a header row, doubled quotes, quoted line breaks, and literal backslashes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable, so Spark reads each file in a single task. Cap the row count to keep files small.
_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write CSV to a new directory. Nulls and empty strings become empty fields; empty input writes only the header."""
    df.write.options(**_DIALECT, emptyValue="", maxRecordsPerFile=_ROWS_PER_FILE).csv(
        output_dir
    )


def read_csv(
    spark: SparkSession, input_dirs: Sequence[str], schema: StructType
) -> DataFrame:
    """Read CSV directories written by :func:`write_csv`."""
    return (
        spark.read.schema(schema)
        .options(**_DIALECT, multiLine=True)
        .csv(list(input_dirs))
    )
