"""Running array routines over a DataFrame, one block of rows at a time."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shortlens.llm.kernels.arrays import lengths_to_offsets, chunk_slices, run_offsets

Columns = Sequence[np.ndarray | pa.Array]

BLOCK_BYTES = 2 << 20

SPANS_TYPE = "array<struct<start: long, end: long>>"


def sanitized_text() -> Column:
    """The ``text`` column as valid UTF-8, with null as the empty text."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def temp_column_name(purpose: str) -> str:
    """A name for a working column that no column of the caller's can clash with."""
    return f"{purpose}_{uuid.uuid4().int % 10**12}"


def flatten_struct(rows: DataFrame, struct: str) -> DataFrame:
    """Turn the fields of a struct column into columns, which replace any of the same name."""
    return rows.withColumns(
        {name: col(struct)[name] for name in rows.schema[struct].dataType.names}
    ).drop(struct)


def iter_block_slices(values: pa.Array, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Groups of consecutive texts, or lists, with about ``size`` bytes, or elements, in each."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    return chunk_slices(lengths_to_offsets(lengths.fill_null(0).to_numpy()), size)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = (
        column if isinstance(column, pa.Array) else pa.array(column)
        for column in columns
    )
    return pa.record_batch(
        [array.cast(kind) for array, kind in zip(arrays, schema.types, strict=True)],
        schema=schema,
    )


def with_computed_columns(
    rows: DataFrame,
    compute: Callable[..., Columns],
    columns: str,
    *inputs: Column,
    block_size: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``columns``, a DDL string, which ``compute`` derives from each block's ``inputs``. Nothing is shuffled.

    The first input, by default :func:`whole_text`, sets the size of a block. Only the inputs leave the JVM.
    """
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)

    def per_block(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in iter_block_slices(batch.field(0), block_size):
                yield _to_record_batch(
                    compute(*batch[block].flatten()), arrow_schema
                ).to_struct_array()
                pa.default_memory_pool().release_unused()

    # Marked as nondeterministic only so that a later filter does not make Spark compute everything twice.
    function = arrow_udf(per_block, schema).asNondeterministic()
    arguments = (
        column.alias(f"input_{number}")
        for number, column in enumerate(inputs or [sanitized_text()])
    )
    result = temp_column_name("result")
    return flatten_struct(
        rows.withColumn(result, function(F.struct(*arguments))), result
    )


def map_batches(
    rows: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    columns: str,
) -> DataFrame:
    """``mapInArrow`` for a function that yields plain arrays, which are cast to ``columns``, a DDL string."""
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for produced in transform(batches):
            yield _to_record_batch(produced, arrow_schema)

    per_task.__name__ = transform.__name__
    return rows.mapInArrow(per_task, schema)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``key`` into blocks of about so many rows, without dividing any key."""
    held = None
    for batch in filter(len, batches):
        held = batch if held is None else pa.concat_batches([held, batch])
        groups = run_offsets(held[key].to_numpy())
        *finished, last = chunk_slices(groups, rows)
        for block in finished:
            yield held[groups[block.start] : groups[block.stop]]
        held = held[groups[last.start] :]
    if held is not None:
        yield held
