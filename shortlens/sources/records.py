"""Parse raw JSON feed records into their schema columns, tolerating the feeds' inconsistent types."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    regexp_replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from shortlens import schemas

_STRICT_JSON_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Spark normalizes numbers that it reads as strings (1.50 becomes 1.5). In records that may be affected, numbers are
# quoted and prefixed with a marker before parsing. The pattern skips string literals to get from one number to the next.
_NUMBER_MARKER = uuid.uuid4().hex
_LOSSY_NUMBER_PATTERN = r"[\[:,]\s*+(?:-0|-?\d++[.eE])"
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+)(?!\s*:)'


def parse_records(raw_records: DataFrame, schema: StructType) -> DataFrame:
    """Replace the ``record`` column with the schema's fields and ``is_valid``, which is false for invalid JSON.

    String fields accept any value: numbers keep their original formatting and nested values become JSON text. A single
    value in a string array field is wrapped in an array. Any other type mismatch gives null, as does every field of a
    non-object record. For duplicate keys the last value is used. Only records that do not match the schema are reparsed.
    """
    record = col("record")
    is_marked = col("is_marked")
    has_schema_mismatch = col("typed.misfit").isNotNull()
    array_columns = [
        field.name for field in schema if isinstance(field.dataType, ArrayType)
    ]
    lenient_fields = [
        StructField(f.name, schemas.TEXT_LIST) if f.name in array_columns else f
        for f in schema
    ]
    fallback_schemas = {
        "loose": StructType(lenient_fields),
        "lone": StructType([StructField(name, StringType()) for name in array_columns]),
        "any": StringType(),
    }

    def extract_field(name: str, data_type: DataType) -> Column:
        return when(
            has_schema_mismatch, _parse_field_leniently(name, data_type)
        ).otherwise(col("typed.value")[name])

    def restore_numbers(name: str, data_type: DataType) -> Column:
        return (
            when(is_marked, _strip_number_markers(col(name), data_type))
            .otherwise(col(name))
            .alias(name)
        )

    marked_record = regexp_replace(
        record, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"'
    )
    return (
        raw_records.withColumn("is_marked", record.rlike(_LOSSY_NUMBER_PATTERN))
        .withColumn("record", when(is_marked, marked_record).otherwise(record))
        .withColumn("typed", _parse_json_as(record, schema))
        .withColumns(
            {
                name: when(has_schema_mismatch, _parse_json_as(record, data_type))
                for name, data_type in fallback_schemas.items()
            }
        )
        .withColumns(
            {field.name: extract_field(field.name, field.dataType) for field in schema}
        )
        .select(
            *raw_records.drop("record").columns,
            *(restore_numbers(field.name, field.dataType) for field in schema),
            col("any.misfit").isNull().alias("is_valid"),
        )
    )


def _parse_json_as(text: Column, data_type: DataType) -> Column:
    """Parse JSON into a struct of ``value`` and ``misfit``, which is set unless the text fully matches ``data_type``.

    Wrapping the text in an object makes trailing content a parse error.
    """
    wrapped = concat(lit('{"value":'), text, lit("}"))
    return from_json(
        wrapped,
        StructType().add("value", data_type).add("misfit", StringType()),
        _STRICT_JSON_OPTIONS,
    )


def _parse_field_leniently(name: str, data_type: DataType) -> Column:
    value = col("loose.value")[name]
    if data_type == schemas.TEXT_LIST:
        single_value = col("lone.value")[name]
        return coalesce(value, when(single_value.isNotNull(), array(single_value)))
    if isinstance(data_type, ArrayType):
        objects = transform(
            value,
            lambda item: when(item.startswith("{"), item).when(item.isNotNull(), "{}"),
        )
        return transform(objects, lambda item: from_json(item, data_type.elementType))
    return value


def _strip_number_markers(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda item: _strip_number_markers(item, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        return when(
            value.isNotNull(),
            struct(
                *(
                    _strip_number_markers(value[f.name], f.dataType).alias(f.name)
                    for f in data_type
                )
            ),
        )
    return (
        regexp_replace(value, f'"?{_NUMBER_MARKER}([^"]*)"?', "$1")
        if isinstance(data_type, StringType)
        else value
    )
