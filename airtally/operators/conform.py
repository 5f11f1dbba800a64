"""Validate and cast loosely typed input to a declared schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, StructType

from airtally.records import EVENT, TYPED_BROADCAST

# Lossless widening conversions for each numeric type.
_WIDER_TYPES = {
    "tinyint": {"smallint", "int", "bigint", "float", "double"},
    "smallint": {"int", "bigint", "float", "double"},
    "int": {"bigint", "double"},
    "float": {"double"},
}


class SchemaMismatch(ValueError):
    """The input lacks a required column or cannot be cast losslessly to the target schema."""


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the fields of `schema` by name, widening numeric types as needed.

    Raises `SchemaMismatch` before any data is read, listing every missing or incompatible column.
    """
    input_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in schema:
        if field.name not in input_types:
            errors.append(f"column {field.name} is missing")
        elif not _is_compatible_type(input_types[field.name], field.dataType):
            actual = input_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(
                f"column {field.name} is {actual}, which does not widen to {expected}"
            )
    if errors:
        raise SchemaMismatch("; ".join(errors))
    return df.select(*(F.col(field.name).cast(field.dataType) for field in schema))


def to_typed_broadcasts(events: DataFrame) -> DataFrame:
    """Convert events to `TYPED_BROADCAST` records, with timestamps in whole Unix epoch seconds."""
    with_seconds = conform_to_schema(events, EVENT).withColumn(
        "epoch_seconds", F.unix_seconds("aired_at")
    )
    return with_seconds.select(*TYPED_BROADCAST.names)


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    type_name = actual.simpleString()
    compatible_types = {type_name} | _WIDER_TYPES.get(type_name, set())
    return isinstance(actual, NullType) or expected.simpleString() in compatible_types
