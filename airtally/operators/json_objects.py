"""Strict parsing of JSON objects from untrusted bytes."""

from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from airtally.records import LONG, TEXT, build_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"
_SENTINEL = f"_{token_hex(8)}"

# Values that can be extracted verbatim: strings without escapes and integers that cannot overflow.
_PLAIN_VALUE_PATTERNS = {TEXT: r'"[^"\\\x00-\x1f]*+"', LONG: "-?(?:0|[1-9][0-9]{0,17})"}


def decode_utf8(value: Column) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def with_json_object(
    df: DataFrame, output_col: str, text: Column, schema: StructType | MapType
) -> DataFrame:
    """Parse `text` into `output_col`; null unless it is exactly one JSON object matching `schema`.

    Most inputs are formatted like `to_json` output and take a fast path that extracts values by
    quote position. The rest fall back to the JSON parser, which is several times slower.
    """
    text_col = f"{_SENTINEL}_text"
    plain_col = f"{_SENTINEL}_plain"
    extracted = df.withColumn(text_col, text).withColumn(
        plain_col, _parse_plain_object(F.col(text_col), schema)
    )
    parsed = _with_parsed_object(
        extracted, output_col, F.when(F.isnull(plain_col), F.col(text_col)), schema
    )
    return parsed.withColumn(output_col, F.coalesce(plain_col, output_col)).drop(
        text_col, plain_col
    )


def _parse_plain_object(text: Column, schema: StructType | MapType) -> Column:
    """Parse compact JSON with plain values and exactly the `schema` fields in order, else null."""
    if isinstance(schema, MapType) or not all(
        field.name.isidentifier() and field.dataType in _PLAIN_VALUE_PATTERNS
        for field in schema
    ):
        return F.lit(None)
    field_patterns, values, quote_count = [], [], 0
    for field in schema:
        field_patterns.append(f'"{field.name}":{_PLAIN_VALUE_PATTERNS[field.dataType]}')
        if field.dataType == TEXT:
            quote_count += 4
            value = _segment_before_quote(text, quote_count)
        else:
            quote_count += 2
            value = F.btrim(
                _segment_before_quote(text, quote_count + 1), F.lit(":,}")
            ).try_cast(LONG)
        values.append(value.alias(field.name))
    return F.when(
        text.rlike(r"\A\{" + ",".join(field_patterns) + r"\}\z"), F.struct(*values)
    )


def _segment_before_quote(text: Column, n: int) -> Column:
    """Return the text between quotes `n` - 1 and `n`, or after the last if there are fewer."""
    return F.substring_index(F.substring_index(text, '"', n), '"', -1)


def _with_parsed_object(
    df: DataFrame, output_col: str, text: Column, schema: StructType | MapType
) -> DataFrame:
    """Parse `text` like `with_json_object`, but always use the JSON parser.

    `from_json` stops after the first value and ignores the rest. Wrapping the input in an array
    forces it to read to the end, so trailing bytes are also an error. The array's key and last
    element use an unguessable sentinel to detect input that closes the array early.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    is_struct = isinstance(schema, StructType)
    element_type = build_schema(schema, **{_SENTINEL: TEXT}) if is_struct else schema
    wrapper_schema = build_schema(**{_SENTINEL: ArrayType(element_type)}, error=TEXT)
    parsed = F.col(output_col)
    payload, trailer = (F.get(parsed[_SENTINEL], index) for index in range(2))
    is_valid = trailer[_SENTINEL].isNotNull() & parsed["error"].isNull()
    # explode blocks predicate pushdown, so filters reuse one parse instead of repeating it.
    return (
        df.withColumn(
            output_col, F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn(output_col, F.explode(F.array(parsed)))
        .withColumn(
            output_col,
            F.when(is_valid, payload.dropFields(_SENTINEL) if is_struct else payload),
        )
    )


def explode_field_types(df: DataFrame, text: Column) -> DataFrame:
    """Return one row per top-level field of each JSON object, with `field_name` and `json_type`.

    Rows without a JSON object are dropped. For duplicate keys, the last value is used.
    """
    # 1 and "1" are identical when parsed as strings, so prefix every JSON string with a marker.
    marked = F.regexp_replace(text, _STRING_TOKEN, f'"{_STRING_MARKER}$1"')
    objects = with_json_object(df, "_object", marked, MapType(TEXT, TEXT)).select(
        *df.columns,
        F.reverse(F.map_keys("_object")).alias("_names"),
        F.reverse(F.map_values("_object")).alias("_values"),
    )
    fields = objects.withColumn("_name", F.explode(F.array_distinct("_names")))
    last_value = F.element_at(
        "_values", F.array_position("_names", F.col("_name")).cast("int")
    )
    return fields.withColumn("_value", last_value).select(
        *df.columns,
        F.substr("_name", F.lit(len(_STRING_MARKER) + 1)).alias("field_name"),
        _json_type(F.col("_value")).alias("json_type"),
    )


def _json_type(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike("^-?[0-9]+$"), "integer")
        .otherwise("number")
    )
