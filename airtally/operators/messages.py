"""Serialization and deserialization of JSON messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtally.functions.keys import encode_composite_key, all_not_null
from airtally.operators.json_objects import decode_utf8, with_json_object
from airtally.records import COUNT_PAYLOAD, RADIO_SONG_KEY, TEXT, build_schema


def encode(
    df: DataFrame,
    fields: Sequence[Column | str] = ("*",),
    key_cols: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Serialize each row's non-null `fields` as a JSON message, passing through the `keep` columns.

    Rows with equal `key_cols` get the same `msg_key`, so they go to the same topic partition and
    stay in order. Without `key_cols`, the message key is null.
    """
    key_parts = [F.col(name).cast("string") for name in key_cols]
    msg_key = encode_composite_key(*key_parts) if key_cols else F.lit(None)
    msg_value = F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
    return df.select(
        msg_key.cast("binary").alias("msg_key"),
        msg_value.cast("binary").alias("msg_value"),
        *keep,
    )


def encode_counts(
    counts: DataFrame, keyed: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """Serialize play counts as messages with the `COUNT_PAYLOAD` schema."""
    fields = [*RADIO_SONG_KEY, F.col("play_count").alias("count")]
    return encode(counts, fields, RADIO_SONG_KEY if keyed else (), keep)


def decode(messages: DataFrame, schema: StructType = COUNT_PAYLOAD) -> DataFrame:
    """Add a `payload` struct parsed from the message value, or null if parsing fails."""
    return with_json_object(
        messages, "payload", decode_utf8(F.col("msg_value")), schema
    )


def is_valid(schema: StructType = COUNT_PAYLOAD) -> Column:
    """Return whether every field of `schema` is non-null in the decoded payload."""
    return all_not_null(*(f"payload.`{name}`" for name in schema.names))


def filter_valid(decoded: DataFrame) -> DataFrame:
    """Drop decoded messages that failed to parse or are missing a field."""
    return decoded.filter(is_valid(decoded.schema["payload"].dataType))


def flatten(decoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten the payload into top-level columns, dropping envelope columns not in `keep`."""
    return decoded.select(*keep, "payload.*").withColumnRenamed("count", "play_count")


def parse_count_messages(messages: DataFrame) -> DataFrame:
    """Return valid count messages as envelope columns plus radio, artist, title and play_count."""
    return flatten(filter_valid(decode(messages)), keep=messages.columns)


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the count messages that `filter_valid` drops, with their envelope and a `reason`."""
    text = decode_utf8(F.col("msg_value"))
    string_schema = build_schema(**dict.fromkeys(COUNT_PAYLOAD.names, TEXT))
    reparsed = with_json_object(
        decoded.filter(~is_valid()), "payload", text, string_schema
    )
    reason = (
        F.when(
            F.col("msg_value").isNull() | (F.btrim(text, F.lit(" \t\r\n")) == ""),
            "empty",
        )
        .when(F.col("payload").isNull(), "not_object")
        .when(~is_valid(), "missing_field")
        .otherwise("bad_count")
    )
    return reparsed.withColumn("reason", reason).drop("payload")
