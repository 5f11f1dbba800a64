"""Message log health reports: consumer lag, offset gaps, duplicate messages and schema drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.times import utc_hour
from airtally.operators.json_objects import explode_field_types, decode_utf8
from airtally.operators.messages import parse_count_messages, decode, is_valid
from airtally.operators.offsets import is_unread, with_last_offset
from airtally.operators.sequences import with_lag_and_lead
from airtally.records import (
    LOG_ORDER_COLUMNS,
    LOG_PARTITION_KEY,
    PLAY_COUNT,
    RADIO_SONG_KEY,
)

# Expected JSON type of each field in a count message.
_DECLARED_TYPES = {
    "radio": "string",
    "artist": "string",
    "title": "string",
    "count": "integer",
}


def compute_consumer_lag(messages: DataFrame, stored_offsets: DataFrame) -> DataFrame:
    """Compute each partition's backlog and check its stored offset against the retained range."""
    log_stats = (
        with_last_offset(messages, stored_offsets)
        .groupBy(*LOG_PARTITION_KEY)
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("end_offset"),
            F.count_if(is_unread()).alias("pending"),
            F.min(F.when(is_unread(), F.col("msg_ts"))).alias("oldest_pending_at"),
        )
    )
    last_offset = F.col("last_offset")
    lag_state = (
        F.when(F.col("end_offset").isNull(), "no_messages")
        .when(last_offset.isNull(), "no_offset")
        .when(last_offset > F.col("end_offset"), "ahead")
        .when(F.try_add(last_offset, F.lit(1)) < F.col("first_offset"), "expired")
        .when(F.col("pending") > 0, "behind")
        .otherwise("current")
    )
    partitions = stored_offsets.join(log_stats, list(LOG_PARTITION_KEY), "full")
    return partitions.fillna({"pending": 0}).withColumn("lag_state", lag_state)


def find_offset_gaps(messages: DataFrame, stored_offsets: DataFrame) -> DataFrame:
    """Find offset ranges missing from the log and count the unconsumed offsets in each."""
    log_offsets = messages.select(*LOG_PARTITION_KEY, "msg_offset")
    offset = F.col("msg_offset")
    previous_offset = F.coalesce("previous", "last_offset")
    adjacent_offsets = with_lag_and_lead(
        log_offsets, offset, LOG_PARTITION_KEY, ["msg_offset"], _offset_bucket()
    )
    consumed_through = F.least(F.greatest(previous_offset, "last_offset"), offset - 1)
    return (
        with_last_offset(adjacent_offsets, stored_offsets)
        .filter(F.try_add(previous_offset, F.lit(1)) < offset)
        .select(
            *LOG_PARTITION_KEY,
            (previous_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            F.try_subtract(offset - 1, previous_offset).alias("missing"),
            F.try_subtract(offset - 1, consumed_through).alias("unread"),
        )
    )


def build_count_history(messages: DataFrame) -> DataFrame:
    """Return each valid count message with its delta from the previous message for the same key."""
    counts = parse_count_messages(messages).select(
        "partition_id", "msg_offset", *PLAY_COUNT.names
    )
    count = F.col("play_count")
    previous_count = F.col("previous")
    change_kind = (
        F.when(previous_count.isNull(), "first")
        .when(count > previous_count, "increase")
        .when(count < previous_count, "decrease")
        .otherwise("repeat")
    )
    return with_lag_and_lead(
        counts, count, RADIO_SONG_KEY, LOG_ORDER_COLUMNS, _offset_bucket()
    ).select(
        *counts.columns,
        F.try_subtract(count, F.coalesce(previous_count, F.lit(0))).alias("delta"),
        change_kind.alias("change_kind"),
        F.col("following").isNull().alias("is_current"),
    )


def summarize_hourly_health(messages: DataFrame) -> DataFrame:
    """Summarize volume, malformed messages and valid duplicates per partition and hour."""
    hour_key = [*LOG_PARTITION_KEY, "hour_start"]
    decoded = decode(messages.withColumn("hour_start", utc_hour("msg_ts")))
    payload_stats = decoded.groupBy(
        *hour_key, F.when(is_valid(), F.col("msg_value")).alias("valid")
    ).agg(
        F.count("*").alias("copies"),
        F.sum(F.octet_length("msg_value")).alias("bytes"),
        F.min("msg_offset").alias("offset"),
    )
    # All but the first occurrence of a valid payload are resends. The window has one row per hour.
    has_original = F.col("offset") == F.min("offset").over(
        Window.partitionBy(*LOG_PARTITION_KEY, "valid")
    )
    is_malformed = F.col("valid").isNull()
    occurrences = F.col("copies")
    return (
        payload_stats.withColumn("firsts", has_original.cast("int"))
        .groupBy(*hour_key)
        .agg(
            F.sum(occurrences).alias("messages"),
            F.coalesce(F.sum("bytes"), F.lit(0)).alias("value_bytes"),
            F.sum(F.when(is_malformed, occurrences).otherwise(0)).alias("malformed"),
            F.sum(
                F.when(is_malformed, 0).otherwise(occurrences - F.col("firsts"))
            ).alias("resent"),
        )
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """List each topic's observed fields and JSON types and whether they match the count schema."""
    expected_types = F.create_map(
        *(F.lit(text) for pair in _DECLARED_TYPES.items() for text in pair)
    )
    return (
        explode_field_types(messages, decode_utf8(F.col("msg_value")))
        .groupBy("topic", "field_name", "json_type")
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_ts").alias("first_seen_at"),
            F.max("msg_ts").alias("last_seen_at"),
        )
        .withColumn(
            "declared",
            expected_types[F.col("field_name")].eqNullSafe(F.col("json_type")),
        )
    )


def find_multi_partition_keys(messages: DataFrame) -> DataFrame:
    """Find keys that span multiple partitions of a topic, where offsets do not determine order.

    An upsert keeps `count_by_offset`. If it differs from `count_by_time`, taken from the key's
    latest message by timestamp, the stored count is likely stale.
    """
    key_stats = (
        parse_count_messages(messages)
        .groupBy(*RADIO_SONG_KEY)
        .agg(
            F.count_distinct("partition_id").alias("partitions"),
            F.count("*").alias("messages"),
            F.max_by("play_count", F.struct(*LOG_ORDER_COLUMNS)).alias(
                "count_by_offset"
            ),
            F.max_by("play_count", F.struct("msg_ts", *LOG_ORDER_COLUMNS)).alias(
                "count_by_time"
            ),
        )
    )
    return key_stats.filter(F.col("partitions") > 1)


def _offset_bucket() -> Column:
    """Bucket offsets in ranges of 65,536 to spread even a single hot partition across tasks."""
    return F.shiftright("msg_offset", 16)
