"""Record schemas and key columns shared across jobs."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampType()


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Merge `base_schemas`, then `fields`, into a schema of nullable fields without metadata."""
    field_types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# One reported play of a song. The calendar fields are in the station's local time.
EVENT = build_schema(
    aired_at=TIME,
    title=TEXT,
    artist=TEXT,
    radio=TEXT,
    human_date=LONG,
    air_hour=INT,
    air_minute=INT,
    all_artists=TEXT,
    air_year=INT,
    air_month=INT,
    air_day=INT,
)
LANDED_EVENT = build_schema(EVENT, landed_at=TIME)
DOCUMENT = build_schema(build_schema(doc_id=TEXT), EVENT)

# The event schema for consumers that need the timestamp as epoch seconds.
TYPED_BROADCAST = build_schema(
    epoch_seconds=LONG,
    human_date=LONG,
    air_year=INT,
    air_month=INT,
    air_day=INT,
    air_hour=INT,
    air_minute=INT,
    artist=TEXT,
    all_artists=TEXT,
    title=TEXT,
    radio=TEXT,
)

# A log message and the JSON payload in its value. `count` is cumulative, not a delta.
MESSAGE = build_schema(
    msg_key=BINARY,
    msg_value=BINARY,
    topic=TEXT,
    partition_id=LONG,
    msg_offset=LONG,
    msg_ts=TIME,
    ts_type=INT,
)
COUNT_PAYLOAD = build_schema(radio=TEXT, artist=TEXT, title=TEXT, count=LONG)

PLAY_COUNT = build_schema(radio=TEXT, artist=TEXT, title=TEXT, play_count=LONG)
STORED_COUNT = build_schema(radio=TEXT, title=TEXT, artist=TEXT, play_count=LONG)
STORED_OFFSET = build_schema(topic=TEXT, partition_id=LONG, last_offset=LONG)
ARTIST_TOTAL = build_schema(artist=TEXT, play_total=LONG)

SONG_KEY = ("artist", "title")
RADIO_SONG_KEY = ("radio", "artist", "title")
AIRING_KEY = ("radio", "aired_at", "artist")
EVENT_KEY = ("radio", "artist", "title", "aired_at")
COUNT_KEY = ("radio", "title", "artist")
LOG_PARTITION_KEY = ("topic", "partition_id")

# The latest message for a key is the one that sorts highest on these columns.
LOG_ORDER_COLUMNS = ("msg_offset", "partition_id")

# A stream row with a timestamp in this column is a heartbeat, not an event. It only advances time.
HEARTBEAT_COLUMN = "heartbeat_at"
