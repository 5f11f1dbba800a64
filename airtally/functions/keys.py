"""Column expressions for null checks, deterministic keys and overflow-safe sums."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

WIDE_INTEGER = DecimalType(28, 0)


def all_not_null(*columns: str) -> Column:
    """Return true if no column is null. Unlike `dropna`, this is pushed down to Parquet scans."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def encode_composite_key(*columns: Column | str) -> Column:
    """Encode the columns as a single string key that distinguishes nulls from empty strings."""
    return F.to_json(F.array(*columns))


def event_id() -> Column:
    """Return a deterministic document id from an event's station, song and timestamp."""
    aired_at_micros = F.unix_micros("aired_at").cast("string")
    return F.sha2(
        encode_composite_key("radio", "artist", "title", aired_at_micros), 256
    )


def station_partition_value(radio: Column | str = "radio") -> Column:
    """Return the archive's `station` partition value for a radio station.

    Station names can be too long for a folder name, or differ in ways that a file system ignores.
    The value combines a readable slug with a hash; the exact name stays in the `radio` column.
    """
    slug = F.left(F.regexp_replace(radio, "[^A-Za-z0-9]+", "-"), F.lit(40))
    return F.concat_ws("_", slug, F.hex(F.xxhash64(radio)))


def decimal_sum(amount: Column) -> Column:
    """Sum 64-bit integers exactly, as a decimal to avoid overflow.

    Amounts from a message log are untrusted. With a plain sum, a single poison message could
    overflow and fail its batch again after every restart.
    """
    return F.sum(amount.cast(WIDE_INTEGER))
