"""Streams over events that publish running counts, index documents and write the archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.folders import Folder
from airtally.functions.keys import event_id, all_not_null, station_partition_value
from airtally.functions.text import is_blank
from airtally.functions.times import format_interval, utc_date
from airtally.operators.counts import filter_by_artist, count_plays
from airtally.operators.messages import encode_counts
from airtally.records import EVENT, RADIO_SONG_KEY
from airtally.session import get_shuffle_partitions
from airtally.stores.indexes import DocumentIndex
from airtally.stores.tables import KeyedTable
from airtally.stores.topics import Topic
from airtally.streaming.event_time import ALLOWED_LATENESS
from airtally.streaming.queries import Stream
from airtally.streaming.sinks import append_to

_SPLITS_PER_ARCHIVE_FILE = 8


def publish_counts(
    events: DataFrame,
    artist: str,
    topic: Topic,
    checkpoint: Folder,
    consumed: DataFrame | None = None,
) -> Stream:
    """Count the artist's plays per station and title, and publish each updated count."""
    return topic.sink(
        encode_counts(count_plays(filter_by_artist(events, artist))),
        checkpoint,
        consumed,
    )


def filter_artist_events(events: DataFrame, artist: str) -> DataFrame:
    """Return the artist's events with a watermark. The query is stateless, so late rows are kept."""
    artist_events = filter_by_artist(events, artist).select(*EVENT.names)
    return artist_events.withWatermark("aired_at", format_interval(ALLOWED_LATENESS))


def index_artist_events(
    events: DataFrame, artist: str, index: DocumentIndex, checkpoint: Folder
) -> Stream:
    """Append the artist's events to the index, including duplicates."""
    return index.sink(filter_artist_events(events, artist), checkpoint)


def index_events_once(
    events: DataFrame, index: KeyedTable, checkpoint: Folder
) -> Stream:
    """Upsert events by deterministic document id, so that replays are idempotent."""
    writer = events.withColumn("doc_id", event_id()).writeStream
    return Stream(
        writer.foreachBatch(lambda batch_df, _: index.upsert(batch_df)), checkpoint
    )


def find_songs_without_count(events: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the running play count and first arrival of station-song pairs not in `counts`.

    Aggregating before the anti join means each key is joined once per batch, even a hot key.
    """
    first_landed_at = F.min("landed_at").alias("first_landed_at")
    play_counts = count_plays(
        events.filter(all_not_null(*RADIO_SONG_KEY)), first_landed_at
    )
    unmatched = play_counts.join(counts, list(RADIO_SONG_KEY), "anti")
    return unmatched.select(
        *RADIO_SONG_KEY, "first_landed_at", F.col("play_count").alias("plays")
    )


def archive_feed(
    feed: DataFrame, archive: Folder, quarantine: Folder, checkpoints: Folder
) -> tuple[Stream, Stream]:
    """Archive valid events by station and UTC date, and quarantine the rest with a `reason`."""
    reason = (
        F.when(F.col("aired_at").isNull(), "no_time")
        .when(is_blank("radio"), "no_radio")
        .when(is_blank("artist"), "no_artist")
        .when(is_blank("title"), "no_title")
    )
    partition_cols = {
        "station": station_partition_value(),
        "air_date": utc_date("aired_at"),
    }
    # Aim for one file per output partition per batch, while limiting each task to a few input splits.
    split_group = F.floor(F.spark_partition_id() / _SPLITS_PER_ARCHIVE_FILE)
    num_tasks = get_shuffle_partitions(feed)
    valid = (
        feed.filter(reason.isNull())
        .withColumns(partition_cols)
        .repartition(num_tasks, *partition_cols, split_group)
    )
    invalid = feed.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return (
        append_to(
            valid,
            archive,
            checkpoints / "archive_events",
            partition_by=list(partition_cols),
        ),
        append_to(invalid, quarantine, checkpoints / "quarantine_events"),
    )
