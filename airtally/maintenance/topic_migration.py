"""Migrate a count log to a keyed topic where each key's highest offset is its latest message."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.folders import Folder
from airtally.functions.keys import encode_composite_key
from airtally.operators.messages import parse_count_messages
from airtally.operators.ranking import number_rows_per_group
from airtally.operators.sequences import with_sum_before
from airtally.records import (
    LOG_ORDER_COLUMNS,
    LONG,
    MESSAGE,
    PLAY_COUNT,
    RADIO_SONG_KEY,
    build_schema,
)
from airtally.sources.intake import register_new_files
from airtally.stores.topics import FileTopic

_MIGRATED_MESSAGE = build_schema(
    MESSAGE, PLAY_COUNT, new_partition=LONG, new_offset=LONG
)


def migrate(source: FileTopic, target: FileTopic, checkpoint: Folder) -> DataFrame:
    """Copy valid messages in timestamp order and return their old and new partitions and offsets.

    Values and timestamps are preserved. Keys and partitions match those of the application's
    producer, so it can keep publishing to `target`. Each batch is recorded in `checkpoint` before
    it is published, so a rerun resumes unfinished work and adds only newly arrived messages.
    """
    num_partitions = int(
        (checkpoint / "partitions").remember(lambda: str(target.partitions))
    )
    if num_partitions != target.partitions:
        raise ValueError(f"this migration began with {num_partitions} partitions")
    for batch in register_new_files(
        checkpoint / "intake", source.folder.files_of(source.read())
    ):
        label = f"migrated-{batch.name}"
        plan_folder = checkpoint / f"moves/{batch.name}"
        if target.has_published(label):
            continue
        if not plan_folder.exists():
            log = source.folder.read_only(*batch.files, MESSAGE)
            plan_folder.write_once(
                _assign_target_offsets(
                    log.filter(F.col("topic") == source.name), target
                )
            )
        messages = plan_folder.read(_MIGRATED_MESSAGE).drop("topic", *LOG_ORDER_COLUMNS)
        column_mapping = {"new_partition": "partition_id", "new_offset": "msg_offset"}
        target.append(messages.withColumnsRenamed(column_mapping), label)
    return _with_key_positions((checkpoint / "moves").read(_MIGRATED_MESSAGE))


def _assign_target_offsets(messages: DataFrame, target: FileTopic) -> DataFrame:
    keyed = parse_count_messages(messages).withColumn(
        "msg_key", encode_composite_key(*RADIO_SONG_KEY).cast("binary")
    )
    partition = F.pmod(F.xxhash64("msg_key"), F.lit(target.partitions))
    routed = keyed.withColumn("new_partition", partition)
    numbered = number_rows_per_group(
        routed, ["new_partition"], ["msg_ts", *LOG_ORDER_COLUMNS], "place"
    )
    next_offsets = target.next_offsets()
    start_offsets = F.lit(
        [next_offsets.get(partition_id, 0) for partition_id in range(target.partitions)]
    )
    offset = start_offsets[F.col("new_partition")] + F.col("place")
    return numbered.withColumn("new_offset", offset).to(_MIGRATED_MESSAGE)


def _with_key_positions(migrated: DataFrame) -> DataFrame:
    columns = [
        "partition_id",
        "msg_offset",
        *RADIO_SONG_KEY,
        "new_partition",
        "new_offset",
    ]
    unit_counts = migrated.select(*columns, F.lit(1).alias("one"))
    bucket = F.shiftright("new_offset", 16)
    running_counts = with_sum_before(
        unit_counts, "one", "earlier", RADIO_SONG_KEY, "new_offset", bucket
    )
    return running_counts.select(*columns, (F.col("earlier") + 1).alias("key_position"))
