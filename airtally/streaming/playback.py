"""Run streaming queries over replayed events, one delivery at a time."""

from collections.abc import Sequence
from dataclasses import replace

from airtally.sources.replay import Replay
from airtally.streaming.queries import Stream, run_available_now, running

# No-data micro-batches apply a new watermark. They are only needed at the end of a replay, since
# until then the next delivery's batch applies it.
_NO_DATA_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"

# A delivery can produce more state than fits in memory, so an executor's state stores share one
# memory limit and flush their write buffers when each task ends. With changelog checkpointing, each
# partition's stores would instead hold their buffers off-heap for several batches.
_ROCKSDB_MEMORY_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "384",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    # Tracking this metric adds a disk read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_replay(
    replay: Replay,
    stages: Sequence[Stream],
    close: bool = False,
    side_streams: Sequence[Stream] = (),
) -> None:
    """Replay pending deliveries in order, processing each through `stages` sequentially.

    The stages stop before the last delivery and restart from their checkpoints to process it. If
    `close` is set, end of input is also signalled, which closes all open windows. `side_streams`
    do not depend on arrival order and run concurrently with the last stage.
    """
    stages = [
        replace(stage, defaults={**_ROCKSDB_MEMORY_SETTINGS, **stage.defaults})
        for stage in stages
    ]
    deliveries = replay.pending()
    if len(deliveries) > 1:
        replay.land(deliveries[0])
        with running(
            [_with_no_data_batches(stage, False) for stage in stages]
        ) as queries:
            for delivery in deliveries[:-1]:
                replay.land(delivery)
                for query in queries:
                    query.processAllAvailable()
    if deliveries:
        replay.land(deliveries[-1])
    if close:
        replay.close()
    for stage in stages:
        run_available_now(
            _with_no_data_batches(stage, close),
            *(side_streams if stage is stages[-1] else ())
        )


def _with_no_data_batches(stage: Stream, enabled: bool) -> Stream:
    return replace(
        stage,
        settings={**stage.settings, _NO_DATA_BATCHES_SETTING: str(enabled).lower()},
    )
