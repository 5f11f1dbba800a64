"""Replay stored events as a stream in their original arrival order.

File streams order files by modification time, which is meaningless once an archive has been
copied or compacted. Jobs with a watermark would then drop most events as late. A replay regroups
the events into ordered chunks (deliveries) and moves them into an inbox folder one at a time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.folders import Folder, create_literal_df
from airtally.functions.times import DAY, MINUTE, to_micros, period_number
from airtally.records import HEARTBEAT_COLUMN, LONG, TEXT, TIME, build_schema
from airtally.sources.events import EventFiles
from airtally.sources.intake import FileBatch, register_new_files

DELIVERIES = 3
ROWS_PER_DELIVERY = 50_000_000

# Far longer than any window or allowed lateness.
_IDLE_TIME_AFTER_END = 365 * DAY


class ReplayError(RuntimeError):
    """Raised when new events cannot be appended to a replay and need a new output folder."""


class Delivery(NamedTuple):
    lot: str
    number: int


class _DeliveryBounds(NamedTuple):
    """A delivery's number and its minimum and maximum `landed_at`, in epoch microseconds."""

    number: int
    first: int
    last: int


@dataclass(frozen=True)
class DeliverySizing:
    """Splits events evenly into `deliveries` deliveries, or more if each would exceed `rows`.

    The watermark advances only between deliveries, so their size bounds the streaming state.
    Events that landed in the same minute stay in the same delivery.
    """

    deliveries: int = DELIVERIES
    rows: int = ROWS_PER_DELIVERY

    def delivery_of_each_minute(self, events: DataFrame) -> DataFrame:
        """Return each minute's `first` and `last` landing time and its assigned `delivery`."""
        landed_micros = F.unix_micros("landed_at")
        running_window = Window.orderBy("first")
        minute_stats = events.groupBy(period_number("landed_at", MINUTE)).agg(
            F.min(landed_micros).alias("first"),
            F.max(landed_micros).alias("last"),
            F.count("*").alias("rows"),
        )
        total_rows = F.sum("rows").over(Window.partitionBy())
        preceding_rows = F.sum("rows").over(running_window) - F.col("rows")
        num_deliveries = F.greatest(
            F.lit(self.deliveries), F.ceil(total_rows / self.rows)
        )
        return minute_stats.withColumn(
            "delivery",
            F.call_function("div", preceding_rows * num_deliveries, total_rows),
        )


class Replay:
    """Stages events from `sources` as deliveries and publishes them to one inbox per source.

    `prepare` selects the required rows and columns, which must include `landed_at`. `pace` is a
    `DeliverySizing` or a column of delivery numbers that must be non-decreasing in `landed_at`.

    Events are read and written once. A replay over the same folder resumes where the previous one
    stopped and picks up newly landed files. With multiple sources, every delivery includes a
    heartbeat for each, so an idle source does not hold back the watermark of a join.
    """

    def __init__(
        self,
        folder: Folder,
        sources: Sequence[EventFiles],
        prepare: Callable[[DataFrame], DataFrame] = lambda events: events,
        pace: DeliverySizing | Column = DeliverySizing(),
    ):
        self._sources = sources
        self._prepare = prepare
        self._pace = pace
        self._schema = build_schema(
            prepare(sources[0].read()).schema, **{HEARTBEAT_COLUMN: TIME}
        )
        self._waiting = folder / "waiting"
        self._inboxes = [
            (folder / f"inbox-{index}").create() for index in range(len(sources))
        ]
        for batch in register_new_files(
            folder / "intake", *(source.landed_files() for source in sources)
        ):
            (self._waiting / batch.name).create_once(
                lambda staging, batch=batch: self._queue(batch, staging)
            )

    def stream(self, source_index: int = 0) -> DataFrame:
        """Stream a source's inbox. Deliveries appear atomically, so no micro-batch splits one."""
        return self._inboxes[source_index].stream(self._schema)

    def pending(self) -> list[Delivery]:
        """Return the unpublished deliveries in order."""
        deliveries = (
            Delivery(batch_dir.name, int(partition_dir.name.removeprefix("delivery=")))
            for batch_dir in self._waiting.children()
            for source_dir in batch_dir.children()
            for partition_dir in source_dir.children()
        )
        return sorted(set(deliveries))

    def land(self, delivery: Delivery) -> None:
        for inbox in self._inboxes:
            partition_dir = (
                self._waiting
                / f"{delivery.lot}/{inbox.name}/delivery={delivery.number}"
            )
            if partition_dir.exists():
                partition_dir.move_to(
                    inbox / f"delivery-{delivery.lot}-{delivery.number}"
                )

    def close(self) -> None:
        """Permanently close the replay by writing a heartbeat far beyond the last landing time.

        Spark advances a watermark only when it sees a row, so the final windows of a finished
        feed would otherwise stay open.
        """
        last_span = self._last_span()
        final_heartbeat = self._heartbeats(
            [
                (
                    0,
                    (last_span.last if last_span else 0)
                    + to_micros(_IDLE_TIME_AFTER_END),
                )
            ]
        )
        for inbox in self._inboxes:
            (inbox / "closed").write_once(final_heartbeat.drop("delivery"))

    def _queue(self, batch: FileBatch, staging: Folder) -> None:
        source_dfs = [
            self._prepare(s.read_files(files))
            for s, files in zip(self._sources, batch.files)
        ]
        spans = self._spans(reduce(DataFrame.union, source_dfs))
        if spans and (self._inboxes[0] / "closed").exists():
            raise ReplayError("events have landed since this output was closed")
        if spans and self._is_out_of_order(spans[0]):
            raise ReplayError(
                "the new events landed before some that have already been replayed"
            )

        if isinstance(self._pace, DeliverySizing):
            spans = [span._replace(number=number) for number, span in enumerate(spans)]
            delivery_number = _count_starts_up_to(
                [span.first for span in spans[1:]], "landed_at"
            )
        else:
            delivery_number = self._pace
        for events, inbox in zip(source_dfs, self._inboxes):
            output_df = events.withColumn("delivery", delivery_number)
            if len(source_dfs) > 1:
                heartbeats = self._heartbeats(
                    [(span.number, span.last) for span in spans]
                )
                output_df = output_df.unionByName(heartbeats, allowMissingColumns=True)
            output_df.write.partitionBy("delivery").parquet((staging / inbox.name).path)
        staging.write_note(spans[-1] if spans else self._last_span())

    def _spans(self, events: DataFrame) -> list[_DeliveryBounds]:
        if isinstance(self._pace, DeliverySizing):
            assignments = self._pace.delivery_of_each_minute(events)
        else:
            landed_micros = F.unix_micros("landed_at")
            assignments = events.withColumns(
                {"delivery": self._pace, "first": landed_micros, "last": landed_micros}
            )
        spans = assignments.groupBy("delivery").agg(F.min("first"), F.max("last"))
        return sorted(_DeliveryBounds(*row) for row in spans.collect())

    def _is_out_of_order(self, span: _DeliveryBounds) -> bool:
        previous_span = self._last_span()
        if previous_span and isinstance(self._pace, DeliverySizing):
            return span.first < previous_span.last
        return bool(previous_span) and span.number < previous_span.number

    def _last_span(self) -> _DeliveryBounds | None:
        metadata = [
            batch_dir.read_note() for batch_dir in self._waiting.children()[-1:]
        ]
        return _DeliveryBounds(*metadata[0]) if any(metadata) else None

    def _heartbeats(self, delivery_times: list[tuple[int, int]]) -> DataFrame:
        """Build an on-time heartbeat row with empty string fields per (delivery, time) pair."""
        values_by_type = {TIME: F.timestamp_micros("time"), TEXT: F.lit("")}
        columns = [
            values_by_type.get(field.dataType, F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in self._schema
        ]
        times_df = create_literal_df(
            self._waiting.spark, delivery_times, build_schema(delivery=LONG, time=LONG)
        )
        return times_df.select(*columns, "delivery")


def _count_starts_up_to(start_times: list[int], time_column: str) -> Column:
    """Count the ascending `start_times` at or before `time_column` using binary search."""
    starts_array = F.split(F.lit(",".join(map(str, start_times))), ",").try_cast(
        "array<bigint>"
    )
    steps = [1 << bit for bit in reversed(range(max(1, len(start_times).bit_length())))]

    def advance(position: Column, step: Column) -> Column:
        has_started = F.get(starts_array, position + step - 1) <= F.unix_micros(
            time_column
        )
        return F.when(has_started, position + step).otherwise(position)

    return F.aggregate(F.lit(steps), F.lit(0), advance)
