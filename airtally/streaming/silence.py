"""Inactivity alerts for stations whose live feed has stopped sending events.

Time is measured against the maximum event time across all stations. Each station's events are
aggregated into activity spans, one per time bucket the length of the silence threshold, so a
silence can only occur between two spans or after the last. The state holds the spans whose
successor may still change (one or two per station). A state table is used instead of per-key timers
so that a busy station's rows are aggregated before the shuffle and timestamps keep microsecond
precision.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.folders import BatchFolders, Folder
from airtally.functions.times import HOUR, to_micros, micros_between, period_number
from airtally.records import BOOLEAN, LONG, TEXT, TIME, build_schema
from airtally.stores.tables import KeyedTable, TableSpec
from airtally.streaming.event_time import ALLOWED_LATENESS, is_on_time
from airtally.streaming.queries import Stream
from airtally.streaming.sinks import with_batch_id

ALERTS = TableSpec(
    build_schema(radio=TEXT, silent_since=TIME, resumed_at=TIME, stands=BOOLEAN),
    ("radio", "silent_since"),
    build_schema(batch_id=LONG, stands=BOOLEAN),
)
_ACTIVITY_SPAN = build_schema(
    radio=TEXT,
    first_at=TIME,
    last_at=TIME,
    resumed_at=TIME,
    silent=BOOLEAN,
    settled=BOOLEAN,
)


def monitor_silence(
    events: DataFrame,
    alerts: KeyedTable,
    checkpoint: Folder,
    threshold: timedelta = 6 * HOUR,
    lateness: timedelta = ALLOWED_LATENESS,
) -> Stream:
    """Upsert inactivity alerts into `alerts`. Events must arrive in `landed_at` order.

    An alert is raised once the maximum event time is more than `threshold` past a station's last
    event, and gets its `resumed_at` when the station resumes. It is retracted if a late-arriving
    event shows that the gap was shorter.
    """
    state = BatchFolders(checkpoint / "spans", _ACTIVITY_SPAN, keep=10)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        open_spans = state.read(batch_id - 1).filter(~F.col("settled"))
        spans = batch_df.unionByName(open_spans.select(batch_df.columns))
        state.write(_classify_spans(spans, threshold, lateness), batch_id)
        # If a batch both retracts and re-emits an alert, the `stands=True` row takes precedence.
        changes = _build_alerts(open_spans, stands=False).union(
            _build_alerts(state.read(batch_id), stands=True)
        )
        alerts.upsert(with_batch_id(changes, batch_id))

    event_spans = events.filter(
        is_on_time(lateness) & F.col("radio").isNotNull()
    ).select(
        "radio", F.col("aired_at").alias("first_at"), F.col("aired_at").alias("last_at")
    )
    return Stream(event_spans.writeStream.foreachBatch(process_batch), checkpoint)


def get_active_alerts(alerts: KeyedTable) -> DataFrame:
    """Return alerts that have not been retracted. `resumed_at` is null for an ongoing silence."""
    return alerts.read().filter("stands").drop("stands")


def _classify_spans(
    spans: DataFrame, threshold: timedelta, lateness: timedelta
) -> DataFrame:
    merged = spans.groupBy("radio", period_number("first_at", threshold)).agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    resumed_at = F.lead("first_at").over(
        Window.partitionBy("radio").orderBy("first_at")
    )
    max_event_time = spans.agg(F.max("last_at")).scalar()
    gap_micros = micros_between("last_at", F.coalesce("resumed_at", "front"))
    behind_watermark = micros_between("resumed_at", "front") >= to_micros(lateness)
    return merged.withColumns(
        {"resumed_at": resumed_at, "front": max_event_time}
    ).withColumns(
        {
            "silent": gap_micros > to_micros(threshold),
            "settled": F.coalesce(behind_watermark, F.lit(False)),
        }
    )


def _build_alerts(spans: DataFrame, stands: bool) -> DataFrame:
    return spans.filter("silent").select(
        "radio",
        F.col("last_at").alias("silent_since"),
        "resumed_at",
        F.lit(stands).alias("stands"),
    )
