"""Milestone events for artists whose running play count reaches a power of ten."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.folders import BatchFolders, Folder
from airtally.functions.keys import all_not_null
from airtally.functions.times import DAY, period_number
from airtally.operators.keyed import skew_safe_join
from airtally.records import LONG, TEXT, TIME, build_schema
from airtally.session import cached
from airtally.stores.tables import TableSpec, open_state_table
from airtally.streaming.queries import Stream
from airtally.streaming.sinks import with_batch_id

MILESTONE = build_schema(artist=TEXT, milestone=LONG, reached_at=TIME)

_ARTIST_DAY_KEY = ["artist", "day"]
_MILESTONES = [10**power for power in range(1, 19)]
_RUNNING_COUNTS = TableSpec(
    build_schema(artist=TEXT, before=LONG, after=LONG), ("artist",)
)


def emit_milestones(
    events: DataFrame, output_folder: Folder, checkpoint: Folder
) -> Stream:
    """Append each `MILESTONE` exactly once. Events must arrive in `landed_at` order.

    A state table in the checkpoint holds each artist's count before and after the last batch that
    updated it, so a replayed batch can recover its starting count. Daily counts identify the day
    a milestone is crossed, and only that day's arrival times are sorted. There is one such row
    per input file, regardless of how many events the artist has.
    """
    state_table = open_state_table(checkpoint / "running_counts", _RUNNING_COUNTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_replay = F.col("batch_id") == batch_id
        start_count = F.coalesce(F.when(is_replay, F.col("before")), "after", F.lit(0))
        daily = batch_df.groupBy(*_ARTIST_DAY_KEY).count()
        daily = daily.join(state_table.read_versioned(only=batch_df), "artist", "left")
        with cached(
            _with_running_totals(
                daily.withColumn("before", start_count), ["artist"], "day"
            )
        ) as totals:
            BatchFolders(output_folder, MILESTONE).write(
                _find_reached_milestones(batch_df, totals), batch_id
            )
            artist_counts = totals.groupBy("artist").agg(
                F.min("before").alias("before"), F.max("after").alias("after")
            )
            state_table.upsert(with_batch_id(artist_counts, batch_id))

    arrivals = events.filter(all_not_null("artist")).select(
        "artist", "landed_at", period_number("landed_at", DAY).alias("day")
    )
    return Stream(arrivals.writeStream.foreachBatch(process_batch), checkpoint)


def _find_reached_milestones(events: DataFrame, daily_totals: DataFrame) -> DataFrame:
    crossings = daily_totals.filter(F.size(_crossed_milestones()) > 0).drop("after")
    counts = (
        skew_safe_join(events, crossings, _ARTIST_DAY_KEY)
        .groupBy(*crossings.columns, "landed_at")
        .count()
    )
    return _with_running_totals(counts, _ARTIST_DAY_KEY, "landed_at").select(
        "artist",
        F.explode(_crossed_milestones()).alias("milestone"),
        F.col("landed_at").alias("reached_at"),
    )


def _with_running_totals(
    counts: DataFrame, keys: list[str], order_by: str
) -> DataFrame:
    """Return running totals of `count` before and after each row, starting at its key's `before`."""
    after = F.col("before") + F.sum("count").over(
        Window.partitionBy(*keys).orderBy(order_by)
    )
    before = after - F.col("count")
    return counts.select(*keys, order_by, before.alias("before"), after.alias("after"))


def _crossed_milestones() -> Column:
    """Return the milestones in (`before`, `after`], one for each digit the count gains."""
    digits_before, digits_after = (
        F.length(F.col(name).cast("string")) for name in ("before", "after")
    )
    return F.slice(F.lit(_MILESTONES), digits_before, digits_after - digits_before)
