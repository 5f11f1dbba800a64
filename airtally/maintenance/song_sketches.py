"""Persisted HyperLogLog sketches of the distinct songs played per station and week."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.folders import Folder
from airtally.functions.keys import all_not_null
from airtally.functions.times import utc_week
from airtally.records import BINARY, DATE, EVENT_KEY, LONG, SONG_KEY, TEXT, build_schema

SKETCH = build_schema(radio=TEXT, week_start=DATE, plays=LONG, songs=BINARY)

# Indexed by grouping_id(radio, week_start).
_GRAINS = ["radio_week", "radio", "week", "all"]


@dataclass(frozen=True)
class SongSketches:
    """Mergeable sketches that roll up to any coarser grain without rescanning events.

    With 2**14 registers, a sketch uses at most 16 KB and has a standard error of 0.8%.
    """

    folder: Folder
    register_bits: int = 14

    def add(self, events: DataFrame, delivery: str) -> None:
        """Write one sketch per station and week, at most once per `delivery` name."""
        sketches = (
            events.filter(all_not_null(*EVENT_KEY))
            .groupBy("radio", utc_week("aired_at").alias("week_start"))
            .agg(
                F.count("*").alias("plays"),
                F.hll_sketch_agg(F.xxhash64(*SONG_KEY), self.register_bits).alias(
                    "songs"
                ),
            )
        )
        (self.folder / f"delivery-{delivery}").write_once(sketches)

    def has(self, delivery: str) -> bool:
        return (self.folder / f"delivery-{delivery}").exists()

    def breadth(self) -> DataFrame:
        """Return exact play counts and approximate distinct song counts at each grain.

        The grains are station and week, station, week, and grand total.
        """
        totals = (
            self.folder.read(SKETCH)
            .cube("radio", "week_start")
            .agg(
                F.lit(_GRAINS)[F.grouping_id()].alias("grain"),
                F.sum("plays").alias("plays"),
                F.hll_sketch_estimate(F.hll_union_agg("songs")).alias("songs_estimate"),
            )
        )
        return totals.select("grain", "radio", "week_start", "plays", "songs_estimate")
