"""Airplay reporting jobs by artist, song, station and time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airtally.maintenance.song_sketches import SongSketches
from airtally.plans.defaults import ARTIST, resolve_output_folder
from airtally.reports import artists, charts, rotation, search
from airtally.sources.intake import register_new_files
from airtally.sources.tables import Tables


def artist_share_per_radio(
    spark: SparkSession, data_dir: str, artist: str = ARTIST
) -> DataFrame:
    """Compute an artist's play count and share of airplay per station."""
    return artists.compute_share_per_radio(
        Tables(spark, data_dir).archive.read(), artist
    )


def airplay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and distinct titles by station and artist, with subtotals and a grand total."""
    return artists.rollup(Tables(spark, data_dir).archive.read())


def credited_artist_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each credited artist's plays as lead and as featured artist."""
    return artists.count_credited_plays(Tables(spark, data_dir).archive.read())


def artist_daypart_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each artist's plays by daypart in station local time."""
    return artists.build_daypart_profile(Tables(spark, data_dir).archive.read())


def artist_airplay_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which an artist's plays reached three times the preceding week's average."""
    return artists.detect_play_spikes(Tables(spark, data_dir).archive.read())


def top_songs_per_radio(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank each station's most played songs, with their share of its airplay."""
    return charts.rank_top_songs(Tables(spark, data_dir).archive.read(), places)


def weekly_airplay_chart(
    spark: SparkSession, data_dir: str, places: int = 40
) -> DataFrame:
    """Build the weekly chart, with the previous week's rank and the number of weeks on the chart."""
    return charts.build_weekly_chart(Tables(spark, data_dir).archive.read(), places)


def weekly_playlist_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the songs that each station kept, added and dropped from week to week."""
    return charts.compute_playlist_changes(Tables(spark, data_dir).archive.read())


def collapse_repeated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports into plays by merging those a station repeated within four minutes."""
    return rotation.actual_plays(Tables(spark, data_dir).archive.read())


def song_rotation_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intervals between consecutive plays of a song on each station."""
    return rotation.compute_rotation_intervals(Tables(spark, data_dir).archive.read())


def song_spread_across_radios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which station played each song first, and how quickly other stations adopted it."""
    return rotation.compute_song_adoption(Tables(spark, data_dir).archive.read())


def approx_distinct_songs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store a sketch per station and week, and estimate distinct songs from the sketches alone."""
    archive = Tables(spark, data_dir).archive
    output_folder = resolve_output_folder(spark, out_dir)
    sketches = SongSketches(output_folder / "sketches")
    for file_batch in register_new_files(
        output_folder / "intake", archive.landed_files()
    ):
        if not sketches.has(file_batch.name):
            sketches.add(archive.read_files(*file_batch.files), file_batch.name)
    return sketches.breadth()


def search_indexed_broadcasts(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = ("velvet", "harbor", "mañana"),
) -> DataFrame:
    """Search the indexed titles for `terms`, and count the hits by day and station."""
    return search.count_title_hits(Tables(spark, data_dir).documents(), terms)
