"""Check the error bounds of approximate jobs against exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

from airtally.plans.airplay.jobs import approx_distinct_songs
from airtally.plans.live.jobs import approx_heavy_rotation_songs
from airtally.plans.networks.jobs import approx_similar_playlists
from airtally.plans.quality.jobs import approx_delivery_delay_quantiles
from airtally.records import EVENT_KEY, RADIO_SONG_KEY, SONG_KEY
from airtally.sources.tables import Tables
from tests.builders import simulate_crash_before_commit, event, collect_sorted_rows


def collect_non_null_rows(spark, data_dir: str, columns) -> list[tuple]:
    return collect_sorted_rows(
        Tables(spark, data_dir).archive.read().select(*columns).dropna()
    )


def assert_heavy_hitter_bounds(
    actual: list[tuple], play_counts: Counter, one_in: int
) -> None:
    total = play_counts.total()
    assert {song for song in play_counts if play_counts[song] * one_in >= total} <= {
        row[:2] for row in actual
    }
    for artist, title, estimate, reported_total in actual:
        assert reported_total == total
        assert play_counts[artist, title] >= total / (2 * one_in)
        assert 0 <= estimate - play_counts[artist, title] <= total / (4 * one_in)


def test_distinct_songs(spark, any_dir):
    songs_by_group = defaultdict(list)
    for radio, artist, title, aired_at in collect_non_null_rows(
        spark, any_dir, EVENT_KEY
    ):
        week = aired_at.date() - timedelta(days=aired_at.weekday())
        grains = [
            ("radio_week", radio, week),
            ("radio", radio, None),
            ("week", None, week),
        ]
        for group in [*grains, ("all", None, None)]:
            songs_by_group[group].append((artist, title))
    actual = collect_sorted_rows(approx_distinct_songs(spark, any_dir))
    assert len(actual) == len(songs_by_group)
    for *group, play_count, estimate in actual:
        songs = songs_by_group[tuple(group)]
        assert play_count == len(songs)
        assert abs(estimate - len(set(songs))) <= max(2, 0.05 * len(set(songs)))


def test_delay_quantiles(spark, any_dir):
    delays_by_group = defaultdict(list)
    events_df = Tables(spark, any_dir).archive.read().dropna(subset="aired_at")
    for radio, aired_at, landed_at in collect_sorted_rows(
        events_df, "radio", "aired_at", "landed_at"
    ):
        for group in (("radio", radio), ("all", None)):
            delays_by_group[group].append((landed_at - aired_at).total_seconds())
    actual = collect_sorted_rows(approx_delivery_delay_quantiles(spark, any_dir))
    assert len(actual) == len(delays_by_group)
    for grain, radio, event_count, *estimates in actual:
        delays = sorted(delays_by_group[grain, radio])
        assert event_count == len(delays) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in delays
            assert bisect_left(delays, estimate) / event_count <= quantile + 0.002
            assert bisect_right(delays, estimate) / event_count >= quantile - 0.002


def test_similar_playlists(spark, any_dir):
    playlists = defaultdict(set)
    for radio, *song in collect_non_null_rows(spark, any_dir, RADIO_SONG_KEY):
        playlists[radio].add(tuple(song))
    expected = set()
    for (radio_a, songs_a), (radio_b, songs_b) in combinations(
        sorted(playlists.items()), 2
    ):
        intersection_size = len(songs_a & songs_b)
        union_size = len(songs_a | songs_b)
        if 5 * intersection_size >= 2 * union_size:
            expected.add(
                (radio_a, radio_b, intersection_size, intersection_size / union_size)
            )
    actual = collect_sorted_rows(approx_similar_playlists(spark, any_dir))
    assert expected and set(actual) <= expected
    assert (
        len(expected) - max(1, 0.05 * len(expected)) <= len(set(actual)) == len(actual)
    )


def test_heavy_rotation(spark, any_dir):
    play_counts = Counter(collect_non_null_rows(spark, any_dir, SONG_KEY))
    assert_heavy_hitter_bounds(
        collect_sorted_rows(approx_heavy_rotation_songs(spark, any_dir)),
        play_counts,
        500,
    )


def test_heavy_rotation_summary_stays_bounded_across_batches_and_crashes(
    spark, data, out
):
    rng, play_counts = random.Random(6), Counter()
    for batch in range(4):
        # In every batch, the steady song has fewer plays than the burst songs unique to that batch.
        titles = ["steady"] * 30 + [f"burst {batch} {n}" for n in range(2)] * 32
        titles += [f"filler {rng.randrange(40)}" for _ in range(56)]
        data.land("broadcasts", [event(artist="a", title=title) for title in titles])
        play_counts.update(("a", title) for title in titles)
        actual = collect_sorted_rows(
            approx_heavy_rotation_songs(spark, data.path, out.path, one_in=5)
        )
        assert_heavy_hitter_bounds(actual, play_counts, 5)
        simulate_crash_before_commit(out / "checkpoints/heavy_rotation")
    assert [title for _, title, *_ in actual] == ["steady"]
    assert spark.read.parquet((out / "summaries").children()[-1].path).count() <= 20
