"""Test every batch report against hand-computed results, covering ties, boundaries and nulls."""

import re
from datetime import date, timedelta

import pytest

from airtally.plans import catalog
from airtally.plans.defaults import ARTIST
from tests.builders import (
    at,
    event,
    message,
    payload,
    collect_sorted_rows,
    stored_count,
    stored_offset,
)

MICROSECOND = timedelta(microseconds=1)
MONDAY = date(2025, 1, 20)


@pytest.fixture
def report(spark, data):
    """Return a function that writes input tables, runs a job and returns its sorted rows.

    `events` are written to the archive; other tables are passed as keyword arguments.
    """

    def run_report(job_name: str, events=(), parameters=None, **tables) -> list[tuple]:
        for table, rows in {"broadcasts": events, **tables}.items():
            data.land(table, rows)
        return collect_sorted_rows(
            catalog.jobs()[job_name](spark, data.path, **parameters or {})
        )

    return run_report


def week(offset: int) -> date:
    return MONDAY + timedelta(weeks=offset)


def test_count_report_returns_all_rows_and_prints_first_twenty(report, capsys):
    events = [event(title=f"t{n:02}") for n in range(25)] + [
        event(title="t00"),
        event(radio=None),
    ]
    rows = report(
        "batch_play_count_report", [*events, event(artist=None, all_artists=ARTIST)]
    )
    assert rows[:2] == [(1, None, ARTIST, "one", 1), (2, "alpha", ARTIST, "t01", 1)]
    assert rows[-1] == (26, "alpha", ARTIST, "t00", 2)
    printed_positions = re.findall(r"^\| +(\d+)\|", capsys.readouterr().out, re.M)
    assert printed_positions == [str(position) for position in range(1, 21)]


def test_artist_share_counts_rows_with_nulls_and_ranks_ties_equally(report):
    events = [
        event(radio="a"),
        event(radio="a", title=None),
        event(radio="a", artist=None),
    ]
    events += [
        event(radio="a", artist="x"),
        *[event(radio="b")] * 2,
        event(radio="c", artist="x"),
    ]
    assert report("artist_share_per_radio", [*events, event(radio=None)]) == [
        ("a", 4, 2, 1, 0.5, 1),
        ("b", 2, 2, 1, 1.0, 1),
        ("c", 1, 0, 0, 0.0, 3),
    ]


def test_rollup_distinguishes_null_radio_from_subtotal(report):
    events = [event(radio=radio, artist="x") for radio in ("a", None)]
    assert report(
        "airplay_rollup", [*events, event(radio="a", artist="x", title=None)]
    ) == [
        ("all", None, None, 3, 1),
        ("artist", None, "x", 3, 1),
        ("radio", None, None, 1, 1),
        ("radio", "a", None, 2, 1),
        ("radio_artist", None, "x", 1, 1),
        ("radio_artist", "a", "x", 2, 1),
    ]


def test_top_songs_break_ties_by_artist_and_compute_share_of_total_airplay(report):
    songs = [("b", "z"), ("b", "z"), ("b", ""), ("B", "y"), ("a", None)]
    events = [event(artist=artist, title=title) for artist, title in songs]
    assert report("top_songs_per_radio", events, {"places": 2}) == [
        ("alpha", 1, "b", "z", 2, 0.5),
        ("alpha", 2, "B", "y", 1, 0.75),
    ]


def test_weekly_chart_takes_previous_rank_from_preceding_week_only(report):
    events = [
        event(at() - MICROSECOND),
        event(),
        event(radio=None),
        event(title="a"),
        event(at(weeks=2)),
    ]
    assert report("weekly_airplay_chart", events) == [
        (week(-1), 1, ARTIST, "one", 1, 1, None, 1),
        (week(0), 1, ARTIST, "one", 2, 1, 1, 2),
        (week(0), 2, ARTIST, "a", 1, 1, None, 1),
        (week(2), 1, ARTIST, "one", 1, 1, None, 3),
    ]


def test_playlist_counts_songs_returning_after_gap_as_added_but_not_new(report):
    playlists = {0: "ab", 1: "bbc", 3: "acd"}
    events = [
        event(at(weeks=n), title=title) for n in playlists for title in playlists[n]
    ]
    assert report("weekly_playlist_changes", events) == [
        ("alpha", week(0), 2, 0, 2, 0, 2),
        ("alpha", week(1), 2, 1, 1, 1, 1),
        ("alpha", week(3), 3, 0, 3, 0, 1),
    ]


def test_credits_are_deduplicated_per_row_and_link_collaborators(report):
    events = [
        event(artist=" a ", all_artists="b, a,b,"),
        event(artist="c, d", all_artists=" "),
    ]
    events += [event(radio=None, artist=None, all_artists="b,\te")]
    assert report("credited_artist_plays", events) == [
        ("\te", 0, 1, 0),
        ("a", 1, 0, 1),
        ("b", 0, 2, 1),
        ("c, d", 1, 0, 1),
    ]
    expected_groups = [
        ("\te", "\te", 3),
        ("a", "\te", 3),
        ("b", "\te", 3),
        ("c, d", "c, d", 1),
    ]
    assert report("collaboration_groups") == expected_groups
    expected_hops = [("\te", 2, "b"), ("a", 0, None), ("b", 1, "a")]
    assert (
        report("collaboration_hops_from_artist", parameters={"artist": "a"})
        == expected_hops
    )


def test_dayparts_include_end_hour_and_break_peak_ties_by_earliest_hour(report):
    hours = [0, 5, 6, 9, 9, 10, 15, 16, 19, 20, 23, 23, 24, 24, 24, -1]
    events = [event(artist="a", air_hour=hour) for hour in hours] + [event(artist="b")]
    assert report("artist_daypart_profile", events) == [
        ("a", 2, 3, 2, 2, 3, 4, 9),
        ("b", 0, 0, 0, 0, 0, 1, None),
    ]


def test_rotation_ignores_duplicates_and_interpolates_median_interval(report):
    events = [
        event(at(seconds=seconds)) for seconds in (0, 0, 0.5, 10.5, 30.5, 100_030.5)
    ]
    assert report("song_rotation_intervals", [*events, *[event(title="once")] * 2]) == [
        ("alpha", ARTIST, "one", 5, 0.5, 15.0, 100_000.0)
    ]


def test_song_spread_breaks_ties_by_radio_and_excludes_first_week_upper_bound(report):
    debuts = {
        "b": at(),
        "a": at(),
        "c": at(weeks=1) - MICROSECOND,
        "d": at(weeks=1),
        "e": at(weeks=2),
    }
    events = [event(time, radio) for radio, time in debuts.items()] + [
        event(at(days=1), "a")
    ]
    assert report("song_spread_across_radios", events) == [
        (ARTIST, "one", at(), "a", 5, 3, debuts["c"])
    ]


def test_spikes_require_week_of_history_and_use_inclusive_lift_threshold(report):
    plays = [
        ("a", 0, 14),
        ("a", 7, 6),
        ("b", 0, 15),
        ("b", 7, 6),
        ("c", 6, 5),
        ("c", 14, 5),
    ]
    events = [
        event(at(days=day), artist=a) for a, day, count in plays for _ in range(count)
    ]
    assert report(
        "artist_airplay_spikes", events + [event(at(days=9), artist="d")] * 4
    ) == [
        ("a", week(1), 6, 14, 3.0),
        ("c", week(2), 5, 0, None),
    ]


def test_repeated_reports_merge_at_four_minute_gap_across_hour_boundary(report):
    times = [
        at(minutes=54),
        at(minutes=54),
        at(minutes=58),
        at(minutes=62),
        at(minutes=66) + MICROSECOND,
    ]
    assert report("collapse_repeated_reports", map(event, [*times, None])) == [
        ("alpha", ARTIST, "one", times[0], times[3], 4),
        ("alpha", ARTIST, "one", times[4], times[4], 1),
    ]


def test_search_matches_whole_words_once_per_document(report):
    titles = [
        "Velvet velvet_HARBOR",
        "Velvet velvet_HARBOR",
        "velvets",
        "velvet2",
        None,
    ]
    documents = [event(title=title) for title in [*titles, "mañana"]]
    documents += [event(None, None, title="¡MAÑANA!")]
    assert report("search_indexed_broadcasts", index_documents=documents) == [
        ("harbor", MONDAY, "alpha", 2, 1),
        ("mañana", None, None, 1, 1),
        ("velvet", MONDAY, "alpha", 2, 1),
    ]


def test_quality_report_counts_violations_with_exclusive_thresholds(report):
    arrival_times = [at() - MICROSECOND, at(), at(hours=48), at(hours=48) + MICROSECOND]
    events = [event(landed_at=time) for time in arrival_times] + [
        event(None, None, "  ", "\t")
    ]
    assert report("broadcast_quality_report", events) == [
        (None, 1, 1, 1, 0, 0, 0, 0),
        ("alpha", 4, 0, 0, 0, 1, 1, 3),
    ]


def test_clock_offsets_break_ties_by_minimum_and_count_invalid_dates_as_unusable(
    report,
):
    def make_local_time_event(month: int, day: int, hour: int) -> dict:
        fields = dict(
            air_year=2025, air_month=month, air_day=day, air_hour=hour, air_minute=0
        )
        return event(at(seconds=59), **fields)

    events = [
        make_local_time_event(1, 20, 1),
        make_local_time_event(1, 19, 23),
        make_local_time_event(2, 30, 0),
        make_local_time_event(1, 19, 24),
    ]
    assert report("station_clock_offsets", [*events, event(radio="b")]) == [
        ("alpha", -60, 1, 1, 2),
        ("b", None, 0, 0, 1),
    ]


def test_spelling_variants_normalize_whitespace_and_case_but_not_accents(report):
    names = ["Zoé b", "ZOÉ\xa0\tB ", "Zoe b", "Zoé b", " ", "", None]
    assert report(
        "artist_spelling_variants", [event(artist=name) for name in names]
    ) == [
        (names[1], names[1], 1, 2),
        (names[0], names[1], 1, 2),
    ]


def test_lateness_is_measured_against_strictly_earlier_arrivals(report):
    feed = [event(at(hours=2), "a"), event(at(), "a", landed_at=at(hours=2))]
    feed += [
        event(at(minutes=110) - n * MICROSECOND, None, landed_at=at(hours=3))
        for n in (0, 1)
    ]
    feed += [event(at(days=9), "ahead", landed_at=at())]
    assert report("event_lateness_audit", live_broadcasts=feed) == [
        (None, 2, 2, 1, 0, 600),
        ("a", 2, 0, 0, 0, 0),
    ]


def test_consumer_lag_status_and_lost_offset_ranges_per_partition(report):
    log = [
        message(n, None, partition, time=at(hours=-n))
        for partition in range(5)
        for n in (5, 9)
    ]
    offsets = [
        stored_offset(offset, n) for n, offset in enumerate([None, 10, 3, 6, 9, 1])
    ]
    assert report("consumer_lag", topic_messages=log, stored_offsets=offsets) == [
        ("test", 0, None, 5, 9, 2, at(hours=-9), "no_offset"),
        ("test", 1, 10, 5, 9, 0, None, "ahead"),
        ("test", 2, 3, 5, 9, 2, at(hours=-9), "expired"),
        ("test", 3, 6, 5, 9, 1, at(hours=-9), "behind"),
        ("test", 4, 9, 5, 9, 0, None, "current"),
        ("test", 5, 1, None, None, 0, None, "no_messages"),
    ]
    assert report("lost_offset_ranges") == [
        ("test", 0, 6, 8, 3, 3),
        ("test", 1, 6, 8, 3, 0),
        ("test", 2, 4, 4, 1, 1),
        ("test", 2, 6, 8, 3, 3),
        ("test", 3, 6, 8, 3, 2),
        ("test", 4, 6, 8, 3, 0),
    ]


def test_count_history_orders_by_offset_then_partition_and_skips_malformed_messages(
    report,
):
    updates = [(1, 0, 5), (1, 1, 5), (2, 0, "7"), (70_000, 0, 3), (900_000, 1, 4)]
    log = [
        message(offset, payload(count), partition)
        for offset, partition, count in updates
    ]
    history = report("count_history_with_deltas", topic_messages=log)
    assert [(*row[:2], *row[5:]) for row in history] == [
        (0, 1, 5, 5, "first", False),
        (0, 70_000, 3, -2, "decrease", False),
        (1, 1, 5, 0, "repeat", False),
        (1, 900_000, 4, 1, "increase", True),
    ]
    assert report("keys_split_across_partitions") == [
        ("alpha", ARTIST, "one", 2, 4, 4, 4)
    ]


def test_resend_detection_uses_offset_order_and_ignores_invalid_messages(report):
    value = payload(1)
    log = [
        message(1, value, time=at(hours=1)),
        message(2, value),
        message(1, value, partition=1),
    ]
    log += [
        message(3, None),
        message(4, b"??"),
        message(5, b"??", time=at(hours=1) - MICROSECOND),
    ]
    assert report("topic_health_by_hour", topic_messages=log) == [
        ("test", 0, at(), 4, len(value) + 4, 3, 1),
        ("test", 0, at(hours=1), 1, len(value), 0, 0),
        ("test", 1, at(), 1, len(value), 0, 0),
    ]
    rewound_offsets = report("rewind_offsets_to_time", parameters={"time": at(hours=1)})
    assert rewound_offsets == [("test", 0, 0), ("test", 1, 1)]


def test_schema_drift_uses_last_duplicate_key_and_skips_json_injection(report):
    values = [
        b'{"count":"x","\\u0063ount":1%s}' % (b"0" * 30),
        b'{"count":1e2,"x":{"radio":1}}',
    ]
    values += [b'{"radio":"r"}],"x":[', b'{"radio":"r"}],"complete":true} junk']
    log = [message(n, value, time=at(hours=n)) for n, value in enumerate(values)]
    assert report("payload_schema_drift", topic_messages=log) == [
        ("test", "count", "integer", 1, at(), at(), True),
        ("test", "count", "number", 1, at(hours=1), at(hours=1), False),
        ("test", "x", "object", 1, at(hours=1), at(hours=1), False),
    ]


def test_count_table_comparison_summary_and_preview_handle_nulls(report):
    stored = [
        stored_count(n, "r", "a", title) for title, n in zip("bcdE", (None, None, 1, 1))
    ]
    mirror = [
        stored_count(n, "r", "a", title) for title, n in zip("bcdf", (None, 2, 1, None))
    ]
    assert report(
        "compare_count_tables", stored_counts=stored, mirror_counts=mirror
    ) == [
        ("r", "E", "a", 1, None, "only_stored"),
        ("r", "c", "a", None, 2, "count_differs"),
        ("r", "f", "a", None, None, "only_mirror"),
    ]
    assert report("least_played_preview", parameters={"limit": 1}) == [
        (1, "r", "E", "a", 1)
    ]
    assert report("stored_table_summary")[2] == ("stored_offsets", True, 0, None, None)
    offsets = [stored_offset(7, 10), stored_offset(None, 9)]
    assert report("stored_table_summary", stored_offsets=offsets) == [
        ("mirror_counts", False, 4, "r|b|a", None),
        ("stored_counts", False, 4, "r|E|a", 1),
        ("stored_offsets", False, 2, "test|9", None),
    ]


def test_audit_only_checks_messages_up_to_committed_offsets(report):
    log = [message(n, payload(5, "r", "a", title)) for n, title in enumerate("bcdefg")]
    counts = {"b": 4, "c": 5, "d": 6, "e": None, "g": 1}
    stored = [stored_count(count, "r", "a", title) for title, count in counts.items()]
    tables = {
        "topic_messages": log,
        "stored_counts": stored,
        "stored_offsets": [stored_offset(4)],
    }
    assert report("audit_store_against_log", **tables) == [
        ("r", "b", "a", 5, 4, "lower"),
        ("r", "d", "a", 5, 6, "higher"),
        ("r", "e", "a", 5, None, "missing"),
        ("r", "f", "a", 5, None, "missing"),
    ]


def test_simulcast_requires_twenty_shared_airings_and_thirty_percent_overlap(report):
    minutes = {
        "a": range(70),
        "b": range(49, 149),
        "c": range(129, 196),
        "d": range(19),
    }
    events = [
        event(at(minutes=minute), radio)
        for radio in minutes
        for minute in minutes[radio]
    ]
    assert report("simulcast_networks", events) == [
        ("a", 70, "a", 2),
        ("b", 100, "a", 2),
        ("c", 67, "c", 1),
        ("d", 19, "d", 1),
    ]


def test_segue_rank_links_all_artists_at_next_timestamp_within_ten_minutes(report):
    airings = [(at(), "a"), (at(minutes=10), "b"), (at(minutes=10), "c")]
    events = [
        event(time, artist=a)
        for time, a in [*airings, (at(minutes=20) + MICROSECOND, "a")]
    ]
    # PageRank: solving a = 0.05 + 0.85 * (b + c) / 3 with a + b + c = 1 gives a = 20 / 77.
    assert report("artist_segue_rank", events) == [
        ("a", pytest.approx(20 / 77), 0),
        ("b", pytest.approx(57 / 154), 1),
        ("c", pytest.approx(57 / 154), 1),
    ]


def test_index_coverage_distinguishes_missing_from_duplicate_documents(report):
    documents = [event(), event(), event(at(hours=1) - MICROSECOND, title="stray")]
    events = [event(), event(at(hours=1)), event(at(hours=1)), event(artist="other")]
    assert report("index_coverage_by_hour", events, index_documents=documents) == [
        (at(), 1, 0, 1, 1),
        (at(hours=1), 1, 1, 0, 0),
    ]


def test_missing_archive_days_reports_interior_gaps_with_feed_counts(report):
    events = [event(at(days=day)) for day in (0, 1, 4)] + [
        event(at(days=9), None),
        event(None),
    ]
    feed = [event(at(days=day) - n * MICROSECOND) for day in (2, 4) for n in (0, 1)]
    assert report("missing_archive_days", events, live_broadcasts=feed) == [
        ("alpha", date(2025, 1, 22), date(2025, 1, 23), 2)
    ]
