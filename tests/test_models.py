"""Test models on held-out data and on small cases with known results."""

import math
import random
from collections import defaultdict
from datetime import UTC, datetime
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from airtally.models.forecasts import forecast_plays, predict_drops
from airtally.models.recommendations import recommend_songs
from airtally.models.similar_artists import artist_vectors, similar_artists
from airtally.models.song_identity import song_identities
from airtally.operators.neighbours import nearest_neighbours
from airtally.plans import catalog
from airtally.records import EVENT_KEY, LANDED_EVENT, RADIO_SONG_KEY, SONG_KEY
from airtally.sources.tables import Tables
from tests.builders import START, at, event, make_df, collect_sorted_rows, table
from tests.compare import assert_matches_sql, connect_duckdb
from tests.costs import max_shuffle_records_read, task_metrics

SUGGESTED_AT = datetime(2025, 1, 13, tzinfo=UTC)
LEARNING_JOBS = [
    name for name, job in catalog.jobs().items() if ".learning." in job.__module__
]


@pytest.fixture(scope="module")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def run(spark):
    """Return a cached job runner that trains each model once per data directory."""
    return cache(lambda name, data_dir: catalog.jobs()[name](spark, data_dir))


@pytest.mark.parametrize("name", LEARNING_JOBS)
def test_empty_input_returns_no_rows(spark, data, name):
    assert catalog.jobs()[name](spark, data.path).isEmpty()


def test_format_clusters_converge_and_report_exact_distances(run, any_dir):
    result = (
        run("station_format_clusters", any_dir)
        .toPandas()
        .set_index("radio")
        .sort_index()
    )
    events = (
        connect_duckdb(any_dir)
        .sql("SELECT radio, artist FROM broadcasts")
        .df()
        .dropna()
    )
    counts = events.groupby(["radio", "artist"]).size().unstack(fill_value=0)
    assert result["plays"].to_dict() == counts.sum(axis=1).to_dict()

    profiles = np.sqrt(counts.div(counts.sum(axis=1), axis=0))
    centroids = profiles.groupby(result["cluster_id"]).mean()
    distances = ((profiles.values[:, None] - centroids.values[None]) ** 2).sum(axis=2)
    assigned_distances = (
        (profiles.values - centroids.loc[result["cluster_id"]].values) ** 2
    ).sum(axis=1)
    assert set(result["cluster_id"]) <= set(range(8))
    assert result["distance"].values == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.99
    assert (
        assigned_distances.sum()
        <= 0.5 * ((profiles - profiles.mean()) ** 2).values.sum()
    )


def test_recommendations_are_ranked_and_exclude_played_songs(spark, run, any_dir):
    train_songs = defaultdict(set)
    holdout_songs = defaultdict(set)
    events = Tables(spark, any_dir).archive.read().select(*EVENT_KEY).dropna()
    for radio, artist, title, aired_at in collect_sorted_rows(events):
        (train_songs if aired_at < SUGGESTED_AT else holdout_songs)[radio].add(
            (artist, title)
        )
    catalogue = set().union(*train_songs.values())
    result = collect_sorted_rows(run("station_song_recommendations", any_dir))
    assert {row[0] for row in result} <= set(train_songs)
    for radio, played in train_songs.items():
        _, ranks, artists, titles, scores, played_later = zip(
            *(row for row in result if row[0] == radio)
        )
        songs = list(zip(artists, titles))
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(songs) & (catalogue - played)) == 10
        assert list(played_later) == [song in holdout_songs[radio] for song in songs]

    if len(train_songs) >= 30:
        candidates = {
            radio: catalogue - played for radio, played in train_songs.items()
        }
        random_hit_rates = [
            len(holdout_songs[radio] & songs) / len(songs)
            for radio, songs in candidates.items()
        ]
        assert np.mean([row[-1] for row in result]) >= 6 * np.mean(random_hit_rates)


def test_recommends_all_candidates_when_fewer_than_limit(spark):
    playlists = {"has all": "abc", "has one": "b"}
    rows = [
        event(at(days=-1), radio, title=t)
        for radio in playlists
        for t in playlists[radio]
    ]
    result = recommend_songs(
        make_df(spark, LANDED_EVENT, [*rows, event(title="too new")]), START
    )
    assert collect_sorted_rows(result, "radio", "title") == [
        ("has one", "a"),
        ("has one", "c"),
    ]


def test_forecasts_cover_current_songs(run, any_dir):
    result = run("next_week_plays_forecast", any_dir)
    assert_matches_sql(
        result.drop("predicted_plays"), catalog.sql("plays_around_cutoff"), any_dir
    )
    assert all(
        0 <= plays < math.inf
        for (plays,) in collect_sorted_rows(result, "predicted_plays")
    )


def test_forecasts_outperform_mean_baseline(run, sample_dir):
    result = run("next_week_plays_forecast", sample_dir).toPandas()
    errors = result[["predicted_plays", "baseline_plays"]].sub(
        result["actual_plays"], axis=0
    )
    model_error, baseline_error = errors.abs().sum()
    assert model_error <= 0.85 * baseline_error


def test_drop_predictions_cover_current_playlists(run, any_dir):
    result = run("playlist_drop_prediction", any_dir)
    assert_matches_sql(
        result.drop("drop_probability"), catalog.sql("drops_after_cutoff"), any_dir
    )
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_sorted_rows(result, "drop_probability")
    )


def test_drop_predictions_meet_auc_threshold_and_outperform_constant_baseline(
    run, sample_dir
):
    result = run("playlist_drop_prediction", sample_dir).toPandas()
    probabilities = result["drop_probability"].values
    dropped = result["dropped"].values
    assert (
        probabilities[dropped][:, None] > probabilities[~dropped][None]
    ).mean() >= 0.75
    assert ((probabilities - dropped) ** 2).mean() < dropped.var()


@pytest.mark.parametrize(
    ("name", "model", "cutoff", "columns"),
    [
        (
            "next_week_plays_forecast",
            forecast_plays,
            START,
            (*SONG_KEY, "predicted_plays"),
        ),
        (
            "playlist_drop_prediction",
            predict_drops,
            START,
            (*RADIO_SONG_KEY, "drop_probability"),
        ),
        (
            "station_song_recommendations",
            recommend_songs,
            SUGGESTED_AT,
            (*RADIO_SONG_KEY, "score"),
        ),
    ],
)
def test_post_cutoff_data_does_not_leak_into_training(
    spark, run, sample_dir, name, model, cutoff, columns
):
    train_events = (
        Tables(spark, sample_dir)
        .archive.read()
        .where(F.col("aired_at") < cutoff)
        .repartition(5)
    )
    assert collect_sorted_rows(
        model(train_events, cutoff), *columns
    ) == collect_sorted_rows(run(name, sample_dir), *columns)


def test_forecasts_fall_back_without_history(spark):
    events = make_df(spark, LANDED_EVENT, [event(at(days=-1))] * 2)
    assert collect_sorted_rows(forecast_plays(events, START), "predicted_plays") == [
        (0.5,)
    ]
    assert collect_sorted_rows(predict_drops(events, START), "drop_probability") == [
        (0.5,)
    ]


def test_drop_prediction_parallelism_scales_with_archive_size(
    spark, configure, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "1"})
    events = spark.range(600_000).select(
        (F.col("id") % 1000).cast("string").alias("radio"),
        F.lit("artist").alias("artist"),
        F.floor(F.col("id") / 1000).cast("string").alias("title"),
        F.lit(at(days=-1)).alias("aired_at"),
    )
    with task_metrics(spark, tmp_path) as tasks:
        assert predict_drops(events, START).count() == 600_000
    assert max_shuffle_records_read(tasks) <= 450_000
    assert spark.conf.get("spark.sql.shuffle.partitions") == "1"


def test_forecast_trains_on_long_term_history(spark):
    recent_events = [event(at(days=-1), title="new")] * 16
    one_week_hits = [
        event(at(weeks=-week), title=f"hit {week}") for week in range(20, 60)
    ] * 16
    forecast = forecast_plays(
        make_df(spark, LANDED_EVENT, recent_events + one_week_hits), START
    )
    ((baseline, predicted),) = collect_sorted_rows(
        forecast, "baseline_plays", "predicted_plays"
    )
    assert baseline == 4 and predicted < 1


def test_similar_artists_recover_synthetic_genres(spark):
    rng = random.Random(8)
    genres = ["folk", "jazz", "punk", "soul"]
    rows = [
        event(None),
        event(radio=None),
        event(artist=None),
        event(radio="one hit", artist="x"),
    ]
    for station in range(24):
        for play_index in range(150):
            genre = rng.choice([genres[station % 4]] * 8 + genres)
            artist = f"{genre} {rng.randrange(12)}"
            rows.append(event(at(minutes=4 * play_index), f"r{station}", artist))
    result = collect_sorted_rows(similar_artists(make_df(spark, LANDED_EVENT, rows)))
    assert [rank for _, rank, *_ in result] == [1, 2, 3, 4, 5] * 50
    assert all(
        artist != neighbour and -1 <= cosine <= 1
        for artist, _, neighbour, cosine in result
    )
    assert (
        np.mean([artist[:4] == neighbour[:4] for artist, _, neighbour, *_ in result])
        >= 0.95
    )


def test_nearest_neighbours_meet_recall_threshold(spark, data_root):
    vectors = artist_vectors(Tables(spark, str(data_root / "sf0.1")).archive.read())
    names, matrix = zip(*collect_sorted_rows(vectors))
    cosines = np.array(matrix) @ np.array(matrix).T - 3 * np.eye(len(names))
    top5_thresholds = dict(zip(names, np.sort(cosines)[:, -5]))
    result = collect_sorted_rows(nearest_neighbours(vectors, 5))
    assert len(result) == 5 * len(names)
    assert (
        np.mean([cosine >= top5_thresholds[name] - 1e-6 for name, *_, cosine in result])
        >= 0.95
    )


def test_tiled_neighbour_search_handles_many_identical_vectors(spark):
    rows = [(f"same {n:04}", [1.0, 0.0]) for n in range(2500)] + [("other", [0.6, 0.8])]
    result = collect_sorted_rows(
        nearest_neighbours(table(spark, "item string, vector array<double>", rows), 2)
    )
    assert len(result) == 2 * len(rows)
    assert result[:3] == [
        ("other", 1, "same 0000", 0.6),
        ("other", 2, "same 0001", 0.6),
        ("same 0000", 1, "same 0001", 1.0),
    ]


def test_similar_artists_share_stations_in_holdout_period(spark, sample_dir):
    events = Tables(spark, sample_dir).archive.read()
    is_train = F.col("aired_at") < SUGGESTED_AT
    holdout = events.where(~is_train).select("artist", "radio").dropna().toPandas()
    plays = holdout.groupby(["artist", "radio"]).size().unstack(fill_value=0)
    profiles = np.sqrt(plays.div(plays.sum(axis=1), axis=0))
    similarity = profiles @ profiles.T
    pairs = collect_sorted_rows(
        similar_artists(events.where(is_train)), "artist", "similar_artist"
    )
    pair_similarities = [
        similarity.at[pair] for pair in pairs if set(pair) <= set(similarity.index)
    ]
    assert np.mean(pair_similarities) >= 3 * similarity.values.mean()


def test_spellings_versions_and_typos_resolve_to_one_song(spark):
    # Synthetic songs with deliberate typos. Each inner list holds the variants of one song,
    # with the most played variant first.
    songs = [
        [
            ("Zoé Marlowe", "Paper Lantern’s Glow"),
            (" ZOE\u0301\u00a0 MARLOWE", "paper lantern's glow"),
            ("Zoe Marlowe feat. Guest", "Paper Lanterns Glow (Radio Edit)"),
            ("Zoé Marlowe", "Paper Lantern’s Glow - Live at the Mill"),
            ("Zoé Marlowe", "Paper Latnern’s Glow"),
            ("Zoé Marlow", "Paper Lantern’s Glow"),
        ],
        [("Another Band", "Paper Lantern’s Glow")],
        [
            ("Zoé Marlowe", "Night Suite Part 1"),
            ("Zoé Marlowe", "Night Suite, Part 1\n[LIVE]"),
        ],
        [("Zoé Marlowe", "Night Suite Part 2")],
        [("Zoé Marlowe", "Rain"), ("Zoé Marlowe", "RAIN")],
        [("Zoé Marlowe", "Ruin")],
        [("Medley", "la " * 30_000 + "finale"), ("Medley", "la " * 30_000 + "finael")],
        [("Medley", "la " * 30_000 + "encore")],
        [("Zoé Marlowe", "Rain (Alive Again)")],
        [("Zoé Marlowe", "\U0001f3b6")],
        [("Zoé Marlowe", "\U0001f4fb")],
    ]
    spellings = [
        name for song in songs for name in song + song[:1] * 20 * (len(song) > 1)
    ]
    spellings += [(" ", "Rain"), ("Zoé Marlowe", ""), (None, None)]
    events = make_df(
        spark, LANDED_EVENT, [event(artist=a, title=t) for a, t in spellings]
    )
    columns = (*SONG_KEY, "canonical_artist", "canonical_title", "song_plays")
    assert collect_sorted_rows(song_identities(events), *columns) == sorted(
        (*name, *song[0], sum(map(spellings.count, song)))
        for song in songs
        for name in song
    )


def test_song_matching_strips_only_featured_credits_and_merges_likely_typos(spark):
    # Synthetic titles, some with deliberate typos: (title_a, plays_a, title_b, plays_b, should_merge).
    cases = [
        (
            "Night Suite (feat. Guest) Part 1",
            1,
            "Night Suite (feat. Guest) Part 2",
            1,
            False,
        ),
        ("Night Suite feat. Guest Part 1", 1, "Night Suite Part 1", 1, True),
        ("Night Suite [ft. Guest]", 1, "Night Suite featuring A & B (Live)", 1, True),
        ("A Feat of Clay", 1, "A Feat of Strength", 1, False),
        ("Harbro", 1, "Harbor", 50, True),
        ("Paper Latnern", 1, "Paper Lantern", 2, True),
        ("Paper Lantorn", 1, "Paper Lantern", 9, True),
        ("Morning Night", 1, "Morning Light", 1000, False),
        ("Trial", 9, "Trail", 50, False),
    ]
    rows = [
        event(artist=f"Band {case_index}", title=title)
        for case_index, (title_a, plays_a, title_b, plays_b, _) in enumerate(cases)
        for title in [title_a] * plays_a + [title_b] * plays_b
    ]
    by_artist = song_identities(make_df(spark, LANDED_EVENT, rows)).groupBy("artist")
    merged = collect_sorted_rows(by_artist.agg(F.count_distinct("song_id") == 1))
    assert [is_merged for _, is_merged in merged] == [case[-1] for case in cases]


def test_resolved_song_plays_equal_sum_of_variant_plays(run, any_dir):
    result = run("resolve_song_identities", any_dir).toPandas()
    assert not result.duplicated(list(SONG_KEY)).any() and result[
        "song_id"
    ].nunique() < len(result)
    by_song = result.assign(canonical=result["match"] == "canonical").groupby("song_id")
    assert (by_song["plays"].transform("sum") == result["song_plays"]).all()
    assert (by_song["canonical"].sum() == 1).all()
