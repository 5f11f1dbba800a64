from datetime import UTC, datetime
from pathlib import Path

import pytest

from airtally import cli
from airtally.plans import catalog
from airtally.records import LANDED_EVENT
from airtally.sources.events import SCRAPER_COLUMNS
from airtally.stores.tables import COUNTS, FileTable
from tests.builders import event, make_df, message, payload, collect_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    output = capsys.readouterr().out
    assert len(output.splitlines()) == 2 * len(catalog.jobs())
    assert "top_songs_per_radio(places)" in output


def test_run_passes_parameters_and_saves_the_result(spark, data, out):
    data.land("broadcasts", [event(artist="A=B"), event()])
    cli.main(["run", "filter_artist", data.path, "artist=A=B", "--save", out.path])
    assert collect_sorted_rows(spark.read.parquet(out.path), "artist") == [("A=B",)]


@pytest.mark.parametrize(
    ("job", "table"),
    [("scan_events", "broadcasts"), ("typed_broadcast_records", "live_broadcasts")],
)
def test_run_reads_files_with_scraper_column_names(spark, out, job, table):
    scraper_df = make_df(spark, LANDED_EVENT, [event(air_hour=7)]).withColumnsRenamed(
        SCRAPER_COLUMNS
    )
    (out / f"{table}.parquet").write_once(scraper_df)
    cli.main(["run", job, out.path, "--scraper-columns", "--save", (out / "rows").path])
    assert collect_sorted_rows((out / "rows").read(LANDED_EVENT), "air_hour") == [(7,)]


@pytest.mark.parametrize(
    ("name", "assignment", "value"),
    [
        ("top_songs_per_radio", "places=3", 3),
        ("stream_music_sessions", "close=False", False),
        ("search_indexed_broadcasts", "terms=a,b", ("a", "b")),
        (
            "next_week_plays_forecast",
            "cutoff=2025-01-06",
            datetime(2025, 1, 6, tzinfo=UTC),
        ),
    ],
)
def test_parameters_are_cast_to_the_type_of_their_default(name, assignment, value):
    assert list(cli.parse_parameters(catalog.jobs()[name], [assignment]).values()) == [
        value
    ]


@pytest.mark.parametrize("assignment", ["size=3", "places", "places=many"])
def test_invalid_parameters_exit_with_error_message(assignment):
    with pytest.raises(SystemExit, match="places"):
        cli.main(["run", "top_songs_per_radio", "nowhere", assignment])


def test_app_runs_once_with_file_backed_stores(data, out):
    data.land("broadcasts", [event(artist="Mine")] * 2)
    archive, feed = (
        f"{data.path}/{name}.parquet" for name in ("broadcasts", "live_broadcasts")
    )
    path_args = ["--archive", archive, "--feed", feed, "--home", out.path]
    cli.main(["app", *path_args, "--artist", "Mine", "--topic", "plays", "--once"])
    assert collect_sorted_rows(FileTable(out / "counts", COUNTS).read()) == [
        ("alpha", "one", "Mine", 2)
    ]


def test_options_select_service_backed_stores(spark):
    command = "app --archive a --feed f --home h --kafka k:9092 --cassandra space --elasticsearch e"
    app = cli.build_app(spark, cli.build_parser().parse_args(command.split()))
    assert (app.topic.servers, app.counts.keyspace, app.index.nodes) == (
        "k:9092",
        "space",
        "e",
    )
    assert app.offsets.constants == {"topic": "test"}


def test_connector_options_are_passed_through_unchanged(spark):
    command = (
        "app --archive a --feed f --home h --kafka k --cassandra c --elasticsearch e "
        "--kafka-option startingOffsets=latest --kafka-option a=b=c --cassandra-option ttl=9 "
        "--elasticsearch-option es.nodes.wan.only=true"
    )
    app = cli.build_app(spark, cli.build_parser().parse_args(command.split()))
    assert app.topic.options == {"startingOffsets": "latest", "a": "b=c"}
    assert app.counts.options == app.offsets.options == {"ttl": "9"}
    assert app.index.options == {"es.nodes.wan.only": "true"}


def test_consumer_applies_options_and_checkpoint_overrides_starting_offsets(
    spark, data, out
):
    def consume(starting_offsets: str) -> list[tuple]:
        parameters = [
            f"out_dir={out.path}",
            "topics=a,b",
            'sink_options={"compression":"gzip"}',
        ]
        cli.main(
            [
                "run",
                "consume_topics_from_position",
                data.path,
                *parameters,
                f"start={starting_offsets}",
            ]
        )
        return collect_sorted_rows(
            spark.read.parquet((out / "decoded").path), "topic", "msg_offset"
        )

    data.land(
        "topic_messages",
        [message(n, payload(n), topic=t) for t in "abc" for n in (1, 5)],
    )
    assert consume('{"a":{"0":3},"b":{"0":-1}}') == [("a", 5)]
    data.land("topic_messages", [message(6, payload(6), topic="b")])
    assert consume("earliest") == [("a", 5), ("b", 6)]
    assert all(
        file.name.endswith(".gz.parquet") for file in (out / "decoded").children()
    )


def test_inspect_reports_app_state_without_modifying_it(data, out, capsys):
    archive, feed = (
        f"{data.path}/{name}.parquet" for name in ("broadcasts", "live_broadcasts")
    )
    path_args = ["--archive", archive, "--feed", feed, "--home", out.path]
    data.land("broadcasts", [event(), event(), event(title="two"), event(title=None)])
    cli.main(["app", *path_args, "--once", "--board"])
    assert "show_board, batch 0" in capsys.readouterr().out

    data.land("broadcasts", [event(title="three")])
    cli.main(["compact", archive])
    files_before = set(Path(out.path).rglob("*"))
    cli.main(["inspect", *path_args])
    output = capsys.readouterr().out.replace(" ", "")
    for row in (
        "counts|false|2",
        "offsets|false|1",
        "current|2",
        "pending|1",
        "unstorable|1",
    ):
        assert f"|{row}|" in output
    assert set(Path(out.path).rglob("*")) == files_before
