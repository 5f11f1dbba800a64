"""CLI for listing and running built-in jobs and for operating the streaming application."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import SparkSession

from airtally.folders import FILES_PER_BATCH, Folder
from airtally.maintenance.event_compaction import ROWS_PER_FILE, compact_events
from airtally.plans import catalog, defaults
from airtally.reports.inspection import inspect_app
from airtally.session import build_session, changed_settings
from airtally.sources.events import SCRAPER_COLUMNS, EventFiles
from airtally.sources.tables import SCRAPER_COLUMNS_SETTING
from airtally.stores.indexes import ElasticsearchIndex
from airtally.stores.tables import COUNTS, OFFSETS, CassandraTable
from airtally.stores.topics import KafkaTopic
from airtally.streaming.app import AirplayApp
from airtally.streaming.sinks import PREVIEW_ROWS


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    options.command(options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="airtally", description="Radio airplay analytics."
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    commands.add_parser("list", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )

    run = commands.add_parser("run", help="run one job over a data folder")
    run.set_defaults(command=_run_job)
    run.add_argument("job", choices=catalog.jobs(), metavar="JOB")
    run.add_argument("data_dir", help="folder with one <table>.parquet per table")
    run.add_argument(
        "parameters", nargs="*", metavar="NAME=VALUE", help="such as artist=..."
    )
    run.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    run.add_argument(
        "--scraper-columns", action="store_true", help="files have humanDate etc."
    )

    app = commands.add_parser(
        "app", help="run the five streams of the counting application"
    )
    app.set_defaults(command=_run_app)
    _add_storage_arguments(app)
    app.add_argument(
        "--once", action="store_true", help="process what is there, then stop"
    )
    app.add_argument(
        "--board", action="store_true", help="show all counts after every batch"
    )

    check = commands.add_parser(
        "inspect", help="report on the application's files and stores"
    )
    check.set_defaults(command=_inspect_app, board=False)
    _add_storage_arguments(check)

    compact = commands.add_parser(
        "compact", help="rewrite an event folder's small files"
    )
    compact.set_defaults(command=_compact_events)
    compact.add_argument("folder")
    compact.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)
    compact.add_argument(
        "--scraper-columns", action="store_true", help="files have humanDate etc."
    )
    return parser


def _add_storage_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--archive", required=True, help="folder of the event files to count"
    )
    command.add_argument(
        "--feed", required=True, help="folder of the event files to index"
    )
    command.add_argument(
        "--home", required=True, help="folder for checkpoints and file stores"
    )
    command.add_argument("--artist", default=defaults.ARTIST)
    command.add_argument("--topic", default=defaults.TOPIC)
    command.add_argument(
        "--partitions", type=int, default=1, help="partitions of the topic"
    )
    command.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    command.add_argument(
        "--scraper-columns", action="store_true", help="files have humanDate etc."
    )
    command.add_argument("--kafka", metavar="SERVERS", help="keep the topic on Kafka")
    command.add_argument(
        "--cassandra", metavar="KEYSPACE", help="keep the tables on Cassandra"
    )
    command.add_argument("--counts-table", default="play_counts")
    command.add_argument("--offsets-table", default="consumed_offsets")
    command.add_argument(
        "--elasticsearch", metavar="NODES", help="keep the index on Elasticsearch"
    )
    command.add_argument("--index", default="broadcasts")
    for service in ("kafka", "cassandra", "elasticsearch"):
        command.add_argument(
            f"--{service}-option",
            type=_connector_option,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="handed to the connector as it is; may be repeated",
        )


def _connector_option(assignment: str) -> tuple[str, str]:
    name, separator, value = assignment.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{assignment!r} is not NAME=VALUE")
    return name, value


def build_app(spark: SparkSession, options: argparse.Namespace) -> AirplayApp:
    """Build the application. Each store is file-backed unless `options` sets a service for it."""
    archive, feed = (
        EventFiles(
            Folder(spark, path), options.files_per_batch, _get_column_mapping(options)
        )
        for path in (options.archive, options.feed)
    )
    home = Folder(spark, options.home)
    topic = options.topic
    partitions = options.partitions
    app = AirplayApp.on_files(archive, feed, options.artist, topic, home, partitions)
    if options.kafka:
        connector_opts = dict(options.kafka_option)
        app = replace(
            app,
            topic=KafkaTopic(spark, options.kafka, topic, partitions, connector_opts),
        )
    if options.cassandra:
        connector_opts = dict(options.cassandra_option)
        make_table = partial(
            CassandraTable, spark, options.cassandra, options=connector_opts
        )
        offset_columns = {"partition_id": "partition", "last_offset": "offset"}
        app = replace(
            app,
            counts=make_table(options.counts_table, COUNTS, {"play_count": "count"}),
            offsets=make_table(
                options.offsets_table, OFFSETS, offset_columns, {"topic": topic}
            ),
        )
    if options.elasticsearch:
        nodes = options.elasticsearch
        connector_opts = dict(options.elasticsearch_option)
        app = replace(
            app, index=ElasticsearchIndex(spark, nodes, options.index, connector_opts)
        )
    return replace(app, with_board=options.board)


def parse_parameters(job: Callable, assignments: Sequence[str]) -> dict[str, object]:
    """Parse NAME=VALUE strings, converting each value to the type of the job's default."""
    param_defaults = _get_default_parameters(job)
    values = {}
    for assignment in assignments:
        name, separator, text = assignment.partition("=")
        if not separator or name not in param_defaults:
            raise SystemExit(
                f"{job.__name__} takes NAME=VALUE with a name from {list(param_defaults)}"
            )
        try:
            values[name] = _parse_as_default_type(param_defaults[name], text)
        except ValueError as error:
            raise SystemExit(f"bad value for {name}: {error}") from error
    return values


def _get_default_parameters(job: Callable) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        p.name: p.default
        for p in parameters
        if p.default is not inspect.Parameter.empty
    }


def _parse_as_default_type(default: object, text: str) -> object:
    if isinstance(default, datetime):
        timestamp = datetime.fromisoformat(text)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    if isinstance(default, bool):
        return bool(json.loads(text.lower()))
    if isinstance(default, Mapping):
        return json.loads(text)
    if isinstance(default, tuple):
        return tuple(text.split(","))
    return text if default is None else type(default)(text)


def _list_jobs(_: argparse.Namespace) -> None:
    entries = (
        f"{name}({', '.join(_get_default_parameters(job))})\n    {inspect.getdoc(job).splitlines()[0]}\n"
        for name, job in catalog.jobs().items()
    )
    print("".join(entries), end="")


def _run_job(options: argparse.Namespace) -> None:
    job = catalog.jobs()[options.job]
    parameters = parse_parameters(job, options.parameters)
    spark = build_session(options.master)
    settings = {SCRAPER_COLUMNS_SETTING: "true"} if options.scraper_columns else {}
    with changed_settings(spark, settings):
        result = job(spark, options.data_dir, **parameters)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(PREVIEW_ROWS, truncate=60)


def _run_app(options: argparse.Namespace) -> None:
    app = build_app(build_session(options.master), options)
    if options.once:
        app.run_once()
    else:
        app.run_until_stopped()


def _inspect_app(options: argparse.Namespace) -> None:
    findings_df = inspect_app(build_app(build_session(options.master), options))
    print("Keys by finding")
    findings_df.groupBy("finding").count().orderBy("finding").show()


def _compact_events(options: argparse.Namespace) -> None:
    folder = Folder(build_session(options.master), options.folder)
    store = EventFiles(folder, file_columns=_get_column_mapping(options))
    compact_events(store, options.rows_per_file).orderBy("air_date").show(PREVIEW_ROWS)


def _get_column_mapping(options: argparse.Namespace) -> Mapping[str, str]:
    return SCRAPER_COLUMNS if options.scraper_columns else {}
