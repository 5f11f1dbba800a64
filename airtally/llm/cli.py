"""CLI for running the corpus jobs."""

import argparse
import inspect
from collections.abc import Sequence

from airtally.cli import parse_parameters
from airtally.llm import jobs
from airtally.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.url_verdicts,
        jobs.exact_duplicates,
        jobs.frequent_lines,
        jobs.bpe_round_trip,
        jobs.near_duplicates,
        jobs.secret_spans,
        jobs.nearest_embeddings,
        jobs.toxicity_scores,
        jobs.packed_sequences,
        jobs.repeated_passages,
    )
}


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m airtally.llm",
        epilog="\n".join(
            f"{name}\n    {inspect.getdoc(job)}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("data_dir", help="folder with one <table>.parquet per table")
    parser.add_argument(
        "parameters", nargs="*", metavar="NAME=VALUE", help="such as threshold=0.9"
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave out under spark-submit"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    options = parser.parse_args(arguments)

    job = JOBS[options.job]
    parameters = parse_parameters(job, options.parameters)
    result = job(build_session(options.master), options.data_dir, **parameters)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=60)
