"""Command-line interface to list jobs, run a job, or run a stream."""

import argparse
import ast
import inspect
import logging
from collections.abc import Sequence

from staylake.catalog import JOB_PACKAGES, jobs
from staylake.session import build_session
from staylake.streaming.watch import STREAMS, watch


def main(
    argv: Sequence[str] | None = None, packages: tuple[str, ...] = JOB_PACKAGES
) -> None:
    """Run the CLI with the jobs in ``packages``. ``argv`` defaults to the process arguments."""
    options = _build_parser(packages).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("staylake").setLevel(logging.INFO)
    options.command(options)


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in options.jobs.items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = options.jobs[options.job]
    parameters = dict(options.parameters)
    if options.output_dir:
        parameters["output_dir"] = options.output_dir
    accepted = list(inspect.signature(job).parameters)[2:]
    if unknown := [name for name in parameters if name not in accepted]:
        raise SystemExit(
            f"{options.job} has no parameter {unknown[0]}; it takes {accepted}"
        )

    spark = build_session(f"staylake {options.job}")
    result = job(spark, options.data_dir, **parameters)
    if options.save:
        result.write.parquet(options.save, "error")
        result = spark.read.parquet(options.save)
    result.show(options.show, truncate=60)


def _watch_inbox(options: argparse.Namespace) -> None:
    spark = build_session(f"staylake {options.stream}")
    watch(
        spark,
        options.stream,
        options.inbox,
        options.lake,
        options.every,
        options.batch_files,
    )


def _build_parser(packages: tuple[str, ...]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="staylake", description=__doc__)
    parser.set_defaults(jobs=jobs(packages))
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run = commands.add_parser("run", help="run one job")
    run.set_defaults(command=_run_job)
    run.add_argument("job", choices=jobs(packages), metavar="JOB")
    run.add_argument("data_dir", help="folder with the raw tables or a built lake")
    run.add_argument(
        "parameters", nargs="*", type=_parse_parameter, metavar="NAME=VALUE"
    )
    run.add_argument(
        "--output-dir", help="folder for the tables that the job maintains"
    )
    run.add_argument(
        "--save", metavar="PATH", help="write the result to this new Parquet folder"
    )
    run.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )

    stream = commands.add_parser(
        "watch", help="feed the files that arrive in a folder to a stream"
    )
    stream.set_defaults(command=_watch_inbox)
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument("inbox", help="folder in which raw Parquet files arrive")
    stream.add_argument("lake", help="folder for the stream's tables and its progress")
    stream.add_argument(
        "--every", metavar="INTERVAL", help='keep running, such as "5 minutes"'
    )
    stream.add_argument(
        "--batch-files", type=int, metavar="FILES", help="most files per batch"
    )
    return parser


def _parse_parameter(text: str) -> tuple[str, object]:
    """Split NAME=VALUE and parse the value as a Python literal, falling back to a string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value
