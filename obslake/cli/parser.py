"""Argument parser for the CLI's subcommands and options."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from obslake.cli import commands
from obslake.jobs.housekeeping import RETENTION_DAYS
from obslake.plans.dashboard import DEFAULT_POINTS, DEFAULT_READINGS
from obslake.plans.quality import MAX_ERROR_RATE
from obslake.queries.catalog import all_queries
from obslake.sources.lake import Lake
from obslake.sources.warehouse import RETAINED_RELEASES
from obslake.streaming.job import DEFAULT_INTERVAL_SECONDS

# Cities to poll when none are specified.
DEFAULT_CITIES = (
    "Warsaw,Krakow,Lodz,Wroclaw,Poznan,Gdansk,Szczecin,Bydgoszcz,Lublin,Katowice"
)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="obslake", description="A Spark data lake for polled weather observations."
    )
    parser.add_argument(
        "--lake",
        required=True,
        help="root folder of the lake, on any file system that Spark reaches",
    )
    parser.add_argument(
        "--database",
        default="obslake",
        help="catalog database of the warehouse's tables and view",
    )
    parser.add_argument(
        "--kept-releases",
        type=int,
        default=RETAINED_RELEASES,
        help="warehouse releases kept for readers",
    )
    parser.add_argument(
        "--output",
        help="new folder to which the executors write the answer, instead of printing it",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable[[Lake, Namespace], DataFrame | None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    _add_stage_commands(add_command)
    _add_maintenance_commands(add_command)
    _add_query_commands(add_command)
    return parser


def _add_stage_commands(add_command: Callable[..., ArgumentParser]) -> None:
    extract = add_command("extract", commands.extract)
    transform = add_command("transform", commands.transform)
    add_command("load", commands.load).add_argument(
        "--clean", help="folder of Parquet files to load instead"
    )
    run = add_command("run", commands.run)
    catch_up = add_command("catch-up", commands.catch_up)
    refresh = add_command("refresh", commands.refresh)
    for subparser in (extract, run, catch_up):
        _add_polling_options(subparser)
    for subparser in (transform, run):
        _add_rule_options(subparser, "standard", required=False)
    for subparser in (transform, run, refresh):
        subparser.add_argument(
            "--max-error-rate",
            type=float,
            default=MAX_ERROR_RATE,
            help="largest share that passes",
        )
    _add_trigger_options(refresh)

    stream = add_command("stream", commands.stream)
    stream.add_argument("job", choices=commands.STREAM_JOBS)
    stream.add_argument(
        "observations",
        nargs="?",
        help="folder of arriving Parquet files; by default the raw store",
    )
    stream.add_argument(
        "--searches", help="folder in which Parquet files of searches arrive"
    )
    _add_trigger_options(stream)


def _add_maintenance_commands(add_command: Callable[..., ArgumentParser]) -> None:
    merge = add_command("merge", commands.merge)
    merge.add_argument("batch")
    mode = merge.add_mutually_exclusive_group()
    mode.add_argument(
        "--revise",
        action="store_true",
        help="let later valid versions replace stored readings",
    )
    mode.add_argument(
        "--summarise",
        action="store_true",
        help="also update the stored metrics and city dimension",
    )
    add_command("export", commands.export).add_argument(
        "--history", action="store_true", help="also export every reading"
    )
    add_command("pack", commands.pack).add_argument("folder")
    add_command("compact-quarantine", commands.compact_quarantine)
    _add_rule_options(
        add_command("release", commands.release), "relaxed", required=True
    )
    add_command("retain", commands.retain).add_argument(
        "--days", type=int, default=RETENTION_DAYS, help="days to keep in full"
    )


def _add_query_commands(add_command: Callable[..., ArgumentParser]) -> None:
    add_command("metrics", commands.metrics)
    readings = add_command("readings", commands.readings)
    readings.add_argument("--limit", type=int, default=DEFAULT_READINGS)
    readings.add_argument("--city-id", type=int)

    timeseries = add_command("timeseries", commands.timeseries)
    timeseries.add_argument(
        "--limit", type=int, default=DEFAULT_POINTS, help="points across all cities"
    )
    timeseries.add_argument(
        "--newest",
        action="store_true",
        help="chart the newest readings instead of the oldest",
    )
    timeseries.add_argument(
        "--aligned", action="store_true", help="one row per city and time of the axis"
    )

    add_command("search", commands.live_search).add_argument("city", nargs="+")
    add_command("history", commands.history).add_argument("city")
    add_command("status", commands.status)
    add_command("profile", commands.profile)
    add_command("files", commands.files).add_argument("folder", nargs="?")
    add_command("check", commands.check)
    add_command("report", commands.report).add_argument(
        "name", choices=["extraction", "load", "source_sample"]
    )
    add_command("show", commands.show).add_argument("job", choices=commands.STREAM_JOBS)

    query = add_command("query", commands.query)
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument("data", help="folder with the tables, each as <name>.parquet")


def _add_polling_options(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group()
    source.add_argument(
        "--cities", default=DEFAULT_CITIES, help="comma-separated names to poll"
    )
    source.add_argument(
        "--locations", help="Parquet table of location_id and location_name to poll"
    )
    source.add_argument(
        "--recorded",
        help="data folder with recorded runs and answers, in place of polling",
    )
    parser.add_argument(
        "--started-at",
        type=_parse_timestamp,
        help="start of the run; give it again to resume that run",
    )
    parser.add_argument(
        "--tasks",
        type=int,
        help="tasks that poll at once; by default up to one per core",
    )
    parser.add_argument(
        "--requests-per-second", type=float, help="average rate of all tasks together"
    )


def _add_rule_options(
    parser: ArgumentParser, default_rule_set: str, *, required: bool
) -> None:
    parser.add_argument(
        "--rules", required=required, help="Parquet table of quality rules"
    )
    parser.add_argument("--rule-set", default=default_rule_set)


def _add_trigger_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--interval",
        type=int,
        default=DEFAULT_INTERVAL_SECONDS,
        help="seconds between batches",
    )
    parser.add_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
