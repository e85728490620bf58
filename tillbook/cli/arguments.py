"""Argument definitions for the CLI subcommands."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from tillbook.cli import commands
from tillbook.days import (
    DayRange,
    incremental_days,
    parse_day,
    parse_range,
    replay_days,
)
from tillbook.functions.changes import ALL_ATTRIBUTES
from tillbook.registry import LOAD_JOBS, QUERIES, STREAM_JOBS, query_options
from tillbook.sources.streams import BATCH_BYTES

_PATH_HELP = {
    "data_dir": "folder with one <table>.parquet per input table",
    "bronze": "root of the <feed>/year=/month=/day= folders",
    "feeds": "a data folder, or the root of the day folders",
    "output": "folder of the job's tables",
}
_TYPE_PARSERS = {int: int, date: parse_day, DayRange: parse_range}


def parse_args(argv: Sequence[str] | None) -> Namespace:
    """Parse and validate the arguments, setting `action` to the subcommand's handler."""
    parser = ArgumentParser(
        "tillbook", description="Purchase history and GMV on Spark."
    )
    subcommands = _Choices(parser, "command")
    _add_ingestion_commands(subcommands)
    _add_replay_commands(subcommands)
    _add_incremental_commands(subcommands)
    _add_history_commands(subcommands)
    _add_maintenance_commands(subcommands)
    _add_stream_command(subcommands)
    _add_reading_commands(subcommands)
    _add_query_command(subcommands)

    args = parser.parse_args(argv)
    args.action = getattr(commands, args.command)
    if "days_rule" in args:
        try:
            args.days = args.days_rule(args.start, args.end)
        except ValueError as error:
            parser.error(str(error))
    return args


class _Choices:
    """Builds subcommands from function names and docstrings."""

    def __init__(self, parser: ArgumentParser, dest: str) -> None:
        self._subparsers = parser.add_subparsers(dest=dest, required=True, metavar=dest)

    def add(
        self, handler: Callable, *path_args: str, has_result: bool = False
    ) -> ArgumentParser:
        """Add a subcommand with the given path arguments, plus output options if `has_result`."""
        description = inspect.getdoc(handler)
        subparser = self._subparsers.add_parser(
            handler.__name__, help=description.splitlines()[0], description=description
        )
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_PATH_HELP[path_arg])
        if has_result:
            subparser.add_argument(
                "--save", metavar="FOLDER", help="write the result as Parquet"
            )
            subparser.add_argument(
                "--rows", type=int, default=20, help="rows to show otherwise"
            )
        return subparser


def _add_ingestion_commands(subcommands: _Choices) -> None:
    subcommands.add(commands.land, "data_dir", "bronze")
    subcommands.add(commands.screen, "feeds", "output", has_result=True)
    subcommands.add(commands.compact, "feeds", "output")


def _add_replay_commands(subcommands: _Choices) -> None:
    replay = subcommands.add(commands.replay, "feeds", "output")
    replay.set_defaults(days_rule=replay_days)
    replay.add_argument("start", nargs="?", help="yyyy-MM-dd; yesterday by default")
    replay.add_argument("end", nargs="?", help="yyyy-MM-dd; the start by default")
    replay.add_argument(
        "--facts", action="store_true", help="load the fact table as well"
    )
    replay.add_argument(
        "--skip-history",
        action="store_true",
        help="leave the history alone, as past days should",
    )
    replay.add_argument(
        "--count-later-days",
        action="store_true",
        help="let closings count later snapshots too",
    )
    replay.add_argument(
        "--as-landed",
        action="store_true",
        help="let each day see only what had landed by then",
    )
    _add_publish_option(replay)


def _add_incremental_commands(subcommands: _Choices) -> None:
    incremental = subcommands.add(commands.incremental, "bronze", "output")
    for subparser in (
        incremental,
        subcommands.add(commands.check, "output", has_result=True),
    ):
        subparser.set_defaults(days_rule=incremental_days)
        for flag in ("--start", "--end"):
            subparser.add_argument(flag, help="yyyy-MM-dd; yesterday by default")
    incremental.add_argument(
        "--catch-up",
        action="store_true",
        help="also load the days missed since the last closing",
    )
    incremental.add_argument(
        "--dated-by-arrival",
        action="store_true",
        default=None,
        help="date versions by their landing day; the history remembers this",
    )
    _add_publish_option(incremental)
    rollback = subcommands.add(commands.rollback, "output")
    rollback.add_argument("day", type=parse_day, help="the last day to keep")


def _add_publish_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--publish", metavar="DATABASE", help="define the tables in the catalog"
    )


def _add_history_commands(subcommands: _Choices) -> None:
    rebuild = subcommands.add(commands.rebuild, "feeds", "output")
    extend = subcommands.add(commands.extend, "feeds", "output")
    extend.add_argument("since", type=parse_day, help="the first day to add")
    repair = subcommands.add(commands.repair, "feeds", "output", has_result=True)
    repair.add_argument(
        "landed_after", type=parse_day, help="the last landing day already seen"
    )
    for subparser in (rebuild, extend, repair):
        subparser.add_argument(
            "--through", type=parse_day, help="the history's last day, if any"
        )
        subparser.add_argument(
            "--also-track",
            nargs="+",
            default=[],
            choices=ALL_ATTRIBUTES,
            metavar="ATTRIBUTE",
            help="what opens a version besides product, subsidiary, quantity and price",
        )


def _add_maintenance_commands(subcommands: _Choices) -> None:
    subcommands.add(commands.consolidate, "data_dir", "output")
    for handler in (commands.requests, commands.erase):
        _add_job_option(subcommands.add(handler, "data_dir", "output"))
    _add_job_option(
        subcommands.add(commands.audit, "output", has_result=True), "gap-free"
    )


def _add_job_option(parser: ArgumentParser, *extra_jobs: str) -> None:
    jobs = [*LOAD_JOBS, *extra_jobs]
    parser.add_argument("--job", choices=jobs, default="replay", help="whose tables")


def _add_stream_command(subcommands: _Choices) -> None:
    stream = subcommands.add(commands.stream, "bronze", "output", has_result=True)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--every", help="an interval such as '5 minutes'; else catch up and stop"
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="the most a batch reads of one feed",
    )


def _add_reading_commands(subcommands: _Choices) -> None:
    report = subcommands.add(commands.report, "output")
    report.add_argument("--rows", type=int, default=20, help="how many rows to show")

    sql = subcommands.add(commands.sql, has_result=True)
    sql.add_argument("statement")
    sql.add_argument("--data-dir", help=_PATH_HELP["data_dir"])
    sql.add_argument("--output", help=_PATH_HELP["output"])
    for subparser in (report, sql):
        _add_job_option(subparser)


def _add_query_command(subcommands: _Choices) -> None:
    """Add a nested subcommand for each query, with one option per query parameter."""
    query_subcommands = _Choices(subcommands.add(commands.query), "name")
    for name, query_func in QUERIES.items():
        subparser = query_subcommands.add(query_func, "data_dir", has_result=True)
        for option, default in query_options(name).items():
            _add_option(subparser, option, default)


def _add_option(parser: ArgumentParser, name: str, default: Any) -> None:
    is_multi_value = isinstance(default, tuple)
    values = default if is_multi_value else [default]
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=_TYPE_PARSERS[type(values[0])],
        nargs="+" if is_multi_value else None,
        default=default,
        help=f"default: {' '.join(map(str, values))}",
    )
