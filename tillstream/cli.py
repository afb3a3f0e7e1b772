"""Command-line interface with one subcommand per incremental job and ``query`` for ad hoc queries.

Each job's options are generated from its keyword parameters, so the two always stay in sync.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import re
import typing
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from tillstream import catalog
from tillstream.functions.time import DAY, HOUR, MINUTE, SECOND
from tillstream.session import build_session
from tillstream.sources.tables import write_table
from tillstream.streaming.output import Output
from tillstream.streaming.runner import Run

DURATION_UNITS = {"ms": SECOND / 1000, "s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse ``argv`` and run the command, creating a session unless ``spark`` is given."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    command = options.pop("function")
    if "run" in inspect.signature(command).parameters:
        run_option_names = [
            field.name for field in fields(Run) if field.name in options
        ]
        options["run"] = Run(**{name: options.pop(name) for name in run_option_names})
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)
    command(spark or build_session(f"tillstream {name}"), **options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tillstream",
        description="Event analytics for online shops on Apache Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for function in (*catalog.JOBS, query, show):
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            epilog=_format_query_list() if function is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(function=function)
        _add_function_arguments(subparser, function)
    return parser


def query(
    spark: SparkSession,
    name: str,
    folder: str,
    *,
    output: str | None = None,
    rows: int = 20,
) -> None:
    """Run a query on the tables in a data folder, and write or preview the result."""
    queries = catalog.queries()
    if name not in queries:
        raise SystemExit(
            f"There is no query named {name!r}; see 'tillstream query --help'."
        )
    query_fn = queries[name]
    if output is None:
        query_fn(spark, folder).show(rows, truncate=False)
    elif "output" in inspect.signature(query_fn).parameters:
        # These queries write their own output, for example partitioned by status.
        query_fn(spark, folder, output)
    else:
        write_table(query_fn(spark, folder), output)


def show(spark: SparkSession, output: str, table: str, *, rows: int = 20) -> None:
    """Preview the current rows of a table in a job's output folder."""
    Output(spark, output).read(table).show(rows, truncate=False)


def duration(text: str) -> timedelta:
    """Parse a duration such as ``500ms``, ``5s``, ``15m``, ``1h`` or ``7d``."""
    match = re.fullmatch(r"(\d+)(ms|s|m|h|d)", text)
    if match is None:
        raise argparse.ArgumentTypeError(
            f"expected a duration such as 5s or 15m, got {text!r}"
        )
    return int(match[1]) * DURATION_UNITS[match[2]]


def properties_file(path: str) -> dict[str, str]:
    """Parse ``name=value`` lines from a local file, which keeps secrets off the command line."""
    try:
        lines = map(str.strip, Path(path).read_text(encoding="utf-8").splitlines())
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return dict(
        map(str.strip, line.split("=", 1)) for line in lines if line and line[0] != "#"
    )


def _add_function_arguments(
    parser: argparse.ArgumentParser, function: Callable[..., Any]
) -> None:
    hints = typing.get_type_hints(function)
    for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
        # Unwrap ``T | None`` to ``T``, and use plain types as they are.
        param_type = (*typing.get_args(hints[name]), hints[name])[0]
        if parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(name)
        elif param_type is Run:
            _add_run_options(parser)
        else:
            arg_options = {
                bool: {"action": argparse.BooleanOptionalAction},
                timedelta: {"type": duration, "metavar": "DURATION"},
                Mapping[str, str]: {"type": properties_file, "metavar": "FILE"},
            }.get(param_type, {"type": param_type})
            flag = "--" + name.replace("_", "-")
            default = parameter.default
            parser.add_argument(
                flag, default=default, help=f"default: {default}", **arg_options
            )


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--follow",
        type=duration,
        metavar="DURATION",
        help="keep looking for input this often",
    )
    mode_group.add_argument(
        "--drain",
        action="store_true",
        help="the input is complete: close all windows and waits",
    )
    parser.add_argument(
        "--live", action="store_true", help="judge lateness in the backlog too"
    )
    parser.add_argument(
        "--input-format", choices=["parquet", "text"], default="parquet"
    )
    parser.add_argument("--strict", action="store_true", help="fail on malformed input")


def _format_query_list() -> str:
    entries = [
        f"  {name}\n      {inspect.getdoc(fn)}"
        for name, fn in catalog.queries().items()
    ]
    return "\n".join(["queries:", *entries])
