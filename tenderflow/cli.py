"""Command-line interface: `python -m tenderflow COMMAND ...`.

Arguments are derived from each command's signature: required parameters are positional, and those
with defaults are options. Fields of a config dataclass, such as the search filters, are options too.
"""

import argparse
import dataclasses
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from tenderflow.commands import COMMANDS
from tenderflow.errors import InputError
from tenderflow.plans.catalog import named_queries
from tenderflow.session import build_session
from tenderflow.sources import scratch

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}
_CELL_WIDTH = 110


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        p for p in inspect.signature(function).parameters.values() if p.name != "spark"
    ]


def _add_arguments(parser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in _get_cli_parameters(function):
        annotation = parameter.annotation
        if dataclasses.is_dataclass(annotation):
            _add_arguments(parser, annotation)
            continue
        value_type, *_ = typing.get_args(annotation) or [annotation]
        converter = _PARSERS.get(value_type, value_type)
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=converter)
        else:
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=converter,
                default=parameter.default,
                nargs="+" if typing.get_origin(annotation) is Sequence else None,
                help="default: %(default)s" if parameter.default else None,
            )


def _build_kwargs(function: Callable, args: argparse.Namespace) -> dict:
    return {
        p.name: (
            p.annotation(**_build_kwargs(p.annotation, args))
            if dataclasses.is_dataclass(p.annotation)
            else getattr(args, p.name)
        )
        for p in _get_cli_parameters(function)
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        "tenderflow", description="Public-procurement analytics."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument(
        "--rows", type=int, default=100, help="rows to print of each result"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_docstring_summary(function), description=function.__doc__
        )
        _add_arguments(subparser, function)
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def _print_result(result: object, rows: int) -> None:
    """Print the first rows of a DataFrame or of each report section. Ignore other result types."""
    if isinstance(result, DataFrame):
        result.show(rows, _CELL_WIDTH)
    elif isinstance(result, Mapping):
        for number, section in enumerate(result.values(), start=1):
            print(f"{number}. {section.title}")
            section.in_order().show(rows, _CELL_WIDTH)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, or 2 after printing an input error."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in named_queries().items():
            print(f"{name}: {_docstring_summary(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tenderflow").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(entry.partition("=")[::2] for entry in args.conf)
    )
    command = COMMANDS[args.command]
    try:
        _print_result(command(spark, **_build_kwargs(command, args)), args.rows)
    except InputError as error:
        print(f"tenderflow: {error}", file=sys.stderr)
        return 2
    finally:
        scratch.clear()
    return 0
