"""Run any report, job or stream: ``python -m shelftide COMMAND SOURCE [options]``.

Each command is named after its function, and the function's optional parameters become its CLI options.
"""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from shelftide import streaming
from shelftide.plans import (
    alerts,
    analysis,
    catalog,
    crawl,
    learning,
    maintenance,
    notifications,
)
from shelftide.session import build_session
from shelftide.sources.scratch import short_lived_scratch

Commands = Mapping[str, Callable[..., DataFrame]]

COMMANDS: Commands = {
    name: getattr(package, name)
    for package in (
        crawl,
        catalog,
        analysis,
        alerts,
        notifications,
        maintenance,
        learning,
        streaming,
    )
    for name in package.__all__
}

_ARG_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}


def main(
    argv: Sequence[str] | None = None,
    commands: Commands = COMMANDS,
    program: str = "shelftide",
) -> None:
    """Run a command, write its result to ``--output`` or show the first rows, and clean up scratch files."""
    args = vars(_build_parser(commands, program).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("shelftide").setLevel(logging.INFO)

    command = commands[args["command"]]
    options = {
        param.name: _get_option_value(param, args)
        for param in _get_optional_params(command)
    }
    spark = build_session(f"{program} {args['command']}")
    with short_lived_scratch(spark):
        result_df = command(spark, args["source"], **options)
        if args["where"]:
            result_df = result_df.where(args["where"])
        if args["output"]:
            result_df.write.parquet(args["output"])
        else:
            result_df.show(truncate=40)


def _build_parser(commands: Commands, program: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run one command on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, func in commands.items():
        description = inspect.getdoc(func)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("source", help="the folder that holds the tables")
        subparser.add_argument(
            "--where", help="a SQL condition that picks rows of the result"
        )
        subparser.add_argument(
            "--output", help="a new folder to write the result to, as Parquet"
        )
        for param in _get_optional_params(func):
            _add_option(subparser, param)
    return parser


def _get_optional_params(func: Callable[..., Any]) -> list[inspect.Parameter]:
    params = inspect.signature(func).parameters.values()
    return [param for param in params if param.default is not param.empty]


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    param_type = param.annotation
    if dataclasses.is_dataclass(param_type):
        for field in _get_optional_params(param_type):
            _add_option(parser, field)
        return
    is_list = get_origin(param_type) is Sequence
    if is_list or isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    parser.add_argument(
        "--" + param.name.replace("_", "-"),
        type=_ARG_PARSERS.get(param_type, param_type),
        nargs="+" if is_list else None,
        default=param.default,
        help="default: %(default)s",
    )


def _get_option_value(param: inspect.Parameter, args: dict[str, Any]) -> Any:
    if dataclasses.is_dataclass(param.annotation):
        return param.annotation(
            **{
                field.name: args[field.name]
                for field in _get_optional_params(param.annotation)
            }
        )
    return args[param.name]
