"""Command-line interface. Each function in ``commands`` is a subcommand, and its parameters are the options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cache
from typing import Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from smeltery import commands
from smeltery.catalog import get_docstring_summary
from smeltery.session import build_session
from smeltery.sources.table import Table

_OPTIONS_BY_TYPE = {
    DataFrame: {
        "metavar": "TABLE",
        "help": "a catalog table, or the path of Parquet files or of a job's table",
    },
    datetime: {
        "metavar": "TIME",
        "type": datetime.fromisoformat,
        "help": "ISO 8601; UTC unless it names a zone",
    },
    int: {"metavar": "N", "type": int},
    bool: {"action": "store_true"},
    list[str]: {"nargs": "+"},
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. On an error, such as a violated ``fail`` rule, the process exits with a non-zero status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("smeltery").setLevel(logging.INFO)
    options = vars(_build_parser().parse_args(arguments))
    command = options.pop("command")
    spark_conf = dict(options.pop("conf"))
    get_session = cache(
        lambda: build_session(f"smeltery {command.__name__}", spark_conf)
    )
    for name, type_hint in get_type_hints(command).items():
        if type_hint is SparkSession:
            options[name] = get_session()
        elif type_hint is DataFrame:
            options[name] = read_table(get_session(), options[name])
    command(**options)


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a catalog table or, if ``location`` contains a slash, the table or Parquet files at that path."""
    if "/" not in location:
        return spark.read.table(location)
    table = Table(spark, location)
    return (
        table.read()
        if table.exists() or table.obsolete_folders()
        else spark.read.parquet(location)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="smeltery", description="Spark jobs for bronze, silver and gold tables."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands.ALL_COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=get_docstring_summary(command),
            description=inspect.getdoc(command),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    type_hints = get_type_hints(command)
    for name, parameter in inspect.signature(command).parameters.items():
        hint = type_hints[name]
        if hint is SparkSession:
            continue
        type_kwargs = (
            {"choices": get_args(hint)}
            if get_origin(hint) is Literal
            else _OPTIONS_BY_TYPE.get(hint, {})
        )
        default_kwargs = (
            {"required": True}
            if parameter.default is parameter.empty
            else {"default": parameter.default}
        )
        parser.add_argument(
            "--" + name.replace("_", "-"), **type_kwargs, **default_kwargs
        )


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
