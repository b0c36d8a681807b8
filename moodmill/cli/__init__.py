"""Command-line interface. Prints results as JSON and exits with a non-zero status on failure."""

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence
from textwrap import indent

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from moodmill.cli.arguments import ARGUMENTS
from moodmill.cli.commands import COMMANDS
from moodmill.plans.catalog import all_queries
from moodmill.session import build_session


def describe_queries() -> str:
    """Return help text listing each built-in query with its docstring."""
    entries = (
        f"{name}\n{indent(inspect.getdoc(query), '    ')}"
        for name, query in all_queries().items()
    )
    return "\n\n".join(entries)


def build_parser() -> ArgumentParser:
    """Build the argument parser, with a subparser for each registered command."""
    parser = ArgumentParser(
        prog="moodmill", description="Sentiment classification and analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, arguments) in COMMANDS.items():
        help_kwargs = {"help": handler.__doc__, "description": handler.__doc__}
        subparser = subparsers.add_parser(
            name, formatter_class=RawDescriptionHelpFormatter, **help_kwargs
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    subparsers.choices["query"].epilog = describe_queries()
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in the active Spark session, or in a new one, and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("moodmill").setLevel(logging.INFO)
    try:
        result = args.handler(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except (ValueError, OSError, RuntimeError, PySparkException) as error:
        print(f"moodmill {args.command}: {error}", file=sys.stderr)
        return 1
    if result is not None:
        print(json.dumps(result, ensure_ascii=False, default=str))
    return 0
