"""Command-line interface for scheduled jobs. Exits with status 1 if a command or any hour it processes fails."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from bidweave.commands import effects, logs, streams
from bidweave.plans.match import ShortLinesError
from bidweave.queries.catalog import named_queries
from bidweave.session import build_session
from bidweave.sources.workspace import scratch_tables


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, drop its scratch tables, and return its exit status."""
    args = _build_parser().parse_args(argv)
    try:
        spark = build_session(f"bidweave {args.command}")
        with scratch_tables(spark):
            args.run(spark, args)
    except (ValueError, ShortLinesError) as error:
        print(f"bidweave {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("bidweave", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    for module in (logs, effects, streams):
        module.add_commands(add_command)
    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="a new folder for the result (show its first rows)"
    )
    return parser


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a directory of Parquet tables."""
    result_df = named_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
