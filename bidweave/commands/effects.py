"""Commands that maintain the tables derived from the effect table."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bidweave.plans.profiles import apply_days, profile_table
from bidweave.plans.rollup import DEFAULT_PARTITION_COLUMN, rollup_backfill
from bidweave.plans.rollup_catalog import overwrite_rollup_partitions
from bidweave.plans.rollup_upsert import incremental_rollup_table, upsert_rollup
from bidweave.sources.tables import EFFECT_SCHEMA


def add_commands(add_command: Callable[..., ArgumentParser]) -> None:
    """Register the rollup and profile subcommands and their arguments."""
    rollup = add_command("rollup", _rollup)
    merge = add_command("rollup-merge", _run_rollup_merge)
    table = add_command("rollup-table", _run_rollup_table)
    profiles = add_command("profiles", _update_profiles)
    for parser in (rollup, merge, profiles):
        source_group = parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--table", help="the effect table's name in the catalog"
        )
        source_group.add_argument("--parquet", help="the effect table's folder")
        parser.add_argument("--output", required=True, metavar="ROOT")
    rollup.add_argument("--start", help="yyyyMMdd (three days ago)")
    rollup.add_argument("--end", help="yyyyMMdd, excluded (two days ago)")
    rollup.add_argument(
        "--partition-column",
        default=DEFAULT_PARTITION_COLUMN,
        help="splits each day (%(default)s)",
    )
    rollup.add_argument(
        "--progress",
        metavar="FOLDER",
        help="a restart with the same folder keeps finished days",
    )
    merge.add_argument(
        "delivery", help="a name for these rows; the same name is never merged twice"
    )
    table.add_argument("source")
    table.add_argument("target")
    table.add_argument(
        "--location", help="where a new target keeps its files (the warehouse)"
    )
    profiles.add_argument("days", nargs="+", help="yyyyMMdd each")


def _rollup(spark: SparkSession, args: Namespace) -> None:
    """Roll up the effect table over a date range and overwrite the daily ORC partitions."""
    effects_df = _read_effects(spark, args)
    days = rollup_backfill(
        effects_df,
        args.output,
        args.start,
        args.end,
        args.partition_column,
        args.progress,
    )
    print(json.dumps({"written_days": days}))


def _run_rollup_merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of effect rows, including late-arriving ones, into a stored rollup."""
    upsert_rollup(
        incremental_rollup_table(spark, args.output),
        _read_effects(spark, args),
        args.delivery,
    )


def _run_rollup_table(spark: SparkSession, args: Namespace) -> None:
    """Roll up a source catalog table into a target table partitioned by day."""
    overwrite_rollup_partitions(spark, args.source, args.target, args.location)


def _update_profiles(spark: SparkSession, args: Namespace) -> None:
    """Merge each user's tag keys for the given days into the profile table."""
    days = apply_days(
        profile_table(spark, args.output), _read_effects(spark, args), args.days
    )
    print(json.dumps({"added_days": days}))


def _read_effects(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        spark.table(args.table)
        if args.table
        else spark.read.schema(EFFECT_SCHEMA).parquet(args.parquet)
    )
