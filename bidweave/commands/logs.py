"""Commands that match, publish and compact the logs."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import SparkSession

from bidweave.operators.logs import VIDEO_SLOT_TYPE
from bidweave.operators.match import DEFAULT_LOOKBACK
from bidweave.periods import scheduled_hour
from bidweave.plans.ingest import load_logs
from bidweave.plans.late_files import rerun_late_hours
from bidweave.plans.logs import compact_bid_log
from bidweave.plans.match import (
    HourReport,
    MatchFolders,
    MatchOptions,
    ShortLinesError,
    match_backfill,
    match_hour,
)
from bidweave.plans.publish import (
    backfill_then_publish,
    match_then_publish,
    publish_hour,
)
from bidweave.plans.retry import RETRY_LOOKBACK, retry_unmatched
from bidweave.sources.hour_folders import LOG_SUFFIX, bid_folders
from bidweave.sources.topics import Topic

ROOT_ARGS = ("conversions", "bids", "matched", "unmatched", "quarantine")


def add_commands(add_command: Callable[..., ArgumentParser]) -> None:
    """Register the log-processing subcommands and their arguments."""
    match = add_command("match", _run_match)
    backfill = add_command("backfill", _run_backfill)
    rerun = add_command("rerun-late", _rerun_late_hours)
    retry = add_command("retry", _retry_unmatched)
    for parser in (match, backfill, rerun, retry):
        add_root_arguments(parser, *ROOT_ARGS)
        parser.add_argument(
            "--lookback",
            type=int,
            default=DEFAULT_LOOKBACK,
            help="hours of older bids (%(default)s)",
        )
        parser.add_argument(
            "--earlier-hours-only",
            action="store_true",
            help="leave out the bids of the hour itself",
        )
        parser.add_argument(
            "--slot-type",
            default=VIDEO_SLOT_TYPE,
            help="the slot type of the bids to match (%(default)s)",
        )
        parser.add_argument(
            "--strict", action="store_true", help="let one short line fail its hour"
        )
        parser.add_argument(
            "--parse-tasks",
            type=int,
            help="deal the lines of a few huge files out to this many tasks",
        )
    for parser in (match, backfill):
        parser.add_argument(
            "--publish",
            action="store_true",
            help="send the matched lines of each hour that succeeds",
        )
    match.add_argument("--hour", help="yyyyMMddHH (two hours ago)")
    backfill.add_argument("--first", help="yyyyMMddHH (the first hour present)")
    backfill.add_argument("--last", help="yyyyMMddHH, included (the last hour present)")
    backfill.add_argument(
        "--progress",
        metavar="FOLDER",
        help="a restart with the same folder keeps finished hours",
    )
    rerun.add_argument("--since", help="only files that landed from this hour on")
    retry.add_argument(
        "--hours", nargs="+", help="yyyyMMddHH each (all that have an unmatched folder)"
    )
    retry.add_argument(
        "--retry-lookback",
        type=int,
        default=RETRY_LOOKBACK,
        help="the longer lookback (%(default)s)",
    )

    publish = add_command("publish", _publish)
    publish.add_argument("hour", help="yyyyMMddHH")
    publish.add_argument(
        "--root", help="the monitored folder (spark.bidweave.publish.root)"
    )
    add_root_arguments(add_command("compact", _compact_bid_log), "bids", "output")
    add_root_arguments(
        add_command("ingest", _ingest_logs), "conversions", "bids", "output"
    )


def add_root_arguments(parser: ArgumentParser, *names: str) -> None:
    """Add a required option per name for the root directory of its hourly partitions, plus ``--log-suffix``."""
    for name in names:
        parser.add_argument(f"--{name}", required=True, metavar="ROOT")
    parser.add_argument(
        "--log-suffix",
        default=LOG_SUFFIX,
        help="the ending of finished log files (%(default)s)",
    )


def _run_match(spark: SparkSession, args: Namespace) -> None:
    """Join one hour's conversions to their video bids and overwrite that hour's output."""
    hour = scheduled_hour() if args.hour is None else args.hour
    if args.publish:
        _raise_on_failed_hours(
            [
                match_then_publish(
                    spark,
                    _build_match_folders(args),
                    Topic.from_settings(spark),
                    hour,
                    _build_match_options(args),
                )
            ]
        )
    else:
        _raise_on_failed_hours(
            [
                match_hour(
                    spark, _build_match_folders(args), hour, _build_match_options(args)
                )
            ]
        )


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Match a range of hours in one run."""
    backfill_args = args.first, args.last, _build_match_options(args), args.progress
    if args.publish:
        _raise_on_failed_hours(
            backfill_then_publish(
                spark,
                _build_match_folders(args),
                Topic.from_settings(spark),
                *backfill_args,
            )
        )
    else:
        _raise_on_failed_hours(
            match_backfill(spark, _build_match_folders(args), *backfill_args)
        )


def _rerun_late_hours(spark: SparkSession, args: Namespace) -> None:
    """Rerun matching for hours with files that arrived after the scheduled run started."""
    _raise_on_failed_hours(
        rerun_late_hours(
            spark, _build_match_folders(args), _build_match_options(args), args.since
        )
    )


def _retry_unmatched(spark: SparkSession, args: Namespace) -> None:
    """Retry unmatched conversions with a longer lookback window."""
    changed_hours = retry_unmatched(
        spark,
        _build_match_folders(args),
        args.hours,
        args.retry_lookback,
        _build_match_options(args),
    )
    print(json.dumps({"changed_hours": changed_hours}))


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish one hourly partition to the topic configured by spark.bidweave.publish.*."""
    publish_hour(spark, args.hour, args.root)


def _compact_bid_log(spark: SparkSession, args: Namespace) -> None:
    """Compact the bid log by deduplicating redelivered lines."""
    bid_log = bid_folders(args.bids, args.log_suffix)
    bid_log.require(spark)
    print(
        json.dumps(
            {"kept_lines": compact_bid_log(bid_log.read(spark), args.output).count()}
        )
    )


def _ingest_logs(spark: SparkSession, args: Namespace) -> None:
    """Ingest completed log files into a table, skipping files that are already loaded."""
    print(
        json.dumps(
            {
                "load_number": load_logs(
                    spark, args.conversions, args.bids, args.output, args.log_suffix
                )
            }
        )
    )


def _build_match_folders(args: Namespace) -> MatchFolders:
    return MatchFolders(
        *(getattr(args, name) for name in ROOT_ARGS), log_suffix=args.log_suffix
    )


def _build_match_options(args: Namespace) -> MatchOptions:
    return MatchOptions(
        args.lookback,
        not args.earlier_hours_only,
        args.slot_type,
        args.strict,
        args.parse_tasks,
    )


def _raise_on_failed_hours(hours: list[HourReport]) -> None:
    for report in hours:
        print(json.dumps(asdict(report)))
    if failed_hours := [report.hour for report in hours if report.failed]:
        raise ShortLinesError(f"short lines failed the hours {', '.join(failed_hours)}")
