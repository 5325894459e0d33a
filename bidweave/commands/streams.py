"""Commands that run a streaming job, either indefinitely or until all available data is processed."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from bidweave.commands.logs import add_root_arguments
from bidweave.plans.publish import monitored_folders
from bidweave.sources.hour_folders import bid_folders, conversion_folders
from bidweave.sources.tables import EFFECT_SCHEMA
from bidweave.sources.topics import Topic
from bidweave.streaming.dedup import ConversionDedup
from bidweave.streaming.match import MatchStream
from bidweave.streaming.playback import PlaybackCounts, ViewingSessions
from bidweave.streaming.publish import publish_writer
from bidweave.streaming.replay import LandingFolder
from bidweave.streaming.rollup import RollupStream

CONVERSION_JOBS = {
    "dedup": ConversionDedup,
    "counts": PlaybackCounts,
    "sessions": ViewingSessions,
}


def add_commands(add_command: Callable[..., ArgumentParser]) -> None:
    """Register the streaming subcommands and their arguments."""
    publish = add_command("stream-publish", _publish)
    match = add_command("stream-match", _run_match_stream)
    conversions = add_command("stream-conversions", _run_conversion_stream)
    rollup = add_command("stream-rollup", _rollup)
    for parser in (publish, match, conversions, rollup):
        parser.add_argument(
            "--state",
            required=True,
            metavar="FOLDER",
            help="the job's progress and its own output",
        )
        parser.add_argument(
            "--every",
            help="keep running and look this often, such as '1 minute' (once)",
        )
    publish.add_argument(
        "--root", help="the monitored folder (spark.bidweave.publish.root)"
    )
    add_root_arguments(match, "conversions", "bids")
    match.add_argument(
        "--last-run",
        action="store_true",
        help="the logs have ended: what still waits is unmatched",
    )
    add_root_arguments(conversions, "conversions")
    conversions.add_argument("job", choices=CONVERSION_JOBS)
    rollup.add_argument("--parquet", required=True, help="the effect table's folder")


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Send each new file of the monitored folder to the topic."""
    lines_df = monitored_folders(spark, args.root).stream(spark)
    _run_stream(publish_writer(lines_df, Topic.from_settings(spark), args.state), args)


def _run_match_stream(spark: SparkSession, args: Namespace) -> None:
    """Match conversions to bids as new files arrive."""
    sources = conversion_folders(args.conversions, args.log_suffix), bid_folders(
        args.bids, args.log_suffix
    )
    job = MatchStream(spark, args.state)
    _run_stream(job.writer(*(source.stream(spark) for source in sources)), args)
    if args.last_run:
        job.close()


def _run_conversion_stream(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate, count or sessionize playback events as new files arrive."""
    lines_df = conversion_folders(args.conversions, args.log_suffix).stream(spark)
    _run_stream(CONVERSION_JOBS[args.job](spark, args.state).writer(lines_df), args)


def _rollup(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the rollup as new Parquet files arrive in the effect table."""
    effects_df = LandingFolder(args.parquet, EFFECT_SCHEMA).stream(spark)
    _run_stream(RollupStream(spark, args.state).writer(effects_df), args)


def _run_stream(writer: DataStreamWriter, args: Namespace) -> None:
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()
