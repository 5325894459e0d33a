"""Queries that run the match and publish jobs and report on their results."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from bidweave.functions.clock import format_hour
from bidweave.operators import match, match_stats, requests
from bidweave.operators.logs import parse_bids, parse_conversions
from bidweave.plans import match as match_jobs
from bidweave.plans import publish as publish_jobs
from bidweave.plans.late_files import hours_with_late_files, input_readiness
from bidweave.plans.logs import write_logs_to_folders
from bidweave.plans.match import MatchFolders, MatchOptions
from bidweave.plans.retry import recovered_folders, retry_unmatched
from bidweave.queries.inputs import read_conversions_and_bids
from bidweave.sources.hour_folders import HourFolders, distinct_hours
from bidweave.sources.literals import literal_rows
from bidweave.sources.tables import BID_LOG, CONVERSION_LOG, read_logs, read_table
from bidweave.sources.topics import MESSAGE_COLUMNS, Topic
from bidweave.sources.workspace import new_scratch_path

# Default run time for the single-hour queries, and the hour they process (two hours earlier).
NOW = datetime(2024, 3, 1, 2, 10)
HOUR = "2024030100"


def match_hour(spark: SparkSession, data_dir: str, hour: str = HOUR) -> DataFrame:
    """Run the hourly match on partitioned text logs and return the matched, unmatched and quarantined lines."""
    folders = _stage_log_folders(spark, data_dir)
    match_jobs.match_hour(spark, folders, hour)
    quarantined_df = folders.quarantine.read(spark)
    return _union_by_outcome(
        matched=folders.matched.read(spark),
        unmatched=folders.unmatched.read(spark),
        short_conversion=quarantined_df.filter(col("log_name") == CONVERSION_LOG),
        short_bid=quarantined_df.filter(col("log_name") == BID_LOG),
    ).select("outcome", "line")


def match_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every hour against its own lookback window in one resumable backfill and return the output lines."""
    folders = _stage_log_folders(spark, data_dir)
    match_jobs.match_backfill(
        spark, folders, progress=new_scratch_path(spark, "progress")
    )
    return _union_by_outcome(
        matched=folders.matched.read(spark), unmatched=folders.unmatched.read(spark)
    )


def match_rerun_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each hour as of its scheduled run, rerun hours with late files, and return initial and final counts."""
    logs = read_logs(spark, data_dir)
    folders = MatchFolders.under(new_scratch_path(spark, "match"))
    initial_runs = match_jobs.match_logs(
        *logs, folders, distinct_hours(logs[0]), as_scheduled=True
    )
    late_hours = hours_with_late_files(*logs)
    match_jobs.match_logs(*logs, folders, late_hours)

    return _runs_with_output_counts(
        [
            (run.hour, run.hour in late_hours, run.matched_lines, run.unmatched_lines)
            for run in initial_runs
        ],
        "rerun boolean, first_matched bigint, first_unmatched bigint",
        final_matched=folders.matched.read(spark),
        final_unmatched=folders.unmatched.read(spark),
    )


def match_input_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay in hours each hourly match needs for all its input files to arrive, to tune the schedule."""
    return input_readiness(*read_logs(spark, data_dir)).drop("ready_at")


def match_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve or reject each match request and count the output lines of its run."""
    return requests.serve_match_requests(
        read_table(spark, data_dir, "match_requests"), *read_logs(spark, data_dir)
    )


def publish_hour(spark: SparkSession, data_dir: str, hour: str = HOUR) -> DataFrame:
    """Publish one hourly partition of the conversion log and return the delivered messages."""
    input_folders = HourFolders(new_scratch_path(spark, "monitored"))
    input_folders.add(read_table(spark, data_dir, CONVERSION_LOG))
    topic = Topic(folder=new_scratch_path(spark, "topic"))
    publish_jobs.publish_hour(spark, hour, input_folders.root, topic)
    return topic.delivered(spark).select(*MESSAGE_COLUMNS)


def publish_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each request's hour and count its delivered messages. Requests with no input partition fail."""
    input_folders = HourFolders(new_scratch_path(spark, "monitored"))
    input_folders.add(read_table(spark, data_dir, CONVERSION_LOG))
    topic = Topic(folder=new_scratch_path(spark, "topic"))
    status_df = publish_jobs.publish_requests(
        read_table(spark, data_dir, "match_requests"), input_folders.root, topic
    )
    return status_df.join(
        topic.delivered_per_request(spark), "request_id", "left"
    ).fillna(0, ["messages"])


def match_then_publish(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Match and publish the scheduled hour (two hours before ``now``) and return the delivered messages."""
    topic = Topic(folder=new_scratch_path(spark, "topic"))
    publish_jobs.match_then_publish(
        spark, _stage_log_folders(spark, data_dir), topic, now=now
    )
    return topic.delivered(spark).select(*MESSAGE_COLUMNS)


def match_strict_then_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match and publish all hours in strict mode (a truncated line fails its hour) and return each hour's status."""
    folders = _stage_log_folders(spark, data_dir)
    topic = Topic(folder=new_scratch_path(spark, "topic"))
    runs = publish_jobs.backfill_then_publish(
        spark, folders, topic, options=MatchOptions(strict=True)
    )

    return _runs_with_output_counts(
        [
            (
                run.hour,
                "failed" if run.failed else "published",
                run.short_conversions,
                run.short_bids,
            )
            for run in runs
        ],
        "status string, short_conversions bigint, short_bids bigint",
        messages=topic.delivered(spark).withColumnRenamed("value", "line"),
        unmatched_lines=folders.unmatched.read(spark),
    )


def unmatched_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match all hours, retry unmatched lines with a 24-hour lookback, and return the recovered and unmatched lines."""
    folders = _stage_log_folders(spark, data_dir)
    match_jobs.match_backfill(spark, folders)
    retry_unmatched(spark, folders)
    return _union_by_outcome(
        recovered=recovered_folders(folders).read(spark),
        unmatched=folders.unmatched.read(spark),
    )


def match_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join conversions to their matching bids, returning separate columns instead of concatenated text."""
    joined_df = match.match_logs(*read_logs(spark, data_dir))
    return joined_df.select(
        "pday", "phour", col("uuid").alias("bid_uuid"), "line", "bid"
    )


def bid_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the video bids in each hour's lookback window whose uuid appears in that hour's conversions."""
    conversions, bids = read_conversions_and_bids(spark, data_dir)
    matched_bids = match.select_matched_bids(
        bids.select("uuid", "bid_hour", "bid"), conversions
    )
    return matched_bids.select(
        format_hour(col("hour")).alias("ptime"),
        format_hour(col("bid_hour")).alias("bid_hour"),
        "uuid",
        "bid",
    )


def match_latest_bid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversion with only its latest matching bid, to avoid double counting."""
    return match.latest_bid(*read_conversions_and_bids(spark, data_dir))


def match_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match rate and matched line count per hour and platform."""
    return match_stats.match_rate(*read_conversions_and_bids(spark, data_dir))


def match_fanout_top_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top twenty join keys by the number of extra lines their fan-out produces."""
    return match_stats.fanout_top_keys(*read_conversions_and_bids(spark, data_dir))


def lookback_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily match rate for every lookback window from 0 to 24 hours."""
    return match_stats.lookback_sweep(*read_conversions_and_bids(spark, data_dir))


def unmatched_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each hour's unmatched join keys by reason: bid too old, in a later hour, not video or missing."""
    conversion_log, bid_log = read_logs(spark, data_dir)
    return match_stats.classify_unmatched(
        parse_conversions(conversion_log), parse_bids(bid_log)
    )


def _stage_log_folders(spark: SparkSession, data_dir: str) -> MatchFolders:
    folders = MatchFolders.under(new_scratch_path(spark, "match"))
    write_logs_to_folders(*read_logs(spark, data_dir), folders)
    return folders


def _union_by_outcome(**outputs: DataFrame) -> DataFrame:
    labelled_dfs = (
        df.withColumn("outcome", lit(outcome)) for outcome, df in outputs.items()
    )
    return reduce(
        DataFrame.union,
        (df.select("pday", "phour", "outcome", "line") for df in labelled_dfs),
    )


def _runs_with_output_counts(
    runs: list[tuple], schema: str, **outputs: DataFrame
) -> DataFrame:
    """Join runs to each output's hourly line counts. A run is ``(hour, *values)``, with values matching ``schema``."""
    count_exprs = (count_if(col("outcome") == name).alias(name) for name in outputs)
    counts_df = _union_by_outcome(**outputs).groupBy("pday", "phour").agg(*count_exprs)
    rows = [(hour[:8], hour[8:], *values) for hour, *values in runs]
    runs_df = literal_rows(
        counts_df.sparkSession, rows, f"pday string, phour string, {schema}"
    )
    return runs_df.join(counts_df, ["pday", "phour"], "left").fillna(0)
