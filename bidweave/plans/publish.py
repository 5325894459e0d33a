"""The publish job, run standalone or downstream of the match job."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, concat, explode, isnull, when

from bidweave.functions.clock import format_hour
from bidweave.operators.requests import requested_hour_number
from bidweave.operators.skew import broadcast_or_salt
from bidweave.periods import scheduled_hour
from bidweave.plans.match import (
    STEP_BYTES,
    HourReport,
    MatchFolders,
    MatchOptions,
    hour_sizes,
    match_hour,
    match_hours,
)
from bidweave.sources.hour_folders import HourFolders
from bidweave.sources.journal import iter_pending_steps
from bidweave.sources.topics import SETTING_PREFIX, Topic


def monitored_folders(spark: SparkSession, root: str | None = None) -> HourFolders:
    """Return the folders to publish from. ``root`` defaults to the session config and must exist."""
    root = root or spark.conf.get(f"{SETTING_PREFIX}.root", None)
    if not root:
        raise ValueError(f"name the monitored folder in {SETTING_PREFIX}.root")
    folders = HourFolders(root)
    folders.require(spark)
    return folders


def publish_hour(
    spark: SparkSession, hour: str, root: str | None = None, topic: Topic | None = None
) -> None:
    """Publish every raw line in one hour's folder.

    The monitored ``root`` and the ``topic`` default to the session's ``spark.bidweave.publish.*`` settings.
    """
    (topic or Topic.from_settings(spark)).send(
        monitored_folders(spark, root).read(spark, [hour])
    )


def publish_requests(
    requests: DataFrame, root: str | None = None, topic: Topic | None = None
) -> DataFrame:
    """Publish the hour of each request, and return its ``request_id``, ``status`` and ``ptime``.

    The status is ``refused`` if the hour is invalid and ``missing_input`` if it has no folder; neither
    blocks the other requests, which are ``sent``. Each hour is read once and published once per request.
    """
    spark = requests.sparkSession
    topic = topic or Topic.from_settings(spark)
    folders = monitored_folders(spark, root)
    status = when(isnull("ptime"), "refused").when(
        col("ptime").isin(folders.hours(spark)), "sent"
    )
    results = requests.withColumn("ptime", format_hour(requested_hour_number()))
    results = results.select(
        "request_id", status.otherwise("missing_input").alias("status"), "ptime"
    )

    requests_by_hour = (
        results.filter(col("status") == "sent")
        .groupBy("ptime")
        .agg(collect_list("request_id").alias("ids"))
    )
    lines = folders.read(
        spark, [ptime for (ptime,) in requests_by_hour.select("ptime").collect()]
    )
    lines = broadcast_or_salt(
        lines.withColumn("ptime", concat("pday", "phour")), requests_by_hour, ["ptime"]
    )
    topic.send(lines.withColumn("request_id", explode("ids")))
    return results


def match_then_publish(
    spark: SparkSession,
    folders: MatchFolders,
    topic: Topic,
    hour: str | None = None,
    options: MatchOptions = MatchOptions(),
    now: datetime | None = None,
) -> HourReport:
    """Match an hour (by default, two hours ago) and publish its matched output.

    If the match fails, the error propagates and nothing is published.
    """
    report = match_hour(
        spark, folders, scheduled_hour(now) if hour is None else hour, options
    )
    publish_hour(spark, report.hour, folders.matched_root, topic)
    return report


def backfill_then_publish(
    spark: SparkSession,
    folders: MatchFolders,
    topic: Topic,
    first: str | None = None,
    last: str | None = None,
    options: MatchOptions = MatchOptions(),
    progress: str | None = None,
    step_bytes: int = STEP_BYTES,
) -> list[HourReport]:
    """Match and publish a range of hours. Hours failing strict validation are skipped without blocking the rest."""
    reports = []
    for hours in iter_pending_steps(
        spark, progress, hour_sizes(spark, folders, first, last, options), step_bytes
    ):
        step_reports = match_hours(spark, folders, hours, options)
        topic.send(
            folders.matched.read(
                spark, [report.hour for report in step_reports if not report.failed]
            )
        )
        reports += step_reports
    return reports
