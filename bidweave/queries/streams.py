"""Queries that run each streaming job by replaying its input tables in arrival order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bidweave.sources.hour_folders import HourFolders
from bidweave.sources.tables import BID_LOG, CONVERSION_LOG, SCHEMAS, read_table
from bidweave.sources.topics import Topic
from bidweave.sources.workspace import new_scratch_path
from bidweave.streaming.dedup import ConversionDedup
from bidweave.streaming.job import StreamJob
from bidweave.streaming.match import MatchStream
from bidweave.streaming.playback import PlaybackCounts, ViewingSessions
from bidweave.streaming.publish import publish_writer
from bidweave.streaming.replay import LandingFolder, replay
from bidweave.streaming.rollup import RollupStream


def stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the lines of each text file on arrival and return the delivered messages."""
    topic = Topic(folder=new_scratch_path(spark, "topic"))
    feed = read_table(spark, data_dir, CONVERSION_LOG), HourFolders(
        new_scratch_path(spark, "monitored")
    )
    replay(
        partial(
            publish_writer,
            topic=topic,
            checkpoint=new_scratch_path(spark, "checkpoint"),
        ),
        [feed],
        "landed_at",
    )
    return topic.delivered(spark)


def stream_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the conversion and bid streams and return the matched, unmatched and late lines."""
    job = MatchStream(spark, new_scratch_path(spark, "stream"))
    _replay(job, data_dir, [CONVERSION_LOG, BID_LOG], "landed_at")
    job.close()
    return job.read()


def stream_effect_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the rollup incrementally as rows are loaded and return the stored table."""
    return _replay(
        RollupStream(spark, new_scratch_path(spark, "stream")),
        data_dir,
        ["effect_base"],
        "loaded_at",
    ).read()


def stream_conversion_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate playback events and return the first occurrence of each."""
    return _replay(
        ConversionDedup(spark, new_scratch_path(spark, "stream")),
        data_dir,
        [CONVERSION_LOG],
        "landed_at",
    ).read()


def stream_playback_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count playback events per platform in ten-minute tumbling windows and return the stored counts."""
    return _replay(
        PlaybackCounts(spark, new_scratch_path(spark, "stream")),
        data_dir,
        [CONVERSION_LOG],
        "landed_at",
    ).read()


def stream_viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events and return the stored sessions. Late events may merge sessions."""
    return _replay(
        ViewingSessions(spark, new_scratch_path(spark, "stream")),
        data_dir,
        [CONVERSION_LOG],
        "landed_at",
    ).read()


def _replay(
    job: StreamJob, data_dir: str, table_names: list[str], arrival: str
) -> StreamJob:
    feeds = [
        (
            read_table(job.spark, data_dir, name),
            LandingFolder(new_scratch_path(job.spark, name), SCHEMAS[name]),
        )
        for name in table_names
    ]
    replay(job.writer, feeds, arrival)
    return job
