"""Group playback events by event time into tumbling windows or viewing sessions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit, when

from bidweave.operators.playback import is_stage

WINDOW_MS = 10 * 60 * 1000
SESSION_GAP_MS = 30 * 60 * 1000


def window_counts(conversions: DataFrame) -> DataFrame:
    """Count timestamped events, starts, completes and skips per ten-minute window and platform."""
    return (
        conversions.filter(isnotnull("event_ms"))
        .groupBy(_slot_start(WINDOW_MS).alias("window_start_ms"), "platform")
        .agg(
            count("*").alias("events"),
            count_if(is_stage("started")).alias("starts"),
            count_if(is_stage("completed")).alias("completes"),
            count_if(is_stage("skipped")).alias("skips"),
        )
    )


def partial_sessions(conversions: DataFrame) -> DataFrame:
    """Pre-aggregate each user's events into time buckets one session gap long.

    Events in the same bucket are never more than the gap apart, so they belong to the same session. This
    limits each user id to 48 rows per day, even if the id has been cloned.
    """
    return (
        conversions.filter(isnotnull("event_ms") & (col("pyid") != ""))
        .groupBy("pyid", _slot_start(SESSION_GAP_MS).alias("slot"))
        .agg(
            F.min("event_ms").alias("start_ms"),
            F.max("event_ms").alias("end_ms"),
            count("*").alias("events"),
            count_if(is_stage("completed")).alias("completes"),
        )
        .drop("slot")
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each user's full or partial sessions that overlap or are at most one session gap apart."""
    user_window = Window.partitionBy("pyid").orderBy("start_ms")
    expiry_ms = (
        F.max("end_ms").over(user_window.rangeBetween(Window.unboundedPreceding, -1))
        + SESSION_GAP_MS
    )
    return (
        sessions.withColumn("opens", coalesce(col("start_ms") > expiry_ms, lit(True)))
        .withColumn(
            "start_ms", F.max(when(col("opens"), col("start_ms"))).over(user_window)
        )
        .groupBy("pyid", "start_ms")
        .agg(
            F.max("end_ms").alias("end_ms"),
            F.sum("events").alias("events"),
            F.sum("completes").alias("completes"),
        )
    )


def _slot_start(length_ms: int) -> Column:
    return col("event_ms") - col("event_ms") % length_ms
