"""Streaming event-time playback aggregations: windowed counts and viewing sessions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit

from bidweave.execution import cached
from bidweave.functions.clock import epoch_ms_to_day, hour_partition_columns
from bidweave.operators.logs import parse_conversions
from bidweave.operators.sessions import (
    SESSION_GAP_MS,
    merge_sessions,
    partial_sessions,
    window_counts,
)
from bidweave.sources.upsert_table import MergeOnReadTable, UpsertTable
from bidweave.streaming.job import StreamJob

COUNT_SCHEMA = "window_start_ms bigint, platform string, events bigint, starts bigint, completes bigint, skips bigint"
SESSION_SCHEMA = (
    "pyid string, start_ms bigint, end_ms bigint, events bigint, completes bigint"
)
MILLISECONDS_PER_HOUR = 3_600_000


class PlaybackCounts(StreamJob):
    """Adds each batch's ten-minute window counts to the stored totals."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = MergeOnReadTable(
            spark,
            f"{root}/counts",
            f"{COUNT_SCHEMA}, day string",
            ["day"],
            _merge_counts,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if change_ids := self.table.pending(f"batch-{batch_id}"):
            counts = window_counts(parse_conversions(batch))
            self.table.upsert(
                change_ids,
                counts.withColumn("day", epoch_ms_to_day(col("window_start_ms"))),
            )

    def read(self) -> DataFrame:
        return self.table.read().drop("day")


class ViewingSessions(StreamJob):
    """Maintains each user's sessions, partitioned by end day, end hour and start day.

    This layout lets a batch prune partitions by path. Its events are merged only with nearby sessions
    of the same users, and only the partitions containing those sessions are rewritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = f"{SESSION_SCHEMA}, day string, hour string, first_day string"
        self.table = UpsertTable(
            spark, f"{root}/sessions", schema, ["day", "hour", "first_day"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        change_ids = self.table.pending(f"batch-{batch_id}")
        if not change_ids:
            return
        with cached(partial_sessions(parse_conversions(batch))) as partial_df, cached(
            self._within_reach(partial_df)
        ) as stored_df:
            affected_df = stored_df.filter("touched")
            affected_partitions = self.table.partitions_of(affected_df)
            merged_df = merge_sessions(
                affected_df.select(*partial_df.columns).union(partial_df)
            )
            unchanged_df = stored_df.filter(
                ~col("touched") & self.table.is_in(affected_partitions)
            ).drop("touched")
            updated_df = merged_df.withColumns(_folder(col("start_ms"), col("end_ms")))
            self.table.commit(
                change_ids, updated_df.unionByName(unchanged_df), affected_partitions
            )

    def read(self) -> DataFrame:
        return self.table.read().drop("day", "hour", "first_day")

    def _within_reach(self, partial_df: DataFrame) -> DataFrame:
        """Read sessions from candidate partitions, flagging as ``touched`` those in range of their user's partial sessions."""
        earliest = col("start_ms") - SESSION_GAP_MS
        latest = col("end_ms") + SESSION_GAP_MS
        partition_bounds = self.table.partitions_of(
            partial_df.withColumns(_folder(latest, earliest))
        )
        candidate_partitions = [
            (*end, start)
            for *end, start in self.table.partitions()
            if any(
                end >= earliest_end and start <= latest_start
                for *earliest_end, latest_start in partition_bounds
            )
        ]
        user_bounds_df = partial_df.groupBy("pyid").agg(
            F.min(earliest).alias("earliest"), F.max(latest).alias("latest")
        )
        overlaps = (col("end_ms") >= col("earliest")) & (
            col("start_ms") <= col("latest")
        )
        joined_df = self.table.stored(candidate_partitions).join(
            user_bounds_df, "pyid", "left"
        )
        return joined_df.withColumn("touched", coalesce(overlaps, lit(False))).drop(
            "earliest", "latest"
        )


def _merge_counts(counts: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in ("events", "starts", "completes", "skips")
    )
    return counts.groupBy("day", "window_start_ms", "platform").agg(*sum_exprs)


def _folder(start_ms: Column, end_ms: Column) -> dict[str, Column]:
    day, hour = hour_partition_columns(floor(end_ms / MILLISECONDS_PER_HOUR)).values()
    return {"day": day, "hour": hour, "first_day": epoch_ms_to_day(start_ms)}
