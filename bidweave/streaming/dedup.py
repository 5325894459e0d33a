"""Streaming deduplication of playback events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct, when
from pyspark.sql.streaming import DataStreamWriter

from bidweave.execution import cached
from bidweave.operators.logs import (
    filter_valid_lines,
    decode_conversions,
    filter_rejected_lines,
)
from bidweave.sources.quarantine import REJECT_COLUMNS
from bidweave.streaming.job import StreamJob

EVENT_COLUMNS = ("event_id", "pday", "phour", "line")


class ConversionDedup(StreamJob):
    """Appends the first record for each event ID, ordered by landing time, partition hour, then line text.

    ``dropDuplicates`` would keep an arbitrary record within a batch, so the state store only counts records
    per ID. An ID is new when its running count equals its count in the batch; its first record is then emitted.
    """

    def writer(self, conversion_log: DataFrame) -> DataStreamWriter:
        reason = coalesce("reason", when(col("event_id") == "", "no_event_id"))
        decoded_df = decode_conversions(conversion_log).withColumn("reason", reason)
        lines_df = decoded_df.select("event_id", "landed_at", *REJECT_COLUMNS)
        counts_df = (
            filter_valid_lines(lines_df)
            .groupBy("event_id")
            .agg(count("*").alias("copies_so_far"))
        )
        return (
            super()
            .writer(lines_df.unionByName(counts_df, allowMissingColumns=True))
            .outputMode("update")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        record = when(
            isnull("copies_so_far"), struct("landed_at", "pday", "phour", "line")
        )
        with cached(batch):
            grouped = filter_valid_lines(batch).groupBy("event_id")
            first_df = grouped.agg(
                F.min(record).alias("first"),
                (count(record) == F.max("copies_so_far")).alias("is_new"),
            )
            self._append(
                "events",
                first_df.filter("is_new")
                .select("event_id", "first.*")
                .drop("landed_at"),
                batch_id,
            )
            self._append(
                "quarantine",
                filter_rejected_lines(batch).select(*REJECT_COLUMNS),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self._appended("events", EVENT_COLUMNS).drop("batch")

    def rejects(self) -> DataFrame:
        """Read the lines quarantined for having too few fields or no event ID."""
        return self._appended("quarantine", REJECT_COLUMNS).drop("batch")
