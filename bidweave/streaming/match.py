"""Stream-stream join of conversions to bids, regardless of which side arrives first."""

from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from bidweave.execution import cached, run_concurrently
from bidweave.functions.clock import timestamp_to_hour_number
from bidweave.operators.logs import (
    filter_valid_lines,
    decode_bids,
    decode_conversions,
    is_video,
    filter_rejected_lines,
)
from bidweave.operators.match import (
    DEFAULT_LOOKBACK,
    KEY_AND_HOUR,
    matched_lines,
    explode_served_hours,
    with_served_hours,
)
from bidweave.operators.range_join import range_join
from bidweave.operators.skew import lookup_join
from bidweave.sources.files import Files, read_partitions
from bidweave.sources.literals import literal_rows, empty_dataframe
from bidweave.sources.partitions import overwrite_partitions, reset_output_folders
from bidweave.sources.quarantine import REJECT_COLUMNS
from bidweave.sources.tables import BID_LOG, CONVERSION_LOG
from bidweave.streaming.job import StreamJob

GRACE_HOURS = 24
OUTCOMES = ("matched", "unmatched", "late_conversion", "late_bid")
LINE_COLUMNS = ("pday", "phour", "line")
BUFFER_COLUMNS = ("uuid", "hour", "pday", "phour", "text", "log_name")
BUFFER_SCHEMA = "uuid string, hour int, pday string, phour string, text string, slot int, log_name string, batch bigint"
MIN_HOUR_SENTINEL = -(2**30)

# Reads a log's buffered lines for a set of hour numbers.
BufferReader = Callable[[str, set[int]], DataFrame]


@dataclass(frozen=True)
class MatchProgress:
    """The job state checkpointed after each batch.

    ``complete`` holds each log's watermark: the last hour number whose on-time lines have all arrived.
    ``slots`` maps each buffer partition to the hour it stores.
    """

    complete: dict[str, int] = field(
        default_factory=lambda: dict.fromkeys(
            (CONVERSION_LOG, BID_LOG), MIN_HOUR_SENTINEL
        )
    )
    slots: dict[str, int] = field(default_factory=dict)


class MatchStream(StreamJob):
    """Emits each conversion-bid pair as soon as both lines have arrived.

    A line that lands more than a day after the start of its hour is *late*: it is written separately, never matched.
    Each log arrives in landing order, so its latest landing time determines its watermark. A conversion is
    emitted as unmatched once the bid watermark reaches its hour. On-time lines are buffered by hour and log,
    and a batch reads only the hours in its join range. Once an hour can no longer match, its slot is reused.
    """

    def __init__(
        self, spark: SparkSession, root: str, lookback: int = DEFAULT_LOOKBACK
    ):
        super().__init__(spark, root)
        self.lookback = lookback
        self._notes = Files(spark, f"{root}/progress")

    def writer(self, conversion_log: DataFrame, bid_log: DataFrame) -> DataStreamWriter:
        """Return a writer that runs this job on both log streams, ready for a trigger and ``start()``."""
        logs = {CONVERSION_LOG: conversion_log, BID_LOG: bid_log}
        return super().writer(
            _union(
                log_df.withColumn("log_name", lit(name))
                for name, log_df in logs.items()
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self._notes.exists("closed"):
            raise RuntimeError(
                f"the match under {self.root} was closed and takes no more lines"
            )
        if self._notes.exists(f"{batch_id}.json"):
            return
        progress = self._progress(batch_id - 1)

        with cached(_decode_and_classify(batch)) as lines_df:
            grouped = lines_df.groupBy("log_name", "hour")
            hour_stats = grouped.agg(
                F.max("complete").alias("complete"), bool_or("held").alias("held")
            ).collect()
            slots = self._claim_slots(
                progress, {row.hour for row in hour_stats if row.held}
            )
            next_progress = self._advance(progress, hour_stats, slots)
            late_df = (
                filter_valid_lines(lines_df)
                .filter("usable AND late")
                .select("log_name", *LINE_COLUMNS)
            )
            new_df = lines_df.filter("held").select(*BUFFER_COLUMNS)
            read_buffer = partial(self._held, progress, batch_id)
            matched_df = self._new_pairs(read_buffer, new_df, hour_stats)
            unmatched_df = self._unmatched(
                read_buffer,
                new_df,
                progress,
                next_progress.complete[BID_LOG],
                hour_stats,
            )
            run_concurrently(
                batch.sparkSession,
                lambda: self._append("matched", matched_df, batch_id),
                lambda: self._append("unmatched", unmatched_df, batch_id),
                lambda: self._append(
                    "late_conversion",
                    late_df.filter(_is_conversion()).drop("log_name"),
                    batch_id,
                ),
                lambda: self._append(
                    "late_bid",
                    late_df.filter(~_is_conversion()).drop("log_name"),
                    batch_id,
                ),
                lambda: self._append(
                    "quarantine",
                    filter_rejected_lines(lines_df).select("log_name", *REJECT_COLUMNS),
                    batch_id,
                ),
                lambda: self._hold(new_df, slots, batch_id),
            )
        self._notes.write_note(f"{batch_id}.json", asdict(next_progress))

    def close(self) -> None:
        """Finalize the job after both logs have ended, emitting all pending conversions as unmatched."""
        num_batches = len(self._notes.glob("*.json"))
        if not self._notes.exists("closed"):
            self._notes.write_note("closed", {})
        progress = self._progress(num_batches - 1)
        read_buffer = partial(self._held, progress, num_batches)
        empty_df = empty_dataframe(self.spark, BUFFER_SCHEMA).select(*BUFFER_COLUMNS)
        unmatched_df = self._unmatched(
            read_buffer, empty_df, progress, -MIN_HOUR_SENTINEL, []
        )
        self._append("unmatched", unmatched_df, num_batches)

    def read(self) -> DataFrame:
        output_dfs = (
            self._appended(name, LINE_COLUMNS).withColumn("outcome", lit(name))
            for name in OUTCOMES
        )
        return _union(output_dfs).select("pday", "phour", "outcome", "line")

    def rejects(self) -> DataFrame:
        """Read the lines from both logs that were quarantined for having too few fields."""
        return self._appended("quarantine", ("log_name", *REJECT_COLUMNS)).drop("batch")

    def _progress(self, batch_id: int) -> MatchProgress:
        return (
            MatchProgress(**self._notes.read_note(f"{batch_id}.json"))
            if batch_id >= 0
            else MatchProgress()
        )

    def _claim_slots(self, progress: MatchProgress, hours: set[int]) -> dict[str, int]:
        """Return the slot mapping extended to cover ``hours``. Reusing a slot deletes its expired lines."""
        free_slots = (slot for slot in map(str, count()) if slot not in progress.slots)
        new_slots = dict(zip(free_slots, sorted(hours - set(progress.slots.values()))))
        buffer_files = Files(self.spark, f"{self.root}/held")
        reused_folders = (
            f"{buffer_files.root}/slot={slot}"
            for slot in new_slots
            if buffer_files.exists(f"slot={slot}")
        )
        reset_output_folders(self.spark, reused_folders)
        return progress.slots | new_slots

    def _advance(
        self, progress: MatchProgress, hour_stats: list[Row], slots: dict[str, int]
    ) -> MatchProgress:
        """Return the progress after a batch, advancing the watermarks and evicting hours that can no longer match."""
        watermarks = dict(progress.complete)
        for row in hour_stats:
            watermarks[row.log_name] = max(watermarks[row.log_name], row.complete)
        min_watermark = min(watermarks.values())
        return MatchProgress(
            watermarks,
            {
                slot: hour
                for slot, hour in slots.items()
                if hour + self.lookback > min_watermark
            },
        )

    def _hold(self, lines_df: DataFrame, slots: dict[str, int], batch_id: int) -> None:
        slots_df = literal_rows(
            lines_df.sparkSession, list(slots.items()), "slot string, hour int"
        )
        buffer_df = lines_df.join(broadcast(slots_df), "hour").withColumn(
            "batch", lit(batch_id)
        )
        writer = overwrite_partitions(buffer_df.hint("rebalance", "slot", "log_name"))
        writer.partitionBy("slot", "log_name", "batch").parquet(f"{self.root}/held")

    def _held(
        self, progress: MatchProgress, batch_id: int, log_name: str, hours: set[int]
    ) -> DataFrame:
        """Read a log's lines that earlier batches buffered for ``hours``, without listing other partitions."""
        folders = [
            f"slot={slot}/log_name={log_name}"
            for slot, hour in progress.slots.items()
            if hour in hours
        ]
        buffer_df = read_partitions(
            self.spark, f"{self.root}/held", BUFFER_SCHEMA, folders
        )
        return buffer_df.filter(col("batch") < batch_id).select(*BUFFER_COLUMNS)

    def _new_pairs(
        self, read_buffer: BufferReader, new_df: DataFrame, hour_stats: list[Row]
    ) -> DataFrame:
        """Match new conversions to all bids and earlier conversions to new bids, in one join with an extra join key."""
        old_conversions_df = read_buffer(
            CONVERSION_LOG, self._reach(_newly_buffered_hours(hour_stats, BID_LOG), +1)
        )
        old_bids_df = read_buffer(
            BID_LOG, self._reach(_newly_buffered_hours(hour_stats, CONVERSION_LOG), -1)
        )
        conversions_df = _union_join_sides(
            all_bids=_buffered_conversions(new_df),
            new_bids=_buffered_conversions(old_conversions_df),
        )
        bids_df = _union_join_sides(
            all_bids=_buffered_bids(old_bids_df.union(new_df)),
            new_bids=_buffered_bids(new_df),
        )
        return matched_lines(
            range_join(
                conversions_df,
                with_served_hours(bids_df, self.lookback),
                ["uuid", "meets"],
            )
        )

    def _unmatched(
        self,
        read_buffer: BufferReader,
        new_df: DataFrame,
        progress: MatchProgress,
        bid_watermark: int,
        hour_stats: list[Row],
    ) -> DataFrame:
        """Return conversions up to ``bid_watermark`` with no matching bid, excluding those already emitted."""
        pending_hours = {
            hour
            for hour in progress.slots.values()
            if progress.complete[BID_LOG] < hour <= bid_watermark
        }
        hours = pending_hours | {
            hour
            for hour in _newly_buffered_hours(hour_stats, CONVERSION_LOG)
            if hour <= bid_watermark
        }
        if not hours:
            return _buffered_conversions(new_df).select(*LINE_COLUMNS).limit(0)
        eligible_df = new_df.filter(col("hour") <= bid_watermark)
        bids_df = explode_served_hours(
            _buffered_bids(
                eligible_df.union(read_buffer(BID_LOG, self._reach(hours, -1)))
            ),
            self.lookback,
        )
        conversions_df = _buffered_conversions(
            eligible_df.union(read_buffer(CONVERSION_LOG, pending_hours))
        )
        unmatched_df = lookup_join(
            conversions_df,
            bids_df.select(*KEY_AND_HOUR).distinct(),
            KEY_AND_HOUR,
            "left_anti",
        )
        return unmatched_df.select(*LINE_COLUMNS)

    def _reach(self, hours: set[int], direction: int) -> set[int]:
        return {
            hour + direction * lag for hour in hours for lag in range(self.lookback + 1)
        }


def _newly_buffered_hours(hour_stats: list[Row], log_name: str) -> set[int]:
    return {row.hour for row in hour_stats if row.held and row.log_name == log_name}


def _decode_and_classify(batch: DataFrame) -> DataFrame:
    """Decode and classify both logs. ``text`` is the join payload; ``line`` is kept only for late or rejected rows."""
    conversions_df = decode_conversions(batch.filter(_is_conversion()))
    bids_df = decode_bids(batch.filter(~_is_conversion()))
    common_columns = ["log_name", "uuid", "landed_at", *REJECT_COLUMNS]
    lines_df = conversions_df.select(
        *common_columns, "hour", col("line").alias("text"), lit(True).alias("usable")
    ).union(
        bids_df.select(
            *common_columns, "bid_hour", when(is_video(), col("bid")), is_video()
        )
    )
    # A line that lands exactly on the deadline is on time, so the watermark advances one microsecond later.
    watermark = (
        timestamp_to_hour_number(col("landed_at") - expr("INTERVAL 1 MICROSECOND"))
        - GRACE_HOURS
    )
    lines_df = lines_df.withColumn("complete", watermark).withColumn(
        "late", col("hour") <= col("complete")
    )
    lines_df = lines_df.withColumn(
        "held", isnull("reason") & col("usable") & ~col("late")
    )
    return lines_df.withColumn(
        "line", when(col("late") | isnotnull("reason"), col("line"))
    )


def _is_conversion() -> Column:
    return col("log_name") == CONVERSION_LOG


def _buffered_conversions(buffer_df: DataFrame) -> DataFrame:
    return buffer_df.filter(_is_conversion()).select(
        *KEY_AND_HOUR, "pday", "phour", col("text").alias("line")
    )


def _buffered_bids(buffer_df: DataFrame) -> DataFrame:
    return buffer_df.filter(~_is_conversion()).select(
        "uuid", col("hour").alias("bid_hour"), col("text").alias("bid")
    )


def _union_join_sides(**dfs_by_tag: DataFrame) -> DataFrame:
    return _union(df.withColumn("meets", lit(tag)) for tag, df in dfs_by_tag.items())


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
