"""The match job: enrich each hour's conversions with their bids and overwrite the hour's output."""

from collections import Counter
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, isnull, lit, when

from bidweave.execution import cached, run_concurrently
from bidweave.functions.clock import timestamp_to_hour_number, in_hours
from bidweave.operators.key_filter import thin_by_key
from bidweave.operators.logs import (
    VIDEO_SLOT_TYPE,
    filter_valid_lines,
    decode_bids,
    decode_conversions,
    is_video,
    filter_rejected_lines,
)
from bidweave.operators.match import (
    DEFAULT_LOOKBACK,
    KEY_AND_HOUR,
    join_bids,
    matched_lines,
    count_serving_bids,
    with_served_hours,
)
from bidweave.operators.skew import lookup_join
from bidweave.periods import (
    MATCH_DELAY_HOURS,
    validate_lookback,
    hours_between,
    lookback_hours,
    parse_hour,
)
from bidweave.sources.hour_folders import (
    LOG_SUFFIX,
    Census,
    HourFolders,
    bid_folders,
    conversion_folders,
    starts_with_bom,
)
from bidweave.sources.journal import iter_pending_steps
from bidweave.sources.quarantine import REJECT_COLUMNS, Quarantine
from bidweave.sources.tables import BID_LOG, CONVERSION_LOG

# Input bytes, across both logs, that a backfill processes between progress checkpoints.
STEP_BYTES = 32 << 30


@dataclass(frozen=True)
class MatchFolders:
    """Input and output roots of the match job. The logs may share a root; each output needs its own.

    ``log_suffix`` excludes index files and files that a collector is still writing.
    """

    conversion_root: str
    bid_root: str
    matched_root: str
    unmatched_root: str
    quarantine_root: str
    log_suffix: str = LOG_SUFFIX
    max_matched_files: int = 20

    def __post_init__(self):
        output_roots = {
            root.rstrip("/")
            for root in (self.matched_root, self.unmatched_root, self.quarantine_root)
        }
        if (
            len(
                output_roots
                - {self.conversion_root.rstrip("/"), self.bid_root.rstrip("/")}
            )
            < 3
        ):
            raise ValueError(
                "each output is replaced hour by hour and needs a root of its own"
            )

    @classmethod
    def under(cls, root: str) -> "MatchFolders":
        """Build a layout with all five roots as subfolders of ``root``."""
        return cls(
            *(
                f"{root}/{name}"
                for name in (
                    "conversions",
                    "bids",
                    "matched",
                    "unmatched",
                    "quarantine",
                )
            )
        )

    @property
    def conversions(self) -> HourFolders:
        return conversion_folders(self.conversion_root, self.log_suffix)

    @property
    def bids(self) -> HourFolders:
        return bid_folders(self.bid_root, self.log_suffix)

    @property
    def matched(self) -> HourFolders:
        return HourFolders(self.matched_root, max_files=self.max_matched_files)

    @property
    def unmatched(self) -> HourFolders:
        return HourFolders(self.unmatched_root)

    @property
    def quarantine(self) -> Quarantine:
        return Quarantine(self.quarantine_root)


@dataclass(frozen=True)
class MatchOptions:
    """Options for bid selection, and for whether a short line fails its hour (``strict``) or is only quarantined.

    A compressed file is read by a single task. If a log consists of a few huge files, ``parse_tasks``
    repartitions the lines across that many tasks before parsing, at the cost of a shuffle.
    """

    lookback: int = DEFAULT_LOOKBACK
    include_current_hour: bool = True
    slot_type: str = VIDEO_SLOT_TYPE
    strict: bool = False
    parse_tasks: int | None = None

    def __post_init__(self):
        validate_lookback(self.lookback, self.min_lag)

    @property
    def min_lag(self) -> int:
        return 0 if self.include_current_hour else 1

    def bid_hours(self, hours: list[str]) -> list[str]:
        """List the bid log hours that a run over ``hours`` reads."""
        return lookback_hours(hours, self.lookback, self.min_lag)


@dataclass(frozen=True)
class HourReport:
    """Line counts for one hour. ``short_bids`` covers the lookback window; a failed hour keeps its old output."""

    hour: str
    conversion_lines: int
    short_conversions: int
    short_bids: int
    failed: bool
    matched_lines: int
    unmatched_lines: int


class MatchOutput(NamedTuple):
    """Output lines and their statistics, which are computed without materializing the lines."""

    lines: DataFrame
    census: Census


class ShortLinesError(Exception):
    """Raised when a strict run finds short lines, after they have been quarantined."""


def match_hour(
    spark: SparkSession,
    folders: MatchFolders,
    hour: str,
    options: MatchOptions = MatchOptions(),
) -> HourReport:
    """Match one hour (``yyyyMMddHH``). Raises :class:`ShortLinesError` if it fails strict validation."""
    (report,) = match_hours(spark, folders, [hour], options)
    if report.failed:
        raise ShortLinesError(
            f"{hour}: {report.short_conversions} short conversions, {report.short_bids} short bids"
        )
    return report


def match_hours(
    spark: SparkSession,
    folders: MatchFolders,
    hours: list[str],
    options: MatchOptions = MatchOptions(),
) -> list[HourReport]:
    """Match any set of hours in a single pass that reads each input file once."""
    folders.conversions.require(spark)
    folders.bids.require(spark)
    logs = folders.conversions.read(spark, hours), folders.bids.read(
        spark, options.bid_hours(hours)
    )
    if options.parse_tasks:
        logs = [log.repartition(options.parse_tasks) for log in logs]
    return match_logs(*logs, folders, hours, options)


def match_backfill(
    spark: SparkSession,
    folders: MatchFolders,
    first: str | None = None,
    last: str | None = None,
    options: MatchOptions = MatchOptions(),
    progress: str | None = None,
    step_bytes: int = STEP_BYTES,
) -> list[HourReport]:
    """Match the hours from ``first`` to ``last``, defaulting to the full range of the conversion log.

    A restart with the same ``progress`` folder skips completed hours and processes the rest.
    """
    steps = iter_pending_steps(
        spark, progress, hour_sizes(spark, folders, first, last, options), step_bytes
    )
    return [
        report
        for hours in steps
        for report in match_hours(spark, folders, hours, options)
    ]


def hour_sizes(
    spark: SparkSession,
    folders: MatchFolders,
    first: str | None,
    last: str | None,
    options: MatchOptions,
) -> dict[str, int]:
    """Return input bytes per hour in the range: its conversions plus any bids not counted for an earlier hour.

    If either bound is ``None``, only hours with a conversion folder are included.
    """
    folders.conversions.require(spark)
    hours = (
        folders.conversions.hours(spark)
        if first is None or last is None
        else hours_between(first, last)
    )
    start = datetime.min if first is None else parse_hour(first)
    end = datetime.max if last is None else parse_hour(last)
    conversion_sizes = folders.conversions.sizes(
        spark, [hour for hour in hours if start <= parse_hour(hour) <= end]
    )
    bid_sizes = folders.bids.sizes(spark, options.bid_hours(list(conversion_sizes)))
    return {
        hour: size
        + sum(bid_sizes.pop(bid_hour, 0) for bid_hour in options.bid_hours([hour]))
        for hour, size in conversion_sizes.items()
    }


def match_logs(
    conversion_log: DataFrame,
    bid_log: DataFrame,
    folders: MatchFolders,
    hours: list[str],
    options: MatchOptions = MatchOptions(),
    as_scheduled: bool = False,
) -> list[HourReport]:
    """Match ``hours`` from two log tables and overwrite those hours' output, even if the result is empty.

    With ``as_scheduled``, each hour uses only the lines that had landed when its scheduled run began.
    """
    hours = sorted(set(hours))
    bid_hours = options.bid_hours(hours)
    decoded = decode_conversions(conversion_log.filter(in_hours(hours)))

    with cached(
        decoded.select("uuid", "hour", "landed_at", *REJECT_COLUMNS)
    ) as conversions:
        valid_conversions, short_conversions = _count_by_hour(
            conversions, isnull("reason")
        )
        bids_and_rejects = _video_bids_and_rejects(
            bid_log.filter(in_hours(bid_hours)), options.slot_type
        )
        with cached(
            thin_by_key(
                bids_and_rejects,
                conversions,
                "uuid",
                valid_conversions.total() + short_conversions.total(),
            )
        ) as bids:
            _, short_by_bid_hour = _count_by_hour(bids, isnull("reason"))
            short_bids = {
                hour: sum(
                    short_by_bid_hour[bid_hour]
                    for bid_hour in options.bid_hours([hour])
                )
                for hour in hours
            }
            valid_hours = [
                hour
                for hour in hours
                if not (options.strict and short_conversions[hour] + short_bids[hour])
            ]
            (matched_counts, unmatched_counts), *_ = run_concurrently(
                conversion_log.sparkSession,
                lambda: _write_outputs(
                    *_build_outputs(
                        conversions, bids, valid_hours, options, as_scheduled
                    ),
                    folders,
                    valid_hours,
                ),
                lambda: folders.quarantine.replace(
                    CONVERSION_LOG, filter_rejected_lines(conversions), hours
                ),
                lambda: folders.quarantine.replace(
                    BID_LOG, filter_rejected_lines(bids), bid_hours
                ),
            )
    return [
        HourReport(
            hour,
            conversion_lines=valid_conversions[hour] + short_conversions[hour],
            short_conversions=short_conversions[hour],
            short_bids=short_bids[hour],
            failed=hour not in valid_hours,
            matched_lines=matched_counts[hour],
            unmatched_lines=unmatched_counts[hour],
        )
        for hour in hours
    ]


def split_by_match(
    conversions: DataFrame, windowed_bids: DataFrame
) -> tuple[MatchOutput, MatchOutput]:
    """Split conversions into matched and unmatched lines, given bids annotated with the hours they can match.

    The join output can be far larger than both logs, so it is evaluated only once, on write. Its row count
    is derived from per-key counts, and the unmatched lines come from an anti join. Pass cached inputs.
    """
    bid_counts = count_serving_bids(windowed_bids)
    conversion_counts = conversions.groupBy(
        *KEY_AND_HOUR, "pday", "phour", starts_with_bom().alias("marked")
    ).count()
    grouped = conversion_counts.join(bid_counts, KEY_AND_HOUR, "left").groupBy(
        isnotnull("bids"), "pday", "phour", "marked"
    )
    counts, joined, unmatched = run_concurrently(
        conversions.sparkSession,
        grouped.agg(F.sum(col("count") * coalesce("bids", lit(1)))).collect,
        lambda: join_bids(conversions, windowed_bids, "inner"),
        lambda: lookup_join(conversions, bid_counts, KEY_AND_HOUR, "left_anti"),
    )
    return (
        MatchOutput(
            matched_lines(joined),
            Census.of_counts(count for is_matched, *count in counts if is_matched),
        ),
        MatchOutput(
            unmatched,
            Census.of_counts(count for is_matched, *count in counts if not is_matched),
        ),
    )


def _video_bids_and_rejects(bid_log: DataFrame, slot_type: str) -> DataFrame:
    """Return candidate bids together with rejected lines (with a null join key), so the log is scanned once."""
    is_rejected = isnotnull("reason")
    return (
        decode_bids(bid_log)
        .filter(is_rejected | is_video(slot_type))
        .withColumns(
            {
                "uuid": when(~is_rejected, col("uuid")),
                "line": when(is_rejected, col("line")),
            }
        )
        .select("uuid", "bid_hour", "bid", "landed_at", *REJECT_COLUMNS)
    )


def _build_outputs(
    conversions: DataFrame,
    bids: DataFrame,
    hours: list[str],
    options: MatchOptions,
    as_scheduled: bool,
) -> tuple[MatchOutput, MatchOutput]:
    conversions = filter_valid_lines(conversions).filter(in_hours(hours))
    windowed_bids = with_served_hours(
        filter_valid_lines(bids), options.lookback, options.min_lag
    )
    if as_scheduled:
        first_available_hour = (
            timestamp_to_hour_number(col("landed_at")) - MATCH_DELAY_HOURS + 1
        )
        conversions = conversions.filter(col("hour") >= first_available_hour)
        windowed_bids = windowed_bids.withColumn(
            "first_hour", greatest("first_hour", first_available_hour)
        )
    return split_by_match(conversions, windowed_bids)


def _write_outputs(
    matched: MatchOutput,
    unmatched: MatchOutput,
    folders: MatchFolders,
    hours: list[str],
) -> tuple[Counter, Counter]:
    """Overwrite both outputs and return their line counts. Each keeps its old files until its write completes."""
    spark = matched.lines.sparkSession
    run_concurrently(
        spark,
        lambda: folders.matched.replace(matched.lines, hours, matched.census),
        lambda: folders.unmatched.replace(unmatched.lines, hours, unmatched.census),
    )
    for output in (folders.matched, folders.unmatched):
        output.mark_complete(spark, hours)
    return matched.census.lines, unmatched.census.lines


def _count_by_hour(df: DataFrame, condition: Column) -> tuple[Counter, Counter]:
    """Count the rows that do and do not satisfy ``condition`` in each hour."""
    counts = {True: Counter(), False: Counter()}
    for is_satisfied, pday, phour, count in (
        df.groupBy(condition, "pday", "phour").count().collect()
    ):
        counts[is_satisfied][pday + phour] = count
    return counts[True], counts[False]
