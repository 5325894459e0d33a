"""Reprocessing of hours with late-arriving files that landed after the scheduled match began."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, lit, sequence

from bidweave.functions.clock import (
    hour_partition_columns,
    to_hour_number,
    timestamp_to_hour_number,
)
from bidweave.periods import MATCH_DELAY_HOURS, parse_hour
from bidweave.plans.match import HourReport, MatchFolders, MatchOptions, match_hours
from bidweave.sources.hour_folders import HOUR_COLUMNS, distinct_hours


def input_readiness(
    conversion_files: DataFrame,
    bid_files: DataFrame,
    options: MatchOptions = MatchOptions(),
) -> DataFrame:
    """Return the arrival time of the last input file (``ready_at``) for each conversion hour.

    ``needed_delay_hours`` is the minimum delay from the hour's start, in whole hours, for a run to see all inputs.
    Accepts log tables, or file listings from ``HourFolders.files``.
    """

    def get_latest_arrivals(
        files: DataFrame, is_conversion: bool, min_lag: int, max_lag: int
    ) -> DataFrame:
        arrivals = files.groupBy(*HOUR_COLUMNS).agg(
            F.max("landed_at").alias("landed_at")
        )
        conversion_hour = explode(
            sequence(to_hour_number() + min_lag, to_hour_number() + max_lag)
        )
        return arrivals.select(
            conversion_hour.alias("hour"),
            "landed_at",
            lit(is_conversion).alias("is_conversion"),
        )

    needed_delay = timestamp_to_hour_number(col("ready_at")) + 1 - col("hour")
    return (
        get_latest_arrivals(conversion_files, True, 0, 0)
        .union(get_latest_arrivals(bid_files, False, options.min_lag, options.lookback))
        .groupBy("hour")
        .agg(
            bool_or("is_conversion").alias("has_conversions"),
            F.max("landed_at").alias("ready_at"),
        )
        .filter("has_conversions")
        .withColumns(hour_partition_columns(col("hour")))
        .select(*HOUR_COLUMNS, "ready_at", needed_delay.alias("needed_delay_hours"))
    )


def hours_with_late_files(
    conversion_files: DataFrame,
    bid_files: DataFrame,
    options: MatchOptions = MatchOptions(),
    since: str | None = None,
) -> list[str]:
    """List the conversion hours with a late conversion file, or a late bid file in their lookback window.

    If ``since`` is given, only files that landed in or after that hour count as late.
    """
    late_hours = input_readiness(conversion_files, bid_files, options).filter(
        col("needed_delay_hours") > MATCH_DELAY_HOURS
    )
    if since is not None:
        late_hours = late_hours.filter(
            col("ready_at") >= lit(parse_hour(since).isoformat()).cast("timestamp_ntz")
        )
    return distinct_hours(late_hours)


def rerun_late_hours(
    spark: SparkSession,
    folders: MatchFolders,
    options: MatchOptions = MatchOptions(),
    since: str | None = None,
) -> list[HourReport]:
    """Rerun the match only for hours with late files, based on file modification times.

    Pass the hour of the previous call as ``since`` to skip the hours it already reprocessed.
    """
    late_hours = hours_with_late_files(
        folders.conversions.files(spark), folders.bids.files(spark), options, since
    )
    return match_hours(spark, folders, late_hours, options)
