"""Match quality reports.

No report materializes the matching pairs. Both logs are first aggregated to counts per key and hour,
which reduces even the most skewed key to one row per hour, and the counts are then multiplied.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    row_number,
    sequence,
    transform,
    when,
    zeroifnull,
)

from bidweave.functions.clock import hour_partition_columns
from bidweave.operators.logs import is_video
from bidweave.operators.match import (
    DEFAULT_LOOKBACK,
    KEY_AND_HOUR,
    explode_served_hours,
)

# Length of a block of hours, in lookback windows. With N windows per block, about 1 bid in N is copied to a second.
LOOKBACKS_PER_BLOCK = 4


def match_rate(
    conversions: DataFrame, bids: DataFrame, lookback: int = DEFAULT_LOOKBACK
) -> DataFrame:
    """Compute the matched conversion count, matched line count and match rate per hour and platform."""
    return (
        _count_matches(conversions, bids, lookback, "platform")
        .groupBy("hour", "platform")
        .agg(*_sums("conversions", "matched_conversions", "matched_lines"))
        .withColumns(hour_partition_columns(col("hour")))
        .select(
            "pday",
            "phour",
            "platform",
            "conversions",
            "matched_conversions",
            "matched_lines",
            _match_rate(),
        )
    )


def fanout_top_keys(
    conversions: DataFrame,
    bids: DataFrame,
    lookback: int = DEFAULT_LOOKBACK,
    top: int = 20,
) -> DataFrame:
    """Return each day's ``top`` keys by join fan-out: the extra lines produced when several bids share a key."""
    rank_window = Window.partitionBy("pday").orderBy(desc("extra_lines"), "bid_uuid")
    return (
        _count_matches(conversions, bids, lookback, "pday")
        .filter(col("matched_lines") > 0)
        .groupBy("pday", col("uuid").alias("bid_uuid"))
        .agg(*_sums("matched_conversions", "matched_lines"))
        .withColumn("extra_lines", col("matched_lines") - col("matched_conversions"))
        .filter(col("extra_lines") > 0)
        .withColumn("key_rank", row_number().over(rank_window))
        .filter(col("key_rank") <= top)
        .select(
            "pday",
            "key_rank",
            "bid_uuid",
            "matched_conversions",
            "matched_lines",
            "extra_lines",
        )
    )


def compute_lag_profile(
    conversions: DataFrame, bids: DataFrame, max_lag: int
) -> DataFrame:
    """Compute match counts by lag, covering every lookback up to ``max_lag`` in one pass.

    Per conversion ``hour`` and ``lag``, ``pairs`` counts the pairs whose bid is ``lag`` hours older, and
    ``conversions`` counts the conversions whose nearest bid has that lag. Unmatched conversions have a null lag.
    """
    per_hour = conversions.groupBy(*KEY_AND_HOUR).agg(count("*").alias("lines"))
    per_bid_hour = bids.groupBy(col("uuid").alias("bid_uuid"), "bid_hour").agg(
        count("*").alias("bids")
    )
    lag = col("hour") - col("bid_hour")

    # Add the block to the join key so that a placeholder key does not cross join all its hours in one task.
    def to_block(hour: Column) -> Column:
        return floor(hour / (LOOKBACKS_PER_BLOCK * (max_lag + 1)))

    bid_blocks = sequence(
        to_block(col("bid_hour")), to_block(col("bid_hour") + max_lag)
    )
    join_condition = (
        (col("uuid") == col("bid_uuid"))
        & (to_block(col("hour")) == col("block"))
        & lag.between(0, max_lag)
    )
    return (
        per_hour.join(
            per_bid_hour.withColumn("block", explode(bid_blocks)),
            join_condition,
            "left",
        )
        .withColumn("lag", lag)
        .withColumn("nearest", F.min("lag").over(Window.partitionBy(*KEY_AND_HOUR)))
        .groupBy("hour", "lag")
        .agg(
            _sum_where(col("lag").eqNullSafe(col("nearest")), "lines").alias(
                "conversions"
            ),
            F.sum(col("lines") * zeroifnull("bids")).alias("pairs"),
        )
    )


def lookback_aggregates(lookback: Column) -> list[Column]:
    """Return aggregates over :func:`compute_lag_profile` output: total conversions and matches within ``lookback``."""
    within_lookback = col("lag") <= lookback
    return [
        zeroifnull(F.sum("conversions")).alias("conversions"),
        _sum_where(within_lookback, "conversions").alias("matched_conversions"),
        _sum_where(within_lookback, "pairs").alias("matched_lines"),
    ]


def lookback_sweep(
    conversions: DataFrame, bids: DataFrame, max_lookback: int = 24
) -> DataFrame:
    """Compute the daily match rate and matched line count for each lookback from 0 to ``max_lookback``."""
    return (
        compute_lag_profile(conversions, bids, max_lookback)
        .withColumns(hour_partition_columns(col("hour")))
        .withColumn("lookback_hours", explode(sequence(lit(0), lit(max_lookback))))
        .groupBy("pday", "lookback_hours")
        .agg(*lookback_aggregates(col("lookback_hours")))
        .select("*", _match_rate())
    )


def classify_unmatched(
    conversions: DataFrame, all_bids: DataFrame, lookback: int = DEFAULT_LOOKBACK
) -> DataFrame:
    """Assign a reason to each unmatched key and hour, based on the key's bids across all slot types and hours.

    ``lag_hours`` is the lag to the nearest video bid before the lookback window or, if there is none, after it.
    """
    per_hour = conversions.groupBy(*KEY_AND_HOUR).agg(count("*").alias("conversions"))
    history = all_bids.groupBy("uuid").agg(
        collect_set(when(is_video(), col("bid_hour"))).alias("video_hours")
    )
    lags = transform("video_hours", lambda bid_hour: col("hour") - bid_hour)
    reason = (
        when(isnotnull("behind"), "bid_too_old")
        .when(isnotnull("ahead"), "bid_later")
        .when(isnotnull("video_hours"), "not_video")
        .otherwise("no_bid")
    )
    return (
        per_hour.join(history, "uuid", "left")
        .withColumn("behind", array_min(F.filter(lags, lambda lag: lag >= 0)))
        .filter(isnull("behind") | (col("behind") > lookback))
        .withColumn("ahead", array_max(F.filter(lags, lambda lag: lag < 0)))
        .withColumns(hour_partition_columns(col("hour")))
        .select(
            "pday",
            "phour",
            col("uuid").alias("bid_uuid"),
            "conversions",
            reason.alias("reason"),
            coalesce("behind", "ahead").cast("bigint").alias("lag_hours"),
        )
    )


def _count_matches(
    conversions: DataFrame, bids: DataFrame, lookback: int, *group_cols: str
) -> DataFrame:
    per_hour = conversions.groupBy(*KEY_AND_HOUR, *group_cols).agg(
        count("*").alias("conversions")
    )
    bid_counts = (
        explode_served_hours(bids, lookback)
        .groupBy(*KEY_AND_HOUR)
        .agg(count("*").alias("bids"))
    )
    return per_hour.join(bid_counts, KEY_AND_HOUR, "left").withColumns(
        {
            "matched_conversions": when(
                isnotnull("bids"), col("conversions")
            ).otherwise(0),
            "matched_lines": col("conversions") * zeroifnull("bids"),
        }
    )


def _sums(*col_names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in col_names]


def _sum_where(condition: Column, col_name: str) -> Column:
    return F.sum(when(condition, col(col_name)).otherwise(0))


def _match_rate() -> Column:
    return (col("matched_conversions") / col("conversions")).alias("match_rate")
