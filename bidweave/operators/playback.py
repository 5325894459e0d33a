"""Playback metrics for video bids: funnel stages, unplayed impressions and start delays.

These metrics report on the match from the bid side. Conversions are first aggregated to one row per key
and bid hour that they can match, so the join never fans out a bid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    sequence,
    try_divide,
    zeroifnull,
)

from bidweave.operators.differences import compute_difference_percentiles
from bidweave.operators.match import (
    DEFAULT_LOOKBACK,
    KEY_AND_HOUR,
    explode_served_hours,
)
from bidweave.operators.skew import lookup_join
from bidweave.periods import validate_lookback
from bidweave.sources.workspace import materialize

# Player event name for each playback stage.
STAGE_EVENTS = {
    "started": "start",
    "first_quarter": "q1",
    "midpoint": "mid",
    "third_quarter": "q3",
    "completed": "complete",
    "skipped": "skip",
}
KEY_AND_BID_HOUR = ["uuid", "bid_hour"]
CAMPAIGN_DAY = ["pday", "campaign_division_id"]


def is_stage(stage: str) -> Column:
    """Return whether a conversion is the event for the given playback stage."""
    return col("event") == STAGE_EVENTS[stage]


def compute_stages_reached(
    conversions: DataFrame, lookback: int = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return one row per key and ``bid_hour`` that a conversion can match, with a flag for each stage."""
    validate_lookback(lookback)
    stage_flags = [bool_or(is_stage(stage)).alias(stage) for stage in STAGE_EVENTS]
    exploded = conversions.withColumn(
        "bid_hour", explode(sequence(col("hour") - lookback, "hour"))
    )
    return exploded.groupBy(*KEY_AND_BID_HOUR).agg(*stage_flags)


def compute_playback_funnel(
    conversions: DataFrame, bids: DataFrame, lookback: int = DEFAULT_LOOKBACK
) -> DataFrame:
    """Count the distinct keys with any playback event, and those reaching each stage, per bid day and campaign."""
    return (
        bids.select(*KEY_AND_BID_HOUR, *CAMPAIGN_DAY)
        .distinct()
        .join(compute_stages_reached(conversions, lookback), KEY_AND_BID_HOUR)
        .groupBy("uuid", *CAMPAIGN_DAY)
        .agg(*(bool_or(stage).alias(stage) for stage in STAGE_EVENTS))
        .groupBy(*CAMPAIGN_DAY)
        .agg(
            count("*").alias("playbacks"),
            *(count_if(stage).alias(stage) for stage in STAGE_EVENTS),
        )
        .withColumn("completion_rate", col("completed") / col("playbacks"))
    )


def summarize_unconverted_bids(
    conversions: DataFrame, bids: DataFrame, lookback: int = DEFAULT_LOOKBACK
) -> DataFrame:
    """Compute the count and cost of video bids with no matching conversion, per day and site."""
    bid_totals = bids.groupBy(*KEY_AND_BID_HOUR, "pday", "site").agg(
        count("*").alias("bids"), F.sum(zeroifnull("paid_price")).alias("paid")
    )
    played_keys = compute_stages_reached(conversions, lookback).select(
        *KEY_AND_BID_HOUR, lit(True).alias("played")
    )
    is_unplayed = isnull("played").cast("int")
    return (
        bid_totals.join(played_keys, KEY_AND_BID_HOUR, "left")
        .groupBy("pday", "site")
        .agg(
            F.sum("bids").alias("video_bids"),
            F.sum(col("bids") * is_unplayed).alias("unconverted_bids"),
            F.sum("paid").alias("paid_total"),
            F.sum(col("paid") * is_unplayed).alias("paid_unconverted"),
        )
    )


def mark_completed(
    conversions: DataFrame, bids: DataFrame, lookback: int = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return one row per bid, flagged if its ad was watched to the end. Pass only the bid columns you need."""
    stages_reached = compute_stages_reached(
        conversions.filter(is_stage("completed")), lookback
    )
    completions = stages_reached.select(*KEY_AND_BID_HOUR, "completed")
    return lookup_join(bids, completions, KEY_AND_BID_HOUR, "left").fillna(
        False, ["completed"]
    )


def compute_cost_per_completed_view(
    conversions: DataFrame,
    bids: DataFrame,
    effects: DataFrame,
    lookback: int = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Compute the daily cost per completed view for each campaign with a non-empty id."""
    funnel = compute_playback_funnel(
        conversions.filter(is_stage("completed")), bids, lookback
    )
    views = funnel.select(*CAMPAIGN_DAY, col("playbacks").alias("completed_views"))
    return (
        effects.select(*CAMPAIGN_DAY, "total_cost", "imp")
        .unionByName(views, allowMissingColumns=True)
        .filter(col("campaign_division_id") != "")
        .groupBy(*CAMPAIGN_DAY)
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("total_cost", "imp", "completed_views")
            )
        )
        .withColumn(
            "cost_per_view",
            try_divide(col("total_cost").cast("double"), "completed_views"),
        )
    )


def compute_completion_lift(
    conversions: DataFrame,
    bids: DataFrame,
    user_tags: DataFrame,
    lookback: int = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Compute each tag key's lift: the share of its viewers who completed an ad, divided by the overall share.

    ``user_tags`` holds each user's ``tags``, as returned by ``audiences.aggregate_user_tags``.
    """
    impressions = bids.filter(col("pyid") != "").select(*KEY_AND_BID_HOUR, "pyid")
    flagged = mark_completed(conversions, impressions, lookback)
    viewers = materialize(
        flagged.groupBy("pyid").agg(bool_or("completed").alias("completed")), "viewers"
    )
    overall_rate = viewers.select(avg(col("completed").cast("int"))).scalar()
    return (
        viewers.join(user_tags, "pyid")
        .select(explode("tags").alias("tag_key"), "completed")
        .groupBy("tag_key")
        .agg(count("*").alias("viewers"), count_if("completed").alias("completers"))
        .withColumn(
            "lift", try_divide(col("completers") / col("viewers"), overall_rate)
        )
    )


def compute_start_delays(
    conversions: DataFrame, bids: DataFrame, lookback: int = DEFAULT_LOOKBACK
) -> DataFrame:
    """Compute exact percentiles of the delay from a bid to each matching start event, per bid platform."""
    starts = conversions.filter(is_stage("started")).select(
        *KEY_AND_HOUR, col("event_ms").alias("time")
    )
    bid_times = explode_served_hours(bids, lookback).select(
        *KEY_AND_HOUR, "platform", col("bid_ms").alias("time")
    )
    percentiles = (50, 90, 99)
    delays = compute_difference_percentiles(
        starts, bid_times, KEY_AND_HOUR, "platform", percentiles
    )
    return delays.withColumnsRenamed(
        {f"p{percentile}": f"p{percentile}_ms" for percentile in percentiles}
    )
