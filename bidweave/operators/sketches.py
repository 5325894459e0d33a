"""Approximate aggregations using sketches, whose size is bounded regardless of data volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from bidweave.operators.audiences import filter_user_rows, aggregate_user_tags
from bidweave.operators.logs import parse_bids, parse_conversions
from bidweave.operators.tiles import TILE, split_into_blocks, partition_by_tile
from bidweave.sources.tables import BID_LOG, CONVERSION_LOG

# 16 KiB per sketch at most, with a standard error of 0.8 percent.
HLL_BITS = 14
# 256 KiB per stored sketch at most, with a standard error of 0.55 percent.
THETA_BITS = 15
# Number of platform sketches that one task intersects with its block of tag sketches.
PLATFORMS_PER_TILE = 64
TAGS_PER_TILE = 256
# Price quantiles have a relative rank error of at most 1/1000.
QUANTILE_ACCURACY = 1000
# Counters per frequent-items sketch; the estimation error is below 0.05 percent of the total.
TRACKED_ITEMS = 6000
# Number of tasks that pre-merge the per-partition sketches before the final merge.
MERGE_TASKS = 256


def campaign_user_sketches(effects: DataFrame) -> DataFrame:
    """Aggregate impressions and a HyperLogLog sketch of reached users per campaign and day."""
    return (
        filter_user_rows(effects)
        .filter(col("imp") > 0)
        .groupBy("campaign_division_id", "pday")
        .agg(
            F.sum("imp").alias("imp"), hll_sketch_agg("pyid", HLL_BITS).alias("sketch")
        )
    )


def campaign_user_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct users from the output of :func:`campaign_user_sketches`."""
    cumulative_window = Window.partitionBy("campaign_division_id").orderBy("pday")
    return sketches.select(
        "campaign_division_id",
        "pday",
        "imp",
        hll_sketch_estimate("sketch").alias("day_users"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "users_to_date"
        ),
    )


def tag_sketches(effects: DataFrame) -> DataFrame:
    """Build a theta sketch of users for each tag key."""
    user_tags = aggregate_user_tags(effects).select(
        "pyid", explode("tags").alias("tag_key")
    )
    return user_tags.groupBy("tag_key").agg(
        theta_sketch_agg("pyid", THETA_BITS).alias("tag_sketch")
    )


def platform_sketches(effects: DataFrame) -> DataFrame:
    """Build a theta sketch of users for each platform."""
    user_platforms = (
        filter_user_rows(effects)
        .filter(isnotnull("sub_platform"))
        .select("pyid", "sub_platform")
        .distinct()
    )
    return user_platforms.groupBy("sub_platform").agg(
        theta_sketch_agg("pyid", THETA_BITS).alias("platform_sketch")
    )


def tag_platform_estimates(tags: DataFrame, platforms: DataFrame) -> DataFrame:
    """Estimate distinct users per tag key and platform by intersecting the two stored sketch tables.

    The result is a full cross join, computed tile by tile. Each sketch is replicated only to the tiles
    in its own row or column, so neither side is broadcast and no task holds more than one tile.
    """
    tag_tiles, platform_tiles = partition_by_tile(
        split_into_blocks(tags, "tag_key", lit(1), TAGS_PER_TILE),
        split_into_blocks(platforms, "sub_platform", lit(1), PLATFORMS_PER_TILE),
    )
    user_count = theta_sketch_estimate(
        theta_intersection("tag_sketch", "platform_sketch")
    )
    return tag_tiles.join(platform_tiles.hint("merge"), TILE).select(
        "tag_key", "sub_platform", user_count.alias("users")
    )


def price_quantiles(bids: DataFrame) -> DataFrame:
    """Count priced bids and approximate their median, p90 and p99 price per day, platform and slot type."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    prices = percentile_approx(
        "paid_price", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        bids.dropna(subset=["adslot_type", "paid_price"])
        .groupBy("pday", "platform", "adslot_type")
        .agg(
            count("*").alias("bids"),
            *(prices[index].alias(name) for index, name in enumerate(quantiles))
        )
    )


def shuffle_key_values(
    conversion_log: DataFrame, bid_log: DataFrame, effects: DataFrame
) -> DataFrame:
    """Return the shuffle keys of the match and rollup jobs as ``key_value``, labeled by ``source`` table."""
    conversions = parse_conversions(conversion_log).select(lit(CONVERSION_LOG), "uuid")
    bids = parse_bids(bid_log).select(lit(BID_LOG), "uuid")
    users = effects.filter(isnotnull("pyid")).select(lit("effect_base"), "pyid")
    return conversions.union(bids).union(users).toDF("source", "key_value")


def find_heavy_hitters(key_values: DataFrame) -> DataFrame:
    """Find each ``key_value`` that accounts for at least 1 percent of the rows of its ``source``.

    Values below 0.5 percent are never returned. Only sketches are shuffled, not the raw values.
    """
    merged_sketches = (
        key_values.groupBy("source", spark_partition_id() % MERGE_TASKS)
        .agg(
            count("*").alias("total"),
            call_function(
                "approx_top_k_accumulate", col("key_value"), lit(TRACKED_ITEMS)
            ).alias("sketch"),
        )
        .groupBy("source")
        .agg(
            F.sum("total").alias("total"),
            call_function(
                "approx_top_k_combine", col("sketch"), lit(TRACKED_ITEMS)
            ).alias("sketch"),
        )
    )
    # At most 200 values can reach 0.5 percent each; the threshold is midway between 0.5 and 1 percent.
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(200))
    return (
        merged_sketches.select("source", inline(top_k), "total")
        .toDF("source", "key_value", "occurrences", "total")
        .filter(col("occurrences") >= 0.0075 * col("total"))
    )
