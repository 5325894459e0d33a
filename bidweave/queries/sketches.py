"""Approximate queries backed by compact stored sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from bidweave.execution import run_concurrently
from bidweave.operators import sketches
from bidweave.operators.key_filter import KeyFilter
from bidweave.operators.logs import parse_bids
from bidweave.queries.inputs import read_conversions_and_bids
from bidweave.sources.tables import BID_LOG, read_effects, read_logs, read_table
from bidweave.sources.workspace import materialize, new_scratch_path


def approx_bid_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of all conversion keys and count the video bids that pass it, per uuid."""
    conversions, bids = read_conversions_and_bids(spark, data_dir)
    filter_path = new_scratch_path(spark, "key-filter")
    KeyFilter.build(conversions, "uuid").save(filter_path)
    candidate_bids = KeyFilter.load(spark, filter_path).keep(
        bids.select("uuid"), "uuid"
    )
    return candidate_bids.groupBy("uuid").agg(count("*").alias("video_bids"))


def approx_campaign_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a sketch per campaign and day, then estimate daily and cumulative distinct users."""
    user_sketches = materialize(
        sketches.campaign_user_sketches(read_effects(spark, data_dir)),
        "campaign-sketches",
    )
    return sketches.campaign_user_estimates(user_sketches)


def approx_tag_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize sketches per tag key and per platform, then estimate distinct users for each pair."""
    effects = read_effects(spark, data_dir)
    tag_sketches, platform_sketches = run_concurrently(
        spark,
        lambda: materialize(sketches.tag_sketches(effects), "tag-sketches"),
        lambda: materialize(sketches.platform_sketches(effects), "platform-sketches"),
    )
    return sketches.tag_platform_estimates(tag_sketches, platform_sketches)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate paid price quantiles per day, platform and slot type."""
    return sketches.price_quantiles(parse_bids(read_table(spark, data_dir, BID_LOG)))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters in the inputs, such as placeholder uuids and cloned user ids."""
    return sketches.find_heavy_hitters(
        sketches.shuffle_key_values(
            *read_logs(spark, data_dir), read_effects(spark, data_dir)
        )
    )
