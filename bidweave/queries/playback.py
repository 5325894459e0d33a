"""Video ad playback and conversion queries."""

from pyspark.sql import DataFrame, SparkSession

from bidweave.operators import playback
from bidweave.operators.audiences import aggregate_user_tags
from bidweave.queries.inputs import read_conversions_and_bids
from bidweave.sources.tables import read_effects


def video_playback_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count playbacks that reached each quartile, completed or were skipped, per campaign and day."""
    return playback.compute_playback_funnel(*read_conversions_and_bids(spark, data_dir))


def video_bids_unconverted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize paid video impressions with no playback events, per day and site."""
    return playback.summarize_unconverted_bids(
        *read_conversions_and_bids(spark, data_dir)
    )


def conversion_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the delay from bid to playback start, per platform."""
    return playback.compute_start_delays(*read_conversions_and_bids(spark, data_dir))


def campaign_cost_per_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's daily cost per completed view."""
    return playback.compute_cost_per_completed_view(
        *read_conversions_and_bids(spark, data_dir), read_effects(spark, data_dir)
    )


def converter_tag_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag key's completion rate lift relative to all viewers."""
    return playback.compute_completion_lift(
        *read_conversions_and_bids(spark, data_dir),
        aggregate_user_tags(read_effects(spark, data_dir))
    )
