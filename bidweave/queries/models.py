"""Machine learning queries for response prediction, segmentation and lookalike audiences."""

from pyspark.sql import DataFrame, SparkSession

from bidweave.models import lookalikes, response, segments, tag_sets
from bidweave.operators.audiences import aggregate_user_tags
from bidweave.queries.inputs import read_conversions_and_bids
from bidweave.sources.tables import read_effects
from bidweave.sources.workspace import new_scratch_path

# Models are trained on the days before the cutoff and score the remaining days.
CUTOFF_DAY = "20240302"


def click_model(
    spark: SparkSession, data_dir: str, cutoff_day: str = CUTOFF_DAY
) -> DataFrame:
    """Predict the click probability per user, day and platform from ``cutoff_day`` onward."""
    return response.predict_clicks(
        read_effects(spark, data_dir),
        cutoff_day,
        new_scratch_path(spark, "click-model"),
    )


def video_completion_model(
    spark: SparkSession, data_dir: str, cutoff_day: str = CUTOFF_DAY
) -> DataFrame:
    """Predict the playback completion probability of each video bid from ``cutoff_day`` onward."""
    conversions, bids = read_conversions_and_bids(spark, data_dir)
    return response.predict_completions(
        conversions, bids, cutoff_day, new_scratch_path(spark, "completion-model")
    )


def user_tag_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tagged users into eight segments and return each user's segment and distance to its centroid."""
    return segments.segment_users(
        aggregate_user_tags(read_effects(spark, data_dir)),
        new_scratch_path(spark, "segment-means"),
    )


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of tag keys with a minimum support of ten users and one percent of tagged users."""
    return tag_sets.find_frequent_tag_sets(
        aggregate_user_tags(read_effects(spark, data_dir))
    )


def lookalike_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each advertiser, the 100 unreached users most similar to those who clicked its ads."""
    return lookalikes.build_lookalike_audiences(read_effects(spark, data_dir))
