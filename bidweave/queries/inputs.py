"""Parsed inputs shared by several query modules."""

from pyspark.sql import DataFrame, SparkSession

from bidweave.operators.logs import parse_conversions, parse_video_bids
from bidweave.sources.tables import read_logs


def read_conversions_and_bids(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read and parse both sides of the match: conversions that have a join key, and video bids."""
    conversion_log, bid_log = read_logs(spark, data_dir)
    return parse_conversions(conversion_log), parse_video_bids(bid_log)
