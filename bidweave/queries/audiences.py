"""Queries on users, tags and advertiser audiences."""

from pyspark.sql import DataFrame, SparkSession

from bidweave.operators import audiences
from bidweave.operators.campaigns import compute_person_reach
from bidweave.operators.identity import build_device_clusters
from bidweave.operators.logs import parse_bids
from bidweave.plans.profiles import apply_days, profile_table
from bidweave.sources.day_folders import distinct_days
from bidweave.sources.tables import BID_LOG, read_effects, read_table
from bidweave.sources.workspace import new_scratch_path


def tag_union_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's distinct valid tag keys across all days and campaigns."""
    return audiences.aggregate_user_tags(read_effects(spark, data_dir)).drop("tags")


def tag_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid tag key with its row count, user count, and first and last day seen."""
    return audiences.tag_dictionary(read_effects(spark, data_dir))


def user_tag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag keys added or removed for each user since their previous active day."""
    return audiences.compute_tag_changes(read_effects(spark, data_dir))


def user_tag_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load profiles for all but the last two days, upsert those one at a time, and return the table."""
    effects = read_effects(spark, data_dir)
    table = profile_table(spark, new_scratch_path(spark, "profiles"))
    days = distinct_days(effects)
    apply_days(table, effects, days[:-2])
    for day in days[-2:]:
        apply_days(table, effects, [day])
    return table.read().drop("bucket")


def client_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tag keys by lift in each advertiser's audience."""
    return audiences.find_top_tags(read_effects(spark, data_dir))


def tag_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user co-occurrence, Jaccard similarity and lift for pairs of tag keys."""
    return audiences.compute_tag_affinity(read_effects(spark, data_dir))


def client_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap in reached users for each pair of advertisers."""
    return audiences.compute_audience_overlap(read_effects(spark, data_dir))


def user_device_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster user ids into connected components linked by shared devices."""
    return build_device_clusters(parse_bids(read_table(spark, data_dir, BID_LOG)))


def campaign_person_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute person-level reach and frequency per campaign, deduplicating user ids that share devices."""
    return compute_person_reach(
        read_effects(spark, data_dir), user_device_clusters(spark, data_dir)
    )
