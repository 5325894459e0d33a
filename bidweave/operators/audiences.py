"""Audience reports on users, their tag keys, and the advertisers that reached them.

A *user* is a pyid that is neither null nor empty. The reports start from one row per user, whose
size is bounded by the tag vocabulary regardless of how many source rows the user has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    explode,
    isnotnull,
    lag,
    lit,
    row_number,
    size,
    sort_array,
)

from bidweave.functions.clock import parse_day, format_day
from bidweave.functions.tags import tag_list_difference, split_tag_list, to_tag_list
from bidweave.operators.cooccurrence import count_cooccurrences
from bidweave.operators.rollup import aggregate_measures_and_tags
from bidweave.sources.workspace import materialize


def filter_user_rows(effects: DataFrame) -> DataFrame:
    """Keep rows with a non-null, non-empty ``pyid``."""
    return effects.filter(col("pyid") != "")


def aggregate_user_tags(effects: DataFrame) -> DataFrame:
    """Return one row per user, with their keys as a tag list (``pytags``) and a sorted array (``tags``)."""
    user_rows = filter_user_rows(effects).withColumn("source_rows", lit(1))
    user_tags = aggregate_measures_and_tags(
        user_rows, ["pyid"], ["source_rows"]
    ).withColumn("tags", split_tag_list("pytags"))
    return user_tags.select(
        "pyid",
        "pytags",
        size("tags").cast("bigint").alias("tag_count"),
        "source_rows",
        "tags",
    )


def aggregate_user_clients(effects: DataFrame, measure: str = "imp") -> DataFrame:
    """Collect each user's sorted, distinct ``clients`` from rows where ``measure`` is positive."""
    user_rows = filter_user_rows(effects).filter(
        isnotnull("client_id") & (col(measure) > 0)
    )
    return user_rows.groupBy("pyid").agg(
        sort_array(collect_set("client_id")).alias("clients")
    )


def tag_dictionary(effects: DataFrame) -> DataFrame:
    """Return the row count, user count, and first and last day seen for each cleaned tag key."""
    tag_list_stats = effects.groupBy(to_tag_list("pytags").alias("keys")).agg(
        count("*").alias("source_rows"),
        F.min(parse_day()).alias("first_day"),
        F.max(parse_day()).alias("last_day"),
    )
    row_tags = tag_list_stats.withColumn("tag_key", explode(split_tag_list("keys")))
    user_tags = aggregate_user_tags(effects).select(
        explode("tags").alias("tag_key"), lit(True).alias("is_user")
    )
    return (
        row_tags.unionByName(user_tags, allowMissingColumns=True)
        .groupBy("tag_key")
        .agg(
            F.sum("source_rows").alias("source_rows"),
            count("is_user").alias("users"),
            format_day(F.min("first_day")).alias("first_day"),
            format_day(F.max("last_day")).alias("last_day"),
        )
    )


def compute_tag_changes(effects: DataFrame) -> DataFrame:
    """Return the tag keys added and removed per user and day, relative to the user's previous active day."""
    user_window = Window.partitionBy("pyid").orderBy("pday")
    return (
        aggregate_measures_and_tags(filter_user_rows(effects), ["pyid", "pday"])
        .withColumns(
            {
                "previous_day": lag("pday").over(user_window),
                "earlier": lag("pytags", default="").over(user_window),
            }
        )
        .filter(col("pytags") != col("earlier"))
        .select(
            "pyid",
            "pday",
            "previous_day",
            tag_list_difference("pytags", "earlier").alias("added"),
            tag_list_difference("earlier", "pytags").alias("removed"),
        )
    )


def build_tag_profiles(effects: DataFrame) -> DataFrame:
    """Return the first day, last day and number of active days for each user and tag key."""
    return (
        aggregate_measures_and_tags(filter_user_rows(effects), ["pyid", "pday"])
        .withColumn("day", parse_day())
        .repartition("pyid")
        .select("pyid", "day", explode(split_tag_list("pytags")).alias("tag_key"))
        .groupBy("pyid", "tag_key")
        .agg(
            format_day(F.min("day")).alias("first_day"),
            format_day(F.max("day")).alias("last_day"),
            count("*").alias("active_days"),
        )
    )


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """Merge profiles into one row per user and tag key. The input profiles must cover disjoint days."""
    return profiles.groupBy("pyid", "tag_key").agg(
        format_day(F.min(parse_day("first_day"))).alias("first_day"),
        format_day(F.max(parse_day("last_day"))).alias("last_day"),
        F.sum("active_days").alias("active_days"),
    )


def find_top_tags(effects: DataFrame, min_users: int = 5, top_n: int = 10) -> DataFrame:
    """Return each advertiser's ``top_n`` tag keys, ranked by lift among the users it reached."""
    users = materialize(
        aggregate_user_tags(effects)
        .select("pyid", "tags")
        .join(aggregate_user_clients(effects), "pyid", "left"),
        "users",
    )
    user_tags = users.withColumn("tag_key", explode("tags"))
    tag_user_counts = user_tags.groupBy("tag_key").agg(count("*").alias("tag_users"))
    audience_sizes = (
        users.select(explode("clients").alias("client_id")).groupBy("client_id").count()
    )

    # Within an advertiser, this ratio sorts the same as lift; 25 decimal places distinguish any two unequal ratios.
    tag_share = col("users").cast("decimal(25,12)") / col("tag_users").cast(
        "decimal(12,0)"
    )
    rank_window = Window.partitionBy("client_id").orderBy(
        tag_share.desc(), desc("users"), "tag_key"
    )
    lift = (col("users") / col("count")) / (
        col("tag_users") / users.select(count("*")).scalar()
    )
    return (
        user_tags.select("tag_key", explode("clients").alias("client_id"))
        .groupBy("client_id", "tag_key")
        .agg(count("*").alias("users"))
        .filter(col("users") >= min_users)
        .join(tag_user_counts, "tag_key")
        .withColumn("tag_rank", row_number().over(rank_window))
        .filter(col("tag_rank") <= top_n)
        .join(audience_sizes, "client_id")
        .select("client_id", "tag_rank", "tag_key", "users", lift.alias("lift"))
    )


def compute_tag_affinity(effects: DataFrame, min_users: int = 5) -> DataFrame:
    """Compute Jaccard similarity and lift for each pair of tag keys shared by at least ``min_users`` users."""
    users = materialize(aggregate_user_tags(effects).select("pyid", "tags"), "users")
    expected_overlap = (
        col("users_a") / users.select(count("*")).scalar() * col("users_b")
    )
    return (
        count_cooccurrences(users, "tags", min_users)
        .withColumnsRenamed({"item_a": "tag_a", "item_b": "tag_b"})
        .withColumns(
            {"jaccard": _jaccard(), "lift": col("users_both") / expected_overlap}
        )
    )


def compute_audience_overlap(effects: DataFrame) -> DataFrame:
    """Compute shared user counts and Jaccard similarity for each pair of advertisers with overlapping audiences."""
    return (
        count_cooccurrences(
            materialize(aggregate_user_clients(effects), "users"), "clients"
        )
        .withColumnsRenamed({"item_a": "client_a", "item_b": "client_b"})
        .withColumn("jaccard", _jaccard())
    )


def _jaccard() -> Column:
    return col("users_both") / (col("users_a") + col("users_b") - col("users_both"))
