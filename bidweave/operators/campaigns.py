"""Campaign reports over the effect table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    lag,
    lit,
    map_from_entries,
    nullif,
    row_number,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from bidweave.functions.clock import hour_partition_columns, to_hour_number
from bidweave.functions.tags import extract_tag_keys
from bidweave.operators.audiences import filter_user_rows
from bidweave.operators.rollup import (
    CAMPAIGN_HIERARCHY,
    MEASURES,
    MONEY_TYPE,
    total,
    total_or_zero,
)

CAMPAIGN_COLUMN = "campaign_division_id"


def compute_hierarchy_totals(effects: DataFrame) -> DataFrame:
    """Roll up daily measures, distinct users and distinct tag keys at each ``depth`` of the campaign hierarchy.

    The source is first reduced to one row per path and user or tag key. The paths of each user or key are
    then sorted, and a row counts only from the depth where its path first differs from the previous one.
    This makes the distinct counts additive, so only partial sums are exploded to the six levels.
    """
    leaf_keys = ["pday", *CAMPAIGN_HIERARCHY]
    by_user = effects.groupBy(*leaf_keys, nullif("pyid", lit("")).alias("pyid")).agg(
        *map(total, MEASURES)
    )
    by_tag = effects.select(
        *leaf_keys, explode(extract_tag_keys("pytags")).alias("tag_key")
    ).distinct()

    path_window = Window.partitionBy("pyid", "tag_key", "pday").orderBy(
        *CAMPAIGN_HIERARCHY
    )
    first_changed_depth = when(row_number().over(path_window) == 1, 0)
    for depth, name in enumerate(CAMPAIGN_HIERARCHY, 1):
        first_changed_depth = first_changed_depth.when(
            ~col(name).eqNullSafe(lag(name).over(path_window)), depth
        )

    def count_distinct_at_depth(name: str) -> Column:
        return F.sum(
            when(col("new_from") <= col("depth"), col(name)).otherwise(0)
        ).alias(name)

    return (
        by_user.unionByName(by_tag, allowMissingColumns=True)
        .withColumn("new_from", first_changed_depth)
        .groupBy(*leaf_keys, "new_from")
        .agg(
            *map(total, MEASURES),
            count("pyid").alias("users"),
            count("tag_key").alias("tag_count")
        )
        .withColumn("depth", explode(sequence(lit(0), lit(len(CAMPAIGN_HIERARCHY)))))
        .withColumns(
            {
                name: when(col("depth") > index, col(name))
                for index, name in enumerate(CAMPAIGN_HIERARCHY)
            }
        )
        .groupBy("pday", "depth", *CAMPAIGN_HIERARCHY)
        .agg(
            *map(total, MEASURES),
            count_distinct_at_depth("users"),
            count_distinct_at_depth("tag_count")
        )
    )


def compute_daily_rates(effects: DataFrame) -> DataFrame:
    """Compute buying funnel metrics per day, campaign and platform. A ratio is null when its denominator is 0."""
    cost = col("total_cost").cast("double")
    return (
        effects.groupBy("pday", CAMPAIGN_COLUMN, "sub_platform")
        .agg(*map(total_or_zero, MEASURES))
        .withColumns(
            {
                "bid_rate": try_divide("bid", col("bid") + col("unbid")),
                "win_rate": try_divide("imp", "bid"),
                "click_rate": try_divide("click", "imp"),
                "reach_rate": try_divide("reach", "click"),
                "cost_per_mille": try_divide(cost * 1000, "imp"),
                "cost_per_click": try_divide(cost, "click"),
            }
        )
    )


def compute_frequency_distribution(effects: DataFrame) -> DataFrame:
    """Count the users with exactly, and at least, each impression frequency per campaign."""
    frequency_window = Window.partitionBy(CAMPAIGN_COLUMN).orderBy(desc("frequency"))
    return (
        filter_user_rows(effects)
        .groupBy(CAMPAIGN_COLUMN, "pyid")
        .agg(F.sum("imp").alias("frequency"), total("click"), total("total_cost"))
        .filter(col("frequency") >= 1)
        .groupBy(CAMPAIGN_COLUMN, "frequency")
        .agg(
            count("*").alias("users"),
            total_or_zero("click"),
            total_or_zero("total_cost"),
        )
        .withColumn("users_at_least", F.sum("users").over(frequency_window))
        .select(
            CAMPAIGN_COLUMN,
            "frequency",
            "users",
            "users_at_least",
            "click",
            "total_cost",
        )
    )


def compute_person_reach(effects: DataFrame, clusters: DataFrame) -> DataFrame:
    """Compute user-level reach, person-level reach and average impressions per person for each campaign.

    ``clusters`` is the result of ``identity.build_device_clusters``; an unclustered user counts as one person.
    """
    return (
        filter_user_rows(effects)
        .filter(col("imp") > 0)
        .groupBy("pyid", CAMPAIGN_COLUMN)
        .agg(total("imp"))
        .join(clusters.select("pyid", "cluster_id"), "pyid", "left")
        .groupBy(CAMPAIGN_COLUMN)
        .agg(
            total("imp"),
            count("*").alias("users"),
            count_distinct(coalesce("cluster_id", "pyid")).alias("persons"),
        )
        .withColumn("person_frequency", col("imp") / col("persons"))
    )


def compute_spend_pacing(effects: DataFrame) -> DataFrame:
    """Compute each campaign's hourly, day-to-date and trailing 24-hour spend for every hour of its active days."""
    hour_of_day = col("phour").cast("int")
    daily_costs = (
        effects.groupBy(CAMPAIGN_COLUMN, "pday", "phour")
        .agg(total("total_cost"))
        .repartition(CAMPAIGN_COLUMN)
        .groupBy(CAMPAIGN_COLUMN, "pday")
        .agg(
            map_from_entries(collect_list(struct(hour_of_day, "total_cost"))).alias(
                "costs"
            )
        )
    )
    hourly_costs = daily_costs.withColumn(
        "offset", explode(sequence(lit(0), lit(23)))
    ).select(
        CAMPAIGN_COLUMN,
        (to_hour_number("pday", lit("00")) + col("offset")).alias("hour"),
        zeroifnull(try_element_at("costs", "offset")).alias("hour_cost"),
    )
    day_to_date_window = Window.partitionBy(CAMPAIGN_COLUMN, "pday").orderBy("hour")
    trailing_24h_window = (
        Window.partitionBy(CAMPAIGN_COLUMN)
        .orderBy("hour")
        .rangeBetween(-23, Window.currentRow)
    )
    return hourly_costs.withColumns(hour_partition_columns(col("hour"))).select(
        CAMPAIGN_COLUMN,
        "pday",
        "phour",
        "hour_cost",
        F.sum("hour_cost")
        .over(day_to_date_window)
        .cast(MONEY_TYPE)
        .alias("day_cost_so_far"),
        F.sum("hour_cost")
        .over(trailing_24h_window)
        .cast(MONEY_TYPE)
        .alias("trailing_24h_cost"),
    )
