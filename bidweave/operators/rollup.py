"""The effect rollup: exact sums and the union of tag keys, per user, hour, campaign path and platform."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    date_add,
    explode,
    greatest,
    lit,
    nullif,
    posexplode_outer,
    size,
    when,
    zeroifnull,
)

from bidweave.functions.clock import parse_day
from bidweave.functions.tags import (
    tag_list_difference,
    split_tag_list,
    extract_tag_keys,
    to_tag_list,
    tag_union,
)
from bidweave.operators.skew import flag_skewed_groups
from bidweave.periods import ROLLUP_DELAY_DAYS

CAMPAIGN_HIERARCHY = [
    "partner_id",
    "client_id",
    "campaign_division_id",
    "sub_campaign_division_id",
    "exe_campaign_division_id",
]
# The user comes first because sorts compare a prefix of the first key before anything else.
GROUP_KEYS = ["pyid", "pday", "phour", *CAMPAIGN_HIERARCHY, "sub_platform"]
MEASURES = ["total_cost", "unbid", "bid", "imp", "click", "reach"]
MONEY_TYPE = "decimal(28,2)"

# The rollup's columns, in the order that its readers expect.
COLUMN_TYPES = {
    "partner_id": "string",
    "total_cost": MONEY_TYPE,
    "unbid": "bigint",
    "bid": "bigint",
    "imp": "bigint",
    "click": "bigint",
    "reach": "bigint",
    "pday": "string",
    "phour": "string",
    "pyid": "string",
    "pytags": "string",
    "client_id": "string",
    "campaign_division_id": "string",
    "sub_campaign_division_id": "string",
    "exe_campaign_division_id": "string",
    "sub_platform": "string",
}
ROLLUP_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in COLUMN_TYPES.items())

# From about this many rows on, a group's sets of tag keys are not gathered in one place.
SKEWED_GROUP_ROWS = 20_000


def total(name: str) -> Column:
    """Aggregate: a measure's exact sum under its own name; null if all its values are."""
    return (
        F.sum(name).cast(MONEY_TYPE) if name == "total_cost" else F.sum(name)
    ).alias(name)


def total_or_zero(name: str) -> Column:
    """Aggregate: a measure's exact sum under its own name, with nulls counting as 0."""
    return zeroifnull(total(name)).alias(name)


def is_late() -> Column:
    """Whether an effect row was loaded after its day's scheduled rollup."""
    return col("loaded_at").cast("date") >= date_add(parse_day(), ROLLUP_DELAY_DAYS)


def aggregate_measures_and_tags(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = (),
    heavy_rows: int = SKEWED_GROUP_ROWS,
) -> DataFrame:
    """Per group of any size, the sums of ``measures`` and the tag list of ``pytags``.

    The result can be fed in again, alone or with further source rows, and gives what all source rows would.
    """
    groups = preaggregate_skewed_groups(rows, keys, measures, heavy_rows).groupBy(*keys)
    return groups.agg(tag_union("pytags").alias("pytags"), *map(total, measures))


def preaggregate_skewed_groups(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    heavy_rows: int = SKEWED_GROUP_ROWS,
) -> DataFrame:
    """A table with the groups, sums and tag keys of ``rows``, in which no group is too large for a set.

    If a sample of the key columns shows no heavy group, these are the rows as they are. Otherwise one
    pass sums ordinary groups per set of tag keys, and heavy ones per single key. A heavy group is so
    spread over tasks and bounded by the vocabulary, even if it had most of the rows.
    """
    rows = rows.select(*keys, "pytags", *measures)
    if (marked := flag_skewed_groups(rows, keys, heavy_rows)) is None:
        return rows
    pieces = when(col("is_heavy"), extract_tag_keys("pytags")).otherwise(
        array(to_tag_list("pytags"))
    )
    return (
        marked.select(
            *keys, *measures, posexplode_outer(pieces).alias("place", "pytags")
        )
        .withColumns(
            {name: when(zeroifnull("place") == 0, col(name)) for name in measures}
        )
        .groupBy(*keys, "pytags")
        .agg(count("*"), *map(total, measures))
        .select(*rows.columns)
    )


def effect_rollup(effects: DataFrame) -> DataFrame:
    """One row per combination of the nine keys, null being a value."""
    return aggregate_measures_and_tags(effects, GROUP_KEYS, MEASURES).select(
        *COLUMN_TYPES
    )


def effect_sums(effects: DataFrame) -> DataFrame:
    """The rollup without its tags, for callers that need not read the widest column."""
    return effects.groupBy(*GROUP_KEYS).agg(*map(total, MEASURES))


def restatement_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The groups that two deliveries of the same days differ in, with the change in each sum and in the tags.

    As in the stored rollup, an empty ``partner_id`` counts as null. Null measures and absent groups add 0.
    """
    is_new = col("is_new")
    both = old.withColumn("is_new", lit(False)).unionByName(
        new.withColumn("is_new", lit(True))
    )
    both = preaggregate_skewed_groups(
        both.withColumn("partner_id", nullif("partner_id", lit(""))),
        [*GROUP_KEYS, "is_new"],
        MEASURES,
    )
    deltas = [f"{name}_delta" for name in MEASURES]
    compared = (
        both.withColumns(
            {name: when(is_new, col(name)).otherwise(-col(name)) for name in MEASURES}
        )
        .groupBy(*GROUP_KEYS)
        .agg(
            when(bool_and(is_new), "added")
            .when(bool_or(is_new), "changed")
            .otherwise("removed")
            .alias("change"),
            tag_union(when(is_new, col("pytags"))).alias("new_tags"),
            tag_union(when(~is_new, col("pytags"))).alias("old_tags"),
            *(
                total_or_zero(name).alias(delta)
                for name, delta in zip(MEASURES, deltas)
            ),
        )
    )
    differs = (col("new_tags") != col("old_tags")) | greatest(
        *(col(delta) != 0 for delta in deltas)
    )
    return compared.filter((col("change") != "changed") | differs).select(
        *(name for name in COLUMN_TYPES if name in GROUP_KEYS),
        col("change").alias("change_type"),
        *deltas,
        tag_list_difference("new_tags", "old_tags").alias("tags_added"),
        tag_list_difference("old_tags", "new_tags").alias("tags_removed"),
    )


def daily_campaigns(rollup: DataFrame) -> DataFrame:
    """A rollup condensed to one row per day, advertiser and campaign."""
    keys = ["pday", "client_id", "campaign_division_id"]
    tag_count = size(split_tag_list("pytags")).cast("bigint").alias("tag_count")
    return aggregate_measures_and_tags(rollup, keys, MEASURES).select(
        *keys, *MEASURES, "pytags", tag_count
    )


def effect_by_tag(rollup: DataFrame) -> DataFrame:
    """Each advertiser's measures per tag key; a rollup row counts in full under each of its keys."""
    return (
        rollup.select(
            "client_id", explode(split_tag_list("pytags")).alias("tag_key"), *MEASURES
        )
        .groupBy("client_id", "tag_key")
        .agg(count("*").alias("rollup_rows"), *map(total, MEASURES))
    )
