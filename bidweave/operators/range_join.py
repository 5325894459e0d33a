"""Skew-aware range join of rows to the hour ranges that contain them, by join key.

Joining on the key alone would cross join all the hours of a skewed key. Joining on key and hour would
shuffle each range once per hour that it spans. The join therefore uses the key and a block of hours:
one day for regular keys, which replicates very few ranges, and one hour for keys that are skewed in
any hour. Each skewed key is then salted according to its largest hour.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, explode, floor, lit, sequence

from bidweave.operators.skew import (
    ROWS_PER_TASK,
    plan_key_salting,
    salted_join,
    lookup_join,
)
from bidweave.sources.literals import literal_rows

BLOCK_HOURS = 24


def range_join(
    df: DataFrame,
    ranges: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
    sighted: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Run an ``inner`` or ``left`` join on equal keys where ``first_hour <= hour <= last_hour``.

    ``sighted`` optionally provides samples of both sides, from ``skew.sample_join_side``, for skew detection.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a range join is inner or left, not {how}")
    is_non_empty = col("first_hour") <= col("last_hour")
    planning_rows, planning_ranges = sighted or (df, ranges)
    ranges, planning_hours = ranges.filter(is_non_empty), explode_hours(
        planning_ranges.filter(is_non_empty)
    )
    salt_plans = plan_key_salting(
        planning_rows,
        planning_hours,
        on,
        rows_per_task,
        per=["hour"],
        sighted=sighted is not None,
    )
    skewed_keys = {plan.key for plan in salt_plans}

    def with_block(side: DataFrame, block: Column) -> DataFrame:
        return (
            _with_block_length(side, on, skewed_keys)
            .withColumn("_block", block)
            .select(*side.columns, "_block")
        )

    joined = salted_join(
        with_block(df, _block_index("hour")),
        with_block(
            ranges,
            explode(sequence(_block_index("first_hour"), _block_index("last_hour"))),
        ),
        on,
        how,
        salt_plans,
        residual=col("hour").between(col("first_hour"), col("last_hour")),
        per=["_block"],
    ).drop("_block", "first_hour", "last_hour")

    inner_joined_keys = [plan.key for plan in salt_plans if plan.right_parts > 1]
    if how == "inner" or not inner_joined_keys:
        return joined
    keys_df = broadcast(
        literal_rows(df.sparkSession, inner_joined_keys, df.select(*on).schema.toDDL())
    )
    df, ranges = (side.join(keys_df, list(on), "left_semi") for side in (df, ranges))
    covered_hours = explode_hours(ranges).select(*on, "hour").distinct()
    unmatched = lookup_join(
        df, covered_hours, [*on, "hour"], "left_anti", rows_per_task
    )
    return joined.unionByName(unmatched, allowMissingColumns=True)


def explode_hours(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per ``hour``. Ranges must be non-empty."""
    return ranges.withColumn("hour", explode(sequence("first_hour", "last_hour"))).drop(
        "first_hour", "last_hour"
    )


def _with_block_length(
    side: DataFrame, on: Sequence[str], skewed_keys: set[tuple]
) -> DataFrame:
    if not skewed_keys:
        return side.withColumn("_block_hours", lit(BLOCK_HOURS))
    skewed_keys_df = literal_rows(
        side.sparkSession, list(skewed_keys), side.select(*on).schema.toDDL()
    )
    block_lengths = broadcast(skewed_keys_df.withColumn("_block_hours", lit(1)))
    return side.join(block_lengths, list(on), "left").fillna(
        BLOCK_HOURS, ["_block_hours"]
    )


def _block_index(hour_col: str) -> Column:
    return floor(col(hour_col) / col("_block_hours")).cast("int")
