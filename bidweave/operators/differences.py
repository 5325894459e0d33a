"""Exact percentiles of time differences across a join, without materializing the row pairs of skewed keys.

Times are grouped into fixed-width buckets. A pair's time difference is less than one bucket width from the
distance between its two buckets, so the same bound holds between any percentile of the differences and that
percentile of the distances. Counting pairs by distance requires only the row count of each bucket. Each
iteration finds the percentile of the distances, prunes the pairs known to be below or above it, and refines
the rest with narrower buckets, until the bucket width is 1. Each bucket joins a fixed number of others per
iteration, so the cost is linear in the number of rows regardless of the number of pairs.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    shiftright,
    when,
)

from bidweave.execution import run_concurrently
from bidweave.operators.skew import (
    ROWS_PER_TASK,
    SaltSpec,
    plan_key_salting,
    salted_join,
)
from bidweave.sources.literals import literal_rows
from bidweave.sources.workspace import make_loop_materializer, materialize

# Keys skewed on both sides are joined directly if they need at most this many tasks in total.
MAX_JOINED_PARTS = 200
# Timestamps of up to 13 digits all fit in a single bucket of width 2**44.
TIME_BITS = 44
# Bits of bucket resolution added per iteration, with and without skewed keys respectively. This bounds
# the number of distances that each search has to sort.
CELL_STEP_BITS = 4
HISTOGRAM_STEP_BITS = 15
# Distances this close to the percentile remain candidates. With 2, no iteration needs a previously pruned pair.
MARGIN = 2
# Sentinel percent for the search that is pinned at distance 0 to count negative differences.
SIGN_SEARCH = 0


def compute_difference_percentiles(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    group_col: str,
    percents: Sequence[int],
    rows_per_task: int = ROWS_PER_TASK,
    joined_parts: int = MAX_JOINED_PARTS,
) -> DataFrame:
    """Compute percentiles of ``left.time - right.time`` for pairs matched on ``join_keys``, per ``right[group_col]``.

    Returns ``group_col``, ``pairs``, ``negative_pairs`` and a column such as ``p50`` for each of ``percents``
    (integers from 1 to 100): the smallest difference with at least that percentage of pairs at or below it.
    Times must be integers from 0 to 2**44 - 1. Rows with a null join key, group or time are ignored.
    """
    spark = left.sparkSession
    join_keys = list(join_keys)
    sides = (
        left.select(*join_keys, "time").dropna(),
        right.select(*join_keys, group_col, "time").dropna(),
    )
    left, right = run_concurrently(
        spark, *(partial(materialize, side, "times") for side in sides)
    )

    def filter_by_keys(df: DataFrame, key_values: list[tuple], how: str) -> DataFrame:
        keys_df = literal_rows(
            spark, key_values, left.select(*join_keys).schema.toDDL()
        )
        return df.join(broadcast(keys_df), join_keys, how)

    salt_specs = plan_key_salting(left, right, join_keys, rows_per_task)
    skewed_keys = _find_skewed_keys(salt_specs, joined_parts)
    unskewed_sides = [
        filter_by_keys(side, skewed_keys, "left_anti") if skewed_keys else side
        for side in (left, right)
    ]
    histogram = materialize(
        _count_differences(*unskewed_sides, join_keys, group_col, salt_specs),
        "differences",
    )

    groups = (right if skewed_keys else histogram).select(group_col).distinct()
    searches = groups.select(
        group_col,
        explode(lit([SIGN_SEARCH, *percents])).alias("percent"),
        *(lit(0).cast("bigint").alias(name) for name in ("centre", "below")),
        lit(None).cast("bigint").alias("pairs"),
    )
    if skewed_keys:
        step = CELL_STEP_BITS
        left, right = [
            materialize(filter_by_keys(side, skewed_keys, "left_semi"), "times")
            for side in (left, right)
        ]
    else:
        step = HISTOGRAM_STEP_BITS if histogram.count() > rows_per_task else TIME_BITS
    materialize_searches = make_loop_materializer(spark, "searches")
    for shift in reversed(range(0, TIME_BITS, step)):
        distances = _histogram_distances(histogram, searches, group_col, shift, step)
        if skewed_keys:
            distances = distances.unionByName(
                _cell_distances(
                    left, right, searches, join_keys, group_col, shift, step
                )
            )
        searches = _narrow_searches(
            searches, distances, group_col, MARGIN if shift else 0
        )
        if shift:
            searches = materialize_searches(searches)

    def get_search_result(percent: int, name: str) -> Column:
        return F.max(when(col("percent") == percent, col(name)))

    return (
        searches.filter(col("pairs") > 0)
        .groupBy(group_col, "pairs")
        .agg(
            get_search_result(SIGN_SEARCH, "below").alias("negative_pairs"),
            *(
                get_search_result(percent, "centre").alias(f"p{percent}")
                for percent in percents
            ),
        )
    )


def _find_skewed_keys(salt_specs: list[SaltSpec], joined_parts: int) -> list[tuple]:
    """Return the keys skewed on both sides (quadratic join output) if they need over ``joined_parts`` tasks in total."""
    tasks_by_key = {
        key: left_salts * right_salts
        for key, left_salts, right_salts in salt_specs
        if min(left_salts, right_salts) > 1
    }
    return list(tasks_by_key) if sum(tasks_by_key.values()) > joined_parts else []


def _count_differences(
    left: DataFrame,
    right: DataFrame,
    join_keys: list[str],
    group_col: str,
    salt_specs: list[SaltSpec],
) -> DataFrame:
    pairs = salted_join(
        left.withColumnRenamed("time", "left_time"),
        right,
        join_keys,
        "inner",
        salt_specs,
    )
    return pairs.groupBy(
        group_col, (col("left_time") - col("time")).alias("difference")
    ).agg(count("*").alias("weight"))


def _histogram_distances(
    histogram: DataFrame, searches: DataFrame, group_col: str, shift: int, step: int
) -> DataFrame:
    """Return the histogram differences still in each search range, in buckets of width ``2**shift``."""
    in_range = F.abs(shiftright("difference", shift + step) - col("centre")) <= MARGIN
    distance = shiftright("difference", shift).alias("distance")
    return (
        histogram.join(searches, group_col)
        .filter(in_range)
        .select(*searches.columns, distance, "weight")
    )


def _cell_distances(
    left: DataFrame,
    right: DataFrame,
    searches: DataFrame,
    join_keys: list[str],
    group_col: str,
    shift: int,
    step: int,
) -> DataFrame:
    """Return weighted distances between buckets of width ``2**shift`` whose parents are still in the search range."""
    bucket = shiftright("time", shift)
    left_buckets = left.groupBy(*join_keys, bucket.alias("left_cell")).agg(
        count("*").alias("left_rows")
    )
    right_buckets = right.groupBy(
        *join_keys, group_col, bucket.alias("right_cell")
    ).agg(count("*").alias("right_rows"))
    target_parent = shiftright("right_cell", step) + col("centre")
    return (
        right_buckets.join(searches, group_col)
        .withColumn(
            "enclosing",
            explode(sequence(target_parent - MARGIN, target_parent + MARGIN)),
        )
        .join(
            left_buckets.withColumn("enclosing", shiftright("left_cell", step)),
            [*join_keys, "enclosing"],
        )
        .select(
            *searches.columns,
            (col("left_cell") - col("right_cell")).alias("distance"),
            (col("left_rows") * col("right_rows")).alias("weight"),
        )
    )


def _narrow_searches(
    searches: DataFrame, distances: DataFrame, group_col: str, margin: int
) -> DataFrame:
    """Move each search's ``centre`` to its percentile and add the count of pairs below the new range to ``below``."""
    search_window = Window.partitionBy(group_col, "percent")
    # A zero-weight row preserves searches that have no remaining candidates.
    placeholder_rows = searches.select(
        "*", lit(0).alias("distance"), lit(0).alias("weight")
    )
    reaches_percentile = col("so_far") * 100 >= col("pairs") * col("percent")
    percentile = F.min(when(reaches_percentile, col("distance"))).over(search_window)
    weight_below_range = when(
        col("distance") < col("centre") - margin, col("weight")
    ).otherwise(0)
    return (
        distances.unionByName(placeholder_rows)
        .groupBy(group_col, "percent", "below", "pairs", "distance")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("pairs", coalesce("pairs", F.sum("weight").over(search_window)))
        .withColumn(
            "so_far",
            col("below") + F.sum("weight").over(search_window.orderBy("distance")),
        )
        .withColumn(
            "centre", when(col("percent") == SIGN_SEARCH, 0).otherwise(percentile)
        )
        .groupBy(group_col, "percent", "centre", "pairs")
        .agg((F.max("below") + F.sum(weight_below_range)).alias("below"))
    )
