"""Skew handling for joins and aggregations in which one key holds a large share of the rows.

Adaptive query execution splits a skewed join only when both sides come straight from a shuffle, and it
measures input bytes, so it misses keys with few rows but high fan-out. These functions first estimate
the row count of each key, which eagerly runs a Spark job, and salt only the skewed keys. The
estimate affects only how rows are distributed: every row is processed, and results never depend on it.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from bidweave.functions.salt import compute_salt
from bidweave.sources.literals import inline_rows, literal_rows

# Maximum input or output rows for one key in a single task.
ROWS_PER_TASK = 100_000
# Approximate cap on salt buckets per key, which exceeds the core count of a large cluster.
MAX_SALT_BUCKETS = 20_000
# At most this many keys are salted, which bounds the broadcast size. Any other key then accounts for
# less than 1 / MAX_HEAVY_KEYS of the work and is joined without salting.
MAX_HEAVY_KEYS = 10_000
# A key joined per hour gets one salt spec for all its hours, so a long range cannot exhaust MAX_HEAVY_KEYS.
HOUR_KEYS = ("hour", "bid_hour")
# Expected number of sampled rows for a key right at the skew threshold.
SAMPLES_PER_SKEWED_KEY = 10
# Skewed groups are tracked by hash bucket, which caps the collected list at this many entries.
GROUP_BUCKETS = 1 << 20

MAX_BROADCAST_BYTES = 64 << 20
# Per-row broadcast overhead on top of the values; includes the join key if it is numeric.
ROW_OVERHEAD_BYTES = 48

SALT_COLUMNS = ("_left_part", "_right_part")
SALT_COUNT_COLUMNS = ("_left_parts", "_right_parts")


class SaltSpec(NamedTuple):
    """The number of salt buckets for a skewed key on each side of a join."""

    key: tuple
    left_parts: int
    right_parts: int


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
    max_rows: float = math.inf,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key; ``how`` may also be ``left_semi`` or ``left_anti``.

    Skewed keys are salted. Detection is skipped if ``max_rows``, a known bound on rows per key, fits one task.
    """
    hour_cols = [name for name in on[1:] if name in HOUR_KEYS]
    key_cols = [name for name in on if name not in hour_cols]
    if max_rows > rows_per_task and (
        salt_specs := plan_key_salting(df, None, key_cols, rows_per_task, per=hour_cols)
    ):
        return _join(
            *_salt_and_replicate(df, lookup, key_cols, salt_specs),
            [*on, *SALT_COLUMNS],
            how,
        ).drop(*SALT_COLUMNS, *SALT_COUNT_COLUMNS)
    return _join(df, lookup, on, how)


def broadcast_or_salt(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Use a broadcast join if ``lookup`` fits in ``max_bytes``; otherwise fall back to :func:`lookup_join`."""
    row_bytes = octet_length(to_json(struct("*"))) + ROW_OVERHEAD_BYTES
    if (lookup.select(F.sum(row_bytes)).first()[0] or 0) <= max_bytes:
        return _join(df, broadcast(lookup), on, how)
    return lookup_join(df, lookup, on, how)


def flag_skewed_groups(
    df: DataFrame, keys: Sequence[str], heavy_rows: int
) -> DataFrame | None:
    """Flag groups of about ``heavy_rows`` rows or more with ``is_heavy``; return ``None`` if there are none.

    All rows of a group get the same flag. A small group sharing a hash bucket with a skewed one is also flagged.
    """
    weight = _sample_weight(heavy_rows)
    sample_counts = (
        df.sample(1 / weight, seed=0).groupBy(xxhash64(*keys).alias("group")).count()
    )
    buckets = (
        sample_counts.filter(col("count") * weight >= heavy_rows)
        .select(pmod("group", GROUP_BUCKETS))
        .distinct()
    )
    if not (bucket_rows := buckets.collect()):
        return None
    skewed_buckets = broadcast(
        literal_rows(df.sparkSession, bucket_rows, "_bucket bigint")
    )
    join_condition = pmod(xxhash64(*keys), GROUP_BUCKETS) == col("_bucket")
    return (
        df.join(skewed_buckets, join_condition, "left")
        .withColumn("is_heavy", isnotnull("_bucket"))
        .drop("_bucket")
    )


def sample_join_side(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Sample one of the two join sides for :func:`plan_key_salting`; call this before computing join keys."""
    return df.sample(1 / _sample_weight(math.isqrt(rows_per_task)), seed=0)


def plan_key_salting(
    left: DataFrame,
    right: DataFrame | None,
    on: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
    per: Sequence[str] = (),
    sighted: bool = False,
) -> list[SaltSpec]:
    """Return salt specs for join keys too large for one task. ``right=None`` assumes one right row per key.

    Row counts are extrapolated from a 1-in-``weight`` sample to keep the shuffle minimal. A key absent from
    one side's sample may still have about ``weight`` rows there, and is never split on that side. If the join
    also uses the ``per`` columns, each key is sized for its largest groups of those columns. Set ``sighted``
    if both sides have already been sampled with :func:`sample_join_side`.
    """
    weight = _sample_weight(
        rows_per_task if right is None else math.isqrt(rows_per_task)
    )
    keys = left.select(*on, *per, lit(True).alias("is_left"))
    if right is not None:
        keys = keys.union(right.select(*on, *per, lit(False)))

    def estimate_row_count(side_filter: Column) -> Column:
        return greatest(count_if(side_filter), lit(1)) * weight

    right_rows = lit(1) if right is None else estimate_row_count(~col("is_left"))
    output_rows = col("left_rows") * col("right_rows").cast("double")
    skewed_keys = (
        (keys if sighted else keys.sample(1 / weight, seed=0))
        .groupBy(*on, *per)
        .agg(
            estimate_row_count(col("is_left")).alias("left_rows"),
            right_rows.alias("right_rows"),
        )
        .filter(output_rows > rows_per_task)
    )
    if per:
        skewed_keys = skewed_keys.groupBy(*on).agg(
            *(F.max(name).alias(name) for name in ("left_rows", "right_rows"))
        )
    top_keys = skewed_keys.orderBy(output_rows.desc()).limit(MAX_HEAVY_KEYS).collect()
    return [
        _build_salt_spec(row[: len(on)], row.left_rows, row.right_rows, rows_per_task)
        for row in top_keys
    ]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    salt_specs: list[SaltSpec],
    residual: Column | None = None,
    per: Sequence[str] = (),
) -> DataFrame:
    """Run an ``inner`` or ``left`` join on ``on`` and ``per``, distributing each salted key across tasks.

    A key split on the right side is always joined ``inner``: a row unmatched in one bucket may match in another.
    """
    if not salt_specs:
        return _join(left, right, [*on, *per], how, residual)
    left, right = _salt_and_replicate(left, right, on, salt_specs)
    # Pin the partition count, since Spark would broadcast or coalesce small inputs despite their high fan-out.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = left.repartition(num_partitions, *on, *per, *SALT_COLUMNS)
    joined = _join(
        repartitioned,
        right.withColumn("_found", lit(True)),
        [*on, *per, *SALT_COLUMNS],
        how,
        residual,
    )
    return joined.filter(col("_found") | (col("_right_parts") == 1)).drop(
        "_found", *SALT_COLUMNS, *SALT_COUNT_COLUMNS
    )


def _salt_and_replicate(
    left: DataFrame, right: DataFrame, on: Sequence[str], salt_specs: list[SaltSpec]
) -> tuple[DataFrame, DataFrame]:
    """Assign each row a salt bucket on its own side and replicate it for every bucket of the other side."""
    schema = f"{left.select(*on).schema.toDDL()}, _left_parts int, _right_parts int"
    salt_counts = broadcast(
        inline_rows(
            left.sparkSession, [(*key, *counts) for key, *counts in salt_specs], schema
        )
    )

    def add_salt_columns(df: DataFrame, side: str, other_side: str) -> DataFrame:
        with_counts = _join(df, salt_counts, on, "left").fillna(1, SALT_COUNT_COLUMNS)
        salted = with_counts.withColumn(
            f"_{side}_part", compute_salt(col(f"_{side}_parts"), *df.columns)
        )
        return salted.withColumn(
            f"_{other_side}_part",
            explode(sequence(lit(0), col(f"_{other_side}_parts") - 1)),
        )

    return add_salt_columns(left, "left", "right"), add_salt_columns(
        right, "right", "left"
    ).drop(*SALT_COUNT_COLUMNS)


def _sample_weight(heavy_rows: int) -> int:
    """Return the number of input rows that each sampled row represents."""
    return max(heavy_rows // SAMPLES_PER_SKEWED_KEY, 1)


def _build_salt_spec(
    key: tuple, left_rows: int, right_rows: int, rows_per_task: int
) -> SaltSpec:
    """Choose a key's salt bucket counts. Two large sides get equally sized buckets to minimize replication."""
    pairs_per_bucket = max(rows_per_task, left_rows * right_rows // MAX_SALT_BUCKETS)

    def count_buckets(side_rows: int, other_rows: int) -> int:
        return math.ceil(
            side_rows
            / max(math.isqrt(pairs_per_bucket), pairs_per_bucket // other_rows)
        )

    return SaltSpec(
        key, count_buckets(left_rows, right_rows), count_buckets(right_rows, left_rows)
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    residual: Column | None = None,
) -> DataFrame:
    """Equi-join by column name with an optional residual predicate, preserving the left column order."""
    right_aliases = {name: f"_twin_{name}" for name in on}
    conditions = [col(name) == col(alias) for name, alias in right_aliases.items()]
    if residual is not None:
        conditions.append(residual)
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
