"""Frequent itemset mining to find tag key combinations shared by enough users to be sold as an audience.

Uses level-wise Apriori (Agrawal and Srikant, "Fast algorithms for mining association rules", 1994):
an itemset can be frequent only if the two subsets omitting its last and its second-last key are frequent.
Spark's FP-growth is not used because its per-task FP-tree grows with the number of users.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    col,
    collect_list,
    concat_ws,
    explode,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    try_divide,
)

from bidweave.operators.skew import broadcast_or_salt
from bidweave.operators.tiles import TILE, split_into_blocks, partition_by_tile
from bidweave.sources.workspace import make_loop_materializer, materialize

# Approximate number of user tag keys, and of candidate itemsets, that each task holds in memory.
BLOCK_ENTRIES = 500_000


def find_frequent_tag_sets(
    users: DataFrame,
    min_users: int = 10,
    min_percent: int = 1,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Find tag sets of any size shared by at least ``min_users`` and ``min_percent`` of the users with ``tags``.

    Each task counts candidate support in one block of users, so subsets of a user's keys are never enumerated.
    """
    tagged_users = materialize(
        users.filter(size("tags") > 0).select("pyid", "tags"), "users"
    )
    num_users = tagged_users.count()

    def filter_by_support(counts: DataFrame) -> DataFrame:
        """Sum counts and keep the frequent itemsets, each stored as a sorted prefix (``head``) and a ``last`` key."""
        itemsets = (
            counts.toDF("head", "last", "users")
            .groupBy("head", "last")
            .agg(F.sum("users").alias("users"))
        )
        is_frequent = (col("users") >= max(min_users, 1)) & (
            col("users") * 100 >= num_users * min_percent
        )
        return materialize(itemsets.filter(is_frequent), "tag-sets")

    itemsets_by_size = [
        filter_by_support(
            tagged_users.select(array().cast("array<string>"), explode("tags"), lit(1))
        )
    ]
    user_blocks = split_into_blocks(
        _with_frequent_keys(tagged_users, itemsets_by_size[0]),
        "pyid",
        size("tags"),
        block_entries,
    )
    materialize_candidates = make_loop_materializer(users.sparkSession, "candidates")
    while not (
        candidates := materialize_candidates(_generate_candidates(itemsets_by_size[-1]))
    ).isEmpty():
        user_tiles, candidate_tiles = partition_by_tile(
            user_blocks,
            split_into_blocks(candidates, "head", size("lasts"), block_entries),
        )
        counts = (
            user_tiles.groupBy(TILE)
            .cogroup(candidate_tiles.groupBy(TILE))
            .applyInArrow(
                _make_support_counter(),
                "head array<string>, lasts array<string>, users array<bigint>",
            )
        )
        itemsets_by_size.append(
            filter_by_support(
                counts.select("head", inline(arrays_zip("lasts", "users")))
            )
        )

    return reduce(DataFrame.union, itemsets_by_size).select(
        concat_ws(",", "head", "last").alias("tag_set"),
        (size("head") + 1).alias("set_size"),
        "users",
        try_divide("users", lit(num_users)).alias("support"),
    )


def _with_frequent_keys(users: DataFrame, frequent_keys: DataFrame) -> DataFrame:
    """Drop infrequent keys, then users with fewer than two keys; neither contributes to a larger frequent itemset."""
    user_keys = users.select("pyid", explode("tags").alias("last"))
    pruned = broadcast_or_salt(
        user_keys, frequent_keys.select("last"), ["last"], "left_semi"
    )
    return materialize(
        pruned.groupBy("pyid")
        .agg(collect_list("last").alias("tags"))
        .filter("size(tags) > 1"),
        "users",
    )


def _generate_candidates(frequent_itemsets: DataFrame) -> DataFrame:
    """Pair each frequent itemset (``head``) with the last keys of later frequent itemsets sharing its prefix."""
    return (
        frequent_itemsets.groupBy("head")
        .agg(sort_array(collect_list("last")).alias("ends"))
        .select("head", "ends", posexplode("ends").alias("place", "last"))
        .filter(col("place") + 1 < size("ends"))
        .select(
            array_append("head", col("last")).alias("head"),
            F.slice("ends", col("place") + 2, size("ends")).alias("lasts"),
        )
    )


def _make_support_counter() -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the ``applyInArrow`` function. It is serialized by value, so executors do not need this package."""

    def count_support(users: pa.Table, candidates: pa.Table) -> pa.Table:
        prefixes = candidates["head"].to_pylist()
        extensions = candidates["lasts"].to_pylist()
        key_to_row = {
            key: row for row, key in enumerate(set().union(*prefixes, *extensions))
        }
        tags = users["tags"].combine_chunks()
        # One bitmap per key, with one bit per user. Keys absent from all candidates map to an unused last row.
        membership = np.zeros((len(key_to_row) + 1, len(tags)), bool)
        row_indices = pc.index_in(
            tags.flatten(), pa.array(list(key_to_row), pa.string())
        ).fill_null(len(key_to_row))
        membership[row_indices.to_numpy(), pc.list_parent_indices(tags).to_numpy()] = (
            True
        )
        bitmaps = np.packbits(membership, axis=1)

        counts = []
        for prefix, last_keys in zip(prefixes, extensions):
            prefix_mask = np.bitwise_and.reduce(
                bitmaps[[key_to_row[key] for key in prefix]]
            )
            counts.append(
                np.bitwise_count(
                    bitmaps[[key_to_row[key] for key in last_keys]] & prefix_mask
                ).sum(1, np.int64)
            )
        return candidates.select(["head", "lasts"]).append_column(
            "users", pa.array(counts, pa.list_(pa.int64()))
        )

    return count_support
