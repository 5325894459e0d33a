"""Item co-occurrence counts, computed without generating a row per user and item pair.

The counts are the product of the sparse user-item matrix with its transpose. Each task computes the product
for its own users and emits a partial count per observed item pair; Spark then sums the partial counts.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    when,
)

# Item arrays longer than this are split into strips (array slices) that are distributed across tasks.
STRIP_ITEMS = 256
# Number of items a task buffers before counting pairs, which bounds its memory usage.
BLOCK_ITEMS = 2_000_000


def count_cooccurrences(
    users: DataFrame, items_col: str, min_users: int = 1, strip_items: int = STRIP_ITEMS
) -> DataFrame:
    """Return exact counts for each pair ``item_a`` < ``item_b`` shared by at least ``min_users`` users.

    ``users`` is read several times and must have one row per ``pyid``, with a sorted array of distinct
    strings in ``items_col``. The count columns are ``users_a``, ``users_b`` and ``users_both``.
    """
    itemsets = users.select("pyid", col(items_col).alias("items"))

    # A pair with ``min_users`` users must occur outside the ``min_users - 1`` largest itemsets. Those itemsets,
    # where cloned IDs end up, therefore only need to be checked against pairs generated from the other users.
    heavy_user_ids = [
        row.pyid
        for row in itemsets.orderBy(size("items").desc())
        .select("pyid")
        .limit(min_users - 1)
        .collect()
    ]
    is_heavy_user = col("pyid").isin(heavy_user_ids)
    frequent_items = (
        itemsets.select("pyid", explode("items").alias("item"))
        .groupBy("item", when(is_heavy_user, col("pyid")).alias("holder"))
        .count()
        .groupBy("item")
        .agg(F.sum("count").alias("users"), collect_list("holder").alias("holders"))
        .filter(col("users") >= min_users)
    )

    def get_item_stats(suffix: str) -> DataFrame:
        return frequent_items.toDF(
            *(f"{name}_{suffix}" for name in frequent_items.columns)
        )

    return (
        _build_strips(itemsets.filter(~is_heavy_user), frequent_items, strip_items)
        .mapInArrow(
            _make_pair_counter(strip_items),
            "item_a string, item_b string, users bigint",
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("users").alias("users"))
        .join(get_item_stats("a"), "item_a")
        .join(get_item_stats("b"), "item_b")
        .withColumn(
            "users_both", col("users") + size(array_intersect("holders_a", "holders_b"))
        )
        .filter(col("users_both") >= min_users)
        .select("item_a", "item_b", "users_a", "users_b", "users_both")
    )


def _build_strips(
    itemsets: DataFrame, frequent_items: DataFrame, strip_items: int
) -> DataFrame:
    """Build array slices in which each of the first ``strip_items`` items is to be paired with every later item."""
    small_itemsets = itemsets.filter(size("items").between(2, strip_items)).withColumn(
        "start", lit(1)
    )
    large_itemset_strips = (
        itemsets.filter(size("items") > strip_items)
        .select("pyid", explode("items").alias("item"))
        .join(frequent_items, "item", "left_semi")
        .groupBy("pyid")
        .agg(sort_array(collect_list("item")).alias("items"))
        .withColumn("start", explode(sequence(lit(1), size("items"), lit(strip_items))))
        .withColumn("items", F.slice("items", "start", size("items")))
        .repartition(
            itemsets.sparkSession.sparkContext.defaultParallelism, "pyid", "start"
        )
    )
    return small_itemsets.unionByName(large_itemset_strips).select("items")


def _make_pair_counter(
    strip_items: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function. It captures only plain values, so executors do not need this package."""

    def count_block_pairs(strips: pa.ListArray) -> Iterator[pa.RecordBatch]:
        encoded = strips.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        vocabulary = encoded.dictionary
        lengths = strips.value_lengths().to_numpy()
        # Strips are concatenated in ``codes``; each position has ``num_following`` later items in its own strip.
        num_following = (
            np.repeat(np.cumsum(lengths), lengths) - np.arange(len(codes)) - 1
        )
        positions_a = np.flatnonzero(
            (num_following > 0)
            & (np.repeat(lengths, lengths) - num_following <= strip_items)
        )
        positions_a = positions_a[np.argsort(codes[positions_a], kind="stable")]
        # Compute one row of the product at a time, from all positions of one item and the items that follow them.
        for positions in np.split(
            positions_a, np.flatnonzero(np.diff(codes[positions_a])) + 1
        ):
            run_lengths = num_following[positions]
            paired_codes = codes[
                np.repeat(
                    positions + 1 - (np.cumsum(run_lengths) - run_lengths), run_lengths
                )
                + np.arange(run_lengths.sum())
            ]
            codes_b, counts = np.unique(paired_codes, return_counts=True)
            item_a = vocabulary.take(np.repeat(codes[positions[:1]], len(codes_b)))
            yield pa.record_batch(
                [item_a, vocabulary.take(codes_b), pa.array(counts)],
                ["item_a", "item_b", "users"],
            )

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_buffered = [], 0
        for batch in batches:
            buffer.append(batch.column(0))
            num_buffered += len(batch.column(0).values)
            if num_buffered >= BLOCK_ITEMS:
                yield from count_block_pairs(pa.concat_arrays(buffer))
                buffer, num_buffered = [], 0
        if num_buffered:
            yield from count_block_pairs(pa.concat_arrays(buffer))

    return count_pairs
