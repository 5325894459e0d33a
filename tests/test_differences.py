"""Tests for time-difference percentiles, checked against a brute-force computation over all pairs."""

from bisect import bisect_left
from collections import defaultdict
from math import ceil
from random import Random

import pytest

from bidweave.operators.differences import compute_difference_percentiles
from bidweave.sources.literals import literal_rows
from tests.comparing import row_multiset

PERCENTS = (1, 50, 99, 100)


@pytest.mark.parametrize(
    "limits",
    [{}, {"rows_per_task": 100}, {"rows_per_task": 100, "joined_parts": 0}],
    ids=["plain", "salted", "searched"],
)
def test_percentiles_match_brute_force(spark, limits):
    rng = Random(3)

    def generate_timestamp() -> int | None:
        spread = rng.choice([3, 3, 1000, 10**7])
        if rng.random() < 0.1:
            return rng.choice([None, 0, 10**13 - 1])
        return 2**40 + rng.randint(-spread, spread)

    keys = ["crowded"] * 70 + [""] * 30 + ["a", "b", "c", None] * 3
    left = [(key, generate_timestamp()) for key in keys + ["left only"] * 150]
    right = [
        (key, rng.choice(["", "web", "web", None]), generate_timestamp())
        for key in keys
    ]
    right += [("a", "single", 5), ("right only", "unpaired", 5)]

    diffs_by_group = defaultdict(list)
    for left_key, left_time in left:
        for right_key, group, right_time in right:
            if left_key == right_key and None not in (
                left_key,
                group,
                left_time,
                right_time,
            ):
                diffs_by_group[group].append(left_time - right_time)
    expected = [
        (
            group,
            len(diffs),
            bisect_left(diffs, 0),
            *(diffs[ceil(len(diffs) * p / 100) - 1] for p in PERCENTS),
        )
        for group, diffs in (
            (group, sorted(diffs)) for group, diffs in diffs_by_group.items()
        )
    ]

    inputs = (
        literal_rows(spark, left, "key string, time long"),
        literal_rows(spark, right, "key string, by string, time long"),
    )
    assert row_multiset(
        compute_difference_percentiles(*inputs, ["key"], "by", PERCENTS, **limits)
    ) == row_multiset(expected)


def test_handles_ten_billion_pairs_without_materializing_them(spark):
    n = 100_000
    left_df = spark.range(n).selectExpr("'' AS key", "id + 7 AS time")
    right_df = spark.range(n).selectExpr("'' AS key", "'web' AS by", "id AS time")
    negative_count = (n - 8) * (n - 7) // 2
    percentiles_df = compute_difference_percentiles(
        left_df, right_df, ["key"], "by", [50, 100]
    )
    assert row_multiset(percentiles_df) == row_multiset(
        [("web", n * n, negative_count, 7, n + 6)]
    )
