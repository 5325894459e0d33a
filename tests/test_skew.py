"""Check that skew handling distributes hot keys across tasks without changing results."""

from datetime import date
from random import Random

import pytest
from pyspark.sql.functions import expr, lit, upper

from bidweave.operators.key_filter import thin_by_key
from bidweave.operators.range_join import range_join
from bidweave.operators.skew import (
    broadcast_or_salt,
    plan_key_salting,
    lookup_join,
    flag_skewed_groups,
)
from bidweave.sources.literals import literal_rows
from bidweave.sources.workspace import materialize
from tests.comparing import row_multiset, max_partition_share, physical_plan, values


@pytest.fixture
def as_with_large_tables(setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


def make_keyed_df(spark, **counts):
    return literal_rows(
        spark,
        [(key,) for key, count in counts.items() for _ in range(count)],
        "key string",
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("rows_per_task", [4, 900, 100_000])
def test_range_join_matches_nested_loop_join(
    spark, as_with_large_tables, how, rows_per_task
):
    rng = Random(rows_per_task)
    hours = [-25, -1, 0, 22, 23, 23, 23, 23, 24, 25, 49]
    rare_keys = [None, *(f"key{i}" for i in range(20))]
    rows = [
        (key, rng.choice(hours))
        for key in ["both"] * 200 + ["left"] * 200 + rare_keys * 3
    ]
    ranges = [
        (key, first_hour, first_hour + rng.choice([-1, 0, 3, 3, 30]), rng.randrange(5))
        for key, first_hour in zip(
            ["both"] * 150 + ["right"] * 200 + rare_keys * 2,
            rng.choices(hours[1:-1], k=400),
        )
    ]

    expected = []
    for key, hour in rows:
        matches = [
            value
            for range_key, first_hour, last_hour, value in ranges
            if key and key == range_key and first_hour <= hour <= last_hour
        ]
        expected += [
            (key, hour, value) for value in matches or [None] * (how == "left")
        ]
    joined_df = range_join(
        literal_rows(spark, rows, "key string, hour int"),
        literal_rows(
            spark, ranges, "key string, first_hour int, last_hour int, value int"
        ),
        ["key"],
        how,
        rows_per_task,
    )
    assert row_multiset(joined_df, "key", "hour", "value") == row_multiset(expected)


def test_range_join_distributes_hot_key_across_partitions(spark):
    left_df = spark.range(600).selectExpr("'' AS key", "5 AS hour", "id AS line")
    ranges_df = spark.range(600).selectExpr(
        "'' AS key", "4 AS first_hour", "7 AS last_hour", "id AS bid"
    )
    joined_df = range_join(left_df, ranges_df, ["key"], "left", rows_per_task=2500)
    assert joined_df.count() == 600 * 600
    assert max_partition_share(joined_df) < 0.25


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_unsalted_join(spark, as_with_large_tables, how):
    df = make_keyed_df(spark, found=300, missing=300, rare=1, absent=2)
    lookup_df = make_keyed_df(spark, found=1, rare=1, unused=1).withColumn(
        "value", upper("key")
    )
    assert row_multiset(
        lookup_join(df, lookup_df, ["key"], how, rows_per_task=20)
    ) == row_multiset(df.join(lookup_df, "key", how))


def test_salting_distributes_identical_rows(spark, as_with_large_tables):
    duplicates_df = spark.range(0, 6400, numPartitions=64).select(lit("a").alias("key"))
    assert (
        max_partition_share(
            lookup_join(
                duplicates_df, make_keyed_df(spark, a=1), ["key"], rows_per_task=50
            )
        )
        < 0.4
    )


@pytest.mark.parametrize(
    "key",
    ['"\\\x00\U0001f600', "", b"\x00\xff", -(2**63), ["a", ""], date(2024, 2, 29)],
    ids=repr,
)
def test_salting_distributes_hot_keys_regardless_of_type(
    spark, as_with_large_tables, key
):
    skewed_df = spark.range(0, 1600, numPartitions=4).select(
        lit(key).alias("key"), "id"
    )
    df = materialize(skewed_df, "copies")
    joined_df = lookup_join(
        df, df.filter("id = 0").select("key"), ["key"], rows_per_task=50
    )
    assert joined_df.count() == 1600 and max_partition_share(joined_df) < 0.4


def test_salting_plan_splits_only_skewed_sides(spark):
    salting_plan = plan_key_salting(
        make_keyed_df(spark, a=1000, b=40, c=3),
        make_keyed_df(spark, b=40, c=3, d=1000),
        ["key"],
        rows_per_task=100,
    )
    assert sorted(salting_plan) == [(("a",), 10, 1), (("b",), 4, 4), (("d",), 1, 10)]


def test_salting_plan_deduplicates_keys_across_skewed_hours(spark, monkeypatch):
    monkeypatch.setattr("bidweave.operators.skew.MAX_HEAVY_KEYS", 2)
    df = spark.range(6000).selectExpr("string(id % 2) AS key", "int(id / 120) AS hour")
    assert sorted(plan_key_salting(df, None, ["key"], 10, per=["hour"])) == [
        (("0",), 6, 1),
        (("1",), 6, 1),
    ]


def test_skew_flag_applies_to_every_row_in_group(spark):
    df = make_keyed_df(spark, heavy=2000, light=5)
    assert row_multiset(flag_skewed_groups(df, ["key"], heavy_rows=200)) == {
        ("light", False): 5,
        ("heavy", True): 2000,
    }
    assert flag_skewed_groups(df, ["key"], heavy_rows=100_000) is None


def test_lookup_table_is_broadcast_only_within_size_limit(spark, as_with_large_tables):
    df = make_keyed_df(spark, a=3, b=1)
    lookup_df = make_keyed_df(spark, a=1)
    broadcast_join_df, shuffle_join_df = (
        broadcast_or_salt(df, lookup_df, ["key"], max_bytes=limit)
        for limit in (1000, 10)
    )
    assert "Broadcast" in physical_plan(
        broadcast_join_df
    ) and "Broadcast" not in physical_plan(shuffle_join_df)
    assert (
        values(broadcast_join_df, "key") == values(shuffle_join_df, "key") == ["a"] * 3
    )


@pytest.mark.parametrize(
    ("max_bytes", "unwanted"),
    [(100_000, [0]), (5000, range(1, 200)), (100, [9000])],
    ids=["hashes", "filter", "none"],
)
def test_prefilter_selectivity_depends_on_broadcast_limit(spark, max_bytes, unwanted):
    df = spark.range(-1, 10_000).withColumn("key", expr("string(nullif(id, -1))"))
    retained_ids = values(
        thin_by_key(df, df.filter("id BETWEEN 0 AND 999"), "key", 1000, max_bytes), "id"
    )
    assert (
        retained_ids[:1001] == list(range(-1, 1000))
        and len(retained_ids[1001:]) in unwanted
    )
