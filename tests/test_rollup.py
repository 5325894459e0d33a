"""Tests for rollup sums, tag unions and their physical plans."""

from collections import defaultdict
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, format_string, lit

from bidweave.operators.rollup import (
    COLUMN_TYPES,
    preaggregate_skewed_groups,
    effect_rollup,
    effect_sums,
    aggregate_measures_and_tags,
)
from bidweave.sources.literals import literal_rows
from bidweave.sources.tables import EFFECT_SCHEMA
from tests.awkward import TOKENS
from tests.comparing import row_multiset, physical_plan
from tests.rows import clean_keys, make_effects_df

LARGEST_COST = Decimal("9999999999999999.99")


def test_sums_are_exact_and_null_and_empty_keys_are_distinct(spark):
    duplicate_row = {
        "pyid": "",
        "total_cost": LARGEST_COST,
        "imp": 1,
        "pytags": "b=1,a,c",
    }
    rollup = effect_rollup(
        make_effects_df(
            spark,
            [
                duplicate_row,
                duplicate_row,
                {"pyid": "", "imp": -5, "pytags": "d"},
                {"pyid": None},
            ],
        )
    )
    assert dict(rollup.dtypes) == COLUMN_TYPES
    assert row_multiset(
        rollup, "pyid", "total_cost", "imp", "click", "pytags"
    ) == row_multiset(
        [("", 2 * LARGEST_COST, -3, None, "a,b,c,d"), (None, None, None, None, "")]
    )


@pytest.mark.parametrize("heavy_rows", [1, 50, 100_000])
def test_aggregation_result_is_independent_of_skew_threshold(spark, heavy_rows):
    rng = Random(0)
    groups = (
        [(None, "a")] * 300
        + [("a", None), ("", "")] * 3
        + [(str(i), "b") for i in range(40)] * 2
    )
    tag_strings = [
        None,
        *(",".join(rng.choices(TOKENS, k=rng.randrange(4))) for _ in range(30)),
    ]
    rows = [
        (*group, rng.choice(tag_strings), rng.choice([None, -1, 2])) for group in groups
    ]
    rows += [("tagless", "a", None, 1), ("unmeasured", "a", "k", None)] * 200

    rows_by_group = defaultdict(list)
    for key_a, key_b, *fields in rows:
        rows_by_group[key_a, key_b].append(fields)
    expected = []
    for group, (tags, counts) in (
        (group, zip(*group_rows)) for group, group_rows in rows_by_group.items()
    ):
        non_null_counts = [count for count in counts if count is not None]
        expected.append(
            (
                *group,
                ",".join(clean_keys(*tags)),
                sum(non_null_counts) if non_null_counts else None,
            )
        )

    df = literal_rows(spark, rows, "a string, b string, pytags string, imp bigint")
    aggregated_df = aggregate_measures_and_tags(df, ["a", "b"], ["imp"], heavy_rows)
    assert row_multiset(aggregated_df) == row_multiset(expected)
    assert row_multiset(
        aggregate_measures_and_tags(aggregated_df, ["a", "b"], ["imp"], heavy_rows)
    ) == row_multiset(expected)


def test_preaggregation_reduces_skewed_group_to_distinct_tag_keys(spark):
    df = spark.range(200_000).select(
        lit("clone").alias("pyid"), format_string("a=%d,b", "id").alias("pytags")
    )
    assert row_multiset(preaggregate_skewed_groups(df, ["pyid"], [])) == row_multiset(
        [("clone", "a"), ("clone", "b")]
    )


def test_skewed_aggregation_scans_tags_once_and_extracts_keys_before_shuffle(
    spark, tmp_path, setting
):
    setting("spark.sql.maxMetadataStringLength", "1000")
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, id, -1) AS pyid", "concat('a=', id, ',b') AS pytags"
    )
    df.write.parquet(str(tmp_path / "t"))

    aggregated_df = aggregate_measures_and_tags(
        spark.read.parquet(str(tmp_path / "t")), ["pyid"]
    )
    plan = physical_plan(aggregated_df)
    assert plan.count("FileScan") == 1 and "BroadcastHashJoin" in plan
    assert "regexp_extract_all" in plan.rpartition("Exchange hashpartitioning")[2]
    assert row_multiset(aggregated_df, "pytags") == {("a,b",): 30_001}


def test_daily_rollup_prunes_scan_and_shuffles_once(spark, tmp_path, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")
    make_effects_df(
        spark, [{"pday": "20240228"}, {"pday": "20240229"}]
    ).write.partitionBy("pday").parquet(str(tmp_path / "t"))
    day_df = (
        spark.read.schema(EFFECT_SCHEMA)
        .parquet(str(tmp_path / "t"))
        .filter(col("pday") == "20240229")
    )

    plan = physical_plan(effect_rollup(day_df))
    assert (
        plan.count("Exchange") == 1
        and "partial_collect_set(array_join(sort_array(" in plan
    )
    assert "20240229" in plan.partition("PartitionFilters")[2]
    assert "loaded_at" not in plan
    assert "pytags" not in physical_plan(effect_sums(day_df))
