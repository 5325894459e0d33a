"""Compare sketch estimates with exact results, both within and far beyond sketch capacity."""

from bisect import bisect_left, bisect_right
from pathlib import Path

import pytest
from pyspark.sql.functions import col, count_if

from bidweave.operators import sketches
from bidweave.operators.key_filter import KeyFilter
from bidweave.queries import sketches as queries
from bidweave.queries.common_sql import LOG_CTES, USER_CTES
from bidweave.sources.workspace import materialize
from tests.comparing import connect_duckdb, file_mtimes


def query_exact_results(data_dir: str, select_sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as conn:
        return conn.sql(f"WITH {LOG_CTES}, {USER_CTES} {select_sql}").fetchall()


def test_bid_prefilter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    bid_counts = dict(
        query_exact_results(
            data_dir, "SELECT uuid, count(*) FROM video_bids GROUP BY uuid"
        )
    )
    matching_keys = {
        uuid
        for (uuid,) in query_exact_results(data_dir, "SELECT uuid FROM conversions")
    } & bid_counts.keys()
    filtered_counts = dict(queries.approx_bid_prefilter(spark, data_dir).collect())
    assert (
        filtered_counts.items() <= bid_counts.items()
        and matching_keys <= filtered_counts.keys()
    )
    assert (
        len(filtered_counts) - len(matching_keys)
        <= 0.02 * (len(bid_counts) - len(matching_keys)) + 5
    )


@pytest.mark.parametrize("max_bytes", [0, 1_000_000])
def test_saved_key_filter_is_compact_and_selective(spark, tmp_path, max_bytes):
    keys_df = spark.range(200_000).withColumn("key", col("id").cast("string"))
    filter_dir = str(tmp_path / "filter")
    KeyFilter.build(keys_df.filter("id < 100000"), "key").save(filter_dir)
    filtered_df = KeyFilter.load(spark, filter_dir).keep(keys_df, "key", max_bytes)

    true_positives, false_positives = filtered_df.select(
        count_if(col("id") < 100_000), count_if(col("id") >= 100_000)
    ).first()
    assert true_positives == 100_000 and false_positives < 1500
    assert (
        sum(Path(filter_dir, name).stat().st_size for name in file_mtimes(filter_dir))
        < 4 * 100_000
    )


def test_campaign_user_estimates_are_within_tolerance(spark, data_dir):
    exact_rows = query_exact_results(
        data_dir,
        """SELECT campaign_division_id, pday, sum(imp), count(DISTINCT pyid),
                  len(list_distinct(flatten(list(list(pyid)) OVER (PARTITION BY campaign_division_id ORDER BY pday))))
           FROM effect_base WHERE pyid <> '' AND imp > 0 GROUP BY campaign_division_id, pday""",
    )
    estimates = {
        row[:3]: row[3:]
        for row in queries.approx_campaign_users(spark, data_dir).collect()
    }
    assert estimates == {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=2) for row in exact_rows
    }


def test_large_daily_sketches_merge_without_double_counting_users(spark):
    effects_df = spark.range(300_000).selectExpr(
        "'c' AS campaign_division_id",
        "string(id DIV 100000) AS pday",
        "string(id % 150000) AS pyid",
        "1 AS imp",
    )
    estimates = (
        sketches.campaign_user_estimates(sketches.campaign_user_sketches(effects_df))
        .orderBy("pday")
        .collect()
    )
    assert [row.day_users for row in estimates] == pytest.approx(
        [100_000] * 3, rel=0.03
    )
    assert [row.users_to_date for row in estimates] == pytest.approx(
        [100_000, 150_000, 150_000], rel=0.03
    )


def test_audience_estimates_are_within_tolerance_for_each_tag_and_platform(
    spark, data_dir
):
    tags = query_exact_results(
        data_dir, "SELECT tag_key, list(pyid) FROM user_keys GROUP BY ALL"
    )
    platforms = query_exact_results(
        data_dir,
        "SELECT sub_platform, list(pyid) FROM effect_base WHERE pyid <> '' AND sub_platform NOTNULL GROUP BY ALL",
    )
    expected = {
        (tag, platform): pytest.approx(
            len({*tag_users} & {*platform_users}),
            abs=0.02 * len({*tag_users, *platform_users}) + 2,
        )
        for tag, tag_users in tags
        for platform, platform_users in platforms
    }
    estimates = queries.approx_tag_audience(spark, data_dir).collect()
    assert (
        len(estimates) == len(expected)
        and {row[:2]: row.users for row in estimates} == expected
    )


def test_large_audience_intersection_estimates_are_within_two_percent(spark):
    users_df = spark.range(300_000).selectExpr(
        "string(id) AS pyid",
        "if(id < 100000, 'early', 'late') AS pytags",
        "if(id < 150000, 'web', 'app') AS sub_platform",
    )
    sketch_dfs = [
        materialize(build_sketches(users_df), "sketches")
        for build_sketches in (sketches.tag_sketches, sketches.platform_sketches)
    ]
    estimates = {
        row[:2]: row.users
        for row in sketches.tag_platform_estimates(*sketch_dfs).collect()
    }
    expected = {
        ("early", "web"): 100_000,
        ("early", "app"): 0,
        ("late", "web"): 50_000,
        ("late", "app"): 150_000,
    }
    assert estimates == pytest.approx(expected, abs=0.02 * 150_000)


def test_price_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = query_exact_results(
        data_dir,
        """SELECT pday, platform, adslot_type, list(paid_price ORDER BY paid_price) FROM bids
           WHERE adslot_type NOTNULL AND paid_price NOTNULL GROUP BY ALL""",
    )
    estimates = {
        row[:3]: row
        for row in queries.approx_price_quantiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(groups)
    for *group, prices in groups:
        row, rank_tolerance = estimates[tuple(group)], 0.005 * len(prices) + 1
        assert row.bids == len(prices) and row.p50 <= row.p90 <= row.p99
        for quantile, price in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert price in prices
            assert (
                bisect_left(prices, price) + 1 - rank_tolerance
                <= quantile * len(prices)
                <= bisect_right(prices, price) + rank_tolerance
            )


def test_all_heavy_hitters_are_reported(spark, data_dir):
    exact_counts = query_exact_results(
        data_dir,
        """SELECT source, key, count(*), sum(count(*)) OVER (PARTITION BY source)
           FROM (SELECT 'conversion_log' AS source, uuid AS key FROM conversions
                 UNION ALL SELECT 'impression_bid_log', uuid FROM bids
                 UNION ALL SELECT 'effect_base', pyid FROM effect_base WHERE pyid NOTNULL) GROUP BY source, key""",
    )
    reported = {
        row[:2]: row[2:] for row in queries.approx_heavy_keys(spark, data_dir).collect()
    }
    for source, key, count, total in exact_counts:
        if count >= 0.01 * total or (
            count >= 0.005 * total and (source, key) in reported
        ):
            assert reported.pop((source, key)) == (
                pytest.approx(count, abs=0.0025 * total),
                total,
            )
    assert not reported


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN '' WHEN id % 250 = 1 THEN 'too light' ELSE string(id) END"
    (heavy_hitter,) = sketches.find_heavy_hitters(
        spark.range(500_000).selectExpr("'s' AS source", f"{key_expr} AS key_value")
    ).collect()
    assert heavy_hitter == ("s", "", pytest.approx(5000, abs=1250), 500_000)
