"""Tests for joining conversions to bids."""

import pytest
from pyspark.sql.functions import count, explode, lit, sequence

from bidweave.operators.logs import parse_conversions, parse_video_bids
from bidweave.operators.match import (
    latest_bid,
    match_conversions,
    match_logs,
    matched_lines,
    unmatched_lines,
    select_matched_bids,
)
from bidweave.operators.match_stats import fanout_top_keys, lookback_sweep, match_rate
from bidweave.operators.playback import (
    compute_playback_funnel,
    summarize_unconverted_bids,
)
from bidweave.periods import shift_hour
from bidweave.queries.inputs import read_conversions_and_bids
from tests.comparing import row_multiset, max_partition_share, physical_plan, values
from tests.rows import HOUR, bid, conversion, matched_line, impression, make_log_df


def make_join_inputs(spark, keys, bids):
    """Build parsed conversions at HOUR from the given keys, and parsed bids from (age in hours, text) pairs."""
    conversion_log_df = make_log_df(spark, [(HOUR, conversion(key)) for key in keys])
    bid_log_df = make_log_df(
        spark, [(shift_hour(HOUR, -age), impression(text)) for age, text in bids]
    )
    return parse_conversions(conversion_log_df), parse_video_bids(bid_log_df)


def test_join_keys_match_exactly_including_empty_string(spark):
    bids = [
        (0, bid("a")),
        (0, bid("")),
        (0, bid("banner", "banner")),
        (0, bid("untyped", None)),
        (0, bid("unplayed")),
    ]
    joined_df = match_conversions(
        *make_join_inputs(spark, ["a", "", "A", " a", "banner", "untyped"], bids)
    )
    assert values(matched_lines(joined_df)) == [
        matched_line(conversion(key), bid(key)) for key in ("", "a")
    ]
    assert values(unmatched_lines(joined_df)) == [
        conversion(key) for key in (" a", "A", "banner", "untyped")
    ]


def test_duplicate_keys_on_both_sides_fan_out(spark):
    joined_df = match_conversions(
        *make_join_inputs(
            spark, ["a", "a", "b", "b"], [(0, bid("a")), (0, bid("a")), (1, bid("a"))]
        )
    )
    assert row_multiset(joined_df, "uuid", "bid") == {
        ("a", bid("a")): 6,
        ("b", None): 2,
    }


@pytest.mark.parametrize(
    ("lookback", "min_lag"), [(0, 0), (3, 0), (3, 1), (24, 4), (60, 0)]
)
def test_bids_match_only_within_lookback_window(spark, lookback, min_lag):
    ages = range(-2, 63)
    inputs = make_join_inputs(
        spark, map(str, ages), [(age, bid(str(age))) for age in ages]
    )
    matched_df = match_conversions(*inputs, lookback, min_lag).dropna()
    assert sorted(map(int, values(matched_df, "uuid"))) == list(
        range(min_lag, lookback + 1)
    )


def test_join_shuffles_each_side_once_without_python_udfs(
    spark, sample_tables, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = physical_plan(
        match_conversions(
            *read_conversions_and_bids(spark, str(sample_tables / "sf0.001"))
        )
    )
    assert plan.count("Exchange") == 2
    assert not any(
        name in plan
        for name in ("NestedLoop", "Cartesian", "Python", "file_name", "landed_at")
    )


def test_salts_skewed_key_detected_in_raw_log_sample(spark):
    conversion_log_df = make_log_df(
        spark, [(HOUR, conversion(key)) for key in [""] * 1500 + ["rare", "absent"]]
    )
    bid_log_df = make_log_df(
        spark, [(HOUR, impression(bid(key))) for key in [""] * 1500 + ["rare"]]
    )
    joined_df = match_logs(conversion_log_df, bid_log_df)
    assert row_multiset(joined_df.groupBy("uuid").agg(count("bid"))) == row_multiset(
        [("", 1500**2), ("rare", 1), ("absent", 0)]
    )
    assert (
        "_left_part" in physical_plan(joined_df)
        and max_partition_share(joined_df) < 0.5
    )


def test_reports_count_ten_billion_pairs_without_materializing_them(spark):
    def replicate_line(line: str):
        return make_log_df(spark, [(HOUR, line)]).withColumn(
            "copy", explode(sequence(lit(1), lit(100_000)))
        )

    inputs = parse_conversions(replicate_line(conversion(""))), parse_video_bids(
        replicate_line(impression(bid("")))
    )
    for report in (match_rate, fanout_top_keys, lookback_sweep):
        assert set(values(report(*inputs), "matched_lines")) == {10**10}
    assert values(compute_playback_funnel(*inputs), "playbacks") == [1]
    assert values(summarize_unconverted_bids(*inputs), "video_bids") == [100_000]
    assert row_multiset(
        latest_bid(*inputs).groupBy("candidates").count()
    ) == row_multiset([(100_000, 100_000)])


def test_select_matched_bids_does_not_fan_out_on_duplicate_conversions(spark):
    conversions_df, bids_df = make_join_inputs(
        spark,
        ["a", "a", "old"],
        [(1, bid("a")), (1, bid("a")), (4, bid("old")), (0, bid("b"))],
    )
    assert values(select_matched_bids(bids_df, conversions_df), "bid") == [bid("a")] * 2


def test_latest_bid_orders_by_hour_then_time_then_text(spark):
    expected_bid = bid("a", time="1000000000002", site="b")
    other_bids = [
        bid("a", time="1000000000002", site="a"),
        bid("a", time="1000000000001", site="z"),
        bid("a", time="late"),
    ]
    bids = [
        (2, bid("a", time="1000000000009")),
        *((1, text) for text in [expected_bid, *other_bids]),
    ]
    latest_df = latest_bid(*make_join_inputs(spark, ["a", "b"], bids))
    assert row_multiset(latest_df, "candidates", "bid_hour", "bid") == row_multiset(
        [(5, "2024022923", expected_bid), (0, None, None)]
    )


def test_select_matched_bids_prefilters_before_shuffle(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    conversions_df = parse_conversions(
        make_log_df(spark, [(HOUR, conversion("a"))] * 2)
    )
    bids_df = parse_video_bids(
        make_log_df(spark, [(HOUR, impression(bid(key))) for key in "aab"])
    )
    matched_bids_df = select_matched_bids(
        bids_df.select("uuid", "bid_hour", "bid"), conversions_df
    )
    above_shuffle, _, below_shuffle = physical_plan(matched_bids_df).partition(
        "Exchange hashpartitioning"
    )
    assert "LeftSemi" in above_shuffle and "BroadcastHashJoin" in below_shuffle
    assert row_multiset(matched_bids_df, "uuid") == {("a",): 2}
