"""Tests for campaign reports on small inputs with hand-computed results."""

from decimal import Decimal

from bidweave.operators import campaigns, rollup
from bidweave.operators.logs import parse_conversions, parse_video_bids
from bidweave.operators.playback import compute_cost_per_completed_view
from bidweave.sources.literals import literal_rows
from tests.comparing import row_multiset
from tests.rows import HOUR, bid, conversion, make_effects_df, impression, make_log_df


def cost_values(amount: str, **values) -> dict:
    return {"campaign_division_id": "c", "total_cost": Decimal(amount), **values}


def test_users_and_tags_shared_by_advertisers_count_once_at_parent_levels(spark):
    rows = [
        {"partner_id": "p", "client_id": "a", "pyid": "u", "imp": 1, "pytags": "x=1,y"},
        {"partner_id": "p", "client_id": None, "pyid": "u", "imp": 2, "pytags": "x=2"},
        {"partner_id": "q", "client_id": "a", "pyid": "", "pytags": "z,d.e"},
    ]
    totals = campaigns.compute_hierarchy_totals(make_effects_df(spark, rows))
    leaves = [("p", "a", 1, 1, 2), ("p", None, 2, 1, 1), ("q", "a", None, 0, 1)]
    assert row_multiset(
        totals, "depth", "partner_id", "client_id", "imp", "users", "tag_count"
    ) == row_multiset(
        [(0, None, None, 3, 1, 3), (1, "p", None, 3, 1, 2), (1, "q", None, None, 0, 1)]
        + [(depth, *leaf) for depth in range(2, 6) for leaf in leaves]
    )


def test_daily_and_tag_reports_aggregate_rollup_rows(spark):
    rows = [
        {"imp": 1, "pytags": "b"},
        {"imp": 2, "pytags": "a=1"},
        {"phour": "09", "imp": 4, "pytags": "a=2"},
    ]
    rollup_df = rollup.effect_rollup(
        make_effects_df(spark, [*rows, {"pday": "20240301", "imp": 8}])
    )
    assert row_multiset(
        rollup.daily_campaigns(rollup_df), "pday", "imp", "click", "pytags", "tag_count"
    ) == row_multiset([("20240229", 7, None, "a,b", 2), ("20240301", 8, None, "", 0)])
    assert row_multiset(
        rollup.effect_by_tag(rollup_df), "tag_key", "rollup_rows", "imp"
    ) == row_multiset([("a", 2, 7), ("b", 1, 3)])


def test_restatement_reports_only_changed_groups(spark):
    old_rows = [
        {"pyid": "same", "partner_id": "", "imp": 0, "pytags": "a=1"},
        {"pyid": "gone", "imp": 3, "pytags": "a"},
        {"pyid": "retagged", "pytags": "a,b"},
        cost_values("1.50", pyid="cheaper"),
    ]
    new_rows = [
        {"pyid": "same", "pytags": "a=2"},
        {"pyid": "new"},
        {"pyid": "retagged", "pytags": "d,c,b"},
    ]
    changes = rollup.restatement_changes(
        make_effects_df(spark, old_rows),
        make_effects_df(spark, new_rows + [cost_values("0.50", pyid="cheaper")] * 2),
    )
    assert row_multiset(
        changes,
        "pyid",
        "change_type",
        "total_cost_delta",
        "imp_delta",
        "tags_added",
        "tags_removed",
    ) == row_multiset(
        [
            ("gone", "removed", 0, -3, "", "a"),
            ("new", "added", 0, 0, "", ""),
            ("retagged", "changed", 0, 0, "c,d", "a"),
            ("cheaper", "changed", Decimal("-0.50"), 0, "", ""),
        ]
    )


def test_rates_are_ratios_of_sums_and_null_for_zero_denominator(spark):
    rows = [
        cost_values("3.00", unbid=30, bid=10, imp=8, click=1),
        cost_values("-1.00", click=1, reach=3),
        {"sub_platform": "idle"},
    ]
    rate_columns = (
        "bid_rate",
        "win_rate",
        "click_rate",
        "reach_rate",
        "cost_per_mille",
        "cost_per_click",
    )
    assert row_multiset(
        campaigns.compute_daily_rates(make_effects_df(spark, rows)),
        "imp",
        *rate_columns
    ) == row_multiset([(8, 0.25, 0.8, 0.25, 1.5, 250, 1), (0, *[None] * 6)])


def test_frequency_sums_across_days_and_person_reach_merges_clustered_users(spark):
    impressions = [
        ("u", "20240228", 1),
        ("u", "20240229", 1),
        ("v", "20240229", 2),
        ("w", "20240229", 5),
        ("", "20240229", 9),
    ]
    rows = [
        cost_values("1.00", pyid=pyid, pday=pday, imp=imp)
        for pyid, pday, imp in impressions
    ]
    effects_df = make_effects_df(
        spark,
        [
            *rows,
            cost_values("7.00", pyid="u", click=1),
            cost_values("9.00", pyid="unseen", imp=0),
        ],
    )
    assert row_multiset(
        campaigns.compute_frequency_distribution(effects_df)
    ) == row_multiset([("c", 2, 2, 3, 1, 10), ("c", 5, 1, 1, 0, 1)])

    clusters = literal_rows(
        spark, [("u", "u"), ("v", "u")], "pyid string, cluster_id string"
    )
    assert row_multiset(
        campaigns.compute_person_reach(effects_df, clusters)
    ) == row_multiset([("c", 9, 3, 2, 4.5)])


def test_rolling_24_hour_spend_crosses_month_boundary(spark):
    rows = [
        cost_values("1.00"),
        cost_values("2.00", phour="23"),
        cost_values("4.00", pday="20240301", phour="07"),
    ]
    pacing = campaigns.compute_spend_pacing(make_effects_df(spark, rows)).collect()
    costs_by_hour = {row.pday + row.phour: row[3:] for row in pacing}
    assert len(pacing) == 48
    assert [
        costs_by_hour[hour]
        for hour in (
            "2024022907",
            "2024022923",
            "2024030100",
            "2024030107",
            "2024030108",
        )
    ] == [
        (0, 0, 0),
        (2, 3, 3),
        (0, 0, 3),
        (4, 4, 7),
        (0, 4, 6),
    ]


def test_completed_view_is_deduplicated_and_attributed_to_bid_day(spark):
    events = [
        ("a", "complete"),
        ("a", "complete"),
        ("b", "complete"),
        ("c", "mid"),
        ("d", "complete"),
    ]
    conversions = make_log_df(spark, [(HOUR, conversion(*event)) for event in events])
    bids = make_log_df(
        spark,
        [
            ("2024022923", impression(bid(key, campaign=name)))
            for key, name in zip("abcd", "cccf")
        ],
    )
    effects_df = make_effects_df(
        spark, [cost_values("5.00", imp=3), cost_values("1.00", pday="20240301")]
    )
    assert row_multiset(
        compute_cost_per_completed_view(
            parse_conversions(conversions), parse_video_bids(bids), effects_df
        )
    ) == row_multiset(
        [
            ("20240229", "c", 5, 3, 2, 2.5),
            ("20240229", "f", 0, 0, 1, 0),
            ("20240301", "c", 1, 0, 0, None),
        ]
    )
