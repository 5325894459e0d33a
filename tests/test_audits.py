"""Tests for audits and job request handling against hand-computed results. Truncated lines are synthetic."""

from datetime import datetime
from decimal import Decimal

from bidweave.operators import audits, requests
from bidweave.operators.logs import parse_bids, parse_conversions
from bidweave.operators.match_stats import classify_unmatched
from bidweave.periods import shift_hour
from bidweave.sources.literals import literal_rows
from bidweave.sources.tables import BID_LOG, CONVERSION_LOG, SCHEMAS
from tests.comparing import row_multiset
from tests.rows import HOUR, bid, conversion, make_effects_df, impression, make_log_df


def make_bid_log_df(spark, *bids: tuple[int, str]):
    """Build a bid log DataFrame from ``(hour_offset, record)`` pairs, with offsets relative to ``HOUR``."""
    return make_log_df(
        spark,
        [
            (shift_hour(HOUR, hour_offset), impression(record))
            for hour_offset, record in bids
        ],
    )


def make_requests_df(
    spark, table_name: str, submitted_at: datetime, *request_args: tuple
):
    rows = [
        (request_id, submitted_at, *args)
        for request_id, args in enumerate(request_args)
    ]
    return literal_rows(spark, rows, SCHEMAS[table_name])


def test_line_counts_cover_all_lines_and_include_empty_hours(spark):
    bids = make_bid_log_df(
        spark,
        (0, bid("a")),
        (0, bid("a")),
        (0, bid("a", "")),
        (0, bid("a", None)),
        (0, "cut"),
    )
    conversions = make_log_df(
        spark, [("2024030104", conversion("a")), ("2024030104", "cut")]
    )
    assert row_multiset(
        audits.count_lines_by_class(conversions, bids).drop("pday")
    ) == row_multiset(
        [
            ("00", 0, 0, 5, 1, 1, 2, 1, 2),
            *((phour, 0, 0, 0, 0, 0, 0, 0, 2) for phour in ("01", "02", "03")),
            ("04", 2, 1, 0, 0, 0, 0, 0, 0),
        ]
    )


def test_layout_profile_counts_empty_and_trailing_fields(spark):
    conversions = make_log_df(spark, [(HOUR, "a\x01\x02"), (HOUR, "\x01 \x02")])
    bids = make_log_df(spark, [(HOUR, "no bid"), (HOUR, "a\x01b\x03\x03c")])
    assert row_multiset(
        audits.profile_record_layout(conversions, bids).drop("pday")
    ) == row_multiset(
        [
            (CONVERSION_LOG, 0, 1, 2, 1),
            (CONVERSION_LOG, 1, 2, 2, 1),
            (BID_LOG, 0, 1, 1, 1),
        ]
    )


def test_reconciles_bids_with_effects_per_partner(spark):
    prices = [("", "150"), ("", "1.5"), ("off", "100"), ("logged", "7")]
    bids = parse_bids(
        make_bid_log_df(
            spark,
            *((0, bid("a", partner=partner, price=price)) for partner, price in prices)
        )
    )
    effect_totals = [(None, 2, "1.50"), ("off", 1, "1.01"), ("counted", 0, "0.00")]
    rows = [
        {
            "pday": "20240301",
            "phour": "00",
            "partner_id": partner,
            "imp": imp,
            "total_cost": Decimal(cost),
        }
        for partner, imp, cost in effect_totals
    ]
    assert row_multiset(
        audits.reconcile_bids_with_effects(bids, make_effects_df(spark, rows)),
        "partner_id",
        "log_imp",
        "log_cost",
        "status",
    ) == row_multiset(
        [
            (None, 2, Decimal("1.50"), "equal"),
            ("off", 1, 1, "different"),
            ("logged", 1, Decimal("0.07"), "log_only"),
            ("counted", 0, 0, "effect_only"),
        ]
    )


def test_effect_row_is_counted_in_every_matching_audit_category(spark):
    keys = [
        "partner_id",
        "pyid",
        "client_id",
        "campaign_division_id",
        "sub_campaign_division_id",
        "sub_platform",
    ]
    base_row = dict.fromkeys([*keys, "exe_campaign_division_id"], " ") | {"imp": 1}
    rows = [
        *[base_row | {"click": -1}] * 3,
        base_row | {"pyid": "", "imp": None, "loaded_at": datetime(2024, 3, 3)},
        base_row | {"client_id": None, "loaded_at": datetime(2024, 3, 2, 23, 59, 59)},
    ]
    assert row_multiset(
        audits.audit_effects(make_effects_df(spark, rows))
    ) == row_multiset([("20240229", " ", 5, 2, 2, 1, 3, 1)])


def test_tag_token_is_classified_by_first_matching_rule(spark):
    rows = [
        {"pytags": text}
        for text in ("a=1.5,a,b", "a=1.5,a,b", "$.,, ", "", "x:y|,''", None)
    ]
    assert row_multiset(
        audits.audit_tag_cleaning(make_effects_df(spark, rows)).drop("pday")
    ) == row_multiset(
        [
            ("kept", 6, 2, 2),
            ("dot", 1, 1, 1),
            ("blank", 3, 2, 2),
            ("pipe", 1, 1, 1),
            ("quotes", 1, 1, 1),
        ]
    )


def test_unmatched_key_gets_first_applicable_reason(spark):
    keys = ["matched", "old", "old", "early", "banner", "absent"]
    conversions = parse_conversions(
        make_log_df(spark, [(HOUR, conversion(key)) for key in keys])
    )
    video_bids = [
        (-3, "matched"),
        (-9, "old"),
        (-4, "old"),
        (1, "old"),
        (2, "early"),
        (5, "early"),
    ]
    bids = make_bid_log_df(
        spark,
        *((hour_offset, bid(key)) for hour_offset, key in video_bids),
        (0, bid("banner", "banner"))
    )
    assert row_multiset(
        classify_unmatched(conversions, parse_bids(bids)).drop("pday", "phour")
    ) == row_multiset(
        [
            ("old", 2, "bid_too_old", 4),
            ("early", 1, "bid_later", -2),
            ("banner", 1, "not_video", None),
            ("absent", 1, "no_bid", None),
        ]
    )


def test_match_request_lookback_includes_one_extra_hour(spark):
    request_args = [
        (None, None),
        (HOUR, "0"),
        (HOUR, "29"),
        ("2024030500", None),
        (HOUR, "100"),
        ("2024023000", "1"),
    ]
    requests_df = make_requests_df(
        spark, "match_requests", datetime(2024, 3, 1, 2, 30), *request_args
    )
    conversions = make_log_df(
        spark,
        [
            (HOUR, conversion("a")),
            (HOUR, conversion("b")),
            ("2024030101", conversion("a")),
        ],
    )
    bids = make_bid_log_df(
        spark, (-3, bid("a")), (-3, bid("a")), (-30, bid("b")), (-31, bid("b"))
    )
    assert row_multiset(
        requests.serve_match_requests(requests_df, conversions, bids)
    ) == row_multiset(
        [
            (0, "done", HOUR, "2024022921", 2, 1),
            (1, "done", HOUR, "2024022923", 0, 2),
            (2, "done", HOUR, "2024022818", 3, 0),
            (3, "done", "2024030500", "2024030421", 0, 0),
            *((request_id, "refused", None, None, None, None) for request_id in (4, 5)),
        ]
    )


def test_rollup_request_returns_one_row_per_day_in_range(spark):
    request_args = [
        (None, None),
        ("20240228", "20240301"),
        ("20240229", "20240229"),
        ("20240302", None),
        ("2024-3-1", None),
    ]
    requests_df = make_requests_df(
        spark, "rollup_requests", datetime(2024, 3, 3, 23), *request_args
    )
    effects_df = make_effects_df(
        spark,
        [{"pyid": pyid, "total_cost": Decimal("1.25")} for pyid in ("", "", None)],
    )
    assert row_multiset(
        requests.serve_rollup_requests(requests_df, effects_df)
    ) == row_multiset(
        [
            (0, "done", "20240229", 2, Decimal("3.75")),
            (1, "done", "20240228", 0, None),
            (1, "done", "20240229", 2, Decimal("3.75")),
            (2, "empty", None, None, None),
            *((request_id, "refused", None, None, None) for request_id in (3, 4)),
        ]
    )
