"""Tests for tag reports, using datasets small enough to verify by hand."""

import pytest

from bidweave.operators import audiences
from bidweave.operators.logs import parse_conversions, parse_video_bids
from bidweave.operators.playback import compute_completion_lift
from tests.comparing import row_multiset, physical_plan
from tests.rows import HOUR, bid, conversion, make_effects_df, impression, make_log_df

FIRST = "20240227"
SECOND = "20240229"
THIRD = "20240301"
FOURTH = "20240303"


@pytest.fixture
def history(spark):
    rows = [
        ("u", FIRST, "a=1,a,b"),
        ("u", SECOND, "b,a=2"),
        ("u", THIRD, "c,a"),
        ("u", FOURTH, None),
        ("", THIRD, "d"),
    ]
    return make_effects_df(
        spark,
        [
            {"pyid": pyid, "pday": pday, "pytags": tags}
            for pyid, pday, tags in [*rows, rows[0]]
        ],
    )


def test_tag_dictionary_counts_each_key_once_per_row(history):
    assert row_multiset(audiences.tag_dictionary(history)) == row_multiset(
        [
            ("a", 4, 1, FIRST, THIRD),
            ("b", 3, 1, FIRST, SECOND),
            ("c", 1, 1, THIRD, THIRD),
            ("d", 1, 0, THIRD, THIRD),
        ]
    )


def test_tag_changes_are_relative_to_previous_active_day(history):
    assert row_multiset(audiences.compute_tag_changes(history)) == row_multiset(
        [
            ("u", FIRST, None, "a,b", ""),
            ("u", THIRD, SECOND, "c", "b"),
            ("u", FOURTH, THIRD, "", "a,c"),
        ]
    )


def test_top_tags_rank_by_lift_then_by_users_then_by_key(spark):
    tags = ["six,five,also,common"] * 5 + ["six,rare"]
    reached_users = [
        {"pyid": f"u{n}", "client_id": "c", "imp": 1, "pytags": text}
        for n, text in enumerate(tags)
    ]
    unreached_users = [
        {"pyid": f"v{n}", "client_id": "c", "imp": 0, "pytags": "common" if n else None}
        for n in range(6)
    ]
    top_tags = sorted(
        audiences.find_top_tags(
            make_effects_df(spark, reached_users + unreached_users)
        ).collect()
    )
    assert [row[1:4] for row in top_tags] == [
        (1, "six", 6),
        (2, "also", 5),
        (3, "five", 5),
        (4, "common", 5),
    ]
    assert [row.lift for row in top_tags] == pytest.approx([2, 2, 2, 1])


def test_completion_lift_uses_all_viewers_as_baseline_without_recomputing_them(spark):
    conversions = make_log_df(
        spark,
        [(HOUR, conversion("1", "complete"))] * 2 + [(HOUR, conversion("2", "mid"))],
    )
    bids = make_log_df(
        spark,
        [
            (HOUR, impression(bid(key, pyid=pyid)))
            for key, pyid in zip("123451", [*"uvwxu", ""])
        ],
    )
    tags = {"u": "a,b", "v": "b,c", "never shown": "a,d"}
    user_tags = audiences.aggregate_user_tags(
        make_effects_df(
            spark, [{"pyid": pyid, "pytags": text} for pyid, text in tags.items()]
        )
    )
    lift = compute_completion_lift(
        parse_conversions(conversions), parse_video_bids(bids), user_tags
    )
    assert "uuid" not in physical_plan(lift)
    assert row_multiset(lift) == row_multiset(
        [("a", 1, 1, 4), ("b", 2, 1, 2), ("c", 1, 0, 0)]
    )
