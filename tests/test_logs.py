"""Tests for decoding log lines by field position. The truncated and malformed lines are synthetic."""

import pytest

from bidweave.operators.logs import decode_bids, decode_conversions, parse_video_bids
from bidweave.plans.logs import compact_bid_log, write_bid_table, write_conversion_table
from bidweave.sources.hour_folders import bid_folders
from bidweave.sources.quarantine import Quarantine
from tests.comparing import row_multiset, values
from tests.rows import HOUR, bid, conversion, impression, make_log_df


def make_single_hour_log(spark, lines):
    return make_log_df(spark, [(HOUR, line) for line in lines])


def test_conversion_requires_only_join_key(spark):
    expected = [
        ("", None, None, "no_field_1"),
        ("3.0\x01" + "\x02" * 12, None, None, "no_sub_13"),
        ("3.0\x01" + "\x02" * 13, "", None, None),
        (conversion(" K\x03 ", pyid=""), " K\x03 ", "", None),
    ]
    decoded_df = decode_conversions(
        make_single_hour_log(spark, [line for line, *_ in expected])
    )
    assert row_multiset(decoded_df, "line", "uuid", "pyid", "reason") == row_multiset(
        expected
    )


def test_bid_requires_slot_field_but_not_slot_type(spark):
    expected = [
        (bid("k"), None, None, "no_section_1"),
        (impression("\x01" * 6), None, None, "no_field_7"),
        (impression("") + "\x03" + bid("k"), None, None, "no_field_7"),
        (impression("\x01" * 7), None, [""], None),
        (impression("\x01" * 7 + "s\x02\x02"), "", ["s", "", ""], None),
    ]
    decoded_df = decode_bids(
        make_single_hour_log(spark, [line for line, *_ in expected])
    )
    assert row_multiset(
        decoded_df, "line", "adslot_type", "adslots", "reason"
    ) == row_multiset(expected)


def test_slot_type_filter_requires_exact_match(spark):
    non_video_bids = [
        bid("no", slot_type, platform="video")
        for slot_type in ("Video", "video ", "videos", "banner", "", None)
    ]
    log_df = make_single_hour_log(
        spark, [*map(impression, non_video_bids), impression(bid("yes")) + "\x03more"]
    )
    assert row_multiset(parse_video_bids(log_df), "uuid", "bid") == row_multiset(
        [("yes", bid("yes"))]
    )
    assert values(parse_video_bids(log_df, "banner"), "adslot_type") == ["banner"]


def test_price_accepts_only_up_to_nine_ascii_digits(spark):
    prices = {
        "007": 7,
        "999999999": 999999999,
        **dict.fromkeys(["1000000000", "-1", " 1", "1.0", "٣", ""]),
    }
    decoded_df = decode_bids(
        make_single_hour_log(
            spark, [impression(bid(price, price=price)) for price in prices]
        )
    )
    assert dict(decoded_df.select("uuid", "paid_price").collect()) == prices


def test_every_line_is_parsed_or_quarantined(spark, tmp_path):
    quarantine = Quarantine(str(tmp_path / "quarantine"))
    for write_table, line in (
        (write_conversion_table, conversion("k")),
        (write_bid_table, impression(bid("k"))),
    ):
        root = tmp_path / write_table.__name__
        quarantined_before = quarantine.read(spark).count()
        valid_count = write_table(
            make_single_hour_log(spark, [line[:length] for length in range(len(line))]),
            str(root),
            quarantine,
        ).count()
        assert 0 < valid_count < len(line)
        assert valid_count + quarantine.read(spark).count() - quarantined_before == len(
            line
        )
        assert (root / "pday=20240301").is_dir()


def test_compaction_overwrites_output_with_readable_log(spark, tmp_path):
    root = str(tmp_path / "compact")
    compact_bid_log(make_log_df(spark, [("2024010100", "earlier run")]), root)
    compacted_df = compact_bid_log(
        make_log_df(
            spark,
            [(HOUR, "a"), (HOUR, "a"), ("2024022923", "a"), (HOUR, "A"), (HOUR, "")],
        ),
        root,
    )

    assert row_multiset(compacted_df) == row_multiset(
        [
            ("20240229", "23", "a", 3),
            ("20240301", "00", "A", 1),
            ("20240301", "00", "", 1),
        ]
    )
    assert row_multiset(
        bid_folders(root, ".lzo").read(spark), "pday", "phour", "line"
    ) == row_multiset(compacted_df.drop("copies"))


@pytest.mark.parametrize("name", ["vcvr.c1.txt", "impression_bid.c1.txt"])
def test_compaction_rejects_root_containing_collector_files(spark, tmp_path, name):
    collector_file = tmp_path / "pday=20240301" / "phour=00" / name
    collector_file.parent.mkdir(parents=True)
    collector_file.write_text("kept")
    with pytest.raises(ValueError, match="other files"):
        compact_bid_log(make_log_df(spark, [(HOUR, "a")]), str(tmp_path))
    assert collector_file.read_text() == "kept"
