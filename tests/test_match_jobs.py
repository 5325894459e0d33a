"""Tests for partition overwrite and restart behavior in the match jobs. Truncated lines are synthetic."""

import os
from collections import Counter
from dataclasses import replace
from datetime import timezone
from functools import partial
from pathlib import Path

import pytest

from bidweave.operators.key_filter import thin_by_key
from bidweave.periods import shift_hour
from bidweave.plans.late_files import rerun_late_hours
from bidweave.plans.match import (
    HourReport,
    MatchOptions,
    ShortLinesError,
    hour_sizes,
    match_backfill,
    match_hour,
)
from bidweave.plans.retry import retry_unmatched
from bidweave.sources.files import Files
from bidweave.sources.hour_folders import HourFolders
from bidweave.sources.journal import Journal
from tests.comparing import row_multiset, file_mtimes, physical_plan, values
from tests.rows import (
    HOUR,
    time_after,
    bid,
    conversion,
    matched_line,
    impression,
    write_log_files,
)
from tests.stopping import stopped_at

BEFORE, NEXT, LATER = (shift_hour(HOUR, hours) for hours in (-1, 1, 5))


def output(spark, folders) -> tuple[Counter, Counter]:
    return tuple(
        row_multiset(store.read(spark), "phour", "line")
        for store in (folders.matched, folders.unmatched)
    )


def make_enriched_line(key: str) -> str:
    return matched_line(conversion(key), bid(key))


def test_match_hour_writes_output_and_quarantines_truncated_lines(spark, folders):
    conversions = [
        (HOUR, conversion("a")),
        (HOUR, conversion("old")),
        (HOUR, "cut"),
        (NEXT, conversion("a")),
    ]
    bids = [
        (BEFORE, bid("a")),
        (BEFORE, "cut"),
        ("2024022920", bid("old")),
        ("2024022920", "not read"),
    ]
    write_log_files(spark, folders, conversions, bids)

    assert match_hour(spark, folders, HOUR) == HourReport(
        HOUR, 3, 1, 1, False, matched_lines=1, unmatched_lines=1
    )
    assert output(spark, folders) == (
        row_multiset([("00", make_enriched_line("a"))]),
        row_multiset([("00", conversion("old"))]),
    )

    match_hour(spark, folders, NEXT)
    assert row_multiset(
        folders.quarantine.read(spark), "reason", "line"
    ) == row_multiset([("no_field_1", "cut"), ("no_field_7", impression("cut"))])


def test_rerun_overwrites_hour_even_with_empty_input(spark, folders, tmp_path):
    conversions = [
        (HOUR, conversion("a")),
        (HOUR, conversion("b")),
        (HOUR, ""),
        (NEXT, conversion("a")),
    ]
    write_log_files(spark, folders, conversions, [(HOUR, bid("a"))])
    match_backfill(spark, folders)

    empty_input_folders = replace(
        folders, conversion_root=str(tmp_path / "no conversions")
    )
    with pytest.raises(ValueError, match="no log"):
        match_hour(spark, empty_input_folders, HOUR)
    Path(empty_input_folders.conversion_root).mkdir()
    match_hour(spark, empty_input_folders, HOUR)
    assert output(spark, folders) == (
        row_multiset([("01", make_enriched_line("a"))]),
        row_multiset([]),
    )
    assert folders.quarantine.read(spark).isEmpty()


def test_ignores_index_and_temp_files_by_default(spark, folders):
    write_log_files(spark, folders, [(HOUR, conversion("a"))], [(HOUR, bid("a"))])
    for root, prefix in (
        (folders.conversion_root, "vcvr"),
        (folders.bid_root, "impression_bid"),
    ):
        for suffix in ("index", "tmp"):
            Path(
                root, "pday=20240301", "phour=00", f"{prefix}.1.lzo.{suffix}"
            ).write_text("not a line of the log")
    assert match_hour(spark, folders, HOUR, MatchOptions(strict=True)) == HourReport(
        HOUR, 1, 0, 0, False, 1, 0
    )


def test_join_output_is_not_cached(spark, folders, monkeypatch):
    cached_plans = []
    monkeypatch.setattr(
        type(spark.range(0)),
        "persist",
        lambda df, level: cached_plans.append(physical_plan(df)),
    )
    write_log_files(spark, folders, [(HOUR, conversion("a"))], [(HOUR, bid("a"))])
    match_hour(spark, folders, HOUR)
    assert len(cached_plans) == 2 and not any(
        "Inner" in plan or "LeftOuter" in plan for plan in cached_plans
    )


def test_hour_sizes_counts_bid_bytes_once(spark, folders):
    write_log_files(
        spark,
        folders,
        [(HOUR, conversion("a")), (NEXT, conversion("a"))],
        [(BEFORE, bid("a")), (NEXT, bid("b"))],
    )
    conversion_sizes, bid_sizes = (
        log.sizes(spark, [BEFORE, HOUR, NEXT])
        for log in (folders.conversions, folders.bids)
    )
    expected = {
        HOUR: conversion_sizes[HOUR] + bid_sizes[BEFORE],
        NEXT: conversion_sizes[NEXT] + bid_sizes[NEXT],
    }
    assert (
        hour_sizes(spark, folders, None, None, MatchOptions()) == expected
        and bid_sizes[BEFORE] > 0
    )


def test_match_options_filter_candidate_bids(spark, folders):
    bids = [
        (HOUR, bid("a", "banner", site="same hour")),
        (BEFORE, bid("a", "banner")),
        (BEFORE, bid("a")),
    ]
    write_log_files(spark, folders, [(HOUR, conversion("a"))], bids)
    match_hour(
        spark,
        folders,
        HOUR,
        MatchOptions(lookback=1, include_current_hour=False, slot_type="banner"),
    )
    assert values(folders.matched.read(spark)) == [
        matched_line(conversion("a"), bid("a", "banner"))
    ]


def test_input_logs_can_share_root_and_be_repartitioned(spark, folders):
    shared_folders = replace(folders, bid_root=folders.conversion_root)
    write_log_files(
        spark, shared_folders, [(HOUR, conversion("a"))] * 50, [(HOUR, bid("a"))]
    )
    assert match_hour(
        spark, shared_folders, HOUR, MatchOptions(parse_tasks=4)
    ) == HourReport(HOUR, 50, 0, 0, False, 50, 0)


def test_skewed_key_is_fully_matched_without_cached_blocks(spark, folders, monkeypatch):
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda df, level: df)
    conversions = [(HOUR, conversion("", event_id=i % 250)) for i in range(500)]
    write_log_files(
        spark,
        folders,
        [*conversions, (LATER, conversion(""))],
        [(BEFORE, bid(""))] * 500,
    )

    reports = match_backfill(spark, folders)
    assert [(report.matched_lines, report.unmatched_lines) for report in reports] == [
        (250_000, 0),
        (0, 1),
    ]
    assert (
        values(folders.matched.read(spark).groupBy("line").count(), "count")
        == [1000] * 250
    )
    assert 1 < len(file_mtimes(folders.matched_root)) <= 20


@pytest.mark.parametrize("max_bytes", [1000, 0], ids=["bloom filter", "no broadcast"])
def test_output_is_unchanged_when_key_hashes_exceed_broadcast_limit(
    spark, folders, monkeypatch, max_bytes
):
    monkeypatch.setattr(
        "bidweave.plans.match.thin_by_key", partial(thin_by_key, max_bytes=max_bytes)
    )
    bids = [(BEFORE, "cut"), *((BEFORE, bid(str(key))) for key in range(60, 1000))]
    write_log_files(
        spark, folders, [(HOUR, conversion(str(key))) for key in range(100)], bids
    )

    assert match_hour(spark, folders, HOUR) == HourReport(
        HOUR, 100, 0, 1, False, 40, 60
    )
    assert row_multiset(folders.matched.read(spark), "line") == row_multiset(
        (make_enriched_line(str(key)),) for key in range(60, 100)
    )


def test_strict_mode_failure_preserves_existing_output(spark, folders):
    write_log_files(
        spark,
        folders,
        [(HOUR, conversion("a")), (HOUR, conversion("b"))],
        [(HOUR, bid("a")), (BEFORE, "cut")],
    )
    match_hour(spark, folders, HOUR)
    mtimes_before = file_mtimes(folders.matched_root), file_mtimes(
        folders.unmatched_root
    )

    with pytest.raises(ShortLinesError, match="1 short bids"):
        match_hour(spark, folders, HOUR, MatchOptions(strict=True))
    assert (
        file_mtimes(folders.matched_root),
        file_mtimes(folders.unmatched_root),
    ) == mtimes_before


def test_rejects_shared_output_root(folders):
    with pytest.raises(ValueError, match="root of its own"):
        replace(folders, matched_root=folders.conversion_root + "/")
    with pytest.raises(ValueError, match="root of its own"):
        replace(folders, matched_root=folders.unmatched_root)


def test_open_ended_backfill_writes_success_marker_per_hour(spark, folders):
    write_log_files(
        spark, folders, [(hour, conversion("a")) for hour in (BEFORE, HOUR, LATER)], []
    )
    assert [report.hour for report in match_backfill(spark, folders, first=HOUR)] == [
        HOUR,
        LATER,
    ]
    for root in (folders.matched_root, folders.unmatched_root):
        assert Files(spark, root).glob("*/*/_SUCCESS") == [
            f"pday=20240301/phour={h}/_SUCCESS" for h in ("00", "05")
        ]


def test_restarted_backfill_skips_completed_hours(spark, folders, tmp_path):
    conversions = [
        (hour, conversion(key)) for hour in (BEFORE, HOUR, LATER) for key in "ab"
    ]
    write_log_files(spark, folders, conversions, [(BEFORE, bid("a"))])
    backfill_kwargs = {"progress": str(tmp_path / "progress"), "step_bytes": 1}
    with stopped_at(HourFolders, "replace", call=4):
        match_backfill(spark, folders, **backfill_kwargs)
    completed_mtimes = file_mtimes(f"{folders.matched_root}/pday=20240229")

    assert [
        report.hour for report in match_backfill(spark, folders, **backfill_kwargs)
    ] == [HOUR, LATER]
    assert match_backfill(spark, folders, **backfill_kwargs) == []
    assert (
        file_mtimes(f"{folders.matched_root}/pday=20240229") == completed_mtimes != {}
    )
    assert output(spark, folders) == (
        row_multiset(
            [("23", make_enriched_line("a")), ("00", make_enriched_line("a"))]
        ),
        row_multiset(
            [
                ("05", conversion("a")),
                *((phour, conversion("b")) for phour in ("23", "00", "05")),
            ]
        ),
    )


def test_reruns_only_hours_affected_by_late_files(spark, folders):
    hours = [BEFORE, HOUR, shift_hour(HOUR, 3), shift_hour(HOUR, 4), LATER]
    write_log_files(
        spark, folders, [(hour, conversion("a")) for hour in hours], [(HOUR, bid("a"))]
    )

    def set_arrival_time(root: str, hour: str, **delay: float) -> None:
        mtime = time_after(hour, **delay).replace(tzinfo=timezone.utc).timestamp()
        for path in Path(root, f"pday={hour[:8]}", f"phour={hour[8:]}").iterdir():
            os.utime(path, (mtime, mtime))

    for hour in hours:
        set_arrival_time(
            folders.conversion_root, hour, hours=2, seconds=0 if hour == LATER else -1
        )
    set_arrival_time(folders.bid_root, HOUR, hours=30)

    assert [report.hour for report in rerun_late_hours(spark, folders)] == [
        HOUR,
        hours[2],
        LATER,
    ]
    assert [
        report.hour for report in rerun_late_hours(spark, folders, since="2024030200")
    ] == [HOUR, hours[2]]
    assert output(spark, folders) == (
        row_multiset(
            [("00", make_enriched_line("a")), ("03", make_enriched_line("a"))]
        ),
        row_multiset([("05", conversion("a"))]),
    )


@pytest.mark.parametrize(
    "stop",
    [
        (Journal, "commit", 1),
        (Files, "move", 3),
        (HourFolders, "replace", 1),
        (Files, "write_note", 2),
    ],
    ids=["staged", "half moved", "moved", "published"],
)
def test_interrupted_retry_recovers_without_data_loss_or_duplicates(
    spark, folders, stop
):
    old_hour = shift_hour(HOUR, -10)
    conversions = [
        *((HOUR, conversion(key)) for key in ("fresh", "old", "old", "never")),
        (NEXT, conversion("old")),
    ]
    write_log_files(
        spark,
        folders,
        conversions,
        [
            (HOUR, bid("fresh")),
            (old_hour, bid("fresh", site="older")),
            (old_hour, bid("old")),
        ],
    )
    match_backfill(spark, folders)

    with stopped_at(*stop):
        retry_unmatched(spark, folders)
    retry_unmatched(spark, folders)

    assert retry_unmatched(spark, folders) == []
    assert output(spark, folders) == (
        row_multiset(
            [
                ("00", make_enriched_line("fresh")),
                ("00", make_enriched_line("old")),
                ("00", make_enriched_line("old")),
                ("01", make_enriched_line("old")),
            ]
        ),
        row_multiset([("00", conversion("never"))]),
    )
