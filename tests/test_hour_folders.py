"""Tests for reading and overwriting text files in hourly partitions. Manually written files are synthetic."""

import gzip
from base64 import b85encode
from random import Random

import pytest

from bidweave.periods import hours_between
from bidweave.sources.hour_folders import HourFolders, bid_folders, conversion_folders
from tests.comparing import row_multiset, file_mtimes, values
from tests.rows import HOUR, make_log_df

NEXT_HOUR = "2024030108"
# Incompressible data that spans several compression blocks.
INCOMPRESSIBLE_LINE = b85encode(Random(0).randbytes(700_000)).decode()
EDGE_CASE_LINES = [
    "",
    "",
    " padded\t",
    'a"b\\c',
    "\x00\x01\x02\x03",
    "周末 \x85",
    "x" * 40_000,
    INCOMPRESSIBLE_LINE,
]


@pytest.mark.parametrize(
    ("compression", "suffix"), [("none", ".txt"), ("gzip", ".gz"), ("lzo", ".lzo")]
)
def test_lines_round_trip_unchanged(spark, tmp_path, compression, suffix):
    store = HourFolders(str(tmp_path / "log"), "vcvr", suffix, compression)
    store.add(make_log_df(spark, [(NEXT_HOUR, line) for line in EDGE_CASE_LINES]))
    assert row_multiset(store.read(spark), "pday", "phour", "line") == row_multiset(
        ("20240301", "08", line) for line in EDGE_CASE_LINES
    )


@pytest.mark.parametrize("max_files", [None, 3])
def test_preserves_byte_order_mark_at_start_of_file(
    spark, tmp_path, monkeypatch, max_files
):
    monkeypatch.setattr("bidweave.sources.hour_folders.LINES_PER_FILE", 10)
    lines = [
        (NEXT_HOUR, "\ufeffalone"),
        *((HOUR, "\ufeff" * (i % 3) + "x" * (i % 7)) for i in range(90)),
    ]
    store = HourFolders(str(tmp_path), max_files=max_files)
    store.replace(make_log_df(spark, lines), [HOUR, NEXT_HOUR])
    assert row_multiset(store.read(spark), "phour", "line") == row_multiset(
        (hour[8:], line) for hour, line in lines
    )


def test_reads_only_requested_hours_and_matching_files(spark, tmp_path):
    files = {
        "phour=00/vcvr.1.gz": gzip.compress(b"conversion\n"),
        "phour=00/impression_bid.1.gz": gzip.compress(b"bid\n"),
        "phour=00/vcvr.2.gz.tmp": b"still being written",
        "phour=01/vcvr.1.gz": b"not gzip",
    }
    for name, content in files.items():
        path = tmp_path / "pday=20240301" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)

    assert values(
        conversion_folders(str(tmp_path), ".gz").read(spark, [HOUR, NEXT_HOUR])
    ) == ["conversion"]
    assert values(bid_folders(str(tmp_path), ".gz").read(spark, [HOUR])) == ["bid"]


def test_reads_range_spanning_full_and_partial_days(spark, tmp_path):
    store = HourFolders(str(tmp_path / "log"))
    hours = ["2024022922", "2024022923", HOUR, "2024030123", "2024030200"]
    store.add(make_log_df(spark, zip(hours, hours)))
    result_df = store.read(spark, hours_between(hours[1], hours[3]))
    assert store.hours(spark) == hours
    assert row_multiset(result_df, "pday", "phour", "line") == row_multiset(
        (hour[:8], hour[8:], hour) for hour in hours[1:4]
    )


def test_missing_root_reads_as_empty(spark, tmp_path):
    store = HourFolders(str(tmp_path / "nothing"))
    assert (
        store.hours(spark)
        == store.read(spark).collect()
        == store.files(spark).collect()
        == []
    )


def test_partitions_without_matching_files_read_as_empty(spark, tmp_path):
    store = conversion_folders(str(tmp_path))
    store.mark_complete(spark, [HOUR])
    assert (
        store.read(spark).collect()
        == store.read(spark, [HOUR]).collect()
        == store.files(spark).collect()
        == []
    )
    bid_folders(str(tmp_path)).add(make_log_df(spark, [(NEXT_HOUR, "bid")]))
    assert (
        store.read(spark).collect()
        == store.read(spark, [HOUR, NEXT_HOUR]).collect()
        == []
    )


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_replace_overwrites_listed_hours_and_preserves_others(
    spark, tmp_path, setting, mode
):
    setting("spark.sql.sources.partitionOverwriteMode", mode)
    store = HourFolders(str(tmp_path))
    store.add(
        make_log_df(
            spark, [("2024022923", "kept"), (HOUR, "old"), (NEXT_HOUR, "stale")]
        )
    )
    mtimes_before = file_mtimes(tmp_path / "pday=20240229")

    store.replace(make_log_df(spark, [(HOUR, "new")]), [HOUR, NEXT_HOUR])
    assert values(store.read(spark)) == ["kept", "new"]
    assert file_mtimes(tmp_path / "pday=20240229") == mtimes_before


def test_replace_respects_max_files_per_hour(spark, tmp_path, setting, monkeypatch):
    monkeypatch.setattr("bidweave.sources.hour_folders.LINES_PER_FILE", 10)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.files.maxRecordsPerFile", "10")
    store = HourFolders(str(tmp_path), max_files=3)
    store.replace(make_log_df(spark, [(HOUR, str(i)) for i in range(500)]), [HOUR])
    assert 1 < len(file_mtimes(tmp_path)) <= 3
    assert store.read(spark).count() == 500


def test_replace_rejects_invalid_hour(spark, tmp_path):
    with pytest.raises(ValueError, match="yyyyMMddHH"):
        HourFolders(str(tmp_path)).replace(make_log_df(spark, []), ["20240301.."])
