"""Tests for the CLI commands, run in the test Spark session. The truncated line is synthetic."""

import json
import uuid

import pytest

from bidweave.cli import main
from bidweave.commands.logs import ROOT_ARGS
from bidweave.periods import scheduled_hour, shift_hour
from bidweave.plans.rollup import rollup_folders
from bidweave.sources.hour_folders import bid_folders
from bidweave.streaming.dedup import ConversionDedup
from bidweave.streaming.match import MatchStream
from bidweave.streaming.rollup import RollupStream
from tests.comparing import values
from tests.rows import (
    HOUR,
    bid,
    conversion,
    make_effects_df,
    matched_line,
    landing,
    write_log_files,
)

MATCHED_LINE = matched_line(conversion("a"), bid("a"))


@pytest.fixture
def roots(spark, tmp_path, folders, topic, setting) -> list[str]:
    """Write a conversion with a five-hour-old bid and an hour with a truncated line; return the root arguments."""
    setting("spark.bidweave.publish.folder", topic.folder)
    write_log_files(
        spark,
        folders,
        [(HOUR, conversion("a")), ("2024030105", "cut")],
        [("2024022919", bid("a"))],
    )
    return [f"--{name}={tmp_path / name}" for name in ROOT_ARGS]


def read_json_output(capsys) -> list[dict]:
    return [json.loads(line) for line in capsys.readouterr().out.splitlines()]


def test_match_respects_hour_and_lookback_args(spark, roots, topic, capsys):
    assert main(["match", *roots, "--hour", HOUR, "--lookback", "5", "--publish"]) == 0
    assert read_json_output(capsys)[0]["matched_lines"] == 1
    assert values(topic.delivered(spark), "value") == [MATCHED_LINE]


def test_failed_hour_or_invalid_argument_exits_nonzero(roots, capsys):
    assert main(["backfill", *roots, "--strict"]) == 1
    assert [report["failed"] for report in read_json_output(capsys)] == [False, True]
    assert main(["match", *roots, "--hour", "yesterday"]) == 1
    assert "yyyyMMddHH" in capsys.readouterr().err


def test_publish_retry_and_ingest_fail_on_missing_root(roots, tmp_path):
    missing_root = str(tmp_path / "mistyped")
    assert main(["publish", HOUR, "--root", missing_root]) == 1
    assert main(["retry", *roots, "--bids", missing_root]) == 1
    assert (
        main(
            [
                "ingest",
                roots[0],
                "--bids",
                missing_root,
                "--output",
                str(tmp_path / "table"),
            ]
        )
        == 1
    )
    assert not (tmp_path / "table").exists()


def test_stream_rollup_processes_month_old_file(spark, tmp_path):
    input_dir = tmp_path / "effects"
    state_dir = str(tmp_path / "state")
    for days_old in (0, 30):
        with landing(input_dir, days_old):
            make_effects_df(spark, [{"imp": 1}]).write.mode("append").parquet(
                str(input_dir)
            )
        assert (
            main(["stream-rollup", f"--parquet={input_dir}", "--state", state_dir]) == 0
        )
    assert values(RollupStream(spark, state_dir).read(), "imp") == [2]


def test_stream_publishes_recovered_lines_once_and_batch_republishes(
    spark, roots, folders, topic, tmp_path
):
    assert main(["rerun-late", *roots]) == main(["retry", *roots]) == 0
    for _ in range(2):
        assert (
            main(
                [
                    "stream-publish",
                    "--state",
                    str(tmp_path / "sent"),
                    "--root",
                    folders.matched_root,
                ]
            )
            == 0
        )
    assert values(topic.delivered(spark), "value") == [MATCHED_LINE]
    assert main(["publish", HOUR, "--root", folders.matched_root]) == 0
    assert values(topic.delivered(spark), "value") == [MATCHED_LINE] * 2


def test_streams_and_compaction_read_log_folders(spark, folders, tmp_path):
    current_hour = shift_hour(scheduled_hour(), 2)
    write_log_files(
        spark,
        folders,
        [(current_hour, conversion("a"))] * 2,
        [(current_hour, bid("a"))] * 2,
    )
    conversions_arg = f"--conversions={folders.conversion_root}"
    bids_arg = f"--bids={folders.bid_root}"
    match_dir, dedup_dir, compact_dir = (
        str(tmp_path / name) for name in ("pairs", "events", "compact")
    )

    assert main(["stream-match", conversions_arg, bids_arg, "--state", match_dir]) == 0
    assert (
        main(["stream-conversions", "dedup", conversions_arg, "--state", dedup_dir])
        == 0
    )
    assert main(["compact", bids_arg, "--output", compact_dir]) == 0
    assert (
        main(["compact", "--bids", str(tmp_path / "mistyped"), "--output", compact_dir])
        == 1
    )
    assert values(MatchStream(spark, match_dir).read()) == [MATCHED_LINE] * 4
    assert values(ConversionDedup(spark, dedup_dir).read()) == [conversion("a")]
    assert bid_folders(compact_dir).read(spark).count() == 1


def test_upserts_are_idempotent(spark, tmp_path):
    make_effects_df(spark, [{"pyid": "u", "pytags": "a", "imp": 1}]).write.parquet(
        str(tmp_path / "effects")
    )
    source_arg = f"--parquet={tmp_path / 'effects'}"
    for _ in range(2):
        assert (
            main(
                [
                    "rollup-merge",
                    "late rows: 3/1",
                    source_arg,
                    f"--output={tmp_path / 'merged'}",
                ]
            )
            == 0
        )
        assert (
            main(["stream-rollup", source_arg, f"--state={tmp_path / 'streamed'}"]) == 0
        )
        assert (
            main(
                [
                    "profiles",
                    "20240229",
                    source_arg,
                    f"--output={tmp_path / 'profiles'}",
                ]
            )
            == 0
        )
    for table, column in (
        ("merged", "imp"),
        ("streamed/rollup", "imp"),
        ("profiles", "active_days"),
    ):
        assert values(spark.read.parquet(str(tmp_path / table / "data")), column) == [1]


def test_rollup_reads_parquet_path_or_catalog_table(spark, tmp_path, capsys):
    name = f"effects_{uuid.uuid4().hex}"
    path = str(tmp_path / "effects")
    root = str(tmp_path / "rollup")
    make_effects_df(
        spark, [{"pday": "20240228"}, {"pday": "20240229"}]
    ).write.partitionBy("pday").saveAsTable(name, path=path)

    assert (
        main(
            [
                "rollup",
                "--parquet",
                path,
                "--output",
                root,
                "--start",
                "20240228",
                "--end",
                "20240229",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "rollup",
                "--table",
                name,
                "--output",
                root,
                "--start",
                "20240229",
                "--end",
                "20240301",
            ]
        )
        == 0
    )
    assert main(["rollup-table", name, f"{name}_rollup"]) == 0
    assert read_json_output(capsys) == [
        {"written_days": ["20240228"]},
        {"written_days": ["20240229"]},
    ]
    for rollup_df in (rollup_folders(root).read(spark), spark.table(f"{name}_rollup")):
        assert values(rollup_df, "pday") == ["20240228", "20240229"]


def test_runs_query_by_name(spark, sample_tables, tmp_path):
    assert (
        main(
            [
                "query",
                "tag_dictionary",
                str(sample_tables / "sf0.001"),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).first().tag_key
