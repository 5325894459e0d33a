"""Tests for streaming micro-batch processing and failure recovery. Truncated log lines are synthetic."""

from functools import partial
from pathlib import Path

import pytest

from bidweave.operators.sessions import merge_sessions
from bidweave.periods import shift_hour
from bidweave.queries import rollup_sql, streams_sql
from bidweave.sources.files import Files
from bidweave.sources.hour_folders import HourFolders
from bidweave.sources.tables import (
    BID_LOG,
    CONVERSION_LOG,
    LOG_SCHEMA,
    SCHEMAS,
    read_table,
)
from bidweave.streaming import playback
from bidweave.streaming.dedup import ConversionDedup
from bidweave.streaming.match import MatchStream
from bidweave.streaming.playback import PlaybackCounts, ViewingSessions
from bidweave.streaming.publish import publish_writer
from bidweave.streaming.replay import (
    LandingFolder,
    run_available_now,
    time_slice_filters,
)
from bidweave.streaming.rollup import RollupStream
from tests.awkward import generate_edge_case_tables, write_tables
from tests.comparing import assert_equals_sql, row_multiset, file_mtimes, values
from tests.rows import (
    HOUR,
    time_after,
    bid,
    conversion,
    matched_line,
    impression,
    landing,
    make_log_df,
)
from tests.stopping import INJECTED_FAILURE_MESSAGE, stopped_at

MIDNIGHT_MS = 1709251200000
MINUTE_MS = 60_000


def write_logs_and_run(job, *logs: list[tuple]) -> None:
    """Write each input log to its landing folder and run the job until all available data is processed."""
    landing_folders = [
        LandingFolder(f"{job.root}-inbox-{i}", LOG_SCHEMA) for i in range(len(logs))
    ]
    for folder, lines in zip(landing_folders, logs):
        folder.add(make_log_df(job.spark, lines))
    run_available_now(
        job.writer(*(folder.stream(job.spark) for folder in landing_folders))
    )


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.mark.parametrize(
    ("job_class", "tables", "statement"),
    [
        pytest.param(
            MatchStream, [CONVERSION_LOG, BID_LOG], streams_sql.TIMELY_MATCH, id="match"
        ),
        pytest.param(
            RollupStream, ["effect_base"], rollup_sql.EFFECT_ROLLUP, id="rollup"
        ),
        pytest.param(
            ConversionDedup,
            [CONVERSION_LOG],
            streams_sql.DEDUPLICATED_CONVERSIONS,
            id="dedup",
        ),
        pytest.param(
            PlaybackCounts, [CONVERSION_LOG], streams_sql.PLAYBACK_COUNTS, id="counts"
        ),
        pytest.param(
            ViewingSessions,
            [CONVERSION_LOG],
            streams_sql.VIEWING_SESSIONS,
            id="sessions",
        ),
    ],
)
def test_replaying_uncommitted_batches_is_idempotent(
    spark, tmp_path, root, job_class, tables, statement
):
    processed_batch_ids = []

    class FailingJob(job_class):
        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            processed_batch_ids.append(batch_id)
            if processed_batch_ids.count(batch_id) == 1:
                raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    write_tables(spark, tmp_path, generate_edge_case_tables(seed=2))
    sources = [read_table(spark, str(tmp_path), name) for name in tables]
    landing_folders = [
        LandingFolder(str(tmp_path / name), SCHEMAS[name]) for name in tables
    ]

    def run_job():
        run_available_now(
            FailingJob(spark, root).writer(
                *(folder.stream(spark) for folder in landing_folders)
            )
        )

    for slice_filter in time_slice_filters(
        sources, arrival=sources[0].columns[-1], waves=4
    ):
        for source, folder in zip(sources, landing_folders):
            folder.add(source.filter(slice_filter))
        with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
            run_job()
    run_job()

    assert processed_batch_ids == [0, 0, 1, 1, 2, 2, 3, 3]
    assert_equals_sql(job_class(spark, root).read(), statement, tmp_path)


def test_conversion_is_buffered_until_allowed_bid_lateness_expires(spark, root):
    job = MatchStream(spark, root)
    write_logs_and_run(
        job, [(HOUR, conversion("a")), (HOUR, conversion("b")), (HOUR, "cut")], []
    )
    assert job.read().isEmpty()
    assert values(job.rejects()) == ["cut"]

    write_logs_and_run(
        job, [], [(HOUR, impression(bid("a")), time_after(HOUR, hours=24))]
    )
    matched = ("matched", matched_line(conversion("a"), bid("a")))
    assert row_multiset(job.read(), "outcome", "line") == row_multiset([matched])

    with stopped_at(Files, "write_note"):
        write_logs_and_run(
            job,
            [],
            [(HOUR, impression(bid("b")), time_after(HOUR, hours=24, microseconds=1))],
        )
    write_logs_and_run(job, [], [])
    expected = row_multiset(
        [matched, ("unmatched", conversion("b")), ("late_bid", impression(bid("b")))]
    )
    assert row_multiset(job.read(), "outcome", "line") == expected

    job.close()
    assert row_multiset(job.read(), "outcome", "line") == expected
    with pytest.raises(Exception, match="closed"):
        write_logs_and_run(job, [(HOUR, conversion("c"))], [])


def test_bids_are_buffered_while_conversion_log_lags(spark, root):
    job = MatchStream(spark, root)
    write_logs_and_run(job, [], [(HOUR, impression(bid("a")))])
    write_logs_and_run(job, [], [(shift_hour(HOUR, 100), impression(bid("b")))])
    write_logs_and_run(
        job,
        [
            (shift_hour(HOUR, 3), conversion("a")),
            (shift_hour(HOUR, 4), conversion("a")),
        ],
        [],
    )
    assert row_multiset(job.read(), "phour", "outcome") == row_multiset(
        [("03", "matched"), ("04", "unmatched")]
    )


def test_expired_hours_are_evicted_from_state(spark, root):
    job = MatchStream(spark, root)
    for hour in (shift_hour(HOUR, 48 * step) for step in range(4)):
        write_logs_and_run(
            job, [(hour, conversion("a"))], [(hour, impression(bid("a")))]
        )
    assert values(job.read(), "outcome") == ["matched"] * 4
    assert len(list(Path(root, "held").iterdir())) == 2


def test_batch_reads_only_state_within_join_window(spark, root, monkeypatch):
    job = MatchStream(spark, root)
    hours = [shift_hour(HOUR, 2 * step) for step in range(8)]
    for hour in hours:
        write_logs_and_run(
            job, [(hour, conversion("a"))], [(hour, impression(bid("a")))]
        )
    assert job.read().count() == 15

    state_dfs, read_state = [], MatchStream._held
    monkeypatch.setattr(
        MatchStream,
        "_held",
        lambda *args: state_dfs.append(read_state(*args)) or state_dfs[-1],
    )
    write_logs_and_run(
        job, [(hours[3], conversion("a"), time_after(hours[-1], hours=1))], []
    )
    assert sorted(
        (row.log_name, row.phour) for df in state_dfs for row in df.collect()
    ) == [
        (BID_LOG, "04"),
        (BID_LOG, "06"),
    ]
    assert sum(len(df.inputFiles()) for df in state_dfs) == 2
    assert job.read().count() == 17


@pytest.mark.parametrize(
    "make_folder",
    [HourFolders, partial(LandingFolder, schema=LOG_SCHEMA)],
    ids=["text", "parquet"],
)
def test_month_old_file_is_ingested_after_newer_file(
    spark, tmp_path, topic, make_folder
):
    folder = make_folder(str(tmp_path / "in"))
    for line, days_old in (("fresh", 0), ("old", 30)):
        with landing(tmp_path / "in", days_old):
            folder.add(make_log_df(spark, [(HOUR, line)]))
        run_available_now(
            publish_writer(folder.stream(spark), topic, str(tmp_path / "checkpoint"))
        )
    assert values(topic.delivered(spark), "value") == ["fresh", "old"]


def test_batch_remerges_only_sessions_near_new_events(spark, root, monkeypatch):
    def make_event(pyid: str, minute: int) -> tuple:
        return HOUR, conversion("k", time=MIDNIGHT_MS + minute * MINUTE_MS, pyid=pyid)

    job = ViewingSessions(spark, root)
    write_logs_and_run(
        job, [make_event("u", 10), make_event("other", 10), make_event("u", 300)]
    )
    mtimes_before = file_mtimes(f"{job.table.data}/day=20240301/hour=05")

    merge_inputs = []
    monkeypatch.setattr(
        playback,
        "merge_sessions",
        lambda df: merge_inputs.extend(df.collect()) or merge_sessions(df),
    )
    write_logs_and_run(job, [make_event("u", 20)])
    assert [row.pyid for row in merge_inputs] == ["u", "u"]
    assert row_multiset(job.read(), "pyid", "events") == row_multiset(
        [("u", 2), ("other", 1), ("u", 1)]
    )
    assert file_mtimes(f"{job.table.data}/day=20240301/hour=05") == mtimes_before != {}


def test_deduplicates_events_regardless_of_lateness(spark, root):
    job = ConversionDedup(spark, root)
    write_logs_and_run(
        job,
        [
            (HOUR, conversion("z", event_id="1")),
            (HOUR, conversion("z", event_id="")),
            (HOUR, "cut"),
        ],
    )
    write_logs_and_run(
        job,
        [
            ("2030010100", conversion("a", event_id=event_id))
            for event_id in ("1", "2", "2")
        ],
    )
    assert row_multiset(job.read(), "event_id", "pday") == row_multiset(
        [("1", "20240301"), ("2", "20300101")]
    )
    assert values(job.rejects(), "reason") == ["no_event_id", "no_field_1"]


def test_late_events_bridge_session_gaps_and_merge_into_multi_day_sessions(spark, root):
    def make_events(*minutes: int) -> list[tuple]:
        return [
            (HOUR, conversion("k", time=MIDNIGHT_MS + minute * MINUTE_MS))
            for minute in minutes
        ]

    def read_sessions() -> list[tuple]:
        rows = job.read().select("start_ms", "end_ms", "events").collect()
        return sorted(
            (
                *((timestamp_ms - MIDNIGHT_MS) // MINUTE_MS for timestamp_ms in bounds),
                event_count,
            )
            for *bounds, event_count in rows
        )

    job = ViewingSessions(spark, root)
    write_logs_and_run(job, make_events(-40, -30, 30, 61, 3000))
    assert read_sessions() == [(-40, -30, 2), (30, 30, 1), (61, 61, 1), (3000, 3000, 1)]
    mtimes_before = file_mtimes(f"{job.table.data}/day=20240303")

    write_logs_and_run(job, make_events(0))
    assert read_sessions() == [(-40, 30, 4), (61, 61, 1), (3000, 3000, 1)]
    assert file_mtimes(f"{job.table.data}/day=20240303") == mtimes_before != {}

    write_logs_and_run(job, make_events(*range(3030, 9001, 30)))
    write_logs_and_run(job, make_events(5000))
    assert read_sessions()[2:] == [(3000, 9000, 202)]
