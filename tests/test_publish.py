"""Tests for publishing lines to a topic. The broker address and truncated lines are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamWriter

from bidweave.plans.match import MatchOptions, ShortLinesError, match_backfill
from bidweave.plans.publish import (
    backfill_then_publish,
    match_then_publish,
    publish_hour,
    publish_requests,
)
from bidweave.sources.hour_folders import HourFolders
from bidweave.sources.literals import literal_rows
from bidweave.sources.tables import SCHEMAS
from bidweave.sources.topics import Topic
from bidweave.streaming.publish import publish_writer
from bidweave.streaming.replay import run_available_now
from tests.comparing import row_multiset, values
from tests.rows import HOUR, bid, conversion, matched_line, write_log_files, make_log_df
from tests.stopping import stopped_at

NEXT_HOUR = "2024030101"
ENRICHED_LINE = matched_line(conversion("a"), bid("a"))


def test_reads_root_and_topic_from_spark_conf(spark, tmp_path, setting):
    HourFolders(str(tmp_path / "in")).add(
        make_log_df(spark, [(HOUR, ""), (HOUR, "a"), (HOUR, "a"), (NEXT_HOUR, "later")])
    )
    with pytest.raises(ValueError, match="brokers or a folder"):
        publish_hour(spark, HOUR)
    setting("spark.bidweave.publish.folder", str(tmp_path / "out"))
    with pytest.raises(ValueError, match="monitored folder"):
        publish_hour(spark, HOUR)
    setting("spark.bidweave.publish.root", str(tmp_path / "in"))
    setting("spark.bidweave.publish.topic", "plays")

    publish_hour(spark, HOUR)
    delivered_df = Topic.from_settings(spark).delivered(spark)
    assert row_multiset(delivered_df, "key", "value", "topic") == row_multiset(
        (None, line, "plays") for line in ("", "a", "a")
    )


def test_batch_sends_null_key_messages_to_kafka_when_brokers_are_set(
    spark, monkeypatch
):
    captured = {}
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: captured.update(options, rows=writer._df),
    )
    Topic(brokers="broker.example:9092", max_producers=2).send(
        make_log_df(spark, [(HOUR, "a")] * 20)
    )

    messages_df = captured.pop("rows")
    assert (messages_df.columns, row_multiset(messages_df)) == (
        ["key", "value", "topic"],
        {(None, "a", "vcvr"): 20},
    )
    assert messages_df.rdd.getNumPartitions() <= 2
    assert captured == {
        "format": "kafka",
        "mode": "append",
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.acks": "1",
    }


def test_stream_sends_null_key_messages_to_kafka_when_brokers_are_set(
    spark, tmp_path, monkeypatch
):
    captured = {}
    monkeypatch.setattr(
        DataStreamWriter,
        "format",
        lambda writer, name: captured.update(format=name) or writer,
    )
    monkeypatch.setattr(
        DataStreamWriter,
        "options",
        lambda writer, **options: captured.update(options) or writer,
    )
    source = HourFolders(str(tmp_path / "in"))
    source.add(make_log_df(spark, [(HOUR, "a"), (NEXT_HOUR, "")]))

    writer = publish_writer(
        source.stream(spark),
        Topic(brokers="broker.example:9092"),
        str(tmp_path / "checkpoint"),
    )
    assert captured == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.acks": "1",
    }
    batches = []
    run_available_now(
        writer.foreachBatch(
            lambda batch_df, _: batches.append(
                (batch_df.columns, row_multiset(batch_df))
            )
        )
    )
    assert batches == [
        (
            ["key", "value", "topic"],
            row_multiset([(None, "a", "vcvr"), (None, "", "vcvr")]),
        )
    ]


def test_publish_requests_reports_status_per_request(spark, tmp_path, topic):
    source = HourFolders(str(tmp_path / "in"))
    empty_hour = "2024030105"
    source.add(make_log_df(spark, [(HOUR, "a"), (HOUR, "a"), (HOUR, "")]))
    source.mark_complete(spark, [empty_hour])
    requested_hours = [HOUR, None, empty_hour, NEXT_HOUR, "2024030124"]
    rows = [
        (request_id, datetime(2024, 3, 1, 2, 59), hour, "junk")
        for request_id, hour in enumerate(requested_hours)
    ]
    requests_df = literal_rows(spark, rows, SCHEMAS["match_requests"])

    with pytest.raises(ValueError, match="mistyped"):
        publish_requests(requests_df, str(tmp_path / "mistyped"), topic)
    assert row_multiset(
        publish_requests(requests_df, source.root, topic)
    ) == row_multiset(
        [
            (0, "sent", HOUR),
            (1, "sent", HOUR),
            (2, "sent", empty_hour),
            (3, "missing_input", NEXT_HOUR),
            (4, "refused", None),
        ]
    )
    assert row_multiset(topic.delivered_per_request(spark)) == row_multiset(
        [(0, 3), (1, 3)]
    )


def test_match_then_publish_sends_matched_lines_from_two_hours_ago(
    spark, folders, topic
):
    conversions = [
        (HOUR, conversion("a")),
        (HOUR, conversion("b")),
        (HOUR, "cut"),
        (NEXT_HOUR, conversion("a")),
    ]
    write_log_files(spark, folders, conversions, [(HOUR, bid("a"))])
    match_then_publish(spark, folders, topic, now=datetime(2024, 3, 1, 2, 59))
    assert row_multiset(topic.delivered(spark), "phour", "value") == row_multiset(
        [("00", ENRICHED_LINE)]
    )


def test_failed_hour_is_not_published_and_does_not_block_other_hours(
    spark, folders, topic
):
    write_log_files(
        spark,
        folders,
        [(HOUR, conversion("a")), (HOUR, "cut"), (NEXT_HOUR, conversion("a"))],
        [(HOUR, bid("a"))],
    )
    match_backfill(spark, folders)
    strict_options = MatchOptions(strict=True)

    with pytest.raises(ShortLinesError):
        match_then_publish(spark, folders, topic, HOUR, strict_options)
    assert topic.delivered(spark).isEmpty()

    assert [
        report.failed
        for report in backfill_then_publish(
            spark, folders, topic, options=strict_options
        )
    ] == [True, False]
    assert row_multiset(topic.delivered(spark), "phour", "value") == row_multiset(
        [("01", ENRICHED_LINE)]
    )
    assert values(folders.matched.read(spark), "phour") == ["00", "01"]


def test_stream_can_start_before_first_file_arrives(spark, tmp_path, topic):
    (tmp_path / "in").mkdir()
    source = HourFolders(str(tmp_path / "in"))
    query = publish_writer(
        source.stream(spark), topic, str(tmp_path / "checkpoint")
    ).start()
    try:
        query.processAllAvailable()
        source.replace(make_log_df(spark, [(NEXT_HOUR, "a")]), [NEXT_HOUR])
        query.processAllAvailable()
    finally:
        query.stop()
    assert row_multiset(
        topic.delivered(spark), "pday", "phour", "value"
    ) == row_multiset([("20240301", "01", "a")])


def test_restarted_stream_publishes_only_new_files(spark, tmp_path, topic):
    source = HourFolders(str(tmp_path / "in"))

    def run_stream():
        run_available_now(
            publish_writer(source.stream(spark), topic, str(tmp_path / "checkpoint"))
        )

    source.add(make_log_df(spark, [(NEXT_HOUR, "a"), (NEXT_HOUR, "")]))
    run_stream()
    source.add(make_log_df(spark, [(NEXT_HOUR, "a"), ("2020010105", "years late")]))
    with stopped_at(Topic, "_deliver"):
        run_stream()
    run_stream()
    run_stream()
    expected = [("01", "a"), ("01", "a"), ("01", ""), ("05", "years late")]
    assert row_multiset(topic.delivered(spark), "phour", "value") == row_multiset(
        expected
    )
