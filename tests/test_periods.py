"""Tests for hour and day handling in job arguments and column expressions."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from bidweave.functions.clock import (
    format_hour,
    to_hour_number,
    timestamp_to_hour_number,
    try_parse_hour_number,
)
from bidweave.periods import (
    days_between,
    hours_between,
    lookback_hours,
    parse_hour,
    scheduled_days,
    scheduled_hour,
)
from bidweave.sources.literals import literal_rows
from tests.comparing import row_multiset
from tests.rows import time_after, make_log_df

MALFORMED_HOURS = [
    "",
    "20240301",
    "20240301000",
    " 024030100",
    "2024030100\n",
    "٢" * 10,
]
INVALID_HOURS = [*MALFORMED_HOURS, "2024030124", "2023022900", "0000010100"]


def test_lookback_crosses_leap_day_and_year_boundary():
    assert lookback_hours(["2024030100"], 3) == [
        "2024022921",
        "2024022922",
        "2024022923",
        "2024030100",
    ]
    assert lookback_hours(["2024010100", "2024010101"], 2, min_lag=1) == [
        "2023123122",
        "2023123123",
        "2024010100",
    ]


def test_range_end_is_inclusive_for_hours_and_exclusive_for_days():
    assert hours_between("2024022923", "2024030100") == ["2024022923", "2024030100"]
    assert days_between("20240228", "20240301") == ["20240228", "20240229"]
    assert days_between("20240228", "20240228") == []


def test_rejects_reversed_ranges():
    with pytest.raises(ValueError, match="before"):
        hours_between("2024030100", "2024022923")
    with pytest.raises(ValueError, match="before"):
        days_between("20240301", "20240229")
    with pytest.raises(ValueError, match="look back"):
        lookback_hours(["2024030100"], -1)


def test_scheduled_periods_are_computed_in_utc():
    now = datetime(2024, 3, 1, 7, 10, tzinfo=timezone(timedelta(hours=8)))
    assert scheduled_hour(now) == "2024022921"
    assert scheduled_days(now) == ("20240226", "20240227")


@pytest.mark.parametrize("text", INVALID_HOURS)
def test_parse_hour_rejects_invalid_input(text):
    with pytest.raises(ValueError):
        parse_hour(text)


def test_try_parse_hour_number_returns_null_for_invalid_input(spark):
    input_df = literal_rows(
        spark, [(text,) for text in [*INVALID_HOURS, None, "1970010201"]], "text string"
    )
    assert row_multiset(
        input_df.select(
            "text", try_parse_hour_number(col("text")).alias("hour")
        ).dropna()
    ) == row_multiset([("1970010201", 25)])


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_hour_numbers_ignore_session_time_zone(spark, setting, zone):
    setting("spark.sql.session.timeZone", zone)
    # 2024031002 does not exist in New York because of the DST transition.
    hours = ["1969123123", "2024022923", "2024031002"]
    log_df = make_log_df(
        spark, [(hour, "", time_after(hour, minutes=59)) for hour in hours]
    )
    formatted_df = log_df.select(
        format_hour(to_hour_number()),
        format_hour(timestamp_to_hour_number(col("landed_at"))),
    )
    assert row_multiset(formatted_df) == row_multiset(zip(hours, hours))
