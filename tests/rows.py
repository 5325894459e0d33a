"""Builders for small test inputs. All generated IDs, sites and log lines are synthetic."""

import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from bidweave.periods import parse_hour
from bidweave.plans.logs import write_logs_to_folders
from bidweave.plans.match import MatchFolders
from bidweave.sources.literals import literal_rows
from bidweave.sources.tables import EFFECT_SCHEMA, LOG_SCHEMA

# The first hour of a month that follows a leap day.
HOUR = "2024030100"
EFFECT_COLUMNS = [column.split()[0] for column in EFFECT_SCHEMA.split(", ")]


def record(*fields: Iterable[object]) -> str:
    """Build a delimited record from fields, each given as an iterable of subfields."""
    return "\x01".join("\x02".join(map(str, subfields)) for subfields in fields)


def conversion(
    uuid: str, event="start", event_id="e", platform="web", time="", pyid="u"
) -> str:
    """Build a conversion log line."""
    header = [event_id, "vcvr", event, platform, time, *[""] * 8, uuid]
    return record(
        ["3.0"],
        header,
        [pyid, "d"],
        ["phone"],
        [""],
        ["site.example", "/page"],
        [7, 15],
        [""],
    )


def bid(
    uuid: str,
    slot_type: str | None = "video",
    platform="web",
    time="",
    pyid="u",
    device_id="d",
    device_type="phone",
    site="site.example",
    partner="p",
    campaign="c",
    price="100",
) -> str:
    """Build a bid record. If ``slot_type`` is None, the slot field has a single subfield."""
    slot = ["s1"] if slot_type is None else ["s1", slot_type, 640, 360, 15]
    header = [uuid, "bid", "", platform, time]
    campaign_path = [partner, "client", campaign]
    return record(
        ["3.0"],
        header,
        [pyid, device_id],
        [device_type],
        [""],
        [site, "/", "title"],
        campaign_path,
        slot,
        [200, price],
    )


def impression(bid_record: str) -> str:
    """Wrap a bid record in a bid log line."""
    return record(["3.0"], ["imp"]) + "\x03" + bid_record


def matched_line(conversion_line: str, bid_record: str) -> str:
    """Build a matched output line."""
    return f"{conversion_line}\x03{bid_record}"


def time_after(hour: str, **offset: float) -> datetime:
    """Return the start of ``hour`` plus ``offset``, given as ``timedelta`` keyword arguments."""
    return parse_hour(hour) + timedelta(**offset)


def log_row(hour: str, line: str, landed_at: datetime | None = None) -> tuple:
    """Build a log table row. The file's landing time defaults to the end of the hour."""
    return (
        line,
        hour[:8],
        hour[8:],
        "collected.lzo",
        landed_at or time_after(hour, hours=1),
    )


def make_log_df(spark: SparkSession, entries: Iterable[tuple]) -> DataFrame:
    """Build a log DataFrame from tuples of :func:`log_row` arguments."""
    return literal_rows(spark, [log_row(*entry) for entry in entries], LOG_SCHEMA)


def write_log_files(
    spark: SparkSession,
    folders: MatchFolders,
    conversions: Iterable[tuple],
    bids: Iterable[tuple],
) -> None:
    """Append conversion lines and bid records, given as ``(hour, text)`` tuples, to the log folders."""
    write_logs_to_folders(
        make_log_df(spark, conversions),
        make_log_df(spark, [(hour, impression(text)) for hour, text in bids]),
        folders,
    )


@contextmanager
def landing(root: Path, days_old: int) -> Iterator[None]:
    """Backdate files created under ``root`` inside the block, simulating a copy that preserves timestamps."""
    existing_paths = set(root.rglob("*"))
    timestamp = (datetime.now() - timedelta(days=days_old)).timestamp()
    yield
    for path in set(root.rglob("*")) - existing_paths:
        os.utime(path, (timestamp, timestamp))


def effect_row(pday: str = "20240229", phour: str = "08", **values) -> tuple:
    """Build an effect table row. Nullable columns default to null."""
    row = {
        "pday": pday,
        "phour": phour,
        "loaded_at": time_after(pday + phour, hours=1),
        **values,
    }
    assert set(row) <= set(EFFECT_COLUMNS)
    return tuple(row.get(name) for name in EFFECT_COLUMNS)


def make_effects_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build an effects DataFrame from dicts of :func:`effect_row` arguments."""
    return literal_rows(spark, [effect_row(**row) for row in rows], EFFECT_SCHEMA)


def clean_keys(*tag_strings: str | None) -> list[str]:
    """Return the sorted, distinct valid tag keys (reference implementation of the tag cleaning rule)."""
    keys = {
        token.partition("=")[0]
        for tags in tag_strings
        for token in (tags or "").split(",")
    }
    non_blank_keys = (key for key in keys if max(key, default=" ") > " ")
    return sorted(
        key for key in non_blank_keys if "''" not in key and not set(key) & set(".$#|:")
    )
