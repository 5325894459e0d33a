"""Helpers for hour (``yyyyMMddHH``) and day (``yyyyMMdd``) job arguments.

Labels are in UTC and arithmetic uses naive datetimes, so results do not depend on the local time zone.
"""

import re
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone

# A scheduled match processes the hour that began this many hours ago.
MATCH_DELAY_HOURS = 2
# A scheduled rollup processes the day that began this many days ago.
ROLLUP_DELAY_DAYS = 3


def parse_hour(ptime: str) -> datetime:
    """Parse ``yyyyMMddHH`` into the start of that hour; raise ``ValueError`` if it is invalid."""
    if not re.fullmatch("[0-9]{10}", ptime):
        raise ValueError(f"an hour is written yyyyMMddHH, got {ptime!r}")
    return parse_day(ptime[:8]).replace(hour=int(ptime[8:]))


def parse_day(pday: str) -> datetime:
    """Parse ``yyyyMMdd`` into the start of that day; raise ``ValueError`` if it is invalid."""
    if not re.fullmatch("[0-9]{8}", pday):
        raise ValueError(f"a day is written yyyyMMdd, got {pday!r}")
    return datetime(int(pday[:4]), int(pday[4:6]), int(pday[6:]))


def shift_hour(ptime: str, hours: int) -> str:
    """Return the hour label ``hours`` hours after ``ptime``."""
    return f"{parse_hour(ptime) + timedelta(hours=hours):%Y%m%d%H}"


def hours_between(first: str, last: str) -> list[str]:
    """List the hours from ``first`` to ``last``, inclusive."""
    span = (parse_hour(last) - parse_hour(first)) // timedelta(hours=1)
    if span < 0:
        raise ValueError(f"the last hour {last} is before the first hour {first}")
    return [shift_hour(first, offset) for offset in range(span + 1)]


def lookback_hours(hours: Iterable[str], lookback: int, min_lag: int = 0) -> list[str]:
    """List the distinct hours ``min_lag`` to ``lookback`` hours before any of ``hours``, in ascending order."""
    validate_lookback(lookback, min_lag)
    return sorted(
        {
            shift_hour(ptime, -lag)
            for ptime in hours
            for lag in range(min_lag, lookback + 1)
        }
    )


def validate_lookback(lookback: int, min_lag: int = 0) -> None:
    """Raise ``ValueError`` if the lookback window is empty or extends into the future."""
    if not 0 <= min_lag <= lookback:
        raise ValueError(f"cannot look back from {min_lag} to {lookback} hours")


def days_between(start: str, end: str) -> list[str]:
    """List the days from ``start`` (inclusive) to ``end`` (exclusive)."""
    start_date = parse_day(start)
    span = (parse_day(end) - start_date).days
    if span < 0:
        raise ValueError(f"the end {end} is before the start {start}")
    return [f"{start_date + timedelta(days=offset):%Y%m%d}" for offset in range(span)]


def scheduled_hour(now: datetime | None = None) -> str:
    """Return the default hour for a match job launched at ``now``."""
    return f"{_to_utc(now) - timedelta(hours=MATCH_DELAY_HOURS):%Y%m%d%H}"


def scheduled_days(now: datetime | None = None) -> tuple[str, str]:
    """Return the default start and end days for a rollup job launched at ``now``."""
    start = _to_utc(now) - timedelta(days=ROLLUP_DELAY_DAYS)
    return f"{start:%Y%m%d}", f"{start + timedelta(days=1):%Y%m%d}"


def _to_utc(now: datetime | None) -> datetime:
    now = now or datetime.now(timezone.utc)
    return now.astimezone(timezone.utc) if now.tzinfo else now
