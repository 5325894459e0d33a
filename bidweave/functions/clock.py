"""Column expressions for day and hour partition values.

An *hour number* is the number of hours since 1970-01-01 00:00, so a lookback is a simple subtraction.
Only dates and timezone-naive timestamps are used, so results are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    make_date,
    pmod,
    replace,
    substring,
    unix_date,
    when,
)

from bidweave.functions.records import parse_digits

MILLISECONDS_PER_DAY = 86_400_000


def parse_day(pday: Column | str = "pday") -> Column:
    """Parse a ``yyyyMMdd`` string that is known to be a valid date."""
    return make_date(*(part.cast("int") for part in _split_date_parts(pday)))


def try_parse_day(text: Column) -> Column:
    """Parse exactly eight digits (``yyyyMMdd``) as a date, or return null if invalid."""
    return when(
        parse_digits(text, 8, 8) >= 10101,
        concat_ws("-", *_split_date_parts(text)).try_cast("date"),
    )


def format_day(date: Column) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return replace(date.cast("string"), lit("-"))


def epoch_ms_to_day(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a ``yyyyMMdd`` string."""
    return format_day(
        date_from_unix_date(floor(epoch_ms / MILLISECONDS_PER_DAY).cast("int"))
    )


def to_hour_number(
    pday: Column | str = "pday", phour: Column | str = "phour"
) -> Column:
    """Convert day and hour partition values to an hour number."""
    return unix_date(parse_day(pday)) * 24 + substring(phour, 1, 2).cast("int")


def try_parse_hour_number(text: Column) -> Column:
    """Parse exactly ten digits (``yyyyMMddHH``) as an hour number, or return null if invalid."""
    hour = parse_digits(text, 10, 10) % 100
    return when(
        hour < 24,
        unix_date(try_parse_day(substring(text, 1, 8))) * 24 + hour.cast("int"),
    )


def timestamp_to_hour_number(timestamp: Column) -> Column:
    """Convert a timezone-naive timestamp to an hour number, rounding down."""
    return unix_date(timestamp.cast("date")) * 24 + F.hour(timestamp)


def hour_partition_columns(hour_number: Column) -> dict[str, Column]:
    """Return the ``pday`` and ``phour`` expressions for an hour number, for use with ``withColumns``."""
    return {
        "pday": format_day(date_from_unix_date(floor(hour_number / 24).cast("int"))),
        "phour": lpad(pmod(hour_number, 24).cast("string"), 2, "0"),
    }


def format_hour(hour_number: Column) -> Column:
    """Format an hour number as ``yyyyMMddHH``."""
    return concat(*hour_partition_columns(hour_number).values())


def in_hours(hours: list[str]) -> Column:
    """Build a partition filter for ``hours``. The separate ``pday`` predicate is pushed down to the scan."""
    days = sorted({hour[:8] for hour in hours})
    return col("pday").isin(days) & concat("pday", "phour").isin(hours)


def _split_date_parts(pday: Column | str) -> list[Column]:
    return [substring(pday, 1, 4), substring(pday, 5, 2), substring(pday, 7, 2)]
