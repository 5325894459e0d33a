"""Match conversions to the video bids that produced them.

A conversion *matches* every video bid with the same uuid whose partition hour is 0 to ``lookback``
hours before its own. Uuids are compared exactly, including empty ones, and lines are not deduplicated.
Inputs come from ``logs.parse_conversions`` and ``logs.parse_video_bids``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    struct,
    xxhash64,
    zeroifnull,
)

from bidweave.functions.clock import format_hour
from bidweave.functions.records import append_section
from bidweave.operators.key_filter import thin_by_key
from bidweave.operators.logs import parse_conversions, parse_video_bids
from bidweave.operators.range_join import explode_hours, range_join
from bidweave.operators.skew import lookup_join, sample_join_side
from bidweave.periods import validate_lookback
from bidweave.sources.workspace import materialize

DEFAULT_LOOKBACK = 3
KEY_AND_HOUR = ["uuid", "hour"]


def with_served_hours(
    bids: DataFrame, lookback: int = DEFAULT_LOOKBACK, min_lag: int = 0
) -> DataFrame:
    """Add ``first_hour`` and ``last_hour``, the range of conversion hours that each bid can match."""
    validate_lookback(lookback, min_lag)
    return bids.withColumns(
        {
            "first_hour": col("bid_hour") + min_lag,
            "last_hour": col("bid_hour") + lookback,
        }
    )


def explode_served_hours(
    bids: DataFrame, lookback: int = DEFAULT_LOOKBACK
) -> DataFrame:
    """Explode each bid into one row per conversion ``hour`` that it can match. Intended for narrow rows."""
    return explode_hours(with_served_hours(bids, lookback))


def match_conversions(
    conversions: DataFrame,
    bids: DataFrame,
    lookback: int = DEFAULT_LOOKBACK,
    min_lag: int = 0,
) -> DataFrame:
    """Return one row per matching pair, plus one row with a null ``bid`` per unmatched conversion.

    Each side is shuffled once, regardless of how many hours it spans.
    """
    return join_bids(conversions, with_served_hours(bids, lookback, min_lag))


def match_logs(
    conversion_log: DataFrame, bid_log: DataFrame, lookback: int = DEFAULT_LOOKBACK
) -> DataFrame:
    """Match raw logs as :func:`match_conversions` does. Skew detection parses only the sampled lines."""

    def parse_join_sides(
        conversion_lines: DataFrame, bid_lines: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        bid_ranges = with_served_hours(parse_video_bids(bid_lines), lookback)
        return _prepare_join_sides(parse_conversions(conversion_lines), bid_ranges)

    samples = parse_join_sides(
        sample_join_side(conversion_log), sample_join_side(bid_log)
    )
    return range_join(
        *parse_join_sides(conversion_log, bid_log), ["uuid"], "left", sighted=samples
    ).drop("hour")


def join_bids(
    conversions: DataFrame, bid_ranges: DataFrame, how: str = "left"
) -> DataFrame:
    """Like :func:`match_conversions`, for bids that already have hour ranges. ``inner`` returns only matches."""
    return range_join(
        *_prepare_join_sides(conversions, bid_ranges), ["uuid"], how
    ).drop("hour")


def count_serving_bids(bid_ranges: DataFrame) -> DataFrame:
    """Count the ``bids`` that can match each key and conversion ``hour``."""
    exploded_bids = explode_hours(
        bid_ranges.filter(col("first_hour") <= col("last_hour"))
    )
    return exploded_bids.groupBy(*KEY_AND_HOUR).agg(count("*").alias("bids"))


def select_matched_bids(
    bids: DataFrame, conversions: DataFrame, lookback: int = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return each bid once per ``hour`` with a matching conversion. Most non-matches are dropped before the shuffle."""
    key_hash = xxhash64(*KEY_AND_HOUR).alias("wish")
    conversion_keys = materialize(
        conversions.select(*KEY_AND_HOUR).distinct(), "wanted-keys"
    )
    candidates = thin_by_key(
        explode_served_hours(bids, lookback).select("*", key_hash),
        conversion_keys.select(key_hash),
        "wish",
        conversion_keys.count(),
    )
    return lookup_join(
        candidates.drop("wish"), conversion_keys, KEY_AND_HOUR, "left_semi"
    )


def matched_lines(pairs: DataFrame) -> DataFrame:
    """Return the conversion line of each matching pair, with the bid appended as an extra section."""
    return pairs.filter(isnotnull("bid")).select(
        "pday", "phour", append_section("line", "bid").alias("line")
    )


def unmatched_lines(pairs: DataFrame) -> DataFrame:
    """Return the original line of each unmatched conversion."""
    return pairs.filter(isnull("bid")).select("pday", "phour", "line")


def latest_bid(
    conversions: DataFrame, bids: DataFrame, lookback: int = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return one row per conversion, with its match count and latest matching bid.

    Bids are ordered by partition hour, then bid time, then text. The latest bid is selected per key and
    hour before joining to conversions, so the matching pairs are never materialized.
    """
    per_bid_hour = bids.groupBy("uuid", "bid_hour").agg(
        count("*").alias("bids"),
        F.max(struct("bid_hour", "bid_ms", "bid")).alias("winner"),
    )
    latest_bids = (
        explode_served_hours(per_bid_hour, lookback)
        .groupBy(*KEY_AND_HOUR)
        .agg(F.sum("bids").alias("candidates"), F.max("winner").alias("winner"))
    )
    lines = conversions.select(*KEY_AND_HOUR, "pday", "phour", "line")
    return lookup_join(lines, latest_bids, KEY_AND_HOUR, "left").select(
        "pday",
        "phour",
        "line",
        zeroifnull("candidates").alias("candidates"),
        format_hour(col("winner.bid_hour")).alias("bid_hour"),
        "winner.bid",
    )


def _prepare_join_sides(
    conversions: DataFrame, bid_ranges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    lines = conversions.select(*KEY_AND_HOUR, "pday", "phour", "line")
    return lines, bid_ranges.select("uuid", "first_hour", "last_hour", "bid")
