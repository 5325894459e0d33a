"""Process a table of job requests in one pass: apply defaults, reject invalid requests and compute results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    date_sub,
    explode,
    explode_outer,
    isnotnull,
    lit,
    nvl2,
    sequence,
    unix_date,
    when,
    zeroifnull,
)

from bidweave.functions.clock import (
    format_day,
    hour_partition_columns,
    format_hour,
    to_hour_number,
    timestamp_to_hour_number,
    try_parse_day,
    try_parse_hour_number,
)
from bidweave.functions.records import parse_digits
from bidweave.operators.key_filter import thin_by_key
from bidweave.operators.logs import parse_conversions, parse_video_bids
from bidweave.operators.match import DEFAULT_LOOKBACK
from bidweave.operators.match_stats import compute_lag_profile, lookback_aggregates
from bidweave.operators.rollup import effect_sums, total
from bidweave.periods import MATCH_DELAY_HOURS, ROLLUP_DELAY_DAYS

# Maximum number of days listed in a partition filter; above this, the full table is scanned.
MAX_LISTED_DAYS = 4000


def requested_hour_number() -> Column:
    """Return a request's hour number, defaulting to its scheduled hour, or null if ``begin_time`` is invalid."""
    scheduled_hour = timestamp_to_hour_number(col("submitted_at")) - MATCH_DELAY_HOURS
    return nvl2("begin_time", try_parse_hour_number(col("begin_time")), scheduled_hour)


def resolve_match_requests(requests: DataFrame) -> DataFrame:
    """Resolve each request's ``hour`` number and ``lookback``. Both are null if either argument is invalid."""
    lookback = nvl2(
        "hours_back",
        parse_digits(col("hours_back"), 1, 2).cast("int") + 1,
        lit(DEFAULT_LOOKBACK),
    )
    parsed = requests.select(
        "request_id", requested_hour_number().alias("hour"), lookback.alias("lookback")
    )
    is_valid = isnotnull("hour") & isnotnull("lookback")
    return parsed.withColumns(
        {name: when(is_valid, col(name)) for name in ("hour", "lookback")}
    )


def serve_match_requests(
    requests: DataFrame, conversion_log: DataFrame, bid_log: DataFrame
) -> DataFrame:
    """Return each request's hour range and its matched and unmatched line counts. Reads only the requested days."""
    runs = resolve_match_requests(requests)
    bid_hours = runs.select(
        explode(sequence(col("hour") - col("lookback"), "hour")).alias("hour")
    )
    conversion_day_filter, bid_day_filter = (
        _requested_days_filter(hours.withColumns(hour_partition_columns(col("hour"))))
        for hours in (runs, bid_hours)
    )
    request_count, max_lookback = runs.select(
        count("*"), zeroifnull(F.max("lookback"))
    ).first()
    pruned_log = conversion_log.filter(conversion_day_filter).withColumn(
        "hour", to_hour_number()
    )
    conversions = parse_conversions(
        thin_by_key(pruned_log, runs, "hour", request_count)
    )
    profile = compute_lag_profile(
        conversions, parse_video_bids(bid_log.filter(bid_day_filter)), max_lookback
    )

    is_valid = isnotnull("hour")
    return (
        runs.join(profile, "hour", "left")
        .groupBy("request_id", "hour", "lookback")
        .agg(*lookback_aggregates(col("lookback")))
        .select(
            "request_id",
            when(is_valid, "done").otherwise("refused").alias("status"),
            format_hour(col("hour")).alias("ptime"),
            format_hour(col("hour") - col("lookback")).alias("first_bid_hour"),
            when(is_valid, col("matched_lines")).alias("matched_lines"),
            when(is_valid, col("conversions") - col("matched_conversions")).alias(
                "unmatched_lines"
            ),
        )
    )


def resolve_rollup_requests(requests: DataFrame) -> DataFrame:
    """Expand each request into one ``done`` row per day, or one ``refused`` or ``empty`` row with a null day."""
    submitted_date = col("submitted_at").cast("date")

    def resolve_bound(col_name: str, default_days_back: int) -> Column:
        return unix_date(
            nvl2(
                col_name,
                try_parse_day(col(col_name)),
                date_sub(submitted_date, default_days_back),
            )
        )

    start, end = col("start"), col("end")
    status = when(start < end, "done").when(start == end, "empty").otherwise("refused")
    return (
        requests.withColumn("start", resolve_bound("start_day", ROLLUP_DELAY_DAYS))
        .withColumn("end", resolve_bound("end_day", ROLLUP_DELAY_DAYS - 1))
        .withColumn("day", explode_outer(when(start < end, sequence(start, end - 1))))
        .select(
            "request_id",
            status.alias("status"),
            format_day(date_from_unix_date("day")).alias("pday"),
        )
    )


def serve_rollup_requests(requests: DataFrame, effects: DataFrame) -> DataFrame:
    """Return the rollup's row count and total cost per request and day. Each requested day is aggregated once."""
    runs = resolve_rollup_requests(requests)
    by_day = effect_sums(effects.filter(_requested_days_filter(runs))).groupBy("pday")
    daily_totals = by_day.agg(count("*").alias("rollup_rows"), total("total_cost"))
    rollup_rows = when(isnotnull("pday"), zeroifnull("rollup_rows")).alias(
        "rollup_rows"
    )
    return runs.join(daily_totals, "pday", "left").select(
        "request_id", "status", "pday", rollup_rows, "total_cost"
    )


def _requested_days_filter(runs: DataFrame) -> Column:
    """Build a predicate that keeps every row of the requested days, using literals to allow partition pruning."""
    days = (
        runs.select("pday")
        .dropna()
        .distinct()
        .orderBy("pday")
        .limit(MAX_LISTED_DAYS + 1)
        .collect()
    )
    return (
        col("pday").isin([day.pday for day in days])
        if len(days) <= MAX_LISTED_DAYS
        else lit(True)
    )
