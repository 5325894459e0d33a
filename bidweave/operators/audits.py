"""Data-quality reports on the conversion log, bid log and effect table."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    nullif,
    octet_length,
    posexplode,
    replace,
    sequence,
    when,
    zeroifnull,
)

from bidweave.functions.clock import hour_partition_columns
from bidweave.functions.records import FIELD_DELIMITER, SUBFIELD_DELIMITER, split_parts
from bidweave.functions.tags import classify_key, extract_token_key
from bidweave.operators.logs import (
    extract_bid_section,
    decode_bids,
    decode_conversions,
    is_video,
)
from bidweave.operators.match import DEFAULT_LOOKBACK
from bidweave.operators.rollup import GROUP_KEYS, MEASURES, MONEY_TYPE, is_late
from bidweave.sources.tables import BID_LOG, CONVERSION_LOG
from bidweave.sources.workspace import materialize


def count_lines_by_class(
    conversion_log: DataFrame, bid_log: DataFrame, lookback: int = DEFAULT_LOOKBACK
) -> DataFrame:
    """Count the lines of both logs by class for every hour from the first to the last, including empty hours.

    ``window_video_bids`` is the number of video bids in the lookback window used to match that hour.
    """
    is_short = isnotnull("reason")
    conversion_classes = {"conversion_lines": lit(True), "short_conversions": is_short}
    bid_classes = {
        "bid_lines": lit(True),
        "short_bids": is_short,
        "untyped_bids": ~is_short & isnull("adslot_type"),
        "video_bids": is_video(),
        "other_bids": ~is_video(),
    }

    def count_by_hour(decoded: DataFrame, classes: dict) -> DataFrame:
        return decoded.groupBy("hour").agg(
            *(count_if(condition).alias(name) for name, condition in classes.items())
        )

    conversion_counts = count_by_hour(
        decode_conversions(conversion_log), conversion_classes
    )
    bid_counts = count_by_hour(
        decode_bids(bid_log).withColumnRenamed("bid_hour", "hour"), bid_classes
    )
    hourly_counts = materialize(
        conversion_counts.unionByName(bid_counts, allowMissingColumns=True),
        "line-counts",
    )

    hour_bounds = hourly_counts.agg(
        F.min("hour").alias("first"), F.max("hour").alias("last")
    )
    hour_spine = hour_bounds.select(
        explode(sequence("first", "last")).alias("hour"), lit(True).alias("in_span")
    )
    lookback_counts = hourly_counts.select(
        explode(sequence("hour", col("hour") + lookback)).alias("hour"),
        col("video_bids").alias("window_video_bids"),
    )
    count_cols = [*conversion_classes, *bid_classes, "window_video_bids"]
    return (
        hourly_counts.unionByName(hour_spine, allowMissingColumns=True)
        .unionByName(lookback_counts, allowMissingColumns=True)
        .groupBy("hour")
        .agg(
            bool_or("in_span").alias("in_span"),
            *(zeroifnull(F.sum(name)).alias(name) for name in count_cols),
        )
        .filter("in_span")
        .withColumns(hour_partition_columns(col("hour")))
        .select("pday", "phour", *count_cols)
    )


def profile_record_layout(conversion_log: DataFrame, bid_log: DataFrame) -> DataFrame:
    """Count all records, and those with only empty subfields, by log, day, field and subfield count."""
    conversions = conversion_log.select(
        lit(CONVERSION_LOG).alias("log_name"), "pday", col("line").alias("record")
    )
    bids = bid_log.select(lit(BID_LOG), "pday", extract_bid_section())
    return (
        conversions.union(bids)
        .select(
            "log_name",
            "pday",
            posexplode(split_parts("record", FIELD_DELIMITER)).alias(
                "field_index", "field"
            ),
        )
        .withColumn(
            "content_bytes", octet_length(replace("field", lit(SUBFIELD_DELIMITER)))
        )
        .withColumn("sub_count", octet_length("field") - col("content_bytes") + 1)
        .groupBy("log_name", "pday", "field_index", "sub_count")
        .agg(
            count("*").alias("records"),
            count_if(col("content_bytes") == 0).alias("empty_records"),
        )
    )


def reconcile_bids_with_effects(bids: DataFrame, effects: DataFrame) -> DataFrame:
    """Reconcile impressions and spend between the bid log and the effect table, per hour and partner."""
    group_keys = ["pday", "phour", nullif("partner_id", lit("")).alias("partner_id")]
    bid_rows = bids.select(*group_keys, lit(True).alias("logged"), "paid_price")
    effect_rows = effects.select(
        *group_keys, lit(False).alias("logged"), "imp", "total_cost"
    )
    totals_match = (col("log_imp") == col("effect_imp")) & (
        col("log_cost") == col("effect_cost")
    )
    status = (
        when(col("only_logged"), "log_only")
        .when(col("log_imp") == 0, "effect_only")
        .when(totals_match, "equal")
        .otherwise("different")
    )
    return (
        bid_rows.unionByName(effect_rows, allowMissingColumns=True)
        .groupBy("pday", "phour", "partner_id")
        .agg(
            count_if("logged").alias("log_imp"),
            zeroifnull(F.sum("imp")).alias("effect_imp"),
            (zeroifnull(F.sum("paid_price")).cast(MONEY_TYPE) / 100)
            .cast(MONEY_TYPE)
            .alias("log_cost"),
            zeroifnull(F.sum("total_cost")).cast(MONEY_TYPE).alias("effect_cost"),
            bool_and("logged").alias("only_logged"),
        )
        .withColumn("status", status)
        .drop("only_logged")
    )


def audit_effects(effects: DataFrame) -> DataFrame:
    """Count duplicate, incomplete, negative and late effect rows per day and partner."""
    checks = {
        "missing_key_rows": reduce(
            or_, (coalesce(key, lit("")) == "" for key in GROUP_KEYS)
        ),
        "no_measure_rows": ~reduce(or_, map(isnotnull, MEASURES)),
        "negative_rows": reduce(or_, (col(name) < 0 for name in MEASURES)),
        "late_rows": is_late(),
    }
    row_count = col("count")
    return (
        effects.groupBy(*effects.columns)
        .count()
        .groupBy("pday", "partner_id")
        .agg(
            F.sum(row_count).alias("source_rows"),
            F.sum(row_count - 1).alias("repeated_rows"),
            *(
                F.sum(when(condition, row_count).otherwise(0)).alias(name)
                for name, condition in checks.items()
            ),
        )
    )


def audit_tag_cleaning(effects: DataFrame) -> DataFrame:
    """Count the tokens kept and dropped by tag cleaning, per day and drop reason."""
    # Classify identical tag strings only once. The row count then reuses the partitioning by tag string.
    tokens = (
        effects.filter(isnotnull("pytags"))
        .groupBy("pday", "pytags")
        .count()
        .withColumn("token", explode(split_parts("pytags", ",")))
        .withColumn("key", extract_token_key("token"))
        .withColumn("verdict", classify_key(col("key")))
    )
    token_counts = tokens.groupBy("pday", "verdict").agg(
        F.sum("count").alias("tokens"), count_distinct("key").alias("distinct_keys")
    )
    row_counts = (
        tokens.select("pday", "pytags", "count", "verdict")
        .distinct()
        .groupBy("pday", "verdict")
        .agg(F.sum("count").alias("source_rows"))
    )
    return token_counts.join(row_counts, ["pday", "verdict"])
