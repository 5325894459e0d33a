"""Input table schemas and readers. Timestamps are timezone-naive and represent UTC."""

from pyspark.sql import DataFrame, SparkSession

CONVERSION_LOG = "conversion_log"
BID_LOG = "impression_bid_log"

LOG_SCHEMA = (
    "line string, pday string, phour string, file_name string, landed_at timestamp_ntz"
)
EFFECT_SCHEMA = (
    "partner_id string, pyid string, client_id string, campaign_division_id string, "
    "sub_campaign_division_id string, exe_campaign_division_id string, sub_platform string, "
    "total_cost decimal(18,2), unbid bigint, bid bigint, imp bigint, click bigint, reach bigint, "
    "pytags string, pday string, phour string, loaded_at timestamp_ntz"
)
SCHEMAS = {
    CONVERSION_LOG: LOG_SCHEMA,
    BID_LOG: LOG_SCHEMA,
    "effect_base": EFFECT_SCHEMA,
    "effect_restated": EFFECT_SCHEMA,
    "match_requests": "request_id bigint, submitted_at timestamp_ntz, begin_time string, hours_back string",
    "rollup_requests": "request_id bigint, submitted_at timestamp_ntz, start_day string, end_day string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the conversion log and the bid log."""
    return read_table(spark, data_dir, CONVERSION_LOG), read_table(
        spark, data_dir, BID_LOG
    )


def read_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ad server metrics from ``effect_base``."""
    return read_table(spark, data_dir, "effect_base")
