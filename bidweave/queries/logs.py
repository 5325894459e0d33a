"""Queries that parse, clean and audit the input data."""

from pyspark.sql import DataFrame, SparkSession

from bidweave.operators import audits
from bidweave.operators.logs import parse_bids
from bidweave.plans import logs as log_jobs
from bidweave.sources.quarantine import Quarantine
from bidweave.sources.tables import (
    BID_LOG,
    CONVERSION_LOG,
    read_effects,
    read_logs,
    read_table,
)
from bidweave.sources.workspace import new_scratch_path


def conversion_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the conversion log to a typed, day-partitioned table and return the table."""
    conversion_log = read_table(spark, data_dir, CONVERSION_LOG)
    return log_jobs.write_conversion_table(
        conversion_log, new_scratch_path(spark, "conversions"), _new_quarantine(spark)
    )


def bid_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bids of all slot types to a typed, day-partitioned table and return the table."""
    bid_log = read_table(spark, data_dir, BID_LOG)
    return log_jobs.write_bid_table(
        bid_log, new_scratch_path(spark, "bids"), _new_quarantine(spark)
    )


def log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine truncated lines from both logs and return them with their source file and rejection reason."""
    quarantine = _new_quarantine(spark)
    log_jobs.quarantine_short_lines(*read_logs(spark, data_dir), quarantine)
    return quarantine.read(spark)


def bid_log_dedup_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and compact the bid log, returning each distinct line with its occurrence count."""
    return log_jobs.compact_bid_log(
        read_table(spark, data_dir, BID_LOG), new_scratch_path(spark, "compact-bids")
    )


def log_line_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of both logs by hour and class, including hours with no data."""
    return audits.count_lines_by_class(*read_logs(spark, data_dir))


def log_layout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the subfield count of each field per day to detect schema drift."""
    return audits.profile_record_layout(*read_logs(spark, data_dir))


def log_effect_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile impressions and spend between the bid log and the effect table, per hour and partner."""
    return audits.reconcile_bids_with_effects(
        parse_bids(read_table(spark, data_dir, BID_LOG)), read_effects(spark, data_dir)
    )


def effect_base_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete, negative-valued and late-arriving effect rows per day and partner."""
    return audits.audit_effects(read_effects(spark, data_dir))


def tag_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and dropped tag tokens per day, broken down by drop reason."""
    return audits.audit_tag_cleaning(read_effects(spark, data_dir))


def _new_quarantine(spark: SparkSession) -> Quarantine:
    return Quarantine(new_scratch_path(spark, "quarantine"))
