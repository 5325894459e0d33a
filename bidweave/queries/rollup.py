"""Rollup jobs and campaign reports."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bidweave.operators import campaigns, requests, rollup
from bidweave.plans import rollup as rollup_jobs
from bidweave.plans.rollup_catalog import overwrite_rollup_partitions
from bidweave.plans.rollup_upsert import (
    incremental_rollup_table,
    upsert_rollup,
    with_merge_actions,
)
from bidweave.sources.day_folders import distinct_days
from bidweave.sources.tables import read_effects, read_table
from bidweave.sources.workspace import new_scratch_path

# Default day for the daily job and default backfill range (END is exclusive).
DAY = "20240229"
START, END = "20240226", "20240304"


def effect_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rollup for all days without writing it."""
    return rollup.effect_rollup(read_effects(spark, data_dir))


def effect_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rollup's six sums without tags, which avoids scanning the widest column."""
    return rollup.effect_sums(read_effects(spark, data_dir))


def effect_rollup_day(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    """Run the daily rollup and read back the resulting ORC partition."""
    root = new_scratch_path(spark, "rollup")
    rollup_jobs.rollup_day(read_effects(spark, data_dir), day, root)
    return rollup_jobs.rollup_folders(root).read(spark)


def effect_rollup_backfill(
    spark: SparkSession, data_dir: str, start: str = START, end: str = END
) -> DataFrame:
    """Run a resumable backfill over a date range and return the stored rollup."""
    root = new_scratch_path(spark, "rollup")
    rollup_jobs.rollup_backfill(
        read_effects(spark, data_dir),
        root,
        start,
        end,
        progress=new_scratch_path(spark, "progress"),
    )
    return rollup_jobs.rollup_folders(root).read(spark)


def effect_rollup_restated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rollup, overwrite the restated days and return the resulting table."""
    root = new_scratch_path(spark, "rollup")
    rollup_jobs.rollup_delivered_days(read_effects(spark, data_dir), root)
    rollup_jobs.rollup_delivered_days(
        read_table(spark, data_dir, "effect_restated"), root
    )
    return rollup_jobs.rollup_folders(root).read(spark)


def effect_restatement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed for restated days: groups that were added, removed or changed."""
    restated = read_table(spark, data_dir, "effect_restated")
    original = read_effects(spark, data_dir).filter(
        col("pday").isin(distinct_days(restated))
    )
    return rollup.restatement_changes(original, restated)


def effect_rollup_merge_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rollup of on-time rows, upsert late-arriving rows and return the resulting table."""
    effects = read_effects(spark, data_dir)
    table = incremental_rollup_table(spark, new_scratch_path(spark, "rollup"))
    upsert_rollup(table, effects.filter(~rollup.is_late()), "timely")
    upsert_rollup(table, effects.filter(rollup.is_late()), "late")
    return with_merge_actions(table.read())


def effect_rollup_sql_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rollup via SQL into a day-partitioned catalog table specific to ``data_dir`` and return it."""
    dir_hash = hashlib.sha256(data_dir.encode()).hexdigest()[:16]
    source = f"effect_base_{dir_hash}"
    target = f"effect_rollup_{dir_hash}"
    read_effects(spark, data_dir).createTempView(source)
    try:
        overwrite_rollup_partitions(
            spark, source, target, new_scratch_path(spark, "rollup")
        )
    finally:
        spark.catalog.dropTempView(source)
    return spark.table(target).select(*rollup.COLUMN_TYPES)


def effect_rollup_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve or reject each rollup request and report its results per day."""
    return requests.serve_rollup_requests(
        read_table(spark, data_dir, "rollup_requests"), read_effects(spark, data_dir)
    )


def effect_daily_from_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rollup, then aggregate the stored table to one row per campaign and day."""
    root = new_scratch_path(spark, "rollup")
    rollup_jobs.rollup_delivered_days(
        read_effects(spark, data_dir), root, partition_column=None
    )
    return rollup.daily_campaigns(rollup_jobs.rollup_folders(root).read(spark))


def tag_effect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metrics by advertiser and tag key."""
    return rollup.effect_by_tag(effect_rollup(spark, data_dir))


def effect_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals and distinct user and tag key counts at every level of the campaign hierarchy."""
    return campaigns.compute_hierarchy_totals(read_effects(spark, data_dir))


def campaign_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bid, win, click and landing rates and unit costs per day, campaign and platform."""
    return campaigns.compute_daily_rates(read_effects(spark, data_dir))


def campaign_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by impression frequency for each campaign."""
    return campaigns.compute_frequency_distribution(read_effects(spark, data_dir))


def campaign_spend_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly spend per campaign, with running and trailing totals."""
    return campaigns.compute_spend_pacing(read_effects(spark, data_dir))
