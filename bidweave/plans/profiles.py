"""Incremental daily updates to the table of user tag profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from bidweave.operators.audiences import merge_profiles, build_tag_profiles
from bidweave.periods import parse_day
from bidweave.sources.upsert_table import MergeOnReadTable

PROFILE_SCHEMA = (
    "pyid string, tag_key string, first_day string, last_day string, active_days bigint"
)
BUCKETS = 16


def profile_table(spark: SparkSession, root: str) -> MergeOnReadTable:
    """Return the profile table, which is partitioned and compacted by user hash ``bucket``."""
    schema = f"{PROFILE_SCHEMA}, bucket int"
    return MergeOnReadTable(
        spark, root, schema, ["bucket"], lambda df: _with_bucket(merge_profiles(df))
    )


def apply_days(
    table: MergeOnReadTable, effects: DataFrame, days: list[str]
) -> list[str]:
    """Upsert profiles for the ``days`` not yet applied and return those days. Days may arrive in any order."""
    for pday in days:
        parse_day(pday)
    new_days = table.pending(*days)
    if new_days:
        table.upsert(
            new_days,
            _with_bucket(
                build_tag_profiles(effects.filter(col("pday").isin(new_days)))
            ),
        )
    return new_days


def _with_bucket(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("bucket", pmod(F.hash("pyid"), BUCKETS))
