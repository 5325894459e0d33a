"""Jobs that write, backfill and restate daily partitions of the effect rollup."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif

from bidweave.operators.rollup import GROUP_KEYS, ROLLUP_SCHEMA, effect_rollup
from bidweave.periods import days_between, scheduled_days
from bidweave.sources.day_folders import DayFolders, distinct_days
from bidweave.sources.journal import iter_pending_steps

DEFAULT_PARTITION_COLUMN = "partner_id"
# Target source row count for each batch of days in a backfill. Progress is checkpointed after each batch.
STEP_ROWS = 2_000_000_000


def rollup_folders(
    root: str, partition_column: str | None = DEFAULT_PARTITION_COLUMN
) -> DayFolders:
    """Return the ORC dataset written by the daily rollup jobs."""
    return DayFolders(root, ROLLUP_SCHEMA, partition_column)


def rollup_day(
    effects: DataFrame,
    day: str,
    root: str,
    partition_column: str | None = DEFAULT_PARTITION_COLUMN,
) -> None:
    """Roll up one day (``yyyyMMdd``) and overwrite its partition."""
    rollup_days(effects, [day], root, partition_column)


def rollup_days(
    effects: DataFrame,
    days: list[str],
    root: str,
    partition_column: str | None = DEFAULT_PARTITION_COLUMN,
) -> None:
    """Roll up ``days`` in one aggregation and overwrite their partitions, including days with no rows.

    Partition paths cannot distinguish an empty string from null, so the two are grouped in the partition column.
    """
    source_df = effects.filter(col("pday").isin(days))
    if partition_column in GROUP_KEYS:
        source_df = source_df.withColumn(
            partition_column, nullif(partition_column, lit(""))
        )
    rollup_folders(root, partition_column).replace(effect_rollup(source_df), days)


def rollup_backfill(
    effects: DataFrame,
    root: str,
    start: str | None = None,
    end: str | None = None,
    partition_column: str | None = DEFAULT_PARTITION_COLUMN,
    progress: str | None = None,
    step_rows: int = STEP_ROWS,
    now: datetime | None = None,
) -> list[str]:
    """Roll up the days in ``[start, end)``; the bounds default to three and two days ago.

    When restarted with the same ``progress`` checkpoint directory, it skips completed days and reruns the rest.
    Returns the days written by this call.
    """
    default_start, default_end = scheduled_days(now)
    days = days_between(
        default_start if start is None else start, default_end if end is None else end
    )
    row_counts = (
        dict(effects.filter(col("pday").isin(days)).groupBy("pday").count().collect())
        if len(days) > 1
        else {}
    )
    written_days = []
    for batch in iter_pending_steps(
        effects.sparkSession,
        progress,
        {day: row_counts.get(day, 0) for day in days},
        step_rows,
    ):
        rollup_days(effects, batch, root, partition_column)
        written_days += batch
    return written_days


def rollup_delivered_days(
    effects: DataFrame,
    root: str,
    partition_column: str | None = DEFAULT_PARTITION_COLUMN,
) -> list[str]:
    """Overwrite each day in ``effects``, as an initial load or a restatement. The input must hold complete days."""
    days = distinct_days(effects)
    rollup_days(effects, days, root, partition_column)
    return days
