"""Incremental rollup that merges new source rows without reprocessing earlier ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from bidweave.operators.rollup import (
    COLUMN_TYPES,
    GROUP_KEYS,
    MEASURES,
    ROLLUP_SCHEMA,
    is_late,
    aggregate_measures_and_tags,
)
from bidweave.sources.upsert_table import MergeOnReadTable

ROW_COUNT_COLUMNS = ("timely_rows", "late_rows")


def incremental_rollup_table(spark: SparkSession, root: str) -> MergeOnReadTable:
    """Return the hourly rollup table, which counts each group's rows arriving before and after its scheduled run."""
    schema = ", ".join(
        [ROLLUP_SCHEMA, *(f"{name} bigint" for name in ROW_COUNT_COLUMNS)]
    )
    return MergeOnReadTable(spark, root, schema, ["pday", "phour"], _roll_up)


def upsert_rollup(table: MergeOnReadTable, effects: DataFrame, batch_id: str) -> None:
    """Upsert source rows into an :func:`incremental_rollup_table`, unless ``batch_id`` was already applied.

    Only the groups affected by the new rows are written.
    """
    if table.pending(batch_id):
        count_columns = dict(
            zip(
                ROW_COUNT_COLUMNS,
                ((~is_late()).cast("bigint"), is_late().cast("bigint")),
            )
        )
        table.upsert([batch_id], _roll_up(effects.withColumns(count_columns)))


def _roll_up(rows: DataFrame) -> DataFrame:
    return aggregate_measures_and_tags(
        rows, GROUP_KEYS, [*MEASURES, *ROW_COUNT_COLUMNS]
    )


def with_merge_actions(rollup_df: DataFrame) -> DataFrame:
    """Return the rollup columns and each group's late-data merge action: ``kept``, ``inserted`` or ``updated``."""
    action = (
        when(col("late_rows") == 0, "kept")
        .when(col("timely_rows") == 0, "inserted")
        .otherwise("updated")
    )
    return rollup_df.select(*COLUMN_TYPES, action.alias("merge_action"))
