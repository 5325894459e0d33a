"""Streaming effect rollup, updated incrementally as source rows are loaded."""

from pyspark.sql import DataFrame, SparkSession

from bidweave.operators.rollup import COLUMN_TYPES
from bidweave.plans.rollup_upsert import incremental_rollup_table, upsert_rollup
from bidweave.streaming.job import StreamJob


class RollupStream(StreamJob):
    """Upserts each batch's aggregates into the hourly rollup, regardless of how late the data arrives."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = incremental_rollup_table(spark, f"{root}/rollup")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        upsert_rollup(self.table, batch, f"batch-{batch_id}")

    def read(self) -> DataFrame:
        return self.table.read().select(*COLUMN_TYPES)
