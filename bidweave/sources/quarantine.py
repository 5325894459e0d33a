"""Quarantine storage for inspecting log lines that fail to parse."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bidweave.sources.files import read_folder
from bidweave.sources.hour_folders import HOUR_COLUMNS, hour_partitions
from bidweave.sources.partitions import replace_partitions

REJECT_COLUMNS = ("pday", "phour", "file_name", "reason", "line")


@dataclass(frozen=True)
class Quarantine:
    """Parquet table of rejected lines with their source file and reason, partitioned by log, day and hour.

    Each line is written to its own hour's partition, so runs with overlapping lookbacks never duplicate it.
    """

    root: str

    def replace(self, log_name: str, rejected_df: DataFrame, hours: list[str]) -> None:
        """Overwrite the log's quarantined lines for ``hours``."""
        output_df = rejected_df.select(*REJECT_COLUMNS).hint("rebalance", *HOUR_COLUMNS)
        replace_partitions(
            output_df,
            f"{self.root}/log_name={log_name}",
            HOUR_COLUMNS,
            hour_partitions(hours),
            "parquet",
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all quarantined lines with their log name."""
        columns = ("log_name", *REJECT_COLUMNS)
        return read_folder(
            spark, self.root, ", ".join(f"{name} string" for name in columns)
        ).select(*columns)
