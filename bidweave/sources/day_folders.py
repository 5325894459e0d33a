"""ORC tables partitioned by day (``pday=yyyyMMdd``)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from bidweave.periods import parse_day
from bidweave.session import tuned
from bidweave.sources.files import Files, read_folder
from bidweave.sources.partitions import overwrite_folder, reset_output_folders


def distinct_days(df: DataFrame, column: str = "pday") -> list[str]:
    """Return the distinct days in ``df`` in ascending order."""
    return sorted(day for (day,) in df.select(column).distinct().collect())


@dataclass(frozen=True)
class DayFolders:
    """An ORC table partitioned by day and optionally subpartitioned by ``partition_column``.

    Partition paths do not distinguish empty strings from nulls, so both read back as null in that column.
    """

    root: str
    schema: str
    partition_column: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all partitions, with columns in schema order."""
        return read_folder(spark, self.root, self.schema, "orc").select(
            *StructType.fromDDL(self.schema).names
        )

    def replace(self, df: DataFrame, days: list[str]) -> None:
        """Overwrite the partitions for ``days`` with ``df``, clearing any that receive no rows.

        All days are written to a staging directory first, so a task failure leaves existing data unchanged.
        Each day is then replaced in full, which removes stale subpartitions.
        """
        for pday in days:
            parse_day(pday)
        if not set(self._subfolders) <= set(df.columns) - {"pday"}:
            raise ValueError(
                f"cannot split a day by {self.partition_column!r}; the columns are {df.columns}"
            )

        spark = df.sparkSession
        files = Files(spark, self.root)
        day_dirs = sorted({f"pday={pday}" for pday in days})
        rebalanced = df.filter(col("pday").isin(days)).hint(
            "rebalance", "pday", *self._subfolders
        )
        with tuned(spark), files.staging() as staging:
            overwrite_folder(rebalanced).partitionBy("pday", *self._subfolders).orc(
                staging.root
            )
            for day_dir in day_dirs:
                if files.exists(day_dir):
                    reset_output_folders(spark, [f"{self.root}/{day_dir}"])
                for path in staging.glob(
                    f"{day_dir}/*" if files.exists(day_dir) else day_dir
                ):
                    staging.move(path, f"{self.root}/{path}")
                files.mark_complete(day_dir)

    @property
    def _subfolders(self) -> list[str]:
        return [] if self.partition_column is None else [self.partition_column]
