"""Base class for stateful streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from bidweave.sources.files import read_folder
from bidweave.sources.partitions import overwrite_folder


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, state and output under a single ``root``.

    Late rows must never be dropped, so a watermark cannot bound Spark's state store. State that can be
    partitioned by time is kept in tables instead, and each batch reads only the partitions it needs.
    Spark may reprocess a batch after a restart, so :meth:`process` must be idempotent.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer that runs this job on ``stream_df``, ready for a trigger and ``start()``."""
        return stream_df.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def _append(self, output_name: str, df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows to an output; a retried batch overwrites its own partition."""
        overwrite_folder(df).parquet(f"{self.root}/{output_name}/batch={batch_id}")

    def _appended(self, output_name: str, columns: tuple[str, ...]) -> DataFrame:
        """Read an output's string ``columns``, along with the ``batch`` that wrote each row."""
        schema = ", ".join(f"{name} string" for name in columns)
        return read_folder(
            self.spark, f"{self.root}/{output_name}", f"{schema}, batch bigint"
        )
