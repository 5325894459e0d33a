"""Replay historical data through a streaming job in its original arrival order."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from bidweave.execution import run_concurrently
from bidweave.session import tuned
from bidweave.sources.files import file_stream_reader
from bidweave.sources.hour_folders import HourFolders

NUM_ROUNDS = 3


@dataclass(frozen=True)
class LandingFolder:
    """A landing folder for incoming Parquet files."""

    root: str
    schema: str

    def add(self, df: DataFrame) -> None:
        """Append ``df`` as new files."""
        df.write.mode("append").parquet(self.root)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the folder as a streaming DataFrame."""
        return file_stream_reader(spark, self.schema).parquet(self.root)


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a streaming query from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    make_writer: Callable[..., DataStreamWriter],
    sources: Sequence[tuple[DataFrame, LandingFolder | HourFolders]],
    arrival: str,
    waves: int = NUM_ROUNDS,
) -> None:
    """Write each DataFrame to its folder in ``waves`` slices of ``arrival`` time, running the job after each.

    ``make_writer`` takes one stream per source. The job restarts from its checkpoint for every slice.
    """
    spark = sources[0][0].sparkSession
    with tuned(spark):
        for slice_filter in time_slice_filters(
            [df for df, _ in sources], arrival, waves
        ):
            run_concurrently(
                spark,
                *(
                    partial(folder.add, df.filter(slice_filter))
                    for df, folder in sources
                )
            )
            run_available_now(
                make_writer(*(folder.stream(spark) for _, folder in sources))
            )


def time_slice_filters(
    dfs: Sequence[DataFrame], arrival: str, waves: int = NUM_ROUNDS
) -> list[Column]:
    """Return filters that split the overall time range into equal slices; rows with the same timestamp stay together."""
    timestamps_df = reduce(DataFrame.union, (df.select(arrival) for df in dfs))
    min_ts, max_ts = timestamps_df.select(F.min(arrival), F.max(arrival)).first()
    if min_ts == max_ts:
        return [lit(True)]
    boundaries = [min_ts + (max_ts - min_ts) * i // waves for i in range(1, waves)]
    start_filters = [
        lit(True),
        *(
            col(arrival) >= lit(ts.isoformat()).cast("timestamp_ntz")
            for ts in boundaries
        ),
    ]
    return [
        started & ~ended
        for started, ended in zip(start_filters, [*start_filters[1:], lit(False)])
    ]
