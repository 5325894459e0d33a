"""Helpers for static and dynamic partition overwrites."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from bidweave.execution import run_concurrently
from bidweave.session import tuned
from bidweave.sources.files import Files
from bidweave.sources.literals import empty_dataframe


def overwrite_folder(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites the entire target, regardless of the session's partition overwrite mode."""
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def overwrite_partitions(df: DataFrame) -> DataFrameWriter:
    """Return a writer that replaces only the partitions present in ``df``, once all of them are written."""
    return df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def reset_output_folders(spark: SparkSession, folders: Iterable[str]) -> None:
    """Clear output folders without writing a ``_SUCCESS`` marker, so staged files can be moved in."""
    empty_df = empty_dataframe(spark, "value int, part int")
    options = {
        "partitionBy": "part",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    run_concurrently(
        spark,
        *(
            partial(overwrite_folder(empty_df).save, folder, "parquet", **options)
            for folder in folders
        ),
    )


def replace_partitions(
    df: DataFrame,
    root: str,
    columns: Sequence[str],
    partitions: Iterable[Sequence],
    file_format: str,
    options: dict[str, str] | None = None,
    non_empty: Iterable[Sequence] | None = None,
) -> None:
    """Overwrite the given partitions with ``df`` in a single write, leaving the others unchanged.

    A dynamic overwrite keeps stale files in partitions that have no new rows, so those partitions are
    explicitly overwritten with an empty result. Finding them re-evaluates ``df`` unless the caller lists
    the ``non_empty`` partitions. Partition values must not require path escaping.
    """
    spark = df.sparkSession

    def partition_path(values: Sequence) -> str:
        return "/".join(f"{column}={value}" for column, value in zip(columns, values))

    files = Files(spark, root)
    stale_paths = (
        {path for path in map(partition_path, partitions) if files.exists(path)}
        if files.exists()
        else set()
    )
    if stale_paths:
        stale_paths -= set(
            map(
                partition_path,
                (
                    df.select(*columns).distinct().collect()
                    if non_empty is None
                    else non_empty
                ),
            )
        )

    options = options or {}
    with tuned(spark):
        overwrite_partitions(df).partitionBy(*columns).save(
            root, file_format, **options
        )

    def truncate_partition(path: str) -> None:
        overwrite_folder(df.drop(*columns).limit(0)).save(
            f"{root}/{path}", file_format, **options
        )

    run_concurrently(
        spark, *(partial(truncate_partition, path) for path in stale_paths)
    )
