"""Exactly-once ingestion of the collectors' completed conversion and bid log files into one table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bidweave.session import tuned
from bidweave.sources.files import Files, read_folder
from bidweave.sources.hour_folders import LOG_SUFFIX, bid_folders, conversion_folders
from bidweave.sources.tables import BID_LOG, CONVERSION_LOG
from bidweave.streaming.replay import run_available_now

COLUMN_TYPES = {
    "log_name": "string",
    "pday": "string",
    "phour": "string",
    "line": "string",
    "load_number": "int",
}


def load_logs(
    spark: SparkSession,
    conversion_root: str,
    bid_root: str,
    table_path: str,
    log_suffix: str = LOG_SUFFIX,
) -> int:
    """Append the lines of files not yet ingested to the table at ``table_path``, and return the load number.

    The table is Parquet, partitioned by log and day. Spark's file source and sink track the files read and
    written, so an interrupted load resumes under the same number without losing or duplicating lines.
    """
    logs = {
        CONVERSION_LOG: conversion_folders(conversion_root, log_suffix),
        BID_LOG: bid_folders(bid_root, log_suffix),
    }
    for folders in logs.values():
        folders.require(spark)
    completed_loads = Files(spark, f"{table_path}/_loads")
    load_number = len(completed_loads.glob("*.json")) + 1

    conversions, bids = (
        folders.stream(spark).withColumn("log_name", lit(name))
        for name, folders in logs.items()
    )
    lines = (
        conversions.union(bids)
        .withColumn("load_number", lit(load_number))
        .select(*COLUMN_TYPES)
    )
    writer = lines.writeStream.format("parquet").partitionBy("log_name", "pday")
    with tuned(spark):
        run_available_now(
            writer.options(
                path=table_path, checkpointLocation=f"{table_path}/_checkpoint"
            )
        )
    completed_loads.write_note(f"{load_number}.json", {})
    return load_number


def read_loaded_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table written by :func:`load_logs`."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items()
    )
    return read_folder(spark, table_path, schema).select(*COLUMN_TYPES)
