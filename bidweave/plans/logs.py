"""Jobs that turn raw log lines into typed tables or a deduplicated log."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from bidweave.execution import run_concurrently
from bidweave.functions.clock import hour_partition_columns, to_hour_number
from bidweave.operators.logs import (
    filter_valid_lines,
    decode_bids,
    decode_conversions,
    filter_rejected_lines,
)
from bidweave.plans.match import MatchFolders
from bidweave.sources.files import read_folder
from bidweave.sources.hour_folders import HourFolders, bid_folders, distinct_hours
from bidweave.sources.partitions import overwrite_partitions
from bidweave.sources.quarantine import Quarantine
from bidweave.sources.tables import BID_LOG, CONVERSION_LOG
from bidweave.sources.workspace import materialize

CONVERSION_TABLE_COLUMNS = [
    "bid_uuid",
    "event_id",
    "event",
    "platform",
    "event_ms",
    "pyid",
    "device_id",
    "site",
    "page",
]
BID_TABLE_COLUMNS = [
    "uuid",
    "platform",
    "bid_ms",
    "pyid",
    "site",
    "title",
    "partner_id",
    "campaign_division_id",
    "adslot_type",
    "adslots",
    "paid_price",
]


def write_logs_to_folders(
    conversion_log: DataFrame, bid_log: DataFrame, folders: MatchFolders
) -> None:
    """Append both log tables, as compressed files, to the hourly input folders of the match job."""
    writes = partial(folders.conversions.add, conversion_log), partial(
        folders.bids.add, bid_log
    )
    # Concurrent writes to the same root would share Spark's staging folder.
    same_root = folders.conversion_root.rstrip("/") == folders.bid_root.rstrip("/")
    run_concurrently(
        conversion_log.sparkSession, *writes, at_once=1 if same_root else len(writes)
    )


def write_conversion_table(
    log: DataFrame, root: str, quarantine: Quarantine
) -> DataFrame:
    """Overwrite the log's day partitions in the conversion table, quarantine short lines, and return the table."""
    decoded = decode_conversions(log).withColumnRenamed("uuid", "bid_uuid")
    return _write_typed(
        decoded,
        CONVERSION_TABLE_COLUMNS,
        root,
        partial(_quarantine_rejects, log, decoded, CONVERSION_LOG, quarantine),
    )


def write_bid_table(log: DataFrame, root: str, quarantine: Quarantine) -> DataFrame:
    """Overwrite the log's day partitions in the bid table, quarantine short lines, and return the table."""
    decoded = decode_bids(log)
    return _write_typed(
        decoded,
        BID_TABLE_COLUMNS,
        root,
        partial(_quarantine_rejects, log, decoded, BID_LOG, quarantine),
    )


def quarantine_short_lines(
    conversion_log: DataFrame, bid_log: DataFrame, quarantine: Quarantine
) -> None:
    """Quarantine the short lines of both logs, overwriting the hours that each log covers."""
    run_concurrently(
        conversion_log.sparkSession,
        partial(
            _quarantine_rejects,
            conversion_log,
            decode_conversions(conversion_log),
            CONVERSION_LOG,
            quarantine,
        ),
        partial(
            _quarantine_rejects, bid_log, decode_bids(bid_log), BID_LOG, quarantine
        ),
    )


def compact_bid_log(log: DataFrame, root: str) -> DataFrame:
    """Overwrite the hour folders under ``root`` with the deduplicated bid log, each line in its earliest hour.

    Returns the deduplicated lines with their occurrence counts in ``copies``.
    """
    spark = log.sparkSession
    output_folders = bid_folders(root)
    existing_hours = output_folders.hours(spark)
    is_unexpected_file = ~col("file_name").startswith(f"{output_folders.prefix}-")
    if (
        existing_hours
        and not HourFolders(root).files(spark).filter(is_unexpected_file).isEmpty()
    ):
        raise ValueError(
            f"the hour folders under {root} hold other files than those of an earlier compaction"
        )

    line_counts = log.groupBy("line").agg(
        F.min(to_hour_number()).alias("hour"), count("*").alias("copies")
    )
    deduplicated = line_counts.withColumns(hour_partition_columns(col("hour"))).select(
        "pday", "phour", "line", "copies"
    )
    deduplicated = materialize(deduplicated, "distinct-bids")
    output_folders.replace(deduplicated, existing_hours)
    return deduplicated


def _quarantine_rejects(
    log: DataFrame, decoded: DataFrame, log_name: str, quarantine: Quarantine
) -> None:
    quarantine.replace(log_name, filter_rejected_lines(decoded), distinct_hours(log))


def _write_typed(
    decoded: DataFrame, columns: list[str], root: str, write_rejects: Callable[[], None]
) -> DataFrame:
    spark = decoded.sparkSession
    valid_rows = filter_valid_lines(decoded).select("pday", "phour", *columns)
    run_concurrently(
        spark,
        lambda: overwrite_partitions(valid_rows).partitionBy("pday").parquet(root),
        write_rejects,
    )
    return read_folder(spark, root, valid_rows.schema.toDDL()).select(
        *valid_rows.columns
    )
