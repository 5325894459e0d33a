"""Retry unmatched conversions with a longer lookback window."""

import uuid
from functools import partial

from pyspark.sql import SparkSession

from bidweave.execution import cached
from bidweave.functions.clock import in_hours
from bidweave.operators.key_filter import thin_by_key
from bidweave.operators.logs import parse_conversions, parse_video_bids
from bidweave.operators.match import with_served_hours
from bidweave.periods import lookback_hours
from bidweave.plans.match import MatchFolders, MatchOptions, split_by_match
from bidweave.sources.files import Files
from bidweave.sources.hour_folders import HOUR_COLUMNS, HourFolders
from bidweave.sources.journal import Journal
from bidweave.sources.partitions import reset_output_folders

RETRY_LOOKBACK = 24
RECOVERED_PREFIX = "recovered"


def retry_unmatched(
    spark: SparkSession,
    folders: MatchFolders,
    hours: list[str] | None = None,
    lookback: int = RETRY_LOOKBACK,
    initial_options: MatchOptions = MatchOptions(),
) -> list[str]:
    """Retry the unmatched lines of ``hours`` (default: all) against bids older than the initial lookback window.

    Recovered lines are appended to the matched partitions as new files, so existing matches are not rewritten
    or republished. Any interrupted retry is completed first. Returns the hours that changed.
    """
    folders.bids.require(spark)
    journal = Journal(
        spark, f"{folders.unmatched_root}/_retry", partial(_publish, spark, folders)
    )
    journal.recover()

    hours = folders.unmatched.hours(spark) if hours is None else hours
    min_lag = initial_options.lookback + 1
    conversions = parse_conversions(folders.unmatched.read(spark, hours)).select(
        "uuid", "hour", *HOUR_COLUMNS, "line"
    )
    bid_log = folders.bids.read(spark, lookback_hours(hours, lookback, min_lag))
    bids = parse_video_bids(bid_log, initial_options.slot_type).select(
        "uuid", "bid_hour", "bid"
    )

    with cached(conversions), cached(
        thin_by_key(bids, conversions, "uuid", conversions.count())
    ) as candidate_bids:
        recovered, unmatched = split_by_match(
            conversions, with_served_hours(candidate_bids, lookback, min_lag)
        )
        changed_hours = sorted(recovered.census.lines)
        if not changed_hours:
            return []
        reset_output_folders(spark, [journal.staged])
        HourFolders(f"{journal.staged}/recovered", RECOVERED_PREFIX).add(*recovered)
        HourFolders(f"{journal.staged}/unmatched").add(
            unmatched.lines.filter(in_hours(changed_hours)), unmatched.census
        )
    journal.commit([uuid.uuid4().hex], {"hours": changed_hours})
    return changed_hours


def recovered_folders(folders: MatchFolders) -> HourFolders:
    """Return a view of the matched partitions limited to the files appended by retries."""
    return HourFolders(folders.matched_root, RECOVERED_PREFIX)


def _publish(
    spark: SparkSession, folders: MatchFolders, staged: str, details: dict
) -> None:
    recovered_files = Files(spark, f"{staged}/recovered")
    for relative_path in recovered_files.glob(f"pday=*/phour=*/{RECOVERED_PREFIX}*"):
        recovered_files.move(relative_path, f"{folders.matched_root}/{relative_path}")
    folders.unmatched.replace(
        HourFolders(f"{staged}/unmatched").read(spark), details["hours"]
    )
    folders.unmatched.mark_complete(spark, details["hours"])
