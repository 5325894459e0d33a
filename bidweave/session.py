"""Spark session setup and performance tuning. These settings do not affect results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

STARTUP_SETTINGS = {
    # These two settings allow compiled code to be reused across backfill steps and micro-batches.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Values set by the cluster, ``spark-submit`` or the caller always take precedence.
TUNING_SETTINGS = {
    # Writes to hundreds of partitions are dominated by opening files, so even small ones need all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # The default open cost overweights small off-peak files, so one task gets all files of a peak hour.
    "spark.sql.files.openCostInBytes": "256k",
    # Columnar cache encodings cannot compress log lines, and trying them is slow.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Deduplication state for event ids never expires, so keep it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(
    app_name: str = "bidweave",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a tuned session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_missing_settings(spark, TUNING_SETTINGS)
    return spark


@contextmanager
def tuned(
    spark: SparkSession, tuning: Mapping[str, str] = TUNING_SETTINGS
) -> Iterator[None]:
    """Temporarily apply any unset tuning settings to an existing session, reverting them on exit."""
    applied_keys = _apply_missing_settings(spark, tuning)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _apply_missing_settings(
    spark: SparkSession, tuning: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in tuning if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, tuning[key])
    return missing_keys
