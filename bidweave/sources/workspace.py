"""Working folders on the shared storage that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession

from bidweave.session import tuned

# Paths of the scratch tables created in this thread's innermost scratch_tables block.
_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bidweave-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's subdirectory of the shared folder."""
    return f"{shared_folder(spark)}/bidweave-{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as a scratch table on shared storage, which truncates lineage and survives executor loss."""
    return _write_and_read_back(rows, _new_table_path(rows.sparkSession, purpose))


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``compute``, then delete the intermediate scratch tables it created."""
    folder = _new_table_path(spark, purpose)
    with scratch_tables(spark):
        return _write_and_read_back(compute(), folder)


def make_loop_materializer(
    spark: SparkSession, purpose: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a variant of :func:`materialize` for loops where each iteration builds on the previous result.

    Writes alternate between two folders, so each result is overwritten two calls later.
    """
    folders = cycle([_new_table_path(spark, purpose), _new_table_path(spark, purpose)])
    return lambda rows: _write_and_read_back(rows, next(folders))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created inside the block, even if it raised.

    Tables created earlier and data written directly to a :func:`new_scratch_path` are kept.
    """
    created_folders = []
    token = _scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in created_folders:
            path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _new_table_path(spark: SparkSession, purpose: str) -> str:
    folder = new_scratch_path(spark, purpose)
    _scratch_folders.get([]).append(folder)
    return folder


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    with tuned(rows.sparkSession):
        rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
