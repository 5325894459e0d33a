"""File listing and JSON metadata helpers for any file system that Spark supports."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from bidweave.sources.literals import empty_dataframe

# By default a file stream skips files over a week older than its newest, which can include files renamed or
# copied with their modification time preserved. Backlogs are processed in size-limited batches, oldest first.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d", "maxBytesPerTrigger": str(64 << 30)}


class Files:
    """A wrapper around the Hadoop file system for ``root``. Names are paths relative to that directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether a file or directory exists (default: the root)."""
        return self._system.exists(self._path(name))

    def size(self, name: str) -> int:
        """Return the total size of a file or directory in bytes, or 0 if it does not exist."""
        path = self._path(name)
        return (
            self._system.getContentSummary(path).getLength()
            if self._system.exists(path)
            else 0
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob pattern such as ``pday=*/phour=*``."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus(self._path(pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def sizes(self, pattern: str) -> list[int]:
        """Return the size in bytes of each file matching a glob pattern."""
        return [
            status.getLen()
            for status in self._system.globStatus(self._path(pattern)) or []
        ]

    @contextmanager
    def staging(self) -> Iterator["Files"]:
        """Yield a new hidden staging directory, deleted on exit unless data remains (e.g. after a failure)."""
        name = f"_staging-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(name))
        try:
            yield Files(self._spark, f"{self.root}/{name}")
        finally:
            if not self.size(name):
                self._system.delete(self._path(name), True)

    def read_note(self, name: str) -> dict | None:
        """Read a JSON metadata file, or return ``None`` if it does not exist."""
        if not self.exists(name):
            return None
        stream = self._system.open(self._path(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_note(self, name: str, content: dict) -> None:
        """Atomically write a new JSON metadata file."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_name, f"{self.root}/{name}")

    def mark_complete(self, name: str) -> None:
        """Write the ``_SUCCESS`` marker that downstream jobs wait for, creating the directory if needed."""
        self._system.create(self._path(f"{name}/_SUCCESS")).close()

    def move(self, name: str, target: str) -> None:
        """Move a file within the same file system. ``target`` must not already exist."""
        destination = self._hadoop_path(target)
        self._system.mkdirs(destination.getParent())
        if self._system.exists(destination) or not self._system.rename(
            self._path(name), destination
        ):
            raise OSError(f"could not move {self.root}/{name} to {target}")

    def _path(self, name: str):
        return self._hadoop_path(f"{self.root}/{name}")


def file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Return a stream reader that picks up every new file, regardless of its modification time."""
    return spark.readStream.schema(schema).options(**FILE_STREAM_OPTIONS)


def read_partitions(
    spark: SparkSession, root: str, schema: str, partition_dirs: list[str]
) -> DataFrame:
    """Read the given partitions of a Parquet table, skipping missing ones. No other partitions are listed."""
    files = Files(spark, root)
    paths = [f"{root}/{name}" for name in partition_dirs if files.exists(name)]
    return (
        spark.read.schema(schema).option("basePath", root).parquet(*paths)
        if paths
        else empty_dataframe(spark, schema)
    )


def read_folder(
    spark: SparkSession, root: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a directory of data files, or return an empty DataFrame if it does not exist.

    The explicit schema keeps partition values as strings: inference would turn ``08`` into 8.
    """
    if not Files(spark, root).exists():
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).format(file_format).load(root)
