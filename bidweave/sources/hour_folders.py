"""Text logs partitioned by hour (``pday=yyyyMMdd/phour=HH``)."""

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    desc,
    lit,
    regexp_extract,
    row_number,
    when,
)

from bidweave.execution import run_concurrently
from bidweave.functions.clock import in_hours
from bidweave.functions.salt import compute_salt
from bidweave.periods import parse_hour
from bidweave.session import tuned
from bidweave.sources.files import Files, file_stream_reader
from bidweave.sources.literals import literal_rows, empty_dataframe
from bidweave.sources.partitions import replace_partitions
from bidweave.sources.tables import LOG_SCHEMA

HOUR_COLUMNS = ("pday", "phour")
LINE_SCHEMA = "line string, pday string, phour string"
HOUR_PATH_PATTERN = "/pday=([0-9]{8})/phour=([0-9]{2})/[^/]+$"
FILE_COLUMNS = (
    "_metadata.file_name",
    "timestampadd(MICROSECOND, unix_micros(_metadata.file_modification_time), TIMESTAMP_NTZ '1970-01-01') AS landed_at",
)

# File name prefixes used by the collectors; both logs may share a partition directory.
CONVERSION_PREFIX = "vcvr"
BID_PREFIX = "impression_bid"
# Extension of completed log files. Index files and in-progress files have an additional extension.
LOG_SUFFIX = ".lzo"

# Text readers strip the byte-order mark (BOM) from the start of a file.
BYTE_ORDER_MARK = "\ufeff"
# Target lines per file when ``max_files`` is set, until an hour reaches that limit.
LINES_PER_FILE = 100_000

# Collectors write lzop files. Spark ships this codec for them but does not register it.
LZO_CODEC = "io.airlift.compress.lzo.LzopCodec"
CODECS_SETTING = "io.compression.codecs"


def hour_partitions(hours: list[str]) -> list[tuple[str, str]]:
    """Return sorted, distinct ``(pday, phour)`` pairs, rejecting invalid hours before they are used in paths."""
    for ptime in hours:
        parse_hour(ptime)
    return [(ptime[:8], ptime[8:]) for ptime in sorted(set(hours))]


def distinct_hours(df: DataFrame) -> list[str]:
    """Return the distinct hours in ``df`` in ascending order."""
    return sorted(
        pday + phour for pday, phour in df.select(*HOUR_COLUMNS).distinct().collect()
    )


def starts_with_bom() -> Column:
    """Return a predicate for whether ``line`` starts with a byte-order mark."""
    return col("line").startswith(BYTE_ORDER_MARK)


class Census(NamedTuple):
    """Statistics for planning a write: line counts per hour and the hours that contain BOM-prefixed lines."""

    lines: Counter
    marked_hours: list[str]

    @classmethod
    def of_counts(cls, counts: Iterable[tuple[str, str, bool, int]]) -> "Census":
        """Build the statistics from ``(pday, phour, has_bom, line_count)`` tuples."""
        stats = cls(Counter(), [])
        for pday, phour, has_bom, line_count in counts:
            if line_count:
                stats.lines[pday + phour] += line_count
                stats.marked_hours.extend([pday + phour] * has_bom)
        return stats

    @classmethod
    def of_lines(cls, lines: DataFrame) -> "Census":
        """Compute the statistics in a single pass over ``lines``."""
        return cls.of_counts(
            lines.groupBy(*HOUR_COLUMNS, starts_with_bom()).count().collect()
        )


@dataclass(frozen=True)
class HourFolders:
    """A text dataset partitioned by day and hour.

    Only files matching ``prefix`` and ``suffix`` are read, and output files use the same prefix.
    Reads infer the codec from the file extension; ``compression`` and ``max_files`` (per hour) apply
    to writes.
    """

    root: str
    prefix: str = ""
    suffix: str = ""
    compression: str = "none"
    max_files: int | None = None

    def require(self, spark: SparkSession) -> None:
        """Raise if the root is missing, since treating it as an empty log would make a job clear its output."""
        if not Files(spark, self.root).exists():
            raise ValueError(f"there is no log under {self.root}")

    def hours(self, spark: SparkSession) -> list[str]:
        """List the hours that have a partition directory, in ascending order."""
        partition_dirs = Files(spark, self.root).glob(
            f"pday={'[0-9]' * 8}/phour=[0-9][0-9]"
        )
        return [
            name.removeprefix("pday=").replace("/phour=", "") for name in partition_dirs
        ]

    def sizes(self, spark: SparkSession, hours: list[str]) -> dict[str, int]:
        """Return the size in bytes of each hour's partition."""
        files = Files(spark, self.root)
        return {
            pday + phour: files.size(_folder(pday, phour))
            for pday, phour in hour_partitions(hours)
        }

    def read(self, spark: SparkSession, hours: list[str] | None = None) -> DataFrame:
        """Read ``hours`` (default: all) as a log table without listing or opening other partitions.

        Missing partitions are treated as empty. ``landed_at`` is the file's modification time.
        """
        files = Files(spark, self.root)
        partition_dirs = [""] if hours is None else _folder_names(hours)
        paths = [f"{self.root}/{name}" for name in partition_dirs if files.exists(name)]
        if not paths:
            return empty_dataframe(spark, LOG_SCHEMA)
        reader = spark.read.options(basePath=self.root, **self._read_options(spark))
        lines = reader.schema("pday string, phour string, line string").text(paths)
        # Spark moves partition columns to the end, but discovers none if the directories have no data files.
        if lines.columns[-1] == "line":
            return empty_dataframe(spark, LOG_SCHEMA)
        return lines.selectExpr("line", *HOUR_COLUMNS, *FILE_COLUMNS)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the log table as a stream, picking up new files in any partition."""
        reader = file_stream_reader(spark, LINE_SCHEMA).options(
            **self._read_options(spark)
        )
        return reader.text(self.root).selectExpr("line", *HOUR_COLUMNS, *FILE_COLUMNS)

    def files(self, spark: SparkSession) -> DataFrame:
        """Return one row per file with all log table columns except ``line``. No files are opened."""
        if not Files(spark, self.root).exists():
            return empty_dataframe(spark, LOG_SCHEMA).drop("line")
        listing = spark.read.load(
            self.root,
            "binaryFile",
            recursiveFileLookup=True,
            **self._read_options(spark),
        )
        partition_columns = {
            name: regexp_extract("path", HOUR_PATH_PATTERN, group)
            for group, name in enumerate(HOUR_COLUMNS, 1)
        }
        return (
            listing.withColumns(partition_columns)
            .selectExpr(*HOUR_COLUMNS, *FILE_COLUMNS)
            .filter(col("pday") != "")
        )

    def replace(
        self, lines: DataFrame, hours: list[str], stats: Census | None = None
    ) -> None:
        """Overwrite the partitions for ``hours`` with ``lines``, clearing any that receive no rows.

        Pass precomputed ``stats`` to evaluate ``lines`` only once.
        """
        partitions = hour_partitions(hours)
        stats = stats or Census.of_lines(lines)
        output_lines = self._by_file(lines, stats)
        nonempty_partitions = hour_partitions(list(stats.lines))
        replace_partitions(
            output_lines,
            self.root,
            HOUR_COLUMNS,
            partitions,
            "text",
            self._write_options(),
            nonempty_partitions,
        )

    def mark_complete(self, spark: SparkSession, hours: list[str]) -> None:
        """Write a ``_SUCCESS`` marker for each hour to distinguish empty partitions from missing ones."""
        files = Files(spark, self.root)
        run_concurrently(
            spark,
            *(
                partial(files.mark_complete, _folder(*partition))
                for partition in hour_partitions(hours)
            ),
        )

    def add(self, lines: DataFrame, stats: Census | None = None) -> None:
        """Append ``lines`` as new files, as a log collector does."""
        writer = (
            self._by_file(lines, stats or Census.of_lines(lines))
            .write.mode("append")
            .partitionBy(*HOUR_COLUMNS)
        )
        with tuned(lines.sparkSession):
            writer.options(**self._write_options()).text(self.root)

    def _read_options(self, spark: SparkSession) -> dict[str, str]:
        # Hadoop uses the last codec listed for an extension, so the cluster's codecs take precedence.
        installed_codecs = spark.sparkContext._jsc.hadoopConfiguration().get(
            CODECS_SETTING
        )
        codecs = f"{LZO_CODEC},{installed_codecs}" if installed_codecs else LZO_CODEC
        return {
            "pathGlobFilter": f"{self.prefix}*{self.suffix}",
            CODECS_SETTING: codecs,
        }

    def _write_options(self) -> dict[str, str]:
        return {
            "compression": LZO_CODEC if self.compression == "lzo" else self.compression,
            "zlib.compress.level": "BEST_SPEED",
            "mapreduce.output.basename": self.prefix or "part",
            "maxRecordsPerFile": "0",
        }

    def _by_file(self, lines: DataFrame, stats: Census) -> DataFrame:
        """Repartition and order the lines for writing.

        A BOM-prefixed line would lose its BOM on read if it came first in a file. To prevent this, all such lines
        in an hour go to one file, which starts with one of them prefixed by an extra BOM for the reader to strip.
        """
        lines = lines.select("line", *HOUR_COLUMNS)
        if not stats.marked_hours:
            return self._in_tasks(lines, stats)
        is_first_line = (
            row_number().over(Window.partitionBy(*HOUR_COLUMNS).orderBy("line")) == 1
        )
        bom_lines = lines.filter(
            in_hours(stats.marked_hours) & starts_with_bom()
        ).withColumn("leads", is_first_line)
        bom_lines = bom_lines.withColumn(
            "line", concat(when(col("leads"), BYTE_ORDER_MARK).otherwise(""), "line")
        )
        repartitioned = self._in_tasks(
            bom_lines.union(
                lines.filter(~starts_with_bom()).withColumn("leads", lit(False))
            ),
            stats,
        )
        return repartitioned.sortWithinPartitions(*HOUR_COLUMNS, desc("leads")).drop(
            "leads"
        )

    def _in_tasks(self, lines: DataFrame, stats: Census) -> DataFrame:
        """Repartition so that a small hour goes to one task and a large hour to at most ``max_files`` tasks."""
        if self.max_files is None or not stats.lines:
            return lines.hint("rebalance", *HOUR_COLUMNS)
        file_counts = {
            hour: min(math.ceil(count / LINES_PER_FILE), self.max_files)
            for hour, count in stats.lines.items()
        }
        file_ranges = [
            (hour[:8], hour[8:], file_counts[hour], end)
            for hour, end in zip(file_counts, accumulate(file_counts.values()))
        ]
        file_ranges = literal_rows(
            lines.sparkSession,
            file_ranges,
            "pday string, phour string, files int, last_file int",
        )
        file_number = col("last_file") - when(starts_with_bom(), 0).otherwise(
            compute_salt(col("files"), "line")
        )
        num_partitions = min(
            sum(file_counts.values()),
            int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        assigned_lines = lines.join(
            broadcast(file_ranges), list(HOUR_COLUMNS), "left"
        ).withColumn("file_number", file_number)
        return assigned_lines.repartitionById(num_partitions, "file_number").select(
            *lines.columns
        )


def conversion_folders(root: str, suffix: str = LOG_SUFFIX) -> HourFolders:
    """Return the conversion log dataset under ``root``."""
    return HourFolders(root, CONVERSION_PREFIX, suffix, "lzo")


def bid_folders(root: str, suffix: str = LOG_SUFFIX) -> HourFolders:
    """Return the bid log dataset under ``root``."""
    return HourFolders(root, BID_PREFIX, suffix, "lzo")


def _folder(pday: str, phour: str) -> str:
    return f"pday={pday}/phour={phour}"


def _folder_names(hours: list[str]) -> list[str]:
    """Return the fewest directories that cover exactly ``hours``, using the day directory for a full day."""
    partition_dirs = []
    for pday, partitions in groupby(
        hour_partitions(hours), key=lambda partition: partition[0]
    ):
        hour_dirs = [_folder(*partition) for partition in partitions]
        partition_dirs += [f"pday={pday}"] if len(hour_dirs) == 24 else hour_dirs
    return partition_dirs
