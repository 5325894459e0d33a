"""Partitioned tables that apply each change ID exactly once and write its rows only once."""

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws
from pyspark.sql.types import StructType

from bidweave.session import tuned
from bidweave.sources.files import Files, read_folder, read_partitions
from bidweave.sources.journal import Journal
from bidweave.sources.partitions import overwrite_folder, reset_output_folders

# Partition column values, as strings.
Partition = tuple[str, ...]

# Filename prefix for files appended to a partition that already has rows.
DELTA_PREFIX = "delta-"
# Estimated cost of opening a file, expressed in bytes read.
FILE_COST_BYTES = 4 << 20
# Even the smallest partition can accumulate this many small delta files before compaction is worthwhile.
MIN_DELTAS = 8


class UpsertTable:
    """A plain Parquet table at ``<root>/data``. Partition values must be non-null and not require path escaping."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        partition_columns: Sequence[str],
    ):
        self.spark = spark
        self.data = f"{root}/data"
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._partition_columns = partition_columns
        self._journal = Journal(spark, f"{root}/journal", self._publish)

    def read(self) -> DataFrame:
        """Read all rows in the table."""
        return read_folder(self.spark, self.data, self._schema).select(*self._columns)

    def stored(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read the given partitions as stored, without listing any others."""
        folders = [self._folder(partition) for partition in partitions]
        return read_partitions(self.spark, self.data, self._schema, folders).select(
            *self._columns
        )

    def partitions(self) -> list[Partition]:
        """List the partitions that exist in storage."""
        return self._partitions_in(self.data)

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``df``."""
        return sorted(
            tuple(map(str, row))
            for row in df.select(*self._partition_columns).distinct().collect()
        )

    def is_in(self, partitions: Iterable[Partition]) -> Column:
        """Return a predicate that matches rows in any of ``partitions``."""
        return concat_ws("/", *self._partition_columns).isin(
            ["/".join(partition) for partition in partitions]
        )

    def pending(self, *change_ids: str) -> list[str]:
        """Recover any interrupted commit, then return the ``change_ids`` that have not been applied.

        Call this before reading the rows that a change depends on.
        """
        self._journal.recover()
        return [
            change_id
            for change_id in dict.fromkeys(change_ids)
            if not self._journal.applied(change_id)
        ]

    def commit(
        self, change_ids: list[str], df: DataFrame, replaced: Sequence[Partition] = ()
    ) -> list[Partition]:
        """Write ``df``, which may be derived from the table, overwriting the ``replaced`` partitions.

        Return the other existing partitions that were appended to. Existing files outside ``replaced`` are unchanged.
        """
        rebalanced_df = df.select(*self._columns).hint(
            "rebalance", *self._partition_columns
        )
        with tuned(df.sparkSession):
            overwrite_folder(rebalanced_df).partitionBy(
                *self._partition_columns
            ).parquet(self._journal.staged)
        data_files = Files(self.spark, self.data)
        staged = set(self._partitions_in(self._journal.staged))
        appended = [
            partition
            for partition in sorted(staged - set(replaced))
            if data_files.exists(self._folder(partition))
        ]
        self._journal.commit(
            change_ids, {"replaced": list(replaced), "extended": appended}
        )
        return appended

    def _publish(self, staging_dir: str, details: dict) -> None:
        """Move staged files into the table. A marker file stops a retry from deleting files that were already moved."""
        files = Files(self.spark, staging_dir)
        appended_folders = set(map(self._folder, details["extended"]))
        if details["replaced"] and not files.exists("_emptied"):
            reset_output_folders(
                self.spark,
                (
                    f"{self.data}/{self._folder(partition)}"
                    for partition in details["replaced"]
                ),
            )
            files.write_note("_emptied", {})
        for path in files.glob(f"{self._any_folder}/part-*"):
            folder, name = path.rsplit("/", 1)
            files.move(
                path,
                f"{self.data}/{folder}/{DELTA_PREFIX if folder in appended_folders else ''}{name}",
            )

    @property
    def _any_folder(self) -> str:
        return self._folder("*" * len(self._partition_columns))

    def _folder(self, partition: Sequence[str]) -> str:
        return "/".join(
            f"{column}={value}"
            for column, value in zip(self._partition_columns, partition)
        )

    def _partitions_in(self, root: str, file_glob: str = "") -> list[Partition]:
        paths = Files(self.spark, root).glob(self._any_folder + file_glob)
        return sorted(
            {
                tuple(part.split("=")[1] for part in path.split("/") if "=" in part)
                for path in paths
            }
        )


class MergeOnReadTable(UpsertTable):
    """A table that combines rows by key within each partition, using an associative and commutative ``merge``.

    An upsert only appends delta files, so its cost scales with the size of the change rather than the
    table. A partition is compacted once its delta files cost as much to read as its base files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        partition_columns: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, root, schema, partition_columns)
        self._merge = merge

    def read(self) -> DataFrame:
        """Return one row per key, merging only the partitions that have delta files."""
        df = super().read()
        delta_partitions = self._partitions_in(self.data, f"/{DELTA_PREFIX}*")
        if not delta_partitions:
            return df
        return df.filter(~self.is_in(delta_partitions)).unionByName(
            self._merge(df.filter(self.is_in(delta_partitions)))
        )

    def upsert(self, change_ids: list[str], df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key, into the table."""
        self.compact(
            [
                partition
                for partition in self.commit(change_ids, df)
                if self._is_due(partition)
            ]
        )

    def compact(self, partitions: list[Partition] | None = None) -> None:
        """Rewrite ``partitions`` so their files hold one row per key. Defaults to all partitions with delta files."""
        self._journal.recover()
        if partitions is None:
            partitions = self._partitions_in(self.data, f"/{DELTA_PREFIX}*")
        if partitions:
            self.commit(
                [f"compaction-{uuid.uuid4().hex}"],
                self._merge(self.stored(partitions)),
                partitions,
            )

    def _is_due(self, partition: Partition) -> bool:
        files = Files(self.spark, f"{self.data}/{self._folder(partition)}")
        delta_cost = sum(
            size + FILE_COST_BYTES for size in files.sizes(f"{DELTA_PREFIX}*")
        )
        return delta_cost >= max(
            sum(files.sizes("part-*")), MIN_DELTAS * FILE_COST_BYTES
        )
