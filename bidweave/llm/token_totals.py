"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

The totals are additive, so a batch processes only its own rows plus one row per group, regardless of
the size of the corpus.
"""

import hashlib
import uuid
from bisect import bisect_left
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from bidweave.llm import bpe
from bidweave.llm.documents import text_or_empty, word_count
from bidweave.sources.files import Files
from bidweave.sources.literals import empty_dataframe

GROUP_COLUMNS = ("source", "lang", "tokenizer")
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"
)
# Commit numbers are consecutive from 0 and zero-padded to this many digits.
COMMIT_NUMBER_DIGITS = 12


def count_tokens(
    docs: DataFrame, tokenizers: Mapping[str, bpe.Vocabulary | None]
) -> DataFrame:
    """Replace ``text`` with ``tokenizer`` and ``n_tokens``, one row per tokenizer; a ``None`` vocabulary counts words.

    Null or empty text has 0 tokens. All rows and other columns are kept; existing output columns are overwritten.
    """
    docs = docs.drop("n_tokens", "tokenizer")

    def add_token_counts(vocabulary: bpe.Vocabulary | None) -> DataFrame:
        if vocabulary is None:
            return docs.withColumn("n_tokens", word_count(text_or_empty())).drop("text")
        return bpe.count(docs, vocabulary)

    counts = (
        add_token_counts(vocab).withColumn("tokenizer", lit(name))
        for name, vocab in tokenizers.items()
    )
    return reduce(DataFrame.union, counts)


class TokenTotals:
    """Token totals stored under ``root``.

    Each commit writes a snapshot of the totals to a new directory, then a numbered commit file with the batch ID
    and snapshot path. The commit file is written atomically, so retrying a batch is idempotent.

    A writer that conflicts with a concurrent commit gets an ``OSError`` and can retry. Simultaneous commits
    require a file system that never renames over an existing file, such as HDFS.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._files = Files(spark, root)

    def read(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per group as of the latest commit, omitting groups where both are 0."""
        return self._totals_after(self._count_commits())

    def commit(
        self,
        batch_id: str,
        inserted: DataFrame | None = None,
        deleted: DataFrame | None = None,
        revised: DataFrame | None = None,
    ) -> bool:
        """Apply a batch and return ``True``, or return ``False`` if ``batch_id`` is already committed.

        Inputs are rows from :func:`count_tokens`. Deleted rows carry their previously committed token count, and
        revised rows carry it in ``old_n_tokens``. To move a document between groups, delete and reinsert it.

        Null is a valid source, language or tokenizer version, and null counts are treated as 0. Rows are not
        deduplicated. An empty batch leaves the totals unchanged but is still recorded. Other columns are ignored.
        """
        n_commits = self._count_commits()
        if n_commits:
            # Mark the previous batch complete before starting this one, so a crash cannot leave older batches unmarked.
            self._files.mark_complete(
                _batch_marker_path(
                    self._files.read_note(_commit_path(n_commits - 1))["batch"]
                )
            )
        if self._files.exists(_batch_marker_path(batch_id)):
            return False

        tokens = zeroifnull("n_tokens")
        changes = [
            (inserted, 1, tokens),
            (deleted, -1, -tokens),
            (revised, 0, tokens - zeroifnull("old_n_tokens")),
        ]
        deltas = (
            _to_deltas(df, doc_delta, token_delta)
            for df, doc_delta, token_delta in changes
            if df is not None
        )
        totals = reduce(DataFrame.union, deltas, self._totals_after(n_commits)).groupBy(
            *GROUP_COLUMNS
        )
        totals = totals.agg(
            F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
        )

        path = f"totals/{uuid.uuid4().hex}"
        totals.filter((col("n_docs") != 0) | (col("n_tokens") != 0)).write.parquet(
            f"{self._files.root}/{path}"
        )
        self._files.write_note(
            _commit_path(n_commits), {"batch": batch_id, "totals": path}
        )
        return True

    def _count_commits(self) -> int:
        """Count commits by binary search, since listing the commit files would get slower with every batch."""
        return bisect_left(
            range(10**COMMIT_NUMBER_DIGITS),
            True,
            key=lambda number: not self._files.exists(_commit_path(number)),
        )

    def _totals_after(self, n_commits: int) -> DataFrame:
        if not n_commits:
            return empty_dataframe(self._spark, TOTALS_SCHEMA)
        path = self._files.read_note(_commit_path(n_commits - 1))["totals"]
        return self._spark.read.schema(TOTALS_SCHEMA).parquet(
            f"{self._files.root}/{path}"
        )


def _commit_path(number: int) -> str:
    return f"commits/{number:0{COMMIT_NUMBER_DIGITS}d}.json"


def _batch_marker_path(batch_id: str) -> str:
    return f"batches/{hashlib.sha256(batch_id.encode()).hexdigest()}"


def _to_deltas(df: DataFrame, doc_delta: int, token_delta: Column) -> DataFrame:
    return df.select(
        *(col(name).cast("string") for name in GROUP_COLUMNS),
        lit(doc_delta),
        token_delta.cast("bigint"),
    )
