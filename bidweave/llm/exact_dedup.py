"""Exact deduplication: group by a 128-bit content hash, then compare the bytes within each group.

Only ids and digests are shuffled for the whole corpus. A text is shuffled only if its hash occurs more than once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, substring, unhex

from bidweave.llm.documents import (
    ascii_lower,
    drop_null_ids,
    filter_kept_documents,
    select_texts_by_id,
    text_or_empty,
)
from bidweave.operators.skew import lookup_join
from bidweave.sources.workspace import materialize

KEEP_STRATEGIES = {"smallest": F.min, "largest": F.max}
# Skew threshold: above this many copies of one text, the comparison is spread across multiple tasks.
COPIES_PER_TASK = 10_000


def find_exact_duplicates(
    docs: DataFrame,
    fold_case: bool = False,
    keep: str = "smallest",
    hash_bytes: int = 16,
    copies_per_task: int = COPIES_PER_TASK,
) -> DataFrame:
    """Group identical texts and return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per row.

    Texts are compared byte for byte, after lowercasing A-Z if ``fold_case`` is set. ``digest`` is the SHA-256
    of those bytes, and its first ``hash_bytes`` bytes are the content hash. The hash width does not affect the
    result, since collisions are resolved by comparing texts. ``keep`` selects each group's smallest or largest id.

    Null and empty texts form one group. Duplicate rows each count toward ``group_size`` and get the same
    result. Rows with a null id are dropped, and other columns are ignored.
    """
    if keep not in KEEP_STRATEGIES:
        raise ValueError(f"keep is one of {sorted(KEEP_STRATEGIES)}, not {keep!r}")

    def hash_texts(df: DataFrame) -> DataFrame:
        texts = df.select(
            "doc_id",
            (ascii_lower(text_or_empty()) if fold_case else text_or_empty()).alias(
                "text"
            ),
        )
        return texts.withColumn("digest", unhex(sha2("text", 256)))

    content_hash = substring("digest", 1, hash_bytes)
    digests = materialize(
        hash_texts(drop_null_ids(docs)).drop("text"), "digests"
    ).withColumn("hash", content_hash)
    duplicate_hashes = materialize(
        digests.groupBy("hash").count().filter(col("count") > 1), "shared-hashes"
    )
    counted_digests = materialize(
        lookup_join(digests, duplicate_hashes, ["hash"], "left").drop("hash"),
        "counted-digests",
    )

    candidates = select_texts_by_id(
        docs, counted_digests.filter(col("count").isNotNull())
    )
    # An id can appear in several rows, and not all of them necessarily have a duplicate hash.
    candidates = materialize(hash_texts(candidates), "suspects").withColumn(
        "hash", content_hash
    )
    groups = candidates.groupBy("hash", "text").agg(
        KEEP_STRATEGIES[keep]("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    groups = materialize(
        groups.join(duplicate_hashes, "hash", "left_semi"), "equal-texts"
    )
    joined = lookup_join(
        candidates,
        groups.withColumnRenamed("text", "group_text"),
        ["hash"],
        "inner",
        copies_per_task,
    )
    matches = joined.filter(col("text") == col("group_text")).select(
        "doc_id", "keep_id", "group_size", "digest"
    )

    unique_docs = counted_digests.filter(col("count").isNull()).select(
        "doc_id", "doc_id", lit(1), "digest"
    )
    is_kept = col("doc_id") == col("keep_id")
    return matches.union(unique_docs).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, fold_case: bool = False, keep: str = "smallest"
) -> DataFrame:
    """Return the documents kept by :func:`find_exact_duplicates`, with all columns and one row per id."""
    return filter_kept_documents(
        docs, lambda df: find_exact_duplicates(df, fold_case, keep)
    )
