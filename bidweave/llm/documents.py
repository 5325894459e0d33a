"""Reader for the documents table, plus text expressions and filters shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    size,
    struct,
    translate,
    when,
    xxhash64,
)

from bidweave.operators.key_filter import thin_by_key
from bidweave.operators.skew import broadcast_or_salt
from bidweave.sources.workspace import materialize_and_clean_up

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table stored as ``<data_dir>/documents.parquet``."""
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def valid_utf8_text() -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 replaced by U+FFFD, so that Python can decode it."""
    return make_valid_utf8(text_or_empty())


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII input uses ``lower``, which is equivalent and much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def words(text: Column) -> Column:
    """Split a text into an array of words, preserving their order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return size(words(text)).cast("bigint")


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``, since results cannot reference them."""
    return docs.filter(col("doc_id").isNotNull())


def select_texts_by_id(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` for a materialized table of ids, filtering out most other rows at the scan."""
    ids = selected_ids.select("doc_id")
    return thin_by_key(docs.select("doc_id", "text"), ids, "doc_id", ids.count()).join(
        ids, "doc_id", "left_semi"
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the lowest row hash for each id. Text is shuffled only if there are duplicate ids."""
    docs = drop_null_ids(docs)
    if docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return docs
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64(col("row").cast("string")))
    )
    return (
        key_by_id(docs)
        .withColumn("place", row_number)
        .filter(col("place") == 1)
        .select("row.*")
    )


def filter_kept_documents(
    docs: DataFrame, classify: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one full row for each id that ``classify`` marks as ``kept``, and clean up its intermediate tables.

    Text is shuffled only if there are too many dropped ids to broadcast.
    """
    docs = deduplicate_by_id(docs)
    dropped_ids = materialize_and_clean_up(
        docs.sparkSession,
        lambda: classify(docs).filter("NOT kept").select("doc_id"),
        "dropped-ids",
    )
    return broadcast_or_salt(
        key_by_id(docs), dropped_ids, ["doc_id"], "left_anti"
    ).select("row.*")


def key_by_id(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``row`` struct of all columns, which avoids column name collisions in joins."""
    return docs.select("doc_id", struct("*").alias("row"))
