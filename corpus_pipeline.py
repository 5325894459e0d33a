"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Stages that
send text to Python workers cap the session's Arrow batch size, unless a limit is already configured.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from bidweave.llm import bpe, exact_dedup, mixing, near_dedup, quality
from bidweave.llm.documents import read_documents
from bidweave.llm.queries import MIX_CONFIG
from bidweave.sources.workspace import materialize_and_clean_up

# Spark's default 64 MB batch is buffered several times per task, all of it outside the executor heap.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "1536k"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on their weak labels. Null and blank texts are dropped."""
    _limit_batch_size(spark)
    return quality.drop_low_quality(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, ignoring ASCII case and keeping the row with the smallest id.

    Null text is treated as empty, and rows with a null id are dropped.
    """
    return exact_dedup.drop_exact_duplicates(docs, fold_case=True)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% five-word shingle similarity and keep the row with the smallest id in each.

    Texts without words never match and are kept. Rows with a null id are dropped.
    """
    _limit_batch_size(spark)
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times to match the target source weights. Repeated rows keep their id.

    Null is treated as a separate source. Texts without words and rows with a null id are dropped.
    """
    return mixing.mix_sources(docs, MIX_CONFIG)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, adding ``ids`` and ``n_tokens`` and replacing ``text`` with the decoded ids.

    Null or empty text produces no ids and decodes to an empty string.
    """
    _limit_batch_size(spark)
    input_df = docs.select("doc_id", "lang", "source", "text")
    encoded = bpe.encode(
        input_df, bpe.Vocabulary.load(), round_trip=True
    ).withColumnRenamed("decoded", "text")
    return encoded.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing to Parquet between stages.

    Every stage handles texts of any length without truncation, accepts empty input, and is unaffected by extra columns.
    Its output remains in the shared directory, and its intermediate tables are deleted before the next stage starts.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_and_clean_up(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset. The setting is not restored because stage output is evaluated lazily."""
    spark.conf.set(BATCH_SETTING, spark.conf.get(BATCH_SETTING, None) or BATCH_BYTES)
