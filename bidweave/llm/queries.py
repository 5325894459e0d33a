"""Ready-to-run queries that apply the corpus operators to the full ``documents`` table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    btrim,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    to_json,
    transform,
)

from bidweave.llm import (
    bpe,
    exact_dedup,
    line_rules,
    mixing,
    near_dedup,
    quality,
    sanitise,
    sharding,
)
from bidweave.llm.documents import read_documents, text_or_empty
from bidweave.llm.identifiers import IDENTIFIER_DETECTORS
from bidweave.llm.language_model import train_language_model
from bidweave.llm.shingles import SimilarityConfig
from bidweave.sources.workspace import new_scratch_path

MIX_CONFIG = mixing.MixConfig(
    mixing.cyclic_weights([3, 1, 2]), epochs=1.5, max_epochs=2
)
NUM_SHARDS = 64
# A term is identifying if it carries 80% of an entity's information, so one unrelated occurrence does not exempt a name.
PRIVACY_POLICY = sanitise.Policy(strictness=1.25, spare_clean_texts=True)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case and keeping the largest id."""
    groups = exact_dedup.find_exact_duplicates(
        read_documents(spark, data_dir), fold_case=True, keep="largest"
    )
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, line removal statistics, and whether it passes both filters."""
    cleaned_df = line_rules.clean_lines(
        line_rules.add_text_metrics(read_documents(spark, data_dir))
    )
    return cleaned_df.withColumn(
        "base_failed", line_rules.is_short_or_repetitive()
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (col("kept") & ~col("base_failed")).alias("kept"),
        *(f"n_{rule}_lines" for rule in line_rules.RULES),
        "lost_share",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words ``MIX_CONFIG`` samples from each document, with its source's size and target."""
    targets, selections = mixing.plan_mix(read_documents(spark, data_dir), MIX_CONFIG)
    sampled_words = (col("size") * size("taken_for")).alias("taken")
    joined_df = selections.join(
        broadcast(targets), col("sources")[0].eqNullSafe(col("source"))
    )
    return joined_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source"
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shards and return each document's slot, shard and text size in bytes."""
    shard_table = sharding.ShardTable.fill(range(NUM_SHARDS))
    sharded_df = sharding.write_shards(
        read_documents(spark, data_dir), shard_table, new_scratch_path(spark, "shards")
    )
    return sharded_df.select(
        "doc_id",
        "slot",
        "shard",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, from a classifier trained on the corpus's weak labels."""
    docs = read_documents(spark, data_dir)
    return (
        quality.train_quality_model(docs)
        .score(docs)
        .select("doc_id", "quality", "kept")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return bpe.encode(docs, bpe.Vocabulary.load(), round_trip=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, at 85% Jaccard similarity over three-word shingles."""
    return near_dedup.find_near_duplicates(
        read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=3, min_percent=85),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, a digest of their positions, and all sanitised spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitise.sanitise(read_documents(spark, data_dir), PRIVACY_POLICY).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_DETECTORS
        ),
        sha2(format_spans(filter_spans(*IDENTIFIER_DETECTORS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 80% of the corpus, and under its unigram baseline."""
    docs = read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    model = train_language_model(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )
