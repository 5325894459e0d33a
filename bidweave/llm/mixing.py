"""Mix potentially overlapping sources according to target weights.

Documents are aggregated by pattern, the set of sources they belong to. A minimum-cost flow allocates each
pattern's tokens to its sources, and documents are sampled in a seeded random order within each pattern.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, cycle
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_repeat,
    broadcast,
    col,
    collect_set,
    count,
    flatten,
    greatest,
    inline,
    lit,
    sequence,
    shiftright,
    sort_array,
    transform,
    when,
    xxhash64,
)

from bidweave.llm.documents import (
    key_by_id,
    drop_null_ids,
    deduplicate_by_id,
    text_or_empty,
    word_count,
)
from bidweave.llm.quotas import (
    Pattern,
    Source,
    compute_capped_targets,
    allocate_min_cost_supply,
)
from bidweave.sources.literals import literal_rows
from bidweave.sources.workspace import materialize

# The flow network is solved on the driver and broadcast, so inputs with more patterns are rejected.
MAX_PATTERNS = 200_000
# Each pattern's ordered documents are split into slices of about this size, which are summed independently.
DOCS_PER_SLICE = 100_000
MIN_SLICES = 1024

Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` is either a mapping, where missing sources have zero weight, or a function that builds one from
    the sources in the data. The mix has ``epochs`` times the corpus's token count, and each document appears
    at most ``max_epochs`` times.
    """

    weights: Weights
    epochs: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        if self.epochs < 0 or self.max_epochs < 1:
            raise ValueError(
                "epochs must not be negative, and max_epochs must be at least 1"
            )


class MixPlan(NamedTuple):
    """The result of :func:`plan_mix`."""

    # Columns: source, source_size, target
    targets: DataFrame
    # Columns: doc_id, sources, size, taken_for (the source assigned to each copy of the document)
    picks: DataFrame


def cyclic_weights(weights: Sequence[float]) -> Weights:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    return lambda sources: dict(
        zip(sorted(sources, key=_source_sort_key), cycle(weights))
    )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    sources: Column | None = None,
    size: Column | None = None,
    max_patterns: int = MAX_PATTERNS,
) -> MixPlan:
    """Compute how many times each document is sampled and which source each copy is assigned to.

    ``sources`` is an array of the document's sources (default: its ``source`` column), and ``size`` is its token
    count (default: its word count). Documents are never split, so a source can deviate from its allocation by
    one document per pattern. Its allocation falls short of its target only when overlapping sources need the
    same documents more often than ``max_epochs`` allows. The result is deterministic for a given seed.

    Null is a valid source, and is used for documents with a null or empty array. Documents with no tokens,
    such as null texts, are never sampled. Rows with the same id are merged into one document with their
    maximum size and the union of their sources. Rows with a null id and other columns are ignored.
    """
    spark = docs.sparkSession
    doc_sizes = materialize(
        _aggregate_sources_and_size(docs, sources, size), "document-sizes"
    )
    patterns = (
        doc_sizes.groupBy("sources")
        .agg(F.sum("size"), count("*"))
        .limit(max_patterns + 1)
        .collect()
    )
    if len(patterns) > max_patterns:
        raise ValueError(
            f"the documents have more than {max_patterns} different sets of sources"
        )
    patterns.sort(key=lambda row: [_source_sort_key(source) for source in row.sources])
    sizes = {tuple(pattern): tokens for pattern, tokens, _ in patterns}

    source_sizes = Counter()
    for pattern, tokens in sizes.items():
        source_sizes.update(dict.fromkeys(pattern, tokens))
    weights = (
        config.weights(list(source_sizes))
        if callable(config.weights)
        else config.weights
    )
    caps = {
        source: config.max_epochs * tokens for source, tokens in source_sizes.items()
    }
    targets = compute_capped_targets(weights, caps, config.epochs * sum(sizes.values()))
    supply = allocate_min_cost_supply(
        sizes,
        {source: round(target) for source, target in targets.items()},
        config.max_epochs,
    )

    n_slices = max(
        [MIN_SLICES, *(n_docs // DOCS_PER_SLICE for _, _, n_docs in patterns)]
    )
    docs_with_ranges = _assign_token_offsets(doc_sizes, config.seed, n_slices).join(
        broadcast(_build_source_ranges(spark, sizes, supply)), "sources"
    )
    target_rows = [
        (source, source_sizes[source], target) for source, target in targets.items()
    ]
    return MixPlan(
        literal_rows(
            spark, target_rows, "source string, source_size bigint, target double"
        ),
        docs_with_ranges.select(
            "doc_id",
            "sources",
            "size",
            _assigned_sources(config.max_epochs).alias("taken_for"),
        ),
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    sources: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Build the mix planned by :func:`plan_mix`, with one full row of ``docs`` per sampled copy."""
    copy_counts = plan_mix(docs, config, sources, size).picks.select(
        "doc_id", F.size("taken_for").alias("copies")
    )
    copy_counts = materialize(copy_counts.filter(col("copies") > 0), "copies")
    # This table covers most of the corpus, so it is never broadcast. The shuffle also interleaves the sources.
    joined = key_by_id(deduplicate_by_id(docs)).join(
        copy_counts.hint("merge"), "doc_id"
    )
    return joined.select(inline(array_repeat("row", col("copies"))))


def _source_sort_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _aggregate_sources_and_size(
    docs: DataFrame, sources: Column | None, size: Column | None
) -> DataFrame:
    sources = array("source") if sources is None else sources
    size = (
        word_count(text_or_empty())
        if size is None
        else greatest(size.cast("bigint"), lit(0))
    )
    normalized_sources = (
        when(F.size(sources) > 0, sources)
        .otherwise(array(lit(None)))
        .cast("array<string>")
    )
    merged_sources = sort_array(array_distinct(flatten(collect_set("sources"))))
    rows = drop_null_ids(docs).select(
        "doc_id", normalized_sources.alias("sources"), size.alias("size")
    )
    return rows.groupBy("doc_id").agg(
        merged_sources.alias("sources"), F.max("size").alias("size")
    )


def _assign_token_offsets(doc_sizes: DataFrame, seed: int, n_slices: int) -> DataFrame:
    """Order each pattern's documents by a seeded hash and add ``middle``, the token offset of each one's midpoint.

    The cumulative sum is computed within slices of that order and then across slice totals, so that no task
    processes an entire source. Slice boundaries do not affect the result.
    """
    hashed = doc_sizes.withColumn("draw", xxhash64(lit(seed), "doc_id"))
    hashed = hashed.withColumn("slice", shiftright("draw", 64 - n_slices.bit_length()))
    slice_totals = hashed.groupBy("sources", "slice").agg(F.sum("size").alias("tokens"))
    slice_offset = F.sum("tokens").over(
        Window.partitionBy("sources").orderBy("slice")
    ) - col("tokens")
    end_offset = col("before") + F.sum("size").over(
        Window.partitionBy("sources", "slice").orderBy("draw", "doc_id")
    )
    joined = hashed.join(
        slice_totals.select("sources", "slice", slice_offset.alias("before")),
        ["sources", "slice"],
    )
    return joined.withColumn("middle", end_offset - shiftright(col("size") + 1, 1))


def _build_source_ranges(
    spark: SparkSession, sizes: dict[Pattern, int], supply: dict[Pattern, Counter]
) -> DataFrame:
    """Assign consecutive token ranges to each pattern's sources, wrapping around its documents once per epoch."""
    rows = [
        (
            list(pattern),
            tokens,
            list(accumulate(supply[pattern][source] for source in pattern)),
        )
        for pattern, tokens in sizes.items()
    ]
    return literal_rows(
        spark, rows, "sources array<string>, lap bigint, ends array<bigint>"
    )


def _assigned_sources(max_epochs: int) -> Column:
    """Return, for each epoch, the source whose token range contains the document's midpoint, if any."""
    offsets = transform(
        sequence(lit(0), lit(max_epochs - 1)),
        lambda epoch: col("middle") + epoch * col("lap"),
    )
    selected_offsets = F.filter(
        offsets, lambda offset: (offset < array_max("ends")) & (col("size") > 0)
    )
    return transform(
        selected_offsets,
        lambda offset: col("sources")[
            F.size(F.filter("ends", lambda end: end <= offset))
        ],
    )
