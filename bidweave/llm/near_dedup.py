"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Each text gets m small collections of minhashes, and each *pair* of collections is the key of one hash table.
So m(m - 1)/2 tables only require hashing m half keys: 276 tables of 8 minhashes need 96 instead of 2,208.

Candidate pairs are never materialized. Each bucket selects a *pivot*, and all buckets with the same pivot form
one *neighbourhood*. Tasks compare a neighbourhood's full shingle sets in tiles of bounded size and emit only
spanning edges. Texts that share only boilerplate can form a huge neighbourhood without matching, and would
need a quadratic number of tiles. These are first regrouped by their rarest shingles, which loses no matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from bidweave.llm.chunks import to_list_array, counts_to_offsets, iter_text_chunks
from bidweave.llm.documents import (
    drop_null_ids,
    filter_kept_documents,
    select_texts_by_id,
    valid_utf8_text,
)
from bidweave.llm.shingles import ShingleSets, SimilarityConfig
from bidweave.operators.components import connected_components
from bidweave.operators.skew import ROWS_PER_TASK, lookup_join
from bidweave.sources.workspace import materialize

# A tile is one or two blocks. This is the target load per block: its shingle count plus a fixed per-document overhead.
BLOCK_LOAD = 400_000
DOCUMENT_LOAD = 200
SETS_PER_TASK = 10_000
# Small enough for a chunk's shingles to stay in the CPU cache while all minhashes are computed.
CHUNK_BYTES = 1 << 20


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_load: int = BLOCK_LOAD,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    Documents are grouped into connected components of the similarity graph. Each component is identified by its
    smallest id, and that document is kept. Shingles are compared by 64-bit hashes, and identical sets are
    detected by 128-bit hashes.

    A null text or one without words has no shingles and matches nothing. Rows with the same id count as one
    document, represented by the text with the most shingles. Rows with a null id are dropped, and other
    columns are ignored.
    """
    signatures = (
        drop_null_ids(docs)
        .select("doc_id", valid_utf8_text().alias("text"))
        .mapInArrow(
            partial(_compute_signatures, similarity),
            "doc_id bigint, n_shingles bigint, digest binary, halves array<bigint>",
        )
    )
    largest_set = F.max(struct("n_shingles", "digest", "halves")).alias("fullest")
    signatures = materialize(
        signatures.groupBy("doc_id").agg(largest_set).select("doc_id", "fullest.*"),
        "signatures",
    )

    # Deduplicate identical shingle sets so that each is searched only once.
    distinct_sets = signatures.filter(col("n_shingles") > 0).groupBy(
        "digest", "n_shingles", "halves"
    )
    distinct_sets = materialize(
        distinct_sets.agg(F.min("doc_id").alias("doc_id")), "different-sets"
    )
    search = _SimilaritySearch(similarity, block_load, signatures.count())
    members = search.neighbourhoods(search.table_entries(distinct_sets))
    shingle_sets = search.full_sets(
        docs, distinct_sets.join(members, "doc_id", "left_semi")
    )

    components = connected_components(search.links(members, shingle_sets))
    component_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("component_id")),
        "component-names",
    )
    doc_components = search.join(components, component_ids, "component").select(
        col("node").alias("doc_id"), "component_id"
    )
    component_id = coalesce("component_id", "doc_id").alias("component_id")
    set_components = materialize(
        distinct_sets.join(doc_components, "doc_id", "left").select(
            "digest", component_id
        ),
        "set-components",
    )
    result = search.join(
        signatures.drop("halves"), set_components, "digest", "left"
    ).select("doc_id", "n_shingles", component_id)
    return result.withColumn("kept", col("doc_id") == col("component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by :func:`find_near_duplicates`, with all their columns and one row per id."""
    return filter_kept_documents(docs, lambda df: find_near_duplicates(df, similarity))


@dataclass(frozen=True)
class _SimilaritySearch:
    """The search stages from LSH half keys to verified edges, for a corpus of ``n_docs`` documents."""

    similarity: SimilarityConfig
    block_load: int
    n_docs: int

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        key: str,
        how: str = "inner",
        rows_per_task: int = ROWS_PER_TASK,
    ) -> DataFrame:
        """Run a skew-aware lookup join. The document count is an upper bound on the rows per join key."""
        return lookup_join(
            df, lookup_df, [key], how, rows_per_task, max_rows=self.n_docs
        )

    def table_entries(self, distinct_sets: DataFrame) -> DataFrame:
        """Return one row per document and potentially shared LSH ``bucket``.

        ``company`` is the summed frequency of the document's shared half keys.
        """
        # A half key that is unique to one document cannot be part of a shared table key.
        half_keys = distinct_sets.select(
            "doc_id", "n_shingles", explode("halves").alias("half")
        )
        shared_keys = materialize(
            half_keys.groupBy("half").count().filter(col("count") > 1), "shared-halves"
        )
        doc_keys = self.join(half_keys, shared_keys, "half").groupBy(
            "doc_id", "n_shingles"
        )
        doc_keys = doc_keys.agg(
            sort_array(collect_list("half")).alias("halves"),
            F.sum("count").alias("company"),
        )
        return (
            materialize(doc_keys, "held-halves")
            .withColumn("bucket", explode(_lsh_table_keys("halves")))
            .drop("halves")
        )

    def neighbourhoods(self, entries: DataFrame) -> DataFrame:
        """Return the members of each ``pivot``'s neighbourhood, with its total ``load`` and ``smallest`` set size.

        Any two documents that share a bucket also share a neighbourhood.
        """
        # The member with the highest ``company`` is the most representative, so a cluster's buckets pick the same pivot.
        rank = struct((-col("company")).alias("order"), "doc_id")
        buckets = entries.groupBy("bucket").agg(
            F.min(rank).alias("pivot"), count("*").alias("members")
        )
        buckets = materialize(
            buckets.filter(col("members") > 1).drop("members"), "buckets"
        )
        doc_pivots = self.join(entries.drop("company"), buckets, "bucket").groupBy(
            "doc_id", "n_shingles"
        )
        doc_pivots = doc_pivots.agg(
            collect_set("pivot.doc_id").alias("pivots"),
            F.min("pivot")["doc_id"].alias("home"),
        )
        members = materialize(
            doc_pivots.withColumn("pivot", explode("pivots")).drop("pivots"),
            "memberships",
        )

        # A neighbourhood is redundant if all members have the same higher-ranked ``home`` pivot: they are compared there.
        is_needed = (F.min("home") != F.max("home")) | (F.min("home") == col("pivot"))
        sizes = members.groupBy("pivot").agg(
            F.sum(_estimate_load()).alias("load"),
            F.min("n_shingles").alias("smallest"),
            is_needed.alias("is_needed"),
        )
        sizes = materialize(
            sizes.filter("is_needed").drop("is_needed"), "neighbourhood-sizes"
        )
        return materialize(
            self.join(members.drop("home"), sizes, "pivot"), "neighbourhoods"
        )

    def full_sets(self, docs: DataFrame, candidates: DataFrame) -> DataFrame:
        """Recompute the candidates' ``shingles``, which is cheaper than storing them for all documents."""
        candidates = materialize(candidates.select("doc_id", "digest"), "candidates")
        texts = (
            select_texts_by_id(docs, candidates)
            .distinct()
            .withColumn("text", valid_utf8_text())
            .join(candidates, "doc_id")
        )
        shingle_sets = texts.mapInArrow(
            partial(_compute_shingles, self.similarity),
            "doc_id bigint, shingles array<bigint>",
        )
        return materialize(shingle_sets, "shingle-sets")

    def links(
        self, members: DataFrame, shingle_sets: DataFrame, regroup: bool = True
    ) -> DataFrame:
        """Return edges that yield the same connected components as all matching pairs within the neighbourhoods."""
        is_oversized = col("load") > self.block_load
        oversized = self._compare_with_pivot(
            self._hopeful(members.filter(is_oversized), shingle_sets), shingle_sets
        )
        edges = oversized.filter("linked").select("doc_id", "pivot")

        regroup_pivots = (
            oversized.filter(~col("linked"))
            .groupBy("pivot")
            .agg(F.sum(_estimate_load()).alias("load"))
            .filter(is_oversized)
        )
        if regroup and not regroup_pivots.isEmpty():
            regroup_pivots = materialize(regroup_pivots, "mixed-neighbourhoods")
            entries = self._rare_entries(
                self.join(oversized, regroup_pivots, "pivot", "left_semi"), shingle_sets
            )
            edges = edges.union(
                self.links(self.neighbourhoods(entries), shingle_sets, regroup=False)
            )
            oversized = materialize(
                self.join(oversized, regroup_pivots, "pivot", "left_anti"),
                "uniform-neighbourhoods",
            )

        single_block_tiles = members.filter(~is_oversized).select(
            "pivot", "doc_id", lit(0).alias("low"), lit(0).alias("high")
        )
        tile_keys = ["pivot", "low", "high"]
        tiles = (
            single_block_tiles.union(self._tiles(oversized))
            .join(shingle_sets, "doc_id")
            .repartition(*tile_keys)
            .groupBy(*tile_keys)
        )
        tiles = tiles.agg(
            sort_array(collect_list(struct("doc_id", "shingles"))).alias("members")
        )
        spanning_edges = tiles.select("members").mapInArrow(
            partial(_build_spanning_edges, self.similarity), "a bigint, b bigint"
        )
        return spanning_edges.union(edges)

    def _hopeful(self, members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Prune members with too many unique shingles to match any other, such as pages that only share a footer."""
        shingles = shingle_sets.join(members, "doc_id", "left_semi").select(
            "doc_id", explode("shingles").alias("shingle")
        )
        doc_frequencies = shingles.groupBy("shingle").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("holders")
        )
        unique_counts = (
            doc_frequencies.filter(col("holders") == 1)
            .groupBy("doc_id")
            .agg(count("*").alias("private"))
        )
        can_match = self._may_link(
            col("n_shingles") - zeroifnull("private"), col("smallest")
        )
        candidates = members.join(unique_counts, "doc_id", "left").filter(can_match)
        return materialize(
            candidates.select("pivot", "doc_id", "n_shingles"), "hopeful-members"
        )

    def _rare_entries(self, members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Build entries like :meth:`table_entries`, with a bucket per shingle that could be the rarest a matching pair shares.

        This is prefix filtering: the pair's overlap is limited to that shingle and more frequent ones, so boilerplate
        falls outside the prefix (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).
        """
        shingles = shingle_sets.join(members, "doc_id", "left_semi").select(
            "doc_id",
            F.size("shingles").cast("bigint").alias("n_shingles"),
            explode("shingles").alias("bucket"),
        )
        shared_shingles = materialize(
            shingles.groupBy("bucket").count().filter(col("count") > 1),
            "shared-shingles",
        )
        by_frequency_desc = sort_array(
            collect_list(struct("count", "bucket")), asc=False
        )["bucket"]
        ranked = self.join(shingles, shared_shingles, "bucket").groupBy(
            "doc_id", "n_shingles"
        )
        ranked = ranked.agg(
            by_frequency_desc.alias("ranked"),
            (F.sum("count") / col("n_shingles")).alias("company"),
        )

        max_overlap = col("commoner").cast("bigint") + 1
        entries = ranked.select(
            "doc_id",
            "n_shingles",
            "company",
            posexplode("ranked").alias("commoner", "bucket"),
        )
        entries = materialize(
            entries.filter(self._may_link(max_overlap, lit(0))), "rare-shingles"
        )
        min_sizes = materialize(
            entries.groupBy("bucket").agg(F.min("n_shingles").alias("smallest")),
            "smallest-sets",
        )
        candidates = self.join(entries, min_sizes, "bucket").filter(
            self._may_link(max_overlap, col("smallest"))
        )
        return materialize(candidates.drop("commoner", "smallest"), "rare-entries")

    def _compare_with_pivot(
        self, members: DataFrame, shingle_sets: DataFrame
    ) -> DataFrame:
        """Flag members that match their pivot as ``linked``, which resolves a cluster of close copies in linear time."""
        pivots = shingle_sets.toDF("pivot", "pivot_shingles").join(
            members.select("pivot").distinct(), "pivot"
        )
        pairs = self.join(
            members.join(shingle_sets, "doc_id"),
            materialize(pivots, "pivots"),
            "pivot",
            "inner",
            SETS_PER_TASK,
        )
        overlap = F.size(array_intersect("shingles", "pivot_shingles")).cast("bigint")
        is_linked = self._is_link(overlap, col("n_shingles"), F.size("pivot_shingles"))
        return materialize(
            pairs.select("pivot", "doc_id", "n_shingles", is_linked.alias("linked")),
            "pivot-links",
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Hash-partition members into blocks, and pair each block of unlinked members with every block.

        Two members that are both linked to the pivot do not need to be compared.
        """

        def count_blocks(condition: Column) -> Column:
            return ceil(
                F.sum(when(condition, _estimate_load()).otherwise(0)) / self.block_load
            ).cast("int")

        is_linked = col("linked")
        n_unlinked = col("open_blocks")
        n_linked = col("linked_blocks")
        block_counts = members.groupBy("pivot").agg(
            count_blocks(~is_linked).alias("open_blocks"),
            count_blocks(is_linked).alias("linked_blocks"),
        )
        doc_hash = xxhash64("doc_id")
        assignments = self.join(
            members, materialize(block_counts.filter(n_unlinked > 0), "blocks"), "pivot"
        ).select(
            "pivot",
            "doc_id",
            when(is_linked, n_unlinked + pmod(doc_hash, n_linked))
            .otherwise(pmod(doc_hash, n_unlinked))
            .alias("own"),
            explode(
                sequence(
                    lit(0),
                    when(is_linked, n_unlinked).otherwise(n_unlinked + n_linked) - 1,
                )
            ).alias("other"),
        )
        return assignments.select(
            "pivot", "doc_id", least("own", "other"), greatest("own", "other")
        )

    def _may_link(self, max_overlap: Column, min_size: Column) -> Column:
        """Check whether a set sharing at most ``max_overlap`` shingles could match a set of at least ``min_size``."""
        return self._is_link(
            max_overlap, col("n_shingles"), greatest(min_size, max_overlap)
        )

    def _is_link(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (
            100 + self.similarity.min_percent
        ) * overlap >= self.similarity.min_percent * (size + other_size)


def _estimate_load() -> Column:
    return col("n_shingles") + DOCUMENT_LOAD


def _lsh_table_keys(half_keys_col: str) -> Column:
    """Return an LSH table key for each pair of a document's half keys."""

    def hash_with_later_keys(half_key: Column, index: Column) -> Column:
        return transform(
            F.slice(half_keys_col, index + 2, F.size(half_keys_col)),
            lambda other_key: xxhash64(half_key, other_key),
        )

    return flatten(transform(half_keys_col, hash_with_later_keys))


def _compute_signatures(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, CHUNK_BYTES):
        shingle_sets = ShingleSets.of_texts(chunk["text"], similarity.shingle_words)
        half_keys = to_list_array(
            shingle_sets.half_keys(similarity).ravel(),
            np.arange(len(shingle_sets) + 1) * similarity.collections,
        )
        ids = chunk["doc_id"].cast(pa.int64())
        yield pa.record_batch(
            {
                "doc_id": ids,
                "n_shingles": shingle_sets.sizes,
                "digest": shingle_sets.digests(),
                "halves": half_keys,
            }
        )


def _compute_shingles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, CHUNK_BYTES):
        shingle_sets = ShingleSets.of_texts(chunk["text"], similarity.shingle_words)
        columns = {
            "doc_id": chunk["doc_id"].cast(pa.int64()),
            "shingles": to_list_array(shingle_sets.values, shingle_sets.offsets),
        }
        yield pa.record_batch(columns).filter(
            pc.equal(shingle_sets.digests(), chunk["digest"])
        )


def _build_spanning_edges(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit an edge from each tile member to the first member of its component within that tile."""
    for batch in batches:
        ids, shingles = batch["members"].flatten().flatten()
        ids = ids.to_numpy()
        values = shingles.flatten().to_numpy()
        offsets = counts_to_offsets(shingles.value_lengths().to_numpy())
        root_ids = ids.copy()
        for start, end in pairwise(
            counts_to_offsets(batch["members"].value_lengths().to_numpy())
        ):
            tile = ShingleSets(
                values[offsets[start] : offsets[end]],
                offsets[start : end + 1] - offsets[start],
            )
            root_ids[start:end] = ids[start + tile.components(similarity.min_percent)]
        yield pa.record_batch({"a": ids, "b": root_ids}).filter(ids != root_ids)
