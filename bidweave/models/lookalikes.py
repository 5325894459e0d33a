"""Lookalike audiences: users an advertiser has not reached whose tags resemble those of its clickers."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    greatest,
    row_number,
    size,
    struct,
)

from bidweave.models.tag_vectors import compute_mean_vectors
from bidweave.operators.audiences import aggregate_user_clients, aggregate_user_tags
from bidweave.operators.tiles import TILE, split_into_blocks, partition_by_tile
from bidweave.sources.workspace import materialize

AUDIENCE_SIZE = 100
# Approximate number of user tag keys, and of profile weights, held by each task.
BLOCK_ENTRIES = 500_000


def build_lookalike_audiences(
    effects: DataFrame, top_k: int = AUDIENCE_SIZE, block_entries: int = BLOCK_ENTRIES
) -> DataFrame:
    """Return each advertiser's ``top_k`` most similar users, excluding those it has an impression or click from.

    ``similarity`` is the mean cosine similarity between a user's tag set and those of the advertiser's clickers,
    computed as one dot product with the clickers' mean vector. Scoring is exact: user blocks are cross-joined
    with blocks of mean vectors, and each task emits only its local top k. Users who share no tag key with
    any clicker are excluded.
    """
    reached = aggregate_user_clients(
        effects.withColumn("contact", greatest("imp", "click")), "contact"
    )
    clicked = aggregate_user_clients(effects, "click").withColumnRenamed(
        "clients", "clicked"
    )
    user_tags = (
        aggregate_user_tags(effects).where(col("tag_count") > 0).select("pyid", "tags")
    )
    users = materialize(
        user_tags.join(reached, "pyid", "left").join(clicked, "pyid", "left"), "users"
    )
    clickers = users.select(explode("clicked").alias("client_id"), "tags")
    entries = collect_list(struct("tag_key", "weight")).alias("entries")
    centroids = (
        compute_mean_vectors(clickers, "client_id").groupBy("client_id").agg(entries)
    )
    profiles = materialize(
        centroids.selectExpr("client_id", "entries.tag_key AS tags", "entries.weight"),
        "profiles",
    )

    user_tiles, profile_tiles = partition_by_tile(
        split_into_blocks(users.drop("clicked"), "pyid", size("tags"), block_entries),
        split_into_blocks(profiles, "client_id", size("tags"), block_entries),
    )
    rank_window = Window.partitionBy("client_id").orderBy(desc("similarity"), "pyid")
    return (
        user_tiles.groupBy(TILE)
        .cogroup(profile_tiles.groupBy(TILE))
        .applyInPandas(
            _make_block_scorer(top_k),
            "client_id string, pyid string, similarity double",
        )
        .withColumn("user_rank", row_number().over(rank_window))
        .where(col("user_rank") <= top_k)
        .select("client_id", "user_rank", "pyid", "similarity")
    )


def _make_block_scorer(
    top_k: int,
) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Build the ``applyInPandas`` function. It captures only plain values, so executors do not need this package."""

    def score_block(users: pd.DataFrame, profiles: pd.DataFrame) -> pd.DataFrame:
        if users.empty or profiles.empty:
            return pd.DataFrame()
        users = users.sort_values("pyid", ignore_index=True)
        user_tags = users.tags.explode()
        user_indices = user_tags.index.to_numpy()
        codes, vocabulary = pd.factorize(user_tags)
        norms = np.sqrt(np.bincount(user_indices))
        user_clients = users.clients.explode().dropna()
        reached_by_client = user_clients.groupby(user_clients.to_numpy()).groups

        results = []
        for client, tag_keys, centroid in zip(
            profiles.client_id, profiles.tags, profiles.weight
        ):
            weights = (
                pd.Series(centroid, tag_keys)
                .reindex(vocabulary, fill_value=0.0)
                .to_numpy()
            )
            # Round to nine decimals so that ties compare equal regardless of floating-point summation order.
            similarity = np.round(np.bincount(user_indices, weights[codes]) / norms, 9)
            similarity[reached_by_client.get(client, [])] = 0
            top = np.argsort(-similarity, kind="stable")[
                : min(top_k, np.count_nonzero(similarity))
            ]
            results.append(
                pd.DataFrame(
                    {
                        "client_id": client,
                        "pyid": users.pyid[top],
                        "similarity": similarity[top],
                    }
                )
            )
        return pd.concat(results)

    return score_block
