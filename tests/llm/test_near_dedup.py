"""Tests for near-duplicate detection against a brute-force all-pairs reference."""

from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from bidweave.llm import near_dedup, queries
from bidweave.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from bidweave.llm.shingles import ShingleSets, SimilarityConfig
from tests.comparing import row_multiset
from tests.llm.corpus import (
    VOCABULARY,
    make_documents,
    random_text,
    read_texts,
    with_clashing_columns,
    split_words,
)

TRIGRAM_SIMILARITY = SimilarityConfig(shingle_words=3, min_percent=85)


def brute_force_dedup(
    texts: dict[int, str | None], similarity: SimilarityConfig
) -> list[tuple]:
    def hash_shingles(words: list[str]) -> set:
        starts = range(max(len(words) - similarity.shingle_words + 1, bool(words)))
        return {
            hash(tuple(words[start : start + similarity.shingle_words]))
            for start in starts
        }

    shingles = {
        doc_id: hash_shingles(split_words(text)) for doc_id, text in texts.items()
    }
    components = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(
        [doc_id for doc_id in texts if shingles[doc_id]], 2
    ):
        overlap = len(shingles[left] & shingles[right])
        if 100 * overlap >= similarity.min_percent * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            low, high = sorted((components[left], components[right]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in texts
    ]


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(VOCABULARY)
    return " ".join(words)


def numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{i}" for i in range(start, end))


def test_query_matches_brute_force(spark, sample_tables):
    expected = brute_force_dedup(
        read_texts(sample_tables / "sf0.01"), TRIGRAM_SIMILARITY
    )
    assert row_multiset(
        queries.near_duplicates(spark, str(sample_tables / "sf0.01"))
    ) == row_multiset(expected)


def test_half_key_collision_rate_matches_theory():
    texts = [
        numbered_words(start + shift, start + shift + 187)
        for start in range(0, 400_000, 400)
        for shift in (0, 15)
    ]
    keys = ShingleSets.of_texts(pa.array(texts), 3).half_keys(TRIGRAM_SIMILARITY)
    collisions = keys[::2] == keys[1::2]
    assert TRIGRAM_SIMILARITY.collections == 24
    assert (
        collisions.mean() == pytest.approx(0.85**4, abs=0.015)
        and collisions.sum(axis=1).min() >= 2
    )


def test_skewed_buckets_and_transitive_chains_match_brute_force(spark):
    rng = Random(0)
    base_text = random_text(0, 120)
    footer = random_text(1, 100)
    texts = [apply_random_edits(base_text, rng.randrange(7), rng) for _ in range(300)]
    texts += [f"{random_text(i, rng.randrange(3, 30))} {footer}" for i in range(2, 120)]
    texts += [numbered_words(start, start + 100) for start in range(0, 150, 5)]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result = find_near_duplicates(
        make_documents(spark, texts.items()), TRIGRAM_SIMILARITY, block_load=6000
    )
    assert row_multiset(result) == row_multiset(
        brute_force_dedup(texts, TRIGRAM_SIMILARITY)
    )


@pytest.fixture
def tiles(monkeypatch) -> list:
    """Capture the rows assigned to tiles of skewed buckets, one DataFrame per ``_tiles`` call."""
    captured = []
    original = near_dedup._SimilaritySearch._tiles
    monkeypatch.setattr(
        near_dedup._SimilaritySearch,
        "_tiles",
        lambda *args: captured.append(original(*args)) or captured[-1],
    )
    return captured


def test_clusters_sharing_only_a_template_are_not_cross_compared(spark, tiles):
    template = numbered_words(0, 150)
    texts = [
        f"{template} {random_text(i, 40)} {suffix}"
        for i in range(200)
        for suffix in ("print", "mobile")
    ]
    texts += [
        f"{template} {random_text(cluster_seed, 40)} visitor{i}"
        for cluster_seed in (500, 501)
        for i in range(100)
    ]
    texts = dict(enumerate(texts))
    result = find_near_duplicates(
        make_documents(spark, texts.items()), TRIGRAM_SIMILARITY, block_load=6000
    )
    assert (
        row_multiset(result)
        == row_multiset(brute_force_dedup(texts, TRIGRAM_SIMILARITY))
        and len(row_multiset(result, "component_id")) == 202
    )
    assert [tiles_df.count() for tiles_df in tiles] == [0, 0]


def test_large_near_duplicate_cluster_needs_no_tiling(spark, tiles):
    docs = make_documents(
        spark, [(i, f"{numbered_words(0, 100)} visitor{i}") for i in range(3000)]
    )
    assert row_multiset(
        find_near_duplicates(docs, block_load=50_000), "component_id"
    ) == {(0,): 3000}
    assert tiles[0].isEmpty()


def test_handles_null_empty_long_and_duplicate_rows_and_threshold_boundary(spark):
    long_text = random_text(0, 200_000)
    texts = {
        1: None,
        2: "",
        3: " \n",
        4: "One Two",
        5: "one\ttwo",
        6: "one",
        7: "É",
        8: "é",
        9: long_text,
        10: long_text + " x",
    }
    texts |= {
        11: numbered_words(0, 22),
        12: numbered_words(0, 19),
        13: numbered_words(100, 121),
        14: numbered_words(100, 118),
    }
    rows = [*texts.items(), (4, "One Two"), (11, "one"), (None, "one")]
    result = row_multiset(
        find_near_duplicates(
            with_clashing_columns(make_documents(spark, rows)), TRIGRAM_SIMILARITY
        )
    )
    assert result == row_multiset(brute_force_dedup(texts, TRIGRAM_SIMILARITY))
    assert sorted(doc_id for doc_id, _, _, is_kept in result if not is_kept) == [
        5,
        10,
        12,
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
