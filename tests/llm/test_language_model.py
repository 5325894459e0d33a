"""Tests for the Pitman-Yor sampler against its exact distribution, and for scores against a reference formula."""

import math
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest
import xxhash

from bidweave.llm import grid, language_model, queries
from bidweave.llm.bigrams import BOUNDARY_TOKEN
from bidweave.llm.language_model import LanguageModelConfig, train_language_model
from bidweave.llm.restaurants import Band, Cell
from bidweave.llm.seating import PitmanYor, log_stirling
from tests.comparing import row_multiset
from tests.llm.corpus import (
    make_documents,
    random_text,
    read_texts,
    with_clashing_columns,
    split_words,
)

SMALL_SETTINGS = LanguageModelConfig(burn_in=1, samples=2, waves=2)
TEXTS = [
    "The cat sat on the mat",
    "the cat ate",
    "a dog sat on the cat",
    "the dog sat",
] * 5


def table_count_log_weights(customers: int, discount: float) -> np.ndarray:
    """Compute the exact log weight of each table count using the Chinese restaurant process recurrence."""
    weights = np.array([0.0])
    for n_seated in range(1, customers):
        existing_table_weights = weights + np.log(
            n_seated - discount * np.arange(1, n_seated + 1)
        )
        weights = np.logaddexp(
            np.append(existing_table_weights, -np.inf), np.append(-np.inf, weights)
        )
    return weights


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_documents(spark, enumerate(TEXTS)), SMALL_SETTINGS)


@pytest.mark.parametrize("customers", [3, 12, 200, 3000])
def test_sampled_table_counts_match_exact_distribution(customers):
    process = PitmanYor(0.7, 20)
    parent_prob = 0.6
    other_tables = 40
    n_chains = 4000
    new_table_weights = np.log(
        parent_prob
        * (process.strength + process.discount * (other_tables + np.arange(customers)))
    )
    weights = table_count_log_weights(customers, process.discount) + np.cumsum(
        new_table_weights
    )
    expected = np.exp(weights - np.logaddexp.reduce(weights))

    random = np.random.default_rng(0)
    tables = np.ones(n_chains, np.int64)
    for _ in range(4):
        tables = process.draw_tables(
            np.full(n_chains, customers),
            tables,
            np.full(n_chains, other_tables),
            np.full(n_chains, parent_prob),
            random,
        )
    observed = np.bincount(tables - 1, minlength=customers) / n_chains
    assert np.abs(np.cumsum(observed - expected)).max() < 0.03


@pytest.mark.parametrize("discount", [0.3, 0.8, 0.95])
def test_log_stirling_approximates_exact_values_for_large_counts(discount):
    tables = np.arange(1, 2001)
    approximate = log_stirling(np.full(len(tables), 2000), tables, discount)
    assert approximate == pytest.approx(
        table_count_log_weights(2000, discount)[tables - 1], abs=0.2
    )


def test_scores_match_probabilities_from_stored_table_counts(spark, model):
    def hash_word(word: str) -> int:
        return xxhash.xxh3_64_intdigest(word.encode()) >> 1

    cells = [Cell(row.packed) for row in model.cells.collect()]
    bands = [Band(row.packed) for row in model.bands.collect()]
    bigram_counts = Counter(
        pair
        for text in TEXTS
        for pair in pairwise(
            [BOUNDARY_TOKEN, *map(hash_word, split_words(text)), BOUNDARY_TOKEN]
        )
    )

    def compute_probability(sample: int, previous_word: int, word: int) -> float:
        customers = Counter()
        tables = Counter()
        parent_customers = Counter()
        stored_counts = Counter()
        for cell in cells:
            for row, column, count, n_tables in zip(
                *cell.places, cell.bigrams.counts, cell.seating(sample)
            ):
                context, token = cell.bigrams.contexts[row], cell.bigrams.words[column]
                assert 1 <= n_tables <= count
                stored_counts[context, token] += count
                parent_customers[token] += n_tables
                if context == previous_word:
                    customers[token], tables[token] = count, n_tables
        assert stored_counts == bigram_counts
        band_table_counts = (
            zip(band.words, band.seating(sample).parent_tables) for band in bands
        )
        parent_tables = Counter(
            {token: n_tables for band in band_table_counts for token, n_tables in band}
        )

        prob = 1 / (len(parent_tables) + 1)
        sweep = model.sweeps[sample]
        for level, customer_counts, table_counts in zip(
            sweep[1::-1], (parent_customers, customers), (parent_tables, tables)
        ):
            discounted_count = (
                customer_counts[word] - level.discount * table_counts[word]
            )
            backoff_mass = (
                level.strength + level.discount * table_counts.total()
            ) * prob
            prob = (discounted_count + backoff_mass) / (
                level.strength + customer_counts.total()
            )
        return prob

    texts = [
        "the cat sat on the mat",
        "mat the on sat cat the",
        "the unseen dog",
        "dog dog a ate unseen unseen",
    ]
    scores = [
        row.score
        for row in sorted(
            model.score(make_documents(spark, enumerate(texts))).collect()
        )
    ]
    for text, score in zip(texts, scores):
        pairs = pairwise(
            [BOUNDARY_TOKEN, *map(hash_word, text.split()), BOUNDARY_TOKEN]
        )
        mean_probs = (
            np.mean(
                [
                    compute_probability(sample, *pair)
                    for sample in range(SMALL_SETTINGS.samples)
                ]
            )
            for pair in pairs
        )
        assert score == pytest.approx(sum(map(math.log10, mean_probs)))
    assert scores[0] > scores[1] + 3


def test_handles_null_empty_long_and_duplicate_rows(spark, model):
    rows = [
        (1, None),
        (2, " "),
        (3, "cat"),
        (4, "cat"),
        (4, "cat"),
        (None, "cat"),
        (-5, "the new " * 300_000),
    ]
    scores = {
        row.doc_id: row
        for row in model.score(
            with_clashing_columns(make_documents(spark, rows))
        ).collect()
    }
    counts = {doc_id: (row.n_tokens, row.n_known) for doc_id, row in scores.items()}
    assert counts == {
        1: (1, 1),
        2: (1, 1),
        3: (2, 2),
        4: (4, 4),
        -5: (600_001, 300_001),
    }
    assert scores[1][1:] == scores[2][1:] and scores[4].score == 2 * scores[3].score < 0
    assert model.score(make_documents(spark, [])).collect() == []


def test_model_trained_on_empty_input_has_empty_vocabulary(spark):
    empty_model = train_language_model(
        make_documents(spark, []), replace(SMALL_SETTINGS, burn_in=0, samples=1)
    )
    assert empty_model.train_tokens == 0
    assert row_multiset(
        empty_model.score(make_documents(spark, [(1, "two words")]))
    ) == row_multiset([(1, 3, 0, 0, 0, 1)])


def test_splitting_skewed_cell_preserves_scores(spark, monkeypatch, setting):
    docs = make_documents(
        spark, [(i, random_text(i, 20) + " a" * 150) for i in range(200)]
    ).repartition(6)
    config = replace(SMALL_SETTINGS, cell_bytes=10_000, burn_in=0, samples=1)
    monkeypatch.setattr(language_model, "SIGHTING_RATE", 1)
    model = train_language_model(docs, config)
    assert max(model._splits(docs).values()) > 4
    split_scores = row_multiset(model.score(docs))

    monkeypatch.setattr(language_model, "MAX_SPLIT_CELLS", 0)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    assert (
        row_multiset(
            train_language_model(docs.repartition(2), replace(config, waves=1)).score(
                docs
            )
        )
        == split_scores
    )


def test_band_subsets_and_fewer_tasks_preserve_scores(spark, model, monkeypatch):
    docs = make_documents(
        spark, enumerate(["the cat sat", "the unseen dog", None, random_text(0)])
    )
    expected = row_multiset(model.score(docs))

    monkeypatch.setattr(grid, "MAX_TASKS", 2)
    monkeypatch.delattr(language_model, "with_bands")
    subset_model = train_language_model(
        make_documents(spark, enumerate(TEXTS)),
        replace(SMALL_SETTINGS, whole_band_words=0),
    )
    assert row_multiset(subset_model.score(docs)) == expected


def test_band_subset_contains_exactly_the_words_of_its_cell(model):
    rows = grid.with_band_subsets(
        model.cells, model.bands, model.n_bands, asking=model.cells
    ).collect()
    cells = {row.cell: Cell(row.packed).bigrams for row in rows if row.role == grid.OWN}
    for role, field in ((grid.ROW, "contexts"), (grid.COLUMN, "words")):
        subset_words = {
            row.cell: Band(row.packed).words.tolist()
            for row in rows
            if row.role == role
        }
        assert subset_words == {
            cell: getattr(bigrams, field).tolist() for cell, bigrams in cells.items()
        }


def test_query_computes_exact_unigram_baseline_and_beats_it_on_held_out_data(
    spark, sample_tables
):
    tokens = {
        doc_id: [*split_words(text), None]
        for doc_id, text in read_texts(sample_tables / "sf0.01").items()
    }
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total()

    rows = queries.language_model_scores(spark, str(sample_tables / "sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(tokens)
    for row in rows:
        token_counts = np.array([counts[token] for token in tokens[row.doc_id]])
        assert row[1:5] == (
            row.doc_id in held_out,
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        assert row.base_score == pytest.approx(
            np.log10((token_counts + 0.5) / (total + 0.5 * (len(counts) + 1))).sum(),
            1e-9,
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
