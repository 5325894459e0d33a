"""Tests for source mixing: token targets, min-cost flow allocation and document sampling."""

from collections import Counter
from dataclasses import replace
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql.functions import split

from bidweave.llm import mixing, queries
from bidweave.llm.mixing import MixConfig, mix_sources, plan_mix, cyclic_weights
from bidweave.llm.quotas import compute_capped_targets, allocate_min_cost_supply
from tests.comparing import row_multiset
from tests.llm.corpus import (
    make_documents,
    read_texts,
    with_clashing_columns,
    split_words,
)


def nonempty_subsets(items) -> list[tuple]:
    return [
        subset
        for size in range(1, len(items) + 1)
        for subset in combinations(items, size)
    ]


def test_redistributes_excess_over_cap():
    weights = {"a": 3, "b": 1, None: 2}
    assert compute_capped_targets(
        weights, {"a": 10, "b": 900, None: 50, "c": 9}, 120
    ) == {"a": 10, "b": 60, None: 50, "c": 0}
    assert compute_capped_targets(weights, {"a": 10, "b": 0}, 120) == {"a": 10, "b": 0}
    assert cyclic_weights([3, 1, 2])([None, "b", "B", "a10", "a2"]) == {
        "B": 3,
        "a10": 1,
        "a2": 2,
        "b": 3,
        None: 1,
    }


@pytest.mark.parametrize("seed", range(30))
def test_allocation_maximizes_supply_at_minimum_cost(seed):
    random = Random(seed)
    sizes = {
        pattern: random.randint(1, 3)
        for pattern in random.sample(nonempty_subsets(["a", "b", None]), 4)
    }
    quotas = {source: random.randint(0, 6) for source in ("a", "b", None)}

    def compute_objective(usage: dict) -> tuple[int, int]:
        cost = sum(
            2 * (token // sizes[pattern]) + 1
            for pattern in sizes
            for token in range(usage[pattern])
        )
        return sum(usage.values()), -cost

    def is_feasible(usage: dict) -> bool:
        return all(
            sum(map(usage.get, subset)) <= sum(map(quotas.get, set().union(*subset)))
            for subset in nonempty_subsets(sizes)
        )

    supply = allocate_min_cost_supply(sizes, quotas, max_epochs=2, steps_per_epoch=1)
    candidates = (
        dict(zip(sizes, amounts))
        for amounts in product(*(range(2 * size + 1) for size in sizes.values()))
    )
    assert compute_objective(
        {pattern: allocation.total() for pattern, allocation in supply.items()}
    ) == max(map(compute_objective, filter(is_feasible, candidates)))
    assert all(
        set(allocation) <= set(pattern) for pattern, allocation in supply.items()
    )
    assert sum(supply.values(), Counter()) <= Counter(quotas)


def test_assigns_multi_source_documents_to_avoid_upsampling(spark, monkeypatch):
    memberships = ["web"] * 600 + ["web,news"] * 200 + ["news"] * 100
    docs = make_documents(
        spark,
        [
            (doc_id, "five words in each text", membership)
            for doc_id, membership in enumerate(memberships)
        ],
    )
    config = MixConfig({"web": 1, "news": 1}, epochs=2 / 3)
    sources = split("source", ",")

    picks = plan_mix(docs, config, sources).picks
    assert row_multiset(picks, "sources", "taken_for") == {
        (("web",), ("web",)): 300,
        (("web",), ()): 300,
        (("news", "web"), ("news",)): 200,
        (("news",), ("news",)): 100,
    }
    assert row_multiset(
        plan_mix(docs, replace(config, seed=1), sources).picks
    ) != row_multiset(picks)
    monkeypatch.setattr(mixing, "MIN_SLICES", 1)
    assert row_multiset(
        plan_mix(docs.repartition(5), config, sources).picks
    ) == row_multiset(picks)
    with pytest.raises(ValueError, match="more than 2"):
        plan_mix(docs, config, sources, max_patterns=2)


def test_handles_null_empty_long_and_duplicate_rows(spark):
    rows = [
        (1, None),
        (2, " "),
        (3, "w " * 500_000),
        (4, "a b", None),
        (4, "a b", None),
        (None, "nameless"),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    upsample_config = MixConfig(cyclic_weights([1]), epochs=5)
    mixed = mix_sources(docs, upsample_config)
    assert mixed.columns == docs.columns
    assert row_multiset(mixed) == row_multiset(
        2 * docs.filter("doc_id > 2").distinct().collect()
    )
    assert mix_sources(make_documents(spark, []), upsample_config).collect() == []


def test_query_samples_each_source_close_to_its_target(spark, sample_tables):
    texts = read_texts(sample_tables / "sf0.01")
    rows = queries.source_mix(spark, str(sample_tables / "sf0.01")).collect()
    assert row_multiset((row.doc_id, row.size) for row in rows) == row_multiset(
        (doc_id, len(split_words(text))) for doc_id, text in texts.items()
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)

    sources = sorted({(row.source, row.source_size, row.target) for row in rows})
    tokens_per_weight = max(
        target / (3, 1, 2)[index % 3] for index, (_, _, target) in enumerate(sources)
    )
    assert sum(target for _, _, target in sources) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    for index, (source, source_size, target) in enumerate(sources):
        source_rows = [row for row in rows if row.source == source]
        assert source_size == sum(row.size for row in source_rows)
        assert target == pytest.approx(
            min(tokens_per_weight * (3, 1, 2)[index % 3], 2 * source_size)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )
