"""Tests that operators returning full rows preserve extra columns, such as those left by an upstream join."""

import pytest
from pyspark.sql.functions import expr, lit

from bidweave.llm import (
    bpe,
    exact_dedup,
    line_rules,
    mixing,
    quality,
    sharding,
    token_totals,
)
from tests.llm.corpus import make_documents, random_text

OPERATORS = {
    "encode": lambda docs: bpe.encode(docs, bpe.Vocabulary.load(), round_trip=True),
    "count_tokens": lambda docs: token_totals.count_tokens(
        docs, {"words": None, "bpe": bpe.Vocabulary.load()}
    ),
    "clean_lines": lambda docs: line_rules.clean_lines(
        line_rules.add_text_metrics(docs)
    ),
    "assign_shards": lambda docs: sharding.assign_shards(
        docs, sharding.ShardTable.fill(range(3), slots=101)
    ),
    "drop_low_quality": quality.drop_low_quality,
    "drop_exact_duplicates": exact_dedup.drop_exact_duplicates,
    "mix_sources": lambda docs: mixing.mix_sources(docs, mixing.MixConfig({"web": 1})),
}


@pytest.mark.parametrize("operator", OPERATORS)
def test_preserves_columns_with_duplicate_or_unusual_names_and_types(spark, operator):
    names = ["twin", "twin", "_0", "a`.b"]
    values = [lit(1), lit("two"), lit(b"3"), expr("map('four', 4)")]
    extra_columns = (value.alias(name) for name, value in zip(names, values))
    result = OPERATORS[operator](
        make_documents(spark, [(1, random_text(1)), (2, random_text(2))]).select(
            *extra_columns, "*"
        )
    )

    rows = result.collect()
    assert {row.doc_id for row in rows} == {1, 2}
    for row in rows:
        assert [value for name, value in zip(result.columns, row) if name in names] == [
            1,
            "two",
            b"3",
            {"four": 4},
        ]
