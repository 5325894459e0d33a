"""Tests for exact text deduplication."""

import hashlib

import pytest

from bidweave.llm import queries, queries_sql
from bidweave.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparing import assert_equals_sql, row_multiset, physical_plan, values
from tests.llm.corpus import make_documents, uses_python, with_clashing_columns

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_query_matches_reference_sql(spark, sample_tables):
    data_dir = sample_tables / "sf0.01"
    result = queries.exact_duplicates(spark, str(data_dir))
    assert not uses_python(physical_plan(result))
    assert_equals_sql(result, queries_sql.EXACT_DUPLICATES, data_dir)


def test_handles_null_empty_long_and_duplicate_rows(spark):
    long_text = "x" * 2_000_000
    rows = [
        (5, None),
        (4, ""),
        (3, long_text),
        (9, long_text),
        (2, long_text + "y"),
        (7, "a"),
        (7, "a"),
        (7, "b"),
        (8, "A"),
    ]
    result = find_exact_duplicates(
        with_clashing_columns(make_documents(spark, [*rows, (None, "b")]))
    )
    assert row_multiset(result, *RESULT_COLUMNS) == row_multiset(
        [
            *(
                (5, 4, 2, False),
                (4, 4, 2, True),
                (3, 3, 2, True),
                (9, 3, 2, False),
                (2, 2, 1, True),
            ),
            *((7, 7, 2, True), (7, 7, 2, True), (7, 7, 1, True), (8, 8, 1, True)),
        ]
    )
    assert values(result.filter("doc_id = 5"), "digest") == [
        hashlib.sha256(b"").digest()
    ]


def test_groups_correctly_despite_hash_collisions_and_skew(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"text {i // 2}") for i in range(1500)]
    groups = {
        text: [doc_id for doc_id, other_text in rows if other_text == text]
        for _, text in rows
    }
    result = find_exact_duplicates(
        make_documents(spark, rows), hash_bytes=1, copies_per_task=20
    )
    expected = (
        (doc_id, groups[text][0], len(groups[text]), doc_id == groups[text][0])
        for doc_id, text in rows
    )
    assert row_multiset(result, *RESULT_COLUMNS) == row_multiset(expected)


def test_folds_ascii_case_only_and_keeps_one_full_row_per_group(spark):
    docs = with_clashing_columns(
        make_documents(spark, [(1, "Été"), (2, "ÉTé"), (2, "ÉTé"), (3, "été", None)])
    )
    deduplicated = drop_exact_duplicates(docs, fold_case=True, keep="largest")
    assert deduplicated.columns == docs.columns
    assert row_multiset(deduplicated) == row_multiset(
        docs.filter("doc_id > 1").distinct()
    )


def test_removes_duplicates_when_ids_are_not_unique(spark):
    rows = [
        (0, "copy"),
        *((i, text) for i in range(1, 30) for text in ("copy", f"own {i}")),
    ]
    deduplicated = drop_exact_duplicates(make_documents(spark, rows)).collect()
    assert (
        len(deduplicated)
        == len({row.text for row in deduplicated})
        == len({row.doc_id for row in deduplicated})
        > 1
    )


def test_avoids_shuffling_documents_when_duplicates_are_few(spark):
    deduplicated = drop_exact_duplicates(
        make_documents(spark, [(1, "a"), (2, "a"), (3, "b")])
    )
    assert "hashpartitioning" not in physical_plan(deduplicated) and row_multiset(
        deduplicated, "doc_id"
    ) == row_multiset([(1,), (3,)])


def test_handles_skewed_group_without_calling_create_dataframe(spark, monkeypatch):
    docs = spark.range(300).selectExpr(
        "id AS doc_id", "if(id < 200, 'copy', string(id)) AS text"
    )
    monkeypatch.setattr(type(spark), "createDataFrame", None)
    groups = find_exact_duplicates(docs, copies_per_task=10)
    assert row_multiset(groups, "group_size", "kept") == {
        (200, True): 1,
        (200, False): 199,
        (1, True): 100,
    }


def test_accepts_empty_input_and_rejects_invalid_keep_option(spark):
    assert drop_exact_duplicates(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="newest"):
        find_exact_duplicates(make_documents(spark, []), keep="newest")
