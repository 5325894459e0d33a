"""Tests for token counting and for maintaining totals across incremental updates and failures."""

import pytest
from pyspark.sql.functions import lit

from bidweave.llm.bpe import Vocabulary
from bidweave.llm.token_totals import TokenTotals, count_tokens
from bidweave.sources.files import Files
from bidweave.sources.literals import literal_rows
from tests.comparing import row_multiset
from tests.llm.corpus import make_documents, with_clashing_columns
from tests.stopping import stopped_at


def counts(spark, *rows):
    return literal_rows(
        spark, rows, "source string, lang string, tokenizer string, n_tokens bigint"
    )


def test_counts_null_empty_long_and_duplicate_rows_per_tokenizer(spark, tmp_path):
    rows = [
        (1, None, None),
        (2, "", None),
        (None, "Hello world!"),
        (3, " the" * 300_000),
        (3, " the" * 300_000),
    ]
    token_counts = count_tokens(
        with_clashing_columns(make_documents(spark, rows)),
        {"words": None, "bpe": Vocabulary.load()},
    )
    totals = TokenTotals(spark, str(tmp_path))
    totals.commit("first", inserted=token_counts)
    assert row_multiset(totals.read()) == row_multiset(
        [
            (None, "en", "words", 2, 0),
            (None, "en", "bpe", 2, 0),
            ("web", "en", "words", 3, 600_002),
            ("web", "en", "bpe", 3, 600_003),
        ]
    )


def test_deletes_and_updates_adjust_totals_and_drop_empty_groups(spark, tmp_path):
    totals = TokenTotals(spark, str(tmp_path))
    totals.commit(
        "z",
        inserted=counts(
            spark, ("a", "en", "v1", 10), ("a", "en", "v1", None), ("b", None, "v1", 7)
        ),
    )
    totals.commit(
        "a/b *",
        inserted=counts(spark, ("b", "de", "v1", 7)),
        deleted=counts(spark, ("b", None, "v1", 7)),
        revised=counts(spark, ("a", "en", "v1", 4)).withColumn("old_n_tokens", lit(10)),
    )
    assert row_multiset(totals.read()) == row_multiset(
        [("a", "en", "v1", 2, 4), ("b", "de", "v1", 1, 7)]
    )


def test_commit_is_idempotent_across_retries(spark, tmp_path):
    batch = counts(spark, ("a", "en", "v1", 10))
    totals = TokenTotals(spark, str(tmp_path))
    assert totals.commit(
        "empty", inserted=count_tokens(make_documents(spark, []), {"v1": None})
    )
    with stopped_at(Files, "write_note"):
        totals.commit("load", inserted=batch)
    assert totals.read().collect() == []

    commit_results = [
        TokenTotals(spark, str(tmp_path)).commit(batch_id, inserted=batch)
        for batch_id in ("load", "load", "empty")
    ]
    assert commit_results == [True, False, False]
    assert row_multiset(totals.read()) == row_multiset([("a", "en", "v1", 1, 10)])


def test_conflicting_commit_fails_and_can_be_retried_without_data_loss(
    spark, tmp_path, monkeypatch
):
    slow_writer, fast_writer = (TokenTotals(spark, str(tmp_path)) for _ in range(2))
    batch = counts(spark, ("a", "en", "v1", 10))

    def write_after_concurrent_commit(files, *args):
        monkeypatch.undo()
        assert fast_writer.commit("fast", inserted=counts(spark, ("a", "en", "v1", 5)))
        files.write_note(*args)

    monkeypatch.setattr(Files, "write_note", write_after_concurrent_commit)
    with pytest.raises(OSError):
        slow_writer.commit("slow", inserted=batch)
    assert row_multiset(slow_writer.read()) == row_multiset([("a", "en", "v1", 1, 5)])
    assert slow_writer.commit("slow", inserted=batch) and not slow_writer.commit(
        "fast", inserted=batch
    )
    assert row_multiset(fast_writer.read()) == row_multiset([("a", "en", "v1", 2, 15)])
