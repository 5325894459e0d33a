"""Tests for the shard lookup table and for assigning documents to shards."""

from collections import Counter

import pytest

from bidweave.llm import queries
from bidweave.llm.sharding import ShardTable, assign_shards, write_shards
from tests.comparing import row_multiset, physical_plan
from tests.llm.corpus import make_documents, read_texts, with_clashing_columns


def test_slot_counts_differ_by_at_most_one():
    slots_per_shard = Counter(ShardTable.fill(range(100)).owners)
    assert sorted(slots_per_shard) == list(range(100)) and set(
        slots_per_shard.values()
    ) == {655, 656}


def test_removing_a_shard_reassigns_few_slots_among_remaining_shards():
    before = ShardTable.fill(range(50))
    after = ShardTable.fill(set(range(50)) - {17})
    num_reassigned = sum(
        old != new for old, new in zip(before.owners, after.owners) if old != 17
    )
    assert 17 not in after.owners and num_reassigned < 0.02 * len(before.owners)


@pytest.mark.parametrize(
    ("shards", "slots"), [(3, 100), (0, 101), (102, 101), (1, 1), (3, 2**31 - 1)]
)
def test_rejects_invalid_shard_and_slot_counts(shards, slots):
    with pytest.raises(ValueError, match="slots"):
        ShardTable.fill(range(shards), slots)


def test_writes_null_empty_long_and_duplicate_rows_to_assigned_shards(spark, tmp_path):
    table = ShardTable.fill([3, 5, 8], slots=101)
    rows = [
        (None, "a"),
        (None, "b"),
        (1, None),
        (1, ""),
        (2, "x" * 1_000_000),
        *((n, "t") for n in range(3, 60)),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    assert "hashpartitioning" not in physical_plan(assign_shards(docs, table))

    written_df = write_shards(docs, table, str(tmp_path / "shards"))
    assert row_multiset(written_df, "doc_id", "text", "kept") == row_multiset(
        (*row, "mine") for row in rows
    )
    assignments = set(row_multiset(written_df, "doc_id", "slot", "shard"))
    assert len(assignments) == 60 and all(
        table.owners[slot] == shard for _, slot, shard in assignments
    )
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        "shard=3",
        "shard=5",
        "shard=8",
    ]
    assert (
        write_shards(make_documents(spark, []), table, str(tmp_path / "none")).collect()
        == []
    )


def test_query_writes_each_document_once(spark, sample_tables):
    texts = read_texts(sample_tables / "sf0.001")
    placement_df = queries.shard_placement(spark, str(sample_tables / "sf0.001"))
    assert row_multiset(placement_df, "doc_id", "n_bytes") == row_multiset(
        (doc_id, len(text.encode())) for doc_id, text in texts.items()
    )
