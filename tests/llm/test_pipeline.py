"""Tests for the corpus pipeline stages run in sequence. The low-quality documents are synthetic."""

import corpus_pipeline
from bidweave.sources.workspace import materialize
from tests.comparing import row_multiset
from tests.llm.corpus import make_documents, random_text, with_clashing_columns


def test_each_stage_handles_null_empty_long_and_duplicate_rows(spark):
    clean = {i: random_text(i, 100) for i in range(60)} | {60: random_text(60, 100_000)}
    low_quality = {100 + i: f"spam{i} " * 40 for i in range(8)} | {110: None, 111: ""}
    duplicates = {200: clean[0], 201: clean[1].lower()}
    near_duplicates = {300: clean[2] + " The end.", 301: clean[60] + " The end."}
    texts = clean | low_quality | duplicates | near_duplicates
    rows = [
        (doc_id, text, ("a", "b", None)[doc_id % 3]) for doc_id, text in texts.items()
    ]
    docs = input_df = with_clashing_columns(
        make_documents(spark, [*rows, rows[5], (None, random_text(99))])
    )

    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_df.columns
        docs = materialize(stage(spark, docs, "unused"), name)
        id_counts[name] = {
            doc_id: count for (doc_id,), count in row_multiset(docs, "doc_id").items()
        }

    assert id_counts["quality_classifier"] == dict.fromkeys(
        [*clean, *duplicates, *near_duplicates, None], 1
    ) | {5: 2}
    assert id_counts["exact_dedup"] == dict.fromkeys([*clean, *near_duplicates], 1)
    assert id_counts["near_dedup"] == dict.fromkeys(clean, 1)
    assert id_counts["source_mix"].keys() == clean.keys() and set(
        id_counts["source_mix"].values()
    ) == {1, 2}
    assert row_multiset(docs, "doc_id", "text") == {
        (doc_id, clean[doc_id]): count
        for doc_id, count in id_counts["source_mix"].items()
    }


def test_handles_empty_input_and_retains_only_stage_outputs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "bidweave.sources.workspace.shared_folder", lambda _: str(tmp_path / "shared")
    )
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == [] and {"doc_id", "ids", "n_tokens"} <= set(
        result.columns
    )
    remaining_outputs = [
        folder.name.rpartition("-")[0] for folder in tmp_path.glob("shared/*/*")
    ]
    assert sorted(remaining_outputs) == sorted(
        name for name, _ in corpus_pipeline.STAGES
    )
