"""Tests for the label model and the classifier trained on its output. The low-quality documents are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from bidweave.llm import queries
from bidweave.llm.documents import read_documents
from bidweave.llm.label_model import LabelModel
from bidweave.llm.quality import TrainingConfig, drop_low_quality, train_quality_model
from bidweave.llm.signals import ABSTAIN, BAD, GOOD, LABELLING_FUNCTIONS, QualitySignals
from tests.comparing import row_multiset
from tests.llm.corpus import make_documents, random_text, with_clashing_columns


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.98, 0.9, 0.95, 0.7, 0.85])
    accuracy_on_bad = np.array([0.5, 0.8, 0.3, 0.9, 0.6])
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((100_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(
        rng.random((100_000, 5)) < 0.2,
        ABSTAIN,
        np.where(is_good == is_correct, GOOD, BAD),
    )

    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)


def test_each_low_quality_pattern_triggers_multiple_labelling_functions():
    expected_flags = {
        random_text(0): set(),
        "": set(),
        "spam " * 30: {"stutter", "repeated_words", "repeated_triples"},
        "BUY!! THIS!! NOW!!": {"capitals", "exclaimed", "unlike_prose"},
        "home | news | sport": {"symbols", "letterless", "unlike_prose"},
        "best### deal$$$ ever***": {"symbols", "decorated", "unlike_prose"},
    }
    votes = QualitySignals(pa.array(list(expected_flags))).votes()
    assert [
        {name for name, vote in zip(LABELLING_FUNCTIONS, row) if vote == BAD}
        for row in votes
    ] == list(expected_flags.values())


def test_predictions_match_held_out_labels(spark, sample_tables):
    docs = read_documents(spark, str(sample_tables / "sf0.01"))
    labels = spark.read.parquet(
        str(sample_tables / "sf0.01" / "labels.parquet")
    ).selectExpr("doc_id", "quality label")
    model = train_quality_model(
        docs.join(labels, "doc_id", "left_anti"), TrainingConfig(sample_docs=400)
    )
    for scored_df in (
        model.score(docs),
        queries.quality_scores(spark, str(sample_tables / "sf0.01")),
    ):
        confusion = row_multiset(scored_df.join(labels, "doc_id"), "label", "kept")
        assert (
            confusion[1, False] <= 0.01 * confusion[1, True]
            and confusion[0, True] <= 0.05 * confusion[0, False]
        )


def test_drops_only_null_and_blank_texts_from_clean_corpus(spark):
    clean_rows = [
        (None, random_text(1)),
        (2, random_text(2)),
        (2, random_text(2)),
        (3, random_text(3, 300_000)),
        (4, "Short but fine."),
    ]
    rows = [
        *clean_rows,
        *((i, random_text(i)) for i in range(5, 50)),
        (50, None),
        (51, " \n"),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert row_multiset(filtered_df) == row_multiset(
        docs.filter("doc_id IS NULL OR doc_id < 50")
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(make_documents(spark, [])).collect() == []
