"""A weakly supervised quality classifier that needs no labelled documents.

Heuristic labelling functions vote on every document. A label model estimates their accuracies from the counts
of all vote patterns, and its posteriors are the soft labels for a linear scorer over hashed features.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, size, struct, xxhash64

from bidweave.llm.chunks import to_list_array, iter_text_chunks
from bidweave.llm.documents import valid_utf8_text
from bidweave.llm.label_model import LabelModel, sigmoid
from bidweave.llm.signals import LABELLING_FUNCTIONS, QualitySignals

SAMPLING_RESOLUTION = 1 << 52


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the scorer. The label model is always fitted on the full corpus."""

    # Limits on the seeded sample: a hard cap on documents and an approximate cap on words.
    sample_docs: int = 6_000
    sample_words: int = 2_000_000
    buckets: int = 1 << 18
    steps: int = 150
    l2: float = 1e-5
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Linear quality model: the log odds of high quality are ``bias`` plus the summed feature weights per word."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``quality``, the probability that a row's full text is high quality, and a ``kept`` flag.

        A null text or one without words has quality 0. All rows are returned regardless of id, and identical
        texts get the same score. Existing ``quality`` or ``kept`` columns are overwritten.
        """

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            chunks = iter_text_chunks([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate(
                    [
                        [],
                        *(
                            self._quality(QualitySignals(chunk["text"]))
                            for chunk in chunks
                        ),
                    ]
                )
            )

        return docs.withColumn("quality", quality(valid_utf8_text())).withColumn(
            "kept", col("quality") >= threshold
        )

    def _quality(self, signals: QualitySignals) -> np.ndarray:
        contributions = (
            signals.per_word(rows, self.weights[buckets])
            for rows, buckets in signals.features(len(self.weights))
        )
        return sigmoid(self.bias + sum(contributions)) * (signals.word_counts > 0)


def train_quality_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model on unlabelled texts, ignoring those without words. If none remain, it rates all text as high quality."""
    texts = docs.select(
        pmod(xxhash64(lit(training.seed), "doc_id", "text"), SAMPLING_RESOLUTION),
        valid_utf8_text(),
    )
    texts = texts.toDF("draw", "text")

    # Safe to collect: there are at most 3 ** len(LABELLING_FUNCTIONS) vote patterns.
    votes_df = (
        texts.select("text")
        .mapInArrow(_compute_votes, "votes array<tinyint>, n_words bigint")
        .filter("n_words > 0")
    )
    patterns = sorted(
        votes_df.groupBy("votes").agg(F.count("*"), F.sum("n_words")).collect()
    )
    votes = np.array([pattern for pattern, _, _ in patterns]).reshape(
        -1, len(LABELLING_FUNCTIONS)
    )
    counts = np.array([count for _, count, _ in patterns])
    label_model = LabelModel.fit(votes, counts)

    n_words = sum(word_count for _, _, word_count in patterns)
    sample_rate = min(
        training.sample_docs / max(counts.sum(), 1),
        training.sample_words / max(n_words, 1),
        1,
    )
    examples = texts.filter(
        col("draw") < int(sample_rate * SAMPLING_RESOLUTION)
    ).mapInArrow(
        lambda batches: _build_examples(batches, label_model, training.buckets),
        "draw bigint, label double, buckets array<int>, values array<float>",
    )
    sample = (
        examples.filter(size("buckets") > 0)
        .orderBy("draw")
        .limit(training.sample_docs)
        .toArrow()
    )
    return QualityModel(
        label_model, *_fit_scorer(sample, label_model.good_share, training)
    )


def drop_low_quality(
    docs: DataFrame, training: TrainingConfig = TrainingConfig(), threshold: float = 0.5
) -> DataFrame:
    """Train a model on ``docs`` and return the rows that score at least ``threshold``, with their original columns."""
    wrapped_df = docs.select("text", struct("*").alias("row"))
    return (
        train_quality_model(docs, training)
        .score(wrapped_df, threshold)
        .filter("kept")
        .select("row.*")
    )


def _compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        signals = QualitySignals(chunk["text"])
        votes = to_list_array(
            signals.votes().ravel(),
            np.arange(len(chunk) + 1) * len(LABELLING_FUNCTIONS),
        )
        yield pa.record_batch({"votes": votes, "n_words": signals.word_counts})


def _build_examples(
    batches: Iterator[pa.RecordBatch], label_model: LabelModel, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        signals = QualitySignals(chunk["text"])
        flat_indices = np.concatenate(
            [
                rows * n_buckets + buckets
                for rows, buckets in signals.features(n_buckets)
            ]
        )
        unique_indices, counts = np.unique(flat_indices, return_counts=True)
        rows, buckets = np.divmod(unique_indices, n_buckets)
        offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
        yield pa.record_batch(
            {
                "draw": chunk["draw"],
                "label": label_model.posterior(signals.votes()),
                "buckets": to_list_array(buckets.astype(np.int32), offsets),
                "values": to_list_array(
                    (counts / signals.word_counts[rows]).astype(np.float32), offsets
                ),
            }
        )


def _fit_scorer(
    sample: pa.Table, positive_prior: float, training: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Fit logistic regression on soft labels by gradient descent with Nesterov momentum. The bias is the last parameter."""
    labels = sample["label"].to_numpy()
    buckets, values = (sample[name].combine_chunks() for name in ("buckets", "values"))
    rows = pc.list_parent_indices(buckets).to_numpy()
    buckets = buckets.flatten().to_numpy().astype(np.int64)
    values = values.flatten().to_numpy()

    params = lookahead = np.append(
        np.zeros(training.buckets), np.log(positive_prior / (1 - positive_prior))
    )
    for step in range(training.steps if len(labels) else 0):
        errors = (
            sigmoid(np.bincount(rows, lookahead[buckets] * values) + lookahead[-1])
            - labels
        ) / len(labels)
        gradient = (
            np.bincount(buckets, errors[rows] * values, training.buckets)
            + training.l2 * lookahead[:-1]
        )
        # A learning rate of 1 is safe, since the values in each feature family sum to at most 1.
        prev_params = params
        params = lookahead - np.append(gradient, errors.sum())
        lookahead = params + step / (step + 3) * (params - prev_params)
    return params[:-1], float(params[-1])
