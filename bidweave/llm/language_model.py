"""Score texts with a hierarchical Pitman-Yor bigram model (Teh, 2006).

The model is two DataFrames that grow with the corpus: a grid of bigram cells and the vocabulary bands.
Tables, customers and seatings refer to the Chinese restaurant process. Each Gibbs sweep resamples all cells
in parallel, sums their table counts per word, and resamples the parent level per band. Each update therefore
uses the other counts from the previous sweep (Newman et al., "Distributed algorithms for topic models", 2009).
Scoring shuffles each text's bigrams to their cells, then aggregates the partial scores per document.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    get,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from bidweave.functions.salt import compute_salt
from bidweave.llm.bigrams import Bigrams, partition_bigrams, pack
from bidweave.llm.chunks import (
    Batches,
    to_list_array,
    run_start_mask,
    mix_hashes,
    iter_text_chunks,
)
from bidweave.llm.documents import drop_null_ids, valid_utf8_text
from bidweave.llm.grid import (
    COLUMN,
    OWN,
    QUESTION,
    ROW,
    iter_packed_by_role,
    apply_per_group,
    with_bands,
    with_band_subsets,
    with_totals,
)
from bidweave.llm.restaurants import (
    Band,
    Cell,
    Predictor,
    Seating,
    SweepState,
    merge_totals,
)
from bidweave.llm.seating import PitmanYor
from bidweave.session import tuned
from bidweave.sources.literals import literal_rows
from bidweave.sources.workspace import make_loop_materializer, materialize

COUNTS_SCHEMA = (
    "cell bigint, contexts array<bigint>, words array<bigint>, counts array<int>"
)
SCORE_REQUESTS_SCHEMA = f"{COUNTS_SCHEMA}, doc_ids array<bigint>"
CELLS_SCHEMA = "cell bigint, packed array<binary>, per_context array<binary>, per_word array<binary>"
BANDS_SCHEMA = (
    "band bigint, packed array<binary>, totals array<bigint>, evidence array<double>"
)
SUM_COLUMNS = ("doc_id", "n_tokens", "n_known", "unigram_score", "score")
SUMS_SCHEMA = ", ".join(f"{name} bigint" for name in SUM_COLUMNS)
PARTIAL_SCORES_SCHEMA = ", ".join(
    ["bucket bigint", *(f"{name} array<bigint>" for name in SUM_COLUMNS)]
)

BATCH_BYTES = 8 << 20
# Sample one in SIGHTING_RATE texts to detect cells skewed by frequent bigrams, and split at most MAX_SPLIT_CELLS.
SIGHTING_RATE = 100
MAX_SPLIT_CELLS = 100_000
# Log probabilities are summed in fixed point with this unit, so scores do not depend on summation order.
LOG_UNIT = 2.0**-32
SPARK_CONF_OVERRIDES = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
    # Every step is materialized to a shared table, so its shuffle files are never needed again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@dataclass(frozen=True)
class LanguageModelConfig:
    """Priors, sampling settings and partitioning settings for the model."""

    # The context-level strength is only an initial value; it is resampled during training.
    context_level: PitmanYor = PitmanYor(discount=0.8, strength=100)
    parent_level: PitmanYor = PitmanYor(discount=0.6, strength=100)
    burn_in: int = 2
    samples: int = 3
    # Target bytes of input text per cell.
    cell_bytes: int = 20 << 20
    min_bands: int = 3
    # Bands of up to this many words are replicated in full. For larger bands, cells get only the subset they request.
    whole_band_words: int = 2_000_000
    # Scoring is split into this many passes, each needing only its fraction of the total shuffle space.
    waves: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.burn_in < 0 or min(self.samples, self.min_bands, self.waves) < 1:
            raise ValueError(f"impossible settings in {self}")

    def sends_whole(self, n_words: int, n_bands: int) -> bool:
        """Return whether the vocabulary bands are small enough to replicate in full. Does not affect results."""
        return n_words <= n_bands * self.whole_band_words


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the materialized cells and bands, plus the global state of each Gibbs sample."""

    cells: DataFrame
    bands: DataFrame
    n_bands: int
    sweeps: Sequence[SweepState]
    settings: LanguageModelConfig

    @property
    def train_tokens(self) -> int:
        """The number of tokens the model was trained on."""
        return self.sweeps[0].n_tokens

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score``, ``score`` and ``perplexity`` per document.

        ``score`` is the document's log10 probability, with each token's probability averaged over the Gibbs samples.
        ``unigram_score`` is the unigram equivalent with add-one-half smoothing. Unknown words share one extra entry.

        A null or empty text has only the end-of-text token, and long texts are not truncated. Rows with the same
        id are summed as one document. Rows with a null id are dropped, and other columns are ignored.
        """
        texts = drop_null_ids(docs).select(
            col("doc_id").cast("bigint"), valid_utf8_text().alias("text")
        )
        splits = self._splits(texts)
        doc_wave = pmod(xxhash64("doc_id"), self.settings.waves)
        wave_sums = (
            self._sums(texts.filter(doc_wave == wave), splits)
            for wave in range(self.settings.waves)
        )
        with tuned(docs.sparkSession, SPARK_CONF_OVERRIDES):
            sums = reduce(
                DataFrame.union, (materialize(df, "scores") for df in wave_sums)
            )
        scores = sums.withColumns(
            {name: col(name) * LOG_UNIT for name in ("unigram_score", "score")}
        )
        return scores.withColumn(
            "perplexity", F.pow(10, -col("score") / col("n_tokens"))
        )

    def _splits(self, texts: DataFrame) -> dict[int, int]:
        """Estimate the number of splits for each skewed cell (over twice the usual tokens). Does not affect scores."""
        sampled = texts.sample(1 / SIGHTING_RATE, seed=0).mapInArrow(
            partial(_partition_bigram_batches, self.n_bands), SCORE_REQUESTS_SCHEMA
        )
        n_splits = ceil(
            F.sum(size("doc_ids")) * SIGHTING_RATE * 3 / self.settings.cell_bytes
        ).alias("parts")
        skewed_cells = sampled.groupBy("cell").agg(n_splits).filter(col("parts") > 1)
        return dict(
            skewed_cells.orderBy(desc("parts")).limit(MAX_SPLIT_CELLS).collect()
        )

    def _model_for(self, texts: DataFrame) -> DataFrame:
        """Return the cells with the row and column band data they need to score these texts."""
        if self.settings.sends_whole(self.sweeps[0].n_words, self.n_bands):
            return with_bands(self.cells, self.bands, self.n_bands)
        counts = _count_bigrams_by_cell(texts, self.n_bands)
        cell_vocabulary = apply_per_group(
            counts,
            "cell",
            self.n_bands**2,
            _list_cell_vocabulary,
            "cell bigint, packed array<binary>",
        )
        return with_band_subsets(self.cells, self.bands, self.n_bands, cell_vocabulary)

    def _sums(self, texts: DataFrame, splits: dict[int, int]) -> DataFrame:
        """Compute per-document sums. For skewed cells, salt the requests and replicate the model to every split."""
        requests = texts.mapInArrow(
            partial(_partition_bigram_batches, self.n_bands), SCORE_REQUESTS_SCHEMA
        )
        model = self._model_for(texts)
        n_cells = self.n_bands**2
        rows = requests.withColumn("role", lit(QUESTION)).unionByName(
            model, allowMissingColumns=True
        )

        skewed_cells = literal_rows(
            texts.sparkSession, list(splits.items()), "cell bigint, parts bigint"
        )
        n_splits = coalesce("parts", lit(1)).cast("int")
        is_request = col("role") == QUESTION
        salts = when(
            is_request, array(compute_salt(n_splits, get("doc_ids", 0)))
        ).otherwise(sequence(lit(0), n_splits - 1))
        rows = rows.join(broadcast(skewed_cells), "cell", "left").withColumn(
            "part", explode(salts)
        )
        rows = rows.withColumn(
            "group", col("cell") + col("part").cast("bigint") * n_cells
        )

        n_tasks = n_cells + sum(splits.values())
        partial_scores = apply_per_group(
            rows,
            "group",
            n_tasks,
            partial(_score_cell, self.sweeps, n_cells),
            PARTIAL_SCORES_SCHEMA,
        )
        return apply_per_group(
            partial_scores.withColumn("role", lit(OWN)),
            "bucket",
            n_cells,
            _merge_partial_scores,
            SUMS_SCHEMA,
        )


def train_language_model(
    docs: DataFrame, settings: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Train on every token of every row, including duplicate rows. Deterministic for the same rows and seed.

    No word or bigram is pruned. Empty input gives an empty vocabulary, so every text gets probability 1.
    """
    spark = docs.sparkSession
    rng = np.random.default_rng(settings.seed)
    texts = docs.select(valid_utf8_text().alias("text"))
    text_bytes = texts.select(F.sum(octet_length("text") + 1)).first()[0] or 0
    n_bands = max(
        settings.min_bands, math.ceil(math.sqrt(text_bytes / settings.cell_bytes))
    )
    materialize_cells = make_loop_materializer(spark, "cells")
    materialize_bands = make_loop_materializer(spark, "bands")

    rows = _count_bigrams_by_cell(texts, n_bands)
    bands = literal_rows(spark, [], BANDS_SCHEMA)
    sweeps = []
    context_level = settings.context_level
    for sweep_index in range(1 + settings.burn_in + settings.samples):
        step = _SweepStep(settings, sweep_index, sweeps[-1] if sweeps else None)
        with tuned(spark, SPARK_CONF_OVERRIDES):
            cells = materialize_cells(
                apply_per_group(
                    rows,
                    "cell",
                    n_bands**2,
                    step.reseat if sweep_index else step.seat,
                    CELLS_SCHEMA,
                )
            )
            totals = with_totals(bands, cells, n_bands)
            bands = materialize_bands(
                apply_per_group(
                    totals, "band", 2 * n_bands, step.seat_parent, BANDS_SCHEMA
                )
            )
        summaries = bands.select("band", "totals", "evidence").collect()
        if sweep_index:
            context_level = context_level.draw_strength(
                [row.evidence for row in sorted(summaries)], rng
            )
        global_totals = sum(
            (np.array(row.totals) for row in summaries), np.zeros(4, np.int64)
        )
        sweeps.append(
            SweepState(context_level, settings.parent_level, *global_totals.tolist())
        )
        use_full_bands = settings.sends_whole(sweeps[-1].n_words, n_bands)
        rows = (
            with_bands(cells, bands, n_bands)
            if use_full_bands
            else with_band_subsets(cells, bands, n_bands, asking=cells)
        )
    return LanguageModel(cells, bands, n_bands, sweeps[-settings.samples :], settings)


@dataclass(frozen=True)
class _SweepStep:
    """Executor-side logic for Gibbs sweep ``number``. Sweep 0 counts the bigrams and initializes the seating."""

    settings: LanguageModelConfig
    number: int
    last: SweepState | None

    def seat(self, cell: int, batches: Batches) -> Batches:
        """Sum a cell's bigram counts incrementally and initialize its table counts."""
        bigrams = _sum_bigram_counts(batches)
        yield self._seated(
            cell,
            Cell.of(bigrams),
            self.settings.context_level.first_tables(bigrams.counts),
        )

    def reseat(self, cell: int, batches: Batches) -> Batches:
        """Resample a cell's table counts."""
        packed_by_role = dict(iter_packed_by_role(batches))
        if OWN in packed_by_role:
            cell_state, row_band, column_band = _unpack_cell_and_bands(packed_by_role)
            yield self._seated(
                cell,
                cell_state,
                cell_state.draw_tables(
                    row_band, column_band, self.last, self._random(0, cell)
                ),
            )

    def seat_parent(self, band: int, batches: Batches) -> Batches:
        """Sum the cells' table counts into customer counts for each word in a band, then sample the parent's tables."""
        payloads = (packed for _, packed in iter_packed_by_role(batches))
        parent_level = self.settings.parent_level
        if self.last:
            band_state = Band(next(payloads))
            words, (counts, tables, customers) = merge_totals(
                band_state.words, payloads
            )
            previous_tables = band_state.seating().parent_tables
            base_probabilities = np.full(len(words), self.last.uniform)
            initial_tables = np.minimum(previous_tables, customers)
            other_tables = self.last.parent_tables - previous_tables
            parent_tables = parent_level.draw_tables(
                customers,
                initial_tables,
                other_tables,
                base_probabilities,
                self._random(1, band),
            )
        else:
            words, (counts, tables, customers) = merge_totals(
                np.zeros(0, np.int64), payloads
            )
            band_state = Band([pack(words, ascending=True), pack(counts)])
            parent_tables = parent_level.first_tables(customers)
        yield pa.record_batch(
            {
                "band": [band],
                "packed": [
                    band_state.with_seating(
                        Seating(tables, customers, parent_tables), self._earlier_samples
                    ).packed
                ],
                "totals": [
                    [len(words), counts.sum(), customers.sum(), parent_tables.sum()]
                ],
                "evidence": [self.settings.context_level.evidence(counts, tables)],
            }
        )

    def _seated(self, cell_id: int, cell: Cell, tables: np.ndarray) -> pa.RecordBatch:
        row = (
            cell_id,
            cell.with_seating(tables, self._earlier_samples).packed,
            *cell.totals(tables),
        )
        return pa.record_batch(
            [[value] for value in row], ["cell", "packed", "per_context", "per_word"]
        )

    @property
    def _earlier_samples(self) -> int:
        return max(self.number - self.settings.burn_in - 1, 0)

    def _random(self, level: int, group_id: int) -> np.random.Generator:
        """Create a deterministically seeded generator, so that a retried task draws the same numbers."""
        return np.random.default_rng([self.settings.seed, self.number, level, group_id])


def _unpack_cell_and_bands(
    packed_by_role: dict[int, list[bytes]], samples: int = 0
) -> tuple[Cell, Band, Band]:
    """Build a cell and its row and column bands, treating missing roles as empty."""
    packed_cell, packed_row, packed_column = (
        packed_by_role.get(role, [b""] * (4 + 3 * samples))
        for role in (OWN, ROW, COLUMN)
    )
    return Cell(packed_cell), Band(packed_row), Band(packed_column)


def _extract_bigram_arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [
        batch[name].flatten().to_numpy() for name in ("contexts", "words", "counts")
    ]


def _sum_bigram_counts(batches: Batches) -> Bigrams:
    return reduce(
        lambda acc, batch: acc.plus(*_extract_bigram_arrays(batch)),
        batches,
        Bigrams.empty(),
    )


def _list_cell_vocabulary(cell: int, batches: Batches) -> Batches:
    """Yield the distinct contexts and words in a cell's bigrams."""
    packed = [
        pack(values, ascending=True) for values in _sum_bigram_counts(batches)[:2]
    ]
    yield pa.record_batch({"cell": [cell], "packed": [packed]})


def _count_bigrams_by_cell(texts: DataFrame, n_bands: int) -> DataFrame:
    return (
        texts.select("text")
        .mapInArrow(partial(_partition_bigram_batches, n_bands), COUNTS_SCHEMA)
        .withColumn("role", lit(OWN))
    )


def _partition_bigram_batches(n_bands: int, batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches, 2 * BATCH_BYTES):
        yield partition_bigrams(chunk, n_bands)


def _score_cell(
    sweeps: Sequence[SweepState], n_buckets: int, _: int, batches: Batches
) -> Batches:
    """Score a cell's tokens and sum per document, yielding one row per document bucket for each batch."""
    packed_by_role, predictor = {}, None
    for batch in batches:
        packed_by_role.update(iter_packed_by_role([batch]))
        if QUESTION not in packed_by_role:
            continue
        predictor = predictor or Predictor(
            *_unpack_cell_and_bands(packed_by_role, len(sweeps)), sweeps
        )
        contexts, words, counts = _extract_bigram_arrays(batch)
        is_known, *probabilities = predictor.predict(contexts, words)
        per_bigram = (
            counts > 0,
            is_known,
            *np.rint(np.log10(probabilities) / LOG_UNIT),
        )
        per_token = (
            np.repeat(values.astype(np.int64), counts) for values in per_bigram
        )
        ids, *sums = _sum_by_document(batch["doc_ids"].flatten(), per_token)

        buckets = (mix_hashes(ids.view(np.uint64)) % np.uint64(n_buckets)).astype(
            np.int64
        )
        order = buckets.argsort()
        offsets = np.append(np.flatnonzero(run_start_mask(buckets[order])), len(order))
        list_arrays = (to_list_array(values[order], offsets) for values in (ids, *sums))
        yield pa.record_batch(
            [buckets[order[offsets[:-1]]], *list_arrays], ["bucket", *SUM_COLUMNS]
        )


def _merge_partial_scores(_: int, batches: Batches) -> Batches:
    """Sum a bucket's partial scores per document.

    Memory is bounded: a bucket covers about one cell's worth of text, with at most one partial score per token.
    """
    partial_scores = pa.Table.from_batches(batches)
    ids, *columns = (
        partial_scores[name].combine_chunks().flatten() for name in SUM_COLUMNS
    )
    yield pa.record_batch(
        _sum_by_document(ids, (column.to_numpy() for column in columns)), SUM_COLUMNS
    )


def _sum_by_document(ids: pa.Array, columns: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Return the distinct ids, followed by each column summed by id."""
    encoded = ids.dictionary_encode()
    result = [encoded.dictionary.to_numpy()]
    for values in columns:
        result.append(np.zeros(len(encoded.dictionary), np.int64))
        np.add.at(result[-1], encoded.indices.to_numpy(), values)
    return result
