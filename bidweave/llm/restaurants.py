"""Per-cell and per-band state of a bigram model's two-level Chinese restaurant process.

Each context word has its own restaurant, whose customers are the tokens that follow it. Each of its tables is
in turn a customer in the shared parent restaurant. A grid cell stores the table counts of its bigrams. A band
stores the totals of its words' restaurants and the parent's table counts for those words.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from bidweave.llm.bigrams import Bigrams, find_sorted_indices, pack, unpack
from bidweave.llm.seating import PitmanYor

# Additive smoothing for the unigram baseline that the hierarchical model can be compared against.
UNIGRAM_SMOOTHING = 0.5


class Seating(NamedTuple):
    """Per-word counts for a band: tables in the word's own restaurant, and its customers and tables in the parent."""

    tables: np.ndarray
    parent_customers: np.ndarray
    parent_tables: np.ndarray


class SweepState(NamedTuple):
    """Global parameters and totals shared by all cells after a Gibbs sweep."""

    context_level: PitmanYor
    parent_level: PitmanYor
    n_words: int
    n_tokens: int
    parent_customers: int
    parent_tables: int

    @property
    def uniform(self) -> float:
        """The parent's base probability: uniform over the vocabulary plus one out-of-vocabulary entry."""
        return 1 / (self.n_words + 1)

    def parent_probabilities(self, seating: Seating) -> np.ndarray:
        """Return the parent's predictive probability for each word in a band, followed by that of an unknown word."""
        existing_table_probs = self.parent_level.own_share(
            seating.parent_customers, seating.parent_tables, self.parent_customers
        )
        new_table_prob = self.parent_level.parent_share(
            self.parent_tables, self.parent_customers
        )
        return np.append(existing_table_probs, 0) + new_table_prob * self.uniform


@dataclass(frozen=True)
class Band:
    """A grid band stored as compressed arrays: sorted words, their counts, and three per :class:`Seating` sample."""

    packed: Sequence[bytes]

    @cached_property
    def words(self) -> np.ndarray:
        return unpack(self.packed[0])

    @cached_property
    def counts(self) -> np.ndarray:
        return unpack(self.packed[1])

    def seating(self, sample_idx: int = -1) -> Seating:
        """Return the seating for one sample, by default the latest."""
        return Seating(
            *(unpack(self.packed[offset::3][sample_idx]) for offset in (2, 3, 4))
        )

    def with_seating(self, seating: Seating, n_retained: int) -> "Band":
        """Return a copy with the first ``n_retained`` samples followed by ``seating``."""
        return Band([*self.packed[: 2 + 3 * n_retained], *map(pack, seating)])

    def excerpt(self, words: np.ndarray) -> "Band":
        """Return the band filtered to ``words``, which must be sorted. Words not in the band are ignored."""
        indices = find_sorted_indices(self._arrays[0], words)
        known_words, *count_arrays = (
            values[indices[indices >= 0]] for values in self._arrays
        )
        return Band([pack(known_words, ascending=True), *map(pack, count_arrays)])

    @cached_property
    def _arrays(self) -> list[np.ndarray]:
        return list(map(unpack, self.packed))


@dataclass(frozen=True)
class Cell:
    """A grid cell stored as compressed arrays: four for its :class:`Bigrams`, then per-bigram table counts for each sample."""

    packed: Sequence[bytes]

    @classmethod
    def of(cls, bigrams: Bigrams) -> "Cell":
        """Create a cell with no seating samples."""
        return cls(
            [
                *(pack(values, ascending=True) for values in bigrams[:3]),
                pack(bigrams.counts),
            ]
        )

    @cached_property
    def bigrams(self) -> Bigrams:
        return Bigrams(*map(unpack, self.packed[:4]))

    @cached_property
    def places(self) -> tuple[np.ndarray, np.ndarray]:
        return self.bigrams.places()

    def seating(self, sample_idx: int = -1) -> np.ndarray:
        """Return the table counts for one sample, by default the latest."""
        return unpack(self.packed[4:][sample_idx])

    def with_seating(self, tables: np.ndarray, n_retained: int) -> "Cell":
        """Return a copy with the first ``n_retained`` samples followed by ``tables``."""
        return Cell([*self.packed[: 4 + n_retained], pack(tables)])

    def draw_tables(
        self,
        row_band: Band,
        column_band: Band,
        sweep: SweepState,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Run a Gibbs step for the context restaurants, conditioned on their latest totals and the latest parent state."""
        (contexts, words, _, counts), tables = self.bigrams, self.seating()
        repeated = np.flatnonzero(counts > 1)
        context_idx, word_idx, prev_tables = (
            values[repeated] for values in (*self.places, tables)
        )
        total_tables = row_band.seating().tables[
            np.searchsorted(row_band.words, contexts)
        ][context_idx]
        parent_probs = sweep.parent_probabilities(column_band.seating())[
            np.searchsorted(column_band.words, words)
        ][word_idx]
        tables[repeated] = sweep.context_level.draw_tables(
            counts[repeated], prev_tables, total_tables - prev_tables, parent_probs, rng
        )
        return tables

    def totals(self, tables: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """Return the cell's per-context and per-word partial totals for :func:`merge_totals`."""
        context_idx, word_idx = self.places
        word_totals = [
            pack(np.bincount(word_idx, self.bigrams.counts)),
            b"",
            pack(np.bincount(word_idx, tables)),
        ]
        return [b"", pack(np.bincount(context_idx, tables)), b""], word_totals


def merge_totals(
    words: np.ndarray, partial_totals: Iterable[Sequence[bytes]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the union of all words with their summed token counts, table counts and parent customer counts.

    Each of ``partial_totals`` holds compressed arrays: its words, then a possibly empty increment for each of the three sums.
    """
    sums = np.zeros((3, len(words)), np.int64)
    for partial_words, *increments in (
        map(unpack, packed) for packed in partial_totals
    ):
        indices = find_sorted_indices(words, partial_words)
        if len(new_words := partial_words[indices < 0]):
            insert_at = np.searchsorted(words, new_words)
            words = np.insert(words, insert_at, new_words)
            sums = np.insert(sums, insert_at, 0, axis=1)
            indices = np.searchsorted(words, partial_words)
        for total, increment in zip(sums, increments):
            total[indices[: len(increment)]] += increment
    return words, sums


class Predictor:
    """Looks up bigram probabilities in a cell. The last element of each value array is the fallback for unseen entries."""

    def __init__(
        self,
        cell: Cell,
        row_band: Band,
        column_band: Band,
        sweeps: Sequence[SweepState],
    ):
        self._known = cell.bigrams
        self._contexts = row_band.words
        self._words = column_band.words
        self._word_counts = np.append(column_band.counts, 0)
        self._smoothed_tokens = sweeps[0].n_tokens + UNIGRAM_SMOOTHING * (
            sweeps[0].n_words + 1
        )

        # Contexts filtered out of the row band are never queried, so a placeholder count is safe.
        total_customers = np.append(row_band.counts, 1)[
            find_sorted_indices(row_band.words, cell.bigrams.contexts)
        ][cell.bigrams.places()[0]]
        self._own_shares = np.zeros(len(total_customers) + 1)
        self._backoffs, self._parents = [], []
        for sample_idx, sweep in enumerate(sweeps):
            level = sweep.context_level
            self._own_shares[:-1] += level.own_share(
                cell.bigrams.counts, cell.seating(sample_idx), total_customers
            )
            self._backoffs.append(
                np.append(
                    level.parent_share(
                        row_band.seating(sample_idx).tables, row_band.counts
                    ),
                    1,
                )
            )
            self._parents.append(
                sweep.parent_probabilities(column_band.seating(sample_idx))
            )

    def predict(
        self, contexts: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each bigram's in-vocabulary flag, unigram probability, and bigram probability averaged over all samples."""
        context_idx, cell_context_idx = _find_indices(
            contexts, self._contexts, self._known.contexts
        )
        word_idx, cell_word_idx = _find_indices(words, self._words, self._known.words)
        keys = np.where(
            cell_context_idx < 0,
            -1,
            cell_word_idx * len(self._known.contexts) + cell_context_idx,
        )
        backoff_probs = sum(
            backoff[context_idx] * parent[word_idx]
            for backoff, parent in zip(self._backoffs, self._parents)
        )
        mean_probs = (
            self._own_shares[find_sorted_indices(self._known.keys, keys)]
            + backoff_probs
        ) / len(self._parents)
        counts = self._word_counts[word_idx]
        return (
            counts > 0,
            (counts + UNIGRAM_SMOOTHING) / self._smoothed_tokens,
            mean_probs,
        )


def _find_indices(values: np.ndarray, *sorted_arrays: np.ndarray) -> list[np.ndarray]:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return [
        find_sorted_indices(sorted_array, unique_values)[inverse]
        for sorted_array in sorted_arrays
    ]
