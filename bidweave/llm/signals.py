"""Inputs to the text quality classifier: labelling function votes and hashed features.

Both rely on word shapes and repetition rather than word lists, so they are language-independent.
"""

from collections.abc import Iterator
from functools import cached_property
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bidweave.llm.chunks import (
    hash_strings,
    to_byte_buffers,
    run_start_mask,
    mix_hashes,
    split_words,
)

ABSTAIN, GOOD, BAD = range(3)

# A word's shape is a bitmask of these flags.
LETTER, DIGIT, SYMBOL, STOP, EXCLAMATION, OTHER, CAPITALS, SHORT, LONG = (
    1 << bit for bit in range(9)
)
ASCII_CHAR_CLASSES = {
    LETTER: ascii_letters,
    DIGIT: digits,
    SYMBOL: "#*$%&|<>{}~^=\\",
    STOP: ".,;:",
    EXCLAMATION: "!?",
}
SHORT_BYTES, LONG_BYTES = 3, 30
# Number of hash bits compared when detecting repeats within a text.
REPEAT_BITS = 40


class LabellingFunction(NamedTuple):
    """Thresholds on a metric: vote good up to ``good_up_to``, bad above ``bad_above``, and abstain in between."""

    good_up_to: float
    bad_above: float


# Each metric is a fraction of a text's words. They overlap on purpose: accuracy is estimated from their agreement.
LABELLING_FUNCTIONS = {
    "symbols": LabellingFunction(0.02, 0.15),
    "letterless": LabellingFunction(0.10, 0.30),
    "capitals": LabellingFunction(0.10, 0.40),
    "exclaimed": LabellingFunction(0.05, 0.30),
    "decorated": LabellingFunction(0.02, 0.15),
    "unlike_prose": LabellingFunction(0.15, 0.30),
    "stutter": LabellingFunction(0.05, 0.25),
    "repeated_words": LabellingFunction(0.60, 0.80),
    "repeated_triples": LabellingFunction(0.15, 0.50),
}


class QualitySignals:
    """Quality signals for a chunk of non-null texts."""

    def __init__(self, texts: pa.Array):
        self._words = split_words(texts)
        self.word_counts = self._words.counts

    def votes(self) -> np.ndarray:
        """Return one row per text with each labelling function's vote. All abstain on a text with no words."""
        rows, shapes = self._words.rows, self._shapes
        is_letterless = shapes & LETTER == 0
        has_symbol = shapes & SYMBOL != 0
        matched_rows = {
            "symbols": rows[has_symbol],
            "letterless": rows[is_letterless],
            "capitals": rows[shapes & CAPITALS != 0],
            "exclaimed": rows[shapes & EXCLAMATION != 0],
            "decorated": rows[has_symbol & ~is_letterless],
            "unlike_prose": rows[
                is_letterless | (shapes & (DIGIT | SYMBOL | CAPITALS) != 0)
            ],
            **self._repeats,
        }
        votes = np.full(
            (len(self.word_counts), len(LABELLING_FUNCTIONS)), ABSTAIN, np.int8
        )
        for column, (name, labelling_fn) in zip(votes.T, LABELLING_FUNCTIONS.items()):
            fraction = self.per_word(matched_rows[name])
            column[(fraction <= labelling_fn.good_up_to) & (self.word_counts > 0)] = (
                GOOD
            )
            column[fraction > labelling_fn.bad_above] = BAD
        return votes

    def features(self, num_buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row index and hash bucket of every occurrence of a word, shape, shape bigram or repeat type."""
        rows = self._words.rows
        shapes = self._shapes.astype(np.uint64)
        same_text = rows[1:] == rows[:-1]
        families = [
            (rows, self._hashes),
            (rows, shapes),
            (rows[1:][same_text], (mix_hashes(shapes[:-1]) + shapes[1:])[same_text]),
            *(
                (repeats, np.zeros(len(repeats), np.uint64))
                for repeats in self._repeats.values()
            ),
        ]
        for family, (row_ids, values) in enumerate(families, 1):
            yield row_ids, (
                mix_hashes(mix_hashes(values) + np.uint64(family))
                % np.uint64(num_buckets)
            ).astype(np.int64)

    def per_word(
        self, rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each text's occurrence count (or total weight) in ``rows``, divided by its word count."""
        return np.bincount(rows, weights, len(self.word_counts)) / np.maximum(
            self.word_counts, 1
        )

    @cached_property
    def _hashes(self) -> np.ndarray:
        return hash_strings(self._words.vocabulary)[self._words.codes]

    @cached_property
    def _shapes(self) -> np.ndarray:
        byte_shapes = np.where(np.arange(256) < 128, OTHER, LETTER).astype(np.int16)
        for shape, characters in ASCII_CHAR_CLASSES.items():
            byte_shapes[list(characters.encode())] = shape

        vocabulary = self._words.vocabulary
        data, offsets = to_byte_buffers(vocabulary)
        lengths = np.diff(offsets)
        shapes = np.bitwise_or.reduceat(
            np.append(byte_shapes[data], np.int16(0)), offsets
        )[:-1]
        shapes[
            pc.utf8_is_upper(vocabulary).to_numpy(zero_copy_only=False) & (lengths > 2)
        ] |= CAPITALS
        shapes[lengths <= SHORT_BYTES] |= SHORT
        shapes[lengths >= LONG_BYTES] |= LONG
        return shapes[self._words.codes]

    @cached_property
    def _repeats(self) -> dict[str, np.ndarray]:
        """The row index of every word that completes a repeat, keyed by repeat type."""
        rows = self._words.rows
        hashes = mix_hashes(
            mix_hashes(self._words.codes.astype(np.uint64) + np.uint64(1))
        )
        same_text = rows[2:] == rows[:-2]
        trigrams = mix_hashes(mix_hashes(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
        return {
            "stutter": rows[1:][(hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])],
            "repeated_words": _find_repeated_hash_rows(rows, hashes),
            "repeated_triples": _find_repeated_hash_rows(
                rows[2:][same_text], trigrams[same_text]
            ),
        }


def _find_repeated_hash_rows(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    keys = np.sort(
        rows << REPEAT_BITS | (hashes >> np.uint64(64 - REPEAT_BITS)).astype(np.int64)
    )
    return keys[~run_start_mask(keys)] >> REPEAT_BITS
