"""Shingle sets, MinHash LSH half keys, and exact Jaccard comparison within a tile of bounded size."""

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from bidweave.llm.chunks import (
    hash_strings,
    counts_to_offsets,
    run_start_mask,
    mix_hashes,
    split_words,
)

BITMAP_BITS_PER_SHINGLE = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Texts match if their word shingles have Jaccard similarity >= ``min_percent``."""

    shingle_words: int = 5
    min_percent: int = 80
    # MinHash values per collection (LSH band). Each hash table key combines two bands.
    collection_size: int = 4
    # Maximum false negative rate: the probability that two texts at the similarity threshold share no table key.
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.min_percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"impossible settings in {self}")

    @property
    def collections(self) -> int:
        """The minimum number of bands that meets ``miss_rate`` when two must match. Each pair forms one hash table."""
        p_match = (self.min_percent / 100) ** self.collection_size
        return next(
            n
            for n in count(2)
            if (1 - p_match) ** (n - 1) * (1 + (n - 1) * p_match) <= self.miss_rate
        )


class ShingleSets:
    """Sets of 64-bit shingle hashes, each sorted in ascending order, stored as a flat array with offsets."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets
        self.sizes = np.diff(offsets)

    @classmethod
    def of_texts(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Build shingle sets from ASCII-lowercased texts. A text with too few words yields one shingle of them all."""
        words = split_words(pc.ascii_lower(texts))
        hashes = hash_strings(words.vocabulary)[words.codes]
        words_left = np.cumsum(words.counts)[words.rows] - np.arange(len(hashes))
        shingles = hashes.copy()
        for step in range(1, shingle_words):
            np.copyto(
                shingles[:-step],
                mix_hashes(shingles[:-step]) + hashes[step:],
                where=words_left[:-step] > step,
            )

        is_valid = (words_left >= shingle_words) | run_start_mask(words.rows)
        shingles = shingles[is_valid].view(np.int64)
        rows = words.rows[is_valid]
        for start, end in pairwise(np.searchsorted(rows, np.arange(len(texts) + 1))):
            shingles[start:end].sort()
        is_distinct = run_start_mask(shingles) | run_start_mask(rows)
        return cls(
            shingles[is_distinct],
            counts_to_offsets(np.bincount(rows[is_distinct], minlength=len(texts))),
        )

    def __len__(self) -> int:
        return len(self.sizes)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def digests(self) -> pa.Array:
        """Return a 128-bit digest of each set."""
        return pa.array(
            [xxhash.xxh3_128_digest(self[row]) for row in range(len(self))], pa.binary()
        )

    def half_keys(self, config: SimilarityConfig) -> np.ndarray:
        """Return one hash per MinHash band for each set, or zeros for an empty set."""
        shape = (config.collections, config.collection_size, 2)
        permutations = (
            np.random.default_rng(config.seed).integers(
                1 << 32, size=shape, dtype=np.uint32
            )
            | 1
        )
        high_bits = (self.values >> 32).astype(np.uint32)
        starts = self.offsets[:-1][self.sizes > 0]

        keys = np.zeros((len(self), config.collections), np.uint64)
        for band_idx, band in enumerate(permutations):
            key = np.full(len(starts), band_idx + 1, np.uint64)
            for mask, factor in band:
                key = mix_hashes(key) + np.minimum.reduceat(
                    (high_bits ^ mask) * factor, starts
                )
            keys[self.sizes > 0, band_idx] = key
        return keys.view(np.int64)

    def components(self, min_percent: int) -> np.ndarray:
        """Label each set with the lowest index in its connected component. All sets must be non-empty.

        Every edge is verified by exact Jaccard similarity. A pair is skipped only if it is already connected, or
        if the set sizes or parity bitmaps prove that it falls below the threshold.
        """
        sizes, bitmaps = self.sizes, self._bitmaps()
        labels = np.arange(len(self))
        for row in range(1, len(self)):
            hamming_distances = np.bitwise_count(bitmaps[:row] ^ bitmaps[row]).sum(
                axis=1, dtype=np.int64
            )
            min_diff = np.maximum(hamming_distances, np.abs(sizes[:row] - sizes[row]))
            candidates = np.flatnonzero(
                (100 + min_percent) * min_diff
                <= (100 - min_percent) * (sizes[:row] + sizes[row])
            )
            while len(candidates):
                other = candidates[min_diff[candidates].argmin()]
                overlap = len(
                    np.intersect1d(self[row], self[other], assume_unique=True)
                )
                if 100 * overlap >= min_percent * (sizes[row] + sizes[other] - overlap):
                    min_label, max_label = sorted((labels[row], labels[other]))
                    labels[labels == max_label] = min_label
                candidates = candidates[
                    (candidates != other) & (labels[candidates] != labels[row])
                ]
        return labels

    def _bitmaps(self) -> np.ndarray:
        """Build parity bitmaps. Each shingle flips one bit, so Hamming distance <= symmetric difference size."""
        width = BITMAP_BITS_PER_SHINGLE * len(self.values) // (64 * len(self)) + 1
        bitmaps = np.zeros(len(self) * width, np.int64)
        indices = (
            np.repeat(np.arange(len(self)) * width, self.sizes)
            + (self.values >> 6) % width
        )
        np.bitwise_xor.at(bitmaps, indices, 1 << (self.values & 63))
        return bitmaps.view(np.uint64).reshape(-1, width)
