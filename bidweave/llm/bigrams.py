"""Bigram counts partitioned over a square grid.

The vocabulary is hash-partitioned into *bands*. A bigram's *cell* is given by its context's band (row) and its
word's band (column). This limits skew by spreading even the most frequent word across a full row and column,
while each cell needs only two bands of the vocabulary.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from bidweave.llm.chunks import hash_strings, to_list_array, run_start_mask, split_words

# Words are identified by 63-bit hashes. This sentinel marks the end of a text and is the context of its first token.
BOUNDARY_TOKEN = 0


class Bigrams(NamedTuple):
    """Sparse counts of (context, word) pairs.

    ``contexts``, ``words`` and ``keys`` are sorted in ascending order. Each key is
    ``word_index * len(contexts) + context_index``.
    """

    contexts: np.ndarray
    words: np.ndarray
    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def empty(cls) -> "Bigrams":
        """Return an instance with no bigrams."""
        return cls(*np.zeros((4, 0), np.int64))

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the context index and word index of each bigram."""
        word_idx = self.keys // max(len(self.contexts), 1)
        return (self.keys - word_idx * len(self.contexts)).astype(
            np.int32
        ), word_idx.astype(np.int32)

    def plus(
        self, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray
    ) -> "Bigrams":
        """Return a copy with the given counts added. The input may be unsorted and contain duplicate bigrams."""
        contexts, context_remap, context_idx = _union_with_indices(
            self.contexts, contexts
        )
        words, word_remap, word_idx = _union_with_indices(self.words, words)
        keys = sum(
            map(np.take, (context_remap, word_remap * len(contexts)), self.places())
        )
        incoming_keys, inverse = np.unique(
            word_idx * len(contexts) + context_idx, return_inverse=True
        )
        new_keys = incoming_keys[find_sorted_indices(keys, incoming_keys) < 0]
        insert_idx = np.searchsorted(keys, new_keys)
        keys = np.insert(keys, insert_idx, new_keys)
        totals = np.insert(self.counts, insert_idx, 0)
        totals[np.searchsorted(keys, incoming_keys)] += np.bincount(
            inverse, counts
        ).astype(np.int64)
        return Bigrams(contexts, words, keys, totals)


def partition_bigrams(chunk: pa.RecordBatch, num_bands: int) -> pa.RecordBatch:
    """Return one row per ``cell`` with its distinct bigrams, their counts and, if present, each token's ``doc_id``.

    Each text is tokenized into ASCII-lowercased words followed by a boundary token.
    """
    vocabulary, codes, _, lengths = split_words(pc.ascii_lower(chunk["text"]))
    hashes = np.append(
        (hash_strings(vocabulary) >> np.uint64(1)).astype(np.int64), BOUNDARY_TOKEN
    )
    hashes, ranks = np.unique(hashes, return_inverse=True)
    tokens = ranks.astype(np.int32)[np.insert(codes, np.cumsum(lengths), -1)]

    bands = (hashes >> 32) * num_bands >> 31
    bits = len(hashes).bit_length()
    keys = (bands << 2 * bits | np.arange(len(hashes)))[np.roll(tokens, 1)]
    keys |= np.left_shift(tokens, bits, dtype=np.int64)
    doc_ids = (
        np.repeat(chunk["doc_id"].to_numpy(), lengths + 1)[keys.argsort()]
        if "doc_id" in chunk.column_names
        else None
    )
    keys.sort()
    run_offsets = np.append(np.flatnonzero(run_start_mask(keys)), len(keys))
    keys = keys[run_offsets[:-1]]

    contexts = keys & (1 << bits) - 1
    words = keys >> bits & (1 << bits) - 1
    cells = (keys >> 2 * bits) * num_bands + bands[words]
    cell_offsets = np.append(np.flatnonzero(run_start_mask(cells)), len(cells))
    columns = {
        "contexts": hashes[contexts],
        "words": hashes[words],
        "counts": np.diff(run_offsets).astype(np.int32),
    }
    batch = pa.record_batch(
        {"cell": cells[cell_offsets[:-1]]}
        | {
            name: to_list_array(values, cell_offsets)
            for name, values in columns.items()
        }
    )
    return (
        batch
        if doc_ids is None
        else batch.append_column(
            "doc_ids", to_list_array(doc_ids, run_offsets[cell_offsets])
        )
    )


def find_sorted_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in an ascending array, or -1 if it is not found."""
    indices = np.searchsorted(sorted_values, targets, "right") - 1
    return (
        np.where(sorted_values[indices] == targets, indices, -1)
        if len(sorted_values)
        else indices
    )


def pack(values: np.ndarray, ascending: bool = False) -> bytes:
    """Compress non-negative integers with byte shuffling and Zstandard, delta-encoding them first if ``ascending``."""
    values = (np.diff(values, prepend=0) if ascending else values).astype(
        "<i8", copy=False
    )
    byte_width = int(values.max(initial=0)).bit_length() // 8 + 1
    byte_planes = np.ascontiguousarray(
        values.view(np.uint8).reshape(-1, 8).T[:byte_width]
    )
    return bytes([ascending, byte_width]) + zstandard.compress(byte_planes, 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress integers encoded by :func:`pack`. Empty input yields an empty array."""
    if not packed:
        return np.zeros(0, np.int64)
    byte_planes = np.frombuffer(zstandard.decompress(packed[2:]), np.uint8).reshape(
        packed[1], -1
    )
    values = np.zeros(byte_planes.shape[1], "<i8")
    for byte_idx, plane in enumerate(byte_planes):
        values.view(np.uint8)[byte_idx::8] = plane
    return np.cumsum(values, out=values) if packed[0] else values


def _union_with_indices(
    existing: np.ndarray, incoming: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted union and the indices of the ``existing`` and ``incoming`` values within it."""
    union, indices = np.unique(np.append(existing, incoming), return_inverse=True)
    return union, indices[: len(existing)], indices[len(existing) :]
