"""Vectorized Arrow and NumPy helpers for processing a partition's text in chunks of bounded size."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20

Batches = Iterable[pa.RecordBatch]


class WordBatch(NamedTuple):
    """Dictionary-encoded words from a batch of texts, flattened in row order."""

    # Distinct words.
    vocabulary: pa.Array
    # Vocabulary index and source row index of each word.
    codes: np.ndarray
    rows: np.ndarray
    # Word count of each text.
    counts: np.ndarray


def split_batch(
    batch: pa.RecordBatch, row_sizes: pa.Array, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries where the cumulative sum of ``row_sizes`` crosses a multiple of ``target_size``."""
    return _split_runs(
        batch,
        np.cumsum(row_sizes.fill_null(0).to_numpy(), dtype=np.int64) // target_size,
    )


def group_batches(batches: Batches, key: str) -> Iterator[tuple[int, Batches]]:
    """Lazily group rows into (key value, batches) pairs. The input must be sorted by the integer column ``key``."""
    runs = (
        run for batch in batches for run in _split_runs(batch, batch[key].to_numpy())
    )
    return groupby(runs, lambda run: run[key][0].as_py())


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of rows with roughly ``target_bytes`` bytes of ``text`` each. Individual texts are never split."""
    for batch in batches:
        yield from split_batch(batch, pc.binary_length(batch["text"]), target_bytes)


def split_words(texts: pa.Array) -> WordBatch:
    """Split non-null texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = codes != encoded.dictionary.index("").as_py()
    row_indices = pc.list_parent_indices(word_lists).to_numpy()[is_word]
    return WordBatch(
        encoded.dictionary,
        codes[is_word],
        row_indices,
        np.bincount(row_indices, minlength=len(texts)),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string that is stable across processes."""
    as_bytes = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(strings))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to uint64 values so that ``mix_hashes(a) + b`` hashes the sequence (a, b)."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(29))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def to_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of an array of non-null strings."""
    binary = strings.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _split_runs(batch: pa.RecordBatch, labels: np.ndarray) -> Iterator[pa.RecordBatch]:
    for start, end in pairwise([*np.flatnonzero(run_start_mask(labels)), len(batch)]):
        yield batch.slice(start, end - start)
