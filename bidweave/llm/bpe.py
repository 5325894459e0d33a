"""Encode and decode a corpus with a byte-level BPE vocabulary. Neither operation requires a shuffle."""

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from bidweave.llm.backtracking import BacktrackingEncoder
from bidweave.llm.chunks import (
    to_binary_array,
    to_list_array,
    counts_to_offsets,
    to_byte_buffers,
    split_batch,
    iter_text_chunks,
)
from bidweave.llm.documents import valid_utf8_text
from bidweave.llm.pieces import split_pieces

DEFAULT_FILE = "byte_bpe_50k.json"
# Limits for each worker's LRU cache of encoded pieces. Only short, word-sized pieces are cached.
MAX_CACHED_PIECES = 1 << 17
MAX_CACHED_PIECE_BYTES = 48
CHUNK_TOKENS = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes indexed by ID, merges as (left, right, merged) IDs, and special token IDs."""

    tokens: Sequence[bytes]
    merges: Sequence[tuple[int, int, int]]
    special_ids: Sequence[int] = ()

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a ``tokenizer.json`` file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``.

        Only plain byte-level BPE is supported. The file's truncation and padding settings are ignored.
        """
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        config = json.loads(path.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        token_to_id = config["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        special_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token
            for token, token_id in token_to_id.items()
            if token_id not in special_tokens
        }
        id_to_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token_id, token in id_to_token.items()
        } | special_tokens
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        return cls(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            [
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in merge_pairs
            ],
            list(special_tokens),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs. Each distinct piece in the batch is encoded only once."""
        pieces, text_offsets = split_pieces(texts, self._special_pattern)
        pieces = pieces.dictionary_encode()
        encoded = list(
            map(self._encode_piece, pieces.dictionary.to_numpy(zero_copy_only=False))
        )
        id_bytes, piece_offsets = to_byte_buffers(
            pa.array(encoded, pa.large_binary()).take(pieces.indices)
        )
        return to_list_array(id_bytes.view(np.int32), piece_offsets[text_offsets] // 4)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocabulary = (ids >= 0) & (ids < len(self.tokens))
        data, token_offsets = to_byte_buffers(
            self._offset_table.take(np.where(in_vocabulary, ids, len(self.tokens)))
        )
        text_bytes = to_binary_array(
            data,
            token_offsets[
                counts_to_offsets(
                    pc.list_value_length(id_lists).fill_null(0).to_numpy()
                )
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )

    @cached_property
    def _offset_table(self) -> pa.Array:
        """Token bytes in a contiguous buffer with an offset per ID, plus an empty entry for unknown IDs."""
        return pa.array([*self.tokens, b""], pa.large_binary())

    @cached_property
    def _special_pattern(self) -> re.Pattern | None:
        special_tokens = sorted(
            (self.tokens[token_id] for token_id in self.special_ids),
            key=len,
            reverse=True,
        )
        return (
            re.compile(b"|".join(map(re.escape, special_tokens)))
            if special_tokens
            else None
        )

    @cached_property
    def _encode_piece(self) -> Callable[[bytes], bytes]:
        """A function that encodes a piece as packed 32-bit token IDs."""
        encoder = BacktrackingEncoder(self.tokens, self.merges)
        special_encodings = {
            self.tokens[token_id]: np.int32(token_id).tobytes()
            for token_id in self.special_ids
        }

        def encode_uncached(piece: bytes) -> bytes:
            return special_encodings.get(piece) or encoder.encode(piece).tobytes()

        encode_cached = lru_cache(MAX_CACHED_PIECES)(encode_uncached)
        return lambda piece: (
            encode_cached(piece)
            if len(piece) <= MAX_CACHED_PIECE_BYTES
            else encode_uncached(piece)
        )


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Replace ``text`` with its token ``ids``. With ``round_trip``, also add a ``decoded`` column in the same pass.

    Special tokens that appear in the text are encoded as such, but none are inserted. Null or empty text yields
    an empty list. All rows and other columns are preserved, except columns that share a name with an output column.
    """

    def encode_batches(
        batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            ids = vocabulary.encode(chunk["text"])
            encoded = chunk.append_column("ids", ids).drop_columns("text")
            yield (
                encoded.append_column("decoded", vocabulary.decode(ids))
                if round_trip
                else encoded
            )

    added_schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return _map_with_vocabulary(
        docs_df, "text", valid_utf8_text(), added_schema, encode_batches, vocabulary
    )


def count(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` with its token count, ``n_tokens``, following the same rules as :func:`encode`."""

    def count_tokens(
        batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            token_counts = (
                vocabulary.encode(chunk["text"]).value_lengths().cast(pa.int64())
            )
            yield chunk.append_column("n_tokens", token_counts).drop_columns("text")

    return _map_with_vocabulary(
        docs_df, "text", valid_utf8_text(), "n_tokens bigint", count_tokens, vocabulary
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``, including special tokens.

    Null or empty lists decode to an empty string, null and unknown IDs are skipped, and invalid UTF-8 is
    replaced with U+FFFD. All rows and other columns are preserved, except an existing ``text`` column.
    """

    def decode_batches(
        batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(
                batch, pc.list_value_length(batch["ids"]), CHUNK_TOKENS
            ):
                yield chunk.append_column(
                    "text", vocabulary.decode(chunk["ids"])
                ).drop_columns("ids")

    return _map_with_vocabulary(
        encoded_df, "ids", col("ids"), "text string", decode_batches, vocabulary
    )


def _map_with_vocabulary(
    df: DataFrame,
    input_col: str,
    input_expr: Column,
    added_schema: str,
    map_func: Callable,
    vocabulary: Vocabulary,
) -> DataFrame:
    """Apply ``map_func`` with the vocabulary broadcast without caches; each worker builds its own and reuses them across tasks."""
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(replace(vocabulary))
    added_schema = StructType.fromDDL(added_schema)
    # Temporarily alias passthrough columns because ``mapInArrow`` cannot handle dotted or duplicate column names.
    df = df.drop(*added_schema.names)
    passthrough_cols = df.drop(input_col).columns
    aliased_df = df.toDF(
        *(
            f"_{index}" if name in passthrough_cols else input_col
            for index, name in enumerate(df.columns)
        )
    )
    schema = StructType([*aliased_df.drop(input_col).schema, *added_schema])
    result_df = aliased_df.withColumn(input_col, input_expr).mapInArrow(
        lambda batches: map_func(batches, broadcast_vocab.value), schema
    )
    return result_df.toDF(*passthrough_cols, *added_schema.names)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )


def _build_byte_decoder() -> dict[int, int]:
    """Map placeholder code points (U+0100 onward) back to space and non-printable bytes. Other bytes represent themselves."""
    escaped_bytes = (
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    )
    return dict(enumerate(escaped_bytes, 256))
