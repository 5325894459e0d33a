"""Tests for the backtracking BPE encoder against naive BPE and ``tokenizers``, which defines the vocabulary format."""

import hashlib
import os
from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bidweave.llm import bpe, queries
from bidweave.llm.backtracking import BacktrackingEncoder
from bidweave.sources.literals import literal_rows
from tests.comparing import row_multiset
from tests.llm.corpus import make_documents, read_texts, with_clashing_columns

FRAGMENTS = [
    *(
        " ",
        " ",
        "\n",
        "\t",
        "\xa0",
        "\x1c",
        "\x85",
        "　",
        "\x00",
        "﻿",
        "'",
        "'s",
        "'re",
        "'ll",
        "'S",
        "l",
    ),
    *(
        "a",
        "the",
        "aaaa",
        "é",
        "é",
        "中",
        "\U0001f600",
        "1",
        "²",
        "!",
        "----",
        "<|",
        "<|endoftext|>",
    ),
]


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_FILE)))


@pytest.mark.parametrize("seed", range(40))
def test_backtracking_matches_naive_bpe_on_random_vocabularies(seed):
    random = Random(seed)
    tokens = [b"a", b"b"]
    merges = {}
    while len(tokens) < 25:
        left, right = random.choices(range(len(tokens)), k=2)
        if (
            tokens[left] + tokens[right] not in tokens
            and len(tokens[left] + tokens[right]) < 7
        ):
            merges[left, right] = len(tokens)
            tokens.append(tokens[left] + tokens[right])
    encoder = BacktrackingEncoder(
        tokens, [(*pair, merged_id) for pair, merged_id in merges.items()]
    )

    for _ in range(50):
        ids = random.choices([0, 1], k=random.randint(1, 30))
        piece = b"".join(tokens[token_id] for token_id in ids)
        while candidates := [
            (merges[pair], index)
            for index, pair in enumerate(pairwise(ids))
            if pair in merges
        ]:
            merged_id, index = min(candidates)
            ids[index : index + 2] = [merged_id]
        assert list(encoder.encode(piece)) == ids


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        max_size=8,
    )
)
def test_encoding_matches_reference_tokenizer_and_round_trips(
    vocabulary, library, texts
):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert vocabulary.decode(ids).to_pylist() == texts


def test_handles_null_empty_long_and_duplicate_rows(spark, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (3, "a b"),
        (3, "a b"),
        (4, "ab" * 200_000 + " " * 100_000),
    ]
    encoded = bpe.encode(with_clashing_columns(make_documents(spark, rows)), vocabulary)
    assert row_multiset(
        bpe.decode(encoded, vocabulary), "doc_id", "text", "kept"
    ) == row_multiset((doc_id, text or "", "mine") for doc_id, text in rows)
    assert (
        bpe.decode(
            bpe.encode(make_documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, vocabulary, library):
    partial_char_ids = library.encode("a\U0001f600").ids[:2]
    invalid_df = literal_rows(
        spark,
        [(None,), ([64, None, -1, 99_999, 65],), (partial_char_ids,)],
        "ids array<int>",
    )
    assert row_multiset(bpe.decode(invalid_df, vocabulary)) == row_multiset(
        [("",), ("ab",), (library.decode(partial_char_ids),)]
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_query_matches_reference_tokenizer(spark, sample_tables, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = {
        doc_id: library.encode(text).ids
        for doc_id, text in read_texts(sample_tables / "sf0.01").items()
    }
    assert row_multiset(
        queries.bpe_round_trip(spark, str(sample_tables / "sf0.01"))
    ) == row_multiset(
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in encoded.items()
    )
