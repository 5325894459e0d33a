"""Helpers for building small test corpora. All generated words and texts are synthetic."""

import re
from collections.abc import Iterable
from itertools import product
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bidweave.llm.documents import DOCUMENT_SCHEMA
from bidweave.sources.literals import literal_rows

SYLLABLES = [consonant + vowel for consonant, vowel in product("bdklmnrst", "aeiou")]
VOCABULARY = ["".join(parts) for parts in product(SYLLABLES, repeat=2)]
# Names that the operators use for their output and intermediate columns.
CLASHING_NAMES = (
    "kept",
    "quality",
    "size",
    "sources",
    "count",
    "hash",
    "digest",
    "row",
    "place",
    "copies",
    "slot",
    "shard",
    "ids",
    "decoded",
    "spans",
    "score",
    "n_tokens",
    "n_words",
    "clean_text",
    "tokenizer",
    "pivot",
    "word",
    "draw",
    "a.b",
)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    full_rows = [
        (doc_id, text, "en", (*source, "web")[0], len(text or ""))
        for doc_id, text, *source in rows
    ]
    return literal_rows(spark, full_rows, DOCUMENT_SCHEMA)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CLASHING_NAMES`` to test column name collisions."""
    return docs.select("*", *(lit("mine").alias(name) for name in CLASHING_NAMES))


def random_text(seed: int, n_words: int = 60) -> str:
    """Generate random text in ten-word sentences."""
    words = Random(seed).choices(VOCABULARY, k=n_words)
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def read_texts(data_dir: Path) -> dict[int, str]:
    """Read the documents table in ``data_dir`` as a mapping from id to text."""
    table = pq.read_table(data_dir / "documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def uses_python(plan: str) -> bool:
    """Return whether the plan contains an operator that runs in a Python worker."""
    return bool(re.search("Python|Pandas|Arrow|ExistingRDD", plan))
