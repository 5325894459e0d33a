"""Information-theoretic sanitisation (Sánchez and Batet, "C-sanitized", 2016).

Masking a protected entity is not enough if it can be inferred from other terms. An entity e has information content
IC(e) = -log p(e), of which a term t discloses PMI(e; t) = log p(e | t) - log p(e). Probabilities are relative
document frequencies, and a term co-occurs with an entity if both appear anywhere in the same document.
A term is *revealing* if it discloses at least IC(e) / strictness about some entity.
Revealing terms are generalised, or removed if the generalisation is also revealing. This applies either to
all documents or only to those that contain an entity.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    count,
    explode,
    least,
    log,
    transform,
    xxhash64,
)

from bidweave.llm.chunks import (
    hash_strings,
    to_list_array,
    run_start_mask,
    split_words,
    iter_text_chunks,
)
from bidweave.llm.documents import WORD_PATTERN, valid_utf8_text
from bidweave.llm.identifiers import Span, find_identifiers, replace_spans
from bidweave.operators.key_filter import thin_by_key
from bidweave.operators.skew import broadcast_or_salt, lookup_join
from bidweave.sources.workspace import materialize

RESULT_SCHEMA = "doc_id bigint, sanitised_text string, spans array<struct<kind: string, start: int, end: int, replacement: string>>"
SPANS_TYPE = pa.list_(
    pa.struct(zip(Span._fields, (pa.string(), pa.int32(), pa.int32(), pa.string())))
)


@dataclass(frozen=True)
class Policy:
    """Sanitisation settings: the protected entities and the disclosure threshold.

    A *term* is a word with ASCII letters lowercased and leading and trailing ASCII punctuation stripped.
    """

    # Names and phrases to protect in addition to detected identifiers, matched case-insensitively.
    protected: Sequence[str] = ()
    # At 1, a term must fully disclose an entity, i.e. never occur without it. Larger values flag more terms.
    strictness: float = 1.0
    # Minimum number of distinct texts in which a term and an entity must co-occur. Larger values filter out chance
    # co-occurrences, but a rare name in a single text can be enough to re-identify someone.
    min_texts: int = 1
    # Maps terms to broader terms. Unmapped terms are generalised to their prefix.
    broader: Mapping[str, str] = field(default_factory=dict)
    stem_chars: int = 3
    # Leave documents with no entities unchanged. They still count towards the probabilities.
    spare_clean_texts: bool = False

    def __post_init__(self):
        if self.strictness < 1 or self.min_texts < 1:
            raise ValueError("strictness and min_texts must be at least 1")

    def entities(self, text: str) -> list[Span]:
        """Return the spans of all protected entities in the text."""
        matches = self._protected_pattern.finditer(text) if self.protected else ()
        return [
            *find_identifiers(text),
            *(Span("protected", *match.span(), "[PROTECTED]") for match in matches),
        ]

    def generalise(self, terms: pa.Array) -> pa.Array:
        """Return each term's broader term, else its stem, or an empty string if it is no longer than a stem."""
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(terms, 0, self.stem_chars), "…", ""
        )
        narrow, broad = (
            pa.array(list(items), pa.string())
            for items in (self.broader.keys(), self.broader.values())
        )
        is_longer = pc.greater(pc.utf8_length(terms), self.stem_chars)
        return pc.coalesce(
            broad.take(pc.index_in(terms, narrow)), pc.if_else(is_longer, stems, "")
        )

    @cached_property
    def _protected_pattern(self) -> re.Pattern:
        longest_first = "|".join(
            map(re.escape, sorted(self.protected, key=len, reverse=True))
        )
        return re.compile(rf"(?<!\w)(?:{longest_first})(?!\w)", re.IGNORECASE)


def sanitise(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return each row's ``doc_id``, ``sanitised_text`` and the ``spans`` replaced in the original text.

    Spans are ordered by kind (identifiers, ``protected``, ``term``) and then by start offset. A null or empty
    text yields an empty string and no spans. Every row is returned regardless of its id. Duplicate rows count
    towards the probabilities, but not towards ``min_texts``. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("bigint"), valid_utf8_text().alias("text"))
    texts = texts.withColumn("text_key", xxhash64("text"))
    terms = _explode_terms(
        texts.drop("doc_id").mapInArrow(
            partial(_extract_terms, policy), "text_key bigint, terms array<bigint>"
        )
    )
    mentions = _texts_with_entities(texts, policy)

    revealing_terms = _find_revealing_terms(mentions, terms, texts.count(), policy)
    candidate_terms = _explode_terms(mentions) if policy.spare_clean_texts else terms
    revealing_by_text = broadcast_or_salt(
        candidate_terms, revealing_terms, ["term"], "left_semi"
    ).groupBy("text_key")
    revealing_by_text = materialize(
        revealing_by_text.agg(collect_set("term").alias("revealing")),
        "terms-to-replace",
    )
    annotated_texts = broadcast_or_salt(
        texts, revealing_by_text, ["text_key"], "left"
    ).drop("text_key")
    return annotated_texts.mapInArrow(partial(_sanitise_batches, policy), RESULT_SCHEMA)


def _explode_terms(texts: DataFrame) -> DataFrame:
    return texts.select("text_key", explode("terms").alias("term"))


def _texts_with_entities(texts: DataFrame, policy: Policy) -> DataFrame:
    """Return ``entities``, ``terms`` and ``copies`` for each distinct text that contains an entity."""
    mentions = texts.drop("doc_id").mapInArrow(
        partial(_extract_mentions, policy),
        "text_key bigint, entities array<string>, terms array<bigint>",
    )
    # Hash the entities so that no intermediate table stores a raw identifier.
    mentions = mentions.withColumn(
        "entities", transform("entities", lambda name: xxhash64(name))
    )
    return materialize(
        mentions.groupBy(*mentions.columns).agg(count("*").alias("copies")), "mentions"
    )


def _find_revealing_terms(
    mentions: DataFrame, terms: DataFrame, n_docs: int, policy: Policy
) -> DataFrame:
    """Return the hashes of the terms and generalisations that reach the disclosure threshold for any entity."""

    def count_with_min_support(
        df: DataFrame, keys: list[str], count_col: str, *extra_aggs: Column
    ) -> DataFrame:
        counts = df.groupBy(*keys).agg(
            F.sum("copies").alias(count_col), count("*").alias("texts"), *extra_aggs
        )
        return counts.filter(col("texts") >= policy.min_texts).drop("texts")

    text_entities = mentions.select(
        "text_key", "copies", explode("entities").alias("entity")
    )
    text_terms = _explode_terms(mentions)

    # Entities that occur in exactly the same texts have identical co-occurrence counts, so keep one representative.
    entities = count_with_min_support(
        text_entities, ["entity"], "with_entity", bit_xor("text_key").alias("text_set")
    )
    entities = (
        entities.groupBy("text_set", "with_entity")
        .agg(F.min("entity").alias("entity"))
        .drop("text_set")
    )
    text_entities = lookup_join(
        text_entities, materialize(entities, "with_entity"), ["entity"]
    )

    candidate_terms = materialize(
        text_terms.select("term").distinct(), "terms-with-entities"
    )
    frequencies = thin_by_key(
        terms, candidate_terms, "term", candidate_terms.count()
    ).groupBy("term")
    frequencies = materialize(
        frequencies.agg(count("*").alias("with_term")), "with_term"
    )

    # Prune pairs before counting, using the smaller document frequency as an upper bound on their co-occurrences.
    exceeds_threshold = partial(
        _exceeds_disclosure_threshold, n_docs, policy.strictness
    )
    pairs = lookup_join(text_terms, frequencies, ["term"]).join(
        text_entities, "text_key"
    )
    pairs = pairs.filter(exceeds_threshold(least("with_entity", "with_term")))
    pairs = count_with_min_support(
        pairs, ["entity", "with_entity", "term", "with_term"], "with_both"
    )
    return materialize(
        pairs.filter(exceeds_threshold(col("with_both"))).select("term").distinct(),
        "revealing-terms",
    )


def _exceeds_disclosure_threshold(
    n_docs: int, strictness: float, with_both: Column
) -> Column:
    information_content = log(n_docs / col("with_entity"))
    pmi = information_content + log(with_both / col("with_term"))
    return (pmi > 0) & (pmi >= information_content / strictness)


class _TermBatch:
    """A batch of tokenized texts, with the hashes of each word's term and generalisation."""

    def __init__(self, texts: pa.Array, policy: Policy):
        words = split_words(pc.ascii_lower(texts).cast(pa.string()))
        terms = pc.ascii_trim(words.vocabulary, punctuation).dictionary_encode()
        generalised = policy.generalise(terms.dictionary).dictionary_encode()
        self.rows = words.rows
        self.spellings = pa.concat_arrays([terms.dictionary, generalised.dictionary])
        # Invert generalisation hashes so they are counted separately from terms with the same spelling.
        self.hashes = np.append(
            hash_strings(terms.dictionary), ~hash_strings(generalised.dictionary)
        ).view(np.int64)
        # For each word, the indices of its term and its generalisation in the two arrays above.
        self.term = terms.indices.to_numpy()[words.codes]
        self.general = generalised.indices.to_numpy()[self.term] + len(terms.dictionary)
        self.is_term = self.term != terms.dictionary.index("").as_py()


class _TokenizedText(_TermBatch):
    """One text's words with their character offsets. Words overlapping an entity are excluded from term replacement."""

    def __init__(self, text: str, entities: list[Span], policy: Policy):
        super().__init__(pa.array([text]), policy)
        self.starts, self.ends = (
            np.array([word.span() for word in re.finditer(WORD_PATTERN, text)])
            .reshape(-1, 2)
            .T.copy()
        )
        for entity in entities:
            first = np.searchsorted(self.ends, entity.start, "right")
            last = np.searchsorted(self.starts, entity.end)
            self.is_term[first:last] = False


def _distinct_term_hashes(texts: pa.Array, policy: Policy) -> pa.Array:
    """Return each text's distinct term and generalisation hashes in ascending order."""
    words = _TermBatch(texts, policy)
    hashes, ranks = np.unique(words.hashes, return_inverse=True)
    width = max(len(hashes), 1)
    packed_keys = np.sort(
        np.append(
            words.rows * width + ranks[words.term],
            words.rows * width + ranks[words.general],
        )
    )
    rows, hash_indices = np.divmod(packed_keys[run_start_mask(packed_keys)], width)
    return to_list_array(
        hashes[hash_indices], np.searchsorted(rows, np.arange(len(texts) + 1))
    )


def _extract_terms(
    policy: Policy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each row's distinct term and generalisation hashes."""
    for chunk in iter_text_chunks(batches):
        yield pa.record_batch(
            {
                "text_key": chunk["text_key"],
                "terms": _distinct_term_hashes(chunk["text"], policy),
            }
        )


def _extract_mentions(
    policy: Policy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the rows that contain an entity, with their distinct entities and term and generalisation hashes."""
    for chunk in iter_text_chunks(batches):
        texts = chunk["text"].to_pylist()
        names = [
            sorted(
                {text[span.start : span.end].lower() for span in policy.entities(text)}
            )
            for text in texts
        ]
        if any(names):
            mentions = chunk.append_column("entities", pa.array(names)).filter(
                list(map(bool, names))
            )
            yield mentions.append_column(
                "terms", _distinct_term_hashes(mentions["text"], policy)
            ).drop_columns("text")


def _sanitise_batches(
    policy: Policy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        texts = chunk["text"].to_pylist()
        spans = [policy.entities(text) for text in texts]
        for text, text_spans, revealing_hashes in zip(
            texts, spans, chunk["revealing"].to_pylist()
        ):
            if revealing_hashes:
                text_spans += _find_term_spans(
                    text, _TokenizedText(text, text_spans, policy), revealing_hashes
                )
        sanitised = pa.array(map(replace_spans, texts, spans), pa.string())
        columns = {
            "doc_id": chunk["doc_id"],
            "sanitised_text": sanitised,
            "spans": pa.array(spans, SPANS_TYPE),
        }
        yield pa.record_batch(columns)


def _find_term_spans(
    text: str, words: _TokenizedText, revealing_hashes: list[int]
) -> list[Span]:
    is_revealing = np.isin(words.hashes, revealing_hashes)
    spans = []
    for word_idx in np.flatnonzero(is_revealing[words.term] & words.is_term):
        start = int(words.starts[word_idx])
        end = int(words.ends[word_idx])
        general_idx = words.general[word_idx]
        word = text[start:end]
        replacement = (
            "" if is_revealing[general_idx] else words.spellings[general_idx].as_py()
        )
        bounds = end - len(word.lstrip(punctuation)), start + len(
            word.rstrip(punctuation)
        )
        spans.append(Span("term", *bounds, replacement))
    return spans
