"""Tests for detecting PII and the terms that disclose it. All names, addresses and numbers are synthetic."""

import hashlib
import re
from collections import defaultdict
from dataclasses import replace
from itertools import product
from math import log
from string import punctuation

from hypothesis import given, settings
from hypothesis import strategies as st

from bidweave.llm import queries
from bidweave.llm.identifiers import (
    IDENTIFIER_DETECTORS,
    find_identifiers,
    replace_spans,
)
from bidweave.llm.sanitise import Policy, sanitise
from tests.comparing import row_multiset
from tests.llm.corpus import (
    make_documents,
    read_texts,
    with_clashing_columns,
    split_words,
)

FRAGMENTS = [
    "a",
    "@",
    "b.c",
    ".",
    "_",
    "-",
    " ",
    "+",
    "(",
    "1",
    "0255.",
    "256",
    "1.2.3",
    "4111111111111111",
    "é",
    "٣",
]


def reference_regex_spans(text: str) -> list[tuple]:
    def reversed_digits(candidate: str) -> list[int]:
        return [int(digit) for digit in reversed(re.findall("[0-9]", candidate))]

    def is_card_number(candidate: str) -> bool:
        weighted = (
            digit * (1 + index % 2)
            for index, digit in enumerate(reversed_digits(candidate))
        )
        return (
            16 <= len(reversed_digits(candidate)) <= 19
            and sum(value - 9 * (value > 9) for value in weighted) % 10 == 0
        )

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_card_number),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 8 <= len(reversed_digits(candidate)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def reference_disclosure_spans(
    texts: dict[int, str], strictness: float
) -> dict[int, list[tuple]]:
    """Return spans of terms whose PMI with an identifier is at least its information content / ``strictness``."""
    term_docs = defaultdict(set)
    entity_docs = defaultdict(set)
    cooccurrence_docs = defaultdict(set)
    candidate_terms = {}
    for doc_id, text in texts.items():
        words = list(zip(split_words(text), re.finditer(r"[^\x20\x09-\x0D]+", text)))
        terms = [word.strip(punctuation) for word, _ in words]
        for term in terms:
            term_docs[term].add(doc_id)
        mentions = [
            (
                text[start:end].lower(),
                [
                    n
                    for n, (_, match) in enumerate(words)
                    if match.start() < end and match.end() > start
                ],
            )
            for _, start, end in reference_regex_spans(text)
        ]
        non_entity_indices = [
            n
            for n, term in enumerate(terms)
            if term and not any(n in indices for _, indices in mentions)
        ]
        candidate_terms[doc_id] = [
            (terms[n], words[n][1].start() + words[n][0].index(terms[n]))
            for n in non_entity_indices
        ]
        for (entity, _), term in product(mentions, terms):
            cooccurrence_docs[entity, term].add(doc_id)
            entity_docs[entity].add(doc_id)
    disclosing_terms = set()
    for (entity, term), doc_ids in cooccurrence_docs.items():
        entity_prob = len(entity_docs[entity]) / len(texts)
        if (
            log(len(doc_ids) / len(term_docs[term]) / entity_prob)
            >= -log(entity_prob) / strictness
        ):
            disclosing_terms.add(term)
    return {
        doc_id: [
            ("term", start, start + len(term))
            for term, start in words
            if term in disclosing_terms
        ]
        for doc_id, words in candidate_terms.items()
    }


def sanitise_texts(spark, texts: list[str], policy: Policy) -> list[str]:
    return [
        row.sanitised_text
        for row in sorted(
            sanitise(make_documents(spark, enumerate(texts)), policy).collect()
        )
    ]


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(text=st.lists(st.sampled_from(FRAGMENTS), min_size=10).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert [span[:3] for span in find_identifiers(text)] == reference_regex_spans(text)


def test_overlapping_identifiers_are_fully_redacted():
    text = "\U0001f600 a@10.0.0.1, +1 (555) 010-0100, 4111-1111-1111-1111."
    assert (
        replace_spans(text, find_identifiers(text))
        == "\U0001f600 [EMAIL], [PHONE], [CARD]."
    )


def test_term_occurring_only_with_an_entity_is_generalised_or_removed(spark):
    pii_texts = [
        f"Note {word}: ask the (Harbourmaster) at Qzxville, kim@mail.example"
        for word in ("one", "two", "six")
    ]
    duplicates = ["Only copies say Plugh, lee@mail.example"] * 5
    clean_texts = ["Note: ask the harpist at noon"]
    assert sanitise_texts(
        spark, [*pii_texts, *duplicates, *clean_texts], Policy(min_texts=3)
    ) == [
        *(
            f"Note {word}: ask the (har…) at , [EMAIL]"
            for word in ("one", "two", "six")
        ),
        *["Only copies say Plugh, [EMAIL]"] * 5,
        *clean_texts,
    ]


def test_rare_name_and_its_identifier_are_redacted_in_every_duplicate(spark):
    pii_text = "Faraway is the place of Quillfeather, kim@mail.example"
    assert sanitise_texts(
        spark, [pii_text, pii_text, "What is the place of a quirk?"], Policy()
    ) == [
        *[" is the place of qui…, [EMAIL]"] * 2,
        "What is the place of a quirk?",
    ]


def test_name_is_generalised_regardless_of_distance_from_identifier(spark):
    bodies = ["so " * num_words for num_words in (1, 21, 5000)]
    messages = [f"Dear Quillfeather, {body}kim@mail.example" for body in bodies]
    assert sanitise_texts(spark, [*messages, "Dear me, so quiet"], Policy()) == [
        *(f"Dear qui…, {body}[EMAIL]" for body in bodies),
        "Dear me, so quiet",
    ]


def test_word_inside_an_entity_counts_as_cooccurrence(spark):
    texts = [
        "ask Kim Quillfeather",
        "ask Kim Quillfeather, ask Quillfeather",
        "ask quietly",
    ]
    assert (
        sanitise_texts(spark, texts, Policy(protected=["kim quillfeather"]))[1]
        == "ask [PROTECTED], ask qui…"
    )


def test_document_with_thousands_of_names_and_emails_is_fully_sanitised(spark):
    contact_list = " ".join(f"Name{n} box{n}@mail.example" for n in range(5000))
    assert sanitise_texts(spark, [contact_list, "namely"], Policy()) == [
        " ".join(["nam… [EMAIL]"] * 5000),
        "namely",
    ]


def test_strictness_controls_disclosure_threshold(spark):
    """The entity's information content is log(16 / 4); the drug name discloses half of it, log(4 / 8 * 16 / 4)."""
    texts = [
        *(f"Zeta Fever zetamol case{n}" for n in range(4)),
        *(f"buy zetamol shop{n}" for n in range(4)),
    ]
    texts += ["buy aspirin"] * 8
    policy = Policy(
        protected=["zeta fever"],
        min_texts=3,
        broader={"zetamol": "medicine", "aspirin": "medicine"},
    )
    lenient, strict = (
        sanitise_texts(spark, texts, replace(policy, strictness=value))[::4]
        for value in (1.9, 2.1)
    )
    assert lenient == [
        "[PROTECTED] zetamol case0",
        "buy zetamol shop0",
        "buy aspirin",
        "buy aspirin",
    ]
    assert strict == [
        "[PROTECTED] medicine case0",
        "buy medicine shop0",
        "buy aspirin",
        "buy aspirin",
    ]


def test_handles_null_empty_long_and_duplicate_rows(spark):
    long_text = "a" * 500_000 + " " + "1" * 500_000 + " @ "
    rows = [
        (1, None),
        (2, ""),
        (None, "x@y.example"),
        (3, "10.0.0.1"),
        (3, "10.0.0.1"),
        (4, long_text + "x@y.example"),
    ]
    docs = with_clashing_columns(make_documents(spark, [*rows, (5, long_text)]))
    assert row_multiset(sanitise(docs), "doc_id", "sanitised_text") == row_multiset(
        [
            (1, ""),
            (2, ""),
            (None, "[EMAIL]"),
            (3, "[IP]"),
            (3, "[IP]"),
            (4, long_text + "[EMAIL]"),
            (5, long_text),
        ]
    )
    assert sanitise(make_documents(spark, [])).collect() == []


def test_isolated_mention_does_not_exempt_name_and_clean_documents_are_not_flagged(
    spark, tmp_path
):
    pii_texts = ["Quillfeather Marrowby kim@mail.example"] * 999
    isolated_mentions = ["Quillfeather", "Marrowby +1 555 010 0100"]
    docs = make_documents(
        spark, enumerate([*pii_texts, *isolated_mentions, *["quiet market"] * 1000])
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert [
        row.spans
        for row in sorted(queries.personal_data(spark, str(tmp_path)).collect())
    ] == [
        *["email:22:38,term:0:12,term:13:21"] * 999,
        "",
        "phone:9:24,term:0:8",
        *[""] * 1000,
    ]


def test_query_matches_brute_force_and_flags_only_documents_with_identifiers(
    spark, sample_tables
):
    def serialise_spans(spans: list[tuple]) -> str:
        return ",".join(":".join(map(str, span)) for span in spans)

    texts = read_texts(sample_tables / "sf0.01")
    term_spans = reference_disclosure_spans(texts, queries.PRIVACY_POLICY.strictness)
    rows = queries.personal_data(spark, str(sample_tables / "sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts) and any(
        term_spans.values()
    )
    for row in rows:
        pii_spans = reference_regex_spans(texts[row.doc_id])
        assert [row[f"n_{kind}"] for kind in IDENTIFIER_DETECTORS] == [
            sum(span[0] == kind for span in pii_spans) for kind in IDENTIFIER_DETECTORS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(serialise_spans(pii_spans).encode()).hexdigest()
        )
        assert row.spans == (
            serialise_spans(pii_spans + term_spans[row.doc_id]) if pii_spans else ""
        )
