"""Line-level cleaning: drop lines that violate a rule, then reject documents that lost too much text.

All logic uses per-row Column expressions, so cleaning requires no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    exists,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from bidweave.llm.documents import WORD_PATTERN, text_or_empty, words

SYMBOL_PATTERN = r"[#*$%&|<>]"
# Terminal punctuation at the end of a word, optionally followed by closing quotes or brackets.
SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]{0,2}(?:\s|$)|[。！？।؟]"""
REPEATED_PUNCTUATION_PATTERN = r"[!?]{2,}"
MENU_SEPARATOR_PATTERN = r" [|•·›>] "
# A line containing only one of these labels is treated as web page navigation.
NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases found in legal and technical notices.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "copyright (c)",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "spdx-license-identifier",
    "terms of service",
    "terms of use",
    "use of cookies",
    "uses cookies",
    "©",
)
RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class LineRules:
    """Thresholds for the line rules. Shares and rates are measured per character."""

    # A menu has at least two separators and an average item length of at most this many characters.
    menu_item_chars: int = 30
    # Longer lines are treated as prose, even if they contain a boilerplate phrase.
    notice_chars: int = 200
    max_symbol_share: float = 0.08
    max_shout_rate: float = 0.02
    # A document is rejected if failing and duplicate lines make up more than this fraction of its text.
    max_loss: float = 0.5

    def broken_rule(self, line: Column) -> Column:
        """Return the name of the first rule that a line violates, or null if it passes."""
        return _evaluate_once(
            length(line), lambda n_chars: self._broken_rule(line, n_chars)
        )

    def _broken_rule(self, line: Column, n_chars: Column) -> Column:
        def has_min_matches(pattern: str, min_count: Column) -> Column:
            return regexp_count(line, lit(pattern)) >= greatest(min_count, lit(2))

        is_short = n_chars <= self.notice_chars
        is_label = is_short & line.rlike(
            rf"(?i)^\W*(?:{'|'.join(NAVIGATION_LABELS)})\W*$"
        )
        is_menu = has_min_matches(
            MENU_SEPARATOR_PATTERN, n_chars / self.menu_item_chars - 1
        )
        phrases = lit(list(BOILERPLATE_PHRASES))
        is_boilerplate = is_short & _evaluate_once(
            lower(line),
            lambda lowered: exists(phrases, lambda phrase: lowered.contains(phrase)),
        )
        is_noisy = has_min_matches(
            SYMBOL_PATTERN, n_chars * self.max_symbol_share
        ) | has_min_matches(REPEATED_PUNCTUATION_PATTERN, n_chars * self.max_shout_rate)
        return (
            when(is_label | is_menu, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(~line.rlike(SENTENCE_END_PATTERN) | is_noisy, "punctuation")
        )


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add ``clean_text``, the number of lines removed by each rule, ``lost_share`` and ``kept``.

    Text is split on line feeds. Blank lines are dropped and not counted. Only the first occurrence of a line
    is checked, and its duplicates count as lost text. ``n_<rule>_lines`` counts distinct lines.

    A null, empty or blank text gets an empty ``clean_text`` and a ``lost_share`` of 1, and is not kept. All
    rows are returned regardless of id, and existing columns with the same names are replaced.
    """

    def summarize(lines: Column, checked_lines: Column) -> Column:
        valid_lines = F.filter(checked_lines, lambda line: line["rule"].isNull())[
            "line"
        ]
        return struct(
            array_join(valid_lines, "\n").alias("clean_text"),
            *(
                _count_occurrences(checked_lines["rule"], rule).alias(f"n_{rule}_lines")
                for rule in RULES
            ),
            (
                1
                - zeroifnull(try_divide(_count_chars(valid_lines), _count_chars(lines)))
            ).alias("lost_share"),
        )

    def apply_rules(lines: Column) -> Column:
        checked_lines = transform(
            array_distinct(lines),
            lambda line: struct(
                line.alias("line"), rules.broken_rule(line).alias("rule")
            ),
        )
        return _evaluate_once(checked_lines, lambda results: summarize(lines, results))

    cleaned = _with_struct_fields(
        docs, _evaluate_once(_non_blank_lines(text_or_empty()), apply_rules)
    )
    return cleaned.withColumn(
        "kept", (col("lost_share") <= rules.max_loss) & (col("clean_text") != "")
    )


def add_text_metrics(docs: DataFrame, ngram_size: int = 5) -> DataFrame:
    """Add the document-level quality metrics that complement the line rules. All are 0 for null text.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier one) and ``n_repeat_words`` (words covered by a repeated n-gram of
    ``ngram_size`` words). All rows are returned, and existing columns with the same names are replaced.
    """
    text = text_or_empty()

    def compute_metrics(tokens: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": _count_chars(tokens),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": _evaluate_once(
                _non_blank_lines(text),
                lambda lines: size(lines) - size(array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_words(tokens, ngram_size),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return _with_struct_fields(docs, _evaluate_once(words(text), compute_metrics))


def is_short_or_repetitive(min_words: int = 10, max_repeat_percent: int = 20) -> Column:
    """Return whether a document is too short or too repetitive, based on :func:`add_text_metrics` columns."""
    return (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )


def _count_repeated_words(tokens: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams.

    A hash check rules out repeats for most texts. For the rest, the n-grams are sorted to find duplicates.
    """
    n_ngrams = size(tokens) - ngram_size + 1
    starts = sequence(lit(0), n_ngrams - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(ngram_size)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return (get(sorted_ngrams, index - 1)["run"] == ngram["run"]) | (
                get(sorted_ngrams, index + 1)["run"] == ngram["run"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(sorted_starts: Column) -> Column:
        increments = transform(
            sorted_starts,
            lambda start, index: least(
                start - get(sorted_starts, index - 1), lit(ngram_size)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", *get_ngram(start)).alias("run"), start.alias("start")
        ),
    )
    no_repeats = (n_ngrams < 2) | (size(array_distinct(hashes)) == n_ngrams)
    return when(no_repeats, 0).otherwise(
        _evaluate_once(
            _evaluate_once(sort_array(ngrams), find_duplicate_starts),
            count_covered_words,
        )
    )


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_chars(strings: Column) -> Column:
    return length(array_join(strings, ""))


def _count_occurrences(items: Column, value: str) -> Column:
    return size(F.filter(items, lambda item: item == value))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Referencing it inside a lambda would recompute it per element."""
    return transform(array(value), func)[0]


def _with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns. Using a generator prevents downstream filters from re-evaluating the struct."""
    field_names = docs.select(struct_col).schema[0].dataType.names
    return docs.drop(*field_names).select("*", inline(array(struct_col)))
