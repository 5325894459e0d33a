"""Tests for line-level text cleaning. The navigation, boilerplate and spam examples are synthetic."""

from bidweave.llm import queries, queries_sql
from bidweave.llm.line_rules import LineRules, clean_lines, add_text_metrics
from tests.comparing import assert_equals_sql, row_multiset, physical_plan, values
from tests.llm.corpus import (
    make_documents,
    random_text,
    uses_python,
    with_clashing_columns,
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
EXPECTED_DROP_REASONS = {
    "It rained.": None,
    'She said: "Stop!"': None,
    "It rained. Then the page was cut": None,
    "今天下雨。": None,
    "It costs $5 & is worth it, or so the people who sell it say.": None,
    random_text(1, 60) + " Read the privacy policy of any shop.": None,
    "no sentence ends here": "punctuation",
    "Buy### now*** today.": "punctuation",
    "BUY!! NOW!! TODAY!!": "punctuation",
    "Home | News | Sport | About us.": "navigation",
    "» Back to top.": "navigation",
    "All Rights Reserved.": "boilerplate",
    "Please enable JavaScript to go on.": "boilerplate",
}


def test_reports_first_violated_rule_per_line(spark):
    lines = make_documents(spark, enumerate(EXPECTED_DROP_REASONS))
    assert (
        dict(lines.select("text", LineRules().broken_rule(lines.text)).collect())
        == EXPECTED_DROP_REASONS
    )


def test_drops_failing_lines_and_rejects_documents_over_loss_threshold(spark):
    texts = [
        "It rained.\n\na | b | c\nIt snowed.\n©",
        "It rained.\nno end yet",
        "It rained.\nno end, yet",
    ]
    cleaned = clean_lines(make_documents(spark, enumerate([*texts, "Go.\nGo.\nGo."])))
    columns = (
        "clean_text",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "kept",
    )
    assert row_multiset(cleaned, "doc_id", *columns) == row_multiset(
        [
            (0, "It rained.\nIt snowed.", 1, 1, 0, True),
            (1, "It rained.", 0, 0, 1, True),
            (2, "It rained.", 0, 0, 1, False),
            (3, "Go.", 0, 0, 0, False),
        ]
    )


def test_text_metrics_match_hand_computed_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        " \n\t\n \n": (0, 0, 0, 0, 0),
        "a\xa0b\x0b\U0001f600 <#>": (3, 7, 3, 0, 0),
        "x\nx\n\nx\r\nx": (4, 4, 0, 2, 0),
        "a a a a a": (5, 5, 0, 0, 0),
        "a a a a a a": (6, 6, 0, 0, 6),
        "a b c d e x a b c d e y A b c d e": (17, 17, 0, 0, 10),
    }
    metrics = add_text_metrics(make_documents(spark, enumerate(expected)))
    assert row_multiset(metrics, "text", *MEASURES) == row_multiset(
        (text, *counts) for text, counts in expected.items()
    )


def test_handles_null_empty_long_and_duplicate_rows(spark):
    long_text = random_text(0, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "It rained."),
        (3, "It rained."),
        (3, "It rained."),
        (4, f"{long_text} {long_text}"),
    ]
    cleaned = clean_lines(
        add_text_metrics(with_clashing_columns(make_documents(spark, rows)))
    )
    assert row_multiset(
        cleaned, "doc_id", "n_words", "n_repeat_words", "lost_share", "kept"
    ) == row_multiset(
        [
            *((doc_id, 0, 0, 1, False) for doc_id in (1, 2)),
            *((doc_id, 2, 0, 0, True) for doc_id in (None, 3, 3)),
            (4, 200_000, 200_000, 0, True),
        ]
    )
    assert values(cleaned, "size") == ["mine"] * 6
    assert clean_lines(add_text_metrics(make_documents(spark, []))).collect() == []


def test_query_matches_reference_sql_without_shuffle_or_python_workers(
    spark, sample_tables
):
    data_dir = sample_tables / "sf0.01"
    result = queries.line_quality(spark, str(data_dir))
    assert "Exchange" not in physical_plan(result) and not uses_python(
        physical_plan(result)
    )
    assert_equals_sql(
        result.select("doc_id", *MEASURES, "base_failed"),
        queries_sql.TEXT_MEASURES,
        data_dir,
    )

    labelled = result.join(
        spark.read.parquet(str(data_dir / "labels.parquet")), "doc_id"
    )
    assert (
        labelled.filter("kept != (quality = 1 AND NOT base_failed)").count()
        <= 0.01 * labelled.count()
    )
