"""Tests that assert_equals_sql detects row, value and schema mismatches."""

import pytest

from tests.comparing import assert_equals_sql

SAMPLE_QUERY = (
    "SELECT unnest(['a', 'a', NULL]) AS name, unnest([0.5, 0.5, NULL])::DOUBLE AS rate"
)


@pytest.mark.parametrize(
    "rows",
    [
        "('a', 0.5D), (NULL, NULL) AS t(name, rate)",
        "('a', 0.5D), ('a', 0.5D), ('', NULL) AS t(name, rate)",
        "('a', 0.5D), ('a', 0.5001D), (NULL, NULL) AS t(name, rate)",
        "('a', 0.5D), ('a', 0.5D), (NULL, 0D) AS t(name, rate)",
        "('a', 0.5D), ('a', 0.5D), (NULL, double('nan')) AS t(name, rate)",
        "('a', 0.5F), ('a', 0.5F), (NULL, NULL) AS t(name, rate)",
        "('a', 0.5D), ('a', 0.5D), (NULL, NULL) AS t(title, rate)",
    ],
)
def test_assert_equals_sql_raises_on_mismatch(spark, sample_tables, rows):
    matching_df = spark.sql(
        "SELECT * FROM VALUES (NULL, NULL), ('a', 0.5D), ('a', 0.5D) AS t(name, rate)"
    )
    assert_equals_sql(matching_df, SAMPLE_QUERY, sample_tables / "sf0.001")
    with pytest.raises(AssertionError):
        assert_equals_sql(
            spark.sql(f"SELECT * FROM VALUES {rows}"),
            SAMPLE_QUERY,
            sample_tables / "sf0.001",
        )
