"""Tests for tag key extraction, validation and union aggregation."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import size, split, transform

from bidweave.functions.tags import (
    classify_key,
    register_tag_functions,
    extract_tag_keys,
    tag_union,
    extract_token_key,
)
from bidweave.sources.literals import literal_rows
from tests.rows import clean_keys

UNION_CASES = [
    (["a=1,b", "a=2,c"], "a,b,c"),
    (["f=1.5", "c=x=y", "q=''"], "c,f,q"),
    (["d.e=1,g$,h#=1,i|j,k:1=2,m''"], ""),
    (["n'o", "'", "'"], "',n'o"),
    (["=v", "=", ",,", " ", "\t\x00\n", ""], ""),
    ([" a=2", "a=1", "A", "\xa0"], " a,A,a,\xa0"),
    (["\U0001f600", "～"], "～,\U0001f600"),
    ([None, "a=1"], "a"),
    ([None], ""),
]


def test_tag_union_is_consistent_across_dataframe_and_sql_apis(spark):
    rows = [
        (group_id, text)
        for group_id, (texts, _) in enumerate(UNION_CASES)
        for text in texts
    ]
    tags_df = literal_rows(spark, rows, "id int, pytags string").repartition(3)
    register_tag_functions(spark)
    sql_result_df = spark.sql(
        "SELECT id, tag_union(collect_set(tag_keys(pytags))) FROM {tagged} GROUP BY id",
        tagged=tags_df,
    )

    expected = dict(enumerate(union for _, union in UNION_CASES))
    assert dict(tags_df.groupBy("id").agg(tag_union("pytags")).collect()) == expected
    assert dict(sql_result_df.collect()) == expected


def test_extracts_all_keys_from_long_tag_string(spark):
    text = ",".join(f"key{i}=1" for i in range(50_000)) + "," + "x" * 500_000
    assert (
        literal_rows(spark, [(text,)], "pytags string")
        .select(size(extract_tag_keys("pytags")))
        .first()[0]
        == 50_001
    )


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.text(",,,=='' \t\n\x00.$#|:abAé\U0001f600", max_size=12),
        min_size=60,
        max_size=60,
    )
)
def test_key_extraction_and_classification_match_reference_implementation(spark, texts):
    keys = transform(split("pytags", ","), lambda token: extract_token_key(token))
    valid_keys_col = F.filter(keys, lambda key: classify_key(key) == "kept")
    tags_df = literal_rows(spark, [(text,) for text in texts], "pytags string")
    for text, extracted_keys, valid_keys in tags_df.select(
        "pytags", extract_tag_keys("pytags"), valid_keys_col
    ).collect():
        assert sorted(extracted_keys) == sorted(set(valid_keys)) == clean_keys(text)
