"""Column expressions for audience tags in the format ``key=value,key2=value2,key3``.

A *key* is the part of a token before its first ``=``, untrimmed and case-sensitive. It is *valid* unless it is
blank or contains an invalid marker. A *tag list* is a sorted, comma-separated string of distinct valid keys.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    collect_set,
    lit,
    regexp_extract_all,
    sort_array,
    split,
    substring_index,
    when,
)

# Substrings that make a key invalid, keyed by the label used in audit reports.
INVALID_KEY_MARKERS = {
    "dot": ".",
    "dollar": "$",
    "hash": "#",
    "pipe": "|",
    "colon": ":",
    "quotes": "''",
}

# Extracts valid keys in a single pass, without leaving Spark codegen or backtracking.
VALID_KEY_PATTERN = (
    r"(?:^|,)"  # Start of a token.
    r"(?![^,=]*'')"  # The key has no consecutive apostrophes.
    r"([\x00-\x20]*+[^,=.$#|:]++)"  # The key is not blank and has no other invalid marker.
    r"(?![^,=])"  # End of the key.
)


def extract_tag_keys(tags: Column | str) -> Column:
    """Extract the distinct valid keys of a tag string in order of appearance. Null yields an empty array."""
    return array_distinct(
        regexp_extract_all(coalesce(tags, lit("")), lit(VALID_KEY_PATTERN), 1)
    )


def to_tag_list(tags: Column | str) -> Column:
    """Normalize a raw tag string to a tag list."""
    return array_join(sort_array(extract_tag_keys(tags)), ",")


def tag_union(tags: Column | str) -> Column:
    """Aggregate a group's tag strings into one tag list, which is empty if there are no valid keys.

    Keys are extracted first, so tag values are never buffered or shuffled. The group's distinct key sets
    are held in memory; use :func:`bidweave.operators.rollup.aggregate_measures_and_tags` for unbounded groups.
    """
    keys = split_tag_list(array_join(collect_set(to_tag_list(tags)), ","))
    return array_join(sort_array(array_distinct(keys)), ",")


def tag_list_difference(left: Column | str, right: Column | str) -> Column:
    """Return a tag list of the keys that are in ``left`` but not in ``right``."""
    return array_join(array_except(split_tag_list(left), split_tag_list(right)), ",")


def split_tag_list(tag_list: Column | str) -> Column:
    """Split a tag list into an array of keys."""
    return array_remove(split(tag_list, ","), "")


def extract_token_key(token: Column | str) -> Column:
    """Extract a token's key without validating it."""
    return substring_index(token, "=", 1)


def classify_key(key: Column) -> Column:
    """Return ``kept`` for a valid key, otherwise ``blank`` or the label of the first matching invalid marker."""
    category = when(~key.rlike(r"[^\x00-\x20]"), "blank")
    for label, marker in INVALID_KEY_MARKERS.items():
        category = category.when(key.contains(marker), label)
    return category.otherwise("kept")


def register_tag_functions(spark: SparkSession) -> None:
    """Register ``tag_keys(text)`` and ``tag_union(key_sets)`` as temporary SQL functions.

    Spark does not allow aggregates inside a SQL function, so grouped queries must call
    ``tag_union(collect_set(tag_keys(pytags)))``. This can be used alongside any other aggregate.
    """
    pattern = VALID_KEY_PATTERN.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION tag_keys(tags STRING) RETURNS ARRAY<STRING>
            RETURN sort_array(array_distinct(regexp_extract_all(coalesce(tags, ''), '{pattern}', 1)))"""
    )
    spark.sql(
        """CREATE OR REPLACE TEMPORARY FUNCTION tag_union(key_sets ARRAY<ARRAY<STRING>>) RETURNS STRING
           RETURN array_join(sort_array(array_distinct(flatten(key_sets))), ',')"""
    )
