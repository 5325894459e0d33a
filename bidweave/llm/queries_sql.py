"""DuckDB SQL equivalents of the corpus queries, where they can be expressed in SQL."""

_WORDS_EXPR = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_CASE_FOLDED_EXPR = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(folded) AS text_sha256
FROM (SELECT doc_id, {_CASE_FOLDED_EXPR} AS folded FROM documents)
WINDOW equal AS (PARTITION BY folded)
"""

# The columns of ``line_quality`` that do not depend on the line rules.
TEXT_MEASURES = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_EXPR.format("whole")} AS words,
           list_filter(string_split(whole, chr(10)), lambda line: len({_WORDS_EXPR.format("line")}) > 0) AS lines
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), runs AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM places
), repeated AS (
    SELECT doc_id, place FROM runs WHERE len(run) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered FROM repeated, range(5) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""
