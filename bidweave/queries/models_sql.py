"""DuckDB SQL equivalents of the queries in :mod:`bidweave.queries.models` that have exact results."""

from bidweave.queries.common_sql import USER_CTES

FREQUENT_TAG_SETS = f"""
WITH RECURSIVE {USER_CTES},
population AS (SELECT count(DISTINCT pyid) AS n, greatest(10, n / 100) AS needed FROM user_keys),
common AS (FROM user_keys QUALIFY count(*) OVER (PARTITION BY tag_key) >= (SELECT needed FROM population)),
holders(pyid, tag_set, last_key, set_size) AS (
    SELECT pyid, tag_key, tag_key, 1 FROM common
    UNION ALL
    SELECT h.pyid, h.tag_set || ',' || c.tag_key, c.tag_key, h.set_size + 1
    FROM holders h JOIN common c ON c.pyid = h.pyid AND c.tag_key > h.last_key
    QUALIFY count(*) OVER (PARTITION BY h.tag_set, c.tag_key) >= (SELECT needed FROM population)
)
SELECT tag_set, set_size, count(*) AS users, count(*) / (SELECT n FROM population) AS support
FROM holders GROUP BY tag_set, set_size
"""

LOOKALIKE_AUDIENCE = f"""
WITH {USER_CTES},
weights AS (SELECT pyid, unnest(tags) AS tag_key, 1 / sqrt(len(tags)) AS weight FROM users WHERE len(tags) > 0),
clickers AS (
    SELECT *, count(*) OVER (PARTITION BY client_id) AS members
    FROM (SELECT DISTINCT client_id, pyid FROM effect_base WHERE click > 0 AND client_id IS NOT NULL)
    WHERE pyid IN (SELECT pyid FROM weights)
),
profiles AS (
    SELECT client_id, tag_key, sum(weight / members) AS share FROM clickers JOIN weights USING (pyid) GROUP BY ALL
),
scores AS (
    SELECT client_id, pyid, round(sum(share * weight), 9) AS similarity
    FROM profiles JOIN weights USING (tag_key) GROUP BY ALL
)
SELECT client_id, CAST(row_number() OVER (PARTITION BY client_id ORDER BY similarity DESC, pyid) AS INT) AS user_rank,
       pyid, similarity
FROM scores ANTI JOIN (FROM effect_base WHERE imp > 0 OR click > 0) USING (client_id, pyid)
QUALIFY user_rank <= 100
"""
