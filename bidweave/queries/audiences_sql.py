"""DuckDB reference queries for :mod:`bidweave.queries.audiences`."""

from bidweave.queries.common_sql import (
    KEY_SET,
    LOG_CTES,
    TAG_LIST,
    USER_CTES,
    field_at,
    clean_keys,
)

_ROW_KEYS_CTE = f"row_keys AS (SELECT pyid, pday, unnest({clean_keys()}) AS tag_key FROM effect_base)"
_KEY_SIZES_CTE = (
    "key_sizes AS (SELECT tag_key, count(*) AS n FROM user_keys GROUP BY tag_key)"
)
_AUDIENCE_CTES = """
reached AS (SELECT DISTINCT client_id, pyid FROM effect_base WHERE pyid <> '' AND client_id IS NOT NULL AND imp > 0),
audiences AS (SELECT *, count(*) OVER (PARTITION BY client_id) AS members FROM reached)"""

TAG_UNION_PER_USER = f"""
SELECT pyid, {TAG_LIST} AS pytags, len({KEY_SET}) AS tag_count, count(*) AS source_rows
FROM effect_base WHERE pyid <> '' GROUP BY pyid
"""

TAG_DICTIONARY = f"""
WITH {_ROW_KEYS_CTE}
SELECT tag_key, count(*) AS source_rows, count(DISTINCT nullif(pyid, '')) AS users,
       min(pday) AS first_day, max(pday) AS last_day
FROM row_keys GROUP BY tag_key
"""

USER_TAG_CHANGES = f"""
WITH days AS (SELECT pyid, pday, {KEY_SET} AS tags FROM effect_base WHERE pyid <> '' GROUP BY pyid, pday),
compared AS (
    SELECT *, lag(pday) OVER history AS previous_day, coalesce(lag(tags) OVER history, []) AS earlier
    FROM days WINDOW history AS (PARTITION BY pyid ORDER BY pday)
)
SELECT pyid, pday, previous_day,
       coalesce(array_to_string(list_filter(tags, lambda k: NOT list_contains(earlier, k)), ','), '') AS added,
       coalesce(array_to_string(list_filter(earlier, lambda k: NOT list_contains(tags, k)), ','), '') AS removed
FROM compared WHERE tags <> earlier
"""

USER_TAG_PROFILES = f"""
WITH {_ROW_KEYS_CTE}
SELECT pyid, tag_key, min(pday) AS first_day, max(pday) AS last_day, count(DISTINCT pday) AS active_days
FROM row_keys WHERE pyid <> '' GROUP BY pyid, tag_key
"""

CLIENT_TOP_TAGS = f"""
WITH {USER_CTES}, {_KEY_SIZES_CTE}, {_AUDIENCE_CTES},
counted AS (
    SELECT client_id, tag_key, members, n, count(*) AS holders
    FROM audiences JOIN user_keys USING (pyid) JOIN key_sizes USING (tag_key) GROUP BY ALL HAVING holders >= 5
)
SELECT client_id,
       CAST(row_number() OVER (PARTITION BY client_id ORDER BY holders / n DESC, holders DESC, tag_key) AS INT)
           AS tag_rank,
       tag_key, holders AS users, (holders / members) / (n / (SELECT count(*) FROM users)) AS lift
FROM counted QUALIFY tag_rank <= 10
"""

TAG_PAIR_AFFINITY = f"""
WITH {USER_CTES}, {_KEY_SIZES_CTE}, sized AS (FROM user_keys JOIN key_sizes USING (tag_key)),
pairs AS (
    SELECT a.tag_key AS tag_a, b.tag_key AS tag_b, a.n AS users_a, b.n AS users_b, count(*) AS users_both
    FROM sized a JOIN sized b ON a.pyid = b.pyid AND a.tag_key < b.tag_key GROUP BY ALL
)
SELECT *, users_both / (users_a + users_b - users_both) AS jaccard,
       users_both * (SELECT count(*) FROM users) / (users_a * users_b) AS lift
FROM pairs WHERE users_both >= 5
"""

CLIENT_AUDIENCE_OVERLAP = f"""
WITH {_AUDIENCE_CTES}
SELECT a.client_id AS client_a, b.client_id AS client_b, a.members AS users_a, b.members AS users_b,
       count(*) AS users_both, count(*) / (a.members + b.members - count(*)) AS jaccard
FROM audiences a JOIN audiences b ON a.pyid = b.pyid AND a.client_id < b.client_id GROUP BY 1, 2, 3, 4
"""

USER_DEVICE_CLUSTERS = f"""
WITH RECURSIVE {LOG_CTES},
uses AS (SELECT DISTINCT pyid, nullif({field_at("bid", 2, 1)}, '') AS device_id FROM bids WHERE pyid <> ''),
links AS (SELECT DISTINCT a.pyid AS a, b.pyid AS b FROM uses a JOIN uses b USING (device_id)),
labels(pyid, cluster_id) USING KEY (pyid) AS (
    SELECT DISTINCT pyid, pyid FROM uses
    UNION ALL
    SELECT l.b, min(changed.cluster_id)
    FROM labels changed JOIN links l ON changed.pyid = l.a JOIN recurring.labels known ON known.pyid = l.b
    WHERE changed.cluster_id < known.cluster_id GROUP BY l.b
),
clusters AS (
    SELECT cluster_id, count(DISTINCT pyid) AS cluster_users, count(DISTINCT device_id) AS cluster_devices
    FROM labels JOIN uses USING (pyid) GROUP BY cluster_id
)
FROM labels JOIN clusters USING (cluster_id)
"""

CAMPAIGN_PERSON_REACH = f"""
SELECT campaign_division_id, CAST(sum(imp) AS BIGINT) AS imp, count(DISTINCT pyid) AS users,
       count(DISTINCT coalesce(cluster_id, pyid)) AS persons, sum(imp) / persons AS person_frequency
FROM effect_base LEFT JOIN ({USER_DEVICE_CLUSTERS}) USING (pyid)
WHERE pyid <> '' AND imp > 0 GROUP BY campaign_division_id
"""
