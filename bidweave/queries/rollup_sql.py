"""DuckDB SQL equivalents of the queries in :mod:`bidweave.queries.rollup`."""

from bidweave.queries.common_sql import COUNTERS, HOUR, KEY_SET, SUMS, TAG_LIST

_CAMPAIGN_HIERARCHY = [
    "partner_id",
    "client_id",
    "campaign_division_id",
    "sub_campaign_division_id",
    "exe_campaign_division_id",
]
_GROUP_KEYS = [
    _CAMPAIGN_HIERARCHY[0],
    "pday",
    "phour",
    "pyid",
    *_CAMPAIGN_HIERARCHY[1:],
    "sub_platform",
]
GROUP_KEYS_SQL = ", ".join(_GROUP_KEYS)
IS_LATE = "loaded_at >= strptime(pday, '%Y%m%d') + INTERVAL 3 DAY"


def _rollup(source: str, extra_columns: str = "") -> str:
    return f"""
SELECT partner_id, {SUMS}, pday, phour, pyid, {TAG_LIST} AS pytags, {", ".join(_CAMPAIGN_HIERARCHY[1:])}, sub_platform{extra_columns}
FROM {source} GROUP BY {GROUP_KEYS_SQL}
"""


def _partitioned_rollup_sql(source_query: str) -> str:
    return _rollup(
        f"(SELECT * REPLACE (nullif(partner_id, '') AS partner_id) FROM ({source_query}))"
    )


EFFECT_ROLLUP = _rollup("effect_base")

EFFECT_SUMS = f"SELECT pyid, pday, phour, {', '.join(_CAMPAIGN_HIERARCHY)}, sub_platform, {SUMS} FROM effect_base GROUP BY ALL"

EFFECT_ROLLUP_DAY = _partitioned_rollup_sql("FROM effect_base WHERE pday = '20240229'")

EFFECT_ROLLUP_BACKFILL = _partitioned_rollup_sql(
    "FROM effect_base WHERE pday >= '20240226' AND pday < '20240304'"
)

EFFECT_ROLLUP_RESTATED_DAYS = _partitioned_rollup_sql(
    "FROM effect_restated UNION ALL FROM effect_base WHERE pday NOT IN (SELECT pday FROM effect_restated)"
)


def _tag_difference_sql(left_alias: str, right_alias: str) -> str:
    left_tags, right_tags = (
        f"string_split(coalesce({alias}.pytags, ''), ',')"
        for alias in (left_alias, right_alias)
    )
    return f"coalesce(array_to_string(list_filter({left_tags}, lambda k: NOT list_contains({right_tags}, k)), ','), '')"


EFFECT_RESTATEMENT_CHANGES = f"""
WITH o AS ({_partitioned_rollup_sql("FROM effect_base WHERE pday IN (SELECT pday FROM effect_restated)")}),
n AS ({_partitioned_rollup_sql("FROM effect_restated")})
SELECT {", ".join(f"coalesce(o.{key}, n.{key}) AS {key}" for key in _GROUP_KEYS)},
       CASE WHEN o.pday IS NULL THEN 'added' WHEN n.pday IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       CAST(coalesce(n.total_cost, 0) - coalesce(o.total_cost, 0) AS DECIMAL(28, 2)) AS total_cost_delta,
       {", ".join(f"coalesce(n.{name}, 0) - coalesce(o.{name}, 0) AS {name}_delta" for name in COUNTERS)},
       {_tag_difference_sql("n", "o")} AS tags_added, {_tag_difference_sql("o", "n")} AS tags_removed
FROM o FULL JOIN n ON {" AND ".join(f"o.{key} IS NOT DISTINCT FROM n.{key}" for key in _GROUP_KEYS)}
WHERE change_type <> 'changed' OR o.pytags <> n.pytags OR total_cost_delta <> 0
      OR {" OR ".join(f"{name}_delta <> 0" for name in COUNTERS)}
"""

EFFECT_ROLLUP_MERGE_LATE = _rollup(
    "effect_base",
    f""", CASE WHEN bool_and({IS_LATE}) THEN 'inserted' WHEN bool_or({IS_LATE}) THEN 'updated'
               ELSE 'kept' END AS merge_action""",
)

EFFECT_ROLLUP_RUN_REQUESTS = f"""
WITH given AS (
    SELECT request_id,
           coalesce(start_day, strftime(submitted_at - INTERVAL 3 DAY, '%Y%m%d')) AS start_text,
           coalesce(end_day, strftime(submitted_at - INTERVAL 2 DAY, '%Y%m%d')) AS end_text,
           try_strptime(start_text, '%Y%m%d') AS starts, try_strptime(end_text, '%Y%m%d') AS ends
    FROM rollup_requests
),
runs AS (
    SELECT *, CASE WHEN strftime(starts, '%Y%m%d') = start_text AND strftime(ends, '%Y%m%d') = end_text
                        AND year(starts) > 0 AND starts <= ends
                   THEN if(starts = ends, 'empty', 'done') ELSE 'refused' END AS status
    FROM given
),
days AS (
    SELECT request_id, status, strftime(unnest(range(starts, ends, INTERVAL 1 DAY)), '%Y%m%d') AS pday
    FROM runs WHERE status = 'done'
),
yields AS (
    SELECT pday, count(*) AS n, CAST(sum(cost) AS DECIMAL(28, 2)) AS total_cost
    FROM (SELECT pday, sum(total_cost) AS cost FROM effect_base GROUP BY {GROUP_KEYS_SQL}) GROUP BY pday
)
SELECT request_id, status, pday, coalesce(n, 0) AS rollup_rows, total_cost FROM days LEFT JOIN yields USING (pday)
UNION ALL SELECT request_id, status, NULL, NULL, NULL FROM runs WHERE status <> 'done'
"""

EFFECT_DAILY_FROM_ROLLUP = f"""
SELECT pday, client_id, campaign_division_id, {SUMS}, {TAG_LIST} AS pytags, len({KEY_SET}) AS tag_count
FROM effect_base GROUP BY pday, client_id, campaign_division_id
"""

TAG_EFFECT_REPORT = f"""
WITH grouped AS (SELECT client_id, {SUMS}, {KEY_SET} AS tags FROM effect_base GROUP BY {GROUP_KEYS_SQL})
SELECT client_id, tag_key, count(*) AS rollup_rows, {SUMS}
FROM (SELECT *, unnest(tags) AS tag_key FROM grouped) GROUP BY client_id, tag_key
"""

EFFECT_HIERARCHY_TOTALS = " UNION ALL ".join(f"""
SELECT pday, {depth} AS depth, {", ".join([*_CAMPAIGN_HIERARCHY[:depth], *(f"NULL AS {name}" for name in _CAMPAIGN_HIERARCHY[depth:])])}, {SUMS},
       count(DISTINCT nullif(pyid, '')) AS users, len({KEY_SET}) AS tag_count
FROM effect_base GROUP BY {", ".join(["pday", *_CAMPAIGN_HIERARCHY[:depth]])}
""" for depth in range(len(_CAMPAIGN_HIERARCHY), -1, -1))

CAMPAIGN_DAILY_RATES = f"""
WITH sums AS (
    SELECT pday, campaign_division_id, sub_platform, CAST(coalesce(sum(total_cost), 0) AS DECIMAL(28, 2)) AS total_cost,
           {", ".join(f"CAST(coalesce(sum({name}), 0) AS BIGINT) AS {name}" for name in COUNTERS)}
    FROM effect_base GROUP BY ALL
)
SELECT *, bid / nullif(bid + unbid, 0) AS bid_rate, imp / nullif(bid, 0) AS win_rate,
       click / nullif(imp, 0) AS click_rate, reach / nullif(click, 0) AS reach_rate,
       1000 * CAST(total_cost AS DOUBLE) / nullif(imp, 0) AS cost_per_mille,
       CAST(total_cost AS DOUBLE) / nullif(click, 0) AS cost_per_click
FROM sums
"""

CAMPAIGN_FREQUENCY = """
WITH per_user AS (
    SELECT campaign_division_id, CAST(sum(imp) AS BIGINT) AS frequency, sum(click) AS click, sum(total_cost) AS cost
    FROM effect_base WHERE pyid <> '' GROUP BY campaign_division_id, pyid
)
SELECT campaign_division_id, frequency, count(*) AS users,
       CAST(sum(count(*)) OVER (PARTITION BY campaign_division_id ORDER BY frequency DESC) AS BIGINT) AS users_at_least,
       CAST(coalesce(sum(click), 0) AS BIGINT) AS click, CAST(coalesce(sum(cost), 0) AS DECIMAL(28, 2)) AS total_cost
FROM per_user WHERE frequency >= 1 GROUP BY campaign_division_id, frequency
"""

CAMPAIGN_SPEND_PACING = f"""
WITH spent AS (
    SELECT campaign_division_id, pday, {HOUR} AS hour, sum(total_cost) AS cost FROM effect_base GROUP BY ALL
),
active AS (SELECT DISTINCT campaign_division_id, pday FROM spent),
grid AS (
    SELECT *, {HOUR} AS hour
    FROM (SELECT *, printf('%02d', unnest(range(24))) AS phour FROM active)
)
SELECT g.campaign_division_id, g.pday, g.phour,
       CAST(coalesce(sum(cost) FILTER (s.hour = g.hour), 0) AS DECIMAL(28, 2)) AS hour_cost,
       CAST(coalesce(sum(cost) FILTER (s.pday = g.pday), 0) AS DECIMAL(28, 2)) AS day_cost_so_far,
       CAST(coalesce(sum(cost), 0) AS DECIMAL(28, 2)) AS trailing_24h_cost
FROM grid g LEFT JOIN spent s
  ON s.campaign_division_id IS NOT DISTINCT FROM g.campaign_division_id AND g.hour - s.hour BETWEEN 0 AND 23
GROUP BY ALL
"""
