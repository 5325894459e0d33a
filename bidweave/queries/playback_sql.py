"""DuckDB SQL equivalents of the queries in :mod:`bidweave.queries.playback`."""

from bidweave.queries.common_sql import LOG_CTES, MATCH_CONDITION, USER_CTES

VIDEO_PLAYBACK_FUNNEL = f"""
WITH {LOG_CTES}
SELECT b.pday, b.campaign_division_id, count(DISTINCT c.uuid) AS playbacks,
       count(DISTINCT c.uuid) FILTER (event = 'start') AS started,
       count(DISTINCT c.uuid) FILTER (event = 'q1') AS first_quarter,
       count(DISTINCT c.uuid) FILTER (event = 'mid') AS midpoint,
       count(DISTINCT c.uuid) FILTER (event = 'q3') AS third_quarter,
       count(DISTINCT c.uuid) FILTER (event = 'complete') AS completed,
       count(DISTINCT c.uuid) FILTER (event = 'skip') AS skipped,
       completed / playbacks AS completion_rate
FROM conversions c JOIN video_bids b ON {MATCH_CONDITION} GROUP BY b.pday, b.campaign_division_id
"""

VIDEO_BIDS_UNCONVERTED = f"""
WITH {LOG_CTES},
marked AS (SELECT *, NOT EXISTS (FROM conversions c WHERE {MATCH_CONDITION}) AS unplayed FROM video_bids b)
SELECT pday, site, count(*) AS video_bids, count(*) FILTER (unplayed) AS unconverted_bids,
       CAST(coalesce(sum(paid_price), 0) AS BIGINT) AS paid_total,
       CAST(coalesce(sum(paid_price) FILTER (unplayed), 0) AS BIGINT) AS paid_unconverted
FROM marked GROUP BY pday, site
"""

CONVERSION_DELAY_PERCENTILES = f"""
WITH {LOG_CTES},
delays AS (
    SELECT b.platform, c.event_ms - b.bid_ms AS delay
    FROM conversions c JOIN video_bids b ON {MATCH_CONDITION} WHERE event = 'start' AND delay IS NOT NULL
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY platform ORDER BY delay) AS so_far, count(*) OVER (PARTITION BY platform) AS n
    FROM delays
)
SELECT platform, count(*) AS pairs, count(*) FILTER (delay < 0) AS negative_pairs,
       min(delay) FILTER (100 * so_far >= 50 * n) AS p50_ms, min(delay) FILTER (100 * so_far >= 90 * n) AS p90_ms,
       min(delay) FILTER (100 * so_far >= 99 * n) AS p99_ms
FROM ranked GROUP BY platform
"""

CAMPAIGN_COST_PER_CONVERSION = f"""
WITH {LOG_CTES},
views AS (
    SELECT b.pday, b.campaign_division_id, count(DISTINCT c.uuid) AS n
    FROM conversions c JOIN video_bids b ON {MATCH_CONDITION} WHERE event = 'complete' GROUP BY ALL
),
spent AS (SELECT pday, campaign_division_id, sum(total_cost) AS cost, sum(imp) AS shown FROM effect_base GROUP BY ALL)
SELECT pday, campaign_division_id, CAST(coalesce(cost, 0) AS DECIMAL(28, 2)) AS total_cost,
       CAST(coalesce(shown, 0) AS BIGINT) AS imp, coalesce(n, 0) AS completed_views,
       CAST(total_cost AS DOUBLE) / n AS cost_per_view
FROM views FULL JOIN spent USING (pday, campaign_division_id) WHERE campaign_division_id <> ''
"""

CONVERTER_TAG_LIFT = f"""
WITH {LOG_CTES}, {USER_CTES},
viewers AS (
    SELECT b.pyid, count(c.uuid) > 0 AS completer
    FROM video_bids b LEFT JOIN conversions c ON {MATCH_CONDITION} AND event = 'complete' WHERE b.pyid <> '' GROUP BY b.pyid
)
SELECT tag_key, count(*) AS viewers, count(*) FILTER (completer) AS completers,
       avg(CAST(completer AS INT)) / (SELECT nullif(avg(CAST(completer AS INT)), 0) FROM viewers) AS lift
FROM viewers JOIN user_keys USING (pyid) GROUP BY tag_key
"""
