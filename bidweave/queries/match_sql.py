"""DuckDB reference queries for :mod:`bidweave.queries.match`."""

from bidweave.queries.common_sql import LOG_CTES, MATCH_CONDITION

_OUTCOMES_CTE = f"""
outcomes AS (
    SELECT c.pday, c.phour, if(b.bid IS NULL, 'unmatched', 'matched') AS outcome,
           concat_ws(chr(3), c.line, b.bid) AS line
    FROM conversions c LEFT JOIN video_bids b ON {MATCH_CONDITION}
)"""
_MATCH_COUNTS_CTE = f"counted AS (SELECT c.*, (SELECT count(*) FROM video_bids b WHERE {MATCH_CONDITION}) AS n FROM conversions c)"

MATCH_HOUR = f"""
WITH {LOG_CTES}, {_OUTCOMES_CTE}
SELECT outcome, line FROM outcomes WHERE pday || phour = '2024030100'
UNION ALL SELECT 'short_conversion', line FROM conversion_lines WHERE uuid IS NULL AND pday || phour = '2024030100'
UNION ALL SELECT 'short_bid', line FROM bid_lines WHERE short AND pday || phour BETWEEN '2024022921' AND '2024030100'
"""

MATCH_BACKFILL = f"WITH {LOG_CTES}, {_OUTCOMES_CTE} SELECT * FROM outcomes"

MATCH_RERUN_LATE_FILES = f"""
WITH {LOG_CTES},
due AS (SELECT *, strptime(pday || phour, '%Y%m%d%H') + INTERVAL 2 HOUR AS deadline FROM conversion_lines),
seen AS (
    SELECT c.*, c.landed_at < c.deadline AS timely,
           (SELECT count(*) FROM video_bids b WHERE {MATCH_CONDITION}) AS n,
           (SELECT count(*) FROM video_bids b WHERE {MATCH_CONDITION} AND b.landed_at < c.deadline) AS first_n
    FROM due c
),
hours AS (
    SELECT pday, phour, hour, deadline, bool_or(NOT timely) AS missed,
           CAST(sum(if(timely, first_n, 0)) AS BIGINT) AS first_matched,
           count(uuid) FILTER (timely AND first_n = 0) AS first_unmatched,
           CAST(sum(n) AS BIGINT) AS final_matched, count(uuid) FILTER (n = 0) AS final_unmatched
    FROM seen GROUP BY ALL
)
SELECT pday, phour,
       missed OR EXISTS (FROM bid_lines b WHERE h.hour - b.hour BETWEEN 0 AND 3 AND b.landed_at >= h.deadline) AS rerun,
       first_matched, first_unmatched, final_matched, final_unmatched
FROM hours h
"""

MATCH_INPUT_READINESS = f"""
WITH {LOG_CTES},
hours AS (SELECT pday, phour, hour, max(landed_at) AS landed_at FROM conversion_lines GROUP BY ALL),
ready AS (
    SELECT h.pday, h.phour, max(greatest(h.landed_at, b.landed_at)) AS ready_at
    FROM hours h LEFT JOIN bid_lines b ON h.hour - b.hour BETWEEN 0 AND 3 GROUP BY ALL
)
SELECT pday, phour,
       CAST(date_diff('hour', strptime(pday || phour, '%Y%m%d%H'), ready_at) + 1 AS INT) AS needed_delay_hours
FROM ready
"""

MATCH_RUN_REQUESTS = f"""
WITH {LOG_CTES},
given AS (
    SELECT request_id, coalesce(begin_time, strftime(submitted_at - INTERVAL 2 HOUR, '%Y%m%d%H')) AS ptime,
           try_strptime(ptime, '%Y%m%d%H') AS began, coalesce(hours_back, '2') AS back
    FROM match_requests
),
runs AS (
    SELECT *, TRY_CAST(back AS INT) + 1 AS lookback FROM given
    WHERE strftime(began, '%Y%m%d%H') = ptime AND year(began) > 0 AND regexp_full_match(back, '[0-9]{{1,2}}')
),
yields AS (
    SELECT r.request_id, r.ptime, strftime(r.began - to_hours(r.lookback), '%Y%m%d%H') AS first_bid_hour,
           count(b.bid) AS matched_lines, count(c.line) - count(b.bid) AS unmatched_lines
    FROM runs r
    LEFT JOIN conversions c ON c.pday || c.phour = r.ptime
    LEFT JOIN video_bids b ON c.uuid = b.uuid AND c.hour - b.hour BETWEEN 0 AND r.lookback
    GROUP BY 1, 2, 3
)
SELECT request_id, if(ptime IS NULL, 'refused', 'done') AS status, ptime, first_bid_hour, matched_lines, unmatched_lines
FROM match_requests LEFT JOIN yields USING (request_id)
"""

PUBLISH_HOUR = """
SELECT CAST(NULL AS VARCHAR) AS key, line AS value, 'vcvr' AS topic
FROM conversion_log WHERE pday || phour = '2024030100'
"""

PUBLISH_RUN_REQUESTS = """
WITH given AS (
    SELECT request_id, coalesce(begin_time, strftime(submitted_at - INTERVAL 2 HOUR, '%Y%m%d%H')) AS typed,
           try_strptime(typed, '%Y%m%d%H') AS began,
           if(strftime(began, '%Y%m%d%H') = typed AND year(began) > 0, typed, NULL) AS ptime
    FROM match_requests
),
folders AS (SELECT pday || phour AS ptime, count(*) AS lines FROM conversion_log GROUP BY 1)
SELECT request_id,
       CASE WHEN ptime IS NULL THEN 'refused' WHEN lines IS NULL THEN 'missing_input' ELSE 'sent' END AS status,
       ptime, coalesce(lines, 0) AS messages
FROM given LEFT JOIN folders USING (ptime)
"""

MATCH_THEN_PUBLISH = f"""
WITH {LOG_CTES}, {_OUTCOMES_CTE}
SELECT CAST(NULL AS VARCHAR) AS key, line AS value, 'vcvr' AS topic
FROM outcomes WHERE outcome = 'matched' AND pday || phour = '2024030100'
"""

MATCH_STRICT_THEN_PUBLISH = f"""
WITH {LOG_CTES}, {_OUTCOMES_CTE},
hours AS (SELECT pday, phour, hour, count(*) - count(uuid) AS short_conversions FROM conversion_lines GROUP BY ALL),
checked AS (
    SELECT *, (SELECT count(*) FROM bid_lines b WHERE short AND h.hour - b.hour BETWEEN 0 AND 3) AS short_bids
    FROM hours h
),
runs AS (SELECT *, if(short_conversions + short_bids > 0, 'failed', 'published') AS status FROM checked)
SELECT pday, phour, status, short_conversions, short_bids,
       count(*) FILTER (status = 'published' AND outcome = 'matched') AS messages,
       count(*) FILTER (status = 'published' AND outcome = 'unmatched') AS unmatched_lines
FROM runs LEFT JOIN outcomes USING (pday, phour) GROUP BY ALL
"""

UNMATCHED_RETRY = f"""
WITH {LOG_CTES}, {_MATCH_COUNTS_CTE}
SELECT c.pday, c.phour, if(b.bid IS NULL, 'unmatched', 'recovered') AS outcome, concat_ws(chr(3), c.line, b.bid) AS line
FROM counted c LEFT JOIN video_bids b ON c.uuid = b.uuid AND c.hour - b.hour BETWEEN 4 AND 24
WHERE c.n = 0
"""

MATCH_LEFT_JOIN = f"""
WITH {LOG_CTES}
SELECT c.pday, c.phour, c.uuid AS bid_uuid, c.line, b.bid FROM conversions c LEFT JOIN video_bids b ON {MATCH_CONDITION}
"""

BID_PREFILTER = f"""
WITH {LOG_CTES}
SELECT c.ptime, b.pday || b.phour AS bid_hour, b.uuid, b.bid
FROM (SELECT DISTINCT pday || phour AS ptime, hour, uuid FROM conversions) c JOIN video_bids b ON {MATCH_CONDITION}
"""

MATCH_LATEST_BID = f"""
WITH {LOG_CTES}, numbered AS (SELECT *, row_number() OVER () AS id FROM conversions)
SELECT c.pday, c.phour, c.line, count(b.bid) OVER (PARTITION BY c.id) AS candidates,
       b.pday || b.phour AS bid_hour, b.bid
FROM numbered c LEFT JOIN video_bids b ON {MATCH_CONDITION}
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY b.hour DESC, b.bid_ms DESC NULLS LAST, b.bid DESC) = 1
"""

MATCH_RATE_HOURLY = f"""
WITH {LOG_CTES}, {_MATCH_COUNTS_CTE}
SELECT pday, phour, platform, count(*) AS conversions, count(*) FILTER (n > 0) AS matched_conversions,
       CAST(sum(n) AS BIGINT) AS matched_lines, matched_conversions / count(*) AS match_rate
FROM counted GROUP BY pday, phour, platform
"""

MATCH_FANOUT_TOP_KEYS = f"""
WITH {LOG_CTES}, {_MATCH_COUNTS_CTE},
per_key AS (
    SELECT pday, uuid AS bid_uuid, count(*) AS matched_conversions, CAST(sum(n) AS BIGINT) AS matched_lines,
           matched_lines - matched_conversions AS extra_lines
    FROM counted WHERE n > 0 GROUP BY pday, uuid
)
SELECT pday, CAST(row_number() OVER (PARTITION BY pday ORDER BY extra_lines DESC, bid_uuid) AS INT) AS key_rank,
       bid_uuid, matched_conversions, matched_lines, extra_lines
FROM per_key WHERE extra_lines > 0 QUALIFY key_rank <= 20
"""

LOOKBACK_SWEEP = f"""
WITH {LOG_CTES},
tried AS (SELECT pday, uuid, hour, CAST(unnest(range(25)) AS INT) AS lookback_hours FROM conversions),
counted AS (
    SELECT *, (SELECT count(*) FROM video_bids b
               WHERE c.uuid = b.uuid AND c.hour - b.hour BETWEEN 0 AND c.lookback_hours) AS n
    FROM tried c
)
SELECT pday, lookback_hours, count(*) AS conversions, count(*) FILTER (n > 0) AS matched_conversions,
       CAST(sum(n) AS BIGINT) AS matched_lines, matched_conversions / count(*) AS match_rate
FROM counted GROUP BY pday, lookback_hours
"""

UNMATCHED_REASONS = f"""
WITH {LOG_CTES}, {_MATCH_COUNTS_CTE},
missed AS (SELECT pday, phour, hour, uuid, count(*) AS lines FROM counted WHERE n = 0 GROUP BY ALL),
nearest AS (
    SELECT c.pday, c.phour, c.uuid, c.lines, count(b.uuid) AS any_bids,
           min(c.hour - b.hour) FILTER (b.adslot_type = 'video' AND b.hour < c.hour) AS behind,
           max(c.hour - b.hour) FILTER (b.adslot_type = 'video' AND b.hour > c.hour) AS ahead
    FROM missed c LEFT JOIN bids b ON c.uuid = b.uuid GROUP BY ALL
)
SELECT pday, phour, uuid AS bid_uuid, lines AS conversions,
       CASE WHEN behind IS NOT NULL THEN 'bid_too_old' WHEN ahead IS NOT NULL THEN 'bid_later'
            WHEN any_bids > 0 THEN 'not_video' ELSE 'no_bid' END AS reason,
       coalesce(behind, ahead) AS lag_hours
FROM nearest
"""
