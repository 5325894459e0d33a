"""DuckDB SQL equivalents of the queries in :mod:`bidweave.queries.streams`."""

from bidweave.queries.common_sql import LOG_CTES, MATCH_CONDITION

_LATE = "landed_at > strptime(pday || phour, '%Y%m%d%H') + INTERVAL 24 HOUR"

ALL_MESSAGES = "SELECT pday, phour, CAST(NULL AS VARCHAR) AS key, line AS value, 'vcvr' AS topic FROM conversion_log"

TIMELY_MATCH = f"""
WITH {LOG_CTES}
SELECT c.pday, c.phour, if(b.bid IS NULL, 'unmatched', 'matched') AS outcome, concat_ws(chr(3), c.line, b.bid) AS line
FROM (FROM conversions WHERE NOT {_LATE}) c LEFT JOIN (FROM video_bids WHERE NOT {_LATE}) b ON {MATCH_CONDITION}
UNION ALL SELECT pday, phour, 'late_conversion', line FROM conversions WHERE {_LATE}
UNION ALL SELECT pday, phour, 'late_bid', line FROM video_bids WHERE {_LATE}
"""

DEDUPLICATED_CONVERSIONS = f"""
WITH {LOG_CTES}
SELECT event_id, pday, phour, line FROM conversions WHERE event_id <> ''
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at, hour, line) = 1
"""

PLAYBACK_COUNTS = f"""
WITH {LOG_CTES}
SELECT event_ms // 600000 * 600000 AS window_start_ms, platform, count(*) AS events,
       count(*) FILTER (event = 'start') AS starts, count(*) FILTER (event = 'complete') AS completes,
       count(*) FILTER (event = 'skip') AS skips
FROM conversions WHERE event_ms IS NOT NULL GROUP BY ALL
"""

VIEWING_SESSIONS = f"""
WITH {LOG_CTES},
gaps AS (
    SELECT pyid, event, event_ms, event_ms - lag(event_ms) OVER (PARTITION BY pyid ORDER BY event_ms) AS gap
    FROM conversions WHERE pyid <> '' AND event_ms IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY pyid ORDER BY event_ms) AS n FROM gaps)
SELECT pyid, min(event_ms) AS start_ms, max(event_ms) AS end_ms, count(*) AS events,
       count(*) FILTER (event = 'complete') AS completes
FROM numbered GROUP BY pyid, n
"""
