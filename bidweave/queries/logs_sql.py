"""DuckDB reference queries for :mod:`bidweave.queries.logs`."""

from bidweave.queries.common_sql import LOG_CTES, field_at
from bidweave.queries.rollup_sql import IS_LATE, GROUP_KEYS_SQL

CONVERSION_LOG_PARSE = f"""
WITH {LOG_CTES}
SELECT pday, phour, uuid AS bid_uuid, event_id, event, platform, event_ms, pyid,
       {field_at("line", 2, 1)} AS device_id, {field_at("line", 5, 0)} AS site, {field_at("line", 5, 1)} AS page
FROM conversions
"""

BID_LOG_PARSE = f"""
WITH {LOG_CTES}
SELECT pday, phour, uuid, platform, bid_ms, pyid, site, {field_at("bid", 5, 2)} AS title, partner_id, campaign_division_id,
       adslot_type, string_split(string_split(bid, chr(1))[8], chr(2)) AS adslots, paid_price
FROM bids
"""

LOG_REJECTS = f"""
WITH {LOG_CTES}
SELECT 'conversion_log' AS log_name, pday, phour, file_name,
       if(contains(line, chr(1)), 'no_sub_13', 'no_field_1') AS reason, line
FROM conversion_lines WHERE uuid IS NULL
UNION ALL
SELECT 'impression_bid_log', pday, phour, file_name, if(contains(line, chr(3)), 'no_field_7', 'no_section_1'), line
FROM bid_lines WHERE short
"""

BID_LOG_DEDUP_COMPACT = """
SELECT min(pday || phour)[:8] AS pday, min(pday || phour)[9:] AS phour, line, count(*) AS copies
FROM impression_bid_log GROUP BY line
"""

LOG_LINE_ACCOUNTING = f"""
WITH {LOG_CTES},
clock AS (
    SELECT unnest(generate_series(min(hour), max(hour))) AS h
    FROM (SELECT hour FROM conversion_lines UNION ALL SELECT hour FROM bid_lines)
)
SELECT strftime(epoch_ms(h * 3600000), '%Y%m%d') AS pday, strftime(epoch_ms(h * 3600000), '%H') AS phour,
       (SELECT count(*) FROM conversion_lines WHERE hour = h) AS conversion_lines,
       (SELECT count(*) FROM conversion_lines WHERE hour = h AND uuid IS NULL) AS short_conversions,
       (SELECT count(*) FROM bid_lines WHERE hour = h) AS bid_lines,
       (SELECT count(*) FROM bid_lines WHERE hour = h AND short) AS short_bids,
       (SELECT count(*) FROM bids WHERE hour = h AND adslot_type IS NULL) AS untyped_bids,
       (SELECT count(*) FROM video_bids WHERE hour = h) AS video_bids,
       (SELECT count(*) FROM bids WHERE hour = h AND adslot_type <> 'video') AS other_bids,
       (SELECT count(*) FROM video_bids WHERE h - hour BETWEEN 0 AND 3) AS window_video_bids
FROM clock
"""

LOG_LAYOUT_PROFILE = """
WITH records AS (
    SELECT 'conversion_log' AS log_name, pday, string_split(line, chr(1)) AS fields FROM conversion_log
    UNION ALL
    SELECT 'impression_bid_log', pday, string_split(string_split(line, chr(3))[2], chr(1)) FROM impression_bid_log
),
split AS (
    SELECT log_name, pday, unnest(range(len(fields))) AS field_index, string_split(unnest(fields), chr(2)) AS subs
    FROM records
)
SELECT log_name, pday, CAST(field_index AS INT) AS field_index, CAST(len(subs) AS INT) AS sub_count,
       count(*) AS records, count(*) FILTER (list_max(subs) = '') AS empty_records
FROM split GROUP BY ALL
"""

LOG_EFFECT_RECONCILE = f"""
WITH {LOG_CTES},
logged AS (
    SELECT pday, phour, nullif(partner_id, '') AS partner_id, count(*) AS imp,
           CAST(coalesce(sum(paid_price), 0) AS DECIMAL(26, 0)) * 0.01 AS cost
    FROM bids GROUP BY ALL
),
counted AS (
    SELECT pday, phour, nullif(partner_id, '') AS partner_id, CAST(coalesce(sum(imp), 0) AS BIGINT) AS imp,
           coalesce(sum(total_cost), 0) AS cost
    FROM effect_base GROUP BY ALL
)
SELECT coalesce(l.pday, e.pday) AS pday, coalesce(l.phour, e.phour) AS phour,
       coalesce(l.partner_id, e.partner_id) AS partner_id,
       coalesce(l.imp, 0) AS log_imp, coalesce(e.imp, 0) AS effect_imp,
       CAST(coalesce(l.cost, 0) AS DECIMAL(28, 2)) AS log_cost,
       CAST(coalesce(e.cost, 0) AS DECIMAL(28, 2)) AS effect_cost,
       CASE WHEN e.pday IS NULL THEN 'log_only' WHEN l.pday IS NULL THEN 'effect_only'
            WHEN l.imp = e.imp AND l.cost = e.cost THEN 'equal' ELSE 'different' END AS status
FROM logged l FULL JOIN counted e
  ON l.pday = e.pday AND l.phour = e.phour AND l.partner_id IS NOT DISTINCT FROM e.partner_id
"""

EFFECT_BASE_AUDIT = f"""
SELECT pday, partner_id, count(*) AS source_rows, count(*) - count(DISTINCT e) AS repeated_rows,
       count(*) FILTER (len(list_filter([{GROUP_KEYS_SQL}], lambda k: k <> '')) < 9) AS missing_key_rows,
       count(*) FILTER (coalesce(total_cost, unbid, bid, imp, click, reach) IS NULL) AS no_measure_rows,
       count(*) FILTER (least(total_cost, unbid, bid, imp, click, reach) < 0) AS negative_rows,
       count(*) FILTER ({IS_LATE}) AS late_rows
FROM effect_base e GROUP BY pday, partner_id
"""

TAG_DROP_AUDIT = r"""
WITH numbered AS (SELECT row_number() OVER () AS id, pday, pytags FROM effect_base),
keys AS (SELECT id, pday, split_part(unnest(string_split(pytags, ',')), '=', 1) AS k FROM numbered)
SELECT pday,
       CASE WHEN NOT regexp_matches(k, '[^\x00-\x20]') THEN 'blank' WHEN contains(k, '.') THEN 'dot'
            WHEN contains(k, '$') THEN 'dollar' WHEN contains(k, '#') THEN 'hash' WHEN contains(k, '|') THEN 'pipe'
            WHEN contains(k, ':') THEN 'colon' WHEN contains(k, '''''') THEN 'quotes' ELSE 'kept' END AS verdict,
       count(*) AS tokens, count(DISTINCT k) AS distinct_keys, count(DISTINCT id) AS source_rows
FROM keys GROUP BY ALL
"""
