"""Shared SQL fragments for the DuckDB reference queries, written for clarity rather than performance."""


def field_at(record: str, field_index: int, subfield_index: int) -> str:
    """Return SQL that extracts a subfield by its zero-based position; DuckDB lists are one-based."""
    return f"string_split(string_split({record}, chr(1))[{field_index + 1}], chr(2))[{subfield_index + 1}]"


def number(expr: str, length: str) -> str:
    """Return SQL that parses a string of ``length`` digits (e.g. ``13`` or ``1,9``) as BIGINT, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{{length}}}') THEN TRY_CAST({expr} AS BIGINT) END"


def clean_keys(tags_expr: str = "pytags") -> str:
    """Return SQL that extracts the distinct valid keys from a tag string."""
    keys_expr = f"list_transform(string_split(coalesce({tags_expr}, ''), ','), lambda token: split_part(token, '=', 1))"
    is_valid_key = r"regexp_matches(k, '[^\x00-\x20]') AND NOT regexp_matches(k, '[.$#|:]') AND NOT contains(k, '''''')"
    return f"list_distinct(list_filter({keys_expr}, lambda k: {is_valid_key}))"


HOUR = "CAST(epoch(strptime(pday || phour, '%Y%m%d%H')) AS BIGINT) // 3600"
KEY_SET = f"list_sort(list_distinct(flatten(list({clean_keys()}))))"
TAG_LIST = f"coalesce(array_to_string({KEY_SET}, ','), '')"

COUNTERS = ("unbid", "bid", "imp", "click", "reach")
SUMS = "CAST(sum(total_cost) AS DECIMAL(28, 2)) AS total_cost, " + ", ".join(
    f"CAST(sum({name}) AS BIGINT) AS {name}" for name in COUNTERS
)

LOG_CTES = f"""
conversion_lines AS (
    SELECT *, {HOUR} AS hour, {field_at("line", 1, 13)} AS uuid, {field_at("line", 1, 0)} AS event_id,
           {field_at("line", 1, 2)} AS event, {field_at("line", 1, 3)} AS platform,
           {number(field_at("line", 1, 4), "13")} AS event_ms, {field_at("line", 2, 0)} AS pyid
    FROM conversion_log
),
bid_lines AS (
    SELECT *, {HOUR} AS hour, {field_at("bid", 7, 0)} IS NULL AS short, {field_at("bid", 1, 0)} AS uuid,
           {field_at("bid", 1, 3)} AS platform, {number(field_at("bid", 1, 4), "13")} AS bid_ms, {field_at("bid", 2, 0)} AS pyid,
           {field_at("bid", 5, 0)} AS site, {field_at("bid", 6, 0)} AS partner_id, {field_at("bid", 6, 2)} AS campaign_division_id,
           {field_at("bid", 7, 1)} AS adslot_type, {number(field_at("bid", 8, 1), "1,9")} AS paid_price
    FROM (SELECT *, string_split(line, chr(3))[2] AS bid FROM impression_bid_log)
),
conversions AS (SELECT * FROM conversion_lines WHERE uuid IS NOT NULL),
bids AS (SELECT * FROM bid_lines WHERE NOT short),
video_bids AS (SELECT * FROM bids WHERE adslot_type = 'video')"""

# Join condition between conversion ``c`` and video bid ``b``.
MATCH_CONDITION = "c.uuid = b.uuid AND c.hour - b.hour BETWEEN 0 AND 3"

USER_CTES = f"""
users AS (SELECT pyid, {KEY_SET} AS tags FROM effect_base WHERE pyid <> '' GROUP BY pyid),
user_keys AS (SELECT pyid, unnest(tags) AS tag_key FROM users)"""
