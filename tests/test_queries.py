"""Check each exact query against its reference SQL."""

import pytest

from bidweave.queries import (
    audiences,
    audiences_sql,
    logs,
    logs_sql,
    match,
    match_sql,
    models,
    models_sql,
    playback,
    playback_sql,
    rollup,
    rollup_sql,
    streams,
    streams_sql,
)
from tests.comparing import assert_equals_sql

SQL_BY_FUNCTION = {
    match.match_hour: match_sql.MATCH_HOUR,
    match.match_backfill: match_sql.MATCH_BACKFILL,
    match.match_rerun_late_files: match_sql.MATCH_RERUN_LATE_FILES,
    match.match_input_readiness: match_sql.MATCH_INPUT_READINESS,
    match.match_run_requests: match_sql.MATCH_RUN_REQUESTS,
    match.publish_hour: match_sql.PUBLISH_HOUR,
    match.publish_run_requests: match_sql.PUBLISH_RUN_REQUESTS,
    match.match_then_publish: match_sql.MATCH_THEN_PUBLISH,
    match.match_strict_then_publish: match_sql.MATCH_STRICT_THEN_PUBLISH,
    match.unmatched_retry: match_sql.UNMATCHED_RETRY,
    match.match_left_join: match_sql.MATCH_LEFT_JOIN,
    match.bid_prefilter: match_sql.BID_PREFILTER,
    match.match_latest_bid: match_sql.MATCH_LATEST_BID,
    match.match_rate_hourly: match_sql.MATCH_RATE_HOURLY,
    match.match_fanout_top_keys: match_sql.MATCH_FANOUT_TOP_KEYS,
    match.lookback_sweep: match_sql.LOOKBACK_SWEEP,
    match.unmatched_reasons: match_sql.UNMATCHED_REASONS,
    rollup.effect_rollup: rollup_sql.EFFECT_ROLLUP,
    rollup.effect_sums: rollup_sql.EFFECT_SUMS,
    rollup.effect_rollup_day: rollup_sql.EFFECT_ROLLUP_DAY,
    rollup.effect_rollup_backfill: rollup_sql.EFFECT_ROLLUP_BACKFILL,
    rollup.effect_rollup_restated_days: rollup_sql.EFFECT_ROLLUP_RESTATED_DAYS,
    rollup.effect_restatement_changes: rollup_sql.EFFECT_RESTATEMENT_CHANGES,
    rollup.effect_rollup_merge_late: rollup_sql.EFFECT_ROLLUP_MERGE_LATE,
    rollup.effect_rollup_sql_table: rollup_sql.EFFECT_ROLLUP,
    rollup.effect_rollup_run_requests: rollup_sql.EFFECT_ROLLUP_RUN_REQUESTS,
    rollup.effect_daily_from_rollup: rollup_sql.EFFECT_DAILY_FROM_ROLLUP,
    rollup.tag_effect_report: rollup_sql.TAG_EFFECT_REPORT,
    rollup.effect_hierarchy_totals: rollup_sql.EFFECT_HIERARCHY_TOTALS,
    rollup.campaign_daily_rates: rollup_sql.CAMPAIGN_DAILY_RATES,
    rollup.campaign_frequency: rollup_sql.CAMPAIGN_FREQUENCY,
    rollup.campaign_spend_pacing: rollup_sql.CAMPAIGN_SPEND_PACING,
    logs.conversion_log_parse: logs_sql.CONVERSION_LOG_PARSE,
    logs.bid_log_parse: logs_sql.BID_LOG_PARSE,
    logs.log_rejects: logs_sql.LOG_REJECTS,
    logs.bid_log_dedup_compact: logs_sql.BID_LOG_DEDUP_COMPACT,
    logs.log_line_accounting: logs_sql.LOG_LINE_ACCOUNTING,
    logs.log_layout_profile: logs_sql.LOG_LAYOUT_PROFILE,
    logs.log_effect_reconcile: logs_sql.LOG_EFFECT_RECONCILE,
    logs.effect_base_audit: logs_sql.EFFECT_BASE_AUDIT,
    logs.tag_drop_audit: logs_sql.TAG_DROP_AUDIT,
    playback.video_playback_funnel: playback_sql.VIDEO_PLAYBACK_FUNNEL,
    playback.video_bids_unconverted: playback_sql.VIDEO_BIDS_UNCONVERTED,
    playback.conversion_delay_percentiles: playback_sql.CONVERSION_DELAY_PERCENTILES,
    playback.campaign_cost_per_conversion: playback_sql.CAMPAIGN_COST_PER_CONVERSION,
    playback.converter_tag_lift: playback_sql.CONVERTER_TAG_LIFT,
    audiences.tag_union_per_user: audiences_sql.TAG_UNION_PER_USER,
    audiences.tag_dictionary: audiences_sql.TAG_DICTIONARY,
    audiences.user_tag_changes: audiences_sql.USER_TAG_CHANGES,
    audiences.user_tag_profile_upsert: audiences_sql.USER_TAG_PROFILES,
    audiences.client_top_tags: audiences_sql.CLIENT_TOP_TAGS,
    audiences.tag_pair_affinity: audiences_sql.TAG_PAIR_AFFINITY,
    audiences.client_audience_overlap: audiences_sql.CLIENT_AUDIENCE_OVERLAP,
    audiences.user_device_clusters: audiences_sql.USER_DEVICE_CLUSTERS,
    audiences.campaign_person_reach: audiences_sql.CAMPAIGN_PERSON_REACH,
    streams.stream_publish: streams_sql.ALL_MESSAGES,
    streams.stream_match: streams_sql.TIMELY_MATCH,
    streams.stream_effect_rollup: rollup_sql.EFFECT_ROLLUP,
    streams.stream_conversion_dedup: streams_sql.DEDUPLICATED_CONVERSIONS,
    streams.stream_playback_counts: streams_sql.PLAYBACK_COUNTS,
    streams.stream_viewing_sessions: streams_sql.VIEWING_SESSIONS,
    models.frequent_tag_sets: models_sql.FREQUENT_TAG_SETS,
    models.lookalike_audience: models_sql.LOOKALIKE_AUDIENCE,
}


@pytest.mark.parametrize("query", SQL_BY_FUNCTION)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_equals_sql(query(spark, data_dir), SQL_BY_FUNCTION[query], data_dir)
