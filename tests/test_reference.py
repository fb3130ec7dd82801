"""Every query with reference SQL matches it on the small and the odd test tables."""

import pytest

from support import compare, data_dir
from trendlake.plans import jobs, queries
from trendlake.plans import reference_sql as R

CASES = {
    "region_from_path": (queries.region_from_path, R.REGION_FROM_PATH_SQL),
    "cast_video_columns": (queries.cast_video_columns, R.CAST_VIDEO_COLUMNS_SQL),
    "parse_trending_date": (queries.parse_trending_date, R.PARSE_TRENDING_DATE_SQL),
    "dedupe_raw_rows": (queries.dedupe_raw_rows, R.DEDUPE_RAW_ROWS_SQL),
    "channel_title_variants": (queries.channel_title_variants, R.CHANNEL_TITLE_VARIANTS_SQL),
    "approx_heavy_channels": (queries.approx_heavy_channels, R.APPROX_HEAVY_CHANNELS_SQL),
    "coverage_gaps": (queries.coverage_gaps, R.COVERAGE_GAPS_SQL),
    "tag_frequency": (queries.tag_frequency, R.TAG_FREQUENCY_SQL),
    "tag_pairs": (queries.tag_pairs, R.TAG_PAIRS_SQL),
    "title_terms": (queries.title_terms, R.TITLE_TERMS_SQL),
    "weekly_channel_leaderboard": (queries.weekly_channel_leaderboard, R.WEEKLY_CHANNEL_LEADERBOARD_SQL),
    "new_channels_per_week": (queries.new_channels_per_week, R.NEW_CHANNELS_PER_WEEK_SQL),
    "channel_category_mix": (queries.channel_category_mix, R.CHANNEL_CATEGORY_MIX_SQL),
    "channel_region_reach": (queries.channel_region_reach, R.CHANNEL_REGION_REACH_SQL),
    "publish_hour_profile": (queries.publish_hour_profile, R.PUBLISH_HOUR_PROFILE_SQL),
    "top_videos_by_views": (queries.top_videos_by_views, R.TOP_VIDEOS_BY_VIEWS_SQL),
    "latest_video_snapshot": (queries.latest_video_snapshot, R.LATEST_VIDEO_SNAPSHOT_SQL),
    "trending_streaks": (queries.trending_streaks, R.TRENDING_STREAKS_SQL),
    "days_to_trend": (queries.days_to_trend, R.DAYS_TO_TREND_SQL),
    "cross_region_videos": (queries.cross_region_videos, R.CROSS_REGION_VIDEOS_SQL),
    "first_region_to_trend": (queries.first_region_to_trend, R.FIRST_REGION_TO_TREND_SQL),
    "region_overlap": (queries.region_overlap, R.REGION_OVERLAP_SQL),
    "regional_lag_matrix": (queries.regional_lag_matrix, R.REGIONAL_LAG_MATRIX_SQL),
    "category_title_drift": (queries.category_title_drift, R.CATEGORY_TITLE_DRIFT_SQL),
    "rebuild_categories_from_files": (jobs.rebuild_categories_from_files, R.REBUILT_CATEGORIES_SQL),
    "rising_tags": (queries.rising_tags, R.RISING_TAGS_SQL),
    "view_velocity": (queries.view_velocity, R.VIEW_VELOCITY_SQL),
    "enrich_videos": (queries.enrich_videos, R.ENRICH_VIDEOS_SQL),
    "join_categories": (queries.join_categories, R.JOIN_CATEGORIES_SQL),
    "unmatched_category_report": (queries.unmatched_category_report, R.UNMATCHED_CATEGORY_REPORT_SQL),
    "popular_categories": (queries.popular_categories, R.POPULAR_CATEGORIES_SQL),
    "top_creators": (queries.top_creators, R.TOP_CREATORS_SQL),
    "regional_trends": (queries.regional_trends, R.REGIONAL_TRENDS_SQL),
    "engagement_by_category": (queries.engagement_by_category, R.ENGAGEMENT_BY_CATEGORY_SQL),
    "comments_disabled_share": (queries.comments_disabled_share, R.COMMENTS_DISABLED_SHARE_SQL),
    "views_rollup": (queries.views_rollup, R.VIEWS_ROLLUP_SQL),
    "category_share_by_day": (queries.category_share_by_day, R.CATEGORY_SHARE_BY_DAY_SQL),
    "monthly_category_trend": (queries.monthly_category_trend, R.MONTHLY_CATEGORY_TREND_SQL),
    "region_category_affinity": (queries.region_category_affinity, R.REGION_CATEGORY_AFFINITY_SQL),
    "chart_longevity_by_category": (queries.chart_longevity_by_category, R.CHART_LONGEVITY_BY_CATEGORY_SQL),
    "unnest_video_items": (queries.unnest_video_items, R.UNNEST_VIDEO_ITEMS_SQL),
    "chart_top_n": (queries.chart_top_n, R.CHART_TOP_N_SQL),
    "status_flags": (queries.status_flags, R.STATUS_FLAGS_SQL),
    "project_video_fields": (queries.project_video_fields, R.PROJECT_VIDEO_FIELDS_SQL),
    "filter_regions": (queries.filter_regions, R.FILTER_REGIONS_SQL),
    "format_csv_line": (queries.format_csv_line, R.FORMAT_CSV_LINE_SQL),
    "page_quality_report": (queries.page_quality_report, R.PAGE_QUALITY_REPORT_SQL),
    "late_arrival_report": (queries.late_arrival_report, R.LATE_ARRIVAL_REPORT_SQL),
    "counter_regressions": (queries.counter_regressions, R.COUNTER_REGRESSIONS_SQL),
    "rank_movement": (queries.rank_movement, R.RANK_MOVEMENT_SQL),
    "chart_position_volatility": (queries.chart_position_volatility, R.CHART_POSITION_VOLATILITY_SQL),
    "chart_entries_and_exits": (queries.chart_entries_and_exits, R.CHART_ENTRIES_AND_EXITS_SQL),
    "decode_object_events": (queries.decode_object_events, R.DECODE_OBJECT_EVENTS_SQL),
    "cleanse_videos": (jobs.cleanse_videos, R.CLEANSE_VIDEOS_SQL),
    "raw_row_quarantine": (jobs.raw_row_quarantine, R.RAW_ROW_QUARANTINE_SQL),
    "backfill_region_day": (jobs.backfill_region_day, R.BACKFILL_REGION_DAY_SQL),
    "cleanse_categories": (jobs.cleanse_categories, R.CLEANSE_CATEGORIES_SQL),
    "load_category_table": (jobs.load_category_table, R.LOAD_CATEGORY_TABLE_SQL),
    "ingest_category_documents": (jobs.ingest_category_documents, R.INGEST_CATEGORY_DOCUMENTS_SQL),
    "category_history": (jobs.category_history, R.CATEGORY_HISTORY_SQL),
    "ingest_chart_pages": (jobs.ingest_chart_pages, R.INGEST_CHART_PAGES_SQL),
    "check_required_fields": (jobs.check_required_fields, R.CHECK_REQUIRED_FIELDS_SQL),
    "route_landing_events": (jobs.route_landing_events, R.ROUTE_LANDING_EVENTS_SQL),
    "publish_analytics": (jobs.publish_analytics, R.ENRICH_VIDEOS_SQL),
    "current_video_state_upsert": (jobs.current_video_state_upsert, R.CURRENT_VIDEO_STATE_SQL),
    "daily_refresh": (jobs.daily_refresh, R.DAILY_REFRESH_SQL),
}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, name, sf):
    fn, sql = CASES[name]
    base = data_dir(sf)
    ok, msg = compare(fn(spark, base), base, sql)
    assert ok, msg


@pytest.mark.parametrize("name", ["publish_hour_profile", "project_video_fields", "page_quality_report",
                                  "rank_movement", "days_to_trend"])
def test_results_do_not_depend_on_session_time_zone(spark, name):
    fn, sql = CASES[name]
    base = data_dir("sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = fn(spark, base)
        df = df.select(*[c for c, t in df.dtypes if t != "timestamp"])
        ok, msg = compare(df, base, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert ok, msg
