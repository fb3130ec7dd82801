"""Scalar column expressions shared by batch jobs, streams and analytics."""

from trendlake.functions.parsing import (
    iso_weekday, month_start, parse_flag, parse_iso_date, parse_legacy_date, parse_long,
    parse_trending_date, parse_utc_instant, region_from_category_path, region_from_path,
    stamp_snapshot_date, utc_date, utc_hour, week_start,
)
from trendlake.functions.text import (
    csv_line, form_decode, join_tags, normalize_title, sanitize_text, tag_list, title_terms,
)

__all__ = [
    "csv_line", "form_decode", "iso_weekday", "join_tags", "month_start", "normalize_title",
    "parse_flag", "parse_iso_date", "parse_legacy_date", "parse_long", "parse_trending_date",
    "parse_utc_instant", "region_from_category_path", "region_from_path", "sanitize_text",
    "stamp_snapshot_date", "tag_list", "title_terms", "utc_date", "utc_hour", "week_start",
]
