"""Read-only queries over a folder of landing tables.

Each function takes ``(spark, base_dir)`` (plus keyword parameters) and returns a
lazy DataFrame; the caller decides whether to show, collect or write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from trendlake.functions import csv_line
from trendlake.operators import categories as C
from trendlake.operators import cleanse as CL
from trendlake.operators import enrich as E
from trendlake.operators import events as EV
from trendlake.operators import pages as P
from trendlake.operators import tag_sets as T
from trendlake.operators import videos as V
from trendlake.plans import inputs
from trendlake.schemas import RAW_VIDEO_COLUMNS
from trendlake.session import stored
from trendlake.sources import tables

# ---------------------------------------------------------------- raw chart rows


def region_from_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw file with the region of its region= folder and its row count."""
    return CL.file_regions(inputs.raw_rows(spark, base_dir))


def cast_video_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counter and category columns of every raw row as 64-bit integers."""
    return CL.cast_video_columns(inputs.raw_rows(spark, base_dir))


def parse_trending_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct chart date text with its ISO-or-legacy and legacy-only readings."""
    return CL.trending_date_readings(inputs.raw_rows(spark, base_dir))


def dedupe_raw_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw rows with their number of copies."""
    return CL.dedupe_raw_rows(inputs.raw_rows(spark, base_dir))


def channel_title_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel titles that differ only by case or white space."""
    return V.channel_title_variants(inputs.raw_rows(spark, base_dir))


def approx_heavy_channels(spark: SparkSession, base_dir: str, min_share: float = 0.01) -> DataFrame:
    """Channels holding at least one percent of all chart rows."""
    return V.heavy_channels(inputs.raw_rows(spark, base_dir), min_share)


# ---------------------------------------------------------------- cleansed chart rows


def coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days without chart data inside each region's charted period."""
    return V.coverage_gaps(inputs.cleansed(spark, base_dir))


def tag_frequency(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Most used tags per region, counted once per video."""
    return V.tag_frequency(inputs.cleansed(spark, base_dir), k)


def tag_pairs(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """Tag pairs used together by the most videos."""
    return V.tag_pairs(inputs.cleansed(spark, base_dir), k)


def tag_sets(spark: SparkSession, base_dir: str, min_share: float = 0.005, min_videos: int = 3) -> DataFrame:
    """Sets of three or more tags that trending videos often use together."""
    sets = stored(V.video_tag_sets(inputs.cleansed(spark, base_dir)), "video-tags")
    return T.tag_sets(sets, min_share, min_videos)


def title_terms(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Most frequent title words per region, counted once per video."""
    return V.title_term_frequency(inputs.cleansed(spark, base_dir), k)


def weekly_channel_leaderboard(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Weekly top channels per region by days on the chart."""
    return V.weekly_channel_leaderboard(inputs.cleansed(spark, base_dir), k)


def new_channels_per_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channels reaching a region's chart for the first time, per week."""
    return V.new_channels_per_week(inputs.cleansed(spark, base_dir))


def channel_region_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each channel's international reach."""
    return V.channel_region_reach(inputs.cleansed(spark, base_dir))


def publish_hour_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trending videos by UTC weekday and hour of publication."""
    return V.publish_hour_profile(inputs.cleansed(spark, base_dir))


def top_videos_by_views(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The most viewed videos of each region's chart each day."""
    return V.top_videos_by_views(inputs.cleansed(spark, base_dir), k)


def latest_video_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest counters of every video per region."""
    return V.latest_video_snapshot(inputs.cleansed(spark, base_dir))


def approx_distinct_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct videos and channels per region and month."""
    return V.approx_distinct_videos(inputs.cleansed(spark, base_dir))


def trending_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unbroken runs of chart days per region and video."""
    return V.trending_streaks(inputs.cleansed(spark, base_dir))


def days_to_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from publication to a video's first chart day per region."""
    return V.days_to_trend(inputs.cleansed(spark, base_dir))


def cross_region_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    """Videos trending in several regions and how fast they spread."""
    return V.cross_region_videos(inputs.cleansed(spark, base_dir))


def first_region_to_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often, and how far ahead, each region charts multi-region videos first."""
    return V.first_region_to_trend(V.cross_region_videos(inputs.cleansed(spark, base_dir)))


def region_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shared videos and Jaccard overlap of every pair of regions."""
    return V.region_overlap(inputs.cleansed(spark, base_dir))


def regional_lag_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many days later each region charts the videos it shares with another, as a median."""
    return V.regional_lag_matrix(inputs.cleansed(spark, base_dir))


def category_title_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category titles that changed between a region's consecutive category documents."""
    return C.category_title_drift(inputs.categories(spark, base_dir))


def view_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily view growth of each video per region."""
    return V.view_velocity(inputs.cleansed(spark, base_dir))


# ---------------------------------------------------------------- enriched chart rows


def enrich_videos(spark: SparkSession, base_dir: str, how: str = "inner") -> DataFrame:
    """Chart rows with the category of their own region."""
    return inputs.enriched(spark, base_dir, how)


def enrich_as_of(spark: SparkSession, base_dir: str, how: str = "inner") -> DataFrame:
    """Chart rows with the category title that was valid on their chart date."""
    history = C.category_history(inputs.categories(spark, base_dir))
    return E.enrich_as_of(inputs.cleansed(spark, base_dir), history, how)


def join_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The literal category join on category id alone (rows multiply)."""
    return E.join_categories(inputs.cleansed(spark, base_dir), inputs.categories(spark, base_dir))


def unmatched_category_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart rows with no category in their region, by region and category id."""
    cats = inputs.categories(spark, base_dir)
    unmatched = E.unmatched_rows(inputs.cleansed(spark, base_dir), cats)
    return V.unmatched_category_report(unmatched, cats)


def popular_categories(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Top k categories per region by views of latest snapshots."""
    return V.popular_categories(inputs.enriched(spark, base_dir), k)


def top_creators(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Top k channels per region by views of latest snapshots."""
    return V.top_creators(inputs.enriched(spark, base_dir), k)


def regional_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region and day: videos, rows, summed counters and change in views."""
    return V.regional_trends(inputs.enriched(spark, base_dir))


def engagement_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Like and comment rates per region and category."""
    return V.engagement_by_category(inputs.enriched(spark, base_dir))


def comments_disabled_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of videos with comments or ratings disabled per region and category."""
    return V.comments_disabled_share(inputs.enriched(spark, base_dir))


def views_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest views by region and category, by region and overall."""
    return V.views_rollup(inputs.enriched(spark, base_dir))


def approx_view_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of latest views per region and category."""
    return V.view_quantiles(inputs.enriched(spark, base_dir))


def category_share_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category's share of a region's chart rows per day."""
    return V.category_share_by_day(inputs.enriched(spark, base_dir))


def monthly_category_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-over-month change in category shares."""
    return V.monthly_category_trend(inputs.enriched(spark, base_dir))


def region_category_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Over- and under-represented categories per region."""
    return V.region_category_affinity(inputs.enriched(spark, base_dir))


def chart_longevity_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streak lengths per region and category."""
    left = E.enrich_videos(inputs.cleansed(spark, base_dir), inputs.categories(spark, base_dir), "left",
                           match_flag=True)
    return V.chart_longevity_by_category(left)


def category_pivot_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard table: region and day rows, one chart-row count column per category title.

    The column set comes from the category dimension, a table bounded by regions
    x category ids, so collecting its distinct titles is cheap.
    """
    cats = inputs.categories(spark, base_dir)
    dim = C.category_dimension(cats)
    titles = sorted(r[0] for r in dim.where(F.col("category_title").isNotNull())
                    .select("category_title").distinct().collect())
    enriched = E.enrich_videos(inputs.cleansed(spark, base_dir), cats)
    return V.category_pivot_by_day(enriched, titles)


# ---------------------------------------------------------------- landed chart pages


def unnest_video_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per chart item of every landed response."""
    return P.unnest_video_items(inputs.pages(spark, base_dir))


def chart_top_n(spark: SparkSession, base_dir: str, n: int = P.CHART_SIZE) -> DataFrame:
    """The first n entries of every landed response, by position."""
    return P.chart_top_n(inputs.pages(spark, base_dir), n)


def status_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three status flags of every chart item with a snippet."""
    return P.status_flags(inputs.pages(spark, base_dir))


def project_video_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid chart item as the sixteen raw text columns."""
    return P.project_video_fields(inputs.pages(spark, base_dir))


def filter_regions(spark: SparkSession, base_dir: str, codes: str = "CA,US") -> DataFrame:
    """Landed pages of the configured regions."""
    return P.filter_regions(inputs.pages(spark, base_dir), codes)


def format_csv_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ingested chart row as the raw CSV line the ingest writes."""
    rows = P.ingest_rows(inputs.pages(spark, base_dir))
    return rows.select("page_id", "position", "region", csv_line(*RAW_VIDEO_COLUMNS).alias("line"))


def page_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily quality counters of landed chart responses per region."""
    return P.page_quality_report(inputs.pages(spark, base_dir))


def late_arrival_report(spark: SparkSession, base_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    """Pages that landed long after they were fetched."""
    return P.late_arrivals(inputs.pages(spark, base_dir), threshold_seconds)


def counter_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations where a video's view counter went down."""
    return P.counter_regressions(inputs.pages(spark, base_dir))


def rank_movement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily chart rank of each video and its movement."""
    return P.rank_movement(inputs.pages(spark, base_dir))


def chart_position_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spread of each video's daily chart rank per region."""
    return P.chart_position_volatility(inputs.pages(spark, base_dir))


def chart_entries_and_exits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart churn per region and day."""
    return P.chart_entries_and_exits(inputs.pages(spark, base_dir))


# ---------------------------------------------------------------- notifications


def decode_object_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per storage notification record with the decoded object key."""
    return EV.decode_object_events(inputs.events(spark, base_dir))


def channel_category_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each channel's chart rows split by category, per region."""
    return V.channel_category_mix(inputs.enriched(spark, base_dir))


def rising_tags(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Tags gaining the most charted videos week over week, per region."""
    return V.rising_tags(inputs.cleansed(spark, base_dir), k)
