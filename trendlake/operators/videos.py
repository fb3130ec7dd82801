"""Analytics over cleansed and enriched chart rows.

View, like and comment counters are running totals per video, so measures never
add a video's counters across days: they use each (region, video_id)'s latest
row. "Latest" is the greatest trending_date, then file_modified_at, then views,
NULLs lowest. It is found with ``max`` over a struct (a partial aggregation that
collapses a hot video on the map side) rather than a window that would send all
of a video's rows to one task.

Every top-k ranks an already aggregated table, and Spark inserts a per-partition
group limit before the final sort, so no task sees a whole region.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from trendlake.functions import (
    iso_weekday, month_start, normalize_title, tag_list, title_terms, utc_date, utc_hour, week_start,
)
from trendlake.operators.broadcast import checked_broadcast

LATEST_ORDER = ["trending_date", "file_modified_at", "views"]


def latest_key(*extra: str) -> Column:
    """Struct whose maximum is the latest row; ``extra`` fields ride along."""
    return F.struct(*LATEST_ORDER, *[c for c in extra if c not in LATEST_ORDER])


def latest_rows(rows: DataFrame, fields: list[str], keys: tuple[str, ...] = ("region", "video_id")) -> DataFrame:
    """The latest row of every (region, video_id): the ordering columns plus ``fields``."""
    extra = [f for f in fields if f not in LATEST_ORDER and f not in keys]
    agg = rows.groupBy(*keys).agg(F.max(latest_key(*extra)).alias("_l"))
    return agg.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in LATEST_ORDER + extra])


def top_k(df: DataFrame, partition: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each partition by ``order``."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def charted(cleansed: DataFrame, *extra_non_null: str) -> DataFrame:
    """Rows with a region, a video id and a chart date (and the extra columns non-null)."""
    cond = F.col("region").isNotNull() & F.col("video_id").isNotNull() & F.col("trending_date").isNotNull()
    for c in extra_non_null:
        cond = cond & F.col(c).isNotNull()
    return cleansed.where(cond)


def sum0(c) -> Column:
    """The sum of the values, 0 without any and NULL where it passes 64 bits.

    A few corrupt counters can do that; they must not stop the query.
    """
    return F.when(F.count(c) == 0, 0).otherwise(F.try_sum(c)).try_cast("bigint")


# ---------------------------------------------------------------- latest snapshots

def latest_video_snapshot(cleansed: DataFrame) -> DataFrame:
    """Latest counters of every video in every region, with days seen and row count."""
    rows = cleansed.where(F.col("region").isNotNull() & F.col("video_id").isNotNull())
    fields = ["likes", "comment_count", "title", "channelTitle", "categoryid"]
    agg = rows.groupBy("region", "video_id").agg(
        F.max(latest_key(*fields)).alias("_l"),
        F.count_distinct("trending_date").alias("days_seen"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select("region", "video_id", *[F.col(f"_l.{c}").alias(c) for c in
                      ["trending_date", "file_modified_at", "views", *fields]], "days_seen", "rows")


def measure_partials(enriched: DataFrame, dim: str, extra: dict[str, Column] | None = None) -> DataFrame:
    """Per (region, video_id, dim): row count and that group's latest row.

    This is the mergeable part of the latest-snapshot measures: two partial tables
    combine by adding counts and taking the greater latest row, which is how the
    streaming form keeps it current.
    """
    extra = extra or {}
    return enriched.groupBy("region", "video_id", dim).agg(
        F.count(F.lit(1)).alias("_rows"), F.max(latest_key()).alias("_latest"),
        *[c.alias(n) for n, c in extra.items()])


def measures_from_partials(per: DataFrame, dim: str, extra: list[str] = ()) -> DataFrame:
    """Per (region, dim): appearances, distinct videos and views of latest rows.

    The group holding each video's overall latest row is marked first (ties: the
    smaller ``dim``); the window runs over the aggregated partials only.
    """
    pick = Window.partitionBy("region", "video_id").orderBy(F.col("_latest").desc(), F.col(dim).asc())
    per = per.withColumn("_is_latest", F.row_number().over(pick) == 1)
    return per.groupBy("region", dim).agg(
        sum0("_rows").alias("appearances"),
        F.count("video_id").alias("videos"),
        sum0(F.when(F.col("_is_latest"), F.col("_latest.views"))).alias("total_views"),
        *[F.any_value(n).alias(n) for n in extra],
    )


def rank_categories(measures: DataFrame, k: int) -> DataFrame:
    ranked = top_k(measures, ["region"], [F.col("total_views").desc(), F.col("categoryid").asc()], k)
    return ranked.select("region", F.col("rank").cast("int"), "categoryid", "title", "appearances",
                         "videos", "total_views")


def category_partials(enriched: DataFrame) -> DataFrame:
    return measure_partials(enriched, "categoryid", {"title": F.any_value("category_title")})


def popular_categories(enriched: DataFrame, k: int = 3) -> DataFrame:
    """Top k categories per region by views of latest rows, with appearances and videos."""
    return rank_categories(measures_from_partials(category_partials(enriched), "categoryid", ["title"]), k)


def top_creators(enriched: DataFrame, k: int = 3) -> DataFrame:
    """Top k channels (exact title text) per region by views of latest rows."""
    per = measure_partials(enriched.where(F.col("channelTitle").isNotNull()), "channelTitle")
    m = measures_from_partials(per, "channelTitle")
    ranked = top_k(m, ["region"], [F.col("total_views").desc(), F.col("channelTitle").asc()], k)
    return ranked.select("region", F.col("rank").cast("int"), "channelTitle", "appearances", "videos",
                         "total_views")


def engagement_by_category(enriched: DataFrame) -> DataFrame:
    """Like and comment rates per region and category over latest rows with views."""
    latest = latest_rows(enriched, ["categoryid", "likes", "comment_count"]).where(F.col("views") > 0)
    agg = latest.groupBy("region", "categoryid").agg(
        F.count(F.lit(1)).alias("videos"), sum0("views").alias("views"),
        sum0("likes").alias("likes"), sum0("comment_count").alias("comments"))
    return agg.select("*", (F.col("likes") / F.col("views")).alias("like_rate"),
                      (F.col("comments") / F.col("views")).alias("comment_rate"))


def comments_disabled_share(enriched: DataFrame) -> DataFrame:
    """Share of latest rows with comments or ratings disabled, per region and category."""
    latest = latest_rows(enriched, ["categoryid", "comments_disabled", "ratings_disabled"])
    agg = latest.groupBy("region", "categoryid").agg(
        F.count(F.lit(1)).alias("videos"),
        F.count_if(F.col("comments_disabled")).alias("comments_off"),
        F.count_if(F.col("ratings_disabled")).alias("ratings_off"))
    return agg.select("*", (F.col("comments_off") / F.col("videos")).alias("comments_off_share"),
                      (F.col("ratings_off") / F.col("videos")).alias("ratings_off_share"))


def views_rollup(enriched: DataFrame) -> DataFrame:
    """Latest-row views rolled up by (region, category), by region and overall."""
    latest = latest_rows(enriched, ["categoryid"])
    agg = latest.rollup("region", "categoryid").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("videos"), sum0("views").alias("total_views"))
    level = F.when(F.col("_g") == 0, "category").when(F.col("_g") == 1, "region").otherwise("all")
    return agg.select(level.alias("level"), "region", "categoryid", "videos", "total_views")


def view_quantiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of latest views per region and category.

    ``percentile_approx`` keeps a bounded sketch per group; its rank error is at
    most n / ``accuracy``.
    """
    latest = latest_rows(enriched, ["categoryid"]).where(F.col("views").isNotNull())
    q = F.percentile_approx("views", [0.5, 0.9], accuracy)
    agg = latest.groupBy("region", "categoryid").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("region", "categoryid", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


# ---------------------------------------------------------------- shares over time

def trend_partials(enriched: DataFrame) -> DataFrame:
    """Per (region, trending_date, video_id): rows and counter sums, the mergeable part of trends."""
    return enriched.where(F.col("trending_date").isNotNull()).groupBy("region", "trending_date", "video_id").agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(F.col(counter).cast("decimal(38,0)")).alias(name) for name, counter in
                                           (("views", "views"), ("likes", "likes"), ("comments", "comment_count"))])


def trends_from_partials(per: DataFrame) -> DataFrame:
    daily = per.groupBy("region", "trending_date").agg(
        F.count("video_id").alias("videos"), sum0("rows").alias("rows"),
        sum0("views").alias("total_views"), sum0("likes").alias("total_likes"),
        sum0("comments").alias("total_comments"))
    return with_views_change(daily)


def regional_trends(enriched: DataFrame) -> DataFrame:
    """Per region and day: videos, rows, counter sums and change in views since the previous day."""
    return trends_from_partials(trend_partials(enriched))


def with_views_change(daily: DataFrame) -> DataFrame:
    """Add ``views_change`` against the region's previous date; input is one row per region-day."""
    order = Window.partitionBy("region").orderBy("trending_date")
    return daily.withColumn("views_change", F.try_subtract("total_views", F.lag("total_views").over(order)))


def category_share_by_day(enriched: DataFrame) -> DataFrame:
    """Each category's share of a region's chart rows per day."""
    rows = enriched.where(F.col("trending_date").isNotNull()).groupBy(
        "region", "trending_date", "categoryid").agg(
        F.any_value("category_title").alias("title"), F.count(F.lit(1)).alias("rows"))
    day = Window.partitionBy("region", "trending_date")
    return rows.withColumn("share", F.col("rows") / F.sum("rows").over(day))


def monthly_category_trend(enriched: DataFrame) -> DataFrame:
    """Month-over-month change of each category's share of a region's chart rows.

    One scan: everything after the first aggregation works on the (region, month,
    category) table. The previous month's share comes from the category's
    previous row when that row is the previous calendar month; whether the region
    had any rows that month comes from a range frame over the region's months.
    """
    monthly = enriched.where(F.col("trending_date").isNotNull()).groupBy(
        "region", month_start("trending_date").alias("month"), "categoryid").agg(
        F.count(F.lit(1)).alias("rows"))
    monthly = monthly.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("region", "month")))
    monthly = monthly.withColumn("_m", F.year("month") * 12 + F.month("month"))
    by_category = Window.partitionBy("region", "categoryid").orderBy("_m")
    earlier = Window.partitionBy("region").orderBy("_m").rangeBetween(Window.unboundedPreceding, -1)
    region_active = F.max("_m").over(earlier) == F.col("_m") - 1
    own_prev = F.when(F.lag("_m").over(by_category) == F.col("_m") - 1, F.lag("share").over(by_category))
    prev_share = F.when(region_active, F.coalesce(own_prev, F.lit(0.0)))
    out = monthly.select("region", "month", "categoryid", "rows", "share", prev_share.alias("prev_share"))
    return out.withColumn("change", F.col("share") - F.col("prev_share"))


def region_category_affinity(enriched: DataFrame) -> DataFrame:
    """Each category's share of a region against its share across all regions.

    One scan; the shares are windows over the (region, category) count table,
    which is bounded by regions x category ids, so even the grand-total window
    over the whole table stays small.
    """
    counts = enriched.groupBy("region", "categoryid").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    out = counts.select(
        "region", "categoryid",
        (F.col("rows") / F.sum("rows").over(Window.partitionBy("region"))).alias("region_share"),
        (F.sum("rows").over(Window.partitionBy("categoryid")) / total).alias("global_share"))
    return out.withColumn("lift", F.col("region_share") / F.col("global_share"))


def pivot_column_names(titles: list[str]) -> list[str]:
    """Column names for pivot values, unique even where titles differ only by case."""
    names, seen = [], set()
    for t in titles:
        name, n = t, 2
        while name.lower() in seen:
            name, n = f"{t} ({n})", n + 1
        seen.add(name.lower())
        names.append(name)
    return names


def category_pivot_by_day(enriched: DataFrame, titles: list[str]) -> DataFrame:
    """One row per region and day, one column of chart rows per category title.

    ``titles`` are the pivot values (from the bounded category dimension), so no
    extra pass discovers them. Each column is a conditional count inside one
    aggregation, which keeps titles that differ only by case apart.
    """
    rows = enriched.where(F.col("trending_date").isNotNull())
    counts = [F.count_if(F.col("category_title") == F.lit(t)).alias(name)
              for t, name in zip(titles, pivot_column_names(titles))]
    return rows.groupBy("region", "trending_date").agg(*counts)


# ---------------------------------------------------------------- tags, terms and channels

def tag_frequency(cleansed: DataFrame, k: int = 20) -> DataFrame:
    """Most used tags per region, each video counted once."""
    tags = charted(cleansed).select("region", "video_id", F.explode(tag_list("tags")).alias("tag"))
    per = tags.distinct().groupBy("region", "tag").agg(F.count(F.lit(1)).alias("videos"))
    ranked = top_k(per, ["region"], [F.col("videos").desc(), F.col("tag").asc()], k)
    return ranked.select("region", F.col("rank").cast("int"), "tag", "videos")


def video_tag_sets(cleansed: DataFrame) -> DataFrame:
    """Each video's distinct tags, sorted, over all its rows in all regions."""
    tags = cleansed.where(F.col("video_id").isNotNull()).select(
        "video_id", F.explode(tag_list("tags")).alias("tag")).distinct()
    return tags.groupBy("video_id").agg(F.array_sort(F.collect_list("tag")).alias("tags"))


_PAIRS_OF_SORTED_TAGS = (
    "flatten(transform(sequence(1, size(tags) - 1), "
    "i -> transform(slice(tags, i + 1, size(tags) - i), b -> named_struct('a', tags[i - 1], 'b', b))))")


def _pair_counts(sets: DataFrame) -> DataFrame:
    pairs = sets.where(F.size("tags") >= 2).select(F.explode(F.expr(_PAIRS_OF_SORTED_TAGS)).alias("p"))
    return pairs.groupBy(F.col("p.a").alias("tag_a"), F.col("p.b").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("videos"))


def _restrict(sets: DataFrame, tags: DataFrame) -> DataFrame:
    """Tag sets keeping only the tags listed in ``tags`` (one column ``tag``)."""
    kept = sets.select("video_id", F.explode("tags").alias("tag")).join(tags, "tag", "left_semi")
    return kept.groupBy("video_id").agg(F.array_sort(F.collect_list("tag")).alias("tags"))


def tag_pairs(cleansed: DataFrame, k: int = 100, prune: bool = True) -> DataFrame:
    """The k tag pairs used together by the most videos, each pair once per video.

    With ``prune``, rare tags are dropped before pairs are formed, exactly: the
    pair counts among the most used tags give a lower bound L on the k-th best
    count, a pair's count never exceeds the count of either tag, so only tags used
    by at least L videos can be in the answer (ties at L included).
    """
    sets = video_tag_sets(cleansed)
    if prune:
        support = sets.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
        leaders = support.orderBy(F.col("n").desc(), "tag").limit(max(32, math.ceil(math.sqrt(2 * k)) + 16))
        best = _pair_counts(_restrict(sets, leaders.select("tag"))).orderBy(F.col("videos").desc()).limit(k)
        kth = best.select(F.count(F.lit(1)).alias("c"), F.min("videos").alias("m")).first()
        bound = kth["m"] if kth["c"] == k else 1
        if bound > 1:
            sets = _restrict(sets, support.where(F.col("n") >= bound).select("tag"))
    counts = _pair_counts(sets)
    limited = counts.orderBy(F.col("videos").desc(), "tag_a", "tag_b").limit(k)
    w = Window.orderBy(F.col("videos").desc(), "tag_a", "tag_b")
    return limited.select(F.row_number().over(w).cast("int").alias("rank"), "tag_a", "tag_b", "videos")


def title_term_frequency(cleansed: DataFrame, k: int = 20) -> DataFrame:
    """Most frequent title words per region, each video counted once."""
    present = F.col("region").isNotNull() & F.col("video_id").isNotNull() & F.col("title").isNotNull()
    rows = cleansed.where(present).select("region", "video_id", F.explode(title_terms("title")).alias("term"))
    per = rows.distinct().groupBy("region", "term").agg(F.count(F.lit(1)).alias("videos"))
    ranked = top_k(per, ["region"], [F.col("videos").desc(), F.col("term").asc()], k)
    return ranked.select("region", F.col("rank").cast("int"), "term", "videos")


def weekly_channel_leaderboard(cleansed: DataFrame, k: int = 10) -> DataFrame:
    """Top channels per region and week by distinct (video, day) chart appearances."""
    days = charted(cleansed, "channelTitle").select(
        "region", week_start("trending_date").alias("week_start"), "channelTitle", "video_id",
        "trending_date").distinct()
    per = days.groupBy("region", "week_start", "channelTitle").agg(
        F.count(F.lit(1)).alias("chart_days"), F.count_distinct("video_id").alias("videos"))
    ranked = top_k(per, ["region", "week_start"], [F.col("chart_days").desc(), F.col("channelTitle").asc()], k)
    return ranked.select("region", "week_start", F.col("rank").cast("int"), "channelTitle", "chart_days", "videos")


def new_channels_per_week(cleansed: DataFrame) -> DataFrame:
    """Per region and week: active channels and those charting there for the first time."""
    weeks = charted(cleansed, "channelTitle").select(
        "region", "channelTitle", week_start("trending_date").alias("week_start")).distinct()
    debut = Window.partitionBy("region", "channelTitle")
    flagged = weeks.withColumn("_debut", F.col("week_start") == F.min("week_start").over(debut))
    agg = flagged.groupBy("region", "week_start").agg(
        F.count(F.lit(1)).alias("active"), F.count_if("_debut").alias("debuts"))
    return agg.withColumn("debut_share", F.col("debuts") / F.col("active"))


def channel_region_reach(cleansed: DataFrame) -> DataFrame:
    """Per channel: regions, videos, chart days, first chart date and home region.

    One scan, then successively smaller tables: per (channel, region, video) the
    chart days; a window over one row per region marks each video once per
    channel; per (channel, region) the totals; a window over the channel's regions
    picks the home region.
    """
    rows = charted(cleansed, "channelTitle")
    per_video = rows.groupBy("channelTitle", "region", "video_id").agg(
        F.count_distinct("trending_date").alias("_days"), F.min("trending_date").alias("_first"))
    once = Window.partitionBy("channelTitle", "video_id").orderBy("region")
    per_video = per_video.withColumn("_new_video", (F.row_number().over(once) == 1).cast("int"))
    per_region = per_video.groupBy("channelTitle", "region").agg(
        sum0("_days").alias("chart_days"), F.min("_first").alias("first_seen"), sum0("_new_video").alias("_videos"))
    home = Window.partitionBy("channelTitle").orderBy(F.col("chart_days").desc(), F.col("region").asc())
    per_region = per_region.withColumn("_home", F.row_number().over(home) == 1)
    return per_region.groupBy("channelTitle").agg(
        F.count(F.lit(1)).alias("regions"), sum0("_videos").alias("videos"), sum0("chart_days").alias("chart_days"),
        F.min("first_seen").alias("first_seen"), F.max(F.when(F.col("_home"), F.col("region"))).alias("home_region"))


def publish_hour_profile(cleansed: DataFrame) -> DataFrame:
    """Videos per region by UTC weekday and hour of their earliest publish time."""
    rows = cleansed.where(F.col("region").isNotNull() & F.col("video_id").isNotNull())
    first = rows.groupBy("region", "video_id").agg(F.min("publish_time").alias("t")).where(F.col("t").isNotNull())
    return first.groupBy(
        "region", iso_weekday(utc_date("t")).alias("weekday"), utc_hour("t").alias("hour")).agg(
        F.count(F.lit(1)).alias("videos"))


def top_videos_by_views(cleansed: DataFrame, k: int = 10) -> DataFrame:
    """The k most viewed videos of each region's chart each day."""
    per = charted(cleansed).groupBy("region", "trending_date", "video_id").agg(
        F.max(F.struct("file_modified_at", "views", "title", "channelTitle")).alias("_r"))
    per = per.select("region", "trending_date", "video_id", "_r.views", "_r.title", "_r.channelTitle")
    ranked = top_k(per, ["region", "trending_date"], [F.col("views").desc_nulls_last(), F.col("video_id").asc()], k)
    return ranked.select("region", "trending_date", F.col("rank").cast("int"), "video_id", "views", "title",
                         "channelTitle")


def channel_title_variants(raw: DataFrame) -> DataFrame:
    """Normalised channel titles with two or more raw spellings."""
    rows = raw.where(F.col("channelTitle").isNotNull() & (F.col("channelTitle") != ""))
    per_title = rows.groupBy("channelTitle").agg(F.count(F.lit(1)).alias("rows"))
    per_norm = per_title.groupBy(normalize_title("channelTitle").alias("norm")).agg(
        F.array_sort(F.collect_list("channelTitle")).alias("variants"), sum0("rows").alias("rows"))
    return per_norm.where(F.size("variants") >= 2)


def heavy_channels(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Channels holding at least ``min_share`` of all rows with a channel title.

    Counts are exact (a partial aggregation per channel), which also satisfies any
    approximate-count tolerance; the total is a scalar subquery.
    """
    rows = raw.where(F.col("channelTitle").isNotNull())
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("channelTitle").agg(F.count(F.lit(1)).cast("double").alias("rows_est"))
    shares = counts.select("channelTitle", "rows_est", (F.col("rows_est") / total).alias("share_est"))
    return shares.where(F.col("share_est") >= min_share)


def daily_distinct_sketches(cleansed: DataFrame, lg_k: int = 16) -> DataFrame:
    """Per region and day, HyperLogLog sketches of the videos and channels charted.

    Sketches merge, so a daily table of them can be kept and unioned into any
    longer period without going back to the rows.
    """
    rows = cleansed.where(F.col("region").isNotNull() & F.col("trending_date").isNotNull())
    return rows.groupBy("region", "trending_date").agg(
        F.hll_sketch_agg("video_id", lg_k).alias("videos_sketch"),
        F.hll_sketch_agg("channelTitle", lg_k).alias("channels_sketch"))


def approx_distinct_videos(cleansed: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct videos and channels per region and month, from unioned daily sketches.

    With ``lg_k`` 16 the relative standard error is about 0.4%.
    """
    daily = daily_distinct_sketches(cleansed, lg_k)
    monthly = daily.groupBy("region", month_start("trending_date").alias("month")).agg(
        F.hll_union_agg("videos_sketch").alias("v"), F.hll_union_agg("channels_sketch").alias("c"))
    return monthly.select("region", "month", F.hll_sketch_estimate("v").cast("double").alias("videos_est"),
                          F.hll_sketch_estimate("c").cast("double").alias("channels_est"))


# ---------------------------------------------------------------- presence on the chart

def presence(cleansed: DataFrame) -> DataFrame:
    """Distinct (region, video_id, trending_date) on which a video was charted."""
    return charted(cleansed).select("region", "video_id", "trending_date").distinct()


def trending_streaks(cleansed: DataFrame) -> DataFrame:
    """Maximal runs of consecutive chart days per (region, video_id).

    Gaps and islands: date minus row number is constant within a run. The window
    is per (region, video_id) over distinct dates, so it is bounded by the days
    of the period.
    """
    days = presence(cleansed)
    order = Window.partitionBy("region", "video_id").orderBy("trending_date")
    islands = days.withColumn("_island", F.date_sub("trending_date", F.row_number().over(order).cast("int")))
    streaks = islands.groupBy("region", "video_id", "_island").agg(
        F.min("trending_date").alias("streak_start"), F.max("trending_date").alias("streak_end"),
        F.count(F.lit(1)).cast("int").alias("days"))
    longest = Window.partitionBy("region", "video_id")
    return streaks.select("region", "video_id", "streak_start", "streak_end", "days",
                          (F.col("days") == F.max("days").over(longest)).alias("longest"))


def chart_longevity_by_category(left_enriched: DataFrame) -> DataFrame:
    """Streak statistics per region and the category of each video's latest enriched row.

    ``left_enriched`` holds every cleansed row with ``category_matched``. One scan:
    per (region, video_id, day) the day's latest matched row; a window over the
    pair's days picks the latest matched row overall (its category) and numbers
    the days for the streaks; pairs that never matched a category are left out.
    """
    rows = left_enriched.where(F.col("region").isNotNull() & F.col("video_id").isNotNull())
    per_day = rows.groupBy("region", "video_id", "trending_date").agg(
        F.max(F.when(F.col("category_matched"), F.struct("file_modified_at", "views", "categoryid"))).alias("_m"))
    pair = Window.partitionBy("region", "video_id")
    latest = F.max(F.when(F.col("_m").isNotNull(), F.struct("trending_date", "_m"))).over(pair)
    per_day = per_day.withColumn("_cat", latest.getField("_m").getField("categoryid"))
    charted_days = per_day.where(F.col("trending_date").isNotNull() & F.col("_cat").isNotNull())
    order = Window.partitionBy("region", "video_id").orderBy("trending_date")
    islands = charted_days.withColumn(
        "_island", F.date_sub("trending_date", F.row_number().over(order).cast("int")))
    streaks = islands.groupBy("region", "video_id", "_cat", "_island").agg(F.count(F.lit(1)).alias("days"))
    return streaks.groupBy("region", F.col("_cat").alias("categoryid")).agg(
        F.count_distinct("video_id").alias("videos"), F.count(F.lit(1)).alias("streaks"),
        F.avg("days").alias("avg_days"), F.max("days").cast("int").alias("max_days"))


def coverage_gaps(cleansed: DataFrame) -> DataFrame:
    """Days without chart rows between a region's first and last charted day.

    Each gap between consecutive charted days is expanded into its missing dates;
    the window runs over one row per (region, day).
    """
    days = cleansed.where(F.col("region").isNotNull() & F.col("trending_date").isNotNull()) \
        .select("region", "trending_date").distinct()
    order = Window.partitionBy("region").orderBy("trending_date")
    nxt = days.withColumn("_next", F.lead("trending_date").over(order))
    gaps = nxt.where(F.datediff("_next", "trending_date") > 1)
    return gaps.select(
        "region",
        F.explode(F.sequence(F.date_add("trending_date", 1), F.date_sub("_next", 1))).alias("missing_date"),
        (F.datediff("_next", "trending_date") - 1).cast("int").alias("gap_days"))


def days_to_trend(cleansed: DataFrame) -> DataFrame:
    """Days from a video's earliest publish time (any region) to its first chart day per region.

    One scan: per (region, video_id) the first chart day and earliest publish time,
    then the video's earliest publish time over its regions with a window that
    holds one row per region.
    """
    per = cleansed.where(F.col("video_id").isNotNull()).groupBy("region", "video_id").agg(
        F.min("trending_date").alias("first_seen"), F.min("publish_time").alias("_t"))
    per = per.withColumn("_t", F.min("_t").over(Window.partitionBy("video_id")))
    out = per.where(F.col("region").isNotNull() & F.col("first_seen").isNotNull())
    return out.select("region", "video_id", "first_seen", utc_date("_t").alias("published"),
                      F.datediff("first_seen", utc_date("_t")).cast("int").alias("days_to_trend"))


def cross_region_videos(cleansed: DataFrame) -> DataFrame:
    """Videos charted in two or more regions: regions, first region and spread in days."""
    first = presence(cleansed).groupBy("region", "video_id").agg(F.min("trending_date").alias("d"))
    per_video = first.groupBy("video_id").agg(
        F.array_sort(F.collect_list("region")).alias("regions"),
        F.count(F.lit(1)).cast("int").alias("n_regions"),
        F.min(F.struct("d", "region")).alias("_first"), F.max("d").alias("_last"))
    return per_video.where(F.col("n_regions") >= 2).select(
        "video_id", "regions", "n_regions", F.col("_first.region").alias("first_region"),
        F.col("_first.d").alias("first_seen"),
        F.datediff("_last", "_first.d").cast("int").alias("spread_days"))


def first_region_to_trend(cross: DataFrame) -> DataFrame:
    """Per leading region: videos led, median and longest lead in days.

    The exact median comes from a histogram of lead days (a small integer domain)
    rather than from collecting every video of a region into one group.
    """
    hist = cross.groupBy("first_region", "spread_days").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("first_region").orderBy("spread_days")
    hist = hist.withColumn("_cum", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))) \
        .withColumn("_total", F.sum("n").over(Window.partitionBy("first_region")))
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.floor(F.col("_total") / 2) + 1
    agg = hist.groupBy("first_region").agg(
        F.max("_total").alias("videos_led"),
        F.min(F.when(F.col("_cum") >= lo, F.col("spread_days"))).alias("_lo"),
        F.min(F.when(F.col("_cum") >= hi, F.col("spread_days"))).alias("_hi"),
        F.max("spread_days").cast("int").alias("max_lead_days"))
    return agg.select("first_region", F.col("videos_led").cast("bigint"),
                      ((F.col("_lo") + F.col("_hi")) / 2.0).alias("median_lead_days"), "max_lead_days")


def regional_lag_matrix(cleansed: DataFrame) -> DataFrame:
    """Median days between the first chart dates of shared videos, for every ordered region pair.

    A video makes one pair per two regions that charted it, so pairs are bounded by the number
    of regions. The median keeps a count per lag, which is combined before the shuffle.
    """
    first = presence(cleansed).groupBy("region", "video_id").agg(F.min("trending_date").alias("d"))
    seen = first.groupBy("video_id").agg(F.array_sort(F.collect_list(F.struct("region", "d"))).alias("rs"))
    pairs = seen.where(F.size("rs") > 1).select(F.explode(F.expr(
        "flatten(transform(sequence(1, size(rs) - 1), "
        "i -> transform(slice(rs, i + 1, size(rs) - i), b -> named_struct('a', rs[i - 1], 'b', b))))"
    )).alias("p"))
    lags = pairs.groupBy(F.col("p.a.region").alias("a"), F.col("p.b.region").alias("b")).agg(
        F.count(F.lit(1)).alias("shared"), F.median(F.datediff("p.b.d", "p.a.d")).alias("lag"))
    both = F.array(
        F.struct(F.col("a").alias("from_region"), F.col("b").alias("to_region"), "shared", F.col("lag").alias("median_lag_days")),
        F.struct(F.col("b").alias("from_region"), F.col("a").alias("to_region"), "shared",
                 (F.lit(0.0) - F.col("lag")).alias("median_lag_days")))
    return lags.select(F.inline(both))


def region_overlap(cleansed: DataFrame) -> DataFrame:
    """Shared videos and Jaccard overlap for every pair of regions that share one.

    Videos are grouped by the set of regions that charted them; each distinct set
    expands once, with its video count, into region pairs including a region with
    itself (which counts the region's videos). Pair sizes then come from windows
    over the pair table, bounded by regions squared, so the input is scanned once.
    """
    pairs_present = presence(cleansed).select("region", "video_id").distinct()
    sets = pairs_present.groupBy("video_id").agg(F.array_sort(F.collect_list("region")).alias("rs"))
    weighted = sets.groupBy("rs").agg(F.count(F.lit(1)).alias("n"))
    pairs = weighted.select("n", F.explode(F.expr(
        "flatten(transform(sequence(1, size(rs)), "
        "i -> transform(slice(rs, i, size(rs) - i + 1), b -> named_struct('a', rs[i - 1], 'b', b))))"
    )).alias("p"))
    counts = pairs.groupBy(F.col("p.a").alias("region_a"), F.col("p.b").alias("region_b")).agg(
        sum0("n").alias("shared"))
    size_a = F.max(F.when(F.col("region_b") == F.col("region_a"), F.col("shared"))).over(
        Window.partitionBy("region_a"))
    size_b = F.max(F.when(F.col("region_a") == F.col("region_b"), F.col("shared"))).over(
        Window.partitionBy("region_b"))
    sized = counts.select("*", size_a.alias("_a"), size_b.alias("_b")).where(F.col("region_a") < F.col("region_b"))
    union = F.col("_a") + F.col("_b") - F.col("shared")
    return sized.select("region_a", "region_b", "shared", union.alias("union_size"),
                        (F.col("shared") / union).alias("jaccard"))


def view_velocity(cleansed: DataFrame) -> DataFrame:
    """Daily view growth of each video per region from successive observed days.

    A gain beyond 64 bits is NULL.
    """
    per_day = charted(cleansed).groupBy("region", "video_id", "trending_date").agg(
        F.max(F.struct("file_modified_at", "views")).alias("_r"))
    order = Window.partitionBy("region", "video_id").orderBy("trending_date")
    prev = per_day.select("region", "video_id", "trending_date", F.col("_r.views").alias("views"),
                          F.lag("trending_date").over(order).alias("prev_date"),
                          F.lag("_r.views").over(order).alias("_prev_views"))
    days = F.datediff("trending_date", "prev_date").cast("int")
    gain = F.try_subtract("views", "_prev_views")
    return prev.where(F.col("prev_date").isNotNull()).select(
        "region", "video_id", "trending_date", "prev_date", days.alias("days"), gain.alias("gain"),
        (gain / days).cast("double").alias("per_day"))


def unmatched_category_report(unmatched: DataFrame, categories: DataFrame) -> DataFrame:
    """Unmatched chart rows by region and category id, NULLs as their own groups."""
    known = categories.where(F.col("region").isNotNull()).select("region").distinct() \
        .withColumn("region_known", F.lit(True))
    agg = unmatched.groupBy("region", "categoryid").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("video_id").alias("videos"))
    return agg.join(checked_broadcast(known), "region", "left").select(
        "region", "categoryid", "rows", "videos", F.coalesce("region_known", F.lit(False)).alias("region_known"))


def daily_summary(published: DataFrame) -> DataFrame:
    """Per region and chart date (NULL date its own group): rows, distinct videos, views."""
    return published.groupBy("region", "trending_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("video_id").alias("videos"),
        sum0("views").alias("total_views"))


def channel_category_mix(enriched: DataFrame) -> DataFrame:
    """Share of each channel's chart rows per category within a region.

    ``categories`` is how many categories the channel charted in there, so creators
    spanning several categories stand out. Windows run over the aggregated
    (region, channel, category) table.
    """
    rows = enriched.where(F.col("channelTitle").isNotNull()).groupBy("region", "channelTitle", "categoryid").agg(
        F.count(F.lit(1)).alias("rows"))
    channel = Window.partitionBy("region", "channelTitle")
    return rows.select("region", "channelTitle", "categoryid", "rows",
                       (F.col("rows") / F.sum("rows").over(channel)).alias("share"),
                       F.count(F.lit(1)).over(channel).alias("categories"))


def rising_tags(cleansed: DataFrame, k: int = 5) -> DataFrame:
    """Per region and week, the k tags whose count of charted videos grew most since the previous week.

    ``videos`` counts distinct videos charted that week with the tag; ``prev_videos``
    the same for the calendar week before (0 when the tag had none). Ranked by
    growth, then videos, then tag. The lag runs over one row per (region, tag, week).
    """
    tagged = charted(cleansed).select(
        "region", week_start("trending_date").alias("week_start"), "video_id",
        F.explode(tag_list("tags")).alias("tag")).distinct()
    weekly = tagged.groupBy("region", "week_start", "tag").agg(F.count(F.lit(1)).alias("videos"))
    order = Window.partitionBy("region", "tag").orderBy("week_start")
    prev = F.when(F.lag("week_start").over(order) == F.date_sub("week_start", 7), F.lag("videos").over(order))
    weekly = weekly.withColumn("prev_videos", F.coalesce(prev, F.lit(0)).cast("bigint"))
    weekly = weekly.withColumn("growth", F.col("videos") - F.col("prev_videos"))
    ranked = top_k(weekly, ["region", "week_start"],
                   [F.col("growth").desc(), F.col("videos").desc(), F.col("tag").asc()], k)
    return ranked.select("region", "week_start", F.col("rank").cast("int"), "tag", "videos", "prev_videos", "growth")
