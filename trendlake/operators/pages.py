"""Landed chart responses: parsing, item checks, projection to raw chart rows, reports.

A page body is parsed once into a VARIANT. Items are exploded with their 0-based
position, so chart order is kept without relying on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from trendlake.functions import json as J
from trendlake.operators.broadcast import BROADCAST_MAX_IDS, checked_broadcast
from trendlake.functions import region_from_path, sanitize_text, stamp_snapshot_date, utc_date
from trendlake.schemas import RAW_VIDEO_COLUMNS

CHART_SIZE = 50
_STRICT_INTEGER = r"^[+-]?[0-9]+\z"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with their parsed document and classification.

    Adds ``doc`` (variant, NULL for invalid JSON), ``is_object``, ``is_error`` (an
    object with an 'error' key), ``items`` (array of variants or NULL) and
    ``n_items`` (0 without an items array), plus ``region`` from the path.
    """
    doc = J.parse_document("body")
    parsed = pages.withColumn("doc", doc).drop("body")
    items = J.array_at("doc", "$.items")
    return parsed.select(
        "*",
        J.is_object("doc").alias("is_object"),
        J.has_key("doc", "$.error").alias("is_error"),
        items.alias("items"),
        F.coalesce(F.size(items), F.lit(0)).cast("int").alias("n_items"),
        region_from_path("path").alias("region"),
    )


def valid_pages(parsed: DataFrame) -> DataFrame:
    """Pages that are JSON objects with an items array."""
    return parsed.where(F.col("items").isNotNull())


def explode_items(parsed: DataFrame, *keep: str) -> DataFrame:
    """One row per item of every valid page, with its 0-based ``position``."""
    return valid_pages(parsed).select(
        "page_id", *keep, "n_items", F.posexplode("items").alias("position", "item"))


def video_id_of(item) -> Column:
    """The item's id when it is a JSON string, else NULL."""
    return J.string_at(item, "$.id")


def item_checks(item) -> dict[str, Column]:
    """Required-field checks of one item, in quarantine order."""
    return {
        "id": video_id_of(item).isNotNull(),
        "snippet": J.is_object(J.field(item, "$.snippet")),
        "statistics": J.is_object(J.field(item, "$.statistics")),
        "thumbnail": J.string_at(item, "$.snippet.thumbnails.default.url").isNotNull(),
    }


def failing_reason(item) -> Column:
    """Name of the first failing required-field check, NULL for a valid item."""
    reason = F.lit(None).cast("string")
    for name, ok in reversed(list(item_checks(item).items())):
        reason = F.when(~ok, F.lit(name)).otherwise(reason)
    return reason


def unnest_video_items(pages: DataFrame) -> DataFrame:
    """One row per chart item of every landed response, in response order."""
    items = explode_items(parse_pages(pages))
    checks = item_checks("item")
    return items.select(
        "page_id", F.col("position").cast("int").alias("position"),
        video_id_of("item").alias("video_id"),
        checks["snippet"].alias("has_snippet"), checks["statistics"].alias("has_statistics"),
        "n_items",
    )


def check_required_fields(pages: DataFrame) -> DataFrame:
    """Every item with ``valid`` and the first failing check as ``reason``."""
    items = explode_items(parse_pages(pages))
    reason = failing_reason("item")
    return items.select("page_id", F.col("position").cast("int").alias("position"),
                        reason.isNull().alias("valid"), reason.alias("reason"))


def status_flags_of(item) -> dict[str, Column]:
    """The three status flags: set by the mere presence of the key in the snippet."""
    return {
        "comments_disabled": J.has_key(item, "$.snippet.commentsDisabled"),
        "ratings_disabled": J.has_key(item, "$.snippet.ratingsDisabled"),
        "video_error_or_removed": F.lit(False),
    }


def status_flags(pages: DataFrame) -> DataFrame:
    """Flags of every item whose snippet is a JSON object."""
    items = explode_items(parse_pages(pages))
    flags = status_flags_of("item")
    return (items.where(J.is_object(J.field("item", "$.snippet")))
            .select("page_id", F.col("position").cast("int").alias("position"),
                    *[c.alias(n) for n, c in flags.items()]))


# Text fields of an item, by the object that holds them.
_TEXTS = {"snippet": ["title", "channelTitle", "categoryId", "publishedAt", "tags", "description"],
          "statistics": ["viewCount", "likeCount", "dislikeCount", "commentCount"]}
_TEXT_KEY = rf'"(?:{"|".join(name for names in _TEXTS.values() for name in names)})"\s*:\s*'
# A text field whose value is a number, an object, or an array other than the usual one of tags.
_NO_STRING = rf'{_TEXT_KEY}(?:[-0-9{{]|(?<!"tags"\s{{0,9}}:\s{{0,9}})\[)'
_TEXTS_TYPE = "struct<items:array<struct<{}>>>".format(
    ",".join(f"{part}:struct<{','.join(f'{name}:string' for name in names)}>" for part, names in _TEXTS.items()))


def written_texts(body: str) -> Column:
    """The text fields of a page's items as they are written, for pages where some are not strings; else NULL.

    A VARIANT sorts the keys of an object and keeps a number's value, not its digits. Here objects keep
    their order, and numbers become strings before they are parsed.
    """
    quoted = F.regexp_replace(body, rf"({_TEXT_KEY})(-?[0-9][-+.0-9eE]*)", '$1"$2"')
    return F.when(F.col(body).rlike(_NO_STRING), F.from_json(quoted, _TEXTS_TYPE)["items"])


def _tags_text(item, otherwise: Column) -> Column:
    tags = J.array_at(item, "$.snippet.tags")
    joined = F.array_join(F.transform(tags, lambda t: F.try_variant_get(t, "$", "string")), "|")
    return F.when(tags.isNotNull(), joined).otherwise(otherwise)


def video_fields(item, fetched_at, written: Column) -> dict[str, Column]:
    """The sixteen raw text columns of one chart item, before sanitising.

    Absent keys and JSON nulls give the default; other non-string values give their
    JSON text, which ``written`` holds where there are any. ``trending_date`` is the UTC date of the fetch.
    """
    flags = status_flags_of(item)

    def _text_or(item, path: str, default: str) -> Column:
        _, part, name = path.split(".")
        return F.coalesce(written[part][name], J.text_at(item, path), F.lit(default))

    return {
        "video_id": J.text_at(item, "$.id"),
        "trending_date": stamp_snapshot_date(fetched_at),
        "title": _text_or(item, "$.snippet.title", ""),
        "channelTitle": _text_or(item, "$.snippet.channelTitle", ""),
        "categoryId": _text_or(item, "$.snippet.categoryId", ""),
        "publish_time": _text_or(item, "$.snippet.publishedAt", ""),
        "tags": _tags_text(item, _text_or(item, "$.snippet.tags", "[none]")),
        "views": _text_or(item, "$.statistics.viewCount", "0"),
        "likes": _text_or(item, "$.statistics.likeCount", "0"),
        "dislikes": _text_or(item, "$.statistics.dislikeCount", "0"),
        "comment_count": _text_or(item, "$.statistics.commentCount", "0"),
        "thumbnail_link": J.text_at(item, "$.snippet.thumbnails.default.url"),
        "comments_disabled": F.when(flags["comments_disabled"], "true").otherwise("false"),
        "ratings_disabled": F.when(flags["ratings_disabled"], "true").otherwise("false"),
        "video_error_or_removed": F.lit("false"),
        "description": _text_or(item, "$.snippet.description", ""),
    }


def project_items(items: DataFrame) -> list[Column]:
    fields = video_fields("item", "fetched_at", F.get("written", F.col("position")))
    return [sanitize_text(fields[c]).alias(c) for c in RAW_VIDEO_COLUMNS]


def project_video_fields(pages: DataFrame) -> DataFrame:
    """Every valid item of every landed page as the sixteen sanitised raw text columns."""
    items = explode_items(parse_pages(pages.withColumn("written", written_texts("body"))), "fetched_at", "written")
    valid = items.where(failing_reason("item").isNull())
    return valid.select("page_id", F.col("position").cast("int").alias("position"), *project_items(valid))


def superseded_landings(pages: DataFrame, keep: str = "latest") -> DataFrame:
    """Page ids of landings that another landing of the same path supersedes.

    ``keep='latest'`` keeps the latest landing of a path (ties: larger page_id),
    ``keep='first'`` the earliest (ties: smaller page_id). Only path, landing time
    and id are shuffled, never page bodies.
    """
    meta = pages.select("path", "landed_at", "page_id")
    order = F.struct("landed_at", "page_id")
    pick = F.max(order) if keep == "latest" else F.min(order)
    kept = meta.groupBy("path").agg(pick.alias("_kept"))
    return meta.join(kept, "path").where(order != F.col("_kept")).select("page_id")


def _drop_superseded(pages: DataFrame, keep: str) -> DataFrame:
    """Pages without superseded landings: an anti-join on page id.

    Re-landings are rare, so the superseded ids are broadcast after a size check
    and the pages (with their bodies) stay where they are.
    """
    return pages.join(checked_broadcast(superseded_landings(pages, keep), BROADCAST_MAX_IDS), "page_id", "left_anti")


def latest_landing_per_path(pages: DataFrame) -> DataFrame:
    """Of pages sharing a path, only the latest landing (ties: larger page_id)."""
    return _drop_superseded(pages, "latest")


def first_landing_per_path(pages: DataFrame) -> DataFrame:
    """Of pages sharing a path, only the earliest landing (ties: smaller page_id)."""
    return _drop_superseded(pages, "first")


def page_rejection(doc) -> Column:
    """Why a page yields no chart rows: invalid JSON, an error document or no items array."""
    return (F.when(~J.is_object(doc), "invalid_json")
            .when(J.has_key(doc, "$.error"), "error_document")
            .when(J.array_at(doc, "$.items").isNull(), "no_items"))


def dedupe_landings(pages: DataFrame, dedupe_paths: str | None) -> DataFrame:
    if dedupe_paths == "latest":
        return latest_landing_per_path(pages)
    if dedupe_paths == "first":
        return first_landing_per_path(pages)
    return pages


def staged_items(pages: DataFrame, regions: list[str] | None = None,
                 dedupe_paths: str | None = "latest") -> DataFrame:
    """Every item of every kept page, plus one row per rejected page, parsed once.

    Item rows carry their position, the item's failing required-field check
    (``item_reason``) and the sixteen sanitised raw text columns; a rejected page
    gives one row with ``page_reason`` and its raw body. The ingest output and
    both quarantines are filters of this one table, so each body is parsed once.
    """
    pages = dedupe_landings(pages, dedupe_paths)
    region = region_from_path("path")
    if regions is not None:
        pages = pages.where(region.isin(list(regions)))
    parsed = pages.select("page_id", "path", "fetched_at", "landed_at", "body",
                          region.alias("region"), J.parse_document("body").alias("doc"), written_texts("body").alias("written"))
    parsed = parsed.withColumn("page_reason", page_rejection("doc"))
    items = F.when(F.col("page_reason").isNull(), J.array_at("doc", "$.items"))
    exploded = parsed.select(
        "page_id", "path", "fetched_at", "landed_at", "region", "page_reason", "written",
        F.when(F.col("page_reason").isNotNull(), F.col("body")).alias("body"),
        F.posexplode_outer(items).alias("position", "item"))
    reason = F.when(F.col("item").isNotNull(), failing_reason("item"))
    return exploded.select(
        "page_id", "path", "fetched_at", "landed_at", "region", "page_reason",
        F.col("position").cast("int").alias("position"), reason.alias("item_reason"),
        *project_items(exploded),
        F.when(reason.isNotNull(), F.to_json("item")).alias("item_json"), "body")


def ingested_from_staged(staged: DataFrame, chart_size: int = CHART_SIZE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Chart rows kept by the ingest: the first ``chart_size`` positions of valid items."""
    kept = staged.where(F.col("page_reason").isNull() & F.col("position").isNotNull()
                        & (F.col("position") < chart_size) & F.col("item_reason").isNull())
    return kept.select("page_id", "position", "region", *RAW_VIDEO_COLUMNS, *keep)


def rejected_items_from_staged(staged: DataFrame, chart_size: int = CHART_SIZE) -> DataFrame:
    return (staged.where(F.col("item_reason").isNotNull() & (F.col("position") < chart_size))
            .select("page_id", "path", "position", F.col("item_reason").alias("reason"), F.col("item_json").alias("item")))


def rejected_pages_from_staged(staged: DataFrame) -> DataFrame:
    return (staged.where(F.col("page_reason").isNotNull())
            .select("page_id", "path", "landed_at", F.col("page_reason").alias("reason"), "body"))


def ingest_rows(pages: DataFrame, regions: list[str] | None = None, chart_size: int = CHART_SIZE,
                dedupe_paths: str | None = "latest", keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw chart rows of landed pages: the daily ingest's output.

    A path counts once (``dedupe_paths``: 'latest' landing wins, 'first' landing wins,
    or None to read every landing). Error documents and pages without an items
    array give nothing; only the first ``chart_size`` positions are kept, counted
    before items missing required fields are rejected. ``keep`` names page columns
    (such as path or landed_at) to carry along.
    """
    return ingested_from_staged(staged_items(pages, regions, dedupe_paths), chart_size, keep)


def rejected_items(pages: DataFrame, chart_size: int = CHART_SIZE) -> DataFrame:
    """Items inside the chart limit that miss a required field, with the reason."""
    return rejected_items_from_staged(staged_items(pages, dedupe_paths=None), chart_size)


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Pages that yield no rows: invalid JSON, error documents, no items array."""
    return rejected_pages_from_staged(staged_items(pages, dedupe_paths=None))


def chart_top_n(pages: DataFrame, n: int = CHART_SIZE) -> DataFrame:
    """The first ``n`` entries of every landed response by position, never by views."""
    items = explode_items(parse_pages(pages))
    views_text = J.text_at("item", "$.statistics.viewCount")
    views = F.when(views_text.rlike(_STRICT_INTEGER), views_text.try_cast("bigint"))
    return (items.where(F.col("position") < n)
            .select("page_id", (F.col("position") + 1).cast("int").alias("rank"),
                    video_id_of("item").alias("video_id"), views.alias("views")))


def parse_region_codes(codes: str | list[str]) -> list[str]:
    """A comma-separated list of region codes; white space around each is ignored."""
    if isinstance(codes, str):
        codes = codes.split(",")
    return [c.strip() for c in codes if c.strip()]


def filter_regions(pages: DataFrame, codes: str | list[str] = "CA,US") -> DataFrame:
    """Pages whose path region is in the configured list (exact, case-sensitive)."""
    wanted = parse_region_codes(codes)
    region = region_from_path("path")
    kept = pages.where(region.isin(wanted))
    items = J.array_at(J.parse_document("body"), "$.items")
    return kept.select("page_id", region.alias("region"), "path",
                       F.coalesce(F.size(items), F.lit(0)).cast("int").alias("n_items"))


def page_quality_report(pages: DataFrame, chart_size: int = CHART_SIZE) -> DataFrame:
    """Per region and UTC fetch date: page and item quality counters.

    Item counts are computed inside each page's items array with higher-order
    functions, so items are never exploded and regrouped.
    """
    relanded = superseded_landings(pages, "first").withColumn("_relanded", F.lit(1))
    parsed = parse_pages(pages).join(checked_broadcast(relanded, BROADCAST_MAX_IDS), "page_id", "left")
    failing = F.size(F.filter("items", lambda it: failing_reason(it).isNotNull()))
    valid = F.col("items").isNotNull()
    per_page = parsed.select(
        "region", utc_date("fetched_at").alias("fetch_date"),
        (~F.col("is_object")).cast("int").alias("invalid_json"),
        (F.col("is_object") & F.col("is_error")).cast("int").alias("error_pages"),
        (F.col("is_object") & ~F.col("is_error")
         & (~J.has_key("doc", "$.items") | (F.col("items").isNotNull() & (F.col("n_items") == 0))))
        .cast("int").alias("empty_pages"),
        F.when(valid, F.col("n_items")).otherwise(0).alias("items"),
        F.when(valid, F.greatest(F.col("n_items") - chart_size, F.lit(0))).otherwise(0).alias("over_limit"),
        F.when(valid, failing).otherwise(0).alias("missing_required"),
        F.coalesce(F.col("_relanded"), F.lit(0)).alias("relanded"),
    )
    counters = ["invalid_json", "error_pages", "empty_pages", "items", "over_limit",
                "missing_required", "relanded"]
    return per_page.groupBy("region", "fetch_date").agg(
        F.count(F.lit(1)).alias("pages"), *[F.sum(c).cast("bigint").alias(c) for c in counters])


# Above every time Spark can hold, in microseconds, counted from an origin before them all.
_TIME_BITS, _TIME_ORIGIN = 59, 1 << 56


def late_arrivals(pages: DataFrame, threshold_seconds: int = 3600, bucket_seconds: int = 3600) -> DataFrame:
    """Pages that landed more than ``threshold_seconds`` after their fetch.

    ``newer_before`` counts pages fetched later that landed earlier, without pairing pages. It is
    the number of pages that landed earlier, less those fetched no later, plus those fetched no
    later that landed no earlier. The last group took at least as long to land, so it holds late
    pages only. To count it, time is halved again and again: each late page is listed under the
    stretches that hold its fetch, and asks those that together make up the time until then.
    """
    fetched, landed = F.unix_micros("fetched_at"), F.unix_micros("landed_at")
    rows = pages.select("page_id", "path", "fetched_at", "landed_at", fetched.alias("f"), landed.alias("l"),
                        F.floor((landed - fetched) / 1_000_000).cast("bigint").alias("delay_seconds"),
                        (landed - fetched > threshold_seconds * 1_000_000).alias("late"))

    def point(level: str, stretch: str, at: str, counted: int, sign: int) -> str:
        return (f"named_struct('level', int({level}), 'stretch', bigint({stretch}), 'at', {at}, "
                f"'counted', {counted}, 'sign', {sign})")

    def levels(time: str, bit: int) -> str:
        return f"filter(sequence(0, {_TIME_BITS - 1}), k -> (shiftright({time}, k) & 1) = {bit})"

    since, until = f"(f + {_TIME_ORIGIN})", f"(f + {_TIME_ORIGIN + 1})"
    every = f"array({point('-1', '0', 'l', 1, 0)}, {point('-2', '0', 'f', 1, 0)})"
    of_late = (f"concat(array({point('-1', '0', 'l - 1', 0, 1)}, {point('-2', '0', 'f', 0, -1)}), "
               f"transform({levels(since, 0)}, k -> {point('k', f'shiftright({since}, k)', '-l', 1, 0)}), "
               f"transform({levels(until, 1)}, k -> {point('k', f'shiftright({until}, k) - 1', '-l', 0, 1)}))")
    points = rows.select("page_id", F.expr(f"inline(if(late, concat({every}, {of_late}), {every}))"))
    counts = (_counted_up_to(points, ["level", "stretch"], bucket_seconds * 1_000_000)
              .groupBy("page_id").agg(F.sum(F.col("sign") * F.col("n")).alias("newer_before")))
    return (rows.where("late").join(counts, "page_id")
            .select("page_id", region_from_path("path").alias("region"), "fetched_at", "landed_at",
                    "delay_seconds", "newer_before"))


def _counted_up_to(points: DataFrame, keys: list[str], bucket: int) -> DataFrame:
    """Points with a ``sign``, each with ``n``: the counted points of its keys at or before its ``at``.

    Whole buckets before a point's own are summed from one row per bucket, so no task sorts
    more than the points of one bucket.
    """
    points = points.withColumn("bucket", F.expr(f"at div {bucket}"))
    inside = Window.partitionBy(*keys, "bucket").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = (points.groupBy(*keys, "bucket").agg(F.sum("counted").alias("total"))
              .select(*keys, "bucket", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("earlier")))
    return (points.withColumn("inside", F.sum("counted").over(inside)).where("sign <> 0")
            .join(totals, [*keys, "bucket"]).withColumn("n", F.col("inside") + F.col("earlier")))


def chart_sightings(pages: DataFrame, chart_size: int = CHART_SIZE) -> DataFrame:
    """video_id, region and seen_at (the fetch time) of every charted item with a string id, on every landing."""
    items = explode_items(parse_pages(pages).where(F.col("region").isNotNull()), "region", "fetched_at")
    return (items.where(F.col("position") < chart_size)
            .select(video_id_of("item").alias("video_id"), "region", F.col("fetched_at").alias("seen_at"))
            .where(F.col("video_id").isNotNull()))


def chart_deliveries(pages: DataFrame) -> DataFrame:
    """region and landed_at of every landed page that holds items."""
    return parse_pages(pages).where(F.col("region").isNotNull() & (F.col("n_items") > 0)).select("region", "landed_at")


def view_observations(pages: DataFrame) -> DataFrame:
    """Every string-id item of every valid page with an integer view counter text.

    A counter text too large for 64 bits is still an observation, with NULL views:
    it is neither a regression nor a baseline for the next observation.
    """
    items = explode_items(parse_pages(pages), "fetched_at")
    views_text = J.text_at("item", "$.statistics.viewCount")
    return items.where(views_text.rlike(_STRICT_INTEGER)).select(
        video_id_of("item").alias("video_id"), "page_id",
        F.col("position").cast("int").alias("position"), "fetched_at",
        views_text.try_cast("bigint").alias("views"),
    ).where(F.col("video_id").isNotNull())


def counter_regressions(pages: DataFrame) -> DataFrame:
    """Observations whose running view counter is below the video's previous observation.

    Observations are ordered by (fetched_at, page_id, position). They are grouped
    per video and UTC fetch day into a sorted array (a day holds at most the
    day's charts), the previous day's last observation is found with a window
    over one row per video-day, and each observation is paired with the one before it.
    The pages are parsed once, and no task ever holds all observations of a
    video that is on every chart.
    """
    obs = view_observations(pages).withColumn("_day", utc_date("fetched_at"))
    days = obs.groupBy("video_id", "_day").agg(
        F.array_sort(F.collect_list(F.struct("fetched_at", "page_id", "position", "views"))).alias("_obs"))
    by_day = Window.partitionBy("video_id").orderBy("_day")
    days = days.withColumn("_prev_day_last", F.lag(F.element_at("_obs", -1)).over(by_day))
    # Each observation beside the one before it; the last one is left without a partner and drops out.
    pairs = F.arrays_zip(F.col("_obs").alias("o"), F.concat(F.array("_prev_day_last"), "_obs").alias("prev"))
    walked = days.select("video_id", F.explode(pairs).alias("pair"))
    out = walked.select("video_id", "pair.o.page_id", "pair.o.position", "pair.o.fetched_at", "pair.o.views",
                        F.col("pair.prev").alias("_prev"))
    return out.where(F.col("views") < F.col("_prev.views")).select(
        "video_id", "page_id", "position", "fetched_at", "views",
        F.col("_prev.fetched_at").alias("prev_fetched_at"), F.col("_prev.views").alias("prev_views"),
        (F.col("_prev.views") - F.col("views")).alias("decrease"))


def daily_charts(pages: DataFrame, chart_size: int = CHART_SIZE) -> DataFrame:
    """Each region's chart per UTC date, as (region, chart_date, video_id, rank).

    The chart is the valid, non-empty page fetched last that day (ties: larger
    page_id); a video's rank is 1 + its smallest position below ``chart_size``. A
    chart without any usable id gives one row with a NULL video_id, so that it still
    counts as the day's chart. Each page is reduced to its first ids and the day's
    page is chosen by a partial aggregation, so one row per task and region-day is
    shuffled.
    """
    parsed = parse_pages(pages).where(F.col("region").isNotNull() & (F.col("n_items") > 0))
    ids = F.transform(F.slice("items", 1, chart_size), video_id_of)
    latest = (parsed.select("region", utc_date("fetched_at").alias("chart_date"), "fetched_at", "page_id", ids.alias("ids"))
              .groupBy("region", "chart_date")
              .agg(F.max_by("ids", F.struct("fetched_at", "page_id")).alias("ids")))
    ranked = F.transform("ids", lambda video, i: F.struct(video.alias("video_id"), (i + 1).alias("rank")))
    first = F.filter(ranked, lambda entry: F.array_position("ids", entry["video_id"]) == entry["rank"])
    return (latest.select("region", "chart_date", F.explode_outer(first).alias("entry"))
            .select("region", "chart_date", "entry.video_id", "entry.rank"))


def _sequenced_charts(pages: DataFrame) -> DataFrame:
    """Chart entries with the region's chart sequence number and the video's previous entry.

    ``_seq`` numbers a region's chart dates; ``_prev_seq`` and ``_prev_rank`` are the
    video's previous appearance in that region. The chart table holds at most
    ``CHART_SIZE`` rows per region and day, so these windows stay small.
    """
    charts = daily_charts(pages)
    region_order = Window.partitionBy("region").orderBy("chart_date")
    video_order = Window.partitionBy("region", "video_id").orderBy("chart_date")
    charts = charts.withColumn("_seq", F.dense_rank().over(region_order))
    return charts.select("*", F.lag("_seq").over(video_order).alias("_prev_seq"),
                         F.lag("rank").over(video_order).alias("_prev_rank"))


def rank_movement(pages: DataFrame) -> DataFrame:
    """Daily chart rank of each video and its movement since the region's previous chart.

    One pass over the pages: the previous chart date comes from a range frame over
    the region's chart sequence, the previous rank from the video's previous
    appearance when that appearance was in the region's previous chart.
    """
    charts = _sequenced_charts(pages)
    before = Window.partitionBy("region").orderBy("_seq").rangeBetween(Window.unboundedPreceding, -1)
    in_prev = F.col("_prev_seq") == F.col("_seq") - 1
    prev_rank = F.when(in_prev, F.col("_prev_rank")).cast("int")
    moves = charts.select("region", "chart_date", "video_id", "rank",
                          F.max("chart_date").over(before).alias("prev_date"), prev_rank.alias("prev_rank"),
                          (prev_rank - F.col("rank")).cast("int").alias("movement"))
    return moves.where(F.col("video_id").isNotNull())


def chart_position_volatility(pages: DataFrame) -> DataFrame:
    """How much a video's chart position moves while it is on a region's chart.

    Per (region, video_id) over its daily chart ranks: days on the chart, best,
    worst and mean rank, the population standard deviation of the rank, and the
    mean absolute movement between consecutive region charts it was on. The
    deviation comes from integer moments (count, sum, sum of squares), which are
    exact and combine across partial aggregates.
    """
    moves = rank_movement(pages)
    agg = moves.groupBy("region", "video_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("rank").alias("best_rank"),
        F.max("rank").alias("worst_rank"),
        F.sum(F.col("rank").cast("bigint")).alias("s1"),
        F.sum(F.col("rank").cast("bigint") * F.col("rank")).alias("s2"),
        F.count("movement").alias("moves"),
        F.sum(F.abs(F.col("movement")).cast("bigint")).alias("abs_sum"),
    )
    n = F.col("n").cast("double")
    spread = (F.col("n") * F.col("s2") - F.col("s1") * F.col("s1")).cast("double")
    return agg.select(
        "region", "video_id", F.col("n").cast("int").alias("days_on_chart"), "best_rank", "worst_rank",
        (F.col("s1").cast("double") / n).alias("mean_rank"),
        F.sqrt(spread / (n * n)).alias("rank_stddev"),
        F.col("moves").cast("int").alias("moves"),
        F.when(F.col("moves") > 0, F.col("abs_sum").cast("double") / F.col("moves").cast("double"))
        .alias("mean_abs_movement"),
    )


def chart_entries_and_exits(pages: DataFrame) -> DataFrame:
    """Per region and chart day: videos entered, retained and exited versus the previous chart."""
    charts = _sequenced_charts(pages)
    per_day = charts.groupBy("region", "chart_date").agg(
        F.count("video_id").alias("size"),
        F.count_if(F.col("video_id").isNotNull() & (F.col("_prev_seq") == F.col("_seq") - 1)).alias("_kept"))
    order = Window.partitionBy("region").orderBy("chart_date")
    per_day = per_day.select("*", F.lag("chart_date").over(order).alias("prev_date"),
                             F.lag("size").over(order).alias("_prev_size"))
    has_prev = F.col("prev_date").isNotNull()
    kept = F.when(has_prev, F.col("_kept")).otherwise(0)
    prev_size = F.when(has_prev, F.col("_prev_size")).otherwise(0)
    return per_day.select(
        "region", "chart_date", F.col("size").cast("int").alias("size"), "prev_date",
        (F.col("size") - kept).cast("int").alias("entered"), kept.cast("int").alias("retained"),
        (prev_size - kept).cast("int").alias("exited"),
        F.when(has_prev, F.try_divide(kept, F.col("size") + prev_size - kept)).cast("double").alias("jaccard"),
    )
