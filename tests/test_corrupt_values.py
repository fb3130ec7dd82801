"""Values that a source should not send: counters near 64 bits and text fields that are no strings. All made up."""

import datetime as dt

from pyspark.sql import functions as F

from trendlake.operators import pages as P
from trendlake.operators import videos as V
from trendlake.schemas import ENRICHED_COLUMNS

T0 = dt.datetime(2024, 1, 1)


def test_sums_beyond_64_bits_are_null_and_stop_nothing(spark):
    rows = [("US", "a", 10, 2 ** 63 - 1), ("US", "b", 10, 2 ** 63 - 1), ("CA", "c", 10, 5), ("CA", "d", 11, None)]
    base = spark.createDataFrame(rows, "region string, video_id string, categoryid long, views long")
    filled = {"trending_date": F.lit(T0.date()), "file_modified_at": F.lit(T0), "category_title": F.lit("Music"),
              "likes": F.col("views"), "comment_count": F.col("views")}
    enriched = base.select(*base.columns, *[filled.get(c, F.lit(None).cast("string")).alias(c)
                                            for c in ENRICHED_COLUMNS if c not in base.columns])
    top = {(r.region, r.categoryid): r.total_views for r in V.popular_categories(enriched).collect()}
    assert top == {("US", 10): None, ("CA", 10): 5, ("CA", 11): 0}
    assert {r.region: r.total_views for r in V.regional_trends(enriched).collect()} == {"US": None, "CA": 5}
    assert {(r.level, r.region): r.total_views for r in V.views_rollup(enriched).where("level != 'category'").collect()} == {
        ("region", "US"): None, ("region", "CA"): 5, ("all", None): None}
    assert {r.region: r.total_views for r in V.daily_summary(enriched).collect()} == {"US": None, "CA": 5}


def test_text_fields_keep_what_is_written(spark):
    body = """{"items": [
        {"id": "a", "snippet": {"title": {"z": true, "b": [2, "x"]}, "categoryId": 10, "channelTitle": ["q", 1],
            "description": "says \\"title\\": 5", "tags": ["one", "two"], "thumbnails": {"default": {"url": "u"}}},
         "statistics": {"viewCount": 1e3, "likeCount": 1.50, "dislikeCount": "7", "commentCount": null}},
        {"id": "b", "snippet": {"tags": 12345678901234567890123, "thumbnails": {"default": {"url": "u"}}}, "statistics": {}}]}"""
    pages = spark.createDataFrame([(1, "landing/videos/region=US/p.json", T0, T0, body)],
                                  "page_id long, path string, fetched_at timestamp, landed_at timestamp, body string")
    first, second = P.project_video_fields(pages).orderBy("position").collect()
    assert (first.title, first.categoryId, first.channelTitle) == ("{z:true,b:[2,x]}", "10", "[q,1]")
    assert (first.views, first.likes, first.dislikes, first.comment_count) == ("1e3", "1.50", "7", "0")
    assert (first.description, first.tags) == ("says title: 5", "one|two")
    assert (second.title, second.tags, second.views) == ("", "12345678901234567890123", "0")
    assert [r.views for r in P.ingest_rows(pages).orderBy("position").collect()] == ["1e3", "0"]
