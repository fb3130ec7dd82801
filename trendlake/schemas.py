"""Column layouts of the raw, cleansed, category and analytics tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen text columns of a raw chart CSV file, in header order.
RAW_VIDEO_COLUMNS = [
    "video_id", "trending_date", "title", "channelTitle", "categoryId", "publish_time",
    "tags", "views", "likes", "dislikes", "comment_count", "thumbnail_link",
    "comments_disabled", "ratings_disabled", "video_error_or_removed", "description",
]

# Raw rows as a table: the sixteen text columns plus the file each line came from.
RAW_ROW_COLUMNS = RAW_VIDEO_COLUMNS + ["file_path", "file_modified_at"]

RAW_ROW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_VIDEO_COLUMNS]
    + [T.StructField("file_path", T.StringType()), T.StructField("file_modified_at", T.TimestampType())]
)

RAW_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_VIDEO_COLUMNS])

# Columns turned into 64-bit integers by cleansing (output name, raw name).
INTEGER_COLUMNS = [
    ("categoryid", "categoryId"), ("views", "views"), ("likes", "likes"),
    ("dislikes", "dislikes"), ("comment_count", "comment_count"),
]

FLAG_COLUMNS = ["comments_disabled", "ratings_disabled", "video_error_or_removed"]

CLEANSED_COLUMNS = [
    "video_id", "trending_date", "title", "channelTitle", "categoryid", "publish_time",
    "tags", "views", "likes", "dislikes", "comment_count", "thumbnail_link",
    "comments_disabled", "ratings_disabled", "video_error_or_removed", "description",
    "region", "file_path", "file_modified_at",
]

ENRICHED_COLUMNS = CLEANSED_COLUMNS + ["category_title", "category_assignable"]

# Category list items as published by the chart API; the flattener walks this struct.
CATEGORY_ITEM_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("etag", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("snippet", T.StructType([
        T.StructField("title", T.StringType()),
        T.StructField("assignable", T.BooleanType()),
        T.StructField("channelId", T.StringType()),
    ])),
])

CATEGORY_COLUMNS = [
    "region", "doc_id", "landed_at", "item_index", "kind", "etag", "id", "categoryid",
    "snippet_title", "snippet_assignable", "snippet_channel_id",
]
