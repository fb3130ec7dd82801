"""Joins of chart rows to categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from trendlake.operators.broadcast import BROADCAST_MAX_ROWS, checked_broadcast
from trendlake.operators.categories import category_dimension
from trendlake.schemas import CLEANSED_COLUMNS

def enrich_videos(videos: DataFrame, categories: DataFrame, how: str = "inner",
                  broadcast_max_rows: int = BROADCAST_MAX_ROWS, match_flag: bool = False,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Chart rows joined to the category of their own region, at most one category per row.

    ``categories`` is the flattened category table; it is reduced to one category
    per (region, categoryid) first, so no chart row is ever multiplied. Rows with
    a NULL region or category id never match; ``how='left'`` keeps them with NULL
    category columns. ``match_flag`` adds ``category_matched``, true for rows that
    found a category; ``keep`` names further columns of ``videos`` to carry along.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    dim = category_dimension(categories).withColumn("category_matched", F.lit(True))
    joined = videos.join(checked_broadcast(dim, broadcast_max_rows), on=["region", "categoryid"], how=how)
    flag = [F.coalesce("category_matched", F.lit(False)).alias("category_matched")] if match_flag else []
    return joined.select(*CLEANSED_COLUMNS, "category_title", "category_assignable", *flag, *keep)


def enrich_as_of(videos: DataFrame, history: DataFrame, how: str = "inner",
                 broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Chart rows with the category title that was valid at the end of their chart date (UTC).

    ``history`` holds dated title versions per region and categoryid (title, valid_from, valid_to). Rows
    without a version at that time are left out; ``how='left'`` keeps them with NULL category columns.

    Each region, category and date that occurs is looked up once: sorted together with the
    versions by time, it takes the last version before it. Rows and versions are never paired.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    keys = ["region", "categoryid", "trending_date"]
    asked = videos.select(*keys).dropna().distinct()
    end = F.date_add("trending_date", 1).cast("timestamp")
    version = F.struct("title", "valid_from", "valid_to")
    moments = (history.select("region", "categoryid", F.lit(None).cast("date").alias("trending_date"),
                              F.col("valid_from").alias("at"), version.alias("version"))
               .unionByName(asked.select(*keys, end.alias("at")), allowMissingColumns=True))
    # A version that starts at the very moment is not valid before it, so the question goes first.
    order = Window.partitionBy("region", "categoryid").orderBy("at", F.col("version").isNotNull())
    last = moments.withColumn("version", F.last("version", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    valid = last.where("trending_date is not null and version is not null and (version.valid_to is null or version.valid_to >= at)")
    found = valid.select(*keys, F.col("version.title").alias("category_title"),
                         F.col("version.valid_from").alias("category_valid_from"))
    return (videos.join(checked_broadcast(found, broadcast_max_rows), keys, how)
            .select(*CLEANSED_COLUMNS, "category_title", "category_valid_from"))


def join_categories(videos: DataFrame, categories: DataFrame,
                    broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The literal join on category id alone, region ignored.

    Every category row of every document and region that carries the video's
    category id produces one output row, so rows multiply.
    """
    cats = categories.where(F.col("categoryid").isNotNull()).select(
        F.col("region").alias("category_region"), "doc_id", "id", "snippet_title",
        F.col("categoryid").alias("_cat_id"))
    cats = checked_broadcast(cats, broadcast_max_rows)
    joined = videos.join(cats, videos["categoryid"] == cats["_cat_id"], "inner")
    return joined.select(*CLEANSED_COLUMNS, "category_region", "doc_id", "id", "snippet_title")


def unmatched_rows(videos: DataFrame, categories: DataFrame,
                   broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Chart rows that find no category of their own region (NULL keys never match)."""
    keys = category_dimension(categories).select("region", "categoryid")
    return videos.join(checked_broadcast(keys, broadcast_max_rows), ["region", "categoryid"], "left_anti")
