"""Cleansing of raw chart rows into the typed video fact table.

Cleansing is a pure projection: no shuffle, no row filter. Dirty values become
NULL instead of failing the job; :func:`quarantine_reasons` names them so bad
input can be inspected and replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from trendlake.functions import (
    parse_flag, parse_long, parse_trending_date, parse_utc_instant, region_from_path,
)
from trendlake.schemas import CLEANSED_COLUMNS, FLAG_COLUMNS, INTEGER_COLUMNS, RAW_ROW_COLUMNS


def cast_video_columns(raw: DataFrame) -> DataFrame:
    """Counter and category columns as 64-bit integers, NULL where not a clean integer."""
    return raw.select("video_id", "file_path",
                      *[parse_long(src).alias(dst) for dst, src in INTEGER_COLUMNS])


def cleansed_columns(legacy_dates_only: bool = False) -> list[Column]:
    """The cleansing projection, in table column order."""
    integers = {dst: parse_long(src).alias(dst) for dst, src in INTEGER_COLUMNS}
    flags = {c: parse_flag(c).alias(c) for c in FLAG_COLUMNS}
    typed = {
        **integers, **flags,
        "trending_date": parse_trending_date("trending_date", legacy_dates_only).alias("trending_date"),
        "publish_time": parse_utc_instant("publish_time").alias("publish_time"),
        "region": region_from_path("file_path").alias("region"),
    }
    return [typed.get(c, F.col(c)) for c in CLEANSED_COLUMNS]


def cleanse_rows(raw: DataFrame, legacy_dates_only: bool = False) -> DataFrame:
    """Typed chart rows: region from the file path, integers, date, instant and flags.

    One output row per input row; repeats stay repeated and text columns are
    copied unchanged.
    """
    return raw.select(*cleansed_columns(legacy_dates_only))


# Checks named by the quarantine, in report order; each fails when the cleansed value is NULL.
QUARANTINE_CHECKS = [
    "region", "trending_date", "categoryid", "views", "likes", "dislikes", "comment_count",
    "publish_time", "comments_disabled", "ratings_disabled", "video_error_or_removed",
]


def with_quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``reasons`` (failing checks, in order) and ``truncated`` (cut-off line)."""
    typed = dict(zip(CLEANSED_COLUMNS, cleansed_columns()))
    checks = [F.when(typed[name].isNull(), F.lit(name)) for name in QUARANTINE_CHECKS]
    reasons = F.filter(F.array(*checks), lambda r: r.isNotNull())
    return raw.select(*RAW_ROW_COLUMNS, reasons.alias("reasons"),
                      F.col("description").isNull().alias("truncated"))


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that fail at least one cleansing check, with their raw text kept."""
    return with_quarantine_reasons(raw).where(F.size("reasons") > 0)


def dedupe_raw_rows(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row (all columns, nulls equal) with its number of copies.

    A plain group-by on every column: partial aggregation collapses repeats on
    the map side before the shuffle.
    """
    return raw.groupBy(*RAW_ROW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def trending_date_readings(raw: DataFrame) -> DataFrame:
    """Each distinct non-null date text with its ISO-or-legacy and legacy-only readings."""
    counted = (raw.where(F.col("trending_date").isNotNull())
               .groupBy("trending_date").agg(F.count(F.lit(1)).alias("rows")))
    return counted.select(
        "trending_date",
        parse_trending_date("trending_date").alias("parsed"),
        parse_trending_date("trending_date", legacy_only=True).alias("legacy"),
        "rows",
    )


def file_regions(raw: DataFrame) -> DataFrame:
    """Each distinct raw file with its region and number of rows."""
    return (raw.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"))
            .select("file_path", region_from_path("file_path").alias("region"), "rows"))
