"""Storage notifications: decoding, routing and redelivery handling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from trendlake.functions import form_decode
from trendlake.functions import json as J

# Landing prefixes and the job that processes files below each.
ROUTES = [
    ("landing/videos/", "chart_page"),
    ("landing/categories/", "category_doc"),
    ("raw/statistics/", "raw_csv"),
]


def decode_object_events(events: DataFrame) -> DataFrame:
    """One row per record of every notification, with bucket and form-decoded key.

    Every record is handled, not only the first; bodies that are not JSON objects
    with a Records array give no rows.
    """
    parsed = events.select("event_id", "received_at", J.array_at(J.parse_document("body"), "$.Records").alias("r"))
    records = parsed.select("event_id", "received_at", F.posexplode("r").alias("record_index", "rec"))
    raw_key = J.text_at("rec", "$.s3.object.key")
    return records.select(
        "event_id", F.col("record_index").cast("int").alias("record_index"), "received_at",
        J.text_at("rec", "$.s3.bucket.name").alias("bucket"),
        raw_key.alias("raw_key"), form_decode(raw_key).alias("key"),
        J.typed_at("rec", "$.s3.object.size", "bigint").alias("size"),
        J.text_at("rec", "$.eventTime").alias("event_time"),
    )


def broken_notifications(events: DataFrame) -> DataFrame:
    """Notifications whose body is not a JSON object with a Records array, for the quarantine."""
    records = J.array_at(J.parse_document("body"), "$.Records")
    return events.where(records.isNull()).select("event_id", "received_at", "body",
                                                  F.lit("invalid_notification").alias("reason"))


def route_target(key: Column) -> Column:
    """The job a landed file goes to, by the prefix of its key."""
    target = F.lit("other")
    for prefix, name in reversed(ROUTES):
        target = F.when(key.startswith(prefix), F.lit(name)).otherwise(target)
    return target


def route_landing_events(records: DataFrame, known_paths: DataFrame) -> DataFrame:
    """One row per decoded key: target job, announcements, first receipt, whether the file exists.

    ``known_paths`` is a one-column (``path``) table of every landed file; it is
    joined, not broadcast, since it grows with the landing area.
    """
    per_key = records.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.count(F.lit(1)).alias("announcements"), F.min("received_at").alias("first_received"))
    paths = known_paths.select(F.col("path").alias("key")).distinct().withColumn("found", F.lit(True))
    out = per_key.join(paths, "key", "left")
    return out.select("key", route_target(F.col("key")).alias("target"), "announcements", "first_received",
                      F.coalesce("found", F.lit(False)).alias("found"))


def distinct_announcements(records: DataFrame) -> DataFrame:
    """One row per (bucket, key, event_time): first delivery and number of deliveries."""
    return records.groupBy("bucket", "key", "event_time").agg(
        F.min(F.struct("received_at", "event_id")).alias("_first"), F.count(F.lit(1)).alias("deliveries")
    ).select("bucket", "key", "event_time", F.col("_first.event_id").alias("first_event_id"),
             F.col("_first.received_at").alias("first_received"), "deliveries")
