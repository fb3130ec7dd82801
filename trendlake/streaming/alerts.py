"""Alerts on chart pages as they land: videos that break out internationally, and regions that fall silent.

Every batch adds what it saw to the stored sightings or deliveries and judges anew only the
videos or regions concerned. Times are those in the data, so neither the order of arrival nor
restarts change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from trendlake.operators import pages as P
from trendlake.operators.broadcast import checked_broadcast
from trendlake.streaming.jobs import _foreach_batch, run_until_done
from trendlake.streaming.state import BATCH, latest_per_key, read_batches, write_batch

MICROS = 1_000_000


def breakouts(sightings: DataFrame, min_regions: int = 3, days: int = 7) -> DataFrame:
    """The first time each video was on the charts of ``min_regions`` regions within ``days`` days.

    ``sightings`` has video_id, region and seen_at. Returns video_id, alert_at and the sorted regions; a
    window holds the sightings later than ``days`` days before its end.
    """
    moment = F.unix_micros("seen_at")
    frame = (Window.partitionBy("video_id").orderBy(moment)
             .rangeBetween(1 - days * 86_400 * MICROS, Window.currentRow))
    # One row per video and moment: the frame then holds sets of regions, not single sightings.
    moments = sightings.groupBy("video_id", "seen_at").agg(F.collect_set("region").alias("regions"))
    seen = moments.select("video_id", "seen_at", F.array_distinct(F.flatten(F.collect_list("regions").over(frame))).alias("regions"))
    first = seen.where(F.size("regions") >= min_regions).groupBy("video_id").agg(F.min(F.struct("seen_at", "regions")).alias("first"))
    return first.select("video_id", F.col("first.seen_at").alias("alert_at"), F.array_sort("first.regions").alias("regions"))


def stream_breakout_alerts(spark: SparkSession, pages_stream: DataFrame, state_root: str, checkpoint: str,
                           min_regions: int = 3, days: int = 7) -> None:
    """Alert when a video breaks out internationally, while chart pages keep landing.

    A page that lands late counts at its fetch time; it may add an alert or move one earlier.
    """
    sightings = f"{state_root}/sightings"

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(P.chart_sightings(batch).distinct(), sightings, batch_id)
        seen = read_batches(spark, sightings, before=batch_id + 1)
        touched = seen.where(F.col(BATCH) == batch_id).select("video_id").distinct()
        known = seen.join(checked_broadcast(touched), "video_id", "left_semi")
        write_batch(breakouts(known, min_regions, days), f"{state_root}/alerts", batch_id)

    run_until_done(_foreach_batch(pages_stream, merge, checkpoint))


def breakout_alerts(spark: SparkSession, state_root: str) -> DataFrame:
    """The current alert of every video that broke out."""
    return latest_per_key(read_batches(spark, f"{state_root}/alerts"), "video_id")


def silences(deliveries: DataFrame, clock, hours: int = 48) -> DataFrame:
    """Deliveries (region, landed_at) that no other of their region followed for more than ``hours`` hours.

    ``clock`` is the latest time known. Returns region, silent_since, alert_at and resumed_at, which is NULL
    while the silence lasts.
    """
    following = F.lead("landed_at").over(Window.partitionBy("region").orderBy("landed_at"))
    waited = F.unix_micros(F.coalesce("resumed_at", F.lit(clock))) - F.unix_micros("landed_at")
    return (deliveries.select("region", "landed_at").distinct().withColumn("resumed_at", following)
            .where(waited > hours * 3600 * MICROS)
            .select("region", F.col("landed_at").alias("silent_since"),
                    (F.col("landed_at") + F.make_dt_interval(hours=F.lit(hours))).alias("alert_at"), "resumed_at"))


def stream_stale_regions(spark: SparkSession, pages_stream: DataFrame, state_root: str, raised_dir: str, checkpoint: str,
                         hours: int = 48) -> None:
    """Alert when a region stops delivering charts, while pages of other regions keep landing.

    The clock is the latest landing of any page. Once it passes, the batch writes the alert to
    ``raised_dir``; each silence is raised once.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(P.chart_deliveries(batch).distinct(), f"{state_root}/deliveries", batch_id)
        write_batch(batch.agg(F.max("landed_at").alias("clock")), f"{state_root}/clock", batch_id)
        now = stale_regions(spark, state_root, hours, before=batch_id + 1)
        raised = read_batches(spark, raised_dir, before=batch_id)
        if raised is not None:
            now = now.join(raised.select("region", "silent_since"), ["region", "silent_since"], "left_anti")
        write_batch(now.select("region", "silent_since", "alert_at"), raised_dir, batch_id)

    run_until_done(_foreach_batch(pages_stream, merge, checkpoint))


def stale_regions(spark: SparkSession, state_root: str, hours: int = 48, before: int | None = None) -> DataFrame:
    """All silences so far, with the delivery that ended each."""
    clock = read_batches(spark, f"{state_root}/clock", before).agg(F.max("clock")).first()[0]
    return silences(read_batches(spark, f"{state_root}/deliveries", before), clock, hours)
