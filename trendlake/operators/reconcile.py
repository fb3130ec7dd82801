"""Account for every landed chart entry and raw row: published, or lost at which step."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from trendlake.functions import json as J
from trendlake.functions import region_from_path
from trendlake.operators import cleanse as CL
from trendlake.operators import enrich as E
from trendlake.operators import pages as P
from trendlake.operators.broadcast import BROADCAST_MAX_IDS, checked_broadcast
from trendlake.schemas import RAW_ROW_COLUMNS

COUNTS = ["landed_items", "superseded_items", "over_limit_items", "rejected_items", "ingested_rows", "csv_rows",
          "unmatched_rows", "published_rows"]


def page_items(pages: DataFrame, chart_size: int = P.CHART_SIZE) -> DataFrame:
    """Per page: its region, its items, and how many of them each step of the ingest leaves out."""
    superseded = P.superseded_landings(pages).withColumn("superseded", F.lit(True))
    parsed = P.valid_pages(P.parse_pages(pages)).join(checked_broadcast(superseded, BROADCAST_MAX_IDS), "page_id", "left")
    charted = F.slice("items", 1, chart_size)
    failing = F.when(F.col("is_error"), F.size(charted)).otherwise(
        F.size(F.filter(charted, lambda item: P.failing_reason(item).isNotNull())))
    gone = F.coalesce("superseded", F.lit(False))
    return parsed.select("region", F.col("n_items").alias("landed_items"),
                         F.when(gone, F.col("n_items")).otherwise(0).alias("superseded_items"),
                         F.when(gone, 0).otherwise(F.greatest(F.col("n_items") - chart_size, F.lit(0))).alias("over_limit_items"),
                         F.when(gone, 0).otherwise(failing).alias("rejected_items"))


def reconciled(items: DataFrame, ingested: DataFrame, raw_rows: DataFrame, categories: DataFrame) -> DataFrame:
    """The counts of every layer per region; reading the result fails for a region whose counts don't balance.

    ``items`` are those of :func:`page_items`, ``ingested`` the chart rows that the ingest put out (raw rows
    with file_path), ``raw_rows`` the rows of chart files. Both are cleansed and joined to ``categories``.
    """
    def rows(df: DataFrame, name: str) -> DataFrame:
        return df.select(region_from_path("file_path").alias("region"), F.lit(1).alias(name))

    cleansed = CL.cleanse_rows(raw_rows.select(*RAW_ROW_COLUMNS).unionByName(ingested.select(*RAW_ROW_COLUMNS)))
    joined = E.enrich_videos(cleansed, categories, how="left", match_flag=True)
    published = joined.select("region", F.col("category_matched").cast("int").alias("published_rows"),
                              (~F.col("category_matched")).cast("int").alias("unmatched_rows"))
    layers = items
    for layer in (rows(ingested, "ingested_rows"), rows(raw_rows, "csv_rows"), published):
        layers = layers.unionByName(layer, allowMissingColumns=True)
    counts = layers.groupBy("region").agg(*[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in COUNTS])
    balanced = F.expr("""landed_items = superseded_items + over_limit_items + rejected_items + ingested_rows
                         and ingested_rows + csv_rows = published_rows + unmatched_rows""")
    failure = F.raise_error(F.concat(F.lit("counts don't balance: "), F.to_json(F.struct("region", *COUNTS))))
    checked = F.when(balanced, F.col("landed_items")).otherwise(failure.cast("long")).alias("landed_items")
    return counts.where("landed_items > 0 or csv_rows > 0").select("region", checked, *COUNTS[1:])
