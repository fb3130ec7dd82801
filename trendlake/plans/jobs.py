"""Batch jobs that write tables: ingest, cleanse, category load, publish, backfill, refresh.

Every job takes explicit output folders and table names. Each write either
replaces exactly the partitions it produces or appends under a catalog table that
was registered from its folder first, so a rerun over the same input yields the
same tables and a failed run can simply be started again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from trendlake.functions import region_from_category_path, tag_list
from trendlake.operators import categories as C
from trendlake.operators import cleanse as CL
from trendlake.operators import enrich as E
from trendlake.operators import events as EV
from trendlake.operators import forecast as FC
from trendlake.operators import pages as P
from trendlake.operators import reconcile as R
from trendlake.operators import videos as V
from trendlake.operators.broadcast import checked_broadcast
from trendlake.plans import inputs
from trendlake.schemas import CATEGORY_COLUMNS, CLEANSED_COLUMNS, ENRICHED_COLUMNS, RAW_ROW_COLUMNS
from trendlake.session import run_dir
from trendlake.sinks import writers as W
from trendlake.sources import tables
from trendlake.sources.files import read_category_documents, read_raw_videos, read_video_responses
from trendlake.streaming.state import BATCH, read_batches, write_batch

# Physical layout of the cleansed fact table: one folder per region and chart day,
# so a backfill replaces exactly one day of one region.
CLEANSED_PARTITIONS = ["region", "trending_date"]


@dataclass(frozen=True)
class Lake:
    """Where a deployment keeps its tables: a root folder and a catalog database."""

    root: str
    database: str = "trendlake"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"


def scratch_lake(spark: SparkSession, label: str) -> Lake:
    """A fresh lake below the session's shared folder, with its own catalog database."""
    root = run_dir(spark, label)
    return Lake(root, database=f"trendlake_{root.rsplit('-', 1)[-1]}")


# ---------------------------------------------------------------- cleansing


def write_cleansed(rows: DataFrame, lake: Lake, mode: str = "overwrite") -> str:
    """Write cleansed rows to the region/day-partitioned table and register it.

    A rebalance on the partition columns keeps one writer per partition without
    putting a hot region on a single task.
    """
    table = lake.table("cleansed_videos")
    W.write_catalog_table(rows.hint("rebalance", *CLEANSED_PARTITIONS), table, lake.path("cleansed_videos"),
                  mode=mode, partition_by=CLEANSED_PARTITIONS)
    return table


def read_cleansed(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*CLEANSED_COLUMNS)


def cleanse_videos_job(spark: SparkSession, raw: DataFrame, lake: Lake) -> str:
    """Cleanse raw rows into the partitioned table, register it, quarantine failing rows."""
    table = write_cleansed(CL.cleanse_rows(raw), lake)
    quarantine_raw_rows(raw, lake)
    return table


def quarantine_raw_rows(raw: DataFrame, lake: Lake) -> str:
    """Write raw rows failing a cleansing check, raw text and reasons kept, for replay."""
    path = lake.path("quarantine/raw_rows")
    W.write_partitioned_parquet(CL.quarantined_rows(raw), path, mode="overwrite")
    return path


def cleanse_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleanse every raw chart row into a typed, region-partitioned catalog table."""
    lake = scratch_lake(spark, "cleanse")
    table = cleanse_videos_job(spark, inputs.raw_rows(spark, base_dir), lake)
    return read_cleansed(spark, table)


def raw_row_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows failing cleansing, with every failing check named."""
    lake = scratch_lake(spark, "quarantine")
    path = quarantine_raw_rows(inputs.raw_rows(spark, base_dir), lake)
    return spark.read.parquet(path).select("video_id", "file_path", "reasons", "truncated")


def backfill_job(spark: SparkSession, raw: DataFrame, lake: Lake, region: str, day: str) -> DataFrame:
    """Rebuild one region and day of the cleansed table from raw rows.

    Only that (region, trending_date) partition is replaced, by nothing if the raw rows hold
    none for it; every other partition is left untouched. The raw scan is narrowed by the region folder in the path.
    """
    rows = CL.cleanse_rows(raw.where(F.col("file_path").contains(f"region={region}")))
    rows = rows.where((F.col("region") == region) & (F.col("trending_date") == F.to_date(F.lit(day))))
    table = write_cleansed(rows, lake, mode="overwrite_partitions")
    if rows.isEmpty():
        _clear_partitions(spark, table, ["region", "trending_date"], [(region, day)])
    return read_cleansed(spark, table).where(
        (F.col("region") == region) & (F.col("trending_date") == F.to_date(F.lit(day))))


def backfill_region_day(spark: SparkSession, base_dir: str, region: str = "US", day: str | None = None) -> DataFrame:
    """Cleanse the whole raw table, then rebuild one region and day; returns that slice.

    Without ``day`` the region's most recent chart day is rebuilt.
    """
    lake = scratch_lake(spark, "backfill")
    raw = inputs.raw_rows(spark, base_dir)
    table = write_cleansed(CL.cleanse_rows(raw), lake)
    if day is None:
        latest = read_cleansed(spark, table).where(F.col("region") == region).select(F.max("trending_date")).first()[0]
        day = latest.isoformat() if latest is not None else "1970-01-01"
    return backfill_job(spark, raw, lake, region, day)


# ---------------------------------------------------------------- categories


def load_categories_job(spark: SparkSession, docs: DataFrame, lake: Lake, mode: str = "append") -> str:
    """Load category documents into the region-partitioned category table.

    Documents count in (landed_at, doc_id) order. ``append`` keeps every
    document's rows; ``overwrite`` keeps only the last document's rows;
    ``overwrite_partitions`` replaces each region with its last document, which
    empties a region whose last document held nothing. ``reload`` replaces the table and
    the quarantine by every document's rows. Invalid documents go to the quarantine.
    """
    if mode not in (*W.WRITE_MODES, "reload"):
        raise ValueError(f"mode must be one of {(*W.WRITE_MODES, 'reload')}")
    table = lake.table("categories")
    path = lake.path("categories")
    W.write_partitioned_parquet(C.invalid_category_documents(docs), lake.path("quarantine/category_docs"),
                                mode="overwrite" if mode == "reload" else "append")
    parsed = C.parse_category_documents(docs)
    if mode == "overwrite":
        last = parsed.agg(F.max_by("doc_id", F.struct("landed_at", "doc_id")).alias("doc_id"))
        batch = docs.join(last, "doc_id", "left_semi")
    elif mode == "overwrite_partitions":
        last = parsed.groupBy("region").agg(F.max_by("doc_id", F.struct("landed_at", "doc_id")).alias("doc_id"))
        batch = docs.join(last, "doc_id", "left_semi")
    else:
        batch = docs
    rows = C.flatten_categories(batch)
    W.write_catalog_table(rows, table, path, mode="overwrite" if mode == "reload" else mode, partition_by=["region"])
    if mode == "overwrite_partitions":
        _empty_regions_without_rows(spark, table, parsed.join(last, "doc_id", "left_semi"), rows)
    return table


def _empty_regions_without_rows(spark: SparkSession, table: str, last_docs: DataFrame, rows: DataFrame) -> None:
    """Clear the partitions of regions whose latest document yielded no rows.

    The list of such regions is bounded by the number of regions.
    """
    empty = (last_docs.where(F.col("region").isNotNull()).select("region")
             .join(rows.select("region").distinct(), "region", "left_anti").collect())
    _clear_partitions(spark, table, ["region"], [(row["region"],) for row in empty])


def _clear_partitions(spark: SparkSession, table: str, keys: list[str], values: list[tuple[str, ...]]) -> None:
    """Replace the given partitions of a catalog table by nothing."""
    data_cols = [f for f in spark.table(table).schema.fields if f.name not in keys]
    view = f"_empty_{table.replace('.', '_')}"
    spark.createDataFrame([], T.StructType(data_cols)).createOrReplaceTempView(view)
    for row in values:
        part = ", ".join("{} = '{}'".format(key, value.replace("'", "''")) for key, value in zip(keys, row))
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({part}) SELECT * FROM {view}")
    spark.catalog.dropTempView(view)


def read_categories(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*CATEGORY_COLUMNS)


def cleanse_categories(spark: SparkSession, base_dir: str, mode: str = "append") -> DataFrame:
    """Flatten every landed category document into the catalog table (every landing counts)."""
    lake = scratch_lake(spark, "categories")
    table = load_categories_job(spark, inputs.category_docs(spark, base_dir), lake, mode)
    return read_categories(spark, table)


def load_category_table(spark: SparkSession, base_dir: str, mode: str = "overwrite_partitions") -> DataFrame:
    """Load category documents under a write mode; returns the resulting table."""
    return cleanse_categories(spark, base_dir, mode)


def ingest_category_documents_job(docs: DataFrame, out_dir: str) -> DataFrame:
    """Write each region's current category document as one JSON file per region folder.

    Valid documents are indented, others are written as received, a failed fetch ('{}')
    included; only the regions present are replaced.
    """
    current = C.current_documents(docs)
    bodies = docs.join(current.select("doc_id", "region"), "doc_id").select("region", "body")
    W.write_category_documents(bodies, out_dir)
    return current


def ingest_category_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the current category document per region as one JSON file."""
    lake = scratch_lake(spark, "category-docs")
    return ingest_category_documents_job(inputs.category_docs(spark, base_dir), lake.path("raw/categories"))


def rebuild_categories_job(spark: SparkSession, docs: DataFrame, lake: Lake) -> str:
    """Store each region's current category document, then rebuild the category table from the
    stored files alone. Documents whose path names no region are left out. Returns the table's name."""
    stored = lake.path("raw/categories")
    ingest_category_documents_job(docs.where(region_from_category_path("path") != ""), stored)
    return load_categories_job(spark, read_category_documents(spark, stored), lake, "reload")


def rebuild_categories_from_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The category table as the stored category files give it."""
    lake = scratch_lake(spark, "category-files")
    table = rebuild_categories_job(spark, inputs.category_docs(spark, base_dir), lake)
    return read_categories(spark, table).drop("doc_id", "landed_at")


class CategoryHistoryStore:
    """The category title history as a catalog table, merged document batch by batch.

    Every merge writes a new snapshot folder (the previous one is read, never
    overwritten in place) and re-points the table at it, together with the list of
    documents merged so far. Documents that land before ones already merged make
    the store rebuild from the category rows it is given.
    """

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark = spark
        self.lake = lake
        self.table = lake.table("category_history")
        self.docs_table = lake.table("category_history_docs")

    def _replace(self, table: str, df: DataFrame, name: str) -> None:
        path = self.lake.path(f"{name}/v={uuid.uuid4().hex[:12]}")
        W.write_partitioned_parquet(df, path, mode="overwrite")
        W.ensure_database(self.spark, table, path)
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.catalog.createTable(table, path=path, source="parquet")

    def merge(self, new_categories: DataFrame, all_categories: DataFrame | None = None) -> None:
        new_docs = C.first_titles(new_categories).select("region", "doc_id", "landed_at").distinct()
        if not self.spark.catalog.tableExists(self.table):
            history, docs = C.category_history(new_categories), new_docs
        else:
            old = self.spark.table(self.table)
            old_docs = self.spark.table(self.docs_table)
            late = C.out_of_order_documents(old_docs, new_categories).limit(1).count() > 0
            if late and all_categories is None:
                raise ValueError("documents land before merged ones; pass all category rows to rebuild")
            if late:
                history = C.category_history(all_categories)
                docs = C.first_titles(all_categories).select("region", "doc_id", "landed_at").distinct()
            else:
                history = C.merge_category_history(old, old_docs, new_categories)
                docs = old_docs.unionByName(new_docs)
        self._replace(self.table, history, "category_history")
        self._replace(self.docs_table, docs, "category_history_docs")

    def read(self) -> DataFrame:
        return self.spark.table(self.table).select("region", "categoryid", "title", "valid_from", "valid_to",
                                                   "is_current")


def category_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated versions of each region's category titles, merged into the history table in two batches:
    the documents landed up to the middle of the landing period, then the rest."""
    lake = scratch_lake(spark, "category-history")
    cats = inputs.categories(spark, base_dir)
    bounds = cats.select(F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi")).first()
    store = CategoryHistoryStore(spark, lake)
    if bounds["lo"] is None:
        store.merge(cats)
        return store.read()
    middle = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2
    store.merge(cats.where(F.col("landed_at") <= F.lit(middle)), cats)
    store.merge(cats.where(F.col("landed_at") > F.lit(middle)), cats)
    return store.read()


# ---------------------------------------------------------------- chart pages


def ingest_pages_job(pages: DataFrame, out_dir: str, quarantine_dir: str, staging_dir: str,
                     regions: list[str] | None = None) -> DataFrame:
    """Daily ingest: landed chart pages to raw region-partitioned CSV files.

    Bodies are parsed once into a staging table of items and rejected pages; the
    CSV files (header row, every value quoted, one folder per region, only the
    regions present replaced) and the quarantines of bad pages and items are
    filters of it. Returns the ingested rows (page_id, position, region, the
    sixteen text columns, path and landed_at).
    """
    W.write_partitioned_parquet(P.staged_items(pages, regions), staging_dir, mode="overwrite")
    staged = pages.sparkSession.read.parquet(staging_dir)
    rows = P.ingested_from_staged(staged, keep=("path", "landed_at"))
    W.write_raw_videos(rows.drop("page_id", "position", "path", "landed_at").hint("rebalance", "region"), out_dir)
    W.write_partitioned_parquet(P.rejected_pages_from_staged(staged), f"{quarantine_dir}/pages", mode="overwrite")
    W.write_partitioned_parquet(P.rejected_items_from_staged(staged), f"{quarantine_dir}/items", mode="overwrite")
    return rows


def ingest_chart_pages(spark: SparkSession, base_dir: str, regions: list[str] | None = None) -> DataFrame:
    """Ingest landed chart pages into raw CSV; returns the ingested rows."""
    lake = scratch_lake(spark, "ingest")
    rows = ingest_pages_job(inputs.pages(spark, base_dir), lake.path("raw/statistics"),
                            lake.path("quarantine"), lake.path("staging/chart_items"), regions)
    return rows.drop("path", "landed_at")


def check_required_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Required-field check of every chart item; failing items are written to the quarantine."""
    lake = scratch_lake(spark, "item-check")
    checked = P.check_required_fields(inputs.pages(spark, base_dir))
    path = lake.path("quarantine/items")
    W.write_partitioned_parquet(checked.where(~F.col("valid")).select("page_id", "position", "reason"), path, mode="overwrite")
    return checked


# ---------------------------------------------------------------- notifications


def route_landing_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route each announced file to its job; quarantine cut-off notifications."""
    lake = scratch_lake(spark, "routing")
    events = inputs.events(spark, base_dir)
    W.write_partitioned_parquet(EV.broken_notifications(events), lake.path("quarantine/notifications"), mode="overwrite")
    known = (tables.chart_pages(spark, base_dir).select("path")
             .unionByName(tables.trending_rows(spark, base_dir).select(F.col("file_path").alias("path")))
             .unionByName(tables.category_docs(spark, base_dir).select("path")))
    return EV.route_landing_events(EV.decode_object_events(events), known)


# ---------------------------------------------------------------- publish


@dataclass(frozen=True)
class PublishResult:
    table: str
    unmatched_rows: int


def publish_job(spark: SparkSession, cleansed_table: str, categories_table: str, lake: Lake) -> PublishResult:
    """Join the catalog's cleansed rows to categories and publish the analytics table.

    Region partitions present in the result are replaced and those of regions that left the
    input are emptied, so the table equals the join of the whole input. New columns are added to the
    table schema; changed types are rejected. Reports rows left without a category.
    """
    videos = read_cleansed(spark, cleansed_table)
    cats = read_categories(spark, categories_table)
    published = E.enrich_videos(videos, cats)
    table = lake.table("analytics")
    W.write_catalog_table(published.hint("rebalance", "region"), table, lake.path("analytics"),
                          mode="overwrite_partitions", partition_by=["region"])
    _empty_regions_without_rows(spark, table, spark.table(table).select("region").distinct(), videos)
    unmatched = E.unmatched_rows(videos, cats).count()
    return PublishResult(table, unmatched)


def read_analytics(spark: SparkSession, table: str) -> DataFrame:
    cols = spark.table(table).columns
    return spark.table(table).select(*ENRICHED_COLUMNS, *[c for c in cols if c not in ENRICHED_COLUMNS])


def publish_analytics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleanse, load categories, then publish the analytics table; returns its rows."""
    lake = scratch_lake(spark, "publish")
    cleansed_table = write_cleansed(inputs.cleansed(spark, base_dir), lake)
    categories_table = load_categories_job(spark, inputs.category_docs(spark, base_dir), lake, "append")
    result = publish_job(spark, cleansed_table, categories_table, lake)
    return read_analytics(spark, result.table).select(*ENRICHED_COLUMNS)


def with_engagement_columns(enriched: DataFrame) -> DataFrame:
    """Two derived columns that later rows of the analytics table carry."""
    return enriched.select("*", F.size(tag_list("tags")).alias("tag_count"),
                           F.try_divide(F.col("likes"), F.col("views")).alias("like_rate"))


def evolve_analytics_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the earlier half of the chart period, then append the rest with two new columns.

    The table schema gains ``tag_count`` and ``like_rate``; rows written before
    read them as NULL. Every enriched row is written exactly once.
    """
    lake = scratch_lake(spark, "evolve")
    enriched = inputs.enriched(spark, base_dir)
    bounds = enriched.select(F.min("trending_date"), F.max("trending_date"))
    mid = bounds.select(F.date_add(F.col("min(trending_date)"),
                                   (F.datediff(F.col("max(trending_date)"), F.col("min(trending_date)")) / 2)
                                   .cast("int"))).scalar()
    early = enriched.where(F.col("trending_date") < mid)
    late = enriched.where(~(F.col("trending_date") < mid) | F.col("trending_date").isNull())
    table = lake.table("analytics")
    W.write_catalog_table(early, table, lake.path("analytics"), mode="append", partition_by=["region"])
    W.write_catalog_table(with_engagement_columns(late), table, lake.path("analytics"), mode="append", partition_by=["region"])
    return read_analytics(spark, table)


# ---------------------------------------------------------------- checks and forecasts


def reconcile_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account for every landed chart entry and raw row of a region: published, or lost at which step."""
    lake = scratch_lake(spark, "reconcile")
    pages = inputs.pages(spark, base_dir)
    rows = ingest_pages_job(pages, lake.path("raw/statistics"), lake.path("quarantine"), lake.path("staging/chart_items"))
    ingested = rows.withColumnsRenamed({"path": "file_path", "landed_at": "file_modified_at"})
    return R.reconciled(R.page_items(pages), ingested, inputs.raw_rows(spark, base_dir), inputs.categories(spark, base_dir))


def forecast_views(spark: SparkSession, base_dir: str, cutoff: str = "2024-06-01") -> DataFrame:
    """Forecast each video's views at its next chart date, from ``cutoff`` on, with a model of the time before."""
    model = Lake(run_dir(spark, "forecast")).path("models/view_growth")
    rows = FC.with_next_date(FC.daily_views(inputs.cleansed(spark, base_dir)))
    FC.save_model(spark, FC.fit_rate(rows.where(F.col("next_date") < cutoff)), cutoff, model)
    return FC.forecast_views(rows.where(F.col("trending_date") >= cutoff), FC.load_model(spark, model))


# ---------------------------------------------------------------- current state


STATE_COLUMNS = ["region", "video_id", "first_seen", "last_seen", "last_views", "files"]


def state_contribution(cleansed: DataFrame) -> DataFrame:
    """One batch's contribution to the video state: per (region, video_id) summary."""
    rows = cleansed.where(F.col("region").isNotNull() & F.col("video_id").isNotNull())
    return rows.groupBy("region", "video_id").agg(
        F.min("trending_date").alias("first_seen"),
        F.max(F.struct("trending_date", "file_modified_at", "views")).alias("last"),
        F.count_distinct("file_path").alias("files"))


class VideoStateStore:
    """Current state of every video per region, merged file batch by file batch.

    Each merge writes the summary of its rows and the list of its raw files under a version
    number of its own; reading combines the summaries. The list is written first and the number comes
    from the summaries, so a rerun after a failure takes the same number again, and
    a file merged before is skipped.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def merge(self, cleansed_batch: DataFrame, version: int | None = None) -> int:
        """Merge cleansed rows of whole raw files; returns the version written."""
        if version is None:
            merged = read_batches(self.spark, f"{self.root}/state")
            last = None if merged is None else merged.select(F.max(BATCH)).first()[0]
            version = 1 if last is None else last + 1
        done = read_batches(self.spark, f"{self.root}/files", before=version)
        if done is not None:
            cleansed_batch = cleansed_batch.join(done.select("file_path"), "file_path", "left_anti")
        write_batch(cleansed_batch.select("file_path").distinct(), f"{self.root}/files", version)
        self._write_state(state_contribution(cleansed_batch), version)
        return version

    def _write_state(self, contribution: DataFrame, version: int) -> None:
        write_batch(contribution, f"{self.root}/state", version)

    def table(self) -> DataFrame:
        merged = read_batches(self.spark, f"{self.root}/state")
        if merged is None:
            raise RuntimeError("no state merged yet")
        state = merged.groupBy("region", "video_id").agg(
            F.min("first_seen").alias("first_seen"), F.max("last").alias("last"), F.sum("files").alias("files"))
        return state.select("region", "video_id", "first_seen", F.col("last.trending_date").alias("last_seen"),
                            F.col("last.views").alias("last_views"), "files")


def current_video_state_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge all cleansed rows into a fresh state store, then merge them again (no change)."""
    store = VideoStateStore(spark, run_dir(spark, "video-state"))
    rows = inputs.cleansed(spark, base_dir)
    store.merge(rows)
    store.merge(rows)
    return store.table()


# ---------------------------------------------------------------- daily refresh


# The ids of erased videos, kept so that no later run brings them back.
PURGED = "purged_videos"


def purged_videos(spark: SparkSession, lake: Lake) -> DataFrame | None:
    """The ids of all videos erased from the lake, or None if there never were any."""
    found = read_batches(spark, lake.path(PURGED))
    return None if found is None else found.select("video_id").distinct()


def refresh(spark: SparkSession, pages: DataFrame, raw_rows: DataFrame, category_docs: DataFrame,
            lake: Lake) -> DataFrame:
    """One daily run: ingest pages, cleanse all raw rows, load categories, publish, summarise.

    ``pages`` are landed chart responses (page_id, path, fetched_at, landed_at,
    body), ``raw_rows`` raw chart rows with their file and time, ``category_docs``
    landed category documents. Every step replaces what it writes, so the run can
    be restarted from the start after a failure and a rerun over the same input
    yields the same tables.
    """
    ingested = ingest_pages_job(pages, lake.path("raw/statistics"), lake.path("quarantine"),
                                lake.path("staging/chart_items"))
    from_pages = ingested.select(
        *[c for c in RAW_ROW_COLUMNS if c not in ("file_path", "file_modified_at")],
        F.col("path").alias("file_path"), F.col("landed_at").alias("file_modified_at"))
    raw = raw_rows.select(*RAW_ROW_COLUMNS).unionByName(from_pages)
    purged = purged_videos(spark, lake)
    if purged is not None:
        raw = raw.join(checked_broadcast(purged), "video_id", "left_anti").select(*RAW_ROW_COLUMNS)
    cleansed_table = write_cleansed(CL.cleanse_rows(raw), lake)
    quarantine_raw_rows(raw, lake)
    categories_table = load_categories_job(spark, category_docs, lake, "reload")
    result = publish_job(spark, cleansed_table, categories_table, lake)
    return V.daily_summary(read_analytics(spark, result.table))


def daily_refresh_job(spark: SparkSession, base_dir: str, lake: Lake) -> DataFrame:
    """The daily run over a folder of landing tables."""
    return refresh(spark, inputs.pages(spark, base_dir), inputs.raw_rows(spark, base_dir),
                   inputs.category_docs(spark, base_dir), lake)


def refresh_from_files(spark: SparkSession, landing_dir: str, lake: Lake) -> DataFrame:
    """The daily run over landed files: ``videos/`` chart responses, ``raw/`` chart CSV files
    and ``categories/`` category documents below ``landing_dir``.

    A landed response file carries no fetch time, so its modification time stands
    for both fetch and landing.
    """
    root = landing_dir.rstrip("/")
    return refresh(spark, read_video_responses(spark, f"{root}/videos"), read_raw_videos(spark, f"{root}/raw"),
                   read_category_documents(spark, f"{root}/categories"), lake)


def daily_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the daily refresh into a fresh lake; returns the per region-day summary."""
    return daily_refresh_job(spark, base_dir, scratch_lake(spark, "daily"))
