"""Upkeep of a lake's tables: merging small files and erasing videos.

Both rewrite partitions. The new content is first written next to the table as a complete copy and entered in
a journal; only then are the partitions replaced from the copy. A run that was interrupted in between is
finished from the copy by the next one, so no row is lost or doubled. Copies can be deleted once the
journal calls them done, and stored item ids once their run has ended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from trendlake.functions.json import without_items
from trendlake.operators import pages as P
from trendlake.operators.broadcast import BROADCAST_MAX_IDS, checked_broadcast
from trendlake.plans import jobs
from trendlake.plans.jobs import Lake
from trendlake.sinks import writers as W
from trendlake.streaming.state import read_batches

JOURNAL = "copy string, table string, keys array<string>, parts array<array<string>>, files int, done boolean"
FILE = "_file"


def replace_partitions(spark: SparkSession, lake: Lake, name: str, keys: list[str], rows: DataFrame, parts: list[tuple],
                       files: int = 1) -> None:
    """Replace the partitions ``parts`` (values of ``keys``) of a table by ``rows``, their complete new content.

    ``rows`` may carry ``_file``, the number below ``files`` of the file of its partition that a row goes to.
    """
    if not parts:
        return
    copy = f"upkeep/{name}-{uuid.uuid4().hex[:12]}"
    rows = rows if FILE in rows.columns else rows.withColumn(FILE, F.lit(0))
    rows.write.partitionBy(*keys).parquet(lake.path(copy))
    values = [[None if value is None else str(value) for value in part] for part in parts]
    entry = spark.createDataFrame([(copy, name, keys, values, files, False)], JOURNAL)
    entry.write.mode("append").parquet(lake.path("upkeep/journal"))
    finish_replacements(spark, lake)


def finish_replacements(spark: SparkSession, lake: Lake) -> None:
    """Carry out all replacements whose copy is complete but that the journal does not call done."""
    journal = read_batches(spark, lake.path("upkeep/journal"))
    if journal is None:
        return
    for entry in journal.groupBy("copy").agg(F.bool_or("done").alias("done"), F.first(F.struct("*")).alias("e")).where("not done").collect():
        _replace_from_copy(spark, lake, *entry.e[:5])
        done = spark.createDataFrame([(*entry.e[:5], True)], JOURNAL)
        done.write.mode("append").parquet(lake.path("upkeep/journal"))


def _replace_from_copy(spark: SparkSession, lake: Lake, copy: str, name: str, keys: list[str], parts: list[list[str]], files: int) -> None:
    table, path = lake.table(name), lake.path(name)
    schema = spark.table(table).schema.add(FILE, T.IntegerType())
    rows = spark.read.schema(schema).parquet(lake.path(copy))
    filled = {tuple(None if value is None else str(value) for value in row) for row in rows.select(*keys).distinct().collect()}
    jobs._clear_partitions(spark, table, keys, [tuple(part) for part in parts if tuple(part) not in filled])
    dealt = rows.repartition(max(1, len(filled) * files), *keys, FILE).drop(FILE)
    W.write_partitioned_parquet(dealt, path, keys, "overwrite_partitions")
    spark.catalog.refreshTable(table)


# ---------------------------------------------------------------- small files


def file_layout(spark: SparkSession, table: str, key: str) -> DataFrame:
    """rows, files and bytes of every partition of a table."""
    rows = spark.table(table).select(key, "_metadata.file_path", "_metadata.file_size")
    return (rows.groupBy(key, "file_path", "file_size").agg(F.count("*").alias("n")).groupBy(key)
            .agg(F.sum("n").alias("rows"), F.count("*").alias("files"), F.sum("file_size").alias("bytes")))


def compact_table(spark: SparkSession, lake: Lake, name: str, key: str = "region", target: int = 128 << 20) -> DataFrame:
    """Merge the files of each partition into files of about ``target`` bytes: key, rows, files_before, files_after.

    Only partitions with more files than their size calls for are rewritten, so compacting again changes nothing.
    """
    finish_replacements(spark, lake)
    table = lake.table(name)
    before = spark.createDataFrame(file_layout(spark, table, key).collect(), f"{key} string, rows long, files long, bytes long")
    wanted = F.greatest(F.ceil(F.col("bytes") / target), F.lit(1)).cast("int")
    # Merged files may turn out smaller than their parts and then fit into fewer.
    while parts := file_layout(spark, table, key).select(key, "files", wanted.alias("wanted")).where("files > wanted").collect():
        listed = F.broadcast(spark.createDataFrame([(row[0], row.wanted) for row in parts], f"{key} string, wanted int"))
        columns = spark.table(table).columns
        rows = spark.table(table).join(listed, key).withColumn(FILE, F.pmod(F.xxhash64(*columns), F.col("wanted")).cast("int"))
        replace_partitions(spark, lake, name, [key], rows.select(*columns, FILE), [(row[0],) for row in parts],
                           max(row.wanted for row in parts))
    after = file_layout(spark, table, key).select(key, "rows", F.col("files").alias("files_after"))
    return before.select(key, F.col("files").alias("files_before")).join(after, key).select(key, "rows", "files_before", "files_after")


# ---------------------------------------------------------------- erasing videos

# The layers that hold rows of videos, with the columns their tables are partitioned by.
ROW_LAYERS = {"raw_rows": ["arrived_on"], "quarantined_rows": ["arrived_on"], "cleansed_videos": jobs.CLEANSED_PARTITIONS,
              "analytics": ["region"]}


def store_landed(spark: SparkSession, lake: Lake, pages: DataFrame, raw_rows: DataFrame) -> None:
    """Keep landed pages, raw rows and the rows that fail cleansing as tables, partitioned by the day they arrived."""
    for name, rows, arrival in (("landed_pages", pages, "landed_at"), ("raw_rows", raw_rows, "file_modified_at"),
                                ("quarantined_rows", jobs.CL.quarantined_rows(raw_rows), "file_modified_at")):
        W.write_catalog_table(rows.withColumn("arrived_on", F.date_format(arrival, "yyyy-MM-dd")).hint("rebalance", "arrived_on"),
                              lake.table(name), lake.path(name), "overwrite", ["arrived_on"])


def purge_removed_videos(spark: SparkSession, lake: Lake) -> DataFrame:
    """Erase the videos that the source reported as removed from every layer: layer, erased, kept.

    The ids are remembered first. Later runs erase them again wherever they come back, and the daily
    refresh of the lake leaves them out.
    """
    finish_replacements(spark, lake)
    removed = spark.table(lake.table("cleansed_videos")).where("video_error_or_removed").select("video_id").distinct()
    known = jobs.purged_videos(spark, lake)
    new = removed if known is None else removed.join(known, "video_id", "left_anti")
    new.write.mode("append").parquet(lake.path(jobs.PURGED))
    purged = checked_broadcast(jobs.purged_videos(spark, lake))

    counts = [("landed_items", *_purge_pages(spark, lake, purged))]
    for name, keys in ROW_LAYERS.items():
        table = spark.table(lake.table(name))
        total = table.count()
        hit = table.join(purged, "video_id", "left_semi").groupBy(*keys).count().collect()
        parts = [tuple(row[key] for key in keys) for row in hit]
        types = ", ".join(f"`{key}` {table.schema[key].dataType.simpleString()}" for key in keys)
        listed, same = spark.createDataFrame(parts, types).alias("p"), F.lit(True)
        for key in keys:
            same = same & F.col(f"t.{key}").eqNullSafe(F.col(f"p.{key}"))
        kept = table.alias("t").join(F.broadcast(listed), same, "left_semi").join(purged, "video_id", "left_anti")
        replace_partitions(spark, lake, name, keys, kept.select(*table.columns), parts)
        erased = sum(row["count"] for row in hit)
        counts.append(({"analytics": "published_rows"}.get(name, name), erased, total - erased))
    return spark.createDataFrame(counts, "layer string, erased long, kept long").where(
        F.col("layer").isin("landed_items", "raw_rows", "published_rows"))


def _purge_pages(spark: SparkSession, lake: Lake, purged: DataFrame) -> tuple[int, int]:
    """Cut the items of purged videos out of the landed pages; the number of items erased and kept."""
    pages = spark.table(lake.table("landed_pages"))
    items = P.explode_items(P.parse_pages(pages), "arrived_on").select("page_id", "arrived_on", P.video_id_of("item").alias("video_id"))
    # Parsing takes by far the longest, so it is done once; all that follows reads the stored ids.
    ids = lake.path(f"upkeep/item_ids-{uuid.uuid4().hex[:12]}")
    items.write.parquet(ids)
    items = spark.read.schema(items.schema).parquet(ids)
    total = items.count()
    found = items.join(purged, "video_id", "left_semi").groupBy("page_id", "arrived_on").agg(
        F.count("*").alias("n"), F.collect_set("video_id").alias("ids"))
    days = found.groupBy("arrived_on").agg(F.sum("n").alias("n")).collect()
    parts = [(row.arrived_on,) for row in days]
    touched = pages.where(F.col("arrived_on").isin([part[0] for part in parts]))
    cut = touched.join(found.select("page_id", "ids"), "page_id").withColumn("body", without_items("body", "ids")).select(*pages.columns)
    rest = touched.join(checked_broadcast(found.select("page_id"), BROADCAST_MAX_IDS), "page_id", "left_anti").select(*pages.columns)
    replace_partitions(spark, lake, "landed_pages", ["arrived_on"], cut.unionAll(rest), parts)
    erased = sum(row.n for row in days)
    return erased, total - erased
