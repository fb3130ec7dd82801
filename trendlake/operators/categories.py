"""Category list documents: flattening, the per-region dimension and title history."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql import types as T

from trendlake.functions import parse_long, region_from_category_path
from trendlake.functions import json as J
from trendlake.schemas import CATEGORY_COLUMNS, CATEGORY_ITEM_SCHEMA


def snake_case(name: str) -> str:
    """camelCase or dotted path part to snake_case: channelId -> channel_id."""
    return re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", name).lower()


def leaf_paths(schema: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[tuple[str, ...], T.DataType]]:
    """Every non-struct field of a nested struct, as (path, type), in schema order."""
    leaves = []
    for f in schema.fields:
        path = prefix + (f.name,)
        if isinstance(f.dataType, T.StructType):
            leaves.extend(leaf_paths(f.dataType, path))
        else:
            leaves.append((path, f.dataType))
    return leaves


def catalog_safe_names(paths: list[tuple[str, ...]]) -> list[str]:
    """Column names for nested paths: parts joined by '_', each in snake case.

    Raises when two paths end up with the same name.
    """
    names = ["_".join(snake_case(p) for p in path) for path in paths]
    seen: dict[str, tuple[str, ...]] = {}
    for name, path in zip(names, paths):
        if name in seen:
            raise ValueError(f"column name collision: {'.'.join(seen[name])} and {'.'.join(path)} both map to {name}")
        seen[name] = path
    return names


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename dotted or camelCase columns to catalog-safe snake case; raise on a collision.

    ``snippet.channelId`` becomes ``snippet_channel_id``.
    """
    names = catalog_safe_names([tuple(c.split(".")) for c in df.columns])
    return df.toDF(*names)


def flatten_variant(item, schema: T.StructType) -> list:
    """One typed column per leaf of ``schema``, read from a variant by path.

    Each leaf is read on its own, so a badly typed value nulls only its column.
    """
    paths = leaf_paths(schema)
    names = catalog_safe_names([p for p, _ in paths])
    cols = []
    for (path, dtype), name in zip(paths, names):
        json_path = "$" + "".join(f"['{p}']" for p in path)
        cols.append(J.typed_at(item, json_path, dtype.simpleString()).alias(name))
    return cols


def parse_category_documents(docs: DataFrame) -> DataFrame:
    """Documents with ``region``, ``valid`` (body is a JSON object) and the parsed ``doc``."""
    doc = J.parse_document("body")
    return docs.select("doc_id", "path", "landed_at",
                       region_from_category_path("path").alias("region"),
                       doc.alias("doc")).withColumn("valid", J.is_object("doc"))


def flatten_categories(docs: DataFrame, item_schema: T.StructType = CATEGORY_ITEM_SCHEMA) -> DataFrame:
    """One row per category item of every valid document, every landing counted.

    Nested item fields become snake-case columns (snippet.channelId ->
    snippet_channel_id); the envelope fields are dropped; ``categoryid`` is the id
    read as an integer. A document without items gives no rows.
    """
    parsed = parse_category_documents(docs).where("valid")
    items = parsed.select("region", "doc_id", "landed_at",
                          F.posexplode(J.array_at("doc", "$.items")).alias("item_index", "item"))
    flat = items.select("region", "doc_id", "landed_at", "item_index", *flatten_variant("item", item_schema))
    return flat.withColumn("categoryid", parse_long("id")).select(*CATEGORY_COLUMNS)


def invalid_category_documents(docs: DataFrame) -> DataFrame:
    """Documents whose body is not a JSON object, with a reason, for the quarantine."""
    return (parse_category_documents(docs).where(~F.col("valid"))
            .select("doc_id", "path", "landed_at", F.lit("invalid_json").alias("reason")))


def current_documents(docs: DataFrame) -> DataFrame:
    """The latest landed document of every region (ties: larger doc_id), whatever it holds."""
    parsed = parse_category_documents(docs)
    latest = (parsed.groupBy("region")
              .agg(F.max_by(F.struct("doc_id", "landed_at", "valid", "doc"),
                            F.struct("landed_at", "doc_id")).alias("d")))
    items = J.array_at("d.doc", "$.items")
    return latest.select(
        "region", F.col("d.doc_id").alias("doc_id"), F.col("d.landed_at").alias("landed_at"),
        F.col("d.valid").alias("valid"),
        F.coalesce(F.size(items), F.lit(0)).cast("int").alias("n_items"),
    )


def category_dimension(categories: DataFrame) -> DataFrame:
    """One category per (region, categoryid): latest landing, then smallest title, then larger doc.

    The input is the flattened category table; it holds a few rows per region and
    category id, so this window never sees a large partition.
    """
    order = Window.partitionBy("region", "categoryid").orderBy(
        F.col("landed_at").desc(), F.col("snippet_title").asc_nulls_last(), F.col("doc_id").desc())
    return (categories.where(F.col("categoryid").isNotNull() & F.col("region").isNotNull())
            .withColumn("_pick", F.row_number().over(order)).where("_pick = 1")
            .select("region", "categoryid",
                    F.col("snippet_title").alias("category_title"),
                    F.col("snippet_assignable").alias("category_assignable")))


def first_titles(categories: DataFrame) -> DataFrame:
    """Per document and category id, the title of its first item; documents without ids drop out."""
    rows = categories.where(F.col("categoryid").isNotNull())
    return (rows.groupBy("region", "doc_id", "landed_at", "categoryid")
            .agg(F.min_by("snippet_title", "item_index").alias("title")))


def category_title_drift(categories: DataFrame) -> DataFrame:
    """Titles that differ from those in the region's previous document, with both landing times.

    Documents without category ids are skipped. An id missing from either document gives no
    row, and documents whose region is unknown form a group of their own.
    """
    by_document = Window.partitionBy("region").orderBy("landed_at", "doc_id")
    numbered = first_titles(categories).withColumn("seq", F.dense_rank().over(by_document))
    by_id = Window.partitionBy("region", "categoryid").orderBy("seq")
    before = F.lag(F.struct("seq", "landed_at", "title")).over(by_id)
    return (numbered.withColumn("before", before)
            .where((F.col("before.seq") == F.col("seq") - 1) & ~F.col("before.title").eqNullSafe(F.col("title")))
            .select("region", "categoryid", "doc_id", F.col("landed_at").alias("changed_at"),
                    F.col("before.landed_at").alias("previous_landed_at"),
                    F.col("before.title").alias("old_title"), F.col("title").alias("new_title")))


def _versions(titles: DataFrame) -> DataFrame:
    """Versions from per-document titles; ``carried_from`` (if set) is a run's original start."""
    docs = titles.select("region", "doc_id", "landed_at").distinct()
    doc_order = Window.partitionBy("region").orderBy("landed_at", "doc_id")
    docs = (docs.withColumn("doc_seq", F.row_number().over(doc_order))
            .withColumn("next_landed_at", F.lead("landed_at").over(doc_order)))
    seq = titles.join(docs, ["region", "doc_id", "landed_at"])
    id_order = Window.partitionBy("region", "categoryid").orderBy("doc_seq")
    starts = seq.withColumn(
        "_new", F.lag("doc_seq").over(id_order).isNull() | (F.lag("doc_seq").over(id_order) != F.col("doc_seq") - 1)
        | ~F.lag("title").over(id_order).eqNullSafe(F.col("title")))
    runs = starts.withColumn("_run", F.sum(F.col("_new").cast("int")).over(
        id_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    versions = runs.groupBy("region", "categoryid", "_run").agg(
        F.min_by("title", "doc_seq").alias("title"),
        F.min_by(F.coalesce("carried_from", "landed_at"), "doc_seq").alias("valid_from"),
        F.max_by("next_landed_at", "doc_seq").alias("valid_to"),
    )
    return versions.select("region", "categoryid", "title", "valid_from", "valid_to",
                           F.col("valid_to").isNull().alias("is_current"))


def category_history(categories: DataFrame) -> DataFrame:
    """Dated versions of each region's category titles, one per unchanged stretch.

    Documents of a region are ordered by (landed_at, doc_id); a version of an id is
    a maximal run of consecutive documents holding the id with the same title.
    Works on the small flattened category table.
    """
    return _versions(first_titles(categories).withColumn("carried_from", F.lit(None).cast("timestamp")))


def merge_category_history(history: DataFrame, history_docs: DataFrame, new_categories: DataFrame) -> DataFrame:
    """Merge newly landed category documents into an existing history.

    ``history_docs`` lists the documents (region, doc_id, landed_at) the history
    was built from; new documents must land after them. Each region's current
    versions stand in for its last document, so a title that is unchanged in the
    next document continues its version (keeping its start), and one that changes
    or disappears is closed at that document's landing. Closed versions are kept.
    """
    last_doc = history_docs.groupBy("region").agg(F.max(F.struct("landed_at", "doc_id")).alias("_last"))
    carried = (history.where("is_current").join(last_doc, "region")
               .select("region", F.col("_last.doc_id").alias("doc_id"), F.col("_last.landed_at").alias("landed_at"),
                       "categoryid", "title", F.col("valid_from").alias("carried_from")))
    fresh = first_titles(new_categories).withColumn("carried_from", F.lit(None).cast("timestamp"))
    merged = _versions(fresh.unionByName(carried))
    return history.where(~F.col("is_current")).unionByName(merged)


def out_of_order_documents(history_docs: DataFrame, new_categories: DataFrame) -> DataFrame:
    """New documents that land before a region's last merged document (these need a rebuild)."""
    last_doc = history_docs.groupBy("region").agg(F.max(F.struct("landed_at", "doc_id")).alias("_last"))
    new_docs = first_titles(new_categories).select("region", "doc_id", "landed_at").distinct()
    return new_docs.join(last_doc, "region").where(F.struct("landed_at", "doc_id") <= F.col("_last"))
