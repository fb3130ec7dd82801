"""Readers for landed files: raw chart CSV folders and whole JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from trendlake.schemas import RAW_CSV_SCHEMA
from trendlake.session import accept_repeated_keys

# CSV options matching the raw chart writer: header row, '"' quoting and escaping,
# records split only at '\n' (a '\r' inside a value survives), spaces kept. The
# writer quotes every value, so an empty value arrives as "" and must stay an empty
# string: the null marker is set to a newline, which no value can hold; only fields
# missing from a cut-off line read as NULL.
RAW_CSV_OPTIONS = {
    "header": True, "quote": '"', "escape": '"', "lineSep": "\n", "multiLine": False, "nullValue": "\n",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "enforceSchema": False, "recursiveFileLookup": True, "mode": "PERMISSIVE",
}


def read_raw_videos(spark: SparkSession, path: str) -> DataFrame:
    """Every raw chart CSV file below ``path`` as raw rows with their file and time.

    Files are found recursively (nested folders included), so the region comes
    from the path with ``region_from_path`` rather than from partition discovery.
    """
    df = spark.read.options(**RAW_CSV_OPTIONS).schema(RAW_CSV_SCHEMA).csv(path)
    return df.select(*RAW_CSV_SCHEMA.names, F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_modification_time").alias("file_modified_at"))


def read_landed_documents(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON documents below ``path``, one row per file: (doc_id, path, landed_at, body).

    Works for chart responses and category lists alike. ``doc_id`` is a 64-bit hash
    of the file path and modification time, so each landed version has its own id.
    The body is kept as text and parsed by the operators, so a cut-off file is
    quarantined instead of failing the read.
    """
    accept_repeated_keys(spark)
    df = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
    file_path = F.col("_metadata.file_path")
    landed = F.col("_metadata.file_modification_time")
    return df.select(F.xxhash64(file_path, landed).alias("doc_id"), file_path.alias("path"),
                     landed.alias("landed_at"), F.col("value").alias("body"))


def read_video_responses(spark: SparkSession, path: str) -> DataFrame:
    """Landed chart responses as pages: (page_id, path, fetched_at, landed_at, body).

    A response file carries no fetch time, so its modification time stands for
    both fetch and landing.
    """
    docs = read_landed_documents(spark, path)
    return docs.select(F.col("doc_id").alias("page_id"), "path", F.col("landed_at").alias("fetched_at"),
                       "landed_at", "body")


def read_category_documents(spark: SparkSession, path: str) -> DataFrame:
    """Landed category list documents: (doc_id, path, landed_at, body)."""
    return read_landed_documents(spark, path)
