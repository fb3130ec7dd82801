"""Readers for the landing tables.

Each landing table is a Parquet dataset named ``<name>.parquet`` below a base
folder. Readers select only the columns the caller needs so that Parquet column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlake.schemas import RAW_ROW_COLUMNS
from trendlake.session import accept_repeated_keys

CHART_PAGE_COLUMNS = ["page_id", "path", "fetched_at", "landed_at", "body"]
CATEGORY_DOC_COLUMNS = ["doc_id", "path", "landed_at", "body"]
LANDING_EVENT_COLUMNS = ["event_id", "received_at", "body"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    accept_repeated_keys(spark)
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def trending_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw chart CSV lines as read: sixteen text columns, file_path, file_modified_at."""
    return read_table(spark, base_dir, "trending_rows", RAW_ROW_COLUMNS)


def chart_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed chart responses, one row per landed file."""
    return read_table(spark, base_dir, "chart_pages", CHART_PAGE_COLUMNS)


def category_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed category list documents, one row per landed file."""
    return read_table(spark, base_dir, "category_docs", CATEGORY_DOC_COLUMNS)


def landing_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Storage notifications for landed files."""
    return read_table(spark, base_dir, "landing_events", LANDING_EVENT_COLUMNS)


def read_catalog_table(spark: SparkSession, table: str) -> DataFrame:
    """Scan a catalog table by its (optionally database-qualified) name."""
    return spark.table(table)
