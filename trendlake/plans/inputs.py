"""The standard inputs of every query, built lazily from a folder of landing tables.

Nothing here runs a job: each function returns a DataFrame plan, so a query that
needs only a few columns gets them pruned down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators.categories import flatten_categories
from trendlake.operators.cleanse import cleanse_rows
from trendlake.operators.enrich import enrich_videos
from trendlake.sources import tables


def raw_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.trending_rows(spark, base_dir)


def cleansed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed chart rows of every raw row."""
    return cleanse_rows(raw_rows(spark, base_dir))


def categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flattened category items of every landed category document."""
    return flatten_categories(tables.category_docs(spark, base_dir))


def enriched(spark: SparkSession, base_dir: str, how: str = "inner") -> DataFrame:
    """Chart rows joined to their own region's category."""
    return enrich_videos(cleansed(spark, base_dir), categories(spark, base_dir), how)


def pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.chart_pages(spark, base_dir)


def category_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.category_docs(spark, base_dir)


def events(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.landing_events(spark, base_dir)
