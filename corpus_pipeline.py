"""Turn raw documents into a training corpus: stages that each read what the last one wrote.

Low-quality documents go, one document of each group of near duplicates stays, documents
holding benchmark passages go, live-looking credentials are blanked out, and the sources are
mixed to their target weights. Every stage takes (spark, docs, folder of the tables) and
returns documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from trendlake.llm import decontamination, jaccard_join, mixing, queries, rule_ensemble, secrets
from trendlake.session import stored


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules, learnt from the labelled ones, do not reject."""
    return rule_ensemble.accepted(docs, queries.quality_model(spark, folder), 0.3)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return jaccard_join.without_near_duplicates(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.without_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials that only one source holds blanked out."""
    return secrets.redacted(docs, F.struct("source", "lang"), F.col("source"))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated and sampled so that the sources meet their target weights."""
    return mixing.mix(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("n-gram Jaccard join", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("secret scans", without_secrets),
    ("mixing sources", mixed_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``, each written before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "corpus")
    return STAGES[-1][1](spark, docs, folder)
