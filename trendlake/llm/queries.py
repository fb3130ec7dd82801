"""Corpus operators applied to whole tables, each taking (spark, folder of the tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from trendlake.llm import (collocations, decontamination, jaccard_join, licenses, mixing, nearest_codes, quality_rules, rule_ensemble,
                           secrets, token_counts, toxicity, warc)
from trendlake.session import run_dir, stored


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document."""
    plan = mixing.mix_plan(_table(spark, folder, "documents"))
    return plan.select("doc.doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents; the tokenizer lies in the folder named by TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.token_counts(_table(spark, folder, "documents"), model)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain passages of benchmark items, and how much of them."""
    found = decontamination.contamination(_table(spark, folder, "documents").select("doc_id", "text"),
                                           _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC, read the archive back and describe each capture.

    Of the request and metadata records beside a page, the result names the address asked for
    and the page described, so a missing or misplaced one shows.
    """
    pages = _table(spark, folder, "pages")
    path = run_dir(spark, "warc")
    warc.write_archive(pages, path)
    # Captures are joined from two reads of the records; the archive is parsed only once.
    found = warc.captures(stored(warc.read_records(spark, path, with_payload=False), "records"))
    id_type = pages.schema["page_id"].dataType
    return found.select(F.col("response.fields")["X-Page-Id"].cast(id_type).alias("page_id"),
                        "response.payload_bytes", "response.payload_digest", "response.record_type",
                        F.col("response.fields")["X-Refers-To-Page-Id"].cast(id_type).alias("refers_to"),
                        F.col("request.target_uri").alias("requested_uri"),
                        F.col("metadata.fields")["X-Page-Id"].cast(id_type).alias("described_page_id"))


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id; never without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def _examples(spark: SparkSession, folder: str, label: str, parts: int, part: int,
              max_labels: int = 40_000) -> DataFrame:
    """Labelled documents outside the held-out part. Of repeated labels the larger counts.

    About ``max_labels`` labels, taken by a hash of the document id, are used. That bounds the
    table sent to every task, so texts stay where they are.
    """
    labels = (_table(spark, folder, "labels").where(~_held_out(parts, part)).groupBy("doc_id").agg(F.max(label).alias(label)))
    share = max_labels / max(1, labels.count())
    draw = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 30)) / float(1 << 30)
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return docs.join(F.broadcast(labels.where(draw < share)), "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    model = toxicity.fit(_examples(spark, folder, "toxic", 4, 2))
    docs = _table(spark, folder, "documents")
    return (docs.select("doc_id", _held_out(4, 2).alias("held_out"), toxicity.toxicity_score(model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def quality_model(spark: SparkSession, folder: str) -> rule_ensemble.RuleEnsemble:
    """The quality rules learnt from the labelled documents that are not held out."""
    return rule_ensemble.fit(_examples(spark, folder, "quality", 5, 0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document."""
    model = quality_model(spark, folder)
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return (rule_ensemble.with_statistics(docs)
            .select("doc.doc_id", model.score(F.col("stats")).alias("score"))
            .select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    found = quality_rules.judged(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return found.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document; those that look live are listed once more as ``live``.

    A source owns its documents, and its documents of one language make up a repository.
    """
    found = secrets.scanned(_table(spark, folder, "documents"), F.struct("source", "lang"), F.col("source"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    alive = F.transform("live", lambda s: s.withField("kind", F.lit(secrets.LIVE)).withField("rank", F.lit(9)))
    return (found.withColumn("all", F.array_sort(F.concat("spans", alive)))
            .select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in secrets.KINDS],
                    F.sha2(listed("spans"), 256).alias("base_sha256"), listed("all").alias("spans")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences found in every document."""
    found = licenses.licensed(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                        F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
                        F.array_join("named", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"),
                        "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by near-equal texts."""
    return jaccard_join.near_duplicates(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_codes.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of every language."""
    return collocations.collocations(_table(spark, folder, "documents"))
