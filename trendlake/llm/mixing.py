"""Mix sources to target weights by repeating and sampling whole documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from trendlake.llm.text import word_count
from trendlake.operators.broadcast import checked_broadcast

WEIGHTS = (5, 2, 1)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                   limit: float = 2.0) -> DataFrame:
    """Target size of every source of ``sizes`` (source, size).

    Sources, ordered by code point with NULL last, take the weights in turn and share
    ``share`` times the total size in proportion to them. A target stops at ``limit``
    times its source's size, and what is left over is shared by the others by weight.

    With sources ordered by how soon they reach their limit, those before some position
    are at the limit and the rest get a common amount per unit of weight (the level).
    That position is the first one whose level its own source can take. The windows
    run over one row per source, not over documents.

    Returns source, source_size, target and rate (target / source_size; 0 for a source
    without words).
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    full = F.col("source_size") * F.lit(float(limit))
    order = Window.orderBy(F.col("fills_at"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    ranked = (total
              .withColumn("weight", F.get(cycle, turn % len(weights)))
              .withColumn("full", full)
              .withColumn("fills_at", F.col("full") / F.col("weight")))
    levels = (ranked
              .withColumn("taken_before", F.coalesce(
                  F.sum("full").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("weight_left", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("budget", F.sum("source_size").over(every) * F.lit(float(share)))
              .withColumn("level", (F.col("budget") - F.col("taken_before")) / F.col("weight_left"))
              .withColumn("place", F.row_number().over(order)))
    level = F.min_by(F.when(F.col("level") <= F.col("fills_at"), F.col("level")),
                     F.when(F.col("level") <= F.col("fills_at"), F.col("place"))).over(every)
    target = F.coalesce(F.least(F.col("full"), level * F.col("weight")), F.col("full"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return (levels.withColumn("target", target)
            .select("source", "source_size", "target", rate.alias("rate")))


def copies(rate: Column, seed: int, *key: Column) -> Column:
    """floor(rate) copies and one more with probability equal to the fraction.

    The draw is a hash of the seed and the document, so reruns take the same documents.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) * F.lit(2.0 ** -53)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def mix_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
             limit: float = 2.0, seed: int = 17) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, text, source).

    Returns every input row as the struct ``doc`` (all its columns, whatever their names)
    with size (words), source_size, target and copies. Documents without words count 0
    and follow their source's rate. Repeated rows are decided alike, each on its own row.
    An empty table gives an empty result. Sources are joined back by a broadcast only
    while they are few; beyond that adaptive execution splits a source that holds a
    large share of the rows.
    """
    sized = docs.select(F.struct("*").alias("doc"), F.col("source"), word_count(F.col("text")).alias("size"))
    sources = source_targets(docs.select("source", word_count(F.col("text")).alias("size")),
                             weights, share, limit)
    joined = sized.alias("d").join(checked_broadcast(sources).alias("s"),
                                   F.col("d.source").eqNullSafe(F.col("s.source")))
    return joined.select("doc", "size", "source_size", "target",
                         copies(F.col("rate"), seed, F.col("doc.doc_id"), F.col("doc.text")).alias("copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as ``mix_plan`` takes it, columns unchanged."""
    plan = mix_plan(docs, **options).where("copies > 0")
    return plan.select(F.explode(F.expr("array_repeat(doc, copies)")).alias("doc")).select("doc.*")
