"""Text quality rules whose cutoffs are chosen with a guarantee on good texts.

Each rule rejects texts above a cutoff of one statistic. For every stratum and statistic a
labelled holdout decides the strictest cutoff that can be trusted: one whose share of good
texts rejected is, with high confidence, below a limit. All of it runs as DataFrame
operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from trendlake.llm.text import words
from trendlake.session import stored
from trendlake.operators.broadcast import checked_broadcast

# Cutoffs tried for each rate, from lenient to strict.
CUTOFFS = {
    "symbols_per_char": (0.30, 0.20, 0.15, 0.10, 0.07, 0.05, 0.03, 0.02, 0.01),
    "repeated_words": (0.90, 0.80, 0.70, 0.60, 0.50, 0.40, 0.30, 0.20, 0.10),
    "duplicate_lines": (0.90, 0.80, 0.70, 0.60, 0.50, 0.40, 0.30, 0.20, 0.10),
}


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` (text) as the struct ``doc`` with the counts that the rules use.

    n_words, word_chars (code points in words), n_symbols (characters of #*$%&|<>), n_lines and
    n_dup_lines (lines with a word; those equal to an earlier one) and n_repeat_words. NULL texts
    count as empty: 0 everywhere.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    first = docs.select(
        F.struct("*").alias("doc"), words(body).alias("w"), lines.alias("lines"),
        F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"))
    hashed = first.select(
        "doc", "n_symbols", F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""if(size(w) < 3, array(), transform(arrays_zip(slice(w, 1, size(w) - 2),
                  slice(w, 2, size(w) - 2), slice(w, 3, size(w) - 2)), x -> xxhash64(x)))""").alias("h"))
    # Equal windows are neighbours once sorted with their places.
    ordered = hashed.withColumn("s", F.expr("""if(size(array_distinct(h)) = size(h), null,
        sort_array(transform(h, (x, i) -> struct(x as h, i as i))))""")).drop("h")
    placed = ordered.withColumn("p", F.expr("""array_sort(array_distinct(flatten(filter(
        zip_with(s, slice(s, 2, size(s)), (a, b) -> if(a.h = b.h, array(a.i, b.i), null)), x -> x is not null))))""")
    ).drop("s")
    # Each repeated window adds the words up to the next one, three at most.
    repeated = F.expr("""aggregate(zip_with(p, slice(p, 2, size(p)), (a, b) -> least(3, coalesce(b - a, 3))),
                         0L, (n, x) -> n + x)""")
    return placed.withColumn("n_repeat_words", F.coalesce(repeated, F.lit(0).cast("long"))).drop("p")


def rates(counts: DataFrame) -> DataFrame:
    """Add the rates that ``CUTOFFS`` names to the counts of ``measured``."""
    return (counts
            .withColumn("symbols_per_char", F.col("n_symbols") / F.greatest("word_chars", F.lit(1)))
            .withColumn("repeated_words", F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)))
            .withColumn("duplicate_lines", F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))))


def binomial_tail(successes: Column, trials: Column, probability: float) -> Column:
    """P(X <= successes) for X binomial(trials, probability), summed term by term in logarithms."""
    odds = probability / (1 - probability)
    start = trials * F.log(F.lit(1 - probability))
    total = F.aggregate(
        F.sequence(F.lit(0).cast("long"), successes), F.struct(start.alias("term"), F.lit(0.0).alias("sum")),
        lambda held, k: F.struct(
            (held["term"] + F.log((trials - k) / (k + 1) * odds)).alias("term"),
            (held["sum"] + F.exp(held["term"])).alias("sum")),
        lambda held: held["sum"])
    return F.when(successes >= trials, F.lit(1.0)).otherwise(total)


def certified_cutoffs(good: DataFrame, limit: float = 0.02, risk: float = 0.05) -> DataFrame:
    """The strictest safe cutoff of each statistic in every stratum: stratum, statistic, cutoff.

    ``good`` holds the stratum and rates of holdout texts labelled good. A cutoff is safe if the
    exact binomial test rejects "the rule loses more than its share of ``limit``". Cutoffs are
    tested from lenient to strict and testing stops at the first failure, which needs no
    correction; across strata and statistics the allowed error ``risk`` is divided (Bonferroni).
    So with probability 1 - ``risk`` no stratum loses more than ``limit`` of its good texts.
    Strata with too few labels get no cutoff and lose nothing.
    """
    entries = [F.struct(F.lit(name).alias("statistic"), F.lit(step).alias("step"), F.lit(cutoff).alias("cutoff"),
                        F.col(name).alias("value"))
               for name, cutoffs in CUTOFFS.items() for step, cutoff in enumerate(cutoffs)]
    tried = (good.select("stratum", F.explode(F.array(*entries)).alias("e"))
             .groupBy("stratum", "e.statistic", "e.step", "e.cutoff")
             .agg(F.count("*").alias("n"), F.count_if(F.col("e.value") > F.col("e.cutoff")).alias("lost")))
    tests = F.count_if(F.col("step") == 0).over(Window.partitionBy())
    share = limit / len(CUTOFFS)
    # Beyond the share itself no test can succeed, so the sum stays short.
    tail = F.when(F.col("lost") > share * F.col("n"), 1.0).otherwise(binomial_tail(F.col("lost"), F.col("n"), share))
    in_turn = Window.partitionBy("stratum", "statistic").orderBy("step")
    return (tried.withColumn("safe", tail <= risk / tests)
            .withColumn("all_safe", F.min("safe").over(in_turn)).where("all_safe")
            .groupBy("stratum", "statistic").agg(F.min("cutoff").alias("cutoff")))


def judged(docs: DataFrame, labels: DataFrame, stratum: str = "lang", min_words: int = 50,
           **options) -> DataFrame:
    """``docs`` as the struct ``doc``, without the text, with its counts, base_failed and kept.

    ``labels`` (doc_id, quality) marks good texts with 1; repeated labels count once, by their
    smallest value. base_failed: fewer than ``min_words`` words, or more than half of them in
    repeated windows. Texts that pass are kept unless a certified cutoff of their stratum rejects
    them. Texts without a stratum form their own. Texts are measured once, where they lie; only
    the stored counts meet the labels.
    """
    holdout = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    counts = stored(rates(measured(docs)).withColumn("doc", F.col("doc").dropFields("text")), "counts")
    good = counts.join(holdout, F.col("doc.doc_id") == holdout["doc_id"], "left_semi")
    cutoffs = (certified_cutoffs(good.withColumn("stratum", F.col(f"doc.{stratum}")), **options)
               .groupBy("stratum").pivot("statistic", list(CUTOFFS)).agg(F.first("cutoff"))
               .select("stratum", F.struct(*CUTOFFS).alias("cutoffs")))
    cutoffs = stored(cutoffs, "cutoffs")
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    joined = counts.withColumn("base_failed", base).join(checked_broadcast(cutoffs), F.col(f"doc.{stratum}").eqNullSafe(F.col("stratum")), "left")
    rejected = F.lit(False)
    for name in CUTOFFS:
        rejected = rejected | F.coalesce(F.col(name) > F.col(f"cutoffs.{name}"), F.lit(False))
    return joined.withColumn("kept", ~F.col("base_failed") & ~rejected).drop("stratum", "cutoffs")
