"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

The search uses grams of variable length. A gram grows to the right while it is frequent, so
common beginnings give long grams, rare ones short grams, and inverted lists stay short. Where
a gram ends depends on its own characters only, so one edit affects just the grams that cover its
place: of two grams that don't overlap, at most one. A word's variants are therefore all in
the lists of two such grams, of which the rarest are taken. The lists are read only at positions and
word lengths that one edit can lead to, and every word found there is verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from trendlake.session import stored


SHORTEST, LONGEST = 2, 6
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Marks around a word, so that its ends take part in grams.
START, END = "\x02", "\x03"


def letter_runs(text: Column, min_length: int = 1) -> Column:
    """The runs of Latin letters of a text with at least ``min_length`` characters, A-Z lower-cased."""
    found = F.regexp_extract_all(text, F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{min_length},}}"), F.lit(0))
    return F.transform(found, lambda run: F.translate(run, UPPER, LOWER))


def counted_words(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """word and n, its number of rows in ``words`` (word); shorter and rarer words are left out."""
    return (words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def frequent_grams(words: DataFrame, most: int) -> dict[str, int]:
    """The grams to extend and how often they occur in ``words``: never more than ``most``.

    A gram is frequent if it takes more than its share of all places. So many places
    hold no more than ``most`` such grams, however many words there are.
    """
    marked = words.select(F.concat(F.lit(START), "word", F.lit(END)).alias("marked"))
    sizes = F.sequence(F.lit(SHORTEST), F.lit(LONGEST - 1))
    grams = marked.select(F.explode(F.flatten(F.transform(sizes, lambda size: F.transform(
        F.sequence(F.lit(1), F.length("marked") + 1 - size), lambda at: F.substr("marked", at, size))))).alias("gram"))
    places = marked.agg(F.sum(F.length("marked"))).first()[0] or 0
    counts = grams.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > places * (LONGEST - SHORTEST) / most)
    return {row.gram: row.n for row in counts.toLocalIterator()}


def decomposed(word: str, frequent: dict[str, int]) -> tuple[list[str], int, int]:
    """The grams at all positions of a marked word, and the two positions whose lists are read."""
    marked = f"{START}{word}{END}"
    size = len(marked)
    grams, ends, costs = [], [], []
    for at in range(size - 1):
        end, above = at + SHORTEST, 0
        while (times := frequent.get(gram := marked[at:end])) and end - at < LONGEST and end < size:
            end, above = end + 1, times
        grams.append(gram)
        ends.append(end)
        # A rare gram is taken to hold a tenth of the places of the one it extends.
        costs.append(times or above / 10)
    best, second = None, [size - 2] * (size + 1)
    for at in range(size - 2, -1, -1):
        second[at] = at if costs[at] < costs[second[at + 1]] else second[at + 1]
        if ends[at] < size - 1:
            other = second[ends[at]]
            if best is None or costs[at] + costs[other] < best[0]:
                best = costs[at] + costs[other], at, other
    return grams, best[1], best[2]


def near_words(words: DataFrame, most_grams: int = 200_000) -> DataFrame:
    """Every pair of ``words`` (word, n) one edit apart, in both directions: word, near, near_n.

    Words have at least ``LONGEST`` characters and are distinct. The dictionary of grams sent to the
    tasks has at most ``most_grams`` entries.
    """
    frequent = frequent_grams(words, most_grams)

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [decomposed(word, frequent) for word in batch["word"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["word"], batch["n"], pa.array([row[0] for row in rows], pa.list_(pa.string())),
                 pa.array([row[1:] for row in rows], pa.list_(pa.int32()))], ["word", "n", "grams", "read"])

    parts = stored(words.select("word", "n").mapInArrow(decompose, "word string, n long, grams array<string>, read array<int>"),
                   "grams")
    size = F.length("word")
    lists = parts.select(F.posexplode("grams").alias("at", "gram"), F.col("word").alias("near"), F.col("n").alias("near_n"),
                         size.alias("size"))
    lists = lists.select(F.xxhash64("gram", "at", "size").alias("key"), "near", "near_n")
    read = parts.select("word", "n", size.alias("size"), "grams", F.explode("read").alias("at"))
    read = read.select("word", "n", "size", "at", F.element_at("grams", F.col("at") + 1).alias("gram"))
    # A replaced character moves nothing; an inserted one moves the grams behind it by one.
    places = [F.xxhash64("gram", F.col("at") + moved, F.col("size") + longer) for moved, longer in ((0, 0), (0, 1), (1, 1))]
    read = read.select("word", "n", F.explode(F.array(*places)).alias("key"))
    one_edit = F.levenshtein("word", "near", 1) == 1
    once = (F.length("word") < F.length("near")) | (F.col("word") < F.col("near"))
    # The lists are many times the size of the stored words that Spark would judge a broadcast by.
    pairs = read.join(lists.hint("merge"), "key").where(once & one_edit).select("word", "n", "near", "near_n").distinct()
    return pairs.select(F.explode(F.array(
        F.struct("word", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))).alias("pair")).select("pair.*")


def variants(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10, **options) -> DataFrame:
    """The usual spelling of every word of ``words`` (word, a row per occurrence): word, form, root, n, n_near, form_n.

    n is the word's number of occurrences and n_near that of its near words, one edit away. Its form
    is the near word of largest n (ties: the smallest by code point) if that occurs at least ``ratio``
    times as often, else NULL. root follows the forms to the last one and is the word itself
    without a form. NULL, short and rare words are left out; an empty table gives an empty one.
    """
    if min_length < LONGEST or ratio < 2:
        raise ValueError(f"words need at least {LONGEST} characters and forms a ratio of 2 or more")
    counted = stored(counted_words(words, min_length, min_count), "words")
    best = near_words(counted, **options).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("best"))
    usual = F.col("best.near_n") >= ratio * F.col("n")
    found = stored(counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, F.col("best.near_n")).alias("form_n")), "forms")

    # Every step multiplies n by the ratio, which bounds the steps; each round doubles those taken.
    most, steps = found.agg(F.max("n")).first()[0] or 0, 1
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while min_count * ratio ** (steps + 1) <= most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
        steps *= 2
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
