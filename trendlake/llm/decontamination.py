"""Find passages of benchmark items in documents.

A document is contaminated where it contains a window of an item: ``width`` consecutive
words, or the whole item if it is shorter. The search is a prefix-filtered join: a
document that contains a window contains each of the window's shingles, so it is enough
to join on one of them, the rarest in the corpus. Its place in the window then fixes where
the window would start in the document; windows that would not fit are dropped (length and
positional bounds) and the rest are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from trendlake.llm.hashing import ALPHANUMERIC, plain, sequence_hashes, word_hashes
from trendlake.session import stored

SHINGLE = 3
# The words of a text: runs of ASCII letters and digits and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
HITS = "array<struct<item_id:string,start:long,length:long>>"


@dataclass
class Windows:
    """Distinct (item, window) pairs of one block of items, as arrays of equal length.

    ``words`` holds a row of word hashes per window, padded with zeros; ``length`` is its
    number of words; ``keys`` are the hashes of its shingles, padded likewise.
    """

    item: list
    words: np.ndarray
    length: np.ndarray
    keys: np.ndarray
    key_length: np.ndarray


def item_windows(items: list[tuple[str, str]], width: int) -> Windows:
    """All windows of the given (item_id, text) pairs. Items without words have none."""
    owner, rows, lengths = [], [], []
    for item, text in items:
        words = word_hashes(plain(text, ALPHANUMERIC))
        size = min(width, len(words))
        for start in range(len(words) - size + 1 if size else 0):
            row = np.zeros(width, np.uint64)
            row[:size] = words[start:start + size]
            owner.append(item)
            rows.append(row)
            lengths.append(size)
    words = np.array(rows, np.uint64).reshape(-1, width)
    length = np.array(lengths, np.int64)
    key_length = np.minimum(length, SHINGLE)
    keys = np.zeros((len(words), width), np.uint64)
    for row, (size, shingle) in enumerate(zip(length, key_length)):
        keys[row, :size - shingle + 1] = sequence_hashes(words[row, :size], int(shingle))
    return Windows(owner, words, length, keys, key_length)


def matches(sorted_keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``values`` found in ``sorted_keys``, and where they are found."""
    if not len(sorted_keys) or not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    at = np.flatnonzero(sorted_keys[place] == values)
    return at, place[at]


def shingle_counts(docs: DataFrame, windows: Windows) -> dict[int, int]:
    """How often each shingle of the windows occurs in the whole corpus."""
    wanted = {size: np.unique(windows.keys[windows.key_length == size]) for size in range(1, SHINGLE + 1)}
    wanted = {size: keys[keys != 0] for size, keys in wanted.items()}
    wanted = {size: keys for size, keys in wanted.items() if len(keys)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros(len(keys), np.int64) for size, keys in wanted.items()}
        for batch in batches:
            for text in batch.column(0):
                words = word_hashes(plain(text.as_py(), ALPHANUMERIC))
                for size, keys in wanted.items():
                    _, place = matches(keys, sequence_hashes(words, size))
                    totals[size] += np.bincount(place, minlength=len(keys))
        for size, keys in wanted.items():
            seen = np.flatnonzero(totals[size])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[seen].view(np.int64)), pa.array(totals[size][seen])], ["key", "n"])

    counts = docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return {row.key % 2 ** 64: row.n for row in counts.toLocalIterator()}


@dataclass
class Prefixes:
    """The windows ordered by their rarest shingle, for lookup by binary search."""

    size: int
    keys: np.ndarray
    first: np.ndarray
    last: np.ndarray
    window: np.ndarray
    offset: np.ndarray


def rarest_prefixes(windows: Windows, counts: dict[int, int]) -> list[Prefixes]:
    """For each window its rarest shingle (ties by hash) and that shingle's place in it."""
    found = []
    for size in range(1, SHINGLE + 1):
        rows = np.flatnonzero(windows.key_length == size)
        if not len(rows):
            continue
        places = [min(range(int(windows.length[row]) - size + 1),
                      key=lambda at: (counts.get(int(windows.keys[row, at]), 0), int(windows.keys[row, at])))
                  for row in rows]
        offset = np.array(places, np.int64)
        chosen = windows.keys[rows, offset]
        order = np.argsort(chosen, kind="stable")
        keys, first = np.unique(chosen[order], return_index=True)
        found.append(Prefixes(size, keys, first, np.append(first[1:], len(rows)), rows[order], offset[order]))
    return found


def find_windows(words: np.ndarray, windows: Windows, prefixes: list[Prefixes]) -> set[tuple[int, int]]:
    """(window, start) of every window contained in a document's word hashes."""
    found = set()
    for prefix in prefixes:
        at, place = matches(prefix.keys, sequence_hashes(words, prefix.size))
        fan = prefix.last[place] - prefix.first[place]
        at = np.repeat(at, fan)
        step = np.arange(len(at)) - np.repeat(np.cumsum(fan) - fan, fan)
        entry = np.repeat(prefix.first[place], fan) + step
        window = prefix.window[entry]
        start = at - prefix.offset[entry]
        fits = (start >= 0) & (start + windows.length[window] <= len(words))
        for row, begin in zip(window[fits].tolist(), start[fits].tolist()):
            size = int(windows.length[row])
            if np.array_equal(words[begin:begin + size], windows.words[row, :size]):
                found.add((row, begin))
    return found


def passage_hits(docs: DataFrame, items: list[tuple[str, str]], width: int) -> DataFrame:
    """``docs`` (text and any key columns) with n_words and hits against one block of items.

    The text itself is left out of the result.
    """
    windows = item_windows(items, width)
    prefixes = rarest_prefixes(windows, shingle_counts(docs, windows))

    @F.arrow_udf(f"n_words long, hits {HITS}")
    def search(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            rows = []
            for text in array:
                words = word_hashes(plain(text.as_py(), ALPHANUMERIC))
                hits = sorted(find_windows(words, windows, prefixes), key=lambda hit: (hit[1], hit[0]))
                rows.append({"n_words": len(words),
                             "hits": [{"item_id": windows.item[row], "start": start, "length": int(windows.length[row])}
                                      for row, start in hits]})
            yield pa.array(rows, pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.struct(
                [("item_id", pa.string()), ("start", pa.int64()), ("length", pa.int64())])))]))

    keys = [name for name in docs.columns if name != "text"]
    return docs.select(*keys, search("text").alias("found")).select(*keys, "found.n_words", "found.hits")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, width: int = 10,
                   block_words: int = 200_000) -> DataFrame:
    """Every occurrence of a benchmark window in ``docs`` (text and any other columns).

    ``benchmark`` (item_id, text) is searched in blocks of about ``block_words`` words (some 35 MB), so
    the windows shipped to executors stay bounded; every block meets every document.
    Words are runs of ASCII letters and digits and non-ASCII characters, A-Z lower-cased.

    Returns the other columns of every input row with n_words and hits, an array of (item_id,
    start, length) in words. NULL and empty texts have no words and no hits, on either side;
    repeated rows each get their own result.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    total = items.agg(F.sum(F.regexp_count("text", F.lit(WORD)))).first()[0] or 0
    blocks = -(-total // block_words) or 1
    if blocks == 1:
        return passage_hits(docs, [tuple(row) for row in items.collect()], width)
    keys = [name for name in docs.columns if name != "text"]
    keyed = docs.select(F.struct(*keys, F.sha2("text", 256).alias("digest")).alias("key"), "text")
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        hits = stored(passage_hits(keyed, [tuple(row) for row in part.collect()], width), "passages")
        found = hits if found is None else found.unionAll(hits)
    merged = found.groupBy("key").agg(F.max("n_words").alias("n_words"), F.count("*").alias("rows"),
                                      F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"))
    copies = F.explode(F.expr(f"array_repeat(0, cast(rows / {blocks} as int))"))
    return merged.select("key", "n_words", "hits", copies).select(*[F.col("key")[name].alias(name) for name in keys],
                                                                   "n_words", "hits")


def contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without its text, with n_words, n_hit, items (sorted ids) and contaminated.

    n_hit counts the words inside any occurrence of a window, each once. Items whose id is
    NULL count towards n_hit but are not listed.
    """
    hits = benchmark_hits(docs, benchmark, **options)
    covered = F.expr("""
        aggregate(array_sort(transform(hits, h -> struct(h.start, h.start + h.length as stop))),
                  struct(0L as upto, 0L as n),
                  (a, h) -> struct(greatest(a.upto, h.stop) as upto,
                                   a.n + greatest(0L, h.stop - greatest(a.upto, h.start)) as n)).n""")
    items = F.expr("array_sort(array_distinct(filter(hits.item_id, i -> i is not null)))")
    keys = [name for name in docs.columns if name != "text"]
    return (hits.select(*keys, "n_words", covered.alias("n_hit"), items.alias("items"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def without_passages(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that hold no passage of an item, with all their columns."""
    found = contamination(docs.select(F.struct("*").alias("doc"), "text"), benchmark, **options)
    return found.where("not contaminated").select("doc.*")
