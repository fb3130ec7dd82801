"""Find collocations: phrases of two or three words that occur together more often than apart.

Each task indexes the words of its documents, shard by shard, with a bidirectional FM-index
over word numbers. A phrase is an interval of the index; one step extends all intervals by every
word that occurs to their left or right, with counts. Counts are summed across shards.

Most phrases of a corpus occur once or twice. A first pass therefore counts phrases by a short
hash and marks the frequent ones in a filter of fixed size. The second pass extends marked phrases
only. The filter may mark too many, never too few, and the final counts are those of the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from trendlake.llm.hashing import mixed, word_hashes
from trendlake.operators.broadcast import checked_broadcast
from trendlake.session import stored

# Ends a piece of text. No UTF-8 text holds this byte.
BREAK = b"\xff"
# A-Z in lower case, tabs as spaces, and the characters that end a piece.
PIECES = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 255 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
FILTER_BITS = 27
SECOND, THIRD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class Numbers(dict):
    """Numbers words in order of appearance; the break is 0."""

    def __init__(self):
        self[BREAK] = 0

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


@dataclass
class Phrases:
    """Phrases of equal length as intervals of equal size in the forward and the backward index."""

    words: np.ndarray
    ahead: np.ndarray
    back: np.ndarray
    n: np.ndarray

    def where(self, kept: np.ndarray) -> Phrases:
        return Phrases(self.words[kept], self.ahead[kept], self.back[kept], self.n[kept])


class Side:
    """The index of one reading direction: the word before each suffix, suffixes sorted by three words."""

    def __init__(self, words: np.ndarray, size: int):
        second, third = np.roll(words, -1), np.roll(words, -2)
        if size < 1 << 21:
            order = np.argsort((words * size + second) * size + third)
        else:
            order = np.lexsort((third, second, words))
        self.before = words[order - 1]
        self.size = size
        self.ranks = np.sort(self.before * len(words) + np.arange(len(words)))

    def extended(self, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every extension of the given intervals by the word before: interval, word, start here, offset on
        the other side, count. Extensions across breaks are left out."""
        owner = np.repeat(np.arange(len(starts)), counts)
        rows = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[owner]
        pairs = np.sort(owner * self.size + self.before[rows])
        first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)])
        n = np.diff(np.append(first, len(pairs)))
        owner, word = np.divmod(pairs[first], self.size)
        offset = first - (np.cumsum(counts) - counts)[owner]
        found = word > 0
        owner, word, offset, n = owner[found], word[found], offset[found], n[found]
        # Suffixes that start with the word keep the order of what follows it.
        return owner, word, np.searchsorted(self.ranks, word * len(self.before) + starts[owner]), offset, n


class PhraseIndex:
    """A bidirectional FM-index over word numbers, for phrases of up to three words.

    ``words`` starts with a break (0); ``size`` is the number of different words, the break included.
    """

    def __init__(self, words: np.ndarray, size: int):
        self.forward, self.backward = Side(words, size), Side(words[::-1], size)
        counts = np.bincount(words, minlength=size)
        starts = np.cumsum(counts) - counts
        self.single = Phrases(np.arange(size)[:, None], starts, starts, counts).where(np.arange(size) > 0)

    def left(self, phrases: Phrases) -> Phrases:
        owner, word, start, offset, n = self.forward.extended(phrases.ahead, phrases.n)
        return Phrases(np.column_stack([word, phrases.words[owner]]), start, phrases.back[owner] + offset, n)

    def right(self, phrases: Phrases) -> Phrases:
        owner, word, start, offset, n = self.backward.extended(phrases.back, phrases.n)
        return Phrases(np.column_stack([phrases.words[owner], word]), phrases.ahead[owner] + offset, start, n)


def shards(batches: Iterator[pa.RecordBatch], shard_words: int) -> Iterator[tuple[str, Numbers, np.ndarray]]:
    """(language, word numbers, words) of about ``shard_words`` words of a task's documents at a time."""
    held: dict[str, tuple[Numbers, list[np.ndarray]]] = {}
    total = 0

    def full() -> Iterator[tuple[str, Numbers, np.ndarray]]:
        for lang, (numbers, parts) in held.items():
            yield lang, numbers, np.concatenate(parts)
        held.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            data = (text.as_py() or "").encode("utf-8", "surrogatepass").translate(PIECES)
            words = data.replace(BREAK, b" \xff ").split(b" ")
            numbers, parts = held.setdefault(lang, (Numbers(), [np.zeros(1, np.int64)]))
            found = np.fromiter(map(numbers.__getitem__, filter(None, words)), np.int64)
            parts += [found, np.zeros(1, np.int64)]
            total += len(found)
            if total >= shard_words:
                yield from full()
                total = 0
    yield from full()


def phrase_keys(lang: str, hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each phrase, given the hashes of all words."""
    salt = word_hashes(b"lang-" + lang.encode("utf-8", "surrogatepass").replace(b" ", b"_"))[0]
    total = hashes[words[:, 0]] ^ salt
    for column in words.T[1:]:
        total = total * SECOND + hashes[column] * THIRD
    return mixed(total)


def frequent_filter(docs: DataFrame, min_count: int, shard_words: int) -> np.ndarray:
    """A bit set with the keys of all phrases of one to three words that occur ``min_count`` times or more.

    Keys are dealt to tasks by their first bits and counted by the 32 bits behind them. No count above
    ``min_count`` matters, so counts are cut there and take a byte.
    """
    if not 0 < min_count < 256:
        raise ValueError("min_count must be between 1 and 255")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    part_bits = max(1, (size >> 24).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, numbers, words in shards(batches, shard_words):
            index = PhraseIndex(words, len(numbers))
            hashes = word_hashes(b" ".join(numbers))
            pairs = index.right(index.single)
            phrases = index.single, pairs, index.left(pairs)
            keys = np.concatenate([phrase_keys(lang, hashes, found.words) for found in phrases])
            order = np.argsort(keys)
            n = np.minimum(np.concatenate([found.n for found in phrases])[order], min_count).astype(np.uint8)
            keys = keys[order] >> np.uint64(32 - part_bits)
            part, keys = (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32)
            cuts = np.flatnonzero(np.append(np.append(True, part[1:] != part[:-1])[:len(part)], True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[cuts[:-1]]), pa.array([keys[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
                 pa.array([n[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())], ["part", "keys", "n"])

    def marked(table: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint32)
        n = np.frombuffer(b"".join(table["n"].to_pylist()), np.uint8)
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        often = keys[first][np.add.reduceat(n[order].astype(np.int64), first) >= min_count] if len(first) else keys
        often = often.astype(np.uint64) | np.uint64(table["part"][0].as_py() << 32)
        bits = often >> np.uint64(32 + part_bits - FILTER_BITS)
        return pa.table({"slot": (bits >> np.uint64(6)).astype(np.int64),
                         "bits": (np.uint64(1) << (bits & np.uint64(63))).view(np.int64)})

    slots = (docs.mapInArrow(count, "part long, keys binary, n binary").groupBy("part")
             .applyInArrow(marked, "slot long, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow())
    found = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    found[slots["slot"].to_numpy()] = slots["bits"].to_numpy().view(np.uint64)
    return found


def phrase_counts(docs: DataFrame, min_count: int, shard_words: int) -> DataFrame:
    """lang, size, phrase and n of all phrases of one to three words that occur ``min_count`` times or more.

    Every language also has a row of size 0 with the number of all its words.
    """
    sent = docs.sparkSession.sparkContext.broadcast(frequent_filter(docs, min_count, shard_words))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, numbers, words in shards(batches, shard_words):
            index, names = PhraseIndex(words, len(numbers)), [word.decode("utf-8", "replace") for word in numbers]
            hashes = word_hashes(b" ".join(numbers))

            def frequent(found: np.ndarray) -> np.ndarray:
                bits = phrase_keys(lang, hashes, found) >> np.uint64(64 - FILTER_BITS)
                return (sent.value[bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1) == 1

            single = index.single.where(frequent(index.single.words))
            pairs = index.right(single)
            pairs = pairs.where(frequent(pairs.words))
            triples = index.left(pairs)
            triples = triples.where(frequent(triples.words))
            yield pa.RecordBatch.from_pydict({"lang": [lang], "size": [0], "phrase": [""], "n": [int((words > 0).sum())]})
            for size, found in enumerate((single, pairs, triples), 1):
                columns = [[names[word] for word in column] for column in found.words.T.tolist()]
                phrases = columns[0] if size == 1 else list(map(" ".join, zip(*columns)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(phrases), pa.string()), pa.array(np.full(len(phrases), size)),
                     pa.array(phrases, pa.string()), pa.array(found.n)], ["lang", "size", "phrase", "n"])

    counts = docs.mapInArrow(count, "lang string, size long, phrase string, n long")
    return (counts.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= min_count) | (F.col("size") == 0)))


def collocations(docs: DataFrame, min_count: int = 10, most: int = 2000, covered: float = 0.5,
                 shard_words: int = 2_000_000) -> DataFrame:
    """The ``most`` strongest phrases of two or three words of every language: lang, rank, phrase, a, l, r, n, score.

    ``docs`` has text and lang; a NULL language is ``und``. A-Z are lower-cased. Pieces end at line breaks and
    ``.,;:!?``, words at spaces and tabs; phrases don't cross pieces. a is the phrase's number of
    occurrences, n that of all words of the language. Cutting the phrase in two gives parts with l and r
    occurrences and the score a * a / (l * r) in millionths, rounded down; the cut with the lowest score
    counts. Phrases are left out where a longer one accounts for a share of ``covered`` of their occurrences.
    NULL and empty texts have no words; repeated rows count again.
    """
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = stored(phrase_counts(rows, min_count, shard_words), "phrases")
    words = F.split("phrase", " ")
    found = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("words"))

    def part(name: str) -> DataFrame:
        return counts.where("size > 0").select("lang", F.col("phrase").alias(f"{name}_phrase"), F.col("n").alias(name))

    def joined(start: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    cuts = found.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size").cast("int") - 1)))
    cuts = (cuts.select("lang", "phrase", "size", "a", "cut", joined(1, F.col("cut")).alias("l_phrase"),
                        joined(F.col("cut") + 1, F.col("size").cast("int")).alias("r_phrase"))
            .join(part("l"), ["lang", "l_phrase"]).join(part("r"), ["lang", "r_phrase"]))
    # Products of counts may pass 64 bits; decimals of 38 digits hold them exactly.
    score = F.expr("""(cast(a as decimal(16,0)) * cast(a as decimal(16,0)) * cast(1000000 as decimal(7,0)))
                      div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))""")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    inner = F.filter(F.array(joined(1, 2), joined(2, 2)), lambda phrase: phrase != F.col("phrase"))
    longer = (found.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    totals = counts.where("size = 0").select("lang", F.col("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce("longer", F.lit(0)) < covered * F.col("a"))
            .select("lang", "phrase", "a", "best.*").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .join(checked_broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
