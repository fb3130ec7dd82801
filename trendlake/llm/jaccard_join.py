"""Link documents whose sets of word shingles overlap, over a whole corpus.

Two documents link if their sets of 5-word shingles have a Jaccard similarity of 0.75 or
more. A document of n shingles then shares at least 3/4 of them with each partner, which
allows most documents to be left out before any are compared:

1. Every document gets the hash of its set; equal sets are handled once.
2. Each set puts the lowest 40 % of the hash range (and always the quarter of its shingles
   that a partner cannot miss altogether) into inverted lists. The smallest set of a list is
   its centre. Sets with too few shingles in lists of two or more cannot have a partner.
3. Any two partners are in a common list, so they meet at its centre. Around each centre a
   T-occurrence search (DivideSkip) finds them: short inverted lists are merged and
   counted, long ones are only probed for the sets still possible. Every pair is compared
   at one of its common centres, which also counts the links of each document.
4. The links found are joined into components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from trendlake.llm.components import connected_components
from trendlake.llm.hashing import SPACED, plain, sequence_hashes, word_hashes
from trendlake.operators.broadcast import checked_broadcast
from trendlake.session import stored

SHINGLE = 5
LISTED = np.uint64(int(0.4 * 2 ** 64))
# How many entries of a list are merged in the time of one probe.
PROBE = 64
CENTRES = "set_id long, centre long, shared long"


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's 5-word shingles; of all its words if there are fewer."""
    words = word_hashes(plain(text, SPACED))
    if not len(words):
        return words
    found = np.sort(sequence_hashes(words, min(SHINGLE, len(words))))
    return found[np.append(True, found[1:] != found[:-1])]


def required(size: int) -> int:
    """The fewest shingles a set of ``size`` shares with any partner."""
    return -(-3 * size // 4)


def listed(found: np.ndarray) -> tuple[np.ndarray, int]:
    """The shingles of a set that go into lists, and how many a partner shares at least.

    A partner misses at most size - required of them, wherever they lie in the hash range.
    """
    missed = len(found) - required(len(found))
    low = int(np.searchsorted(found, LISTED))
    return found[:max(low, missed + 1)], max(1, low - missed)


def set_id(found: np.ndarray) -> int:
    """A 64-bit identity of a set, never 0 for a set with members."""
    values = found * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    total = int((values ^ (values >> np.uint64(29))).sum(dtype=np.uint64)) ^ len(found)
    return total - 2 ** 64 if total >= 2 ** 63 else total


def document_sets(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, n_shingles, set_id and least (shared shingles needed) of every row."""
    @F.arrow_udf("n_shingles long, set_id long, least long")
    def measure(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            rows = []
            for text in array:
                found = shingles(text.as_py())
                rows.append((len(found), set_id(found), listed(found)[1]) if len(found) else (0, None, None))
            yield pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)],
                                             ["n_shingles", "set_id", "least"])

    return (docs.select("doc_id", F.xxhash64("text").alias("text_key"), measure("text").alias("s"))
            .select("doc_id", "text_key", "s.*"))


def posting_blocks(docs: DataFrame, parts: int) -> DataFrame:
    """The listed shingles of all sets as packed blocks: part of the hash range, hashes, set ids.

    A block holds what one batch of documents adds to a part, so the shuffle moves few rows.
    """
    width = min(2 ** 64 - 1, 2 ** 64 // parts + 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {set_id(found): listed(found)[0] for text in batch.column(0) if len(found := shingles(text.as_py()))}
            if not sets:
                continue
            hashes = np.concatenate(list(sets.values()))
            owners = np.repeat(np.fromiter(sets, np.int64, len(sets)), [len(found) for found in sets.values()])
            order = np.argsort(hashes)
            hashes, owners = hashes[order], owners[order]
            part = (hashes // np.uint64(width)).astype(np.int64)
            cuts = np.flatnonzero(np.diff(part, prepend=-1))
            ends = np.append(cuts[1:], len(part))
            # The part fixes the upper bits; 32 of the others keep chance meetings rare.
            within = ((hashes % np.uint64(width)) >> np.uint64(max(0, width.bit_length() - 32))).astype(np.uint32)
            yield pa.RecordBatch.from_arrays([
                pa.array(part[cuts]), pa.array([within[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
                pa.array([owners[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())], ["part", "hashes", "sets"])

    return docs.select("text").mapInArrow(pack, "part long, hashes binary, sets binary")


def list_centres(table: pa.Table) -> pa.Table:
    """Of one part of the hash range: which sets meet at which centre, and in how many lists."""
    hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint32)
    owners = np.frombuffer(b"".join(table["sets"].to_pylist()), np.int64)
    order = np.lexsort((owners, hashes))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    hashes, owners = hashes[new], owners[new]
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
    lengths = np.diff(np.append(starts, len(hashes)))
    met = np.repeat(lengths > 1, lengths)
    pairs = np.stack([owners[met], np.repeat(owners[starts], lengths)[met]], axis=1)
    order = np.lexsort((pairs[:, 1], pairs[:, 0]))
    pairs = pairs[order]
    first = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]).any(axis=1))[:len(pairs)])
    return pa.table({"set_id": pairs[first, 0], "centre": pairs[first, 1],
                     "shared": np.diff(np.append(first, len(pairs)))})


def long_list_centres(blocks: DataFrame) -> DataFrame:
    """What ``list_centres`` finds, for parts whose lists are too long for one task.

    Every posting becomes a row. The smallest set of a list is found by partial minima, and the
    postings that join it are split over many tasks however many there are of one shingle.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, hashes, owners in zip(*(column.to_pylist() for column in batch.columns)):
                owners = np.frombuffer(owners, np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(owners), part)), pa.array(np.frombuffer(hashes, np.uint32).astype(np.int64)),
                    pa.array(owners)], ["part", "hash", "set_id"])

    # Both are stored, so that the join reads plain shuffles, which Spark can split where they are skewed.
    postings = stored(blocks.mapInArrow(unpack, "part long, hash long, set_id long").distinct(), "postings")
    firsts = stored(postings.groupBy("part", "hash").agg(F.min("set_id").alias("centre"), F.max("set_id").alias("last"))
                    .where("centre < last").drop("last"), "firsts")
    return (postings.join(checked_broadcast(firsts), ["part", "hash"]).groupBy("set_id", "centre")
            .agg(F.count("*").alias("shared")))


def inverted(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inverted lists of ``sets``: the list of every member, set by set, where each list starts, and all lists.

    A list holds the positions of its sets in ascending order.
    """
    members = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(found) for found in sets])
    order = np.argsort(members, kind="stable")
    ranked = members[order]
    new = np.append(True, ranked[1:] != ranked[:-1])[:len(ranked)]
    place = np.empty(len(members), np.int64)
    place[order] = np.cumsum(new) - 1
    return place, np.flatnonzero(new), owner[order]


def partners(sets: list[np.ndarray], skipped: Callable[[int], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Every set that has partners among those before it, with their positions.

    ``skipped`` gives the positions that are not compared with a set.

    DivideSkip: a partner shares at least T shingles with a set. The L longest of the set's
    inverted lists are left out of the merge; whoever is in fewer than T - L of the others is
    no partner. For the sets still possible the long lists are probed by binary search, or
    merged too where so many sets are possible that this takes less time.
    """
    sizes = np.array([len(found) for found in sets])
    ends = np.cumsum(sizes)
    place, starts, owners = inverted(sets)
    entries = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(owners)))) * len(sets) + owners
    filled = np.zeros(len(starts), np.int64)

    def merged(lists: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
        if not len(lists):
            return np.zeros(size, np.int64)
        return np.bincount(np.concatenate([owners[at:at + n] for at, n in zip(starts[lists].tolist(), lengths.tolist())]),
                           minlength=size)

    for query, size in enumerate(sizes.tolist()):
        lists = place[ends[query] - size:ends[query]]
        lengths = filled[lists]
        filled[lists] += 1
        lists, lengths = lists[lengths > 0], lengths[lengths > 0]
        need = required(size)
        if len(lists) < need:
            continue
        by_length = np.argsort(lengths, kind="stable")
        n_long = min(need - 1, int(need / (0.01 * np.log2(lengths.max()) + 1)))
        short, long = np.split(by_length, [len(lists) - n_long])
        both = merged(lists[short], lengths[short], query)
        both[(skip := skipped(query))[skip < query]] = 0
        possible = np.flatnonzero(both >= need - n_long)
        possible = possible[(4 * sizes[possible] >= 3 * size) & (4 * size >= 3 * sizes[possible])]
        if not len(possible):
            continue
        if PROBE * len(possible) * n_long < lengths[long].sum():
            probes = lists[long][:, None] * len(sets) + possible
            at = np.minimum(np.searchsorted(entries, probes), len(entries) - 1)
            both[possible] += (entries[at] == probes).sum(axis=0)
        else:
            both += merged(lists[long], lengths[long], query)
        both = both[possible]
        found = possible[100 * both >= 75 * (size + sizes[possible] - both)]
        if len(found):
            yield query, found


def search_links(ids: np.ndarray, sets: list[np.ndarray], copies: np.ndarray,
                 skipped: Callable[[int], np.ndarray]) -> list[tuple[int, int, int]]:
    """Every set that has a partner, the smallest id of its component and the number of its links.

    ``ids`` are in ascending order. A partner counts as often as documents have its set.
    """
    root = np.arange(len(sets))
    n_links = np.zeros(len(sets), np.int64)
    for query, found in partners(sets, skipped):
        n_links[query] += copies[found].sum()
        n_links[found] += copies[query]
        roots = np.unique(root[found])
        root[query] = roots[0]
        if len(roots) > 1:
            root[np.isin(root, roots)] = roots[0]
    return [(int(ids[at]), int(ids[root[at]]), int(n_links[at])) for at in np.flatnonzero(n_links)]


def _search(table: pa.Table) -> pa.Table:
    """Links of the sets around one centre, or between two pieces of them.

    Two sets that share several centres are compared at the smallest one only, and two of one
    piece only where both are ``inner``, so every link is counted once.
    """
    ids = table["set_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    sets = [np.frombuffer(table["shingles"][int(at)].as_py(), np.uint64) for at in order]
    copies, piece, inner = (table[name].to_numpy()[order] for name in ("copies", "piece", "inner"))
    centre = table["centre"][0].as_py()
    earlier = [np.array([c for c in table["centres"][int(at)].as_py() if c < centre], np.int64) for at in order]
    ends = np.cumsum([len(found) for found in earlier])
    place, starts, owners = inverted(earlier)
    stops = np.append(starts[1:], len(owners))

    def skipped(query: int) -> np.ndarray:
        lists = place[ends[query] - len(earlier[query]):ends[query]]
        found = [owners[starts[at]:stops[at]] for at in lists]
        if not inner[query]:
            found.append(np.flatnonzero(piece == piece[query]))
        return np.concatenate(found) if found else np.empty(0, np.int64)

    links = search_links(ids[order], sets, copies, skipped)
    return pa.table({name: pa.array([link[at] for link in links], pa.int64()) for at, name in enumerate(("a", "b", "n"))})


def classified(docs: DataFrame, part_postings: int = 1_000_000, group_shingles: int = 2_000_000,
               task_postings: int = 4_000_000) -> DataFrame:
    """doc_id, text_key, n_shingles, class and n_links of every row of ``docs`` (doc_id, text).

    Rows reachable over links are in one class, as are repeated rows and equal texts. NULL and
    blank texts have no shingles and no class. Words are split at ASCII white space, A-Z
    lower-cased. n_links is the number of other rows that link to the row.

    Inverted lists are read in parts of about ``part_postings`` entries. A shingle of very many
    documents makes its part larger; parts beyond ``task_postings`` are split over many tasks.
    Groups around a centre with more than ``group_shingles`` shingles are split into
    pieces, and every pair of pieces is searched by a task of its own.
    """
    docs = docs.select("doc_id", "text")
    rows = stored(document_sets(docs), "sets")
    total = rows.agg(F.sum("n_shingles")).first()[0] or 0
    parts = max(1, -(-total // (2 * part_postings)))
    blocks = stored(posting_blocks(docs, parts), "postings")
    large = checked_broadcast(stored(blocks.groupBy("part").agg(F.sum(F.length("sets") / 8).alias("n"))
                                     .where(F.col("n") > task_postings).select("part"), "large-parts"))
    centres = blocks.join(large, "part", "left_anti").groupBy("part").applyInArrow(list_centres, CENTRES)
    if not large.isEmpty():
        centres = centres.unionByName(long_list_centres(blocks.join(large, "part", "left_semi")))
    centres = stored(centres, "centres")

    wanted = rows.where("n_shingles > 0").groupBy("set_id").agg(
        F.first("least").alias("least"), F.first("n_shingles").alias("n_shingles"), F.min("text_key").alias("text_key"),
        F.count("*").alias("copies"))
    possible = stored(centres.groupBy("set_id").agg(F.sum("shared").alias("shared")).join(wanted, "set_id")
                      .where("shared >= least").select("set_id", "text_key", "n_shingles", "least", "copies"), "possible")
    # Partners have at least ``least`` lists in common. Each of the two leaves out the centres
    # with the fewest of its lists, less than half of that number together, so one is left.
    fewest = Window.partitionBy("set_id").orderBy("shared", "centre")
    met = (centres.groupBy("set_id", "centre").agg(F.sum("shared").alias("shared"))
           .join(possible.select("set_id", "n_shingles", "least", "copies"), "set_id")
           .withColumn("left_out", F.sum("shared").over(fewest))
           .where("2 * left_out >= least").select("set_id", "centre", "n_shingles", "copies"))
    met = stored(met, "met")
    sizes = (met.groupBy("centre").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total")).where("n > 1")
             .select("centre", F.ceil(F.col("total") / group_shingles).cast("int").alias("pieces")))
    # A set of piece i is needed by every pair (i, j). Sets of one piece are compared in its pair
    # with the next piece.
    piece = F.pmod(F.xxhash64("set_id"), F.col("pieces")).cast("int")
    groups = (met.join(sizes, "centre").withColumn("piece", piece)
              .select("set_id", "centre", "copies", "piece", "pieces", F.explode(F.expr("""
                  if(pieces = 1, array(struct(0 as i, 0 as j)),
                     transform(filter(sequence(0, pieces - 1), p -> p != piece),
                               p -> struct(least(p, piece) as i, greatest(p, piece) as j)))""")).alias("pair"))
              .withColumn("inner", F.expr("pair.i + pair.j - piece = (piece + 1) % pieces")).drop("pieces"))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            sets = {}
            for text in batch.column(0):
                found = shingles(text.as_py())
                key = set_id(found)
                if key not in seen:
                    seen.add(key)
                    sets[key] = found.tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(sets, pa.int64()), pa.array(sets.values(), pa.binary())],
                                             ["set_id", "shingles"])

    texts = docs.where("text is not null").withColumn("text_key", F.xxhash64("text"))
    sets = stored(texts.join(checked_broadcast(possible.select("text_key")), "text_key", "left_semi").select("text")
                  .mapInArrow(members, "set_id long, shingles binary")
                  .groupBy("set_id").agg(F.first("shingles").alias("shingles"))
                  .join(met.groupBy("set_id").agg(F.collect_list("centre").alias("centres")), "set_id"), "shingles")
    links = stored(groups.join(sets, "set_id").groupBy("centre", "pair")
                   .applyInArrow(_search, "a long, b long, n long"), "links")
    joined = (connected_components(links).withColumnRenamed("node", "set_id")
              .join(links.groupBy(F.col("a").alias("set_id")).agg(F.sum("n").alias("n")), "set_id"))
    linked = (wanted.select("set_id", "copies").join(joined, "set_id", "left")
              .where("copies > 1 or component is not null")
              .select("set_id", "component", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links")))
    return rows.join(linked, "set_id", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component", "set_id").alias("class"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """doc_id, n_shingles, component_id and n_links of every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id of the row's class. Rows without an id count towards no
    component_id; rows without a class have their own id. n_links is the number of other rows
    that link to the row, those with an equal text included.
    """
    rows = classified(docs, **options)
    smallest = rows.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("smallest"))
    return (rows.join(smallest, "class", "left")
            .select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"), "n_links"))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each class, that with the smallest doc_id; rows without a class stay."""
    rows = stored(classified(docs, **options), "classes").where("class is not null")
    first = rows.groupBy("class").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first"))
    counted = (rows.groupBy("class", "doc_id", "text_key").agg(F.count("*").alias("n")).join(first, "class")
               .withColumn("stays", F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
                           & (F.col("text_key") == F.col("first.text_key"))))
    keys = [F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")]
    other = checked_broadcast(counted.where("not stays").select(*keys))
    again = checked_broadcast(counted.where("stays and n > 1").select(*keys))
    # The rows travel as one struct, so their other columns may have any name.
    packed = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("text_key"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_key"))
    left = packed.join(other, same, "left_anti")
    # Rows that repeat both id and text are few; of each, one is taken.
    once = left.join(again, same, "left_semi").dropDuplicates(["doc_id", "text_key"])
    return left.join(again, same, "left_anti").unionByName(once).select("doc.*")
