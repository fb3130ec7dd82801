"""Approximate nearest neighbours by inner product, with multi-index hashing.

Vectors get binary codes: the signs after rotations learnt from a sample (iterative
quantisation). Close vectors have codes that differ in few bits. The codes are cut into 16
substrings and every substring is indexed. Two codes that differ in at most 31 bits differ in
at most one bit of some substring (pigeonhole), so probing each substring as it is and with
one bit flipped finds every code within that radius. A query with too few codes there gets a
wider radius, found by comparing its code with all codes. Every code within the radius is then
ranked by the inner product of the original vectors.

Vectors are dealt to shards that fit in a task's memory, and every query visits every shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

BITS = 256
SUBSTRINGS = BITS // 16
# Codes within this distance agree in a substring up to one bit.
PROBED = 2 * SUBSTRINGS - 1
FLIPS = np.append(0, 1 << np.arange(16)).astype(np.uint16)
# Codes are compared in blocks of about this many words.
BLOCK = 1 << 22


@dataclass
class Coder:
    """Binary codes of vectors.

    Vectors get one more component that brings all to the length ``longest``. Their distance
    to a query of that length then falls as the inner product grows.
    """

    longest: float
    mean: np.ndarray
    turn: np.ndarray

    def lengthened(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.column_stack([vectors, rest])

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Codes of indexed vectors, as rows of 16-bit substrings."""
        return self._signs(self.lengthened(vectors))

    def query_codes(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors * (self.longest / np.sqrt((vectors ** 2).sum(axis=1)))[:, None]
        return self._signs(np.column_stack([scaled, np.zeros(len(vectors))]))

    def _signs(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.mean) @ self.turn > 0, axis=1).view(np.uint16)


def fit_coder(sample: np.ndarray, longest: float, steps: int = 20, seed: int = 1) -> Coder:
    """Learn rotations that bring the main components of ``sample`` close to the corners of a cube.

    With fewer components than bits several rotations are learnt, from different starts.
    """
    coder = Coder(longest, np.zeros(sample.shape[1] + 1), np.zeros((sample.shape[1] + 1, BITS)))
    if not len(sample):
        return coder
    vectors = coder.lengthened(sample)
    coder.mean = vectors.mean(axis=0)
    centred = vectors - coder.mean
    width = min(sample.shape[1], BITS)
    axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :width]
    flat = centred @ axes
    random = np.random.default_rng(seed)
    turns = []
    for _ in range(-(-BITS // width)):
        turn = np.linalg.qr(random.normal(size=(width, width)))[0]
        for _ in range(steps):
            left, _, right = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
            turn = (left @ right).T
        turns.append(axes @ turn)
    coder.turn = np.hstack(turns)[:, :BITS]
    return coder


class Shard:
    """Indexed vectors of one shard."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, coder: Coder, k: int):
        kept = first_copies(ids, vectors, k + 1)
        self.ids, self.vectors = ids[kept], vectors[kept]
        self.codes = coder.codes(self.vectors)
        self.words = self.codes.view(np.uint64)
        self.order = np.argsort(self.codes, axis=0, kind="stable").astype(np.int32)
        # Where the codes with each value of a substring start.
        self.starts = np.stack([np.searchsorted(self.codes[self.order[:, at], at], np.arange(1 << 16))
                                for at in range(SUBSTRINGS)]) if len(kept) else np.zeros((SUBSTRINGS, 1 << 16), np.int64)

    def probed(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, row) of every code within ``PROBED`` bits of a query's, ordered by query."""
        found = []
        for at in range(SUBSTRINGS):
            values = (codes[:, at, None] ^ FLIPS).ravel().astype(np.int64)
            first = self.starts[at][values]
            last = np.append(self.starts[at], len(self.ids))[values + 1]
            count = last - first
            owner = np.repeat(np.arange(len(values)), count)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + first[owner]
            found.append((owner // len(FLIPS)) * len(self.ids) + self.order[place, at])
        query, row = np.divmod(np.unique(np.concatenate(found)), max(1, len(self.ids)))
        near = np.bitwise_count(codes.view(np.uint64)[query] ^ self.words[row]).sum(axis=1) <= PROBED
        return query[near], row[near]

    def within_radius(self, codes: np.ndarray, depth: int) -> Iterator[np.ndarray]:
        """For each query the rows of all codes within the smallest radius that holds ``depth`` codes."""
        query, row = self.probed(codes)
        cuts = np.searchsorted(query, np.arange(len(codes) + 1))
        for at, code in enumerate(codes.view(np.uint64)):
            if cuts[at + 1] - cuts[at] >= depth:
                yield row[cuts[at]:cuts[at + 1]]
                continue
            distance = np.bitwise_count(self.words ^ code).sum(axis=1, dtype=np.uint16)
            radius = np.partition(distance, depth - 1)[depth - 1] if depth < len(distance) else BITS
            yield np.flatnonzero(distance <= radius)

    def nearest(self, ids: np.ndarray, vectors: np.ndarray, coder: Coder, k: int, depth: int) -> Iterator[tuple]:
        """(query id, found ids, scores) of every query, best first; the query's own id is left out."""
        step = max(1, BLOCK // max(1, len(self.ids)))
        for start in range(0, len(ids), step):
            part = slice(start, start + step)
            rows_of = self.within_radius(coder.query_codes(vectors[part].astype(float)), depth)
            for query, vector, rows in zip(ids[part], vectors[part].astype(float), rows_of):
                rows = rows[self.ids[rows] != query]
                scores = (self.vectors[rows] * vector).sum(axis=1)
                best = np.lexsort((self.ids[rows], -scores))[:k]
                yield query, self.ids[rows[best]], scores[best]


def first_copies(ids: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """Rows to keep so that of equal vectors only those with the ``most`` smallest ids are left.

    No query can find more of them. Repeated rows are kept once.
    """
    if not len(ids):
        return np.zeros(0, np.int64)
    packed = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1]))).ravel()
    _, group = np.unique(packed, return_inverse=True)
    order = np.lexsort((ids, group))
    ids, group = ids[order], group[order]
    new = np.append(True, (ids[1:] != ids[:-1]) | (group[1:] != group[:-1]))
    order, group = order[new], group[new]
    start = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    place = np.arange(len(group)) - np.repeat(start, np.diff(np.append(start, len(group))))
    return np.sort(order[place < most])


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    """List values as rows of a matrix; shorter lists are filled up with zeros."""
    lengths = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy()
    if (lengths == width).all():
        return values.reshape(-1, width)
    filled = np.zeros((len(lengths), width), values.dtype)
    filled[np.arange(width) < lengths[:, None]] = values
    return filled


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, depth: int = 128, sample: int = 10_000,
            shard_bytes: int = 64 << 20, least_shards: int = 8) -> DataFrame:
    """query_id, rank, vec_id and score: the ``k`` rows of ``vectors`` with the largest inner product with each query.

    Both tables have vec_id and embedding (an array of numbers). A query doesn't find rows with its
    own id. Ties go to the smaller id. Rows take no part if the id or vector is NULL or the vector is
    zero or holds NULL, NaN or infinite components; with no such rows left the result is empty.
    Shorter vectors count as filled up with zeros. Repeated rows count once.

    In every shard at least ``depth`` codes are ranked by inner product, which sets the recall.
    The codes are learnt from about ``sample`` vectors, taken by a hash of their id.
    """
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))

    def usable(rows: DataFrame) -> DataFrame:
        kept = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", square.alias("square"))
        return kept.where((F.col("square") > 0) & (F.col("square") < float("inf")) & F.col("vec_id").isNotNull())

    indexed = usable(vectors)
    total, longest, width = indexed.agg(F.count("*"), F.max("square"), F.max(F.size("embedding"))).first()
    width = max(width or 1, usable(queries).agg(F.max(F.size("embedding"))).first()[0] or 1)
    draw = F.pmod(F.xxhash64("vec_id", F.lit(5)), F.lit(1 << 30)) / float(1 << 30)
    drawn = indexed.where(draw < sample / max(1, total)).select("embedding").toArrow()["embedding"].combine_chunks()
    coder = fit_coder(as_matrix(drawn, width).astype(float), (longest or 0) ** 0.5)
    shards = max(least_shards, -(-(total * width * 8) // shard_bytes))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, parts, index = None, [], None
        for batch in batches:
            place = 2 * batch["shard"].to_numpy().astype(np.int64) + batch["asks"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.append(np.append(True, place[1:] != place[:-1]), True))
            for start, stop in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                rows = batch.slice(start, stop - start)
                ids, matrix = rows["vec_id"].to_numpy(), as_matrix(rows["embedding"], width)
                shard, asks = divmod(int(place[start]), 2)
                if shard != held:
                    held, parts, index = shard, [], None
                if not asks:
                    parts.append((ids, matrix))
                    continue
                if not parts:
                    continue
                if index is None:
                    index = Shard(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]), coder, k)
                found = list(index.nearest(ids, matrix, coder, k, depth))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)),
                     pa.array(np.concatenate([f[1] for f in found])), pa.array(np.concatenate([f[2] for f in found]))],
                    ["query_id", "vec_id", "score"])

    # Sorted by shard with the indexed vectors first, so queries stream past a finished index.
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    visits = (indexed.select("vec_id", "embedding", shard.alias("shard"), F.lit(False).alias("asks"))
              .unionAll(usable(queries).select("vec_id", "embedding", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))), F.lit(True)))
              .repartitionById(shards, "shard").sortWithinPartitions("shard", "asks"))
    found = visits.mapInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
