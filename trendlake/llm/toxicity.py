"""Score toxicity from confirmed toxic examples and unlabelled text.

Nobody confirms that a text is clean, so the classifier learns from positives and
unlabelled texts. With the share of toxic texts (the class prior) known, the risk on clean
texts is that on unlabelled ones minus the part the toxic among them contribute. That
difference can fall below zero only by overfitting, and training then steps back
(non-negative positive-unlabelled learning).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from trendlake.llm.hashing import SPACED, plain

GRAM = 5
BUCKET_BITS = 18
SLICE = 1 << 18


@dataclass
class ToxicityModel:
    """``slot`` maps a bucket of byte sequences to its weight; unused buckets map to the last, 0."""

    slot: np.ndarray
    weights: np.ndarray
    bias: float


def gram_buckets(data: bytes) -> Iterator[np.ndarray]:
    """Buckets of all sequences of GRAM bytes, slice by slice, word starts and ends included."""
    data = b" " + data + b" "
    for start in range(0, max(1, len(data) - GRAM + 1), SLICE):
        part = data[start:start + SLICE + GRAM - 1]
        count = len(part) - GRAM + 1
        if count > 0:
            values = np.ndarray(count, "<u8", part + b"\0" * 8, strides=(1,)) & np.uint64(2 ** (8 * GRAM) - 1)
            yield (values * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def logits(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The linear score of each text: the weights of the sequences it contains, each once."""
    scores = np.empty(len(texts))
    for row, text in enumerate(texts):
        present = np.zeros(len(model.weights), bool)
        for buckets in gram_buckets(plain(text.as_py(), SPACED)):
            present[model.slot[buckets]] = True
        scores[row] = model.weights[present].sum() + model.bias
    return scores


def fit_weights(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400,
                rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear classifier that minimises the non-negative corrected risk.

    The inputs are 0/1 matrices, a row per text. Optimised by Adam on whole matrices.
    """
    rows = [np.hstack([matrix, np.ones((len(matrix), 1))]).astype(np.float32) for matrix in (positive, unlabelled)]
    weights = np.zeros(rows[0].shape[1], np.float32)
    weights[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        toxic, other = (1 / (1 + np.exp(-np.clip(matrix @ weights, -30, 30))) for matrix in rows)
        on_toxic = rows[0].T @ (toxic - 1) * (prior / len(toxic))
        as_clean = rows[1].T @ other / len(other) - rows[0].T @ toxic * (prior / len(toxic))
        clean_risk = -np.log1p(-other * 0.999999).mean() + prior * np.log1p(-toxic * 0.999999).mean()
        slope = on_toxic + as_clean if clean_risk >= 0 else -as_clean
        slope[:-1] += decay * weights[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope ** 2
        weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def _contained(rows: list[np.ndarray], slot: np.ndarray, size: int) -> np.ndarray:
    matrix = np.zeros((len(rows), size + 1), np.float32)
    for row, buckets in enumerate(rows):
        matrix[row, slot[buckets]] = 1
    return matrix[:, :size]


def fit(examples: DataFrame, prior: float | None = None, max_positive: int = 3000, max_unlabelled: int = 5000,
        features: int = 1024) -> ToxicityModel:
    """Train on ``examples`` (text, toxic): toxic = 1 is confirmed, any text counts as unlabelled.

    At most about ``max_positive`` confirmed and ``max_unlabelled`` unlabelled texts are used,
    taken by a hash of the text. ``prior`` defaults to the share of confirmed texts among
    those with a verdict. Without any confirmed text every score is near 0.
    """
    share = examples.agg(F.count("*"), F.count("toxic"), F.sum((F.col("toxic") == 1).cast("long"))).first()
    rows, judged, confirmed = share[0], share[1], share[2] or 0
    if not confirmed:
        return ToxicityModel(np.zeros(2 ** BUCKET_BITS, np.int16), np.zeros(1), -10.0)
    prior = min(0.9, prior or confirmed / judged)

    @F.arrow_udf("array<int>")
    def buckets(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            yield pa.array([np.unique(np.concatenate([*gram_buckets(plain(text.as_py(), SPACED)), []])).astype(np.int32)
                            for text in array], pa.list_(pa.int32()))

    draw = F.pmod(F.xxhash64(F.coalesce("text", F.lit("")), F.lit(5)), F.lit(1 << 30)) / float(1 << 30)
    toxic = F.coalesce(F.col("toxic") == 1, F.lit(False))
    taken = (examples.select(buckets("text").alias("buckets"), (toxic & (draw < max_positive / confirmed)).alias("p"),
                             (draw < max_unlabelled / rows).alias("u")).where("p or u").toArrow())
    found = [np.asarray(row.values, np.int64) for row in taken["buckets"]]
    chosen = {name: [found[i] for i in np.flatnonzero(taken[name].to_numpy())] for name in ("p", "u")}
    if not chosen["p"] or not chosen["u"]:
        return ToxicityModel(np.zeros(2 ** BUCKET_BITS, np.int16), np.zeros(1), -10.0)
    seen = {name: np.bincount(np.concatenate(chosen[name]), minlength=2 ** BUCKET_BITS) for name in ("p", "u")}
    in_toxic, overall = ((seen[name] + 0.5) / (len(chosen[name]) + 1) for name in ("p", "u"))
    gain = np.where(seen["p"] >= max(3, 0.02 * len(chosen["p"])), in_toxic * np.log(in_toxic / overall), 0)
    best = np.argsort(-gain, kind="stable")[:features]
    best = best[gain[best] > 0]
    slot = np.full(2 ** BUCKET_BITS, len(best), np.int16)
    slot[best] = np.arange(len(best))
    weights, bias = fit_weights(*(_contained(chosen[name], slot, len(best)) for name in ("p", "u")), prior)
    return ToxicityModel(slot, np.append(weights, 0.0), bias)


def toxicity_score(model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function giving the score (0 to 1) of a text; NULL scores as the empty text."""
    @F.arrow_udf("double")
    def score(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            yield pa.array(1 / (1 + np.exp(-np.clip(logits(array, model), -30, 30))))

    return score
