"""A text quality classifier made of a few weighted rules over text statistics.

Small trees, each grown on its own random part of the examples, propose rules: every path
from a root is a conjunction of thresholds. A lasso logistic regression keeps the rules that
matter, and the result is compiled into one Spark expression, so scoring needs no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from trendlake.llm.text import words

Rule = tuple[tuple[str, bool, float], ...]
STATISTICS = ("n_words", "chars_per_word", "distinct_words", "capitals", "digits", "symbols")


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as the struct ``doc`` beside the struct ``stats`` of its text statistics.

    NULL texts have the statistics of the empty text. One pass keeps only capitals and marks,
    and the shares are counted on what is left.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    base = docs.select(F.struct("*").alias("doc"), F.length(body).alias("n_chars"), words(body).alias("words"),
                       F.regexp_replace(body, r"[^A-Z#*$%&|<>!0-9]+", "").alias("marks"))
    counted = base.select("doc", "n_chars", F.size("words").alias("n_words"),
                          F.size(F.array_distinct("words")).alias("n_distinct"), F.length("marks").alias("n_marks"),
                          F.length(F.regexp_replace("marks", "[^A-Z]+", "")).alias("n_upper"),
                          F.length(F.regexp_replace("marks", "[^0-9]+", "")).alias("n_digits"))
    chars, count = F.greatest("n_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return counted.select("doc", F.struct(
        F.col("n_words").cast("double").alias("n_words"),
        (F.col("n_chars") / count).alias("chars_per_word"),
        (F.col("n_distinct") / count).alias("distinct_words"),
        (F.col("n_upper") / chars).alias("capitals"),
        (F.col("n_digits") / chars).alias("digits"),
        ((F.col("n_marks") - F.col("n_upper") - F.col("n_digits")) / chars).alias("symbols")).alias("stats"))


@dataclass
class RuleEnsemble:
    rules: list[Rule]
    weights: list[float]
    intercept: float

    def score(self, stats: Column) -> Column:
        """The probability of good quality as a column expression over the statistics."""
        total = F.lit(float(self.intercept))
        for rule, weight in zip(self.rules, self.weights):
            holds = F.lit(True)
            for name, above, bound in rule:
                holds = holds & (stats[name] > bound if above else stats[name] <= bound)
            total = total + F.when(holds, float(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def accepted(docs: DataFrame, model: RuleEnsemble, bound: float, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``bound``, with all their columns.

    The statistics pass through an ``explode`` of one element. Without it Spark moves the filter
    below them and computes them again in every condition of every rule.
    """
    measured = with_statistics(docs, text).select("doc", F.explode(F.array("stats")).alias("stats"))
    return measured.where(model.score(F.col("stats")) >= bound).select("doc.*")


def tree_rules(values: np.ndarray, labels: np.ndarray, names: tuple[str, ...], depth: int,
               path: Rule = ()) -> list[Rule]:
    """The paths of one tree grown greedily by Gini impurity, inner nodes included."""
    if depth == 0 or len(labels) < 20 or labels.min() == labels.max():
        return [path] if path else []
    best = None
    for column, name in enumerate(names):
        for bound in np.unique(np.quantile(values[:, column], np.linspace(0.02, 0.98, 33))):
            above = values[:, column] > bound
            n = above.sum()
            if 5 <= n <= len(labels) - 5:
                high, low = labels[above].mean(), labels[~above].mean()
                impurity = n * high * (1 - high) + (len(labels) - n) * low * (1 - low)
                if best is None or impurity < best[0] - 1e-12:
                    best = impurity, name, float(bound), above
    if best is None:
        return [path] if path else []
    _, name, bound, above = best
    found = [path] if path else []
    for side, rows in ((True, above), (False, ~above)):
        found += tree_rules(values[rows], labels[rows], names, depth - 1, (*path, (name, side, bound)))
    return found


def rule_matrix(values: np.ndarray, rules: list[Rule], names: tuple[str, ...]) -> np.ndarray:
    """Which rule (column) holds for which row."""
    matrix = np.ones((len(values), len(rules)))
    for column, rule in enumerate(rules):
        for name, above, bound in rule:
            held = values[:, names.index(name)]
            matrix[:, column] *= held > bound if above else held <= bound
    return matrix


def lasso_logistic(matrix: np.ndarray, labels: np.ndarray, penalty: float, steps: int = 500) -> tuple[np.ndarray, float]:
    """Weights and intercept minimising logistic loss plus ``penalty`` * sum |weights|, by accelerated
    proximal gradient steps. The intercept is not penalised."""
    design = np.hstack([matrix, np.ones((len(matrix), 1))])
    step = 4 * len(labels) / max(np.linalg.norm(design, 2) ** 2, 1e-9)
    weights = ahead = np.zeros(design.shape[1])
    pace = 1.0
    for _ in range(steps):
        slope = design.T @ (1 / (1 + np.exp(-np.clip(design @ ahead, -30, 30))) - labels) / len(labels)
        moved = ahead - step * slope
        moved[:-1] = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - step * penalty, 0)
        faster = (1 + np.sqrt(1 + 4 * pace ** 2)) / 2
        ahead = moved + (pace - 1) / faster * (moved - weights)
        weights, pace = moved, faster
    return weights[:-1], float(weights[-1])


def fit_rules(values: np.ndarray, labels: np.ndarray, names: tuple[str, ...] = STATISTICS, trees: int = 16,
              depth: int = 3, penalty: float = 2e-3, seed: int = 7) -> RuleEnsemble:
    """Fit a rule ensemble to statistics (a row per text) and 0/1 labels.

    With fewer than two classes there is nothing to tell apart: every text scores the class
    seen, or 0.5 without examples.
    """
    if len(labels) == 0 or labels.min() == labels.max():
        return RuleEnsemble([], [], 0.0 if len(labels) == 0 else 6.0 if labels[0] else -6.0)
    random = np.random.default_rng(seed)
    rules: dict[Rule, None] = {}
    for _ in range(trees):
        rows = random.choice(len(labels), min(len(labels), max(200, len(labels) // 4)), replace=False)
        columns = np.sort(random.choice(len(names), max(1, len(names) * 2 // 3), replace=False))
        rules |= dict.fromkeys(tree_rules(values[rows][:, columns], labels[rows], tuple(names[c] for c in columns), depth))
    kept = list(rules)
    weights, intercept = lasso_logistic(rule_matrix(values, kept, names), labels, penalty)
    used = np.flatnonzero(np.abs(weights) > 1e-3)
    return RuleEnsemble([kept[i] for i in used], [float(weights[i]) for i in used], intercept)


def fit(examples: DataFrame, max_examples: int = 20_000, **options) -> RuleEnsemble:
    """Fit on ``examples`` (doc_id, text, quality); rows without a label are left out.

    About ``max_examples`` rows, taken by a hash of their id, are used; only their
    statistics reach the driver.
    """
    labelled = examples.where("quality in (0, 1)")
    share = max_examples / max(1, labelled.count())
    draw = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 30)) / float(1 << 30)
    rows = (with_statistics(labelled.where(draw < share))
            .select("stats.*", F.col("doc.quality").cast("double").alias("quality")).collect())
    values = np.array([row[:-1] for row in rows], float).reshape(-1, len(STATISTICS))
    return fit_rules(values, np.array([row[-1] for row in rows], float), **options)
