"""Quality classifier: a sparse ensemble of rules.

Small boosted trees over text statistics are grown on a bounded sample of labelled
texts.  Each path in them is a rule, a conjunction of bounds; a lasso logistic
regression gives most rules the weight 0.  The rest become one Spark column
over the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.llm.character_shares import NAMES, with_statistics
from epimart.llm.columns import free_name

SAMPLE = 20_000  # labelled texts to learn from, those with the least hashes of their ids
TREES, DEPTH = 30, 3
PENALTY = 0.001

Bound = tuple[int, bool, float]  # statistic, whether it must be above, and the bound


@dataclass(frozen=True)
class RuleEnsemble:
    """score = 1 / (1 + exp(-(base + the weights of the rules that hold)))."""

    names: list[str]
    rules: list[tuple[Bound, ...]]
    weights: list[float]
    base: float

    def score(self, statistics: dict[str, Column]) -> Column:
        def holds(rule: tuple[Bound, ...]) -> Column:
            parts = [statistics[self.names[i]] > at if above else statistics[self.names[i]] <= at
                     for i, above, at in rule]
            return reduce(lambda a, b: a & b, parts)

        total = reduce(lambda a, b: a + b, [F.when(holds(r), F.lit(w)).otherwise(F.lit(0.0))
                                            for r, w in zip(self.rules, self.weights)], F.lit(self.base))
        return 1 / (1 + F.exp(-total))


def _split(x: np.ndarray, gradient: np.ndarray, rows: np.ndarray, features: np.ndarray) -> tuple[int, float] | None:
    """The statistic and bound that lower the squared error most."""
    best, found = 1e-9, None
    total, n = gradient[rows].sum(), len(rows)
    for f in features:
        order = np.argsort(x[rows, f], kind="stable")
        values, sums = x[rows[order], f], np.cumsum(gradient[rows[order]])[:-1]
        left = np.arange(1, n)
        gain = sums ** 2 / left + (total - sums) ** 2 / (n - left) - total ** 2 / n
        gain[(values[1:] == values[:-1]) | (left < 5) | (n - left < 5)] = 0
        at = int(gain.argmax())
        if gain[at] > best:
            best, found = gain[at], (int(f), float((values[at] + values[at + 1]) / 2))
    return found


def _rules(x: np.ndarray, y: np.ndarray) -> list[tuple[Bound, ...]]:
    """Every path of boosted trees, each grown on part of the rows and statistics."""
    random, margin, rules = np.random.default_rng(0), np.zeros(len(y)), []

    def grow(rows: np.ndarray, own: np.ndarray, path: tuple[Bound, ...]) -> None:
        found = None
        if len(path) < DEPTH and len(own) >= 20:
            found = _split(x, gradient, own, random.permutation(x.shape[1])[:max(2, x.shape[1] // 2)])
        if path:
            rules.append(path)
        if found is None:
            margin[rows] += 0.3 * 4 * gradient[own].mean() if len(own) else 0
            return
        f, at = found
        for above in (False, True):
            grow(rows[(x[rows, f] > at) == above], own[(x[own, f] > at) == above], (*path, (f, above, at)))

    for _ in range(TREES):
        gradient = y - 1 / (1 + np.exp(-margin))
        grow(np.arange(len(y)), np.flatnonzero(random.random(len(y)) < 0.5), ())
    return list(dict.fromkeys(rules))


def _lasso(z: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic weights under an absolute penalty, by accelerated proximal gradient steps."""
    z = np.column_stack([z, np.ones(len(y))]).astype(float)
    step = 4 / np.linalg.norm(z.T @ z / len(y), 2)
    w = ahead = np.zeros(z.shape[1])
    for i in range(500):
        new = ahead - step * (z.T @ (1 / (1 + np.exp(-z @ ahead)) - y)) / len(y)
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - step * PENALTY, 0)
        ahead, w = new + i / (i + 3) * (new - w), new
    return w[:-1], float(w[-1])


def fit_rules(x: np.ndarray, y: np.ndarray, names: list[str]) -> RuleEnsemble:
    """Learns from statistics (a row per text) and labels 0 or 1.  Without both labels the score is constant."""
    if not len(y) or y.min() == y.max():
        return RuleEnsemble(names, [], [], 10.0 if not len(y) or y[0] else -10.0)
    rules = _rules(x, y)
    holds = np.column_stack([np.all([(x[:, f] > at) == above for f, above, at in r], axis=0) for r in rules])
    weights, base = _lasso(holds, y)
    used = np.flatnonzero(weights)
    return RuleEnsemble(names, [rules[i] for i in used], weights[used].tolist(), base)


def held_out(doc_id: Column) -> Column:
    """A third of the ids, whose labels are left for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Fits the ensemble to ``labels.quality`` of documents that are not held out."""
    chosen = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select(
        "doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(SAMPLE)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by SAMPLE
    rows = with_statistics(texts, "s").select("doc_id", "quality", "s.*").orderBy(
        F.xxhash64("doc_id"), *NAMES).limit(SAMPLE).toPandas()
    return fit_rules(rows[NAMES].to_numpy(float), rows["quality"].to_numpy(float), NAMES)


def with_quality(docs: DataFrame, model: RuleEnsemble, name: str = "score") -> DataFrame:
    """``docs`` with the score (0 to 1, higher is better) of each text; a null text counts as empty."""
    own = free_name(docs, "statistics")
    return with_statistics(docs, own).withColumn(
        name, model.score({n: F.col(own)[n] for n in model.names})).drop(own)
