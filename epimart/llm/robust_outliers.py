"""Quality rules from robust multivariate statistics, in DataFrame operations only.

Within each language and source, a minimum-covariance-determinant estimate
describes the bulk of the texts: starting from medians, the half of the texts
nearest to the centre gives the next centre and covariance, and so on; no such
step raises the determinant.  A text far from the bulk by its Mahalanobis
distance is rejected.  Where a language and source have too few texts to describe
a bulk, that of the language decides, and for rare languages that of all texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.llm.text_stats import with_counts
from epimart.session import ensure_checkpoint_dir

MIN_WORDS = 50
MOST_REPEATED = 50     # percent of the words
BULK = 0.5             # a larger part takes in outliers sooner: those of a source can be nearly half of its texts
STEPS = 3
CUTOFF = 25.9          # one in 100,000 normal texts lies beyond: chi-squared, 3 degrees of freedom
MEDIAN = 2.366         # of chi-squared with 3 degrees of freedom
MIN_GROUP = 30         # texts; those of smaller groups are judged by a wider one
MOST_GROUPS = 100_000  # whose estimates, some 200 bytes each, go to every executor
GROUP = "group"        # an array of language and source, of the language alone, or of nothing: all texts

#: Transformed statistics, and the deviation that is never held against a text.
VECTOR = {
    "word_length": ("ln((word_chars + 1) / (n_words + 1))", 0.06),
    "symbols": ("sqrt(n_symbols / (word_chars + 1))", 0.03),
    "repeats": ("sqrt((n_repeat_words + n_dup_lines) / (n_words + 1))", 0.12),
}
_NAMES = list(VECTOR)


def _total(terms: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms)


def _cholesky() -> dict[str, Column]:
    """The factor L of the covariance (columns c_i_j), in an order in which each uses earlier ones."""
    out: dict[str, Column] = {}
    for i in range(len(_NAMES)):
        for j in range(i + 1):
            rest = F.col(f"c_{j}_{i}") - _total([F.lit(0.0)] + [out[f"{i}_{k}"] * out[f"{j}_{k}"] for k in range(j)])
            out[f"{i}_{j}"] = F.sqrt(rest) if i == j else rest / out[f"{j}_{j}"]
    return out


def _distance() -> Column:
    """The squared Mahalanobis distance of a row from its group's centre (m_i, l_i_j)."""
    solved: list[Column] = []
    for i, name in enumerate(_NAMES):
        rest = F.col(name) - F.col(f"m_{i}") - _total(
            [F.lit(0.0)] + [F.col(f"l_{i}_{k}") * solved[k] for k in range(i)])
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return _total([x * x for x in solved])


def _estimate(rows: DataFrame) -> DataFrame:
    """Centre and factored covariance of each group."""
    n = range(len(_NAMES))
    pairs = [(i, j) for i in n for j in n if i <= j]
    moments = rows.groupBy(GROUP).agg(
        *[F.avg(name).alias(f"m_{i}") for i, name in enumerate(_NAMES)],
        *[F.covar_pop(_NAMES[i], _NAMES[j]).alias(f"v_{i}_{j}") for i, j in pairs])
    floors = [floor for _, floor in VECTOR.values()]
    covariance = moments.select(GROUP, *[f"m_{i}" for i in n], *[
        (F.col(f"v_{i}_{j}") + F.lit(floors[i] ** 2 if i == j else 0.0)).alias(f"c_{i}_{j}") for i, j in pairs])
    return covariance.select(GROUP, *[f"m_{i}" for i in n],
                             *[factor.alias(f"l_{name}") for name, factor in _cholesky().items()])


def _judges(bulk: DataFrame) -> DataFrame:
    """Which group judges the texts of each language and source (``own``): the narrowest that is large enough."""
    sizes = bulk.groupBy("own").agg(F.count(F.lit(1)).alias("texts")).checkpoint()
    around = sizes.select("own", "texts", F.explode(_around("own")).alias(GROUP))
    enough = around.groupBy(GROUP).agg(F.sum("texts").alias("texts")).where(
        (F.col("texts") >= MIN_GROUP) | (F.size(GROUP) == 0)).select(GROUP)
    return around.join(enough, GROUP).groupBy("own").agg(F.max_by(GROUP, F.size(GROUP)).alias(GROUP))


def _around(own: str) -> Column:
    """A group and the wider ones that hold it."""
    return F.array(F.col(own), F.slice(own, 1, 1), F.slice(own, 1, 0))


def quality_outliers(docs: DataFrame) -> DataFrame:
    """doc_id, the counts of ``with_counts``, base_failed and kept, a row for each document.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated windows.  Others
    are kept unless they are outliers in their language and source; null ones are groups of their
    own.  Texts of groups with fewer than ``MIN_GROUP`` are judged among all of their language, or
    among all texts if these are too few as well.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = with_counts(docs.select("doc_id", "text", F.array(
        F.coalesce("lang", F.lit("")), F.coalesce("source", F.lit(""))).alias("own")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    counts = counts.withColumn("base_failed", failed).withColumns(
        {name: F.expr(made).cast("double") for name, (made, _) in VECTOR.items()}).checkpoint()
    passed = counts.where("not base_failed")
    judges = _judges(passed).checkpoint()
    # Texts stay where they are, so a group with very many of them is not one task's work.
    few = F.broadcast if judges.count() <= MOST_GROUPS else (lambda estimates: estimates)
    bulk = passed.select(F.explode(_around("own")).alias(GROUP), *_NAMES).join(
        few(judges.select(GROUP).distinct()), GROUP, "left_semi").checkpoint()
    n = range(len(_NAMES))
    start = bulk.groupBy(GROUP).agg(*[F.percentile_approx(name, 0.5).alias(f"m_{i}") for i, name in enumerate(_NAMES)])
    spread = bulk.join(few(start), GROUP).groupBy(GROUP).agg(
        *[F.first(f"m_{i}").alias(f"m_{i}") for i in n],
        *[(F.percentile_approx(F.abs(F.col(name) - F.col(f"m_{i}")), 0.5) * 1.4826 + VECTOR[name][1]).alias(f"l_{i}_{i}")
          for i, name in enumerate(_NAMES)])
    estimate = spread.select("*", *[F.lit(0.0).alias(f"l_{i}_{j}") for i in n for j in range(i)]).checkpoint()
    for _ in range(STEPS):
        distances = bulk.join(few(estimate), GROUP).select(GROUP, *_NAMES, _distance().alias("d"))
        limit = distances.groupBy(GROUP).agg(F.percentile_approx("d", BULK).alias("limit"))
        estimate = _estimate(distances.join(few(limit), GROUP).where("d <= limit")).checkpoint()
    distances = bulk.join(few(estimate), GROUP).select(GROUP, _distance().alias("d"))
    # The nearest texts vary less than all do; their median distance sets the scale right.
    scale = distances.groupBy(GROUP).agg(F.percentile_approx("d", 0.5).alias("median"))
    estimate = judges.join(estimate.join(scale, GROUP), GROUP)
    outlier = _distance() > CUTOFF * F.greatest(F.col("median") / MEDIAN, F.lit(1.0))
    return counts.join(few(estimate), "own", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.coalesce(outlier, F.lit(False))).alias("kept"))
