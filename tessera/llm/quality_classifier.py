"""Document quality by regularised quadratic discriminant analysis.

Each label has a normal density over transformed document statistics. Its covariance is
shrunk toward the one both labels share and toward a multiple of the identity, so that a
statistic that hardly varies within a label does no harm. The score comes from the difference of the two log
densities, each a Mahalanobis distance through the covariance's Cholesky factor, which is computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import fold
from tessera.llm.statistics import features, labelled_statistics, statistics
from tessera.runtime import ship_package

FOLDS = 5
HELD_OUT = 0
THRESHOLD = 0.3


def _transformed(x: np.ndarray) -> np.ndarray:
    """Square roots spread out the small shares, where most documents lie."""
    return np.sqrt(x)


@dataclass(frozen=True)
class Discriminant:
    """Means and inverse Cholesky factors of both labels over standardised features."""

    centre: np.ndarray
    scale: np.ndarray
    means: tuple[np.ndarray, np.ndarray]
    factors: tuple[np.ndarray, np.ndarray]
    offset: float
    slope: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log density under label 1 minus that under label 0, without constants."""
        z = (_transformed(x) - self.centre) / self.scale
        zero, one = (((z - mean) @ factor.T) ** 2 for mean, factor in zip(self.means, self.factors))
        return (zero.sum(1) - one.sum(1)) / 2

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1. The margin is compressed first, since densities far from
        both means say more about the distance than about the label."""
        return 1 / (1 + np.exp(-(self.offset + self.slope * np.arcsinh(self.margin(x)))))


def fit_discriminant(x: np.ndarray, y: np.ndarray, shared: float = 0.3, ridge: float = 0.1) -> Discriminant:
    """Fit both densities and scale their difference to probabilities on the same rows.

    ``shared`` is the weight of the covariance within labels, ``ridge`` that of the identity. A label
    without rows gets the mean and covariance of all rows; then every score is near the
    share of label 1."""
    z = _transformed(x)
    centre, scale = (z.mean(0), np.maximum(z.std(0), 1e-6)) if len(z) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
    z = (z - centre) / scale
    groups = [z[y == label] if (y == label).sum() > 1 else z for label in (0, 1)]
    means = [g.mean(0) if len(g) else np.zeros(x.shape[1]) for g in groups]
    spread = [np.cov(g.T, bias=True) if len(g) > 1 else np.eye(x.shape[1]) for g in groups]
    within = sum(len(g) * s for g, s in zip(groups, spread)) / max(1, sum(map(len, groups))) if len(z) else np.eye(x.shape[1])
    factors = [np.linalg.inv(np.linalg.cholesky((1 - ridge) * ((1 - shared) * s + shared * within) + ridge * np.eye(x.shape[1]))) for s in spread]
    rough = Discriminant(centre, scale, tuple(means), tuple(factors), 0.0, 1.0)
    design = np.column_stack([np.ones(len(y)), np.arcsinh(rough.margin(x))]) if len(y) else np.zeros((0, 2))
    weights = np.array([0.0, 1.0])
    for _ in range(30):  # Newton steps of logistic regression, held near a slope of one
        p = 1 / (1 + np.exp(-design @ weights))
        slope = design.T @ (p - y) + 1.0 * (weights - [0.0, 1.0])
        step = np.linalg.solve((design.T * (p * (1 - p))) @ design + np.eye(2), slope)
        weights = weights - np.clip(step, -2, 2)
    return Discriminant(centre, scale, tuple(means), tuple(factors), float(weights[0]), float(max(weights[1], 0.0)))


def train_classifier(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000) -> Discriminant:
    """Fit to ``labels.quality`` on at most ``sample_rows`` labelled documents outside the held-out fold."""
    learn = labels.where(fold(F.col("doc_id"), FOLDS) != HELD_OUT)
    counts, quality = labelled_statistics(docs, learn, "quality", sample_rows)
    return fit_discriminant(features(counts), quality)


def quality_score(model: Discriminant, text: str = "text") -> Column:
    """Score of a text, 0 to 1, as a column. Null and blank texts get the score of a text
    without words."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(features(np.array([statistics(t) for t in texts], float))), dtype=float)

    return scored(F.col(text))


def quality_scores(docs: DataFrame, model: Discriminant) -> DataFrame:
    """Score every document.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``held_out`` (not used for learning), ``score`` and ``predicted``, 1 from a score of
    ``THRESHOLD``. A null doc_id stays null; an empty table gives an empty result."""
    ship_package(docs.sparkSession)
    return (docs.select("doc_id", quality_score(model).alias("score"))
            .select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))


def good_documents(docs: DataFrame, model: Discriminant) -> DataFrame:
    """Documents scored at ``THRESHOLD`` or above, with all their columns. Null, empty and blank texts are all judged as a
    text without words: the labelled documents decide whether such texts stay. Repeated rows stay or go together."""
    ship_package(docs.sparkSession)
    return docs.where(quality_score(model) >= THRESHOLD)
