"""Quality rules: fixed limits on document statistics, then gradient-boosted trees.

The trees are flattened into arrays of nodes, so that a batch of documents descends all of
a level at once. Chosen features are monotonic: more symbols or more repetition never raise
a document's score, whatever the training rows say.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.statistics import FEATURES, STATISTICS, features, labelled_statistics, statistics
from tessera.runtime import ship_package

FALLING = ("symbols", "repeated_lines", "repeated_words", "capital_words")
LEAST_WORDS = 10
MOST_REPEATED = 20  # per cent of the words
KEEP_FROM = 0.3


@dataclass(frozen=True)
class Forest:
    """Full binary trees as arrays: ``feature`` and ``threshold`` by tree and inner node, ``value``
    by tree and leaf. The children of node i are 2i+1 and 2i+2."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        rows, total = np.arange(len(x)), np.full(len(x), self.base)
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), int)
            for _ in range(int(np.log2(len(value)))):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_forest(x: np.ndarray, y: np.ndarray, falling: tuple[int, ...] = (), trees: int = 60, depth: int = 3,
               rate: float = 0.2, bins: int = 32, l2: float = 1.0, least: float = 5.0) -> Forest:
    """Boost trees for logistic loss on binned features.

    The score never rises with a feature in ``falling``: a split on one must give the upper side
    the lower value, and the midpoint bounds everything below the split. Without rows of both
    labels the forest has no trees and returns the share of label 1 (one half without rows)."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    if len(set(y.tolist())) < 2:
        empty = np.zeros((0, 2 ** depth - 1))
        return Forest(float(np.log(share / (1 - share))), empty.astype(int), empty, np.zeros((0, 2 ** depth)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)])
    total = np.full(len(y), np.log(share / (1 - share)))
    forest: list[tuple[np.ndarray, ...]] = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        inner = 2 ** depth - 1
        feature, threshold, weight = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(2 * inner + 1)
        bounds = [(-np.inf, np.inf)] * (2 * inner + 1)
        node = np.zeros(len(y), int)
        weight[0] = slope.sum() / (curve.sum() + l2)
        for at in range(inner):
            here = np.flatnonzero(node == at)
            low, high = bounds[at]
            bounds[2 * at + 1] = bounds[2 * at + 2] = bounds[at]
            weight[2 * at + 1] = weight[2 * at + 2] = weight[at]
            best, cut = 1e-6, None
            for j, e in enumerate(edges):
                g, h = (np.cumsum(np.bincount(binned[here, j], w[here], len(e) + 1)) for w in (slope, curve))
                left, right = g[:-1] / (h[:-1] + l2), (g[-1] - g[:-1]) / (h[-1] - h[:-1] + l2)
                gain = left * g[:-1] + right * (g[-1] - g[:-1]) - g[-1] ** 2 / (h[-1] + l2)
                gain[np.minimum(h[:-1], h[-1] - h[:-1]) < least / 4] = 0
                left, right = np.clip(left, low, high), np.clip(right, low, high)
                if j in falling:
                    gain[left < right] = 0
                if len(gain) and gain.max() > best:
                    k = int(gain.argmax())
                    best, cut = gain[k], (j, k, left[k], right[k])
            if cut:
                j, k, left, right = cut
                feature[at], threshold[at] = j, edges[j][k]
                weight[2 * at + 1], weight[2 * at + 2] = left, right
                if j in falling:
                    middle = (left + right) / 2
                    bounds[2 * at + 1], bounds[2 * at + 2] = (middle, high), (low, middle)
                node[here] = 2 * at + 1 + (binned[here, j] > k)
            else:
                node[here] = 2 * at + 1
        value = rate * weight[inner:]
        total += value[node - inner]
        forest.append((feature, threshold, value))
    return Forest(float(np.log(share / (1 - share))), *(np.array(part) for part in zip(*forest)))


def train_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000) -> Forest:
    """Fit the forest to ``labels.quality`` on a sample of at most ``sample_rows`` labelled documents."""
    counts, quality = labelled_statistics(docs, labels, "quality", sample_rows)
    return fit_forest(features(counts), quality, tuple(FEATURES.index(name) for name in FALLING))


def quality_rules(docs: DataFrame, forest: Forest) -> DataFrame:
    """Judge every document by the fixed limits and by the forest.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, the counts, ``base_failed`` (fewer than ten words, or over a fifth of them in
    repeated windows), ``kept`` and ``score``. A null or blank text has no words and fails; a null
    doc_id stays null; an empty table gives an empty result."""
    ship_package(docs.sparkSession)
    counts = STATISTICS[:5]

    @F.pandas_udf(", ".join([f"{name} bigint" for name in counts] + ["score double"]))
    def judged(texts: pd.Series) -> pd.DataFrame:
        found = np.array([statistics(t) for t in texts], "int64").reshape(-1, len(STATISTICS))
        return pd.DataFrame(found[:, :5], columns=list(counts)).assign(score=forest.score(features(found)))

    found = docs.select("doc_id", judged("text").alias("found")).select("doc_id", "found.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return found.select("doc_id", *counts, failed.alias("base_failed"), (~failed & (F.col("score") >= KEEP_FROM)).alias("kept"), "score")
