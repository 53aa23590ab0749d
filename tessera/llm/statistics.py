"""Statistics of whole documents, from which quality models judge them."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import bounded_sample
from tessera.runtime import ship_package

WINDOW = 5
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capital_words", "n_distinct_words")
FEATURES = ("words", "word_length", "symbols", "repeated_lines", "repeated_words", "line_words", "capital_words", "distinct_words")


def statistics(text: str | None) -> tuple[int, ...]:
    """Counts named in ``STATISTICS``; all are zero for a null or blank text.

    Words are runs of anything but ASCII white space. ``n_dup_lines`` counts lines with a word
    that equal an earlier line, and ``n_repeat_words`` the words inside five-word windows that
    occur more than once, the first occurrence included."""
    words = text.encode().split() if text else []
    if not words:
        return (0,) * len(STATISTICS)
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen = Counter(windows)
        covered = 0  # words up to here are counted or passed
        for start, window in enumerate(windows):
            if seen[window] > 1:
                repeated += start + WINDOW - max(start, covered)
                covered = start + WINDOW
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated, len(lines), sum(map(bytes.isupper, words)), len(set(words)))


def features(counts: np.ndarray) -> np.ndarray:
    """Shares and averages named in ``FEATURES`` from rows of ``statistics``."""
    words, chars, symbols, dup_lines, repeats, lines, capitals, distinct = np.asarray(counts, float).reshape(-1, len(STATISTICS)).T
    of_words, of_lines = np.maximum(words, 1), np.maximum(lines, 1)
    return np.column_stack([np.log1p(words), chars / of_words, symbols / of_words, dup_lines / of_lines, repeats / of_words,
                            np.log1p(words / of_lines), capitals / of_words, distinct / of_words])


def labelled_statistics(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Statistics and labels of at most ``rows`` labelled documents, always the same ones.

    The bound holds for what reaches the driver and for the ids sent to all executors;
    texts stay where they are."""
    ship_package(docs.sparkSession)
    chosen = bounded_sample(labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("labelled"), F.col(label).alias("label")), "labelled", rows)

    @F.pandas_udf("array<bigint>")
    def counted(texts):
        return texts.map(lambda t: list(statistics(t)), na_action=None)

    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("label", counted("text").alias("counts"))).limit(rows).collect()
    return np.array([r["counts"] for r in found], float).reshape(-1, len(STATISTICS)), np.array([r["label"] for r in found], float)
