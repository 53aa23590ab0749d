"""Token-level operators over a DataFrame of text lines.

Tokenising is the :func:`tessera.functions.tokens` expression and counting is a plain
``groupBy().count()``: Spark plans a partial hash aggregate before the shuffle, so even
the most common word ("the") is combined on the map side and the shuffle carries at
most one row per distinct word per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import tokens


def split_to_array(lines: DataFrame, text_col: str = "value", keep: list[str] | None = None,
                   out_col: str = "tokens") -> DataFrame:
    """Each line as an array of its space-separated tokens (null line, null array)."""
    return lines.select(*(keep or []), tokens(text_col).alias(out_col))


def explode_tokens(lines: DataFrame, text_col: str = "value", keep: list[str] | None = None,
                   token_col: str = "word", pos_col: str | None = None) -> DataFrame:
    """One row per token, keeping the ``keep`` columns of its line; with ``pos_col`` the
    0-based position of the token in its line is added. Null lines give no rows."""
    keep = keep or []
    if pos_col:
        return lines.select(*keep, F.posexplode(tokens(text_col)).alias(pos_col, token_col))
    return lines.select(*keep, F.explode(tokens(text_col)).alias(token_col))


def word_count(lines: DataFrame, text_col: str = "value", by: list[str] | None = None) -> DataFrame:
    """Occurrences of every distinct token, optionally per group (``by`` columns).

    Output: ``*by, word, count`` with ``count`` a bigint.
    """
    by = by or []
    words = explode_tokens(lines, text_col, keep=by)
    return words.groupBy(*by, "word").count()


def sort_splitting_ties(df: DataFrame, *keys) -> DataFrame:
    """Global sort on ``keys`` whose equal keys may come in any order.

    A seeded random tie-breaker is added as the last sort key, so the range partitioner
    can cut a run of equal keys (a key holding a third of the rows) across several
    tasks instead of sorting it in one. The tie-breaker is dropped after the sort, which
    keeps the order.
    """
    ordered = df.withColumn("__tie", F.rand(17)).orderBy(*keys, F.col("__tie"))
    return ordered.drop("__tie")


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words: ``rank, word, count``, ties by word in code-point order.

    ``orderBy().limit()`` plans as a top-k (``TakeOrderedAndProject``): each task keeps
    only its own k best rows, so the final step ranks at most ``k`` rows.
    """
    best = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    ranking = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return best.select(F.row_number().over(ranking).alias("rank"), "word", "count")


def token_totals(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """One row: total number of tokens and exact number of distinct tokens."""
    counts = word_count(lines, text_col)
    return counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("tokens"),
        F.count("*").alias("distinct_words"),
    )
