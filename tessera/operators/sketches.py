"""Approximate, bounded-memory summaries: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_TRACKED = 1_000_000


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.01, by: list[str] | None = None,
                    out: str = "distinct_estimate") -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values (``approx_count_distinct``).

    Each task keeps a register array of fixed size (set by ``rsd``) and only the
    registers are shuffled and merged. The hash is fixed, so the estimate does not
    depend on row order and repeats on a rerun. ``rsd`` 0.01 keeps the relative error
    well inside 5%.
    """
    aggregate = F.approx_count_distinct(col, rsd).cast("double").alias(out)
    return df.groupBy(*by).agg(aggregate) if by else df.agg(aggregate)


def approx_quantiles(df: DataFrame, col: str, quantiles: list[float], accuracy: int = 10000,
                     value_name: str = "value") -> DataFrame:
    """Greenwald-Khanna quantile summary (``percentile_approx``): one row per quantile,
    ``q`` and a value occurring in the input whose rank lies within ``n / accuracy`` of
    ``ceil(q * n)``."""
    summary = df.agg(F.percentile_approx(col, quantiles, accuracy).alias("__values"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"),
                         F.col("__values").alias(value_name))
    return summary.select(F.inline(pairs))


def heavy_hitters(items: DataFrame, col: str, support: float, error: float) -> DataFrame:
    """Values that may make up more than ``support`` of all rows, with estimated counts.

    Built on ``approx_top_k``, whose sketch has a fixed size, is filled in each task and merged
    after the shuffle. A sketch that tracks ``t`` values overestimates a count by at most
    ``3.5 / t`` of all rows and never underestimates it; ``t`` is chosen so that this is half of
    ``error``. So every value above ``support`` is found, none at or below ``support - error`` is, and
    estimates lie within ``error`` above the true counts. Nulls count as rows but are not reported.

    Output: ``item`` (same type as ``col``) and ``count_estimate`` bigint.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    tracked = math.ceil(7 / error)
    most = math.ceil(1 / (support - error))  # no more values than this can pass the limit
    if tracked > MOST_TRACKED:
        raise ValueError(f"error must be at least {7 / MOST_TRACKED}")
    found = items.agg(F.call_function("approx_top_k", F.col(col), F.lit(min(most, tracked)), F.lit(tracked)).alias("top"),
                      F.count("*").alias("total"))
    return (found.select("total", F.inline("top").alias("item", "count_estimate"))
            .where(F.col("item").isNotNull() & (F.col("count_estimate") > F.lit(support) * F.col("total")))
            .select("item", "count_estimate"))
