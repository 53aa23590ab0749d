"""The following row of the same key, for keys of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(rows: DataFrame, keys: list[str], order: list[str], block: Column, name: str = "next") -> DataFrame:
    """Add column ``name``, a struct of the ``order`` columns of the next row with the same ``keys``; null for the last one.

    ``block`` cuts the first of ``order`` into stretches, such as hours of a time, and must never fall as it grows. Only rows of
    one key and one block meet in a task, and each block also gets the first row after it. Null keys are a key
    like any other, and rows that are equal in ``order`` follow each other in no promised order."""
    numbered = rows.withColumn("_block", block)
    # A minimum of structs needs a sort, one of numbers or times does not.
    first = F.min(F.struct(*order)) if len(order) > 1 else F.struct(F.min(order[0]).alias(order[0]))
    firsts = numbered.groupBy(*keys, "_block").agg(first.alias("_first"))
    after = F.lead("_first").over(Window.partitionBy(*keys).orderBy("_block"))
    handed_back = firsts.withColumn("_after", after).where("_after IS NOT NULL").select(*keys, "_block", "_after.*")
    both = numbered.withColumn("_own", F.lit(True)).unionByName(handed_back, allowMissingColumns=True)
    following = F.lead(F.struct(*order)).over(Window.partitionBy(*keys, "_block").orderBy(*order))
    return both.withColumn(name, following).where("_own").drop("_own", "_block")
