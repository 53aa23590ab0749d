"""Sums, hit rates and mergeable (two-stage) aggregates.

Spark's built-in aggregates already split into a partial step before the shuffle and a
merge step after it. :class:`MergeableAggregate` gives caller-defined aggregates written in
Python the same shape: every task folds its rows into one buffer per key, only buffers are
shuffled, and they are merged pair by pair. No key's rows ever meet in one Python worker,
so a key holding a third of the input costs no more memory than a small one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tessera.operators.folding import KEYS_HELD, fold_records
from tessera.runtime import ship_package


def sum_values(df: DataFrame, col: str, total: str = "total", counted: str = "counted") -> DataFrame:
    """Exact 64-bit sum of the non-null values (null when none) and their number."""
    return df.agg(
        F.sum(F.col(col).cast("bigint")).alias(total),
        F.count(col).alias(counted),
    )


def sum_by_key(df: DataFrame, key: str, value: str, rows: str = "rows",
               total: str = "total") -> DataFrame:
    """Per key: rows in the group and the exact 64-bit sum of the non-null values.

    Null keys form one group. Planned as partial sums per task, an exchange of one row
    per key per task, then the final sums.
    """
    return df.groupBy(key).agg(
        F.count("*").alias(rows),
        F.sum(F.col(value).cast("bigint")).alias(total),
    )


def hit_rate(df: DataFrame, predicate: Column, scale: float = 1.0) -> DataFrame:
    """``rows``, ``hits`` and ``estimate = scale * hits / rows`` (null when there are no rows)."""
    counts = df.agg(F.count("*").alias("rows"), F.count_if(F.coalesce(predicate, F.lit(False))).alias("hits"))
    return counts.select(
        "rows", "hits",
        F.try_divide(F.lit(float(scale)) * F.col("hits").cast("double"), F.col("rows")).alias("estimate"),
    )


def register_average_finish(spark: SparkSession, name: str = "finish_average") -> str:
    """Register the finishing step of the mergeable average as a SQL function.

    SQL then spells the whole aggregate as ``finish_average(sum(x), count(x))``:
    ``sum`` and ``count`` are the update and merge steps of the (sum, count) buffer,
    which Spark runs as partial aggregates before the shuffle and merges after it, and
    the registered function evaluates the merged buffer. Nulls are skipped by both.
    """
    if not name.isidentifier():
        raise ValueError(f"not a plain identifier: {name!r}")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(buffer_sum BIGINT, buffer_count BIGINT) "
        "RETURNS DOUBLE "
        "RETURN coalesce(try_divide(CAST(buffer_sum AS DOUBLE), buffer_count), CAST('NaN' AS DOUBLE))"
    )
    return name


class MergeableAggregate:
    """A caller-defined aggregate that works on exact Python values.

    A buffer is a dictionary with the fields of ``buffer_schema``; it starts as ``zero``.

    * ``update(buffer, record) -> buffer`` adds one input record, a dictionary by column name.
    * ``merge(buffer, buffer) -> buffer`` combines two buffers; it must be associative and
      commutative, since buffers arrive in any order.
    * ``finish(buffer) -> outputs`` gives the fields of ``output_schema``.

    Both schemas are DDL strings without the key columns, whose names they must not repeat.
    """

    def __init__(self, buffer_schema: str, output_schema: str, zero: dict, update: Callable[[dict, dict], dict],
                 merge: Callable[[dict, dict], dict], finish: Callable[[dict], dict]):
        self.buffer_schema = buffer_schema
        self.output_schema = output_schema
        self.zero = zero
        self.update = update
        self.merge = merge
        self.finish = finish

    def aggregate(self, df: DataFrame, keys: list[str] | None, inputs: list[str]) -> DataFrame:
        """One row per key, null keys included, or one row for the whole table if there are no ``keys``."""
        ship_package(df.sparkSession)
        keys = list(keys or [])
        zero, update, merge, finish = self.zero, self.update, self.merge, self.finish
        rows = df.select(*keys, *[name for name in inputs if name not in keys])
        key_fields = df.select(*keys).schema.fields
        buffer_type = StructType([*key_fields, *StructType.fromDDL(self.buffer_schema).fields])
        output_type = StructType([*key_fields, *StructType.fromDDL(self.output_schema).fields])
        buffer_arrow, output_arrow = to_arrow_schema(buffer_type), to_arrow_schema(output_type)

        def as_batch(held: dict[tuple, dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(keys, key)) | buffer for key, buffer in held.items()], buffer_arrow)

        def updated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: dict[tuple, dict] = {}
            for batch in batches:
                for record in batch.to_pylist():
                    key = tuple(record[k] for k in keys)
                    held[key] = update(held.get(key, zero), record)
                if len(held) > KEYS_HELD:
                    yield as_batch(held)
                    held = {}
            if held:
                yield as_batch(held)

        def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_pylist([{k: buffer[k] for k in keys} | finish(buffer) for buffer in batch.to_pylist()], output_arrow)

        buffers = rows.mapInArrow(updated, buffer_type)
        if not keys:  # an empty table has a result too
            buffers = buffers.unionByName(df.sparkSession.createDataFrame([zero], buffer_type))
        merged = fold_records(buffers, lambda one, other: one | merge(one, other), keys)
        return merged.mapInArrow(finished, output_type)


def mergeable_average(value: str, output: str = "average", reject_nulls: bool = False,
                      rows_output: str | None = None) -> MergeableAggregate:
    """Average of whole numbers as a :class:`MergeableAggregate`: an exact 64-bit sum, divided at
    the end, and NaN for a group without values.

    With ``reject_nulls`` a null value fails the job, the typed form that reads whole records;
    otherwise nulls are skipped. With ``rows_output`` the number of rows of each group is
    returned as well.
    """
    def update(buffer: dict, record: dict) -> dict:
        found = record[value]
        if found is None and reject_nulls:
            raise ValueError(f"record without a {value}: the typed average takes only records with a {value}")
        return {"buffer_sum": buffer["buffer_sum"] + (found or 0), "buffer_count": buffer["buffer_count"] + (found is not None),
                "buffer_rows": buffer["buffer_rows"] + 1}

    zero = {"buffer_sum": 0, "buffer_count": 0, "buffer_rows": 0}

    def finish(buffer: dict) -> dict:
        average = buffer["buffer_sum"] / buffer["buffer_count"] if buffer["buffer_count"] else float("nan")
        return ({rows_output: buffer["buffer_rows"]} if rows_output else {}) | {output: average}

    return MergeableAggregate("buffer_sum bigint, buffer_count bigint, buffer_rows bigint",
                              f"{f'{rows_output} bigint, ' if rows_output else ''}{output} double", zero, update,
                              lambda one, other: {name: one[name] + other[name] for name in zero}, finish)


def reduce_values(df: DataFrame, value: str, fn: Callable, value_type: str,
                  keys: list[str] | None = None, output: str = "reduced") -> DataFrame:
    """Fold the values with a caller's associative, commutative two-argument function,
    overall or per key. Nulls are skipped; a group without values gives null."""
    def either(one: dict, other: dict) -> dict:
        if one[output] is None or other[output] is None:
            return one if other[output] is None else other
        return one | {output: fn(one[output], other[output])}

    values = df.select(*(keys or []), F.col(value).cast(value_type).alias(output))
    return fold_records(values, either, keys)
