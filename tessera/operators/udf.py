"""Caller-supplied functions applied to whole tables.

Prefer a built-in column expression when one exists: it stays in the JVM and inside
whole-stage code generation. These helpers are for logic that has no such expression.
They run in Python workers on Arrow batches and project only the columns the function
reads before leaving the JVM.

Functions get exact values: whole numbers stay whole, a missing value is None, and a
timestamp is a ``datetime`` in UTC, whatever the session's time zone. With ``vectorized`` they
get a pandas Series instead, in which pandas' own rules for missing values hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tessera.runtime import ship_package

ROWS_AT_ONCE = 10_000


def _values(column: pa.Array) -> list:
    """Python values of an Arrow column, timestamps in UTC."""
    if pa.types.is_timestamp(column.type) and column.type.tz:
        column = column.cast(pa.timestamp("us", "UTC"))
    return column.to_pylist()


def map_values(df: DataFrame, fn: Callable, return_type: str, input_col: str, output_col: str,
               keep: list[str] | None = None, vectorized: bool = False, skip_nulls: bool = True) -> DataFrame:
    """Apply a one-to-one function to a column, with a declared output type.

    ``fn`` takes one value (or, with ``vectorized``, a whole pandas Series). With
    ``skip_nulls`` a null input gives a null output without calling ``fn``.
    """
    ship_package(df.sparkSession)
    arrow_type = to_arrow_schema(StructType.fromDDL(f"result {return_type}")).field(0).type

    def apply(column: pa.Array) -> pa.Array:
        return pa.array([None if v is None and skip_nulls else fn(v) for v in _values(column)], arrow_type)

    udf = F.pandas_udf(fn, return_type) if vectorized else F.arrow_udf(apply, return_type)
    return df.select(*(keep or []), udf(F.col(input_col)).alias(output_col))


def filter_values(df: DataFrame, predicate: Callable, input_col: str, vectorized: bool = False) -> DataFrame:
    """Keep the rows for which a caller's boolean function holds; null inputs are dropped."""
    ship_package(df.sparkSession)

    def decide(column: pa.Array) -> pa.Array:
        return pa.array([v is not None and bool(predicate(v)) for v in _values(column)], pa.bool_())

    def decide_all(values):
        return predicate(values).fillna(False).astype(bool)

    test = F.pandas_udf(decide_all, "boolean") if vectorized else F.arrow_udf(decide, "boolean")
    return df.where(F.col(input_col).isNotNull() & test(F.col(input_col)))


def flat_map_rows(df: DataFrame, fn: Callable[..., Iterable[tuple]], output_schema: str,
                  input_cols: list[str]) -> DataFrame:
    """Apply a one-to-many function to each row: ``fn(*values)`` yields output tuples
    matching ``output_schema``, which leave in batches of bounded size."""
    ship_package(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for values in zip(*map(_values, batch.columns)):
                out.extend(fn(*values))
                if len(out) >= ROWS_AT_ONCE:
                    yield batch_of(out)
                    out = []
            if out:
                yield batch_of(out)

    return df.select(*input_cols).mapInArrow(expand, output_schema)


def java_space_split(line: str | None) -> list[str]:
    """Python form of the space tokeniser (same rules as :func:`tessera.functions.tokens`):
    an empty line gives [''], trailing spaces are dropped, then the line is split at
    every single space."""
    if line is None:
        return []
    if line == "":
        return [""]
    stripped = line.rstrip(" ")
    return stripped.split(" ") if stripped else []


def utf16_units(text: str) -> int:
    """Length of a string in UTF-16 code units."""
    return len(text.encode("utf-16-le")) // 2
