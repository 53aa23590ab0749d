"""Folding records into one with a caller's function, per key or over a whole table."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.runtime import ship_package

KEYS_HELD = 10_000
ROWS_AT_ONCE = 1_000


def fold_records(df: DataFrame, fn: Callable[[dict, dict], dict], keys: list[str] | None = None) -> DataFrame:
    """Fold the records of each key, or all records, into one.

    ``fn`` makes one record of two and must be associative and commutative; records are
    dictionaries by column name with exact values (whole numbers stay whole, missing ones are
    None). Each task folds its rows first and passes its records on when it holds many keys,
    so a key with most of the rows is no burden and memory stays bounded."""
    ship_package(df.sparkSession)
    keys = keys or []

    def key_of(record: dict) -> tuple:
        return tuple(record[k] for k in keys)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, dict] = {}
        for batch in batches:
            for record in batch.to_pylist():
                key = key_of(record)
                held[key] = fn(held[key], record) if key in held else record
            if held and len(held) > KEYS_HELD:
                yield pa.RecordBatch.from_pylist(list(held.values()), batch.schema)
                held = {}
        if held:
            yield pa.RecordBatch.from_pylist(list(held.values()), batch.schema)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        records = (record for batch in itertools.chain([first], batches) for record in batch.to_pylist())
        folded = (functools.reduce(fn, group) for _, group in itertools.groupby(records, key_of))
        while rows := list(itertools.islice(folded, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_pylist(rows, first.schema)

    parts = df.mapInArrow(partial, df.schema)
    parts = parts.repartition(*keys).sortWithinPartitions(*keys) if keys else parts.repartition(1)
    return parts.mapInArrow(merge, df.schema)
