"""Schema of JSON strings, worked out from the strings alone.

Every value has a kind: ``bigint``, ``double``, ``boolean``, ``string``, ``["array", kind]``,
``["struct", {name: kind}]``, or None for null. Kinds merge in any order to the narrowest one that
fits both, so each task merges what it sees before anything is shuffled.
"""

from __future__ import annotations

import json
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, DoubleType, LongType, StringType, StructType

from tessera.functions.json import parse_object
from tessera.operators.folding import fold_records
from tessera.operators.udf import flat_map_rows

PLAIN_TYPES = {"bigint": LongType(), "double": DoubleType(), "boolean": BooleanType(), "string": StringType()}


def _number(text: str) -> int | float:
    """A whole number within 64 bits, or else a float."""
    if len(text) <= 20 and -2 ** 63 <= int(text) < 2 ** 63:
        return int(text)
    return float(text)


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def kind_of(value: Any) -> Any:
    if value is None:
        return None
    if isinstance(value, list):
        return ["array", reduce(merged, map(kind_of, value), None)]
    if isinstance(value, dict):
        return ["struct", {name: kind_of(inner) for name, inner in value.items()}]
    return {bool: "boolean", int: "bigint", float: "double", str: "string"}[type(value)]


def merged(one: Any, other: Any) -> Any:
    """The narrowest kind that fits the values of both."""
    if one is None or other is None or one == other:
        return other if one is None else one
    if isinstance(one, list) and isinstance(other, list) and one[0] == other[0]:
        if one[0] == "array":
            return ["array", merged(one[1], other[1])]
        return ["struct", {name: merged(one[1].get(name), other[1].get(name)) for name in {**one[1], **other[1]}}]
    return "double" if {"bigint", "double"} == {str(one), str(other)} else "string"


def data_type(kind: Any) -> DataType:
    """Spark's type of a kind; struct fields are in ascending order, null becomes string."""
    if isinstance(kind, list) and kind[0] == "array":
        return ArrayType(data_type(kind[1]))
    if isinstance(kind, list):
        fields = StructType()
        for name in sorted(kind[1]):
            fields.add(name, data_type(kind[1][name]))
        return fields
    return PLAIN_TYPES[kind or "string"]


def _fields(text: str | None) -> list[tuple[str, str]]:
    """Names and kinds of the fields of a JSON object; none for any other text."""
    try:
        record = json.loads(text or "", parse_int=_number, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return []
    return [(name, json.dumps(kind_of(value))) for name, value in record.items()] if isinstance(record, dict) else []


def _merged_records(one: dict, other: dict) -> dict:
    return {"field": one["field"], "kind": json.dumps(merged(json.loads(one["kind"]), json.loads(other["kind"])))}


def json_object_schema(strings: DataFrame, col: str) -> StructType:
    """Schema of all JSON objects in a column of strings; other values are ignored. Only one row
    for each top-level field reaches the driver."""
    kinds = flat_map_rows(strings, _fields, "field string, kind string", [col])
    found = {row["field"]: json.loads(row["kind"]) for row in fold_records(kinds, _merged_records, ["field"]).collect()}
    return data_type(["struct", found])


def read_objects(strings: DataFrame, col: str, schema: StructType) -> DataFrame:
    """The JSON objects of a column as a table with the fields of ``schema``, one row for each; strings
    that are not one JSON object give no row."""
    rows = strings.select(parse_object(col, schema).alias("object")).where("object IS NOT NULL")
    return rows.select(F.inline(F.array("object")))


def filled_fields(strings: DataFrame, col: str) -> DataFrame:
    """``field``, ``type`` and ``lines`` (those where it is not null) of every top-level field of the JSON
    objects in a column. Without objects the result is empty."""
    schema = json_object_schema(strings, col)
    if not schema.fields:
        return strings.sparkSession.createDataFrame([], "field string, type string, lines bigint")
    # Numbered names keep fields apart that differ in case only.
    names = [f"field_{i}" for i in range(len(schema))]
    counts = read_objects(strings, col, schema).toDF(*names).agg(*[F.count(name).alias(name) for name in names])
    rows = [F.struct(F.lit(field.name).alias("field"), F.lit(field.dataType.simpleString()).alias("type"), F.col(name).alias("lines"))
            for name, field in zip(names, schema)]
    return counts.select(F.inline(F.array(*rows)))
