"""Schema operations: conforming a table to a record schema, parsing JSON strings,
renaming columns, and generated key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform(df: DataFrame, schema: StructType | str) -> DataFrame:
    """View a table as a record schema, matching fields by name.

    Every field of ``schema`` must exist in ``df`` (``DataFrame.to`` would otherwise
    fill a missing nullable column with nulls silently); fields are made nullable so a
    missing value stays visible as null. Columns are cast and reordered to the schema.
    """
    target = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    present = set(df.columns)
    missing = [f.name for f in target.fields if f.name not in present]
    if missing:
        raise ValueError(f"columns missing for the record schema: {missing}")
    nullable = StructType([f.__class__(f.name, f.dataType, True, f.metadata) for f in target.fields])
    return df.to(nullable)


def rename_columns(df: DataFrame, names: list[str] | dict[str, str]) -> DataFrame:
    """Rename by position (a list, as ``toDF``) or by name (a mapping old -> new)."""
    if isinstance(names, dict):
        return df.withColumnsRenamed(names)
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def infer_json_schema(df: DataFrame, col: str, sampling_ratio: float = 1.0) -> StructType:
    """Infer the schema of a column of JSON strings with the JSON reader (one pass over
    the column, or over a sample with ``sampling_ratio``)."""
    strings = df.select(col).where(F.col(col).isNotNull()).rdd.map(lambda row: row[0])
    inferred = df.sparkSession.read.option("samplingRatio", sampling_ratio).json(strings).schema
    corrupt = df.sparkSession.conf.get("spark.sql.columnNameOfCorruptRecord", "_corrupt_record")
    return StructType([f for f in inferred.fields if f.name != corrupt])


def parse_json_strings(df: DataFrame, col: str, schema: StructType | str | None = None,
                       keep: list[str] | None = None, sampling_ratio: float = 1.0) -> DataFrame:
    """Turn a column of JSON strings into typed columns (nested objects become structs),
    keeping every row: a string that does not parse gives nulls. Without a schema it is
    inferred once from the data, then every row is parsed with ``from_json``."""
    if schema is None:
        schema = infer_json_schema(df, col, sampling_ratio)
    parsed = df.select(*(keep or []), F.from_json(F.col(col), schema).alias("__parsed"))
    return parsed.select(*(keep or []), "__parsed.*")


def generate_range(spark: SparkSession, start: int, end: int, slices: int | None = None) -> DataFrame:
    """Integers ``start`` to ``end - 1`` as column ``id``, generated on the executors in
    ``slices`` partitions (nothing is built on the driver)."""
    return spark.range(start, end, 1, slices)


def keyed_records(spark: SparkSession, start: int, end: int, slices: int | None = None) -> DataFrame:
    """Generated (key int, value 'val_<key>') records for keys ``start`` to ``end - 1``."""
    ids = generate_range(spark, start, end, slices)
    return ids.select(F.col("id").cast("int").alias("key"),
                      F.concat(F.lit("val_"), F.col("id").cast("string")).alias("value"))
