"""Batch readers for files and folders.

Every reader returns a lazy DataFrame; filters and projections applied later reach
the scan (Parquet pushdown, column pruning, partition pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read the Parquet table ``<data_dir>/<name>.parquet``, optionally keeping some columns."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def read_text(spark: SparkSession, path: str, line_sep: str | None = "\n",
              min_partitions: int | None = None) -> DataFrame:
    """One row per line of the text files under ``path``: a single ``value`` string column.

    ``line_sep`` defaults to ``\\n`` so that a carriage return inside a line stays part of it.
    ``min_partitions`` asks for at least that many partitions (the file splits are
    sized from ``spark.sql.files.maxPartitionBytes`` otherwise).
    """
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    df = reader.text(path)
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        df = df.repartition(min_partitions)
    return df


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read JSON Lines; with a schema no inference pass is made. Absent fields are null."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_csv(spark: SparkSession, path: str, sep: str = ";", header: bool = True,
             schema: StructType | str | None = None, infer_schema: bool = False) -> DataFrame:
    """Read delimited files. Give a schema to skip inference; a header line of each file
    (and any line equal to it) is dropped when ``header`` is set. A doubled quote inside a quoted
    field stands for one quote."""
    reader = spark.read.option("sep", sep).option("header", header).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer_schema)
    return reader.csv(path)


def read_parquet(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """Read Parquet; ``col=value`` folders become typed partition columns.

    With ``merge_schema`` the footers of all files are merged, so files written with
    different columns read as one table with nulls where a column is missing.
    """
    return spark.read.option("mergeSchema", merge_schema).parquet(path)


def query_file(spark: SparkSession, path: str, fmt: str = "parquet",
               select: str = "*") -> DataFrame:
    """Query a file or folder by its path in SQL, without registering a view."""
    if "`" in path:
        raise ValueError("path must not contain a backtick")
    return spark.sql(f"SELECT {select} FROM {fmt}.`{path}`")
