"""Jobs over the key/value table ``kv_pairs`` (foo int, bar string): catalog round trip,
counts, sorted and labelled listings, previews, exports and schema-merged partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import bracketed_pair, key_value_label
from tessera.operators.aggregates import sum_values as sum_of
from tessera.operators.words import sort_splitting_ties
from tessera.runtime import fresh_path
from tessera.sinks.catalog import create_database, drop_table, save_table
from tessera.sinks.files import write_json, write_lines, write_static_partition
from tessera.sources.catalog import read_qualified_table
from tessera.sources.files import read_json, read_parquet, read_table, read_text

KV_SQL = "SELECT foo, bar FROM kv_pairs"


def kv_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kv_pairs", ["foo", "bar"])


def sum_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 64-bit sum of ``foo`` and the number of non-null values: ``total, counted``."""
    return sum_of(kv_pairs(spark, data_dir).select("foo"), "foo")


SUM_VALUES_SQL = "SELECT CAST(sum(foo) AS BIGINT) AS total, count(foo)::BIGINT AS counted FROM kv_pairs"


def kv_table_scan(spark: SparkSession, data_dir: str, database: str = "kv_store",
                  table: str = "kv_pairs", path: str | None = None) -> DataFrame:
    """Save the table as ``database.table`` in the catalog (creating the database,
    replacing an older table) and read it back by its qualified name."""
    path = path or fresh_path(spark, "kv-table")
    create_database(spark, database, location=fresh_path(spark, f"{database}-db"))
    drop_table(spark, f"{database}.{table}")
    save_table(kv_pairs(spark, data_dir), f"{database}.{table}", path)
    return read_qualified_table(spark, database, table)


KV_TABLE_SCAN_SQL = KV_SQL


def kv_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows: ``rows``."""
    return kv_pairs(spark, data_dir).agg(F.count("*").alias("rows"))


KV_ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS rows FROM kv_pairs"


def kv_small_keys_labeled(spark: SparkSession, data_dir: str, bound: int = 100) -> DataFrame:
    """Rows with ``foo < bound`` in ascending foo, labelled 'Key: k, Value: v'."""
    kept = kv_pairs(spark, data_dir).where(F.col("foo") < bound)
    labelled = kept.select("foo", key_value_label("foo", "bar").alias("label"))
    return sort_splitting_ties(labelled, F.col("foo").asc())


KV_SMALL_KEYS_LABELED_SQL = """
SELECT foo, 'Key: ' || CAST(foo AS VARCHAR) || ', Value: ' || coalesce(bar, 'null') AS label
FROM kv_pairs WHERE foo < 100 ORDER BY foo
"""


def kv_top_labels(spark: SparkSession, data_dir: str, bound: int = 100, k: int = 20) -> DataFrame:
    """The first ``k`` labelled rows below ``bound`` in ascending key order (a top-k:
    each task keeps only its own k smallest rows before the final merge)."""
    kept = kv_pairs(spark, data_dir).where(F.col("foo") < bound)
    return kept.orderBy("foo").limit(k).select("foo", key_value_label("foo", "bar").alias("label"))


def order_kv_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole table in ascending ``foo``, nulls first (a range-partitioned global sort
    that can split a hot key over several tasks)."""
    return sort_splitting_ties(kv_pairs(spark, data_dir), F.col("foo").asc_nulls_first())


ORDER_KV_BY_KEY_SQL = KV_SQL


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Any ``n`` rows, for a quick look (stops reading once it has them)."""
    return kv_pairs(spark, data_dir).limit(n)


def export_kv_text(spark: SparkSession, data_dir: str, out_path: str | None = None,
                   overwrite: bool = False) -> DataFrame:
    """Write each row as a '[foo,bar]' text line and return the written lines."""
    out_path = out_path or fresh_path(spark, "kv-text")
    write_lines(kv_pairs(spark, data_dir), bracketed_pair("foo", "bar"), out_path, overwrite=overwrite)
    return read_text(spark, out_path).select(F.col("value").alias("line"))


EXPORT_KV_TEXT_SQL = """
SELECT '[' || coalesce(CAST(foo AS VARCHAR), 'null') || ',' || coalesce(bar, 'null') || ']' AS line
FROM kv_pairs
"""


def export_kv_json(spark: SparkSession, data_dir: str, out_path: str | None = None,
                   overwrite: bool = False) -> DataFrame:
    """Write the rows as JSON Lines and read them back under ``foo int, bar string``."""
    out_path = out_path or fresh_path(spark, "kv-json")
    write_json(kv_pairs(spark, data_dir), out_path, overwrite=overwrite)
    return read_json(spark, out_path, schema="foo int, bar string")


EXPORT_KV_JSON_SQL = KV_SQL


def merge_partition_schemas(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write even keys under ``root/key=1`` as (value, square) and odd keys under
    ``root/key=2`` as (value, cube), each folder on its own, then read the root with
    merged schemas: ``value, square, cube, key``."""
    root = root or fresh_path(spark, "merged-partitions")
    keys = kv_pairs(spark, data_dir).where(F.col("foo").isNotNull()).select(F.col("foo").cast("bigint").alias("value"))
    squares = keys.where(F.col("value") % 2 == 0).select("value", (F.col("value") * F.col("value")).alias("square"))
    cubes = keys.where(F.col("value") % 2 != 0).select(
        "value", (F.col("value") * F.col("value") * F.col("value")).alias("cube"))
    write_static_partition(squares, root, "key", 1)
    write_static_partition(cubes, root, "key", 2)
    return read_parquet(spark, root, merge_schema=True).select("value", "square", "cube", "key")


MERGE_PARTITION_SCHEMAS_SQL = """
SELECT CAST(foo AS BIGINT) AS value,
       CASE WHEN foo % 2 = 0 THEN CAST(foo AS BIGINT) * foo END AS square,
       CASE WHEN foo % 2 <> 0 THEN CAST(foo AS BIGINT) * foo * foo END AS cube,
       CASE WHEN foo % 2 = 0 THEN 1 ELSE 2 END AS key
FROM kv_pairs WHERE foo IS NOT NULL
"""
