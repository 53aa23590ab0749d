"""Jobs over people records: JSON Lines (``person_json``), 'name, age' text lines
(``person_lines``) and ';'-separated CSV lines (``person_csv``).

JSON validity: a line is one JSON object whose ``name`` is a JSON string. ``age`` counts
only as a JSON number without a fractional part (30 and 30.0 give 30).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import name_label
from tessera.operators.json_fields import filled_fields
from tessera.operators.people import (
    clean_people_json,
    parse_delimited_fields,
    parse_name_age_lines,
    parse_people_csv_lines,
    parse_people_json,
    with_empty_names,
)
from tessera.runtime import fresh_path, unique_name
from tessera.sinks.catalog import drop_table, save_bucketed_table
from tessera.sinks.files import write_parquet
from tessera.sources.files import read_csv, read_parquet, read_table, read_text

# DuckDB SQL for the validity rule and the integral-age rule, used by the SQL statements of results below.
VALID_PERSON_SQL = ("json_valid(value) AND json_type(value) = 'OBJECT' "
                    "AND json_type(value, '$.name') = 'VARCHAR'")
AGE_SQL = ("CASE WHEN json_type(value, '$.age') IN ('BIGINT', 'UBIGINT') "
           "THEN TRY_CAST(json_extract_string(value, '$.age') AS BIGINT) "
           "WHEN json_type(value, '$.age') = 'DOUBLE' "
           "AND CAST(json_extract(value, '$.age') AS DOUBLE) = floor(CAST(json_extract(value, '$.age') AS DOUBLE)) "
           "THEN TRY_CAST(CAST(json_extract(value, '$.age') AS DOUBLE) AS BIGINT) END")
CLEAN_PEOPLE_SQL = f"""
SELECT line_id, json_extract_string(value, '$.name') AS name, {AGE_SQL} AS age,
       json_extract_string(value, '$.address.city') AS city,
       json_extract_string(value, '$.address.state') AS state,
       json_extract_string(value, '$.favorite_color') AS favorite_color
FROM person_json WHERE {VALID_PERSON_SQL}
"""


def people_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "person_json", ["line_id", "value"])


def clean_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid people rows: ``line_id, name, age, city, state, favorite_color``."""
    return clean_people_json(people_json(spark, data_dir), keep=["line_id"])


def people_json_ingest(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Parse people JSON under the declared schema in one pass and write it as Parquet
    split by outcome: ``outcome=clean`` holds typed rows, ``outcome=quarantine`` holds
    the line id, raw text and reason of each invalid line. Returns the clean table."""
    out_path = out_path or fresh_path(spark, "people-ingest")
    parsed = parse_people_json(people_json(spark, data_dir), keep=["line_id"])
    outcome = F.when(F.col("valid"), F.lit("clean")).otherwise(F.lit("quarantine"))
    rows = parsed.select(
        "line_id", "name", "age", "city", "state", "favorite_color",
        F.when(~F.col("valid"), F.col("raw_value")).alias("raw_value"), "error", outcome.alias("outcome"))
    rows.write.mode("errorifexists").partitionBy("outcome").parquet(out_path)
    return spark.read.schema(rows.schema).parquet(out_path).where(F.col("outcome") == "clean").select(
        "line_id", "name", "age", "city", "state", "favorite_color")


PEOPLE_JSON_INGEST_SQL = CLEAN_PEOPLE_SQL


def read_quarantine(spark: SparkSession, ingest_path: str) -> DataFrame:
    """Invalid lines of a :func:`people_json_ingest` run: ``line_id, raw_value, error``."""
    return read_parquet(spark, ingest_path).where(F.col("outcome") == "quarantine").select(
        "line_id", "raw_value", "error")


def people_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid people JSON lines: ``line_id, raw_value, error``. ``error`` is 'not a JSON
    object with a name' for empty, truncated or non-object lines and objects without a
    ``name``, and 'name is not a JSON string' when ``name`` holds another JSON value."""
    parsed = parse_people_json(people_json(spark, data_dir), keep=["line_id"], fields=["name"])
    return parsed.where(~F.col("valid")).select("line_id", "raw_value", "error")


PEOPLE_QUARANTINE_SQL = f"""
SELECT line_id, value AS raw_value,
       CASE WHEN coalesce(try(json_type(value)), '') <> 'OBJECT' THEN 'not a JSON object with a name'
            WHEN try(json_type(value, '$.name')) IS NULL THEN 'not a JSON object with a name'
            ELSE 'name is not a JSON string' END AS error
FROM person_json
WHERE coalesce(try(json_type(value)), '') <> 'OBJECT'
   OR coalesce(try(json_type(value, '$.name')), '') <> 'VARCHAR'
"""


def read_people_json_files(spark: SparkSession, path: str) -> DataFrame:
    """People from JSON Lines files: every line parsed under the declared schema and
    checked like the table jobs, with the file it came from: ``file_path, name, age,
    city, state, favorite_color, raw_value, valid, error``."""
    lines = read_text(spark, path).select(F.col("_metadata.file_path").alias("file_path"), "value")
    return parse_people_json(lines, keep=["file_path"])


def people_json_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """JSON Lines files arriving in ``folder`` as a stream of parsed people rows (same
    columns as :func:`read_people_json_files`); attach any sink from ``tessera.streaming``."""
    lines = spark.readStream.option("lineSep", "\n").text(folder)
    return parse_people_json(lines.select(F.col("_metadata.file_path").alias("file_path"), "value"),
                             keep=["file_path"])


def people_age_plus_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, name, age_plus_one``; a null age stays null."""
    people = clean_people_json(people_json(spark, data_dir), keep=["line_id"], fields=["name", "age"])
    return people.select("line_id", "name", (F.col("age") + 1).alias("age_plus_one"))


PEOPLE_AGE_PLUS_ONE_SQL = f"""
SELECT line_id, name, age + 1 AS age_plus_one FROM ({CLEAN_PEOPLE_SQL})
"""


def people_older_than(spark: SparkSession, data_dir: str, threshold: int = 21) -> DataFrame:
    """People with age strictly above ``threshold``: ``line_id, name, age``."""
    people = clean_people_json(people_json(spark, data_dir), keep=["line_id"], fields=["name", "age"])
    return people.where(F.col("age") > threshold)


PEOPLE_OLDER_THAN_SQL = f"SELECT line_id, name, age FROM ({CLEAN_PEOPLE_SQL}) WHERE age > 21"


def people_count_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records per age, null ages as their own group: ``age, count``."""
    people = clean_people_json(people_json(spark, data_dir), fields=["name", "age"])
    return people.groupBy("age").count()


PEOPLE_COUNT_BY_AGE_SQL = f"SELECT age, count(*)::BIGINT AS count FROM ({CLEAN_PEOPLE_SQL}) GROUP BY age"


def people_shared_view(spark: SparkSession, data_dir: str, view: str = "people") -> DataFrame:
    """Publish clean people (``line_id, name, age``) as the application-wide view
    ``global_temp.<view>`` and read it from a second session.

    Fails if the name is already taken. The view stays until the application ends or
    ``spark.catalog.dropGlobalTempView`` drops it."""
    people = clean_people_json(people_json(spark, data_dir), keep=["line_id"], fields=["name", "age"])
    people.createGlobalTempView(view)
    return spark.newSession().table(f"{spark.conf.get('spark.sql.globalTempDatabase', 'global_temp')}.{view}")


PEOPLE_SHARED_VIEW_SQL = f"SELECT line_id, name, age FROM ({CLEAN_PEOPLE_SQL})"


def teenager_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed 'name, age' lines with their outcome: accepted rows have a typed age,
    rejected rows keep their line id, raw text and reason."""
    return parse_name_age_lines(read_table(spark, data_dir, "person_lines", ["line_id", "value"]),
                                keep=["line_id"])


def teenagers_from_text(spark: SparkSession, data_dir: str, low: int = 13, high: int = 19) -> DataFrame:
    """Parse 'name, age' lines, register the accepted typed rows as a view and select
    ages ``low`` to ``high`` in SQL: ``line_id, label`` ('Name: ' + name).

    Rejected lines stay apart (see :func:`teenager_rows`, ``valid = false``)."""
    accepted = teenager_rows(spark, data_dir).where("valid").select("line_id", "name", "age")
    view = unique_name("people_from_text")
    accepted.createOrReplaceTempView(view)
    teenagers = spark.sql(f"SELECT line_id, name FROM {view} WHERE age BETWEEN {int(low)} AND {int(high)}")
    return teenagers.select("line_id", name_label("name").alias("label"))


TEENAGERS_FROM_TEXT_SQL = """
WITH parts AS (
  SELECT line_id, string_split(value, ',') AS p FROM person_lines),
typed AS (
  SELECT line_id, p[1] AS name,
         regexp_replace(p[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS age_text
  FROM parts WHERE len(p) >= 2)
SELECT line_id, 'Name: ' || name AS label FROM typed
WHERE regexp_matches(age_text, '^[+-]?[0-9]+$')
  AND TRY_CAST(age_text AS INTEGER) BETWEEN 13 AND 19
"""


def rejected_name_age_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """'name, age' lines that fail strict parsing: ``line_id, raw_value, error``."""
    rows = teenager_rows(spark, data_dir)
    return rows.where(~F.col("valid")).select("line_id", "raw_value", "error")


REJECTED_NAME_AGE_LINES_SQL = """
WITH parts AS (
  SELECT line_id, value, string_split(value, ',') AS p FROM person_lines),
checked AS (
  SELECT line_id, value,
         len(p) >= 2 AND len(list_filter(p[2:], lambda x: x <> '')) > 0 AS present,
         regexp_replace(p[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS age_text
  FROM parts)
SELECT line_id, value AS raw_value,
       CASE WHEN NOT present THEN 'no age field'
            WHEN NOT regexp_matches(age_text, '^[+-]?[0-9]+$') THEN 'age is not an integer'
            ELSE 'age is outside the 32-bit range' END AS error
FROM checked
WHERE NOT present OR NOT regexp_matches(age_text, '^[+-]?[0-9]+$') OR TRY_CAST(age_text AS INTEGER) IS NULL
"""


def people_dynamic_fields(spark: SparkSession, data_dir: str, field_names: str = "name age") -> DataFrame:
    """Delimited lines under field names given at run time (space-separated), every
    field a nullable string: ``line_id, <fields...>``."""
    names = field_names.split()
    return parse_delimited_fields(read_table(spark, data_dir, "person_lines", ["line_id", "value"]),
                                  names, keep=["line_id"])


PEOPLE_DYNAMIC_FIELDS_SQL = """
WITH parts AS (SELECT line_id, string_split(value, ',') AS p FROM person_lines)
SELECT line_id, p[1] AS name,
       CASE WHEN len(p) >= 2 AND len(list_filter(p[2:], lambda x: x <> '')) > 0
            THEN regexp_replace(p[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') END AS age
FROM parts
"""


def parse_json_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed columns from the JSON strings, every row kept:
    ``line_id, name, age, address{city, state}, favorite_color, tags``."""
    parsed = parse_people_json(people_json(spark, data_dir), keep=["line_id"],
                               fields=["name", "age", "address", "favorite_color", "tags"])
    return parsed.select("line_id", "name", "age", "address", "favorite_color", "tags")


def people_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and types found in the people JSON without a declared schema, and how many lines
    fill each: ``field, type, lines``."""
    return filled_fields(people_json(spark, data_dir), "value")


def json_to_parquet(spark: SparkSession, data_dir: str, out_path: str | None = None,
                    overwrite: bool = False) -> DataFrame:
    """Write valid people as Parquet (``line_id, name, age, favorite_color``) and read it back."""
    out_path = out_path or fresh_path(spark, "people-parquet")
    people = clean_people_json(people_json(spark, data_dir), keep=["line_id"],
                               fields=["name", "age", "favorite_color"])
    write_parquet(people, out_path, overwrite=overwrite)
    return read_parquet(spark, out_path)


JSON_TO_PARQUET_SQL = f"SELECT line_id, name, age, favorite_color FROM ({CLEAN_PEOPLE_SQL})"


def teenagers_via_parquet(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Store valid (name, age) as Parquet, read it back, register a view and select
    teenagers with a SQL range condition: ``label``."""
    out_path = out_path or fresh_path(spark, "people-name-age")
    people = clean_people_json(people_json(spark, data_dir), fields=["name", "age"])
    write_parquet(people, out_path)
    view = unique_name("parquet_people")
    read_parquet(spark, out_path).createOrReplaceTempView(view)
    return spark.sql(f"SELECT concat('Name: ', coalesce(name, 'null')) AS label FROM {view} "
                     "WHERE age BETWEEN 13 AND 19")


TEENAGERS_VIA_PARQUET_SQL = f"SELECT 'Name: ' || name AS label FROM ({CLEAN_PEOPLE_SQL}) WHERE age BETWEEN 13 AND 19"


def people_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV lines held in the table, parsed with ';' separator and header-row removal:
    ``line_id, name, age, job``."""
    return parse_people_csv_lines(read_table(spark, data_dir, "person_csv", ["line_id", "value"]),
                                  keep=["line_id"])


def read_people_csv(spark: SparkSession, path: str,
                    schema: str = "name string, age int, job string") -> DataFrame:
    """People from ';'-separated CSV files with a header row under a declared schema
    (default ``name, age, job``; files that carry a line id first take
    ``"line_id bigint, name string, age int, job string"``). Quoted fields may hold ';';
    values are not trimmed; a field that is not of its type is null, and so is an empty
    one other than the name; extra fields are ignored; lines equal to the header are dropped."""
    return with_empty_names(read_csv(spark, path, sep=";", header=True, schema=schema))


def write_people_bucketed(spark: SparkSession, data_dir: str, table: str = "people_bucketed",
                          path: str | None = None, buckets: int = 42) -> DataFrame:
    """Save valid people (``line_id, name, age``) as a catalog table in ``buckets`` hash
    buckets on name, sorted by age inside each bucket, replacing an older table."""
    path = path or fresh_path(spark, "people-bucketed")
    people = clean_people_json(people_json(spark, data_dir), keep=["line_id"], fields=["name", "age"])
    drop_table(spark, table)
    save_bucketed_table(people, table, path, buckets, "name", sort_col="age")
    return spark.table(table)


WRITE_PEOPLE_BUCKETED_SQL = f"SELECT line_id, name, age FROM ({CLEAN_PEOPLE_SQL})"
