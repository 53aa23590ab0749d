"""Parsing people records from JSON Lines, 'name, age' text and ';'-separated CSV lines.

Each parser keeps the caller's id columns and adds the typed fields plus a ``valid``
flag (and a rejection reason), so one pass can feed both the clean table and the
quarantine of bad lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.json import parse_person, person_columns
from tessera.functions.text import trim_control

PERSON_CSV_SCHEMA = "name string, age int, job string"
PERSON_CSV_HEADER = "name;age;job"


def parse_people_json(lines: DataFrame, value_col: str = "value", keep: list[str] | None = None,
                      fields: list[str] | None = None) -> DataFrame:
    """Parse JSON Lines people under the declared schema.

    A line is valid when it is one JSON object whose ``name`` is a JSON string. ``age``
    is kept only when it is a JSON number without a fractional part. Output: the
    ``keep`` columns, the requested ``fields`` (default name, age, city, state,
    favorite_color), ``valid`` and ``error`` (null for valid lines).
    """
    keep = keep or []
    fields = fields or ["name", "age", "city", "state", "favorite_color"]
    # Expanding a one-element array keeps the optimizer from copying the parser into every
    # later filter and column that reads a field.
    parsed = lines.select(*keep, F.col(value_col).alias("__raw"),
                          F.explode_outer(F.array(parse_person(value_col))).alias("__p"))
    columns = person_columns(F.col("__p"))
    valid = columns["name"].isNotNull()
    error = (F.when(F.col("__p").isNull() | F.col("__p")["name"].isNull(),
                    F.lit("not a JSON object with a name"))
             .when(~valid, F.lit("name is not a JSON string")))
    return parsed.select(
        *keep, *[columns[f].alias(f) for f in fields],
        F.col("__raw").alias("raw_value"), valid.alias("valid"), error.alias("error"),
    )


def clean_people_json(lines: DataFrame, value_col: str = "value", keep: list[str] | None = None,
                      fields: list[str] | None = None) -> DataFrame:
    """Only the valid people rows of :func:`parse_people_json`, without the bookkeeping columns."""
    keep = keep or []
    fields = fields or ["name", "age", "city", "state", "favorite_color"]
    parsed = parse_people_json(lines, value_col, keep, fields)
    return parsed.where("valid").select(*keep, *fields)


def _fields(value: Column, sep: str) -> Column:
    return F.split(value, sep, -1)


def _field_present(parts: Column, index: int) -> Column:
    """Whether field ``index`` exists once trailing empty fields are dropped, as
    ``String.split`` does: some field at or after ``index`` is non-empty."""
    later = F.slice(parts, index + 1, F.greatest(F.size(parts) - index, F.lit(1)))
    return (F.size(parts) > index) & F.exists(later, lambda x: x != "")


def parse_name_age_lines(lines: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Parse 'name, age' lines into typed rows.

    The line is split at every comma (no quoting). ``name`` is the first field exactly as
    written; ``age`` is the second field with U+0000..U+0020 stripped from both ends,
    which must be an optional sign and decimal digits in the 32-bit range. Lines without
    such an age are marked invalid with a reason. Further fields are ignored.
    """
    keep = keep or []
    parts = _fields(F.col(value_col), ",")
    age_text = trim_control(parts[1])
    digits = age_text.rlike("^[+-]?[0-9]+$")
    age = F.when(_field_present(parts, 1) & digits, age_text.try_cast("int"))
    error = (F.when(~_field_present(parts, 1), F.lit("no age field"))
             .when(~digits, F.lit("age is not an integer"))
             .when(age.isNull(), F.lit("age is outside the 32-bit range")))
    return lines.select(
        *keep, parts[0].alias("name"), age.alias("age"),
        F.col(value_col).alias("raw_value"), error.isNull().alias("valid"), error.alias("error"),
    )


def parse_delimited_fields(lines: DataFrame, names: list[str], value_col: str = "value",
                           sep: str = ",", keep: list[str] | None = None) -> DataFrame:
    """Load delimited lines under field names given at run time; every field is a
    nullable string. The first field is kept as written, later ones are stripped of
    U+0000..U+0020 at both ends; a field is null when it is missing or only empty
    fields follow it."""
    if not names:
        raise ValueError("at least one field name is needed")
    keep = keep or []
    parts = _fields(F.col(value_col), sep)
    columns = [F.coalesce(parts[0], F.lit("")).alias(names[0])] if names else []
    for i, name in enumerate(names[1:], start=1):
        columns.append(F.when(_field_present(parts, i), trim_control(parts[i])).alias(name))
    return lines.select(*keep, *columns)


def with_empty_names(people: DataFrame) -> DataFrame:
    """People read from CSV, which does not tell an empty field from a missing one: a line always
    has a first field, so a null name is an empty one."""
    return people.withColumn("name", F.coalesce("name", F.lit("")))


def parse_people_csv_lines(lines: DataFrame, value_col: str = "value", keep: list[str] | None = None,
                           sep: str = ";", header: str = PERSON_CSV_HEADER,
                           schema: str = PERSON_CSV_SCHEMA) -> DataFrame:
    """Parse CSV lines held in a column (quotes honoured, values not trimmed) under a
    declared schema, dropping lines equal to the header. A field that does not parse
    as its type is null, and so is an empty field other than the name; extra fields are ignored."""
    keep = keep or []
    parsed = lines.where(F.col(value_col) != header).select(
        *keep, F.from_csv(F.col(value_col), schema, {"sep": sep, "escape": '"'}).alias("__r"))
    return with_empty_names(parsed.select(*keep, "__r.*"))
