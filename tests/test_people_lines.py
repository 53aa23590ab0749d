"""Strict reading of people lines and exact averages, on made-up rows."""

import pytest

from tessera.operators.people import clean_people_json, parse_people_csv_lines, parse_people_json
from tessera.plans import people, streams

# Made-up lines; some hold more or less than one JSON object.
LINES = ['{"name":"A"}{"name":"B"}', '{"name":"A"} junk}', '{"name":"A","age":3} trailing', '{"name":"A"},{"name":"B"}', "", "[]", "null", None,
         ' {"name":"Kai","age":9007199254740993.5}\t', '{"name":"Lu","age":30.0}', '{"name":"Mo","age":9007199254740993}']


def test_only_single_objects_are_people(spark):
    lines = spark.createDataFrame(list(enumerate(LINES)), "line_id int, value string")
    parsed = parse_people_json(lines, keep=["line_id"])
    assert parsed.count() == len(LINES)
    assert [(r.line_id, r.name, r.age) for r in parsed.where("valid").orderBy("line_id").collect()] == [
        (8, "Kai", None), (9, "Lu", 30), (10, "Mo", 9007199254740993)]
    plan = clean_people_json(lines, fields=["name", "age"]).where("age > 21")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def write_table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_ingest_of_an_empty_table_is_empty(spark, scratch):
    write_table(spark, scratch, "person_json", [], "line_id bigint, value string")
    assert people.people_json_ingest(spark, scratch).count() == 0


def test_a_deadline_that_passes_is_an_error(spark, data_root):
    with pytest.raises(TimeoutError):
        streams.stream_session_expiry(spark, f"{data_root}/sf0.001", timeout_ms=60_000, deadline_s=4)


def test_csv_quotes_and_empty_names_read_alike_from_lines_and_files(spark, scratch):
    lines = ['"a ""b"";c";3;x', ";4;", '"";n/a;"y"', "back\\slash;8;d;more"]
    expected = [('a "b";c', 3, "x"), ("", 4, None), ("", None, "y"), ("back\\slash", 8, "d")]
    table = spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1)
    assert list(map(tuple, parse_people_csv_lines(table).collect())) == expected
    with open(f"{scratch}/people.csv", "w") as file:
        file.write("\n".join(["name;age;job", *lines]))
    assert list(map(tuple, people.read_people_csv(spark, scratch).collect())) == expected
