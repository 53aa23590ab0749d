import os

from tessera.functions.json import parse_person, person_columns
from tessera.operators.json_fields import filled_fields, json_object_schema
from tessera.plans.people import people_json_fields


def found(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "value string").repartition(3)
    return {r.field: (r.type, r.lines) for r in filled_fields(df, "value").collect()}


def test_types_are_the_narrowest_that_fit_all_lines(spark):
    got = found(spark, [
        '{"n": 1, "x": 1, "m": 30, "flag": true, "none": null, "list": [], "o": {"b": 1}, "N": "a", "big": 1}',
        '{"n": -2, "x": 2.5, "m": "30", "list": [1, null], "o": {"a": [{"q": 1e3}], "b": null}, "big": 9223372036854775808}',
        '{"n": null, "list": [2.0], "o": null, "e": {}, "a.b `c`": 1}',
    ])
    assert got == {
        "n": ("bigint", 2), "x": ("double", 2), "m": ("string", 2), "flag": ("boolean", 1), "none": ("string", 0),
        "list": ("array<double>", 3), "o": ("struct<a:array<struct<q:double>>,b:bigint>", 2), "N": ("string", 1),
        "big": ("double", 2), "e": ("struct<>", 1), "a.b `c`": ("bigint", 1)}


def test_other_values_are_ignored(spark):
    # Made-up lines that are not one JSON object.
    bad = [None, "", "  ", "[1]", '[{"a": 1}]', "3", "null", '{"a": 1} {"a": 2}', '{"a": 1', '{"a": 1} x', '{"a": NaN}', "{'a': 1}"]
    bad += ['{"a": 1}] junk', '{"a": 1},{"a": 2}', '{"a": 1}, {"mark": "x"}]', '{"a": 1},', "[{\"a\": 1}", '{"a": 1}]']
    assert found(spark, bad) == {}
    assert found(spark, [*bad, ' {"a": 1} ']) == {"a": ("bigint", 1)}
    assert len(json_object_schema(spark.createDataFrame([], "value string"), "value")) == 0


def test_only_whole_objects_are_people(spark):
    # Made-up lines; a repeated key is still one object.
    lines = ['{"name":"A"}] junk', "{'name':'A'}", '{"name":"A"}]', '{"name":"A"} {"name":"B"}', '{"name":"A"}x', "", None, '["A"]', "null", '{"name":"A"', '{"name":"A"},']
    good = ['{"name":"A"}', ' {"name":"A","name":"B"}\t', '{"name":"C","mark":1}', '{"name":"D","age":{"x":[1]}}']
    table = spark.createDataFrame([(line,) for line in lines + good], "value string").select("value", person_columns(parse_person("value"))["name"].alias("name"))
    assert {r.value: r.name for r in table.where("name IS NOT NULL").collect()} == dict(zip(good, "ABCD"))


def test_people_lines(spark, data_root):
    got = {r.field: r.type for r in people_json_fields(spark, os.path.join(data_root, "sf0.001")).collect()}
    assert got["address"].startswith("struct<city:string") and got["tags"] == "array<string>"
