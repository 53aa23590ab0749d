import pytest
from pyspark.sql import functions as F

from tessera.operators import parse_delimited_fields, parse_name_age_lines, parse_people_csv_lines, parse_people_json
from tessera.plans.people import read_people_csv

# Invented people records, including broken and awkwardly typed lines.
JSON_LINES = [
    (1, '{"name":"Ann","age":30}'),
    (2, '{"age":30.0,"name":"  Bob  "}'),
    (3, '{"name":"Cy","age":"30"}'),
    (4, '{"name":"Di","age":29.5}'),
    (5, '{"name":"Ed","age":null,"address":{"city":"Oslo"}}'),
    (6, '{"name":"Fa","address":{"city":"Rome","state":"Lazio"},"favorite_color":"red","tags":["x","y"]}'),
    (7, '{"name":"Gil","age":4'),
    (8, ''),
    (9, '[1,2]'),
    (10, '{"name":5,"age":3}'),
    (11, '{"Name":"Hal","age":3}'),
    (12, '{"name":"Ivy","age":12345678901234567890}'),
    (13, '{"name":"Jo","age":-4}'),
    (14, '{"name":null}'),
    (15, '{"name":"Kai"} trailing'),
    (16, ' {"name":"Lu"} '),
]


def test_people_json_validity_and_integral_age(spark):
    df = spark.createDataFrame(JSON_LINES, "line_id long, value string")
    got = {r.line_id: r for r in parse_people_json(df, keep=["line_id"]).collect()}
    assert {i for i, r in got.items() if r.valid} == {1, 2, 3, 4, 5, 6, 12, 13, 16}
    assert got[14].error == "name is not a JSON string"
    assert got[15].error == "not a JSON object with a name"
    assert got[1].age == 30 and got[2].age == 30 and got[2].name == "  Bob  "
    assert got[3].age is None and got[4].age is None and got[5].age is None and got[12].age is None
    assert got[13].age == -4
    assert (got[5].city, got[5].state) == ("Oslo", None)
    assert (got[6].city, got[6].state, got[6].favorite_color) == ("Rome", "Lazio", "red")
    for bad in (7, 8, 9, 10, 11):
        assert got[bad].error is not None and got[bad].raw_value == JSON_LINES[bad - 1][1]


def test_people_json_nested_columns(spark):
    df = spark.createDataFrame(JSON_LINES, "line_id long, value string")
    rows = {r.line_id: r for r in parse_people_json(
        df, keep=["line_id"], fields=["name", "address", "tags"]).collect()}
    assert rows[6].address.city == "Rome" and rows[6].tags == ["x", "y"]
    assert rows[1].address is None and rows[1].tags is None
    assert rows[8].name is None and rows[8].address is None


NAME_AGE = [
    (1, "Ann, 30"), (2, "Bob,\t7 ,x"), (3, " Cy, 15"), (4, "Di"), (5, "Ed,"), (6, "Fa, 1.5"),
    (7, "Gil, unknown"), (8, "Hal, 99999999999"), (9, ""), (10, "Ivy,+13"), (11, "Jo,,14"),
]


def test_name_age_lines_strict_parsing(spark):
    df = spark.createDataFrame(NAME_AGE, "line_id long, value string")
    got = {r.line_id: r for r in parse_name_age_lines(df, keep=["line_id"]).collect()}
    assert (got[1].name, got[1].age, got[1].valid) == ("Ann", 30, True)
    assert (got[2].name, got[2].age) == ("Bob", 7)
    assert (got[3].name, got[3].age) == (" Cy", 15)
    assert got[10].age == 13
    for bad in (4, 5, 6, 7, 8, 9, 11):
        assert not got[bad].valid and got[bad].error


def test_delimited_fields_under_runtime_names(spark):
    df = spark.createDataFrame(NAME_AGE + [(12, "Kay,,"), (13, "Lu, ,z")], "line_id long, value string")
    got = {r.line_id: (r.name, r.age) for r in parse_delimited_fields(df, ["name", "age"], keep=["line_id"]).collect()}
    assert got[1] == ("Ann", "30") and got[2] == ("Bob", "7") and got[4] == ("Di", None)
    assert got[5] == ("Ed", None) and got[9] == ("", None) and got[12] == ("Kay", None)
    assert got[11] == ("Jo", "") and got[13] == ("Lu", "")
    assert got[6] == ("Fa", "1.5")


CSV_LINES = [
    (0, "name;age;job"), (1, "Ann;30;Nurse"), (2, "Bob;;Clerk"), (3, "Cy;n/a;"), (4, "Di;41"),
    (5, '"Ed; Jr";52;pilot'), (6, "Fa;7;cook;extra"), (7, "name;age;job"), (8, " Gil;5;x"),
]


def test_csv_lines_with_header_rows(spark):
    df = spark.createDataFrame(CSV_LINES, "line_id long, value string")
    got = {r.line_id: (r.name, r.age, r.job) for r in parse_people_csv_lines(df, keep=["line_id"]).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6, 8}
    assert got[1] == ("Ann", 30, "Nurse") and got[2] == ("Bob", None, "Clerk")
    assert got[3] == ("Cy", None, None) and got[4] == ("Di", 41, None)
    assert got[5] == ("Ed; Jr", 52, "pilot") and got[6] == ("Fa", 7, "cook")
    assert got[8] == (" Gil", 5, "x")


def test_csv_files_with_header(spark, scratch):
    path = f"{scratch}/people_csv"
    import os
    os.makedirs(path)
    for i, chunk in enumerate([CSV_LINES[:4], CSV_LINES[4:7]]):
        with open(f"{path}/part-{i}.csv", "w") as fh:
            lines = [v for _, v in chunk]
            if lines[0] != "name;age;job":
                lines = ["name;age;job"] + lines
            fh.write("\n".join(lines) + "\n")
    rows = sorted(tuple(r) for r in read_people_csv(spark, path).collect())
    assert ("Ann", 30, "Nurse") in rows and ("Ed; Jr", 52, "pilot") in rows
    assert all(r[0] != "name" for r in rows)


@pytest.mark.parametrize("age", ["30", "30.0", "3e1"])
def test_integral_number_forms(spark, age):
    df = spark.createDataFrame([(1, f'{{"name":"A","age":{age}}}')], "line_id long, value string")
    assert parse_people_json(df, keep=["line_id"]).select(F.col("age")).first().age == 30


def test_shared_view_stays_published_and_refuses_a_taken_name(spark, data_root):
    import os

    from tessera.plans.people import people_shared_view
    folder = os.path.join(data_root, "sf0.001")
    try:
        first = people_shared_view(spark, folder, view="people_view_test")
        assert first.count() > 0
        assert first.sparkSession is not spark
        assert spark.newSession().table("global_temp.people_view_test").count() == first.count()
        with pytest.raises(Exception, match="already exists"):
            people_shared_view(spark, folder, view="people_view_test")
    finally:
        spark.catalog.dropGlobalTempView("people_view_test")


def test_people_json_files_batch_and_stream(spark, scratch):
    import os

    from tessera.plans.people import people_json_file_stream, read_people_json_files
    from tessera.streaming import await_finish, start_append_sink
    os.makedirs(f"{scratch}/in")
    # Invented people lines, one truncated.
    with open(f"{scratch}/in/a.json", "w") as fh:
        fh.write('{"name":"Ann","age":30}\n{"name":"Bo"\n{"name":"Cy","address":{"city":"Oslo"}}\n')
    rows = read_people_json_files(spark, f"{scratch}/in").collect()
    assert sorted((r.name, r.age, r.city, r.valid) for r in rows if r.valid) == [
        ("Ann", 30, None, True), ("Cy", None, "Oslo", True)]
    assert all(r.file_path.endswith("a.json") for r in rows)
    stream = people_json_file_stream(spark, f"{scratch}/in").where("valid").select("name", "age")
    query = start_append_sink(stream, f"{scratch}/out", f"{scratch}/ckpt")
    await_finish(query, 120)
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect()) == [("Ann", 30), ("Cy", None)]
