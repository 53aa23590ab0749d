import pytest
from tessera.operators import conform, parse_json_strings, rename_columns
from tessera.streaming import replay_files, start_sink


def test_conform_checks_names_and_keeps_nulls(spark):
    df = spark.createDataFrame([("Andy", 30), ("Michael", None)], "name string, age long")
    typed = conform(df, "age int not null, name string")
    assert typed.columns == ["age", "name"]
    assert sorted(typed.collect(), key=repr) == sorted([(30, "Andy"), (None, "Michael")], key=repr)
    with pytest.raises(ValueError, match="missing"):
        conform(df, "name string, salary long")


def test_rename_by_position_and_name(spark):
    df = spark.createDataFrame([(1, "a")], "_1 int, _2 string")
    assert rename_columns(df, ["word", "timestamp"]).columns == ["word", "timestamp"]
    assert rename_columns(df, {"_2": "value"}).columns == ["_1", "value"]
    with pytest.raises(ValueError):
        rename_columns(df, ["one"])


def test_parse_json_strings_infers_nested_schema(spark):
    df = spark.createDataFrame([(1, '{"name":"Yin","address":{"city":"Columbus","state":"Ohio"}}'),
                                (2, '{"name":"Bo"}'), (3, "not json")], "id int, value string")
    parsed = parse_json_strings(df, "value", keep=["id"])
    rows = {r.id: r for r in parsed.collect()}
    assert rows[1].address.city == "Columbus" and rows[1].address.state == "Ohio"
    assert rows[2].address is None and rows[3].name is None
    assert set(parsed.columns) == {"id", "address", "name"}


def test_generic_stream_sink_to_memory(spark, scratch):
    spark.createDataFrame([("a",), ("b",)], "value string").write.parquet(f"{scratch}/in")
    query = start_sink(replay_files(spark, f"{scratch}/in", "value string"), "append", fmt="memory",
                       name="tessera_sink_test", trigger="availableNow")
    query.awaitTermination(60)
    assert sorted(r.value for r in spark.table("tessera_sink_test").collect()) == ["a", "b"]
