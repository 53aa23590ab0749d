"""Whole jobs run over tiny tables written by the test, with expected results by hand."""

import math

from tessera.plans import keyvalue, people


def write_table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_teenagers_between_bounds(spark, scratch):
    # Invented 'name, age' lines.
    lines = [(1, "Mira, 29"), (2, "Oto, 30"), (3, "Juno, 19"), (4, "Ann, 12"), (5, "Bo, 13"),
             (6, "Cy, 20"), (7, "Di,"), (8, "Ed, 13.0")]
    write_table(spark, scratch, "person_lines", lines, "line_id long, value string")
    got = sorted(tuple(r) for r in people.teenagers_from_text(spark, scratch).collect())
    assert got == [(3, "Name: Juno"), (5, "Name: Bo")]


def test_people_json_age_rules(spark, scratch):
    # Invented people records.
    lines = [(1, '{"name":"Mira"}'), (2, '{"name":"Oto", "age":30}'), (3, '{"name":"Juno", "age":19}'),
             (4, '{"name":"Juno", "age":19}'), (5, '{"age":19}')]
    write_table(spark, scratch, "person_json", lines, "line_id long, value string")
    plus_one = sorted(tuple(r) for r in people.people_age_plus_one(spark, scratch).collect())
    assert plus_one == [(1, "Mira", None), (2, "Oto", 31), (3, "Juno", 20), (4, "Juno", 20)]
    older = [tuple(r) for r in people.people_older_than(spark, scratch).collect()]
    assert older == [(2, "Oto", 30)]
    by_age = {r.age: r["count"] for r in people.people_count_by_age(spark, scratch).collect()}
    assert by_age == {None: 1, 30: 1, 19: 2}
    labels = sorted(r.label for r in people.teenagers_via_parquet(spark, scratch).collect())
    assert labels == ["Name: Juno", "Name: Juno"]


def test_key_value_small(spark, scratch):
    rows = [(238, "val_238"), (86, "val_86"), (86, "val_86"), (None, "val_x"), (0, None), (2147483647, "big")]
    write_table(spark, scratch, "kv_pairs", rows, "foo int, bar string")
    total = keyvalue.sum_values(spark, scratch).first()
    assert (total.total, total.counted) == (238 + 86 + 86 + 0 + 2147483647, 5)
    labels = [tuple(r) for r in keyvalue.kv_small_keys_labeled(spark, scratch).collect()]
    assert labels == [(0, "Key: 0, Value: null"), (86, "Key: 86, Value: val_86"), (86, "Key: 86, Value: val_86")]
    lines = sorted(r.line for r in keyvalue.export_kv_text(spark, scratch).collect())
    assert lines == sorted(["[238,val_238]", "[86,val_86]", "[86,val_86]", "[null,val_x]", "[0,null]",
                            "[2147483647,big]"])
