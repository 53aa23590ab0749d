import datetime

import pytest

from tessera.operators import filter_values, flat_map_rows, map_values


def test_map_values_with_any_function_and_type(spark):
    df = spark.createDataFrame([(1, "ab"), (2, None), (3, "Çx")], "id long, v string")
    upper = {r.id: r.u for r in map_values(df, str.upper, "string", "v", "u", keep=["id"]).collect()}
    assert upper == {1: "AB", 2: None, 3: "ÇX"}
    codes = {r.id: r.c for r in map_values(df, lambda s: [ord(c) for c in s], "array<int>", "v", "c",
                                           keep=["id"]).collect()}
    assert codes == {1: [97, 98], 2: None, 3: [199, 120]}
    lengths = {r.id: r.n for r in map_values(df, lambda s: s.str.len(), "int", "v", "n", keep=["id"],
                                             vectorized=True).collect()}
    assert lengths == {1: 2, 2: None, 3: 2}


def test_filter_values_with_any_predicate(spark):
    df = spark.createDataFrame([(1, "abc"), (2, None), (3, "xyz"), (4, "")], "id long, v string")
    kept = sorted(r.id for r in filter_values(df, lambda s: len(s) == 3, "v").collect())
    assert kept == [1, 3]
    vectorised = sorted(r.id for r in filter_values(df, lambda s: s.str.startswith("x"), "v", vectorized=True).collect())
    assert vectorised == [3]


def test_flat_map_rows_with_any_function_and_schema(spark):
    df = spark.createDataFrame([(1, "abc"), (2, ""), (3, "xy")], "id long, v string").repartition(2)

    def bigrams(row_id, text):
        return [(row_id, i, text[i:i + 2]) for i in range(len(text) - 1)]

    got = sorted(tuple(r) for r in flat_map_rows(df, bigrams, "id long, pos int, gram string", ["id", "v"]).collect())
    assert got == [(1, 0, "ab"), (1, 1, "bc"), (3, 0, "xy")]


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_functions_get_exact_values(new_york):
    big = 2 ** 53 + 1
    df = new_york.createDataFrame([(1, big), (2, None)], "id int, n bigint").selectExpr(
        "id", "n", "timestamp_seconds(1793511000 + id) AS ts").coalesce(1)  # in the hour that clocks repeat
    assert {r.id: r.t for r in map_values(df, repr, "string", "n", "t", keep=["id"], skip_nulls=False).collect()} == {1: str(big), 2: "None"}
    assert [r.id for r in filter_values(df, lambda n: n == big, "n").collect()] == [1]
    got = flat_map_rows(df, lambda i, n, ts: [(i, n, ts, ts.utcoffset() == datetime.timedelta(0))],
                        "id int, n bigint, ts timestamp, utc boolean", ["id", "n", "ts"])
    assert sorted(map(tuple, got.selectExpr("id", "n", "unix_seconds(ts)", "utc").collect())) == [(1, big, 1793511001, True), (2, None, 1793511002, True)]
