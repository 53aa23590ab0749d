"""Next rows across blocks against a plain sort, with a key that holds most rows."""

import random

from pyspark.sql import functions as F

from tessera.operators import missing_offsets, with_next


def test_next_row_of_each_key(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["hot"] * 8 + ["cold", None]), rng.randrange(500), i, "x") for i in range(600)]
    table = spark.createDataFrame(rows, "key string, at bigint, id bigint, text string").repartition(5)
    found = with_next(table, ["key"], ["at", "id"], F.floor(F.col("at") / 7), "after")
    assert found.columns == ["key", "at", "id", "text", "after"]
    expected = {}
    for key in {r[0] for r in rows}:
        own = sorted(r[1:3] for r in rows if r[0] == key)
        expected |= {(key, *row): after for row, after in zip(own, [*own[1:], None])}
    assert {(r.key, r.at, r.id): r.after and tuple(r.after) for r in found.collect()} == expected
    assert with_next(table.limit(0), ["key"], ["at"], F.col("at")).count() == 0


def test_gaps_longer_than_a_block(spark):
    offsets = [3, 4, 4, 9, 10, 57, 57, 58]
    table = spark.createDataFrame([("t", 0, o) for o in offsets] + [("t", 1, 5)], "topic string, part_no int, msg_offset bigint")
    found = missing_offsets(table, offsets_per_block=10).collect()
    assert sorted(map(tuple, found)) == [("t", 0, 5, 8, 4), ("t", 0, 11, 56, 46)]
