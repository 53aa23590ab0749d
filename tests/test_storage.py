import pytest

from tessera.sinks import (
    StreamTable,
)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def rows_of(table):
    return sorted((tuple(r) for r in table.read().collect()), key=repr)


def test_repeated_batches_change_nothing(spark, scratch):
    b0 = spark.createDataFrame([("a", 1), ("b", 2), (None, 1)], "word string, count long")
    b1 = spark.createDataFrame([("b", 5), ("c", 1), (None, 7)], "word string, count long")
    table = StreamTable(spark, f"{scratch}/t", ["word"])
    assert table.read() is None
    for epoch, batch in enumerate([b0, b1, b1.limit(0)]):
        table.write_batch(batch, epoch)
    restarted = StreamTable(spark, f"{scratch}/t", ["word"])
    restarted.write_batch(b1, 1)
    assert rows_of(table) == rows_of(restarted) == [("a", 1), ("b", 5), ("c", 1), (None, 7)]
    assert table.latest_commit() == 1  # the empty batch committed nothing


def test_latest_rows_keep_tombstones_against_late_records(spark, scratch):
    table = StreamTable(spark, f"{scratch}/latest", ["k"], ["ts", "off"])
    schema = "k string, ts long, off long, v string"
    table.write_batch(spark.createDataFrame([("x", 10, 1, "new"), ("y", 5, 1, None), ("x", 9, 9, "older")], schema), 0)
    table.write_batch(spark.createDataFrame([("x", 3, 9, "old"), ("y", 1, 1, "older")], schema), 1)
    assert {r.k: (r.ts, r.v) for r in table.read().collect()} == {"x": (10, "new"), "y": (5, None)}


def test_small_batches_do_not_rewrite_the_table(spark, scratch):
    import os
    schema = "id long, count long"
    table = StreamTable(spark, f"{scratch}/keep", ["id"], retain=2)
    table.write_batch(spark.range(1000).selectExpr("id", "0L AS count"), 0)
    for epoch in range(1, 18):
        table.write_batch(spark.createDataFrame([(epoch % 3, epoch)], schema), epoch)
        if epoch < 7:  # until the first merge, a batch's folder holds its own rows only
            assert spark.read.parquet(f"{scratch}/keep/data/batch-{epoch}").count() == 1
    assert rows_of(table) == sorted([(i, {0: 15, 1: 16, 2: 17}.get(i, 0)) for i in range(1000)], key=repr)
    assert sorted(os.listdir(f"{scratch}/keep/commits")) == ["commit=16", "commit=17"]
    assert sorted(os.listdir(f"{scratch}/keep/data")) == ["batch-15-level-1", "batch-16", "batch-17", "batch-7-level-1"]


def test_whole_tables_replace_each_other(spark, scratch):
    table = StreamTable(spark, f"{scratch}/whole")
    table.write_batch(spark.range(5), 0)
    table.write_batch(spark.range(2), 1)
    assert rows_of(table) == [(0,), (1,)]
    table.write_batch(spark.range(0), 2)
    assert rows_of(table) == []
