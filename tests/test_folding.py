"""Folding records with caller functions, on made-up rows."""

from tessera.operators import folding
from tessera.operators.folding import fold_records


def test_values_stay_exact_per_key_and_overall(spark, monkeypatch):
    rows = [(k, v) for k in ("a", "b", None) for v in (2**53 + 1, None, 2)] + [("c", None)]
    table = spark.createDataFrame(rows, "k string, v bigint").repartition(4)
    add = lambda x, y: {"k": x["k"], "v": None if x["v"] is None and y["v"] is None else (x["v"] or 0) + (y["v"] or 0)}
    assert {r.k: r.v for r in fold_records(table, add, ["k"]).collect()} == {"a": 2**53 + 3, "b": 2**53 + 3, None: 2**53 + 3, "c": None}
    assert [r.v for r in fold_records(table, add).collect()] == [3 * (2**53 + 3)]
    assert fold_records(table.limit(0), add).count() == 0


def test_many_keys_pass_through_in_parts(spark):
    table = spark.range(3 * folding.KEYS_HELD).selectExpr("id % 15000 AS k", "1 AS n").coalesce(1)
    found = fold_records(table, lambda x, y: {"k": x["k"], "n": x["n"] + y["n"]}, ["k"])
    assert found.selectExpr("count(*)", "min(n)", "max(n)").first() == (15000, 2, 2)
