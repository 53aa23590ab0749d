import math
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import (
    hit_rate,
    mergeable_average,
    reduce_values,
    register_average_finish,
    sum_by_key,
    sum_values,
)


def test_sum_values_does_not_wrap_and_handles_empty(spark):
    df = spark.createDataFrame([(2147483647,), (1,), (None,)], "v int")
    row = sum_values(df, "v").first()
    assert (row.total, row.counted) == (2147483648, 2)
    empty = sum_values(spark.createDataFrame([], "v int"), "v").first()
    assert (empty.total, empty.counted) == (None, 0)


def test_sum_by_key_null_key_is_a_group(spark):
    df = spark.createDataFrame([("a", 1), ("A", 2), (None, 3), (None, None), ("b", None), ("a", 2 ** 40)],
                               "k string, v long")
    got = {r.k: (r.rows, r.total) for r in sum_by_key(df, "k", "v").collect()}
    assert got == {"a": (2, 2 ** 40 + 1), "A": (1, 2), None: (2, 3), "b": (1, None)}


def test_registered_sql_average_skips_nulls_and_gives_nan(spark):
    name = register_average_finish(spark, "finish_average_test")
    spark.createDataFrame([(1,), (None,), (3,)], "salary long").createOrReplaceTempView("avg_t1")
    spark.createDataFrame([(None,)], "salary long").createOrReplaceTempView("avg_t2")
    spark.createDataFrame([], "salary long").createOrReplaceTempView("avg_t3")
    results = [spark.sql(f"SELECT {name}(sum(salary), count(salary)) AS a FROM {t}").first().a
               for t in ("avg_t1", "avg_t2", "avg_t3")]
    assert results[0] == 2.0 and math.isnan(results[1]) and math.isnan(results[2])


def test_mergeable_average_global(spark):
    df = spark.createDataFrame([(3000,), (4500,), (3500,), (4000,)], "salary long").repartition(3)
    avg = mergeable_average("salary", output="average_salary")
    assert avg.aggregate(df, None, ["salary"]).first().average_salary == 3750.0
    with_null = spark.createDataFrame([(1,), (None,), (3,)], "salary long")
    assert avg.aggregate(with_null, None, ["salary"]).first().average_salary == 2.0
    empty = avg.aggregate(spark.createDataFrame([], "salary long"), None, ["salary"]).collect()
    assert len(empty) == 1 and math.isnan(empty[0].average_salary)


def test_typed_average_rejects_null(spark):
    avg = mergeable_average("salary", output="average_salary", reject_nulls=True)
    df = spark.createDataFrame([("a", 1), ("b", None)], "name string, salary long")
    with pytest.raises(Exception, match="without a salary"):
        avg.aggregate(df, None, ["name", "salary"]).collect()


def test_mergeable_average_per_key_matches_builtin_for_any_partitioning(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["x", "y", None, "hot"]) if i % 3 else "hot", rng.choice([None, rng.randint(0, 2 ** 33)]))
            for i in range(3000)]
    base = spark.createDataFrame(rows, "dept string, salary long")
    expected = {r.dept: (r.n, r.s, r.c) for r in base.groupBy("dept").agg(
        F.count("*").alias("n"), F.sum("salary").alias("s"), F.count("salary").alias("c")).collect()}
    avg = mergeable_average("salary", output="average_salary", rows_output="employees")
    for parts in (1, 5):
        got = {r.dept: (r.employees, r.average_salary)
               for r in avg.aggregate(base.repartition(parts), ["dept"], ["salary"]).collect()}
        assert set(got) == set(expected)
        for dept, (n, s, c) in expected.items():
            assert got[dept][0] == n
            assert got[dept][1] == pytest.approx(s / c) if c else math.isnan(got[dept][1])


def test_reduce_values_with_caller_function(spark):
    df = spark.createDataFrame([(k, v) for k in ("a", "b") for v in range(1, 6)] + [("c", None)], "k string, v long")
    got = {r.k: r.reduced for r in reduce_values(df.repartition(3), "v", lambda a, b: a * b, "bigint", keys=["k"]).collect()}
    assert got == {"a": 120, "b": 120, "c": None}
    total = reduce_values(df, "v", lambda a, b: a + b, "bigint").first().reduced
    assert total == 30


def test_caller_aggregates_stay_exact_beside_nulls(spark):
    df = spark.createDataFrame([(2 ** 60 + 1,), (None,), (-2 ** 60,)], "v long").coalesce(1)
    assert mergeable_average("v").aggregate(df, None, ["v"]).first().average == 0.5
    assert reduce_values(df, "v", lambda a, b: a + b, "bigint").first().reduced == 1


def test_caller_aggregate_passes_many_keys_on_in_parts(spark):
    df = spark.range(30_000).selectExpr("id % 15000 AS k", "id AS v").coalesce(1)
    found = mergeable_average("v", rows_output="n").aggregate(df, ["k"], ["v"])
    assert found.selectExpr("count(*)", "min(n)", "max(n)", "sum(average)").first() == (15000, 2, 2, 15000 * 14999.5)


def test_hit_rate_estimates_pi_and_is_null_on_empty(spark):
    from tessera.functions import hashed_unit_coordinate
    ids = spark.range(0, 200000, 1, 4)
    x, y = hashed_unit_coordinate("id", 0), hashed_unit_coordinate("id", 8)
    row = hit_rate(ids, x * x + y * y <= 1.0, 4.0).first()
    assert row.rows == 200000 and abs(row.estimate - math.pi) < 0.02
    empty = hit_rate(spark.range(0), F.lit(True), 4.0).first()
    assert (empty.rows, empty.hits, empty.estimate) == (0, 0, None)
