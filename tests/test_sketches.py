import math
import random
from collections import Counter


from tessera.operators import approx_distinct, approx_quantiles, heavy_hitters


def skewed_items(n=40000, seed=3):
    rng = random.Random(seed)
    items = []
    for i in range(n):
        r = rng.random()
        if r < 0.33:
            items.append("hot")
        elif r < 0.40:
            items.append("warm")
        elif r < 0.408:
            items.append("edge")
        else:
            items.append(f"w{rng.randint(0, 5000)}")
    return items


def test_heavy_hitters_guarantees(spark):
    items = skewed_items()
    df = spark.createDataFrame([(w,) for w in items], "word string").repartition(6)
    n = len(items)
    truth = Counter(items)
    got = {r.item: r.count_estimate for r in heavy_hitters(df, "word", 0.01, 0.005).collect()}
    for word, count in truth.items():
        if count > 0.01 * n:
            assert word in got
        if count <= 0.005 * n:
            assert word not in got
    for word, estimate in got.items():
        assert truth[word] <= estimate <= truth[word] + 0.005 * n


def test_approx_distinct_within_five_percent(spark):
    rng = random.Random(5)
    values = [f"t{rng.randint(0, 30000)}" for _ in range(60000)] + [None] * 10
    df = spark.createDataFrame([(v,) for v in values], "word string")
    exact = len({v for v in values if v is not None})
    estimate = approx_distinct(df, "word").first().distinct_estimate
    assert abs(estimate - exact) <= 0.05 * exact
    again = approx_distinct(df.repartition(5), "word").first().distinct_estimate
    assert again == estimate


def test_approx_quantiles_rank_condition(spark):
    rng = random.Random(9)
    values = [rng.choice([0, 0, 0, rng.randint(1, 20), rng.randint(1, 20000)]) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "length int")
    ordered = sorted(values)
    n = len(values)
    for row in approx_quantiles(df, "length", [0.5, 0.9, 0.99], value_name="length").collect():
        target = math.ceil(row.q * n)
        lo = ordered.index(row.length) + 1
        hi = n - ordered[::-1].index(row.length)
        assert row.length in values
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
