from collections import Counter

from pyspark.sql import functions as F

from tessera.operators import (
    count_matching_lines,
    explode_tokens,
    line_profile,
    matching_line_length,
    split_to_array,
    token_totals,
    top_words,
    word_count,
)
from tessera.operators.udf import java_space_split, utf16_units

# Invented prose with the awkward cases: blank lines, runs of spaces, tabs, case and
# punctuation variants, accents in both Unicode forms, an emoji, a null line.
PROSE = [
    ("f1", "Spark is a fast engine; the engine runs on a cluster"),
    ("f1", ""),
    ("f1", "   "),
    ("f1", "the  the\tthe The the,"),
    ("f1", " leading and trailing spaces  "),
    ("f2", "café café café \U0001F600 emoji"),
    ("f2", "a b c a b c"),
    ("f2", ""),
    ("f3", "Spark Spark spark"),
    ("f3", None),
    ("f3", "tab\tend\t"),
]


def lines_df(spark, partitions=3):
    return spark.createDataFrame(PROSE, "file_path string, value string").repartition(partitions)


def brute_counts(rows):
    c = Counter()
    for _, v in rows:
        c.update(java_space_split(v))
    return c


def test_word_count_matches_brute_force_and_partitioning(spark):
    expected = brute_counts(PROSE)
    for parts in (1, 3, 7):
        got = {r.word: r["count"] for r in word_count(lines_df(spark, parts)).collect()}
        assert got == dict(expected)
    assert sum(expected.values()) == token_totals(lines_df(spark)).first().tokens


def test_word_count_per_file_sums_to_overall(spark):
    per_file = word_count(lines_df(spark), by=["file_path"])
    summed = {r.word: r.total for r in per_file.groupBy("word").agg(F.sum("count").alias("total")).collect()}
    assert summed == dict(brute_counts(PROSE))
    f3 = {r.word: r["count"] for r in per_file.where("file_path = 'f3'").collect()}
    assert f3 == {"Spark": 2, "spark": 1, "tab\tend\t": 1}


def test_token_totals_counts_empty_token(spark):
    row = token_totals(lines_df(spark)).first()
    expected = brute_counts(PROSE)
    assert (row.tokens, row.distinct_words) == (sum(expected.values()), len(expected))
    assert expected[""] > 0


def test_token_totals_on_empty_input(spark):
    empty = spark.createDataFrame([], "value string")
    row = token_totals(empty).first()
    assert (row.tokens, row.distinct_words) == (0, 0)


def test_top_words_orders_by_count_then_code_point(spark):
    counts = spark.createDataFrame([("b", 3), ("a", 3), ("B", 3), ("z", 9), ("c", 1)], "word string, count bigint")
    got = [tuple(r) for r in top_words(counts, 4).collect()]
    assert got == [(1, "z", 9), (2, "B", 3), (3, "a", 3), (4, "b", 3)]
    assert top_words(counts, 50).count() == 5


def test_explode_tokens_positions(spark):
    df = spark.createDataFrame([(1, " a  b"), (2, ""), (3, "   "), (4, None)], "line_id long, value string")
    got = [tuple(r) for r in explode_tokens(df, keep=["line_id"], token_col="token", pos_col="pos").collect()]
    assert sorted(got) == [(1, 0, ""), (1, 1, "a"), (1, 2, ""), (1, 3, "b"), (2, 0, "")]


def test_split_to_array_keeps_null_line_null(spark):
    df = spark.createDataFrame([(1, "a  b"), (2, None)], "line_id long, value string")
    got = {r.line_id: r.tokens for r in split_to_array(df, keep=["line_id"]).collect()}
    assert got == {1: ["a", "", "b"], 2: None}


def test_count_matching_lines_case_sensitive_once_per_line(spark):
    got = {r.needle: r.lines for r in count_matching_lines(lines_df(spark), ["a", "b", "Spark", "zzz"]).collect()}
    values = [v for _, v in PROSE if v is not None]
    for needle in ("a", "b", "Spark", "zzz"):
        assert got[needle] == sum(needle in v for v in values)


def test_matching_line_length_uses_utf16_units(spark):
    got = {r.needle: (r.lines, r.total_length) for r in
           matching_line_length(lines_df(spark), ["emoji", "Spark", "nothing here"]).collect()}
    values = [v for _, v in PROSE if v is not None]
    for needle in ("emoji", "Spark"):
        hits = [v for v in values if needle in v]
        assert got[needle] == (len(hits), sum(utf16_units(v) for v in hits))
    assert got["nothing here"] == (0, None)


def test_line_profile_per_file(spark):
    got = {r.file_path: (r.lines, r.blank_lines, r.total_length, r.max_length)
           for r in line_profile(lines_df(spark)).collect()}
    f1 = [v for f, v in PROSE if f == "f1"]
    assert got["f1"] == (len(f1), 2, sum(utf16_units(v) for v in f1), max(utf16_units(v) for v in f1))
    assert got["f3"][0] == 3 and got["f3"][1] == 0


def test_sort_splitting_ties_spreads_a_hot_key(spark):
    from pyspark.sql import functions as F

    from tessera.operators import sort_splitting_ties
    df = spark.range(0, 60000).select(
        F.when(F.col("id") % 3 == 0, F.lit(None)).when(F.col("id") % 3 == 1, F.lit(0)).otherwise(F.col("id")).alias("k"))
    ordered = sort_splitting_ties(df, F.col("k").asc_nulls_first())
    keys = [r.k for r in ordered.collect()]
    assert keys == sorted(keys, key=lambda k: (k is not None, k))
    # Small test data would otherwise be coalesced into one partition.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in ordered.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(sizes) < 0.5 * 60000
