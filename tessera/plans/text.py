"""Jobs over a corpus of text lines (table ``text_lines``: line_id, file_path, line_no, value)
and timed lines (``timed_lines``: value, ts).

Each job is a function of ``(spark, data_dir)`` returning a lazy DataFrame, where
``data_dir`` holds the tables as ``<name>.parquet``. Jobs that write take an output
path, or pick a fresh folder under the session's shared checkpoint folder.

The ``*_SQL`` constants state the same results in plain SQL over the tables (DuckDB
dialect), and are used as independent checks of the Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.binary import hashed_unit_coordinate
from tessera.functions.text import contains_text, utf16_length
from tessera.operators.aggregates import hit_rate as hit_rate_of
from tessera.operators.lines import count_matching_lines as count_matching
from tessera.operators.lines import line_profile
from tessera.operators.lines import matching_line_length as matching_length
from tessera.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from tessera.operators.udf import filter_values, flat_map_rows, java_space_split, map_values, utf16_units
from tessera.operators.words import explode_tokens as explode_tokens_of
from tessera.operators.words import split_to_array as split_lines
from tessera.operators.words import token_totals, top_words as top_words_of
from tessera.operators.words import word_count as count_words
from tessera.runtime import fresh_path
from tessera.sinks.files import write_key_value_lines
from tessera.sources.files import read_table, read_text

# The space tokeniser written in DuckDB SQL, for the SQL statements of results below.
TOKENS_SQL = ("CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] "
              "ELSE string_split(rtrim(value, ' '), ' ') END")
# UTF-16 length in DuckDB SQL: code points plus one per character outside the BMP.
UTF16_LENGTH_SQL = ("(length(value) + length(regexp_replace(value, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')))")


def lines_of(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "text_lines", columns or ["value"])


def word_count_files(spark: SparkSession, text_path: str) -> DataFrame:
    """Word count over the lines of the text files under ``text_path``: ``word, count``."""
    return count_words(read_text(spark, text_path))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count over the ``text_lines`` table: ``word, count``."""
    return count_words(lines_of(spark, data_dir))


WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({TOKENS_SQL}) AS word FROM text_lines)
GROUP BY word
"""


def word_count_export(spark: SparkSession, data_dir: str, out_path: str | None = None,
                      overwrite: bool = False) -> DataFrame:
    """Write the word count as 'word<TAB>count' text lines and return the written lines."""
    out_path = out_path or fresh_path(spark, "word-count-export")
    write_key_value_lines(word_count(spark, data_dir), "word", "count", out_path, sep="\t",
                          overwrite=overwrite)
    return read_text(spark, out_path).select(F.col("value").alias("line"))


WORD_COUNT_EXPORT_SQL = f"""
SELECT word || chr(9) || CAST(count(*) AS VARCHAR) AS line
FROM (SELECT unnest({TOKENS_SQL}) AS word FROM text_lines)
GROUP BY word
"""


def top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens: ``rank, word, count``."""
    return top_words_of(word_count(spark, data_dir), k).select(
        F.col("rank").cast("int").alias("rank"), "word", "count")


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word ASC) AS INTEGER) AS rank, word, count
FROM (SELECT word, count(*)::BIGINT AS count
      FROM (SELECT unnest({TOKENS_SQL}) AS word FROM text_lines) GROUP BY word)
ORDER BY count DESC, word ASC
LIMIT 20
"""


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per source file: ``file_path, word, count``."""
    return count_words(lines_of(spark, data_dir, ["file_path", "value"]), by=["file_path"])


WORD_COUNT_PER_FILE_SQL = f"""
SELECT file_path, word, count(*)::BIGINT AS count
FROM (SELECT file_path, unnest({TOKENS_SQL}) AS word FROM text_lines)
GROUP BY file_path, word
"""


def count_matching_lines(spark: SparkSession, data_dir: str, needles: tuple[str, ...] = ("a", "b")) -> DataFrame:
    """Lines containing each needle, all needles counted in one pass: ``needle, lines``."""
    return count_matching(lines_of(spark, data_dir), list(needles))


COUNT_MATCHING_LINES_SQL = """
SELECT 'a' AS needle, count(*) FILTER (WHERE contains(value, 'a'))::BIGINT AS lines FROM text_lines
UNION ALL
SELECT 'b', count(*) FILTER (WHERE contains(value, 'b'))::BIGINT FROM text_lines
"""


def matching_line_length(spark: SparkSession, data_dir: str, needles: tuple[str, ...] = ("Spark",)) -> DataFrame:
    """Per needle: lines containing it and their total UTF-16 length."""
    return matching_length(lines_of(spark, data_dir), list(needles))


MATCHING_LINE_LENGTH_SQL = f"""
SELECT 'Spark' AS needle, count(*)::BIGINT AS lines, sum({UTF16_LENGTH_SQL})::BIGINT AS total_length
FROM text_lines WHERE contains(value, 'Spark')
"""


def line_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, blank lines, total and longest UTF-16 length."""
    return line_profile(lines_of(spark, data_dir, ["file_path", "value"]))


LINE_LENGTH_STATS_SQL = f"""
SELECT file_path, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE rtrim(value, ' ') = '')::BIGINT AS blank_lines,
       sum({UTF16_LENGTH_SQL})::BIGINT AS total_length,
       max({UTF16_LENGTH_SQL})::INTEGER AS max_length
FROM text_lines GROUP BY file_path
"""


def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token: ``line_id, pos, token``."""
    return explode_tokens_of(lines_of(spark, data_dir, ["line_id", "value"]), keep=["line_id"],
                             token_col="token", pos_col="pos")


EXPLODE_TOKENS_SQL = f"""
SELECT line_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT line_id, {TOKENS_SQL} AS t FROM text_lines)
"""


def split_to_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line as an array of tokens: ``line_id, tokens``."""
    return split_lines(lines_of(spark, data_dir, ["line_id", "value"]), keep=["line_id"])


SPLIT_TO_ARRAY_SQL = f"SELECT line_id, {TOKENS_SQL} AS tokens FROM text_lines"


def count_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total tokens and exact distinct tokens: ``tokens, distinct_words``."""
    return token_totals(lines_of(spark, data_dir))


COUNT_DISTINCT_WORDS_SQL = f"""
SELECT count(*)::BIGINT AS tokens, count(DISTINCT word)::BIGINT AS distinct_words
FROM (SELECT unnest({TOKENS_SQL}) AS word FROM text_lines)
"""


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct tokens: ``distinct_estimate``."""
    return approx_distinct(explode_tokens_of(lines_of(spark, data_dir)), "word", rsd)


def approx_heavy_words(spark: SparkSession, data_dir: str, support: float = 0.01,
                       error: float = 0.005) -> DataFrame:
    """Tokens above ``support`` of all tokens, from bounded-memory summaries:
    ``word, count_estimate`` (overestimates by at most ``error`` of all tokens)."""
    found = heavy_hitters(explode_tokens_of(lines_of(spark, data_dir)), "word", support, error)
    return found.select(F.col("item").alias("word"), "count_estimate")


def approx_line_length_quantiles(spark: SparkSession, data_dir: str,
                                 quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of UTF-16 line length: ``q, length``."""
    lengths = lines_of(spark, data_dir).select(utf16_length("value").alias("length"))
    return approx_quantiles(lengths, "length", list(quantiles), value_name="length")


def udf_line_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's one-to-one function (UTF-16 length, declared ``int``) on every line."""
    return map_values(lines_of(spark, data_dir, ["line_id", "value"]), utf16_units, "int",
                      "value", "length", keep=["line_id"])


UDF_LINE_LENGTHS_SQL = f"SELECT line_id, CAST({UTF16_LENGTH_SQL} AS INTEGER) AS length FROM text_lines"


def _contains_a(line: str) -> bool:
    return "a" in line


def udf_filter_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines kept by a caller's predicate (here: contains 'a'): ``line_id, value``."""
    return filter_values(lines_of(spark, data_dir, ["line_id", "value"]), _contains_a, "value")


UDF_FILTER_LINES_SQL = "SELECT line_id, value FROM text_lines WHERE contains(value, 'a')"


def _timed_tokens(value, ts):
    return [(word, ts) for word in java_space_split(value)]


def explode_timed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's one-to-many function: each timed line to (token, line time) rows."""
    timed = read_table(spark, data_dir, "timed_lines", ["value", "ts"])
    return flat_map_rows(timed, _timed_tokens, "word string, ts timestamp", ["value", "ts"])


EXPLODE_TIMED_TOKENS_SQL = f"SELECT unnest({TOKENS_SQL}) AS word, ts FROM timed_lines"


def word_weights_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search index: each file's tokens with their count there, the number of files that
    have them, and count * ln(all files / those files): ``file_path, word, count, files, weight``."""
    lines = lines_of(spark, data_dir, ["file_path", "value"])
    total = lines.select(F.count_distinct("file_path")).first()[0]
    counts = count_words(lines, by=["file_path"])
    files = counts.groupBy("word").agg(F.count("*").alias("files"))
    weight = F.col("count") * F.ln(F.lit(float(total)) / F.col("files"))
    return counts.join(files, "word").select("file_path", "word", "count", "files", weight.alias("weight"))


WORD_WEIGHTS_PER_FILE_SQL = f"""
WITH c AS ({WORD_COUNT_PER_FILE_SQL}), f AS (SELECT word, count(*)::BIGINT AS files FROM c GROUP BY word)
SELECT file_path, word, count, files, count * ln((SELECT count(DISTINCT file_path) FROM text_lines)::DOUBLE / files) AS weight
FROM c JOIN f USING (word)
"""


def trending_words_per_hour(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` tokens of each UTC hour whose use rose most against the hour before:
    ``hour_start, rank, word, count, previous_count``."""
    timed = read_table(spark, data_dir, "timed_lines", ["value", "ts"])
    hours = timed.select(F.floor(F.unix_micros("ts") / 3_600_000_000).alias("hour"), "value")
    counts = count_words(hours, by=["hour"])
    # Each count also stands in the next hour as the one before, so one more sum brings both together.
    both = counts.select("hour", "word", "count", F.lit(0).cast("bigint").alias("previous_count")).union(
        counts.select(F.col("hour") + 1, "word", F.lit(0).cast("bigint"), "count"))
    rose = both.groupBy("hour", "word").agg(F.sum("count").alias("count"), F.sum("previous_count").alias("previous_count")).where("count > previous_count")
    order = Window.partitionBy("hour").orderBy(F.desc(F.col("count") - F.col("previous_count")), "word")
    ranked = rose.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "rank", "word", "count", "previous_count")


TRENDING_WORDS_PER_HOUR_SQL = f"""
WITH c AS (SELECT h, word, count(*)::BIGINT AS n FROM (
       SELECT date_trunc('hour', ts) AS h, unnest({TOKENS_SQL}) AS word FROM timed_lines) GROUP BY h, word),
r AS (SELECT c.h, c.word, c.n, coalesce(p.n, 0)::BIGINT AS before
      FROM c LEFT JOIN c AS p ON p.word = c.word AND p.h = c.h - INTERVAL 1 HOUR)
SELECT h AS hour_start, row_number() OVER (PARTITION BY h ORDER BY n - before DESC, word)::INTEGER AS rank, word,
       n AS count, before AS previous_count
FROM r WHERE n > before QUALIFY rank <= 10
"""


def hit_rate(spark: SparkSession, data_dir: str, scale: float = 4.0) -> DataFrame:
    """Share of hashed points (two MD5 draws per line id) inside the unit circle, times
    ``scale``; with scale 4 it estimates pi. ``rows, hits, estimate``."""
    ids = lines_of(spark, data_dir, ["line_id"])
    x = hashed_unit_coordinate("line_id", 0)
    y = hashed_unit_coordinate("line_id", 8)
    return hit_rate_of(ids, x * x + y * y <= 1.0, scale)


HIT_RATE_SQL = """
WITH p AS (
  SELECT ('0x' || substr(md5(CAST(line_id AS VARCHAR)), 1, 8))::UBIGINT / 2147483648.0 - 1 AS x,
         ('0x' || substr(md5(CAST(line_id AS VARCHAR)), 9, 8))::UBIGINT / 2147483648.0 - 1 AS y
  FROM text_lines)
SELECT count(*)::BIGINT AS rows, count(*) FILTER (WHERE x * x + y * y <= 1)::BIGINT AS hits,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE 4.0 * count(*) FILTER (WHERE x * x + y * y <= 1) / count(*) END AS estimate
FROM p
"""


def needle_filter(spark: SparkSession, data_dir: str, needle: str) -> DataFrame:
    """Lines containing ``needle``, as a built-in expression (pushed into the scan plan)."""
    return lines_of(spark, data_dir, ["line_id", "value"]).where(contains_text("value", needle))


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set phrases of the corpus. For each pair of neighbouring words of a line, how often it occurs and how many times as often
    as chance would have it: ``first_word, second_word, count, lift``. Words are the non-empty pieces between spaces."""
    words = F.filter(F.split("value", " "), lambda word: word != "")
    lines = read_table(spark, data_dir, "text_lines", ["value"]).select(words.alias("words")).where("size(words) > 1")
    pairs = lines.select(F.explode(F.arrays_zip(
        F.slice("words", F.lit(1), F.size("words") - 1).alias("first"), F.slice("words", F.lit(2), F.size("words") - 1).alias("second"))).alias("pair"))
    counts = pairs.groupBy(F.col("pair.first").alias("first_word"), F.col("pair.second").alias("second_word")).count()
    firsts = counts.groupBy(F.col("first_word").alias("first")).agg(F.sum("count").alias("of_first"))
    seconds = counts.groupBy(F.col("second_word").alias("second")).agg(F.sum("count").alias("of_second"))
    total = counts.agg(F.sum("count").cast("double")).scalar()
    return (counts.join(firsts, F.col("first_word") == F.col("first")).join(seconds, F.col("second_word") == F.col("second"))
            .select("first_word", "second_word", "count", (F.col("count") * total / (F.col("of_first").cast("double") * F.col("of_second"))).alias("lift")))


CORPUS_PHRASES_SQL = """
WITH w AS (SELECT list_filter(string_split(value, ' '), lambda x: x <> '') AS words FROM text_lines),
p AS (SELECT unnest(list_zip(words[:-2], words[2:])) AS pair FROM w WHERE len(words) > 1),
c AS (SELECT pair[1] AS first_word, pair[2] AS second_word, count(*)::BIGINT AS count FROM p GROUP BY ALL)
SELECT first_word, second_word, count,
       count * (sum(count) OVER ())::DOUBLE / ((sum(count) OVER (PARTITION BY first_word))::DOUBLE * sum(count) OVER (PARTITION BY second_word)) AS lift
FROM c
"""
