"""Line-level operators: matching-line counts, matching-line lengths and file profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import contains_text, is_blank, utf16_length


def count_matching_lines(lines: DataFrame, needles: list[str], text_col: str = "value") -> DataFrame:
    """For each needle, how many lines contain it (case-sensitive substring).

    All needles are counted in one aggregate over one scan, so the input is read once
    however many needles are given. Output: ``needle, lines``.
    """
    counts = lines.agg(*[
        F.count_if(F.coalesce(contains_text(text_col, n), F.lit(False))).alias(f"n{i}")
        for i, n in enumerate(needles)
    ])
    pairs = F.array(*[
        F.struct(F.lit(n).alias("needle"), F.col(f"n{i}").alias("lines"))
        for i, n in enumerate(needles)
    ])
    return counts.select(F.inline(pairs))


def matching_line_length(lines: DataFrame, needles: list[str], text_col: str = "value") -> DataFrame:
    """Per needle: number of lines containing it and their total length in UTF-16 code
    units (null when no line matches). Output: ``needle, lines, total_length``."""
    aggs = []
    for i, n in enumerate(needles):
        hit = F.coalesce(contains_text(text_col, n), F.lit(False))
        aggs.append(F.count_if(hit).alias(f"c{i}"))
        aggs.append(F.sum(F.when(hit, utf16_length(text_col).cast("bigint"))).alias(f"s{i}"))
    totals = lines.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(n).alias("needle"), F.col(f"c{i}").alias("lines"),
                 F.col(f"s{i}").alias("total_length"))
        for i, n in enumerate(needles)
    ])
    return totals.select(F.inline(rows))


def line_profile(lines: DataFrame, by: str = "file_path", text_col: str = "value") -> DataFrame:
    """Per group: lines, blank lines (empty or only spaces), total and longest length in
    UTF-16 code units. A single hash aggregate with a map-side partial step."""
    length = utf16_length(text_col)
    return lines.groupBy(by).agg(
        F.count("*").alias("lines"),
        F.count_if(F.coalesce(is_blank(text_col), F.lit(False))).alias("blank_lines"),
        F.sum(length.cast("bigint")).alias("total_length"),
        F.max(length).alias("max_length"),
    )
