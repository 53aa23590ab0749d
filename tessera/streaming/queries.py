"""Streaming transforms. They are the batch operators applied to streaming DataFrames,
plus time windows; sinks and triggers are chosen by the caller (see ``runner``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.binary import decode_utf8
from tessera.functions.text import tokens
from tessera.operators.words import word_count


def parse_seconds(duration: str | int | float) -> float:
    """Seconds of a duration given as a number or as '<n> seconds|minutes|hours'."""
    if isinstance(duration, (int, float)):
        return float(duration)
    amount, _, unit = duration.strip().partition(" ")
    factor = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
    unit = unit.strip().rstrip("s") or "second"
    if unit not in factor:
        raise ValueError(f"unknown duration unit in {duration!r}")
    return float(amount) * factor[unit]


def running_word_count(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Count per token since the start of the stream (a stateful aggregate)."""
    return word_count(lines, text_col)


def payload_word_count(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Running word count over message payloads (binary ``value`` as Kafka delivers it,
    or as :func:`tessera.streaming.replay_messages` replays it). Payloads are decoded as
    UTF-8 with invalid sequences replaced; a null payload gives no tokens."""
    return running_word_count(messages.select(decode_utf8(value_col).alias("value")))


def timed_tokens(lines: DataFrame, text_col: str = "value", ts_col: str = "timestamp") -> DataFrame:
    """One row per token with its line's timestamp: ``word, ts``."""
    return lines.select(F.explode(tokens(text_col)).alias("word"), F.col(ts_col).alias("ts"))


def windowed_word_count(lines: DataFrame, window_seconds: float, slide_seconds: float | None = None,
                        text_col: str = "value", ts_col: str = "timestamp",
                        watermark: str | None = None) -> DataFrame:
    """Token counts per time window: tumbling without a slide, sliding with one.

    Windows are half-open ``[start, start + size)`` with starts at multiples of the
    slide from the epoch. A slide larger than the size is rejected before any data is
    read. With ``watermark`` (for example ``"30 seconds"``) rows later than the
    watermark are dropped and finished windows' state is freed (append or update mode).
    Output: ``window_start, window_end, word, count``.
    """
    size = parse_seconds(window_seconds)
    slide = size if slide_seconds is None else parse_seconds(slide_seconds)
    if size <= 0 or slide <= 0:
        raise ValueError("window size and slide must be positive")
    if slide > size:
        raise ValueError(f"slide ({slide} s) must not exceed window size ({size} s)")
    events = timed_tokens(lines, text_col, ts_col)
    if watermark:
        events = events.withWatermark("ts", watermark)
    window = F.window("ts", f"{int(size * 1000)} milliseconds", f"{int(slide * 1000)} milliseconds")
    counts = events.groupBy(window.alias("window"), "word").count()
    return counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         "word", "count")
