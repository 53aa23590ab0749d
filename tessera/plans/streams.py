"""Streaming jobs over timed text lines (``timed_lines``: value, ts) and people JSON
(``person_json``), plus the replayable event-time sessions.

Tables are replayed as file streams, so each job runs the same query it would run on a
socket or Kafka source (see :mod:`tessera.streaming.sources`). Every job writes to a
durable sink with a checkpoint and returns the sink's final contents.
"""

from __future__ import annotations

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.operators.people import parse_people_json
from tessera.operators.sessions import gap_sessions, session_updates
from tessera.plans.text import TOKENS_SQL
from tessera.runtime import fresh_path
from tessera.sinks.stream_tables import StreamTable, append_batch, appended_rows, not_stored
from tessera.sources.files import read_parquet, read_table
from tessera.streaming.queries import running_word_count, timed_tokens, windowed_word_count
from tessera.streaming.runner import (
    await_finish,
    start_append_sink,
    start_batch_append_sink,
    start_table_sink,
    wait_for_consumed,
    wait_until,
)
from tessera.streaming.sources import table_stream

TIMED_LINES_SCHEMA = "value string, ts timestamp"
ARRIVED_LINES_SCHEMA = "value string, event_ts timestamp, arrived_at timestamp"
PERSON_JSON_SCHEMA = "line_id bigint, value string"


def timed_line_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The timed-lines table replayed as a stream of (value, timestamp)."""
    stream = table_stream(spark, data_dir, "timed_lines", TIMED_LINES_SCHEMA, max_files_per_trigger)
    return stream.select("value", F.col("ts").alias("timestamp"))


def _complete_table(result: DataFrame, label: str, table_root: str | None, checkpoint: str | None,
                    timeout_s: float | None) -> DataFrame:
    spark = result.sparkSession
    table = StreamTable(spark, table_root or fresh_path(spark, label))
    query = start_table_sink(result, table, checkpoint or fresh_path(spark, f"{label}-checkpoint"), "complete",
                             state_partitions=spark.sparkContext.defaultParallelism)
    await_finish(query, timeout_s)
    return _or_empty(table.read(), result)


def _or_empty(table: DataFrame | None, like: DataFrame) -> DataFrame:
    """The table, or an empty one with the stream's schema when no batch ever ran."""
    return table if table is not None else like.sparkSession.createDataFrame([], like.schema)


def stream_word_count(spark: SparkSession, data_dir: str, table_root: str | None = None,
                      checkpoint: str | None = None, timeout_s: float | None = None) -> DataFrame:
    """Running word count over a stream of lines; the complete count table is emitted
    after every trigger. Returns the final table: ``word, count``."""
    lines = timed_line_stream(spark, data_dir).select("value")
    return _complete_table(running_word_count(lines), "stream-word-count", table_root, checkpoint, timeout_s)


STREAM_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({TOKENS_SQL}) AS word FROM timed_lines) GROUP BY word
"""


def stream_word_count_to_table(spark: SparkSession, data_dir: str, table_root: str | None = None,
                               checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                               timeout_s: float | None = None) -> DataFrame:
    """Running word count in update mode, upserting each batch's changed counts into a
    table keyed by word. Progress and counts live in the checkpoint, so a stopped query
    resumes where it stopped and every line counts exactly once. Returns the table."""
    table = StreamTable(spark, table_root or fresh_path(spark, "word-count-table"), ["word"])
    checkpoint = checkpoint or fresh_path(spark, "word-count-table-checkpoint")
    lines = timed_line_stream(spark, data_dir, max_files_per_trigger).select("value")
    counts = running_word_count(lines)
    query = start_table_sink(counts, table, checkpoint, "update", state_partitions=spark.sparkContext.defaultParallelism)
    await_finish(query, timeout_s)
    return _or_empty(table.read(), counts)


STREAM_WORD_COUNT_TO_TABLE_SQL = STREAM_WORD_COUNT_SQL


def stream_tumbling_count(spark: SparkSession, data_dir: str, window_seconds: float = 10,
                          timeout_s: float | None = None) -> DataFrame:
    """Token counts per tumbling window of arrival time, late rows never dropped:
    ``window_start, window_end, word, count``."""
    counts = windowed_word_count(timed_line_stream(spark, data_dir), window_seconds)
    return _complete_table(counts, "tumbling-count", None, None, timeout_s)


STREAM_TUMBLING_COUNT_SQL = f"""
WITH t AS (SELECT unnest({TOKENS_SQL}) AS word, epoch_ms(ts) AS ms FROM timed_lines)
SELECT make_timestamp((ms // 10000) * 10000000) AS window_start,
       make_timestamp((ms // 10000) * 10000000 + 10000000) AS window_end,
       word, count(*)::BIGINT AS count
FROM t GROUP BY ALL
"""


def stream_sliding_count(spark: SparkSession, data_dir: str, window_seconds: float = 10,
                         slide_seconds: float = 5, timeout_s: float | None = None) -> DataFrame:
    """Token counts per sliding window (a token counts in every window holding its time):
    ``window_start, window_end, word, count``."""
    counts = windowed_word_count(timed_line_stream(spark, data_dir), window_seconds, slide_seconds)
    return _complete_table(counts, "sliding-count", None, None, timeout_s)


STREAM_SLIDING_COUNT_SQL = f"""
WITH t AS (SELECT unnest({TOKENS_SQL}) AS word, epoch_ms(ts) AS ms FROM timed_lines),
w AS (SELECT word, unnest([(ms // 5000) * 5000, (ms // 5000) * 5000 - 5000]) AS start_ms FROM t)
SELECT make_timestamp(start_ms * 1000) AS window_start, make_timestamp(start_ms * 1000 + 10000000) AS window_end,
       word, count(*)::BIGINT AS count
FROM w GROUP BY ALL
"""


def stream_ordered_windows(spark: SparkSession, data_dir: str, window_seconds: float = 10,
                           slide_seconds: float = 5, table_root: str | None = None,
                           timeout_s: float | None = None) -> DataFrame:
    """Sliding-window counts, each complete table emitted sorted by window; the final
    table is returned in ascending ``window_start``."""
    counts = windowed_word_count(timed_line_stream(spark, data_dir), window_seconds, slide_seconds)
    ordered = counts.orderBy("window_start", "word")
    table = _complete_table(ordered, "ordered-windows", table_root, None, timeout_s)
    return table.orderBy("window_start", "word")


STREAM_ORDERED_WINDOWS_SQL = STREAM_SLIDING_COUNT_SQL


def stream_windowed_count_watermark(spark: SparkSession, data_dir: str, window_seconds: float = 10,
                                    slide_seconds: float = 5, watermark: str = "30 seconds",
                                    table_root: str | None = None, checkpoint: str | None = None,
                                    max_files_per_trigger: int | None = None,
                                    timeout_s: float | None = None) -> DataFrame:
    """Sliding-window counts in update mode with an event-time watermark: windows more
    than ``watermark`` behind the latest event time are finalised and their state
    freed, and rows arriving after that are dropped. Each batch's changed windows are
    upserted into a table keyed by (window_start, window_end, word)."""
    keys = ["window_start", "window_end", "word"]
    table = StreamTable(spark, table_root or fresh_path(spark, "watermarked-windows"), keys)
    checkpoint = checkpoint or fresh_path(spark, "watermarked-windows-checkpoint")
    lines = timed_line_stream(spark, data_dir, max_files_per_trigger)
    counts = windowed_word_count(lines, window_seconds, slide_seconds, watermark=watermark)
    query = start_table_sink(counts, table, checkpoint, "update", state_partitions=spark.sparkContext.defaultParallelism)
    await_finish(query, timeout_s)
    return _or_empty(table.read(), counts).select("window_start", "window_end", "word", "count")


def token_sessions_event_time(spark: SparkSession, data_dir: str, gap_seconds: int = 10) -> DataFrame:
    """Replayable sessions per token id by event time (gap ``gap_seconds``):
    ``id, session_start, session_end, duration_ms, num_events``."""
    timed = read_table(spark, data_dir, "timed_lines", ["value", "ts"])
    events = timed_tokens(timed.withColumnRenamed("ts", "timestamp"))
    return gap_sessions(events, "word", "ts", gap_seconds)


TOKEN_SESSIONS_EVENT_TIME_SQL = f"""
WITH t AS (SELECT unnest({TOKENS_SQL}) AS id, ts FROM timed_lines),
f AS (SELECT id, ts, CASE WHEN lag(ts) OVER (PARTITION BY id ORDER BY ts) IS NULL
                           OR epoch_ms(ts) - epoch_ms(lag(ts) OVER (PARTITION BY id ORDER BY ts)) >= 10000
                          THEN 1 ELSE 0 END AS starts FROM t),
s AS (SELECT id, ts, sum(starts) OVER (PARTITION BY id ORDER BY ts) AS sid FROM f)
SELECT id, min(ts) AS session_start, max(ts) AS session_end,
       (epoch_ms(max(ts)) - epoch_ms(min(ts)))::BIGINT AS duration_ms, count(*)::INTEGER AS num_events
FROM s GROUP BY id, sid
"""


def stream_sessions_event_time(spark: SparkSession, data_dir: str, gap_ms: int = 10_000, delay_s: int = 600,
                               out_path: str | None = None, checkpoint: str | None = None,
                               max_files_per_trigger: int | None = None, timeout_s: float | None = None) -> DataFrame:
    """Sessions per token id by event time, from lines as they arrive (``arrived_lines``).

    A line counts if it arrives within ``delay_s`` after its event and not before it. The watermark
    has the same delay, so a session is emitted once, when no line can reach it any more,
    and its state is freed. Files must arrive in order of their lines' arrival. Returns the emitted sessions
    and those still open when the input ends: ``id, session_start, session_end, duration_ms, num_events``."""
    out_path = out_path or fresh_path(spark, "event-sessions")
    checkpoint = checkpoint or fresh_path(spark, "event-sessions-checkpoint")
    lines = table_stream(spark, data_dir, "arrived_lines", ARRIVED_LINES_SCHEMA, max_files_per_trigger)
    waited = F.unix_micros("arrived_at") - F.unix_micros("event_ts")
    in_time = lines.where(waited.between(0, delay_s * 1_000_000))
    events = timed_tokens(in_time, ts_col="event_ts").withWatermark("ts", f"{delay_s} seconds")
    # Spark joins sessions that touch, but an event a whole gap later starts a new one.
    length = gap_ms * 1000 - 1
    sessions = events.groupBy("word", F.session_window("ts", f"{length} microseconds")).agg(F.count("*").alias("events"))
    query = start_append_sink(sessions, out_path, checkpoint, state_partitions=spark.sparkContext.defaultParallelism)
    await_finish(query, timeout_s)
    closed = spark.read.schema(sessions.schema).parquet(out_path)
    try:
        state = spark.read.format("statestore").load(checkpoint)
        still_open = state.select("value.word", "value.session_window", F.col("value.count").alias("events"))
    except SparkRuntimeException as error:
        if error.getCondition() != "STDS_COMMITTED_BATCH_UNAVAILABLE":
            raise
        still_open = closed.limit(0)  # no line has arrived yet
    start, end = F.unix_micros("session_window.start"), F.unix_micros("session_window.end") - length
    return closed.union(still_open).select(
        F.col("word").alias("id"), F.timestamp_micros(start).alias("session_start"), F.timestamp_micros(end).alias("session_end"),
        (F.floor(end / 1000) - F.floor(start / 1000)).alias("duration_ms"), F.col("events").cast("int").alias("num_events"))


STREAM_SESSIONS_EVENT_TIME_SQL = f"""
WITH t AS (SELECT unnest({TOKENS_SQL}) AS id, event_ts AS ts FROM arrived_lines
           WHERE event_ts <= arrived_at AND arrived_at - event_ts <= INTERVAL 10 MINUTE),
f AS (SELECT id, ts, coalesce(ts - lag(ts) OVER (PARTITION BY id ORDER BY ts) < INTERVAL 10 SECOND, false) AS joins FROM t),
s AS (SELECT id, ts, sum(CASE WHEN joins THEN 0 ELSE 1 END) OVER (PARTITION BY id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT id, min(ts) AS session_start, max(ts) AS session_end,
       (epoch_ms(max(ts)) - epoch_ms(min(ts)))::BIGINT AS duration_ms, count(*)::INTEGER AS num_events
FROM s GROUP BY id, sid
"""


HOUR = 3_600_000_000
MINUTE = 60_000_000


def peak_concurrent_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 10) -> DataFrame:
    """How many sessions of the live feed were open at once at the busiest moment of each UTC hour, and when that was first:
    ``hour_start, peak_sessions, peak_at``. A session is open from its first event to its last, both included.

    Openings and closings are added up minute by minute and then across the minutes of an hour, so a busy hour is not one task's work."""
    lines = read_table(spark, data_dir, "arrived_lines", ["value", "event_ts"])
    sessions = gap_sessions(timed_tokens(lines, ts_col="event_ts"), "word", "ts", gap_seconds).select(
        F.unix_micros("session_start").alias("start"), F.unix_micros("session_end").alias("end"))
    hour = lambda at: F.floor(F.col(at) / HOUR)
    reached = sessions.select("start", "end", F.explode(F.sequence(hour("start"), hour("end"))).alias("hour"))
    opened = F.struct(F.greatest("start", F.col("hour") * HOUR).alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed"))
    closed = F.struct(F.col("end").alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed"))
    changes = reached.select("hour", F.explode(F.when(hour("end") == F.col("hour"), F.array(opened, closed)).otherwise(F.array(opened))).alias("c"))
    moments = changes.groupBy("hour", F.floor(F.col("c.at") / MINUTE).alias("minute"), F.col("c.at").alias("at")).agg(
        F.sum("c.opened").alias("opened"), F.sum("c.closed").alias("closed"))
    # What closes at a moment is still open then.
    in_minute = Window.partitionBy("hour", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    open_now = F.sum(F.col("opened") - F.col("closed")).over(in_minute) + F.col("closed")
    minutes = moments.withColumn("open", open_now).groupBy("hour", "minute").agg(
        F.max(F.struct("open", (-F.col("at")).alias("at"))).alias("peak"), F.sum(F.col("opened") - F.col("closed")).alias("left"))
    before = F.coalesce(F.sum("left").over(Window.partitionBy("hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    peaks = minutes.withColumn("before", before).groupBy("hour").agg(
        F.max(F.struct((F.col("before") + F.col("peak.open")).alias("open"), F.col("peak.at").alias("at"))).alias("peak"))
    return peaks.select(F.timestamp_micros(F.col("hour") * HOUR).alias("hour_start"), F.col("peak.open").alias("peak_sessions"),
                        F.timestamp_micros(-F.col("peak.at")).alias("peak_at"))


PEAK_CONCURRENT_SESSIONS_SQL = f"""
WITH t AS (SELECT DISTINCT unnest({TOKENS_SQL}) AS id, epoch_us(event_ts) AS moment FROM arrived_lines),
f AS (SELECT id, moment, coalesce(moment - lag(moment) OVER (PARTITION BY id ORDER BY moment) < 10000000, false) AS joins FROM t),
g AS (SELECT id, moment, sum(CASE WHEN joins THEN 0 ELSE 1 END) OVER (PARTITION BY id ORDER BY moment) AS sid FROM f),
s AS (SELECT min(moment) AS first_at, max(moment) AS last_at FROM g GROUP BY id, sid),
h AS (SELECT first_at, last_at, unnest(range(first_at // 3600000000, last_at // 3600000000 + 1)) AS hour FROM s),
m AS (SELECT DISTINCT hour, greatest(first_at, hour * 3600000000) AS moment FROM h),
c AS (SELECT m.hour, m.moment, count(*) AS sessions FROM m JOIN h ON h.hour = m.hour AND h.first_at <= m.moment AND h.last_at >= m.moment GROUP BY ALL)
SELECT make_timestamp(hour * 3600000000) AS hour_start, sessions::BIGINT AS peak_sessions, make_timestamp(moment) AS peak_at
FROM c QUALIFY row_number() OVER (PARTITION BY hour ORDER BY sessions DESC, moment) = 1
"""


def watermark_delay_report(spark: SparkSession, data_dir: str, delays_s: tuple[int, ...] = (0, 1, 10, 60, 600, 3600, 10800)) -> DataFrame:
    """How many lines of the live feed a stream could lose at each watermark delay: ``delay_s, lines, lost_lines``. A line is lost
    if its event lies more than the delay before the latest event received until then.

    The latest event is found per minute of arrival and then handed on from minute to minute, so no task sees the whole feed."""
    lines = read_table(spark, data_dir, "arrived_lines", ["arrival_no", "event_ts", "arrived_at"]).select(
        "arrival_no", F.unix_micros("event_ts").alias("event"), F.unix_micros("arrived_at").alias("arrived"), F.floor(F.unix_micros("arrived_at") / MINUTE).alias("minute"))
    by_minute = lines.groupBy(F.col("minute").alias("of_minute")).agg(F.max("event").alias("latest"))
    earlier = by_minute.select("of_minute", F.max("latest").over(Window.orderBy("of_minute").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    in_minute = Window.partitionBy("minute").orderBy("arrived", "arrival_no").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.greatest(F.max("event").over(in_minute), "earlier")  # ignores nulls: the first line has nothing before it
    late = lines.join(earlier, F.col("minute") == F.col("of_minute")).select(F.coalesce(latest - F.col("event"), F.lit(0)).alias("late"))
    counts = late.agg(F.count("*").alias("lines"), *[F.count_if(F.col("late") > delay * 1_000_000).alias(f"lost_{i}") for i, delay in enumerate(delays_s)])
    rows = [F.struct(F.lit(delay).alias("delay_s"), F.col("lines"), F.col(f"lost_{i}").alias("lost_lines")) for i, delay in enumerate(delays_s)]
    return counts.select(F.inline(F.array(*rows)))


WATERMARK_DELAY_REPORT_SQL = """
WITH r AS (SELECT epoch_us(event_ts) AS event, max(epoch_us(event_ts)) OVER (ORDER BY arrived_at, arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
           FROM arrived_lines)
SELECT delay_s::INTEGER AS delay_s, count(event)::BIGINT AS lines, count(*) FILTER (latest - event > delay_s::BIGINT * 1000000)::BIGINT AS lost_lines
FROM (SELECT unnest([0, 1, 10, 60, 600, 3600, 10800]) AS delay_s) LEFT JOIN r ON true GROUP BY delay_s
"""


def _session_events(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    return timed_tokens(timed_line_stream(spark, data_dir, max_files_per_trigger))


def stream_session_updates(spark: SparkSession, data_dir: str, timeout_ms: int = 10_000,
                           out_path: str | None = None, checkpoint: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Each token is a session id; per id the stream keeps event count, start and end and
    emits one update per active id per batch. Processes the data available now, then
    stops. Returns every emitted update: ``id, duration_ms, num_events, expired``."""
    out_path = out_path or fresh_path(spark, "session-updates")
    checkpoint = checkpoint or fresh_path(spark, "session-updates-checkpoint")
    updates = session_updates(_session_events(spark, data_dir, max_files_per_trigger), "word", "ts", timeout_ms)
    query = start_batch_append_sink(updates, out_path, checkpoint, "update", trigger="1 second",
                                    state_partitions=spark.sparkContext.defaultParallelism)
    try:
        wait_for_consumed(query)
    finally:
        query.stop()
    return read_parquet(spark, out_path).select("id", "duration_ms", "num_events", "expired")


def stream_session_expiry(spark: SparkSession, data_dir: str, timeout_ms: int = 10_000,
                          out_path: str | None = None, checkpoint: str | None = None,
                          deadline_s: float | None = None) -> DataFrame:
    """As :func:`stream_session_updates`, then keeps the query running until every
    session has been idle for ``timeout_ms`` of processing time, so each id emits a last
    row with ``expired = true`` and its state is freed. Returns all emitted rows; a deadline
    that passes first is an error."""
    out_path = out_path or fresh_path(spark, "session-expiry")
    checkpoint = checkpoint or fresh_path(spark, "session-expiry-checkpoint")
    updates = session_updates(_session_events(spark, data_dir, None), "word", "ts", timeout_ms)
    query = start_batch_append_sink(updates, out_path, checkpoint, "update", trigger="500 milliseconds",
                                    state_partitions=spark.sparkContext.defaultParallelism)

    def all_expired() -> bool:
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query failed: {error}")
        progress = query.lastProgress
        return bool(progress) and all(op["numRowsTotal"] == 0 for op in progress["stateOperators"])

    try:
        wait_for_consumed(query, deadline_s)
        if not wait_until(all_expired, deadline_s, poll_s=0.5):
            raise TimeoutError(f"sessions are still open after {deadline_s} s")
    finally:
        query.stop()
    return read_parquet(spark, out_path).select("id", "duration_ms", "num_events", "expired")


def stream_people_json_ingest(spark: SparkSession, data_dir: str, table_path: str | None = None,
                              checkpoint: str | None = None,
                              max_files_per_trigger: int | None = None, timeout_s: float | None = None) -> DataFrame:
    """Ingest people records arriving as files in a folder, read as a file stream under
    a declared schema (line_id, value). Each batch is parsed once: valid rows are
    appended under ``outcome=clean`` (``line_id, name, age, city, state``), invalid
    lines under ``outcome=quarantine`` with their line id, raw text and reason. A repeated
    batch replaces its own rows, and lines that the table already has are left out, so each line lands exactly
    once across restarts and in a second stream over the same files.
    Returns the clean table (see :func:`read_people_stream_quarantine` for the rest)."""
    table_path = table_path or fresh_path(spark, "people-stream")
    checkpoint = checkpoint or fresh_path(spark, "people-stream-checkpoint")
    arriving = table_stream(spark, data_dir, "person_json", PERSON_JSON_SCHEMA, max_files_per_trigger)
    parsed = parse_people_json(arriving, keep=["line_id"], fields=["name", "age", "city", "state"])
    outcome = F.when(F.col("valid"), F.lit("clean")).otherwise(F.lit("quarantine"))
    rows = parsed.select("line_id", "name", "age", "city", "state",
                         F.when(~F.col("valid"), F.col("raw_value")).alias("raw_value"), "error",
                         outcome.alias("outcome"))

    stored = StructType([*rows.schema, StructField("stream", StringType()), StructField("epoch", LongType())])

    def write_batch(batch: DataFrame, epoch: int) -> None:
        new = not_stored(batch, epoch, appended_rows(batch.sparkSession, table_path, stored), ["line_id"])
        append_batch(new, epoch, table_path, ["outcome"])

    query = (rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
             .foreachBatch(write_batch).trigger(availableNow=True).start())
    await_finish(query, timeout_s)
    written = _or_empty(appended_rows(spark, table_path, stored), rows)
    return written.where(F.col("outcome") == "clean").select("line_id", "name", "age", "city", "state")


def read_people_stream_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    """Quarantined lines of :func:`stream_people_json_ingest`: ``line_id, raw_value, error``."""
    return read_parquet(spark, table_path).where(F.col("outcome") == "quarantine").select(
        "line_id", "raw_value", "error")
