"""Jobs over a message log (``msg_log``: topic, part_no, msg_offset, msg_ts, msg_key,
msg_value): ingest audits, hourly volumes, key cardinality, compaction to the latest
record per key, exactly-once ingest, and word counts over payloads.

Delivery is at least once: a record (topic, part_no, msg_offset) may arrive more than
once, always as an identical row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.binary import decode_utf8
from tessera.operators.messages import (
    RECORD_ID,
    decode_messages,
    hourly_records,
    latest_per_key,
    live_keys,
    missing_offsets,
    partition_offsets,
    versions_per_key,
)
from tessera.operators.words import word_count
from tessera.runtime import fresh_path
from tessera.sinks.stream_tables import StreamTable, append_batch, appended_rows, not_stored
from tessera.sources.files import read_table
from tessera.streaming.queries import payload_word_count
from tessera.streaming.runner import await_finish, start_table_sink
from tessera.streaming.sources import MESSAGE_LOG_SCHEMA, replay_messages, table_stream, table_stream_path

MESSAGE_LOG = "msg_log"


def messages(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, MESSAGE_LOG, columns)


def message_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                   table: str = MESSAGE_LOG) -> DataFrame:
    """The message-log table of ``data_dir`` replayed as a stream."""
    return table_stream(spark, data_dir, table, MESSAGE_LOG_SCHEMA, max_files_per_trigger)


def msg_partition_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (topic, part_no): deliveries, records, offset range, missing offsets, repeats."""
    return partition_offsets(messages(spark, data_dir, ["topic", "part_no", "msg_offset"]))


MSG_PARTITION_OFFSETS_SQL = """
WITH r AS (SELECT topic, part_no, msg_offset, count(*) AS copies FROM msg_log GROUP BY ALL)
SELECT topic, part_no, sum(copies)::BIGINT AS deliveries, count(*)::BIGINT AS records,
       min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
       (max(msg_offset) - min(msg_offset) + 1 - count(*))::BIGINT AS missing,
       (sum(copies) - count(*))::BIGINT AS repeats
FROM r GROUP BY topic, part_no
"""


def missing_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to fetch again after an ingest with losses: each run of missing offsets inside a log partition,
    ``topic, part_no, first_missing, last_missing, missing``."""
    return missing_offsets(messages(spark, data_dir, RECORD_ID))


MISSING_OFFSET_RANGES_SQL = """
WITH n AS (SELECT topic, part_no, msg_offset, lead(msg_offset) OVER (PARTITION BY topic, part_no ORDER BY msg_offset) AS following FROM msg_log)
SELECT topic, part_no, msg_offset + 1 AS first_missing, following - 1 AS last_missing, following - msg_offset - 1 AS missing
FROM n WHERE following > msg_offset + 1
"""


def hourly_records_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records per topic and UTC hour of producer time:
    ``topic, hour_start, records, keyed_records, payload_bytes``."""
    return hourly_records(messages(spark, data_dir))


HOURLY_RECORDS_PER_TOPIC_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, part_no, msg_offset) * FROM msg_log)
SELECT topic, date_trunc('hour', msg_ts) AS hour_start, count(*)::BIGINT AS records,
       count(msg_key)::BIGINT AS keyed_records,
       CAST(sum(coalesce(octet_length(msg_value), 0)) AS BIGINT) AS payload_bytes
FROM d GROUP BY topic, date_trunc('hour', msg_ts)
"""


def approx_distinct_keys_per_topic(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per topic: exact row count and a HyperLogLog estimate of distinct non-null keys
    (compared as bytes): ``topic, records, keys_estimate``."""
    records = messages(spark, data_dir, ["topic", "msg_key"])
    return records.groupBy("topic").agg(
        F.count("*").alias("records"),
        F.approx_count_distinct("msg_key", rsd).cast("double").alias("keys_estimate"))


def compact_latest(records: DataFrame) -> DataFrame:
    """Batch compaction: the visible latest record per (topic, key)."""
    return live_keys(latest_per_key(records))


def compact_latest_per_key(spark: SparkSession, data_dir: str, table_root: str | None = None,
                           checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                           timeout_s: float | None = None) -> DataFrame:
    """Stream the message log into a keyed table, merging every micro-batch: a newer
    record updates its key, a new key is inserted, and a tombstone (null payload) as the
    latest record deletes the key. Latest means the greatest (msg_ts, part_no,
    msg_offset), whatever the arrival order. Returns the table's visible rows:
    ``topic, msg_key, msg_ts, part_no, msg_offset, text``.
    """
    table = StreamTable(spark, table_root or fresh_path(spark, "latest-per-key"), ["topic", "msg_key"],
                        ["msg_ts", "part_no", "msg_offset"])
    checkpoint = checkpoint or fresh_path(spark, "latest-per-key-checkpoint")
    stream = message_stream(spark, data_dir, max_files_per_trigger)
    keyed = stream.where(F.col("msg_key").isNotNull()).select(
        "topic", "msg_key", "msg_ts", "part_no", "msg_offset", "msg_value")
    query = start_table_sink(keyed, table, checkpoint, "append")
    await_finish(query, timeout_s)
    latest = table.read()
    return live_keys(latest) if latest is not None else compact_latest(spark.createDataFrame([], MESSAGE_LOG_SCHEMA))


MESSAGES_TABLE_SCHEMA = "part_no int, msg_offset bigint, msg_ts timestamp, msg_key string, text string, stream string, epoch bigint, topic string"


def append_new_records(batch: DataFrame, epoch: int, path: str) -> None:
    """Append the records of a micro-batch that no other one has stored, partitioned by topic.

    The stored records themselves tell which ones are new, so nothing has to be remembered
    beside them. Only their ids are read, and of each log partition only the offsets that the batch reaches."""
    stored = read_messages_table(batch.sparkSession, path)
    unique = not_stored(batch.dropDuplicates(RECORD_ID), epoch, stored, RECORD_ID)
    # In order of their offsets, so that readers can skip most of a file.
    append_batch(decode_messages(unique).sortWithinPartitions(*RECORD_ID), epoch, path, ["topic"])


def read_messages_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table that :func:`stream_messages_to_table` writes, with ``stream`` and ``epoch`` of each row's batch; None
    before the first batch."""
    return appended_rows(spark, path, MESSAGES_TABLE_SCHEMA)


def stream_messages_to_table(spark: SparkSession, data_dir: str, out_path: str | None = None,
                             checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                             timeout_s: float | None = None, table: str = MESSAGE_LOG) -> DataFrame:
    """Ingest the message log as a stream into a Parquet table partitioned by topic,
    exactly once: repeated deliveries are dropped within and across batches (see
    :func:`append_new_records`), and a restart resumes from the checkpoint. A new stream into the same table adds
    the records that it lacks."""
    out_path = out_path or fresh_path(spark, "messages-table")
    checkpoint = checkpoint or fresh_path(spark, "messages-table-checkpoint")
    stream = message_stream(spark, data_dir, max_files_per_trigger, table)
    query = (stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
             .foreachBatch(lambda batch, epoch: append_new_records(batch, epoch, out_path)).start())
    await_finish(query, timeout_s)
    written = read_messages_table(spark, out_path)
    if written is None:
        written = decode_messages(spark.createDataFrame([], MESSAGE_LOG_SCHEMA))
    return written.select("topic", "part_no", "msg_offset", "msg_ts", "msg_key", "text")


def tickets_with_latest_note(spark: SparkSession, data_dir: str, tickets: str = "ticket-text", notes: str = "app-notes") -> DataFrame:
    """Each record of one topic with the latest record that another topic had for the same key by then:
    ``part_no, msg_offset, msg_ts, text, note_ts, note_text``. A tombstone as the latest note means no note.

    A key's records are matched hour by hour. Each hour starts with the last note before it, so a key with very many records is not one
    task's work."""
    log = messages(spark, data_dir).where(F.col("topic").isin(tickets, notes)).dropDuplicates(RECORD_ID)
    is_note = F.col("topic") == notes
    note = F.struct("msg_ts", "part_no", "msg_offset", "msg_value")
    rows = log.select("msg_key", F.date_trunc("hour", "msg_ts").alias("hour"), F.when(is_note, note).alias("note"), F.when(~is_note, note).alias("ticket"),
                      "msg_ts", F.when(is_note, 0).otherwise(1).alias("rank"), "part_no", "msg_offset")
    keyed = rows.where("msg_key IS NOT NULL")
    hours = keyed.groupBy("msg_key", "hour").agg(F.max("note").alias("last_note"))
    before = F.last("last_note", ignorenulls=True).over(Window.partitionBy("msg_key").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    # Null times sort first.
    handed_on = hours.withColumn("note", before).where("note IS NOT NULL").select("msg_key", "hour", "note")
    so_far = Window.partitionBy("msg_key", "hour").orderBy("msg_ts", "rank", "part_no", "msg_offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = keyed.unionByName(handed_on, allowMissingColumns=True).withColumn("note", F.last("note", ignorenulls=True).over(so_far))
    found = matched.unionByName(rows.where("msg_key IS NULL").withColumn("note", F.lit(None).cast(rows.schema["note"].dataType))).where("ticket IS NOT NULL")
    return found.select("ticket.part_no", "ticket.msg_offset", "ticket.msg_ts", decode_utf8(F.col("ticket.msg_value")).alias("text"),
                        F.when(F.col("note.msg_value").isNotNull(), F.col("note.msg_ts")).alias("note_ts"), decode_utf8(F.col("note.msg_value")).alias("note_text"))


# Payloads as bytes, since DuckDB does not decode invalid UTF-8.
TICKETS_WITH_LATEST_NOTE_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, part_no, msg_offset) * FROM msg_log WHERE topic IN ('ticket-text', 'app-notes'))
SELECT t.part_no, t.msg_offset, t.msg_ts, t.msg_value AS text,
       CASE WHEN n.msg_value IS NOT NULL THEN n.msg_ts END AS note_ts, n.msg_value AS note_text
FROM d t LEFT JOIN d n ON n.topic = 'app-notes' AND n.msg_key = t.msg_key AND n.msg_ts <= t.msg_ts
WHERE t.topic = 'ticket-text'
QUALIFY row_number() OVER (PARTITION BY t.part_no, t.msg_offset ORDER BY n.msg_ts DESC NULLS LAST, n.part_no DESC, n.msg_offset DESC) = 1
"""


def key_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message log as a history table: every value of each key with the time it held, so that
    ``valid_from <= t AND (valid_to > t OR valid_to IS NULL)`` gives the table of :func:`compact_latest_per_key` as it was at any time t:
    ``topic, msg_key, valid_from, valid_to, part_no, msg_offset, text``."""
    return versions_per_key(messages(spark, data_dir))


# Keys and payloads as bytes, since DuckDB does not decode invalid UTF-8.
KEY_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, part_no, msg_offset) * FROM msg_log WHERE msg_key IS NOT NULL),
n AS (SELECT *, lead(msg_ts) OVER (PARTITION BY topic, msg_key ORDER BY msg_ts, part_no, msg_offset) AS valid_to FROM d)
SELECT topic, msg_key, msg_ts AS valid_from, valid_to, part_no, msg_offset, msg_value AS text FROM n WHERE msg_value IS NOT NULL
"""


def stream_message_word_count(spark: SparkSession, data_dir: str, subscribe_type: str = "subscribePattern",
                              topics: str = ".*", table_root: str | None = None,
                              checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                              timeout_s: float | None = None) -> DataFrame:
    """Running word count over message payloads of the topics chosen by ``assign``,
    ``subscribe`` or ``subscribePattern``; the complete count table is written after
    every trigger. Payloads are decoded as UTF-8 (invalid bytes become U+FFFD).
    Returns the final table: ``word, count``."""
    table = StreamTable(spark, table_root or fresh_path(spark, "message-word-count"))
    checkpoint = checkpoint or fresh_path(spark, "message-word-count-checkpoint")
    records = replay_messages(spark, table_stream_path(data_dir, MESSAGE_LOG), subscribe_type, topics,
                              max_files_per_trigger=max_files_per_trigger)
    counts = payload_word_count(records)
    query = start_table_sink(counts, table, checkpoint, "complete", state_partitions=spark.sparkContext.defaultParallelism)
    await_finish(query, timeout_s)
    found = table.read()
    return found if found is not None else spark.createDataFrame([], counts.schema)


def message_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of :func:`stream_message_word_count` over every delivered payload."""
    payloads = messages(spark, data_dir, ["msg_value"]).select(decode_utf8("msg_value").alias("value"))
    return word_count(payloads)
