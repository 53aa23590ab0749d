"""Operators over message-log records (topic, part_no, msg_offset, msg_ts, msg_key, msg_value)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.binary import byte_length, decode_utf8
from tessera.operators.neighbours import with_next
from tessera.sinks.stream_tables import latest_rows

RECORD_ID = ["topic", "part_no", "msg_offset"]


def decode_messages(records: DataFrame) -> DataFrame:
    """Decode key and payload as UTF-8 (invalid sequences become U+FFFD; null stays null)."""
    return records.select(
        "topic", "part_no", "msg_offset", "msg_ts",
        decode_utf8("msg_key").alias("msg_key"), decode_utf8("msg_value").alias("text"))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record id (topic, part_no, msg_offset): repeated deliveries are
    identical rows, so any copy stands for the record."""
    return records.dropDuplicates(RECORD_ID)


def partition_offsets(records: DataFrame) -> DataFrame:
    """Ingest audit per (topic, part_no): deliveries, distinct records, offset range,
    offsets missing inside the range and repeated deliveries.

    Two hash aggregates: first per (topic, part_no, msg_offset), which collapses repeats
    and is keyed finely enough that a hot partition spreads over many tasks, then per
    (topic, part_no) over the distinct offsets.
    """
    per_offset = records.groupBy(*RECORD_ID).agg(F.count("*").alias("copies"))
    audit = per_offset.groupBy("topic", "part_no").agg(
        F.sum("copies").alias("deliveries"), F.count("*").alias("records"),
        F.min("msg_offset").alias("min_offset"), F.max("msg_offset").alias("max_offset"))
    return audit.select(
        "topic", "part_no", F.col("deliveries").cast("bigint").alias("deliveries"), "records",
        "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
        (F.col("deliveries") - F.col("records")).cast("bigint").alias("repeats"))


def missing_offsets(records: DataFrame, offsets_per_block: int = 1_000_000) -> DataFrame:
    """The runs of offsets that each (topic, part_no) lacks between its first and its last record:
    ``topic, part_no, first_missing, last_missing, missing``. Repeated deliveries leave no gap."""
    found = with_next(records.select(*RECORD_ID), ["topic", "part_no"], ["msg_offset"], F.floor(F.col("msg_offset") / offsets_per_block))
    return found.select("topic", "part_no", (F.col("msg_offset") + 1).alias("first_missing"), (F.col("next.msg_offset") - 1).alias("last_missing")).where(
        "last_missing >= first_missing").withColumn("missing", F.col("last_missing") - F.col("first_missing") + 1)


def hourly_records(records: DataFrame) -> DataFrame:
    """Distinct records per topic and UTC hour of producer time, with keyed records and
    payload bytes. Late records count in the hour of their own timestamp.

    Copies of a record are identical, so each record is first reduced to fixed-width
    facts (hour, keyed, payload bytes) and de-duplicated with a hash aggregate on its id;
    the binary key and payload never enter an aggregation buffer, which would force a
    sort-based aggregate.
    """
    facts = records.select(
        *RECORD_ID,
        # Whole UTC hours from epoch seconds, whatever the session time zone.
        F.timestamp_seconds(F.floor(F.unix_seconds(F.col("msg_ts").cast("timestamp")) / 3600) * 3600)
        .alias("hour_start"),
        F.col("msg_key").isNotNull().cast("int").alias("keyed"),
        byte_length("msg_value").alias("payload_bytes"))
    distinct = facts.groupBy(*RECORD_ID).agg(
        F.max("hour_start").alias("hour_start"), F.max("keyed").alias("keyed"),
        F.max("payload_bytes").alias("payload_bytes"))
    return distinct.groupBy("topic", "hour_start").agg(
        F.count("*").alias("records"),
        F.sum("keyed").cast("bigint").alias("keyed_records"),
        F.sum("payload_bytes").cast("bigint").alias("payload_bytes"))


def latest_per_key(records: DataFrame) -> DataFrame:
    """Latest record per (topic, msg_key), greatest (msg_ts, part_no, msg_offset) winning.

    Keyless records are ignored. Tombstones (null payload) are kept as rows, flagged by
    a null ``msg_value``, so merging a later batch cannot revive a deleted key; use
    :func:`live_keys` for the visible table.
    """
    keyed = records.where(F.col("msg_key").isNotNull()).select(
        "topic", "msg_key", "msg_ts", "part_no", "msg_offset", "msg_value")
    return latest_rows(keyed, ["topic", "msg_key"], ["msg_ts", "part_no", "msg_offset"])


def live_keys(latest: DataFrame) -> DataFrame:
    """Visible rows of a latest-per-key table: tombstoned keys removed, key and payload decoded."""
    return latest.where(F.col("msg_value").isNotNull()).select(
        "topic", decode_utf8("msg_key").alias("msg_key"), "msg_ts", "part_no", "msg_offset",
        decode_utf8("msg_value").alias("text"))


def versions_per_key(records: DataFrame) -> DataFrame:
    """Every value that each (topic, msg_key) had, and how long:
    ``topic, msg_key, valid_from, valid_to, part_no, msg_offset, text``.

    A value holds from its own time until that of the key's next record in the order of :func:`latest_per_key`; ``valid_to`` is null
    for a current one. A tombstone ends a value and is none itself. Records without a key are ignored, and repeated
    deliveries count once."""
    order = ["msg_ts", "part_no", "msg_offset"]
    keyed = records.where("msg_key IS NOT NULL").select("topic", "msg_key", *order, "msg_value")
    found = with_next(keyed, ["topic", "msg_key"], order, F.date_trunc("hour", "msg_ts"))
    # Copies of a record follow each other; the last one has the next record.
    repeated = F.col("next").eqNullSafe(F.struct(*order))
    return found.where(F.col("msg_value").isNotNull() & ~repeated).select(
        "topic", decode_utf8("msg_key").alias("msg_key"), F.col("msg_ts").alias("valid_from"), F.col("next.msg_ts").alias("valid_to"),
        "part_no", "msg_offset", decode_utf8("msg_value").alias("text"))
