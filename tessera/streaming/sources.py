"""Stream sources: socket lines, Kafka messages, and file replay of tables.

File replay reads a folder as a file stream, which is how batch history is fed through
the same streaming queries (one micro-batch per ``max_files_per_trigger`` files).
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUBSCRIBE_TYPES = ("assign", "subscribe", "subscribePattern")


def socket_lines(spark: SparkSession, host: str, port: int, include_timestamp: bool = False) -> DataFrame:
    """Newline-delimited UTF-8 text from a TCP socket: ``value`` (and ``timestamp``, the
    arrival time, with ``include_timestamp``). The socket source keeps no replayable
    offsets, so use it for demos; a restart cannot recover lost lines."""
    if not 0 < int(port) < 65536:
        raise ValueError(f"invalid port: {port}")
    reader = spark.readStream.format("socket").option("host", host).option("port", int(port))
    if include_timestamp:
        reader = reader.option("includeTimestamp", True)
    return reader.load()


def _check_subscription(subscribe_type: str, topics: str) -> None:
    if subscribe_type not in SUBSCRIBE_TYPES:
        raise ValueError(f"subscribe_type must be one of {SUBSCRIBE_TYPES}, not {subscribe_type!r}")
    if not topics:
        raise ValueError("topics must not be empty")
    if subscribe_type == "assign":
        spec = json.loads(topics)
        if not isinstance(spec, dict) or not all(
                isinstance(p, list) and all(isinstance(i, int) for i in p) for p in spec.values()):
            raise ValueError('assign takes JSON like {"topic": [0, 1]}')
    if subscribe_type == "subscribePattern":
        re.compile(topics)


def kafka_messages(spark: SparkSession, bootstrap_servers: str, subscribe_type: str, topics: str,
                   starting_offsets: str | None = None, **options: str) -> DataFrame:
    """Kafka records chosen by ``assign`` (JSON of topic to partitions), ``subscribe``
    (comma-separated topics) or ``subscribePattern`` (a regular expression).

    Needs the ``spark-sql-kafka`` package on the classpath. Columns are Kafka's:
    key, value (binary), topic, partition, offset, timestamp, timestampType.
    """
    _check_subscription(subscribe_type, topics)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option(subscribe_type, topics))
    if starting_offsets:
        reader = reader.option("startingOffsets", starting_offsets)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def replay_files(spark: SparkSession, folder: str, schema: str, fmt: str = "parquet",
                 glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the files of ``folder`` as a stream under a declared schema.

    ``glob`` picks files by name (a file stream needs a folder, not a single file).
    Files added later are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder)


def table_stream_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir`` for a file stream.

    The braces make the path a glob, and a file stream accepts a glob whether it
    matches a single Parquet file or a folder of part files (a folder keeps being
    listed, so files added to it later are picked up).
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay table ``name`` of ``data_dir`` as a stream under a declared schema."""
    return replay_files(spark, table_stream_path(data_dir, name), schema,
                        max_files_per_trigger=max_files_per_trigger)


MESSAGE_LOG_SCHEMA = ("topic string, part_no int, msg_offset bigint, msg_ts timestamp, "
                      "msg_key binary, msg_value binary")


def replay_messages(spark: SparkSession, path: str, subscribe_type: str, topics: str,
                    glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay message-log files (a folder, or a path glob as from
    :func:`table_stream_path`) as a stream with Kafka's column names, selecting records
    with the same ``assign`` / ``subscribe`` / ``subscribePattern`` rules as Kafka
    (a pattern must match the whole topic name)."""
    _check_subscription(subscribe_type, topics)
    records = replay_files(spark, path, MESSAGE_LOG_SCHEMA, glob=glob,
                           max_files_per_trigger=max_files_per_trigger)
    if subscribe_type == "subscribe":
        chosen = F.col("topic").isin([t.strip() for t in topics.split(",") if t.strip()])
    elif subscribe_type == "subscribePattern":
        chosen = F.col("topic").rlike(f"^(?:{topics})$")
    else:
        spec = json.loads(topics)
        chosen = F.lit(False)
        for topic, parts in spec.items():
            chosen = chosen | ((F.col("topic") == topic) & F.col("part_no").isin(parts))
    return records.where(chosen).select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value"), "topic",
        F.col("part_no").alias("partition"), F.col("msg_offset").alias("offset"),
        F.col("msg_ts").alias("timestamp"))
