"""Structured Streaming: sources, transforms and sink runners."""

from tessera.streaming.queries import (
    parse_seconds,
    payload_word_count,
    running_word_count,
    timed_tokens,
    windowed_word_count,
)
from tessera.streaming.runner import (
    await_finish,
    drain_and_stop,
    start_append_sink,
    start_batch_append_sink,
    start_sink,
    start_table_sink,
    wait_for_consumed,
    wait_until,
)
from tessera.streaming.sources import (
    MESSAGE_LOG_SCHEMA,
    SUBSCRIBE_TYPES,
    kafka_messages,
    replay_files,
    replay_messages,
    socket_lines,
    table_stream,
    table_stream_path,
)

__all__ = [
    "MESSAGE_LOG_SCHEMA",
    "SUBSCRIBE_TYPES",
    "await_finish",
    "drain_and_stop",
    "kafka_messages",
    "parse_seconds",
    "payload_word_count",
    "replay_files",
    "replay_messages",
    "running_word_count",
    "socket_lines",
    "start_append_sink",
    "start_batch_append_sink",
    "start_sink",
    "start_table_sink",
    "table_stream",
    "table_stream_path",
    "timed_tokens",
    "wait_for_consumed",
    "wait_until",
    "windowed_word_count",
]
