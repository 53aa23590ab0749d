import datetime
import os
from collections import Counter

import pytest

from tessera.operators.udf import java_space_split
from tessera.sinks import StreamTable
from tessera.streaming import (
    await_finish,
    kafka_messages,
    replay_files,
    replay_messages,
    running_word_count,
    socket_lines,
    start_append_sink,
    start_table_sink,
    windowed_word_count,
)


def write_batch_file(spark, folder, rows, schema, index):
    path = f"{folder}/batch-{index:03d}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        if name.endswith(".parquet"):
            os.replace(f"{path}/{name}", f"{folder}/part-{index:03d}.parquet")
    return folder


LINES = [["the cat  sat", "", "   "], ["the\tdog", " a b", "the"], ["x y x", "the end "]]


def test_running_word_count_survives_restart(spark, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    table_root, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    expected = Counter()
    for i, batch in enumerate(LINES):
        write_batch_file(spark, src, [(v,) for v in batch], "value string", i)
        for v in batch:
            expected.update(java_space_split(v))
        lines = replay_files(spark, src, "value string", max_files_per_trigger=1)
        table = StreamTable(spark, table_root, ["word"])
        await_finish(start_table_sink(running_word_count(lines), table, ckpt, "update", state_partitions=2), 120)
        got = {r.word: r["count"] for r in table.read().collect()}
        assert got == dict(expected)


def test_window_validation_and_sliding_membership(spark, scratch):
    src = f"{scratch}/timed"
    os.makedirs(src)
    with pytest.raises(ValueError):
        windowed_word_count(spark.createDataFrame([], "value string, timestamp timestamp"), 5, 10)
    at10 = datetime.datetime(1970, 1, 1, 0, 0, 10, tzinfo=datetime.timezone.utc)
    write_batch_file(spark, src, [("w", at10)], "value string, timestamp timestamp", 0)
    lines = replay_files(spark, src, "value string, timestamp timestamp")
    counts = windowed_word_count(lines, 10, 5)
    table = StreamTable(spark, f"{scratch}/w")
    await_finish(start_table_sink(counts, table, f"{scratch}/wc", "complete", state_partitions=2), 120)
    starts = sorted(r.window_start.second for r in table.read().collect())
    assert starts == [5, 10]


# Made-up message log rows for the test: two topics, a repeated delivery, a null key,
# a tombstone and a payload that is not valid UTF-8.
MESSAGES = [
    ("t1", 0, 0, 1000, b"k1", b"hello world"),
    ("t1", 0, 1, 2000, b"k2", None),
    ("t1", 0, 1, 2000, b"k2", None),
    ("t1", 1, 0, 1500, None, b"no key"),
    ("t2", 0, 0, 3000, b"k1", b"bad \xff bytes"),
    ("t3", 2, 5, 4000, b"k3", b""),
]
MESSAGE_SCHEMA = "topic string, part_no int, msg_offset long, msg_ts timestamp, msg_key binary, msg_value binary"


def message_rows():
    return [(t, p, o, datetime.datetime.fromtimestamp(ms / 1000, tz=datetime.timezone.utc),
             None if k is None else bytearray(k), None if v is None else bytearray(v))
            for t, p, o, ms, k, v in MESSAGES]


@pytest.mark.parametrize("kind,topics,expected", [
    ("subscribe", "t1,t3", {("t1", 0), ("t1", 1), ("t3", 2)}),
    ("subscribePattern", "t[12]", {("t1", 0), ("t1", 1), ("t2", 0)}),
    ("assign", '{"t1": [1], "t2": [0]}', {("t1", 1), ("t2", 0)}),
])
def test_message_replay_selection(spark, scratch, kind, topics, expected):
    src = write_batch_file(spark, f"{scratch}/m", message_rows(), MESSAGE_SCHEMA, 0)
    stream = replay_messages(spark, src, kind, topics)
    out = f"{scratch}/out"
    query = start_append_sink(stream.select("topic", "partition"), out, f"{scratch}/c")
    await_finish(query, 120)
    assert {(r.topic, r.partition) for r in spark.read.parquet(out).collect()} == expected


def test_stream_message_ingest_is_exactly_once_across_restarts(spark, scratch):
    from tessera.plans.messages import stream_messages_to_table
    src = f"{scratch}/log"
    os.makedirs(src)
    rows = message_rows()
    out, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    for i, chunk in enumerate([rows[:3], rows[2:]]):
        write_batch_file(spark, src, chunk, MESSAGE_SCHEMA, i)
        os.makedirs(f"{src}/msg_log.parquet", exist_ok=True)
        os.replace(f"{src}/part-{i:03d}.parquet", f"{src}/msg_log.parquet/part-{i}.parquet")
        stream_messages_to_table(spark, src, out_path=out, checkpoint=ckpt)
    # Run again from the same checkpoint: nothing new, nothing repeated.
    result = stream_messages_to_table(spark, src, out_path=out, checkpoint=ckpt)
    got = sorted((r.topic, r.part_no, r.msg_offset, r.msg_key, r.text) for r in result.collect())
    assert got == [
        ("t1", 0, 0, "k1", "hello world"), ("t1", 0, 1, "k2", None), ("t1", 1, 0, None, "no key"),
        ("t2", 0, 0, "k1", "bad � bytes"), ("t3", 2, 5, "k3", ""),
    ]


def test_source_option_validation(spark):
    with pytest.raises(ValueError):
        kafka_messages(spark, "host:9092", "subscribeAll", "t1")
    with pytest.raises(ValueError):
        kafka_messages(spark, "host:9092", "assign", '["t1"]')
    with pytest.raises(ValueError):
        socket_lines(spark, "localhost", 0)
