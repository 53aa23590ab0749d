"""Streams fed one file per micro-batch, to check behaviour that only shows across
batches: watermarks, merges of late records, restarts."""

import datetime
import os
import shutil
import time

import pytest

from tessera.plans import messages, streams
from tessera.sinks.stream_tables import StreamTable, appended_rows, append_batch, not_stored

UTC = datetime.timezone.utc


def add_part(spark, table_dir, rows, schema, index):
    """Write one Parquet part file into ``table_dir`` with a modification time after the
    previous parts, so a file stream reads the parts in order."""
    os.makedirs(table_dir, exist_ok=True)
    tmp = f"{table_dir}-tmp-{index}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    name = next(n for n in os.listdir(tmp) if n.endswith(".parquet"))
    target = f"{table_dir}/part-{index:03d}.parquet"
    os.replace(f"{tmp}/{name}", target)
    stamp = time.time() - 1000 + index * 10
    os.utime(target, (stamp, stamp))


def at(seconds):
    return datetime.datetime.fromtimestamp(seconds, tz=UTC)


def test_watermark_drops_too_late_rows(spark, scratch):
    data = f"{scratch}/data"
    schema = "value string, ts timestamp"
    add_part(spark, f"{data}/timed_lines.parquet", [("a", at(100)), ("b", at(101))], schema, 0)
    add_part(spark, f"{data}/timed_lines.parquet", [("c", at(200))], schema, 1)
    add_part(spark, f"{data}/timed_lines.parquet", [("d", at(201))], schema, 2)
    # Input is judged against the watermark of the batch before, here 200 - 30 seconds.
    add_part(spark, f"{data}/timed_lines.parquet", [("late", at(104)), ("e", at(202))], schema, 3)
    table = streams.stream_windowed_count_watermark(spark, data, watermark="30 seconds", max_files_per_trigger=1,
                                                     table_root=f"{scratch}/t", checkpoint=f"{scratch}/c")
    words = {r.word for r in table.collect()}
    assert {"a", "b", "c", "d", "e"} <= words and "late" not in words
    counts = {(r.word, r.window_start): r["count"] for r in table.collect()}
    assert counts[("a", at(100).replace(tzinfo=None))] == 1 and counts[("a", at(95).replace(tzinfo=None))] == 1


def test_compaction_across_batches(spark, scratch):
    data = f"{scratch}/data"
    schema = "topic string, part_no int, msg_offset long, msg_ts timestamp, msg_key binary, msg_value binary"
    log = f"{data}/msg_log.parquet"
    # Made-up message records.
    add_part(spark, log, [("t", 0, 1, at(50), bytearray(b"k1"), bytearray(b"v1")),
                          ("t", 0, 2, at(60), bytearray(b"k2"), bytearray(b"v2"))], schema, 0)
    add_part(spark, log, [("t", 1, 7, at(40), bytearray(b"k1"), bytearray(b"older")),
                          ("t", 0, 3, at(70), bytearray(b"k2"), None),
                          ("t", 0, 4, at(80), bytearray(b"k3"), bytearray(b"v3"))], schema, 1)
    add_part(spark, log, [("t", 0, 1, at(50), bytearray(b"k1"), bytearray(b"v1")),
                          ("t", 2, 0, at(65), bytearray(b"k2"), bytearray(b"stale"))], schema, 2)
    table = messages.compact_latest_per_key(spark, data, table_root=f"{scratch}/t", checkpoint=f"{scratch}/c",
                                            max_files_per_trigger=1)
    got = sorted((r.msg_key, r.text, r.msg_offset) for r in table.collect())
    assert got == [("k1", "v1", 1), ("k3", "v3", 4)]


def test_people_stream_lands_each_line_once_across_restarts(spark, scratch):
    data = f"{scratch}/data"
    folder = f"{data}/person_json.parquet"
    schema = "line_id long, value string"
    # Made-up people lines, one of them truncated.
    add_part(spark, folder, [(1, '{"name":"Ann","age":30}'), (2, '{"name":"Bo"')], schema, 0)
    kwargs = dict(table_path=f"{scratch}/people", checkpoint=f"{scratch}/c")
    first = streams.stream_people_json_ingest(spark, data, **kwargs)
    assert [r.line_id for r in first.collect()] == [1]
    add_part(spark, folder, [(3, '{"name":"Cy","address":{"city":"Oslo"}}')], schema, 1)
    again = streams.stream_people_json_ingest(spark, data, **kwargs)
    assert sorted((r.line_id, r.name, r.age, r.city) for r in again.collect()) == [
        (1, "Ann", 30, None), (3, "Cy", None, "Oslo")]
    quarantine = streams.read_people_stream_quarantine(spark, f"{scratch}/people").collect()
    assert [(r.line_id, r.raw_value) for r in quarantine] == [(2, '{"name":"Bo"')]


def before_last_commit(checkpoint):
    """A copy of a checkpoint as it is if the job dies after its sink has taken the last batch."""
    last = max(int(name) for name in os.listdir(f"{checkpoint}/commits") if name.isdigit())
    return shutil.copytree(checkpoint, f"{checkpoint}-crashed", ignore=lambda folder, names: [
        n for n in names if folder.endswith("/commits") and n.strip(".").split(".")[0] == str(last)])


def test_a_batch_that_only_the_table_has_runs_again(spark, scratch):
    data, schema = f"{scratch}/data", "value string, ts timestamp"
    add_part(spark, f"{data}/timed_lines.parquet", [("a b", at(1)), ("a", at(2))], schema, 0)
    for job, root in ((streams.stream_word_count, "whole"), (streams.stream_word_count_to_table, "keyed")):
        job(spark, data, table_root=f"{scratch}/{root}", checkpoint=f"{scratch}/{root}-c")
    checkpoints = [before_last_commit(f"{scratch}/{root}-c") for root in ("whole", "keyed")]
    add_part(spark, f"{data}/timed_lines.parquet", [("a c", at(3))], schema, 1)
    for job, root, checkpoint in zip((streams.stream_word_count, streams.stream_word_count_to_table), ("whole", "keyed"), checkpoints):
        found = job(spark, data, table_root=f"{scratch}/{root}", checkpoint=checkpoint)
        assert {r.word: r["count"] for r in found.collect()} == {"a": 3, "b": 1, "c": 1}


def test_a_second_stream_adds_to_a_table_or_is_refused(spark, scratch):
    data = f"{scratch}/data"
    add_part(spark, f"{data}/timed_lines.parquet", [("a b", at(1))], "value string, ts timestamp", 0)
    people = [(1, '{"name":"Ann"}'), (2, "broken")]  # made-up people lines
    add_part(spark, f"{data}/person_json.parquet", people, "line_id long, value string", 0)
    schema = "topic string, part_no int, msg_offset long, msg_ts timestamp, msg_key binary, msg_value binary"
    add_part(spark, f"{data}/msg_log.parquet", [("t", 0, 1, at(5), bytearray(b"k1"), bytearray(b"v1"))], schema, 0)
    streams.stream_word_count_to_table(spark, data, table_root=f"{scratch}/words")
    with pytest.raises(Exception, match="state of another stream"):
        streams.stream_word_count_to_table(spark, data, table_root=f"{scratch}/words")
    assert StreamTable(spark, f"{scratch}/words", ["word"]).read().count() == 2
    streams.stream_people_json_ingest(spark, data, f"{scratch}/people")
    messages.stream_messages_to_table(spark, data, f"{scratch}/log")
    messages.compact_latest_per_key(spark, data, f"{scratch}/latest")
    # New streams, without the first ones' checkpoints, over the old input and more.
    add_part(spark, f"{data}/person_json.parquet", [(3, '{"name":"Bo"}')], "line_id long, value string", 1)
    add_part(spark, f"{data}/msg_log.parquet", [("t", 0, 2, at(6), bytearray(b"k2"), bytearray(b"v2"))], schema, 1)
    assert sorted(r.name for r in streams.stream_people_json_ingest(spark, data, f"{scratch}/people").collect()) == ["Ann", "Bo"]
    assert streams.read_people_stream_quarantine(spark, f"{scratch}/people").count() == 1
    assert sorted(r.text for r in messages.stream_messages_to_table(spark, data, f"{scratch}/log").collect()) == ["v1", "v2"]
    assert sorted(r.text for r in messages.compact_latest_per_key(spark, data, f"{scratch}/latest").collect()) == ["v1", "v2"]
    for _ in range(2):
        updates = streams.stream_session_updates(spark, data, timeout_ms=600_000, out_path=f"{scratch}/sessions")
    assert sorted(r.id for r in updates.collect()) == ["a", "a", "b", "b"]


def test_only_stored_files_that_a_batch_reaches_are_compared(spark, scratch):
    """One log partition starts at offset 0 and another is far ahead: its old files are left alone."""
    ids, schema = ["topic", "part_no", "msg_offset"], "topic string, part_no int, msg_offset long"
    for epoch in range(10):
        append_batch(spark.range(epoch * 100, epoch * 100 + 100).selectExpr("'t' AS topic", "1 AS part_no", "id AS msg_offset").coalesce(1), epoch, f"{scratch}/log")
    stored = appended_rows(spark, f"{scratch}/log", f"{schema}, stream string, epoch long")
    batch = spark.createDataFrame([("t", 0, 0), ("t", 1, 999), ("t", 1, 1000)], schema)
    reached = not_stored(batch, 10, stored, ids)
    assert sorted(map(tuple, reached.collect())) == [("t", 0, 0), ("t", 1, 1000)]

    class Watched:
        """Stands in for the stored table and keeps the condition it is asked for."""

        def where(self, condition):
            self.rows = stored.where(condition)
            return self.rows

    watched = Watched()
    not_stored(batch, 10, watched, ids)
    assert watched.rows.count() == 1


def test_session_updates_across_batches(spark, scratch):
    data = f"{scratch}/data"
    schema = "value string, ts timestamp"
    folder = f"{data}/timed_lines.parquet"
    add_part(spark, folder, [("a", at(5)), ("a", at(8)), ("b", at(6))], schema, 0)
    # An older event in a later batch raises the count but does not move the start.
    add_part(spark, folder, [("a", at(1)), ("a", at(9))], schema, 1)
    updates = streams.stream_session_updates(spark, data, timeout_ms=600_000, max_files_per_trigger=1,
                                             out_path=f"{scratch}/u", checkpoint=f"{scratch}/c")
    rows = sorted((r.id, r.duration_ms, r.num_events, r.expired) for r in updates.collect())
    assert rows == [("a", 3000, 2, False), ("a", 4000, 4, False), ("b", 0, 1, False)]


def test_exports_refuse_an_existing_folder(spark, scratch, data_root):
    import pytest

    from tessera.plans import keyvalue, people, text
    folder = os.path.join(data_root, "sf0.001")
    target = f"{scratch}/out"
    text.word_count_export(spark, folder, out_path=target)
    with pytest.raises(Exception):
        text.word_count_export(spark, folder, out_path=target)
    assert text.word_count_export(spark, folder, out_path=target, overwrite=True).count() > 0
    keyvalue.export_kv_text(spark, folder, out_path=f"{scratch}/kv")
    with pytest.raises(Exception):
        keyvalue.export_kv_text(spark, folder, out_path=f"{scratch}/kv")
    people.json_to_parquet(spark, folder, out_path=f"{scratch}/pq")
    with pytest.raises(Exception):
        people.json_to_parquet(spark, folder, out_path=f"{scratch}/pq")


def test_event_time_sessions_do_not_depend_on_batches(spark, scratch):
    table = f"{scratch}/data/arrived_lines.parquet"
    schema = "arrival_no long, value string, event_ts timestamp, arrived_at timestamp"
    # (line, event, arrival) in seconds: a gap of exactly ten seconds, a late line that joins two
    # sessions, one later than allowed, one from the future, and a session open at the end.
    parts = [[("a", 1000, 1000), ("a", 1010, 1010), ("b", 1000, 1001), ("b", 1018, 1018)],
             [("b", 1009, 1500), ("a", 1005, 1606), ("c", 1700, 1699)],
             [("a c", 9000, 9001)], [("a", 9005, 9600)]]
    for index, part in enumerate(parts):
        add_part(spark, table, [(0, line, at(event), at(arrival)) for line, event, arrival in part], schema, index)
    expected = [("a", 1000, 0, 1), ("a", 1010, 0, 1), ("a", 9000, 5000, 2), ("b", 1000, 18000, 3), ("c", 9000, 0, 1)]
    for files in (1, None):
        got = streams.stream_sessions_event_time(spark, f"{scratch}/data", max_files_per_trigger=files)
        assert sorted(map(tuple, got.selectExpr("id", "unix_seconds(session_start)", "duration_ms", "num_events").collect())) == expected


def test_stream_jobs_on_empty_input_return_empty_tables(spark, scratch):
    data = f"{scratch}/data"
    os.makedirs(f"{data}/timed_lines.parquet")
    os.makedirs(f"{data}/msg_log.parquet")
    os.makedirs(f"{data}/arrived_lines.parquet")
    assert streams.stream_sessions_event_time(spark, data).count() == 0
    assert messages.stream_messages_to_table(spark, data).count() == 0
    assert streams.stream_word_count(spark, data).count() == 0
    assert streams.stream_word_count_to_table(spark, data).columns == ["word", "count"]
    assert streams.stream_windowed_count_watermark(spark, data).count() == 0
    assert messages.stream_message_word_count(spark, data).count() == 0
    assert messages.compact_latest_per_key(spark, data).count() == 0
