"""Each job with a fixed result is compared with SQL stating the same result, run by DuckDB over
the same tables, at the smallest scale and on the odd tables (nulls, repeats, repeated keys)."""

import datetime
import math
import os

import duckdb
import pytest
from pyspark.sql import Row

from tessera.plans import keyvalue, messages, people, streams, text

SCALES = ["sf0.001", "odd"]


def normal(value):
    if isinstance(value, Row):
        return tuple(normal(v) for v in value)
    if isinstance(value, dict):
        return tuple(normal(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(rows):
    return sorted((normal(r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    connections = {}
    for scale in SCALES:
        folder = os.path.join(data_root, scale)
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{folder}/{name}'")
        connections[scale] = con
    return connections


def test_ordered_outputs_are_ordered(spark, data_root):
    folder = os.path.join(data_root, "odd")
    keys = [r.foo for r in keyvalue.order_kv_by_key(spark, folder).collect()]
    assert keys == sorted(keys, key=lambda k: (k is not None, k))
    small = [r.foo for r in keyvalue.kv_small_keys_labeled(spark, folder).collect()]
    assert small == sorted(small) and all(k < 100 for k in small)
    top = [r.foo for r in keyvalue.kv_top_labels(spark, folder).collect()]
    assert top == sorted(small)[:20]
    windows = [r.window_start for r in streams.stream_ordered_windows(spark, folder).collect()]
    assert windows == sorted(windows)


def test_preview_is_a_sub_multiset(spark, data_root, duck):
    from collections import Counter
    folder = os.path.join(data_root, "odd")
    got = Counter(tuple(r) for r in keyvalue.preview_rows(spark, folder).collect())
    everything = Counter(duck["odd"].sql(keyvalue.KV_SQL).fetchall())
    assert sum(got.values()) == min(20, sum(everything.values()))
    assert all(everything[row] >= n for row, n in got.items())


def test_approximate_jobs_meet_their_bounds(spark, data_root, duck):
    folder = os.path.join(data_root, "odd")
    con = duck["odd"]
    exact = con.sql(f"SELECT count(DISTINCT w) FROM (SELECT unnest({text.TOKENS_SQL}) AS w FROM text_lines)").fetchall()[0][0]
    estimate = text.approx_distinct_words(spark, folder).first().distinct_estimate
    assert abs(estimate - exact) <= 0.05 * exact
    truth = dict(con.sql(f"SELECT w, count(*) FROM (SELECT unnest({text.TOKENS_SQL}) AS w FROM text_lines) GROUP BY w").fetchall())
    n = sum(truth.values())
    heavy = {r.word: r.count_estimate for r in text.approx_heavy_words(spark, folder).collect()}
    assert all(w in heavy for w, c in truth.items() if c > 0.01 * n)
    assert all(truth[w] > 0.005 * n and truth[w] <= c <= truth[w] + 0.005 * n for w, c in heavy.items())
    keys = {r.topic: (r.records, r.keys_estimate) for r in messages.approx_distinct_keys_per_topic(spark, folder).collect()}
    for topic, records, distinct in con.sql(
            "SELECT topic, count(*), count(DISTINCT msg_key) FROM msg_log GROUP BY topic").fetchall():
        assert keys[topic][0] == records
        assert abs(keys[topic][1] - distinct) <= 0.05 * distinct


def test_message_jobs_against_python(spark, data_root, duck):
    folder = os.path.join(data_root, "odd")
    rows = duck["odd"].sql("SELECT topic, part_no, msg_offset, msg_ts, msg_key, msg_value FROM msg_log").fetchall()

    def dec(b):
        return None if b is None else bytes(b).decode("utf-8", errors="replace")

    records = {(t, p, o): (ts, k, v) for t, p, o, ts, k, v in rows}
    expected = sorted((t, p, o, dec(k), dec(v)) for (t, p, o), (ts, k, v) in records.items())
    got = sorted((r.topic, r.part_no, r.msg_offset, r.msg_key, r.text)
                 for r in messages.stream_messages_to_table(spark, folder).collect())
    assert got == expected
    latest = {}
    for (t, p, o), (ts, k, v) in records.items():
        if k is None:
            continue
        order = (ts, p, o)
        if (t, bytes(k)) not in latest or order > latest[(t, bytes(k))][0]:
            latest[(t, bytes(k))] = (order, v)
    expected_live = sorted((t, dec(k), o[1], o[2], dec(v)) for (t, k), (o, v) in latest.items() if v is not None)
    got_live = sorted((r.topic, r.msg_key, r.part_no, r.msg_offset, r.text)
                      for r in messages.compact_latest_per_key(spark, folder).collect())
    assert got_live == expected_live
    from collections import Counter
    from tessera.operators.udf import java_space_split
    counts = Counter()
    for *_, v in rows:
        if v is not None:
            counts.update(java_space_split(dec(v)))
    got_counts = {r.word: r["count"] for r in messages.stream_message_word_count(spark, folder).collect()}
    assert got_counts == dict(counts)


def test_people_csv_against_python(spark, data_root, duck):
    import csv
    folder = os.path.join(data_root, "odd")
    expected = {}
    for line_id, value in duck["odd"].sql("SELECT line_id, value FROM person_csv").fetchall():
        if value == "name;age;job":
            continue
        fields = next(csv.reader([value], delimiter=";")) if value else [""]
        fields += [None] * (3 - len(fields))
        age = fields[1]
        age = int(age) if age and age.lstrip("+-").isdigit() and -2 ** 31 <= int(age) < 2 ** 31 else None
        expected[line_id] = (fields[0] if fields[0] != "" else None, age, fields[2] or None)
    got = {r.line_id: (r.name, r.age, r.job) for r in people.people_csv_scan(spark, folder).collect()}
    assert got == expected


def test_parse_json_column_keeps_every_row(spark, data_root, duck):
    folder = os.path.join(data_root, "odd")
    got = {r.line_id: r for r in people.parse_json_column(spark, folder).collect()}
    assert len(got) == duck["odd"].sql("SELECT count(*) FROM person_json").fetchall()[0][0]
    valid = {r[0]: r for r in duck["odd"].sql(people.CLEAN_PEOPLE_SQL).fetchall()}
    for line_id, row in got.items():
        if line_id in valid:
            assert (row.name, row.age) == (valid[line_id][1], valid[line_id][2])
            assert (row.address.city if row.address else None) == valid[line_id][3]
        else:
            assert row.name is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tickets_get_the_note_their_account_had_by_then(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    expected = duckdb.sql(messages.TICKETS_WITH_LATEST_NOTE_SQL.replace("FROM msg_log", f"FROM '{folder}/msg_log.parquet'")).fetchall()
    text_of = lambda payload: None if payload is None else bytes(payload).decode("utf-8", "replace")
    found = [tuple(r) for r in messages.tickets_with_latest_note(spark, folder).collect()]
    naive = lambda ts: ts and ts.replace(tzinfo=None)
    assert {(p, o): (naive(t), x, naive(n), y) for p, o, t, x, n, y in found} == {
        (p, o): (naive(t), text_of(x), naive(n), text_of(y)) for p, o, t, x, n, y in expected}
    assert len(found) == len(expected) > 0 and any(row[4] for row in found)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_holds_every_value_of_each_key(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    expected = duckdb.sql(messages.KEY_HISTORY_SQL.replace("FROM msg_log", f"FROM '{folder}/msg_log.parquet'")).fetchall()
    plain = lambda value: bytes(value).decode("utf-8", "replace") if isinstance(value, (bytes, bytearray)) else value.replace(tzinfo=None) if hasattr(value, "tzinfo") else value
    history = messages.key_history(spark, folder)
    found = history.collect()
    assert sorted(map(repr, (tuple(map(plain, r)) for r in found))) == sorted(map(repr, (tuple(map(plain, r)) for r in expected)))
    current = history.where("valid_to IS NULL").select("topic", "msg_key", "valid_from", "part_no", "msg_offset", "text")
    latest = messages.compact_latest(messages.messages(spark, folder))
    assert sorted(map(tuple, current.collect())) == sorted(map(tuple, latest.collect()))
