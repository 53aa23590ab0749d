import datetime
import random

import pandas as pd
from pyspark.sql import functions as F

from tessera.operators.sessions import combine_events, gap_sessions, session_state_function


def brute_sessions(events, gap_ms):
    by_id = {}
    for sid, ms in events:
        by_id.setdefault(sid, []).append(ms)
    out = set()
    for sid, stamps in by_id.items():
        stamps.sort()
        start = prev = stamps[0]
        n = 1
        for ms in stamps[1:]:
            if ms - prev >= gap_ms:
                out.add((sid, start, prev, prev - start, n))
                start, n = ms, 0
            prev = ms
            n += 1
        out.add((sid, start, prev, prev - start, n))
    return out


def test_gap_sessions_match_sequential_definition(spark):
    rng = random.Random(11)
    events = []
    t = 1_700_000_000_000
    for _ in range(4000):
        t += rng.choice([0, 0, 500, 3000, 9999, 10000, 10001, 25000, 400000])
        sid = "hot" if rng.random() < 0.34 else f"s{rng.randint(0, 40)}"
        events.append((sid, t))
        if rng.random() < 0.02:
            events.append((sid, t))
    late = [(sid, ms - rng.randint(1000, 3_600_000)) for sid, ms in rng.sample(events, 60)]
    events += late
    rows = [(sid, datetime.datetime.fromtimestamp(ms / 1000, tz=datetime.timezone.utc)) for sid, ms in events]
    df = spark.createDataFrame(rows, "id string, ts timestamp").repartition(5)
    got = set()
    for r in gap_sessions(df, "id", "ts", 10).collect():
        start = int(r.session_start.replace(tzinfo=datetime.timezone.utc).timestamp() * 1000)
        end = int(r.session_end.replace(tzinfo=datetime.timezone.utc).timestamp() * 1000)
        got.add((r.id, start, end, r.duration_ms, r.num_events))
    assert got == brute_sessions(events, 10_000)


class FakeState:
    """Stands in for Spark's GroupState in a unit test of the state function."""

    def __init__(self, value=None, timed_out=False):
        self.value = value
        self.hasTimedOut = timed_out
        self.timeout = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def remove(self):
        self.value = None

    def setTimeoutDuration(self, ms):
        self.timeout = ms


def run(fn, key, stamps, state):
    chunks = combine_events(pd.DataFrame({"id": [key] * len(c), "ms": c}) for c in stamps)
    return [tuple(r) for out in fn((key,), chunks, state) for r in out.itertuples(index=False)]


def test_session_state_trace():
    fn = session_state_function(10_000)
    a, b = FakeState(), FakeState()
    assert run(fn, "a", [[5000], [8000]], a) == [("a", 3000, 2, False)]
    assert run(fn, "b", [[6000]], b) == [("b", 0, 1, False)]
    assert a.timeout == 10_000
    # An older event later does not move the start.
    assert run(fn, "a", [[1000, 9000]], a) == [("a", 4000, 4, False)]
    a.hasTimedOut = True
    b.hasTimedOut = True
    assert run(fn, "a", [], a) == [("a", 4000, 4, True)]
    assert run(fn, "b", [], b) == [("b", 0, 1, True)]
    assert not a.exists and not b.exists


def test_busy_session_reaches_its_state_as_few_rows():
    events = pd.DataFrame({"id": ["hot", "cold", "hot", None] * 1000, "ms": range(4000)})
    (combined,) = combine_events(iter([events]))
    assert sorted(map(tuple, combined[["events", "first_ms", "last_ms"]].to_numpy())) == [(1000, 1, 3997), (1000, 3, 3999), (2000, 0, 3998)]


def test_session_stream_emits_updates_then_expiry(spark, scratch):
    from tessera.operators.sessions import session_updates
    from tessera.streaming import replay_files, start_batch_append_sink, wait_for_consumed, wait_until
    folder = f"{scratch}/events"
    base = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    rows = [("a", base + datetime.timedelta(seconds=5)), ("a", base + datetime.timedelta(seconds=8)),
            ("b", base + datetime.timedelta(seconds=6))]
    spark.createDataFrame(rows, "word string, ts timestamp").coalesce(1).write.parquet(folder)
    events = replay_files(spark, folder, "word string, ts timestamp")
    out = f"{scratch}/updates"
    query = start_batch_append_sink(session_updates(events, "word", "ts", timeout_ms=2000), out,
                                    f"{scratch}/ckpt", "update", trigger="500 milliseconds", state_partitions=2)
    try:
        wait_for_consumed(query, 120)

        def expired():
            try:
                return spark.read.parquet(out).where("expired").count() == 2
            except Exception:
                return False
        assert wait_until(expired, 60, 0.5)
    finally:
        query.stop()
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("id", "duration_ms", "num_events", "expired").collect())
    assert got == [("a", 3000, 2, False), ("a", 3000, 2, True), ("b", 0, 1, False), ("b", 0, 1, True)]


def test_every_session_of_the_expiry_job_ends_once(spark, data_root):
    """The whole job: one update and one last row for each token, with the counts of a plain aggregate."""
    from tessera.plans.streams import stream_session_expiry
    from tessera.sources import read_table
    from tessera.streaming import timed_tokens
    folder = f"{data_root}/sf0.001"
    events = timed_tokens(read_table(spark, folder, "timed_lines"), ts_col="ts").groupBy("word").agg(
        F.max(F.unix_millis("ts")).alias("last"), F.min(F.unix_millis("ts")).alias("first"), F.count("*").alias("events"))
    expected = {(r.word, r["last"] - r["first"], r.events) for r in events.collect()}
    found = stream_session_expiry(spark, folder, timeout_ms=3000, deadline_s=90).collect()
    for expired in (False, True):
        rows = [(r.id, r.duration_ms, r.num_events) for r in found if r.expired == expired]
        assert len(rows) == len(expected) and set(rows) == expected
