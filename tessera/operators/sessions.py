"""Sessions: event-time gap sessions (batch, replayable) and the state function of the
processing-time session stream."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.runtime import ship_package


def gap_sessions(events: DataFrame, id_col: str, ts_col: str, gap_seconds: int) -> DataFrame:
    """Sessions by event time: per id, an event at least ``gap_seconds`` after the
    previous event of that id starts a new session.

    Instead of sorting every event of an id in one task (an id can hold a third of all
    events), time is cut into buckets of one gap. Two events in the same bucket are
    less than a gap apart, so only the first event of a bucket can start a session, and
    it does exactly when the id's previous non-empty bucket ended at least a gap
    earlier (or there is none). The steps:

    1. ``groupBy(id, bucket)``: first and last timestamp and event count, a hash
       aggregate with a map-side partial step, so a hot id is reduced before the shuffle.
    2. One window per id ordered by bucket: ``lag`` gives the previous bucket's last
       event, which flags session starts, and a running maximum of start buckets names
       each bucket's session. The window sees one row per non-empty bucket, bounded by
       the id's time span divided by the gap, not by its event count.
    3. ``groupBy(id, session)`` sums the buckets into sessions, on the same partitioning.

    Output: ``id, session_start, session_end, duration_ms, num_events``.
    """
    gap_ms = int(gap_seconds * 1000)
    if gap_ms <= 0:
        raise ValueError("gap must be positive")
    ms = F.unix_millis(F.col(ts_col).cast("timestamp"))
    stamped = events.select(F.col(id_col).alias("id"), ms.alias("ms"))
    buckets = stamped.groupBy("id", F.floor(F.col("ms") / gap_ms).alias("bucket")).agg(
        F.min("ms").alias("first_ms"), F.max("ms").alias("last_ms"), F.count("*").alias("events"))
    ordered = Window.partitionBy("id").orderBy("bucket")
    previous_last = F.lag("last_ms").over(ordered)
    flagged = buckets.withColumn(
        "starts", previous_last.isNull() | (F.col("first_ms") - previous_last >= gap_ms))
    running = ordered.rowsBetween(Window.unboundedPreceding, 0)
    labelled = flagged.withColumn("session", F.max(F.when(F.col("starts"), F.col("bucket"))).over(running))
    sessions = labelled.groupBy("id", "session").agg(
        F.min("first_ms").alias("start_ms"), F.max("last_ms").alias("end_ms"),
        F.sum("events").alias("num_events"))
    return sessions.select(
        "id",
        F.timestamp_millis("start_ms").alias("session_start"),
        F.timestamp_millis("end_ms").alias("session_end"),
        (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"),
        F.col("num_events").cast("int").alias("num_events"),
    )


SESSION_STATE_SCHEMA = "num_events int, start_ms bigint, end_ms bigint"
SESSION_UPDATE_SCHEMA = "id string, duration_ms bigint, num_events int, expired boolean"


def session_state_function(timeout_ms: int):
    """The per-id function for ``applyInPandasWithState`` (processing-time timeout).

    State is (events, start, end) in epoch milliseconds. The first batch of an id sets
    start and end to the batch's minimum and maximum; later batches add their events
    and move the end to the maximum seen, while the start stays where it was. Every
    update re-arms the timeout; when it fires, the last totals are emitted with
    ``expired = true`` and the state is removed, so a later event opens a new session.
    Its input rows hold the number of events and their first and last time (``events``,
    ``first_ms``, ``last_ms``) and are folded one chunk at a time.
    """
    def update(key, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        session_id = key[0]
        if state.hasTimedOut:
            events, start, end = state.get
            state.remove()
            yield pd.DataFrame({"id": [session_id], "duration_ms": [int(end - start)],
                                "num_events": [int(events)], "expired": [True]})
            return
        count, low, high = 0, None, None
        for chunk in chunks:
            if chunk.empty:
                continue
            count += int(chunk["events"].sum())
            first, last = int(chunk["first_ms"].min()), int(chunk["last_ms"].max())
            low = first if low is None else min(low, first)
            high = last if high is None else max(high, last)
        if count == 0:
            return
        if state.exists:
            events, start, end = state.get
            events, end = int(events) + count, max(int(end), high)
        else:
            events, start, end = count, low, high
        state.update((int(events), int(start), int(end)))
        state.setTimeoutDuration(timeout_ms)
        yield pd.DataFrame({"id": [session_id], "duration_ms": [int(end - start)],
                            "num_events": [int(events)], "expired": [False]})
    return update


def combine_events(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold events (``id``, ``ms``) into one row per id and batch of rows, before they are shuffled: a
    busy id reaches its state as a few rows."""
    for batch in batches:
        yield batch.groupby("id", dropna=False, sort=False)["ms"].agg(events="size", first_ms="min", last_ms="max").reset_index()


def session_updates(events: DataFrame, id_col: str, ts_col: str, timeout_ms: int = 10_000) -> DataFrame:
    """Stream of session updates per id (see :func:`session_state_function`).

    Output mode is ``update``: each batch emits one row per id that had events, plus one
    ``expired`` row per id whose timeout fired.
    """
    ship_package(events.sparkSession)
    prepared = events.select(F.col(id_col).cast("string").alias("id"),
                             F.unix_millis(F.col(ts_col).cast("timestamp")).alias("ms"))
    combined = prepared.where("ms IS NOT NULL").mapInPandas(combine_events, "id string, events bigint, first_ms bigint, last_ms bigint")
    return combined.groupBy("id").applyInPandasWithState(
        session_state_function(timeout_ms), SESSION_UPDATE_SCHEMA, SESSION_STATE_SCHEMA,
        "update", "ProcessingTimeTimeout")
