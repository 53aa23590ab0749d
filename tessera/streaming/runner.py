"""Starting streaming queries into durable sinks and waiting for them with deadlines."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.runtime import session_settings
from tessera.sinks.stream_tables import StreamTable, append_batch


def _with_state_partitions(spark: SparkSession, partitions: int | None, start: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Start a query with ``partitions`` shuffle partitions (fixed into its checkpoint on
    the first start, one state store each), restoring the session value afterwards.
    The state store provider is the session's (see :func:`tessera.runtime.build_session`)."""
    if not partitions:
        return start()
    with session_settings(spark, spark__sql__shuffle__partitions=partitions):
        return start()


def _trigger(writer, trigger: str | None):
    if trigger is None or trigger == "availableNow":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def start_sink(result: DataFrame, output_mode: str, fmt: str = "console", checkpoint: str | None = None,
               trigger: str | None = None, options: dict[str, str] | None = None,
               name: str | None = None) -> StreamingQuery:
    """Start a query into any sink format (``console`` with ``{"truncate": "false"}``,
    ``memory`` for small interactive checks, ``parquet``, ...). ``trigger`` None keeps
    Spark's default of starting each batch as soon as the previous one ends."""
    writer = result.writeStream.outputMode(output_mode).format(fmt)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if name:
        writer = writer.queryName(name)
    if trigger is not None:
        writer = _trigger(writer, trigger)
    return writer.start()


def start_table_sink(result: DataFrame, table: StreamTable, checkpoint: str, output_mode: str,
                     trigger: str | None = "availableNow", state_partitions: int | None = None,
                     name: str | None = None) -> StreamingQuery:
    """Write every micro-batch into a :class:`StreamTable`: whole tables in ``complete`` mode into one
    without keys, changes in the other modes into one with keys."""
    def start() -> StreamingQuery:
        writer = (result.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
                  .foreachBatch(table.write_batch))
        if name:
            writer = writer.queryName(name)
        return _trigger(writer, trigger).start()

    return _with_state_partitions(result.sparkSession, state_partitions, start)


def start_append_sink(result: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                      partition_by: list[str] | None = None, trigger: str | None = "availableNow",
                      output_mode: str = "append", state_partitions: int | None = None) -> StreamingQuery:
    """Append to a file sink. The sink's metadata log records committed files, so a
    replayed batch is never written twice and readers see whole batches only."""
    spark = result.sparkSession

    def start() -> StreamingQuery:
        writer = (result.writeStream.outputMode(output_mode).format(fmt)
                  .option("checkpointLocation", checkpoint).option("path", path))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        return _trigger(writer, trigger).start()

    return _with_state_partitions(spark, state_partitions, start)


def start_batch_append_sink(result: DataFrame, path: str, checkpoint: str, output_mode: str,
                            trigger: str | None = "availableNow",
                            state_partitions: int | None = None) -> StreamingQuery:
    """Append each micro-batch's rows through ``foreachBatch``, for output modes the file sink does not take, such
    as ``update``. A repeated batch replaces its own rows only; other streams may have written to ``path`` before."""
    spark = result.sparkSession

    def start() -> StreamingQuery:
        writer = (result.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
                  .foreachBatch(lambda batch, epoch: append_batch(batch, epoch, path)))
        return _trigger(writer, trigger).start()

    return _with_state_partitions(spark, state_partitions, start)


def await_finish(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to end. With a time limit, stop it and raise if it
    does not end in time."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"streaming query {query.id} did not finish in {timeout_s} s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def drain_and_stop(query: StreamingQuery) -> None:
    """Process everything available now, then stop (for queries that never end by
    themselves, such as those with processing-time timeouts)."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def wait_until(condition: Callable[[], bool], timeout_s: float | None, poll_s: float = 1.0) -> bool:
    """Poll ``condition`` until it holds or the deadline, if any, passes; tell whether it holds."""
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    while deadline is None or time.monotonic() < deadline:
        if condition():
            return True
        time.sleep(poll_s)
    return condition()


def wait_for_consumed(query: StreamingQuery, timeout_s: float | None = None, poll_s: float = 0.5) -> None:
    """Wait until the query has consumed all input available at its start.

    ``processAllAvailable`` never returns for queries that keep running no-data batches
    (processing-time state timeouts do). Here the query counts as caught up once a
    batch has run with no input rows: a trigger only runs without input when no new
    data is available. Raises on failure or when the deadline passes.
    """
    def caught_up() -> bool:
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query failed: {error}")
        return any(p.get("numInputRows", 1) == 0 for p in query.recentProgress)

    if not wait_until(caught_up, timeout_s, poll_s):
        query.stop()
        raise TimeoutError(f"streaming query {query.id} did not catch up in {timeout_s} s")
