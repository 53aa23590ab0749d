"""Tables that a stream keeps up to date, batch by batch.

A batch writes its rows to a folder of its own, and then a commit marker that lists the
folders the table consists of. Readers follow the newest marker, so they see whole
batches only. A batch that is repeated after a failure finds its marker and changes nothing.

Batch numbers start at 0 in every stream, so a batch is known by its number and the id that its stream
keeps in the checkpoint. That tells a repeated batch from the first one of another stream. Streams may
write to a table in turn, not at the same time.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.runtime import delete_own_folder

PARTS_PER_LEVEL = 8
BATCH = "_batch"
# Rows with a part list the table's folders, the others the last batch of each stream.
MARKER = "part string, level int, stream string, batch bigint"


def stream_id(spark: SparkSession) -> str:
    """Id of the stream whose batch is being written, the same after every restart from its checkpoint; "none" outside a stream."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"


def append_batch(batch: DataFrame, epoch: int, path: str, partition_by: list[str] | None = None) -> None:
    """Write a batch to a folder of its own under ``path``, which only a repeat of the same batch overwrites."""
    folder = f"{path.rstrip('/')}/stream={stream_id(batch.sparkSession)}/epoch={epoch}"
    batch.write.mode("overwrite").partitionBy(*(partition_by or [])).parquet(folder)


def appended_rows(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame | None:
    """All rows that :func:`append_batch` wrote, with ``stream`` and ``epoch``; None before the first batch."""
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def not_stored(batch: DataFrame, epoch: int, stored: DataFrame | None, ids: list[str]) -> DataFrame:
    """The rows of a batch whose ``ids`` no other batch has stored.

    The last id is a number that grows with time; stored files are only read where it lies in the
    batch's range for the other ids. These ranges are as few as the sources of the stream, such as the partitions of a log."""
    if stored is None:
        return batch
    *groups, number = ids
    ranges = batch.groupBy(*groups).agg(F.min(number).alias("low"), F.max(number).alias("high")).collect()
    wanted = [reduce(lambda held, name: held & F.col(name).eqNullSafe(F.lit(row[name])), groups, F.col(number).between(row["low"], row["high"]))
              for row in ranges if row["low"] is not None]
    if not wanted:
        return batch
    while len(wanted) > 1:  # in pairs, so that the condition stays shallow
        wanted = [reduce(or_, wanted[i:i + 2]) for i in range(0, len(wanted), 2)]
    own = (F.col("stream") == stream_id(batch.sparkSession)) & (F.col("epoch") >= epoch)
    return batch.join(stored.where(wanted[0] & ~own).select(ids), ids, "left_anti")


def latest_rows(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key, the row with the greatest ``order`` tuple; null is a key like any other.

    Written as ``max`` over a struct that starts with the order columns, an aggregate with a
    map-side partial step, so a key holding a third of the rows is reduced before the
    shuffle instead of landing whole in one task.
    """
    others = [c for c in rows.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])
    best = rows.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select(*keys, *[F.col("__best")[c].alias(c) for c in order + others])


class StreamTable:
    """A table written by micro-batches.

    Without ``keys`` every batch is the whole table. With ``keys`` a batch holds changes, and the
    table has one row per key: the one with the greatest ``order`` columns, whatever order
    they arrive in, or without ``order`` the one written last; such a batch has one row per key at most.

    A batch of changes writes its own rows only. Eight parts of one level are merged into one
    part of the next, so a row is rewritten once per level and a reader merges few parts.

    With ``order``, several streams can add to a table. Without it, a table holds the state of one stream, and
    batches of another are refused.
    Markers and parts written in this run are deleted once ``retain`` newer commits do without
    them; those of earlier runs are left alone.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str] | None = None,
                 order: list[str] | None = None, retain: int = 3):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.order = [*(order or []), BATCH]
        self.retain = max(1, retain)
        self._commits: list[tuple[int, set[str]]] = []  # of this run, oldest first
        self._made: set[str] = set()

    def latest_commit(self) -> int | None:
        """Number of the newest commit. Markers are listed, not read."""
        try:
            markers = self.spark.read.schema(MARKER).json(f"{self.root}/commits").inputFiles()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None  # nothing was ever committed
        return max((int(re.findall(r"/commit=([0-9]+)/", path)[-1]) for path in markers), default=None)

    def _marker(self, commit: int | None) -> tuple[list[tuple[str, int]], dict[str, int]]:
        """Names and levels of the folders of a commit, oldest first, and the last batch of each stream."""
        if commit is None:
            return [], {}
        rows = self.spark.read.schema(MARKER).json(f"{self.root}/commits/commit={commit}").collect()
        parts = sorted((row for row in rows if row["part"]), key=lambda row: (-row["level"], len(row["part"]), row["part"]))
        return [(row["part"], row["level"]) for row in parts], {row["stream"]: row["batch"] for row in rows if not row["part"]}

    def _rows(self, parts: list[tuple[str, int]]) -> DataFrame:
        rows = self.spark.read.parquet(*[f"{self.root}/data/{name}" for name, _ in parts])
        if len(parts) == 1:  # a part has one row per key
            return rows
        return latest_rows(rows, self.keys, self.order).select(*rows.columns)

    def read(self) -> DataFrame | None:
        """The table as of the newest commit; None when there is none."""
        parts, _ = self._marker(self.latest_commit())
        return self._rows(parts).drop(BATCH) if parts else None

    def _write(self, rows: DataFrame, name: str) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/data/{name}")
        self._made.add(name)

    def write_batch(self, batch: DataFrame, epoch: int) -> None:
        """Commit one batch; a batch without changes commits nothing."""
        self.spark = batch.sparkSession  # a stream runs in a clone of the caller's session
        stream = stream_id(self.spark)
        last = self.latest_commit()
        parts, batches = self._marker(last)
        if batches.get(stream, -1) >= epoch:
            # The table has this batch, but the stream's own state may not: it is saved as the batch runs.
            batch.write.format("noop").mode("overwrite").save()
            return
        if batches and stream not in batches and len(self.order) == 1:
            raise ValueError(f"{self.root} holds the state of another stream; go on from that stream's checkpoint, or write to a new folder")
        if not self.keys:
            parts = []
        commit = 0 if last is None else last + 1
        name = f"batch-{commit}"
        rows = batch.withColumn(BATCH, F.lit(commit).cast("bigint"))
        self._write(latest_rows(rows, self.keys, self.order) if len(self.order) > 1 else rows, name)
        parts.append((name, 0))
        if self.keys and self._rows(parts[-1:]).isEmpty():
            return
        while len(newest := parts[-PARTS_PER_LEVEL:]) == PARTS_PER_LEVEL and len({level for _, level in newest}) == 1:
            level = newest[0][1] + 1
            self._write(self._rows(newest), f"batch-{commit}-level-{level}")
            parts[-PARTS_PER_LEVEL:] = [(f"batch-{commit}-level-{level}", level)]
        batches[stream] = epoch
        marker = self.spark.createDataFrame([*[(*part, None, None) for part in parts], *[(None, None, *item) for item in batches.items()]], MARKER)
        marker.coalesce(1).write.mode("overwrite").json(f"{self.root}/commits/commit={commit}")
        self._commits.append((commit, {name for name, _ in parts}))
        self._forget()

    def _forget(self) -> None:
        while len(self._commits) > self.retain:
            delete_own_folder(self.spark, f"{self.root}/commits/commit={self._commits.pop(0)[0]}")
        needed = set().union(*[names for _, names in self._commits])
        for name in self._made - needed:
            delete_own_folder(self.spark, f"{self.root}/data/{name}")
        self._made &= needed
