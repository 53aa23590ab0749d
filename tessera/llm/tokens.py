"""Encode texts into the ids of a SentencePiece model, and decode them back.

The model file is read where the job starts and travels with the tasks. A model of merges
segments a word by joining pairs in order of rank, which the best path through a lattice of
scored pieces does not reproduce, so the model's own library segments the texts, in small slices of every batch.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.runtime import ship_package

DOCS_AT_ONCE = 128


@functools.lru_cache(maxsize=4)
def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def read_model(path: str) -> bytes:
    """The bytes of a model file."""
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode every text.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``ids`` (without control ids), ``n_tokens`` and ``lossless``, whether the ids decode to the
    text. Null and empty texts have no ids; only U+2581, which stands for a space in pieces,
    is not restored. A null doc_id stays null; an empty table gives an empty result."""
    ship_package(docs.sparkSession)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _processor(model)
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                part = batch.slice(at, DOCS_AT_ONCE)
                ids, lossless = [], []
                for text in part.column("text").to_pylist():
                    found = processor.encode(text or "", num_threads=1)
                    lossless.append(processor.decode(found) == (text or ""))
                    ids.append(np.array(found, np.int32))
                sizes = np.array([len(i) for i in ids], np.int64)
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), np.concatenate(ids))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, pa.array(sizes), pa.array(lossless)], ["doc_id", "ids", "n_tokens", "lossless"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, ids array<int>, n_tokens bigint, lossless boolean")


def decode(tokens: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``text`` of every row of ``doc_id`` and ``ids``; null ids give an empty text."""
    ship_package(tokens.sparkSession)

    @F.pandas_udf("string")
    def decoded(ids):
        processor = _processor(model)
        return ids.map(lambda row: "" if row is None else processor.decode([int(i) for i in row]))

    return tokens.select("doc_id", decoded("ids").alias("text"))
