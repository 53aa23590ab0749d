"""Ranked lexical search: the documents that match each of a set of queries best.

A term counts for a document by how often it occurs there, how long the document is and how rare the
term is. Each task cuts its documents into segments with a posting list per term, sorted by document. Sparse
tables answer in two look-ups which document of any stretch of a list has the greatest impact. The sum
of these maxima bounds the score of every document in an interval, so intervals are searched best first, split at
the document of greatest impact, and left alone once their bound falls behind the results found so far.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import stored
from tessera.runtime import ship_package

POSTINGS_A_SEGMENT = 1 << 20
POSTINGS_AT_ONCE = 1 << 13
QUERY_CHARS_AT_ONCE = 1 << 25

# ASCII letters and digits and all bytes of other characters make up terms.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """Terms of a text in order, as UTF-8, with A-Z lower-cased."""
    return text.encode().translate(_TERM_BYTES).split() if text else []


def weight(documents: int, with_term: int) -> int:
    """Weight of a term by the number of documents that have it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * with_term + 1)))


@dataclass
class Segment:
    """Posting lists of some documents, one after the other: ``keys`` holds term and document, ``best`` the position of the
    greatest impact in stretches of 1, 2, 4 ... postings from each position on."""

    keys: np.ndarray
    impacts: np.ndarray
    best: list[np.ndarray]

    @classmethod
    def build(cls, term: np.ndarray, document: np.ndarray, impacts: np.ndarray) -> Segment:
        keys = term.astype(np.int64) << 32 | document
        order = np.argsort(keys)
        keys, impacts = keys[order], impacts[order]
        longest = int(np.bincount(term).max()) if len(term) else 0
        best = [np.arange(len(keys), dtype=np.int32)]
        while 2 ** len(best) <= longest:
            half, last = 2 ** (len(best) - 1), best[-1]
            left, right = last[:-half], last[half:]
            best.append(np.where(impacts[left] >= impacts[right], left, right))
        return cls(keys, impacts, best)

    def greatest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Positions of the greatest impacts between ``low`` and ``high``, stretches of one list each and not empty."""
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        left = np.array([self.best[k][i] for k, i in zip(level.tolist(), low.tolist())])
        right = np.array([self.best[k][i - (1 << k)] for k, i in zip(level.tolist(), high.tolist())])
        return np.where(self.impacts[left] >= self.impacts[right], left, right)

    def search(self, query: np.ndarray, times: np.ndarray, k: int, least: int) -> list[tuple[int, int]]:
        """Up to ``k`` best (score, document) with a score of ``least`` or more; of equal scores the lower documents.

        ``query`` holds distinct terms and ``times`` how often the query has each."""
        found: list[tuple[int, int]] = []  # a heap of (score, -document), the worst first
        intervals: list[tuple] = []
        number = itertools.count()

        def consider(scores: np.ndarray, documents: np.ndarray) -> None:
            nonlocal least
            fit = np.flatnonzero(scores >= least)
            if len(fit) > k:
                fit = fit[np.lexsort((documents[fit], -scores[fit]))[:k]]
            for score, document in zip(scores[fit].tolist(), documents[fit].tolist()):
                if len(found) < k:
                    heapq.heappush(found, (score, -document))
                else:
                    heapq.heappushpop(found, (score, -document))
            if len(found) == k:
                least = max(least, found[0][0])

        def add(term: np.ndarray, count: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
            some = low < high
            if not some.any():
                return
            term, count, low, high = term[some], count[some], low[some], high[some]
            top = self.greatest(low, high)
            impacts = count * self.impacts[top]
            if (bound := int(impacts.sum())) >= least:
                split = int(self.keys[top[impacts.argmax()]]) & 0xFFFFFFFF
                heapq.heappush(intervals, (-bound, next(number), split, term, count, low, high))

        add(query, times, np.searchsorted(self.keys, query << 32), np.searchsorted(self.keys, (query + 1) << 32))
        while intervals:
            bound, _, split, term, count, low, high = heapq.heappop(intervals)
            if -bound < least:
                break
            sizes = high - low
            if (total := int(sizes.sum())) <= POSTINGS_AT_ONCE:
                at = np.arange(total) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
                documents, own = np.unique(self.keys[at] & 0xFFFFFFFF, return_inverse=True)
                scores = np.zeros(len(documents), np.int64)
                np.add.at(scores, own, np.repeat(count, sizes) * self.impacts[at])
                consider(scores, documents)
                continue
            before = np.searchsorted(self.keys, term << 32 | split)
            has = (before < high) & (self.keys[np.minimum(before, len(self.keys) - 1)] == (term << 32 | split))
            consider(np.array([(count * self.impacts[np.minimum(before, high - 1)])[has].sum()]), np.array([split]))
            add(term, count, low, before)
            add(term, count, before + has, high)
        return [(score, -document) for score, document in sorted(found, reverse=True)]


def ranked(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents of each query.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; other columns are ignored. Returns ``item_id``, ``rank``
    from 1, ``doc_id`` and ``score``, above 0, for each row of ``queries``; of equal scores the smaller doc_id comes first, and null
    last. Null texts have no terms, and documents without terms do not count. Rows of ``docs`` that repeat are ranked each. Without queries or
    documents the result is empty.

    Tasks get the queries' terms. If the queries are long, they are taken in parts of bounded size, with one pass over the documents each."""
    size = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + size // QUERY_CHARS_AT_ONCE
    part_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    return reduce(DataFrame.union, [_ranked(docs, queries.where(part_of == part).select("item_id", "text"), k) for part in range(parts)])


def _ranked(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    ship_package(spark)
    items = [(row["item_id"], Counter(terms(row["text"]))) for row in queries.toLocalIterator()]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*[wanted for _, wanted in items])))}
    kind = docs.schema["doc_id"].dataType.simpleString()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                if words := terms(text.as_py()):
                    known = Counter(map(vocabulary.get, words))
                    known.pop(None, None)
                    rows.append((doc_id, len(words), list(known), list(known.values())))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (batch.schema.field("doc_id").type, pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())))],
                                             ["doc_id", "n_terms", "terms", "times"])

    postings = stored(docs.select("doc_id", "text").mapInArrow(counted, f"doc_id {kind}, n_terms bigint, terms array<int>, times array<int>"), "postings")
    documents, length = postings.agg(F.count("*"), F.sum("n_terms")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = weight(documents, count)
    queried = [(np.array([vocabulary[t] for t in wanted], np.int64), np.array(list(wanted.values()), np.int64)) for _, wanted in items]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per query (-score, id is null, id), best first.
        best: list[list[tuple]] = [[] for _ in queried]
        held, size = [], 0

        def search() -> None:
            table = pa.Table.from_batches(held)
            table = table.take(pc.sort_indices(table, [("doc_id", "ascending")]))
            ids, lists = table["doc_id"], table["terms"].combine_chunks()
            row = np.repeat(np.arange(len(table)), lists.value_lengths().to_numpy())
            term = lists.flatten().to_numpy()
            times = table["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
            norm = 100 - 25 + 25 * table["n_terms"].to_numpy() * documents // length
            segment = Segment.build(term, row, weights[term] * (1_000_000_000 * times // (1000 * times + 12 * norm[row])))
            for own, (query, count) in zip(best, queried):
                least = -own[k - 1][0] if len(own) >= k else 1
                for score, document in segment.search(query, count, k, least):
                    doc_id = ids[document].as_py()
                    own.append((-score, doc_id is None, doc_id))
                own.sort(key=lambda x: x[:2] if x[1] else x)
                del own[k:]

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for at in range(0, batch.num_rows, 1024):
                held.append(batch.slice(at, 1024))
                size += len(held[-1].column("terms").flatten())
                if size >= POSTINGS_A_SEGMENT:
                    search()
                    held, size = [], 0
        if held:
            search()
            rows = [(item, doc_id, -score) for item, own in enumerate(best) for score, _, doc_id in own]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], t) for i, t in enumerate((pa.int32(), id_type, pa.int64()))],
                                             ["item", "doc_id", "score"])

    top = postings.mapInArrow(found, f"item int, doc_id {kind}, score bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], f"item int, item_id {queries.schema['item_id'].dataType.simpleString()}")
    return (top.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(names, "item")
            .select("item_id", "rank", "doc_id", "score"))
