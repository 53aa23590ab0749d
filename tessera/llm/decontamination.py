"""Documents that hold test items, found by MinHash containment and verified exactly.

Test items are short and documents long, so resemblance says little; what counts is the
share of an item's shingles that a document contains. An item keeps its lowest shingle
hashes: as many as a document may lack, and one more. A document that contains enough of
the item must then contain one of the kept hashes, so no such document is missed. How many
that are depends on the item's size; items are partitioned by size, and each partition has
one sketch length that suits its largest item.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored

BROADCAST_SHINGLES = 200_000


def _with_words(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by ``words``, its lower-case runs of letters and digits."""
    spaced = F.trim(F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{M}\p{N}]++", " "))
    return rows.withColumn("words", F.filter(F.split(spaced, " "), lambda w: w != "")).drop("text")


# The arrays below are columns of their own before a lambda reads them: inside one, an
# expression would be computed again for every element. For the same reason they are
# expanded with explode_outer; explode adds a filter that repeats the array's expression.


def _runs(size: int, shorter: Sequence[int], run: Callable[[Column, int], Column], kind: str) -> Column:
    """``run(start, length)`` for every run of ``size`` words, or for all words where there are fewer, and
    for every run of the lengths in ``shorter``."""
    def every(length: int, last: Column, possible: Column) -> Column:
        runs = F.transform(F.when(possible, F.sequence(F.lit(0), last)), lambda i: run(i, length))
        return F.coalesce(runs, F.array().cast(f"array<{kind}>"))

    words = F.size("words")
    return F.concat(every(size, F.greatest(words - size, F.lit(0)), words > 0),
                    *[every(length, words - length, words >= length) for length in shorter])


def _with_texts(rows: DataFrame, size: int, name: str, shorter: Sequence[int] = ()) -> DataFrame:
    """Replace ``words`` by its distinct runs."""
    runs = _runs(size, shorter, lambda i, length: F.array_join(F.slice("words", i + 1, length), " "), "string")
    return rows.withColumn(name, F.array_distinct(runs)).drop("words")


def _with_hashes(rows: DataFrame, size: int, name: str, shorter: Sequence[int] = ()) -> DataFrame:
    """Replace ``words`` by the hashes of its runs, each made from the hashes of its words."""
    hashed = rows.withColumn("words", F.transform("words", lambda w: F.xxhash64(w)))
    runs = _runs(size, shorter, lambda i, length: F.xxhash64(*[F.get("words", i + k) for k in range(length)]), "bigint")
    return hashed.withColumn(name, runs).drop("words")


def contaminated(docs: DataFrame, items: DataFrame, shingle_words: int = 5, least: float = 0.8) -> DataFrame:
    """Pairs of documents and the test items they contain.

    Takes ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of ``items``; other columns are
    ignored. Words are lower-cased runs of letters and digits; an item is contained if at
    least the share ``least`` of its distinct shingles of ``shingle_words`` words occurs in the
    document. An item with fewer words is one shingle, sought among the document's runs of as many
    words; items without words match nothing. Returns ``doc_id``, ``item_id``, ``shingles`` (of the item), ``found`` and
    ``containment``, one row per pair; where an id has several texts, it is that of the
    greatest containment. Rows without an id are left out. An empty table on either side gives an empty result.
    """
    worded = _with_words(items.where("item_id IS NOT NULL").select("item_id", "text")).where(F.size("words") > 0).distinct()
    known = _with_texts(worded, shingle_words, "texts")
    hashed = _with_hashes(worded, shingle_words, "hashes").withColumn("hashes", F.array_distinct("hashes"))
    # Partitions by powers of two of the size; the largest item of one sets its sketch length.
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("hashes").cast("double"))))
    lacking = F.floor(largest * F.lit(round(1 - least, 9)) + F.lit(1e-6)).cast("int")
    sketches = hashed.select("item_id", F.explode_outer(F.slice(F.array_sort("hashes"), 1, lacking + 1)).alias("item_hash"))
    total = hashed.agg(F.sum(F.size("hashes"))).first()[0] or 0
    small = total <= BROADCAST_SHINGLES
    shorter = sorted(row[0] for row in worded.select(F.size("words")).where(F.size("words") < shingle_words).distinct().collect())
    sketches = F.broadcast(sketches) if small else sketches

    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    in_docs = _with_hashes(_with_words(texts), shingle_words, "hashes", shorter).select("doc_id", F.explode_outer("hashes").alias("doc_hash"))
    candidates = stored(in_docs.join(sketches, F.col("doc_hash") == F.col("item_hash"))
                        .select(F.col("doc_id").alias("candidate"), "item_id").distinct(), "candidates")

    sought = candidates.join(F.broadcast(known) if small else known, "item_id").select("candidate", "item_id", "texts")
    suspects = texts.join(candidates.select("candidate").distinct(), F.col("doc_id") == F.col("candidate"), "left_semi")
    found = F.size(F.array_intersect("texts", "inside"))
    return (_with_texts(_with_words(suspects), shingle_words, "inside", shorter)
            .join(sought, F.col("doc_id") == F.col("candidate"))
            .select("doc_id", "item_id", F.size("texts").alias("shingles"), found.alias("found"))
            .withColumn("containment", F.col("found") / F.col("shingles"))
            .where(F.col("containment") >= least - 1e-9)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("containment", "shingles", "found")).alias("best"))
            .select("doc_id", "item_id", "best.shingles", "best.found", "best.containment"))
