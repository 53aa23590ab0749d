"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if it is set in more than half of the document's
shingle hashes. Documents whose fingerprints differ in few bits are linked, and linked
documents form groups.

Fingerprints within ``max_bits`` are found by equality joins. The 64 bits are cut into
``max_bits // 2 + 1`` segments, so that a linked pair has a segment that differs in at most
one bit. Every segment is indexed once per bit with that bit left out; two segments within
one bit of each other share such a variant. Pairs that share one are verified on all bits.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored
from tessera.llm.components import connected_components
from tessera.runtime import ship_package

BITS = 64
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text as a signed 64-bit integer; 0 for a text without words.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and shingles
    (repeats included) are hashed with XXH64, seed 42. A text with fewer words than a
    shingle is one shingle."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:max(0, len(words) - shingle_words)]]
    last = ends[min(shingle_words, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e - 1], 42) for s, e in zip(starts, last)), ">u8", len(starts))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at:at + HASHES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3, *more: Column) -> DataFrame:
    """``doc_id`` and ``fp`` (bigint) of every document, and the columns ``more``."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", fingerprints("text").alias("fp"), *more)


def near_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct values of ``fp`` that differ in at most ``max_bits`` bits.
    A pair may be returned more than once, at most once for each segment."""
    parts = max_bits // 2 + 1
    bounds = [BITS * i // parts for i in range(parts + 1)]
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    slots = []
    for low, high in zip(bounds, bounds[1:]):
        mask = (1 << high) - (1 << low)
        slots += [F.struct(F.lit(signed(1 << bit)).alias("bit"), F.lit(signed(mask)).alias("mask"),
                           F.lit(bit == low).alias("first"), F.lit(bit).alias("no")) for bit in range(low, high)]
    # Few tasks may hold all fingerprints, which are small; their variants need more.
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = fingerprints.select("fp").where("fp IS NOT NULL").distinct().repartition(tasks)
    variants = values.select("fp", F.explode(F.array(*slots)).alias("slot")).select(
        "fp", F.col("slot.no").cast("tinyint").alias("no"),
        F.xxhash64("slot.no", F.expr("fp & slot.mask & ~slot.bit")).alias("variant"))
    differ = F.col("l.fp").bitwiseXOR(F.col("r.fp"))
    # The segment may differ in the left-out bit alone; equal segments meet in all their
    # variants and count in the first one only.
    in_slot = F.lit(False)
    for low, high in zip(bounds, bounds[1:]):
        segment = differ.bitwiseAND(F.lit(signed((1 << high) - (1 << low))))
        of_segment = F.col("l.no").between(low, high - 1)
        only_bit = segment == F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("l.no").cast("int"))
        in_slot = in_slot | (of_segment & (only_bit | ((segment == 0) & (F.col("l.no") == low))))
    # The planner sizes the variants by the few fingerprints they come from and would
    # broadcast them; a merge join holds at every size.
    return (variants.alias("l").hint("merge").join(variants.alias("r"), [F.col("l.variant") == F.col("r.variant"),
                                                           F.col("l.no") == F.col("r.no"),
                                                           F.col("l.fp") < F.col("r.fp"),
                                                           F.bit_count(differ) <= max_bits, in_slot])
            .select(F.col("l.fp").alias("a"), F.col("r.fp").alias("b")))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest doc_id
    of the group. Texts that are null, empty or blank have fingerprint zero and are linked
    like any other. Rows with a null doc_id are grouped too, but never name a group unless
    all its ids are null. Copies share one fingerprint, so only distinct fingerprints are
    compared, however large a group of copies is. An empty table gives an empty result.
    """
    prints = stored(with_fingerprints(docs, shingle_words), "fingerprints")
    lowest = prints.groupBy("fp").agg(F.min("doc_id").alias("low"))
    member = connected_components(near_links(prints, max_bits))
    labelled = lowest.join(member, lowest.fp == member.node, "left").select(
        "fp", "low", F.coalesce("component", "fp").alias("component"))
    names = labelled.groupBy("component").agg(F.min("low").alias("component_id"))
    groups = labelled.join(names, "component").select("fp", "component_id")
    return prints.join(groups, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest doc_id,
    with all its columns. A document is known by its doc_id and text: rows that repeat both
    are one document. One without an id is kept only if its group has no id at all."""
    prints = stored(with_fingerprints(docs, shingle_words, F.xxhash64("text").alias("text_hash")), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "fp", "text_hash"))
    lowest = prints.groupBy("fp").agg(first.alias("low"))
    member = connected_components(near_links(prints, max_bits))
    keepers = stored(lowest.join(member, lowest.fp == member.node, "left").groupBy(F.coalesce("component", "fp").alias("component"))
                     .agg(F.min("low").alias("low")).select(F.col("low.doc_id").alias("keeper"), F.col("low.text_hash").alias("keeper_hash")), "keepers")
    kept = docs.join(keepers, docs["doc_id"].eqNullSafe(keepers["keeper"]) & (F.xxhash64(docs["text"]) == keepers["keeper_hash"]), "left_semi")
    repeated = prints.groupBy("doc_id", "text_hash").count().where("count > 1").limit(1).count()
    return kept.dropDuplicates(["doc_id", "text"]) if repeated else kept
