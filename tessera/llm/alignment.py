"""Align the tokens of two tokenizers over the same texts.

Both token sequences end at byte offsets. Merging the two sorted lists of ends gives every pair of tokens
that share bytes, and the offsets where both end cut the sequences into groups. The merge is cut into
pieces of equal work by binary search along the diagonals of the merge path, so a piece
needs nothing from its neighbours; an end that two pieces both meet is stitched afterwards.

Neither tokenizer joins a space to the word before it, so a text is a sequence of words whose
alignment does not depend on their neighbours. A block of texts aligns each of its words once.
How often a pair of ids is linked in the whole corpus reaches the blocks by joins; nothing is broadcast.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored
from tessera.runtime import ship_package

CHARS_AT_ONCE = 1 << 23
ENDS_A_PIECE = 1 << 16
WORDS_TOGETHER = 256

# The split pattern that belongs to byte-level vocabularies of this kind.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_START = re.compile(r"(?<=\S) (?=\S)")
TWO_SPACES = re.compile(r"\s\s")
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def merge_path(a: np.ndarray, b: np.ndarray, piece: int = ENDS_A_PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Where the merge of two sorted arrays stands after every ``piece`` steps: how many values of each
    have been taken, equal ones from ``a`` first."""
    total = len(a) + len(b)
    diagonal = np.append(np.arange(0, total, piece), total)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (unsure := low < high).any():
        middle = (low + high) // 2
        at = np.flatnonzero(unsure)
        first = a[middle[at]] <= b[diagonal[at] - middle[at] - 1]
        low[at[first]] = middle[at[first]] + 1
        high[at[~first]] = middle[at[~first]]
    return low, diagonal - low


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = ENDS_A_PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions in ``a`` and in ``b`` of all token pairs that share bytes, in order, and whether both end there.

    ``a`` and ``b`` are strictly increasing end offsets with the same last value."""
    takes_a, takes_b = merge_path(a, b, piece)
    ends, of_a, of_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i, j, i_end, j_end in zip(takes_a, takes_b, takes_a[1:], takes_b[1:]):
        own_a, own_b = a[i:i_end], b[j:j_end]
        merged = np.sort(np.concatenate([own_a, own_b]), kind="stable")
        merged = merged[np.append(True, merged[1:] != merged[:-1])]
        ends.append(merged)
        of_a.append(i + np.searchsorted(own_a, merged))
        of_b.append(j + np.searchsorted(own_b, merged))
    end, in_a, in_b = map(np.concatenate, (ends, of_a, of_b))
    # Where a cut parts two equal ends, both pieces have met them; the first one counts.
    new = np.append(True, end[1:] != end[:-1])[:len(end)]
    end, in_a, in_b = end[new], in_a[new], in_b[new]
    return in_a, in_b, (a[in_a] == end) & (b[in_b] == end)


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others, in order, from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Block:
    """Aligned texts. ``units`` holds the words of each text as positions in lists that cover the distinct words:
    ``unit_ends`` cuts ``unit_pairs``, the linked pairs of each word, as positions in ``pairs``."""

    counts: np.ndarray
    digests: list[str]
    units: list[np.ndarray]
    pairs: np.ndarray
    links: np.ndarray
    unit_pairs: np.ndarray
    unit_ends: np.ndarray


class Aligner:
    """Both tokenizers: ``byte_level`` is a tokenizer file in JSON, ``pieces`` a SentencePiece model."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        chars = _byte_of_char()
        special = {t["content"] for t in json.loads(byte_level).get("added_tokens", []) if t["special"]}
        vocabulary = {bytes(chars[c] for c in token): i for token, i in json.loads(byte_level)["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=vocabulary, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = token
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.by_words = not any("▁" in n.lstrip("▁") for n in names)
        self.a_size, self.b_size = (np.array([len(x) for x in table], np.int64) for table in (self.a_bytes, self.b_bytes))
        # An id is followed by a comma, or by the sign that ends its side of a group.
        self.written = [f"{i}{sign}" for table, last in ((self.a_bytes, "|"), (self.b_bytes, ";")) for i in range(len(table)) for sign in (",", last)]
        self.written_size = np.array([len(x) for x in self.written], np.int64)

    def _ids(self, text: str) -> tuple[list[int], list[int]] | None:
        """Ids of a text that starts with a space; None if one of the tokenizers does not give back its bytes."""
        a, b, raw = self.a.encode_ordinary(text), self.b.encode(text[1:], num_threads=1), text.encode()
        if b"".join(map(self.a_bytes.__getitem__, a)) != raw or b"".join(map(self.b_bytes.__getitem__, b)) != raw:
            return None
        return a, b

    def _encoded(self, words: list[str]) -> Iterator[tuple[list[int], list[int], list[bool]]]:
        """Ids of runs of words, and which words the ids give back; the others have none. Words are encoded together if
        their text is cut into the same words again."""
        for at in range(0, len(words), WORDS_TOGETHER):
            run = words[at:at + WORDS_TOGETHER]
            text = "".join(run)
            if self.words(text[1:]) == run and (ids := self._ids(text)):
                yield *ids, [True] * len(run)
            else:
                for word in run:
                    ids = self._ids(word)
                    yield *(ids or ([], [])), [bool(ids)]

    def words(self, text: str) -> list[str]:
        """Cut a space and the text before each single space between two words."""
        if not self.by_words:
            return [f" {text}"]
        if text[0].isspace() or text[-1].isspace() or TWO_SPACES.search(text):
            first, *others = WORD_START.split(f" {text}")
            return [first, *[f" {w}" for w in others]]
        return [f" {w}" for w in text.split(" ")]

    def align(self, texts: list[str | None]) -> Block:
        number: dict[str, int] = defaultdict(itertools.count().__next__)
        units = [np.fromiter(map(number.__getitem__, self.words(text) if text else ()), np.int32) for text in texts]
        words = list(number)
        runs = [(np.array(a, np.int32), np.array(b, np.int32), known) for a, b, known in self._encoded(words)]
        a, b = (np.concatenate([np.zeros(0, np.int32), *[run[side] for run in runs]]) for side in (0, 1))
        lossless = np.array([known for *_, run in runs for known in run], bool)
        units = [u if lossless[u].all() else u[:0] for u in units]
        a_ends, b_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        word_ends = np.cumsum(np.fromiter((len(w.encode()) for w in words), np.int64, len(words)) * lossless)
        a_count, b_count = (np.diff(np.searchsorted(ends, word_ends, "right"), prepend=0) for ends in (a_ends, b_ends))

        in_a, in_b, both = overlaps(a_ends, b_ends)
        pairs, unit_pairs, links = np.unique(a[in_a].astype(np.int64) << 32 | b[in_b], return_inverse=True, return_counts=True)
        unit_of_a = np.repeat(np.arange(len(words)), a_count)
        unit_of_link = unit_of_a[in_a]
        link_count = np.bincount(unit_of_link, minlength=len(words))
        group_count = np.bincount(unit_of_link[both], minlength=len(words))
        # The written ids of a group are those of a, then those of b.
        group_a, group_b = (np.searchsorted(ends[both], np.arange(len(ids))) for ends, ids in ((in_a, a), (in_b, b)))
        order = np.empty(len(a) + len(b), np.int64)
        last_a, last_b = (np.append(g[1:] != g[:-1], True)[:len(g)] for g in (group_a, group_b))
        order[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = 2 * a.astype(np.int64) + last_a
        order[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = 2 * (len(self.a_bytes) + b.astype(np.int64)) + last_b
        whole = "".join(map(self.written.__getitem__, order.tolist()))
        chars = np.append(0, np.cumsum(self.written_size[order]))[np.append(0, np.cumsum(a_count + b_count))].tolist()
        written = [whole[s:e] for s, e in zip(chars, chars[1:])]

        per_unit = np.stack([a_count, b_count, group_count, link_count], 1)
        counts = np.array([per_unit[u].sum(0) for u in units], np.int64).reshape(-1, len(COUNTS))
        digests = [hashlib.sha256("".join(map(written.__getitem__, u.tolist()))[:-1].encode()).hexdigest() if len(u) else "" for u in units]
        # A word's links count as often as the word occurs.
        times = np.bincount(np.concatenate([np.zeros(0, np.int32), *units]), minlength=len(words))
        links = np.bincount(unit_pairs, times[unit_of_link], len(links)).astype(np.int64)
        return Block(counts, digests, units, pairs, links, unit_pairs.astype(np.int32), np.cumsum(link_count).astype(np.int32))


@functools.lru_cache(maxsize=1)
def _aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the stretches of ``values`` that end at ``ends``."""
    total = np.append(0, np.cumsum(values))
    return np.diff(total[ends], prepend=0)


def align_tokens(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """Align both tokenizers' tokens in every text.

    Takes ``doc_id`` and ``text``; other columns are ignored. The space that the piece model puts before a text is put there
    for both. Returns one row per input row: ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of groups ``n_groups`` and of
    linked token pairs ``n_links``; ``n_best``, the links whose pair of ids is the most frequent one of its second id
    in all texts, ties included; ``count_sum``, the corpus-wide counts of the links' id pairs, summed; and
    ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2``. Null and empty texts, and texts that the ids of
    either tokenizer do not give back, have zeros and an empty digest. A null doc_id stays null, repeated rows each
    get their result, and an empty table gives an empty result."""
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, texts, chars = TaskContext.get().partitionId() << 32, [], [], 0

        def rows() -> pa.RecordBatch:
            found = _aligner(byte_level, pieces).align(texts)
            n = len(texts)
            shared = [[None] * n + [x] for x in (found.pairs, found.links, found.unit_pairs, found.unit_ends)]
            return pa.RecordBatch.from_arrays(
                [pa.array([block] * (n + 1)), pa.array([*ids, None], id_type), *[pa.array([*c.tolist(), None], pa.int64()) for c in found.counts.T],
                 pa.array([*found.digests, None], pa.string()), pa.array([*found.units, None], pa.list_(pa.int32())),
                 *[pa.array(x, pa.list_(t)) for x, t in zip(shared, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))]],
                ["block", "doc_id", *COUNTS, "groups_sha256", "units", "pairs", "links", "unit_pairs", "unit_ends"])

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids.append(doc_id)
                texts.append(text.as_py())
                chars += len(texts[-1] or "")
                if chars >= CHARS_AT_ONCE:
                    yield rows()
                    block, ids, texts, chars = block + 1, [], [], 0
        if texts:
            yield rows()

    counts = ", ".join(f"{name} bigint" for name in COUNTS)
    blocks = stored(docs.select("doc_id", "text").mapInArrow(
        aligned, f"block bigint, doc_id {kind}, {counts}, groups_sha256 string, units array<int>, pairs array<bigint>, "
                 "links array<bigint>, unit_pairs array<int>, unit_ends array<int>"), "alignment")
    linked = blocks.where("pairs IS NOT NULL").select(F.col("block").alias("of_block"), F.explode(F.arrays_zip("pairs", "links")).alias("x")).select(
        "of_block", F.col("x.pairs").alias("pair"), F.col("x.links").alias("links"))
    total = linked.groupBy("pair").agg(F.sum("links").alias("count")).withColumn("b", F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))
    highest = total.groupBy("b").agg(F.max("count").alias("highest"))
    total = total.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))

    def rated(rows: pa.Table, counted: pa.Table) -> pa.Table:
        counted = counted.sort_by("pair")
        own = rows.filter(rows["pairs"].is_valid())
        rows = rows.filter(rows["pairs"].is_null())
        units = rows["units"].combine_chunks()
        words, ends = units.flatten().to_numpy(), np.cumsum(units.value_lengths().to_numpy(zero_copy_only=False))
        pairs, unit_ends = (own[name].combine_chunks().flatten().to_numpy() for name in ("unit_pairs", "unit_ends"))
        sums = [_sums(_sums(counted[name].to_numpy().astype(np.int64)[pairs], unit_ends)[words], ends) for name in ("best", "count")]
        return pa.table([rows["doc_id"], *[rows[name] for name in COUNTS], *map(pa.array, sums), rows["groups_sha256"]],
                        names=["doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256"])

    return (blocks.groupBy("block").cogroup(linked.join(total, "pair").select("of_block", "pair", "count", "best").groupBy("of_block"))
            .applyInArrow(rated, f"doc_id {kind}, {counts}, n_best bigint, count_sum bigint, groups_sha256 string"))
