"""Shards from a weighted tree of regions, racks and shards.

A document descends the tree: at each level every child of the chosen node draws
``-ln(u) / weight`` with ``u`` a hash of document and child, and the lowest draw wins. Children
are chosen in proportion to their weights, a child's draw depends on nothing but itself,
and so a change of weight moves documents only into or out of the subtree that changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 2000
MANTISSA = 1 << 53


@dataclass(frozen=True)
class Tree:
    """Weights of shards, as regions of racks of shards; shards are numbered in order."""

    regions: tuple[tuple[tuple[float, ...], ...], ...]

    def __post_init__(self) -> None:
        if not self.regions or any(not rack or min(rack) <= 0 for racks in self.regions for rack in racks or [()]):
            raise ValueError("every region needs racks, every rack shards, and every shard a weight above zero")

    def with_region(self, *racks: tuple[float, ...]) -> Tree:
        """The tree after adding a region: its shards take documents from all others, and
        no document moves between the shards that were there before."""
        return Tree((*self.regions, racks))

    @property
    def shards(self) -> int:
        return sum(len(rack) for racks in self.regions for rack in racks)


def even_tree(regions: int, racks: int, shards: int) -> Tree:
    """A tree whose shards all have weight one."""
    return Tree((((1.0,) * shards,) * racks,) * regions)


def _children(nodes: list[tuple[int, float]]) -> Column:
    return F.array(*[F.struct(F.lit(no).alias("no"), F.lit(float(weight)).alias("weight")) for no, weight in nodes])


def _draw(key: Column, level: str, children: Column) -> Column:
    """Number of the child with the lowest weighted draw."""
    def bid(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(level), child["no"], key), 11)
        return F.struct((-F.ln((bits + F.lit(0.5)) / F.lit(float(MANTISSA))) / child["weight"]).alias("bid"), child["no"].alias("no"))

    return F.array_min(F.transform(children, bid))["no"]


def with_shard(docs: DataFrame, tree: Tree, key: str, name: str) -> DataFrame:
    """Add column ``name`` with the shard that ``tree`` gives to column ``key``. Equal keys share
    a shard; null is a key like any other."""
    racks_of, shards_of, regions = [], [], []
    shard = 0
    for region, racks in enumerate(tree.regions):
        here = []
        for rack in racks:
            here.append((len(shards_of), sum(rack)))
            shards_of.append(_children([(shard + i, weight) for i, weight in enumerate(rack)]))
            shard += len(rack)
        racks_of.append(_children(here))
        regions.append((region, sum(map(sum, racks))))
    value = F.coalesce(F.col(key).cast("string"), F.lit(""))
    region = _draw(value, "region", _children(regions))
    rack = _draw(value, "rack", F.element_at(F.array(*racks_of), region + 1))
    return docs.withColumn(name, _draw(value, "shard", F.element_at(F.array(*shards_of), rack + 1)))


def assign_shards(docs: DataFrame, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """Give every document its shard and a place in it.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8; a null text has no bytes), ``text_crc32``,
    ``law`` (``key``: the id and the tree alone decide), ``shard``, ``slot`` (0, 1, 2, ... without
    gaps in each shard, in no promised order) and ``grown_shard``, the shard under ``grown``
    (null without it). A null doc_id is placed like an empty one, and rows that repeat an id
    share its shard. An empty table gives an empty result.

    Slots are numbered in blocks of a shard, each by one task, and start where the
    earlier blocks end; the block sizes come from the id column alone.
    """
    spread = max(1, docs.count() // (tree.shards * ROWS_PER_BLOCK))
    block = F.pmod(F.xxhash64("doc_id", F.lit("block")), F.lit(spread))
    text = F.coalesce("text", F.lit("")).cast("binary")
    placed = with_shard(docs.select("doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"),
                                    F.crc32(text).alias("text_crc32")), tree, "doc_id", "shard")
    placed = with_shard(placed, grown, "doc_id", "grown_shard") if grown else placed.withColumn("grown_shard", F.lit(None).cast("int"))
    blocks = with_shard(docs.select("doc_id"), tree, "doc_id", "shard").groupBy("shard", block.alias("block")).agg(F.count("*").alias("rows"))
    starts = blocks.selectExpr("shard AS in_shard", "block AS in_block", "SUM(rows) OVER (PARTITION BY shard ORDER BY block) - rows AS start")
    rows = placed.withColumn("block", block)
    return (rows.join(starts, (F.col("shard") == F.col("in_shard")) & (F.col("block") == F.col("in_block")))
            .selectExpr("doc_id", "size", "text_crc32", "'key' AS law", "shard",
                        "start + ROW_NUMBER() OVER (PARTITION BY shard, block ORDER BY doc_id, text_crc32, size) - 1 AS slot",
                        "grown_shard"))
