"""Connected components of a graph of links, as repeated star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored


def _toward_minimum(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest node of its neighbourhood.

    ``links`` holds (node, other) with node > other. With ``larger_only`` both directions
    count and only neighbours larger than the node move; otherwise only smaller
    neighbours count and the node itself moves too.
    """
    if larger_only:
        around = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    else:
        around = links
    lowest = around.groupBy("node").agg(F.min("other").alias("low"))
    lowest = lowest.select("node", F.least("low", "node").alias("low"))
    moved = around.join(lowest, "node")
    if larger_only:
        pairs = moved.where(F.col("other") > F.col("node")).select(F.col("other").alias("node"), F.col("low").alias("other"))
    else:
        pairs = moved.select(F.col("other").alias("node"), F.col("low").alias("other")).union(
            lowest.select("node", F.col("low").alias("other")))
    return pairs.where(F.col("node") != F.col("other")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph with the smallest node they can reach.

    ``links`` has two bigint columns, ``a`` and ``b``; direction, repeats and self-links
    do not matter, and links with a null end are ignored. Returns ``node`` and
    ``component`` for every node that has a link to another node. Each round joins links
    with per-node minima, so no neighbourhood is gathered in one place; rounds grow with
    the logarithm of the longest path, and each is stored before the next.
    """
    stars = stored(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(),
        "links")
    state = None
    while True:
        found = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if found == state or found[0] == 0:
            return stars.select("node", F.col("other").alias("component"))
        state = found
        stars = stored(_toward_minimum(_toward_minimum(stars, True), False), "links")
