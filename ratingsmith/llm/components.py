"""Connected components of a link table, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsmith.functions.storage import checkpoint


def _star(links: DataFrame) -> DataFrame:
    """``links`` (node, near) with ``least``: the smallest node among ``node`` and all it is linked to.

    The minima are materialised before the join, so that adaptive execution
    can split a node with very many links.
    """
    least = checkpoint(links.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least")))
    return links.join(least, "node")


def _unique(links: DataFrame) -> DataFrame:
    return checkpoint(links.filter("node != near").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root``: every node of ``links`` (columns ``node``, ``near``) with its component's smallest node.

    One step links each larger neighbour of a node to the smallest one, the
    next does so for the smaller neighbours. Both keep what is connected, and
    the trees flatten until every node hangs from its root. Links may repeat
    or stand in either direction.
    """
    links = _unique(links.select(F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near")))
    state = None
    while True:
        both = checkpoint(links.union(links.select(F.col("near").alias("node"), F.col("node").alias("near"))))
        large = _star(both).filter("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))
        large = _unique(large)
        stars = _star(large)
        small = stars.select(F.col("near").alias("node"), F.col("least").alias("near")).union(
            stars.select("node", F.col("least").alias("near"))
        )
        links = _unique(small)
        found = tuple(links.agg(F.count("node"), F.bit_xor(F.xxhash64("node", "near"))).first())
        if found == state:
            return links.withColumnRenamed("near", "root").union(links.select("near", "near").distinct())
        state = found
