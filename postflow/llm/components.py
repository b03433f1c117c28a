"""Connected components of a link table, by alternating star contractions.

Every step only groups links by one end and takes a minimum, so components of any size and
shape contract to stars around their smallest node in a few rounds, without a component ever
being gathered in one place. Each round is checkpointed to the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.workspace import checkpointed


def _large_star(links: DataFrame) -> DataFrame:
    """Ties every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Ties a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).where("a <> b").toDF("a", "b")


def _mark(links: DataFrame) -> tuple[int, int]:
    """A count and an order-free checksum, equal when two rounds hold the same links."""
    row = links.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0))).first()
    return row[0], row[1]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every node of ``links`` (a, b) that is not its component's smallest."""
    links = checkpointed(links.toDF("a", "b").where("a <> b").distinct())
    before = None
    mark = _mark(links)
    while mark != before:
        links = checkpointed(_small_star(_large_star(links)).distinct())
        before, mark = mark, _mark(links)
    return links.toDF("node", "root")
