"""Connected components of a graph held as a table of links, in a logarithmic number of rounds.

Every node is hung below a smaller one until each component is a star around its smallest node.
A round has two steps: all larger neighbours of a node are hung below the node's smallest
neighbour, then all smaller neighbours are. Whole groups move at once, so a chain of n nodes
settles in about log(n) rounds and no limit on rounds is needed. Each step is an aggregate (with
map-side partial results) and a join on the node; adaptive execution splits the join partitions
of a node that holds a large share of the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.session import checkpoint_root


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("child").alias("node"), F.col("parent").alias("other")).unionAll(
        links.select(F.col("parent").alias("node"), F.col("child").alias("other")))
    tops = both.groupBy("node").agg(F.min("other").alias("top"))
    tops = tops.select("node", F.least("node", "top").alias("top"))
    return (both.filter(F.col("other") > F.col("node")).join(tops, "node")
            .select(F.col("other").alias("child"), F.col("top").alias("parent")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    tops = links.groupBy("child").agg(F.min("parent").alias("top"))
    moved = (links.join(tops, "child").filter(F.col("parent") != F.col("top"))
             .select(F.col("parent").alias("child"), F.col("top").alias("parent")))
    return moved.unionAll(tops.select("child", F.col("top").alias("parent"))).distinct()


def _state(links: DataFrame) -> tuple:
    mark = F.xxhash64("child", "parent").cast("decimal(20,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(mark)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links``; the component is its smallest node.

    ``links`` has two columns of one comparable type, in any order within a row. Repeated links,
    links of a node to itself and links with a NULL end change nothing; a node that has no link
    to another one is not returned.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(c) for c in links.columns[:2])
    links = (links.filter(a != b).select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent"))
             .distinct().checkpoint())
    before, now = None, _state(links)
    while now != before:
        links = _small_star(_large_star(links)).checkpoint()
        before, now = now, _state(links)
    roots = links.select("parent").distinct()
    return links.select(F.col("child").alias("node"), F.col("parent").alias("component")).unionAll(
        roots.select(F.col("parent").alias("node"), F.col("parent").alias("component")))
