"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.llm.support import staged


def _directed(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")


def _large_star(links: DataFrame) -> DataFrame:
    """Each node hands its larger neighbours the smallest node among itself and its neighbours."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Each node hands its smaller neighbours the smallest of them, and keeps a link to that one."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    passed = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return passed.union(least.select("a", F.col("m").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node on a link.

    ``links`` has two comparable columns ``a`` and ``b``; direction, repeats and
    links from a node to itself don't matter, and rows with a null are ignored. The
    number of passes grows with the logarithm of the longest chain. A node's neighbours
    are only ever reduced to their minimum, never gathered, and joins on a node with
    very many links can be split. Each pass is written to the shared folder.
    """
    now = staged(_directed(links).distinct(), "links")
    mark = None
    while True:
        then, mark = mark, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if then == mark:
            break
        now = staged(_directed(_small_star(_directed(_large_star(now)))).distinct(), "links")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
