"""Connected components of a table of links, without gathering a component anywhere.

Links are rewired in alternating steps until every component is a star around
its smallest member.  The large step links a node's larger neighbours to the
smallest one it knows, the small step its smaller neighbours and itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleyard.llm.text import saved


def _large(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _ordered(links: DataFrame) -> DataFrame:
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether no node has two smaller neighbours, or a smaller and a larger one: then every component is a star."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")))).alias("e")).select("e.*")
    nodes = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return not nodes.agg(F.count_if((F.col("smaller") > 0) & (F.col("smaller") + F.col("larger") > 1))).first()[0]


def smallest_members(links: DataFrame) -> DataFrame:
    """(a, b) for every linked node ``a`` but the smallest of its component, which is ``b``.

    ``links`` has two number columns a and b, in any order and repeated or not.
    """
    links = saved(_ordered(links), "links")
    while not _are_stars(links):
        links = saved(_small(_large(links)), "links")
    return links
