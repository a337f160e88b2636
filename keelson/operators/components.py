"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.session import checkpoint_dir


def _minima(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with the smallest neighbour of u; a hot u is reduced before it is shuffled."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    return edges.join(least, "u")


def _rows(*pairs: tuple[str, str]) -> Column:
    """One row (u, v) per pair of columns, without reading the table once for each."""
    return F.inline(F.array(*(F.struct(F.col(u).alias("u"), F.col(v).alias("v")) for u, v in pairs)))


def _are_stars(links: DataFrame) -> bool:
    """Whether every u has one v, and no v is another one's u."""
    def end(node: str, up: int) -> Column:
        return F.struct(F.col(node).alias("node"), F.lit(up).alias("up"), F.lit(1 - up).alias("down"))

    ends = links.select(F.inline(F.array(end("u", 1), end("v", 0))))
    return (ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
            .where(F.col("up") + F.col("down") > 1).isEmpty())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component): every node of ``edges`` with the smallest node it is linked to.

    ``edges`` is read several times, so store it first if it is costly to make.

    Alternating star contraction: each pass links a node's larger, then its
    smaller neighbours to the smallest of them, until only stars are left.
    The number of passes grows with the logarithm of the longest chain, and
    the table never holds more edges than the input.
    """
    checkpoint_dir(edges.sparkSession)
    links = (edges.select(F.col(left).alias("u"), F.col(right).alias("v"))
             .where("u IS NOT NULL AND v IS NOT NULL"))
    while True:
        both = links.where("u <> v").select(_rows(("u", "v"), ("v", "u")))
        large = _minima(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "least").alias("v"))
        links = (_minima(large).select(_rows(("v", "least"), ("u", "least")))
                 .where("u <> v").distinct().checkpoint())
        if _are_stars(links):
            break
    nodes = edges.select(F.col(left).alias("node")).union(edges.select(F.col(right))).where("node IS NOT NULL")
    return (nodes.distinct().join(links.select(F.col("u").alias("node"), "v"), "node", "left")
            .select("node", F.coalesce("v", "node").alias("component")))
