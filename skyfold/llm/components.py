"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.common import written


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of every node to its smallest neighbour.

    ``large`` takes every node's larger neighbours, otherwise its smaller ones
    and itself. The smallest neighbour comes from a combined aggregation and
    returns through a join that adaptive execution splits, so a node with a
    third of all edges isn't gathered in one task.
    """
    if large:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        out = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        out = (down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
               .unionAll(least.select("a", F.col("m").alias("b"))))
    return out.where("a <> b").distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node links to one smaller node that links no further."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("e"))
    counts = ends.groupBy("e.node").agg(F.sum("e.up").alias("up"), F.max("e.down").alias("down"))
    return counts.where("up > 1 or up = 1 and down = 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node
    of ``edges`` (``a``, ``b`` long); nodes without edges are not listed.

    Alternates large-star and small-star steps until the edges are stars. Each
    round is written to the shared folder. No row gives no component.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    while not _are_stars(edges):
        edges = written(_star(_star(edges, large=True), large=False), "edges")
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
