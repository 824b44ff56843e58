"""Connected components of a graph by alternating large-star and small-star steps.

Each step points the neighbours of every node at its smallest neighbour; the
graph keeps its components and ends as stars whose centres are the smallest
nodes.  A step is one aggregation and one join on the node, so a node with
very many neighbours is summed map-side and its join is split by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslake.llm.storage import RunTables


def _large_star(edges: DataFrame) -> DataFrame:
    """Join each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Join each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionAll(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, tables: RunTables, name: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a`` and ``b``); the component is its smallest node.

    Loops and repeated edges are ignored, edges with a null end too.  An
    empty graph gives an empty result.
    """
    table = f"{name}-0"
    stars = tables.keep(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), table
    )
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before, step = stars.agg(mark).first(), 0
    while True:
        step += 1
        after = tables.keep(_small_star(_large_star(stars)), f"{name}-{step}")
        tables.drop(table)
        stars, table = after, f"{name}-{step}"
        now = stars.agg(mark).first()
        if now == before:
            break
        before = now
    centres = stars.select(F.col("b").alias("node")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        centres.select("node", F.col("node").alias("component"))
    )
