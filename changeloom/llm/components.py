"""Connected components of large graphs, by repeated re-pointing of edges to smaller ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.session import fresh_path


def _saved(edges: DataFrame) -> DataFrame:
    path = fresh_path(edges.sparkSession, "edges")
    edges.write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path)


def _far(edges: DataFrame) -> DataFrame:
    """Point each node's larger neighbours to its least neighbour."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _near(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).toDF("a", "b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge table (a, b); a component is its least node.

    Edges may repeat, point either way or join a node to itself; null ends are
    ignored. Each round goes through a written table, so a lost executor
    costs one round at most. Nodes with many edges are combined before each shuffle.
    """
    edges = edges.toDF("a", "b").where(F.col("a") != F.col("b"))
    edges = _saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        edges = _saved(_near(_far(edges)))
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
