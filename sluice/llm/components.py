"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``) with the smallest node it reaches.

    Returns ``node`` and ``component``. Alternates the large-star and small-star
    steps: each hangs a node's neighbours on its smallest neighbour, first the
    greater ones, then the smaller ones, until every component is a star around
    its smallest node. Edges stay in tables; only a row count and a checksum
    reach the driver. The number of passes grows with the logarithm of the
    longest path.
    """
    edges = edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")
    ).where("node <> low")
    edges = stored(edges.distinct(), "edges")
    before = _state(edges)
    while before[0]:
        edges = stored(_small_star(_large_star(edges)), "edges")
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.withColumnRenamed("low", "component")


def _state(edges: DataFrame) -> tuple:
    checksum = F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), checksum).first())


def _large_star(edges: DataFrame) -> DataFrame:
    ends = edges.union(edges.select("low", "node")).toDF("node", "other")
    least = ends.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    greater = ends.where("other > node").join(least, "node")
    return greater.select(F.col("other").alias("node"), F.col("least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("low").alias("least"))
    others = edges.join(least, "node").where("low <> least").select("low", "least")
    return least.union(others).toDF("node", "low").distinct()
