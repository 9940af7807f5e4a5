"""Connected components of a graph given as rows, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.ranking import materialize


def components(edges: DataFrame) -> DataFrame:
    """One row ``(id, component)`` for each vertex of ``edges(a, b)``; the component is its smallest vertex.

    Each step hangs vertices below smaller neighbours, once with the larger and once with the smaller
    ones, until nothing changes; paths shrink to stars in about log(n) steps. Neighbours are reduced to
    their minimum before they are sent, so a vertex with very many edges costs one row for each task.
    Steps are written to the checkpoint folder, which keeps plans short and survives lost executors.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = materialize(small.where("a <> b").distinct())
