"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.ranks import stored


def _starred(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours on one side of it to its smallest neighbour.

    ``edges`` are (low, high) pairs. The large star moves the larger neighbours of every
    node, the small star the smaller ones and the node itself. Both keep the components.
    """
    flipped = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    around = flipped if not larger else flipped.unionByName(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    least = around.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    moved = around.join(least, "node")
    if larger:
        moved = moved.filter(F.col("other") > F.col("node")).select(F.col("least").alias("low"), F.col("other").alias("high"))
    else:
        moved = moved.select(
            F.col("least").alias("low"), F.explode(F.array("other", "node")).alias("high")
        )
    return moved.filter(F.col("low") < F.col("high")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (low, high), low < high; the component is its smallest node.

    Alternating large and small stars contract the graph in a number of rounds that grows
    with the logarithm of its size. Each round is a minimum per node and a join, so a node
    with very many neighbours is pre-aggregated and never gathered.
    """
    edges, last = stored(edges.distinct()), None
    while True:
        edges = stored(_starred(_starred(edges, larger=True), larger=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == last:
            break
        last = now
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
