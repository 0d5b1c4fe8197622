"""Connected components of a graph given as edge rows, by alternating large-star
and small-star steps.

Every step is one aggregation (the smallest neighbour of each node) and one
join, so no node's neighbours are ever gathered in one place, and edges never
outnumber those of the step before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galphot.session import fresh_dir


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write to a new folder of the shared work folder and read it back: this cuts
    the lineage and survives the loss of any executor."""
    path = fresh_dir(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _star(edges: DataFrame, both_ways: bool) -> DataFrame:
    """One star step on edges (u, v) with u > v. Large-star (`both_ways`) links every
    larger neighbour of a node to the smallest of the node and its neighbours;
    small-star does so for the node and its smaller neighbours."""
    if both_ways:
        arcs = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = arcs.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        out = arcs.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        out = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        out = out.unionByName(least.withColumnRenamed("m", "v"))
    return out.filter("u != v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (two integer columns, in any order).

    `component` is the smallest node reachable. Self-links, repeated edges and
    edges with a NULL end are ignored. The loop ends when a pair of steps leaves
    the edges as they were, after about log² of the longest path.
    """
    a, b = (F.col(f"`{c}`").cast("bigint") for c in edges.columns[:2])
    edges = stored(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), a.isNotNull().alias("x"), b.isNotNull().alias("y"))
        .filter("x AND y AND u != v").select("u", "v").distinct(), "components")
    state = None
    while True:
        edges = stored(_star(_star(edges, True), False), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
