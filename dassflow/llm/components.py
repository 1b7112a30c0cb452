"""Connected components of a large edge table.

Star contraction: each pass points every node of an edge at the least node
near it, until each component is one star around its least member. Degrees
don't matter: the least neighbour is a map-side aggregate, and the join that
spreads it can be split by adaptive execution. Each pass is written to the
shared folder, so lost executors cost one pass and the plan stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dassflow.runtime import fresh_path


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Connect the larger neighbours of each node (or else the smaller ones and itself) to its least neighbour."""
    down = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    pairs = down.union(down.select("v", "u").toDF("u", "v")) if larger else down
    least = pairs.groupBy("u").agg(F.least(F.min("v"), "u").alias("least"))
    joined = pairs.join(least, "u")
    if larger:
        found = joined.where("v > u").select(F.col("v").alias("a"), F.col("least").alias("b"))
    else:
        found = joined.select(F.col("v").alias("a"), F.col("least").alias("b")).union(least.select("u", "least"))
    return found.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least member) of every node of ``edges`` but the least ones.

    ``edges`` has two long columns. Loops and repeated edges change nothing,
    an edge with a null end is no edge, and no edges give no rows.
    """
    spark = edges.sparkSession
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(f"`{a}` != `{b}`").distinct()
    before = None
    while True:
        path = fresh_path(spark, "components")
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or state[0] == 0:
            return edges.toDF("node", "component")
        before = state
        edges = _stars(_stars(edges, larger=True), larger=False)
