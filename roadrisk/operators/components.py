"""Connected components and dense numbering, as distributed DataFrame loops.

``connected_components`` labels every vertex with the smallest vertex id of
its component by alternating two rewrites of the edge list (the "large star"
and "small star" steps of Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014).  Both connect a vertex's neighbours to the smallest of
them, which keeps the components and shortens every path, so the number of
rounds grows with the logarithm of the longest path and there is no round
limit.  Every round is stored in the shared work folder, which cuts the lineage
and lets a lost executor resume from the last round instead of the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.staging import stage_table
from ..session import shared_dir


def _star(arcs: DataFrame, keep_larger: bool) -> DataFrame:
    """Link each vertex's neighbours to the smallest of the vertex and its
    neighbours.  ``arcs(u, v)`` lists neighbours ``v`` of ``u``; the large
    star (``keep_larger``) relinks only the neighbours above ``u``, the small
    star ``u`` as well.  Links can repeat."""
    least = arcs.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    moved = arcs.where(F.col("v") > F.col("u")) if keep_larger else arcs
    ends = ["v"] if keep_larger else ["v", "u"]
    linked = moved.join(least, "u").select(F.explode(F.array(*ends)).alias("a"), F.col("m").alias("b"))
    return linked.where(F.col("a") != F.col("b"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertices(id)`` and undirected ``edges(src, dst)`` to ``(id, component)``,
    ``component`` being the smallest id in the vertex's component.  Ids can be
    of any type that sorts."""
    spark = vertices.sparkSession
    links = stage_table(spark, edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.select(F.inline(F.array(
            F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
            F.struct(F.col("b").alias("u"), F.col("a").alias("v")))))
        large = stage_table(spark, _star(both, keep_larger=True), "large-stars")
        links = stage_table(spark, _star(large.toDF("u", "v"), keep_larger=False).distinct(),
                            "small-stars")
        now = links.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long")),
                        F.sum(F.hash("b", "a").cast("long"))).first()
        if now == state:
            return vertices.join(links.select(F.col("a").alias("id"), "b"), "id", "left").select(
                "id", F.coalesce("b", "id").alias("component"))
        state = now


def dense_index(df: DataFrame, column: str, alias: str = "index") -> DataFrame:
    """Number the distinct values of ``column`` 0, 1, 2, ... in ascending
    order, without sending them to one task: a range-partitioned sort spreads
    them over partitions in order, each partition numbers its own rows, and a
    table of one row per partition gives each partition its starting offset."""
    shared_dir(df.sparkSession)
    distinct = df.select(column).distinct().orderBy(column).checkpoint()
    tagged = distinct.select(column, F.spark_partition_id().alias("_p"),
                             F.monotonically_increasing_id().alias("_m")).checkpoint()
    starts = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"), F.min("_m").alias("_m0"))
    starts = starts.select("_p", "_m0", (F.sum("_n").over(
        Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    numbered = tagged.join(F.broadcast(starts), "_p").select(
        column, (F.coalesce("_off", F.lit(0)) + F.col("_m") - F.col("_m0")).alias(alias))
    return df.join(numbered, column)
