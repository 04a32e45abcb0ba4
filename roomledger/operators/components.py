"""Connected components of a graph that lives in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.session import new_run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the (a, b) edges; a component is its smallest node.

    Each round links every node's larger neighbours to its smallest one, then
    every node's smaller neighbours likewise.  Long chains shrink by half or
    more a round.  Rounds end when the edges, all of them then from a node to
    the smallest one of its component, stay the same.  Each round's edges are
    written to the shared folder, so a lost executor costs one round at most.
    """
    spark = edges.sparkSession
    folder = new_run_dir(spark, "components")
    links, before, number = edges.where("a <> b").select("a", "b"), None, 0
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        # Dealt anew after its aggregation, or Spark could not split a node with many neighbours.
        links = both.join(least.hint("rebalance"), "a").where("b > a").select(
            F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = links.join(least.hint("rebalance"), "a").where("b <> least").select(
            F.col("b").alias("a"), F.col("least").alias("b")).union(least).distinct()
        links.write.parquet(path := f"{folder}/round-{number}")
        links = spark.read.parquet(path)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        before, number = now, number + 1
