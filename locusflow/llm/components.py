"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusflow.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Distributed union-find: ``(a long, b long)`` links to ``(node, component)``.

    ``component`` is the smallest node that can be reached, the node itself
    included.  Nodes without a link to another node are not returned; nulls,
    repeated links and links from a node to itself are ignored.

    Each round hooks every set onto the neighbouring set with the smallest
    hashed id and then follows those hooks twice (path compression).  As the
    hashed order is random, the number of sets at least halves per round on
    average, whatever the shape of the graph.  All steps are aggregates with
    partial sums and equi-joins, so a node with very many links is no problem.
    """
    links = stored(_tidy(links.select("a", "b")), "links")
    names = stored(
        links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("name", F.col("node")), "sets"
    )
    while not links.isEmpty():
        ends = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = ends.groupBy("a").agg(F.min(F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("to"))).alias("best"))
        smaller = F.struct(F.xxhash64("a"), F.col("a")) > F.struct(F.col("best.h"), F.col("best.to"))
        hooks = best.select(F.col("a").alias("at"), F.when(smaller, F.col("best.to")).otherwise(F.col("a")).alias("to"))
        hooks = stored(_follow(_follow(hooks)), "hooks")
        names = stored(_rename(names, hooks, "name"), "sets")
        links = stored(_tidy(_rename(_rename(links, hooks, "a"), hooks, "b")), "links")
    smallest = names.groupBy("name").agg(F.min("node").alias("component"))
    return names.join(smallest, "name").select("node", "component")


def _tidy(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _rename(df: DataFrame, hooks: DataFrame, column: str) -> DataFrame:
    return df.join(hooks.withColumnRenamed("at", column), column, "left").select(
        *[F.coalesce("to", column).alias(column) if c == column else F.col(c) for c in df.columns]
    )


def _follow(hooks: DataFrame) -> DataFrame:
    further = hooks.select(F.col("at").alias("to"), F.col("to").alias("further"))
    return hooks.join(further, "to", "left").select("at", F.coalesce("further", "to").alias("to"))
