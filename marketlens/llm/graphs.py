"""Tables that a job stores on the way, and connected components of a graph held in one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.storage import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back: lost executors cost no earlier step again."""
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """The component of every node of an undirected graph with edges (a, b), as (node, component).

    In each round every node joins the neighbour whose hash is smallest, and the graph is contracted. Hashes change by
    round, so the rounds grow with the logarithm of the number of nodes, whatever the order of their ids.
    """
    edges = stored(edges.where("a <> b").distinct(), "edges")
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    labels, turn = nodes.withColumn("component", F.col("node")), 0
    while not edges.isEmpty():

        def order(node: str) -> Column:
            return F.struct(F.xxhash64(node, F.lit(turn)), F.col(node))

        both = edges.union(edges.select("b", "a"))
        joins = both.groupBy("a").agg(F.min(order("b")).alias("to")).where(F.col("to") < order("a"))
        joins = stored(joins.select(F.col("a").alias("old"), F.col(f"to.{joins.schema['to'].dataType.names[1]}").alias("new")), "joins")
        labels = labels.join(joins, labels["component"] == joins["old"], "left")
        labels = labels.select("node", F.coalesce("new", "component").alias("component"))
        for side in ("a", "b"):
            edges = edges.join(joins, edges[side] == joins["old"], "left").withColumn(side, F.coalesce("new", side))
            edges = edges.select("a", "b")
        edges = stored(edges.where("a <> b").distinct(), "edges")
        turn += 1
        if turn % 4 == 0:
            labels = stored(labels, "labels")
    return stored(labels, "components")
