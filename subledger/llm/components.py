"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, functions as F

from subledger.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder as Parquet and read from there.

    Unlike a checkpoint, the table read back has its true size, which joins in
    long loops are planned by.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/saved-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _lowest(edges: DataFrame) -> DataFrame:
    """For each node ``u`` the lowest of its neighbours ``v`` and itself."""
    return edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def join_components(links: DataFrame) -> DataFrame:
    """Union-find over links (u, v): returns (node, root), root being a component's lowest node.

    Alternates two steps until nothing changes: every node hands its higher
    neighbours, then its lower ones, to the lowest. Both only ever compare a
    node with a minimum, so a node with millions of links never sits in one
    task. Nodes that are roots are not listed.
    """
    edges, seen = saved(links.where("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = now
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_lowest(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lowest = _lowest(large)
        small = (large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(lowest.select("u", F.col("m").alias("v"))))
        edges = saved(small.where("u <> v").distinct())
