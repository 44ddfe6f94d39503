"""Connected components of large graphs, entirely in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import new_work_path


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of the ``edges`` (a, b) its component's smallest node: node, component.

    Each round ranks the nodes anew by a hash, merges every node into the best-ranked one
    within two steps of it, and goes on with the edges between merged nodes, so paths and
    stars alike shrink to nothing in a few rounds.  Nodes can be of any type that sorts.

    Each round's tables are written to the shared work folder.  That keeps the lineage
    short, and lets Spark split a node with very many edges in every join, as no join
    shares its shuffle with a grouping.  Edges with a null end, and a node's edges to
    itself, connect nothing; a node without other edges is not in the result.
    """
    spark, work, count = edges.sparkSession, new_work_path(edges.sparkSession, "components"), 0

    def stored(df: DataFrame) -> DataFrame:
        nonlocal count
        count += 1
        df.write.parquet(f"{work}/{count}")
        return spark.read.schema(df.schema).parquet(f"{work}/{count}")

    links = stored(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct())
    merges: list[DataFrame] = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ranked = lambda node: F.struct(F.xxhash64(node, F.lit(len(merges))).alias("rank"), F.col(node).alias("node"))
        nearest = stored(both.groupBy("a").agg(F.min(ranked("b")).alias("best")).select(F.col("a").alias("b"), F.least("best", ranked("a")).alias("best")))
        merged = stored(both.join(nearest, "b").groupBy(F.col("a").alias("node")).agg(F.min("best").alias("best")).select("node", F.col("best.node").alias("into")))
        merges.append(merged)
        links = links.join(merged.select(F.col("node").alias("a"), F.col("into").alias("c")), "a")
        links = links.join(merged.select(F.col("node").alias("b"), F.col("into").alias("d")), "b")
        links = stored(links.select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).filter("a < b").distinct())
    if not merges:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    last = merges.pop()
    while merges:
        last = merges.pop().join(last.select(F.col("node").alias("into"), F.col("into").alias("onward")), "into", "left").select("node", F.coalesce("onward", "into").alias("into"))
    last = stored(last)
    smallest = stored(last.groupBy("into").agg(F.min("node").alias("component")))
    return last.join(smallest, "into").select("node", "component")
