"""Connected components of a link table, by alternating large-star and small-star steps in Spark.

Each round links every node to the smallest node it has seen and reads the
result back from a table in the shared folder, so a lost executor never reruns
earlier rounds. Links of one node are only joined and aggregated, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.session import new_work_dir


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table to ``folder/name`` and read it back: later steps start from these files."""
    df.write.parquet(path := f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Links (low, high) after one step: neighbours go to the smallest node around."""
    if large:  # every larger neighbour of a node goes to the node's smallest neighbour
        both = links.select(F.col("low").alias("node"), F.col("high").alias("near")).union(
            links.select(F.col("high").alias("node"), F.col("low").alias("near")))
    else:  # a node's smaller neighbours, and the node itself, go to the smallest of them
        both = links.select(F.col("high").alias("node"), F.col("low").alias("near"))
    smallest = both.groupBy("node").agg(F.min("near").alias("least"))
    if large:
        moved = both.join(smallest, "node").where("near > node").select(F.least("least", "node").alias("low"), F.col("near").alias("high"))
    else:
        moved = both.join(smallest, "node").where("near > least").select(F.col("least").alias("low"), F.col("near").alias("high")).union(
            smallest.select(F.col("least").alias("low"), F.col("node").alias("high")))
    return moved.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node of the links (low, high), ``component`` being its smallest reachable node.

    Nulls aren't nodes. Links in any direction, repeated links and links of a
    node to itself are fine; a node with only the latter doesn't appear.
    """
    folder = new_work_dir(links.sparkSession, "components")
    links = links.select(F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high")).where("low < high")
    links = stored(links.distinct(), folder, "links-0")
    before = None
    for step in range(1, 1000):
        links = stored(_star(_star(links, large=True), large=False), folder, f"links-{step}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct())
