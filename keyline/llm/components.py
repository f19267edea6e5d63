"""Connected components of large graphs by alternating star operations.

Links lead from a node to a smaller one.  The large star of a node moves its
larger neighbours to its smallest neighbour, the small star its smaller ones.
Repeated in turn they leave each node linked to the smallest node that it can
reach, in a number of rounds that grows with the logarithm of the longest path.
Every step is a join and a pre-aggregated minimum, so a node with very many links
is no task of its own.  Rounds are written to the checkpoint folder, which cuts
lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.session import job_folder


def _starred(links: DataFrame, both_ways: bool) -> DataFrame:
    """Large stars (``both_ways``) or small stars of all nodes."""
    sides = links.union(links.select(F.col("to").alias("node"), F.col("node").alias("to"))) if both_ways else links
    lowest = sides.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low"))
    moved = sides.join(lowest, "node")
    if both_ways:
        moved = moved.where("to > node").select(F.col("to").alias("node"), F.col("low").alias("to"))
    else:
        moved = moved.where("to > low").select(F.col("to").alias("node"), F.col("low").alias("to")).union(lowest)
    return moved.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For each linked node the smallest node it can reach: columns ``node`` and ``component``.

    ``links`` has columns ``a`` and ``b``; each link is needed once, in either
    direction.  The smallest node of a component, nodes without links and links with
    a null end have no row.
    """
    spark = links.sparkSession
    folder, step, before = job_folder(spark, "components"), 0, None
    links = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    while True:
        links.write.parquet(f"{folder}/{step}")
        links = spark.read.parquet(f"{folder}/{step}")
        state = tuple(links.agg(F.count("*"), F.sum(F.hash("node", "to").cast("long")), F.sum(F.xxhash64("node", "to").cast("decimal(20)"))).first())
        if state[0] == 0 or state == before:
            return links.select("node", F.col("to").alias("component"))
        before, step = state, step + 1
        links = _starred(_starred(links, True), False)
