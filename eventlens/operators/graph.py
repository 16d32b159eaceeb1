"""Groups of things that links connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import shared_dir


def connected_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, group_id) for every node with a link to another; ``group_id`` is the smallest node that links reach.

    Alternating star steps: every node first hands its larger neighbours, then
    its smaller ones, to the smallest node it knows. Links never grow in
    number, and chains shrink by a share in every step, so their length hardly
    matters. Each step is stored in the shared folder; only a count and a
    checksum reach the driver.
    """
    shared_dir(links.sparkSession)
    high, low = F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    edges = links.where(F.col(a) != F.col(b)).select(high, low).distinct().checkpoint()
    state = None
    while True:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("near")).union(edges.select("low", "high"))
        first = both.groupBy("node").agg(F.least("node", F.min("near")).alias("first"))
        large = (both.where("near > node").join(first, "node")
                 .select(F.col("near").alias("high"), F.col("first").alias("low")).distinct())
        lowest = large.groupBy("high").agg(F.min("low").alias("first"))
        small = large.join(lowest, "high").where("low <> first").select(F.col("low").alias("high"), F.col("first").alias("low"))
        edges = small.union(lowest).distinct().checkpoint()
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state == before:
            break
    return (edges.select(F.col("high").alias("node"), F.col("low").alias("group_id"))
            .union(edges.select("low", "low").distinct()))
