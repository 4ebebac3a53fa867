"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (a, b): node and component.

    Each round takes the smallest label among the neighbours and then jumps to
    that label's own label, which halves long chains. Neighbours' labels are
    added up before the shuffle, so a node with many links is no burden. Labels
    are merged with the links, never broadcast: the driver would hold those of
    every round.
    """
    edges = cut_lineage(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = cut_lineage(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")))
    while True:
        near = edges.join(labels.hint("merge"), edges["b"] == labels["node"]).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near.hint("merge"), "node").select("node", "component", F.least("component", "near").alias("low"))
        onward = labels.select(F.col("node").alias("low"), F.col("component").alias("far"))
        moved = cut_lineage(lower.join(onward.hint("merge"), "low").select("node", F.least("low", "far").alias("component"), (F.least("low", "far") < F.col("component")).alias("moved")))
        labels = moved.select("node", "component")
        if moved.where("moved").isEmpty():
            return labels
