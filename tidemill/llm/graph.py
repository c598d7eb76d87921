"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.workspace import store


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component is named by its smallest node.

    In each pass a node takes the smallest label among its neighbours and then
    that label's own label, so chains shorten by more than half. Passes are
    written as tables, and they end when no label changes. Nodes without a link
    are not listed.
    """
    edges = store(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select(
        "node", F.least("node", "least").alias("component"), F.lit(True).alias("changed")
    )
    labels = store(labels, "components")
    while not labels.where("changed").isEmpty():
        around = (
            edges.join(labels.select(F.col("node").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("least"))
        )
        lowered = labels.join(around, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "least").alias("component")
        )
        roots = labels.select(F.col("node").alias("component"), F.col("component").alias("root"))
        labels = store(lowered.join(roots, "component").select(
            "node", F.least("component", "root").alias("component"), (F.least("component", "root") != F.col("old")).alias("changed")
        ), "components")
    return labels.select("node", "component")
