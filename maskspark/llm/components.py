"""Connected components of a graph as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskspark.session import stage


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is connected with, for every node of the edges.

    Each round gives every node the smallest label among its neighbours and then
    the label of that label, so labels travel in growing steps.  Rounds end when
    no label changes.
    """
    links = edges.select(F.col(a).alias("node"), F.col(b).alias("other")).where(F.col("node") != F.col("other"))
    both = stage(links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct(), "links")
    labels = stage(edges.select(F.explode(F.array(a, b)).alias("node")).distinct()
                   .join(both.groupBy("node").agg(F.min("other").alias("low")), "node", "left")
                   .select("node", F.least("node", "low").alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node")
                .agg(F.min("component").alias("near")))
        moved = (labels.join(near, "node", "left")
                 .select("node", F.col("component").alias("old"), F.least("component", "near").alias("component")))
        over = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        moved = stage(moved.join(over, "component", "left")
                      .select("node", "old", F.least("component", "next").alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.where(F.col("old") != F.col("component")).isEmpty():
            return labels
