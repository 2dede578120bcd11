"""Connected components of an undirected graph held as DataFrames.

Min-label propagation with pointer jumping: every vertex starts labelled with
itself; each round a vertex takes the smallest label among itself and its
neighbours, and then the label of its label (which halves chain lengths). The
loop stops when no label changes, which is guaranteed because labels only
decrease. Each round is two joins and an aggregate; labels are checkpointed
every round so the plan never grows with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.session import durable


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(vertex, component) where component is the smallest vertex of its component.

    ``vertices`` has column ``v``; ``edges`` has ``src`` and ``dst`` (direction
    ignored, repeats and self-loops allowed).
    """
    both = durable(edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                   .where(F.col("src") != F.col("dst")).distinct())
    labels = durable(vertices.select("v").distinct().select("v", F.col("v").alias("label")))
    while True:
        spread = both.join(labels, both["src"] == labels["v"]).select(F.col("dst").alias("v"), "label")
        stepped = labels.unionByName(spread).groupBy("v").agg(F.min("label").alias("label"))
        hop = stepped.select(F.col("v").alias("label"), F.col("label").alias("_hop"))
        jumped = (stepped.join(hop, "label", "left")
                  .select("v", F.least(F.col("label"), F.coalesce("_hop", F.col("label"))).alias("label")))
        jumped = durable(jumped)
        changed = (jumped.join(labels.select("v", F.col("label").alias("_old")), "v")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.select(F.col("v").alias("vertex"), F.col("label").alias("component"))
