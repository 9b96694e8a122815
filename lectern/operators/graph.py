"""Connected components of an edge table, by iterative min-label propagation.

Each round every node takes the smallest label among itself and its
neighbours, then follows its label's own label once (pointer jumping), which
shortens long chains.  A round is two joins and a grouped min; the labels are
checkpointed every round, so lineage stays short and a lost executor costs at
most one round.  The loop ends when a round changes no label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.sources.workdir import materialize

SALTS = 8


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component``: the smallest node id reachable from each node.

    Only nodes that appear in ``edges`` are returned.  Edges are undirected.
    """
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    links = materialize(pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = materialize(links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")))
    while True:
        offered = links.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "label")
        own = labels.withColumn("old", F.col("label"))
        spread = offered.withColumn("old", F.lit(None).cast("long")).unionByName(own)
        spread = spread.groupBy("node").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        # Most nodes of a large component share one label, so they look it up in several tasks.  A label that
        # keeps its own label leads nowhere and isn't repeated for them.
        from_here = spread.withColumn("salt", F.pmod(F.xxhash64("node"), F.lit(SALTS)))
        ahead = spread.where("label < node").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        same = (F.col("s.label") == F.col("t.node")) & (F.col("s.salt") == F.col("t.salt"))
        hop = from_here.alias("s").join(ahead.alias("t"), same, "left")
        label = F.least(F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label")))
        new = materialize(hop.select(F.col("s.node").alias("node"), label.alias("label"), (label != F.col("s.old")).alias("moved")))
        moved = new.agg(F.sum(F.col("moved").cast("long"))).first()[0] or 0
        labels = new.select("node", "label")
        if moved == 0:
            return labels.select("node", F.col("label").alias("component"))


def component_groups(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``id, group_id, group_size`` for every node of a component of two or more."""
    comp = connected_components(edges, src, dst)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("id"), F.col("component").alias("group_id"), "group_size"
    )
