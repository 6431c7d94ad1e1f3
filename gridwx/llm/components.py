"""Connected components of a graph given by links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwx.llm.tables import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, from links (a, b).

    Every round takes the smallest root among a node's neighbours, then that root's own
    root, so roots spread in steps that double. Each round is written, and the rounds end when
    no root changes. A node needs few links, but may be the root of many: the join on roots has unique
    rows on one side, and Spark splits the other.
    """
    both = links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a"))
    edges = staged(both.toDF("node", "next").distinct(), "links")
    roots = staged(edges.groupBy("node").agg(F.least("node", F.min("next")).alias("root"), F.lit(True).alias("changed")), "roots")
    while roots.where("changed").limit(1).count():
        near = edges.join(roots.select(F.col("node").alias("next"), "root"), "next").groupBy("node").agg(F.min("root").alias("near"))
        step = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("via"))
        of_root = roots.select(F.col("node").alias("via"), F.col("root").alias("top"))
        step = step.join(of_root, "via", "left").withColumn("new", F.least("via", F.coalesce("top", "via")))
        roots = staged(step.select("node", F.col("new").alias("root"), (F.col("new") < F.col("root")).alias("changed")), "roots")
    return roots.select("node", "root")
