"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, root)`` for every linked node; ``root`` is the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b``.  Each pass hangs the larger neighbours of a
    node, then the node and its smaller ones, below the smallest of them, until only stars are
    left, which takes about log(nodes) passes.  A node with very many links is only ever joined
    to its own minimum.  Every pass is written, so a lost executor repeats one pass at most.
    """
    edges = (links.filter(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        edges = scratch.keep(edges)
        centres = edges.select(F.col("b").alias("a"), "b")
        roots = (edges.unionByName(centres).groupBy(F.col("a").alias("node"))
                 .agg(F.min("b").alias("root"), F.max("b").alias("other")))
        # in a star no node hangs below two others, and its centre hangs below none
        if not roots.agg(F.bool_or(F.col("root") != F.col("other"))).first()[0]:
            return roots.drop("other")
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = (both.join(low, "a").filter(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        edges = (large.join(low, "a").filter(F.col("b") != F.col("low"))
                 .select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.select("a", F.col("low").alias("b"))).distinct())
