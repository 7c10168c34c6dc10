"""Documents whose sets of word n-grams overlap, by vertical partitioning.

The n-grams have one global order: that of their 64-bit hashes.  It is cut into equal
fragments.  Overlaps are counted in each fragment on its own and summed per pair, so the set
of a very long document never has to sit in one row.

Comparing every pair would be quadratic, so three exact rules leave pairs out:

1. A document that links must share most of its n-grams.  If its first fragments alone hold
   too many n-grams that no other set has, it links with nothing.
2. Among the rest, ordered by frequency, two linked sets share one of their few rarest
   n-grams.  Sets that share such an n-gram form a block.
3. Each block is first compared with its least edited set.  After that only sets of
   different components are compared, as other pairs cannot change the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cartwheel.llm.graph import components
from cartwheel.llm.tables import Scratch
from cartwheel.llm.text import returning_memory, shingles

FRAGMENTS = 4
BROADCAST_ROWS = 1_000_000


def _node(grams: np.ndarray) -> int:
    """A signed 64-bit name for a set; equal sets have equal names."""
    return int(np.uint64(xxh3_64_intdigest(grams.tobytes())).astype(np.int64))


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, the size of its set and the set's name."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes = [], []
            for text in batch.column("text"):
                grams = shingles(text.as_py(), width)
                sizes.append(len(grams))
                nodes.append(_node(grams))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())],
                ["doc_id", "n", "node"])
    return docs.select("doc_id", "text").mapInArrow(returning_memory(run), "doc_id long, n long, node long")


def _grams(docs: DataFrame, width: int, fragments: int) -> DataFrame:
    """``(fragment, node, n, grams)`` for the first ``fragments`` of the global order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = np.array([(i << 64) // FRAGMENTS - (1 << 63) for i in range(1, FRAGMENTS)])
        for batch in batches:
            texts = batch.column("text")
            for start in range(0, len(texts), 500):
                rows = []
                for text in texts.slice(start, 500):
                    grams = shingles(text.as_py(), width)
                    parts = np.split(grams, np.searchsorted(grams, cuts))[:fragments]
                    rows += [(i, _node(grams), len(grams), part)
                             for i, part in enumerate(parts) if len(part)]
                ends = np.cumsum([0] + [len(r[3]) for r in rows])
                values = np.concatenate([r[3] for r in rows]) if rows else np.empty(0, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int32()),
                     pa.array([r[1] for r in rows], pa.int64()),
                     pa.array([r[2] for r in rows], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))],
                    ["fragment", "node", "n", "grams"])
    return docs.select("text").mapInArrow(
        returning_memory(run), "fragment int, node long, n long, grams array<long>")


def _slack(n: Column, percent: int) -> Column:
    """How many n-grams of a set of size n a linked partner may lack."""
    return F.floor(n * (100 - percent) / 100)


def _can_link(most: Column, percent: int) -> Column:
    """Whether sets a and b reach the limit if they have ``most`` n-grams in common."""
    return 100 * most >= percent * (F.col("a.n") + F.col("b.n") - most)


def _most_common() -> Column:
    """A bound on the common n-grams of a and b, given the start of each in global order.

    Up to the end of the start that ends first, both starts hold all common n-grams.
    """
    beyond = [F.col(f"{s}.shared") - F.size(f"{s}.rare") for s in "ab"]
    return (F.size(F.array_intersect("a.rare", "b.rare"))
            + F.when(F.col("a.last") <= F.col("b.last"), beyond[0]).otherwise(beyond[1]))


def _verify(pairs: DataFrame, grams: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` whose sets ``a`` and ``b`` link: overlaps by fragment, summed."""
    sides = [grams.select(F.col("node").alias(s), F.col("fragment"), F.col("n").alias(f"n_{s}"),
                          F.col("grams").alias(f"grams_{s}")) for s in "ab"]
    partial = (pairs.join(sides[0], "a").join(sides[1], ["b", "fragment"])
               .select(*pairs.columns, "n_a", "n_b",
                       F.size(F.array_intersect("grams_a", "grams_b")).alias("common")))
    total = partial.groupBy(*pairs.columns, "n_a", "n_b").agg(F.sum("common").alias("common"))
    return total.filter(100 * F.col("common") >= percent
                        * (F.col("n_a") + F.col("n_b") - F.col("common"))).select(*pairs.columns)


def overlap_components(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """Group documents that are linked by the Jaccard similarity of their word n-grams.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  Two documents
    link when 100 x common n-grams >= percent x n-grams of both.  Returns one row per row of
    ``docs``: ``doc_id``, ``n_shingles`` (the size of its set) and ``component_id``, the
    smallest ``doc_id`` that links lead to, itself included.  A text that is NULL or has no
    words has an empty set and links with nothing.  Repeated rows are returned repeatedly.  A row
    with a NULL ``doc_id`` joins the component of an equal set, if any, and no other.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "overlap")
    members = scratch.keep(_sets(docs, width))
    full = members.filter("n > 0")

    # Rule 1: n-grams of the first fragment that one set alone has.
    owners = (_grams(docs, width, 1).select("node", F.explode("grams").alias("gram"))
              .groupBy("gram").agg(F.min("node").alias("node"), F.max("node").alias("other")))
    lone = owners.filter("node = other").groupBy("node").agg(F.count("*").alias("lone"))
    nodes = full.groupBy("node").agg(F.min("n").alias("n"), F.min("doc_id").alias("doc_id"))
    left = scratch.keep(
        nodes.join(lone, "node", "left")
        .filter(F.coalesce("lone", F.lit(0)) <= _slack(F.col("n"), percent)).select("doc_id"))
    few = left.count() <= BROADCAST_ROWS
    kept = docs.select("doc_id", "text").join(F.broadcast(left) if few else left, "doc_id", "semi")
    grams = scratch.keep(_grams(kept, width, FRAGMENTS).dropDuplicates(["node", "fragment"]))

    # Rule 2: the rarest shared n-grams of each set.
    each = grams.select("node", "n", F.explode("grams").alias("gram"))
    common = each.groupBy("gram").agg(F.count("*").alias("df")).filter("df > 1")
    ranked = (each.join(common, "gram").groupBy("node", "n")
              .agg(F.sort_array(F.collect_list(F.struct("df", "gram"))).alias("order")))
    shared = F.size("order")
    length = _slack(F.col("n"), percent) + 1 - (F.col("n") - shared)
    rare = scratch.keep(
        ranked.filter(length > 0).withColumn("start", F.slice("order", F.lit(1), length.cast("int")))
        .select("node", "n", shared.alias("shared"), F.col("start.gram").alias("rare"),
                F.element_at("start", -1).alias("last")))

    # Rule 3: the least edited set of each block first, then sets of different components.
    blocks = rare.select("node", "n", "shared", F.explode("rare").alias("gram"))
    heads = (blocks.groupBy("gram")
             .agg(F.min(F.struct((1 - F.col("shared") / F.col("n")).alias("edited"),
                                 "node", "n", "shared")).alias("head"), F.count("*").alias("size"))
             .filter("size > 1").select("gram", "head.*"))
    first = (blocks.alias("a").join(heads.alias("b"), "gram")
             .filter((F.col("a.node") != F.col("b.node"))
                     & _can_link(F.least("a.shared", "b.shared"), percent))
             .select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))
             .distinct())
    links = scratch.keep(_verify(first, grams, percent))
    roots = scratch.keep(components(links, scratch))

    placed = (rare.select("node", F.explode("rare").alias("gram")).join(roots, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    mixed = (placed.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high"))
             .filter("low != high").select("gram"))
    # a set's list of n-grams follows only those of them that are left, not each one
    spread = scratch.keep(placed.join(mixed, "gram").join(rare, "node"))
    second = (spread.alias("a").join(spread.alias("b"), "gram")
              .filter((F.col("a.node") < F.col("b.node")) & (F.col("a.root") != F.col("b.root"))
                      & _can_link(F.least("a.shared", "b.shared"), percent)
                      & _can_link(_most_common(), percent)
                      # a pair that shares several n-grams counts at the first of them
                      & (F.get(F.array_intersect("a.rare", "b.rare"), F.lit(0)) == F.col("gram")))
              .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"),
                      F.col("a.root").alias("root_a"), F.col("b.root").alias("root_b")))
    links = _verify(scratch.keep(second), grams, percent)
    merged = components(links.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")), scratch)

    named = (members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
             .join(merged.select(F.col("node").alias("root"), F.col("root").alias("top")), "root", "left")
             .select("doc_id", "n", F.coalesce("top", "root").alias("root")))
    # written first: Spark splits the rows of a large component only in a join of plain tables
    named = scratch.keep(named)
    lowest = scratch.keep(named.filter("n > 0").groupBy("root").agg(F.min("doc_id").alias("lowest")))
    return named.join(lowest, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("lowest")).otherwise(F.col("doc_id")).alias("component_id"))
