"""Test items that leaked into training documents, by size-partitioned MinHash containment.

A long document contains a short item when it holds most of the item's word n-grams.  The
likeness of the two sets is tiny then, so the item's MinHash values (the lowest hashes of its
n-grams) are looked up among the document's n-grams instead.  Items are partitioned by size,
and every partition has its own signature length: long enough that a document which holds the
wanted share of the n-grams must hold one of the signature, so the search misses nothing.
Candidates are then verified by exact containment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import Scratch

BROADCAST_ROWS = 1_000_000


def _with_shingles(df: DataFrame, width: int, name: str) -> DataFrame:
    """Replaces ``text`` by hashed n-grams of its letter-and-digit words in lower case."""
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    grams = F.transform(F.sequence(F.lit(0), F.size("words") - width),
                        lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(width)]))
    return (df.withColumn("words", F.transform(words, lambda w: F.xxhash64(w)))
            .withColumn(name, F.when(F.size("words") >= width, grams)).drop("words", "text"))


def _small(df: DataFrame) -> DataFrame:
    """Broadcast a table that was counted to be small; leave any other to a shuffled join."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def contained_items(docs: DataFrame, items: DataFrame, width: int = 5,
                    percent: int = 80) -> DataFrame:
    """Pairs of a document and a test item whose n-grams it holds to ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``.  Returns
    ``doc_id``, ``item_id``, ``n_item`` (distinct n-grams of the item), ``common`` and
    ``containment`` (0 to 1), one row per pair.  A text that is NULL or has fewer words than
    ``width`` has no n-gram and is never reported.  Rows with a NULL id are left out, as
    nothing could refer to them; repeated rows count once.
    """
    grams = (_with_shingles(items.select("item_id", "text"), width, "grams")
             .filter("item_id IS NOT NULL AND size(grams) > 0")
             .select("item_id", F.array_distinct("grams").alias("grams")).distinct())
    # sizes up to 2, 4, 8, ... share a signature length, that of the largest size
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("grams"))))
    length = F.floor(largest * (100 - percent) / 100).cast("int") + 1
    signature = grams.select(
        "item_id", F.explode(F.slice(F.sort_array("grams"), F.lit(1), length)).alias("gram"))

    texts = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    # explode() would first filter on the array's size, and make each array anew for that
    candidates = (_with_shingles(texts, width, "found")
                  .select("doc_id", F.explode_outer("found").alias("gram"))
                  .join(_small(signature), "gram").select("doc_id", "item_id").distinct())
    candidates = Scratch(docs.sparkSession, "decontamination").keep(candidates)
    return _verified(texts, grams, candidates, width, percent)


def _verified(texts: DataFrame, grams: DataFrame, candidates: DataFrame, width: int,
              percent: int) -> DataFrame:
    """Candidates that hold enough of the item, by exact intersection of the n-gram sets."""
    common = F.size(F.array_intersect("grams", "found"))
    suspects = texts.join(_small(candidates.select("doc_id").distinct()), "doc_id", "semi")
    return (_with_shingles(suspects, width, "found").join(candidates, "doc_id").join(grams, "item_id")
            .select("doc_id", "item_id", F.size("grams").alias("n_item"), common.alias("common"))
            .filter(100 * F.col("common") >= percent * F.col("n_item"))
            .groupBy("doc_id", "item_id")
            .agg(F.max("n_item").alias("n_item"), F.max("common").alias("common"))
            .withColumn("containment", F.col("common") / F.col("n_item")))
