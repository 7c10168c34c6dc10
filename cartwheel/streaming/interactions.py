"""The decayed interaction matrix, kept current from the event stream.

Decay is measured from the latest event of everything seen so far, so every pair's weight
changes whenever a later event arrives.  To keep that incremental, the stream stores
decay-free sums: each event contributes ``2 ** ((t - anchor) / half_life)`` for a fixed
``anchor``, and reading the table multiplies by ``2 ** ((anchor - T) / half_life)`` for the
current latest time T, which equals ``0.5 ** ((T - t) / half_life)`` per event.  The anchor
is the latest event time available when the stream first starts; it is stored beside the
state and reused on every restart.  Exponents stay within double range while events lie
within about 56 years of it.

The session cart cap also holds across the whole stream: carts are kept as one row per
(product, user, session) with its earliest time, and a late, earlier cart replaces it.

Three streaming aggregates feed three change logs: cart groups, view and purchase sums per
pair, and the latest non-cart time.  Each uses Spark's state store and checkpoint, so a
restart neither loses nor repeats events.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.columns import MICROS_PER_DAY
from cartwheel.sources.events import EVENT_SCHEMA
from cartwheel.storage import path_exists
from cartwheel.operators.interactions import INTERACTION_COLUMNS, interaction_strength
from cartwheel.streaming.changelog import current, event_stream, run, write_batch

def _growth(t, anchor_micros: int, half_life_days: float) -> F.Column:
    """``2 ** ((t - anchor) / half_life)``, the decay-free weight of an event at time t."""
    days = (F.unix_micros(t) - F.lit(anchor_micros)) / F.lit(float(MICROS_PER_DAY))
    return F.pow(F.lit(2.0), days / F.lit(float(half_life_days)))


def stream_anchor(spark: SparkSession, source: str, out_dir: str) -> int:
    """The anchor (UTC microseconds) of the decay-free sums: stored on first start, then reused."""
    path = f"{out_dir}/_anchor"
    if path_exists(spark, path):
        return int(spark.read.parquet(path).first()["anchor_micros"])
    latest = (spark.read.schema(EVENT_SCHEMA).parquet(source)
              .agg(F.max(F.unix_micros("event_time"))).first()[0])
    anchor = int(latest) if latest is not None else int(time.time() * 1_000_000)
    spark.createDataFrame([(anchor,)], "anchor_micros long").write.mode("ignore").parquet(path)
    return int(spark.read.parquet(path).first()["anchor_micros"])


def cart_groups(events: DataFrame) -> DataFrame:
    """Earliest time of each (product, user, session) cart group; NULL keys are groups too."""
    return (events.filter(F.col("event_type") == "cart")
            .groupBy("product_id", "user_id", "user_session")
            .agg(F.min("event_time").alias("first_cart")))


def pair_sums(events: DataFrame, anchor: int, half_life_days: float) -> DataFrame:
    """Decay-free sums of views and purchases per (user, product)."""
    t = F.col("event_type")
    rows = events.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
                         & F.col("event_time").isNotNull() & t.isin("view", "purchase"))
    g = _growth(F.col("event_time"), anchor, half_life_days)
    return rows.groupBy("user_id", "product_id").agg(
        F.sum(F.when(t == "view", g).otherwise(0.0)).alias("view_sum"),
        F.sum(F.when(t == "purchase", g).otherwise(0.0)).alias("purchase_sum"))


def latest_other(events: DataFrame) -> DataFrame:
    """Latest time among typed events other than carts (carts count through their groups)."""
    return (events.filter(F.col("event_type").isNotNull() & (F.col("event_type") != "cart"))
            .agg(F.max("event_time").alias("latest")))


def update_interaction_matrix(spark: SparkSession, source: str, out_dir: str,
                              half_life_days: float = 20.0,
                              available_now: bool = True, max_files_per_trigger: int | None = None,
                              snapshot_every: int = 50):
    """Run the three streams over ``source``; each batch upserts what it changed."""
    anchor = stream_anchor(spark, source, out_dir)
    parts = {
        "carts": cart_groups(event_stream(spark, source, max_files_per_trigger)),
        "pairs": pair_sums(event_stream(spark, source, max_files_per_trigger), anchor,
                           half_life_days),
        "latest": latest_other(event_stream(spark, source, max_files_per_trigger)),
    }
    keys = {"carts": ["product_id", "user_id", "user_session"], "pairs": ["user_id", "product_id"],
            "latest": []}
    queries = []
    for name, df in parts.items():
        path = f"{out_dir}/{name}"
        writer = df.writeStream.outputMode("update").foreachBatch(
            lambda batch, batch_id, path=path, k=keys[name]: write_batch(
                batch, path, batch_id, k, snapshot_every))
        queries.append(run(writer, f"{out_dir}/_checkpoint_{name}", available_now))
    return queries


def read_interaction_matrix(spark: SparkSession, out_dir: str, half_life_days: float = 20.0,
                            weights=(0.1, 0.3, 1.0), cap: float = 2.0) -> DataFrame:
    """The current matrix: decay-free sums re-weighted to the latest time seen."""
    anchor = int(spark.read.parquet(f"{out_dir}/_anchor").first()["anchor_micros"])
    carts = current(spark, f"{out_dir}/carts", ["product_id", "user_id", "user_session"],
                    "product_id bigint, user_id bigint, user_session string, first_cart timestamp")
    pairs = current(spark, f"{out_dir}/pairs", ["user_id", "product_id"],
                    "user_id bigint, product_id bigint, view_sum double, purchase_sum double")
    latest = current(spark, f"{out_dir}/latest", [], "latest timestamp")
    t_other = latest.select(F.max("latest")).scalar()
    t_cart = carts.select(F.max("first_cart")).scalar()
    t = F.greatest(t_other, t_cart)  # greatest skips NULL: either side may be empty
    scale = F.pow(F.lit(2.0), -(F.unix_micros(t) - F.lit(anchor)) / F.lit(float(MICROS_PER_DAY))
                  / F.lit(float(half_life_days)))
    cart_pairs = (carts.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
                               & F.col("first_cart").isNotNull())
                  .groupBy("user_id", "product_id")
                  .agg(F.sum(_growth(F.col("first_cart"), anchor, half_life_days)).alias("cart_sum")))
    joined = pairs.join(cart_pairs, ["user_id", "product_id"], "full")
    m = joined.select("user_id", "product_id",
                      (F.coalesce("view_sum", F.lit(0.0)) * scale).alias("views"),
                      (F.coalesce("cart_sum", F.lit(0.0)) * scale).alias("carts"),
                      (F.coalesce("purchase_sum", F.lit(0.0)) * scale).alias("purchases"))
    return interaction_strength(m, weights, cap).select(*INTERACTION_COLUMNS)
