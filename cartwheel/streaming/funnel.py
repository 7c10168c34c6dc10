"""A per-product funnel table kept current from the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.columns import count_if
from cartwheel.streaming.changelog import current, event_stream, run, write_batch

FUNNEL_SCHEMA = ("product_id bigint, views bigint, carts bigint, purchases bigint, "
                 "first_seen timestamp, last_seen timestamp")


def product_funnel_changes(events: DataFrame) -> DataFrame:
    """The streaming aggregate: views, carts, purchases, first and last time per product."""
    t = F.col("event_type")
    return (events.filter(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(count_if(t == "view").alias("views"), count_if(t == "cart").alias("carts"),
                 count_if(t == "purchase").alias("purchases"),
                 F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen")))


def update_product_funnel(spark: SparkSession, source: str, out_dir: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None,
                          snapshot_every: int = 50):
    """Run the stream: each batch upserts the products it changed into ``<out>/changes``.

    Spark's state store holds the running counts; the checkpoint makes a restart resume
    where it stopped, and batch-keyed writes make a replayed batch count once.
    """
    changes = product_funnel_changes(event_stream(spark, source, max_files_per_trigger))
    writer = changes.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch(df, f"{out_dir}/changes", batch_id, "product_id",
                                         snapshot_every))
    return run(writer, f"{out_dir}/_checkpoint", available_now)


def read_product_funnel(spark: SparkSession, out_dir: str) -> DataFrame:
    return current(spark, f"{out_dir}/changes", "product_id", FUNNEL_SCHEMA)
