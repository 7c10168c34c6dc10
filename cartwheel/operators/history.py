"""How products change over time, which tables with one value for each product cannot tell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import day_of


def product_history(events: DataFrame) -> DataFrame:
    """The category and price of each product over time, one row for each period without a change.

    A product's state on a UTC day is the pair of category and price that most of its events show
    (ties: smaller category, then smaller price); days without events keep the state before.
    Events without a product, category, time or positive finite price tell nothing.  Returns
    ``product_id, valid_from, valid_to, category_id, price``; ``valid_to`` is the first day of the
    next period, NULL for the last one.

    The log is counted before it is shuffled, and the windows see one row for each day.
    """
    told = events.filter("product_id IS NOT NULL AND category_id IS NOT NULL AND event_time IS NOT NULL "
                         "AND price > 0 AND price < double('infinity')")
    counts = (told.groupBy("product_id", day_of("event_time").alias("day"), "category_id", "price")
              .agg(F.count(F.lit(1)).alias("rows")))
    state = F.struct((-F.col("rows")).alias("rows"), "category_id", "price")
    days = counts.groupBy("product_id", "day").agg(F.min(state).alias("state"))
    in_time = Window.partitionBy("product_id").orderBy("day")
    pair = F.struct("state.category_id", "state.price")
    changes = days.withColumn("before", F.lag(pair).over(in_time)).filter(~pair.eqNullSafe(F.col("before")))
    return changes.select("product_id", F.col("day").alias("valid_from"),
                          F.lead("day").over(in_time).alias("valid_to"), "state.category_id", "state.price")
