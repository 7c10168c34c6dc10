"""Row samples of the event log: single samples, a ladder of written samples, growth curves."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.columns import count_if, present_text, unit_hash
from cartwheel.storage import path_exists

LADDER = [0.001, 0.0015, 0.002, 0.003, 0.005, 0.007, 0.01, 0.015, 0.02, 0.035, 0.05, 0.075,
          0.1, 0.15, 0.2, 0.35, 0.5, 0.75, 1.0]


def sample_rows(df: DataFrame, fraction: float, seed: int = 42, key=None) -> DataFrame:
    """Keep each row with probability ``fraction``.

    Without ``key``: Spark's seeded Bernoulli sampler.  With ``key`` (column names): a
    seeded md5 hash of the key, which does not depend on partitioning.
    """
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    keys = [key] if isinstance(key, str) else list(key)
    return df.filter(unit_hash(seed, *keys) < fraction)


def _draw(events: DataFrame, seed: int) -> DataFrame:
    """One uniform draw per row; a row is in the sample at f when its draw is below f.

    Using one draw for every fraction makes the samples nested.
    """
    return events.withColumn("_u", F.rand(seed))


def _label(f: float) -> str:
    return repr(float(f))


def sample_ladder(spark: SparkSession, events: DataFrame, out_dir: str, fractions=LADDER,
                  seed: int = 777) -> DataFrame:
    """Write one Parquet sample per fraction under ``<out>/sample=<f>``, skipping existing ones.

    Missing samples are written from the largest to the smallest, each drawn from the one before,
    so they are nested and no row is sorted or shuffled to reach its sample.  Returns ``fraction,
    nominal_rows, actual_rows, path``; the actual sizes are counted from the written files.
    """
    todo = [f for f in fractions if not path_exists(spark, f"{out_dir}/sample={_label(f)}")]
    source, share = events, 1.0
    for place, f in enumerate(sorted(set(todo), reverse=True)):
        # seeds lie far apart, as Spark adds the partition's number to them
        (source.filter(F.rand(seed + place * 1_000_003) < f / share).withColumn("sample", F.lit(_label(f)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("sample").parquet(out_dir))
        if not path_exists(spark, f"{out_dir}/sample={_label(f)}"):
            break  # no row was drawn, so the smaller samples are empty too
        source, share = spark.read.schema(events.schema).parquet(f"{out_dir}/sample={_label(f)}"), f
    total = events.count()
    written = spark.read.parquet(out_dir).groupBy("sample").agg(
        F.count(F.lit(1)).alias("actual_rows"))
    wanted = spark.createDataFrame(
        [(float(f), _label(f), int(math.floor(total * f)), f"{out_dir}/sample={_label(f)}")
         for f in fractions], "fraction double, sample string, nominal_rows bigint, path string")
    out = wanted.join(written, "sample", "left")
    return out.select("fraction", "nominal_rows",
                      F.coalesce("actual_rows", F.lit(0)).cast("long").alias("actual_rows"), "path")


def sample_growth(events: DataFrame, fractions=LADDER, seed: int = 777) -> DataFrame:
    """Events and profiled users (users with a coded view) in each nested sample.

    One aggregate by user gives, per fraction, the user's sampled rows and the smallest draw
    among the user's coded views; a user is profiled at f when that draw is below f.
    """
    drawn = _draw(events, seed)
    coded_view = (F.col("event_type") == "view") & present_text("category_code")
    per_user = drawn.groupBy("user_id").agg(
        *[count_if(F.col("_u") < f).alias(f"_n{i}") for i, f in enumerate(fractions)],
        F.min(F.when(coded_view, F.col("_u"))).alias("_first"))
    known = F.col("user_id").isNotNull()
    totals = per_user.agg(
        *[F.sum(f"_n{i}").cast("long").alias(f"e{i}") for i in range(len(fractions))],
        *[count_if(known & (F.col("_first") < f)).alias(f"u{i}") for i, f in enumerate(fractions)])
    stacked = ", ".join(f"{float(f)}D, e{i}, u{i}" for i, f in enumerate(fractions))
    return totals.selectExpr(
        f"stack({len(fractions)}, {stacked}) AS (fraction, events, profiled_users)")
