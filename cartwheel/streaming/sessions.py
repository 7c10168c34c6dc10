"""Distinct sessions per day, kept current from the event stream, late events included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.columns import day_of
from cartwheel.streaming.changelog import current, event_stream, run, write_batch


def daily_session_changes(events: DataFrame) -> DataFrame:
    """Distinct (day, session) pairs, then a count of the sessions per day.

    Events without a session are kept as one pair, so a day that has no other still counts 0.

    No watermark: a day is never closed, so an event however late still counts.  The
    de-duplication state holds one entry per session and day.
    """
    pairs = (events.filter(F.col("event_time").isNotNull())
             .select(day_of("event_time").alias("day"), "user_session")
             .dropDuplicates(["day", "user_session"]))
    return pairs.groupBy("day").agg(F.count("user_session").alias("sessions"))


def update_daily_sessions(spark: SparkSession, source: str, out_dir: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None,
                          snapshot_every: int = 50):
    """Run the stream; each batch upserts the days whose session count changed."""
    changes = daily_session_changes(event_stream(spark, source, max_files_per_trigger))
    writer = changes.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch(df, f"{out_dir}/changes", batch_id, "day",
                                         snapshot_every))
    return run(writer, f"{out_dir}/_checkpoint", available_now)


def read_daily_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    return current(spark, f"{out_dir}/changes", "day", "day date, sessions bigint")
