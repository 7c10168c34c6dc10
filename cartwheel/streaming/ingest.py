"""Landed CSV lines parsed continuously into the event table, exactly once per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cartwheel.sources import landing
from cartwheel.streaming.changelog import run, write_batch

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])


def _load_batch(out_dir: str):
    def load(batch: DataFrame, batch_id: int) -> None:
        write_batch(landing.parse_lines(batch), f"{out_dir}/events", batch_id)
        written = batch.sparkSession.read.parquet(f"{out_dir}/events/batch_id={batch_id}")
        write_batch(landing.quarantine(written), f"{out_dir}/quarantine", batch_id)
    return load


def ingest_line_stream(spark: SparkSession, source: str, out_dir: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None):
    """Parse lines as they land and append them to ``<out>/events``; bad lines are quarantined.

    No watermark: a line is parsed whatever its event time.  A replayed batch overwrites its
    own partition, so every line gives its row exactly once across restarts.  (A file's
    header check needs the whole file and is left to the batch loader.)
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source).writeStream.foreachBatch(_load_batch(out_dir))
    return run(writer, f"{out_dir}/_checkpoint", available_now)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/events").select(*landing.PARSED_COLUMNS)
