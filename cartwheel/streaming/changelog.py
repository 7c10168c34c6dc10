"""Change-log tables written by streaming jobs, and their current state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.events import EVENT_SCHEMA
from cartwheel.storage import path_exists


def write_batch(df: DataFrame, path: str, batch_id: int, keys=None,
                snapshot_every: int = 0) -> None:
    """Write one micro-batch's rows into ``<path>/batch_id=<n>``.

    Only a batch that Spark replays after a failure finds its folder already there; its
    partial output is replaced, which is what makes every batch count exactly once.

    With ``snapshot_every`` > 0, every that many batches the current state of ``keys`` is
    also written as a snapshot (see :func:`snapshot`), so reads stay bounded.
    """
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    if snapshot_every and keys is not None and batch_id > 0 and batch_id % snapshot_every == 0:
        snapshot(df.sparkSession, path, keys)


def _snapshot_root(path: str) -> str:
    return f"{path.rstrip('/')}_snapshots"


def _latest_snapshot(spark: SparkSession, path: str):
    root = _snapshot_root(path)
    if not path_exists(spark, root):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = [st.getPath().getName() for st in fs.listStatus(hpath)
            if st.isDirectory() and path_exists(spark, f"{st.getPath().toString()}/_SUCCESS")]
    ids = [int(n.split("=", 1)[1]) for n in done if n.startswith("upto=")]
    return max(ids) if ids else None


def _log(spark: SparkSession, path: str) -> DataFrame:
    """Snapshot rows (at their snapshot's batch id) plus the batches written after it."""
    log = spark.read.parquet(path)
    upto = _latest_snapshot(spark, path)
    if upto is None:
        return log
    snap = spark.read.parquet(f"{_snapshot_root(path)}/upto={upto}").withColumn(
        "batch_id", F.lit(upto))
    newer = log.filter(F.col("batch_id") > upto)  # partition pruning on the batch folders
    return snap.unionByName(newer.select(*snap.columns))


def snapshot(spark: SparkSession, path: str, keys) -> None:
    """Write the current state as ``<path>_snapshots/upto=<last batch>`` (idempotent).

    Later reads start from the newest complete snapshot and add only newer batches.  Batch
    folders are kept; nothing is deleted.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    last = spark.read.parquet(path).agg(F.max("batch_id")).first()[0]
    if last is None:
        return
    state = _current_of(_log(spark, path).filter(F.col("batch_id") <= last), keys)
    # write once: a replayed batch finds its snapshot and leaves it as it is
    state.write.mode("ignore").parquet(f"{_snapshot_root(path)}/upto={last}")


def _current_of(log: DataFrame, keys) -> DataFrame:
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest_row = F.max_by(F.struct(*values), F.col("batch_id")).alias("_r")
    latest = log.agg(latest_row) if not keys else log.groupBy(*keys).agg(latest_row)
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])


def current(spark: SparkSession, path: str, keys, schema: str | None = None) -> DataFrame:
    """The latest row of every key across all written batches (NULL keys compare equal)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    if not path_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    return _current_of(_log(spark, path), keys)


def event_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read an event table (a folder of Parquet files, or a path pattern) as a stream."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run(query_writer, checkpoint: str, available_now: bool = True):
    """Start a stream writer with its checkpoint; with ``available_now`` run it to the end."""
    w = query_writer.option("checkpointLocation", checkpoint)
    if available_now:
        q = w.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return w.start()
