"""Loading the shop tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.sources.events import read_events


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log, checked against the fixed nine-column schema."""
    return read_events(spark, table_path(data_dir, "shop_events"))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
