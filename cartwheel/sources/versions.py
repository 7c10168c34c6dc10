"""Tables that are replaced as a whole while others may be reading them.

Each write goes into a new folder.  When it is complete, an empty marker file names it as the
next version, and readers take the latest version that has a marker.  So a reader sees the old
table or the new one, never a mix, and a write that stops halfway changes nothing.  Folders of
earlier versions stay, since a running job may still read them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cartwheel.sources.events import write_new
from cartwheel.storage import create_marker, list_names

MARKERS = "_versions"


def has_version(spark: SparkSession, path: str) -> bool:
    """Whether a complete table was ever written at the path."""
    return bool(list_names(spark, f"{path}/{MARKERS}"))


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version of the table at a path."""
    markers = list_names(spark, f"{path}/{MARKERS}")
    if not markers:
        raise FileNotFoundError(f"no complete table at {path}")
    return spark.read.parquet(f"{path}/{markers[-1].split('.')[1]}")


def replace_table(df: DataFrame, path: str, expected_rows: int | None = None) -> DataFrame:
    """Write a table and make it the current version; returns what was written.

    ``df`` may read the version that it replaces.  With ``expected_rows``, a table with another
    number of rows is refused: ValueError is raised and the version before stays current.  Of
    two writers at the same time, the one that finishes last wins.
    """
    spark = df.sparkSession
    folder = f"run-{uuid.uuid4().hex[:12]}"
    write_new(df, f"{path}/{folder}")
    written = spark.read.schema(df.schema).parquet(f"{path}/{folder}")
    if expected_rows is not None and (rows := written.count()) != expected_rows:
        raise ValueError(f"{rows} rows written to {path}/{folder}, expected {expected_rows}")
    markers = list_names(spark, f"{path}/{MARKERS}")
    number = int(markers[-1].split(".")[0]) + 1 if markers else 1
    create_marker(spark, f"{path}/{MARKERS}/{number:08d}.{folder}")
    return written
