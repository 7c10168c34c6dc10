"""Intermediate tables of one run, in the shared folder that every executor reaches."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.storage import run_dir


class Scratch:
    """A fresh folder for the intermediate tables of one run of a job."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_dir(spark, job)
        self._number = count()

    def keep(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Write a table and read it back, so later plans start from its files."""
        path = f"{self.folder}/{next(self._number)}"
        df.write.parquet(path, compression=compression)
        return self.spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """The name, with as many underscores behind it as no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_key() -> Column:
    """Names a document by its id and text; repeated rows share it, as they share all results.

    So an id that stands for several texts, or none at all, still leads to the right row.
    """
    return F.xxhash64("doc_id", "text")
