"""The event log: its fixed schema, readers and table sinks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EVENT_SCHEMA = T.StructType([
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_session", T.StringType()),
])
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]


def conform_events(df: DataFrame) -> DataFrame:
    """Select the nine event columns in schema order with their declared types.

    Fails early when a column is missing, instead of deep inside a later stage.
    """
    missing = [c for c in EVENT_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"event table lacks columns {missing}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA.fields])


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read an event table stored as Parquet and check its columns."""
    return conform_events(spark.read.parquet(path))


def read_events_csv(spark: SparkSession, paths, corrupt_column: str | None = None) -> DataFrame:
    """Read CSV event files with a header and the fixed schema, without inference.

    Fields that do not parse become NULL and the row is kept.  When ``corrupt_column`` is
    given, the raw text of such rows is kept in that extra column.
    """
    schema = EVENT_SCHEMA
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    if corrupt_column:
        schema = T.StructType(EVENT_SCHEMA.fields + [T.StructField(corrupt_column, T.StringType())])
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.schema(schema).csv(paths)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stage's Parquet output."""
    return spark.read.parquet(path)


def write_new(df: DataFrame, path: str) -> None:
    """Write a Parquet table to a path that must not exist yet (nothing is replaced)."""
    df.write.mode("errorifexists").parquet(path)


def write_if_absent(df: DataFrame, path: str) -> None:
    """Write a Parquet table only when nothing exists at the path yet."""
    df.write.mode("ignore").parquet(path)


def union_events(*dfs: DataFrame) -> DataFrame:
    """Concatenate event logs by column name, keeping repeated rows."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def reconcile_tables(parts: dict, merged: DataFrame) -> DataFrame:
    """Row count of each named input, their sum, and the row count of the merged table.

    ``parts`` maps a name to a DataFrame.  One tagged union and one aggregate count every
    input in a single job; the result has rows ``input, rows`` with ``sum`` and ``merged``.
    """
    from pyspark.sql import functions as F
    tagged = reduce(DataFrame.unionByName,
                    [df.select(F.lit(name).alias("input")) for name, df in parts.items()])
    per = tagged.groupBy("input").agg(F.count(F.lit(1)).alias("rows"))
    total = per.agg(F.sum("rows").cast("long").alias("rows")).select(F.lit("sum").alias("input"), "rows")
    whole = merged.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("merged").alias("input"), "rows")
    return per.unionByName(total).unionByName(whole)
