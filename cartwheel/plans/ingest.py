"""Ingest and sampling jobs: landed CSV lines into the event table, reconciliation, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import cleaning
from cartwheel.plans.tables import events, table, table_path
from cartwheel.sources import landing, sampling, versions
from cartwheel.sources.events import EVENT_COLUMNS, union_events, write_new
from cartwheel.storage import job_dir, run_dir


def ingest_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed file once into the event table and return the loaded rows.

    Bad lines are quarantined with a reason; a second run finds every file in the ledger and
    writes nothing.
    """
    source = table_path(data_dir, "raw_event_lines")
    out = job_dir(spark, "landed_events", source)
    landing.ingest_files(spark, table(spark, data_dir, "raw_event_lines"), out)
    return landing.read_loaded_events(spark, out)


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per landed file, their sum, and the row count of the merged table."""
    lines = table(spark, data_dir, "raw_event_lines")
    return landing.reconcile_counts(lines, landing.parsed_events(lines))


def write_sample_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """One written sample per fraction of the ladder, seed 777; existing samples are kept."""
    out = job_dir(spark, "sample_ladder", table_path(data_dir, "shop_events"))
    return sampling.sample_ladder(spark, events(spark, data_dir), out, sampling.LADDER, seed=777)


def sample_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and profiled users in nested samples at each ladder fraction."""
    return sampling.sample_growth(events(spark, data_dir), sampling.LADDER, seed=777)


def merge_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored log and the newly landed months as one typed log, written once.

    Rows are neither removed nor merged.  The written table becomes visible only if it has as
    many rows as both inputs together; a merged log that exists already is returned untouched.
    """
    stored, lines = events(spark, data_dir), table(spark, data_dir, "raw_event_lines")
    out = job_dir(spark, "merged_events", table_path(data_dir, "shop_events"),
                  table_path(data_dir, "raw_event_lines"))
    if versions.has_version(spark, out):
        return versions.read_current(spark, out)
    landed = landing.rows_per_file(lines).agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    merged = union_events(stored, landing.parsed_events(lines).select(*EVENT_COLUMNS))
    return versions.replace_table(merged, out, expected_rows=stored.count() + landed)


def fill_missing_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with missing category codes and brands taken from other events with the same id.

    The filled log replaces the one of an earlier run.  The usual values are written first: Spark
    then knows their size, sends a small table to the executors and joins a large one by
    shuffling.
    """
    source = table_path(data_dir, "shop_events")
    usual = run_dir(spark, "usual_attributes", source)
    write_new(cleaning.usual_attributes(events(spark, data_dir)), usual)
    filled = cleaning.fill_missing_attributes(events(spark, data_dir), spark.read.parquet(usual))
    return versions.replace_table(filled, job_dir(spark, "filled_events", source))


# Reference SQL (DuckDB dialect).
RECONCILE_COUNTS_SQL = f"""
WITH d AS (SELECT source_file, (line <> '' AND line <> '{landing.HEADER}') AS data FROM raw_event_lines)
SELECT source_file AS input, count(*) FILTER (WHERE data) AS rows FROM d GROUP BY source_file
UNION ALL SELECT 'sum', count(*) FILTER (WHERE data) FROM d
UNION ALL SELECT 'merged', count(*) FILTER (WHERE data) FROM d"""

FILL_MISSING_ATTRIBUTES_SQL = """
WITH codes AS (SELECT category_id, category_code AS usual_code, count(*) AS n FROM shop_events
               WHERE category_code <> 'NaN' GROUP BY category_id, category_code
               QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY n DESC, usual_code) = 1),
brands AS (SELECT product_id, brand AS usual_brand, count(*) AS n FROM shop_events
           WHERE brand <> 'NaN' GROUP BY product_id, brand
           QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY n DESC, usual_brand) = 1)
SELECT event_time, event_type, product_id, category_id,
       coalesce(nullif(category_code, 'NaN'), usual_code) AS category_code,
       coalesce(nullif(brand, 'NaN'), usual_brand) AS brand, price, user_id, user_session
FROM shop_events LEFT JOIN codes USING (category_id) LEFT JOIN brands USING (product_id)"""
