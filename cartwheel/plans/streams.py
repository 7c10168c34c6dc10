"""Streaming jobs run to the end of the data available now, then read back.

Each job streams a shop table from ``data_dir`` (the file itself is the stream source) and
keeps its checkpoint and tables in a folder of its own; running a job again continues from
its checkpoint and changes nothing when no new data has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.plans import audit, recommend
from cartwheel.plans.tables import table_path
from cartwheel.storage import job_dir
from cartwheel.streaming import funnel, ingest, interactions, sessions


def _source(data_dir: str, name: str) -> str:
    # a one-character class turns the file into a pattern, which the file stream source accepts
    path = table_path(data_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def stream_product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """A per-product funnel table, upserted as events stream in."""
    out = job_dir(spark, "stream_product_funnel", table_path(data_dir, "shop_events"))
    funnel.update_product_funnel(spark, _source(data_dir, "shop_events"), out)
    return funnel.read_product_funnel(spark, out)


def stream_daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sessions per day, kept current from the event stream."""
    out = job_dir(spark, "stream_daily_sessions", table_path(data_dir, "shop_events"))
    sessions.update_daily_sessions(spark, _source(data_dir, "shop_events"), out)
    return sessions.read_daily_sessions(spark, out)


def stream_interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decayed interaction matrix, kept current from the event stream."""
    out = job_dir(spark, "stream_interaction_matrix", table_path(data_dir, "shop_events"))
    interactions.update_interaction_matrix(spark, _source(data_dir, "shop_events"), out)
    return interactions.read_interaction_matrix(spark, out)


def stream_ingest_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV lines parsed continuously into the event table."""
    out = job_dir(spark, "stream_ingest_event_lines", table_path(data_dir, "raw_event_lines"))
    ingest.ingest_line_stream(spark, _source(data_dir, "raw_event_lines"), out)
    return ingest.read_ingested(spark, out)


# Reference SQL (DuckDB dialect): once a stream has consumed the whole table, its table
# equals these batch results.

STREAM_PRODUCT_FUNNEL_SQL = """
SELECT product_id,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM shop_events WHERE product_id IS NOT NULL GROUP BY product_id"""
STREAM_DAILY_SESSIONS_SQL = audit.DAILY_SESSIONS_SQL
STREAM_INTERACTION_MATRIX_SQL = recommend.BUILD_INTERACTION_MATRIX_SQL
