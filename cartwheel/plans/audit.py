"""Cleaning and data-quality jobs over the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import cleaning, profiling
from cartwheel.plans.tables import events, table, table_path
from cartwheel.sources.events import write_new
from cartwheel.storage import run_dir

PROFILE_CATEGORIES = ["tech", "home", "garden"]


def filter_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views of the chosen main categories: the slice user profiles are built from."""
    return cleaning.filter_events(events(spark, data_dir), types=["view"],
                                  categories=PROFILE_CATEGORIES)


def zero_price_events(spark, data_dir):
    """Events shown at a price of exactly zero, a data-quality check."""
    return cleaning.zero_price_events(events(spark, data_dir))


def missing_category_events(spark, data_dir):
    """Events without a category code: the rows segmentation leaves out."""
    return cleaning.missing_category_events(events(spark, data_dir))


def split_category_levels(spark, data_dir):
    """Coded events with the code split into main category and two sub-levels."""
    return cleaning.split_category(events(spark, data_dir))


def user_timeline(spark, data_dir):
    """The history of every user who asked for recommendations."""
    return cleaning.user_timeline(events(spark, data_dir), table(spark, data_dir, "rec_requests"))


def dedupe_events(spark, data_dir):
    """One event per time, type, product and user."""
    return cleaning.dedupe_events(events(spark, data_dir))


def cap_session_carts(spark, data_dir):
    """The cleaning step before all features: at most one cart per product, user and session."""
    return cleaning.cap_session_carts(events(spark, data_dir))


def first_events(spark, data_dir):
    """A working subset: the first 10,000 events in time order."""
    return cleaning.first_events(events(spark, data_dir), 10_000)


def pick_random_users(spark, data_dir):
    """Three reproducibly random users (seeded md5 of the id) for inspection runs."""
    return cleaning.sample_keys(events(spark, data_dir), "user_id", 3, seed=42)


def category_frequency(spark, data_dir):
    """Events per (category id, code) pair, to see how ids and codes line up."""
    return profiling.category_frequency(events(spark, data_dir))


def dependency_violations(spark, data_dir):
    """Category ids with several codes and products with several category ids."""
    return profiling.dependency_violations(events(spark, data_dir))


def multi_category_products(spark, data_dir):
    """Products filed under more than two categories, with the ids and codes."""
    return profiling.multi_category_products(events(spark, data_dir), more_than=2)


def single_category_products(spark, data_dir):
    """How many products sit in exactly one category."""
    return profiling.single_category_products(events(spark, data_dir))


def coded_category_count(spark, data_dir):
    """Category ids whose representative (earliest) row has a code, out of all ids."""
    return profiling.coded_category_count(events(spark, data_dir))


def category_coverage(spark, data_dir):
    """How much of the log has a category code, and how deep the codes go."""
    return profiling.category_coverage(events(spark, data_dir))


def user_activity(spark, data_dir):
    """For users who asked for recommendations, events per product, type and session."""
    return profiling.user_activity(events(spark, data_dir), table(spark, data_dir, "rec_requests"))


def event_type_distribution(spark, data_dir):
    """Count and share of each event type."""
    return profiling.event_type_distribution(events(spark, data_dir))


def top_brands(spark, data_dir):
    """The ten brands with the most events."""
    return profiling.top_brands(events(spark, data_dir), k=10)


def main_category_distribution(spark, data_dir):
    """Events per main category and its share of categorised events."""
    return profiling.main_category_distribution(events(spark, data_dir))


def top_subcategories(spark, data_dir):
    """The twenty most frequent second-level names, merged across parents."""
    return profiling.top_subcategories(events(spark, data_dir), k=20)


def bucket_prices(spark, data_dir):
    """Every event with its price bucket on a 98-step scale up to the highest price."""
    return profiling.bucket_prices(events(spark, data_dir))


def price_histogram(spark, data_dir):
    """Events per price bucket, split into priced and unpriced events."""
    return profiling.price_histogram(events(spark, data_dir))


def price_histogram_by_type(spark, data_dir):
    """Events per price bucket and type, without views but with the full table's edges."""
    return profiling.price_histogram_by_type(events(spark, data_dir), exclude=["view"])


def daily_sessions(spark, data_dir):
    """Distinct shopping sessions per UTC day."""
    return profiling.daily_sessions(events(spark, data_dir))


def interaction_counts(spark, data_dir):
    """Undecayed views, carts and purchases per user and product."""
    return profiling.interaction_counts(events(spark, data_dir))


def session_duration(spark, data_dir):
    """Mean session length for each day on which sessions start."""
    return profiling.session_duration(events(spark, data_dir))


def outlier_users(spark, data_dir):
    """How many hours and products each user's busiest day had, to find accounts that never sleep."""
    return profiling.outlier_users(events(spark, data_dir))


def session_durations(spark, data_dir):
    """Sessions starting each day and their mean and longest duration."""
    return profiling.session_durations(events(spark, data_dir))


def purchase_paths(spark, data_dir):
    """How often a purchase was preceded by a view or a cart of the same product."""
    return profiling.purchase_paths(events(spark, data_dir))


def profile_event_log(spark, data_dir):
    """The audit table: computed in a handful of passes, written, and read back."""
    out = run_dir(spark, "event_log_audit", table_path(data_dir, "shop_events"))
    write_new(profiling.profile_event_log(events(spark, data_dir)).coalesce(1), out)
    return spark.read.parquet(out)


# Reference SQL (DuckDB dialect, tables as views under their names, UTC session): the same
# results stated declaratively, used by the tests to check the Spark plans above.

CODED = "category_code IS NOT NULL AND category_code <> 'NaN'"
EVENT_ORDER = ("event_time ASC NULLS LAST, event_type ASC NULLS LAST, product_id ASC NULLS LAST, "
               "category_id ASC NULLS LAST, category_code ASC NULLS LAST, brand ASC NULLS LAST, "
               "price ASC NULLS LAST, user_id ASC NULLS LAST, user_session ASC NULLS LAST")
EVENT_COLS_SQL = ("event_time, event_type, product_id, category_id, category_code, brand, price, "
                  "user_id, user_session")

FILTER_EVENTS_SQL = f"""
SELECT * FROM shop_events
WHERE event_type IN ('view') AND {CODED}
  AND split_part(category_code, '.', 1) IN ('tech', 'home', 'garden')"""

ZERO_PRICE_EVENTS_SQL = "SELECT * FROM shop_events WHERE price = 0"

MISSING_CATEGORY_EVENTS_SQL = (
    "SELECT * FROM shop_events WHERE category_code IS NULL OR category_code = 'NaN'")

SPLIT_CATEGORY_LEVELS_SQL = f"""
SELECT event_time, event_type, product_id, category_id,
       string_split(category_code, '.')[1] AS main_category,
       string_split(category_code, '.')[2] AS sub_category_1,
       string_split(category_code, '.')[3] AS sub_category_2,
       brand, price, user_id, user_session
FROM shop_events WHERE {CODED}"""

USER_TIMELINE_SQL = """
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY event_time ASC NULLS LAST,
            product_id ASC NULLS LAST, event_type ASC NULLS LAST, user_session ASC NULLS LAST)
            AS INTEGER) AS seq,
       event_time, product_id, event_type, user_session
FROM shop_events WHERE user_id IN (SELECT user_id FROM rec_requests)"""

DEDUPE_EVENTS_SQL = f"""
SELECT {EVENT_COLS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY event_time, event_type, product_id, user_id
            ORDER BY category_id ASC NULLS LAST, category_code ASC NULLS LAST,
                     brand ASC NULLS LAST, price ASC NULLS LAST, user_session ASC NULLS LAST) AS rn
  FROM shop_events) WHERE rn = 1"""

CAP_SESSION_CARTS_SQL = f"""
SELECT {EVENT_COLS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, user_id, user_session
                               ORDER BY {EVENT_ORDER}) AS rn
  FROM shop_events WHERE event_type = 'cart') WHERE rn = 1
UNION ALL
SELECT {EVENT_COLS_SQL} FROM shop_events WHERE event_type IS NOT NULL AND event_type <> 'cart'"""

CATEGORY_FREQUENCY_SQL = """
SELECT category_id, category_code, count(*) AS events FROM shop_events GROUP BY ALL"""

DEPENDENCY_VIOLATIONS_SQL = """
SELECT 'category_id->category_code' AS "check", category_id AS key_value,
       count(DISTINCT category_code) AS distinct_values,
       list_sort(list(DISTINCT category_code)) AS dependent_values
FROM shop_events WHERE category_id IS NOT NULL AND category_code IS NOT NULL
GROUP BY category_id HAVING count(DISTINCT category_code) >= 2
UNION ALL
SELECT 'product_id->category_id', product_id, count(DISTINCT category_id),
       list_sort(list(DISTINCT CAST(category_id AS VARCHAR)))
FROM shop_events WHERE product_id IS NOT NULL AND category_id IS NOT NULL
GROUP BY product_id HAVING count(DISTINCT category_id) >= 2"""

MULTI_CATEGORY_PRODUCTS_SQL = """
WITH ids AS (
  SELECT product_id, count(DISTINCT category_id) AS n_categories,
         list_sort(list(DISTINCT category_id)) AS category_ids
  FROM shop_events WHERE product_id IS NOT NULL AND category_id IS NOT NULL
  GROUP BY product_id HAVING count(DISTINCT category_id) > 2),
codes AS (
  SELECT product_id, list_sort(list(DISTINCT category_code)) AS category_codes
  FROM shop_events WHERE product_id IS NOT NULL AND category_code IS NOT NULL GROUP BY product_id)
SELECT ids.product_id, n_categories, category_ids,
       coalesce(category_codes, CAST([] AS VARCHAR[])) AS category_codes
FROM ids LEFT JOIN codes USING (product_id)"""

SINGLE_CATEGORY_PRODUCTS_SQL = """
SELECT count(*) AS n_products FROM (
  SELECT product_id FROM shop_events WHERE product_id IS NOT NULL AND category_id IS NOT NULL
  GROUP BY product_id HAVING count(DISTINCT category_id) = 1)"""

CODED_CATEGORY_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE {CODED}) AS n_categories, count(*) AS n_ids FROM (
  SELECT category_code, row_number() OVER (PARTITION BY category_id ORDER BY {EVENT_ORDER}) AS rn
  FROM shop_events WHERE category_id IS NOT NULL) WHERE rn = 1"""

CATEGORY_COVERAGE_SQL = f"""
SELECT count(*) AS rows,
       count(*) FILTER (WHERE {CODED}) AS with_code,
       count(*) FILTER (WHERE {CODED} AND strpos(category_code, '.') > 0) AS with_second_level,
       count(*) FILTER (WHERE {CODED}
                        AND length(category_code) - length(replace(category_code, '.', '')) >= 2)
         AS with_third_level
FROM shop_events"""

USER_ACTIVITY_SQL = """
SELECT user_id, product_id, event_type, user_session, count(*) AS events
FROM shop_events WHERE user_id IN (SELECT user_id FROM rec_requests) GROUP BY ALL"""

EVENT_TYPE_DISTRIBUTION_SQL = """
SELECT event_type, count(*) AS events, count(*) / (SELECT count(*) FROM shop_events) AS share
FROM shop_events GROUP BY event_type"""

TOP_BRANDS_SQL = """
SELECT CAST(r AS INTEGER) AS rank, brand, events FROM (
  SELECT brand, events, row_number() OVER (ORDER BY events DESC, brand ASC) AS r FROM (
    SELECT brand, count(*) AS events FROM shop_events
    WHERE product_id IS NOT NULL AND brand IS NOT NULL AND brand <> 'NaN' GROUP BY brand))
WHERE r <= 10"""

MAIN_CATEGORY_DISTRIBUTION_SQL = f"""
WITH r AS (SELECT split_part(category_code, '.', 1) AS main_category FROM shop_events
           WHERE product_id IS NOT NULL AND {CODED})
SELECT main_category, count(*) AS events, count(*) / (SELECT count(*) FROM r) AS share
FROM r GROUP BY main_category"""

TOP_SUBCATEGORIES_SQL = f"""
SELECT CAST(r AS INTEGER) AS rank, sub_category_1, events FROM (
  SELECT sub_category_1, events, row_number() OVER (ORDER BY events DESC, sub_category_1) AS r
  FROM (SELECT split_part(category_code, '.', 2) AS sub_category_1, count(*) AS events
        FROM shop_events
        WHERE product_id IS NOT NULL AND {CODED} AND strpos(category_code, '.') > 0
        GROUP BY 1))
WHERE r <= 20"""

_PRICE_BUCKETS = """
WITH m AS (SELECT max(price) FILTER (WHERE NOT isnan(price)) AS m FROM shop_events),
edges AS (SELECT DISTINCT trunc(i / 98 * m) AS e FROM m, range(0, 99) AS t(i)
          UNION SELECT CAST('inf' AS DOUBLE)),
ranked AS (SELECT e, row_number() OVER (ORDER BY e) - 1 AS j, lead(e) OVER (ORDER BY e) AS nxt
           FROM edges),
b AS (SELECT s.*, CAST(r.j AS INTEGER) AS bucket, r.e AS bucket_low FROM shop_events s
      LEFT JOIN ranked r ON s.price >= r.e AND s.price < r.nxt AND NOT isnan(s.price))"""

BUCKET_PRICES_SQL = _PRICE_BUCKETS + " SELECT * FROM b"

PRICE_HISTOGRAM_SQL = _PRICE_BUCKETS + """
SELECT bucket, bucket_low, CASE WHEN price IS NULL OR price = 0 THEN 0 ELSE 1 END AS priced,
       count(*) AS events
FROM b GROUP BY ALL"""

PRICE_HISTOGRAM_BY_TYPE_SQL = _PRICE_BUCKETS + """
SELECT bucket, bucket_low, event_type, count(*) AS events FROM b
WHERE event_type IS NULL OR event_type <> 'view' GROUP BY ALL"""

DAILY_SESSIONS_SQL = """
SELECT CAST(event_time AS DATE) AS day, count(DISTINCT user_session) AS sessions
FROM shop_events WHERE event_time IS NOT NULL GROUP BY 1"""

INTERACTION_COUNTS_SQL = """
SELECT user_id, product_id,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM shop_events WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2"""

FIRST_EVENTS_SQL = f"SELECT * FROM shop_events ORDER BY {EVENT_ORDER} LIMIT 10000"

PICK_RANDOM_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY h, user_id) AS INTEGER) AS rank, user_id, h FROM (
  SELECT user_id, CAST(('0x' || substr(md5('42:' || CAST(user_id AS VARCHAR)), 1, 8)) AS BIGINT)
                  / 4294967296.0 AS h
  FROM (SELECT DISTINCT user_id FROM shop_events WHERE user_id IS NOT NULL))
ORDER BY h, user_id LIMIT 3"""

PROFILE_EVENT_LOG_SQL = f"""
SELECT metric, CAST(value AS BIGINT) AS value FROM (
  SELECT count(*) AS rows,
         count(DISTINCT user_id) AS distinct_users, count(DISTINCT product_id) AS distinct_products,
         count(DISTINCT category_id) AS distinct_category_ids,
         count(DISTINCT category_code) AS distinct_category_codes,
         count(DISTINCT brand) AS distinct_brands, count(DISTINCT user_session) AS distinct_sessions,
         (SELECT count(*) FROM (SELECT DISTINCT event_time, event_type, product_id, user_id
                                FROM shop_events)) AS rows_after_dedupe,
         count(*) FILTER (WHERE event_time IS NULL) AS missing_event_time,
         count(*) FILTER (WHERE event_type IS NULL OR event_type = 'NaN') AS missing_event_type,
         count(*) FILTER (WHERE product_id IS NULL) AS missing_product_id,
         count(*) FILTER (WHERE category_id IS NULL) AS missing_category_id,
         count(*) FILTER (WHERE NOT ({CODED})) AS missing_category_code,
         count(*) FILTER (WHERE brand IS NULL OR brand = 'NaN') AS missing_brand,
         count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS missing_price,
         count(*) FILTER (WHERE user_id IS NULL) AS missing_user_id,
         count(*) FILTER (WHERE user_session IS NULL OR user_session = 'NaN') AS missing_user_session,
         count(*) FILTER (WHERE price = 0) AS zero_price_rows,
         (SELECT count(*) FROM (SELECT category_id FROM shop_events WHERE category_id IS NOT NULL
                                GROUP BY 1 HAVING count(DISTINCT category_code) > 1))
           AS categories_with_several_codes,
         (SELECT count(*) FROM (SELECT product_id FROM shop_events WHERE product_id IS NOT NULL
                                GROUP BY 1 HAVING count(DISTINCT category_id) > 1))
           AS products_with_several_categories
  FROM shop_events) UNPIVOT (value FOR metric IN (COLUMNS(*)))"""

SESSION_DURATIONS_SQL = """
WITH per AS (SELECT user_session, min(event_time) AS f, max(event_time) AS l, count(*) AS n
             FROM shop_events WHERE user_session IS NOT NULL AND event_time IS NOT NULL
             GROUP BY user_session)
SELECT CAST(f AS DATE) AS day, count(*) AS sessions,
       avg((epoch_us(l) - epoch_us(f)) / 1e6) AS mean_duration_sec,
       max((epoch_us(l) - epoch_us(f)) / 1e6) AS max_duration_sec,
       count(*) FILTER (WHERE n = 1) AS single_event_sessions
FROM per GROUP BY 1"""

PURCHASE_PATHS_SQL = """
WITH p AS (SELECT user_id, product_id,
                  min(event_time) FILTER (WHERE event_type = 'purchase') AS buy,
                  min(event_time) FILTER (WHERE event_type = 'view') AS v,
                  min(event_time) FILTER (WHERE event_type = 'cart') AS c
           FROM shop_events
           WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
           GROUP BY 1, 2)
SELECT count(*) AS purchased_pairs,
       count(*) FILTER (WHERE coalesce(v <= buy, false)) AS viewed_before,
       count(*) FILTER (WHERE coalesce(c <= buy, false)) AS carted_before,
       count(*) FILTER (WHERE coalesce(v <= buy, false) AND coalesce(c <= buy, false)) AS viewed_and_carted,
       count(*) FILTER (WHERE NOT coalesce(v <= buy, false) AND NOT coalesce(c <= buy, false)) AS neither
FROM p WHERE buy IS NOT NULL"""

SESSION_DURATION_SQL = """
WITH s AS (SELECT min(event_time) AS a, max(event_time) AS b FROM shop_events
           WHERE user_session IS NOT NULL AND event_time IS NOT NULL GROUP BY user_session)
SELECT CAST(a AS DATE) AS day, avg((epoch_us(b) - epoch_us(a)) / 1e6) AS mean_seconds FROM s GROUP BY 1"""

OUTLIER_USERS_SQL = """
WITH d AS (SELECT user_id, count(DISTINCT hour(event_time)) AS hours, count(DISTINCT product_id) AS products
           FROM shop_events
           WHERE event_type = 'view' AND user_id IS NOT NULL AND event_time IS NOT NULL
           GROUP BY user_id, CAST(event_time AS DATE))
SELECT user_id, max(hours) AS busiest_hours, max(products) AS busiest_products, max(hours) = 24 AS all_day
FROM d GROUP BY user_id"""
