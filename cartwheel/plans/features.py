"""The feature job and its parts, over the cart-capped event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import cleaning, features, history
from cartwheel.plans.tables import events, table_path
from cartwheel.sources.events import write_new
from cartwheel.storage import run_dir


def _capped(spark, data_dir):
    return cleaning.cap_session_carts(events(spark, data_dir))


def _written_products(spark, data_dir, capped):
    """Product features, written so that the log is not aggregated again for each use."""
    out = run_dir(spark, "product_features", table_path(data_dir, "shop_events"))
    write_new(features.product_features(capped), out)
    return spark.read.parquet(out)


def product_features(spark, data_dir):
    """Per product: category, funnel, mean price, first and last time, raw rates."""
    return features.product_features(_capped(spark, data_dir))


def category_features(spark, data_dir):
    """Per category: code, products, funnel, raw rates and mean product price."""
    return features.category_features(_capped(spark, data_dir))


def global_rates(spark, data_dir):
    """Shop-wide conversion rates: the priors for rate smoothing."""
    return features.global_rates(_capped(spark, data_dir))


def category_price_quartiles(spark, data_dir):
    """Exact quartiles and IQR of product mean prices per category."""
    return features.category_price_quartiles(_written_products(spark, data_dir, _capped(spark, data_dir)))


def category_price_quartiles_approx(spark, data_dir):
    """Category price quartiles from Spark's bounded-memory quantile sketch."""
    return features.category_price_quartiles_approx(
        features.product_features(_capped(spark, data_dir)), accuracy=1000)


def _prices(spark, data_dir, capped):
    products = _written_products(spark, data_dir, capped)
    return features.relative_price(products, features.category_price_quartiles(products))


def relative_price(spark, data_dir):
    """Each product's price within its category, in clipped interquartile units."""
    return _prices(spark, data_dir, _capped(spark, data_dir))


def enriched_events(spark, data_dir):
    """The capped log with each product's relative price attached."""
    capped = _capped(spark, data_dir)
    return features.enriched_events(capped, _prices(spark, data_dir, capped))


def user_features(spark, data_dir):
    """Per user: funnel, distinct products, mean prices, activity span and rates."""
    capped = _capped(spark, data_dir)
    return features.user_features(features.enriched_events(capped, _prices(spark, data_dir, capped)))


def smooth_category_rates(spark, data_dir):
    """Category rates shrunk towards the shop-wide rates when traffic is low."""
    capped = _capped(spark, data_dir)
    return features.smooth_category_rates(features.category_features(capped),
                                          features.global_rates(capped))


def smooth_product_rates(spark, data_dir):
    """The products table: rates shrunk towards their category, plus relative price."""
    return features.feature_tables(events(spark, data_dir))["products"]


def top_products(spark, data_dir):
    """The fifty best sellers with their features."""
    return features.top_products(smooth_product_rates(spark, data_dir), k=50)


def top_viewed_categories(spark, data_dir):
    """The ten most viewed main categories: the profile's columns."""
    return features.top_viewed_categories(events(spark, data_dir), k=10)


def user_top_category_views(spark, data_dir):
    """Per user, views and mean viewed price inside the top ten categories."""
    return features.user_top_category_views(events(spark, data_dir), k=10)


def build_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature job: cap carts once, write products, categories, users and enriched events.

    The capped log is written first, in one pass over the raw log.  Each table then starts from
    those written before it: relative prices come from the products table, users from the enriched
    events.  Returns the row count of each table.
    """
    source = table_path(data_dir, "shop_events")
    out = run_dir(spark, "feature_tables", source)
    capped = cleaning.write_capped_events(events(spark, data_dir), f"{out}/capped_events")
    tables = features.feature_tables(capped, cap_carts=False)  # capped already
    counts = {}

    def written(name, df):
        rows = Observation()  # counts while writing
        write_new(df.observe(rows, F.count(F.lit(1)).alias("rows")), f"{out}/{name}")
        counts[name] = rows.get["rows"]
        return spark.read.parquet(f"{out}/{name}")
    products = written("products", tables["products"])
    written("categories", tables["categories"])
    enriched = written("enriched_events", features.enriched_events(capped, products))
    written("users", features.user_features(enriched))
    names = ("products", "categories", "users", "enriched_events")
    return spark.createDataFrame([(name, counts[name]) for name in names], "table_name string, rows bigint")


def build_user_view_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segmentation input, written with its column legend; returns the written profiles."""
    out = run_dir(spark, "user_view_profiles", table_path(data_dir, "shop_events"))
    coded = cleaning.drop_missing(events(spark, data_dir), "category_code")
    profiles, legend = features.build_user_view_profiles(coded, k=10)
    write_new(profiles, f"{out}/profiles")
    write_new(legend.coalesce(1), f"{out}/legend")
    return spark.read.parquet(f"{out}/profiles")


def user_view_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profiles as a lazy plan (no write), for jobs that consume them directly."""
    coded = cleaning.drop_missing(events(spark, data_dir), "category_code")
    return features.build_user_view_profiles(coded, k=10)[0]


def build_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category and price of each product over time, written and read back."""
    out = run_dir(spark, "product_history", table_path(data_dir, "shop_events"))
    write_new(history.product_history(events(spark, data_dir)), out)
    return spark.read.parquet(out)


# Reference SQL (DuckDB dialect, tables as views under their names, UTC session).  Each
# piece below is one named CTE; the queries chain them in dependency order.

_CODED = "category_code IS NOT NULL AND category_code <> 'NaN'"
_ORDER = ("event_time ASC NULLS LAST, event_type ASC NULLS LAST, product_id ASC NULLS LAST, "
          "category_id ASC NULLS LAST, category_code ASC NULLS LAST, brand ASC NULLS LAST, "
          "price ASC NULLS LAST, user_id ASC NULLS LAST, user_session ASC NULLS LAST")
_COLS = ("event_time, event_type, product_id, category_id, category_code, brand, price, "
         "user_id, user_session")
_FUNNEL = ("count(*) FILTER (WHERE event_type = 'view') AS views, "
           "count(*) FILTER (WHERE event_type = 'cart') AS carts, "
           "count(*) FILTER (WHERE event_type = 'purchase') AS purchases")
_RATES = ("CASE WHEN views = 0 THEN NULL ELSE purchases / views END AS purchase_per_view, "
          "CASE WHEN views = 0 THEN NULL ELSE carts / views END AS cart_per_view, "
          "CASE WHEN carts = 0 THEN purchases ELSE purchases / carts END AS purchase_per_cart")

CAPPED_EVENTS_CTE = f"""capped AS (
  SELECT {_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, user_id, user_session ORDER BY {_ORDER}) AS rn
    FROM shop_events WHERE event_type = 'cart') WHERE rn = 1
  UNION ALL
  SELECT {_COLS} FROM shop_events WHERE event_type IS NOT NULL AND event_type <> 'cart')"""

PRODUCT_FEATURES_CTE = f"""pf AS (
  SELECT a.product_id, r.category_id, r.category_code, views, carts, purchases, price,
         first_date, last_date, {_RATES}
  FROM (SELECT product_id, {_FUNNEL}, avg(price) FILTER (WHERE NOT isnan(price)) AS price,
               min(event_time) AS first_date, max(event_time) AS last_date
        FROM capped WHERE product_id IS NOT NULL GROUP BY product_id) a
  JOIN (SELECT product_id, category_id, category_code, price AS rep_price,
               row_number() OVER (PARTITION BY product_id ORDER BY {_ORDER}) AS rn
        FROM capped WHERE product_id IS NOT NULL) r ON r.product_id = a.product_id AND r.rn = 1)"""

CATEGORY_FEATURES_CTE = f"""cf AS (
  SELECT c.category_id, r.category_code, number_of_products, views, carts, purchases, {_RATES},
         p.average_price
  FROM (SELECT category_id, count(DISTINCT product_id) AS number_of_products, {_FUNNEL}
        FROM capped WHERE category_id IS NOT NULL GROUP BY category_id) c
  JOIN (SELECT category_id, category_code,
               row_number() OVER (PARTITION BY category_id ORDER BY {_ORDER}) AS rn
        FROM capped WHERE category_id IS NOT NULL) r ON r.category_id = c.category_id AND r.rn = 1
  LEFT JOIN (SELECT category_id, avg(price) FILTER (WHERE NOT isnan(price)) AS average_price
             FROM (SELECT category_id, price,
                          row_number() OVER (PARTITION BY product_id ORDER BY {_ORDER}) AS rn
                   FROM capped WHERE product_id IS NOT NULL)
             WHERE rn = 1 AND category_id IS NOT NULL GROUP BY category_id) p
    ON p.category_id = c.category_id)"""

GLOBAL_RATES_CTE = f"""g AS (
  SELECT views, carts, purchases,
         CASE WHEN views = 0 THEN NULL ELSE purchases / views END AS purchase_per_view,
         CASE WHEN views = 0 THEN NULL ELSE carts / views END AS cart_per_view,
         CASE WHEN carts = 0 THEN NULL ELSE purchases / carts END AS purchase_per_cart
  FROM (SELECT {_FUNNEL} FROM capped))"""

QUARTILES_CTE = """q AS (
  SELECT category_id, q25, median, q75, greatest(q75 - q25, 1) AS iqr, n_products FROM (
    SELECT category_id,
           max(price) FILTER (WHERE pos = ceil(0.25 * n)) AS q25,
           max(price) FILTER (WHERE pos = ceil(0.5 * n)) AS median,
           max(price) FILTER (WHERE pos = ceil(0.75 * n)) AS q75,
           max(n) AS n_products
    FROM (SELECT category_id, price,
                 row_number() OVER (PARTITION BY category_id ORDER BY price) AS pos,
                 count(*) OVER (PARTITION BY category_id) AS n
          FROM pf WHERE category_id IS NOT NULL AND price IS NOT NULL)
    GROUP BY category_id))"""

RELATIVE_PRICE_CTE = """rp AS (
  SELECT product_id, category_id, price,
         CASE WHEN x < -5 THEN -5.0 WHEN x > 5 THEN 5.0 ELSE x END AS relative_price
  FROM (SELECT pf.product_id, pf.category_id, pf.price, (pf.price - q.median) / q.iqr AS x
        FROM pf LEFT JOIN q USING (category_id)))"""

ENRICHED_EVENTS_CTE = """enriched AS (
  SELECT capped.*, rp.relative_price FROM capped LEFT JOIN rp USING (product_id))"""

USER_FEATURES_CTE = """uf AS (
  SELECT *,
         CASE WHEN views = 0 THEN purchases ELSE purchases / views END AS purchase_per_view,
         CASE WHEN views = 0 THEN carts ELSE carts / views END AS cart_per_view,
         CASE WHEN carts = 0 THEN purchases ELSE purchases / carts END AS purchase_per_cart
  FROM (SELECT user_id,
               count(*) FILTER (WHERE event_type = 'view') AS views,
               count(*) FILTER (WHERE event_type = 'cart') AS carts,
               count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
               count(DISTINCT product_id) FILTER (WHERE event_type = 'view') AS distinct_products_viewed,
               count(DISTINCT product_id) FILTER (WHERE event_type = 'cart') AS distinct_products_carted,
               count(DISTINCT product_id) FILTER (WHERE event_type = 'purchase') AS distinct_products_purchased,
               avg(price) FILTER (WHERE event_type = 'view' AND NOT isnan(price)) AS average_price_viewed,
               avg(price) FILTER (WHERE event_type = 'purchase' AND NOT isnan(price)) AS average_price_purchased,
               avg(relative_price) FILTER (WHERE event_type = 'view') AS avg_relative_price_viewed,
               avg(relative_price) FILTER (WHERE event_type = 'purchase') AS avg_relative_price_purchased,
               min(event_time) AS first_date, max(event_time) AS last_date
        FROM enriched WHERE user_id IS NOT NULL GROUP BY user_id))"""


def _smoothed(alias: str, table: str, prior: str, m_view: int, m_cart: int) -> str:
    def one(rate, n, m):
        return (f"CASE WHEN {prior}.{rate} IS NOT NULL AND {table}.{n} < {m} "
                f"THEN (coalesce({table}.{rate}, 0) * {table}.{n} + {prior}.{rate} * ({m} - {table}.{n})) / {m} "
                f"ELSE {table}.{rate} END AS {rate}")
    return ", ".join([one("purchase_per_view", "views", m_view), one("cart_per_view", "views", m_view),
                      one("purchase_per_cart", "carts", m_cart)])


SMOOTH_CATEGORY_CTE = f"""scr AS (
  SELECT cf.category_id, cf.views, cf.carts, {_smoothed('scr', 'cf', 'g', 2000, 200)}
  FROM cf, g)"""

SMOOTH_PRODUCT_CTE = f"""spr AS (
  SELECT pf.product_id, pf.category_id, pf.category_code, pf.views, pf.carts, pf.purchases,
         pf.price, pf.first_date, pf.last_date, {_smoothed('spr', 'pf', 'scr', 1000, 100)},
         rp.relative_price
  FROM pf LEFT JOIN scr USING (category_id) LEFT JOIN rp USING (product_id))"""

TOP_CATEGORIES_CTE = f"""top AS (
  SELECT CAST(r AS INTEGER) AS rank, main_category, views FROM (
    SELECT main_category, views, row_number() OVER (ORDER BY views DESC, main_category) AS r
    FROM (SELECT split_part(category_code, '.', 1) AS main_category, count(*) AS views
          FROM shop_events WHERE event_type = 'view' AND {_CODED} GROUP BY 1))
  WHERE r <= 10)"""

CODED_VIEWS_CTE = f"""v AS (
  SELECT user_id, price, split_part(category_code, '.', 1) AS mc FROM shop_events
  WHERE event_type = 'view' AND {_CODED} AND user_id IS NOT NULL)"""


def with_ctes(*ctes: str) -> str:
    """Chain named CTEs into one WITH clause."""
    return "WITH " + ",\n".join(ctes) + "\n"


_FEATURE_CHAIN = [CAPPED_EVENTS_CTE, PRODUCT_FEATURES_CTE]

PRODUCT_FEATURES_SQL = with_ctes(*_FEATURE_CHAIN) + "SELECT * FROM pf"
CATEGORY_FEATURES_SQL = with_ctes(CAPPED_EVENTS_CTE, CATEGORY_FEATURES_CTE) + "SELECT * FROM cf"
GLOBAL_RATES_SQL = with_ctes(CAPPED_EVENTS_CTE, GLOBAL_RATES_CTE) + "SELECT * FROM g"
CATEGORY_PRICE_QUARTILES_SQL = with_ctes(*_FEATURE_CHAIN, QUARTILES_CTE) + "SELECT * FROM q"
RELATIVE_PRICE_SQL = with_ctes(*_FEATURE_CHAIN, QUARTILES_CTE, RELATIVE_PRICE_CTE) + "SELECT * FROM rp"
ENRICHED_EVENTS_SQL = with_ctes(*_FEATURE_CHAIN, QUARTILES_CTE, RELATIVE_PRICE_CTE,
                            ENRICHED_EVENTS_CTE) + "SELECT * FROM enriched"
USER_FEATURES_SQL = with_ctes(*_FEATURE_CHAIN, QUARTILES_CTE, RELATIVE_PRICE_CTE, ENRICHED_EVENTS_CTE,
                          USER_FEATURES_CTE) + "SELECT * FROM uf"
SMOOTH_CATEGORY_RATES_SQL = with_ctes(CAPPED_EVENTS_CTE, CATEGORY_FEATURES_CTE, GLOBAL_RATES_CTE,
                                  SMOOTH_CATEGORY_CTE) + "SELECT * FROM scr"
SMOOTHED_PRODUCTS_CHAIN = [CAPPED_EVENTS_CTE, PRODUCT_FEATURES_CTE, QUARTILES_CTE,
                           RELATIVE_PRICE_CTE, CATEGORY_FEATURES_CTE, GLOBAL_RATES_CTE,
                           SMOOTH_CATEGORY_CTE, SMOOTH_PRODUCT_CTE]
SMOOTH_PRODUCT_RATES_SQL = with_ctes(*SMOOTHED_PRODUCTS_CHAIN) + "SELECT * FROM spr"
TOP_PRODUCTS_SQL = with_ctes(*SMOOTHED_PRODUCTS_CHAIN) + """
SELECT CAST(r AS INTEGER) AS rank, product_id, category_code, views, carts, purchases, price,
       purchase_per_view, relative_price
FROM (SELECT *, row_number() OVER (ORDER BY purchases DESC, product_id) AS r FROM spr)
WHERE r <= 50"""
TOP_VIEWED_CATEGORIES_SQL = with_ctes(TOP_CATEGORIES_CTE) + "SELECT * FROM top"
USER_TOP_CATEGORY_VIEWS_SQL = with_ctes(TOP_CATEGORIES_CTE, CODED_VIEWS_CTE) + """
SELECT user_id, count(*) AS views,
       round(avg(price) FILTER (WHERE NOT isnan(price)), 3) AS average_price
FROM v WHERE mc IN (SELECT main_category FROM top) GROUP BY user_id"""
BUILD_USER_VIEW_PROFILES_SQL = with_ctes(TOP_CATEGORIES_CTE, CODED_VIEWS_CTE) + """
SELECT user_id,
       coalesce(round(avg(price) FILTER (WHERE NOT isnan(price)), 3), 0) AS average_price,
       count(*) AS total_views, """ + ", ".join(
    f"count(*) FILTER (WHERE mc = (SELECT main_category FROM top WHERE rank = {i})) AS views_rank_{i}"
    for i in range(1, 11)) + "\nFROM v GROUP BY user_id"


BUILD_PRODUCT_HISTORY_SQL = """
WITH c AS (SELECT product_id, CAST(event_time AS DATE) AS day, category_id, price, count(*) AS n
           FROM shop_events
           WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND event_time IS NOT NULL
             AND price > 0 AND isfinite(price) GROUP BY ALL),
d AS (SELECT * FROM c
      QUALIFY row_number() OVER (PARTITION BY product_id, day ORDER BY n DESC, category_id, price) = 1),
s AS (SELECT *, lag(category_id) OVER w AS old_category, lag(price) OVER w AS old_price
      FROM d WINDOW w AS (PARTITION BY product_id ORDER BY day))
SELECT product_id, day AS valid_from, lead(day) OVER (PARTITION BY product_id ORDER BY day) AS valid_to,
       category_id, price
FROM s WHERE category_id IS DISTINCT FROM old_category OR price IS DISTINCT FROM old_price"""
