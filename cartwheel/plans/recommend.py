"""Recommender jobs: interactions, the factor model, similar items, user and hybrid lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.parallel import side_by_side
from cartwheel.operators import cleaning, factors, features, interactions, recommend, similarity
from cartwheel.plans.features import (CAPPED_EVENTS_CTE, ENRICHED_EVENTS_CTE,
                                      SMOOTHED_PRODUCTS_CHAIN, USER_FEATURES_CTE, with_ctes)
from cartwheel.plans.tables import events, table, table_path
from cartwheel.sources import landing
from cartwheel.sources.events import write_new
from cartwheel.storage import run_dir


def _capped(spark, data_dir):
    return cleaning.cap_session_carts(events(spark, data_dir))


def recency_weights(spark, data_dir):
    """Capped events weighted by age, halving every 20 days before the latest event."""
    latest = interactions.latest_capped_time(events(spark, data_dir))
    return interactions.recency_weights(_capped(spark, data_dir), 20.0, as_of=latest)


def _matrix(spark, data_dir):
    latest = interactions.latest_capped_time(events(spark, data_dir))
    return interactions.interaction_matrix(_capped(spark, data_dir), as_of=latest)


def build_interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommender input, written once and read back."""
    out = run_dir(spark, "interaction_matrix", table_path(data_dir, "shop_events"))
    write_new(_matrix(spark, data_dir), out)
    return spark.read.parquet(out)


def top_interactions(spark, data_dir):
    """The twenty strongest user-product interactions."""
    return interactions.top_interactions(_matrix(spark, data_dir), k=20)


def top_user_interactions(spark, data_dir):
    """Each user's twenty strongest products, purchases first."""
    return interactions.top_user_interactions(_matrix(spark, data_dir), k=20)


def item_cooccurrence(spark, data_dir):
    """Products carted or bought together in a session, ranked for each product."""
    return recommend.item_cooccurrence(events(spark, data_dir))


def interaction_slice(spark, data_dir):
    """A wide user-by-product block of strengths for the ten most interacted products."""
    m = _matrix(spark, data_dir)
    return interactions.interaction_slice(m, interactions.most_interacted_products(m, 10), 10)


def train_test_split(spark, data_dir):
    """User-product pairs labelled train or test 80/20 by a seeded hash."""
    return interactions.train_test_split(_matrix(spark, data_dir), train=0.8, seed=42)


def train_als_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the factor model on the training pairs, write both factor tables, report errors.

    The hold-out errors are computed from the written tables, so they describe exactly what
    later jobs will read.
    """
    out = run_dir(spark, "factor_model", table_path(data_dir, "shop_events"))
    write_new(interactions.train_test_split(_matrix(spark, data_dir)), f"{out}/pairs")
    pairs = spark.read.parquet(f"{out}/pairs")
    train = pairs.filter(F.col("split") == "train")
    _, uf, pf = factors.fit_als(train, rank=15, reg=0.005, alpha=1.0, max_iter=10, seed=42)
    write_new(uf, f"{out}/user_factors")
    write_new(pf, f"{out}/product_factors")
    uf, pf = spark.read.parquet(f"{out}/user_factors"), spark.read.parquet(f"{out}/product_factors")
    test = pairs.filter(F.col("split") == "test")
    metrics = factors.regression_metrics(factors.predict_pairs(test, uf, pf))
    n_train = train.select(F.count(F.lit(1))).scalar()
    return metrics.select(n_train.cast("long").alias("n_train"), "n_scored", "rmse", "mae")


def tune_als_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the factor model's rank and regularisation by three-fold cross-validation.

    The best setting is refitted on all pairs and its factor tables are written for serving.
    """
    out = run_dir(spark, "tuned_factor_model", table_path(data_dir, "shop_events"))
    write_new(factors.assign_folds(_matrix(spark, data_dir), 3, seed=42)
              .select("user_id", "product_id", "interaction", "fold"), f"{out}/pairs")
    pairs = spark.read.parquet(f"{out}/pairs")
    fixed = {"alpha": 1.0, "max_iter": 10, "seed": 42}
    scores = factors.tune_als(pairs, [(5, 0.005), (5, 0.05), (15, 0.005), (15, 0.05)], **fixed)
    best = scores.filter("best").first()
    _, uf, pf = factors.fit_als(pairs, rank=best["rank"], reg=best.regularisation, **fixed)
    write_new(uf, f"{out}/user_factors")
    write_new(pf, f"{out}/product_factors")
    write_new(scores, f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def predict_pairs(spark, data_dir):
    """Known user-product pairs scored with the current factor tables."""
    return factors.predict_pairs(_matrix(spark, data_dir), table(spark, data_dir, "user_factors"),
                                 table(spark, data_dir, "product_factors"))


def regression_metrics(spark, data_dir):
    """Hold-out RMSE and MAE of the current factor tables on test pairs."""
    split = interactions.train_test_split(_matrix(spark, data_dir))
    test = split.filter(F.col("split") == "test")
    return factors.regression_metrics(factors.predict_pairs(
        test, table(spark, data_dir, "user_factors"), table(spark, data_dir, "product_factors")))


def _vectors(spark, data_dir):
    return similarity.item_vectors(table(spark, data_dir, "product_factors"))


def item_vectors(spark, data_dir):
    """Product factor vectors scaled to unit length for similarity search."""
    return _vectors(spark, data_dir)


def lsh_buckets(spark, data_dir):
    """Random-projection buckets of every product vector: the approximate-search index."""
    return similarity.lsh_buckets(_vectors(spark, data_dir))


def similar_items_exact(spark, data_dir):
    """The fifty nearest products per requested anchor, by exact blocked search."""
    return similarity.similar_items_exact(_vectors(spark, data_dir),
                                          table(spark, data_dir, "rec_requests"), k=50)


def similar_items_approx(spark, data_dir):
    """Approximate nearest products per requested anchor via LSH buckets."""
    return similarity.similar_items_approx(_vectors(spark, data_dir),
                                           table(spark, data_dir, "rec_requests"), k=50)


def _products(spark, data_dir):
    """The products table, written first: Spark then knows its size when it joins many rows with it."""
    out = run_dir(spark, "scored_products", table_path(data_dir, "shop_events"))
    write_new(features.feature_tables(events(spark, data_dir))["products"], out)
    return spark.read.parquet(out)


def _neighbours(spark, data_dir):
    """The products like each requested anchor, written: the search is costly."""
    out = run_dir(spark, "similar_items", table_path(data_dir, "product_factors"), table_path(data_dir, "rec_requests"))
    write_new(similar_items_exact(spark, data_dir), out)
    return spark.read.parquet(out)


def _products_and_neighbours(spark, data_dir):
    """Both tables, made side by side, as neither needs the other."""
    return side_by_side(spark, [lambda: _products(spark, data_dir), lambda: _neighbours(spark, data_dir)])


def rerank_similar_items(spark, data_dir):
    """Neighbours re-scored by closeness, conversion and price fit; the anchor dropped."""
    products, neighbours = _products_and_neighbours(spark, data_dir)
    return recommend.rerank_similar_items(neighbours, products)


def recommend_similar_items(spark, data_dir):
    """Ten best products like each requested anchor, with details."""
    products, neighbours = _products_and_neighbours(spark, data_dir)
    return recommend.recommend_similar_items(recommend.rerank_similar_items(neighbours, products), products, k=10)


def recommend_candidates(spark, data_dir):
    """The 500 highest-rated products per requesting user, one row per candidate."""
    return recommend.recommend_candidates(table(spark, data_dir, "rec_requests"),
                                          table(spark, data_dir, "user_factors"),
                                          table(spark, data_dir, "product_factors"), n=500)


def _scored_candidates(spark, data_dir, products, lists=None, **more):
    """The candidates of ``recommend_candidates``, re-scored.

    There are 500 for each user, so what their scores need is joined with the factor tables, and
    the search brings it along.  ``lists`` has ``user_id, product_id`` pairs to mark candidates by.
    """
    asking = table(spark, data_dir, "rec_requests").select("user_id").distinct()
    # the usual price level comes from purchases alone, which the cart cap leaves as they are
    bought = events(spark, data_dir).filter("event_type = 'purchase'").join(asking, "user_id", "left_semi")
    level = features.user_features(features.enriched_events(bought, products)).select(
        "user_id", "avg_relative_price_purchased")
    users = table(spark, data_dir, "user_factors").join(asking, "user_id", "left_semi").join(level, "user_id", "left")
    if lists is not None:
        name = more["listed"]
        users = users.join(lists.groupBy("user_id").agg(F.collect_set("product_id").alias(name)), "user_id", "left")
    out = run_dir(spark, "asking_users", table_path(data_dir, "shop_events"), table_path(data_dir, "rec_requests"))
    write_new(users, out)
    details = ["purchase_per_view", "relative_price"]
    items = table(spark, data_dir, "product_factors").join(products.select("product_id", *details), "product_id", "left")
    return recommend.rerank_user_candidates(recommend.recommend_candidates(
        asking, spark.read.parquet(out), items, n=500, query_columns=["avg_relative_price_purchased"],
        item_columns=details, **more))


def rerank_user_candidates(spark, data_dir):
    """Candidates re-scored by rating, conversion and fit to the user's price level."""
    return _scored_candidates(spark, data_dir, _products(spark, data_dir))


def _seen(spark, data_dir):
    """The products that the users who asked for recommendations know, written."""
    out = run_dir(spark, "seen_products", table_path(data_dir, "shop_events"), table_path(data_dir, "rec_requests"))
    write_new(recommend.seen_products(events(spark, data_dir), table(spark, data_dir, "rec_requests")), out)
    return spark.read.parquet(out)


def _products_and_unseen(spark, data_dir):
    """The products, and the scored candidates that are new to their user."""
    products, seen = side_by_side(spark, [lambda: _products(spark, data_dir), lambda: _seen(spark, data_dir)])
    return products, recommend.exclude_seen(_scored_candidates(spark, data_dir, products, seen, listed="seen"))


def exclude_seen(spark, data_dir):
    """Personal candidates without products the user already viewed, carted or bought."""
    return _products_and_unseen(spark, data_dir)[1]


def recommend_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personalised lists: ten unseen products per requesting user, written and read back."""
    out = run_dir(spark, "user_recommendations", table_path(data_dir, "shop_events"),
                  table_path(data_dir, "rec_requests"))
    products, unseen = _products_and_unseen(spark, data_dir)
    write_new(recommend.recommend_for_users(unseen, products), out)
    return spark.read.parquet(out)


def hybrid_recommendations(spark, data_dir):
    """Per request, similar-item scores blended with the user's personal scores; top ten.

    Of a user's candidates, only those like the products of the user's requests are needed.
    """
    requests = table(spark, data_dir, "rec_requests")
    products, neighbours = _products_and_neighbours(spark, data_dir)
    wanted = requests.select("user_id", F.col("product_id").alias("anchor_id")).distinct().join(
        neighbours.select("anchor_id", "product_id"), "anchor_id")
    out = run_dir(spark, "personal_scores", table_path(data_dir, "shop_events"), table_path(data_dir, "rec_requests"))
    # few candidates are left: once they are written, Spark need not shuffle all similar items to join them
    write_new(_scored_candidates(spark, data_dir, products, wanted, listed="wanted", only_listed=True), out)
    return recommend.hybrid_recommendations(
        requests, recommend.rerank_similar_items(neighbours, products), spark.read.parquet(out), k=10)


def _landed(spark, data_dir):
    """The events of the landed months, written: filters on them would parse each line several times."""
    out = run_dir(spark, "landed_events", table_path(data_dir, "raw_event_lines"))
    write_new(landing.parsed_events(table(spark, data_dir, "raw_event_lines")), out)
    return spark.read.parquet(out)


def evaluate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and purchases after the requests, for the hybrid lists and for products bought together.

    The landed months, which follow the requests, tell what users did next.
    """
    requests = table(spark, data_dir, "rec_requests")
    hybrid = hybrid_recommendations(spark, data_dir).select("request_id", "rank", "product_id")
    together = (requests.select("request_id", "product_id")
                .join(item_cooccurrence(spark, data_dir).filter("rank <= 10"), "product_id")
                .select("request_id", F.col("rank").cast("int").alias("rank"), F.col("other_id").alias("product_id")))
    lists = hybrid.withColumn("recommender", F.lit("hybrid")).unionByName(
        together.withColumn("recommender", F.lit("cooccurrence")))
    shown = lists.join(requests.select("request_id", "requested_at", "user_id"), "request_id")
    out = run_dir(spark, "recommendation_outcomes", table_path(data_dir, "rec_requests"))
    write_new(shown, f"{out}/shown")  # read twice, and costly to make
    return recommend.evaluate_recommendations(spark.read.parquet(f"{out}/shown"), _landed(spark, data_dir))


def demote_ignored_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hybrid lists with products at the end that were often recommended and never clicked."""
    requests = table(spark, data_dir, "rec_requests").select("request_id", "requested_at")
    lists = (hybrid_recommendations(spark, data_dir).select("request_id", "user_id", "rank", "product_id")
             .join(requests, "request_id"))
    out = run_dir(spark, "shown_recommendations", table_path(data_dir, "rec_requests"))
    write_new(lists, out)  # read several times, and costly to make
    return recommend.demote_ignored_products(spark.read.parquet(out), _landed(spark, data_dir))


# Reference SQL (DuckDB dialect, tables as views under their names, UTC session).  Vector
# sums fold left to right, as the Spark expressions do, so exact ties stay ties.

_DOT = ("list_reduce(list_transform(list_zip(CAST({a} AS DOUBLE[]), CAST({b} AS DOUBLE[])), "
        "lambda z: z[1] * z[2]), lambda x, y: x + y)")
_DIST = ("sqrt(list_reduce(list_transform(list_zip({a}, {b}), lambda z: (z[1] - z[2]) * (z[1] - z[2])), "
         "lambda x, y: x + y))")

RECENCY_CTE = """rw AS (
  SELECT *, pow(0.5, recency / 20) AS recency_coef FROM (
    SELECT *, (epoch_us((SELECT max(event_time) FROM capped)) - epoch_us(event_time))
              / 86400000000.0 AS recency
    FROM capped))"""

MATRIX_CTE = """m AS (
  SELECT user_id, product_id, views, carts, purchases,
         least(2, log10(1 + 0.1 * views + 0.3 * carts + 1.0 * purchases)) AS interaction
  FROM (SELECT user_id, product_id,
               sum(CASE WHEN event_type = 'view' THEN recency_coef ELSE 0 END) AS views,
               sum(CASE WHEN event_type = 'cart' THEN recency_coef ELSE 0 END) AS carts,
               sum(CASE WHEN event_type = 'purchase' THEN recency_coef ELSE 0 END) AS purchases
        FROM rw WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
          AND event_type IN ('view', 'cart', 'purchase')
        GROUP BY user_id, product_id))"""

SPLIT_CTE = """split AS (
  SELECT user_id, product_id, interaction,
         CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(user_id AS VARCHAR) || ':'
                                            || CAST(product_id AS VARCHAR)), 1, 8)) AS BIGINT)
                   / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS split
  FROM m)"""

VECTORS_CTE = """vec AS (
  SELECT product_id,
         CASE WHEN norm = 0 THEN list_transform(features, lambda x: 0.0)
              ELSE list_transform(features, lambda x: CAST(x AS DOUBLE) / norm) END AS vector,
         norm = 0 AS is_zero
  FROM (SELECT *, sqrt(list_reduce(list_transform(features, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)),
                                   lambda x, y: x + y)) AS norm
        FROM product_factors))"""

SIMILAR_CTE = f"""sim AS (
  SELECT anchor_id, CAST(r AS INTEGER) AS rank, product_id, distance FROM (
    SELECT anchor_id, product_id, distance,
           row_number() OVER (PARTITION BY anchor_id ORDER BY distance, product_id) AS r
    FROM (SELECT a.product_id AS anchor_id, b.product_id, {_DIST.format(a='a.vector', b='b.vector')} AS distance
          FROM vec a JOIN (SELECT DISTINCT product_id FROM rec_requests) req USING (product_id),
               vec b
          WHERE NOT a.is_zero AND NOT b.is_zero))
  WHERE r <= 50)"""

RERANK_SIMILAR_CTE = """rsi AS (
  SELECT s.anchor_id, s.product_id, s.distance, c.purchase_per_view, c.relative_price,
         (0.8 * (1 - s.distance / sqrt(2)) + 0.1 * c.purchase_per_view / 0.075
          - 0.1 * abs((a.relative_price + 5) / 10 + 0.05 - (c.relative_price + 5) / 10)) / 1.0
           AS recommendation_score
  FROM sim s LEFT JOIN spr c ON c.product_id = s.product_id
             LEFT JOIN spr a ON a.product_id = s.anchor_id
  WHERE s.product_id <> s.anchor_id)"""

CANDIDATES_CTE = f"""cand AS (
  SELECT user_id, CAST(r AS INTEGER) AS rank, product_id, rating FROM (
    SELECT u.user_id, p.product_id, {_DOT.format(a='u.features', b='p.features')} AS rating,
           row_number() OVER (PARTITION BY u.user_id ORDER BY rating DESC, p.product_id) AS r
    FROM (SELECT * FROM user_factors WHERE user_id IN (SELECT user_id FROM rec_requests)) u,
         product_factors p)
  WHERE r <= 500)"""

RERANK_USER_CTE = """ruc AS (
  SELECT c.user_id, c.product_id, c.rating, p.purchase_per_view, p.relative_price,
         (0.8 * c.rating / 2 + 0.1 * p.purchase_per_view / 0.075
          - 0.1 * abs((coalesce(u.avg_relative_price_purchased, 0) + 1) / 2 + 0.05
                      - (p.relative_price + 5) / 10)) / 1.0 AS recommendation_score
  FROM cand c LEFT JOIN spr p USING (product_id) LEFT JOIN uf u USING (user_id))"""

UNSEEN_CTE = """unseen AS (
  SELECT * FROM ruc WHERE NOT EXISTS (
    SELECT 1 FROM shop_events s WHERE s.user_id = ruc.user_id AND s.product_id = ruc.product_id
      AND s.event_type IN ('view', 'cart', 'purchase')))"""

_INTERACTIONS = [CAPPED_EVENTS_CTE, RECENCY_CTE, MATRIX_CTE]
_USER_CHAIN = SMOOTHED_PRODUCTS_CHAIN + [ENRICHED_EVENTS_CTE, USER_FEATURES_CTE, CANDIDATES_CTE,
                                         RERANK_USER_CTE]
_ITEM_CHAIN = SMOOTHED_PRODUCTS_CHAIN + [VECTORS_CTE, SIMILAR_CTE, RERANK_SIMILAR_CTE]

RECENCY_WEIGHTS_SQL = with_ctes(CAPPED_EVENTS_CTE, RECENCY_CTE) + "SELECT * FROM rw"
BUILD_INTERACTION_MATRIX_SQL = with_ctes(*_INTERACTIONS) + "SELECT * FROM m"
TOP_INTERACTIONS_SQL = with_ctes(*_INTERACTIONS) + """
SELECT CAST(r AS INTEGER) AS rank, user_id, product_id, views, carts, purchases, interaction
FROM (SELECT *, row_number() OVER (ORDER BY interaction DESC, user_id, product_id) AS r FROM m)
WHERE r <= 20"""
TOP_USER_INTERACTIONS_SQL = with_ctes(*_INTERACTIONS) + """
SELECT user_id, CAST(r AS INTEGER) AS rank, product_id, views, carts, purchases, interaction
FROM (SELECT *, row_number() OVER (PARTITION BY user_id
                                   ORDER BY purchases DESC, interaction DESC, product_id) AS r FROM m)
WHERE r <= 20"""
ITEM_COOCCURRENCE_SQL = """
WITH b AS (SELECT DISTINCT user_session, product_id FROM shop_events
           WHERE event_type IN ('cart', 'purchase') AND user_session IS NOT NULL
             AND product_id IS NOT NULL),
p AS (SELECT a.product_id, o.product_id AS other_id, count(*) AS sessions
      FROM b a JOIN b o USING (user_session) WHERE a.product_id <> o.product_id GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY sessions DESC, other_id) AS INTEGER)
       AS rank FROM p"""
INTERACTION_SLICE_SQL = with_ctes(*_INTERACTIONS) + """,
slots AS (SELECT product_id, row_number() OVER (ORDER BY n DESC, product_id) AS slot
          FROM (SELECT product_id, count(*) AS n FROM m GROUP BY product_id)
          QUALIFY slot <= 10)
SELECT user_id, """ + ", ".join(
    f"max(interaction) FILTER (WHERE slot = {i}) AS p{i:02d}" for i in range(1, 11)) + """
FROM m JOIN slots USING (product_id) GROUP BY user_id"""
TRAIN_TEST_SPLIT_SQL = with_ctes(*_INTERACTIONS, SPLIT_CTE) + "SELECT * FROM split"
PREDICT_PAIRS_SQL = with_ctes(*_INTERACTIONS) + f"""
SELECT m.user_id, m.product_id, m.interaction,
       {_DOT.format(a='u.features', b='p.features')} AS prediction
FROM m JOIN user_factors u USING (user_id) JOIN product_factors p USING (product_id)"""
REGRESSION_METRICS_SQL = with_ctes(*_INTERACTIONS, SPLIT_CTE) + f""",
pred AS (SELECT s.interaction, {_DOT.format(a='u.features', b='p.features')} AS prediction
         FROM split s JOIN user_factors u USING (user_id) JOIN product_factors p USING (product_id)
         WHERE s.split = 'test')
SELECT count(*) AS n_scored, sqrt(avg((prediction - interaction) * (prediction - interaction))) AS rmse,
       avg(abs(prediction - interaction)) AS mae
FROM pred"""
ITEM_VECTORS_SQL = with_ctes(VECTORS_CTE) + "SELECT * FROM vec"
SIMILAR_ITEMS_EXACT_SQL = with_ctes(VECTORS_CTE, SIMILAR_CTE) + "SELECT * FROM sim"
RERANK_SIMILAR_ITEMS_SQL = with_ctes(*_ITEM_CHAIN) + "SELECT * FROM rsi"
RECOMMEND_SIMILAR_ITEMS_SQL = with_ctes(*_ITEM_CHAIN) + """
SELECT anchor_id, CAST(r AS INTEGER) AS rank, product_id, recommendation_score, distance,
       c.category_code, c.price, a.category_code AS anchor_category_code
FROM (SELECT *, row_number() OVER (PARTITION BY anchor_id
                                   ORDER BY recommendation_score DESC NULLS LAST, product_id) AS r
      FROM rsi) t
LEFT JOIN spr c USING (product_id)
LEFT JOIN (SELECT product_id AS anchor_id, category_code FROM spr) a USING (anchor_id)
WHERE r <= 10"""
RECOMMEND_CANDIDATES_SQL = with_ctes(CANDIDATES_CTE) + "SELECT * FROM cand"
RERANK_USER_CANDIDATES_SQL = with_ctes(*_USER_CHAIN) + "SELECT * FROM ruc"
EXCLUDE_SEEN_SQL = with_ctes(*_USER_CHAIN, UNSEEN_CTE) + "SELECT * FROM unseen"
RECOMMEND_FOR_USERS_SQL = with_ctes(*_USER_CHAIN, UNSEEN_CTE) + """
SELECT user_id, CAST(r AS INTEGER) AS rank, product_id, recommendation_score, rating,
       spr.category_code, spr.price
FROM (SELECT *, row_number() OVER (PARTITION BY user_id
                                   ORDER BY recommendation_score DESC NULLS LAST, product_id) AS r
      FROM unseen) t LEFT JOIN spr USING (product_id)
WHERE r <= 10"""
HYBRID_RECOMMENDATIONS_SQL = with_ctes(*_USER_CHAIN, VECTORS_CTE, SIMILAR_CTE, RERANK_SIMILAR_CTE) + """,
j AS (SELECT q.request_id, q.user_id, q.product_id AS anchor_id, rs.product_id,
             rs.recommendation_score AS item_score, ruc.recommendation_score AS us,
             ruc.user_id IS NOT NULL AS matched
      FROM rec_requests q JOIN rsi rs ON rs.anchor_id = q.product_id
      LEFT JOIN ruc ON ruc.user_id = q.user_id AND ruc.product_id = rs.product_id),
s AS (SELECT *, CASE WHEN matched THEN us ELSE low - 0.1 * abs(low) END AS user_score
      FROM (SELECT *, min(us) OVER (PARTITION BY request_id) AS low,
                   bool_or(matched) OVER (PARTITION BY request_id) AS any_match FROM j)),
p AS (SELECT *, CASE WHEN NOT any_match THEN item_score
                     ELSE (item_score + user_score) / 2 END AS paired_score FROM s)
SELECT request_id, user_id, anchor_id, CAST(r AS INTEGER) AS rank, product_id, item_score,
       user_score, paired_score
FROM (SELECT *, row_number() OVER (PARTITION BY request_id
                                   ORDER BY paired_score DESC NULLS LAST, product_id) AS r FROM p)
WHERE r <= 10"""
