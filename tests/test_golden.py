"""Hand-worked values on the ten-row golden table and on stand-alone scoring cases."""

import math

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import (cleaning, features, profiling,
                                 segmentation)
from cartwheel.streaming.sessions import daily_session_changes
from tests.fixtures import golden


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_cleaning_row_counts(spark):
    ev = golden(spark)
    assert cleaning.drop_missing(ev).count() == 9
    assert cleaning.dedupe_events(ev).count() == 9
    capped = cleaning.cap_session_carts(ev)
    assert capped.count() == 9
    carts = capped.filter("event_type = 'cart'").collect()
    assert [str(r.event_time) for r in carts] == ["2024-01-21 00:00:00"]


def test_distinct_brands(spark):
    ev = golden(spark)
    assert profiling.distinct_counts(ev, ["brand"]).first()["brand"] == 2
    assert profiling.distinct_counts(ev, ["brand"], count_null=True).first()["brand"] == 3


def test_daily_sessions(spark):
    got = {str(r.day): r.sessions for r in profiling.daily_sessions(golden(spark)).collect()}
    assert got == {"2024-01-01": 1, "2024-01-21": 2, "2024-02-10": 3}


def test_user_view_profile(spark):
    profiles, legend = features.build_user_view_profiles(golden(spark), k=10)
    p = by(profiles, "user_id")
    assert set(p) == {1, 2}
    assert p[1].average_price == pytest.approx(133.333)
    assert (p[1].total_views, p[1].views_rank_1, p[1].views_rank_2) == (3, 3, 0)
    assert p[2].average_price == pytest.approx(200.0)
    assert (p[2].total_views, p[2].views_rank_1, p[2].views_rank_2) == (2, 1, 1)
    assert p[1].views_rank_3 == 0
    names = {r["column"]: r.main_category for r in legend.collect()}
    assert names == {"views_rank_1": "electronics", "views_rank_2": "appliances"}


def test_product_features_after_cap(spark):
    p = by(features.product_features(cleaning.cap_session_carts(golden(spark))), "product_id")
    one = p[1]
    assert (one.views, one.carts, one.purchases) == (2, 1, 1)
    assert (one.purchase_per_view, one.cart_per_view, one.purchase_per_cart) == (0.5, 0.5, 1.0)
    five = p[5]
    assert (five.views, five.carts, five.purchases) == (0, 0, 1)
    assert five.purchase_per_view is None and five.cart_per_view is None
    assert five.purchase_per_cart == 1.0


def test_quartiles_and_relative_price(spark):
    products = features.product_features(cleaning.cap_session_carts(golden(spark)))
    q = by(features.category_price_quartiles(products), "category_id")
    assert (q[10].q25, q[10].median, q[10].q75) == (100.0, 200.0, 400.0)
    assert (q[20].q25, q[20].median, q[20].q75) == (0.0, 0.0, 50.0)
    assert (q[30].q25, q[30].median, q[30].q75, q[30].iqr) == (10.0, 10.0, 10.0, 1.0)
    rel = by(features.relative_price(products, features.category_price_quartiles(products)),
             "product_id")
    expected = {1: -1 / 3, 2: 0.0, 3: 2 / 3, 4: 0.0, 5: 1.0, 6: 0.0}
    for pid, value in expected.items():
        assert rel[pid].relative_price == pytest.approx(value)


def test_global_rates_both_modes(spark):
    ev = golden(spark)
    capped = features.global_rates(cleaning.cap_session_carts(ev)).first()
    assert (capped.purchase_per_view, capped.cart_per_view, capped.purchase_per_cart) == \
        pytest.approx((1 / 3, 1 / 6, 2.0))
    raw = features.global_rates(ev.filter("event_type IS NOT NULL")).first()
    assert (raw.purchase_per_view, raw.cart_per_view, raw.purchase_per_cart) == \
        pytest.approx((1 / 3, 1 / 3, 1.0))


def test_smoothed_rates(spark):
    t = features.feature_tables(golden(spark), materialise=False)
    cats = by(t["categories"], "category_id")
    assert cats[10].purchase_per_view == pytest.approx(0.333167, abs=1e-6)
    assert cats[20].purchase_per_view == pytest.approx(0.333667, abs=1e-6)
    prods = by(t["products"], "product_id")
    assert prods[1].purchase_per_view == pytest.approx(0.333500, abs=1e-6)
    assert prods[5].purchase_per_view == pytest.approx(0.333667, abs=1e-6)
    compat = by(features.feature_tables(golden(spark), compat=True, materialise=False)["products"],
                "product_id")
    assert compat[5].purchase_per_view is None


def test_streamed_sessions_keep_days_without_any(spark):
    ev = spark.createDataFrame([("2024-03-01 10:00:00", None), ("2024-03-02 10:00:00", "a"),
                                ("2024-03-02 11:00:00", None)], "event_time string, user_session string")
    days = daily_session_changes(ev.withColumn("event_time", F.col("event_time").cast("timestamp")))
    assert sorted(r.sessions for r in days.collect()) == [0, 1]


def test_silhouette_two_clusters(spark):
    df = spark.createDataFrame(
        [(1, [0.0, 0.0], 0), (2, [0.0, 1.0], 0), (3, [10.0, 0.0], 1), (4, [10.0, 1.0], 1)],
        "user_id long, features array<double>, prediction int")
    assert segmentation.silhouette(df) == pytest.approx(0.990050, abs=1e-6)


def test_choose_k_rules(spark):
    scores = spark.createDataFrame([(2, 0.50), (3, 0.45), (4, 0.70), (5, 0.72)],
                                   "k int, silhouette double")
    assert segmentation.choose_k(scores, "best") == 5
    assert segmentation.choose_k(scores, "jump") == 4
    assert segmentation.choose_k(scores, "jump", compat=True) == 2


def test_zscores(spark):
    profiles = spark.createDataFrame([(0, 1.0), (1, 2.0), (2, 3.0)], "prediction int, x double")
    z = {r.prediction: r.zscore for r in segmentation.cluster_zscores(profiles, ["x"]).collect()}
    assert z == pytest.approx({0: -1.0, 1: 0.0, 2: 1.0})
    single = spark.createDataFrame([(0, 1.0)], "prediction int, x double")
    assert segmentation.cluster_zscores(single, ["x"]).first().zscore is None


def test_price_buckets_remove_repeated_edges(spark):
    rows = [(None, "view", 1, 1, "a", "b", p, 1, "s") for p in (0.0, 1.0, 5.5, 50.0, -1.0,
                                                                 float("nan"), None)]
    ev = spark.createDataFrame(rows, golden(spark).schema)
    b = profiling.bucket_prices(ev).collect()
    got = {(r.price if r.price == r.price else "nan"): (r.bucket, r.bucket_low) for r in b}
    # maximum 50 < 98: edges trunc(i/98*50) repeat and are kept once: 0, 1, ..., 50, inf
    assert got[0.0] == (0, 0.0)
    assert got[1.0] == (1, 1.0)
    assert got[5.5] == (5, 5.0)
    assert got[50.0] == (50, 50.0)
    assert got[-1.0] == (None, None) and got["nan"] == (None, None) and got[None] == (None, None)


def test_dependency_checks(spark):
    ev = golden(spark).unionByName(golden(spark).limit(1).withColumn("category_id", F.lit(11)))
    v = profiling.dependency_violations(ev).collect()
    assert [(r.check, r.key_value, r.dependent_values) for r in v] == [
        ("product_id->category_id", 1, ["10", "11"])]


def test_reconcile_tables(spark):
    from cartwheel.sources.events import reconcile_tables, union_events
    a, b = golden(spark), golden(spark).limit(3)
    got = {r.input: r.rows for r in reconcile_tables({"october": a, "november": b},
                                                     union_events(a, b)).collect()}
    assert got == {"october": 10, "november": 3, "sum": 13, "merged": 13}


def test_compat_keeps_null_code_group(spark):
    ev = golden(spark)
    default = {r.main_category for r in profiling.main_category_distribution(ev).collect()}
    compat = {r.main_category for r in profiling.main_category_distribution(ev, compat=True).collect()}
    assert None not in default and compat == default | {None}


def test_head_rows(spark):
    rows = cleaning.head_rows(golden(spark), 2, ["price", "product_id"]).collect()
    assert [r.product_id for r in rows] == [4, 6]
