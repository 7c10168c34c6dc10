"""The feature job: one pass over the raw log, and tables equal to those of the single jobs."""

from math import ceil

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from cartwheel.operators import cleaning
from cartwheel.operators import features as features_of
from cartwheel.plans import features
from cartwheel.plans.tables import events
from tests.conftest import data_dir


def same_rows(one, other):
    return one.exceptAll(other).count() == 0 and other.exceptAll(one).count() == 0


def test_written_cap_equals_the_lazy_one(spark, scratch):
    log = events(spark, data_dir("odd"))
    assert same_rows(cleaning.write_capped_events(log, f"{scratch}/all"), cleaning.cap_session_carts(log))
    for kind in ("event_type = 'cart'", "event_type <> 'cart'", "false"):
        part = log.filter(kind)
        written = cleaning.write_capped_events(part, f"{scratch}/{len(kind)}")
        assert same_rows(written, cleaning.cap_session_carts(part))


def test_feature_job_scans_the_raw_log_once(spark, monkeypatch, scratch):
    plans = []
    frame = type(spark.range(1))
    write, checkpoint = DataFrameWriter.parquet, frame.checkpoint

    def counted_write(self, *args, **options):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        return write(self, *args, **options)

    def counted_checkpoint(self, *args, **options):
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return checkpoint(self, *args, **options)
    monkeypatch.setattr(DataFrameWriter, "parquet", counted_write)
    monkeypatch.setattr(frame, "checkpoint", counted_checkpoint)
    got = {r.table_name: r.rows for r in features.build_feature_tables(spark, data_dir("odd")).collect()}
    assert len(plans) >= 8 and sum(plan.count("shop_events.parquet") for plan in plans) == 1
    # quartiles are found once, and only one plan joins the events with relative prices
    assert sum("percentile_approx(" in plan for plan in plans) == 1
    assert sum("Join" in plan and "user_session" in plan for plan in plans) == 1
    assert [("Join" in plan) for plan in plans if "distinct_products_viewed" in plan] == [False]
    monkeypatch.undo()
    log = events(spark, data_dir("odd")).limit(0)
    log.write.parquet(f"{scratch}/shop_events.parquet")
    assert [r.rows for r in features.build_feature_tables(spark, scratch).collect()] == [0] * 4
    jobs = {"products": features.smooth_product_rates, "categories": features.category_features,
            "users": features.user_features, "enriched_events": features.enriched_events}
    expected = {name: job(spark, data_dir("odd")) for name, job in jobs.items()}
    keys = {"products": "product_id", "categories": "category_id", "users": "user_id"}
    assert got == {name: (df.filter(f"{keys[name]} IS NOT NULL") if name in keys else df).count()
                   for name, df in expected.items()}


def test_quartiles_of_a_dominant_category(spark):
    rng = np.random.default_rng(4)
    rows = [(1, float(x)) for x in rng.lognormal(3, 2, 60_000).round(4)] + [(1, 7.5)] * 20_000
    rows += [(2, None), (3, -1.0), (None, 5.0), *[(4, float(i)) for i in range(1, 5)], *[(5, 2.0)] * 9]
    products = spark.createDataFrame(rows, "category_id long, price double")
    got = {r.category_id: r for r in features_of.category_price_quartiles(products).collect()}
    assert set(got) == {1, 3, 4, 5}
    for category, row in got.items():
        prices = sorted(price for key, price in rows if key == category)
        assert row.n_products == len(prices)
        assert [row.q25, row.median, row.q75] == [prices[ceil(len(prices) * p) - 1] for p in (0.25, 0.5, 0.75)]
        assert row.iqr == max(row.q75 - row.q25, 1)
    # only prices near a quartile are left to sort
    near = features_of._near_quartiles(products.filter("category_id = 1"), 1000)
    assert near.groupBy("category_id", "share").count().agg({"count": "max"}).first()[0] < 1_000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_quartiles_are_near_the_exact_ranks(spark, folder):
    prices = {}
    for r in features.product_features(spark, data_dir(folder)).filter(
            "category_id IS NOT NULL AND price IS NOT NULL").collect():
        prices.setdefault(r.category_id, []).append(r.price)
    got = features.category_price_quartiles_approx(spark, data_dir(folder)).collect()
    assert {r.category_id for r in got} == set(prices)
    for r in got:
        known = np.sort(prices[r.category_id])
        assert r.n_products == len(known) and r.q25 <= r.median <= r.q75
        for p, value in ((0.25, r.q25), (0.5, r.median), (0.75, r.q75)):
            first, last = np.searchsorted(known, value) + 1, np.searchsorted(known, value, side="right")
            wanted = ceil(p * len(known))
            assert first <= last and max(first - wanted, wanted - last) <= len(known) / 1000 + 1
