"""Jobs that put segments and earlier recommendations to use, against plain recomputation."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from cartwheel.functions.columns import day_of
from cartwheel.operators.history import product_history
from cartwheel.operators.profiling import outlier_users
from cartwheel.plans import segments as jobs
from cartwheel.plans.tables import events
from tests.conftest import data_dir
from tests.fixtures import events_df, ts


def nearest_mean(x, means):
    """The distance of each row to each mean."""
    return np.stack([((x - m) ** 2).sum(axis=1) for m in means], axis=1)


def test_products_are_in_the_segment_with_the_nearest_mean(spark):
    got = jobs.segment_products(spark, data_dir("sf0.01")).toPandas()
    log = events(spark, data_dir("sf0.01")).filter("product_id IS NOT NULL").toPandas()
    assert sorted(got.product_id) == sorted(log.product_id.unique())
    for column, kind in (("viewers", "view"), ("carters", "cart"), ("buyers", "purchase")):
        people = log[log.event_type == kind].groupby("product_id").user_id.nunique()
        assert got[column].tolist() == [people.get(p, 0) for p in got.product_id]
    x = got[["viewers", "carters", "buyers"]].to_numpy(float)
    x /= x.max(axis=0)
    assert set(got.prediction) == {0, 1, 2, 3}
    far = nearest_mean(x, [x[got.prediction == s].mean(axis=0) for s in range(4)])
    own = far[np.arange(len(x)), got.prediction]
    assert (own <= far.min(axis=1) * (1 + 1e-9)).mean() >= 0.99


def plain_lists(segments, log, k):
    """The lists by definition: for each user, run down the segment's ranking."""
    known, buyers = {}, {}
    for kind, product, user in log:
        if user is not None and product is not None and kind in ("view", "cart", "purchase"):
            known.setdefault(user, set()).add(product)
            if kind == "purchase" and user in segments:
                buyers.setdefault(segments[user], {}).setdefault(product, set()).add(user)
    ranking = {s: sorted(found, key=lambda p: (-len(found[p]), p)) for s, found in buyers.items()}
    return {u: [p for p in ranking.get(s, []) if p not in known.get(u, ())][:k] for u, s in segments.items()}


def test_segment_lists_of_the_shop(spark):
    got = jobs.recommend_from_segment(spark, data_dir("odd")).collect()
    log = events(spark, data_dir("odd")).select("event_type", "product_id", "user_id").collect()
    segments = {r.user_id: r.prediction for r in got}
    assert len(got) == len(segments)
    assert {r.user_id: r.product_ids for r in got} == plain_lists(segments, log, 10)


def test_the_second_month_is_measured_by_the_first(spark, scratch):
    log, march, april = events(spark, data_dir("sf0.01")), dt.date(2024, 3, 1), dt.date(2024, 4, 1)
    moves = jobs.segment_moves(log, scratch, march, april).toPandas().set_index("user_id")
    categories = [r.main_category for r in spark.read.parquet(f"{scratch}/categories").orderBy("rank").collect()]
    profiles = []
    for start, end in ((march, april), (april, dt.date(2024, 5, 1))):
        views = log.filter((day_of("event_time") >= F.lit(start)) & (day_of("event_time") < F.lit(end))).filter(
            "event_type = 'view' AND category_code <> 'NaN' AND user_id IS NOT NULL").toPandas()
        main = views.category_code.str.split(".").str[0]
        if not profiles:
            counts = main.value_counts()
            assert categories == sorted(counts.index, key=lambda c: (-counts[c], c))[:10]
        found = views.groupby("user_id").agg(price=("price", "mean"), views=("user_id", "size"))
        found["price"] = found.price.round(3).fillna(0)
        for c in categories:
            found[c] = (main == c).groupby(views.user_id).sum()
        profiles.append(found)
    largest = profiles[0].max().replace(0, 1)
    first, second = (p / largest for p in profiles)
    assert set(moves.index) == set(first.index) | set(second.index)
    label = moves.first_segment[first.index]
    means = [first[(label == s).to_numpy()].mean().to_numpy() for s in range(4)]
    for part, column in ((first, "first_segment"), (second, "second_segment")):
        far = nearest_mean(part.to_numpy(), means)
        own = far[np.arange(len(part)), moves[column][part.index].astype(int)]
        assert (own <= far.min(axis=1) * (1 + 1e-9)).mean() >= 0.99
        assert moves[column].notna().sum() == len(part)


def test_product_history_has_a_row_for_each_change(spark):
    days = [("01", 10, 5.0), ("01", 10, 5.0), ("01", 9, 1.0), ("02", 10, 5.0), ("04", 10, 4.0), ("04", 9, 4.0),
            ("05", 10, 5.0), ("06", 10, 0.0), ("06", 10, float("nan")), ("06", 10, float("inf")), ("06", None, 3.0)]
    log = [(ts(f"2024-01-{d} 23:59:59"), "view", 1, c, None, None, price, 1, "s") for d, c, price in days]
    got = product_history(events_df(spark, log)).orderBy("valid_from").collect()
    day = [None] + [dt.date(2024, 1, d) for d in range(1, 8)]
    assert [tuple(r) for r in got] == [(1, day[1], day[4], 10, 5.0), (1, day[4], day[5], 9, 4.0), (1, day[5], None, 10, 5.0)]


def test_an_account_that_never_sleeps(spark):
    log = [(ts(f"2024-01-01 {h:02}:30:00"), "view", h % 5, 1, None, None, 1.0, 1, "s") for h in range(24)]
    log += [(ts(f"2024-01-0{1 + h % 2} {h:02}:30:00"), "view", None, 1, None, None, 1.0, 2, "s") for h in range(24)]
    got = outlier_users(events_df(spark, log + log[:9])).orderBy("user_id").collect()
    assert [tuple(r) for r in got] == [(1, 24, 5, True), (2, 12, 0, False)]
