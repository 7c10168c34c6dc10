"""Laws and brute-force checks of operators whose results are not fixed by SQL."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartwheel.operators import cleaning, features, profiling
from cartwheel.plans import recommend as jobs
from cartwheel.plans.tables import events as load_events
from cartwheel.sources.events import EVENT_COLUMNS
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def events(spark):
    return load_events(spark, data_dir("odd")).persist()


def test_dedupe_is_idempotent_and_keyed(events):
    once = cleaning.dedupe_events(events)
    twice = cleaning.dedupe_events(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    keys = once.groupBy(*cleaning.DUPLICATE_KEYS).count()
    assert keys.filter("count > 1").count() == 0


def test_first_events_match_a_full_sort(events):
    order = [F.col(c).asc_nulls_last() for c in EVENT_COLUMNS]
    timed = events.filter("event_time IS NOT NULL").count()
    for n in (1, 100, timed + 1):  # the last one also needs an event without a time
        got = cleaning.first_events(events, n).collect()
        # repr, as NaN prices never equal themselves
        assert repr(got) == repr(events.orderBy(*order).limit(n).collect())
    assert got[-1]["event_time"] is None


def test_cart_cap_laws(events):
    once = cleaning.cap_session_carts(events)
    twice = cleaning.cap_session_carts(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    for t in ("view", "purchase"):
        assert once.filter(F.col("event_type") == t).count() == \
            events.filter(F.col("event_type") == t).count()


def test_smoothed_rate_between_raw_and_prior(events):
    capped = cleaning.cap_session_carts(events)
    cats = features.category_features(capped)
    priors = features.global_rates(capped)
    smoothed = features.smooth_category_rates(cats, priors)
    prior = priors.first()
    raw = cats.select("category_id", *[F.col(r).alias(f"raw_{r}") for r in features.RATES])
    rows = raw.join(smoothed, "category_id").collect()
    assert len(rows) == cats.count()
    for row in rows:
        for rate in features.RATES:
            r = row[f"raw_{rate}"] if row[f"raw_{rate}"] is not None else 0.0
            p = prior[rate]
            assert min(r, p) - 1e-12 <= row[rate] <= max(r, p) + 1e-12


def _brute_top_k(q, x, qk, xk, k, largest):
    out = {}
    for i, key in enumerate(qk):
        if largest:
            s = np.zeros(len(xk))
            for j in range(q.shape[1]):
                s = s + q[i, j] * x[:, j]
            order = np.lexsort((xk, -s))
        else:
            d = np.zeros(len(xk))
            for j in range(q.shape[1]):
                d = d + (q[i, j] - x[:, j]) ** 2
            s = np.sqrt(d)
            order = np.lexsort((xk, s))
        out[key] = [(int(xk[o]), float(s[o])) for o in order[:k]]
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd", "sf0.1"])
def test_lsh_recall_on_shop_tables(spark, folder):
    exact = jobs.similar_items_exact(spark, data_dir(folder)).select("anchor_id", "product_id")
    found = jobs.similar_items_approx(spark, data_dir(folder)).select(
        "anchor_id", "product_id", F.lit(1.0).alias("found"))
    recall = (exact.join(found, ["anchor_id", "product_id"], "left").groupBy("anchor_id")
              .agg((F.count("found") / F.count(F.lit(1))).alias("r")).agg(F.avg("r")).first()[0])
    assert recall >= 0.5


def catalogue(spark, matrix):
    table = pa.table({"product_id": np.arange(len(matrix)), "vector": list(matrix),
                      "is_zero": np.zeros(len(matrix), bool)})
    return spark.createDataFrame(table).repartition(8)


def mean_recall(found, matrix, anchors, k):
    recalls = []
    for anchor in anchors:
        distances = np.sqrt(((matrix - matrix[anchor]) ** 2).sum(axis=1))
        near = set(np.argsort(distances, kind="stable")[:k].tolist())
        mine = found[found.anchor_id == anchor]
        assert np.allclose(mine.distance, distances[mine.product_id], atol=1e-9)
        assert anchor in set(mine.product_id) and len(mine) == k
        recalls.append(len(near & set(mine.product_id)) / k)
    return np.mean(recalls)


@pytest.mark.parametrize("step", [profiling.coded_category_count, features._pair_aggregate])
def test_the_log_is_reduced_before_rows_are_sorted(events, step):
    plan = step(events)._jdf.queryExecution().sparkPlan().toString().splitlines()
    steps = [line for line in plan if "Aggregate" in line]
    # the last line is the step next to the log
    assert "HashAggregate" in steps[-1] and any("SortAggregate" in line for line in steps)
