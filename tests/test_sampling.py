"""Samples: sizes within binomial tolerance, nesting, skipping written samples."""

import math
import os

from cartwheel.plans.tables import events as load_events
from cartwheel.sources import sampling
from tests.conftest import data_dir


def test_ladder_sizes_and_skip(spark, scratch):
    ev = load_events(spark, data_dir("sf0.01"))
    total = ev.count()
    fractions = [0.01, 0.2, 1.0]
    out = f"{scratch}/ladder"
    first = {r.fraction: r for r in sampling.sample_ladder(spark, ev, out, fractions).collect()}
    for f, r in first.items():
        assert r.nominal_rows == math.floor(total * f)
        assert abs(r.actual_rows - total * f) <= 5 * math.sqrt(total * f * (1 - f)) + 1
    assert first[1.0].actual_rows == total
    sample = spark.read.parquet(first[0.2].path)
    assert sample.columns == ev.columns
    assert sample.exceptAll(ev).count() == 0  # a sub-multiset of the log
    stamp = {p: os.path.getmtime(os.path.join(first[p].path, f))
             for p in fractions for f in os.listdir(first[p].path)[:1]}
    again = {r.fraction: r for r in sampling.sample_ladder(spark, ev, out, fractions + [0.5]).collect()}
    for p in fractions:
        assert again[p].actual_rows == first[p].actual_rows
        f = os.listdir(first[p].path)[0]
        assert os.path.getmtime(os.path.join(first[p].path, f)) == stamp[p]
    assert abs(again[0.5].actual_rows - total / 2) <= 5 * math.sqrt(total / 4) + 1


def test_ladder_draws_each_sample_from_the_next_larger_one(spark, scratch):
    ev = load_events(spark, data_dir("sf0.01")).limit(3000)
    out = f"{scratch}/nested"
    rows = sampling.sample_ladder(spark, ev, out, [1e-9, 1e-8, 0.3, 0.6, 0.9]).orderBy("fraction").collect()
    assert [r.actual_rows for r in rows[:2]] == [0, 0]  # nothing was drawn
    samples = [spark.read.parquet(r.path) for r in rows[2:]]
    for small, large in zip(samples, samples[1:]):
        assert small.count() < large.count() and small.exceptAll(large).count() == 0


def test_growth_is_nested_and_exact_at_one(spark):
    ev = load_events(spark, data_dir("odd"))
    rows = sampling.sample_growth(ev).orderBy("fraction").collect()
    assert [r.fraction for r in rows] == sampling.LADDER
    for a, b in zip(rows, rows[1:]):
        assert a.events <= b.events and a.profiled_users <= b.profiled_users
    exact_users = ev.filter("event_type = 'view' AND category_code IS NOT NULL "
                            "AND category_code <> 'NaN' AND user_id IS NOT NULL") \
        .select("user_id").distinct().count()
    assert rows[-1].events == ev.count() and rows[-1].profiled_users == exact_users


def test_key_hash_sample_is_layout_free(spark):
    ev = load_events(spark, data_dir("sf0.01"))
    a = sampling.sample_rows(ev, 0.1, seed=42, key="user_id")
    b = sampling.sample_rows(ev.repartition(7), 0.1, seed=42, key="user_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
