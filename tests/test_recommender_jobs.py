"""Jobs around the factor model: tuning, training, sweeps and how well recommendations did."""

import threading
import time

import pytest
from cartwheel.operators import segmentation
from cartwheel.plans import recommend as jobs
from cartwheel.plans import segments
from tests.conftest import data_dir


def test_tuning_scores_all_settings_on_the_same_pairs(spark):
    got = jobs.tune_als_model(spark, data_dir("sf0.001"))
    rows = got.orderBy("rank", "regularisation").collect()
    assert [(r["rank"], r.regularisation) for r in rows] == [(5, 0.005), (5, 0.05), (15, 0.005), (15, 0.05)]
    assert all(0 <= r.rmse < 2 for r in rows)
    assert [r.best for r in rows] == [r is min(rows, key=lambda x: (x.rmse, x["rank"], x.regularisation)) for r in rows]
    folder = got.inputFiles()[0].rsplit("/", 2)[0]
    pairs = spark.read.parquet(f"{folder}/pairs").toPandas()
    assert set(pairs.fold) == {0, 1, 2}
    scored = sum(((part := pairs[pairs.fold == f]).user_id.isin((rest := pairs[pairs.fold != f]).user_id)
                  & part.product_id.isin(rest.product_id)).sum() for f in range(3))
    assert {r.n_scored for r in rows} == {scored}
    for key in ("user", "product"):
        table = spark.read.parquet(f"{folder}/{key}_factors").toPandas()
        assert sorted(table[f"{key}_id"]) == sorted(set(pairs[f"{key}_id"]))
        assert {len(x) for x in table.features} == {next(r["rank"] for r in rows if r.best)}


def test_training_reports_the_errors_of_the_written_factors(spark):
    row = jobs.train_als_model(spark, data_dir("sf0.001")).first()
    split = jobs.train_test_split(spark, data_dir("sf0.001")).toPandas()
    train, test = split[split.split == "train"], split[split.split == "test"]
    assert row.n_train == len(train)
    assert row.n_scored == (test.user_id.isin(train.user_id) & test.product_id.isin(train.product_id)).sum()
    assert row.rmse >= row.mae > 0


def test_sweep_scores_equal_single_fits(spark):
    got = {(r.algorithm, r.k): r.silhouette for r in segments.cluster_sweep(spark, data_dir("sf0.001")).collect()}
    assert set(got) == {(a, k) for a in segmentation.ALGORITHMS for k in range(2, 10)}
    assert all(-1 <= s <= 1 for s in got.values())
    features = segments.scaled_profiles(spark, data_dir("sf0.001"))
    one = segmentation.cluster_sweep(features, ["kmeans", "bisecting_kmeans"], [3], at_once=1).collect()
    two = segmentation.cluster_sweep(features, ["kmeans", "bisecting_kmeans"], [3], at_once=2).collect()
    assert [tuple(r) for r in one] == [tuple(r) for r in two]
