"""Model-backed operators on planted data: segments, PCA, silhouette and factor models."""

import numpy as np
import pytest

from cartwheel.operators import  segmentation
from cartwheel.operators.features import PROFILE_FEATURES


@pytest.fixture(scope="module")
def planted(spark):
    """Four well-separated groups of 50 users in the profile schema (made-up numbers)."""
    rng = np.random.default_rng(11)
    rows = []
    for g in range(4):
        centre = np.zeros(12)
        centre[0] = 10 + 40 * g          # average price
        centre[1] = 20                   # total views
        centre[2 + 2 * g] = 18           # views in the group's own category
        used = centre != 0
        for u in range(50):
            # noise only where the group has signal: max-abs scaling would blow up a column
            # that holds nothing but noise
            x = np.clip(centre + used * rng.normal(scale=0.5, size=12), 0, None)
            rows.append((g * 1000 + u, float(x[0]), *[int(round(v)) for v in x[1:]], g))
    cols = ", ".join(f"{c} {'double' if c == 'average_price' else 'long'}" for c in PROFILE_FEATURES)
    return spark.createDataFrame(rows, f"user_id long, {cols}, truth int")


def _agree(pred, truth):
    pairs = set(zip(pred, truth))
    return len(pairs) == len(set(truth)) == len(set(pred))


def test_scaling_law(planted):
    scaled = segmentation.scale_features(planted).toPandas()
    x = np.stack(scaled.features.to_numpy())
    assert x.shape[1] == 12 and np.all(np.abs(x) <= 1 + 1e-12)
    peak = np.abs(x).max(axis=0)
    assert np.allclose(peak[peak > 0], 1.0)
    raw = planted.select(*PROFILE_FEATURES).toPandas().to_numpy()
    assert np.array_equal(peak == 0, np.abs(raw).max(axis=0) == 0)


@pytest.mark.parametrize("algorithm", ["kmeans", "gaussian_mixture", "bisecting_kmeans"])
def test_planted_segments_are_recovered(spark, planted, algorithm):
    scaled = segmentation.scale_features(planted)
    model = segmentation.fit(scaled, algorithm, k=4, seed=42, max_iter=50)
    got = segmentation.assign_segments(model, scaled).join(
        planted.select("user_id", "truth"), "user_id").toPandas()
    assert len(got) == 200
    if algorithm == "bisecting_kmeans":
        # divisive splits are greedy: at most k segments, not necessarily the planted ones
        assert got.prediction.nunique() <= 4
    else:
        assert _agree(got.prediction, got.truth)
    if algorithm == "gaussian_mixture":
        p = np.stack(got.probability.to_numpy())
        assert np.allclose(p.sum(axis=1), 1.0, atol=1e-6)
        assert (p.argmax(axis=1) == got.prediction).all()
    assert len(segmentation.model_centers(model)) <= 4


def test_auto_segment_picks_four(spark, planted):
    scaled = segmentation.scale_features(planted)
    got = segmentation.auto_segment(scaled, ks=range(2, 7)).join(
        planted.select("user_id", "truth"), "user_id").toPandas()
    assert set(got.chosen_k) == {4}
    assert _agree(got.prediction, got.truth)


def test_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.random((60, 3))
    lab = rng.integers(0, 3, 60)
    lab[0] = 3  # a singleton cluster scores 0
    df = spark.createDataFrame([(i, x[i].tolist(), int(lab[i])) for i in range(60)],
                               "user_id long, features array<double>, prediction int")
    d = ((x[:, None, :] - x[None]) ** 2).sum(-1)
    s = []
    for i in range(60):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    assert segmentation.silhouette(df) == pytest.approx(np.mean(s), abs=1e-9)


def test_pca_matches_numpy_up_to_sign(spark, planted):
    scaled = segmentation.scale_features(planted)
    got = segmentation.pca_projection(scaled).join(scaled, "user_id").toPandas()
    x = np.stack(got.features.to_numpy())
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    top = vecs[:, np.argsort(vals)[::-1][:2]]
    want = x @ top
    for j, c in enumerate(["pc1", "pc2"]):
        col = got[c].to_numpy()
        assert np.allclose(col, want[:, j], atol=1e-6) or np.allclose(col, -want[:, j], atol=1e-6)


def test_cluster_summaries(spark, planted):
    labelled = planted.withColumnRenamed("truth", "prediction")
    sizes = {r.prediction: r.users for r in segmentation.cluster_sizes(labelled).collect()}
    assert sizes == {0: 50, 1: 50, 2: 50, 3: 50}
    prof = segmentation.cluster_profiles(labelled).orderBy("prediction").toPandas()
    assert list(prof.columns) == ["prediction"] + PROFILE_FEATURES
    assert (prof.average_price.diff().dropna() > 30).all()


@pytest.fixture(scope="module")
def tastes(spark):
    """Two groups of 30 users, each interacting with most of its own 20 products (made up)."""
    rng = np.random.default_rng(1)
    rows = []
    for g in range(2):
        for u in range(30):
            user = 2**32 + g * 100 + u  # ids beyond 32 bits
            for p in range(20):
                if rng.random() < 0.7:
                    rows.append((user, g * 1000 + p, float(1 + rng.random())))
    return spark.createDataFrame(rows, "user_id long, product_id long, interaction double")
