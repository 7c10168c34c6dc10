"""User segmentation over view profiles: scaling, MLlib clustering, evaluation, summaries.

Features enter MLlib as vectors only inside these functions; the public tables use
``array<double>``.  Every fit reads one persisted copy of the scaled features.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import BisectingKMeans, GaussianMixture, KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import count_if
from cartwheel.functions.parallel import side_by_side
from cartwheel.operators.features import PROFILE_FEATURES

ALGORITHMS = ("kmeans", "gaussian_mixture", "bisecting_kmeans")


def largest_values(profiles: DataFrame, cols=PROFILE_FEATURES) -> DataFrame:
    """One row with the largest absolute value of each feature."""
    return profiles.agg(*[F.max(F.abs(F.col(c).cast("double"))).alias(c) for c in cols])


def scale_features(profiles: DataFrame, cols=PROFILE_FEATURES, key: str = "user_id",
                   largest: DataFrame | None = None) -> DataFrame:
    """Divide each feature by its largest absolute value (0 when that is 0); no centring.

    Returns ``key, features array<double>`` in ``cols`` order.  The per-feature maxima are
    one aggregate, read back as one scalar subquery.  Give :func:`largest_values` of other
    profiles as ``largest`` to measure these by the same scale.
    """
    if largest is None:
        largest = largest_values(profiles, cols)
    maxima = largest.select(F.struct(*cols).alias("m")).scalar()
    scaled = []
    for c in cols:
        m = maxima[c]
        scaled.append(F.when(m == 0, F.lit(0.0)).otherwise(F.col(c).cast("double") / m))
    return profiles.select(key, F.array(*scaled).alias("features"))


def _vectors(features: DataFrame) -> DataFrame:
    return features.withColumn("_vec", array_to_vector("features"))


def _estimator(algorithm: str, k: int, seed: int, max_iter: int | None, tol: float | None = None):
    params = {"k": k, "seed": seed, "featuresCol": "_vec", "predictionCol": "prediction"}
    if max_iter is not None:
        params["maxIter"] = max_iter
    if algorithm == "kmeans":
        if tol is not None:
            params["tol"] = tol
        return KMeans(**params)
    if algorithm == "gaussian_mixture":
        return GaussianMixture(probabilityCol="_prob", **params)
    if algorithm == "bisecting_kmeans":
        return BisectingKMeans(**params)
    raise ValueError(f"unknown clustering algorithm {algorithm!r}")


def fit(features: DataFrame, algorithm: str = "kmeans", k: int = 4, seed: int = 42,
        max_iter: int | None = None, tol: float | None = None):
    """Fit one clustering model on ``features`` (``array<double>``)."""
    return _estimator(algorithm, k, seed, max_iter, tol).fit(_vectors(features))


def fit_kmeans(features, k=4, seed=42, max_iter=100, tol=0.0):
    """k-means run to a fixed point (or ``max_iter`` rounds)."""
    return fit(features, "kmeans", k, seed, max_iter, tol)


def fit_gaussian_mixture(features, k=4, seed=42, max_iter=None):
    return fit(features, "gaussian_mixture", k, seed, max_iter)


def fit_bisecting_kmeans(features, k=4, seed=42, max_iter=None):
    return fit(features, "bisecting_kmeans", k, seed, max_iter)


def assign_segments(model, features: DataFrame, key: str = "user_id") -> DataFrame:
    """``key, features, prediction`` (and ``probability`` for a mixture model)."""
    out = model.transform(_vectors(features))
    cols = [key, "features", F.col("prediction").cast("int")]
    if "_prob" in out.columns:
        cols.append(vector_to_array("_prob").alias("probability"))
    return out.select(*cols)


def silhouette(assigned: DataFrame) -> float | None:
    """Mean silhouette under squared Euclidean distance, via MLlib's evaluator.

    A point alone in its cluster scores 0.  Returns None with fewer than two clusters.
    """
    n_clusters = assigned.select("prediction").distinct().count()
    if n_clusters < 2:
        return None
    ev = ClusteringEvaluator(featuresCol="_vec", predictionCol="prediction",
                             metricName="silhouette", distanceMeasure="squaredEuclidean")
    return ev.evaluate(_vectors(assigned).withColumn("prediction", F.col("prediction").cast("double")))


def silhouette_table(assigned: DataFrame) -> DataFrame:
    """``silhouette, n_users, n_clusters`` in one row."""
    counts = assigned.agg(F.count(F.lit(1)).alias("n_users"),
                          F.count_distinct("prediction").alias("n_clusters"))
    s = silhouette(assigned)
    return counts.select(F.lit(s).cast("double").alias("silhouette"), "n_users", "n_clusters")


def cluster_sweep(features: DataFrame, algorithms=ALGORITHMS, ks=range(2, 10),
                  max_iter: int = 10, seed: int = 42, at_once: int = 4) -> DataFrame:
    """Silhouette of every (algorithm, k) fit, ``at_once`` fits at a time.

    All fits read one persisted copy of the features; one that the caller made stays.
    """
    own = not features.is_cached
    cached = features.persist() if own else features
    spark = features.sparkSession

    def score(algorithm: str, k: int) -> tuple[str, int, float]:
        found = silhouette(assign_segments(fit(cached, algorithm, k, seed, max_iter), cached))
        # a fit that collapsed into one cluster separates nothing: score 0
        return algorithm, int(k), 0.0 if found is None else found
    try:
        cached.count()  # fills the cache before the fits start together
        rows = side_by_side(spark, [partial(score, a, k) for a in algorithms for k in ks], at_once)
    finally:
        if own:
            cached.unpersist()
    return spark.createDataFrame(rows, "algorithm string, k int, silhouette double")


def choose_k(scores: DataFrame, rule: str = "best", compat: bool = False) -> int:
    """Pick k from ``(k, silhouette)`` rows.

    ``best``: the highest silhouette, ties to the smaller k.  ``jump``: the k right after
    the largest rise between neighbouring k.  ``compat=True`` with ``jump`` returns the
    position of the largest rise plus one (two below the k after the rise), and fails
    when that is 1.
    """
    w = Window.orderBy("k")
    s = scores.select("k", "silhouette")
    if rule == "best":
        row = s.orderBy(F.col("silhouette").desc_nulls_last(), F.col("k").asc()).first()
        return int(row["k"])
    rises = s.withColumn("rise", F.col("silhouette") - F.lag("silhouette").over(w)).withColumn(
        "pos", F.row_number().over(w) - 2)
    row = rises.filter(F.col("rise").isNotNull()).orderBy(F.col("rise").desc(), F.col("k")).first()
    if not compat:
        return int(row["k"])
    k = int(row["pos"]) + 1
    if k < 2:
        raise ValueError(f"the largest silhouette rise gives k = {k}; clustering needs k >= 2")
    return k


def auto_segment(features: DataFrame, ks=range(2, 10), rule: str = "best", max_iter: int = 10,
                 seed: int = 42, compat: bool = False) -> DataFrame:
    """Sweep k-means over ``ks``, choose k by silhouette, refit to a fixed point and assign.

    Returns ``user_id, prediction, chosen_k``.
    """
    scores = cluster_sweep(features, ["kmeans"], ks, max_iter, seed)
    k = choose_k(scores, rule, compat)
    assigned = assign_segments(fit_kmeans(features, k, seed), features)
    return assigned.select("user_id", "prediction", F.lit(k).alias("chosen_k"))


def product_audience(events: DataFrame) -> DataFrame:
    """How many different users viewed, carted and bought each product.

    Returns ``product_id, viewers, carters, buyers``, 0 where there are none.
    """
    kind = F.col("event_type")
    did = {"viewers": "view", "carters": "cart", "buyers": "purchase"}
    known = events.filter("product_id IS NOT NULL")
    pairs = known.groupBy("product_id", "user_id").agg(
        *[F.coalesce(F.bool_or(kind == name), F.lit(False)).alias(c) for c, name in did.items()])
    return pairs.groupBy("product_id").agg(
        *[count_if(F.col("user_id").isNotNull() & F.col(c)).alias(c) for c in did])


def cluster_sizes(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("prediction").agg(F.count(F.lit(1)).alias("users"))


def cluster_centers(assigned: DataFrame, dims: int = len(PROFILE_FEATURES)) -> DataFrame:
    """Each cluster's element-wise mean of the scaled ``features``."""
    return assigned.groupBy("prediction").agg(
        F.array(*[F.avg(F.col("features")[i]) for i in range(dims)]).alias("center"))


def model_centers(model) -> list:
    """Cluster centres of a fitted model; a mixture model reports its component means."""
    if hasattr(model, "clusterCenters"):
        return [list(map(float, c)) for c in model.clusterCenters()]
    return [list(map(float, g.mean)) for g in model.gaussians]


def cluster_profiles(assigned: DataFrame, cols=PROFILE_FEATURES) -> DataFrame:
    """Per cluster, the mean of each unscaled profile feature, rounded to 2 decimals."""
    return assigned.groupBy("prediction").agg(
        *[F.round(F.avg(F.col(c).cast("double")), 2).alias(c) for c in cols])


def cluster_zscores(profiles: DataFrame, cols=PROFILE_FEATURES) -> DataFrame:
    """Standardise each cluster mean across clusters (unweighted, sample deviation).

    ``zscore`` is NULL when the deviation is 0 or there is a single cluster.
    """
    stacked = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in cols)
    long = profiles.selectExpr("prediction", f"stack({len(cols)}, {stacked}) AS (feature, mean)")
    w = Window.partitionBy("feature")
    mu = F.avg("mean").over(w)
    sd = F.stddev_samp("mean").over(w)
    z = F.when(sd > 0, (F.col("mean") - mu) / sd)
    return long.select("feature", F.col("prediction").cast("int"), "mean", z.alias("zscore"))


def pca_projection(features: DataFrame, k: int = 2, key: str = "user_id") -> DataFrame:
    """Project each scaled vector on the top-k principal directions (not centred): pc1..pck."""
    vec = _vectors(features)
    model = PCA(k=k, inputCol="_vec", outputCol="_pc").fit(vec)
    pcs = vector_to_array("_pc")
    return model.transform(vec).select(key, *[pcs[i].alias(f"pc{i + 1}") for i in range(k)])
