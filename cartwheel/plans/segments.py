"""Segmentation jobs: scaled profiles, clustering fits, the segment table and its reports."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.columns import day_of
from cartwheel.operators import cleaning, recommend, segmentation
from cartwheel.operators.features import PROFILE_FEATURES, build_user_view_profiles
from cartwheel.plans.features import BUILD_USER_VIEW_PROFILES_SQL, user_view_profiles
from cartwheel.plans.tables import events, table_path
from cartwheel.sources.events import write_new
from cartwheel.storage import run_dir


def scaled_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaled profile vectors as a lazy plan."""
    return segmentation.scale_features(user_view_profiles(spark, data_dir))


def scale_profile_features(spark, data_dir):
    """Profile features scaled by their largest absolute value: the clustering input."""
    return scaled_profiles(spark, data_dir)


def _persisted_features(spark, data_dir, out):
    """Write the scaled features once; every fit then reads the written copy, cached."""
    write_new(scaled_profiles(spark, data_dir), f"{out}/features")
    return spark.read.parquet(f"{out}/features").persist()


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clustering job: k-means (k=4, seed 42) over scaled profiles.

    Writes the segment table (profile columns plus ``prediction``) and its reports: the
    silhouette, cluster sizes, model centres and per-cluster mean profiles.
    """
    out = run_dir(spark, "user_segments", table_path(data_dir, "shop_events"))
    features = _persisted_features(spark, data_dir, out)
    try:
        model = segmentation.fit_kmeans(features, k=4, seed=42)
        assigned = segmentation.assign_segments(model, features)
        write_new(assigned.select("user_id", "features", "prediction"), f"{out}/assigned")
        assigned = spark.read.parquet(f"{out}/assigned")
        segments = user_view_profiles(spark, data_dir).join(
            assigned.select("user_id", "prediction"), "user_id")
        write_new(segments, f"{out}/segments")
        segments = spark.read.parquet(f"{out}/segments")
        write_new(segmentation.silhouette_table(assigned), f"{out}/report_silhouette")
        write_new(segmentation.cluster_sizes(assigned), f"{out}/report_sizes")
        centers = [(i, c) for i, c in enumerate(segmentation.model_centers(model))]
        write_new(spark.createDataFrame(centers, "prediction int, center array<double>"),
                    f"{out}/report_centers")
        write_new(segmentation.cluster_profiles(segments), f"{out}/report_profiles")
    finally:
        features.unpersist()
    return segments.select("user_id", *PROFILE_FEATURES, "prediction")


def segment_users_gaussian_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-component Gaussian mixture: hard label and the posterior probabilities."""
    features = scaled_profiles(spark, data_dir).persist()
    try:
        model = segmentation.fit_gaussian_mixture(features, k=4, seed=42)
        out = run_dir(spark, "user_segments_mixture", table_path(data_dir, "shop_events"))
        write_new(segmentation.assign_segments(model, features)
                    .select("user_id", "prediction", "probability"), out)
    finally:
        features.unpersist()
    return spark.read.parquet(out)


def segment_users_bisecting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divisive k-means into at most four segments."""
    features = scaled_profiles(spark, data_dir).persist()
    try:
        model = segmentation.fit_bisecting_kmeans(features, k=4, seed=42)
        out = run_dir(spark, "user_segments_bisecting", table_path(data_dir, "shop_events"))
        write_new(segmentation.assign_segments(model, features).select("user_id", "prediction"), out)
    finally:
        features.unpersist()
    return spark.read.parquet(out)


def segment_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products in four segments by how many people viewed, carted and bought them.

    The written table has the counts and the segment of every product.
    """
    out = run_dir(spark, "product_segments", table_path(data_dir, "shop_events"))
    counts = ["viewers", "carters", "buyers"]
    write_new(segmentation.product_audience(events(spark, data_dir)), f"{out}/audience")
    audience = spark.read.parquet(f"{out}/audience")
    features = segmentation.scale_features(audience, counts, "product_id").persist()
    try:
        model = segmentation.fit_kmeans(features, k=4, seed=42)
        assigned = segmentation.assign_segments(model, features, "product_id")
        write_new(audience.join(assigned, "product_id").select("product_id", *counts, "prediction"),
                  f"{out}/segments")
    finally:
        features.unpersist()
    return spark.read.parquet(f"{out}/segments")


def recommend_from_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each profiled user, the ten products that most others in the same segment bought."""
    out = run_dir(spark, "segment_recommendations", table_path(data_dir, "shop_events"))
    features = _persisted_features(spark, data_dir, out)
    try:
        model = segmentation.fit_kmeans(features, k=4, seed=42)
        write_new(segmentation.assign_segments(model, features).select("user_id", "prediction"),
                  f"{out}/segments")
    finally:
        features.unpersist()
    segments = spark.read.parquet(f"{out}/segments")
    write_new(recommend.recommend_from_segment(segments, events(spark, data_dir), k=10), f"{out}/lists")
    return spark.read.parquet(f"{out}/lists")


def segment_moves(log: DataFrame, out: str, first: dt.date, second: dt.date) -> DataFrame:
    """The segment of each user in two months, both by the segmentation of the first one.

    The months start on the given days.  The first month's categories, largest values and k-means
    model are written under ``out`` and read back for the second, as they would be for any later
    month.  Returns ``user_id, first_segment, second_segment``; a user without a profile in a month
    has no segment there.
    """
    spark, day = log.sparkSession, day_of("event_time")

    def month(start: dt.date) -> DataFrame:
        end = (start + dt.timedelta(days=32)).replace(day=1)
        return cleaning.drop_missing(log.filter((day >= F.lit(start)) & (day < F.lit(end))), "category_code")
    profiles, legend = build_user_view_profiles(month(first))
    write_new(legend.coalesce(1), f"{out}/categories")
    write_new(profiles, f"{out}/profiles")
    profiles = spark.read.parquet(f"{out}/profiles")
    write_new(segmentation.largest_values(profiles), f"{out}/largest_values")
    largest = spark.read.parquet(f"{out}/largest_values")
    features = segmentation.scale_features(profiles, largest=largest).persist()
    try:
        segmentation.fit_kmeans(features, k=4, seed=42).write().save(f"{out}/model")
        model = KMeansModel.load(f"{out}/model")
        write_new(segmentation.assign_segments(model, features), f"{out}/first")
    finally:
        features.unpersist()
    later, _ = build_user_view_profiles(month(second), top=spark.read.parquet(f"{out}/categories"))
    write_new(segmentation.assign_segments(model, segmentation.scale_features(later, largest=largest)),
              f"{out}/second")
    one, two = (spark.read.parquet(f"{out}/{name}").select("user_id", F.col("prediction").alias(f"{name}_segment"))
                for name in ("first", "second"))
    return one.join(two, "user_id", "full")


def track_segment_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which users changed segment from March to April 2024, by March's segmentation."""
    out = run_dir(spark, "segment_moves", table_path(data_dir, "shop_events"))
    moves = segment_moves(events(spark, data_dir), out, dt.date(2024, 3, 1), dt.date(2024, 4, 1))
    return moves.withColumnsRenamed({"first_segment": "march_segment", "second_segment": "april_segment"})


def cluster_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette for k-means, Gaussian mixture and bisecting k-means at k = 2..9."""
    out = run_dir(spark, "cluster_sweep", table_path(data_dir, "shop_events"))
    features = _persisted_features(spark, data_dir, out)
    try:
        return segmentation.cluster_sweep(features, ks=range(2, 10), max_iter=10, seed=42)
    finally:
        features.unpersist()


def auto_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose k by the best k-means silhouette over 2..9, refit and assign every user."""
    out = run_dir(spark, "auto_segment", table_path(data_dir, "shop_events"))
    features = _persisted_features(spark, data_dir, out)
    try:
        write_new(segmentation.auto_segment(features, range(2, 10)), f"{out}/assigned")
    finally:
        features.unpersist()
    return spark.read.parquet(f"{out}/assigned")


def pca_projection(spark, data_dir):
    """Every profiled user on the two main directions of the scaled features.

    The scaled features are written once, so the fit and the projection read the same copy.
    """
    out = run_dir(spark, "pca_projection", table_path(data_dir, "shop_events"))
    features = _persisted_features(spark, data_dir, out)
    try:
        write_new(segmentation.pca_projection(features, k=2), f"{out}/projection")
    finally:
        features.unpersist()
    return spark.read.parquet(f"{out}/projection")


# Reference SQL (DuckDB dialect).
SCALE_PROFILE_FEATURES_SQL = BUILD_USER_VIEW_PROFILES_SQL.replace(
    "WITH ", "WITH prof AS (WITH ", 1) + """),
mx AS (SELECT """ + ", ".join(f"max(abs({c})) AS m_{c}" for c in PROFILE_FEATURES) + """ FROM prof)
SELECT user_id, [""" + ", ".join(
    f"CASE WHEN m_{c} = 0 THEN 0.0 ELSE {c} / m_{c} END" for c in PROFILE_FEATURES) + """] AS features
FROM prof, mx"""
