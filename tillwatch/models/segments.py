"""Cluster customers by order volume and discount usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    lit,
    log,
    stddev_pop,
    struct,
)

from tillwatch.operators.totals import aggregate_order_totals
from tillwatch.scale.lineage import materialize_with_metrics


def compute_discount_features(audited_orders_df: DataFrame) -> DataFrame:
    """Compute each customer's order count, mean discount and share of flagged orders."""
    valid_df = audited_orders_df.dropna(subset=["customer_id", "discount_pct"])
    order_count = col("total_orders")
    # Integer basis points are exact as doubles, so customers with equal means get equal values.
    discount_bps = (col("discount_points") * 100).cast("double")
    return aggregate_order_totals(valid_df, "customer_id").select(
        "customer_id",
        order_count,
        (discount_bps / (order_count * 100)).alias("avg_discount_pct"),
        (col("flagged_orders") / order_count).alias("flagged_share"),
    )


def segment_customers(
    features_df: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a k-means ``segment`` column to the output of ``compute_discount_features``.

    Features are standardized, and the order count is log-transformed so that a few very large
    accounts do not dominate. Segments are numbered in ascending order of order count.
    """
    features = {
        "size": log("total_orders"),
        "discount": col("avg_discount_pct"),
        "flagged": col("flagged_share"),
    }
    customers_df, stats = materialize_with_metrics(
        features_df,
        customers=count("*"),
        **{f"{name}_mean": avg(feature) for name, feature in features.items()},
        **{f"{name}_spread": stddev_pop(feature) for name, feature in features.items()},
    )
    if not stats["customers"]:
        return customers_df.withColumn("segment", lit(0))

    standardized = (
        (feature - stats[f"{name}_mean"]) / (stats[f"{name}_spread"] or 1.0)
        for name, feature in features.items()
    )
    points_df = customers_df.withColumn("point", array(*standardized))
    vectors_df = points_df.select(array_to_vector(col("point")).alias("features"))
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.001).fit(vectors_df)
    centers = _reseed_empty_clusters(
        points_df, [vector.tolist() for vector in model.clusterCenters()], num_segments
    )
    return points_df.select(
        *customers_df.columns, _find_nearest_center(centers)["segment"].alias("segment")
    )


def _reseed_empty_clusters(
    points_df: DataFrame, centers: list[list[float]], num_segments: int
) -> list[list[float]]:
    """Reseed each cluster that k-means left empty at the point farthest from its nearest center."""
    while True:
        distance = col("nearest.distance")
        non_empty_clusters = (
            points_df.withColumn("nearest", _find_nearest_center(centers))
            .groupBy("nearest.segment")
            .agg(F.max(distance).alias("radius"))
            .collect()
        )
        centers = sorted(centers[row.segment] for row in non_empty_clusters)
        if len(centers) == num_segments or not any(
            row.radius for row in non_empty_clusters
        ):
            return centers
        farthest_row = points_df.orderBy(
            _find_nearest_center(centers)["distance"].desc(), "point"
        ).first()
        centers.append(farthest_row.point)


def _find_nearest_center(centers: list[list[float]]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest center and its ``segment``."""

    def squared_distance(center: list[float]) -> Column:
        return sum(
            (col("point")[axis] - value) ** 2 for axis, value in enumerate(center)
        )

    candidates = (
        struct(
            squared_distance(center).alias("distance"), lit(segment).alias("segment")
        )
        for segment, center in enumerate(centers)
    )
    return array_min(array(*candidates))
