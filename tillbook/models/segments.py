"""Producer segmentation by sales volume, release rate and ticket size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.operators.pairing import pair_sales
from tillbook.operators.running import running_totals
from tillbook.sources.exports import Sales
from tillbook.sources.workspace import materialize

FEATURES = ("log_pairs", "release_share", "log_ticket")
# K-means has converged once at most this fraction of producers would be reassigned.
CONVERGENCE_THRESHOLD = 0.01

Centroids = dict[int, tuple[float, ...]]


def producer_profiles(sales: Sales) -> DataFrame:
    """Compute clustering features for each producer that sold a known item."""
    purchases = sales.purchases.filter("producer_id IS NOT NULL")
    is_released = F.isnotnull("release_date").cast("int").alias("is_released")
    pair_count = F.sum("pairs")
    return (
        pair_sales(purchases, sales.items, ["producer_id", is_released])
        .groupBy("producer_id")
        .agg(
            F.log(pair_count).alias("log_pairs"),
            (F.sum(F.col("pairs") * F.col("is_released")) / pair_count).alias(
                "release_share"
            ),
            F.log1p(total("absolute_revenue").cast("double") / pair_count).alias(
                "log_ticket"
            ),
        )
    )


def segment_producers(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Assign a `segment` from 0 to `k` - 1 using k-means on the standardized features.

    Centroids are initialized from equal-sized sales volume tiers rather than at random, which
    MLlib's k-means does not support. As a result, within-cluster variance never exceeds that of
    the tiers, and segment IDs are stable across runs. Each iteration is a single aggregation that
    returns `k` rows.
    """
    producers = materialize(_volume_tiers(profiles, k))
    num_producers, *stddevs = producers.agg(
        F.count("*"), *map(F.stddev_pop, FEATURES)
    ).first()
    scales = {
        name: stddev for name, stddev in zip(FEATURES, stddevs) if (stddev or 0) > 1e-12
    }
    if not scales:
        return producers.withColumn("segment", F.lit(0)).drop("tier")
    points = producers.withColumns(
        {f"scaled_{name}": F.col(name) / stddev for name, stddev in scales.items()}
    )
    feature_cols = [f"scaled_{name}" for name in scales]

    segment = F.col("tier")
    centroids, _ = _compute_centroids(points, feature_cols, segment, segment)
    # Every iteration that reassigns a producer lowers the k-means cost, so the loop terminates.
    while True:
        has_all_clusters = len(centroids) == k
        nearest = _nearest_centroid(
            feature_cols, _reseed_empty_clusters(points, feature_cols, centroids, k)
        )["segment"]
        next_centroids, num_reassigned = _compute_centroids(
            points, feature_cols, nearest, segment
        )
        if num_reassigned <= (
            CONVERGENCE_THRESHOLD * num_producers if has_all_clusters else 0
        ):
            break
        segment, centroids = nearest, next_centroids
    return points.select(*profiles.columns, segment.alias("segment"))


def _volume_tiers(profiles: DataFrame, num_tiers: int) -> DataFrame:
    """Bucket producers evenly by ascending volume, assigning any remainder to the first tiers."""
    order_by = [F.col("log_pairs"), F.col("producer_id")]
    ranked = running_totals(profiles, [], order_by, {"position": F.lit(1)})
    index = F.col("position") - 1
    num_producers = F.col("position_total")
    base_size = F.floor(num_producers / num_tiers)
    remainder = num_producers % num_tiers
    tier = F.greatest(
        F.floor(index / (base_size + 1)),
        F.floor(F.try_divide(index - remainder, base_size)),
    )
    return ranked.select(*profiles.columns, tier.cast("int").alias("tier"))


def _compute_centroids(
    points: DataFrame,
    feature_cols: list[str],
    segment: Column,
    previous_segment: Column,
) -> tuple[Centroids, int]:
    """Return the centroid of each non-empty segment and the number of reassigned producers."""
    rows = (
        points.withColumns({"segment": segment, "moved": segment != previous_segment})
        .groupBy("segment")
        .agg(F.count_if("moved"), *map(F.avg, feature_cols))
        .collect()
    )
    return {row[0]: row[2:] for row in rows}, sum(row[1] for row in rows)


def _nearest_centroid(feature_cols: list[str], centroids: Centroids) -> Column:
    """Return a struct of the nearest centroid's squared `distance` and `segment`."""

    def distance_expr(segment: int) -> str:
        squares = (
            f"pow({name} - ({coord!r}D), 2)"
            for name, coord in zip(feature_cols, centroids[segment])
        )
        return f"struct({' + '.join(squares)} AS distance, {segment} AS segment)"

    return F.expr(
        f"array_min(array({', '.join(map(distance_expr, sorted(centroids)))}))"
    )


def _reseed_empty_clusters(
    points: DataFrame, feature_cols: list[str], centroids: Centroids, k: int
) -> Centroids:
    """Reseed each empty cluster at the point farthest from its nearest centroid."""
    centroids = dict(centroids)
    for segment in sorted(set(range(k)) - set(centroids)):
        farthest = F.max(
            F.struct(
                _nearest_centroid(feature_cols, centroids)["distance"], *feature_cols
            )
        )
        distance, *coords = points.agg(farthest).first()[0]
        if distance > 1e-18:
            centroids[segment] = tuple(coords)
    return centroids
