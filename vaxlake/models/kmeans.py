"""Segment municipalities with K-Means."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    struct,
    transform,
    var_pop,
)

from vaxlake.analysis.coverage import COVERAGE_TARGET
from vaxlake.functions.geometry import EuclideanSpace
from vaxlake.models.profiles import Z_SCORE_COLUMNS, FEATURES, ScalerStats, standardise
from vaxlake.models.training import SEED, repartition_deterministically
from vaxlake.operators.lloyd import fit_kmeans_multi_k
from vaxlake.sources.tables import create_literal_table
from vaxlake.workspace import cached, run_concurrently

N_SEGMENTS = 4

# K-Means converges to a local optimum, so keep the best of several initialisations.
N_INIT = 4

_SPACE = EuclideanSpace(len(Z_SCORE_COLUMNS))

Centres = list[list[float]]


@dataclass(frozen=True)
class SegmentModel:
    """A fitted segmentation model: scaler statistics and centres ordered by cluster id."""

    scaling: ScalerStats
    centres: Centres

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add the nearest `cluster` and the `distance` to its centre."""
        points = _with_point_column(self.scaling.apply(profiles))
        return _with_distances(
            points.withColumn("cluster", _nearest_centre_index(self.centres)),
            self.centres,
        )


def fit_segments(
    profiles: DataFrame, k: int = N_SEGMENTS, seed: int = SEED
) -> tuple[SegmentModel, DataFrame]:
    """Fit `k` segments and return the model and cluster assignments.

    `k` is capped at the number of distinct profiles. Cluster ids follow the sort order of their
    centres, so 0 is the segment with the lowest coverage.
    """
    scaler = ScalerStats.fit(profiles)
    points = _with_point_column(scaler.apply(profiles))
    with _cache_training_points(points) as (training_df, _, n_distinct):
        fitted_centres = _fit_best_centres(training_df, min(k, n_distinct), seed)
    # The fit may stop just short of convergence, so recompute centres from the assigned points.
    means = (
        points.groupBy(_nearest_centre_index(fitted_centres))
        .agg(array(*map(avg, Z_SCORE_COLUMNS)))
        .collect()
    )
    means.sort(key=lambda row: row[1])
    cluster_order = lit([row[0] for row in means]).cast("array<int>")
    centres = [row[1] for row in means]
    cluster = (
        array_position(cluster_order, _nearest_centre_index(fitted_centres)) - 1
    ).cast("int")
    assignments_df = _with_distances(points.withColumn("cluster", cluster), centres)
    return SegmentModel(scaler, centres), assignments_df


def describe_segments(
    assignments_df: DataFrame, target: float = COVERAGE_TARGET
) -> DataFrame:
    """Summarise each segment in original units; `typical_code` is the member nearest its centre."""
    # Both points in a two-point cluster are equidistant from the centre, so round to keep
    # floating-point error from breaking the tie.
    rounded_distance = col("distance").cast("decimal(30,12)")
    return assignments_df.groupBy("cluster").agg(
        count("*").alias("n_municipalities"),
        *(avg(name).alias(f"mean_{name}") for name in FEATURES),
        count_if(col("coverage") < target).alias("n_below_target"),
        F.min(struct(rounded_distance, "mun_code"))["mun_code"].alias("typical_code"),
    )


def compare_segment_counts(
    profiles: DataFrame, k_values: Sequence[int] = range(2, 9), seed: int = SEED
) -> DataFrame:
    """Return `cost` and `silhouette` for each `k`, flagging the highest silhouette as `chosen`."""
    spark = profiles.sparkSession
    with _cache_training_points(_with_point_column(standardise(profiles))) as (
        training_df,
        n_points,
        n_distinct,
    ):
        centres_by_k = fit_kmeans_multi_k(
            training_df, [k for k in k_values if k < n_distinct], N_INIT, seed
        )

        def evaluate(k: int) -> tuple[int, int, float, float]:
            assignments_df = training_df.withColumn(
                "cluster", _nearest_centre_index(centres_by_k[k])
            )
            variance = sum(
                var_pop(col("point")[axis]) for axis in range(_SPACE.dimensions)
            )
            costs = (
                assignments_df.groupBy("cluster").agg(count("*") * variance).collect()
            )
            evaluator = ClusteringEvaluator(
                featuresCol="point", predictionCol="cluster"
            )
            return (
                k,
                n_points,
                sum(cost for _, cost in costs),
                evaluator.evaluate(assignments_df),
            )

        results = run_concurrently(
            spark, [partial(evaluate, k) for k in k_values if k in centres_by_k]
        )
    best = max(results, key=lambda result: (result[3], -result[0]), default=None)
    schema = "k int, n_points bigint, cost double, silhouette double, chosen boolean"
    return create_literal_table(
        spark, [(*result, result is best) for result in results], schema
    )


@contextmanager
def _cache_training_points(points: DataFrame) -> Iterator[tuple[DataFrame, int, int]]:
    """Yield the cached training points with their total and distinct counts."""
    n_points, n_distinct = points.agg(
        count("*"), count_distinct(*Z_SCORE_COLUMNS)
    ).first()
    with cached(
        repartition_deterministically(points, ["mun_code"], n_points).select("point")
    ) as training_df:
        yield training_df, n_points, n_distinct


def _fit_best_centres(training_df: DataFrame, k: int, seed: int) -> Centres:
    if k < 2:
        return [[0.0] * _SPACE.dimensions]

    def fit(init_index: int) -> tuple[int, float, Centres]:
        # Use one initialisation step per cluster, as each extreme outlier can consume a whole step.
        kmeans = KMeans(
            featuresCol="point", k=k, seed=seed + init_index, initSteps=k, maxIter=100
        )
        model = kmeans.fit(training_df)
        n_empty_clusters = k - sum(size > 0 for size in model.summary.clusterSizes)
        centres = [centre.tolist() for centre in model.clusterCenters()]
        return n_empty_clusters, model.summary.trainingCost, centres

    results = run_concurrently(
        training_df.sparkSession, [partial(fit, i) for i in range(N_INIT)]
    )
    return min(results)[2]


def _with_point_column(standardised_df: DataFrame) -> DataFrame:
    return standardised_df.withColumn("point", array(*Z_SCORE_COLUMNS))


def _centres_to_column(centres: Centres) -> Column:
    return lit(centres).cast("array<array<double>>")


def _nearest_centre_index(centres: Centres) -> Column:
    distances = transform(
        _centres_to_column(centres), lambda c: _SPACE.distance(col("point"), c)
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _with_distances(points: DataFrame, centres: Centres) -> DataFrame:
    centre = get(_centres_to_column(centres), "cluster")
    return points.withColumn("distance", _SPACE.distance(col("point"), centre)).drop(
        "point"
    )
