"""Segmentation tests using NumPy reference results and synthetic clusters."""

import numpy as np
import pyarrow as pa
import pytest

from tests.brute_force import pairwise_distances, dbscan_labels
from tests.helpers import assert_same_rows, run_reference_sql
from vaxlake.models.kmeans import compare_segment_counts, fit_segments
from vaxlake.models.profiles import Z_SCORE_COLUMNS, FEATURES
from vaxlake.operators.lloyd import fit_kmeans_multi_k
from vaxlake.plans.segments import assign, publish_segments
from vaxlake.queries import segments
from vaxlake.sources.tables import create_literal_table


@pytest.fixture(scope="module")
def features(data_dir):
    return run_reference_sql(data_dir, "segment_features").to_pandas()


def make_profiles_df(spark, points):
    rows = [
        (f"{i:07d}", *point) for i, point in enumerate(np.array(points, float).tolist())
    ]
    return create_literal_table(
        spark, rows, "mun_code string, coverage double, income double, hdi double"
    )


def make_clustered_points():
    """Return three tight clusters of 40 municipalities each, ordered by coverage."""
    centroids = np.repeat(
        [[0.5, 600, 0.9], [0.8, 3000, 0.7], [1.1, 900, 0.5]], 40, axis=0
    )
    return centroids + np.random.default_rng(4).normal(
        0, [0.01, 40, 0.01], centroids.shape
    )


def test_kmeans_segments_and_profiles(spark, data_dir, features):
    assignments = features.merge(
        segments.kmeans_segments(spark, data_dir).toPandas(), validate="1:1"
    )
    assert len(assignments) == len(features)
    points = assignments[list(Z_SCORE_COLUMNS)].to_numpy()
    centroids = assignments.groupby("cluster")[list(Z_SCORE_COLUMNS)].mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.z_coverage.is_monotonic_increasing
    )
    distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2)
    assert (distances.argmin(axis=1) == assignments.cluster).all()
    assert np.allclose(distances.min(axis=1), assignments.distance)
    assert (assignments.distance**2).sum() <= 0.35 * (points**2).sum()

    expected_profiles = []
    assignments["nearness"] = np.rint(assignments.distance * 1e12)
    for cluster, group in assignments.sort_values(["nearness", "mun_code"]).groupby(
        "cluster"
    ):
        means = group[list(FEATURES)].mean().tolist()
        n_below_target = int((group.coverage < 0.9).sum())
        expected_profiles.append(
            (cluster, len(group), *means, n_below_target, group.mun_code.iloc[0])
        )
    assert_same_rows(segments.segment_profiles(spark, data_dir), expected_profiles)


def test_saved_model_assigns_new_municipalities(spark, lake):
    published = publish_segments(
        lake, make_profiles_df(spark, make_clustered_points()), k=3
    )
    assert [row.cluster for row in sorted(published.collect())] == [0] * 40 + [
        1
    ] * 40 + [2] * 40
    assert_same_rows(
        assign(lake, make_profiles_df(spark, make_clustered_points())), published
    )
    assert (
        assign(lake, make_profiles_df(spark, [[0.85, 2800, 0.72]])).first().cluster == 1
    )


@pytest.mark.parametrize("distinct", [1, 2])
def test_segment_count_is_capped_at_distinct_profile_count(spark, distinct):
    clusters = [0] * 9 + [distinct - 1]
    _, assignments = fit_segments(
        make_profiles_df(spark, [[0.1 + cluster, 0.1, 0.1] for cluster in clusters])
    )
    assert_same_rows(
        assignments.select("cluster", "distance"),
        [(cluster, 0.0) for cluster in clusters],
    )


def test_choose_k_recovers_true_cluster_count(spark):
    results = compare_segment_counts(
        make_profiles_df(spark, make_clustered_points()), [2, 3, 4, 120]
    ).collect()
    assert [(row.k, row.chosen) for row in results] == [
        (2, False),
        (3, True),
        (4, False),
    ]
    points = (
        make_clustered_points() - make_clustered_points().mean(axis=0)
    ) / make_clustered_points().std(axis=0, ddof=1)
    sq_distance_sums = np.sort(
        (pairwise_distances(points) ** 2).reshape(120, 3, 40).sum(axis=2)
    )
    silhouette = (
        1 - (sq_distance_sums[:, 0] / 39) / (sq_distance_sums[:, 1] / 40)
    ).mean()
    cost = 40 * points.reshape(3, 40, 3).var(axis=1).sum()
    assert results[1][1:4] == pytest.approx((120, cost, silhouette))


def test_kmeans_finds_small_distant_cluster_in_large_dataset(spark):
    blob_centres = np.array([[0.0, 0, 0], [0, 1000, 0], [20, 0, 0], [24, 0, 0]])
    points = np.repeat(blob_centres, [15_000, 2, 15_000, 15_000], axis=0)
    points += np.random.default_rng(4).normal(0, 0.1, points.shape)
    points_df = spark.createDataFrame(pa.table({"point": points.tolist()}))
    centroids = np.array(fit_kmeans_multi_k(points_df, [3], starts=4, seed=17)[3])
    expected = np.array([*blob_centres[:2], blob_centres[2:].mean(axis=0)])
    assert np.linalg.norm(expected[:, None] - centroids, axis=2).min(axis=1).max() < 0.5


def test_choose_k_on_sample_data(spark, medium_dir):
    features = run_reference_sql(medium_dir, "segment_features")
    points = features.select(Z_SCORE_COLUMNS).to_pandas().to_numpy()
    results = {
        row.k: row for row in segments.kmeans_choose_k(spark, medium_dir).collect()
    }
    assert list(results) == list(range(2, 9))
    assert all(
        row.n_points == len(points) and row.cost < (points**2).sum()
        for row in results.values()
    )
    assert results[4].cost <= 0.35 * (points**2).sum()
    best = max(results.values(), key=lambda row: row.silhouette)
    assert [row for row in results.values() if row.chosen] == [best]


def test_dbscan_segments(spark, data_dir, features):
    labels = dbscan_labels(
        list(features.mun_code), features[list(Z_SCORE_COLUMNS)].to_numpy(), 0.3, 4
    )
    expected = [(code, role, cluster or "-1") for code, role, cluster in labels]
    assert_same_rows(segments.dbscan_segments(spark, data_dir), expected)


def test_dbscan_radius_curve(spark, data_dir, features):
    radii = np.sort(pairwise_distances(features[list(Z_SCORE_COLUMNS)].to_numpy()))[
        :, 3
    ]
    cumulative_shares = (radii[None] <= radii[:, None] + 1e-9).mean(axis=1)
    expected = zip(features.mun_code, radii.tolist(), cumulative_shares.tolist())
    assert_same_rows(segments.dbscan_radius_curve(spark, data_dir), expected)
