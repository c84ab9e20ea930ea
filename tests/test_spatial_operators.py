"""Test connected components, k-nearest neighbours and DBSCAN against brute-force references."""

import random

import numpy as np
import pytest

from tests.brute_force import (
    pairwise_distances,
    component_labels,
    dbscan_labels,
    group_by_key,
)
from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_only_equi_joins,
    assert_same_rows,
    settings,
    tables_left,
)
from vaxlake.operators import neighbours
from vaxlake.operators.components import ConvergenceError, connected_components
from vaxlake.operators.dbscan import dbscan
from vaxlake.operators.neighbours import compute_knn_distances
from vaxlake.sources.tables import create_literal_table
from vaxlake.workspace import get_shared_folder


def make_graph_edges():
    rng = random.Random(1)
    chain = [(f"c{i}", f"c{i + 1}") for i in range(400)]
    star = [("hub", f"s{i}") for i in range(400)]
    random_edges = [
        (f"r{rng.randrange(400)}", f"r{rng.randrange(400)}") for _ in range(250)
    ]
    return [*chain, *star, *random_edges, ("self", "self"), chain[0], chain[0][::-1]]


@pytest.mark.parametrize(
    "changes", [{}, LARGE_SCALE_CONF], ids=["one task", "several tasks"]
)
def test_connected_components(spark, changes):
    edges = make_graph_edges()
    with settings(spark, changes):
        labels = dict(
            connected_components(
                create_literal_table(spark, edges, "a string, b string")
            ).collect()
        )
    components = group_by_key(labels, labels.get)
    assert all(label in nodes for label, nodes in components.items())
    assert {
        node: min(components[label]) for node, label in labels.items()
    } == component_labels(edges)


def test_connected_components_raises_when_max_passes_exceeded(spark):
    with settings(spark, LARGE_SCALE_CONF), pytest.raises(ConvergenceError):
        connected_components(
            create_literal_table(spark, make_graph_edges(), "a string, b string"),
            max_passes=2,
        )


def make_point_cloud():
    """Return blobs of varying density, many duplicates, uniform noise and an extreme outlier."""
    rng = np.random.default_rng(2)
    return np.vstack(
        [
            rng.normal(0, 0.2, (300, 3)),
            rng.normal(2, 0.01, (100, 3)),
            np.full((300, 3), -1.0),
            rng.uniform(-2, 2, (300, 3)),
            [[1e6, 0, 0], [5, 5, 5], [5, 5, 5]],
        ]
    )


def make_points_table(spark, points):
    coordinate_cols = [f"x{axis}" for axis in range(points.shape[1])]
    schema = ", ".join(["id int", *(f"{name} double" for name in coordinate_cols)])
    rows = [(point_id, *point) for point_id, point in enumerate(points.tolist())]
    return create_literal_table(spark, rows, schema), "id", coordinate_cols


@pytest.mark.parametrize(
    ("k", "group_size", "changes"), [(3, 32, {}), (9, 6, LARGE_SCALE_CONF)]
)
def test_knn_distances(spark, k, group_size, changes):
    points = make_point_cloud()
    expected = enumerate(np.sort(pairwise_distances(points))[:, k].tolist())
    with settings(spark, changes):
        distances = compute_knn_distances(
            *make_points_table(spark, points), k, group_size
        )
        assert_only_equi_joins(distances)
        assert_same_rows(distances, expected)


def test_knn_caps_duplicate_points_before_search(spark, monkeypatch):
    original_search = neighbours._search
    search_sizes = []
    monkeypatch.setattr(
        neighbours,
        "_search",
        lambda *args: search_sizes.append(args[2]) or original_search(*args),
    )
    points = np.array([[2.0], [5.0], *[[0.0]] * 10_000])
    distances = compute_knn_distances(*make_points_table(spark, points), 3)
    assert_same_rows(distances, enumerate([2.0, 5.0, *[0.0] * 10_000]))
    assert search_sizes == [6]


def test_connected_components_cleans_up_intermediate_tables(spark):
    tables_before = set(get_shared_folder(spark).names())
    with settings(spark, LARGE_SCALE_CONF):
        connected_components(
            create_literal_table(spark, make_graph_edges(), "a string, b string")
        )
    assert len(set(get_shared_folder(spark).names()) - tables_before) == 1


def test_knn_distances_require_more_than_k_points(spark):
    points = np.array([[0.0], [1.0], [3.0], [7.0]])
    assert compute_knn_distances(*make_points_table(spark, points[:3]), 3).isEmpty()
    assert_same_rows(
        compute_knn_distances(*make_points_table(spark, points), 3),
        enumerate([7.0, 6.0, 4.0, 7.0]),
    )


@pytest.mark.parametrize("changes", [{}, LARGE_SCALE_CONF], ids=["broadcast", "salted"])
def test_dbscan(spark, changes):
    points = make_point_cloud()
    expected = dbscan_labels(range(len(points)), points, 0.3, 4)
    assert {role for _, role, _ in expected} == {"core", "border", "noise"}
    with settings(spark, changes):
        assert_same_rows(dbscan(*make_points_table(spark, points), 0.3, 4), expected)


def make_diagonal_lines(bridged):
    """Return two dense lines just over eps apart whose bounding boxes are well within eps."""
    line = np.linspace(0, 0.2, 200)[:, None] * [1, 1]
    unit_normal = np.array([1, -1]) / np.sqrt(2)
    bridge = [line[77] + 0.29999 * unit_normal] if bridged else []
    return np.vstack([line, line + 0.31 * unit_normal, *bridge])


@pytest.mark.parametrize("bridged", [False, True])
def test_dbscan_refines_search_when_witness_points_are_inconclusive(spark, bridged):
    points = make_diagonal_lines(bridged)
    expected = dbscan_labels(range(len(points)), points, 0.3, 4)
    assert len({cluster for *_, cluster in expected}) == (1 if bridged else 2)
    with tables_left(spark) as remaining_tables:
        assert_same_rows(
            dbscan(*make_points_table(spark, points), 0.3, 4, witnesses=4), expected
        )
    assert len(remaining_tables) == 2


def test_dbscan_raises_when_max_depth_exceeded(spark):
    with pytest.raises(ConvergenceError):
        dbscan(
            *make_points_table(spark, make_diagonal_lines(False)), 0.3, 4, max_depth=1
        )
