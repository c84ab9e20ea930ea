"""Exact grid-based DBSCAN for low-dimensional points.

Grid cells are small enough that any two points in a cell are neighbours (Gan and Tao, "DBSCAN
Revisited", SIGMOD 2015). A dense cell therefore contains only core points of a single cluster,
which avoids pairwise comparisons in dense regions.
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    from_json,
    greatest,
    lit,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from vaxlake.functions.geometry import EuclideanSpace, point_bounding_box
from vaxlake.operators.components import ConvergenceError, connected_components
from vaxlake.operators.joins import skew_join, with_group_aggregates
from vaxlake.operators.ordering import top_n_per_group
from vaxlake.workspace import enclosed_tables, materialize

MAX_DIMENSIONS = 4
MAX_DEPTH = 40

# Two cells are first compared using this many sample points each, then subdivided if inconclusive.
SAMPLES_PER_CELL = 16


@dataclass(frozen=True)
class _Grid:
    space: EuclideanSpace
    radius: float
    witnesses: int

    @property
    def side(self) -> float:
        return self.radius / math.sqrt(self.space.dimensions) * (1 - 1e-12)

    def cell(self, depth: int = 0) -> Column:
        """Return the cell index of `point` after halving the cell side `depth` times."""
        point = col("point")
        return self.space.per_axis(
            lambda axis: floor(point[axis] / self.side * 2.0**depth)
        )

    def within_reach(self, a: Column, b: Column) -> Column:
        return self.space.distance(a, b) <= self.radius

    def summarise(self, points: DataFrame, depth: int = 0) -> DataFrame:
        """Return each non-empty `cell` with its `size`, bounding `box` and sample (`witnesses`)."""
        points_with_cell = points.withColumn("cell", self.cell(depth))
        cell_stats = points_with_cell.groupBy("cell").agg(
            count("*").alias("size"),
            self.space.enclosing(point_bounding_box(col("point"))).alias("box"),
        )
        samples = (
            top_n_per_group(
                points_with_cell, ["cell"], [xxhash64("id"), "id"], self.witnesses
            )
            .groupBy("cell")
            .agg(collect_list(struct("id", "point")).alias("witnesses"))
        )
        return cell_stats.join(samples, "cell")


def dbscan(
    df: DataFrame,
    key: str,
    coordinate_cols: Sequence[str],
    radius: float,
    min_points: int,
    max_depth: int = MAX_DEPTH,
    witnesses: int = SAMPLES_PER_CELL,
) -> DataFrame:
    """Assign each point a `role` ('core', 'border' or 'noise') and a `cluster`.

    A core point has at least `min_points` points within `radius`, including itself. The cluster ID
    is the smallest key among the cluster's core points. A border point gets the smallest cluster ID
    within `radius`, and noise gets null. Coordinates must be finite, and `df` should be cheap to
    read several times. Raises `ConvergenceError` rather than returning split clusters.
    """
    if not 1 <= len(coordinate_cols) <= MAX_DIMENSIONS:
        raise ValueError(
            f"a grid suits 1 to {MAX_DIMENSIONS} coordinates, not {len(coordinate_cols)}"
        )
    if radius <= 0 or min_points < 1:
        raise ValueError("radius and min_points must be positive")
    grid = _Grid(
        EuclideanSpace(len(coordinate_cols)), radius, max(witnesses, min_points)
    )
    points = df.select(col(key).alias("id"), array(*coordinate_cols).alias("point"))

    with enclosed_tables(df.sparkSession) as store_result:
        cells = materialize(grid.summarise(points))
        adjacent = materialize(_find_adjacent_cells(cells, grid))
        non_core = store_result(
            _find_non_core_points(points, cells, adjacent, grid, min_points)
        )
        core = points.join(non_core, "id", "left_anti")
        components = _connect_cells(
            core, adjacent.filter("cell < other"), grid, max_depth
        )
        clustered = store_result(_assign_cluster_ids(core, components, grid))

    neighbour_clusters = non_core.select(
        "id", explode("neighbours").alias("neighbour")
    ).join(clustered.withColumnRenamed("id", "neighbour"), "neighbour", "left")
    non_core_clusters = neighbour_clusters.groupBy("id").agg(
        F.min("cluster").alias("cluster")
    )
    role = when(col("cluster").isNull(), "noise").otherwise("border")
    return (
        clustered.withColumn("role", lit("core"))
        .unionByName(non_core_clusters.withColumn("role", role))
        .select(col("id").alias(key), "role", "cluster")
    )


def _find_adjacent_cells(cells: DataFrame, grid: _Grid) -> DataFrame:
    """Return the (`cell`, `other`) pairs whose points may be neighbours, including self-pairs."""
    max_offset = math.ceil(grid.radius / grid.side)
    steps = itertools.product(
        range(-max_offset, max_offset + 1), repeat=grid.space.dimensions
    )
    offsets = from_json(lit(str([list(step) for step in steps])), "array<array<int>>")
    other_cell = grid.space.per_axis(
        lambda axis: col("cell")[axis] + col("offset")[axis]
    )
    return (
        cells.select("cell", "box", explode(offsets).alias("offset"))
        .withColumn("other", other_cell)
        .join(
            cells.select(col("cell").alias("other"), col("box").alias("other_box")),
            "other",
        )
        .filter(grid.space.gap(col("box"), col("other_box")) <= grid.radius)
        .select("cell", "other")
    )


def _find_non_core_points(
    points: DataFrame,
    cells: DataFrame,
    adjacent: DataFrame,
    grid: _Grid,
    min_points: int,
) -> DataFrame:
    """Return the points with fewer than `min_points` neighbours, each with all its `neighbours`.

    Only points in sparse cells need a neighbour count, and any point has few of those nearby,
    which limits the join fan-out.
    """
    candidates = (
        cells.filter(col("size") < min_points)
        .join(adjacent, "cell")
        .select("other", explode("witnesses").alias("doubtful"))
    )
    neighbours = (
        skew_join(
            points.withColumn("other", grid.cell()),
            candidates,
            ["other"],
            spread_by=["id"],
        )
        .filter(grid.within_reach(col("doubtful.point"), col("point")))
        .select(col("id").alias("neighbour"), "doubtful.id")
    )
    return (
        top_n_per_group(neighbours, ["id"], ["neighbour"], min_points)
        .groupBy("id")
        .agg(collect_list("neighbour").alias("neighbours"))
        .filter(size("neighbours") < min_points)
    )


def _connect_cells(
    core: DataFrame, adjacent: DataFrame, grid: _Grid, max_depth: int
) -> DataFrame:
    """Compute connected components of cells, linking those with core points within the radius.

    A pair of cells stays unresolved only while its bounding boxes are within the radius, its
    sampled points are not, some of its points were not sampled, and no other path connects the two
    cells. Unresolved pairs are subdivided and compared again.
    """
    unresolved = adjacent.select(
        col("cell").cast("string").alias("a"),
        col("other").cast("string").alias("b"),
        col("cell").alias("part_a"),
        col("other").alias("part_b"),
    )
    known_edges = unresolved.select("a", "b").limit(0)
    for depth in range(max_depth):
        subcells = materialize(grid.summarise(core, depth))
        compared = materialize(_compare_subcells(unresolved, subcells, grid, depth))
        components = connected_components(
            compared.filter("linked").select("a", "b").union(known_edges)
        )
        unresolved = (
            compared.filter("not linked")
            .join(components.toDF("a", "group_a"), "a", "left")
            .join(components.toDF("b", "group_b"), "b", "left")
            .filter(coalesce("group_a", "a") != coalesce("group_b", "b"))
        )
        if unresolved.isEmpty():
            return components
        known_edges = components.toDF("a", "b")
    raise ConvergenceError(
        f"some cells were still undecided after halving them {max_depth} times"
    )


def _compare_subcells(
    unresolved: DataFrame, subcells: DataFrame, grid: _Grid, depth: int
) -> DataFrame:
    """Compare the subcells of each unresolved pair, keeping those that are or may be `linked`."""
    parent = grid.space.per_axis(
        lambda axis: shiftright(col("cell")[axis], min(depth, 1))
    )
    subcells = subcells.select(parent, struct("*"))
    is_linked = exists(
        "x.witnesses",
        lambda a: exists("y.witnesses", lambda b: grid.within_reach(a.point, b.point)),
    )
    return (
        unresolved.join(subcells.toDF("part_a", "x"), "part_a")
        .join(subcells.toDF("part_b", "y"), "part_b")
        .filter(grid.space.gap(col("x.box"), col("y.box")) <= grid.radius)
        .withColumn("linked", is_linked)
        .filter((greatest("x.size", "y.size") > grid.witnesses) | col("linked"))
        .selectExpr("a", "b", "x.cell AS part_a", "y.cell AS part_b", "linked")
    )


def _assign_cluster_ids(
    core: DataFrame, components: DataFrame, grid: _Grid
) -> DataFrame:
    point_cells = core.select("id", grid.cell().cast("string").alias("node"))
    cells = (
        point_cells.groupBy("node")
        .agg(F.min("id").alias("least"))
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    cell_clusters = with_group_aggregates(
        cells, ["component"], F.min("least").alias("cluster"), spread_by=["node"]
    )
    cell_clusters = materialize(cell_clusters.select("node", "cluster"))
    return skew_join(point_cells, cell_clusters, ["node"], spread_by=["id"]).select(
        "id", "cluster"
    )
