"""Exact distances to the k-th nearest neighbour, without comparing all pairs of points."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    explode,
    floor,
    getbit,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from vaxlake.functions.geometry import EuclideanSpace, point_bounding_box
from vaxlake.operators.joins import lookup_join, skew_join
from vaxlake.operators.ordering import top_n_per_group, with_row_numbers
from vaxlake.workspace import (
    Materializer,
    materialize,
    repartition_across_cores,
    scratch_tables,
)

GROUP_SIZE = 12

# Each coordinate is quantised to an integer of this many bits to compute the Z-order key.
_Z_ORDER_BITS = 42


def compute_knn_distances(
    rows: DataFrame,
    key: str,
    coordinate_cols: Sequence[str],
    k: int,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Return each point's `radius`: the distance to its k-th nearest other point, with no cutoff.

    Points are sorted along a Z-order curve, and nearby points in that order give each an upper
    bound. Consecutive points are grouped into a tree of bounding boxes. The tree is traversed with
    one join per level, pruning boxes that cannot contain a point closer than the bound.
    With k points or fewer the result is empty. Coordinates must be finite, and `rows` should be
    cheap to read several times.
    """
    space = EuclideanSpace(len(coordinate_cols))
    all_points = rows.select(
        col(key).alias("id"), array(*coordinate_cols).alias("point")
    )
    with scratch_tables(rows.sparkSession) as store:
        # k + 1 copies of a duplicated point suffice for exact results; the rest have radius 0.
        points = store(top_n_per_group(all_points, ["point"], ["id"], k + 1))
        box = space.enclosing(point_bounding_box(col("point")))
        count, extent = points.agg(F.count("*"), box).first()
        duplicates = all_points.join(points, "id", "left_anti").select("id", lit(0.0))
        distances = (
            _search(points, space, count, extent, k, group_size, store)
            if count > k
            else None
        )
        return materialize(
            (duplicates if distances is None else distances.union(duplicates)).toDF(
                key, "radius"
            )
        )


def _search(
    points: DataFrame,
    space: EuclideanSpace,
    count: int,
    extent: Row,
    k: int,
    group_size: int,
    store: Materializer,
) -> DataFrame:
    with_z_order = points.withColumn("curve", _z_order_key(space, extent))
    ordered_points = store(
        with_row_numbers(with_z_order, [], ["curve", "point", "id"], "place").select(
            "id", "point", (col("place") - 1).alias("place")
        )
    )
    bounds = store(_compute_upper_bounds(ordered_points, space, k, group_size))
    levels = _build_bounding_box_levels(ordered_points, space, count, group_size, store)

    root_group = floor(col("place") / group_size ** len(levels))
    query_points = bounds.filter("bound > 0").withColumn("place", root_group)
    candidates = _find_points_within_bound(query_points, levels, space)
    # Each point also matches itself, so its k-th neighbour is entry k + 1.
    kth_distance = when(F.count("*") > k, F.max("gap")).otherwise(F.max("bound"))
    distances = (
        top_n_per_group(candidates, ["id"], ["gap"], k + 1)
        .groupBy("id")
        .agg(kth_distance)
    )
    return distances.union(bounds.filter("bound = 0").select("id", "bound"))


def _z_order_key(space: EuclideanSpace, extent: Row) -> Column:
    """Interleave the coordinate bits, most significant first, into an array of bigints."""
    span = max(high - low for low, high in zip(extent.low, extent.high)) or 1.0

    def append_bits(word: Column, bit: Column) -> Column:
        for axis, low in enumerate(extent.low):
            scaled = floor((col("point")[axis] - low) / span * (2**_Z_ORDER_BITS - 1))
            word = word * 2 + getbit(scaled, bit)
        return word

    step = 63 // space.dimensions
    bit_ranges = [
        sequence(lit(high_bit), lit(max(high_bit - step + 1, 0)), lit(-1))
        for high_bit in range(_Z_ORDER_BITS - 1, -1, -step)
    ]
    zero = lit(0).cast("bigint")
    return array(*(aggregate(bits, zero, append_bits) for bits in bit_ranges))


def _compute_upper_bounds(
    ordered_points: DataFrame, space: EuclideanSpace, k: int, group_size: int
) -> DataFrame:
    """Return each point's k-th neighbour distance in its group, padded by k positions each side."""

    def group_at_offset(offset: int) -> Column:
        return floor((col("place") + offset) / group_size)

    padded_groups = (
        ordered_points.withColumn(
            "group", explode(sequence(group_at_offset(-k), group_at_offset(k)))
        )
        .groupBy("group")
        .agg(collect_list(struct("id", "point", "place")).alias("members"))
    )
    distances = transform(
        "members", lambda other: space.distance(col("point"), other["point"])
    )
    return (
        padded_groups.select("*", inline("members"))
        .filter(group_at_offset(0) == col("group"))
        .select("id", "point", "place", sort_array(distances)[k].alias("bound"))
    )


def _build_bounding_box_levels(
    ordered_points: DataFrame,
    space: EuclideanSpace,
    count: int,
    group_size: int,
    store: Materializer,
) -> list[DataFrame]:
    """Build one (`place`, `children`) table per tree level, from the leaf groups up to the root."""
    level = ordered_points.select(
        "place", point_bounding_box(col("point")).alias("box")
    )
    levels = []
    while count > 1:
        level = store(
            level.groupBy(floor(col("place") / group_size).alias("parent"))
            .agg(
                space.enclosing(col("box")).alias("box"),
                collect_list(struct("place", "box")).alias("children"),
            )
            .withColumnRenamed("parent", "place")
        )
        levels.append(level.drop("box"))
        count = -(-count // group_size)
    return levels


def _find_points_within_bound(
    query_points: DataFrame, levels: list[DataFrame], space: EuclideanSpace
) -> DataFrame:
    """Return one row per point strictly within a query point's bound, with distance as `gap`."""
    min_distance = space.gap(point_bounding_box(col("point")), col("box"))
    # The rows are small but each search is expensive, so repartition to use all cores.
    frontier = repartition_across_cores(query_points, "id")
    for height, level in reversed(list(enumerate(levels))):
        join_fn = lookup_join if height else skew_join
        frontier = (
            join_fn(frontier, level, ["place"], spread_by=["id"])
            .select("id", "point", "bound", inline("children"))
            .select("id", "point", "bound", "place", min_distance.alias("gap"))
            .filter("gap < bound")
        )
    return frontier
