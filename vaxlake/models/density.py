"""Segment municipalities with DBSCAN, which also flags outliers as noise."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from vaxlake.models.profiles import Z_SCORE_COLUMNS, standardise
from vaxlake.operators.dbscan import dbscan
from vaxlake.operators.neighbours import compute_knn_distances
from vaxlake.operators.ordering import with_running_totals

RADIUS = 0.3
MIN_POINTS = 4
NOISE_LABEL = "-1"

# Radii that differ by less than this are treated as equal.
RADIUS_TOLERANCE = 1e-9


def fit_density_segments(
    profiles: DataFrame, radius: float = RADIUS, min_points: int = MIN_POINTS
) -> DataFrame:
    """Return each municipality's DBSCAN `role` and `cluster` (`NOISE_LABEL` for outliers)."""
    segments_df = dbscan(
        standardise(profiles), "mun_code", Z_SCORE_COLUMNS, radius, min_points
    )
    return segments_df.fillna({"cluster": NOISE_LABEL})


def compute_radius_curve(
    profiles: DataFrame, min_points: int = MIN_POINTS
) -> DataFrame:
    """Return the minimum `radius` at which each municipality is a core point.

    `core_share` is the fraction of municipalities that are core points at that radius. An elbow
    in this curve suggests a radius for `fit_density_segments`.
    """
    radii_df = compute_knn_distances(
        standardise(profiles), "mun_code", Z_SCORE_COLUMNS, min_points - 1
    )
    # Emit two rows per radius: one increments the running count, and one at a slightly larger
    # radius reads it, so that ties are included.
    increment = col("counted")
    exploded_df = radii_df.withColumn("counted", explode(lit([1, 0]))).withColumn(
        "at", col("radius") + (1 - increment) * RADIUS_TOLERANCE
    )
    totals_df = with_running_totals(
        exploded_df, [], ["at", increment.desc(), "mun_code"], cores=increment
    )
    core_share = col("cores") / col("cores_total")
    return totals_df.filter(increment == 0).select(
        "mun_code", "radius", core_share.alias("core_share")
    )
