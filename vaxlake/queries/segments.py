"""Queries that cluster municipalities by coverage, income and development index."""

from pyspark.sql import DataFrame, SparkSession

from vaxlake.models import density, kmeans
from vaxlake.models.profiles import standardise
from vaxlake.plans import segments
from vaxlake.queries.inputs import Inputs
from vaxlake.sources.lake import Lake


def segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's raw and standardised coverage, income and development index."""
    return standardise(Inputs(spark, data_dir).profiles())


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish four K-Means segments, with each municipality's cluster and centroid distance."""
    return segments.publish_segments(
        Lake.scratch(spark), Inputs(spark, data_dir).profiles()
    )


def kmeans_choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare K-Means cost and silhouette score for k from 2 to 8, and select the best k."""
    return kmeans.compare_segment_counts(Inputs(spark, data_dir).profiles())


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each K-Means segment in unscaled units, with a representative municipality."""
    _, assignments = kmeans.fit_segments(Inputs(spark, data_dir).profiles())
    return kmeans.describe_segments(assignments)


def dbscan_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster municipalities with DBSCAN, labelling outliers as noise."""
    return density.fit_density_segments(Inputs(spark, data_dir).profiles())


def dbscan_radius_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each municipality's third-nearest-neighbour distance, for tuning DBSCAN's radius."""
    return density.compute_radius_curve(Inputs(spark, data_dir).profiles())
