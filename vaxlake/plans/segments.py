"""Publish K-Means segments and assign municipalities to them using the stored model."""

from pyspark.sql import DataFrame

from vaxlake import layout
from vaxlake.models.kmeans import N_SEGMENTS, SegmentModel, fit_segments
from vaxlake.models.profiles import ScalerStats
from vaxlake.models.training import SEED
from vaxlake.sources.lake import Lake
from vaxlake.sources.tables import create_literal_table


def publish_segments(
    lake: Lake, profiles: DataFrame, k: int = N_SEGMENTS, seed: int = SEED
) -> DataFrame:
    """Fit and save the K-Means model, then write and return each municipality's segment."""
    model, assignments = fit_segments(profiles, k, seed)
    model_rows = [(model.scaling.means, model.scaling.spreads, model.centres)]
    lake.write(
        layout.SEGMENT_MODEL,
        create_literal_table(lake.spark, model_rows, layout.SEGMENT_MODEL.schema),
    )
    lake.write(layout.SEGMENTS, assignments)
    return lake.read(layout.SEGMENTS)


def assign(lake: Lake, profiles: DataFrame) -> DataFrame:
    """Assign profiles to the published segments without refitting the model."""
    model_row = lake.read(layout.SEGMENT_MODEL).first()
    if model_row is None:
        raise LookupError(f"no segments have been published in {lake.root.uri}")
    model = SegmentModel(
        ScalerStats(model_row.means, model_row.spreads), model_row.centres
    )
    return layout.SEGMENTS.conform(model.assign(profiles))
