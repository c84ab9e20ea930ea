"""Store monthly cardinality sketches of vaccinated people and estimate distinct counts from them."""

from pyspark.sql import DataFrame

from vaxlake import layout
from vaxlake.analysis.people import (
    build_monthly_sketches,
    estimate_rolling_distinct_people,
)
from vaxlake.sources.lake import Lake


def store_sketches(lake: Lake, records: DataFrame) -> None:
    """Overwrite the sketch table with monthly sketches of the trusted `records`."""
    lake.write(layout.PEOPLE_SKETCHES, build_monthly_sketches(records))


def estimate_people_reached(lake: Lake, window_months: int = 12) -> DataFrame:
    """Estimate distinct people per state over trailing windows, using only the stored sketches."""
    return estimate_rolling_distinct_people(
        lake.read(layout.PEOPLE_SKETCHES), window_months
    )
