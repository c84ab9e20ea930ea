"""Impute missing values in the municipalities' socioeconomic indicators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    struct,
)

from vaxlake.functions.numbers import finite
from vaxlake.operators.joins import lookup_join
from vaxlake.operators.statistics import exact_quantiles
from vaxlake.workspace import materialize

INDICATORS = ("income", "hdi", "urban_share")


def impute_indicators(
    municipalities: DataFrame, indicators: Sequence[str] = INDICATORS
) -> DataFrame:
    """Replace null, NaN and infinite indicators with the state median, or else the national one.

    `<indicator>_imputed` flags the values that were missing. Populations are never imputed, since
    coverage based on an imputed denominator would be mistaken for a measured value.
    """
    cleaned = municipalities.withColumns(
        {name: finite(col(name)) for name in indicators}
    )
    # Emit each value twice: once for its state and once, with a null state, for the national median.
    unpivoted = cleaned.unpivot(
        "state_id", list(indicators), "indicator", "value"
    ).withColumn("state_id", explode(array("state_id", lit(None))))
    medians = materialize(
        exact_quantiles(unpivoted, ["indicator", "state_id"], "value", median=0.5)
        .groupBy("state_id")
        .agg(
            map_from_entries(collect_list(struct("indicator", "median"))).alias("state")
        )
    )
    national_medians = medians.filter(col("state_id").isNull()).select("state").scalar()
    imputed_flags = {f"{name}_imputed": col(name).isNull() for name in indicators}
    imputed_values = {
        name: coalesce(name, col("state")[name], col("country")[name])
        for name in indicators
    }
    return (
        lookup_join(cleaned, medians, ["state_id"], "left", spread_by=["mun_code"])
        .withColumn("country", national_medians)
        .withColumns(imputed_values | imputed_flags)
        .select(*municipalities.columns, *imputed_flags)
    )
