"""Point-in-time coverage at each month end, to distinguish late reporting from low uptake."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    desc,
    explode,
    inline,
    last_day,
    lead,
    struct,
    year,
    zeroifnull,
)

from vaxlake.analysis.coverage import (
    coverage_ratio,
    aggregate_target_populations,
    filter_valid_coverage,
)
from vaxlake.cleaning.doses import validate_records, trusted
from vaxlake.functions.numbers import safe_divide
from vaxlake.operators.ordering import top_n_per_group


def compute_coverage_snapshots(
    feed: DataFrame, targets: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Compute each state's yearly coverage `as_of` the end of every month that received records.

    Snapshots start in the coverage year. To avoid cleaning the feed once per snapshot, each version
    emits a positive dose delta in the month it becomes current and a negative one when it is
    superseded. The dose totals are running sums of these deltas.
    """
    state_keys = ["state_id", "ano"]
    municipality_keys = ["mun_code", "ano"]
    versions = feed.withColumn("as_of", last_day(col("received_at").cast("date")))
    target_populations = filter_valid_coverage(
        aggregate_target_populations(targets, municipalities)
    )
    interval_doses = (
        trusted(validate_records(_compute_validity_intervals(versions), municipalities))
        .groupBy(*municipality_keys, "as_of", "until")
        .agg(F.sum("doses").alias("doses"))
        .join(
            target_populations.select(*municipality_keys, "state_id"), municipality_keys
        )
    )
    start_delta = struct("as_of", col("doses").alias("moved"))
    end_delta = struct(col("until").alias("as_of"), (-col("doses")).alias("moved"))
    deltas = (
        interval_doses.select(*state_keys, inline(array(start_delta, end_delta)))
        .groupBy(*state_keys, "as_of")
        .agg(F.sum("moved").alias("moved"))
    )
    # There is at most one snapshot date per month, so the collected set stays small.
    snapshot_dates = versions.agg(collect_set("as_of")).scalar()
    state_window = Window.partitionBy(*state_keys)
    return (
        target_populations.groupBy(*state_keys)
        .agg(F.sum("population").alias("population"))
        .withColumn("cut_offs", snapshot_dates)
        .withColumn("as_of", explode("cut_offs"))
        .join(deltas, [*state_keys, "as_of"], "left")
        .withColumn(
            "doses", zeroifnull(F.sum("moved").over(state_window.orderBy("as_of")))
        )
        .withColumn(
            "share_of_latest",
            safe_divide(col("doses"), F.sum("moved").over(state_window)),
        )
        .filter(year("as_of") >= col("ano"))
        .withColumn("coverage", coverage_ratio())
        .select(
            *state_keys, "as_of", "doses", "population", "coverage", "share_of_latest"
        )
    )


def _compute_validity_intervals(versions: DataFrame) -> DataFrame:
    """Return versions current at any month end, valid from `as_of` to `until` (null if open)."""
    # Deduplicate to one row per record and month, regardless of how often it was resent.
    latest_per_month = top_n_per_group(
        versions, ["record_id", "as_of"], [desc("revision")]
    )
    record_window = Window.partitionBy("record_id").orderBy("as_of")
    preceding_window = record_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        latest_per_month.withColumn(
            "highest_before", F.max("revision").over(preceding_window)
        )
        .filter(
            col("highest_before").isNull() | (col("revision") > col("highest_before"))
        )
        .withColumn("until", lead("as_of").over(record_window))
    )
