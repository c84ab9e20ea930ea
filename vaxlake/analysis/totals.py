"""Compute dose totals and per-capita rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, struct

from vaxlake.functions.numbers import safe_divide
from vaxlake.operators.ordering import with_row_numbers
from vaxlake.operators.sampling import stratified_sample

GRAIN = ("mun_code", "ano", "mes", "vaccine", "age_band")


def aggregate_doses(records: DataFrame, group_cols: Sequence[str] = GRAIN) -> DataFrame:
    """Sum `doses` and count `n_records` per group. An aggregate record holds several doses."""
    return records.groupBy(*group_cols).agg(
        F.sum("doses").alias("doses"), count("*").alias("n_records")
    )


def build_dose_cube(records: DataFrame) -> DataFrame:
    """Build a cube of yearly doses and municipality counts over state, vaccine and age band.

    `rolled_up` is a bitmask of the rolled-up dimensions (state 4, vaccine 2, age band 1), which
    distinguishes a subtotal from a real null. Grouping sets are applied after pre-aggregating per
    municipality, which avoids both expanding the feed eightfold and a distinct count.
    """
    total_doses = F.sum("doses").alias("doses")
    municipality_keys = ["ano", "state_id", "mun_code"]
    dimension_sets = [["vaccine", "age_band"], ["vaccine"], ["age_band"], []]
    per_municipality = (
        records.groupBy(*municipality_keys, *dimension_sets[0])
        .agg(total_doses)
        .groupingSets(
            [municipality_keys + dimensions for dimensions in dimension_sets],
            *municipality_keys,
            *dimension_sets[0]
        )
        .agg(
            total_doses,
            (grouping("vaccine") * 2 + grouping("age_band")).alias("left_out"),
        )
    )
    group_cols = ["ano", "left_out", "vaccine", "age_band"]
    rolled_up = (grouping("state_id") * 4 + col("left_out")).cast("int")
    return (
        per_municipality.groupingSets(
            [[*group_cols, "state_id"], group_cols], *group_cols, "state_id"
        )
        .agg(
            rolled_up.alias("rolled_up"),
            total_doses,
            count("*").alias("n_municipalities"),
        )
        .select(
            "ano",
            "rolled_up",
            "state_id",
            "vaccine",
            "age_band",
            "doses",
            "n_municipalities",
        )
    )


def compute_rates_same_year(records: DataFrame, estimates: DataFrame) -> DataFrame:
    """Compute each municipality's yearly doses per 1,000 people, using that year's estimate."""
    join_keys = ["mun_code", "ano"]
    return (
        aggregate_doses(records, join_keys)
        .join(estimates, join_keys, "left")
        .select(*join_keys, "n_records", "doses", "population", _doses_per_thousand())
    )


def compute_rates_as_of(records: DataFrame, estimates: DataFrame) -> DataFrame:
    """Compute each municipality's yearly doses per 1,000 people, using the latest estimate by then.

    This is an as-of join: both series are unioned and sorted, and estimates are forward-filled.
    """
    valid_estimates = estimates.filter(col("population") > 0).select(
        "mun_code",
        "ano",
        struct(col("ano").alias("estimate_year"), "population").alias("estimate"),
    )
    as_of_window = Window.partitionBy("mun_code").orderBy("ano")
    return (
        aggregate_doses(records, ["mun_code", "ano"])
        .unionByName(valid_estimates, allowMissingColumns=True)
        .withColumn("estimate", F.max("estimate").over(as_of_window))
        .filter(col("doses").isNotNull())
        .select("mun_code", "ano", "doses", "estimate.*")
        .select("*", _doses_per_thousand())
    )


def draw_stratified_sample(
    records: DataFrame, fraction: float = 0.01, seed: int = 0
) -> DataFrame:
    """Draw a weighted sample covering every state and year, with `draw_no` in record id order."""
    strata_cols = ["state_id", "ano"]
    detail_cols = ["record_id", "mun_code", "doses"]
    sampled = stratified_sample(
        records.select(*strata_cols, *detail_cols),
        strata_cols,
        "record_id",
        fraction,
        seed,
    )
    numbered = with_row_numbers(sampled, strata_cols, ["record_id"], "draw_no")
    return numbered.select(*strata_cols, "draw_no", *detail_cols, "weight")


def _doses_per_thousand() -> Column:
    return safe_divide(col("doses") * 1000.0, col("population")).alias("doses_per_1000")
