"""Vaccination coverage, the core metric: doses administered divided by target population."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    grouping,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from vaxlake.functions.numbers import decimal_share, safe_divide

COVERAGE_TARGET = 0.9


def coverage_ratio() -> Column:
    """Return doses / population. Values above 1 are not capped, as they flag a bad denominator."""
    return safe_divide(col("doses"), col("population"))


def pooled_coverage() -> Column:
    """Return sum(doses) / sum(population). A mean of ratios would overweight small populations."""
    return safe_divide(F.sum("doses"), F.sum("population"))


def dose_gap(target: float = COVERAGE_TARGET) -> Column:
    """Return the number of additional doses needed to reach `target`."""
    return ceil(decimal_share(col("population"), target)).cast("bigint") - col("doses")


def filter_valid_coverage(coverage: DataFrame) -> DataFrame:
    """Keep rows with a valid denominator (a positive population)."""
    return coverage.filter(col("population") > 0)


def filter_below_target(
    coverage: DataFrame, target: float = COVERAGE_TARGET
) -> DataFrame:
    """Keep rows with coverage below `target` and add a `dose_gap` column."""
    return coverage.filter(col("coverage") < target).withColumn(
        "dose_gap", dose_gap(target)
    )


def aggregate_target_populations(
    targets: DataFrame, municipalities: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum target population by registered municipality, year and `group_cols`; add `state_id`."""
    return (
        targets.groupBy("mun_code", "ano", *group_cols)
        .agg(F.sum("population").alias("population"))
        .join(municipalities.select("mun_code", "state_id"), "mun_code")
    )


def compute_coverage(
    records: DataFrame,
    targets: DataFrame,
    municipalities: DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute `doses`, `population` and `coverage` by municipality, year and `group_cols`.

    Doses are left-joined to the targets, so a municipality with no doses appears with 0. Both
    sides are aggregated before the join, so large cities do not cause skew.
    """
    join_keys = ["mun_code", "ano", *group_cols]
    dose_totals = records.groupBy(*join_keys).agg(F.sum("doses").alias("doses"))
    return (
        aggregate_target_populations(targets, municipalities, group_cols)
        .join(dose_totals, join_keys, "left")
        .select(
            *join_keys, "state_id", zeroifnull("doses").alias("doses"), "population"
        )
        .withColumn("coverage", coverage_ratio())
    )


def find_doses_without_denominator(records: DataFrame, targets: DataFrame) -> DataFrame:
    """Return doses excluded from coverage, by municipality and year, with a `reason`.

    The reason is 'no_target' if the year has no target rows, or 'empty_target' if their total
    population is not positive.
    """
    join_keys = ["mun_code", "ano"]
    target_totals = targets.groupBy(*join_keys).agg(
        zeroifnull(F.sum("population")).alias("due")
    )
    reason = when(col("due").isNull(), "no_target").when(
        col("due") <= 0, "empty_target"
    )
    return (
        records.groupBy(*join_keys)
        .agg(F.sum("doses").alias("doses"))
        .filter(col("doses") > 0)
        .join(target_totals, join_keys, "left")
        .select(*join_keys, "doses", reason.alias("reason"))
        .dropna(subset=["reason"])
    )


def compute_monthly_doses(
    records: DataFrame, targets: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Return monthly `doses` for each municipality and year with a target, zero-filling gaps."""
    monthly_sums = [
        F.sum(when(col("mes") == month, col("doses"))) for month in range(1, 13)
    ]
    dose_totals = records.groupBy("mun_code", "ano").agg(
        array(*monthly_sums).alias("months")
    )
    return (
        aggregate_target_populations(targets, municipalities)
        .join(dose_totals, ["mun_code", "ano"], "left")
        .withColumn("mes", explode(sequence(lit(1), lit(12))))
        .withColumn("doses", zeroifnull(element_at("months", col("mes"))))
        .drop("months")
    )


def compute_year_to_date_coverage(monthly_doses: DataFrame) -> DataFrame:
    """Compute each month's year-to-date doses and their share of the annual target population."""
    ytd_doses = F.sum("doses").over(
        Window.partitionBy("mun_code", "ano").orderBy("mes")
    )
    return monthly_doses.select(
        "mun_code",
        "ano",
        "mes",
        "doses",
        ytd_doses.alias("doses_to_date"),
        safe_divide(ytd_doses, col("population")).alias("coverage_to_date"),
    )


def aggregate_by_state(
    coverage: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Roll coverage up to state level, excluding doses from rows without a valid denominator."""
    is_valid = col("population") > 0
    return (
        coverage.groupBy("state_id", "ano", *group_cols)
        .agg(
            count("*").alias("n_cells"),
            count_if(is_valid).alias("n_valid"),
            *(
                F.sum(when(is_valid, col(name)).otherwise(0)).alias(name)
                for name in ("doses", "population")
            ),
        )
        .withColumn("coverage", coverage_ratio())
    )


def aggregate_by_area(
    coverage: DataFrame, municipalities: DataFrame, target: float = COVERAGE_TARGET
) -> DataFrame:
    """Roll yearly coverage up to state, region and country level.

    Each row includes the share of municipalities that reach `target`.
    """
    area_level = (
        when(grouping("macro_region") == 1, "country")
        .when(grouping("state_id") == 1, "region")
        .otherwise("state")
    )
    group_cols = ["ano", "macro_region", "state_id"]
    metrics = {
        "doses": F.sum("doses"),
        "population": F.sum("population"),
        "coverage": pooled_coverage(),
        "n_municipalities": count("*"),
        "share_reaching": count_if(col("coverage") >= target) / count("*"),
    }
    return (
        filter_valid_coverage(coverage)
        .join(municipalities.select("mun_code", "macro_region"), "mun_code")
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            area_level.alias("area_level"),
            *(expr.alias(name) for name, expr in metrics.items()),
        )
        .select("ano", "area_level", "macro_region", "state_id", *metrics)
    )


def compute_coverage_histogram(coverage: DataFrame, last_bin: int = 15) -> DataFrame:
    """Count municipalities and population by year and 0.1-wide coverage bin, including empty bins.

    Bin -1 holds rows without a valid denominator, and `last_bin` also holds all higher values.
    """
    raw_bin = F.expr("cast(doses as decimal(19,0)) * 10 div population")
    bin_number = when(col("population") > 0, least(raw_bin, lit(last_bin))).otherwise(
        -1
    )
    totals = struct(count("*").alias("n"), F.sum("population").alias("population"))
    bin_totals = try_element_at("filled", col("bin"))
    return (
        coverage.groupBy("ano", bin_number.cast("int").alias("bin"))
        .agg(totals.alias("totals"))
        .groupBy("ano")
        .agg(map_from_entries(collect_list(struct("bin", "totals"))).alias("filled"))
        .withColumn("bin", explode(sequence(lit(-1), lit(last_bin))))
        .select(
            "ano",
            "bin",
            zeroifnull(bin_totals["n"]).alias("n_municipalities"),
            zeroifnull(bin_totals["population"]).alias("population"),
        )
    )
