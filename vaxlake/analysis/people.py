"""Patient-level metrics: distinct counts, series completion, dropout and dose intervals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from vaxlake.functions.numbers import month_index, safe_divide
from vaxlake.operators.joins import lookup_join

# 2**15 registers: a sketch of at most about 32 KiB, with a standard error near 0.6%.
SKETCH_PRECISION = 15


def filter_patient_doses(records: DataFrame) -> DataFrame:
    """Keep doses given to an identified patient, excluding aggregate and retracted records."""
    return records.filter((col("doses") > 0) & col("patient_id").isNotNull())


def estimate_people_per_vaccine(records: DataFrame) -> DataFrame:
    """Estimate the distinct `people` who received each vaccine, per state and year."""
    return (
        filter_patient_doses(records)
        .groupBy("state_id", "ano", "vaccine")
        .agg(
            count("*").alias("n_records"),
            hll_sketch_estimate(_patient_sketch_agg()).alias("people"),
        )
    )


def build_monthly_sketches(records: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog `sketch` of the people vaccinated in each state and month."""
    return (
        filter_patient_doses(records)
        .groupBy("state_id", "ano", "mes")
        .agg(count("*").alias("n_records"), _patient_sketch_agg().alias("sketch"))
    )


def estimate_rolling_distinct_people(
    sketches: DataFrame, window_months: int = 12
) -> DataFrame:
    """Estimate distinct `people` over the `window_months` ending at each month with a sketch."""
    is_window_end = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(window_months - 1))))
        .groupBy(
            "state_id", (month_index(col("ano"), col("mes")) + col("age")).alias("end")
        )
        .agg(
            *(
                F.max(when(is_window_end, col(name))).alias(name)
                for name in ("ano", "mes")
            ),
            F.sum("n_records").alias("n_records"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("people"),
        )
        .filter(col("ano").isNotNull())
        .drop("end")
    )


def compute_dropout_rates(records: DataFrame, vaccines: DataFrame) -> DataFrame:
    """Compute the share of people who started a multi-dose series but never got its final dose.

    People are attributed to the state and year of their first dose. The final dose counts
    regardless of where or when it was given.
    """
    first_dose = when(
        col("dose_no") == 1, struct("ano", "mes", "record_id", "state_id")
    )
    is_final_dose = col("dose_no") == col("series_doses")
    n_started = count("*")
    n_completed = count_if("completed")
    return (
        _get_series_doses(records, vaccines)
        .groupBy("patient_id", "vaccine")
        .agg(
            F.min(first_dose).alias("start"), bool_or(is_final_dose).alias("completed")
        )
        .filter(col("start").isNotNull())
        .groupBy("start.state_id", "start.ano", "vaccine")
        .agg(
            n_started.alias("n_started"),
            n_completed.alias("n_completed"),
            ((n_started - n_completed) / n_started).alias("dropout"),
        )
    )


def compute_series_coverage(
    records: DataFrame,
    vaccines: DataFrame,
    series_targets: DataFrame,
    municipalities: DataFrame,
) -> DataFrame:
    """Compute the ratio of people with every dose of a multi-dose series to those due to finish it.

    Only a patient's earliest record of each dose counts. The latest of those, by reporting period
    and then record id, determines the municipality and year of completion.
    """
    coverage_keys = ["mun_code", "ano", "vaccine"]
    series_keys = ["patient_id", "vaccine", "series_doses"]
    completions = (
        _get_series_doses(records, vaccines)
        .filter(col("dose_no").between(1, col("series_doses")))
        .groupBy(*series_keys, "dose_no")
        .agg(F.min(struct("ano", "mes", "record_id", "mun_code")).alias("dose"))
        .groupBy(*series_keys)
        .agg(F.max("dose").alias("last"), count("*").alias("n_doses"))
        .filter(col("n_doses") == col("series_doses"))
        .groupBy("last.mun_code", "last.ano", "vaccine")
        .agg(count("*").alias("n_completed"))
    )
    n_completed = zeroifnull("n_completed")
    return (
        series_targets.groupBy(*coverage_keys)
        .agg(F.sum("people").alias("people_due"))
        .join(vaccines.filter(col("series_doses") > 1), "vaccine", "left_semi")
        .join(municipalities, "mun_code", "left_semi")
        .join(completions, coverage_keys, "left")
        .select(*coverage_keys, n_completed.alias("n_completed"), "people_due")
        .withColumn("coverage", safe_divide(col("n_completed"), col("people_due")))
    )


def count_short_intervals(records: DataFrame, vaccines: DataFrame) -> DataFrame:
    """Count the intervals between consecutive doses that are shorter than the vaccine's minimum.

    An early dose counts towards coverage but may not protect. Each interval is measured between a
    patient's earliest records of the two doses and attributed to the later dose's state and year.
    """
    series_keys = ["patient_id", "vaccine"]
    dose_no = col("dose_no")
    earliest_record = F.min(struct("applied_on", "record_id", "state_id", "ano"))
    # The aggregation leaves one row per dose number, so each window partition is small.
    previous_dose_window = (
        Window.partitionBy(*series_keys).orderBy(dose_no).rangeBetween(-1, -1)
    )
    interval_days = datediff(
        "dose.applied_on", F.max("dose.applied_on").over(previous_dose_window)
    )
    n_too_soon = count_if(col("days") < col("min_gap_days"))
    return (
        _get_series_doses(records, vaccines.dropna(subset=["min_gap_days"]))
        .filter(dose_no.between(1, col("series_doses")) & col("applied_on").isNotNull())
        .groupBy(*series_keys, dose_no, "min_gap_days")
        .agg(earliest_record.alias("dose"))
        .withColumn("days", interval_days)
        .dropna(subset=["days"])
        .groupBy("dose.state_id", "dose.ano", "vaccine")
        .agg(
            count("*").alias("n_intervals"),
            n_too_soon.alias("n_too_soon"),
            (n_too_soon / count("*")).alias("share_too_soon"),
        )
    )


def _get_series_doses(records: DataFrame, vaccines: DataFrame) -> DataFrame:
    multi_dose_vaccines = vaccines.filter(col("series_doses") > 1).drop("vaccine_name")
    return lookup_join(
        filter_patient_doses(records),
        multi_dose_vaccines,
        ["vaccine"],
        spread_by=["record_id"],
    )


def _patient_sketch_agg() -> Column:
    return hll_sketch_agg("patient_id", SKETCH_PRECISION)
