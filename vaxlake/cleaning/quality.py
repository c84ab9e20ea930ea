"""Report data quality issues in the dose feed and their sources."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lead,
    length,
    lit,
    when,
    year,
    zeroifnull,
)
from pyspark.sql.types import StringType

from vaxlake.cleaning.doses import reporting_delay
from vaxlake.functions.numbers import month_start_date, month_index
from vaxlake.functions.text import strip
from vaxlake.operators.frequencies import value_frequencies
from vaxlake.operators.joins import lookup_join, skew_join
from vaxlake.workspace import materialize

REPORTING_START = date(2020, 1, 1)
REPORTING_END = date(2025, 12, 31)

# Records that match on these columns describe the same dose.
DUPLICATE_DOSE_KEY = ["patient_id", "vaccine", "dose_no", "applied_on"]


def profile_table(df: DataFrame) -> DataFrame:
    """Profile each column's nulls, distinct values and top frequency, plus string blanks and length.

    Columns of the same type are profiled together, which avoids casting to string and conflating
    distinct values. Each type requires a scan of its own columns, so `df` should be a stored table.
    """
    n_rows, positions_by_type = df.count(), {}
    for position, field in enumerate(df.schema):
        positions_by_type.setdefault(field.dataType, []).append(position)
    dfs_by_type = (
        df.select(*(df[i] for i in positions))
        for positions in positions_by_type.values()
    )
    return reduce(
        DataFrame.union,
        (_profile_columns(typed_df, n_rows) for typed_df in dfs_by_type),
    )


def _profile_columns(df: DataFrame, n_rows: int) -> DataFrame:
    value, count = col("value"), col("count")
    is_string = df.schema[0].dataType == StringType()
    string_value = value if is_string else lit(None).cast("string")
    # Add a zero-count row per column so that an empty table still gets a profile.
    zero_counts = df.sparkSession.range(0, len(df.columns), numPartitions=1).select(
        col("id").cast("int").alias("position"), lit(0).alias("count")
    )

    def count_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, count)))

    return (
        value_frequencies(df, n_rows)
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            lit(df.columns)[col("position")].alias("column_name"),
            F.sum(count).alias("n_rows"),
            count_rows_where(value.isNull()).alias("n_null"),
            F.count(value).alias("n_distinct"),
            zeroifnull(F.max(when(value.isNotNull(), count))).alias("top_count"),
            when(lit(is_string), count_rows_where(strip(string_value) == "")).alias(
                "n_blank"
            ),
            F.max(length(string_value)).alias("max_length"),
        )
        .drop("position")
    )


def score_facilities(validated: DataFrame, facilities: DataFrame) -> DataFrame:
    """Compute each facility's rejection rate, correction count and median reporting delay in days."""
    # Delays are whole days, so even the busiest facility aggregates to a small histogram.
    delay_histogram = validated.groupBy(
        "facility_id", reporting_delay().alias("delay")
    ).agg(
        F.count("*").alias("n_records"),
        count_if(col("revision") > 1).alias("n_corrected"),
        F.count("problem").alias("n_rejected"),
    )
    count_cols = ["n_records", "n_corrected", "n_rejected"]
    scores = delay_histogram.groupBy("facility_id").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        (F.sum("n_rejected") / F.sum("n_records")).alias("rejected_share"),
        F.percentile("delay", 0.5, col("n_records")).alias("median_delay"),
    )
    return scores.join(facilities, "facility_id", "left").select(
        "facility_id", "facility_name", *count_cols, "rejected_share", "median_delay"
    )


def find_duplicate_doses(records: DataFrame) -> DataFrame:
    """Find records that duplicate a dose entered under a lower id, reported as `original_id`."""
    administered = records.filter(col("doses") > 0).dropna(subset=DUPLICATE_DOSE_KEY)
    entries = materialize(
        administered.select("record_id", "mun_code", *DUPLICATE_DOSE_KEY)
    )
    duplicate_groups = materialize(
        entries.groupBy(*DUPLICATE_DOSE_KEY)
        .agg(F.min("record_id").alias("original_id"), F.count("*").alias("n_entries"))
        .filter(col("n_entries") > 1)
    )
    return (
        skew_join(
            entries, duplicate_groups, DUPLICATE_DOSE_KEY, spread_by=["record_id"]
        )
        .filter(col("record_id") != col("original_id"))
        .select("record_id", "original_id", "n_entries", "mun_code")
    )


def count_quality_warnings(
    records: DataFrame, vaccines: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Count, per state and year, the data quality issues that don't cause a record to be rejected.

    Validation rejects only records whose doses can't be attributed to a municipality and period.
    These lesser issues still distort the metrics by vaccine, series, date or facility.
    """
    series_lengths = vaccines.select("vaccine", "series_doses")
    known_facilities = facilities.select("facility_id", lit(True).alias("is_listed"))
    enriched = lookup_join(
        records, series_lengths, ["vaccine"], "left", spread_by=["record_id"]
    )
    enriched = lookup_join(
        enriched, known_facilities, ["facility_id"], "left", spread_by=["record_id"]
    )
    applied_on = col("applied_on")
    warning_conditions = {
        "n_unlisted_vaccine": col("series_doses").isNull(),
        "n_outside_series": ~col("dose_no").between(1, col("series_doses")),
        "n_unlisted_facility": col("is_listed").isNull(),
        "n_undated": applied_on.isNull(),
        "n_after_arrival": applied_on > col("received_at").cast("date"),
        "n_outside_period": (year(applied_on) != col("ano"))
        | (F.month(applied_on) != col("mes")),
    }
    return enriched.groupBy("state_id", "ano").agg(
        F.count("*").alias("n_records"),
        *(
            count_if(condition).alias(name)
            for name, condition in warning_conditions.items()
        ),
    )


def find_reporting_gaps(
    records: DataFrame,
    municipalities: DataFrame,
    start: date = REPORTING_START,
    end: date = REPORTING_END,
    min_months: int = 3,
) -> DataFrame:
    """Find gaps of at least `min_months` consecutive months in which a municipality has no records.

    Gaps are measured between reported months, so no calendar table is needed. Every municipality
    gets a sentinel row for the month before `start`, which also covers those that never reported.
    """
    start_month, end_month = (
        month_index(lit(bound.year), lit(bound.month)) for bound in (start, end)
    )
    month = col("month")
    reported_months = (
        records.select("mun_code", month_index(col("ano"), col("mes")).alias("month"))
        .filter(month.between(start_month, end_month))
        .unionByName(
            municipalities.select("mun_code", (start_month - 1).alias("month"))
        )
        .distinct()
    )
    next_reported_month = lead(month).over(
        Window.partitionBy("mun_code").orderBy(month)
    )
    gap_length = col("resumed") - month - 1
    return (
        reported_months.withColumn(
            "resumed", coalesce(next_reported_month, end_month + 1)
        )
        .filter(gap_length >= min_months)
        .select(
            "mun_code",
            month_start_date(month + 1).alias("first_month"),
            month_start_date(col("resumed") - 1).alias("last_month"),
            gap_length.cast("int").alias("n_months"),
        )
    )


def compute_delay_quantiles(
    records: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute reporting delay percentiles (`p50`, `p90`, etc.) per state and year.

    Delays are whole days, so a histogram is both exact and smaller than a quantile sketch.
    """
    state_window = Window.partitionBy("state_id", "ano")
    scaled_cumulative_count = col("arrived") * 100
    return (
        records.groupBy("state_id", "ano", reporting_delay().alias("delay"))
        .count()
        .dropna(subset=["delay"])
        .withColumn("n", F.sum("count").over(state_window))
        .withColumn("arrived", F.sum("count").over(state_window.orderBy("delay")))
        .groupBy("state_id", "ano", "n")
        .agg(
            *(
                F.min(
                    when(scaled_cumulative_count >= col("n") * percentile, col("delay"))
                ).alias(f"p{percentile}")
                for percentile in percentiles
            )
        )
    )
