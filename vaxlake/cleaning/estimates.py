"""Reduce the statistics office's records to one population estimate per municipality and year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, when

from vaxlake.cleaning.codes import resolve_codes
from vaxlake.functions.numbers import decimal_share, safe_divide
from vaxlake.functions.text import parse_integer
from vaxlake.operators.joins import skew_join
from vaxlake.operators.ordering import top_n_per_group


def resolve_estimates(records: DataFrame, municipalities: DataFrame) -> DataFrame:
    return resolve_codes(
        records, municipalities, "code", spread_by=["response_id", "pos"]
    )


def get_latest_estimates(resolved: DataFrame) -> DataFrame:
    """Return the latest estimate for each municipality and year.

    The latest record is used even if its value is non-numeric, such as '...'. That means the office
    has withdrawn the estimate, so `population` is null rather than an older or imputed value.
    """
    latest = top_n_per_group(
        resolved.filter(col("mun_code").isNotNull()),
        ["mun_code", "ano"],
        [desc("response_id"), desc("pos")],
    )
    population = parse_integer(col("value"), signed=False)
    return latest.select(
        "mun_code", "ano", population.alias("population"), "response_id"
    )


def classify_estimates(resolved: DataFrame) -> DataFrame:
    """Add each record's `population` and a `verdict` on how `get_latest_estimates` treats it.

    The verdict is 'unknown_code', 'replaced' (superseded by a later record), 'no_value' (latest but
    non-numeric) or 'ok'.
    """
    join_keys = ["mun_code", "ano"]
    ordering_key = struct("response_id", "pos")
    latest = resolved.groupBy(*join_keys).agg(F.max(ordering_key).alias("last"))
    verdict = (
        when(col("mun_code").isNull(), "unknown_code")
        .when(ordering_key != col("last"), "replaced")
        .when(col("population").isNull(), "no_value")
        .otherwise("ok")
    )
    return (
        skew_join(resolved, latest, join_keys, "left", spread_by=["response_id", "pos"])
        .withColumn("population", parse_integer(col("value"), signed=False))
        .withColumn("verdict", verdict)
        .drop("last")
    )


def find_implausible_changes(
    targets: DataFrame, estimates: DataFrame, tolerance: float = 0.25
) -> DataFrame:
    """Find population denominators whose relative year-over-year change exceeds `tolerance`.

    `series` identifies the source: the 'target' population or the total population 'estimate'.
    """
    population = col("population")
    previous = col("previous_population")
    target_totals = targets.groupBy("mun_code", "ano").agg(
        F.sum(population).alias("population")
    )
    denominators = target_totals.withColumn("series", lit("target")).unionByName(
        estimates.select(*target_totals.columns, lit("estimate").alias("series"))
    )
    previous_year_window = (
        Window.partitionBy("series", "mun_code").orderBy("ano").rangeBetween(-1, -1)
    )
    abs_change = F.abs(population.cast("decimal(20,0)") - previous)
    return (
        denominators.withColumn(
            "previous_population", F.max(population).over(previous_year_window)
        )
        .filter((previous > 0) & (abs_change > decimal_share(previous, tolerance)))
        .select("series", "mun_code", "ano", previous, population)
        .withColumn("ratio", safe_divide(population, previous))
    )
