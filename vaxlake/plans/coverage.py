"""Publish coverage to the refined layer, refresh it incrementally, and export it for health managers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from vaxlake import layout
from vaxlake.analysis.coverage import COVERAGE_TARGET, compute_coverage
from vaxlake.analysis.priorities import get_lowest_coverage
from vaxlake.analysis.totals import GRAIN, aggregate_doses
from vaxlake.cleaning.doses import (
    validate_records,
    get_latest_versions,
    normalize_vaccine,
    aggregate_trusted_doses,
)
from vaxlake.functions.delimited import LINE_END, QUOTE
from vaxlake.plans.ledgers import IdRanges, detect_changes
from vaxlake.plans.steps import begin_rebuild, run_step
from vaxlake.sources.csv_files import write_csv
from vaxlake.sources.folders import Folder
from vaxlake.sources.lake import Lake
from vaxlake.sources.tables import create_literal_table
from vaxlake.sources.web import DEFAULT_YEAR
from vaxlake.workspace import cached, run_concurrently

DEFAULT_COUNT = 20

_KEY_COLUMNS = ["mun_code", "ano"]

EXPORT_COLUMNS = {
    "mun_code": "string",
    "ano": "int",
    "mun_name": "string",
    "doses": "bigint",
    "population": "bigint",
    "coverage": "double",
}


def find_lowest_coverage(
    feed: DataFrame,
    targets: DataFrame,
    municipalities: DataFrame,
    year: int = DEFAULT_YEAR,
    count: int = DEFAULT_COUNT,
    target: float = COVERAGE_TARGET,
) -> DataFrame:
    """Return the `count` municipalities with the lowest coverage in `year` and their dose shortfall."""
    totals = aggregate_trusted_doses(feed, municipalities, year=year)
    return find_lowest_coverage_from_trusted(
        totals, targets, municipalities, year, count, target
    )


def find_lowest_coverage_from_trusted(
    records: DataFrame,
    targets: DataFrame,
    municipalities: DataFrame,
    year: int = DEFAULT_YEAR,
    count: int = DEFAULT_COUNT,
    target: float = COVERAGE_TARGET,
) -> DataFrame:
    """Like `find_lowest_coverage`, but take trusted records instead of the raw feed."""
    in_year = col("ano") == year
    coverage = compute_coverage(
        records.filter(in_year), targets.filter(in_year), municipalities
    )
    return get_lowest_coverage(coverage, municipalities, count, target)


def publish_coverage(
    lake: Lake,
    feed: DataFrame,
    targets: DataFrame,
    municipalities: DataFrame,
    year: int | None = None,
) -> DataFrame:
    """Rebuild trusted dose totals from the full feed, then write and return coverage.

    If `year` is given, only that year's coverage partition is overwritten. Use `refresh_coverage`
    for subsequent incremental updates.
    """
    validated = validate_records(get_latest_versions(feed), municipalities)
    return _publish(
        lake, _compute_contributions(validated), targets, municipalities, year
    )


def publish_coverage_from_trusted(
    lake: Lake, targets: DataFrame, municipalities: DataFrame, year: int | None = None
) -> DataFrame:
    """Like `publish_coverage`, but read the trusted dose table instead of the raw feed."""
    # Rejected records add no doses, but must still supersede late-arriving lower revisions.
    rejected = lake.read(layout.REJECTED_DOSES).select("record_id", "revision")
    records = read_trusted_records(lake).unionByName(rejected, allowMissingColumns=True)
    return _publish(lake, records, targets, municipalities, year)


def read_trusted_records(lake: Lake) -> DataFrame:
    """Read the trusted dose table. Raise if it is missing, which would otherwise look like zero doses."""
    if not lake.last_partition(layout.MERGE_LOG):
        raise LookupError(f"no trusted dose table has been built in {lake.root.uri}")
    return lake.read(layout.TRUSTED_DOSES)


def refresh_coverage(
    lake: Lake, batch: DataFrame, targets: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Apply an incremental batch to the published coverage and return the restated rows.

    The full feed is not rescanned: a ledger tracks each record's contribution so that a correction
    can retract it. Duplicates and lower revisions are ignored, so replaying a batch is idempotent.
    Years present in `targets` take their rows and denominators from it, including for previously
    loaded doses; other years keep theirs. Inserted rows have a null `doses_before`, and deleted
    rows have a null `doses`.
    """

    def find_changes(step: int) -> DataFrame:
        newer_versions = detect_changes(lake, layout.CONTRIBUTIONS, batch, step)
        return _compute_contributions(validate_records(newer_versions, municipalities))

    def apply_changes(step: int, changes: DataFrame) -> DataFrame:
        write_ledger = partial(lake.fill_partitions, layout.CONTRIBUTIONS, changes)
        write_deltas = partial(
            lake.write_partition, layout.DOSE_TOTALS, step, _compute_net_deltas(changes)
        )
        run_concurrently(lake.spark, [write_ledger, write_deltas])
        # Write the diff before the upsert, because a retry can't recompute it once it is applied.
        if not lake.has_partition(layout.RESTATEMENTS, step):
            coverage_diff = _find_changed_coverage(lake, targets, municipalities)
            lake.write_partition(layout.RESTATEMENTS, step, coverage_diff)
        restated = lake.read_partition(layout.RESTATEMENTS, step)
        lake.upsert(
            layout.COVERAGE,
            _KEY_COLUMNS,
            restated,
            restated.dropna(subset=["doses"]),
            step,
        )
        return changes.agg(F.count("*").alias("n_changed_records"))

    first_uncommitted_step = lake.last_partition(layout.REFRESH_LOG) + 1
    run_step(
        lake,
        layout.CONTRIBUTION_CHANGES,
        layout.REFRESH_LOG,
        find_changes,
        apply_changes,
    )
    return lake.read(layout.RESTATEMENTS).filter(col("step") >= first_uncommitted_step)


def _publish(
    lake: Lake,
    records: DataFrame,
    targets: DataFrame,
    municipalities: DataFrame,
    year: int | None,
) -> DataFrame:
    step = begin_rebuild(lake, layout.REFRESH_LOG)

    def write_aggregates(contributions: DataFrame) -> None:
        totals = aggregate_doses(contributions.dropna(subset=["doses"])).withColumn(
            "step", lit(step)
        )
        lake.write(layout.DOSE_TOTALS, totals, rebalance=False)
        coverage = compute_coverage(
            lake.read(layout.DOSE_TOTALS), targets, municipalities
        )
        if year is None:
            lake.write(layout.COVERAGE, coverage)
        else:
            lake.write_partition(
                layout.COVERAGE, year, coverage.filter(col("ano") == year)
            )

    def write_ledger(contributions: DataFrame) -> None:
        lake.write(
            layout.CONTRIBUTIONS, IdRanges.of(contributions).place(contributions, step)
        )

    with cached(
        records.select("record_id", "revision", *GRAIN, "doses")
    ) as contributions:
        run_concurrently(
            lake.spark,
            [
                partial(write_ledger, contributions),
                partial(write_aggregates, contributions),
            ],
        )
    log_entry = create_literal_table(
        lake.spark, [(step, None)], layout.REFRESH_LOG.schema
    )
    lake.write_partition(layout.REFRESH_LOG, step, log_entry)
    if year is None:
        return lake.read(layout.COVERAGE)
    return lake.read_partition(layout.COVERAGE, year)


def _compute_contributions(validated: DataFrame) -> DataFrame:
    """Normalize `vaccine` and set `doses` to null for rejected versions."""
    doses = when(col("problem").isNull(), col("doses"))
    return validated.withColumns({"doses": doses, "vaccine": normalize_vaccine()})


def _compute_net_deltas(changes: DataFrame) -> DataFrame:
    additions = changes.select(*GRAIN, "doses", lit(1).alias("n_records"))
    retractions = changes.select("previous.*").select(*GRAIN, -col("doses"), lit(-1))
    sums = [F.sum(name).alias(name) for name in ("doses", "n_records")]
    return (
        additions.union(retractions).dropna(subset=["doses"]).groupBy(*GRAIN).agg(*sums)
    )


def _find_changed_coverage(
    lake: Lake, targets: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Recompute coverage from the stored totals and return rows that differ from the published table."""
    published = lake.read(layout.COVERAGE)
    target_columns = [*_KEY_COLUMNS, "population"]
    other_years = published.join(targets.select("ano").distinct(), "ano", "left_anti")
    effective_targets = targets.select(target_columns).union(
        other_years.select(target_columns)
    )
    compared_values = struct("state_id", "doses", "population", "coverage")
    return (
        compute_coverage(
            lake.read(layout.DOSE_TOTALS), effective_targets, municipalities
        )
        .join(
            published.select(*_KEY_COLUMNS, compared_values.alias("before")),
            _KEY_COLUMNS,
            "full",
        )
        .filter(~compared_values.eqNullSafe(col("before")))
        .withColumns(
            {f"{name}_before": col("before")[name] for name in ("doses", "coverage")}
        )
    )


def export_csv(coverage: DataFrame, municipalities: DataFrame, folder: str) -> None:
    """Export coverage with municipality names as CSV, overwriting only its `ano=<year>` partitions."""
    enriched = coverage.join(municipalities.select("mun_code", "mun_name"), "mun_code")
    write_csv(enriched.select(*EXPORT_COLUMNS), Folder(coverage.sparkSession, folder))


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `export_csv`, failing on any malformed record."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in EXPORT_COLUMNS.items()
    )
    reader = spark.read.options(
        header=True, escape=QUOTE, lineSep=LINE_END, multiLine=True
    )
    return reader.csv(folder, schema, mode="FAILFAST").select(*EXPORT_COLUMNS)
