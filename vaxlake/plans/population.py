"""Land the yearly population estimates as CSV, and build the trusted population table."""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, regexp_extract

from vaxlake import layout
from vaxlake.cleaning.estimates import (
    resolve_estimates,
    get_latest_estimates,
    classify_estimates,
)
from vaxlake.ingestion.population import (
    convert_to_csv,
    validate_responses,
    extract_estimate_records,
    get_latest_responses,
    with_outcomes,
)
from vaxlake.sources.archives import Dialect, scan_csv
from vaxlake.sources.csv_files import overwrite_year_partitions, stage_texts
from vaxlake.sources.files import list_files
from vaxlake.sources.lake import STAGING_DIR, Lake, Table, partition_names
from vaxlake.sources.web import DEFAULT_YEAR, WebClient
from vaxlake.workspace import run_concurrently, scratch_tables

LANDED_DIALECT = Dialect(separator=",", encoding="utf-8")


def ingest_year(lake: Lake, web: WebClient, year: int = DEFAULT_YEAR) -> DataFrame:
    """Fetch and land one year's estimates, and return the outcome of each response."""
    return land_responses(
        lake, web.populations(web.endpoints.request(lake.spark, year))
    )


def land_responses(lake: Lake, responses: DataFrame) -> DataFrame:
    """Land the latest valid response per year and batch, then write and return all outcomes.

    A year with a valid response has its whole partition overwritten. Other years keep their files,
    so a failed fetch never deletes existing data. Each body is parsed once, by the task that stages
    its CSV; the files to keep are then selected and named by response id.
    """
    run_id = lake.last_partition(layout.POPULATION_REPORTS) + 1
    with (
        scratch_tables(lake.spark) as persist,
        (lake.root / STAGING_DIR).working_child(
            f"population-{uuid.uuid4().hex}"
        ) as staging_dir,
    ):
        outcomes = with_outcomes(
            persist(
                stage_texts(convert_to_csv(validate_responses(responses)), staging_dir)
            )
        )
        file_name = format_string("response_%d.csv", "response_id")
        selected_files = outcomes.filter(col("outcome") == "ok").withColumn(
            "name", file_name
        )
        overwrite_year_partitions(selected_files, lake.root / layout.POPULATION_FILES)
        lake.write_partition(layout.POPULATION_REPORTS, run_id, outcomes)
    return lake.read_partition(layout.POPULATION_REPORTS, run_id).drop("run")


def read_landed(lake: Lake, columns: Sequence[str]) -> DataFrame:
    """Read `columns` and the `ano` partition value of all landed records, including label rows."""
    return _read_landed_records(lake, columns).select("ano", *columns)


def promote_landed(
    lake: Lake,
    municipalities: DataFrame,
    year: int | None = None,
    code_field: str = "code",
    value_field: str = "value",
    name_field: str = "name",
) -> DataFrame:
    """Build the trusted population table from the raw layer only, for `year` or all landed years.

    Write and return a `verdict` for every landed record, so the load can be reconciled.
    """
    source_fields = {"code": code_field, "name": name_field, "value": value_field}
    # Skip the first record of each file, which holds labels rather than data.
    records = _read_landed_records(lake, list(source_fields.values()), year).filter(
        col("row_no") > 1
    )
    estimates = records.select(
        "response_id",
        "ano",
        (col("row_no") - 1).cast("int").alias("pos"),
        *(col(field).alias(name) for name, field in source_fields.items()),
    )
    landed_partitions = set((lake.root / layout.POPULATION_FILES).names())
    partitions = (
        landed_partitions if year is None else landed_partitions & {f"ano={year}"}
    )
    with scratch_tables(lake.spark) as persist:
        resolved = persist(resolve_estimates(estimates, municipalities))
        classified = classify_estimates(resolved).withColumnRenamed("pos", "row_no")
        _replace(
            lake,
            _build_trusted_tables(resolved) | {layout.POPULATION_VERDICTS: classified},
            partitions,
        )
    report = lake.read(layout.POPULATION_VERDICTS)
    return report if year is None else report.filter(col("ano") == year)


def build_trusted_population(
    lake: Lake,
    responses: DataFrame,
    municipalities: DataFrame,
    code_field: str = "code",
    value_field: str = "value",
) -> DataFrame:
    """Write and return population by municipality and year, quarantining unresolvable codes.

    As in the raw layer, only years with a valid response are overwritten.
    """
    with scratch_tables(lake.spark) as persist:
        latest_responses = get_latest_responses(persist(validate_responses(responses)))
        records = extract_estimate_records(latest_responses, code_field, value_field)
        partitions = partition_names(layout.TRUSTED_POPULATION, latest_responses)
        _replace(
            lake,
            _build_trusted_tables(persist(resolve_estimates(records, municipalities))),
            partitions,
        )
    return lake.read(layout.TRUSTED_POPULATION)


def _read_landed_records(
    lake: Lake, columns: Sequence[str], year: int | None = None
) -> DataFrame:
    folder = lake.root / layout.POPULATION_FILES
    files = list_files(
        lake.spark, folder if year is None else folder / f"ano={year}"
    ).select(
        "path",
        regexp_extract("path", r"/ano=([^/]*)/[^/]*\z", 1).try_cast("int").alias("ano"),
        regexp_extract("path", r"_(-?[0-9]+)\.csv\z", 1)
        .try_cast("bigint")
        .alias("response_id"),
    )
    return scan_csv(files, columns, files.columns, LANDED_DIALECT)


def _build_trusted_tables(resolved: DataFrame) -> dict[Table, DataFrame]:
    return {
        layout.TRUSTED_POPULATION: get_latest_estimates(resolved),
        layout.POPULATION_QUARANTINE: resolved.filter(col("mun_code").isNull()),
    }


def _replace(
    lake: Lake, dfs_by_table: dict[Table, DataFrame], partitions: set[str]
) -> None:
    writes = [
        partial(lake.replace_partitions, *table_and_df, partitions)
        for table_and_df in dfs_by_table.items()
    ]
    run_concurrently(lake.spark, writes)
