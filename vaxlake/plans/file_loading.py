"""Load published dose files into tables, and compute coverage and dose rates from them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, nvl, when

from vaxlake import layout
from vaxlake.analysis.coverage import coverage_ratio, aggregate_target_populations
from vaxlake.analysis.totals import aggregate_doses, compute_rates_same_year
from vaxlake.cleaning.doses import validate_records, flag_trusted, filter_rejected
from vaxlake.ingestion.dose_files import (
    build_load_report,
    loaded,
    build_member_report,
    filter_quarantined,
    parse_typed_records,
)
from vaxlake.operators.ordering import top_n_per_group
from vaxlake.plans.dose_ingestion import ingest_datasets
from vaxlake.plans.landing import landed_files
from vaxlake.plans.population import land_responses, promote_landed
from vaxlake.sources.archives import read_blocks, rename_columns, split_records
from vaxlake.sources.lake import Lake
from vaxlake.sources.web import WebClient
from vaxlake.workspace import cached, run_concurrently, scratch_tables

# Maps source header names to the column names expected by `dose_files`.
ColumnMapping = Mapping[str, str] | None


def load_files(
    lake: Lake, files: DataFrame, column_mapping: ColumnMapping = None
) -> DataFrame:
    """Overwrite the file records and quarantine tables, then write and return a per-file report.

    `files` has a `url` and either a `payload` or a `path`. Each record is parsed and cast once.
    Report counts come from the written tables, so they also serve as a completeness check.
    """
    blocks = rename_columns(read_blocks(files), column_mapping)
    with scratch_tables(lake.spark) as persist:
        records = persist(parse_typed_records(blocks, ("url", "problem"), outer=True))
        # Skip rebalancing: each block comes from one monthly file, so it is mostly a single year.
        lake.write_all(
            {
                layout.FILE_RECORDS: loaded(records),
                layout.FILE_QUARANTINE: filter_quarantined(records),
            },
            rebalance=False,
        )
        file_statuses = records.filter(nvl("row_no", lit(1)) == 1).select(
            "url", "problem"
        )
        written_tables = lake.read(layout.FILE_RECORDS), lake.read(
            layout.FILE_QUARANTINE
        )
        lake.write(
            layout.LOAD_REPORT, build_load_report(file_statuses, *written_tables)
        )
    return lake.read(layout.LOAD_REPORT)


def load_members(lake: Lake, files: DataFrame, all_members: bool = True) -> DataFrame:
    """Load CSV archive members as text, regardless of schema, and return a per-member report.

    A member that can't be fully decompressed or fails its checksum is marked 'unreadable' and
    yields no records. Files that are not archives are skipped.
    """
    member_key = ["url", "member_pos"]
    problem = col("problem")
    outcome = when(problem == "damaged", "unreadable").otherwise(
        nvl(problem, lit("read"))
    )
    with cached(
        read_blocks(files, all_members=all_members).dropna(subset=member_key)
    ) as blocks:
        headers = blocks.filter(col("first_row_no") == 1).withColumn("outcome", outcome)
        records = split_records(blocks, member_key)
        lake.write_all({layout.MEMBER_HEADERS: headers, layout.MEMBER_RECORDS: records})
    return build_member_report(
        lake.read(layout.MEMBER_HEADERS), lake.read(layout.MEMBER_RECORDS)
    )


def clean_landed_files(
    lake: Lake, municipalities: DataFrame, column_mapping: ColumnMapping = None
) -> DataFrame:
    """Deduplicate and validate all landed dose files, then write and return the trusted records.

    A record may be published several times, e.g. in both a monthly and a yearly file. The highest
    revision is kept, with ties broken by the highest object key and row number.
    """
    file_keys = ("url", "object_key")
    newest_first = [desc("revision"), desc("object_key"), desc("row_no")]
    blocks = rename_columns(read_blocks(landed_files(lake), file_keys), column_mapping)
    # Give malformed records unique keys so they survive deduplication and one pass handles all rows.
    is_malformed = col("reason").isNotNull()
    malformed_keys = {
        f"unfit_{name}": when(is_malformed, col(name))
        for name in ("object_key", "row_no")
    }
    records = parse_typed_records(blocks, file_keys).withColumns(malformed_keys)
    deduplicated = top_n_per_group(
        records, ["record_id", *malformed_keys], newest_first
    ).drop(*malformed_keys)
    validated = validate_records(deduplicated, municipalities).drop(
        "state_id", "code_status", "n_problems"
    )
    flagged = flag_trusted(validated, ~is_malformed)
    with lake.write_marked(layout.LANDED_DOSES, flagged, "is_trusted") as untrusted:
        lake.write_all(
            {
                layout.LANDED_REJECTS: filter_rejected(loaded(untrusted)),
                layout.LANDED_QUARANTINE: filter_quarantined(untrusted),
            }
        )
    return lake.read(layout.LANDED_DOSES)


def publish_file_coverage(
    lake: Lake, targets: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Write and return coverage by vaccine, using the records written by `clean_landed_files`."""
    keys = ["mun_code", "ano", "vaccine"]
    coverage = (
        aggregate_target_populations(targets, municipalities, ["vaccine"])
        .join(aggregate_doses(lake.read(layout.LANDED_DOSES), keys), keys, "left")
        .fillna(0, ["n_records", "doses"])
        .withColumn("coverage", coverage_ratio())
    )
    lake.write(layout.FILE_COVERAGE, coverage)
    return lake.read(layout.FILE_COVERAGE)


def catalog_to_coverage(
    lake: Lake,
    web: WebClient,
    catalog_responses: DataFrame,
    targets: DataFrame,
    municipalities: DataFrame,
    column_mapping: ColumnMapping = None,
) -> DataFrame:
    """Run the end-to-end pipeline: ingest the catalog's files, clean them, and publish coverage."""
    ingest_datasets(lake, web, catalog_responses)
    clean_landed_files(lake, municipalities, column_mapping)
    return publish_file_coverage(lake, targets, municipalities)


def publish_dose_rates(
    lake: Lake,
    web: WebClient,
    catalog_responses: DataFrame,
    population_responses: DataFrame,
    municipalities: DataFrame,
    code_field: str = "code",
    value_field: str = "value",
    column_mapping: ColumnMapping = None,
) -> DataFrame:
    """Ingest the dose and population sources, then write and return doses per thousand inhabitants."""

    def prepare_doses() -> DataFrame:
        ingest_datasets(lake, web, catalog_responses)
        return clean_landed_files(lake, municipalities, column_mapping)

    def prepare_population() -> DataFrame:
        land_responses(lake, population_responses)
        promote_landed(
            lake, municipalities, code_field=code_field, value_field=value_field
        )
        return lake.read(layout.TRUSTED_POPULATION)

    records, estimates = run_concurrently(
        lake.spark, [prepare_doses, prepare_population]
    )
    lake.write(layout.DOSE_RATES, compute_rates_same_year(records, estimates))
    return lake.read(layout.DOSE_RATES)
