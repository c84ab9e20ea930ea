"""Command-line interface: one subcommand per job, plus `query` for the predefined queries."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc, max_by

from vaxlake import layout
from vaxlake.analysis.coverage import COVERAGE_TARGET
from vaxlake.models.kmeans import N_SEGMENTS
from vaxlake.models.profiles import build_profiles
from vaxlake.models.risk import CLASSIFIERS, build_examples
from vaxlake.plans import (
    campaign,
    coverage,
    dose_ingestion,
    file_loading,
    landing,
    population,
    risk,
    segments,
    trusted_doses,
)
from vaxlake.plans.setup import check_setup
from vaxlake.queries import all_queries
from vaxlake.queries.inputs import Inputs
from vaxlake.session import build_session
from vaxlake.sources.lake import Lake
from vaxlake.sources.web import (
    DEFAULT_YEAR,
    Endpoints,
    LiveWebClient,
    RecordedWebClient,
    WebClient,
)
from vaxlake.streaming import dose_feed, dose_files
from vaxlake.streaming.coverage import start_coverage_updates
from vaxlake.workspace import materialize


@dataclass(frozen=True)
class RunContext:
    """The Spark session and parsed arguments of a CLI run, plus objects derived from them."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def inputs(self) -> Inputs:
        return Inputs(self.spark, self._required("data"))

    @property
    def lake(self) -> Lake:
        return Lake(self.spark, self._required("lake"))

    @property
    def web(self) -> WebClient:
        endpoints = Endpoints(
            self.args.portal, self.args.statistics, self.args.dataset_prefix
        )
        if self.args.recorded:
            return RecordedWebClient(self.spark, self._required("data"), endpoints)
        return LiveWebClient(endpoints, self.args.connections)

    @property
    def mapping(self) -> dict[str, str]:
        pairs = [entry.rsplit("=", 1) for entry in self.args.rename or []]
        if any(len(pair) < 2 for pair in pairs):
            raise SystemExit("--rename takes THEIRS=OURS")
        return dict(pairs)

    def trusted_lake(self) -> Lake:
        if not self.lake.last_partition(layout.MERGE_LOG):
            raise SystemExit(
                "the lake has no trusted dose table yet: run `clean` or `merge` first"
            )
        return self.lake

    def published_coverage(self) -> DataFrame:
        if not self.lake.folder(layout.COVERAGE).exists():
            raise SystemExit("the lake has no coverage table yet: run `coverage` first")
        return self.lake.read(layout.COVERAGE)

    def examples(self) -> DataFrame:
        return materialize(
            build_examples(self.published_coverage(), self.inputs.municipalities)
        )

    def _required(self, name: str) -> str:
        if getattr(self.args, name) is None:
            raise SystemExit(f"this command needs --{name}")
        return getattr(self.args, name)


Command = Callable[[RunContext], DataFrame | None]
Option = tuple[str, dict]

_COMMANDS: dict[str, tuple[Command, tuple[Option, ...]]] = {}


def _option(flag: str, help_text: str, **kwargs) -> Option:
    return flag, {"help": help_text, **kwargs}


def _command(name: str, *options: Option) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


_COMMON_OPTIONS = (
    _option("--data", "folder of the input tables"),
    _option("--lake", "root folder of the lake"),
    _option(
        "--output",
        "write the result to this new folder as Parquet instead of printing it",
    ),
    _option("--show", "rows of the result to print", type=int, default=50),
)
_WEB_OPTIONS = (
    _option("--portal", "address of the open-data portal", default=Endpoints.portal),
    _option(
        "--statistics", "address of the statistics office", default=Endpoints.statistics
    ),
    _option(
        "--dataset-prefix",
        "a dataset's name, less its year",
        default=Endpoints.dataset_prefix,
    ),
    _option("--connections", "most requests at a time", type=int, default=8),
    _option("--recorded", "replay the traffic recorded in --data", action="store_true"),
)
_FIELD_OPTIONS = (
    _option(
        "--code-field", "key of the municipality code in an estimate", default="code"
    ),
    _option(
        "--value-field",
        "key of the number of inhabitants in an estimate",
        default="value",
    ),
)
_YEAR_OPTION = _option("--year", "the year", type=int, default=DEFAULT_YEAR)
_YEAR_FILTER_OPTION = _option("--year", "only this year", type=int)
_SLUG_OPTION = _option("--slug", "a dataset to take instead of the year's usual one")
_ALL_OPTION = _option(
    "--all", "start from all responses recorded in --data", action="store_true"
)
_RECHECK_OPTION = _option(
    "--recheck",
    "request finished files again, to find republished ones",
    action="store_true",
)
_RENAME_OPTION = _option(
    "--rename",
    "read a publisher's column as one of ours",
    action="append",
    metavar="THEIRS=OURS",
)
_TRUSTED_OPTION = _option(
    "--trusted",
    "start from the lake's trusted dose table, not the feed",
    action="store_true",
)


def _fetch_catalogs(run: RunContext) -> DataFrame:
    if run.args.all:
        return run.inputs.catalog_responses
    return run.web.catalogs(
        run.web.endpoints.request(run.spark, run.args.year, run.args.slug)
    )


def _fetch_populations(run: RunContext) -> DataFrame:
    if run.args.all:
        return run.inputs.population_responses
    return run.web.populations(run.web.endpoints.request(run.spark, run.args.year))


@_command("check", *_WEB_OPTIONS)
def _check_connectivity(run: RunContext) -> None:
    """Check that executors can write to the lake and reach both sources."""
    results = check_setup(run.lake, run.web).collect()
    for result in results:
        print(
            "ok    " if result.passed else "FAILED",
            result.location,
            f"({result.detail})",
        )
    if not all(result.passed for result in results):
        raise SystemExit(1)


@_command(
    "ingest-doses",
    _YEAR_OPTION,
    _SLUG_OPTION,
    _ALL_OPTION,
    _option(
        "--strict", "fail, landing nothing, unless all is listed", action="store_true"
    ),
    _RECHECK_OPTION,
    *_WEB_OPTIONS,
)
def _ingest_doses(run: RunContext) -> DataFrame:
    """Land monthly dose files in the raw layer. Run it again to resume."""
    args = run.args
    if args.all and args.strict:
        raise SystemExit("--strict is for one dataset; `ingest-requests` takes many")
    if args.all:
        return dose_ingestion.ingest_datasets(
            run.lake, run.web, _fetch_catalogs(run), args.recheck
        )
    ingest = (
        dose_ingestion.ingest_year_strictly
        if args.strict
        else dose_ingestion.ingest_year
    )
    try:
        return ingest(run.lake, run.web, args.year, args.slug, args.recheck)
    except dose_ingestion.DiscoveryError as exc:
        raise SystemExit(str(exc)) from exc


@_command("ingest-requests", _RECHECK_OPTION, *_WEB_OPTIONS)
def _ingest_requests(run: RunContext) -> DataFrame:
    """Process all ingestion requests in --data, skipping any whose discovery is incomplete."""
    requests = run.inputs.ingest_requests
    return dose_ingestion.ingest_requests(run.lake, run.web, requests, run.args.recheck)


@_command("ingest-population", _YEAR_OPTION, _ALL_OPTION, *_WEB_OPTIONS)
def _ingest_population(run: RunContext) -> DataFrame:
    """Land population estimates in the raw layer, as CSV."""
    if run.args.all:
        return population.land_responses(run.lake, run.inputs.population_responses)
    return population.ingest_year(run.lake, run.web, run.args.year)


@_command(
    "inspect",
    _option(
        "--year", "the year", type=int, default=dose_ingestion.DEFAULT_PREVIEW_YEAR
    ),
    _option("--position", "which of the monthly files, from 1", type=int, default=1),
    _option("--rows", "records to show", type=int, default=dose_ingestion.PREVIEW_ROWS),
    _SLUG_OPTION,
    *_WEB_OPTIONS,
)
def _inspect(run: RunContext) -> DataFrame:
    """Show the members, columns and first records of one monthly archive."""
    preview_args = run.args.year, run.args.position, run.args.rows, run.args.slug
    preview = materialize(
        dose_ingestion.preview_year(run.spark, run.web, *preview_args)
    )
    if error := preview.filter(col("kind") == "error").first():
        raise SystemExit(
            f"can't show file {run.args.position} of {error.dataset}: {error.value}"
        )
    return preview.orderBy(desc("kind"), "row_no", "pos")


@_command("audit")
def _audit(run: RunContext) -> DataFrame:
    """Read the landed dose files back, and list their sizes and checksums."""
    return landing.audit_raw_files(run.lake)


_RECORDED_OPTION = _option(
    "--recorded", "take the files from --data", action="store_true"
)


def _get_dose_files(run: RunContext) -> DataFrame:
    if run.args.recorded:
        return run.inputs.files()
    landed = landing.landed_files(run.lake)
    return landed.groupBy("url").agg(max_by("path", "run").alias("path"))


@_command("load-files", _RECORDED_OPTION, _RENAME_OPTION)
def _load_files(run: RunContext) -> DataFrame:
    """Load the landed dose files into one typed table, quarantining invalid records."""
    return file_loading.load_files(run.lake, _get_dose_files(run), run.mapping)


@_command(
    "load-members",
    _RECORDED_OPTION,
    _option("--first", "only each archive's first CSV", action="store_true"),
)
def _load_members(run: RunContext) -> DataFrame:
    """Store every CSV member of the landed archives as text."""
    return file_loading.load_members(run.lake, _get_dose_files(run), not run.args.first)


@_command(
    "file-coverage",
    _option(
        "--start",
        "the layer to start from",
        choices=["web", "raw", "trusted"],
        default="raw",
    ),
    _RENAME_OPTION,
    _YEAR_OPTION,
    _SLUG_OPTION,
    _ALL_OPTION,
    *_WEB_OPTIONS,
)
def _publish_file_coverage(run: RunContext) -> DataFrame:
    """Publish coverage by vaccine from the published dose files."""
    if run.args.start == "web":
        dose_ingestion.ingest_datasets(run.lake, run.web, _fetch_catalogs(run))
    if run.args.start != "trusted":
        file_loading.clean_landed_files(
            run.lake, run.inputs.municipalities, run.mapping
        )
    reference_tables = run.inputs.targets, run.inputs.municipalities
    return file_loading.publish_file_coverage(run.lake, *reference_tables)


@_command(
    "build-population",
    _option("--recorded", "take the responses from --data", action="store_true"),
    _YEAR_FILTER_OPTION,
    *_FIELD_OPTIONS,
)
def _build_population(run: RunContext) -> DataFrame:
    """Build the trusted population table from the landed estimates."""
    municipalities = run.inputs.municipalities
    year = run.args.year
    fields = run.args.code_field, run.args.value_field
    if not run.args.recorded:
        return population.promote_landed(run.lake, municipalities, year, *fields)
    responses = run.inputs.population_responses
    selected = responses if year is None else responses.filter(col("ano") == year)
    return population.build_trusted_population(
        run.lake, selected, municipalities, *fields
    )


@_command(
    "dose-rates",
    _YEAR_OPTION,
    _SLUG_OPTION,
    _ALL_OPTION,
    _RENAME_OPTION,
    *_FIELD_OPTIONS,
    *_WEB_OPTIONS,
)
def _build_dose_rates(run: RunContext) -> DataFrame:
    """Run all stages from the published sources to doses per thousand inhabitants."""
    tables = _fetch_catalogs(run), _fetch_populations(run), run.inputs.municipalities
    fields = run.args.code_field, run.args.value_field
    return file_loading.publish_dose_rates(
        run.lake, run.web, *tables, *fields, run.mapping
    )


@_command("clean")
def _clean(run: RunContext) -> DataFrame:
    """Rebuild the trusted and rejected dose tables from the full feed."""
    return trusted_doses.rebuild_dose_tables(
        run.lake, run.inputs.feed, run.inputs.municipalities
    )


@_command(
    "merge",
    _option("--name", "merge --data as one delivery of this name, not year by year"),
)
def _merge(run: RunContext) -> DataFrame:
    """Merge new, resent and corrected records into the trusted dose table."""
    tables = run.inputs.feed, run.inputs.municipalities
    if run.args.name is None:
        return trusted_doses.merge_by_arrival_year(run.lake, *tables)
    return trusted_doses.merge_delivery(run.lake, *tables, run.args.name)


@_command("coverage", _YEAR_FILTER_OPTION, _TRUSTED_OPTION)
def _publish_coverage(run: RunContext) -> DataFrame:
    """Publish coverage per municipality and year in the refined layer."""
    reference_tables = run.inputs.targets, run.inputs.municipalities
    if run.args.trusted:
        return coverage.publish_coverage_from_trusted(
            run.trusted_lake(), *reference_tables, run.args.year
        )
    return coverage.publish_coverage(
        run.lake, run.inputs.feed, *reference_tables, run.args.year
    )


@_command("report")
def _publish_report(run: RunContext) -> DataFrame:
    """Publish coverage, the models and the campaign report from the trusted dose table."""
    reference_tables = run.inputs.targets, run.inputs.municipalities
    report = campaign.publish_report(run.trusted_lake(), *reference_tables)
    return report.orderBy("state_id", asc_nulls_last("state_priority"))


@_command("refresh")
def _refresh(run: RunContext) -> DataFrame:
    """Apply the records in --data to the published coverage, and list what was restated."""
    tables = run.inputs.feed, run.inputs.targets, run.inputs.municipalities
    return coverage.refresh_coverage(run.lake, *tables)


@_command(
    "export",
    _option("folder", "where to write the yearly folders"),
    _YEAR_FILTER_OPTION,
)
def _export(run: RunContext) -> None:
    """Export the published coverage, with names, as CSV."""
    coverage_df = run.published_coverage()
    if run.args.year is not None:
        coverage_df = coverage_df.filter(col("ano") == run.args.year)
    coverage.export_csv(coverage_df, run.inputs.municipalities, run.args.folder)


@_command(
    "lowest",
    _YEAR_OPTION,
    _option(
        "--count", "municipalities to list", type=int, default=coverage.DEFAULT_COUNT
    ),
    _option("--target", "the coverage to reach", type=float, default=COVERAGE_TARGET),
    _TRUSTED_OPTION,
)
def _list_lowest_coverage(run: RunContext) -> DataFrame:
    """List the municipalities with the lowest coverage in a year."""
    reference_tables = run.inputs.targets, run.inputs.municipalities
    query_args = run.args.year, run.args.count, run.args.target
    if run.args.trusted:
        records = coverage.read_trusted_records(run.trusted_lake())
        return coverage.find_lowest_coverage_from_trusted(
            records, *reference_tables, *query_args
        )
    return coverage.find_lowest_coverage(
        run.inputs.feed, *reference_tables, *query_args
    )


@_command(
    "segment",
    _option("--clusters", "number of segments", type=int, default=N_SEGMENTS),
    _option(
        "--assign",
        "use the stored segments instead of fitting new ones",
        action="store_true",
    ),
)
def _segment(run: RunContext) -> DataFrame:
    """Segment the municipalities of the published coverage with K-Means."""
    profiles = build_profiles(run.published_coverage(), run.inputs.municipalities)
    if run.args.assign:
        return segments.assign(run.lake, profiles)
    return segments.publish_segments(run.lake, profiles, run.args.clusters)


@_command(
    "train",
    _option("--classifier", "kind of model", choices=CLASSIFIERS, default="forest"),
)
def _train(run: RunContext) -> DataFrame:
    """Train and store the forecasting model on the published coverage."""
    if not risk.train_forecaster(run.lake, run.examples(), run.args.classifier):
        raise SystemExit("the history must hold years both above and below the target")
    return run.lake.read(layout.model_versions(risk.FORECAST_MODEL)).select(
        "version", "classifier"
    )


@_command(
    "score",
    _option("--explain", "list each factor's contribution", action="store_true"),
)
def _score(run: RunContext) -> DataFrame:
    """Publish next year's watch list using the stored model."""
    if not run.lake.last_partition(layout.model_versions(risk.FORECAST_MODEL)):
        raise SystemExit("the lake has no forecasting model yet: run `train` first")
    examples = run.examples()
    watch_list = risk.publish_watch_list(run.lake, examples)
    if run.args.explain:
        return risk.explain_watch_list(run.lake, examples).orderBy(
            "priority", "factor_rank"
        )
    return watch_list.orderBy("priority")


@_command(
    "stream",
    _option(
        "job",
        "the stream to run",
        choices=["files", "validation", "arrivals", "coverage"],
    ),
    _option(
        "--interval", "keep running and look for data this often, such as '5 minutes'"
    ),
)
def _stream(run: RunContext) -> None:
    """Start or resume a stream. Without --interval, process the available data and stop."""
    inputs, interval = run.inputs, run.args.interval
    if run.args.job == "files":
        query = dose_files.start_file_loading(
            run.lake, inputs.stream("remote_files"), interval
        )
    elif run.args.job == "coverage":
        tables = inputs.stream("dose_records"), inputs.targets, inputs.municipalities
        query = start_coverage_updates(run.lake, *tables, interval)
    else:
        is_validation = run.args.job == "validation"
        start = (
            dose_feed.start_validation
            if is_validation
            else dose_feed.start_arrival_monitor
        )
        query = start(
            run.lake, inputs.stream("dose_records"), inputs.municipalities, interval
        )
    query.awaitTermination()


@_command(
    "query", _option("name", "see `queries`", choices=all_queries(), metavar="NAME")
)
def _query(run: RunContext) -> DataFrame:
    """Run a predefined query on the input tables."""
    return all_queries()[run.args.name](run.spark, run.inputs.data_dir)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vaxlake", description="Vaccination coverage on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        for flag, kwargs in (*options, *_COMMON_OPTIONS):
            subparser.add_argument(flag, **kwargs)
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in all_queries().items():
            print(f"{name:30}{query.__doc__}")
        return 0

    logging.basicConfig()
    logging.getLogger("vaxlake").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    result = handler(
        RunContext(SparkSession.getActiveSession() or build_session(), args)
    )
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)
    return 0
