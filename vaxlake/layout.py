"""Paths, schemas and partitioning of everything the jobs store in the data lake.

raw/      files as published, under `ano=<year>` folders
trusted/  typed, cleaned records, with rejected records in separate tables
refined/  metrics for health managers
models/   fitted models
control/  manifests, reports and checkpoints used to resume an interrupted job
"""

from vaxlake.sources.lake import Table
from vaxlake.sources.tables import SCHEMAS

RAW = "raw"
POPULATION_FILES = "raw/ibge/populacao"
RISK_MODELS = "models/risk"
DOWNLOAD_RECEIPTS = "control/downloads"
STREAM_PROGRESS = "control/streams"

# Ingestion runs.
DATASET_REPORTS = Table(
    "control/datasets",
    "run int, dataset string, ano int, route string, n_resources int",
    ("run",),
)
DISCOVERY_PROBLEMS = Table(
    "control/discovery_problems",
    "run int, dataset string, url string, problem string",
    ("run",),
)
MANIFESTS = Table(
    "control/manifests",
    """run int, dataset string, seq int, name string, url string, object_key string, status string,
    size bigint, sha256 string, error string, landed_in int""",
    ("run",),
)
REQUEST_OUTCOMES = Table(
    "control/requests",
    """run int, request_id bigint, dataset string, ano int, outcome string, failed_url string,
    n_resources int, n_selected int, n_failed int, n_keys int""",
    ("run",),
)
POPULATION_REPORTS = Table(
    "control/population_responses",
    "run int, response_id bigint, ano int, outcome string, n_records bigint, header string",
    ("run",),
)

# Records from the published dose files.
_FILE_RECORD_SCHEMA = """url string, row_no bigint, record_id bigint, revision bigint, mun_raw string,
    mun_name string, ano bigint, mes bigint, vaccine string, age_band string, doses bigint,
    applied_on date, dose_no int, sex string, facility_id bigint, lot string, notes string"""
_QUARANTINE_SCHEMA = "url string, row_no bigint, reason string, record string"

FILE_RECORDS = Table("trusted/files/records", _FILE_RECORD_SCHEMA, ("ano",))
FILE_QUARANTINE = Table("trusted/files/quarantine", _QUARANTINE_SCHEMA)
LOAD_REPORT = Table(
    "control/file_loads",
    "url string, outcome string, n_loaded bigint, n_quarantined bigint, doses bigint",
)
LANDED_DOSES = Table(
    "trusted/landed/doses",
    f"object_key string, {_FILE_RECORD_SCHEMA}, mun_code string",
    ("ano",),
)
LANDED_REJECTS = Table(
    "trusted/landed/rejected",
    f"object_key string, {_FILE_RECORD_SCHEMA}, problem string",
)
LANDED_QUARANTINE = Table(
    "trusted/landed/quarantine", f"object_key string, {_QUARANTINE_SCHEMA}"
)
MEMBER_RECORDS = Table(
    "trusted/members/records",
    "url string, member_pos int, row_no bigint, fields array<string>",
)
MEMBER_HEADERS = Table(
    "trusted/members/headers",
    "url string, member_pos int, member string, outcome string, header array<string>",
)

# Records from the dose feed. Within a month, a `segment` partition holds records that arrived
# together from one id range, or a few sparse ones, so a correction rewrites only those records.
# The index maps each record to its partition.
_FEED_RECORD_SCHEMA = SCHEMAS["dose_records"]
_LEDGER_PARTITION_SCHEMA = "range_bits int, id_range bigint, step int"
_LEDGER_PARTITIONS = ("range_bits", "id_range", "step")
_RESOLVED_RECORD_SCHEMA = f"{_FEED_RECORD_SCHEMA}, mun_code string, state_id bigint"

TRUSTED_DOSES = Table(
    "trusted/doses",
    f"{_RESOLVED_RECORD_SCHEMA}, segment string",
    ("ano", "mes", "segment"),
)
REJECTED_DOSES = Table(
    "trusted/doses_rejected",
    f"{_FEED_RECORD_SCHEMA}, problem string, received_year int, segment string",
    ("received_year", "segment"),
)
_INDEX_ENTRY_SCHEMA = """record_id bigint, revision int, ano int, mes int, received_year int,
    segment string, doses bigint"""
DOSE_INDEX = Table(
    "control/dose_index",
    f"{_INDEX_ENTRY_SCHEMA}, {_LEDGER_PARTITION_SCHEMA}",
    _LEDGER_PARTITIONS,
)
PARTITION_COUNTS = Table(
    "control/dose_partitions", "ano int, mes int, n_records bigint"
)
DOSE_TOTALS = Table(
    "trusted/dose_totals",
    """step int, mun_code string, ano int, mes int, vaccine string, age_band string, doses bigint,
    n_records bigint""",
    ("step",),
)
DOSE_CHANGES = Table(
    "trusted/dose_changes",
    f"""{_LEDGER_PARTITION_SCHEMA}, delivery string, {_RESOLVED_RECORD_SCHEMA}, problem string, received_year int,
    previous struct<{_INDEX_ENTRY_SCHEMA}>""",
    ("step",),
)
MERGE_LOG = Table(
    "control/dose_merges",
    """step int, delivery string, n_inserted bigint, n_updated bigint, n_deleted bigint,
    n_rows bigint, doses bigint""",
    ("step",),
)

# Population.
TRUSTED_POPULATION = Table(
    "trusted/population",
    "mun_code string, ano int, population bigint, response_id bigint",
    ("ano",),
)
POPULATION_QUARANTINE = Table(
    "trusted/population_quarantine",
    "response_id bigint, ano int, pos int, code string, value string, code_status string",
    ("ano",),
)
POPULATION_VERDICTS = Table(
    "control/population_records",
    """response_id bigint, row_no int, ano int, code string, name string, mun_code string,
    population bigint, verdict string""",
    ("ano",),
)

# Coverage. The contributions ledger tracks what each record adds to the dose totals. Every refresh
# appends its signed deltas to those totals.
_COVERAGE_SCHEMA = """mun_code string, ano int, state_id bigint, doses bigint, population bigint,
    coverage double"""
_RESTATEMENT_SCHEMA = f"{_COVERAGE_SCHEMA}, doses_before bigint, coverage_before double"

COVERAGE = Table("refined/coverage", _COVERAGE_SCHEMA, ("ano",))
RESTATEMENTS = Table(
    "refined/coverage_restatements", f"step int, {_RESTATEMENT_SCHEMA}", ("step",)
)
_CONTRIBUTION_SCHEMA = """record_id bigint, revision int, mun_code string, ano int, mes int,
    vaccine string, age_band string, doses bigint"""
CONTRIBUTIONS = Table(
    "control/coverage_contributions",
    f"{_CONTRIBUTION_SCHEMA}, {_LEDGER_PARTITION_SCHEMA}",
    _LEDGER_PARTITIONS,
)
CONTRIBUTION_CHANGES = Table(
    "control/coverage_changes",
    f"{_LEDGER_PARTITION_SCHEMA}, {_CONTRIBUTION_SCHEMA}, previous struct<{_CONTRIBUTION_SCHEMA}>",
    ("step",),
)
REFRESH_LOG = Table(
    "control/coverage_refreshes", "step int, n_changed_records bigint", ("step",)
)
FILE_COVERAGE = Table(
    "refined/file_coverage",
    """mun_code string, ano int, vaccine string, n_records bigint, doses bigint, population bigint,
    coverage double""",
    ("ano",),
)
CAMPAIGN_REPORT = Table(
    "refined/campaign_report",
    """mun_code string, ano int, mun_name string, state_id bigint, coverage double, dose_gap bigint,
    state_priority int, is_outlier boolean, first_vaccine string, first_age_band string,
    cluster int, probability double""",
    ("ano",),
)
DOSE_RATES = Table(
    "refined/dose_rates",
    """mun_code string, ano bigint, n_records bigint, doses bigint, population bigint,
    doses_per_1000 double""",
    ("ano",),
)
PEOPLE_SKETCHES = Table(
    "refined/people_sketches",
    "state_id bigint, ano int, mes int, n_records bigint, sketch binary",
    ("ano",),
)

# Streaming outputs. Each micro-batch writes one `batch` partition, which is overwritten on replay.
STREAMED_FILES = Table(
    "control/streamed_files", "batch bigint, url string, arrival bigint", ("batch",)
)
STREAMED_RECORDS = Table(
    "trusted/streamed/file_records",
    f"batch bigint, {_FILE_RECORD_SCHEMA}",
    ("batch", "ano"),
)
STREAMED_QUARANTINE = Table(
    "trusted/streamed/file_quarantine",
    f"batch bigint, {_QUARANTINE_SCHEMA}",
    ("batch",),
)
STREAMED_TOTALS = Table(
    "refined/streamed/month_totals",
    "batch bigint, ano bigint, mes bigint, n_files bigint, n_records bigint, doses bigint",
    ("batch",),
)
ACCEPTED_VERSIONS = Table(
    "trusted/streamed/accepted", f"batch bigint, {_RESOLVED_RECORD_SCHEMA}", ("batch",)
)
REJECTED_VERSIONS = Table(
    "trusted/streamed/rejected",
    f"batch bigint, {_FEED_RECORD_SCHEMA}, verdict string",
    ("batch",),
)
ARRIVAL_WINDOWS = Table(
    "refined/streamed/arrival_windows",
    "window_start date, state_id bigint, n_rows bigint, n_late bigint",
)
STREAMED_DOSE_DELTAS = Table(
    "trusted/streamed/dose_moves",
    "batch bigint, mun_code string, ano int, doses bigint",
    ("batch",),
)
STREAMED_COVERAGE = Table("refined/streamed/coverage", _COVERAGE_SCHEMA, ("ano",))
STREAMED_RESTATEMENTS = Table(
    "refined/streamed/coverage_restatements",
    f"batch bigint, {_RESTATEMENT_SCHEMA}",
    ("batch",),
)

# Models and their outputs.
SEGMENTS = Table("refined/segments", "mun_code string, cluster int, distance double")
SEGMENT_MODEL = Table(
    "models/segments",
    "means array<double>, spreads array<double>, centres array<array<double>>",
)
WATCH_LIST = Table(
    "refined/watch_list",
    """mun_code string, forecast_year int, coverage double, population bigint, probability double,
    people_at_risk double, priority int""",
    ("forecast_year",),
)


def model_versions(name: str) -> Table:
    """Return the metadata table for the saved versions of the risk model `name`."""
    schema = "version int, classifier string, settings string, test_year int, test_auc double"
    return Table(f"{RISK_MODELS}/{name}/versions", schema, ("version",))
