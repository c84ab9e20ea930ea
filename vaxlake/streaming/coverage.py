"""Update coverage incrementally from a stream of records, duplicates and corrections.

A correction must retract its record's previous contribution, which no built-in aggregation can do.
The stream's state therefore stores each record's revision and contribution, in one entry per range
of consecutive IDs. Entries are bounded in size, and a micro-batch reads only those it touches.
"""

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vaxlake import layout
from vaxlake.analysis.coverage import coverage_ratio, compute_coverage
from vaxlake.cleaning.doses import validate_records
from vaxlake.operators.ordering import deduplicate_within_batches
from vaxlake.sources.lake import Lake
from vaxlake.streaming.runner import start_stream

# Each state entry accessed from Python costs milliseconds, so records are bucketed and processed
# as arrays. Bucketing by ranges of 4,096 consecutive IDs keeps recent records in few entries.
_RUN_BITS = 12

_COVERAGE_KEY = ["mun_code", "ano"]
_DELTA_SCHEMA = "mun_code string, ano int, doses bigint"


def start_coverage_updates(
    lake: Lake,
    feed: DataFrame,
    targets: DataFrame,
    municipalities: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts each micro-batch's changes into the streamed coverage table.

    The table is rebuilt from the stored deltas on every start, so new or revised targets apply.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        net_deltas_df = (
            batch_df.groupBy(*_COVERAGE_KEY)
            .agg(F.sum("doses").alias("doses"))
            .where("doses != 0")
        )
        lake.write_partition(layout.STREAMED_DOSE_DELTAS, batch_id, net_deltas_df)
        # A replayed batch that already wrote its restatements was included in the startup rebuild.
        if not lake.has_partition(layout.STREAMED_RESTATEMENTS, batch_id):
            _upsert_coverage_batch(lake, batch_id)

    last_batch_id = lake.last_partition(layout.STREAMED_RESTATEMENTS)
    next_batch_id = last_batch_id + lake.has_partition(
        layout.STREAMED_RESTATEMENTS, last_batch_id
    )
    prior_deltas_df = lake.read(layout.STREAMED_DOSE_DELTAS).where(
        col("batch") < next_batch_id
    )
    lake.write(
        layout.STREAMED_COVERAGE,
        compute_coverage(prior_deltas_df, targets, municipalities),
    )
    return start_stream(
        lake,
        "coverage",
        compute_dose_deltas(feed, municipalities),
        write_batch,
        interval,
    )


def compute_dose_deltas(feed: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return a stream of the signed `doses` deltas that new versions cause by municipality and year."""
    # A rejected version still supersedes earlier ones, so it is kept in state with zero doses.
    is_valid = col("problem").isNull()
    versions_df = validate_records(feed, municipalities).select(
        shiftright("record_id", _RUN_BITS).alias("entry"),
        "record_id",
        "revision",
        when(is_valid, col("mun_code")).otherwise("").alias("mun_code"),
        when(is_valid, col("ano")).otherwise(0).alias("ano"),
        when(is_valid, col("doses")).otherwise(0).alias("doses"),
    )
    grouped_versions = deduplicate_within_batches(
        versions_df, ["record_id"], "revision"
    ).groupBy("entry")
    return grouped_versions.applyInPandasWithState(
        _update_revision_state,
        _DELTA_SCHEMA,
        "versions binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _upsert_coverage_batch(lake: Lake, batch_id: int) -> None:
    net_deltas_df = lake.read_partition(
        layout.STREAMED_DOSE_DELTAS, batch_id
    ).withColumnRenamed("doses", "net")
    updated_coverage_df = (
        lake.read(layout.STREAMED_COVERAGE)
        .join(net_deltas_df, _COVERAGE_KEY)
        .withColumnsRenamed({"doses": "doses_before", "coverage": "coverage_before"})
        .withColumn("doses", col("doses_before") + col("net"))
        .withColumn("coverage", coverage_ratio())
    )
    lake.write_partition(layout.STREAMED_RESTATEMENTS, batch_id, updated_coverage_df)
    restated_df = lake.read_partition(layout.STREAMED_RESTATEMENTS, batch_id)
    lake.upsert(
        layout.STREAMED_COVERAGE, _COVERAGE_KEY, restated_df, restated_df, batch_id
    )


def _update_revision_state(
    key: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Keep each record's latest revision; yield deltas that add new ones and retract old ones."""
    previous = pa.ipc.deserialize_pandas(state.get[0]) if state.exists else None
    latest = previous
    for chunk in arrivals:
        candidates = pd.concat([latest, chunk.drop(columns="entry")])
        latest = candidates.sort_values("revision").drop_duplicates(
            "record_id", keep="last"
        )
    state.update((pa.ipc.serialize_pandas(latest, preserve_index=False).to_pybytes(),))

    deltas = latest
    if previous is not None:
        signed_versions = pd.concat([latest, previous.assign(doses=-previous["doses"])])
        deltas = signed_versions.drop_duplicates(["record_id", "revision"], keep=False)
    yield deltas.loc[deltas["doses"] != 0, ["mun_code", "ano", "doses"]]
