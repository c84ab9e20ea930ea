"""Maintain the trusted dose table through full rebuilds or incremental merges of deliveries.

In both cases, every record appears exactly once across the trusted and rejected tables.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    floor,
    lit,
    max_by,
    replace,
    when,
    zeroifnull,
)

from vaxlake import layout
from vaxlake.cleaning.doses import (
    validate_records,
    get_latest_versions,
    received_before,
    filter_rejected,
    trusted,
)
from vaxlake.plans.ledgers import IdRanges, detect_changes
from vaxlake.plans.steps import begin_rebuild, run_step
from vaxlake.sources.lake import Lake
from vaxlake.workspace import cached, run_concurrently

_REBUILD_DELIVERY_NAME = "rebuild"
_YEARLY_DELIVERY_PREFIX = "arrivals of "
_CHANGE_COUNT_COLUMNS = ("n_inserted", "n_updated", "n_deleted")
_TABLE_TOTAL_COLUMNS = ("n_rows", "doses")

# ID ranges with fewer rows than this in a month are combined into segments of about this size.
_SMALL_SEGMENT_ROWS = 2**15


def rebuild_dose_tables(
    lake: Lake, feed: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Overwrite both tables in one pass over the feed, and store and return monthly row counts."""
    step = begin_rebuild(lake, layout.MERGE_LOG)
    with cached(
        validate_records(get_latest_versions(feed), municipalities)
    ) as validated:
        records = _add_partition_columns(IdRanges.of(validated).place(validated, step))
        partition_counts = (
            trusted(records).groupBy("ano", "mes").agg(count("*").alias("n_records"))
        )
        lake.write_all(
            {
                layout.TRUSTED_DOSES: trusted(records),
                layout.REJECTED_DOSES: filter_rejected(records),
                layout.DOSE_INDEX: _build_index_entries(records),
                layout.PARTITION_COUNTS: partition_counts,
            }
        )
        log_entry = trusted(records).agg(
            lit(_REBUILD_DELIVERY_NAME).alias("delivery"),
            *(lit(None).alias(column) for column in _CHANGE_COUNT_COLUMNS),
            count("*").alias("n_rows"),
            zeroifnull(F.sum("doses")).alias("doses"),
        )
        lake.write_partition(layout.MERGE_LOG, step, log_entry)
    return lake.read(layout.PARTITION_COUNTS)


def merge_delivery(
    lake: Lake, delivery: DataFrame, municipalities: DataFrame, delivery_name: str
) -> DataFrame:
    """Upsert new, resent and corrected records, and return the log entry for `delivery_name`.

    Only a higher revision replaces a record, so merges are idempotent and order-independent. The
    index is read for the delivery's ID ranges. New versions are appended, and only segments that
    contain a superseded version are read and rewritten.
    """
    last_started_step = lake.last_partition(layout.DOSE_CHANGES)

    def find_changes(step: int) -> DataFrame:
        changes = validate_records(
            detect_changes(lake, layout.DOSE_INDEX, delivery, step), municipalities
        )
        return _add_partition_columns(changes).withColumn(
            "delivery", lit(delivery_name)
        )

    def apply_changes(step: int, changes: DataFrame) -> DataFrame:
        records = _assign_segments(changes, step)
        previous_versions = changes.select("previous.*")
        inserts_by_table = {
            layout.TRUSTED_DOSES: trusted(records),
            layout.REJECTED_DOSES: filter_rejected(records),
        }
        writes = [
            partial(
                lake.fill_partitions, layout.DOSE_INDEX, _build_index_entries(records)
            )
        ]
        is_replay = step <= last_started_step
        for table, inserts in inserts_by_table.items():
            # A previous version has non-null partition columns only for the table that contains it.
            deletes = previous_versions.dropna(subset=list(table.partition_by))
            writes.append(
                partial(
                    lake.upsert, table, ["record_id"], deletes, inserts, step, is_replay
                )
            )
        run_concurrently(lake.spark, writes)
        return _build_log_entry(
            changes,
            lake.read_partitions(layout.MERGE_LOG, [f"step={step - 1}"]),
            delivery_name,
        )

    step = run_step(
        lake, layout.DOSE_CHANGES, layout.MERGE_LOG, find_changes, apply_changes
    )
    return lake.read_partition(layout.MERGE_LOG, step)


def merge_by_arrival_year(
    lake: Lake, feed: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Merge the feed in one batch per arrival year and return merge metrics for each year.

    A rerun starts from the last merged year, since more records may have arrived for it.
    """
    arrival_year = F.year("received_at")
    last_merged_year = _read_yearly_log(lake).agg(F.max("delivery_year")).first()[0]
    years = sorted(row[0] for row in feed.select(arrival_year).distinct().collect())
    for year in years:
        if last_merged_year is None or year >= last_merged_year:
            delivery = feed.filter(received_before(year + 1) & ~received_before(year))
            merge_delivery(
                lake, delivery, municipalities, f"{_YEARLY_DELIVERY_PREFIX}{year}"
            )
    return (
        _read_yearly_log(lake)
        .groupBy("delivery_year")
        .agg(
            *(F.sum(column).alias(column) for column in _CHANGE_COUNT_COLUMNS),
            *(max_by(column, "step").alias(column) for column in _TABLE_TOTAL_COLUMNS),
        )
    )


def _read_yearly_log(lake: Lake) -> DataFrame:
    log = lake.read(layout.MERGE_LOG).filter(
        col("delivery").startswith(_YEARLY_DELIVERY_PREFIX)
    )
    return log.withColumn(
        "delivery_year", replace("delivery", lit(_YEARLY_DELIVERY_PREFIX)).cast("int")
    )


def _add_partition_columns(validated: DataFrame) -> DataFrame:
    # Partition rejected records by arrival year, since their own year or month may be invalid.
    received_year = when(col("problem").isNotNull(), F.year("received_at"))
    segment = concat_ws("_", "step", "id_range")
    return validated.withColumns({"received_year": received_year, "segment": segment})


def _assign_segments(changes: DataFrame, step: int) -> DataFrame:
    """Assign a `segment` to each change while avoiding the creation of many small segments.

    Segments that are already being rewritten are reused, and small ID ranges in the same month
    share a segment. The assignment is computed from row counts per month and ID range, so the
    records themselves are not shuffled.
    """
    is_trusted = col("problem").isNull()
    previous = col("previous")
    partition_id = _encode_partition_id(
        when(is_trusted, col("ano")), col("mes"), col("received_year")
    )
    is_same_partition = partition_id == _encode_partition_id(
        previous.ano, previous.mes, previous.received_year
    )
    keyed_changes = changes.withColumn("place", partition_id)
    group_keys = ["place", "id_range"]
    n_rows = col("n_rows")
    id_range_window = Window.partitionBy("place").orderBy("id_range")
    is_small_range = n_rows < _SMALL_SEGMENT_ROWS
    pool_id = floor(
        F.sum(when(is_small_range, n_rows)).over(id_range_window) / _SMALL_SEGMENT_ROWS
    )
    pool_min_range = F.min("id_range").over(Window.partitionBy("place", "pool"))
    new_segment = concat_ws(
        "_", lit(step), when(is_small_range, pool_min_range).otherwise(col("id_range"))
    )
    segments = (
        keyed_changes.groupBy(
            *group_keys, when(is_same_partition, previous.segment).alias("rewritten")
        )
        .count()
        .groupBy(group_keys)
        .agg(F.sum("count").alias("n_rows"), F.min("rewritten").alias("rewritten"))
        .withColumn("pool", when(is_small_range, pool_id))
        .select(*group_keys, coalesce("rewritten", new_segment).alias("segment"))
    )
    segment_lookup = changes.sparkSession.createDataFrame(segments.toArrow())
    return keyed_changes.join(broadcast(segment_lookup), group_keys, "left").drop(
        "place"
    )


def _encode_partition_id(year: Column, month: Column, received_year: Column) -> Column:
    """Encode a trusted record's month (e.g. 202403) or a rejected one's arrival year (202400)."""
    year_month = year.cast("bigint") * 100 + month
    return coalesce(year_month, received_year.cast("bigint") * 100, lit(-1))


def _build_index_entries(records: DataFrame) -> DataFrame:
    is_trusted = col("problem").isNull()
    trusted_only_columns = {
        column: when(is_trusted, col(column)) for column in ("ano", "mes", "doses")
    }
    return records.withColumns(trusted_only_columns)


def _build_log_entry(
    changes: DataFrame, previous_entry: DataFrame, delivery_name: str
) -> DataFrame:
    was_trusted = col("previous.ano").isNotNull()
    is_trusted = col("problem").isNull()
    change_conditions = (
        is_trusted & ~was_trusted,
        is_trusted & was_trusted,
        was_trusted & ~is_trusted,
    )
    dose_delta = when(is_trusted, col("doses")).otherwise(0) - zeroifnull(
        "previous.doses"
    )
    # Pre-aggregate by delivery, since computing max() of a string column over all rows is slow.
    deltas = changes.groupBy("delivery").agg(
        *(
            count_if(condition).alias(column)
            for column, condition in zip(_CHANGE_COUNT_COLUMNS, change_conditions)
        ),
        F.sum(is_trusted.cast("int") - was_trusted.cast("int")).alias("n_rows"),
        F.sum(dose_delta).alias("doses"),
    )
    entries = deltas.unionByName(
        previous_entry.select(*_TABLE_TOTAL_COLUMNS), allowMissingColumns=True
    )
    return entries.agg(
        coalesce(F.max("delivery"), lit(delivery_name)).alias("delivery"),
        *(
            zeroifnull(F.sum(column)).alias(column)
            for column in _CHANGE_COUNT_COLUMNS + _TABLE_TOTAL_COLUMNS
        ),
    )
