"""Ledgers: narrow state tables that track each record's current version, range-partitioned by id.

Ids usually increase over time, so a batch touches few ranges and the rest can be pruned. Ledgers
are append-only: each step adds its own partitions, and only a rebuild resets the table. A step with
sparse ids uses wider ranges, which avoids the small files problem for any id distribution.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, shiftright

from vaxlake.cleaning.doses import get_newer_versions
from vaxlake.operators.joins import select_broadcastable_groups
from vaxlake.sources.lake import Lake, Table
from vaxlake.sources.tables import create_literal_table

# Range widths, as the number of low-order id bits. The narrowest range spans about a million ids.
RANGE_BITS = range(20, 64, 4)

_MAX_RANGES = 2**18
_SMALL_RANGE_COUNT = 16
_MIN_ROWS_PER_RANGE = 2**14


@dataclass(frozen=True)
class IdRanges:
    """Row counts per id range, at the narrowest width that yields at most `_MAX_RANGES` ranges."""

    bits: int
    n_rows: Mapping[int, int]

    @classmethod
    def of(cls, rows: DataFrame) -> IdRanges:
        for bits in RANGE_BITS:
            counts = (
                rows.groupBy(shiftright("record_id", bits))
                .count()
                .take(_MAX_RANGES + 1)
            )
            if len(counts) <= _MAX_RANGES:
                break
        return cls(bits, dict(counts))

    def widened(self, bits: int) -> set[int]:
        return {range_id >> (bits - self.bits) for range_id in self.n_rows}

    def without(self, range_ids: set[int]) -> IdRanges:
        return IdRanges(
            self.bits, {n: self.n_rows[n] for n in self.n_rows.keys() - range_ids}
        )

    def place(self, rows: DataFrame, step: int) -> DataFrame:
        """Add the ledger's partition columns, using the narrowest ranges that avoid many small files."""
        max_partitions = max(
            _SMALL_RANGE_COUNT, sum(self.n_rows.values()) // _MIN_ROWS_PER_RANGE
        )
        bits = next(
            b
            for b in RANGE_BITS
            if b >= self.bits and len(self.widened(b)) <= max_partitions
        )
        id_range = shiftright("record_id", bits)
        return rows.withColumns(
            {"range_bits": lit(bits), "id_range": id_range, "step": lit(step)}
        )


def detect_changes(lake: Lake, ledger: Table, batch: DataFrame, step: int) -> DataFrame:
    """Return the batch's versions that supersede the ledger's, with their `previous` entry or null.

    The result includes the ledger's partition columns for `step`. Late corrections touch most old
    ranges with only a few ids each, so those ranges are filtered with a broadcast semi join and
    only the matching entries are shuffled.
    """
    ranges = IdRanges.of(batch)
    folder = lake.folder(ledger)
    partitions_by_width = {width: (folder / width).names() for width in folder.names()}
    sparse_ranges = select_broadcastable_groups(batch, ranges.n_rows)
    dense_partitions = _find_overlapping_partitions(
        partitions_by_width, ranges.without(sparse_ranges)
    )
    existing = lake.read_partitions(ledger, dense_partitions)
    if (
        sparse_partitions := _find_overlapping_partitions(partitions_by_width, ranges)
        - dense_partitions
    ):
        range_ids = create_literal_table(
            lake.spark, [(range_id,) for range_id in sparse_ranges], "number bigint"
        )
        is_sparse = shiftright("record_id", ranges.bits) == col("number")
        record_ids = batch.select("record_id").join(
            broadcast(range_ids), is_sparse, "left_semi"
        )
        entries = lake.read_partitions(ledger, sparse_partitions)
        existing = existing.unionByName(
            entries.join(broadcast(record_ids), "record_id", "left_semi")
        )
    return ranges.place(
        get_newer_versions(batch, existing.drop(*ledger.partition_by)), step
    )


def _find_overlapping_partitions(
    partitions_by_width: Mapping[str, list[str]], ranges: IdRanges
) -> set[str]:
    """Return the paths of the ledger partitions that may contain ids in `ranges`."""
    overlapping = set()
    for width, names in partitions_by_width.items():
        bits = _parse_partition_value(width)
        range_ids, shift = ranges.widened(max(bits, ranges.bits)), max(
            ranges.bits - bits, 0
        )
        overlapping |= {
            f"{width}/{name}"
            for name in names
            if _parse_partition_value(name) >> shift in range_ids
        }
    return overlapping


def _parse_partition_value(partition_name: str) -> int:
    return int(partition_name.partition("=")[2])
