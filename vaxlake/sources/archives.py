"""Read CSV files, plain or inside ZIP archives, without extracting anything to disk.

A compressed member is not splittable, so a single task has to decompress it. That task only splits
the text into blocks of complete records. The blocks are then shuffled so that the bulk of the work
(parsing fields, matching them to columns and casting them) runs on all cores.
"""

import codecs
import copy
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    lit,
    map_from_arrays,
    posexplode,
    posexplode_outer,
    transform,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from vaxlake.functions.delimited import QUOTED_TEXT_PATTERN, split_batch, split_record
from vaxlake.functions.evaluation import with_pushdown_barrier
from vaxlake.functions.text import empty_to_null
from vaxlake.operators.row_tasks import flat_map_rows
from vaxlake.sources.files import (
    CHUNK_BYTES,
    get_content_column,
    open_content,
    repartition_files,
)

BLOCK_CHARACTERS = 2**19

# Decompress in small chunks so that reading a header or a preview does little extra work.
_READ_CHUNK_BYTES = 2**14

_RECORDS_PER_BATCH = 2**14

# Exceptions the standard library raises for a corrupt, encrypted or unsupported archive. Storage
# errors are excluded so that they fail the task and Spark retries it.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    RuntimeError,
    ValueError,
)


class _CorruptMemberError(Exception):
    """Raised when an archive member cannot be decompressed any further."""


@dataclass(frozen=True)
class Dialect:
    """CSV format options. The defaults match the published dose files."""

    separator: str = ";"
    encoding: str = "latin-1"


def list_members(files: DataFrame, key: str = "url") -> DataFrame:
    """Return one row per member of each ZIP archive, in stored order. Non-ZIP files are skipped.

    Only the archive's central directory is read. `is_first_csv` marks the member that
    `read_blocks` would select.
    """

    def iter_members(content: bytes | str) -> Iterator[tuple]:
        with open_content(content) as stream:
            if archive := _open_archive(stream):
                first_csv = dict(islice(_iter_csv_members(archive), 1))
                for position, entry in enumerate(archive.infolist()):
                    yield position, entry.orig_filename, entry.file_size, position in first_csv

    schema = "member_pos int, member string, size bigint, is_first_csv boolean"
    return flat_map_rows(
        repartition_files(files, key),
        iter_members,
        [get_content_column(files)],
        [key],
        schema,
    )


def read_blocks(
    files: DataFrame,
    keys: Sequence[str] = ("url",),
    dialect: Dialect = Dialect(),
    row_limit: int | None = None,
    verify: bool = True,
    all_members: bool = False,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Split each file's CSV into blocks of unparsed `records`, numbered from `first_row_no`.

    For a ZIP, this reads the first `member` whose name ends in '.csv', or every such member with
    `all_members`; `member_pos` is its index in the archive. A non-ZIP file is read directly if its
    name (the first of `keys`) ends in '.csv'. Every block carries its CSV's `header` names.

    Each CSV, and each file without one, has exactly one block with `first_row_no` 1. If nothing
    could be read, its `problem` is 'not_csv', 'no_csv', 'damaged' or 'no_header'. A ZIP's first
    block also lists its `members`; the list is empty in later blocks and null in all blocks of a
    non-ZIP file.

    `row_limit` caps the number of records read from each CSV. With `verify`, a member is first
    fully decompressed and its checksum validated, so a corrupt member yields no records. Otherwise
    the checksum is ignored, and the complete records preceding any corruption are returned.
    """
    read_csv_blocks = partial(_iter_csv_blocks, dialect, row_limit, block_characters)
    read_file_blocks = partial(_iter_file_blocks, read_csv_blocks, verify, all_members)
    schema = """members array<string>, member_pos int, member string, problem string,
        header string, first_row_no bigint, records array<string>"""
    input_columns = [keys[0], get_content_column(files)]
    blocks = flat_map_rows(
        repartition_files(files, keys[0]), read_file_blocks, input_columns, keys, schema
    )
    if row_limit is None:
        blocks = blocks.repartition(*keys, "member_pos", "first_row_no")
    header_names = transform(
        split_record(col("header"), dialect.separator), empty_to_null
    )
    return blocks.withColumn("header", header_names)


def rename_columns(blocks: DataFrame, mapping: Mapping[str, str] | None) -> DataFrame:
    """Rename the columns in `header` using `mapping`, leaving unmapped names unchanged."""
    if not mapping:
        return blocks
    name_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    renamed = transform(
        "header", lambda name: coalesce(try_element_at(name_map, name), name)
    )
    return blocks.withColumn("header", renamed)


def split_records(
    blocks: DataFrame,
    keep: Sequence[str],
    dialect: Dialect = Dialect(),
    outer: bool = False,
) -> DataFrame:
    """Explode blocks into one row per `record`, with its `row_no` and parsed `fields`.

    With `outer`, a file without records yields one row in which these columns are null.
    """
    explode = posexplode_outer if outer else posexplode
    records = blocks.select(
        *keep, "first_row_no", explode("records").alias("offset", "record")
    )
    return records.select(
        *keep,
        (col("first_row_no") + col("offset")).alias("row_no"),
        "record",
        with_pushdown_barrier(split_record(col("record"), dialect.separator)).alias(
            "fields"
        ),
    )


def select_columns(
    blocks: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = ("url",),
    dialect: Dialect = Dialect(),
    outer: bool = False,
) -> DataFrame:
    """Return one row per `record`, with `row_no`, `n_fields` and the given columns as strings.

    Columns are resolved against each file's own header. A value is null if its field is empty, the
    record is too short or the header lacks the column. `outer` works as in `split_records`.
    """
    records = col("records")
    if outer:
        records = when(F.size(records) > 0, records).otherwise(array(lit(None)))
    positions = (zeroifnull(array_position("header", name)) - 1 for name in columns)
    passthrough_schema = blocks.select(*keep).schema
    blocks_with_positions = blocks.select(
        "first_row_no",
        records.alias("records"),
        array(*positions).cast("array<int>").alias("positions"),
        *keep,
    )
    schema = (
        StructType([*passthrough_schema]).add("row_no", "long").add("record", "string")
    )
    schema.add("n_fields", "integer")
    output_names = [*schema.names, *columns]
    for index in range(len(columns)):
        schema.add(f"_value_{index}", "string")
    # Use Arrow because Spark interprets a loop over fields row by row, several times slower.
    extract = partial(
        _extract_fields, dialect.separator, passthrough_schema.names, schema.names
    )
    return blocks_with_positions.mapInArrow(extract, schema).toDF(*output_names)


def scan_csv(
    files: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = ("url",),
    dialect: Dialect = Dialect(),
    row_limit: int | None = None,
    verify: bool | None = None,
) -> DataFrame:
    """Read the given columns as strings, from all records or the first `row_limit` of each file.

    Unless `verify` is set explicitly, checksums are validated only when files are read in full.
    """
    should_verify = row_limit is None if verify is None else verify
    blocks = read_blocks(files, keys, dialect, row_limit, should_verify)
    return select_columns(blocks, columns, keys, dialect).drop("record")


def _extract_fields(
    separator: str, keep: list[str], names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for blocks in batches:
        all_records = blocks["records"].flatten()
        offsets = blocks["records"].offsets.to_numpy()
        for batch_start in range(0, len(all_records), _RECORDS_PER_BATCH):
            records = all_records.slice(batch_start, _RECORDS_PER_BATCH)
            record_idx = np.arange(batch_start, batch_start + len(records)) + offsets[0]
            block_idx = np.searchsorted(offsets, record_idx, side="right") - 1
            row_no = (
                blocks["first_row_no"].to_numpy()[block_idx]
                + record_idx
                - offsets[block_idx]
            )
            positions = (
                blocks["positions"]
                .flatten()
                .to_numpy()
                .reshape(len(blocks), -1)[block_idx]
            )

            fields, starts, counts = split_batch(records, separator)
            # Missing fields get index -1, which points to a trailing sentinel marked as empty.
            is_empty = np.append(pc.binary_length(fields).to_numpy() == 0, True)
            values = []
            for position in positions.T:
                field_idx = np.where(
                    (position >= 0) & (position < counts), starts + position, -1
                )
                values.append(
                    fields.take(pa.array(field_idx, mask=is_empty[field_idx]))
                )

            passthrough = [blocks[name].take(block_idx) for name in keep]
            is_null = np.asarray(records.is_null())
            row_no = pa.array(row_no, mask=is_null)
            n_fields = pa.array(counts, pa.int32(), is_null)
            yield pa.record_batch(
                [*passthrough, row_no, records, n_fields, *values], names=names
            )


def _iter_file_blocks(
    read: partial, verify: bool, all_members: bool, name: str, content: bytes | str
) -> Iterator[tuple]:
    with open_content(content) as stream:
        archive = _open_archive(stream)
        if archive is None:
            chunks = iter(partial(stream.read, _READ_CHUNK_BYTES), b"")
            for block in (
                read(chunks) if _is_csv_name(name) else [_make_error_block("not_csv")]
            ):
                yield None, None, None, *block
            return
        members = [entry.orig_filename for entry in archive.infolist()]
        csv_members = list(
            islice(_iter_csv_members(archive), None if all_members else 1)
        )
        if not csv_members:
            yield members, None, None, *_make_error_block("no_csv")
        for position, entry in csv_members:
            for block in read(_decompress_member(archive, entry, verify)):
                yield members, position, entry.orig_filename, *block
                members = []


def _iter_csv_blocks(
    dialect: Dialect, limit: int | None, size: int, chunks: Iterable[bytes]
) -> Iterator[tuple]:
    """Yield a CSV as (problem, header, first_row_no, records) blocks of about `size` characters."""
    header = None
    problem = "no_header"
    first_row_no = 1
    records = []
    char_count = 0
    try:
        for batch in _iter_record_batches(chunks, dialect, size):
            if header is None:
                header = batch.pop(0)
            if limit is not None:
                batch = batch[: limit - (first_row_no - 1) - len(records)]
            records += batch
            char_count += sum(map(len, batch))
            if first_row_no - 1 + len(records) == limit:
                break
            if char_count >= size:
                yield None, header, first_row_no, records
                first_row_no, records, char_count = first_row_no + len(records), [], 0
    except _CorruptMemberError:
        problem = "damaged"
    if header is None:
        yield _make_error_block(problem)
    elif records or first_row_no == 1:
        yield None, header, first_row_no, records


def _make_error_block(problem: str) -> tuple:
    return problem, None, 1, []


def _is_csv_name(name: str) -> bool:
    return name[-4:].lower() == ".csv"


def _open_archive(stream: BinaryIO) -> zipfile.ZipFile | None:
    try:
        return zipfile.ZipFile(stream)
    except _CORRUPT_ARCHIVE_ERRORS:
        stream.seek(0)
        return None


def _iter_csv_members(
    archive: zipfile.ZipFile,
) -> Iterator[tuple[int, zipfile.ZipInfo]]:
    entries = enumerate(archive.infolist())
    return (
        (position, entry)
        for position, entry in entries
        if _is_csv_name(entry.orig_filename)
    )


def _decompress_member(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo, verify: bool
) -> Iterator[bytes]:
    """Yield a member's bytes. Raises `_CorruptMemberError` eagerly with `verify`, else lazily."""
    if verify:
        with _translate_decompression_errors(entry), archive.open(entry) as member:
            data = member.read(CHUNK_BYTES)
            while member.read(CHUNK_BYTES):
                data = None
        # A member that fits in one chunk does not need to be decompressed again.
        if data is not None:
            yield from (
                data[i : i + _READ_CHUNK_BYTES]
                for i in range(0, len(data), _READ_CHUNK_BYTES)
            )
            return
    no_crc_entry, bytes_read = copy.copy(entry), 0
    no_crc_entry.CRC = None
    try:
        with _translate_decompression_errors(entry), archive.open(
            no_crc_entry
        ) as member:
            while chunk := member.read(_READ_CHUNK_BYTES):
                bytes_read += len(chunk)
                yield chunk
    except _CorruptMemberError:
        # Recover valid bytes lost in the failed read, so output is independent of chunk boundaries.
        recovered = bytearray()
        with suppress(_CorruptMemberError), _translate_decompression_errors(
            entry
        ), archive.open(no_crc_entry) as member:
            member.MIN_READ_SIZE = 1
            member.seek(bytes_read)
            while byte := member.read(1):
                recovered += byte
        yield bytes(recovered)
        raise


@contextmanager
def _translate_decompression_errors(entry: zipfile.ZipInfo) -> Iterator[None]:
    try:
        yield
    except _CORRUPT_ARCHIVE_ERRORS as error:
        raise _CorruptMemberError from error
    except OSError as error:
        # bzip2 is the only codec that reports corrupt data as an I/O error.
        if entry.compress_type == zipfile.ZIP_BZIP2 and "Invalid data stream" in str(
            error
        ):
            raise _CorruptMemberError from error
        raise


def _iter_record_batches(
    chunks: Iterable[bytes], dialect: Dialect, size: int
) -> Iterator[list[str]]:
    """Yield batches of non-empty CSV records, without line endings, once known to be complete."""
    quoted_field = rf'(?<![^{re.escape(dialect.separator)}\n])"{QUOTED_TEXT_PATTERN}"?'
    record_pattern = re.compile(rf'(?:[^"\r\n]++|{quoted_field}|"|\r(?!\n))++')
    decoded_chunks = codecs.iterdecode(chunks, dialect.encoding, "replace")
    parts = (
        text[i : i + size] for text in decoded_chunks for i in range(0, len(text), size)
    )
    remainder, buffer, buffered_chars = "", [], 0

    def split_buffer() -> tuple[list[str], str]:
        # The sentinel dot extends the last record if it is unterminated, or else matches alone.
        *records, last = record_pattern.findall(
            "".join(chain([remainder], buffer, "."))
        )
        return records, last[:-1]

    try:
        for part in parts:
            buffer.append(part)
            # Rescan a very long record only after it has doubled in length.
            if (buffered_chars := buffered_chars + len(part)) >= len(remainder):
                (records, remainder), buffer, buffered_chars = split_buffer(), [], 0
                if records:
                    yield records
    except _CorruptMemberError:
        if records := split_buffer()[0]:
            yield records
        raise
    records, last = split_buffer()
    if records := records + [last] * bool(last):
        yield records
