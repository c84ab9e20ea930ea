"""Expressions for parsing and formatting CSV records whose schema varies between files.

Spark's built-in CSV functions require one schema for all rows and don't expose the field count.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from vaxlake.functions.text import empty_to_null

QUOTE = '"'
LINE_END = "\r\n"

# Matches the content of a quoted field, where embedded quotes are escaped by doubling.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'


def split_record(record: Column, separator: str) -> Column:
    """Split a CSV record into fields. A field counts as quoted only if it starts with a quote."""

    def unquote(field: Column) -> Column:
        unquoted = regexp_replace(field, rf'\A"({QUOTED_TEXT_PATTERN})"?', "$1")
        unescaped = replace(unquoted, lit(QUOTE * 2), lit(QUOTE))
        return when(field.startswith(QUOTE), unescaped).otherwise(field)

    escaped_sep = re.escape(separator)
    field_pattern = rf'{escaped_sep}((?:"{QUOTED_TEXT_PATTERN}"?)?[^{escaped_sep}]*+)'
    raw_fields = regexp_extract_all(
        concat(lit(separator), record), lit(field_pattern), 1
    )
    parsed_fields = transform(raw_fields, unquote)
    return when(record.contains(QUOTE), parsed_fields).otherwise(
        split(record, escaped_sep)
    )


def split_batch(
    records: pa.Array, separator: str
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split an Arrow array of CSV records using the same rules as `split_record`.

    Returns the flattened fields, plus the start offset and field count of each record.

    A vectorized split on the separator handles most records. A record is reparsed individually
    only if a quoted field contains a separator or a quote, or is unterminated.
    """
    tokens = pc.split_pattern(records, separator)
    fields = tokens.values
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    starts = offsets[:-1].copy()
    counts = np.diff(offsets)
    is_quoted = pc.starts_with(fields, QUOTE)
    if not is_quoted.true_count:
        return fields, starts, counts

    quoted = fields.filter(is_quoted)
    is_simple = pc.and_(
        pc.ends_with(quoted, QUOTE), pc.equal(pc.count_substring(quoted, QUOTE), 2)
    )
    fields = pc.replace_with_mask(fields, is_quoted, pc.ascii_trim(quoted, QUOTE))
    ambiguous_indices = np.flatnonzero(np.asarray(is_quoted))[~np.asarray(is_simple)]
    reparse_indices = np.unique(
        np.searchsorted(offsets, ambiguous_indices, side="right") - 1
    )

    escaped_sep, reparsed = re.escape(separator), []
    field_pattern = re.compile(
        rf'{escaped_sep}(?:(")({QUOTED_TEXT_PATTERN})"?)?([^{escaped_sep}]*+)'
    )
    for index, record in zip(
        reparse_indices, records.take(reparse_indices).to_pylist()
    ):
        matches = field_pattern.findall(separator + record)
        starts[index], counts[index] = len(fields) + len(reparsed), len(matches)
        for open_quote, content, rest in matches:
            reparsed.append(
                (content + rest).replace(QUOTE * 2, QUOTE) if open_quote else rest
            )
    return pa.concat_arrays([fields, pa.array(reparsed, fields.type)]), starts, counts


def field_at(fields: Column, position: Column) -> Column:
    """Return the field at the zero-based `position`, or null if it is empty or out of range."""
    return empty_to_null(get(fields, position))


def format_record(values: Column) -> Column:
    """Format an array of strings as a comma-separated record, writing nulls as empty fields."""

    def quote_if_needed(value: Column) -> Column:
        escaped = replace(value, lit(QUOTE), lit(QUOTE * 2))
        quoted = concat(lit(QUOTE), escaped, lit(QUOTE))
        return when(value.rlike(r'[,"\r\n]'), quoted).otherwise(value)

    line = array_join(transform(values, quote_if_needed), ",", "")
    # Quote a single empty field so that readers don't skip the record as a blank line.
    return regexp_replace(line, r"\A\z", QUOTE * 2)
