"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    substring,
    transform,
    when,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PREFIX_SUM_BLOCK_SIZE = 256


def text_or_empty(name: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def text_digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256, for use as a join key."""
    return substring(sha2(text, 256), 1, 32)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array 0 to `count` - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def exclusive_prefix_sum(lengths: Column) -> Column:
    """Return, for each array element, the sum of the preceding elements.

    Appending to an array copies it, so long arrays are summed in blocks.
    """

    def scan(values: Column, initial: Column) -> Column:
        def append_sum(acc: Column, value: Column) -> Column:
            return concat(acc, array(element_at(acc, -1) + value))

        sums = aggregate(values, array(initial).cast("array<int>"), append_sum)
        return F.slice(sums, 1, size(values))

    def split_into_blocks(values: Column) -> Column:
        n_blocks = ceil(size(values) / _PREFIX_SUM_BLOCK_SIZE).cast("int")
        return transform(
            indices(n_blocks),
            lambda i: F.slice(
                values, i * _PREFIX_SUM_BLOCK_SIZE + 1, _PREFIX_SUM_BLOCK_SIZE
            ),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, x: acc + x)
        )
        return flatten(zip_with(blocks, scan(totals, lit(0)), scan))

    return bind_once(bind_once(lengths, split_into_blocks), scan_blocks)


def column_named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
