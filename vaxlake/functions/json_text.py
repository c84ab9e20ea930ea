"""Strict JSON parsing that rejects a response unless the entire body is valid."""

import json
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    from_json,
    get,
    lit,
    size,
    when,
)

from vaxlake.functions.evaluation import with_pushdown_barrier

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "maxStringLen": str(2**31 - 1),
}

_STRING_LIST_TYPE = pa.list_(pa.string())
_PARSED_TABLE_TYPE = pa.struct(
    {
        "problem": pa.string(),
        "fields": _STRING_LIST_TYPE,
        "records": pa.list_(_STRING_LIST_TYPE),
    }
)


def with_parsed_object(
    df: DataFrame, output_col: str, text: Column, schema: str
) -> DataFrame:
    """Parse `text` into the struct `output_col`, null unless it is one object matching `schema`.

    `from_json` alone returns partial results and ignores content after the first value. To detect
    this, the text is wrapped in an array and followed by a sentinel object with a random key. The
    sentinel is the array's second and last element only if the text is exactly one JSON value.
    """
    sentinel = f"seal_{uuid.uuid4().hex}"
    envelope = from_json(
        concat(lit(f'{{"{sentinel}": ['), text, lit(f', {{"{sentinel}": true}}]}}')),
        f"{sentinel} array<struct<{schema}, {sentinel}: boolean>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    entries = col(output_col)[sentinel]
    is_valid = (
        col(output_col)["corrupt"].isNull()
        & (size(entries) == 2)
        & get(entries, 1)[sentinel]
    )
    return df.withColumn(output_col, with_pushdown_barrier(envelope)).withColumn(
        output_col, when(is_valid, get(entries, 0).dropFields(sentinel))
    )


def as_table(text: Column) -> Column:
    """Parse a JSON array of objects into a struct of `problem`, `fields` and `records`.

    `fields` holds the first object's keys, and each record holds an object's values in that order.
    Values other than strings and nulls are serialized as JSON with number literals preserved
    exactly, which Spark's built-in parser can't do. For duplicate keys, the last value is kept.
    If `problem` is set ('malformed', 'empty' or 'extra_key'), `fields` and `records` are null.
    """

    @arrow_udf("problem string, fields array<string>, records array<array<string>>")
    def parse_table(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_table(body) for body in bodies.cast(pa.large_binary())],
            _PARSED_TABLE_TYPE,
        )

    return parse_table(text)


class _RawNumber(str):
    """A JSON number literal, preserved as its source text."""


def _table(body: pa.Scalar) -> tuple:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        text = (body.as_py() or b"").decode()
        objects = json.loads(
            text,
            parse_int=_RawNumber,
            parse_float=_RawNumber,
            parse_constant=reject_constant,
        )
        if not isinstance(objects, list) or not all(
            isinstance(item, dict) for item in objects
        ):
            return "malformed", None, None
        if not objects:
            return "empty", None, None
        keys = objects[0].keys()
        if not all(item.keys() <= keys for item in objects):
            return "extra_key", None, None
        records = [[_as_text(item.get(key)) for key in keys] for item in objects]
        return None, list(map(_as_text, keys)), records
    except (ValueError, RecursionError):
        return "malformed", None, None


def _as_text(value: object) -> bytes | None:
    if value is None:
        return None
    # A JSON escape can produce a lone surrogate, which can't be encoded as UTF-8.
    return (value if isinstance(value, str) else _as_json(value)).encode(
        errors="replace"
    )


def _as_json(value: object) -> str:
    if isinstance(value, list):
        return f"[{','.join(map(_as_json, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{_as_json(k)}:{_as_json(v)}" for k, v in value.items())
            + "}"
        )
    return (
        value
        if isinstance(value, _RawNumber)
        else json.dumps(value, ensure_ascii=False)
    )
