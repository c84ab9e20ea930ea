"""Detect PII (email and IP addresses, card and phone numbers) using only built-in Spark functions.

A span is a struct of `start` and `end` (code point offsets, end exclusive) and the matched `value`.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    forall,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from vaxlake.llm.columns import bind_once, exclusive_prefix_sum


class PiiRule(NamedTuple):
    """Detects the leftmost matches of `pattern` that pass the `valid` check.

    `hint` is a prefilter regex that must match any text containing such a match.
    """

    name: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*(1?[0-9]{1,2}|2[0-4][0-9]|25[0-5])$"),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    digits = extract_digits(value)
    terms = transform(split(reverse(digits), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return length(digits).between(14, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return length(extract_digits(value)).between(10, 15)


# Standard patterns. The possessive quantifiers and lookbehinds don't change what matches, but keep
# matching linear-time and avoid stack overflows on very long runs of letters or digits.
PII_RULES = (
    PiiRule(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    PiiRule(
        "ip",
        r"\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ipv4_address,
    ),
    PiiRule("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    PiiRule("phone", r"\+", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
)


def find_pii_spans(text: Column) -> Column:
    """Return the PII spans in `text` with their `kind`, sorted by start, then `PII_RULES` order.

    Spans of the same kind never overlap. An invalid match is dropped without retrying a shorter one.
    """

    def find_rule_spans(rank: int, rule: PiiRule) -> Column:
        def label_span(span: Column) -> Column:
            rank_col = lit(rank).alias("rank")
            kind_col = lit(rule.name).alias("kind")
            start, end, value = (
                span[field].alias(field) for field in ("start", "end", "value")
            )
            return struct(start, rank_col, end, kind_col, value)

        valid_spans = F.filter(
            find_match_spans(text, rule.pattern), lambda span: rule.valid(span["value"])
        )
        return when(
            text.rlike(rule.hint), transform(valid_spans, label_span)
        ).otherwise(array())

    spans = sort_array(
        concat(*(find_rule_spans(rank, rule) for rank, rule in enumerate(PII_RULES)))
    )
    return when(text.rlike("[0-9@]"), spans).otherwise(array())


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the spans matching `pattern`, deriving their offsets from the gaps between matches.

    `pattern` must not match the empty string.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )

        def build_span(prev_end: Column, i: Column) -> Column:
            start = prev_end + length(gaps[i])
            end = start + length(values[i])
            return struct(
                start.alias("start"), end.alias("end"), values[i].alias("value")
            )

        return transform(exclusive_prefix_sum(segment_lengths), build_span)

    matches = regexp_extract_all(text, lit(pattern), 0)
    return bind_once(
        matches,
        lambda values: bind_once(
            split(text, pattern), lambda gaps: build_spans(values, gaps)
        ),
    )


def with_slicer(
    text: Column, build_expr: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return `build_expr(slice_text)`, where `slice_text(start, end)` slices in O(end - start).

    Spark's `substring` scans UTF-8 from the start of the string, which is quadratic over many spans.
    """

    def apply_slicer(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            clamped_start = greatest(start, lit(0))
            slice_bytes = utf32_bytes.substr(
                4 * clamped_start + 1, 4 * (end - clamped_start)
            )
            return decode(
                concat(lit("\ufeff".encode("utf-32-be")), slice_bytes), "UTF-32"
            )

        return build_expr(slice_text)

    return bind_once(encode(text, "UTF-32"), apply_slicer)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its `replacement`. Spans must be sorted by start; overlaps are merged."""

    def rebuild_text(slice_text: Callable, ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            gap = slice_text(ends[i], span["start"])
            return when(ends[i] <= span["start"], concat(gap, span["replacement"]))

        suffix = slice_text(element_at(ends, -1), length(text))
        return concat(concat_ws("", transform(spans, build_segment)), suffix)

    sorted_ends = sort_array(array_prepend(spans["end"], 0))
    replaced_text = with_slicer(
        text,
        lambda slice_text: bind_once(
            sorted_ends, lambda ends: rebuild_text(slice_text, ends)
        ),
    )
    return when(size(spans) > 0, replaced_text).otherwise(text)
