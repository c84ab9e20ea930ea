"""Tests for column expressions. The malformed strings are synthetic."""

import csv
import io
import math
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import ceil, col

from vaxlake.cleaning.codes import clean_code
from vaxlake.functions import delimited, markup, numbers, text, urls
from vaxlake.functions.json_text import as_table, with_parsed_object
from vaxlake.sources.tables import create_literal_table


def evaluate(spark, function, values, data_type="string"):
    df = create_literal_table(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [row[0] for row in df.select(function(col("value"))).collect()]


CASES = {
    text.month_number: {
        "Vacinação - MARÇO 2024": 3,
        "Marco": 99,
        "Marc\N{COMBINING CEDILLA}o": 99,
        "Maiores de 60": 5,
        "Dezembro a Janeiro": 1,
        None: 99,
    },
    text.slugify: {
        "Vacinação - Março 2024": "vacinacao_marco_2024",
        "1ª Dose": "1a_dose",
        "Jan\N{EN DASH}Fev": "janfev",
        "Straße": "strae",
        "_a__b_": "a_b",
        "***": "",
        None: None,
    },
    text.html_unescape: {
        "&ccedil;&#227;&#xE3;": "çãã",
        "&amp;lt;": "&lt;",
        "&amp": "&",
        None: None,
    },
    text.parse_integer: {
        "007": 7,
        "-3": -3,
        "9" * 18: 10**18 - 1,
        **dict.fromkeys(
            ["9" * 19, "+1", " 1", "1\n", "1.0", "", "-", "\N{FULLWIDTH DIGIT ONE}"]
        ),
    },
    urls.url_extension: {
        **dict.fromkeys(
            ["https://h/a.csv.zip?v=1.2", "https://h/a b.zip", "//h/a.zip;v=1.2"],
            ".zip",
        ),
        **dict.fromkeys(
            ["https://h/v1.0/data", "https://h/..zip", "https://h.org?a/b.zip"], ".csv"
        ),
        "https://h/a.ZIP#x.y": ".ZIP",
        "https://h/a.": ".",
    },
    urls.form_encode: {
        "a b+c": "a+b%2Bc",
        "~_.-*/": "~_.-%2A%2F",
        "é%7E": "%C3%A9%257E",
    },
    markup.data_url: {
        '"https://h/a.csv.zip"': "https://h/a.csv.zip",
        '"https://h/a.csv.gz"': "https://h/a.csv",
        '"https://h/d.csv" "https://h/e.zip"': "https://h/d.csv",
        '"HTTP://h/A.ZIP?x=1&amp;y=2"': "HTTP://h/A.ZIP?x=1&amp;y=2",
        '"https://h/a.pdf"': None,
    },
    markup.page_title: {
        '<h1 id="t">\n <b>Doses</b> Maio\n</h1><h1>No</h1>': "Doses Maio",
        "<h1></h1>": "",
        "<H1>x</H1>": None,
        f"<h1>{'x' * 100_000}</h1>": "x" * 100_000,
    },
    clean_code: {
        "0012": "0012",
        " 12.0\t": "12",
        "12.0.0": "12.0",
        "12 .0": "12 ",
        ".0": "",
        None: None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_known_values(spark, function):
    assert evaluate(spark, function, CASES[function]) == list(CASES[function].values())


def test_strip_removes_exactly_unicode_whitespace(spark):
    # Python also treats the four information separators as whitespace; Unicode does not.
    separators = "\x1c\x1d\x1e\x1f"
    whitespace = [
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    ]
    assert set(evaluate(spark, text.strip, [f"{c}a b{c}{c}" for c in whitespace])) == {
        "a b"
    }
    assert set(evaluate(spark, text.strip, whitespace)) == {""}
    unchanged = [f"{c}a{c}" for c in separators + "\N{ZERO WIDTH SPACE}~é"]
    assert evaluate(spark, text.strip, unchanged) == unchanged


def test_non_finite_values_become_null(spark):
    values = [1.5, -0.0, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, numbers.finite, values, "double") == [
        1.5,
        0.0,
        None,
        None,
        None,
        None,
    ]


def test_decimal_share_avoids_floating_point_error(spark):
    counts = [100, 101, 10**18 + 1]
    shares = evaluate(
        spark, lambda count: ceil(numbers.decimal_share(count, 0.55)), counts, "bigint"
    )
    assert shares == [55, 56, 55 * 10**16 + 1]


def test_duplicate_json_key_keeps_last_value(spark):
    (table,) = evaluate(
        spark, as_table, ['[{"a": "1", "b": {"c": [2]}, "a": "3"}, {"b": null}]']
    )
    assert tuple(table) == (None, ["a", "b"], [["3", '{"c":[2]}'], [None, None]])


def test_json_number_literals_are_preserved(spark):
    literals = [
        "12345678.5",
        "0.0001",
        "1.50",
        "1234567890123456789012.5",
        "1e400",
        "-0",
        "[1.0]",
    ]
    tables = evaluate(spark, as_table, [f'[{{"n": {number}}}]' for number in literals])
    assert [table.records for table in tables] == [[[number]] for number in literals]


def test_partially_valid_json_is_rejected(spark):
    def make_malformed_bodies(body):
        suffixes = [
            '], "x": [',
            '], "complete": true} junk',
            "]}",
            ", {}",
            " x",
            ', {"a": "',
        ]
        return [
            *(body + suffix for suffix in suffixes),
            body[:-1],
            body.replace("1", "NaN"),
            "",
            None,
        ]

    bodies = make_malformed_bodies('[{"a": 1}]')
    assert {table.problem for table in evaluate(spark, as_table, bodies)} == {
        "malformed"
    }
    df = create_literal_table(
        spark,
        list(zip([' {"a": 1}\n', *make_malformed_bodies('{"a": 1}')])),
        "body string",
    )
    parsed_df = with_parsed_object(df, "item", col("body"), "a: double").dropna()
    assert [row.item.asDict() for row in parsed_df.collect()] == [{"a": 1}]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(',;"\r\n aé\\$1', max_size=6), min_size=1, max_size=4),
        min_size=20,
    )
)
def test_format_and_split_record_match_python_csv(spark, records):
    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    lines = evaluate(spark, delimited.format_record, records, "array<string>")
    assert lines == list(map(to_csv_line, records))
    assert (
        evaluate(spark, lambda line: delimited.split_record(line, ","), lines)
        == records
    )
