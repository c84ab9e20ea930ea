"""All addresses, numbers and names in this module are synthetic test data."""

import hashlib
import random
import re

import pytest

from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    get_query_plan,
    read_rows,
    settings,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_arrow_table,
    make_df,
    make_random_text,
    write_corpus,
)
from vaxlake.llm import queries
from vaxlake.llm.sanitisation import sanitise

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        checksum = sum(digits[-1::-2]) + sum(
            sum(divmod(2 * d, 10)) for d in digits[-2::-2]
        )
        return 14 <= len(digits) <= 19 and checksum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_span_summary(text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    )
    serialised_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [sum(span[2] == kind for span in spans) for kind in PATTERNS]
    return (
        *counts,
        hashlib.sha256(serialised_spans.encode()).hexdigest(),
        serialised_spans,
    )


def assert_base_spans_match(spark, data_dir):
    result = queries.sanitised_documents(spark, data_dir)
    rows = result.collect()
    assert_same_rows(
        [
            (
                *row[:6],
                re.sub(r"(generalised|removed):\d+:\d+,?", "", row.spans).rstrip(","),
            )
            for row in rows
        ],
        [
            (d["doc_id"], *reference_span_summary(d["text"]))
            for d in read_rows(data_dir, "documents")
        ],
    )
    assert all(any(row[1:5]) for row in rows if row.spans)
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result))


def test_query_detects_base_spans_and_leaves_clean_documents_unchanged(
    spark, medium_dir
):
    assert_base_spans_match(spark, medium_dir)


def test_fuzzed_near_matches_agree_with_reference(spark, tmp_path):
    fragments = [
        *"@.-+ ()😀é\n_%",
        "a",
        "a@b.c",
        "1",
        "007",
        "255",
        "256",
        "1.2.3.4",
        "0" * 25,
        ".9",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (017) 555-0100",
        "+30569309025904",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 10))) for _ in range(4000)]
    assert_base_spans_match(
        spark, write_corpus(tmp_path, to_arrow_table([*EDGE_CASE_TEXTS, *texts]))
    )


def test_very_long_character_runs_and_many_spans(spark):
    many_emails = " ".join(f"u{i}@example.org" for i in range(5000))
    long_runs = [
        "x" * 300_000 + " @",
        "1 " * 200_000,
        "7" * 300_000 + ".1",
        "+1" + " (" * 100_000,
    ]
    result = sanitise(
        make_df(spark, [*long_runs, "a@b" + ".c" * 100_000, many_emails])
    ).orderBy("doc_id")
    assert [row.text for row in result.collect()] == [
        *long_runs,
        "[EMAIL]",
        " ".join(["[EMAIL]"] * 5000),
    ]


@pytest.mark.parametrize("changes", [{}, LARGE_SCALE_CONF])
def test_terms_are_generalised_or_redacted_by_disclosure_risk(spark, changes):
    def make_message(
        i, first_name="Marigold", last_name="Quixley", email="mq@example.org"
    ):
        return f"{make_random_text(i, 8, 30)} write to {first_name} {last_name} at {email} {make_random_text(-i, 8, 30)}"

    filler = [
        f"write to the market at {make_random_text(i, 40, 30)}" for i in range(200)
    ]
    long_prefix = f"😀 QUIXLEY! {make_random_text(0, 60, 30)} "
    cases = {
        **{
            make_message(i): make_message(i, "mar*", "[REDACTED]", "[EMAIL]")
            for i in range(1, 13)
        },
        f"{long_prefix}MQ@example.org": f"{long_prefix.replace('QUIXLEY', '[REDACTED]')}[EMAIL]",
        # A name is kept if its entity is absent, even next to another, weakly correlated entity.
        "Marigold is a flower": "Marigold is a flower",
        "Marigold runs 10.0.0.1": "Marigold [REDACTED] [IP]",
        # Terms that occur only with an entity identify it, whether the text is unique or duplicated.
        "﻿Zebedee: +30569309025904﻿!": "﻿[REDACTED]: [PHONE]﻿!",
        "Yolanda pays with 4111 1111 1111 1111": "[REDACTED] [REDACTED] [REDACTED] [CARD]",
    }
    rows = [
        *enumerate([*filler, *EDGE_CASE_TEXTS, *cases]),
        *[(None, list(cases)[-1])] * 5,
    ]
    with settings(spark, changes):
        result = sanitise(make_df(spark, rows, clashing=True)).collect()
    assert_same_rows(
        [row[:2] for row in result], [(i, cases.get(t, t or "")) for i, t in rows]
    )
    (spans,) = [row.spans for row in result if row.text.startswith("😀 [")]
    assert [(s.kind, s.start, s.end) for s in spans] == [
        ("removed", 2, 9),
        ("email", len(long_prefix), len(long_prefix) + 14),
    ]


@pytest.mark.parametrize("copies", [1, 4])
def test_redacts_name_found_in_only_one_distinct_text(spark, copies):
    texts = ["call Zebedee on +1 017 555 0100"] * copies + ["call on us"] * 40
    assert_same_rows(
        sanitise(make_df(spark, texts)).select("text"),
        [("call [REDACTED] on [PHONE]",)] * copies + [("call on us",)] * 40,
    )


def test_redacts_name_far_from_its_email_address(spark):
    def make_message(i, name="Quixley", email="mq@example.org"):
        return f"{name} {make_random_text(i, 200, 30)} {email}"

    filler = [make_random_text(i, 200, 30) for i in range(100, 160)]
    assert_same_rows(
        sanitise(make_df(spark, [*map(make_message, range(5)), *filler])).select(
            "text"
        ),
        [
            (text,)
            for text in [
                *(make_message(i, "[REDACTED]", "[EMAIL]") for i in range(5)),
                *filler,
            ]
        ],
    )


def test_empty_table(spark):
    assert sanitise(make_df(spark, [])).collect() == []
