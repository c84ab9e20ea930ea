"""Test the queries on zipped and plain dose files against Python's zipfile and csv modules."""

import csv
import io
import re
import zipfile
from collections import Counter, defaultdict

from tests.brute_force import field, read_zip_members
from tests.helpers import assert_same_rows, read_rows
from vaxlake.queries import files, streams


def test_zip_members(spark, data_dir, expected):
    rows = []
    for url, payload in expected.payloads.items():
        entries = read_zip_members(payload) or []
        csv_entries = [
            entry for entry in entries if entry.filename.lower().endswith(".csv")
        ]
        rows += [
            (url, i, e.filename, e.file_size, e in csv_entries[:1])
            for i, e in enumerate(entries)
        ]
    assert_same_rows(files.zip_members(spark, data_dir), rows)


def test_csv_columns(spark, data_dir, expected):
    rows = [
        (url, position, name or None)
        for url, (header, _) in expected.unverified_tables.items()
        for position, name in enumerate(header)
    ]
    assert_same_rows(files.csv_columns(spark, data_dir), rows)


def expected_scan_rows(expected, columns, limit=None):
    tables = expected.tables if limit is None else expected.unverified_tables
    return [
        (url, row_no, len(record), *(field(header, record, name) for name in columns))
        for url, (header, records) in tables.items()
        for row_no, record in enumerate(records[:limit], 1)
    ]


def test_scan(spark, data_dir, expected):
    assert_same_rows(
        files.zip_csv_scan(spark, data_dir),
        expected_scan_rows(expected, files.SCAN_COLUMNS),
    )


def test_scan_with_selected_columns_and_row_limit(spark, data_dir, expected):
    columns = ["lot", "a;b", "nowhere"]
    assert_same_rows(
        files.zip_csv_scan(spark, data_dir, columns, 2),
        expected_scan_rows(expected, columns, 2),
    )


def test_header_drift(spark, data_dir, expected):
    counts = Counter(tuple(header) for header, _ in expected.unverified_tables.values())
    baseline = min(counts, key=lambda header: (-counts[header], ";".join(header)))
    rows = []
    for header, count in counts.items():
        missing = ";".join(name for name in baseline if name not in header)
        added = ";".join(name for name in header if name not in baseline)
        shared = set(header) & set(baseline)
        reordered = sorted(shared, key=header.index) != sorted(
            shared, key=baseline.index
        )
        rows.append((";".join(header), count, missing, added, reordered))
    assert_same_rows(files.header_drift(spark, data_dir), rows)


def test_column_profile(spark, data_dir, expected):
    n_files, columns = Counter(), defaultdict(list)
    for header, records in expected.tables.values():
        for name in set(header) - {""}:
            n_files[name] += 1
            columns[name] += [
                row[header.index(name)] for row in records if len(row) == len(header)
            ]
    rows = []
    for name, values in columns.items():
        patterns = ("", "-?[0-9]+", "0[0-9]+")
        match_counts = [
            sum(bool(re.fullmatch(p, value)) for value in values) for p in patterns
        ]
        n_distinct = len(set(values) - {""})
        max_length = max(map(len, values), default=0)
        rows.append(
            (name, n_files[name], len(values), *match_counts, n_distinct, max_length)
        )
    assert_same_rows(files.archive_column_profile(spark, data_dir), rows)


def test_load_report(spark, data_dir, expected):
    rows = [
        (url, "no_csv", 0, 0, 0)
        for url in expected.payloads
        if url not in expected.tables
    ]
    for url, (_, records) in expected.tables.items():
        doses = [record["doses"] for record in expected.loaded.get(url, [])]
        rows.append((url, "read", len(doses), len(records) - len(doses), sum(doses)))
    assert_same_rows(files.load_archives(spark, data_dir), rows)


def test_every_csv_member_is_loaded(spark, data_dir, expected):
    def summarize_member(payload, entry):
        try:
            text = zipfile.ZipFile(io.BytesIO(payload)).read(entry).decode("latin-1")
        except zipfile.BadZipFile:
            return "unreadable", None, 0, 0, 0, 0
        lines = [
            row
            for row in csv.reader(io.StringIO(text, newline=""), delimiter=";")
            if row
        ]
        if not lines:
            return "no_header", None, 0, 0, 0, 0
        header, *records = lines
        values = [value for record in records for value in record if value]
        n_ragged = sum(len(record) != len(header) for record in records)
        return (
            "read",
            ";".join(header),
            len(records),
            n_ragged,
            len(values),
            sum(map(len, values)),
        )

    rows = [
        (url, position, entry.filename, *summarize_member(payload, entry))
        for url, payload in expected.payloads.items()
        for position, entry in enumerate(read_zip_members(payload) or [])
        if entry.filename.lower().endswith(".csv")
    ]
    assert_same_rows(files.load_all_csv_members(spark, data_dir), rows)


def test_archive_feed_reconciliation(spark, data_dir, expected):
    versions = sorted(
        read_rows(data_dir, "dose_records"), key=lambda row: row["revision"]
    )
    latest_by_id = {row["record_id"]: row for row in versions}

    def classify_record(record):
        latest = latest_by_id.get(record["record_id"])
        if latest is None:
            return "absent"
        if latest["revision"] != record["revision"]:
            return "stale" if latest["revision"] > record["revision"] else "ahead"
        return "equal" if latest["doses"] == record["doses"] else "differing"

    rows = []
    for url, records in expected.loaded.items():
        counts = Counter(map(classify_record, records))
        statuses = ("absent", "stale", "ahead", "equal", "differing")
        rows.append((url, len(records), *(counts[status] for status in statuses)))
    assert_same_rows(files.archive_feed_reconciliation(spark, data_dir), rows)


def test_streaming_monthly_totals(spark, data_dir, expected):
    entries_by_month = defaultdict(list)
    for url, records in expected.loaded.items():
        for record in records:
            entries_by_month[record["ano"], record["mes"]].append(
                (url, record["doses"])
            )
    rows = [
        (*month, len(dict(entries)), len(entries), sum(doses for _, doses in entries))
        for month, entries in entries_by_month.items()
    ]
    assert_same_rows(streams.stream_archive_load(spark, data_dir), rows)
