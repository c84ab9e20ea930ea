"""Tests for splitting files into blocks of records. The corrupted files are synthetic."""

import csv
import io
import random
import zipfile

import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id

from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    get_query_plan,
    settings,
    make_zip,
)
from vaxlake.ingestion.inspection import read_headers
from vaxlake.sources import archives
from vaxlake.sources.archives import (
    read_blocks,
    scan_csv,
    select_columns,
    split_records,
)
from vaxlake.sources.files import CHUNK_BYTES
from vaxlake.sources.tables import create_literal_table


def payloads(spark, **files):
    rows = [(f"{name}.csv", payload) for name, payload in files.items()]
    return create_literal_table(spark, rows, "url string, payload binary")


@pytest.mark.parametrize("block_characters", [1, 2, 7, 100, 10**6])
def test_records_are_independent_of_block_boundaries(spark, block_characters):
    rng = random.Random(block_characters)

    def random_field():
        return "".join(rng.choices(';"\r\n aé\x85', k=rng.randrange(5)))

    records = [[random_field() for _ in range(rng.randint(1, 3))] for _ in range(300)]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerows([["header"], *records])
    files = payloads(spark, a=make_zip({"a.csv": buffer.getvalue()}))
    blocks = read_blocks(files, block_characters=block_characters)
    assert blocks.filter("first_row_no = 1").count() == 1
    assert_same_rows(
        split_records(blocks, []).select("row_no", "fields"), enumerate(records, 1)
    )


def test_bare_carriage_returns_and_stray_quotes_are_parsed_as_text(spark):
    files = payloads(spark, a=b'a;b\nx\ry;5"\n"p"q;r\n"never closed;\nstill')
    assert_same_rows(
        scan_csv(files, ["a", "b"]).drop("url"),
        [(1, 2, "x\ry", '5"'), (2, 2, "pq", "r"), (3, 1, "never closed;\nstill", None)],
    )


def test_batched_column_selection_matches_split_records(spark):
    rng = random.Random(0)
    header = ["b", None, "a", "b"]

    def random_records(count):
        lengths = rng.choices(range(1, 10), k=count)
        return ["".join(rng.choices(';;""a é\n', k=length)) for length in lengths]

    rows = [("long", header, 5, random_records(20_000)), ("empty", None, 1, [])]
    rows += [
        ("other", ["a", "c"], 1, random_records(50)),
        ("plain", ["c"], 1, ["x;", ";"]),
    ]
    schema = (
        "url string, header array<string>, first_row_no bigint, records array<string>"
    )
    blocks = create_literal_table(spark, rows, schema).coalesce(1)
    expected = []
    for url, names, row_no, record, fields in split_records(
        blocks, ["url", "header"]
    ).collect():
        by_name = dict(reversed(list(zip(names, fields))))
        expected.append(
            (url, row_no, record, len(fields), *(by_name.get(n) or None for n in "abc"))
        )

    selected_df = select_columns(blocks, list("abc"))
    assert_same_rows(selected_df, expected)
    outer_df = select_columns(blocks, list("abc"), outer=True)
    assert_same_rows(outer_df, [*expected, ("empty", *[None] * 6)])
    assert "lambdafunction" not in get_query_plan(selected_df)


@pytest.mark.parametrize(("size", "n_passes"), [(CHUNK_BYTES, 1), (CHUNK_BYTES + 1, 2)])
def test_verification_decompresses_only_large_members_twice(
    monkeypatch, size, n_passes
):
    archive = zipfile.ZipFile(io.BytesIO(make_zip({"a.csv": "x" * size})))
    calls = []
    original_open = archive.open
    monkeypatch.setattr(
        archive, "open", lambda entry: calls.append(entry) or original_open(entry)
    )
    assert (
        b"".join(
            archives._decompress_member(archive, archive.infolist()[0], verify=True)
        )
        == b"x" * size
    )
    assert len(calls) == n_passes


def test_long_field_is_not_truncated(spark):
    long_value = 'line ""quoted"";\n' * 100_000
    files = payloads(spark, a=f'a\n"{long_value}"\n'.encode())
    assert scan_csv(files, ["a"]).first().a == long_value.replace('""', '"')


def test_large_file_is_parsed_by_multiple_tasks(spark, tmp_path):
    path = tmp_path / "large 100%.zip"
    path.write_bytes(
        make_zip({"a.csv": "n\n" + "".join(f"{n}\n" for n in range(1, 800_001))})
    )
    files = create_literal_table(
        spark, [("large", str(path))], "url string, path string"
    )
    with settings(spark, LARGE_SCALE_CONF):
        records = scan_csv(files, ["n"]).withColumn("task", spark_partition_id())
        task_counts = (
            records.groupBy("task").agg(count_if(col("n") == col("row_no"))).collect()
        )
    assert sum(count for _, count in task_counts) == 800_000
    assert len(task_counts) > 1


def test_corrupt_member_yields_no_records_regardless_of_corruption_offset(spark):
    large = make_zip(
        {"a.csv": "n\n" + "1\n" * CHUNK_BYTES + "last\n"}, zipfile.ZIP_STORED
    )
    bzip2 = make_zip({"a.csv": "n\n1\n"}, zipfile.ZIP_BZIP2)
    files = payloads(
        spark, a=large.replace(b"last", b"lost"), b=bzip2.replace(b"BZh9", b"BZx9")
    )
    assert_same_rows(
        read_blocks(files).select("problem", "records"), [("damaged", [])] * 2
    )


def test_scan_tolerates_corruption_at_any_byte(spark, tmp_path):
    valid_zip = make_zip({"a.csv": "n\n1\n2\n"})
    rows = []
    for offset in range(len(valid_zip)):
        for byte in (0x00, 0x0E, 0xFF):
            path = tmp_path / f"{offset}-{byte}.zip"
            path.write_bytes(
                valid_zip[:offset] + bytes([byte]) + valid_zip[offset + 1 :]
            )
            rows.append((path.name, str(path), path.read_bytes()))
    files = create_literal_table(spark, rows, "url string, path string, payload binary")
    payload_rows = scan_csv(files.drop("path"), ["n"]).collect()
    assert {(row.row_no, row.n) for row in payload_rows} == {(1, "1"), (2, "2")}
    assert_same_rows(scan_csv(files.drop("payload"), ["n"]), payload_rows)


def make_corrupt_archives(n_bytes):
    """Return two archives of one CSV: one with a bad checksum, one with a corrupt deflate stream."""
    text = "n\n" + "".join(f"{n:07d}\n" for n in range(n_bytes // 8)) + "last\n"
    deflated = make_zip({"a.csv": text})
    stored = make_zip({"a.csv": text}, zipfile.ZIP_STORED)
    stream_end = deflated.rindex(b"PK\x01\x02")
    return {
        f"checksum {n_bytes}": stored.replace(b"last", b"lost"),
        f"stream {n_bytes}": deflated[: stream_end - 40]
        + b"\xff" * 40
        + deflated[stream_end:],
    }


def test_trailing_corruption_does_not_affect_previews_or_headers(spark):
    corrupt_zips = (
        make_corrupt_archives(2**10)
        | make_corrupt_archives(2**20)
        | make_corrupt_archives(2**23)
    )
    files = payloads(spark, **corrupt_zips)
    previews = read_blocks(files, row_limit=5, verify=False).select(
        "problem", "header", "records"
    )
    assert_same_rows(previews, [(None, ["n"], [f"{n:07d}" for n in range(5)])] * 6)
    assert_same_rows(read_headers(files).select("header"), [(["n"],)] * 6)
    assert_same_rows(read_blocks(files).select("problem"), [("damaged",)] * 6)
    # A full scan without verification returns the records before the corruption and doesn't raise.
    counts = scan_csv(files, ["n"], verify=False).groupBy("url").count().collect()
    assert len(counts) == 6 and all(count > 50 for _, count in counts)
