"""Test the catalog queries that SQL can't express against a plain Python reference."""

from collections import Counter
from operator import itemgetter

from tests.brute_force import (
    extract_csv_bytes,
    group_by_key,
    is_dose_file,
    read_zip_members,
)
from tests.helpers import assert_same_rows, read_visible_files
from tests.odd_tables import PORTAL_URL
from vaxlake.plans.dose_ingestion import ingest_requests
from vaxlake.queries import catalog
from vaxlake.queries.inputs import Inputs


def test_page_resources(spark, data_dir, expected):
    assert_same_rows(catalog.page_resources(spark, data_dir), expected.scraped)


def test_each_dataset_is_listed_by_one_route(spark, data_dir, expected):
    origins = {"api": "api", "fallback": "page"}
    rows = [(*row, origins[expected.routes[row.dataset]]) for row in expected.resources]
    assert_same_rows(catalog.catalog_fallback(spark, data_dir), rows)


def test_resource_counts_include_empty_datasets(spark, data_dir, expected):
    counts = Counter(row.dataset for row in expected.resources)
    rows = [
        (dataset, response["ano"], expected.routes[dataset], counts[dataset])
        for dataset, response in expected.responses.items()
    ]
    assert_same_rows(catalog.resource_counts(spark, data_dir), rows)


def test_discovery_problems(spark, data_dir, expected):
    rows = [
        (link["dataset"], link["resource_url"], "no_resource_page")
        for link in expected.stated("page_links")
        if expected.routes[link["dataset"]] == "fallback" and not link["available"]
    ]
    for dataset, route in expected.routes.items():
        if route == "error":
            rows.append((dataset, None, "bad_catalog"))
        if route == "fallback" and PORTAL_URL + dataset not in expected.pages:
            rows.append((dataset, PORTAL_URL + dataset, "no_dataset_page"))
    assert_same_rows(catalog.discovery_problems(spark, data_dir), rows)


def test_monthly_resources(spark, data_dir, expected):
    rows = [file[:6] for file in expected.candidates]
    assert_same_rows(catalog.monthly_resources(spark, data_dir), rows)


def test_object_keys(spark, data_dir, expected):
    key_counts = Counter(file.object_key for file in expected.candidates)
    rows = [
        (*file[:2], *file[4:], key_counts[file.object_key])
        for file in expected.candidates
    ]
    assert_same_rows(catalog.object_keys(spark, data_dir), rows)


def test_missing_months(spark, data_dir, expected):
    rows = []
    for dataset, response in expected.responses.items():
        files = [file for file in expected.candidates if file.dataset == dataset]
        availability = {
            month: [
                file.url in expected.payloads
                for file in files
                if file.month_no == month
            ]
            for month in range(1, 13)
        }
        checks = (
            lambda flags: not flags,
            lambda flags: flags and not any(flags),
            lambda flags: len(flags) > 1,
        )
        month_lists = [
            ",".join(str(month) for month in availability if check(availability[month]))
            for check in checks
        ]
        n_listed = sum(row.dataset == dataset for row in expected.resources)
        n_undated = sum(file.month_no == 99 for file in files)
        rows.append(
            (dataset, response["ano"], n_listed, len(files), n_undated, *month_lists)
        )
    assert_same_rows(catalog.missing_months(spark, data_dir), rows)


def test_catalog_page_mismatch(spark, data_dir, expected):
    api, page = (
        {
            (row.dataset, row.url): row.name
            for row in filter(is_dose_file, reversed(resources))
            if expected.routes[row.dataset] == "api"
            and PORTAL_URL + row.dataset in expected.pages
        }
        for resources in (expected.listed, expected.scraped)
    )
    rows = [(*key, "api_only", api[key], None) for key in api.keys() - page.keys()]
    rows += [(*key, "page_only", None, page[key]) for key in page.keys() - api.keys()]
    common_keys = api.keys() & page.keys()
    rows += [
        (*key, "name", api[key], page[key])
        for key in common_keys
        if api[key] != page[key]
    ]
    assert_same_rows(catalog.catalog_page_mismatch(spark, data_dir), rows)


def test_inspect_archives(spark, data_dir, expected):
    def build_preview(url):
        if url not in expected.payloads:
            return [
                ("error", 0, 0, "no_resource" if url is None else "download_failed")
            ]
        payload = expected.payloads[url]
        entries = read_zip_members(payload)
        content = extract_csv_bytes(url, payload, verify=False)
        if entries is None or content == "not_zip":
            return [("error", 0, 0, "not_zip")]
        rows = [("member", 0, pos, entry.filename) for pos, entry in enumerate(entries)]
        if url not in expected.unverified_tables:
            return [
                *rows,
                ("error", 0, 0, "no_csv" if content == "no_csv" else "no_header"),
            ]
        header, records = expected.unverified_tables[url]
        for pos, name in enumerate(header):
            rows.append(("column", 0, pos, name or None))
            for row_no, record in enumerate(records[:5], 1):
                rows.append(
                    ("cell", row_no, pos, "".join(record[pos : pos + 1]) or None)
                )
        return rows

    first_urls = {
        file.dataset: file.url for file in expected.candidates if file.seq == 1
    }
    rows = [
        (name, *row)
        for name in expected.responses
        for row in build_preview(first_urls.get(name))
    ]
    assert_same_rows(catalog.inspect_archives(spark, data_dir), rows)


def test_manifest(spark, data_dir, expected):
    assert_same_rows(catalog.ingest_monthly(spark, data_dir), expected.manifest)


def test_resumed_ingestion_matches_uninterrupted_run(spark, data_dir, expected):
    rows = [
        (
            e.object_key,
            expected.responses[e.dataset]["ano"],
            e.size,
            e.sha256,
            1 + (e.seq > 6),
        )
        for e in expected.landed
    ]
    assert_same_rows(catalog.ingest_monthly_restart(spark, data_dir), rows)


def test_dose_rates_from_published_sources(spark, data_dir, expected):
    estimates = expected.stated("trusted_population")
    population_by_key = {
        (row["mun_code"], row["ano"]): row["population"] for row in estimates
    }
    rows = []
    for key, records in group_by_key(
        expected.trusted_from_files, itemgetter("mun_code", "ano")
    ).items():
        doses = sum(record["doses"] for record in records)
        population = population_by_key.get(key)
        rows.append(
            (
                *key,
                len(records),
                doses,
                population,
                1000 * doses / population if population else None,
            )
        )
    assert rows
    assert_same_rows(catalog.catalog_to_dose_rates(spark, data_dir), rows)


def test_coverage_from_published_files(spark, data_dir, expected):
    def get_join_key(row):
        return row["mun_code"], row["ano"], (row["vaccine"] or "").strip().upper()

    records_by_key = group_by_key(expected.trusted_from_files, get_join_key)
    rows = []
    for target in expected.stated("coverage_by_vaccine"):
        key, population = (
            target["mun_code"],
            target["ano"],
            target["vaccine"],
        ), target["population"]
        doses = sum(record["doses"] for record in records_by_key[key])
        rows.append(
            (
                *key,
                len(records_by_key[key]),
                doses,
                population,
                doses / population if (population or 0) > 0 else None,
            )
        )
    assert any(row[3] for row in rows)
    assert_same_rows(catalog.landed_files_to_coverage(spark, data_dir), rows)


def test_strict_requests_ingest_only_fully_listed_datasets(
    spark, lake, lake_dir, data_dir, expected
):
    links = sorted(expected.stated("page_links"), key=itemgetter("link_pos"))

    def get_failure(dataset):
        if expected.responses.get(dataset, {}).get("status") is None:
            return "no_answer", None
        if expected.routes[dataset] == "error":
            return "bad_catalog", None
        page_urls = [
            PORTAL_URL + dataset,
            *(link["resource_url"] for link in links if link["dataset"] == dataset),
        ]
        missing_urls = [url for url in page_urls if url not in expected.pages]
        return (
            ("page_failed", missing_urls[0])
            if missing_urls and expected.routes[dataset] == "fallback"
            else None
        )

    rows, raw_files = [], {}
    for request in sorted(expected.stated("source_urls"), key=itemgetter("request_id")):
        request_fields = _, dataset, ano = itemgetter("request_id", "dataset", "ano")(
            request
        )
        if get_failure(dataset):
            rows.append(
                (*request_fields, *get_failure(dataset), None, None, None, None)
            )
            continue
        files = [file for file in expected.candidates if file.dataset == dataset]
        downloaded = [file for file in files if file.url in expected.payloads]
        landed = {
            f"pni/ano={ano}/{f.slug}{f.extension}": expected.payloads[f.url]
            for f in downloaded
        }
        n_listed = sum(row.dataset == dataset for row in expected.resources)
        rows.append(
            (
                *request_fields,
                "done",
                None,
                n_listed,
                len(files),
                len(files) - len(downloaded),
                len(landed),
            )
        )
        raw_files |= landed
    inputs = Inputs(spark, data_dir)
    assert_same_rows(ingest_requests(lake, inputs.web(), inputs.ingest_requests), rows)
    assert read_visible_files(lake_dir / "raw") == raw_files
