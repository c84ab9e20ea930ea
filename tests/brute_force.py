"""Brute-force Python reference implementations for queries that cannot be expressed in SQL."""

import csv
import hashlib
import html
import io
import json
import re
import unicodedata
import zipfile
from collections import defaultdict, namedtuple
from functools import cached_property
from urllib.parse import urlsplit

import numpy as np

from tests.helpers import read_rows, run_reference_sql

Resource = namedtuple("Resource", "dataset pos name format url")
Candidate = namedtuple(
    "Candidate", "dataset seq pos month_no name url slug extension object_key"
)
Entry = namedtuple("Entry", "dataset seq name url object_key status size sha256")

NUMERIC_COLUMNS = ("record_id", "revision", "ano", "mes", "doses")

# Portuguese month names, and regexes for a page's heading, HTML tags and data file URL.
MONTH_NAMES = ["janeiro", "fevereiro", "março", "abril", "maio", "junho"]
MONTH_NAMES += ["julho", "agosto", "setembro", "outubro", "novembro", "dezembro"]
HEADING_PATTERN = r"(?s)<h1[^>]*>(.*?)</h1>"
TAG_PATTERN = r"<[^>]+>"
DATA_URL_PATTERN = r'(?i)https?://[^"<> ]+\.(zip|csv)(\?[^"<> ]*)?'


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def is_successful_response(row):
    return row["status"] is not None and row["status"] < 400


def is_dose_file(resource):
    return str(resource.format).upper() == "CSV" and "/PNI/csv/" in str(resource.url)


def read_zip_members(payload):
    """Return the members of a ZIP archive, or None if the payload is not a valid ZIP."""
    try:
        return zipfile.ZipFile(io.BytesIO(payload)).infolist()
    except zipfile.BadZipFile:
        return None


def extract_csv_bytes(url, payload, verify=True):
    """Return the payload's CSV bytes, or an error code string if no CSV can be extracted."""
    if read_zip_members(payload) is None:
        return payload if url.lower().endswith(".csv") else "not_zip"
    for member in read_zip_members(payload):
        if member.filename.lower().endswith(".csv"):
            member.CRC = member.CRC if verify else None
            try:
                return zipfile.ZipFile(io.BytesIO(payload)).read(member)
            except zipfile.BadZipFile:
                return "not_zip"
    return "no_csv"


def field(header, record, name):
    return next(
        (value or None for column, value in zip(header, record) if column == name), None
    )


class ExpectedResults:
    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.responses = {
            row["dataset"]: row for row in read_rows(data_dir, "catalog_responses")
        }
        self.pages = self._contents("portal_pages", "html")
        self.payloads = self._contents("remote_files", "payload")

    def _contents(self, table, column):
        rows = read_rows(self.data_dir, table)
        return {
            row["url"]: row[column]
            for row in rows
            if is_successful_response(row) and row[column] is not None
        }

    def stated(self, query_name):
        return run_reference_sql(self.data_dir, query_name).to_pylist()

    @cached_property
    def routes(self):
        return {row["dataset"]: row["route"] for row in self.stated("catalog_status")}

    @cached_property
    def listed(self):
        return [
            Resource(dataset, pos, *map(item.get, ("name", "format", "url")))
            for dataset, response in self.responses.items()
            if self.routes[dataset] == "api"
            for pos, item in enumerate(
                json.loads(response["body"])["result"]["resources"]
            )
        ]

    @cached_property
    def scraped(self):
        by_dataset = defaultdict(list)
        for link in sorted(
            self.stated("page_links"), key=lambda link: link["link_pos"]
        ):
            page, resources = (
                self.pages.get(link["resource_url"], ""),
                by_dataset[link["dataset"]],
            )
            titles = [
                re.sub(TAG_PATTERN, "", text).strip()
                for text in re.findall(HEADING_PATTERN, page)
            ]
            titles.append(link["href"].split("/")[-1])
            if url := re.search(DATA_URL_PATTERN, page):
                name, url = map(html.unescape, (titles[0], url[0]))
                resources.append(
                    Resource(link["dataset"], len(resources), name, "CSV", url)
                )
        return [resource for resources in by_dataset.values() for resource in resources]

    @cached_property
    def resources(self):
        return self.listed + [
            row for row in self.scraped if self.routes[row.dataset] == "fallback"
        ]

    @cached_property
    def candidates(self):
        def parse_month(resource):
            matches = [month in str(resource.name).lower() for month in MONTH_NAMES]
            return matches.index(True) + 1 if any(matches) else 99

        result = []
        for dataset, files in group_by_key(
            filter(is_dose_file, self.resources), lambda r: r[0]
        ).items():
            for seq, file in enumerate(sorted(files, key=parse_month), 1):
                ascii_chars = filter(
                    str.isascii, unicodedata.normalize("NFKD", file.name or "")
                )
                slug = (
                    "_".join(re.findall("[a-z0-9]+", "".join(ascii_chars).lower()))
                    or "sem_nome"
                )
                basename = (
                    urlsplit(file.url).path.split("/")[-1].split(";")[0].lstrip(".")
                )
                extension = (
                    basename[basename.rindex(".") :] if "." in basename else ".csv"
                )
                object_key = (
                    f"pni/ano={self.responses[dataset]['ano']}/{slug}{extension}"
                )
                fields = (
                    file.pos,
                    parse_month(file),
                    file.name,
                    file.url,
                    slug,
                    extension,
                    object_key,
                )
                result.append(Candidate(dataset, seq, *fields))
        return sorted(result)

    @cached_property
    def manifest(self):
        last_by_key = {
            file.object_key: file
            for file in self.candidates
            if file.url in self.payloads
        }
        entries = []
        for file in self.candidates:
            outcome = "failed", None, None
            if (payload := self.payloads.get(file.url)) is not None:
                status = "ok" if last_by_key[file.object_key] is file else "superseded"
                outcome = status, len(payload), hashlib.sha256(payload).hexdigest()
            entries.append(
                Entry(*file[:2], file.name, file.url, file.object_key, *outcome)
            )
        return entries

    @cached_property
    def landed(self):
        return [entry for entry in self.manifest if entry.status == "ok"]

    @cached_property
    def tables(self):
        """The (header, records) of every file with a readable CSV, keyed by URL."""
        return self._tables(verify=True)

    @cached_property
    def unverified_tables(self):
        """Like `tables`, but without CRC checks: readers that stop early cannot detect a bad CRC."""
        return self._tables(verify=False)

    def _tables(self, verify):
        tables = {}
        for url, payload in self.payloads.items():
            if isinstance(content := extract_csv_bytes(url, payload, verify), bytes):
                stream = io.StringIO(content.decode("latin-1"), newline="")
                if rows := [row for row in csv.reader(stream, delimiter=";") if row]:
                    tables[url] = rows[0], rows[1:]
        return tables

    @cached_property
    def loaded(self):
        """The successfully parsed records, as lists of dicts keyed by URL."""
        records_by_url = defaultdict(list)
        for url, (header, records) in self.tables.items():
            for record in records:
                raw_values = [
                    field(header, record, name) or "" for name in NUMERIC_COLUMNS
                ]
                are_integers = all(
                    re.fullmatch("-?[0-9]{1,18}", value) for value in raw_values
                )
                if are_integers and len(record) == len(header):
                    numeric_fields = dict(zip(NUMERIC_COLUMNS, map(int, raw_values)))
                    columns = [
                        "vaccine" if name == "VACCINE" else name for name in header
                    ]
                    string_fields = {
                        name: field(columns, record, name)
                        for name in ("mun_raw", "vaccine")
                    }
                    records_by_url[url].append(numeric_fields | string_fields)
        return dict(records_by_url)

    @cached_property
    def trusted_from_files(self):
        """The latest revision of each landed record, if valid, with its resolved `mun_code`."""
        landed_records = [
            record
            for entry in sorted(self.landed, key=lambda entry: entry.object_key)
            for record in self.loaded.get(entry.url, [])
        ]
        latest_by_id = {
            row["record_id"]: row
            for row in sorted(landed_records, key=lambda r: r["revision"])
        }
        mun_codes = [
            row["mun_code"] for row in read_rows(self.data_dir, "municipalities")
        ]
        valid_records = []
        for record in latest_by_id.values():
            normalized_code = (record["mun_raw"] or "").strip().removesuffix(".0")
            matches = [
                code for code in mun_codes if normalized_code in (code, code[:6])
            ]
            if len(matches) == 1 and record["doses"] >= 0 and 1 <= record["mes"] <= 12:
                valid_records.append(record | {"mun_code": matches[0]})
        return valid_records


def pairwise_distances(points):
    return np.linalg.norm(points[:, None] - points[None], axis=2)


def component_labels(edges):
    """Map each node to the smallest node in its connected component."""
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    labels = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += adjacency[node]
    return labels


def dbscan_labels(ids, points, radius, min_points):
    """Run DBSCAN and return (id, role, cluster) for every point."""
    neighbors = {
        point_id: [ids[i] for i in np.flatnonzero(distances <= radius)]
        for point_id, distances in zip(ids, pairwise_distances(points))
    }
    core_ids = {point_id for point_id in ids if len(neighbors[point_id]) >= min_points}
    labels = component_labels(
        (point_id, other)
        for point_id in core_ids
        for other in core_ids.intersection(neighbors[point_id])
    )
    rows = []
    for point_id in ids:
        cluster = min(
            (labels[other] for other in neighbors[point_id] if other in core_ids),
            default=None,
        )
        role = (
            "core" if point_id in core_ids else "noise" if cluster is None else "border"
        )
        rows.append((point_id, role, cluster))
    return rows


def area_under_roc(scores, labels):
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    margins = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float(np.sign(margins).mean() + 1) / 2
