"""Small input tables in which nearly every row is an edge case.

All data is synthetic, including the patient records and the deliberately corrupted text.
"""

import gzip
import json
import math
import random
import zipfile
from datetime import date, datetime, timedelta
from itertools import product

from tests.helpers import make_dose, make_municipality, target, make_zip

PORTAL_URL = "https://portal.example/dataset/"
FILES_URL = "https://files.example/PNI/csv/"
HEADER = "record_id;revision;mun_raw;ano;mes;doses;lot;notes"
YEARS = range(2020, 2026)
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

MUNICIPALITIES = [
    make_municipality(
        "1000011", income=900.0, hdi=0.6, urban_share=0.5, population=5000
    ),
    make_municipality(
        "1000022", income=900.0, hdi=0.7, urban_share=0.9, neighbours=["1000011", None]
    ),
    make_municipality(
        "1000023", income=math.nan, hdi=0.5, urban_share=0.2, neighbours=["1000023"]
    ),
    make_municipality(
        "1000034", income=math.inf, hdi=0.8, population=0, neighbours=["1000022"] * 2
    ),
    make_municipality(
        "2000015", 2, income=1500.5, hdi=0.65, urban_share=0.4, mun_name=' A, "B" '
    ),
    make_municipality(
        "2000026", 2, income=700.0, hdi=0.55, urban_share=0.7, mun_name="S\ná\r\no\r"
    ),
    make_municipality(
        "2000037", 2, income=2100.0, hdi=0.9, urban_share=0.6, mun_name="#back\\slash"
    ),
    make_municipality(
        "0300048", 3, macro_region="S", population=70, neighbours=["7777777", "2000015"]
    ),
    make_municipality("3000059", 3, macro_region="S", population=70, mun_name=""),
    make_municipality(
        "4000060", 4, income=400.0, hdi=0.52, urban_share=0.1, population=12
    ),
]
CODES = [row["mun_code"] for row in MUNICIPALITIES]
EDGE_CASE_CODES = [
    *[
        "100001",
        "100002",
        "030004",
        "300048",
        "1000012",
        "1000011.0",
        "100001.0.0",
        "1000011 .0",
    ],
    *[
        f"\t200001.0{NO_BREAK_SPACE}",
        "\N{EM SPACE}2000026\n",
        "\N{FULLWIDTH DIGIT ONE}000011",
    ],
    *[None, "", " ", ".0", "NA"],
]
REQUESTED_SLUGS = [
    None,
    "",
    " é*~+/&%7E",
    "é-rival",
    "scraped",
    "pageless",
    "silent",
    "refused",
]
REQUESTED_SLUGS += ["none-listed", "only-failed.zip", "whole-pages"]


def build_tables():
    rng = random.Random(5)
    return {
        "municipalities": MUNICIPALITIES,
        "dose_records": _make_dose_records(rng),
        "target_populations": _make_targets(rng),
        "series_targets": _make_series_targets(),
        "facilities": [
            {"facility_id": facility_id, "mun_code": code, "facility_name": "Posto"}
            for facility_id, code in enumerate(
                ["1000011", "2000015", None, "7777777"], 1
            )
        ],
        "vaccines": [
            {
                "vaccine": name,
                "vaccine_name": name,
                "series_doses": series_doses,
                "min_gap_days": min_gap_days,
            }
            for name, series_doses, min_gap_days in [
                ("UNO", 1, None),
                ("DUO", 2, 30),
                ("TRIO", 3, 400),
            ]
        ],
        "ingest_requests": [
            {
                "request_id": request_id,
                "ano": ano,
                "dataset_slug": slug,
                "requested_at": datetime.min,
            }
            for request_id, (ano, slug) in enumerate(
                product([None, 2021], REQUESTED_SLUGS)
            )
        ],
        "catalog_responses": _make_catalogs(),
        "portal_pages": _make_pages(),
        "remote_files": _make_files(),
        "population_responses": _make_population_responses(),
    }


def _make_dose_records(rng):
    def sample_value(typical_values, edge_cases):
        return rng.choice(edge_cases if rng.random() < 0.1 else typical_values)

    rows = []
    for record_id in [*range(-3, 700), 2**62 + 1, 2**62 + 2]:
        for revision in rng.sample(range(-1, 5), sample_value([1, 1, 2], [4])):
            ano = rng.choice(YEARS)
            applied_on = date(ano, 1, 1) + timedelta(rng.choice([0, 20, 100, 364]))
            received_at = datetime(
                sample_value([2024, 2025], [2026]), *rng.choice([(1, 1), (12, 31, 23)])
            )
            record = make_dose(
                record_id,
                revision,
                received_at=received_at,
                mun_raw=sample_value(CODES[:1] * 4 + CODES[1:-1], EDGE_CASE_CODES),
                ano=sample_value([ano], [None, 1900, -5, 2052]),
                mes=sample_value(range(1, 13), [None, 0, 13]),
                doses=sample_value([1, 1, 1, 2], [None, -1, 0, 40]),
                vaccine=sample_value(
                    ["UNO", "DUO", "TRIO"],
                    [None, "", " duo\t", f"uno{NO_BREAK_SPACE}", "X"],
                ),
                age_band=sample_value(["0-1", "60+"], [None, " 0-1"]),
                applied_on=sample_value([applied_on], [None, date(1970, 1, 1)]),
                dose_no=sample_value([1, 2, 3], [None, 0]),
                patient_id=sample_value([7] * 6 + list(range(12)), [None]),
                facility_id=sample_value([1, 2, 3, 4], [None, 99]),
                notes=sample_value(
                    [None], ["", NO_BREAK_SPACE, "two\nlines", "\N{SYRINGE}" * 20]
                ),
            )
            rows += [record] * sample_value([1], [2, 3])
    rows += [rows[0]] * 500
    rng.shuffle(rows)
    return rows


def _make_targets(rng):
    keys = product([*CODES, "7777777"], YEARS, ["UNO", "DUO", "duo"], ["0-1", "60+"])
    population_overrides = {
        ("1000022", 2021): None,
        ("1000023", 2022): 0,
        ("2000015", 2024): -2,
    }
    return [
        target(
            code,
            ano,
            population,
            vaccine=vaccine,
            age_band=age_band,
            district_id=district_id,
        )
        for code, ano, vaccine, age_band in keys
        if (code, ano) != ("2000026", 2022)
        for district_id in range(5 if code == CODES[0] else 1)
        for population in [
            population_overrides.get((code, ano), rng.choice([None, 0, 2, 3, 5]))
        ]
    ] + [target(CODES[0], 2019, None)]


def _make_series_targets():
    keys = list(product([*CODES, "7777777"], YEARS, ["UNO", "DUO", "duo", "TRIO"]))
    columns = ("target_id", "mun_code", "ano", "vaccine", "people")
    rows = [
        (n, *key, [None, 0, 1, 3, -1][n % 5]) for n, key in enumerate(keys + keys[:50])
    ]
    return [dict(zip(columns, row)) for row in rows]


def _make_catalogs():
    def make_body(*resources, success=True):
        items = [
            dict(zip(("name", "format", "url"), resource)) for resource in resources
        ]
        return json.dumps(
            {"result": {"url": "decoy", "resources": items}, "success": success}
        )

    def make_single_file_body(filename):
        return make_body(("Maio " + filename, "CSV", FILES_URL + filename))

    valid_body = make_body(
        ("Vacinação - MARÇO", "csv", FILES_URL + "usual.zip"),
        ("Marco", "CSV", FILES_URL + "plain.CSV"),
        ("Dezembro a Janeiro", "Csv", FILES_URL + "ragged.zip"),
        ("Maio 2024", "CSV", FILES_URL + "usual.zip"),
        ("Maio-2024", "CSV", FILES_URL + "a b.ZIP;v=1?x=2.5#y.z"),
        ("maio_2024", "CSV", FILES_URL + "failed.zip"),
        ("1ª Dose Jun\N{EN DASH}Jul junho", "CSV", FILES_URL + "absent"),
        (None, "CSV", FILES_URL + ".zip"),
        ("***", "CSV", FILES_URL + "empty.csv"),
        ("Abril", " CSV", FILES_URL + "usual.zip"),
        ("Abril", None, FILES_URL + "silent.zip"),
        ("Abril", "CSV", FILES_URL.lower() + "usual.zip"),
        ("Abril", "CSV", None),
        ("", "CSV", ""),
        (),
    )
    responses = {
        "doses-aplicadas-2024": (200, valid_body),
        "é-rival": (302, make_body(("MAIO 2024!", "CSV", FILES_URL + "reordered.zip"))),
        "scraped": (500, valid_body),
        "pageless": (404, None),
        "whole-pages": (503, None),
        "self-closed": (200, valid_body + '], "x": ['),
        "silent": (None, valid_body),
        "none-listed": (200, make_body()),
        "refused": (
            200,
            make_body(("Maio", "CSV", FILES_URL + "usual.zip"), success=False),
        ),
        "quoted-success": (200, make_body(success="true")),
        "upper-case": (200, valid_body.replace("success", "Success")),
        "cut-off": (200, valid_body[:-1]),
        "trailing": (200, valid_body + " x"),
        "single-quoted": (200, make_body().replace('"', "'")),
        "in-array": (200, f"[{valid_body}]"),
        "null-item": (200, make_body().replace("[]", "[{}, null]")),
        "number-item": (200, make_body().replace("[]", "[{}, 3]")),
        "object-list": (200, make_body().replace("[]", "{}")),
        "no-body": (200, None),
    }
    archives = [
        "leaflet",
        "blank",
        "bare",
        "failed",
        "damaged",
        "header-only",
        "cut-off",
    ]
    for filename in ["plain.CSV", *(f"{name}.zip" for name in archives)]:
        responses[f"only-{filename}"] = (200, make_single_file_body(filename))
    return [
        {
            "dataset": name,
            "ano": 2024,
            "fetched_at": datetime.min,
            "status": status,
            "body": body,
        }
        for name, (status, body) in responses.items()
    ]


def _make_pages():
    def make_links(*resource_ids):
        return "".join(
            f'<a href="/dataset/scraped/resource/{resource_id}">'
            for resource_id in resource_ids
        )

    def make_resource_page(heading, filename):
        return f'{heading}<a href="{FILES_URL}{filename}">'

    ignored_links = "<a href='/dataset/scraped/resource/c3'>" + make_links(
        "C3"
    ).replace('="', '="https://x')
    pages = {
        "scraped": (
            200,
            make_links("b2", "a1", "b2", "0", "d4", "e5", "f6", "7-7") + ignored_links,
        ),
        "doses-aplicadas-2024": (200, make_links("a1", "e5")),
        "none-listed": (200, make_links("b2")),
        "é-rival": (500, make_links("a1")),
        "whole-pages": (200, make_links("a1", "d4")),
        "silent": (200, None),
        "scraped/resource/b2": (
            200,
            make_resource_page("<H1>x</H1>", "reordered.zip?a=1&amp;b=2"),
        ),
        "scraped/resource/a1": (
            200,
            make_resource_page(
                '<h1 id="t">\n <b>Mar&ccedil;o</b> &amp;lt; &#x31;&nbsp;&amp\n</h1>',
                "usual.zip",
            ),
        ),
        "scraped/resource/c3": (200, make_resource_page("<h1>Abril</h1>", "usual.zip")),
        "scraped/resource/d4": (
            200,
            make_resource_page("<h1>Leaflet</h1>", "leaflet.pdf"),
        ),
        "scraped/resource/e5": (
            200,
            make_resource_page("<h1></h1><h1>Maio</h1>", "packed.csv.gz"),
        ),
        "scraped/resource/f6": (503, make_resource_page("<h1>Julho</h1>", "usual.zip")),
        "scraped/resource/7-7": (
            None,
            make_resource_page("<h1>Agosto</h1>", "usual.zip"),
        ),
    }
    return [
        {"url": PORTAL_URL + path, "status": status, "html": html}
        for path, (status, html) in pages.items()
    ]


def _make_files():
    valid_csv = (
        f"{HEADER}\n1;1;1000011;2024;3;1;007;\n2;1;100001;2024;3;2;NA;São João\n"
    )
    ragged_csv = "\r\n".join(
        [
            *[
                "",
                HEADER,
                '3;1;2000015.0;2024;1;1;"";"a;\nb ""c"""',
                "",
                HEADER,
                "4;1",
                " ",
            ],
            *['5;1;1000011;2024;13;-2;x;5" disk\x85', "6;1;1000011;2024;1;1;;;extra"],
            *[
                "7;1;1000011;2024;1; 1;;",
                "8;1;1000011;2024;1;+1;;",
                '9;1;1000011;2024;1;"1\n";;',
            ],
            *[
                f"{'9' * 19};1;1000011;2024;1;1;;",
                f"{'9' * 18};-1;1000011;{'7' * 12};01;003;;",
            ],
            *[
                "1;1;2000026;2024;3;5;;",
                "2;2;unknown;2024;3;2;;",
                "1;1;2000037;2024;3;6;;",
            ],
        ]
    )
    reordered_csv = (
        'doses;mes;ano;;"a;b";revision;record_id;doses;mun_raw;VACCINE;vaccine\n'
    )
    reordered_csv += "4;5;2023;x;y;3;20;9;030004; duo;UNO"
    uncompressed_zip = make_zip({"a.csv": valid_csv}, zipfile.ZIP_STORED)
    payloads = {
        "usual.zip": make_zip(
            {"ação/": "", "notes.txt": "", "ação/b.CSV": valid_csv, "a.csv": "x\n1"}
        ),
        "ragged.zip": make_zip({"a.csv": ragged_csv}),
        "reordered.zip": make_zip({"a.csv": reordered_csv}),
        "a b.ZIP;v=1?x=2.5#y.z": uncompressed_zip,
        "archive-named.csv": uncompressed_zip,
        "damaged.zip": uncompressed_zip.replace(b"007", b"008"),
        "cut-off.zip": uncompressed_zip[:-30],
        "leaflet.zip": make_zip({"a.csv.txt": valid_csv}),
        "blank.zip": make_zip({"a.csv": "\r\n\n"}),
        "header-only.zip": make_zip({"a.csv": "lone;RECORD_ID"}),
        "bare.zip": make_zip({}),
        "plain.CSV": valid_csv.removesuffix("\n").encode("latin-1"),
        "plain.csv?v=2": valid_csv.encode("latin-1"),
        "packed.csv.gz": gzip.compress(valid_csv.encode("latin-1")),
        "empty.csv": b"",
        ".zip": b"<html>",
        "no-payload.zip": None,
    }
    responses = [(name, 200, payload) for name, payload in payloads.items()]
    responses += [
        ("failed.zip", 404, uncompressed_zip),
        ("silent.zip", None, uncompressed_zip),
    ]
    return [
        {"url": FILES_URL + name, "status": status, "payload": payload}
        for name, status, payload in responses
    ]


def _make_population_responses():
    header = {"code": "Código", "name": "Município", "value": "Valor"}

    def make_body(*records):
        return json.dumps([header, *records])

    base_body = make_body(
        {"code": "1000011", "name": ' A, "B"\r\nC ', "value": "100"},
        {"value": "0050", "code": " 200001.0"},
        {"code": "2000026", "name": "", "value": "90"},
        {"code": "2000026", "name": "bare\rreturn", "value": "..."},
        {"code": 2000037, "name": None, "value": 70},
        {"code": "100002", "value": "5"},
        {"code": "0300048", "name": True, "value": "-3"},
        {},
    )
    responses = [
        (2021, 1, 2025, 200, base_body),
        (2022, 1, 2025, 200, make_body({"code": "1000011", "value": "125"})),
        (2022, 1, 2026, 200, make_body({"code": "1000011", "value": "126"})),
        (2022, 2, 2025, 200, make_body({"code": "2000015", "value": "0"})),
        (2023, 1, 2025, 200, make_body()),
        (2023, 2, 2025, 200, '[{"value": "Valor"}, {"value": ""}, {}]'),
        (2023, 3, 2025, 200, '[{"a,b": "x", "code": "1000011", "value": "1"}]'),
        (2024, 1, 2025, 200, base_body),
        (2024, 1, 2026, 200, make_body({"code": "1000011", "value": "130"})),
        (2024, 2, 2026, 200, make_body({"code": "1000011", "value": "131"})),
        (2024, 1, 2026, 200, make_body({"code": "1000011", "Value": "1"})),
        *[(2024, 1, 2026, status, base_body) for status in (None, 500)],
        *[
            (2024, 2, 2026, 200, body)
            for body in (None, "", "[]", "{}", "[{}, null]", "[{}, 1]")
        ],
        *[
            (2025, 1, 2025, 200, body)
            for body in (base_body[:-1], base_body + "]", base_body + ",[]")
        ],
        (2025, 1, 2025, 200, base_body + '], "x": ['),
    ]
    return [
        {
            "response_id": response_id,
            "ano": ano,
            "batch_id": batch_id,
            "fetched_at": datetime(fetch_year, 1, 1),
            "status": status,
            "body": body,
        }
        for response_id, (ano, batch_id, fetch_year, status, body) in enumerate(
            responses
        )
    ]
