"""A small synthetic edge-case dataset with many ties, nulls and malformed strings."""

import csv
import io
import json
import random
from datetime import date, timedelta

from lagline.schemas import OUTBREAK_COLUMNS, OUTBREAK_HEADERS, RECALL_COLUMNS
from tests.support import LOADED_AT, make_keyword_rows

RUN_DATES = [date(2025, 12, 21), date(2025, 12, 28), date(2026, 1, 4)]

KEYWORDS = make_keyword_rows(
    ("Alphella", "Alphella", "Bacterial"),
    ("Alphella minor", "A. minor", "Bacterial"),
    ("Alphella minor", "Alphella minor", "Toxin"),
    ("Betavirus", "Betavirus", "Viral"),
    ("Betavirus", "coat virus", "Viral"),
    ("BETAVIRUS", "O'Hara's \\ ${bug}", "Viral"),
    ("Gammavirus", "coat virus", "Viral"),
    ("Épsilospora", "Épsilospora", "Parasitic"),
    ("Neverrecalled", "Neverrecalled", "Toxin"),
    ("Neverseen", "Neverseen", "Fungal"),
)

_BAD_DATES = [
    None,
    "",
    "2019-01-05",
    "201901",
    "20190230",
    "00000101",
    "20190105\n",
    "２０１９０１０５",
]
_RECALL_VALUES = {
    "status": ["Ongoing", "Terminated", None, ""],
    "classification": ["Class I"] * 3
    + ["Class II", "Class III", "class i", "Class I ", "", None],
    "product_type": ["Food"] * 12 + ["food", "Food ", "Drugs", None],
    "event_id": [str(n) for n in range(60)] + ["7"] * 30 + ["", None, "07"],
    "recalling_firm": ["Acme, Inc."] * 6
    + [
        "ACME",
        "acme co",
        "Inc",
        "inc.",
        "Co Ltd",
        "Bäck 2",
        "Zed",
        "zed llc inc",
        "--",
        "",
        None,
    ],
    "address_1": [None] * 60 + ["1 Road", " 1 ROAD ", " ", "2 Way"],
    "postal_code": ["1", "1 ", "", None],
    "distribution_pattern": [
        "NATIONWIDE",
        "West Varnia",
        "Varnia, Ölland",
        "Oskemar",
        "",
        None,
    ],
    "recall_number": [f"R-{n}" for n in range(150)]
    + ["tbd"] * 20
    + ["", None, "R-￿", "R-😀"] * 6,
    "product_description": [
        "Pineapple rings",
        "pineapple and APPLE pie",
        "Ice cream, 2 l",
        "ice  cream",
        'Tuna, "house style"s',
        'tuna, "house style" 7up',
        "Jalapeño x7",
        "aaa a a",
        "...",
        "",
        None,
    ],
    "reason_for_recall": [
        "May hold ALPHELLA.",
        "Alphella minor (A. minor)",
        "ax minor",
        "betavirus and alphella",
        "Ring-coat virus,\nbetavirus",
        "ÉPSILOSPORA",
        "epsilospora, alphela, alphellas",
        "alphela lphella betaviruz betavvirus",
        "o'hara's \\ ${bug}",
        "Neverseen",
        "Undeclared milk",
        "",
        None,
    ],
}
_BAD_COUNTS = ["1,200", "10+", "1e2", "1234567890"]
_COUNTS = [None, None, "", "3", "3.0", "2.5", "-2.5", " 7 ", "+4", *_BAD_COUNTS]
_OUTBREAK_VALUES = {
    "year": ["2010", "2017", "2018", "2018.0", "2019", "2022"] * 5
    + ["2003", "unk", "", "999", None],
    "month": [str(n) for n in range(1, 13)] * 2 + ["05", "5.0", "0", "13", "May", None],
    "state": [
        "Varnia",
        "West Varnia",
        " varnia",
        "ÖLLAND",
        "Multistate",
        "multistate",
        "",
        None,
    ],
    "primary_mode": ["Food"] * 12 + ["food", "Water", None],
    "etiology": [
        "Alphella",
        "Alphella",
        "alphella minor; Betavirus B",
        "Betavirus;ALPHELLA",
        ";Gammavirus",
        "Gammavirus ; Mystery; mystery",
        "épsilospora",
        "Neverrecalled",
        "Mystery",
        " ",
        "",
        None,
    ],
    "setting": ["Diner", " diner ", "", None],
    "illnesses": _COUNTS + ["5"] * 12,
    "hospitalizations": _COUNTS,
    "deaths": [None] * 8 + ["0", "1.0"],
    "food_vehicle": ["apple", " Apple ;ice cream;;", 'tuna, "house style"', "7;a a"]
    + ["JALAPEÑO; apple", ";", "", None],
    "food_contaminated_ingredient": [None, None, "", "Cream"],
    "ifsac_category": ["Fruit", "fruit", "Dairy", "Fish", "Unknown", "", None],
    "animal_type": [None, "NA", " NA", "#N/A N/A", 'a "b",\r\nc', "\\", "#x", '"'],
}


def _recall(rng: random.Random) -> dict:
    def random_date() -> str | None:
        if rng.random() < 0.12:
            return rng.choice(_BAD_DATES)
        month = date(
            rng.choice([2010, 2017, 2018, 2019, 2022]), rng.choice([1, 2, 3, 11]), 1
        )
        return f"{month + timedelta(rng.choice([-1, 0, 0, 30, 31, 180, 181])):%Y%m%d}"

    row = {
        name: rng.choice(_RECALL_VALUES.get(name, [None, "x"]))
        for name in RECALL_COLUMNS
    }
    lots = [f"LOT-{rng.randrange(400)}" for _ in range(rng.choice([0, 0, 1, 2]))]
    row["code_info"] = rng.choice(
        [None, "lot-1 LOT-x", " P".join(lots), ", ".join(lots)]
    )
    return row | {
        name: random_date() for name in RECALL_COLUMNS if name.endswith("_date")
    }


def _random_outbreak(rng: random.Random) -> dict:
    return {
        name: rng.choice(_OUTBREAK_VALUES.get(name, [None, "x"]))
        for name in OUTBREAK_COLUMNS
    }


def _random_json_records(rng: random.Random, recalls: list[dict], count: int) -> list:
    """Generate records with missing, mistyped or extra fields, plus one malformed element."""
    overrides = [
        {},
        {},
        {"event_id": 12},
        {"Status": "x", "geo": {"city": "y"}},
        {"city": [1, True]},
    ]
    records = [
        {name: value for name, value in row.items() if rng.random() < 0.98}
        | rng.choice(overrides)
        for row in rng.choices(recalls, k=count)
    ]
    records.insert(
        rng.randrange(count), rng.choice([None, 3, [{}], '{"status": "x"}', {}])
    )
    return records


def _random_pages(rng: random.Random, recalls: list[dict]) -> list[dict]:
    def make_valid_body() -> str:
        meta = rng.choice(
            [{"results": {"total": total}} for total in (5, 500, "9", 1.5)] + [7]
        )
        return json.dumps(
            {"meta": meta, "results": _random_json_records(rng, recalls, 6)}
        )

    bad_responses = [
        (500, make_valid_body()),
        (200, None),
        (200, "<html>"),
        (200, make_valid_body()[:-3]),
        (200, make_valid_body() + " x"),
        (200, f"[{make_valid_body()}]"),
        (200, "{'results': [{}]}"),
        (200, '{"results": []}'),
        (200, '{"results": {"status": "x"}}'),
        (200, ' {"results": "[1]"} '),
        (200, "{}"),
    ]
    pages = []
    for fetch_id in range(36):
        start = (
            rng.choice([0, 0, 0, 25_800, 26_000])
            if fetch_id >= 2 * len(bad_responses)
            else 0
        )
        responses = [(200, make_valid_body()) for _ in range(4)]
        if fetch_id < 2 * len(bad_responses):
            responses[rng.randrange(4)] = bad_responses[fetch_id % len(bad_responses)]
        for offset, (status, body) in zip((0, 100, 300, 400), responses):
            page = {
                "fetch_id": fetch_id,
                "page_offset": start + offset,
                "fetched_at": LOADED_AT,
            }
            page |= {
                "run_date": RUN_DATES[fetch_id % 3],
                "status_code": status,
                "body": body,
            }
            pages += [page] * rng.choice([1, 1, 2])
    return rng.sample(pages, len(pages))


def _files(contents_by_week: list[list[str]]) -> list[dict]:
    files = [
        (day, text) for day, texts in zip(RUN_DATES, contents_by_week) for text in texts
    ]
    return [
        {"file_id": n, "run_date": day, "content": text}
        for n, (day, text) in enumerate(files)
    ]


def _random_recall_snapshot(rng: random.Random, recalls: list[dict]) -> list[str]:
    valid = [
        json.dumps(_random_json_records(rng, recalls[:90], 40), indent=2)
        for _ in range(4)
    ]
    malformed = [
        valid[0][:-9],
        valid[0] + "]",
        valid[0] * 2,
        "",
        '{"status": "x"}',
        "[NaN]",
    ]
    return [
        *valid[1:],
        json.dumps(rng.choices(recalls, k=20), indent=2),
        "[]",
        *malformed,
    ]


def _random_export(rng: random.Random, outbreaks: list[dict]) -> str:
    headers = rng.sample(OUTBREAK_HEADERS, rng.choice([16, 17, 17])) + rng.choice(
        [[], ["Note", "year"], ["Year"]]
    )
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
    writer.writerow(headers)
    for row in rng.choices(outbreaks[:80], k=30):
        cells = [row.get(header.lower().replace(" ", "_"), "-") for header in headers]
        writer.writerow(rng.choice([cells] * 8 + [cells[:-3], [*cells, ""], [], [" "]]))
    content = rng.choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue()
    return rng.choice([content, content.removesuffix(line_ending)])


def generate_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    recalls = [_recall(rng) for _ in range(300)]
    outbreaks = [_random_outbreak(rng) for _ in range(500)]
    deliveries = [(rng.choice(RUN_DATES), _recall(rng)) for _ in range(160)]
    load_metadata = {"ingested_at": LOADED_AT}
    return {
        "pathogen_mapping": KEYWORDS,
        "raw_recalls": [row | load_metadata for row in recalls + recalls[:30]],
        "raw_outbreaks": [
            row | load_metadata for row in outbreaks + outbreaks[:40] * 2
        ],
        "recall_updates": [
            row
            | {
                "delivery_id": n,
                "run_date": day,
                "ingested_at": LOADED_AT + timedelta(n % 29),
            }
            for n, (day, row) in enumerate(deliveries + deliveries[:20])
        ],
        "recall_pages": _random_pages(rng, recalls),
        "recall_files": _files(
            [_random_recall_snapshot(rng, recalls) for _ in RUN_DATES]
        ),
        "outbreak_files": _files(
            [
                [
                    *(_random_export(rng, outbreaks) for _ in range(6)),
                    "",
                    "Year,State\n",
                ]
                for _ in RUN_DATES
            ]
        ),
    }
