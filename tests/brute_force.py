"""Brute-force Python reference implementations for results that can't be expressed in SQL."""

import csv
import io
import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable
from itertools import groupby

from lagline.schemas import OUTBREAK_COLUMNS, OUTBREAK_HEADERS, RECALL_COLUMNS
from lagline.sources.outbreak_exports import NULL_TOKENS
from tests.support import read_rows


def group_rows(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def tokenize(
    text: str | None, is_token_char: Callable[[str], bool] = str.isalnum
) -> list[str]:
    return [
        "".join(run)
        for is_token, run in groupby((text or "").lower(), is_token_char)
        if is_token
    ]


def parse_list_entries(text: str | None) -> list[str]:
    entries = (entry.strip(" ").lower() for entry in (text or "").split(";"))
    return list(dict.fromkeys(filter(None, entries)))


def contains_phrase(text: str | None, phrase: str) -> bool:
    letter = r"[^\W\d_]"
    return bool(
        re.search(f"(?<!{letter}){re.escape(phrase)}(?!{letter})", (text or "").lower())
    )


def parse_json(text: str | None, expected_type: type):
    """Parse JSON, returning None if it is invalid or not of `expected_type`."""
    try:
        value = json.loads(text or "", parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def extract_recall_columns(record: dict) -> dict:
    def to_string(value):
        is_string_or_null = value is None or isinstance(value, str)
        return (
            value
            if is_string_or_null
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )

    return {name: to_string(record.get(name)) for name in RECALL_COLUMNS}


def parse_file_records(file: dict) -> list[dict]:
    return [
        item
        for item in parse_json(file["content"], list) or []
        if isinstance(item, dict)
    ]


def read_recall_snapshots(data_dir: str) -> dict:
    """Return the raw recall records, keyed by run date."""
    return {
        run_date: [
            extract_recall_columns(record)
            for file in files
            for record in parse_file_records(file)
        ]
        for (run_date,), files in group_rows(
            read_rows(data_dir, "recall_files"), "run_date"
        ).items()
    }


def stop_reason(page: dict) -> str | None:
    body = parse_json(page["body"], dict)
    if page["page_offset"] >= 26_000:
        return "limit"
    if page["status_code"] != 200:
        return "http_error"
    if body is None:
        return "bad_body"
    return (
        None
        if isinstance(body.get("results"), list) and body["results"]
        else "no_results"
    )


def split_fetches_at_stop(data_dir: str) -> Iterable[tuple[list[dict], list[dict]]]:
    """For each fetch, yield the pages before the first stop condition and the remaining pages."""
    for fetch_rows in group_rows(
        read_rows(data_dir, "recall_pages"), "run_date", "fetch_id"
    ).values():
        pages = [
            duplicates[0]
            for _, duplicates in sorted(group_rows(fetch_rows, "page_offset").items())
        ]
        stop_index = next(
            (n for n, page in enumerate(pages) if stop_reason(page)), len(pages)
        )
        yield pages[:stop_index], pages[stop_index:]


def extract_page_records(pages: Iterable[dict]) -> list[dict]:
    return [
        {name: page[name] for name in ("run_date", "fetch_id", "page_offset")}
        | {"record_index": index, **extract_recall_columns(record)}
        for page in pages
        for index, record in enumerate(json.loads(page["body"])["results"])
        if isinstance(record, dict)
    ]


def read_fetched_records(data_dir: str) -> list[dict]:
    return extract_page_records(
        page for accepted, _ in split_fetches_at_stop(data_dir) for page in accepted
    )


def parse_export(content: str) -> tuple[list[str], list[dict], int]:
    """Parse a CSV export into its header, accepted raw records, and rejected record count."""
    buffer = io.StringIO(content.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    header, *records = [cells for cells in csv.reader(buffer) if cells] or [[]]
    accepted = []
    for cells in records:
        if len(cells) <= len(header):
            by_header = dict(reversed(list(zip(header, cells))))
            accepted.append(
                dict(zip(OUTBREAK_COLUMNS, map(by_header.get, OUTBREAK_HEADERS)))
            )
    return header, accepted, len(records) - len(accepted)


def read_outbreak_snapshots(data_dir: str) -> dict:
    """Return the raw foodborne outbreak records, keyed by run date."""
    return {
        run_date: [
            {
                name: None if cell in ("", *NULL_TOKENS) else cell
                for name, cell in record.items()
            }
            for file in files
            for record in parse_export(file["content"])[1]
            if record["primary_mode"] == "Food"
        ]
        for (run_date,), files in group_rows(
            read_rows(data_dir, "outbreak_files"), "run_date"
        ).items()
    }


def components(keys_by_node: dict[str, set[Hashable]]) -> list[list[str]]:
    """Find the connected components of nodes linked by shared keys, using breadth-first search."""
    nodes_by_key = defaultdict(set)
    for node, keys in keys_by_node.items():
        for key in keys:
            nodes_by_key[key].add(node)
    unvisited, groups = set(keys_by_node), []
    while unvisited:
        group = [unvisited.pop()]
        for node in group:
            for key in keys_by_node[node]:
                group += nodes_by_key[key] & unvisited
                unvisited -= nodes_by_key[key]
        groups.append(group)
    return groups


def attributed_illnesses(tagged_outbreaks: list[dict], iterations: int) -> list[dict]:
    result = []
    for (pathogen,), outbreaks in group_rows(
        tagged_outbreaks, "pathogen_keyword"
    ).items():
        with_illnesses = [row for row in outbreaks if (row["illnesses"] or 0) > 0]
        observations = [
            (parse_list_entries(row["food_vehicle"]), row["illnesses"])
            for row in with_illnesses
        ]
        food_counts = Counter(food for foods, _ in observations for food in foods)
        weights = dict.fromkeys(food_counts, 1.0)
        for _ in range(iterations):
            new_weights = Counter()
            for foods, illnesses in observations:
                for food in foods:
                    new_weights[food] += (
                        illnesses * weights[food] / sum(map(weights.get, foods))
                    )
            weights = new_weights
        result += [
            {"pathogen_keyword": pathogen, "food": food, "outbreaks": count}
            | {"attributed_illnesses": weights[food] if weights[food] >= 1e-6 else 0.0}
            for food, count in food_counts.items()
        ]
    return result
