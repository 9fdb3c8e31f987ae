"""Synthetic test documents and reference implementations of the corpus operators."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)

# The operators' internal and output column names, plus some that need quoting in SQL.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "row_id",
        "block",
        "content",
        "identity",
        "id",
        "position",
        "point",
        "draw",
        "first",
    ),
    *(
        "size",
        "Score",
        "shard",
        "slot",
        "copies",
        "kept",
        "grade",
        "n_hit",
        "item_ids",
        "trains",
    ),
    *("component_id", "fingerprint", "target", "_key", "_range", "a.b", "odd `name`"),
)

_ASCII_LOWERCASE_MAP = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def generate_text(
    seed: object, num_words: int, syllables: str = "ba ko ri ne su ta lo mi de vu ga pe"
) -> str:
    rng = random.Random(repr(seed))
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def perturb_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in range(num_edits):
        words[rng.randrange(len(words))] = f"new{seed}x{i}"
    return " ".join(words)


def make_document_rows(texts: Iterable[str | None], **columns) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, **columns} for doc_id, text in enumerate(texts)
    ]


def make_edge_case_rows() -> list[dict]:
    """Build rows covering nulls, empty, blank and very long texts, ties, and duplicate ids and rows."""
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 60_000)
    texts = [
        None,
        "",
        " \t\n\r\x0b\x0c",
        "one",
        "One",
        "12 34 !?",
        "\n\na\n\nb\n",
        "\x00 \x00\x00",
    ]
    texts += ["naïve ÉCOLE 日本語 😀 x y z " * 6, "a" * 3000, "ab " * 2000, "a" * 70]
    texts += [
        passage,
        passage.upper(),
        f"{generate_text(1, 20)}\n{passage}\n{generate_text(2, 20)}",
        long_text,
    ]
    texts += [perturb_text(long_text, 1, 40), passage, None, ""]
    sources = ("a", "b", None, "", "é")
    rows = [
        {**row, "source": sources[n % 5], "lang": ("xx", "yy", None)[n % 3]}
        for n, row in enumerate(make_document_rows(texts))
    ]
    id_edge_cases = [
        (None, passage),
        (None, generate_text(3, 30)),
        (None, None),
        (3, generate_text(4, 30)),
        (-5, "one"),
    ]
    id_edge_cases += [(2**62, generate_text(3, 30))]
    id_edge_cases = [
        {"doc_id": i, "text": text, "lang": None, "source": None}
        for i, text in id_edge_cases
    ]
    return [*rows, *id_edge_cases, *rows[11:14] * 2]


def create_documents_df(
    spark: SparkSession, rows: Iterable[dict], partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMA)).repartition(
        partitions
    )


def with_conflicting_columns(documents: DataFrame) -> DataFrame:
    return documents.select(
        "*", *(lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_and_check_passthrough(result: DataFrame, *added_columns: str) -> list[dict]:
    """Collect rows, verifying and dropping the passthrough columns of `with_conflicting_columns`."""
    rows = result.toArrow().to_pylist()
    passthrough_columns = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in added_columns
    ]
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    assert all(
        row.pop(name) == f"my {name}" for row in rows for name in passthrough_columns
    )
    return rows


def to_multiset(rows: Iterable[dict], *columns: str) -> Counter:
    return Counter(tuple(repr(row[name]) for name in columns) for row in rows)


def to_binary_array(texts: Iterable[str | None]) -> pa.Array:
    return pa.array([(text or "").encode() for text in texts], pa.binary())


def tokenize(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_MAP))


def find_true_spans(mask: Iterable) -> list[dict]:
    """Return the `start` and exclusive `end` of each run of true values."""
    spans, end = [], 0
    for is_true, run in groupby(mask, bool):
        start, end = end, end + len(list(run))
        spans += [{"start": start, "end": end}] * is_true
    return spans


def get_shingles(text: str | None, shingle_size: int) -> frozenset:
    words = tokenize(text)
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def all_links(
    sets: list[frozenset], threshold_pct: int
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarities of at least `threshold_pct` percent, keyed by index pair."""
    similarities = {}
    for (a, left), (b, right) in combinations(enumerate(sets), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            intersection = len(left & right)
            union = len(left) + len(right) - intersection
            if 100 * intersection >= threshold_pct * union:
                similarities[a, b] = intersection / union
    return similarities


def reference_components(
    rows: list[dict], shingle_size: int, threshold_pct: int
) -> list[dict]:
    shingle_sets = [get_shingles(row["text"], shingle_size) for row in rows]
    components = [{index} for index in range(len(rows))]
    for a, b in all_links(shingle_sets, threshold_pct):
        if components[a] is not components[b]:
            for index in (merged := components[a] | components[b]):
                components[index] = merged
    ids = [
        {rows[index]["doc_id"] for index in component} - {None}
        for component in components
    ]
    return [
        {
            **row,
            "n_shingles": len(shingles),
            "component_id": min(member_ids, default=None),
        }
        for row, shingles, member_ids in zip(rows, shingle_sets, ids)
    ]


def reference_span_removal(rows: list[dict], window_size: int) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        return row["doc_id"] is None, row["doc_id"] or 0

    seen_windows, results = set(), []
    for _, group in groupby(sorted(rows, key=sort_key), sort_key):
        group_windows = set()
        for row in group:
            data = (row["text"] or "").encode()
            removal_mask = bytearray(len(data))
            for start in range(len(data) - window_size + 1):
                group_windows.add(data[start : start + window_size])
                if data[start : start + window_size] in seen_windows:
                    removal_mask[start : start + window_size] = b"\x01" * window_size
            retained = bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            )
            spans = find_true_spans(removal_mask)
            results.append(
                {**row, "n_bytes": len(data), "removed_spans": spans, "kept": retained}
            )
        seen_windows |= group_windows
    return results
