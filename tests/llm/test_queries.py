"""Test the reports and pipeline on the sample corpus against reference implementations."""

import hashlib
import math
import zlib
from collections import Counter
from itertools import accumulate
from statistics import mean

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from lagline import plain_sql
from lagline.llm import queries
from lagline.llm.frames import materialize
from lagline.llm.token_files import read_token_files
from tests.llm.corpus import (
    to_multiset,
    collect_and_check_passthrough,
    make_edge_case_rows,
    reference_components,
    reference_span_removal,
    tokenize,
)
from tests.support import assert_same_rows, read_rows, collect_rows


@pytest.fixture(scope="module")
def documents(sample_dir) -> list[dict]:
    return sorted(read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])


@pytest.fixture
def report(spark, sample_dir, documents):
    """Return a function that runs a report and merges each row with its document's columns."""

    def run_report(query) -> list[dict]:
        rows = sorted(
            collect_rows(query(spark, sample_dir)), key=lambda row: row["doc_id"]
        )
        assert [row["doc_id"] for row in rows] == [row["doc_id"] for row in documents]
        return [document | row for document, row in zip(documents, rows)]

    return run_report


def reference_benchmark_overlap(data_dir: str) -> list[dict]:
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return collect_rows(
        connection.sql(plain_sql.build_statement("benchmark_overlap")).to_arrow_table()
    )


def assign_fold(row: dict, num_folds: int) -> int:
    return zlib.crc32(str(row["doc_id"]).encode()) % num_folds


def test_token_offsets(report, tokenizer):
    start = 0
    for row in report(queries.token_offsets):
        ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(ids)
        start += len(ids)


def test_source_mix(report):
    rows = report(queries.source_mix)
    assert all(
        row["taken"] <= 2 * row["size"] == 2 * len(tokenize(row["text"]))
        for row in rows
    )
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in rows)
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )


def test_repeated_passages(report, documents):
    for row, expected in zip(
        report(queries.repeated_passages), reference_span_removal(documents, 50)
    ):
        assert (
            row["n_bytes"]
            == expected["n_bytes"]
            == row["n_removed"] + len(expected["kept"])
        )
        assert row["n_spans"] == len(expected["removed_spans"])
        assert row["kept_sha256"] == hashlib.sha256(expected["kept"]).hexdigest()


def test_toxicity_scores(report, sample_dir):
    flagged = {row["doc_id"]: row["toxic"] for row in report(queries.toxicity_scores)}
    labels = read_rows(sample_dir, "labels")
    clean, toxic = (
        [flagged[row["doc_id"]] for row in labels if row["toxic"] == label]
        for label in (0, 1)
    )
    assert not any(clean) and mean(toxic) > 0.8


def test_language_predictions(report):
    rows = report(queries.language_predictions)
    assert all(
        row["held_out"] == (assign_fold(row, 3) == 1) and 0 <= row["score"] <= 1
        for row in rows
    )
    assert (
        mean(row["lang_pred"] == row["lang"] for row in rows if row["held_out"]) > 0.99
    )


def test_benchmark_overlap(spark, sample_dir):
    expected = reference_benchmark_overlap(sample_dir)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, sample_dir), expected)


def test_near_duplicate_groups(report, documents):
    assert report(queries.near_duplicate_groups) == reference_components(
        documents, 4, 85
    )


def test_language_model_scores(report):
    rows = report(queries.language_model_scores)
    counts = Counter(
        w
        for row in rows
        if assign_fold(row, 7) != 2
        for w in [*tokenize(row["text"]), ""]
    )
    smoothed_total = counts.total() + len(counts) + 1
    for row in rows:
        base_score = sum(
            math.log10((counts[word] + 1) / smoothed_total)
            for word in [*tokenize(row["text"]), ""]
        )
        assert row["base_score"] == pytest.approx(base_score, rel=1e-10)
        assert row["held_out"] == (assign_fold(row, 7) == 2)
    held_out = [row for row in rows if row["held_out"]]
    perplexity = 10 ** -mean(row["score"] / row["n_subwords"] for row in held_out)
    assert perplexity < 150


def test_balanced_shards(report):
    rows = report(queries.balanced_shards)
    assert all(row["size"] == len(row["text"].encode()) + 1 for row in rows)
    assert all(row["text_crc32"] == zlib.crc32(row["text"].encode()) for row in rows)
    assert sorted(8 * row["slot"] + row["shard"] for row in rows) == list(
        range(len(rows))
    )


def test_pipeline_encodes_documents_that_pass_all_stages(
    spark, sample_dir, report, tokenizer, tmp_path
):
    non_toxic_rows = [
        row for row in report(queries.toxicity_scores) if not row["toxic"]
    ]
    deduplicated_rows = [
        row
        for row in reference_components(non_toxic_rows, 5, 80)
        if row["doc_id"] == row["component_id"]
    ]
    contaminated_ids = {
        row["doc_id"]
        for row in reference_benchmark_overlap(sample_dir)
        if row["contaminated"]
    }
    texts = {
        row["doc_id"]: row["text"]
        for row in deduplicated_rows
        if row["doc_id"] not in contaminated_ids
    }

    pipeline_rows = collect_rows(
        corpus_pipeline.run(spark, sample_dir, str(tmp_path / "out"))
    )
    rows = collect_rows(read_token_files(spark, str(tmp_path / "out")).orderBy("start"))
    assert to_multiset(pipeline_rows, "doc_id", "start", "n_tokens") == to_multiset(
        rows, "doc_id", "start", "n_tokens"
    )
    assert [row["start"] for row in rows[1:]] == [
        *accumulate(len(row["ids"]) for row in rows[:-1])
    ]
    assert all(
        tokenizer.decode(row["ids"][:-1]) == texts[row["doc_id"]] for row in rows
    )
    copies = Counter(row["doc_id"] for row in rows)
    sizes = {doc_id: len(tokenize(text)) for doc_id, text in texts.items()}
    sampled_size = sum(sizes[doc_id] * count for doc_id, count in copies.items())
    assert max(copies.values()) == 2 and sampled_size == pytest.approx(
        1.5 * sum(sizes.values()), rel=0.02
    )


def test_every_stage_handles_edge_case_rows(spark, sample_dir, odd):
    *filters, encode = (stage for _, stage in corpus_pipeline.STAGES)
    df, input_rows = odd, make_edge_case_rows()
    for stage in filters:
        df = materialize(stage(spark, df, sample_dir))
        rows = collect_and_check_passthrough(df)
        input_counts = to_multiset(input_rows, *input_rows[0])
        assert (
            df.columns == odd.columns
            and rows
            and to_multiset(rows, *input_rows[0]).keys() <= input_counts.keys()
        )
        input_rows = rows
    assert to_multiset(
        collect_rows(encode(spark, df, sample_dir)), "doc_id"
    ) == to_multiset(input_rows, "doc_id")


def test_every_stage_handles_empty_input(spark, sample_dir, nothing):
    assert all(
        stage(spark, nothing, sample_dir).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )
