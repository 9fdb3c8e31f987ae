import math
import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lagline.llm.elias_fano import EliasFano
from lagline.llm.subwords import SubwordEncoder, get_encoder, read_tokenizer
from lagline.llm.token_files import TokenPart, read_token_files, write_token_files
from lagline.operators.execution import session_settings
from tests.llm.corpus import (
    to_multiset,
    to_binary_array,
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)

EDGE_CASE_CHARS = [*"ab Z'.,1\n\t\r\x0b\x00\x1c\x7f\x85\xa0\u2028\u3000éÉß×—日😀"]
EDGE_CASE_CHARS += ["'s", "'ll", "  ", " a", "<|endoftext|>"]


def assert_encodes_like(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(to_binary_array(texts))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.one_of(st.integers(0, 3), st.integers(0, 2**45)), min_size=1, max_size=700
    )
)
def test_elias_fano_round_trip(gaps):
    values = np.cumsum(gaps)
    encoded = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    assert encoded.select(0, len(values)).tolist() == values.tolist()
    assert [encoded.select(rank)[0] for rank in range(len(values))] == values.tolist()


def test_elias_fano_size_is_near_optimal():
    values = np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))
    encoded = EliasFano.encode(values)
    assert 8 * len(encoded.to_bytes()) / len(values) < 2.2 + math.log2(
        values[-1] / len(values)
    )
    for rank in (0, 255, 256, 511, 70_000, 99_998):
        assert encoded.select(rank, 2).tolist() == values[rank : rank + 2].tolist()
    with pytest.raises(IndexError):
        encoded.select(99_999, 2)
    with pytest.raises(ValueError):
        EliasFano.encode([2, 1])


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=14).map("".join), max_size=8
    )
)
def test_splitting_texts_preserves_token_ids(tokenizer, texts):
    assert_encodes_like(tokenizer, get_encoder(read_tokenizer()), texts)


def test_encoder_is_correct_after_cache_eviction(tokenizer):
    encoder = SubwordEncoder(read_tokenizer(), memo_bytes=500)
    for seed in range(5):
        assert_encodes_like(
            tokenizer, encoder, [generate_text(seed, 300), generate_text(0, 20)]
        )


def test_other_tokenizer_types_receive_unsplit_texts():
    definition = read_tokenizer(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    texts = ["It's  A test,\nisn't it?", "", generate_text(0, 50)]
    assert_encodes_like(
        Tokenizer.from_str(definition), SubwordEncoder(definition), texts
    )


def test_edge_case_rows_round_trip_in_order(spark, odd, tokenizer, tmp_path):
    path = str(tmp_path / "token files")
    manifest = sorted(
        write_token_files(odd, path).collect(), key=lambda part: part.part
    )
    rows = sorted(
        read_token_files(spark, path).toArrow().to_pylist(), key=lambda r: r["start"]
    )
    expected = [
        {
            **row,
            "ids": tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
            + [0],
        }
        for row in make_edge_case_rows()
    ]
    assert to_multiset(rows, "doc_id", "ids") == to_multiset(expected, "doc_id", "ids")
    sort_keys = [(row["doc_id"] is None, row["doc_id"] or 0) for row in rows]
    assert sort_keys == sorted(sort_keys)

    token_stream = np.concatenate(
        [np.fromfile(f"{path}/{part.name}.ids", "<u2") for part in manifest]
    )
    assert len(token_stream) == sum(row["n_tokens"] for row in rows)
    assert all(
        token_stream[row["start"] :][: row["n_tokens"]].tolist() == row["ids"]
        for row in rows
    )


def test_full_parts_roll_over_and_support_random_access(spark, tokenizer, tmp_path):
    texts = [generate_text(seed, seed % 7) for seed in range(90)]
    path = str(tmp_path / "out")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        manifest_df = write_token_files(
            create_documents_df(spark, make_document_rows(texts)),
            path,
            None,
            70_000,
            50,
        )
    manifest_rows = manifest_df.orderBy("part").collect()
    parts = [
        TokenPart(f"file:{path}", part.name, part.id_bytes) for part in manifest_rows
    ]
    stored_ids = [part[rank].tolist() for part in parts for rank in range(len(part))]
    assert len(parts) > 4 and stored_ids == [
        tokenizer.encode(text).ids + [70_000] for text in texts
    ]


def test_orphan_files_are_ignored_and_truncated_files_raise(spark, tmp_path):
    output_dir = tmp_path / "out"
    (part,) = write_token_files(
        create_documents_df(spark, make_document_rows(["a b c"])), str(output_dir)
    ).collect()
    # Simulate an orphan file left by a task attempt on a lost executor.
    (output_dir / "part-lost.ids").write_bytes(b"\x01\x02\x03")
    assert read_token_files(spark, str(output_dir)).select("n_tokens").collect() == [
        (4,)
    ]
    (output_dir / f"{part.name}.ids").write_bytes(b"\x01\x00")
    with pytest.raises(ValueError):
        TokenPart(f"file:{output_dir}", part.name, part.id_bytes)[0]


def test_empty_input_writes_empty_output_that_cannot_be_overwritten(
    spark, nothing, tmp_path
):
    path = str(tmp_path / "out")
    assert (
        write_token_files(nothing, path).isEmpty()
        and read_token_files(spark, path).isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_token_files(nothing, path)
