"""Tests for tokenization, Simple-8b encoding and token files."""

import os
import random
import struct
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payrank.llm import batches, queries, simple8b, token_files
from payrank.llm.tokenization import Encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    compute_crc,
    create_documents_df,
    ids_of,
    pack_ids,
    generate_text,
    tokenizer,
    with_conflicting_columns,
)
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder()


@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(st.text() | st.text("aZéß'stl .,!<|>1\ń"), min_size=1, max_size=5)
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, texts):
    assert [row.tolist() for row in encoder.encode(pa.array(texts), 1).rows()] == [
        ids_of(text) for text in texts
    ]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    name = "byte_bpe_50k.json"
    texts = ["two  spaces\n and more", ""]
    rows = (
        Encoder(str(Path(os.environ["TOKENIZER_DIR"], name)))
        .encode(pa.array(texts))
        .rows()
    )
    assert [row.tolist() for row in rows] == [
        tokenizer(name).encode(text).ids for text in texts
    ]


def test_chunks_cover_all_texts_without_splitting_them(monkeypatch):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 10)
    chunks = list(batches.iter_text_chunks(pa.array(EDGE_CASE_TEXTS * 2)))
    assert len(chunks) > 5 and pa.concat_arrays(chunks).to_pylist() == [
        text or "" for text in EDGE_CASE_TEXTS * 2
    ]


@settings(deadline=None, max_examples=150)
@given(
    runs=st.lists(st.tuples(st.integers(0, 32), st.integers(1, 300)), max_size=6),
    block_ids=st.sampled_from([1, 7, 240, 512]),
    escape_bits=st.sampled_from([1, 15, 20, 32]),
    span=st.tuples(st.integers(0, 900), st.integers(0, 900)),
)
def test_simple8b_round_trips_arbitrary_ids_and_spans(
    runs, block_ids, escape_bits, span
):
    rng = random.Random(0)
    token_ids = np.array(
        [rng.getrandbits(bits) for bits, length in runs for _ in range(length)], "<u4"
    )
    segment = simple8b.encode(token_ids, block_ids, escape_bits)
    assert np.array_equal(simple8b.decode(segment), token_ids)
    assert np.array_equal(simple8b.decode(segment, *span), token_ids[slice(*span)])


@pytest.mark.parametrize("selector", range(16))
def test_each_selector_fills_one_word(selector):
    slots = int(simple8b.SLOTS[selector])
    bits = int(simple8b.BITS[selector])
    value = (1 << min(bits, 31)) - 1
    segment = simple8b.encode(np.full(slots, value, "<u4"), escape_bits=32)
    assert struct.unpack("<Q", segment[40:]) == (
        selector << 60 | sum(value << bits * slot for slot in range(slots)),
    )


def test_escaped_id_does_not_increase_bit_width_of_adjacent_ids():
    token_ids = np.array([20_000, 20_001, 4_000_000_000, 20_002] * 100, "<u4")
    assert len(simple8b.encode(token_ids)) < len(
        simple8b.encode(token_ids, escape_bits=32)
    )


def test_decoding_invalid_segment_raises():
    with pytest.raises(ValueError, match="not a Simple-8b segment"):
        simple8b.decode(bytes(64))


def test_token_files_store_all_rows_in_doc_id_order(spark, encoder, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 700_000),
        *(generate_text(rng, 30) for _ in range(40)),
        "again",
        "again",
        "no id",
    ]
    doc_ids = [*rng.sample(range(-50, 500), len(texts) - 3), 2**62, 2**62, None]
    output_dir = str(tmp_path / "tokens")
    token_files.write_tokens(
        with_conflicting_columns(
            create_documents_df(session, texts, doc_ids), "start", "ids", "shard"
        ),
        output_dir,
        encoder,
    )

    sorted_docs = sorted(
        zip(doc_ids, map(ids_of, texts), strict=True),
        key=lambda row: (row[0] is not None, row[0]),
    )
    offsets = accumulate((len(tokens) for _, tokens in sorted_docs), initial=0)
    expected = [
        (doc_id, start, len(tokens), pack_ids(tokens))
        for (doc_id, tokens), start in zip(sorted_docs, offsets)
    ]
    assert (
        sorted(
            collect_tuples(token_files.read_tokens(session, output_dir)),
            key=lambda row: row[1],
        )
        == expected
    )

    part_files = sorted(Path(output_dir, "segments").glob("part-*"))
    stored_doc_ids = [
        doc_id
        for path in part_files
        for row in pq.read_table(path)["doc_ids"].to_pylist()
        for doc_id in row
    ]
    assert len(part_files) > 1 and stored_doc_ids == [
        doc_id for doc_id, _ in sorted_docs
    ]


def test_empty_input_writes_empty_dataset(spark, encoder, tmp_path):
    token_files.write_tokens(
        create_documents_df(spark, []), str(tmp_path / "tokens"), encoder
    )
    assert token_files.read_tokens(spark, str(tmp_path / "tokens")).count() == 0


def test_token_file_index_matches_reference_on_shared_dataset(
    spark, small_dir, small_documents
):
    tokenized_docs = [ids_of(row["text"]) for row in small_documents]
    offsets = accumulate(map(len, tokenized_docs), initial=0)
    expected = [
        (row["doc_id"], start, len(tokens), compute_crc(tokens))
        for row, tokens, start in zip(small_documents, tokenized_docs, offsets)
    ]
    assert (
        sorted(collect_tuples(queries.token_file_index(spark, small_dir))) == expected
    )
